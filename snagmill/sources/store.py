"""An output store with atomic writes.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failure in between
loses both. Here each write goes to its own directory, ``NAME/GENERATION-PART-ATTEMPT``, and becomes
visible only once it contains a ``_COMMITTED`` marker. An output consists of the committed parts of
its latest generation: an overwrite starts a new generation, an append adds a part, and a part that
was written twice (a replayed micro-batch) is read only once. A compacted part such as
``batch16to31`` supersedes the micro-batches that it covers. Concurrent writes to the same output
from different jobs are not supported.

Only directories written by the current run are ever deleted. `Store.superseded` lists the obsolete
directories left by earlier runs, for the storage system's lifecycle rules to clean up.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from snagmill.runtime import new_scratch_path
from snagmill.sources import csv_files
from snagmill.sources.files import FileSystem

COMMIT_MARKER = "_COMMITTED"
DOCUMENT_FILENAME = "document.json"
JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": csv_files.TIMESTAMP_FORMAT,
    "ignoreNullFields": "false",
}

_written_in_this_run: set[str] = set()


class _Commit(NamedTuple):
    generation: int
    part: str
    path: str

    @property
    def batches(self) -> range:
        """The range of micro-batch IDs that this part covers."""
        match = re.fullmatch(r"batch(\d+)(?:to(\d+))?", self.part)
        return (
            range(int(match[1]), int(match[2] or match[1]) + 1) if match else range(0)
        )

    def lies_in(self, span: range) -> bool:
        batch_ids = self.batches
        return bool(batch_ids) and batch_ids[0] in span and batch_ids[-1] in span


def as_json(document: Any) -> str:
    """Serialize to indented JSON, writing timestamps and other non-JSON values as strings."""
    return json.dumps(document, indent=2, ensure_ascii=False, default=str) + "\n"


class Store:
    """Reads and writes named outputs under ``root`` (default: a new shared scratch directory)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")
        self.files = FileSystem(spark, self.root)

    def paths(self, name: str, without: str | None = None) -> list[str]:
        """Return the directories of an output's current parts, excluding the part ``without``."""
        return [commit.path for commit in self._current(name) if commit.part != without]

    def path(self, name: str) -> str:
        """Return the single directory of an output that is always fully overwritten."""
        paths = self.paths(name)
        if len(paths) != 1:
            raise FileNotFoundError(
                f"{self.root}/{name} has {len(paths)} committed parts, not one"
            )
        return paths[0]

    def superseded(self, name: str) -> list[str]:
        """Return the committed directories that are no longer part of the output."""
        current_paths = set(self.paths(name))
        return [
            commit.path
            for commit in self._commits(name)
            if commit.path not in current_paths
        ]

    def drop_superseded(self, name: str) -> None:
        """Delete the superseded directories written by the current run."""
        for path in _written_in_this_run.intersection(self.superseded(name)):
            self.files.remove(path)
            _written_in_this_run.discard(path)

    @contextmanager
    def publishing(self, name: str, part: str | None = None) -> Iterator[str]:
        """Yield a new directory path and commit it on success, as an overwrite or as an appended ``part``."""
        commits = self._commits(name)
        generation = (commits[-1].generation if commits else 0) + (part is None)
        path = f"{self.root}/{name}/{generation:06d}-{part or 'whole'}-{uuid.uuid4().hex[:12]}"
        try:
            yield path
        except Exception:
            self.files.remove(path)
            raise
        self.files.write_text(f"{path}/{COMMIT_MARKER}", "")
        _written_in_this_run.add(path)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and read it back. ``df`` may depend on the table it overwrites."""
        return self._write_parquet(name, df, None)

    def append(self, name: str, df: DataFrame, part: str | None = None) -> DataFrame:
        """Append rows to a Parquet table and read them back. Idempotent for a given ``part`` name."""
        return self._write_parquet(name, df, part or uuid.uuid4().hex)

    def merge_batches(
        self, name: str, span: range, arrange: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the completed micro-batches in ``span`` into one part, applying ``arrange`` to the rows."""
        paths = [commit.path for commit in self._current(name) if commit.lies_in(span)]
        if len(paths) > 1:
            self.append(
                name,
                arrange(self.spark.read.parquet(*paths)),
                f"batch{span[0]}to{span[-1]}",
            )
            self.drop_superseded(name)

    def find(self, name: str, without: str | None = None) -> DataFrame | None:
        """Read a Parquet table, or return None if there are no committed parts to read."""
        paths = self.paths(name, without)
        return self.spark.read.parquet(*paths) if paths else None

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a Parquet table. If ``schema`` is given, a missing table is read as an empty DataFrame."""
        paths = self.paths(name)
        if schema:
            return self.spark.read.schema(schema).parquet(*paths)
        if not paths:
            raise FileNotFoundError(f"{self.root}/{name} has no committed part")
        return self.spark.read.parquet(*paths)

    def write_csv(self, name: str, df: DataFrame, **options: Any) -> str:
        """Overwrite a CSV export, with header rows, and return its directory."""
        with self.publishing(name) as path:
            df.write.options(**csv_files.WRITE_OPTIONS, **options).csv(path)
        return path

    def write_json_lines(self, name: str, df: DataFrame) -> str:
        """Overwrite a JSON Lines export of any size and return its directory."""
        with self.publishing(name) as path:
            df.write.options(**JSON_OPTIONS).json(path)
        return path

    def write_document(self, name: str, document: Any) -> None:
        """Overwrite a small JSON document."""
        with self.publishing(name) as path:
            self.files.write_text(f"{path}/{DOCUMENT_FILENAME}", as_json(document))

    def read_document(self, name: str) -> Any:
        return json.loads(
            self.spark.read.text(
                f"{self.path(name)}/{DOCUMENT_FILENAME}", wholetext=True
            ).first()[0]
        )

    def _write_parquet(self, name: str, df: DataFrame, part: str | None) -> DataFrame:
        with self.publishing(name, part) as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _current(self, name: str) -> list[_Commit]:
        commits = self._commits(name)
        parts = {
            commit.part: commit
            for commit in commits
            if commit.generation == commits[-1].generation
        }.values()
        compacted_spans = [
            commit.batches for commit in parts if len(commit.batches) > 1
        ]
        return [
            commit
            for commit in parts
            if not any(
                commit.lies_in(span) and commit.batches != span
                for span in compacted_spans
            )
        ]

    def _commits(self, name: str) -> list[_Commit]:
        commits = []
        for marker_path in self.files.glob(
            f"{self.root}/{name}", f"[0-9]*-*-*/{COMMIT_MARKER}"
        ):
            dir_name = marker_path.split("/")[-2]
            generation, part = dir_name.rsplit("-", 1)[0].split("-", 1)
            commits.append(
                _Commit(int(generation), part, f"{self.root}/{name}/{dir_name}")
            )
        return sorted(commits)
