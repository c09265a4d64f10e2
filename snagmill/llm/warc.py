"""Write pages as WARC files, and read WARC files with recovery from corruption.

Tasks stream the files through ``pyarrow.fs``, so a folder can be on any file system it supports
(shared mounts, HDFS, S3, GCS, Azure) and a file can be far larger than memory.
"""

from __future__ import annotations

import itertools
import posixpath
import re
import string
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snagmill.llm.texts import MAX_BATCH_BYTES
from snagmill.llm.warc_records import (
    BLANK_LINE,
    Gap,
    Record,
    encode_record,
    recover_records,
    find_valid_extent,
)
from snagmill.operators.joins import top_n_per_key, join_dimension
from snagmill.runtime import materialize_and_cleanup, materialize, estimate_task_count
from snagmill.sources.files import FileSystem, escape_glob

# The WARC 1.1 profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "page-id"

ENTRY_SCHEMA = """file string, offset bigint, length bigint, damage string, record_type string, record_id string,
    refers_to string, url string, fields map<string, string>, http_head binary, payload binary"""


class CorruptArchiveError(RuntimeError):
    """Raised when an archive that must be complete contains a gap (a skipped byte range)."""


class ArchiveReadResult(NamedTuple):
    """``entries`` has one row per record or gap. Persist it first if you need both records and gaps."""

    entries: DataFrame

    @property
    def records(self) -> DataFrame:
        """The valid records, with all header ``fields`` keyed by lower-case name."""
        return self.entries.where("damage IS NULL").drop("damage")

    @property
    def quarantine(self) -> DataFrame:
        """The skipped byte ranges: file, offset, length and the check that failed."""
        return self.entries.where("damage IS NOT NULL").select(
            "file", "offset", "length", "damage"
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    compression: int | None = 3,
    max_file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new ``folder`` and return a (file, records, bytes) manifest.

    The payload is the UTF-8 html, empty if null; a null url becomes ``about:blank``. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last) is the
    response and the others are revisits of it. Duplicate rows produce duplicate records, and empty input
    produces no archive files. Each record is a gzip member at level ``compression``, or uncompressed if None.
    Other columns are ignored, and pages are never truncated.
    A file is renamed to its final name only when complete, so a retried task overwrites its own output.
    """
    spark = pages.sparkSession
    filesystem = FileSystem(spark, folder)
    if filesystem.exists(folder):
        raise FileExistsError(f"{folder} exists; archives are written to a new folder")
    folder = filesystem.qualified(folder)
    warc_date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    suffix = ".warc" if compression is None else ".warc.gz"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), 256)
            for row in batch.slice(start, 256).to_pylist()
        )
        records = (_encode_page_record(row, warc_date, compression) for row in rows)
        for file_index, first_record in enumerate(records):
            file = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{file_index:03d}{suffix}"
            count, size = _write_file(
                file, itertools.chain([first_record], records), max_file_bytes
            )
            yield pa.record_batch({"file": [file], "records": [count], "bytes": [size]})

    schema = "file string, records bigint, bytes bigint"
    manifest = materialize_and_cleanup(
        spark,
        lambda: _plan_records(pages, min_revisit_bytes).mapInArrow(
            write_partition, schema
        ),
    )
    filesystem.write_text(f"{folder}/_SUCCESS", "")
    return manifest


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign record ids and deduplicate payloads. Revisits get an ``original`` and an empty payload."""
    payload_expr = "CAST(nvl(html, '') AS binary)"
    hash_expr = "md5(to_json(struct(page_id, url, digest)))"
    uuid_expr = f"regexp_replace({hash_expr}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.*)', '$1-$2-3$3-8$4-$5')"
    records_df = pages.selectExpr(
        "page_id",
        "url",
        f"{payload_expr} AS payload",
        f"sha2({payload_expr}, 256) AS digest",
    ).selectExpr(
        "*",
        f"concat('<urn:uuid:', {uuid_expr}, '>') AS record_id",
        "length(payload) AS size",
    )
    original_expr = "min_by(struct(record_id, url), struct(page_id IS NULL, page_id, record_id)) AS original"
    digests_df = (
        records_df.where(f"size >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(F.expr(original_expr), F.count("*").alias("n"))
    )
    duplicates_df = materialize(digests_df.where("n > 1").drop("n"))
    is_revisit = F.expr("original.record_id != record_id")
    original = F.when(is_revisit, F.col("original"))
    stored_payload = F.when(is_revisit, b"").otherwise(F.col("payload"))
    return join_dimension(records_df, duplicates_df, ["digest"]).withColumns(
        {"original": original, "payload": stored_payload}
    )


def _encode_page_record(
    row: dict[str, Any], warc_date: str, compression: int | None
) -> bytes:
    original = row["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": _percent_encode(row["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if row["page_id"] is not None:
        fields[PAGE_ID_FIELD] = _percent_encode(str(row["page_id"]))
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = _percent_encode(
            original["url"] or "about:blank"
        )
        fields["WARC-Refers-To-Date"] = warc_date
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % row["size"]
    )
    return encode_record(fields, http_head + BLANK_LINE + row["payload"], compression)


def _percent_encode(value: str) -> str:
    return quote(value, safe=string.punctuation)


def _write_file(file: str, records: Iterator[bytes], max_bytes: int) -> tuple[int, int]:
    """Write records until the file reaches ``max_bytes``, and return the record count and bytes written."""
    filesystem, path = _resolve_filesystem(file)
    filesystem.create_dir(posixpath.dirname(path))
    temp_path = f"{posixpath.dirname(path)}/_unfinished-{uuid.uuid4().hex}"
    count = 0
    size = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        while size < max_bytes and (record := next(records, None)):
            count, size = count + 1, size + stream.write(record)
    filesystem.move(temp_path, path)
    return count, size


def _resolve_filesystem(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = re.fullmatch(
        r"(?s)(\w+):(?://([^/]*))?(/.*)", hadoop_path
    ).groups("")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    max_record_bytes: int = 256 << 20,
    split_bytes: int = 1 << 30,
) -> ArchiveReadResult:
    """Read every ``.warc`` and ``.warc.gz`` file under ``folder``, recovering all valid records.

    A valid record has an intact gzip member (if compressed), a version line and the mandatory fields,
    and matches its declared length and digest. When a check fails, the reader resynchronizes at the next
    member or version line that passes all checks, and logs the skipped bytes as a gap. A record that
    decompresses to more than ``max_record_bytes`` is also logged and skipped; a multi-record gzip member
    can be any size. Empty files and folders produce no rows.

    Files are read in parallel. A file larger than twice ``split_bytes`` is split across tasks, at the
    cost of an extra pass to find record boundaries. Splitting does not change the records or gaps.
    """
    schema = StructType.fromDDL(ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, source in _iter_open_files(batches):
            rows, buffered_bytes = [], 0
            for entry in recover_records(
                source,
                split["size"],
                max_record_bytes,
                range(split["start"], split["stop"]),
            ):
                rows.append(_entry_to_row(split["path"], entry))
                buffered_bytes += _estimate_row_bytes(split["path"], entry)
                if buffered_bytes >= MAX_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files_df = reader.load(escape_glob(folder)).selectExpr(
        "path", "length AS size", "0L AS start", "length AS stop"
    )
    is_large = F.col("size") > 2 * split_bytes
    splits_df = files_df.where(~is_large)
    large_files_df = files_df.where(is_large)
    if num_splits := large_files_df.selectExpr(
        f"sum(ceil(size / {split_bytes}))"
    ).first()[0]:
        splits_df = splits_df.unionByName(
            _split_at_record_boundaries(
                large_files_df,
                split_bytes,
                max_record_bytes,
                estimate_task_count(spark, num_splits, 1),
            )
        )
    return ArchiveReadResult(splits_df.mapInArrow(read_partition, schema))


def _split_at_record_boundaries(
    files_df: DataFrame, split_bytes: int, max_record_bytes: int, num_partitions: int
) -> DataFrame:
    """Divide files into splits (path, size, start, stop), each starting at byte 0 or at the end of a valid record.

    Each split is first scanned from its own first byte. That finds false boundaries inside a record whose payload is
    itself an archive, so a split whose first match overlaps an earlier record is rescanned from the end of that record.
    """
    schema = (
        "path string, size bigint, split bigint, start bigint, first bigint, end bigint"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, source in _iter_open_files(batches):
            byte_range = range(
                split["entry"], min(split["size"], split["split"] + split_bytes)
            )
            first_offset, end_offset = find_valid_extent(
                source, split["size"], max_record_bytes, byte_range
            )
            yield pa.RecordBatch.from_pylist(
                [
                    split
                    | {
                        "start": byte_range.start,
                        "first": first_offset,
                        "end": end_offset,
                    }
                ],
                arrow_schema,
            )

    file_window = Window.partitionBy("path").orderBy("split")
    previous_end = F.coalesce(
        F.max("end").over(file_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    is_aligned = F.expr("start <= entry AND nvl(first >= entry, true)")
    splits_df = files_df.selectExpr(
        "path", "size", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS split"
    )
    scanned_df = (
        splits_df.withColumn("entry", F.col("split"))
        .repartition(num_partitions)
        .mapInArrow(scan_splits, schema)
    )
    while True:
        boundaries_df = materialize(
            scanned_df.withColumn("taken", previous_end).withColumn(
                "entry", F.greatest("split", "taken")
            )
        )
        if (misaligned_df := boundaries_df.where(~is_aligned)).isEmpty():
            break
        rescanned_df = misaligned_df.repartition(num_partitions).mapInArrow(
            scan_splits, schema
        )
        scanned_df = (
            boundaries_df.where(is_aligned)
            .select(rescanned_df.columns)
            .union(rescanned_df)
        )

    starts_df = boundaries_df.where("end IS NOT NULL OR split = 0").selectExpr(
        "path", "size", "split", "taken AS start"
    )
    stop = F.coalesce(F.lead("start").over(file_window), F.col("size"))
    return starts_df.withColumn("stop", stop).drop("split").repartition(num_partitions)


def _iter_open_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict[str, Any], pa.NativeFile]]:
    """Yield each row with an open handle to its ``path``. The handle is closed when the iterator advances."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = _resolve_filesystem(split["path"])
        with filesystem.open_input_file(path) as source:
            yield split, source


def _entry_to_row(file: str, entry: Record | Gap) -> dict[str, Any]:
    if isinstance(entry, Gap):
        return {
            "file": file,
            "offset": entry.offset,
            "length": entry.length,
            "damage": entry.reason,
        }
    return entry._asdict() | {
        "file": file,
        "record_type": entry.fields["warc-type"],
        "record_id": entry.fields["warc-record-id"],
        "refers_to": entry.fields.get("warc-refers-to"),
        "url": entry.fields.get("warc-target-uri"),
    }


def _estimate_row_bytes(file: str, entry: Record | Gap) -> int:
    """Estimate the size of an entry's row. Its ``length`` is unsuitable because it may span a whole archive."""
    values = (
        [entry.reason]
        if isinstance(entry, Gap)
        else [entry.http_head, entry.payload, *entry.fields.values()]
    )
    return len(file) + sum(map(len, values))


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct of ``columns``, from the referenced response for revisits, else from the record itself.

    ``original`` is null for a revisit whose response is missing.
    """
    original_struct = F.struct(*columns)
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), original_struct.alias("original")
    )
    originals = top_n_per_key(responses, ["refers_to"], ["refers_to"])
    revisits = join_dimension(
        records.where("record_type = 'revisit'"), originals, ["refers_to"]
    )
    return (
        records.where("record_type != 'revisit'")
        .withColumn("original", original_struct)
        .unionByName(revisits)
    )
