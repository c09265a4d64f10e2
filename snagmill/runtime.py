"""Spark runtime utilities shared by all jobs: scratch storage, bounded collects and concurrent actions."""

from __future__ import annotations

import math
import re
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from itertools import accumulate
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snagmill.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUMMARY_ROWS = 100_000

_CLEANUP_INTERVAL_SECONDS = 15

_last_sweep = 0.0
_scratch_lock = threading.Lock()
_scratch_roots: dict[tuple[SparkContext, str | None], str] = {}
_scoped_paths: ContextVar[list[str]] = ContextVar("scoped_paths")


class TooManyRowsError(RuntimeError):
    """Raised when a summary that should be small exceeds its row limit."""


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``, which goes when the application ends.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _scratch_lock:
        if (context, checkpoint_dir) not in _scratch_roots:
            if checkpoint_dir:
                context.setCheckpointDir(checkpoint_dir)
            elif context.getCheckpointDir() is None:
                if context.master.split("[")[0] not in ("local", "local-cluster"):
                    raise RuntimeError(
                        f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                    )
                context.setCheckpointDir(tempfile.mkdtemp(prefix="snagmill-"))
            root = f"{context.getCheckpointDir()}/scratch-{uuid.uuid4().hex}"
            FileSystem(spark, root).make_temporary_folder(root)
            _scratch_roots[context, checkpoint_dir] = root
        return _scratch_roots[context, checkpoint_dir]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the shared scratch directory."""
    path = f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scoped_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this context on exit. Write or collect results before exiting."""
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            FileSystem(spark, path).remove(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and persist the result as a scratch Parquet table.

    Subsequent reads benefit from column pruning and accurate size statistics, and tolerate executor loss.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_and_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn``, then clean up its intermediate scratch tables and shuffle files."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        materialized = _write_and_reload(build_fn(), path)
    # Spark deletes shuffle files only once their plans have been garbage-collected.
    spark._jvm.System.gc()
    return materialized


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark can delete unused shuffle files; throttled to limit the cost in tight loops."""
    global _last_sweep
    if time.monotonic() - _last_sweep > _CLEANUP_INTERVAL_SECONDS:
        _last_sweep = time.monotonic()
        spark._jvm.System.gc()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with a reliable checkpoint, preserving partitions. Prefer this in loops."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def estimate_task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a task count that uses every core and keeps each task near or below ``rows_per_task`` rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def repartition_deterministically(
    rows: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Repartition and sort within partitions by ``key``, so that random sampling in training depends only on the seed."""
    return checkpoint(
        rows.repartition(max(1, num_partitions), key).sortWithinPartitions(key)
    )


def repartition_for_training(rows: DataFrame, key: str, row_count: int) -> DataFrame:
    """Apply `repartition_deterministically` with a partition count suited to ``row_count`` narrow rows.

    Every partition sends statistics on every iteration, so small inputs get few partitions.
    """
    return repartition_deterministically(
        rows,
        key,
        max(math.ceil(row_count / 500_000), min(8, 1 + math.ceil(row_count / 2_000))),
    )


def get_driver_memory(spark: SparkSession) -> int:
    """Return the driver's maximum heap size in bytes. In local mode, tasks share this heap."""
    return spark._jvm.Runtime.getRuntime().maxMemory()


def get_size_setting(spark: SparkSession, name: str) -> int:
    """Parse a Spark size setting such as '10MB' into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def _input_files(rows: DataFrame) -> Sequence[str]:
    """Return ``rows.inputFiles()`` without copying up to a million paths out of the JVM one by one."""
    return rows._jdf.inputFiles()


def input_fits_within(rows: DataFrame, max_bytes: int) -> bool:
    """Return whether ``rows`` is read from files whose total size is at most ``max_bytes``."""
    uris = _input_files(rows)
    sizes = (
        FileSystem(rows.sparkSession, path).size(path) for path in map(unquote, uris)
    )
    return len(uris) > 0 and all(total <= max_bytes for total in accumulate(sizes))


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a table with few input files across all cores before expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if 0 < len(_input_files(rows)) < num_cores / 2
        else rows
    )


def collect_summary(rows: DataFrame, limit: int = SUMMARY_ROWS) -> list[dict[str, Any]]:
    """Collect an aggregate as dictionaries, raising rather than truncating if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise TooManyRowsError(f"more than {limit} rows of ({', '.join(rows.columns)})")
    return [row.asDict(recursive=True) for row in collected]


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a local relation from a few in-memory rows, so that the optimiser knows its exact size."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows))
    if not columns:
        return spark.createDataFrame([], struct_type).limit(0)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], struct_type.names),
        struct_type,
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], width: int = 8
) -> list[Any]:
    """Run independent Spark actions on up to ``width`` threads and return their results in submission order."""
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
