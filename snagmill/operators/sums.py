"""Distributed matrix aggregation: each task computes a partial sum, and Spark adds them element-wise."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Shape = tuple[int, ...]

# Matrices with more cells than this are shuffled in chunks of this size instead of one row per cell.
_CELLS_PER_CHUNK = 1 << 15


def sum_batch_matrices(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], shape: Shape
) -> np.ndarray:
    """Sum the matrices that ``batch_fn`` returns for each Arrow batch, in one pass without repartitioning ``df``."""
    return sum_partition_matrices(
        df, lambda batches: sum(map(batch_fn, batches), np.zeros(shape)), shape
    )


def sum_partition_matrices(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: Shape,
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's non-empty batches and sum the results, shuffling only those results."""
    if math.prod(shape) > _CELLS_PER_CHUNK:
        return _sum_in_chunks(df, partition_fn, shape)

    def emit_nonzero_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = partition_fn(filter(len, batches)).astype(float).ravel()
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_sum),
                "value": partial_sum[partial_sum != 0],
            }
        )

    cells = (
        df.mapInArrow(emit_nonzero_cells, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    matrix = np.zeros(shape)
    matrix.ravel()[cells[0].to_numpy()] = cells[1].to_numpy()
    return matrix


def _sum_in_chunks(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: Shape,
) -> np.ndarray:
    """Sum chunks in partition order, so floating-point rounding is deterministic for a given partitioning."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = partition_fn(filter(len, batches)).astype(float).ravel()
        for start in range(0, len(partial_sum), _CELLS_PER_CHUNK):
            if (chunk := partial_sum[start : start + _CELLS_PER_CHUNK]).any():
                yield pa.record_batch({"start": [start], "run": [chunk.tobytes()]})

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = sum((np.frombuffer(chunk.as_py()) for chunk in batch["run"]), total)
        yield pa.record_batch({"start": batch["start"][:1], "run": [total.tobytes()]})

    schema = "start bigint, run binary"
    chunks_df = df.mapInArrow(split_into_chunks, schema).withColumn(
        "task", F.spark_partition_id()
    )
    sums_df = (
        chunks_df.repartition("start")
        .sortWithinPartitions("start", "task")
        .groupBy("start")
        .applyInArrow(sum_chunks, schema)
    )
    matrix = np.zeros(shape)
    for start, chunk in sums_df.collect():
        matrix.ravel()[start : start + _CELLS_PER_CHUNK] = np.frombuffer(chunk)
    return matrix
