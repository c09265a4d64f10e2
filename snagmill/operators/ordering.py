"""Exact global ordering operations that avoid moving the whole table to a single partition."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from snagmill.functions.expressions import uniform
from snagmill.functions.times import MICROS_PER_DAY
from snagmill.runtime import (
    collect_summary,
    run_concurrently,
    materialize,
    estimate_task_count,
)

SortOrder = Sequence["str | Column"]

# monotonically_increasing_id() stores the row number in the lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33
_TOP_K_ROWS = 10_000
_CALENDAR_DAYS = 4_000_000


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int

    def slice_rows(self, max_rows: int = 1_000_000) -> int:
        """Return a size for slices of consecutive rows that keeps every core busy and fits in one task."""
        return max(
            1,
            math.ceil(
                self.total
                / estimate_task_count(self.rows.sparkSession, self.total, max_rows)
            ),
        )


class SortedPrefix(NamedTuple):
    """The first ``size`` of ``total`` sorted rows; ``holds`` is a predicate matching exactly those rows."""

    holds: Column
    size: int
    total: int


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str = "position", start: int = 0
) -> NumberedRows:
    """Add consecutive global row numbers. ``order_by`` must define a total order with no ties.

    The rows are range-partitioned, sorted and materialized once. Each row number is the row's index
    within its partition plus the row count of all preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id())
    )
    with_partition_id = materialized_df.withColumn(
        "_partition", F.shiftright("_serial", _ROW_BITS)
    )
    offset_expr = "sum(count) OVER (ORDER BY _partition) - count AS _offset"
    offsets_df = materialize(
        with_partition_id.groupBy("_partition")
        .count()
        .selectExpr("_partition", offset_expr)
    )
    row_number = F.expr(f"{start} + _offset + (_serial & {(1 << _ROW_BITS) - 1})")
    numbered_df = with_partition_id.join(
        F.broadcast(offsets_df), "_partition"
    ).withColumn(output_col, row_number)
    return NumberedRows(
        numbered_df.drop("_serial", "_partition", "_offset"), materialized_df.count()
    )


def top_k(df: DataFrame, order_by: SortOrder, k: int, rank_col: str) -> DataFrame:
    """Return the first ``k`` rows with a 1-based ``rank_col``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def sample_rows(
    df: DataFrame, key: str, size: int, total: int, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample of up to ``size`` of ``total`` rows, numbered from 1 in ``ticket``.

    A hash-based prefilter drops nearly all rows, so few reach the final ranking.
    """
    uniform_expr = uniform(key, seed)
    return top_k(
        df.filter(f"{uniform_expr} * {total} < {2 * size + 100}"),
        [F.expr(uniform_expr), key],
        size,
        "ticket",
    )


def with_preceding_aggregates(
    df: DataFrame,
    key: str,
    position_col: str,
    slice_rows: int,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each column in ``aggregates`` with its sum, maximum or minimum over the key's preceding rows.

    Each window covers a single slice of positions. Earlier slices are pre-aggregated into one carry-over
    row, so even a hot key is spread across tasks.
    """
    sliced_df = df.withColumn("_slice", F.expr(f"{position_col} div {slice_rows}"))

    def aggregate_preceding(
        input_df: DataFrame, partition_by: Sequence[str], order_by: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumns(
            {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}
        )

    per_slice = sliced_df.groupBy(key, "_slice").agg(
        *[agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
    )
    with_carry = sliced_df.unionByName(
        aggregate_preceding(per_slice, [key], "_slice"), allowMissingColumns=True
    )
    return (
        aggregate_preceding(with_carry, [key, "_slice"], position_col)
        .filter(f"{position_col} IS NOT NULL")
        .drop("_slice")
    )


def exact_quantiles(
    df: DataFrame, value_col: str, key: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute exact, linearly interpolated quantiles; each is None if there are no values.

    The unique ``key`` breaks ties, which spreads equal values across partitions.
    """
    ranked_df, total = add_row_numbers(
        df.select(value_col, key).dropna(), [value_col, key]
    )
    if total == 0:
        return [None] * len(probabilities)
    ranks = [p * (total - 1) for p in probabilities]
    positions = sorted(
        {round_fn(rank) for rank in ranks for round_fn in (math.floor, math.ceil)}
    )
    selected_df = ranked_df.filter(f"position IN ({', '.join(map(str, positions))})")
    value_by_position = dict(selected_df.select("position", value_col).collect())
    lower_values = [value_by_position[math.floor(rank)] for rank in ranks]
    return [
        low + (value_by_position[math.ceil(rank)] - low) * (rank % 1)
        for rank, low in zip(ranks, lower_values)
    ]


def find_time_prefixes(
    df: DataFrame, time_col: str, key: str, fractions: Sequence[float]
) -> list[SortedPrefix]:
    """For each fraction, find the first ``floor(n * fraction)`` rows ordered by time, then by the unique ``key``."""
    size_fns = [
        lambda total, fraction=fraction: math.floor(total * fraction)
        for fraction in fractions
    ]
    return _find_prefixes(df, f"unix_micros({time_col})", MICROS_PER_DAY, key, size_fns)


def sample_exact_fraction(
    df: DataFrame,
    key: str,
    fraction: float,
    seed: int,
    rounding: Callable[[float], int] = round,
) -> SortedPrefix:
    """Select a uniform sample of ``n * fraction`` rows, determined only by the unique keys and the seed."""
    return _find_prefixes(
        df,
        f"xxhash64({seed}, {key})",
        1 << 52,
        key,
        [lambda total: rounding(total * fraction)],
    )[0]


def _find_prefixes(
    df: DataFrame,
    sort_expr: str,
    bucket_width: int,
    key: str,
    size_fns: Sequence[Callable[[int], int]],
) -> list[SortedPrefix]:
    """Find prefix boundaries from a histogram of ``sort_expr``, sorting only the buckets that contain one."""
    bucketed_df = df.selectExpr(
        f"{sort_expr} AS measure",
        f"{key} AS key",
        f"{sort_expr} div {bucket_width} AS bucket",
    )
    bucket_counts = collect_summary(
        bucketed_df.groupBy("bucket").count(), _CALENDAR_DAYS
    )
    histogram = sorted((row["bucket"], row["count"]) for row in bucket_counts)
    total = sum(count for _, count in histogram)

    def find_prefix(size: int) -> SortedPrefix:
        if size == 0:
            return SortedPrefix(F.lit(False), 0, total)
        offset = size - 1
        for bucket, count in histogram:
            if offset < count:
                break
            offset -= count
        boundary = _get_row_at(
            bucketed_df.filter(f"bucket = {bucket}"), ["measure", "key"], offset, count
        )
        sort_value = F.expr(sort_expr)
        predicate = (sort_value < boundary.measure) | (
            (sort_value == boundary.measure) & (F.col(key) <= boundary.key)
        )
        return SortedPrefix(predicate, size, total)

    return run_concurrently(
        df.sparkSession, *[partial(find_prefix, size_fn(total)) for size_fn in size_fns]
    )


def _get_row_at(
    df: DataFrame, order_by: SortOrder, position: int, row_count: int
) -> Row:
    if row_count <= _TOP_K_ROWS:
        return df.orderBy(*order_by).offset(position).first()
    return add_row_numbers(df, order_by).rows.filter(f"position = {position}").first()
