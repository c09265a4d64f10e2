"""Mix sources to target weights by systematic sampling (Madow 1949), using only DataFrame operations.

Within a source, a cumulative sum of the documents' expected copy counts, shifted by one random offset,
gives each document an interval. A document is emitted once for every integer in its interval, so its
copy count is its expectation rounded up or down. Documents are ordered by size, which keeps a source's
sampled word count within one longest document of its target.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snagmill.functions.expressions import uniform
from snagmill.llm.texts import WORD_PATTERN
from snagmill.operators.joins import join_dimension, union_all
from snagmill.operators.ordering import add_row_numbers
from snagmill.runtime import materialize_and_cleanup, materialize

# Prefix sums are exact decimals, so they don't depend on the order in which tasks add them up.
_COPIES_TYPE = "decimal(20, 14)"
_POSITION_TYPE = "decimal(32, 14)"
_CELL_KEY = ["source", "size", "salt"]


class SourceMix(NamedTuple):
    """``plan`` has every input ``row`` as a struct, with its id, size, source_size, target and copies."""

    plan: DataFrame

    @property
    def documents(self) -> DataFrame:
        """The mixed corpus: each row, with all its columns, repeated as many times as it was sampled."""
        return self.plan.select(
            F.explode(F.array_repeat("row", F.col("copies"))).alias("row")
        ).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_repeats: float = 2,
    seed: int = 0,
    salts: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    cell_rows: int = 100_000,
) -> SourceMix:
    """Sample ``scale`` times the corpus's word count, allocated to sources by the (source, weight) rows.

    Each target is capped at ``max_repeats`` times its source's word count; the excess is redistributed to the
    other sources by weight. Null is a valid source, sources without a positive weight are not sampled, and
    duplicate weight rows are summed. Null and blank texts have size 0 and are sampled at their source's rate,
    which is 0 if the whole source has no words. Duplicate rows and null ids are sampled like any other row,
    texts are never truncated, empty input gives empty output, and all columns are preserved regardless of
    their names.

    The result depends only on the rows, ``seed`` and ``salts``: the number of salt buckets (cells) per source
    and size, which keeps a single task from having to sort all such documents. A cell that still exceeds
    ``cell_rows``, for example because of a heavily duplicated row, is ordered with a distributed sort.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("id"),
        _null_safe_key(source_column),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size"),
        F.xxhash64(F.lit(seed), id_column, text_column).alias("ticket"),
    ).withColumn("salt", F.pmod("ticket", F.lit(salts)))

    def compute_cell_offsets() -> DataFrame:
        cells = materialize(rows.groupBy(*_CELL_KEY).count())
        sources = _compute_source_targets(cells, weights, scale, max_repeats)
        rates = sources.withColumn(
            "expected",
            F.expr(f"CAST(nvl(try_divide(target, source_size), 0) AS {_COPIES_TYPE})"),
        )
        return _assign_cell_offsets(
            join_dimension(cells, rates, ["source"]).withColumn(
                "stretch", _expected_copies("count")
            ),
            seed,
        )

    cell_offsets = materialize_and_cleanup(docs.sparkSession, compute_cell_offsets)
    interval_dfs = []
    if not (skewed_cells := cell_offsets.filter(F.col("count") > cell_rows)).isEmpty():
        skewed_cells = materialize(skewed_cells)
        interval_dfs.append(
            _interval_ends_by_range_sort(
                join_dimension(rows, skewed_cells, _CELL_KEY, "inner")
            )
        )
        rows = join_dimension(rows, skewed_cells, _CELL_KEY, "left_anti")
    running_window = (
        Window.partitionBy(*_CELL_KEY)
        .orderBy("ticket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    interval_dfs.append(
        rows.join(cell_offsets, _CELL_KEY, "left").withColumn(
            "end", F.col("start") + F.sum("expected").over(running_window)
        )
    )
    copies_expr = "int(floor(end) - floor(end - expected)) AS copies"
    return SourceMix(
        union_all(
            df.selectExpr("row", "id", "size", "source_size", "target", copies_expr)
            for df in interval_dfs
        )
    )


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return (source, weight) rows that repeat ``cycle`` over the sources in code-point order, nulls last."""
    sources = materialize(docs.select(F.col(source_column).alias("source")).distinct())
    ranked = add_row_numbers(sources, [F.asc_nulls_last("source")]).rows
    return ranked.select(
        "source",
        F.lit(list(cycle))[(F.col("position") % len(cycle)).cast("int")].alias(
            "weight"
        ),
    )


def _expected_copies(row_count_expr: str) -> Column:
    """Return the total expected copies for ``row_count_expr`` rows of a cell."""
    return F.expr(
        f"CAST(CAST({row_count_expr} AS decimal(14, 0)) * expected AS {_POSITION_TYPE})"
    )


def _interval_ends_by_range_sort(skewed_rows: DataFrame) -> DataFrame:
    """Compute interval ends for cells too large for a window. A unique id lets the sort spread duplicate rows."""
    with_ids = materialize(
        skewed_rows.withColumn("serial", F.monotonically_increasing_id())
    )
    numbered = add_row_numbers(with_ids, [*_CELL_KEY, "ticket", "serial"]).rows
    first_positions = materialize(
        numbered.groupBy(*_CELL_KEY).agg(F.min("position").alias("first"))
    )
    return join_dimension(numbered, first_positions, _CELL_KEY).withColumn(
        "end", F.col("start") + _expected_copies("position - first + 1")
    )


def _null_safe_key(source_column: str) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return (
        F.struct(F.col(source_column).cast("string").alias("name"))
        .cast("struct<name: string>")
        .alias("source")
    )


def _compute_source_targets(
    cells: DataFrame, weights: DataFrame, scale: float, max_repeats: float
) -> DataFrame:
    """Return each source's size and target word count: its weight times a common multiplier, up to its cap."""
    sizes = cells.groupBy("source").agg(F.expr("sum(size * count) AS source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(_null_safe_key("source"))
        .agg(F.expr("double(sum(weight)) AS weight"))
    )
    cap = F.col("source_size") * float(max_repeats)
    sources = materialize(
        sizes.join(positive_weights, "source", "left")
        .fillna(0.0, "weight")
        .withColumn("cap", cap)
    )

    # Water-filling: redistributing the excess of capped sources raises the multiplier. Repeat until no more are capped.
    multiplier, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("cap") <= F.col("weight") * multiplier
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        multiplier = max(
            multiplier, (scale * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped
    return sources.select(
        "source",
        "source_size",
        F.least("cap", F.col("weight") * multiplier).alias("target"),
    )


def _assign_cell_offsets(cells: DataFrame, seed: int) -> DataFrame:
    """Compute each cell's interval start: the source's random offset plus all smaller sizes and earlier salts."""
    size_totals = cells.groupBy("source", "size").agg(F.sum("stretch").alias("stretch"))

    def exclusive_prefix_sum(partition_by: Sequence[str], order_by: str) -> Column:
        preceding = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("stretch").over(preceding), F.lit(0)).cast(
            _POSITION_TYPE
        )

    size_offsets = size_totals.select(
        "source", "size", exclusive_prefix_sum(["source"], "size").alias("smaller")
    )
    random_offset = F.expr(f"CAST({uniform('source', seed)} AS {_COPIES_TYPE})")
    start = (
        random_offset
        + F.col("smaller")
        + exclusive_prefix_sum(["source", "size"], "salt")
    )
    return cells.join(size_offsets, ["source", "size"]).select(
        *_CELL_KEY, "count", "source_size", "target", "expected", start.alias("start")
    )
