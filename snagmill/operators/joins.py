"""Joins and row selection that are robust to key skew."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmill.functions.expressions import sql_text, uniform
from snagmill.runtime import get_size_setting, input_fits_within

MAX_INLINED_KEYS = 100
TILE_ROWS = 1_000

_MAX_HOT_KEYS = 100
_SAMPLE_FRACTION = 0.02
_MAX_TILED_KEYS = 10_000
_SAMPLES_PER_TILE = 20


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Equi-join a possibly skewed fact table to a dimension table that grows with the data.

    Spark broadcasts the dimension while it is known to be small. Beyond that, adaptive query execution
    (AQE) splits skewed partitions, but only if both sides come directly from a shuffle, which is not
    the case for a dimension just grouped by the same key. Adding the key's hash to the join keys
    forces a separate shuffle on each side.

    ``hot_in`` is a materialized table with the same keys as ``fact_df``, sampled to detect hot keys.
    Those keys are salted, which does not rely on AQE.
    """
    fact_types = dict(fact_df.dtypes)
    dim_types = dict(dim_df.dtypes)
    mismatched_cols = [name for name in on if fact_types[name] != dim_types[name]]
    if mismatched_cols:
        raise TypeError(f"join columns differ in type: {', '.join(mismatched_cols)}")
    fact_hash = dim_hash = key_hash = f"xxhash64({', '.join(on)})"
    if hot_in is not None and (
        salt_counts := _estimate_hot_key_salts(hot_in, key_hash)
    ):
        num_salts = f"nvl(map({', '.join(f'{key}L, {count}' for key, count in salt_counts.items())})[{key_hash}], 1)"
        fact_hash = f"{key_hash} ^ (spark_partition_id() % {num_salts})"
        dim_hash = f"explode(transform(sequence(0, {num_salts} - 1), salt -> {key_hash} ^ salt))"
    left = fact_df.withColumn("_key_hash", F.expr(fact_hash))
    right = dim_df.withColumn("_key_hash", F.expr(dim_hash))
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def _estimate_hot_key_salts(df: DataFrame, key_hash: str) -> dict[int, int]:
    """Estimate from a sample how many salts each hot key needs to avoid an oversized partition."""
    spark = df.sparkSession
    if input_fits_within(
        df, get_size_setting(spark, "spark.sql.autoBroadcastJoinThreshold")
    ):
        return {}
    counts_df = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .selectExpr(f"{key_hash} AS key")
        .rollup("key")
        .count()
    )
    top_counts = dict(counts_df.orderBy(F.desc("count"), "key").take(_MAX_HOT_KEYS + 1))
    partition_rows = top_counts.pop(None, 1) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return {
        key: math.ceil(8 * count / partition_rows)
        for key, count in top_counts.items()
        if 2 * count > partition_rows
    }


def with_mapped_value(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    value_col: str,
    max_inlined: int = MAX_INLINED_KEYS,
) -> DataFrame:
    """Add the integer ``value_col`` from the aggregate ``lookup_df``, matched on the string column ``key``.

    Spark estimates an aggregate of a large table to be large and would shuffle ``df`` to join it, so the
    size is checked first: up to ``max_inlined`` entries are inlined as a map literal, and more are joined.
    """
    entries = lookup_df.select(key, value_col).dropna().take(max_inlined + 1)
    if len(entries) > max_inlined:
        return join_dimension(df, lookup_df, [key], hot_in=df)
    map_args = ", ".join(f"{sql_text(k)}, {v}" for k, v in entries)
    return df.withColumn(
        value_col,
        F.expr(
            f"CAST(map({map_args}) AS map<string, {dict(lookup_df.dtypes)[value_col]}>)[{key}]"
        ),
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    tile_rows: int = TILE_ROWS,
    isolate_hot_keys: bool = False,
) -> DataFrame:
    """Run a many-to-many equi-join that spreads each hot key across multiple tasks.

    Adaptive query execution detects skew from input sizes, so it misses keys whose join output explodes.
    The left rows of hot keys are therefore salted into tiles, and the right rows are replicated per tile.
    Hot keys are detected by sampling, which affects load balancing but never the result.

    With ``isolate_hot_keys``, hot keys are joined separately, at the cost of a second scan of both sides. The
    remaining rows are shuffled unsalted, so sides that read the same columns of a table can reuse one shuffle.
    """
    fraction = min(1.0, _SAMPLES_PER_TILE / tile_rows)
    sample_df = left.filter(f"{uniform(left_id)} < {fraction}")
    tile_counts = sample_df.groupBy(key).agg(
        F.expr(f"int(ceil(count(*) / {fraction * tile_rows})) AS _tiles")
    )
    hot_keys = (
        tile_counts.filter("_tiles > 1")
        .orderBy(F.desc("_tiles"), key)
        .limit(_MAX_TILED_KEYS)
        .toArrow()
    )
    if hot_keys.num_rows == 0:
        return left.hint("merge").join(right, key)
    hot_keys_df = F.broadcast(
        left.sparkSession.createDataFrame(hot_keys, tile_counts.schema)
    )
    how = "inner" if isolate_hot_keys else "left"
    salted_df = left.join(hot_keys_df, key, how).withColumn(
        "_tile", F.expr(f"pmod(hash({left_id}), nvl(_tiles, 1))")
    )
    replicated_df = right.join(hot_keys_df, key, how).withColumn(
        "_tile", F.expr("explode(sequence(0, nvl(_tiles, 1) - 1))")
    )
    tiled_df = (
        salted_df.drop("_tiles")
        .hint("merge")
        .join(replicated_df.drop("_tiles"), [key, "_tile"])
        .drop("_tile")
    )
    if not isolate_hot_keys:
        return tiled_df
    left, right = (side.join(hot_keys_df, key, "left_anti") for side in (left, right))
    return left.hint("merge").join(right, key).unionByName(tiled_df)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key by the SQL ``order_by``, optionally with a 1-based ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows of a hot key.
    """
    rank_name = rank_col or "_rank"
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    ranked_df = df.withColumn(rank_name, F.expr(f"row_number() OVER ({window})"))
    return ranked_df.filter(f"{rank_name} <= {n}").drop("_rank")


def mode_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each key's mode as ``output_col`` (smallest value on ties) and its row count as ``reports``."""
    counts_df = df.groupBy(*keys, value_col).count()
    return counts_df.groupBy(*keys).agg(
        F.expr(f"min_by({value_col}, struct(-count, {value_col}))").alias(output_col),
        F.sum("count").alias("reports"),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
