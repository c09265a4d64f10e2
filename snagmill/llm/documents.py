"""DataFrame helpers shared by the operators: document keys and size-bounded frequency tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmill.operators.joins import top_n_per_key


def document_key(id_column: str, text_column: str) -> Column:
    """Return a composite key of id and text hash, which identifies a document even if ids are null or duplicated."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    ).alias("key")


def select_rows_by_key(
    docs: DataFrame, keys: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one full row of ``docs`` for each `document_key` in the ``key`` column of ``keys``.

    Ties between rows with the same id and text are broken by a hash of the other columns, so reruns keep the same row.
    """
    keyed = docs.select(
        document_key(id_column, text_column), F.struct("*").alias("row")
    )
    with_tiebreaker = keyed.withColumn(
        "rest", F.xxhash64(F.to_json(F.col("row").dropFields(text_column)))
    )
    return (
        top_n_per_key(with_tiebreaker, ["key"], ["rest"])
        .join(keys.select("key"), "key", "left_semi")
        .select("row.*")
    )


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the rows whose positive ``count`` meets the lowest threshold that selects at most ``limit`` rows.

    The threshold comes from a log-scale histogram with 16 buckets per doubling, so no task has to rank all rows.
    """
    bucket = F.expr("int(16 * log2(count))")
    total_rows, min_bucket = 0, 16 * 64
    for bucket_id, row_count in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if (total_rows := total_rows + row_count) > limit:
            break
        min_bucket = bucket_id
    return counts.filter(bucket >= min_bucket).toArrow()
