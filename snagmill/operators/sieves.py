"""Bloom filters (Bloom 1970) over key hashes, used to avoid shuffling most rows of a wide table.

The bitmap is bounded in size, so it can be broadcast. False positives only send more rows to the exact check.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmill.runtime import get_size_setting, materialize, input_fits_within

BITMAP_LONGS = 1 << 20


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` is read from files that fit within Spark's auto-broadcast threshold."""
    return input_fits_within(
        rows,
        get_size_setting(rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"),
    )


def with_membership_flags(
    rows: DataFrame, key: str, hashes_df: DataFrame, conditions: Mapping[str, str]
) -> DataFrame:
    """Add a Bloom filter membership flag for each name in ``conditions``, without shuffling ``rows``.

    ``hashes_df`` holds the xxhash64 of each key in its ``hash`` column. A flag is true for every key whose row
    in ``hashes_df`` satisfies the flag's SQL condition, plus a few false positives caused by bit collisions.
    """

    def word_index(hash_expr: str) -> str:
        return f"int(pmod(shiftright({hash_expr}, 6), {BITMAP_LONGS}))"

    bit_exprs = [
        f"bit_or(IF({cond}, shiftleft(1L, int(hash & 63)), 0L)) AS {name}"
        for name, cond in conditions.items()
    ]
    matching_df = hashes_df.filter(
        " OR ".join(f"({cond})" for cond in conditions.values())
    )
    bitmap_df = materialize(
        matching_df.groupBy(F.expr(word_index("hash")).alias("_word")).agg(
            *map(F.expr, bit_exprs)
        )
    )
    joined_df = rows.withColumn("_word", F.expr(word_index(f"xxhash64({key})"))).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    flag_exprs = [
        f"getbit(nvl({name}, 0L), int(xxhash64({key}) & 63)) = 1 AS {name}"
        for name in conditions
    ]
    return joined_df.selectExpr(*rows.columns, *flag_exprs)
