"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmill.runtime import create_local_table

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ze".split()

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "id key row size count score sentence spans masked digest serial kept keep_id length offset ids piece salt "
    "ticket target copies block first n_tokens fingerprint toxic payload"
).split()


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words_of(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def to_int64(value: int) -> int:
    """Return the low 64 bits as a signed integer."""
    return (value + 2**63) % 2**64 - 2**63


def xxhash64(*values: int | str, seed: int | None = None) -> int:
    """Reproduce Spark's ``xxhash64`` for strings and 64-bit integers, hashing the 32-bit ``seed`` first if given."""
    encoded_values = [
        (
            value.encode()
            if isinstance(value, str)
            else (value % 2**64).to_bytes(8, "little")
        )
        for value in values
    ]
    state = 42
    for chunk in (
        encoded_values
        if seed is None
        else [seed.to_bytes(4, "little"), *encoded_values]
    ):
        state = xxhash.xxh64_intdigest(chunk, state)
    return to_int64(state)


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        + rng.choice([""] * 9 + ["."])
        for _ in range(count)
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding extra columns to expose column name collisions in the operators."""
    extra_columns = [
        F.lit("extra").alias(name) for name in (*COLLIDING_COLUMN_NAMES, "a.b c")
    ]
    return (
        create_local_table(spark, rows, schema).coalesce(3).select("*", *extra_columns)
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
