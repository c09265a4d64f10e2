"""CSV options and readers for lossless round trips.

Quotes are escaped by doubling, and leading/trailing whitespace and line breaks are preserved. Null
is written as an empty field and the empty string as a pair of quotes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RAW_RECORD_COLUMN = "raw_record"

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
WRITE_OPTIONS = {**_DIALECT, "timestampFormat": TIMESTAMP_FORMAT}
# Spark reads any field equal to nullValue as null, even a quoted one. Use a random sentinel that
# won't occur in the data, so that only missing fields become null.
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "nullValue": uuid.uuid4().hex,
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV with a header row. Unparseable fields become null; a header mismatch is an error."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def read_csv_with_rejects(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV like `read_csv`, capturing malformed records in ``raw_record`` (null for valid ones)."""
    reader = spark.read.schema(f"{schema}, {RAW_RECORD_COLUMN} string").options(
        **READ_OPTIONS
    )
    return reader.csv(
        path, mode="PERMISSIVE", columnNameOfCorruptRecord=RAW_RECORD_COLUMN
    )
