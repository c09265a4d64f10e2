import csv
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from snagmill.plans.inputs import Inputs
from snagmill.preparation import exchange
from snagmill.runtime import create_local_table
from snagmill.sources import csv_files
from snagmill.sources.store import Store
from tests.helpers import assert_same_rows


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # The garbled strings are synthetic test data.
    rng = random.Random(0)
    fragments = [
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "é",
        "🚰",
        "\0",
        "\N{BYTE ORDER MARK}",
    ]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3000)),
    ]
    schema = "first string, n int, last string"
    df = create_local_table(
        spark, zip(texts, range(len(texts)), reversed(texts)), schema
    )
    assert_same_rows(
        csv_files.read_csv(spark, Store(spark, tmp_path).write_csv("t", df), schema), df
    )


def test_malformed_records_are_quarantined_with_raw_text(spark, rough, tmp_path):
    # The invalid hour values are synthetic test data.
    corrupted_hour = F.expr("IF(hour = 9, 'nine', string(hour))")
    corrupted_df = (
        Inputs(spark, rough).table("complaints_raw").withColumn("hour", corrupted_hour)
    )
    store = Store(spark, tmp_path)
    malformed = (
        exchange.round_trip_csv(store, corrupted_df).where("malformed").collect()
    )
    quarantined = store.read(exchange.MALFORMED_RECORDS_PATH).collect()
    assert (
        len(malformed)
        == len(quarantined)
        == corrupted_df.where("hour = 'nine'").count()
        > 0
    )
    assert all(row.complaint_id and row.category is None for row in malformed)
    assert all(",nine," in row.raw_record for row in quarantined)
