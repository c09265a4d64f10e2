import math

import pytest

from snagmill.learning import tfidf
from snagmill.runtime import create_local_table
from tests.helpers import get_executed_plan

SCHEMA = "category string, terms array<string>"


def test_term_stats_are_computed_without_explode(spark):
    rows = [
        ("a", ["tap", "tap", "leak"]),
        ("a", []),
        ("b", None),
        ("b", ["tap", "lamp"]),
        ("b", ["leak"]),
    ]
    term_stats_df = tfidf.compute_term_stats(create_local_table(spark, rows, SCHEMA))
    idf = pytest.approx(math.log(5 / 3) + 1)
    assert sorted(map(tuple, term_stats_df.collect())) == [
        ("leak", 0, 2, 2, idf),
        ("tap", 1, 2, 3, idf),
    ]
    assert "Generate" not in get_executed_plan(term_stats_df)
