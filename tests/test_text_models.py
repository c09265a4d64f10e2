import numpy as np
import pandas as pd
import pytest
from snagmill.learning.tfidf import with_terms
from snagmill.plans import text
from snagmill.runtime import create_local_table
from tests import brute_force
from tests.helpers import read_rows


def make_documents_df(spark, rows):
    schema = "complaint_id string, evaluation_fold int, category string, complaint_clean string"
    return with_terms(
        create_local_table(
            spark, [(f"R{n:03d}", *row) for n, row in enumerate(rows)], schema
        ),
        ["the"],
    )


@pytest.fixture(scope="module")
def noisy_examples(spark):
    rng = np.random.default_rng(3)
    features = (rng.random((600, 12)) < 0.3) * rng.uniform(0.05, 0.6, (600, 12))
    labels = np.where(
        rng.random(600) < 0.15,
        rng.integers(3, size=600),
        (features[:, :2] > 0).sum(axis=1),
    )
    rows = [
        (n, labels[n], np.flatnonzero(row), row[row > 0])
        for n, row in enumerate(features)
    ]
    return (
        create_local_table(
            spark,
            rows,
            "id bigint, label bigint, indices array<int>, weights array<double>",
        ),
        features,
        labels,
    )


def test_bootstrap_interval_matches_row_resampling(spark, small):
    reports = pd.DataFrame(read_rows(small, "live_complaints"))
    label_codes = pd.factorize(
        pd.concat([reports.category, reports.predicted_category])
    )[0].reshape(2, -1)
    resamples = np.random.default_rng(0).integers(
        len(reports), size=(4000, len(reports))
    )
    low, high = np.quantile(
        [brute_force.macro_f1(*label_codes[:, indices]) for indices in resamples],
        [0.025, 0.975],
    )
    interval = text.bootstrap_macro_f1(spark, small).first()
    assert interval == text.bootstrap_macro_f1(spark, small).first()
    assert (interval.reports, interval.macro_f1) == (
        len(reports),
        pytest.approx(brute_force.macro_f1(*label_codes)),
    )
    assert (interval.ci_low, interval.ci_high) == pytest.approx(
        (low, high), abs=0.15 * (high - low)
    )
