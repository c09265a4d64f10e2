"""All posts in these tests, including their names, numbers and addresses, are synthetic."""

import hashlib
import json
from dataclasses import replace

import pytest

from snagmill.live import submissions
from snagmill.plans import live
from snagmill.plans.inputs import DEFAULT_POLICY
from snagmill.sources.store import Store
from tests.helpers import (
    make_arrow_table,
    to_indexed_pandas,
    assert_same_rows,
    at,
    run_named_query,
)
from tests.rough_tables import VALID_POST

VALID_POST_JSON = json.dumps(VALID_POST)


def screened(spark, bodies, policy=DEFAULT_POLICY):
    rows = [
        {
            "request_id": n,
            "received_at": at(60 * n),
            "content_type": "application/json",
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]
    return submissions.validate_requests(
        spark.createDataFrame(make_arrow_table("submission_requests", rows)), policy
    )


def test_body_must_be_a_single_valid_json_object(spark):
    invalid_bodies = [
        VALID_POST_JSON + " x",
        VALID_POST_JSON + "]",
        f"{VALID_POST_JSON},{VALID_POST_JSON}",
        f"[{VALID_POST_JSON}]",
        "null",
        "",
    ]
    invalid_bodies += [VALID_POST_JSON.replace('"', "'"), VALID_POST_JSON[:-1] + ",}"]
    valid_edge_cases = [
        f" \n{VALID_POST_JSON} ",
        '{"title": 5, "_seal": [1], ' + VALID_POST_JSON[1:],
    ]
    verdicts = to_indexed_pandas(
        screened(spark, invalid_bodies + valid_edge_cases).select(
            "request_id", "verdict"
        ),
        "request_id",
    ).verdict
    assert list(verdicts) == ["body"] * len(invalid_bodies) + ["accepted"] * len(
        valid_edge_cases
    )


def test_extreme_numbers_are_clamped_or_rejected_without_raising(spark):
    overrides = [
        {"duplicateCount": 1e300, "occupancy": 1e30},
        {"duplicateCount": True, "occupancy": "1e3"},
        {"rating": 1e30},
    ]
    accepted_df = submissions.accepted(
        screened(spark, [json.dumps(VALID_POST | override) for override in overrides])
    )
    triaged_df = (
        submissions.triage(accepted_df)
        .orderBy("request_id")
        .select("duplicate_count", "resolution_hours")
    )
    assert list(map(tuple, triaged_df.collect())) == [
        (99, pytest.approx(1.8e28)),
        (0, 4.2),
    ]


def test_redaction_hashes_alias_with_pepper_and_preserves_long_whitespace(spark):
    post = VALID_POST | {
        "anonymous": False,
        "reporterName": " Test PERSON ",
        "text": "roll" + " " * 1100 + "!",
    }
    policy = replace(DEFAULT_POLICY, pepper="another")
    row = submissions.redact(
        screened(spark, [json.dumps(post)], policy), policy.pepper
    ).first()
    assert row.reporter_alias_hash == hashlib.sha256(b"another:test person").hexdigest()
    assert row.complaint_text == post["text"]


def test_validation_writes_rejected_requests_and_verdict_counts(spark, rough, tmp_path):
    verdicts_df = live.screen_submissions(spark, rough, tmp_path)
    store = Store(spark, tmp_path)
    assert_same_rows(
        store.read(live.REJECTED_REQUESTS_PATH),
        verdicts_df.where("verdict != 'accepted'"),
    )
    assert (
        sum(store.read_document(live.VERDICT_COUNTS_PATH).values())
        == verdicts_df.count()
    )


def test_approximate_duplicate_pairs_have_high_recall(spark, small):
    exact = to_indexed_pandas(
        run_named_query("duplicate_report_pairs", small), ["left_id", "right_id"]
    )
    approximate = to_indexed_pandas(
        live.duplicate_pairs_approximate(spark, small), ["left_id", "right_id"]
    )
    assert approximate.equals(exact.loc[approximate.index]) and len(
        approximate
    ) >= 0.9 * len(exact)
    assert (approximate.jaccard == 1).sum() == (exact.jaccard == 1).sum()
