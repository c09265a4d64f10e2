"""Hand-computed checks of correlations, association rules and submissions. All rows and contact data are synthetic."""

import json
import math

import pytest
from snagmill.plans import live, mining, text
from tests.helpers import at, append_source_file
from tests.test_by_hand import MASTER_LOCATION, BASE_REPORT

TAP = {"complaint_text": "tap", "category": "Water", "severity": "Low"}
WIFI_COMPLAINT = {"complaint_text": "wifi", "category": "Network", "severity": "High"}
# Ordered by time, so the first seven form the training set for the association rules.
REPORTS = [
    TAP | {"source_system": "kiosk"},
    TAP | {"source_system": "kiosk"},
    TAP | {"source_system": "kiosk"},
    WIFI_COMPLAINT | {"source_system": "kiosk"},
    TAP,
    WIFI_COMPLAINT,
    WIFI_COMPLAINT | {"evaluation_fold": 3},
    TAP | {"evaluation_fold": 3},
    TAP | {"evaluation_fold": 4},
    WIFI_COMPLAINT | {"evaluation_fold": 4},
]
POSTS = [
    ("Water", "Hall", "Help me", "TAP leaks near stairs"),
    (
        "Network",
        "Gym",
        "Write to a@example.com",
        "wifi gone, call 9000000001 or 9000000002",
    ),
    ("Other", " POOL ", "Lost item", "blue bag went missing"),
]
# Fields: id, category, facility, text, incident id, report time (seconds) and expiry time (days).
STORED_COMPLAINTS = [
    ("L1", "Water", "Hall", "tap leaks", None, 0, 9),
    ("L2", "Water", "hall", "near stairs", None, 5, 9),
    ("L3", "Water", "Hall", "stairs, tap", "INC-3", 5, 9),
    ("L4", "Water", "Hall", "tap leaks near stairs", None, 9, 2),
    ("L5", "Water", "Gym", "tap leaks near", None, 9, 9),
    ("L6", "Water", "Pool", "blue bag missing", "INC-6", 0, 9),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("mining_by_hand")
    reports = [
        BASE_REPORT | override | {"complaint_id": f"R{n}", "arrival_no": n}
        for n, override in enumerate(REPORTS)
    ]
    append_source_file(data_dir, "complaints_raw", reports)
    append_source_file(data_dir, "facility_master", [MASTER_LOCATION])
    append_source_file(data_dir, "stop_words", [{"word": "the"}])
    bodies = [
        json.dumps(dict(zip(("category", "facility", "title", "text"), post), rating=3))
        for post in POSTS
    ]
    base_request = {"received_at": at(0), "content_type": "application/json"}
    requests = [
        base_request | {"request_id": n, "body": body}
        for n, body in enumerate([*bodies, None])
    ]
    append_source_file(data_dir, "submission_requests", requests + requests[:1])
    columns = (
        "id",
        "category",
        "facility",
        "complaint_text",
        "incident_id",
        "observed_at",
        "expires_at",
    )
    complaints = [
        dict(zip(columns, (*row, at(seconds), at(days * 86_400))))
        for *row, seconds, days in STORED_COMPLAINTS
    ]
    append_source_file(data_dir, "live_complaints", complaints)
    return data_dir


def test_correlations(spark, folder):
    actual = {
        (left, right): scores
        for left, right, *scores in mining.field_correlations(spark, folder).collect()
    }
    assert actual["category", "severity"] == pytest.approx([10, 1])
    # Chi-square for the contingency table [[3, 1], [3, 3]] is 10 * (9 - 3)^2 / (4 * 6 * 6 * 4); bias correction cancels it.
    assert actual["category", "source_system"] == pytest.approx([0.625, 0])
    assert actual["category", "day_name"] == [0, 0]
    assert len(actual) == 18 and {left for left, _ in actual} == {
        "category",
        "facility_type",
        "time_band",
    }


def test_candidate_rules(spark, folder):
    rules = {
        (antecedent, consequent): scores
        for antecedent, consequent, *scores in mining.candidate_rules(
            spark, folder
        ).collect()
    }
    assert rules["Source=kiosk", "Category=Water"] == pytest.approx(
        [3 / 7, 3 / 4, 21 / 16, 5 / 49, 12 / 7]
    )
    assert rules["Source=kiosk", "Category=Network"] == pytest.approx(
        [1 / 7, 1 / 4, 7 / 12, -5 / 49, 16 / 21]
    )
    assert rules["Severity=High & Source=web", "Category=Network"] == pytest.approx(
        [2 / 7, 1, 7 / 3, 8 / 49, None]
    )
    assert ("FacilityType=academic", "Category=Water") not in rules
    assert ("FacilityType=academic & Severity=Low", "Category=Water") in rules


def test_rule_agreement_counts_pruned_rules(spark, tmp_path):
    # Each severity implies its category, alone or with any of six constant conditions, which pruning removes.
    reports = [
        BASE_REPORT
        | (TAP, WIFI_COMPLAINT)[n % 2]
        | {"complaint_id": f"R{n:02}", "arrival_no": n}
        for n in range(100)
    ]
    append_source_file(tmp_path, "complaints_raw", reports)
    append_source_file(tmp_path, "facility_master", [MASTER_LOCATION])
    assert mining.rule_set_agreement(spark, tmp_path).collect() == [
        (2, 14, 2, 1 / 7, True)
    ]


def test_incident_match_breaks_ties_by_time_and_id_and_skips_reports_at_expiry(
    spark, folder
):
    assert sorted(live.submission_incident_match(spark, folder).collect()) == [
        (0, 3, "L2", pytest.approx(0.75), "INC-L2"),
        (1, 0, None, None, None),
        (2, 1, "L6", pytest.approx(0.635), "INC-6"),
    ]


def test_redaction_summary(spark, folder):
    actual = {
        (field, marker): counts
        for field, marker, *counts in live.redaction_summary(spark, folder).collect()
    }
    assert actual.pop(("title", "[email removed]")) == pytest.approx([1, 1, 1 / 3])
    assert actual.pop(("text", "[phone removed]")) == pytest.approx([1, 2, 1 / 3])
    assert list(actual.values()) == [[0, 0, 0]] * 6


def test_context_bayes_classifies_holdout_reports_by_text(spark, folder):
    predictions = sorted(text.context_bayes_holdout(spark, folder).collect())
    assert predictions == [("R8", "Water", "Water"), ("R9", "Network", "Network")]
