"""Check jobs against hand-computed results on a few synthetic rows, independently of the SQL queries."""

import math

import pytest
from snagmill.plans import live, marts, mining, text
from tests.helpers import at, append_source_file

ROOM_LOCATION = {
    "campus": "North",
    "zone": "A",
    "facility": "Hall",
    "floor": "1",
    "room": "101",
}
MASTER_LOCATION = ROOM_LOCATION | {
    "facility_type": "academic",
    "latitude": 1.0,
    "longitude": 2.0,
}
BASE_REPORT = MASTER_LOCATION | {
    "event_id": "E",
    "student_key": "S",
    "complaint_text": "The tap leaks",
    "category": "Water",
    "template_group": "taps",
    "evaluation_fold": 0,
    "day_name": "Monday",
    "hour": 10,
    "observed_at": "2026-03-30T10:00:00+05:30",
    "impact_rating": 3,
    "severity": "Medium",
    "occupancy_pct": 50,
    "humidity_pct": 50,
    "recurring": 0,
    "status": "Open",
    "resolution_hours": 2.0,
    "has_image": 0,
    "is_known_anomaly": 0,
    "source_system": "web",
}
REPORT_OVERRIDES = [
    {"complaint_id": "A", "facility": None},
    {"complaint_id": "A", "impact_rating": 9},
    {
        "complaint_id": "B",
        "hour": 11,
        "room": "102",
        "complaint_text": "tap tap leaks",
        "evaluation_fold": 4,
    },
    {
        "complaint_id": "C",
        "hour": 17,
        "facility": "hall",
        "category": "Network",
        "evaluation_fold": 4,
    },
    {"complaint_id": "D", "observed_at": "2026-02-30T10:00:00Z", "category": "water"},
    {"complaint_id": "E", "status": None, "severity": "Low"},
    {"complaint_id": "F", "facility": None, "room": "Lobby"},
]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")

    def write_table(name, columns, rows):
        append_source_file(
            data_dir, name, [dict(zip(columns.split(), row)) for row in rows]
        )

    append_source_file(
        data_dir,
        "complaints_raw",
        [
            BASE_REPORT | override | {"arrival_no": n}
            for n, override in enumerate(REPORT_OVERRIDES)
        ],
    )
    lobbies = [
        MASTER_LOCATION | {"room": "Lobby", "facility": name}
        for name in ("Hall", "Gym")
    ]
    append_source_file(
        data_dir, "facility_master", [MASTER_LOCATION, MASTER_LOCATION, *lobbies]
    )
    write_table("stop_words", "word", [("the",)])
    locations = [
        ("A", "Hall", "1", "101"),
        ("A", "Hall", "2", "9"),
        ("A", "Hall", "2", "9"),
        ("A", "Pool", "1", "101"),
    ]
    write_table("live_complaints", "zone facility floor_name room_name", locations)
    write_table("live_locations", "location_key facility", [(1, "Hall"), (2, "Hall")])
    facts = [
        (1, "Water", 1, "CRITICAL"),
        (2, "Water", 2, "high"),
        (2, "Water", 2, "LOW"),
        (9, "Other", 5, "HIGH"),
    ]
    write_table(
        "live_facts", "location_key category impact_rating predicted_risk", facts
    )
    page_views = [
        ("s2", "/a", "Hall", "wifi", 10, 1, at(0)),
        ("s1", "/b", "Hall", "", None, None, at(0)),
        ("s2", "/a", "Hall", "wifi", 30, 0, at(5)),
        ("s3", "/b", "Gym", None, None, 0, at(1)),
        ("s4", None, "Hall", None, 20, 1, None),
    ]
    write_table(
        "service_events",
        "session_id route facility search_term dwell_seconds converted_to_report observed_at",
        page_views,
    )

    def run_job(job, *columns, **parameters):
        return sorted(
            map(
                tuple,
                job(spark, data_dir, **parameters).select(*columns or "*").collect(),
            )
        )

    return run_job


def test_location_summary_excludes_duplicates_and_rejected_rows(spark, tmp_path):
    overrides = [
        {
            "complaint_id": "A",
            "impact_rating": 1,
            "severity": "Critical",
            "resolution_hours": 9.0,
        },
        {"complaint_id": "A", "resolution_hours": 50.0},
        {"complaint_id": "B", "facility": None},
        {"complaint_id": "C", "facility": "hall", "resolution_hours": 4.0},
        {"complaint_id": "D", "resolution_hours": None},
    ]
    append_source_file(
        tmp_path,
        "complaints_raw",
        [
            BASE_REPORT | override | {"arrival_no": n}
            for n, override in enumerate(overrides)
        ],
    )
    append_source_file(tmp_path, "facility_master", [MASTER_LOCATION])
    assert sorted(marts.location_summary_mart(spark, tmp_path).collect()) == [
        ("North", "A", "Hall", 2, 5.5, 2.0),
        ("North", "A", "hall", 1, 4.0, 3.0),
    ]


def test_olap(result):
    assert result(marts.olap_pivot) == [("Hall", 1, 1, 0, 0), ("hall", 0, 0, 0, 0)]
    assert result(marts.olap_drilldown, "room", "complaint_count", facility="Hall") == [
        ("101", 1),
        ("102", 1),
    ]
    assert result(marts.olap_slice, "facility", "time_band") == [("hall", "4-7")]
    members = {"facility": ["Hall", "Gym"], "time_band": ["10-12", "4-7"]}
    assert result(marts.olap_dice, "facility", "time_band", members=members) == [
        ("Hall", "10-12")
    ]


def test_live_dashboard(result):
    assert result(live.live_analytics, "section", "name", "reports", "value") == [
        ("category", "Other", 1, None),
        ("category", "Water", 3, None),
        ("hotspot", "Hall", 3, 1.67),
        ("total", "ALL", 4, 75.0),
    ]


def test_web_usage_summary_and_route_transitions(result):
    assert result(mining.web_usage_summary) == [
        ("route", "/a", 2, 1, 0.5, 20.0),
        ("route", "/b", 2, 0, 0.0, None),
        ("search", "", 1, 0, 0.0, None),
        ("search", "wifi", 2, 1, 0.5, 20.0),
        ("total", "ALL", 5, 2, 0.4, 20.0),
    ]
    assert result(mining.route_transitions) == [("/a", "/a", 1, 1), ("/b", "/a", 1, 2)]


def test_tfidf_and_leakage_audit(result):
    assert result(text.text_vocabulary) == [
        ("leaks", 0, 3, 3, 1.0),
        ("tap", 1, 3, 4, 1.0),
        ("tap leaks", 2, 3, 3, 1.0),
    ]
    repeated_term_tf = 1 + math.log(2)
    weights = (
        [3**-0.5] * 3
        + [tf / math.hypot(1, repeated_term_tf, 1) for tf in (1, repeated_term_tf, 1)]
        + [3**-0.5] * 3
    )
    assert [row[3] for row in result(text.tfidf_weights)] == pytest.approx(weights)
    assert result(text.leakage_audit) == [(2, 1, 0.5, 1)]
    assert result(
        text.grouped_cv_folds, "template_group", "main_category", "reports"
    ) == [("taps", "Water", 1)]
