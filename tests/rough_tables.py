"""Build a multi-file copy of the smallest dataset with nulls, duplicates, hot keys, ties and edge-case text.

All corruption and contact data here are synthetic.
"""

from __future__ import annotations

import json
import math
import random
from pathlib import Path
from typing import Any

from snagmill.sources.schemas import SCHEMAS
from tests.helpers import at, append_source_file, read_rows

EDGE_CASE_TEXTS = (
    "",
    " ",
    '"',
    '""',
    "\\",
    'ends with \\"',
    "#no comment",
    "n/a",
    "null",
    " padded, with\ttabs ",
    "one\ntwo\r\nthree\rfour\n",
    "पानी नहीं है 🚰",
    "wifi wifi WIFI is down; wifi down",
)
VALID_POST = {
    "title": "Leaking tap",
    "text": "The tap leaks all day",
    "facility": "Hall",
    "category": "Water",
    "rating": 3,
}

Rows = list[dict[str, Any]]


def write(source_dir: str, output_dir: Path) -> str:
    rng = random.Random(7)
    tables = {name: read_rows(source_dir, name) for name in SCHEMAS}
    _add_report_edge_cases(tables["complaints_raw"], rng)
    _add_event_edge_cases(tables["service_events"], rng)
    _add_request_edge_cases(tables["submission_requests"], rng)
    _add_live_store_edge_cases(tables, rng)
    tables["facility_master"] += rng.sample(tables["facility_master"], 10)
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            append_source_file(output_dir, name, rows[part::3])
    return str(output_dir)


def _inject_nulls(
    rows: Rows,
    excluded_columns: tuple[str, ...],
    nulls_per_column: int,
    rng: random.Random,
) -> None:
    for column in [name for name in rows[0] if name not in excluded_columns]:
        for row in rng.sample(rows, nulls_per_column):
            row[column] = None


def _add_report_edge_cases(rows: Rows, rng: random.Random) -> None:
    _inject_nulls(rows, ("complaint_id", "arrival_no"), 1, rng)
    edge_cases = {
        "complaint_text": [*EDGE_CASE_TEXTS, *["the same words again and again"] * 40],
        "latitude": [math.nan, math.inf, -0.0, 0.0, 4000.0],
        "resolution_hours": [-math.inf, 0.0],
        "hour": [-1, 0, 6, 7, 10, 11, 19, 20, 24],
        "facility": [None] * 30 + ["", "ALL", "Ünicode Hall"],
        "zone": ["ALL", ""],
        "campus": ["Elsewhere"],
        "occupancy_pct": [None] * 30 + [0, 40, 41, 70, 71, 101],
        "status": ["it's 100% done", ""],
        "observed_at": [
            "2026-02-30T10:00:00Z",
            "2026-01-01T24:00:00Z",
            "2026-01-01T10:00:00",
            "2026-01-01 10:00:00Z",
            "2026-01-01T10:00:00Z\n",
            "1969-12-31T23:59:59Z",
            "1582-10-10T00:00:00+14:00",
            *["2026-01-15T23:59:59-00:30"] * 60,
        ],
    }
    for column, values in edge_cases.items():
        for row, value in zip(rng.sample(rows, len(values)), values):
            row[column] = value
    rows[0].update(facility_type="kiosk's corner", occupancy_pct=None)
    rows[:] = {row["arrival_no"]: row for row in rows}.values()
    max_arrival_no = max(row["arrival_no"] for row in rows)
    duplicate_id = rows[9]["complaint_id"]
    rows += [
        {
            **rng.choice(rows),
            "complaint_id": duplicate_id,
            "arrival_no": max_arrival_no + n,
        }
        for n in range(1, 99)
    ]
    rows += [rows[5]] * 200 + rng.sample(rows, 30)


def _add_event_edge_cases(rows: Rows, rng: random.Random) -> None:
    rows += [dict(rows[0]) for _ in range(600)]
    _inject_nulls(rows, ("session_id",), 25, rng)
    for row, text in zip(
        rng.sample(rows, len(EDGE_CASE_TEXTS) + 1), [*EDGE_CASE_TEXTS, "ALL"]
    ):
        row["search_term"] = text


def _add_request_edge_cases(rows: Rows, rng: random.Random) -> None:
    _inject_nulls(rows, ("request_id", "received_at"), 3, rng)
    overrides = [
        {
            "title": "🚰🚰",
            "text": "\xa0 Call 9876543210 or +91 9876543210, roll no. AB/12345 \n",
        },
        {
            "title": "é21CS1234 9876543210 9876543211",
            "text": "Write to a.b@example.com about CS-12345.",
        },
        {
            "rating": "2.0",
            "duplicateCount": "3.9",
            "occupancy": 5,
            "floor": 2,
            "room": "",
            "zone": None,
        },
        {"rating": 5, "duplicateCount": -1, "occupancy": -500},
        {"anonymous": False, "reporterName": " ÉLAN Test "},
        {"anonymous": False, "reporterName": " "},
        {"rating": 3.5},
        {"facility": 17},
        {"image": "data:image/png;base64,AAAA"},
        {"image": "data:image/png;base64,A"},
    ]
    for row, override in zip(rng.sample(rows, len(overrides)), overrides):
        row.update(
            content_type="application/json", origin="", forwarded_for=str(override)
        )
        row["body"] = json.dumps(VALID_POST | override)
    for row in rows[::3]:
        row.update(
            real_ip="192.0.2.1",
            forwarded_for=" , 192.0.2.2",
            received_at=at(rng.randrange(0, 180, 5)),
        )
    rows[:] = {row["request_id"]: row for row in rows}.values()
    rows += [rows[3]] * 50 + rng.sample(rows, 10)


def _add_live_store_edge_cases(tables: dict[str, Rows], rng: random.Random) -> None:
    reports = tables["live_complaints"]
    words = "water drips from the ceiling onto desks near window every morning".split()
    for row in rng.sample(reports, len(reports) // 2):
        row.update(
            complaint_text=" ".join(words[rng.choice([0, 0, 0, 1, 2, 7]) :]),
            category=rng.choice(["Water", "Water", "Other", "water"]),
            facility=rng.choice(["Main Hall", "MAIN  hall!", "Annex"]),
            observed_at=at(rng.randrange(20)),
        )
    for row, text in zip(rng.sample(reports, len(EDGE_CASE_TEXTS)), EDGE_CASE_TEXTS):
        row["complaint_text"] = text
    for name in ("live_complaints", "live_locations", "refresh_queue"):
        del tables[name][3:6]
