"""Validate and deduplicate raw reports before analysis."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from snagmill.domain import CATEGORIES, SEVERITIES
from snagmill.functions.expressions import first_match, sql_list
from snagmill.functions.times import parse_iso_timestamp
from snagmill.operators.joins import top_n_per_key, join_dimension
from snagmill.operators.sieves import is_broadcastable, with_membership_flags
from snagmill.sources.schemas import get_column_names

ACCEPTED = "accepted"

IMPUTABLE_COLUMNS = ("facility", "occupancy_pct")
FLOAT_COLUMNS = ("latitude", "longitude", "resolution_hours")
FLAG_COLUMNS = ("recurring", "has_image", "is_known_anomaly")
# Inclusive bounds as column -> (min, max).
VALID_RANGES = {
    "impact_rating": (1, 5),
    "hour": (0, 23),
    "evaluation_fold": (0, 4),
    "occupancy_pct": (0, 100),
    "humidity_pct": (0, 100),
    **{flag: (0, 1) for flag in FLAG_COLUMNS},
}

_ROOM_KEY = ("campus", "zone", "floor", "room")
_QUARANTINE_COLUMNS = (*get_column_names("complaints_raw"), "verdict")


def out_of_range(*columns: str) -> str:
    """Build a SQL predicate that is true if any of the columns is outside its valid range."""
    return " OR ".join(
        f"{name} NOT BETWEEN {VALID_RANGES[name][0]} AND {VALID_RANGES[name][1]}"
        for name in columns
    )


# Row-level rules as rejection reason -> SQL predicate. The first matching reason is reported.
ROW_VALIDATION_RULES = {
    "missing_value": " OR ".join(
        [
            f"{name} IS NULL"
            for name in get_column_names("complaints_raw")
            if name not in IMPUTABLE_COLUMNS
        ]
        + [
            f"isnan({name}) OR abs({name}) = double('Infinity')"
            for name in FLOAT_COLUMNS
        ]
    ),
    "bad_time": "instant IS NULL",
    "bad_label": f"category NOT IN {sql_list(CATEGORIES)} OR severity NOT IN {sql_list(SEVERITIES)}",
    "out_of_range": out_of_range(*VALID_RANGES),
}


def with_parsed_timestamp(raw: DataFrame) -> DataFrame:
    return raw.withColumn("instant", parse_iso_timestamp("observed_at"))


def screen(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Keep the first row per complaint, impute missing facilities and add the parsed ``instant`` and a ``verdict``.

    Rows are validated before the single shuffle on ``complaint_id``, so the shuffle only includes the
    columns that the caller uses downstream.
    """
    validated = with_parsed_timestamp(raw).withColumn(
        "_flaw", first_match(ROW_VALIDATION_RULES)
    )
    return (
        top_n_per_key(validated, ["complaint_id"], ["arrival_no"])
        .join(_infer_missing_facilities(raw, master), "complaint_id", "left")
        .withColumn("facility", F.coalesce("facility", "_implied"))
        .withColumn(
            "verdict",
            F.expr(
                f"coalesce(_flaw, IF(facility IS NULL, 'no_facility', '{ACCEPTED}'))"
            ),
        )
        .drop("_flaw", "_implied")
    )


def screen_in_place(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Run a variant of `screen` optimised for selecting many columns from a large persisted table.

    A column-pruned pass finds the complaints that are duplicated or have no facility. All other rows
    are validated in their existing partitions, which avoids shuffling their text.
    """
    if is_broadcastable(raw):
        return screen(raw, master)
    grouped_by_hash = raw.groupBy(F.xxhash64("complaint_id").alias("hash"))
    hash_flags = grouped_by_hash.agg(
        F.expr("count(*) > 1 OR count(facility) = 0 AS doubt")
    )
    marked = with_membership_flags(
        raw, "complaint_id", hash_flags, {"_doubtful": "doubt"}
    )
    flagged, unflagged = (
        marked.filter(predicate).drop("_doubtful")
        for predicate in ("_doubtful", "NOT _doubtful")
    )
    validated = with_parsed_timestamp(unflagged).withColumn(
        "verdict", first_match(ROW_VALIDATION_RULES, ACCEPTED)
    )
    return screen(flagged, master).unionByName(validated)


def _infer_missing_facilities(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Infer missing facilities from the room key, where it maps to exactly one facility.

    Only the few rows without a facility are joined to the master table. The result is keyed by
    ``complaint_id``, so it can be joined back without shuffling the reports again.
    """
    unambiguous_rooms = (
        master.groupBy(*_ROOM_KEY)
        .agg(F.min("facility").alias("_implied"), F.max("facility").alias("_other"))
        .filter("_implied = _other")
    )
    missing_facility = top_n_per_key(
        raw.filter("facility IS NULL"), ["complaint_id"], ["arrival_no"]
    )
    return join_dimension(
        missing_facility, unambiguous_rooms, _ROOM_KEY, "inner"
    ).select("complaint_id", "_implied")


class ScreeningCounts(NamedTuple):
    """Counts of distinct complaints delivered and accepted."""

    delivered: int = 0
    accepted: int = 0


def store_with_counts(
    screened: DataFrame, write_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, ScreeningCounts]:
    """Apply ``write_fn`` to the screened reports and return its result with the counts observed in its first action.

    That action should write the reports without another shuffle. Spark counts final-stage tasks exactly
    once, but double-counts earlier-stage tasks that are rerun after an executor is lost.
    """
    observation = Observation()
    count_exprs = F.expr("count(*) AS delivered"), F.expr(
        f"count_if(verdict = '{ACCEPTED}') AS accepted"
    )
    stored = write_fn(screened.observe(observation, *count_exprs))
    return stored, ScreeningCounts(**observation.get)


def build_verdicts(screened: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each complaint's verdict, its raw row count (``copies``) and, if rejected, its full ``record``."""
    row_counts = raw.groupBy("complaint_id").agg(F.count("*").alias("copies"))
    record_expr = f"IF(verdict = '{ACCEPTED}', NULL, struct({', '.join(_QUARANTINE_COLUMNS)})) AS record"
    joined = screened.join(row_counts, "complaint_id")
    return joined.selectExpr(
        "complaint_id", "arrival_no", "copies", "facility", "verdict", record_expr
    )


def accepted(screened: DataFrame) -> DataFrame:
    return screened.filter(f"verdict = '{ACCEPTED}'")


def get_rejected_rows(screened: DataFrame) -> DataFrame:
    """Return the rejected rows with all raw columns and their verdict."""
    return screened.filter(f"verdict != '{ACCEPTED}'").selectExpr(*_QUARANTINE_COLUMNS)
