"""Maintain and query the location dimension as a Type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmill.domain import LOCATION_COLUMNS, LOCATION_ATTRIBUTES
from snagmill.functions.times import instant
from snagmill.operators.dimensions import assign_keys, merge_versions, next_key
from snagmill.operators.intervals import Intervals, join_max_covering_value
from snagmill.operators.joins import join_dimension, union_all
from snagmill.warehouse import star
from snagmill.warehouse.loading import BrokenKeys


def merge_master(
    history_df: DataFrame, master_df: DataFrame, now: datetime | str
) -> DataFrame:
    """Merge the current facility master snapshot into the location dimension."""
    return merge_versions(
        history_df,
        master_df,
        LOCATION_COLUMNS,
        LOCATION_ATTRIBUTES,
        "location_key",
        instant(now),
    )


def add_reported_rooms(
    history_df: DataFrame,
    reports_df: DataFrame,
    initial_valid_from: datetime | str,
    now: datetime | str,
) -> DataFrame:
    """Insert a current version for each reported room that lacks one, using its last delivered report's attributes.

    A room's first version is valid from ``initial_valid_from``; later versions are valid from ``now``.
    """
    existing_df = history_df.groupBy(*LOCATION_COLUMNS).agg(
        F.max("version_number").alias("last"), F.expr("bool_or(is_current = 1) AS open")
    )
    reported_df = reports_df.groupBy(*LOCATION_COLUMNS).agg(star.latest_attributes())
    missing_df = (
        reported_df.join(existing_df, list(LOCATION_COLUMNS), "left")
        .filter("open IS NOT TRUE")
        .selectExpr(
            *LOCATION_COLUMNS,
            "latest.*",
            "nvl(last, 0) + 1 AS version_number",
            "1 AS is_current",
        )
    )
    valid_from = F.when(
        F.col("version_number") == 1, instant(initial_valid_from)
    ).otherwise(instant(now))
    new_versions_df = assign_keys(
        missing_df,
        LOCATION_COLUMNS,
        "location_key",
        next_key(history_df, "location_key"),
    )
    return union_all(
        [history_df, new_versions_df.withColumn("valid_from", valid_from)]
    ).select(*history_df.columns)


def verify_versions(history_df: DataFrame) -> int:
    """Return the number of closed versions, raising ``BrokenKeys`` if any (room, version) pair is duplicated."""
    counts_df = history_df.groupBy(*LOCATION_COLUMNS, "version_number").agg(
        F.count("*").alias("rows"), _count_closed_versions()
    )
    duplicate_count, closed_count = counts_df.selectExpr(
        "count_if(rows > 1)", "nvl(sum(closed_versions), 0)"
    ).first()
    if duplicate_count:
        raise BrokenKeys(f"{duplicate_count} versions of rooms have several rows")
    return closed_count


def join_location_versions(facts_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Enrich star schema facts with the location version they reference and the room's closed version count."""
    rooms_df = history_df.join(
        history_df.groupBy(*LOCATION_COLUMNS).agg(_count_closed_versions()),
        list(LOCATION_COLUMNS),
    )
    measure_columns = (
        "impact_rating",
        "resolution_hours",
        "service_sessions",
        "observed_at",
    )
    version_columns = (
        "version_number",
        *LOCATION_ATTRIBUTES,
        "valid_from",
        "closed_versions",
    )
    joined_df = join_dimension(facts_df, rooms_df, ["location_key"], hot_in=facts_df)
    return joined_df.select(
        "complaint_id",
        "complaint_key",
        *star.FOREIGN_KEYS,
        *measure_columns,
        *version_columns,
    )


def _count_closed_versions() -> Column:
    return F.expr(
        "count_if(is_current = 0 AND valid_to IS NOT NULL) AS closed_versions"
    )


def join_versions_as_of(reports_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Join each report to the location version valid at ``observed_at`` (as-of join) and to the current version.

    If several versions match, the highest version number is used.
    """
    versions_df = history_df.withColumn(
        "version", F.struct("version_number", "location_key", "facility_type")
    )
    current_df = (
        versions_df.filter("is_current = 1")
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.expr("max(version).location_key AS current_location_key"))
    )
    validity_intervals = Intervals(
        versions_df, LOCATION_COLUMNS, "valid_from", "valid_to", "version"
    )
    as_of_df = join_max_covering_value(
        reports_df, "complaint_id", "observed_at", validity_intervals
    )
    return join_dimension(
        as_of_df, current_df, LOCATION_COLUMNS, hot_in=reports_df
    ).selectExpr(
        "complaint_id",
        "observed_at",
        "version.location_key",
        "version.version_number",
        "version.facility_type",
        "current_location_key",
    )
