"""Join clean reports with service site usage metrics and scale their numeric measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmill.functions.times import utc_date
from snagmill.operators.joins import join_dimension

SERVICE_COLUMNS = ("service_sessions", "report_conversions", "mean_dwell_seconds")
SCALED_COLUMNS = (
    "impact_normalized",
    "occupancy_standardized",
    "humidity_standardized",
)


def service_daily(events: DataFrame) -> DataFrame:
    """Aggregate batch or streaming events into page views, conversions and mean dwell time per UTC day and facility."""
    return (
        events.filter("facility IS NOT NULL AND observed_at IS NOT NULL")
        .groupBy(utc_date("observed_at").alias("full_date"), "facility")
        .agg(
            F.expr("count(*) AS service_sessions"),
            F.expr("coalesce(sum(converted_to_report), 0) AS report_conversions"),
            F.expr("coalesce(avg(dwell_seconds), 0) AS mean_dwell_seconds"),
        )
    )


def with_service_use(
    reports: DataFrame, events: DataFrame, hot_in: DataFrame
) -> DataFrame:
    """Add the service usage metrics for each report's facility and day, defaulting to 0 if there were no events."""
    joined = join_dimension(
        reports, service_daily(events), ["facility", "full_date"], hot_in=hot_in
    )
    return joined.withColumns(
        {name: F.expr(f"coalesce({name}, 0)") for name in SERVICE_COLUMNS}
    )


def with_scaled_measures(reports: DataFrame) -> DataFrame:
    """Add impact min-max scaled to [0, 1], and occupancy and humidity as sample z-scores."""
    measures = ("occupancy", "humidity")
    stats = reports.selectExpr(
        *[f"array(avg({name}_pct), stddev_samp({name}_pct))" for name in measures]
    )
    scaled_columns = {"impact_normalized": F.expr("(impact_rating - 1) / 4")}
    for name, (mean, stddev) in zip(measures, stats.first()):
        z_score = (
            F.round((F.col(f"{name}_pct") - mean) / stddev, 5)
            if stddev
            else F.lit(None)
        )
        scaled_columns[f"{name}_standardized"] = z_score.cast("double")
    return reports.withColumns(scaled_columns)


def build_analysis_table(reports: DataFrame, events: DataFrame) -> DataFrame:
    """Build the analysis table by adding scaled measures and service usage metrics to persisted clean reports."""
    joined = with_service_use(with_scaled_measures(reports), events, hot_in=reports)
    return joined.selectExpr(*reports.columns, *SCALED_COLUMNS, *SERVICE_COLUMNS)
