"""Transform accepted reports into the clean table used by downstream jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmill.domain import (
    DEFAULT_OCCUPANCY,
    HUMIDITY_BANDS,
    DEFAULT_BAND,
    OCCUPANCY_BANDS,
    TIME_BANDS,
)
from snagmill.functions.expressions import band_label
from snagmill.functions.text import clean_text
from snagmill.functions.times import utc_date, weekday_name
from snagmill.operators.joins import with_mapped_value
from snagmill.preparation.screening import accepted
from snagmill.runtime import materialize
from snagmill.sources.schemas import get_column_names

CLEAN_COLUMNS = (
    *get_column_names("complaints_raw"),
    "complaint_clean",
    "full_date",
    "time_band",
    "occupancy_band",
    "humidity_band",
)


def clean(
    screened: DataFrame,
    columns: Sequence[str] = CLEAN_COLUMNS,
    reused: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Return the requested columns of the clean table.

    Imputing occupancy takes an extra pass, so the required columns are materialized in scratch storage
    first. Set ``reused`` to also materialize them when the caller will read the result several times.
    Set ``stored`` to skip materialization when ``screened`` is already persisted.
    """
    return filled(clean_without_imputation(screened, columns, reused, stored), columns)


def clean_without_imputation(
    screened: DataFrame,
    columns: Sequence[str],
    reused: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Run the first step of `clean`, which finalises every column except occupancy."""
    needs_imputation = _needs_occupancy(columns)
    required_columns = (
        sorted({*columns, "facility_type", "occupancy_pct"} - {"occupancy_band"})
        if needs_imputation
        else columns
    )
    reports = add_derived_columns(accepted(screened)).selectExpr(*required_columns)
    return (
        materialize(reports) if (needs_imputation or reused) and not stored else reports
    )


def filled(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run the second step of `clean`, which imputes occupancy if ``columns`` requires it."""
    return (
        impute_occupancy(reports).selectExpr(*columns)
        if _needs_occupancy(columns)
        else reports
    )


def _needs_occupancy(columns: Sequence[str]) -> bool:
    return not {"occupancy_pct", "occupancy_band"}.isdisjoint(columns)


def add_derived_columns(screened: DataFrame) -> DataFrame:
    """Add the row-level derived columns.

    Date and weekday are in UTC, while the time band uses the reporter's local time.
    """
    derived = screened.withColumns(
        {
            "observed_at": F.expr("instant"),
            "full_date": utc_date("instant"),
            "source_day_name": F.expr("day_name"),
            "complaint_clean": clean_text("complaint_text"),
            "time_band": band_label("hour", TIME_BANDS, DEFAULT_BAND),
            "humidity_band": band_label("humidity_pct", HUMIDITY_BANDS),
        }
    )
    return derived.withColumn("day_name", weekday_name("full_date"))


def impute_occupancy(reports: DataFrame) -> DataFrame:
    """Impute missing occupancy with the facility type's truncated median, and add the occupancy band.

    The exact median is cheap here, because its partial aggregate is a count per distinct percentage.
    """
    medians = reports.groupBy("facility_type").agg(
        F.expr("int(median(occupancy_pct)) AS median")
    )
    return (
        with_mapped_value(reports, medians, "facility_type", "median")
        .withColumn(
            "occupancy_pct",
            F.expr(f"coalesce(occupancy_pct, median, {DEFAULT_OCCUPANCY})"),
        )
        .withColumn("occupancy_band", band_label("occupancy_pct", OCCUPANCY_BANDS))
        .drop("median")
    )
