"""Jobs that refresh the data marts, run OLAP queries and publish dashboard data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmill.domain import LOCATION_COLUMNS
from snagmill.live import views
from snagmill.plans.inputs import InputSource, Inputs
from snagmill.runtime import SUMMARY_ROWS, run_concurrently, create_local_table
from snagmill.sources.csv_files import read_csv
from snagmill.sources.store import DOCUMENT_FILENAME, JSON_OPTIONS, Store, as_json
from snagmill.warehouse import dashboards, named_marts, olap

HEALTH_MART_PATH = "marts/health"
LOCATION_SUMMARY_PATH = "marts/location_summary"
LOCATION_ROLLUP_PATH = "marts/location_rollup"
OLAP_RESULTS_PATH = "reports/olap"
DASHBOARD_PATH = "reports/dashboard"
BI_EXTRACT_PATH = "exchange/clean_reports"

EXAMPLE_FACILITY = "Quillmere Computing Lab"
EXAMPLE_DICE = {
    "facility": (EXAMPLE_FACILITY, "Tarnovel Circuits Lab"),
    "category": ("Network", "Lab Equipment"),
    "time_band": ("10-12", "12-2"),
}
TEACHING_BANDS = ("8-10", "10-12", "12-2", "2-4")


def _build_health_cube(spark: SparkSession, data: InputSource) -> DataFrame:
    return olap.health_mart(Inputs.of(spark, data).clean(*olap.HEALTH_INPUT))


def health_mart(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Refresh the mart of counts, means and open cases by day, room, category, severity and time band."""
    return Store(spark, output).write(HEALTH_MART_PATH, _build_health_cube(spark, data))


def location_summary_mart(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Refresh the mart of report counts, mean resolution time and mean impact per facility."""
    reports = Inputs.of(spark, data).clean(
        *LOCATION_COLUMNS, "resolution_hours", "impact_rating"
    )
    return Store(spark, output).write(
        LOCATION_SUMMARY_PATH, olap.location_summary(reports)
    )


def location_rollup(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Refresh the report count rollup at every level from room up to campus."""
    return Store(spark, output).write(
        LOCATION_ROLLUP_PATH,
        olap.roll_up(Inputs.of(spark, data).clean(*LOCATION_COLUMNS)),
    )


def incremental_mart_refresh(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    database: str | None = None,
    since: str = "2026-03-25",
) -> DataFrame:
    """Publish the marts as SQL tables, ingest an incremental batch and return the changes per day.

    The incremental batch starts at the first report dated ``since`` or later and includes all later
    arrivals. The example roll-up, slice, dice and pivot queries are then run against the tables.
    """
    reports = Inputs.of(spark, data).clean(*named_marts.INPUT_COLUMNS, reused=True)
    store = Store(spark, output)
    (first_arrival_no,) = (
        reports.filter(F.col("full_date") >= date.fromisoformat(since))
        .agg(F.min("arrival_no"))
        .first()
    )
    is_incremental = (
        F.lit(False)
        if first_arrival_no is None
        else F.col("arrival_no") >= first_arrival_no
    )
    marts = named_marts.CatalogMarts(store, database)
    marts.take_in("backlog", reports.filter(~is_incremental))
    marts.take_in(f"since {since}", reports.filter(is_incremental))
    query_results = {
        "roll_up": marts.roll_up("zone"),
        "slice": marts.dice({"category": ["Network"]}),
        "dice": marts.dice(EXAMPLE_DICE),
        "pivot": marts.pivot("facility", "time_band", TEACHING_BANDS),
    }
    run_concurrently(
        spark,
        *[
            partial(store.write, f"{OLAP_RESULTS_PATH}/{name}", df)
            for name, df in query_results.items()
        ],
    )
    return marts.days_since("backlog")


def olap_drilldown(
    spark: SparkSession, data: InputSource, facility: str = EXAMPLE_FACILITY
) -> DataFrame:
    """Drill down into one facility's reports by floor, room and category."""
    detail_columns = (*LOCATION_COLUMNS[1:], "category")
    return olap.drill_down(
        Inputs.of(spark, data).clean(*detail_columns),
        "facility",
        facility,
        detail_columns,
    )


def olap_slice(
    spark: SparkSession,
    data: InputSource,
    dimension: str = "category",
    member: str = "Network",
) -> DataFrame:
    """Filter the health mart to one member of one dimension."""
    return olap.slice_on(_build_health_cube(spark, data), dimension, member)


def olap_dice(
    spark: SparkSession,
    data: InputSource,
    members: Mapping[str, Sequence[str]] = EXAMPLE_DICE,
) -> DataFrame:
    """Filter the health mart to the given members of several dimensions."""
    return olap.dice(_build_health_cube(spark, data), members)


def olap_pivot(
    spark: SparkSession, data: InputSource, bands: Sequence[str] = TEACHING_BANDS
) -> DataFrame:
    """Pivot report counts to one row per facility and one column per time band."""
    pivot_columns = {f"band_{band.replace('-', '_')}": band for band in bands}
    return olap.pivot_counts(
        Inputs.of(spark, data).clean("facility", "time_band"),
        "facility",
        "time_band",
        pivot_columns,
    )


def dashboard_analytics(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    max_inlined: int = SUMMARY_ROWS,
) -> DataFrame:
    """Publish the health score, status counts, category distribution and top facilities as one document.

    Status is free text, so its cardinality is unbounded. If the metrics exceed ``max_inlined`` rows, the
    executors write the status counts as JSON Lines, and the document's ``status_folder`` holds their path
    relative to the output root.
    """
    metrics = dashboards.figures(
        Inputs.of(spark, data).clean(*dashboards.INPUT_COLUMNS)
    )
    store = Store(spark, output)
    rows, document = metrics.take(max_inlined + 1), {}
    with store.publishing(DASHBOARD_PATH) as output_dir:
        if len(rows) > max_inlined:
            metrics.filter("section = 'status'").drop("section").write.options(
                **JSON_OPTIONS
            ).json(f"{output_dir}/status")
            document["status_folder"] = f"{output_dir}/status".removeprefix(
                f"{store.root}/"
            )
            rows = metrics.filter("section != 'status'").collect()
        else:
            metrics = create_local_table(
                spark, rows, "section string, name string, reports bigint, value double"
            )
        for section, name, report_count, value in rows:
            document.setdefault(section, {})[name] = {
                "reports": report_count,
                "value": value,
            }
        store.files.write_text(f"{output_dir}/{DOCUMENT_FILENAME}", as_json(document))
    return metrics


def hotspot_heatmap(spark: SparkSession, data: InputSource) -> DataFrame:
    """Build a heatmap of reports by time band for the five facilities with the most reports."""
    return dashboards.heat_map(Inputs.of(spark, data).clean("facility", "time_band"))


def bi_measures(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Write the CSV extract for BI tools, then read it back and compute the measures as those tools would."""
    reports = Inputs.of(spark, data).clean()
    extract = read_csv(
        spark,
        Store(spark, output).write_csv(BI_EXTRACT_PATH, reports),
        reports.schema.toDDL(),
    )
    return dashboards.bi_measures(extract.select(*dashboards.INPUT_COLUMNS))


def combined_dashboard(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the category distribution across batch and live reports, with the latest health score and hotspot."""
    inputs = Inputs.of(spark, data)
    batch_metrics = dashboards.figures(inputs.clean(*dashboards.INPUT_COLUMNS))
    return dashboards.overlay(
        batch_metrics,
        views.dashboard(inputs.table("live_facts"), inputs.table("live_locations")),
    )
