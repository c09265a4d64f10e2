"""Category drift monitoring for report streams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmill.mining import drift
from snagmill.operators.joins import top_n_per_key, join_dimension
from snagmill.operators.ordering import add_row_numbers
from snagmill.runtime import run_concurrently, materialize
from snagmill.sources.store import Store
from snagmill.streaming.sinks import MicroBatch, Pace, read_upsert_table, run_stream

TIME_WINDOWS_PATH = "drift/time_windows"
CAMPUS_WINDOWS_PATH = "drift/campus_windows"
CAMPUS_STATE_PATH = "drift/campus_state"
SEEN_REPORTS_PATH = "drift/seen_reports"

_VERDICT_SCHEMA = "divergence double, drift boolean, top_category string"
_WINDOW_FIELDS = (
    "window_no",
    "reports",
    "counts",
    "first_arrival_no",
    "last_arrival_no",
)


def monitor_time_windows(
    reports_df: DataFrame,
    training_df: DataFrame,
    store: Store,
    window_duration: str = "20 days",
    slide_duration: str = "10 days",
    watermark_delay: str | None = None,
    trigger: Pace = Pace(),
) -> DataFrame:
    """Compare the category distribution of sliding event-time windows with that of ``training_df``.

    By default there is no watermark, so late reports are never dropped; the state is one small row
    per window. If ``watermark_delay`` is set, windows are finalized that long after they end.
    """
    baseline = training_df.agg(drift.category_counts()).first().counts
    known_category_df = reports_df.filter(drift.KNOWN_CATEGORY)
    if watermark_delay:
        known_category_df = known_category_df.withWatermark(
            "observed_at", watermark_delay
        )
    windows_df = known_category_df.groupBy(
        F.window("observed_at", window_duration, slide_duration)
    ).agg(
        drift.category_counts(),
        F.count("*").alias("reports"),
        F.avg("impact_rating").alias("mean_impact"),
    )
    scored_df = drift.judge(
        windows_df.withColumn("baseline", F.lit(baseline))
    ).selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "reports",
        *drift.VERDICT_COLUMNS,
        "mean_impact",
    )
    key_columns = ["window_start"]
    run_stream(
        scored_df,
        store,
        TIME_WINDOWS_PATH,
        lambda updates_df, batch: batch.upsert(
            TIME_WINDOWS_PATH, updates_df, key_columns
        ),
        trigger,
    )
    schema = f"window_start timestamp, window_end timestamp, reports bigint, {_VERDICT_SCHEMA}, mean_impact double"
    return read_upsert_table(store, TIME_WINDOWS_PATH, schema, key_columns)


def monitor_campuses(
    raw_df: DataFrame,
    store: Store,
    window_config: drift.CountWindows = drift.CountWindows(),
    trigger: Pace = Pace(),
) -> DataFrame:
    """Compare each campus's count-based windows with its first window, which is the baseline.

    The state per campus is its report count, its baseline window and its incomplete windows. Within
    a micro-batch, reports are numbered with a range-partitioned sort, so that the largest campus is
    not processed by a single task.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        projected_df = batch_df.select(
            "complaint_id", "arrival_no", "campus", "category"
        )
        deduplicated_df = batch.unseen(
            top_n_per_key(projected_df, ["complaint_id"], ["arrival_no"]),
            "complaint_id",
            SEEN_REPORTS_PATH,
        )
        valid_df = batch.append(SEEN_REPORTS_PATH, deduplicated_df).filter(
            f"campus IS NOT NULL AND {drift.KNOWN_CATEGORY}"
        )
        state_df = batch.state(
            CAMPUS_STATE_PATH, ["campus"], valid_df.select("campus").distinct()
        )
        windows_df = materialize(_extend_windows(valid_df, state_df, window_config))
        baselines_df = windows_df.filter("window_no = 0").selectExpr(
            "campus", "counts AS baseline"
        )
        completed_df = drift.judge(
            join_dimension(
                windows_df.filter(f"grown AND reports = {window_config.size}"),
                baselines_df,
                ["campus"],
            )
        )
        retain_condition = f"window_no = 0 OR reports < {window_config.size}"
        new_state_df = windows_df.groupBy("campus").agg(
            F.expr(f"max(window_no * {window_config.step} + reports) AS seen"),
            F.expr(
                f"collect_list(struct({', '.join(_WINDOW_FIELDS)})) FILTER (WHERE {retain_condition}) AS windows"
            ),
        )
        verdicts_df = completed_df.select(
            "campus",
            "window_no",
            "first_arrival_no",
            "last_arrival_no",
            *drift.VERDICT_COLUMNS,
        )
        run_concurrently(
            store.spark,
            partial(batch.append, CAMPUS_WINDOWS_PATH, verdicts_df),
            partial(batch.upsert, CAMPUS_STATE_PATH, new_state_df, ["campus"]),
        )

    run_stream(raw_df, store, CAMPUS_WINDOWS_PATH, process_batch, trigger)
    schema = f"campus string, window_no bigint, first_arrival_no bigint, last_arrival_no bigint, {_VERDICT_SCHEMA}"
    return store.read(CAMPUS_WINDOWS_PATH, schema)


def _extend_windows(
    reports_df: DataFrame, state_df: DataFrame | None, window_config: drift.CountWindows
) -> DataFrame:
    """Merge new reports into the window state. ``grown`` flags the windows that received new reports."""
    numbered_df = add_row_numbers(
        reports_df.drop("complaint_id"), ["campus", "arrival_no"]
    ).rows
    offsets_df = numbered_df.groupBy("campus").agg(F.expr("-min(position) AS shift"))
    if state_df is not None:
        offsets_df = offsets_df.join(state_df, "campus", "left").selectExpr(
            "campus", "shift + coalesce(seen, 0) AS shift"
        )
    delta_df = (
        join_dimension(numbered_df, offsets_df, ["campus"], hot_in=numbered_df)
        .withColumn("window_no", window_config.holding("(position + shift)"))
        .groupBy("campus", "window_no")
        .agg(
            F.count("*").alias("reports"),
            drift.category_counts(),
            F.min("arrival_no").alias("first_arrival_no"),
            F.max("arrival_no").alias("last_arrival_no"),
            F.lit(True).alias("grown"),
        )
    )
    if state_df is None:
        return delta_df
    return (
        delta_df.unionByName(
            state_df.selectExpr("campus", "inline(windows)", "false AS grown")
        )
        .groupBy("campus", "window_no")
        .agg(
            F.sum("reports").alias("reports"),
            drift.summed_counts(),
            F.min("first_arrival_no").alias("first_arrival_no"),
            F.max("last_arrival_no").alias("last_arrival_no"),
            F.bool_or("grown").alias("grown"),
        )
    )
