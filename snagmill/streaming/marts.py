"""Data marts that are maintained incrementally from event and fact streams."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snagmill.domain import UNSPECIFIED
from snagmill.live import views
from snagmill.preparation.integration import service_daily
from snagmill.sources.store import Store
from snagmill.streaming.sinks import MicroBatch, Pace, read_upsert_table, run_stream

SERVICE_DAILY_PATH = "marts/service_daily"
FACILITY_MART_PATH = "marts/live_facility"


def maintain_service_daily(
    events_df: DataFrame, store: Store, trigger: Pace = Pace()
) -> DataFrame:
    """Upsert the daily service metrics that each micro-batch updates, and return the table.

    There is no watermark, because late events must always be counted.
    """
    key_columns = ["full_date", "facility"]
    run_stream(
        service_daily(events_df),
        store,
        SERVICE_DAILY_PATH,
        lambda updates_df, batch: batch.upsert(
            SERVICE_DAILY_PATH, updates_df, key_columns
        ),
        trigger,
    )
    schema = """full_date date, facility string, service_sessions bigint, report_conversions bigint,
        mean_dwell_seconds double"""
    return read_upsert_table(store, SERVICE_DAILY_PATH, schema, key_columns)


def maintain_facility_mart(
    facts_df: DataFrame, locations_df: DataFrame, store: Store, trigger: Pace = Pace()
) -> DataFrame:
    """Add incoming facts to the totals per facility and category, and return the mart.

    Facts are pre-aggregated by location before the dimension join, so a hot key can't skew the join.
    """
    key_columns = ["facility", "category"]

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        delta_df = views.located_totals(batch_df, locations_df).fillna(
            UNSPECIFIED, "facility"
        )
        batch.accumulate(FACILITY_MART_PATH, delta_df, key_columns, views.FACT_TOTALS)

    run_stream(facts_df, store, FACILITY_MART_PATH, process_batch, trigger)
    schema = """facility string, category string, reports bigint, urgent_reports bigint,
        rating_total bigint, refreshed_at timestamp"""
    return read_upsert_table(store, FACILITY_MART_PATH, schema, key_columns).selectExpr(
        *key_columns, "reports", *views.MART_MEASURES
    )
