"""Merge batch and live reports into a single searchable feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmill.functions.text import location_label
from snagmill.functions.times import MICROS_PER_DAY, add_microseconds
from snagmill.runtime import materialize
from snagmill.sources.store import Store

NAME = "public/explorer"
BATCH_COLUMNS = (
    "complaint_id",
    "category",
    "facility",
    "room",
    "observed_at",
    "impact_rating",
    "status",
    "complaint_clean",
)
FEED_COLUMNS = ("id", "category", "location", "observed_at", "rating", "status", "text")
CSV_HEADER = (
    "id",
    "category",
    "location",
    "observed_at",
    "impact",
    "status",
    "complaint",
)


def merge_report_feeds(batch: DataFrame, live: DataFrame) -> DataFrame:
    """Return one row per report ID with its ``origin``; batch records take precedence over live ones."""

    def to_feed_entries(
        reports: DataFrame, origin: str, id_col: str, location_col: str, text_col: str
    ) -> DataFrame:
        fields = f"category, {location_col} AS location, observed_at, impact_rating AS rating, status, {text_col} AS text"
        return reports.selectExpr(
            f"{id_col} AS id", f"struct({fields}, '{origin}' AS origin) AS {origin}"
        )

    batch_with_location = batch.withColumn("location", location_label())
    return (
        to_feed_entries(
            batch_with_location, "batch", "complaint_id", "location", "complaint_clean"
        )
        .join(
            to_feed_entries(live, "live", "id", "location_label", "complaint_text"),
            "id",
            "full",
        )
        .selectExpr("id", "coalesce(batch, live) AS entry")
        .select("id", "entry.*")
    )


def search(
    feed: DataFrame,
    days: int | None = None,
    text: str | None = None,
    place: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return the reports that match all given filters; None, 0 or '' disables a filter.

    ``days`` is a lookback window from the latest report in the unfiltered feed. ``text`` and ``place``
    are matched as case-insensitive literal substrings.
    """
    predicate = F.lit(True)
    if category:
        predicate &= F.col("category") == category
    if place:
        predicate &= F.lower("location").contains(F.lower(F.lit(place)))
    if text:
        predicate &= F.lower(
            F.concat_ws(" ", "id", "category", "location", "text")
        ).contains(F.lower(F.lit(text)))
    # Materialize so the feed is computed only once. Non-matching rows keep only their timestamp.
    materialized_feed = materialize(
        feed.select(
            "observed_at", F.when(predicate, F.struct(*FEED_COLUMNS)).alias("match")
        )
    )
    matches = materialized_feed.filter("match IS NOT NULL")
    if days:
        latest_timestamp = materialized_feed.select(F.max("observed_at")).scalar()
        matches = matches.filter(
            F.col("observed_at")
            >= add_microseconds(latest_timestamp, -days * MICROS_PER_DAY)
        )
    return matches.select("match.*")


def publish(store: Store, matches: DataFrame) -> str:
    """Write the matches as CSV with all fields quoted, and return the output directory."""
    return store.write_csv(NAME, matches.toDF(*CSV_HEADER), quoteAll=True)
