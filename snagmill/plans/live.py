"""Batch jobs for form submissions and the live store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmill.images import uploads
from snagmill.learning.naive_bayes import TextModel
from snagmill.live import duplicates, submissions, upkeep, views
from snagmill.live.submissions import IntakePolicy
from snagmill.operators.joins import union_all
from snagmill.plans.inputs import DEFAULT_NOW, DEFAULT_POLICY, InputSource, Inputs
from snagmill.plans.streams import rate_counter_stream, submission_ingest_stream
from snagmill.plans.text import export_text_model
from snagmill.runtime import run_concurrently, materialize, create_local_table
from snagmill.sources.store import Store

REJECTED_REQUESTS_PATH = "quarantine/requests"
VERDICT_COUNTS_PATH = "reports/request_verdicts"
CLEAN_UPLOADS_PATH = "live/uploads"


def _get_accepted_submissions(inputs: Inputs, policy: IntakePolicy) -> DataFrame:
    return submissions.accepted(
        submissions.validate_requests(inputs.table("submission_requests"), policy)
    )


def _init_live_store(inputs: Inputs, output: str | None, *tables: str) -> Store:
    """Return the store seeded with copies of the given source tables. Existing tables are left unchanged."""
    store = Store(inputs.spark, output)
    run_concurrently(
        inputs.spark,
        *[partial(upkeep.seed, store, table, inputs.table(table)) for table in tables],
    )
    return store


def _read_live_tables(
    spark: SparkSession, data: InputSource, output: str | None, *tables: str
) -> list[DataFrame]:
    """Read live tables from the store at ``output``, falling back to the source if none have been written there."""
    store = Store(spark, output) if output else None
    if store and store.paths(upkeep.stored_name(upkeep.REPORTS)):
        return [upkeep.stored(store, table) for table in tables]
    return [Inputs.of(spark, data).table(table) for table in tables]


def screen_submissions(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    policy: IntakePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Validate each submission's headers, client rate limit and fields, and return a verdict per request."""
    validated_df = submissions.validate_requests(
        Inputs.of(spark, data).table("submission_requests"), policy
    )
    verdicts_df = materialize(validated_df.select("request_id", "verdict"))
    store = Store(spark, output)
    run_concurrently(
        spark,
        partial(
            store.write,
            REJECTED_REQUESTS_PATH,
            verdicts_df.filter(F.col("verdict") != submissions.ACCEPTED),
        ),
        lambda: store.write_document(
            VERDICT_COUNTS_PATH, dict(verdicts_df.groupBy("verdict").count().collect())
        ),
    )
    return verdicts_df


def redact_submissions(
    spark: SparkSession, data: InputSource, policy: IntakePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return accepted submissions with contact details redacted and names and images replaced by hashes."""
    redacted_df = submissions.redact(
        _get_accepted_submissions(Inputs.of(spark, data), policy), policy.pepper
    )
    return redacted_df.select("request_id", *submissions.REDACTED_COLUMNS)


def redaction_summary(
    spark: SparkSession, data: InputSource, policy: IntakePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count the PII in accepted submissions by type, without exposing any values."""
    return submissions.count_redactions(
        _get_accepted_submissions(Inputs.of(spark, data), policy), policy.pepper
    )


def triage_submissions(
    spark: SparkSession, data: InputSource, policy: IntakePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return accepted submissions with defaults applied, a risk level and an estimated repair time."""
    triaged_df = submissions.triage(
        _get_accepted_submissions(Inputs.of(spark, data), policy)
    )
    return triaged_df.select("request_id", *submissions.TRIAGE_COLUMNS)


def classify_submissions(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    policy: IntakePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Export and reload the calibrated text model, then predict a category for each accepted submission."""
    inputs = Inputs.of(spark, data)
    store = Store(spark, output)
    export_text_model(inputs, store)
    predictions_df = TextModel.load(store).classify_live(
        redact_submissions(spark, inputs, policy)
    )
    return predictions_df.select("request_id", "predicted_category", "confidence")


def submission_incident_match(
    spark: SparkSession,
    data: InputSource,
    policy: IntakePolicy = DEFAULT_POLICY,
    now: str = DEFAULT_NOW,
) -> DataFrame:
    """Match each accepted submission to the unexpired reports it duplicates and to its incident."""
    inputs = Inputs.of(spark, data)
    redacted_df = submissions.redact(
        _get_accepted_submissions(inputs, policy), policy.pepper
    )
    return duplicates.match_posts(
        redacted_df, views.unexpired(inputs.table("live_complaints"), now)
    )


def upload_image_sanitizing(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    policy: IntakePolicy = DEFAULT_POLICY,
    from_posts: bool = False,
) -> DataFrame:
    """Write an auto-oriented, downscaled, metadata-free copy of each uploaded image, or its rejection reason.

    Images are read from ``image_uploads``, or extracted from the form submissions if ``from_posts`` is set.
    """
    inputs = Inputs.of(spark, data)
    uploads_df = (
        uploads.extract_image_uploads(inputs.table("submission_requests"))
        if from_posts
        else inputs.table("image_uploads")
    )
    return Store(spark, output).write(
        CLEAN_UPLOADS_PATH, uploads.sanitize_uploads(uploads_df, policy)
    )


def live_fact_refresh(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    now: str = DEFAULT_NOW,
) -> DataFrame:
    """Load all queued reports into the fact table and return the facts joined with their locations."""
    store = _init_live_store(
        Inputs.of(spark, data),
        output,
        upkeep.REPORTS,
        upkeep.LOCATIONS,
        upkeep.FACTS,
        upkeep.QUEUE,
    )
    upkeep.refresh_facts(store, now)
    return upkeep.facts_with_places(
        upkeep.stored(store, upkeep.FACTS), upkeep.stored(store, upkeep.LOCATIONS)
    )


def retention_purge(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    now: str = DEFAULT_NOW,
) -> DataFrame:
    """Delete expired reports, rows that reference them and stale rate counters, and return a count of each."""
    store = _init_live_store(Inputs.of(spark, data), output, *upkeep.TABLES)
    return upkeep.purge(store, now)


def live_store_integrity(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Find referential integrity violations and incomplete loads in the live reports, facts, locations and queue."""
    tables = (upkeep.REPORTS, upkeep.FACTS, upkeep.LOCATIONS, upkeep.QUEUE)
    return upkeep.integrity_problems(*_read_live_tables(spark, data, output, *tables))


def live_analytics(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Compute the live dashboard metrics: total, health score, categories and busiest facilities."""
    return views.dashboard(
        *_read_live_tables(spark, data, output, upkeep.FACTS, upkeep.LOCATIONS)
    )


def live_feed_page(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    limit: int = 50,
    offset: int = 0,
    scope: str = "public",
    now: str = DEFAULT_NOW,
) -> DataFrame:
    """Return a page of unexpired live reports, newest first. The 'admin' scope includes the private hashes."""
    return views.feed_page(
        *_read_live_tables(spark, data, output, upkeep.REPORTS),
        now,
        limit,
        offset,
        scope,
    )


def live_store_cycle(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    policy: IntakePolicy = DEFAULT_POLICY,
    now: str = DEFAULT_NOW,
) -> DataFrame:
    """Ingest new submissions, complete pending loads and purge a single store, then summarize its state."""
    inputs = Inputs.of(spark, data)
    store = _init_live_store(inputs, output, *upkeep.TABLES)
    ingest_jobs = (submission_ingest_stream, rate_counter_stream)
    run_concurrently(
        spark, *[partial(job, spark, inputs, store.root, policy) for job in ingest_jobs]
    )
    upkeep.refresh_facts(store, now)
    upkeep.purge(store, now)

    row_counts = upkeep.row_counts(
        {table: upkeep.stored(store, table) for table in upkeep.TABLES}
    )
    problem_counts_df = (
        live_store_integrity(spark, inputs, store.root).groupBy("problem").count()
    )
    feed_df = live_feed_page(spark, inputs, store.root, now=now)
    return union_all(
        [
            live_analytics(spark, inputs, store.root).selectExpr(
                "section", "name", "reports AS row_count", "value"
            ),
            create_local_table(
                spark, row_counts.items(), "name string, row_count bigint"
            ).withColumn("section", F.lit("table")),
            problem_counts_df.selectExpr(
                "'problem' AS section", "problem AS name", "count AS row_count"
            ),
            feed_df.selectExpr(
                "'feed' AS section",
                "string(position) AS name",
                "1L AS row_count",
                "observed_at",
            ),
        ]
    )


def duplicate_report_groups(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return one row per group of duplicate live reports, with its span and the most similar other group."""
    return duplicates.copy_groups(Inputs.of(spark, data).table("live_complaints"))


def duplicate_report_pairs(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find all pairs of live reports that describe the same problem."""
    return duplicates.duplicate_pairs(Inputs.of(spark, data).table("live_complaints"))


def duplicate_pairs_approximate(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find duplicate pairs using a fixed number of hashes per report. May miss a few, but has no false positives."""
    return duplicates.duplicate_pairs(
        Inputs.of(spark, data).table("live_complaints"), approximate=True
    )


def incident_chains(spark: SparkSession, data: InputSource) -> DataFrame:
    """Rebuild all incidents by assigning each report to the incident of its best-matching earlier duplicate."""
    return duplicates.incident_chains(Inputs.of(spark, data).table("live_complaints"))
