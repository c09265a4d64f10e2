"""The end-to-end nightly batch pipeline and the model registry record written as its last step."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from snagmill.domain import TEST_FOLD, VALIDATION_FOLD
from snagmill.learning.evaluation import CV_FOLDS
from snagmill.mining import drift
from snagmill.plans import (
    clusters,
    forecasts,
    images,
    marts,
    mining,
    preparation,
    publishing,
    text,
    warehouse,
)
from snagmill.plans.inputs import InputSource, Inputs
from snagmill.preparation import catalog
from snagmill.publishing import pages
from snagmill.runtime import collect_summary, run_concurrently, create_local_table
from snagmill.sources import csv_files
from snagmill.sources.store import DOCUMENT_FILENAME, JSON_OPTIONS, Store, as_json
from snagmill.warehouse import loading, snowflake, star

MODEL_REGISTRY_PATH = "reports/model_registry"
ANALYTICS_PATH = "reports/analytics"

# Registry status of every model until it is manually approved.
MODEL_STATUS = {
    "version": "2.0.0",
    "stage": "academic-benchmark",
    "approval": "human review required",
}
EVALUATION_CONFIG = {
    "selection_fold": VALIDATION_FOLD,
    "test_fold": TEST_FOLD,
    "cv_folds": CV_FOLDS,
}
MONITORING_CONFIG = {
    "drift_metric": "Jensen-Shannon divergence",
    "drift_threshold": drift.THRESHOLD,
    "retraining_trigger": "a window of new reports reaches the drift threshold",
}
TRAINING_COLUMNS = ("complaint_id", "category", "evaluation_fold", "complaint_clean")

# Each stage depends only on the prepared inputs and writes its own outputs. Ordered slowest first.
STAGES = (
    text.classifier_comparison,
    clusters.clustering_comparison,
    forecasts.resolution_model_comparison,
    warehouse.warehouse_reconciliation,
    images.image_classifier,
    preparation.integrate_sources,
    mining.validated_rules,
    forecasts.anomaly_detection,
    mining.spatial_autocorrelation,
    mining.web_usage_summary,
    mining.drift_windows,
    marts.health_mart,
    marts.location_summary_mart,
    marts.dashboard_analytics,
    publishing.arff_export,
    publishing.public_page_export,
)
# Small results that are written only as part of the analytics document.
VIEWS = (
    marts.hotspot_heatmap,
    mining.spatial_grid,
    mining.route_transitions,
    mining.field_correlations,
)
REPORTS = (
    marts.DASHBOARD_PATH,
    preparation.QUALITY_REPORT,
    text.COMPARISON,
    forecasts.REGRESSION_REPORT,
    forecasts.ANOMALY_REPORT,
    mining.RULE_SUMMARY_PATH,
    mining.SPATIAL_SUMMARY_PATH,
    mining.DRIFT_SUMMARY_PATH,
    clusters.COMPARISON,
    images.CLASSIFIER_REPORT,
    warehouse.RECONCILIATION,
)

# Search terms grow with the data, so their metrics are written as JSON Lines next to the analytics document.
_WEB_USAGE = "web_usage"
_WEB_SCHEMA = """section string, name string, events bigint, conversions bigint, conversion_rate double,
    mean_dwell_seconds double"""


def model_registry_record(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    model_name: str = "naive_bayes",
) -> DataFrame:
    """Register a model with its training data checksum, drifted window count and pending approval status."""
    reports_df = Inputs.of(spark, data).clean(
        *TRAINING_COLUMNS, "observed_at", "impact_rating", reused=True
    )
    (row_count, checksum), flagged_windows = run_concurrently(
        spark,
        partial(catalog.checksum, reports_df, TRAINING_COLUMNS),
        lambda: drift.sliding_drift(reports_df).filter("drift").count(),
    )
    record = {
        "model_name": model_name,
        **MODEL_STATUS,
        "dataset_rows": row_count,
        "dataset_checksum": checksum,
        "flagged_windows": flagged_windows,
        "recorded_at": datetime.now(timezone.utc),
    }
    Store(spark, output).write_document(
        MODEL_REGISTRY_PATH,
        record | {"evaluation": EVALUATION_CONFIG, "monitoring": MONITORING_CONFIG},
    )
    schema = """model_name string, version string, stage string, approval string, dataset_rows bigint,
        dataset_checksum bigint, flagged_windows bigint, recorded_at timestamp"""
    return create_local_table(spark, [record.values()], schema)


def batch_run(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    governance: dict | None = None,
) -> DataFrame:
    """Run the full pipeline from sources to warehouse, models and exports, and return output row counts.

    The sources are cleaned once. Every output is replaced atomically, so an interrupted run is safe
    to restart. ``governance`` holds extra keyword arguments for `metadata_catalog`.
    """
    inputs = Inputs.of(spark, data).prepared()
    store = Store(spark, output)
    stage_tasks = [partial(stage, spark, inputs, store.root) for stage in STAGES]
    stage_tasks.append(
        partial(
            preparation.metadata_catalog,
            spark,
            inputs,
            store.root,
            **(governance or {}),
        )
    )
    view_tasks = [
        lambda view=view: collect_summary(view(spark, inputs)) for view in VIEWS
    ]
    view_results = run_concurrently(spark, *stage_tasks, *view_tasks, width=6)[
        len(stage_tasks) :
    ]
    reports = dict(
        zip(
            REPORTS,
            run_concurrently(
                spark, *[partial(store.read_document, name) for name in REPORTS]
            ),
        )
    )
    analytics = {name.split("/")[-1]: report for name, report in reports.items()}
    analytics |= {view.__name__: rows for view, rows in zip(VIEWS, view_results)}
    rules_df = spark.read.options(**csv_files.READ_OPTIONS).csv(
        store.path(mining.RULES_PATH)
    )
    with store.publishing(ANALYTICS_PATH) as output_dir:
        web_usage_df = spark.read.schema(_WEB_SCHEMA).json(
            store.path(mining.WEB_USAGE_PATH)
        )
        web_usage_df.write.options(**JSON_OPTIONS).json(f"{output_dir}/{_WEB_USAGE}")
        document = analytics | {
            "published_rules": collect_summary(rules_df),
            "web_usage_folder": _WEB_USAGE,
        }
        store.files.write_text(f"{output_dir}/{DOCUMENT_FILENAME}", as_json(document))

    best_model = reports[text.COMPARISON].get("best_model", {}).get("name")
    output_dfs = {
        "clean_rows": store.read(preparation.INTEGRATED),
        "star_facts": loading.read(store, star.NAME, star.FACT),
        "snowflake_facts": loading.read(store, snowflake.NAME, snowflake.FACT),
        "rollup_rows": store.read(marts.LOCATION_ROLLUP_PATH),
        "rule_count": rules_df,
        "export_pages": pages.read_manifest(store),
    }
    _, *counts = run_concurrently(
        spark,
        partial(model_registry_record, spark, inputs, store.root, best_model),
        *[df.count for df in output_dfs.values()],
    )
    totals = {
        "raw_rows": int(reports[preparation.QUALITY_REPORT]["raw_rows"]),
        **dict(zip(output_dfs, counts)),
        "flagged_windows": reports[mining.DRIFT_SUMMARY_PATH]["flagged_windows"],
    }
    schema = ", ".join(
        ["status string", *[f"{name} bigint" for name in totals], "best_model string"]
    )
    return create_local_table(spark, [("ok", *totals.values(), best_model)], schema)


def analytics_publication(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    governance: dict | None = None,
) -> DataFrame:
    """Run the batch pipeline and return the main entries of the published analytics, registry and catalog."""
    store = Store(spark, output)
    batch_run(spark, data, store.root, governance)
    return read_published_entries(store)


def read_published_entries(store: Store) -> DataFrame:
    """Read the main entries of the published files as (document, entry, number, text) rows."""
    analytics, registry, catalog_doc = map(
        store.read_document, (ANALYTICS_PATH, MODEL_REGISTRY_PATH, preparation.CATALOG)
    )
    documents: dict[str, dict[str, Any]] = {
        "analytics": {
            "health_score": analytics["dashboard"]["summary"]["health_score"]["value"],
            "rules": len(analytics["published_rules"]),
            **{
                f"quality:{metric}": value
                for metric, value in analytics["data_quality"].items()
            },
            **{
                f"warehouse:{measure}": value
                for measure, value in analytics["warehouse"].items()
            },
            **{
                f"transition:{row['transition_rank']}": row["transitions"]
                for row in analytics["route_transitions"]
            },
        },
        "registry": {
            "approval": registry["approval"],
            "flagged_windows": registry["flagged_windows"],
            "drift_metric": registry["monitoring"]["drift_metric"],
            **registry["evaluation"],
        },
        "catalogue": {"rows": catalog_doc["rows"], **catalog_doc["governance"]},
    }
    rows = [
        (
            (document, entry, None, value)
            if isinstance(value, str | None)
            else (document, entry, float(value), None)
        )
        for document, entries in documents.items()
        for entry, value in entries.items()
    ]
    web_usage_df = store.spark.read.schema(_WEB_SCHEMA).json(
        f"{store.path(ANALYTICS_PATH)}/{_WEB_USAGE}"
    )
    web_entries_df = web_usage_df.filter(
        "section IN ('route', 'search') AND name IS NOT NULL"
    ).selectExpr(
        "'analytics'",
        "section || ':' || name",
        "IF(section = 'route', events, conversion_rate)",
        "string(NULL)",
    )
    entries_df = create_local_table(
        store.spark, rows, "document string, entry string, number double, text string"
    )
    return entries_df.union(web_entries_df)
