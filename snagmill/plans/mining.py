"""Jobs for association rule mining, spatial analysis, web usage mining and drift detection."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmill.mining import correlations, drift, itemsets, rules, spatial, web
from snagmill.mining.apriori import Apriori
from snagmill.plans.inputs import InputSource, Inputs
from snagmill.runtime import (
    collect_summary,
    run_concurrently,
    materialize,
    create_local_table,
)
from snagmill.sources.store import Store

RULES_PATH = "mining/rules"
RULE_SUMMARY_PATH = "reports/rules"
RULE_AGREEMENT_PATH = "reports/rule_agreement"
SPATIAL_SUMMARY_PATH = "reports/spatial"
WEB_USAGE_PATH = "mining/web_usage"
DRIFT_WINDOWS_PATH = "mining/drift_windows"
DRIFT_SUMMARY_PATH = "reports/drift"

LOCAL_HOTSPOTS = 8
_COORDINATES = ("latitude", "longitude")


def _build_baskets(spark: SparkSession, data: InputSource) -> itemsets.Baskets:
    return itemsets.baskets(
        *Inputs.of(spark, data).clean_beside(
            itemsets.training_period, *itemsets.INPUT_COLUMNS
        )
    )


def frequent_itemsets(spark: SparkSession, data: InputSource) -> DataFrame:
    """Mine frequent itemsets of up to three items from the training period (the earliest 70% of reports)."""
    baskets = _build_baskets(spark, data)
    return itemsets.describe(itemsets.frequent_subsets(baskets), baskets.training_rows)


def recurring_report_patterns(
    spark: SparkSession,
    data: InputSource,
    min_support: Fraction | float = itemsets.MIN_SUPPORT,
) -> DataFrame:
    """Mine closed frequent itemsets of any size over report words and attributes."""
    documents = Inputs.of(spark, data).documents(
        *itemsets.ITEM_FIELDS.values(), pairs=False
    )
    miner = Apriori.of(
        itemsets.baskets_with_words(documents), Fraction(str(min_support))
    )
    return itemsets.describe(miner.closed_sets(), miner.total)


def candidate_rules(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return association rules that predict a category and meet the confidence threshold in the training period."""
    baskets = _build_baskets(spark, data)
    candidates = rules.candidates(itemsets.count_subsets(baskets), baskets)
    return candidates.select(
        *rules.RULE, *rules.TRAINING_MEASURES, "leverage", "conviction"
    )


def rule_holdout_tests(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the candidate rules that also hold on the latest 30% of reports, with their statistical significance."""
    baskets = _build_baskets(spark, data)
    tested_rules = rules.mine(itemsets.count_subsets(baskets), baskets)
    return tested_rules.select(
        *rules.RULE, *rules.VALIDATION_MEASURES, "p_value", "q_value", "stable"
    )


def validated_rules(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    min_lift: float | None = None,
) -> DataFrame:
    """Publish the top-ranked rules that pass holdout validation and are not made redundant by a simpler rule."""
    baskets = _build_baskets(spark, data)
    store = Store(spark, output)
    itemset_counts = itemsets.count_subsets(baskets)
    ranked_rules = rules.rank_and_prune(rules.mine(itemset_counts, baskets))
    published_rules = rules.published(ranked_rules, min_lift=min_lift)
    counts_df = ranked_rules.selectExpr(
        "count(*) AS tested_rules",
        "count_if(stable) AS stable_rules",
        "count_if(rule_rank IS NULL) AS pruned_rules",
    )
    write_rules = partial(
        store.write_csv, RULES_PATH, published_rules.sortWithinPartitions("rule_rank")
    )
    rule_counts, num_itemsets, _ = run_concurrently(
        spark, counts_df.first, itemset_counts.count, write_rules
    )
    split_sizes = {
        "training_rows": baskets.training_rows,
        "validation_rows": baskets.validation_rows,
    }
    store.write_document(
        RULE_SUMMARY_PATH,
        {**split_sizes, "frequent_itemsets": num_itemsets, **rule_counts.asDict()},
    )
    return published_rules


def rule_set_agreement(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Cross-check the published rules against an unpruned FP-growth run."""
    baskets = _build_baskets(spark, data)
    agreement = rules.cross_check(baskets)
    Store(spark, output).write_document(RULE_AGREEMENT_PATH, agreement._asdict())
    schema = "published_rules bigint, check_rules bigint, shared_rules bigint, jaccard double, itemsets_agree boolean"
    return create_local_table(spark, [agreement[:-1]], schema)


def field_correlations(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the most strongly associated pairs of categorical fields."""
    return correlations.strongest_pairs(
        Inputs.of(spark, data).clean(*correlations.FIELDS)
    )


def spatial_autocorrelation(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Measure the spatial autocorrelation (Moran's I) of reports across facilities."""
    scores = spatial.autocorrelation(
        Inputs.of(spark, data).clean("facility", *_COORDINATES, "impact_rating")
    )
    hotspots = collect_summary(
        scores.orderBy(F.desc("local_score"), "facility", *_COORDINATES).limit(
            LOCAL_HOTSPOTS
        )
    )
    summary = {
        "global_moran": hotspots[0]["global_moran"] if hotspots else 0.0,
        "local_hotspots": hotspots,
    }
    Store(spark, output).write_document(SPATIAL_SUMMARY_PATH, summary)
    return scores


def spatial_grid(spark: SparkSession, data: InputSource, size: int = 8) -> DataFrame:
    """Aggregate report counts and mean impact on a square grid over the observed area."""
    return spatial.grid_summary(
        Inputs.of(spark, data).clean(*_COORDINATES, "impact_rating", reused=True), size
    )


def grid_clusters(spark: SparkSession, data: InputSource) -> DataFrame:
    """Cluster reports using the dense cells of a coarse spatial grid."""
    reports = Inputs.of(spark, data).clean("complaint_id", *_COORDINATES, reused=True)
    return spatial.grid_clusters(reports).select(
        "complaint_id", "cell", "cell_reports", "cluster"
    )


def critical_hotspot_clusters(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find dense spatial clusters of critical reports, treating isolated reports as noise."""
    reports = Inputs.of(spark, data).clean("complaint_id", *_COORDINATES, "severity")
    return spatial.hotspots(reports.filter("severity = 'Critical'"))


def web_usage_summary(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Summarise usage and report conversions for each route and search term."""
    summary = materialize(
        web.usage_summary(Inputs.of(spark, data).table("service_events"))
    )
    Store(spark, output).write_json_lines(WEB_USAGE_PATH, summary)
    return summary


def route_transitions(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the twelve most frequent transitions between routes."""
    return web.route_transitions(Inputs.of(spark, data).table("service_events"))


def drift_windows(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Flag windows of 240 consecutive reports whose category distribution drifts from the first window."""
    reports = Inputs.of(spark, data).clean(
        "observed_at", "complaint_id", "category", "impact_rating"
    )
    windows = materialize(drift.sliding_drift(reports))
    store = Store(spark, output)
    counts_df = windows.selectExpr(
        "count(*) AS windows", "count_if(drift) AS flagged_windows"
    )
    window_counts, _ = run_concurrently(
        spark,
        counts_df.first,
        partial(store.write_json_lines, DRIFT_WINDOWS_PATH, windows),
    )
    store.write_document(
        DRIFT_SUMMARY_PATH, {"threshold": drift.THRESHOLD, **window_counts.asDict()}
    )
    return windows
