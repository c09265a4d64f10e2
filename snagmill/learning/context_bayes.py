"""An independent Naive Bayes baseline for cross-checking the text models.

It uses the attributes of the ARFF export: Bernoulli features for word presence and facility
type, and four numeric features modelled as Gaussians.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmill.functions.expressions import sql_list, sql_text
from snagmill.learning.tfidf import compute_term_stats
from snagmill.runtime import checkpoint, collect_summary

VOCABULARY_SIZE = 3000
NUMERIC_FEATURES = ("hour", "occupancy_pct", "humidity_pct", "impact_rating")
INPUT_COLUMNS = ("complaint_id", "category", "facility_type", *NUMERIC_FEATURES)
# The numeric features are integers, so floor their variance at the variance of the rounding error.
MIN_VARIANCE = 1 / 12


def predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return (complaint_id, category, predicted_category) for ``test_df``. Both inputs need unigram ``terms``."""
    binary_features = F.expr(
        "array_union(terms, array('facility_type=' || facility_type))"
    )
    train_df = train_df.withColumn("terms", binary_features)
    test_df = test_df.withColumn("terms", binary_features)
    moments = [
        f"array(avg({name}), greatest({MIN_VARIANCE}D, var_pop({name}))) AS {name}"
        for name in NUMERIC_FEATURES
    ]
    class_stats_df = train_df.groupBy("category").agg(
        F.count("*").alias("reports"), *map(F.expr, moments)
    )
    class_stats = sorted(
        collect_summary(class_stats_df), key=lambda row: row["category"]
    )
    if not class_stats:
        return test_df.selectExpr(
            "complaint_id", "category", "string(NULL) AS predicted_category"
        )

    class_indices = range(len(class_stats))
    smoothed_probs = [
        f"(count_if(category = {sql_text(row['category'])}) + 1) / {row['reports'] + 2}"
        for row in class_stats
    ]
    term_probs_df = checkpoint(
        train_df.selectExpr("category", "explode(terms) AS term")
        .join(
            F.broadcast(compute_term_stats(train_df, VOCABULARY_SIZE, min_documents=1)),
            "term",
            "left_semi",
        )
        .groupBy("term")
        .agg(
            *[
                F.expr(f"{smoothed_probs[class_idx]} AS p{class_idx}")
                for class_idx in class_indices
            ]
        )
    )
    all_absent_log_probs = term_probs_df.selectExpr(
        *[f"sum(ln(1 - p{class_idx}))" for class_idx in class_indices]
    ).first()

    def build_score_sql(class_idx: int) -> str:
        parts = [
            f"{math.log(class_stats[class_idx]['reports']) + all_absent_log_probs[class_idx]!r}D"
        ]
        for name in NUMERIC_FEATURES:
            mean, variance = class_stats[class_idx][name]
            parts.append(
                f"(pow({name} - {mean!r}D, 2) / {variance!r}D + ln({variance!r}D)) / -2"
            )
        return " + ".join(
            [*parts, f"nvl(sum(ln(p{class_idx} / (1 - p{class_idx}))), 0)"]
        )

    class_labels = sql_list(row["category"] for row in class_stats)
    return (
        test_df.withColumn("term", F.explode("terms"))
        .join(F.broadcast(term_probs_df), "term", "left")
        .groupBy("complaint_id", "category", *NUMERIC_FEATURES)
        .agg(
            F.expr(f"array({', '.join(map(build_score_sql, class_indices))}) AS scores")
        )
        .selectExpr(
            "complaint_id",
            "category",
            f"element_at(array{class_labels}, int(array_position(scores, array_max(scores)))) AS predicted_category",
        )
    )
