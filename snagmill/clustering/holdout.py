"""Holdout evaluation of clustering methods.

Features, hyperparameters and centroids are fitted on a random half of the reports. The held-out half is
assigned to clusters using only the saved models, then reclustered with the selected hyperparameters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmill.clustering import features, methods
from snagmill.clustering.centroids import with_nearest_centre
from snagmill.clustering.features import FeatureModel
from snagmill.clustering.methods import CentroidMethods, Clustering
from snagmill.domain import SEED
from snagmill.operators.joins import union_all
from snagmill.operators.ordering import sample_exact_fraction
from snagmill.runtime import run_concurrently, create_local_table
from snagmill.sources.store import Store

FEATURE_MODEL_PATH = "models/cluster_features"
KMEANS_MODEL_PATH = "models/kmeans"

TUNING, EVALUATION = "tuning", "evaluation"
SCHEMA = """method string, complaint_id string, half string, features array<double>, parameter double, cluster int,
    assigned_cluster int, silhouette double, davies_bouldin double"""


def evaluate(
    reports: DataFrame, stop_words: Sequence[str], store: Store
) -> tuple[DataFrame, dict[str, Any]]:
    """Return one row per report and method, plus a summary of split sizes, parameter searches and scores.

    If the report count is odd, the tuning split gets the extra one. Empty input produces no rows or models.
    """
    spark = store.spark
    documents = features.as_documents(reports, stop_words)
    holdout = sample_exact_fraction(documents, "complaint_id", 0.5, SEED, rounding=int)
    sizes = {TUNING: holdout.total - holdout.size, EVALUATION: holdout.size}
    if not holdout.total:
        return create_local_table(spark, [], SCHEMA), {"halves": sizes}
    splits = {
        TUNING: documents.filter(~holdout.holds),
        EVALUATION: documents.filter(holdout.holds),
    }

    store.write_document(
        FEATURE_MODEL_PATH, FeatureModel.fit(splits[TUNING]).as_document()
    )
    feature_model = FeatureModel.from_document(store.read_document(FEATURE_MODEL_PATH))
    points = {
        split: features.as_points(feature_model.apply(df), "features", sizes[split])
        for split, df in splits.items()
    }

    tuner = CentroidMethods(points[TUNING])
    clusterings = {TUNING: _fit_clusterings(tuner, methods.RADII)}
    best_params = {
        method: clustering.parameter
        for method, clustering in clusterings[TUNING].items()
    }
    with store.publishing(KMEANS_MODEL_PATH) as path:
        tuner.best_kmeans.save(path)
    if sizes[EVALUATION]:
        holdout_methods = CentroidMethods(
            points[EVALUATION],
            [best_params["kmeans"]],
            [best_params["gaussian_mixture"]],
        )
        clusterings[EVALUATION] = _fit_clusterings(
            holdout_methods, [best_params["density"]]
        )

    runs = [(split, method) for split in clusterings for method in best_params]
    scores = dict(
        zip(
            runs,
            run_concurrently(
                spark, *[clusterings[split][method].score for split, method in runs]
            ),
        )
    )
    kmeans_model = KMeansModel.load(store.path(KMEANS_MODEL_PATH))

    def get_labels(split: str, method: str) -> DataFrame:
        return clusterings[split][method].labels.select(
            "complaint_id", F.lit(method).alias("method"), "cluster"
        )

    def build_split_results(split: str) -> DataFrame:
        """Join a split's features to the union of all methods' labels, so the features are shuffled only once."""
        assigned_df = with_nearest_centre(
            points[split].rows.select("complaint_id", "features"),
            kmeans_model,
            "nearest",
        )
        joined_df = assigned_df.join(
            union_all(get_labels(split, method) for method in best_params),
            "complaint_id",
        )
        method_stats = {
            "parameter": best_params,
            "silhouette": {
                method: scores[split, method].silhouette for method in best_params
            },
            "davies_bouldin": {
                method: scores[split, method].davies_bouldin for method in best_params
            },
        }
        columns = {
            name: _select_by_method(values) for name, values in method_stats.items()
        }
        columns |= {
            "half": F.lit(split),
            "assigned_cluster": F.expr("IF(method = 'kmeans', nearest, NULL)"),
        }
        return joined_df.withColumns(columns).drop("nearest")

    summary = {
        "halves": sizes,
        "parameters": best_params,
        "searches": {
            method: clustering.search
            for method, clustering in clusterings[TUNING].items()
        },
        "scores": {
            split: {method: scores[split, method]._asdict() for method in best_params}
            for split in clusterings
        },
    }
    return (
        union_all(
            [
                create_local_table(spark, [], SCHEMA),
                *map(build_split_results, clusterings),
            ]
        ),
        summary,
    )


def _fit_clusterings(
    centroid_methods: CentroidMethods, radii: Sequence[float]
) -> Mapping[str, Clustering]:
    fit_funcs = {
        "kmeans": centroid_methods.kmeans,
        "gaussian_mixture": centroid_methods.mixture,
        "density": partial(methods.density, centroid_methods.points, radii),
    }
    return dict(
        zip(
            fit_funcs,
            run_concurrently(
                centroid_methods.points.rows.sparkSession, *fit_funcs.values()
            ),
        )
    )


def _select_by_method(values: Mapping[str, float | None]) -> Column:
    cases = [
        F.when(F.col("method") == method, F.lit(value).cast("double"))
        for method, value in values.items()
    ]
    return F.coalesce(*cases)
