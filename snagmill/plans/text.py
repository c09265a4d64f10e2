"""Jobs that train and evaluate text classifiers for report categories."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snagmill.learning import (
    comparison,
    context_bayes,
    evaluation,
    naive_bayes,
    tfidf,
    topics,
)
from snagmill.learning.classifiers import HOLDOUT, VALIDATION, Experiment
from snagmill.learning.naive_bayes import TextModel
from snagmill.operators.term_search import exact_neighbours
from snagmill.plans.inputs import InputSource, Inputs
from snagmill.runtime import (
    checkpoint,
    collect_summary,
    run_concurrently,
    materialize,
    create_local_table,
)
from snagmill.sources.store import Store

CALIBRATION_PATH = "models/temperature"
CONFUSION_MATRIX_PATH = "reports/confusion_matrix"
COMPARISON = "reports/classifiers"
CONTEXT_BAYES_PATH = "reports/context_bayes"

_LABEL_COLUMNS = ("complaint_id", "category", "evaluation_fold")


def _compute_validation_losses(documents: DataFrame) -> list[float | None]:
    return naive_bayes.log_losses(
        TextModel.fit(documents.filter(VALIDATION.train)),
        documents.filter(VALIDATION.test),
    )


def _export_model(documents: DataFrame, store: Store) -> None:
    model, losses = run_concurrently(
        store.spark,
        partial(TextModel.fit, documents),
        partial(_compute_validation_losses, documents),
    )
    replace(model, temperature=naive_bayes.best_temperature(losses)).save(store)


def export_text_model(inputs: Inputs, store: Store) -> None:
    """Save the model for live scoring, trained on all clean reports and calibrated on the validation fold."""
    _export_model(inputs.documents("category", "evaluation_fold"), store)


def _predict_holdout(inputs: Inputs, *extra_columns: str) -> DataFrame:
    documents = inputs.documents(*_LABEL_COLUMNS, *extra_columns)
    return TextModel.fit(documents.filter(HOLDOUT.train)).classify(
        documents.filter(HOLDOUT.test)
    )


def text_vocabulary(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the most frequent unigrams and bigrams in the reports, with their inverse document frequencies."""
    inputs = Inputs.of(spark, data)
    return tfidf.compute_term_stats(
        tfidf.with_terms(inputs.clean("complaint_clean"), inputs.stop_words())
    )


def tfidf_weights(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute L2-normalised TF-IDF weights, with one row per report and term."""
    documents = Inputs.of(spark, data).documents("complaint_id")
    return tfidf.compute_term_weights(documents, tfidf.Vocabulary.fit(documents))


def latent_text_topics(
    spark: SparkSession, data: InputSource, count: int = topics.TOPICS
) -> DataFrame:
    """Extract the top latent topics from the report texts, with topic strengths and term loadings."""
    return topics.latent_topics(Inputs.of(spark, data).documents("complaint_id"), count)


def naive_bayes_model(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Train the category model on all clean reports, and save it with the stored temperature, if any."""
    model = TextModel.fit(Inputs.of(spark, data).documents("category"))
    store = Store(spark, output)
    if store.paths(CALIBRATION_PATH):
        model = replace(
            model, temperature=store.read_document(CALIBRATION_PATH)["temperature"]
        )
    model.save(store)
    return model.as_table(spark)


def temperature_calibration(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Find and save the calibration temperature that minimises log loss on the validation fold."""
    losses = _compute_validation_losses(
        Inputs.of(spark, data).documents("category", "evaluation_fold")
    )
    best_temp = naive_bayes.best_temperature(losses)
    store = Store(spark, output)
    store.write_document(CALIBRATION_PATH, {"temperature": best_temp})
    if store.paths(naive_bayes.NAME):
        replace(TextModel.load(store), temperature=best_temp).save(store)
    trials = [
        (step, temp, losses[step], temp == best_temp)
        for step, temp in enumerate(naive_bayes.TEMPERATURES)
    ]
    return create_local_table(
        spark, trials, "step int, temperature double, log_loss double, best boolean"
    )


def naive_bayes_holdout(spark: SparkSession, data: InputSource) -> DataFrame:
    """Classify the holdout reports, whose wording is unseen in training, with Naive Bayes."""
    predictions = _predict_holdout(Inputs.of(spark, data))
    return predictions.select(
        "complaint_id", "category", "predicted_category", "probability"
    )


def knn_holdout(spark: SparkSession, data: InputSource) -> DataFrame:
    """Classify the holdout reports by a vote of their nine nearest neighbours in the training set."""
    experiment = Experiment.of(
        Inputs.of(spark, data).documents(*_LABEL_COLUMNS), {"test": HOLDOUT}
    )
    return experiment.predict_by_neighbours().drop("scope", "model")


def nearest_training_reports(
    spark: SparkSession, data: InputSource, k: int = 9
) -> DataFrame:
    """Return the exact ``k`` nearest training reports for each holdout report, to help explain k-NN predictions."""
    experiment = Experiment.of(
        Inputs.of(spark, data).documents(*_LABEL_COLUMNS), {"test": HOLDOUT}
    )
    vectors = experiment.vectors.selectExpr(
        "training", "complaint_id AS id", "category", "indices", "weights"
    )
    neighbours = exact_neighbours(
        vectors.filter("NOT training"),
        vectors.filter("training"),
        experiment.widths["test"],
        k,
    )
    return neighbours.selectExpr(
        "id AS complaint_id",
        "rank AS neighbour_rank",
        "item.id AS neighbour_id",
        "item.category AS neighbour_category",
        "similarity",
    )


def learned_classifier_holdout(
    spark: SparkSession, data: InputSource, max_training_rows: int | None = None
) -> DataFrame:
    """Classify the holdout reports with a decision tree, two tree ensembles, an SVM and a neural network."""
    experiment = Experiment.of(
        Inputs.of(spark, data).documents(*_LABEL_COLUMNS), {"test": HOLDOUT}
    )
    return experiment.predict_by_learners(max_training_rows).drop("scope")


def context_bayes_holdout(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Classify the holdout reports from text, location and context features, as an independent cross-check."""
    documents = Inputs.of(spark, data).documents(
        *context_bayes.INPUT_COLUMNS, "evaluation_fold", pairs=False
    )
    predictions = materialize(
        context_bayes.predict(
            documents.filter(HOLDOUT.train), documents.filter(HOLDOUT.test)
        )
    )
    scores = evaluation.score_report(evaluation.confusion(predictions))
    Store(spark, output).write_document(CONTEXT_BAYES_PATH, collect_summary(scores))
    return predictions


def classifier_comparison(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Compare seven classifiers with a baseline, report on the best and export the live model."""
    inputs = Inputs.of(spark, data)
    store = Store(spark, output)
    documents = inputs.documents(*comparison.INPUT_COLUMNS)
    (scores, report), leakage_stats, _ = run_concurrently(
        spark,
        partial(comparison.compare, documents),
        leakage_audit(spark, inputs).first,
        partial(_export_model, documents, store),
    )
    store.write_document(COMPARISON, {**report, "leakage": leakage_stats.asDict()})
    return scores


def grouped_cv_folds(spark: SparkSession, data: InputSource) -> DataFrame:
    """Assign four balanced cross-validation folds, keeping each template group within one fold."""
    return evaluation.grouped_folds(
        Inputs.of(spark, data).clean("template_group", "category", "evaluation_fold")
    )


def leakage_audit(spark: SparkSession, data: InputSource) -> DataFrame:
    """Check whether texts or template groups in the test fold also appear in the other folds."""
    return evaluation.leakage(
        Inputs.of(spark, data).clean(
            "evaluation_fold", "complaint_clean", "template_group"
        )
    )


def classification_metrics(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Evaluate the deployed model's stored predictions against the reporter-assigned categories."""
    confusion_counts = checkpoint(
        evaluation.confusion(Inputs.of(spark, data).table("live_complaints"))
    )
    Store(spark, output).write_document(
        CONFUSION_MATRIX_PATH, evaluation.confusion_matrix(confusion_counts)
    )
    return evaluation.score_report(confusion_counts)


def subgroup_performance(spark: SparkSession, data: InputSource) -> DataFrame:
    """Evaluate the text model's holdout performance by channel and facility type."""
    predictions = _predict_holdout(Inputs.of(spark, data), *comparison.SUBGROUPS)
    return evaluation.subgroup_scores(predictions, comparison.SUBGROUPS)


def bootstrap_macro_f1(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the macro-F1 of the stored predictions with a 95% bootstrap confidence interval."""
    interval = evaluation.bootstrap_macro_f1(
        evaluation.confusion(Inputs.of(spark, data).table("live_complaints"))
    )
    schema = (
        "reports bigint, macro_f1 double, resamples int, ci_low double, ci_high double"
    )
    return create_local_table(spark, [interval], schema)


def mcnemar_test(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compare a newly trained model with the deployed model on the live reports using McNemar's test."""
    inputs = Inputs.of(spark, data)
    reports = inputs.table("live_complaints").withColumnRenamed(
        "predicted_category", "deployed"
    )
    rescored = TextModel.fit(inputs.documents("category")).classify_live(reports)
    return evaluation.mcnemar(
        rescored.withColumnRenamed("predicted_category", "new"), "new", "deployed"
    )
