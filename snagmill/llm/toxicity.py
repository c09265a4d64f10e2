"""Toxicity scoring with a sentence-level support vector machine (SVM) and a subsequence string kernel.

The kernel of two sentences is the sum of `SubsequenceKernel` over their pairs of distinct words. It
is approximated with landmark words (Nystroem; Williams and Seeger 2001), so a sentence's margin is a
sum of per-word scores. A document's score is the maximum over its sentences, regardless of its length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snagmill.llm.sentences import (
    MAX_WORD_LENGTH,
    WordScorer,
    distinct_pairs,
    distinct_words,
    make_top_sentences_udf,
)
from snagmill.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from snagmill.llm.texts import WorkerSingleton, split_words, make_text_udf
from snagmill.llm.word_cache import WordCache
from snagmill.operators.arrays import lengths_to_offsets, to_numpy
from snagmill.operators.joins import union_all
from snagmill.runtime import materialize, scratch_scope

_STEM_LENGTHS = (3, 4, 5, 7, MAX_WORD_LENGTH)
# Squared log-likelihood ratio thresholds for landmark candidates and for toxic sentences in the first round.
_LANDMARK_SCORE_THRESHOLD = 3.0**2
_TOXIC_SCORE_THRESHOLD = 7.0**2

_NEAR_BOUNDARY_MARGIN = -0.5
_NOISE_CHAR = "ǂ"
_LOGIT_PER_MARGIN = 4.0
_SENTENCES_PER_BLOCK = 1_000


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training. None of the limits applies to scoring.

    ``max_documents`` caps the labelled sample, which is drawn by hash with up to half from each class. In each
    of the ``rounds``, a document contributes up to ``sentences_per_document`` of its top-scoring sentences. The
    ``stems`` most associated with the toxic class seed the first round and guide selection of the ``landmarks``.
    ``disguises`` gives the fractions of toxic sentences augmented with one, two, ... noise characters in
    every word; larger fractions improve recall on obfuscated insults but cause more false positives.
    """

    max_documents: int = 12_000
    sentences_per_document: int = 4
    stems: int = 4_000
    landmarks: int = 512
    rounds: int = 3
    cost: float = 6.0
    disguises: Sequence[float] = (0.03, 0.01)
    kernel: SubsequenceKernel = SubsequenceKernel()


class ToxicityModel(NamedTuple):
    """A trained SVM. A sentence's margin is ``bias`` plus each word's landmark kernel values dotted with ``weights``."""

    kernel: SubsequenceKernel
    landmarks: list[str]
    weights: np.ndarray
    bias: float

    def word_scores(self, spark: SparkSession) -> WordScorer:
        scorer = WorkerSingleton(
            spark, _make_word_scorer, asdict(self.kernel), self.landmarks, self.weights
        )
        return lambda words: to_numpy(scorer.get()(words))

    def verdict(self, spark: SparkSession, text: str | Column) -> Column:
        """Return a struct of the ``score`` (0 to 1; toxic if >= 0.5) and the words of the most toxic ``sentence``."""

        def to_prediction(top_sentence: Column) -> Column:
            score = (
                1 + F.tanh((top_sentence.total + self.bias) * _LOGIT_PER_MARGIN / 2)
            ) / 2
            return F.struct(
                score.alias("score"), top_sentence.sentence.alias("sentence")
            )

        return F.transform(
            make_top_sentences_udf(self.word_scores(spark), 1, self.landmarks)(text),
            to_prediction,
        )[0]


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, the ``score`` of its full text and, as evidence, the words of its most toxic ``sentence``.

    Null and empty texts score as an empty sentence, and ties go to the first sentence. Rows are
    processed independently, so null ids and duplicate rows are preserved and empty input gives empty
    output. Other columns are ignored.
    """
    prediction = model.verdict(docs.sparkSession, text_column).alias("verdict")
    return docs.select(F.col(id_column).alias("id"), prediction).select(
        F.col("id").alias(id_column), "verdict.*"
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping all columns."""
    return docs.filter(model.verdict(docs.sparkSession, text_column).score < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model on documents or single sentences, given ``labels`` (id, toxic as 0 or 1).

    Uses multiple-instance learning (Andrews et al. 2002): a toxic document has at least one toxic sentence
    and a clean one has none. Each round assigns a document's label to its top-scoring sentence and to other
    high-scoring ones, then refits. The first round scores by word stems associated with the toxic class.
    Null ids and labels are dropped, conflicting labels resolve to toxic, and texts are deduplicated.
    With no toxic examples, the model classifies everything as clean.
    """
    with scratch_scope(docs.sparkSession):
        sample_df = _sample_labelled_docs(
            docs, labels, config.max_documents, id_column, text_column
        )
        stem_scorer, clean_sentences = _fit_stem_scorer(sample_df, config.stems), set()
        word_scorer, threshold, landmarks = stem_scorer, _TOXIC_SCORE_THRESHOLD, []
        for _ in range(config.rounds):
            top_sentences = F.posexplode(
                make_top_sentences_udf(
                    word_scorer, config.sentences_per_document, landmarks
                )("text")
            )
            selected_df = sample_df.select("toxic", top_sentences).filter(
                (F.col("pos") == 0) | (F.col("col.total") > threshold)
            )
            examples = selected_df.select("col.sentence", "toxic").collect()
            clean_sentences |= {
                sentence for sentence, is_toxic in examples if not is_toxic
            }
            toxic_sentences = {
                sentence for sentence, is_toxic in examples if is_toxic and sentence
            }
            model = _fit_svm(
                sorted(toxic_sentences), sorted(clean_sentences), stem_scorer, config
            )
            word_scorer, landmarks = (
                model.word_scores(docs.sparkSession),
                model.landmarks,
            )
            threshold = _NEAR_BOUNDARY_MARGIN - model.bias
    return model


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    valid_labels = labels.select(
        F.col(id_column).alias("id"), (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    texts = docs.select(
        F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")
    )
    matched_labels = materialize(
        valid_labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "id", "left_semi")
    )
    class_dfs = (
        matched_labels.filter(F.col("toxic") == label) for label in (False, True)
    )
    sampled_labels = union_all(
        df.orderBy(F.xxhash64("id")).limit(sample_size // 2) for df in class_dfs
    )
    deduplicated_df = (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    return materialize(
        deduplicated_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
    )


def _fit_stem_scorer(sample_df: DataFrame, max_stems: int) -> WordScorer:
    """Fit the initial word scorer: the mean squared log-likelihood ratio of a word's stems for the toxic class."""
    toxic_prior = sample_df.agg(
        F.expr("(count_if(toxic) + 1) / (count(*) + 2)")
    ).first()[0]
    stems_df = sample_df.select(
        "toxic",
        F.explode(make_text_udf(_distinct_stems, "array<string>")("text")).alias(
            "stem"
        ),
    )
    n_toxic = F.count_if("toxic")
    n_total = F.count("*")
    llr_terms = [
        n * F.ln(F.greatest(n, F.lit(1)) / (n_total * p))
        for n, p in ((n_toxic, toxic_prior), (n_total - n_toxic, 1 - toxic_prior))
    ]
    scored_df = (
        stems_df.groupBy("stem")
        .agg(
            F.when(n_toxic > n_total * toxic_prior, llr_terms[0] + llr_terms[1]).alias(
                "ratio"
            )
        )
        .dropna()
    )
    top_stems = scored_df.orderBy(F.desc("ratio"), "stem").limit(max_stems).toArrow()
    vocabulary = top_stems["stem"].combine_chunks()
    squared_llrs = np.append(to_numpy(top_stems["ratio"]) ** 2, 0)
    return lambda words: np.mean(
        [
            squared_llrs[pc.index_in(stems, vocabulary).fill_null(-1)]
            for stems in _extract_stems(words)
        ],
        axis=0,
    )


def _extract_stems(words: pa.Array) -> list[pa.Array]:
    return [pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS]


def _distinct_stems(texts: pa.Array) -> pa.Array:
    words, rows, codes = distinct_words(texts)
    stems = pa.concat_arrays(_extract_stems(words)).dictionary_encode()
    codes_by_length = to_numpy(stems.indices).reshape(len(_STEM_LENGTHS), len(words))
    rows, codes = distinct_pairs(
        np.tile(rows, len(codes_by_length)), codes_by_length[:, codes].ravel()
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
        stems.dictionary.take(codes),
    )


def _fit_svm(
    toxic_sentences: Sequence[str],
    clean_sentences: Sequence[str],
    stem_scorer: WordScorer,
    config: TrainingConfig,
) -> ToxicityModel:
    """Fit the SVM on labelled sentences, augmenting some toxic ones with noise characters in every word."""
    if not toxic_sentences:
        return ToxicityModel(config.kernel, [], np.empty(0), -1.0)
    landmarks = _select_landmarks(toxic_sentences, clean_sentences, stem_scorer, config)
    landmark_index = LandmarkIndex(config.kernel, landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        landmark_index.matrix(landmarks).astype(float)
    )
    whitening = (
        eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(eigenvalues[eigenvalues > 1e-4])
    ).astype(np.float32)

    positives = [
        *toxic_sentences,
        *_augment_with_noise(toxic_sentences, config.disguises),
    ]
    examples = pa.array([*positives, *clean_sentences, ""])
    features = np.ones((len(examples), whitening.shape[1] + 1), np.float32)
    for start in range(0, len(examples), _SENTENCES_PER_BLOCK):
        block = split_words(examples[start : start + _SENTENCES_PER_BLOCK])
        word_kernels = landmark_index.matrix(block.distinct)
        sentence_kernels = [
            word_kernels[codes].sum(axis=0)
            for codes in np.split(block.codes, block.offsets[1:-1])
        ]
        features[start : start + _SENTENCES_PER_BLOCK, :-1] = (
            np.array(sentence_kernels) @ whitening
        )
    labels = np.repeat([1.0, -1.0], [len(positives), len(clean_sentences) + 1])
    coef = _minimize_squared_hinge(features, labels, np.full(len(labels), config.cost))
    return ToxicityModel(
        config.kernel, landmarks.to_pylist(), whitening @ coef[:-1], float(coef[-1])
    )


def _select_landmarks(
    toxic_sentences: Sequence[str],
    clean_sentences: Sequence[str],
    stem_scorer: WordScorer,
    config: TrainingConfig,
) -> pa.Array:
    """Select the top-scoring words of the toxic sentences, plus a third as many similar clean words."""
    candidates = pa.array(
        sorted({word for sentence in toxic_sentences for word in sentence.split()})
    )
    scores = stem_scorer(candidates)
    ranked = np.argsort(-scores, kind="stable")[: config.landmarks * 3 // 4]
    toxic_words = candidates.take(
        ranked[scores[ranked] >= min(_LANDMARK_SCORE_THRESHOLD, scores.max() / 4)]
    )

    counts = Counter(word for sentence in clean_sentences for word in sentence.split())
    clean_words = pa.array(
        sorted(counts.keys() - set(toxic_words.to_pylist())), pa.string()
    )
    similarity = LandmarkIndex(config.kernel, toxic_words).weighted_sums(
        clean_words, np.ones(len(toxic_words))
    )
    ranked = np.argsort(
        -similarity * np.log1p([counts[word] for word in clean_words.to_pylist()]),
        kind="stable",
    )
    return pa.concat_arrays(
        [toxic_words, clean_words.take(ranked[: len(toxic_words) // 3])]
    )


def _augment_with_noise(
    sentences: Sequence[str], fractions: Sequence[float]
) -> Iterator[str]:
    rng = np.random.default_rng(0)
    for noise_length, fraction in enumerate(fractions, 1):
        for index in rng.permutation(len(sentences))[
            : math.ceil(fraction * len(sentences))
        ]:
            words = sentences[index].split()
            positions = rng.integers(1, [max(2, len(word)) for word in words])
            yield " ".join(
                word[:pos] + _NOISE_CHAR * noise_length + word[pos:]
                for word, pos in zip(words, positions)
            )


def _minimize_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve for the linear SVM weights with Newton's method on the support vectors (Keerthi and DeCoste 2005)."""

    def objective(coef: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(0, 1 - labels * (features @ coef.astype(np.float32)))
        return coef @ coef + costs @ slack**2, slack

    coef = np.zeros(features.shape[1])
    loss, slack = objective(coef)
    while True:
        hessian, neg_gradient = np.eye(len(coef)), -coef
        for rows in np.array_split(np.flatnonzero(slack), len(slack) // 4_096 + 1):
            scaled = features[rows] * np.sqrt(costs[rows, None], dtype=np.float32)
            hessian = hessian + scaled.T @ scaled
            neg_gradient = (
                neg_gradient + (costs * labels * slack)[rows] @ features[rows]
            )
        step = np.linalg.solve(hessian, neg_gradient)
        while (trial := objective(coef + step))[0] > loss * (1 + 1e-6):
            step /= 2
        if trial[0] >= loss * (1 - 1e-3):
            return coef + step
        coef, (loss, slack) = coef + step, trial


def _make_word_scorer(kernel: dict, words: list[str], weights: np.ndarray) -> WordCache:
    landmark_index = LandmarkIndex(
        SubsequenceKernel(**kernel), pa.array(words, pa.string())
    )
    return WordCache(
        lambda uncached: pa.array(landmark_index.weighted_sums(uncached, weights)),
        pa.float64(),
    )
