import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from snagmill.llm import queries
from snagmill.llm.lm_scoring import TrainingConfig, score_texts, train_language_model
from snagmill.llm.maxent import BRANCHING_FACTOR, FEATURE_TEMPLATES, MaxentModel
from snagmill.llm.texts import hash_strings, mix64, split_words
from tests.llm.corpus import documents, lower_ascii, random_words, words_of


@pytest.fixture
def maxent():
    model = MaxentModel.untrained(
        pa.array([f"w{n}" for n in range(70)]), np.arange(72, 0, -1) ** 2, rows=50
    )
    return model._replace(
        weights=np.random.default_rng(0)
        .normal(size=model.weights.shape)
        .astype(np.float32)
    )


def test_outcome_probabilities_for_a_context_sum_to_one(maxent):
    def third_token_probability(text):
        ((_, options, probabilities, token_starts),) = maxent._choices(
            split_words(pa.array([text]))
        )
        return np.multiply.reduceat(
            probabilities[np.arange(len(options)), options], token_starts
        )[2]

    assert sum(
        third_token_probability(f"w3 w9 {word}")
        for word in [*maxent.words.to_pylist(), "", "other"]
    ) == pytest.approx(1)


def test_feature_count_gradient_matches_finite_difference(maxent):
    texts = split_words(pa.array(["w1 w2 w1 other w60", "", "w2"]))
    direction = (
        np.random.default_rng(1)
        .normal(scale=1e-3, size=maxent.weights.shape)
        .astype(np.float32)
    )
    score_plus, score_minus = (
        maxent._replace(weights=maxent.weights + sign * direction)
        .log10_probabilities(texts)
        .sum()
        for sign in (1, -1)
    )
    observed, expected = maxent.feature_counts(texts)
    assert (observed - expected) @ direction.ravel() == pytest.approx(
        (score_plus - score_minus) / 2 * math.log(10), rel=0.01
    )


def test_edge_case_counts_and_scores_are_independent_of_broadcast_size_and_partitioning(
    spark,
):
    rng = random.Random(0)
    training_rows = [(n, " ".join(random_words(rng, 30))) for n in range(60)] + [
        (None, None),
        (7, ""),
        (7, ""),
        (8, "Äb ÄB " + "x" * 99),
    ]
    rows = training_rows + [
        (100, "never seen Ba " + "x" * 99),
        (101, " ".join(random_words(rng, 200_000))),
    ]
    counts = Counter(
        token
        for _, text in training_rows
        for token in [*words_of(lower_ascii(text)), None]
    )
    scores = []
    for broadcast_words, n_partitions in ((20, 1), (10_000, 3)):
        config = TrainingConfig(
            predicted_words=10, broadcast_words=broadcast_words, steps=2
        )
        model = train_language_model(
            documents(spark, training_rows).coalesce(n_partitions), config
        )
        scored_rows = sorted(
            score_texts(documents(spark, rows), model).collect(),
            key=lambda row: (row.doc_id or -1, row.n_tokens),
        )
        assert model.tokens == counts.total()
        for row, (_, text) in zip(
            scored_rows,
            sorted(rows, key=lambda row: (row[0] or -1, len(words_of(row[1])))),
            strict=True,
        ):
            token_counts = [
                counts[token] for token in [*words_of(lower_ascii(text)), None]
            ]
            base_score = sum(
                math.log10((count + 1) / (counts.total() + len(counts) + 1))
                for count in token_counts
            )
            assert (row.n_tokens, row.n_known, row.base_score) == (
                len(token_counts),
                np.count_nonzero(token_counts),
                pytest.approx(base_score),
            )
        scores.append([row.score for row in scored_rows])
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


def test_learns_skip_gram_dependencies(spark):
    rng = random.Random(0)

    def generate_text(shift):
        pair_ids = rng.choices(range(6), k=30)
        return " ".join(
            f"open{n} {rng.choice(random_words(rng, 1))} close{(n + shift) % 6}"
            for n in pair_ids
        )

    model = train_language_model(
        documents(spark, [(n, generate_text(0)) for n in range(300)]),
        TrainingConfig(steps=4),
    )
    matched, mismatched = (
        score_texts(
            documents(spark, [(0, generate_text(0)), (1, generate_text(1))]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (
        matched.score - matched.base_score
        > mismatched.score - mismatched.base_score + 25
    )


@pytest.fixture(scope="module")
def phrases(spark):
    """Train a model where only "the" is shortlisted or broadcast and all other words share a suffix."""
    rows = [(n, f"the the open{n % 20}ing close{n % 20}ing") for n in range(4_000)]
    return train_language_model(
        documents(spark, rows), TrainingConfig(predicted_words=1, broadcast_words=1)
    )


def test_words_outside_shortlist_serve_as_context_and_targets(spark, phrases):
    rows = [
        (20 * shift + n, f"the the open{n}ing close{(n + shift) % 20}ing")
        for shift in (0, 1)
        for n in range(20)
    ]
    scores = [
        row.score
        for row in score_texts(documents(spark, rows), phrases)
        .orderBy("doc_id")
        .collect()
    ]
    assert np.mean(scores[:20]) > np.mean(scores[20:]) + 1
    assert phrases.maxent.hashed_leaves == 40


def test_vocabulary_unknown_and_end_token_probabilities_sum_to_one(spark, phrases):
    words = [row.word for row in phrases.counts.collect()] + ["unseen"]
    scored_rows = (
        score_texts(documents(spark, list(enumerate([*words, ""]))), phrases)
        .orderBy("doc_id")
        .collect()
    )
    end_scores = phrases.maxent.log10_probabilities(split_words(pa.array(words)))[1::2]
    assert sum(
        10 ** (row.score - end_score)
        for row, end_score in zip(scored_rows, [*end_scores, 0], strict=True)
    ) == pytest.approx(1, 1e-5)


def reference_score(text: str, maxent: MaxentModel, counts: dict[str, int]) -> float:
    """Return the log10 probability of the text, evaluating one softmax per node on each token's tree path."""
    shortlist = [*maxent.words.to_pylist(), None]
    half_rows = len(maxent.weights) // 2
    words = words_of(lower_ascii(text))

    def hash_int(value):
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    def hash_feature(feature_type, word):
        suffix = sum(word.encode()[-offset:][0] << 8 * offset for offset in (1, 2, 3))
        return (
            int(hash_strings(pa.array([word]))[0])
            if feature_type == "word"
            else hash_int(suffix)
        )

    leaves = {
        word: hash_feature("word", word) % maxent.hashed_leaves + 1
        for word in counts.keys() - set(shortlist)
    }
    score = 0.0
    for position, word in enumerate([*words, None]):
        context_hashes = [
            hash_int(
                template_id
                + sum(
                    hash_feature(feature_type, words[position - lag]) * (2 * lag + 1)
                    for lag in lags
                    if lag <= position
                )
            )
            for template_id, (feature_type, lags) in enumerate(FEATURE_TEMPLATES)
        ]
        outcome, leaf = (
            shortlist.index(word) if word in shortlist else len(shortlist)
        ), leaves.get(word, 0)
        path = [
            (branch, 0)
            for branch in maxent.paths[
                slice(*maxent.path_offsets[outcome : outcome + 2])
            ]
        ]
        if word not in shortlist:
            path += [
                (
                    first_node * BRANCHING_FACTOR + leaf // BRANCHING_FACTOR**height,
                    half_rows,
                )
                for height, first_node in enumerate(maxent.levels)
            ]
        if leaf:
            score += math.log10(
                (counts[word] + 1)
                / sum(
                    counts[other_word] + 1
                    for other_word in leaves
                    if leaves[other_word] == leaf
                )
            )
        for branch, row_offset in path:
            node, child = divmod(int(branch), BRANCHING_FACTOR)
            weight_rows = [
                row_offset
                + (((context_hash >> 32) * half_rows >> 32) + node) % half_rows
                for context_hash in context_hashes
            ]
            exp_logits = np.exp(
                maxent.log_priors[node]
                + maxent.weights[weight_rows].sum(axis=0, dtype=float)
            )
            score += math.log10(exp_logits[child] / exp_logits.sum())
    return score


def test_scores_match_reference_hierarchical_softmax(spark, phrases):
    texts = [
        "",
        "The the open3ing close3ing",
        "close7ing é the unseen open7ing close8ing the",
    ]
    scored_rows = (
        score_texts(documents(spark, list(enumerate(texts))), phrases)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        reference_score(text, phrases.maxent, dict(phrases.counts.collect()))
        for text in texts
    ]
    assert [row.score for row in scored_rows] == pytest.approx(expected, rel=1e-5)


def test_handles_empty_input(spark):
    model = train_language_model(documents(spark, []), TrainingConfig(steps=1))
    row = score_texts(documents(spark, [(1, "two words")]), model).first()
    assert row[:4] == (1, 3, 0, 0.0) and row.score == pytest.approx(3 * math.log10(0.5))
    assert score_texts(documents(spark, []), model).isEmpty()


def test_model_beats_unigram_baseline_on_held_out_documents(spark, small):
    held_out_df = queries.language_model_scores(spark, small).filter("held_out")
    score, base_score = held_out_df.selectExpr("sum(score)", "sum(base_score)").first()
    assert base_score < score < 0


def test_feature_counts_summed_over_batches_match_single_batch(maxent):
    rng = random.Random(0)
    texts = [
        " ".join(f"w{rng.randrange(90)}" for _ in range(length))
        for length in (5, 0, 400, 30, 7)
    ]
    batches = [split_words(pa.array([text])) for text in texts]
    observed, expected = maxent.summed_feature_counts(iter(batches))
    single_batch_counts = maxent.feature_counts(split_words(pa.array(texts)))
    assert (observed == single_batch_counts[0]).all() and expected == pytest.approx(
        single_batch_counts[1], rel=1e-4
    )
    assert not maxent.summed_feature_counts([]).any()
