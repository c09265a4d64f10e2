"""Test spelling variant detection against a brute-force pairwise comparison. The misspellings are synthetic."""

import itertools
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from snagmill.llm import pivotal_grams
from snagmill.llm.queries import read_documents
from snagmill.llm.spelling import (
    SPELLING_VARIANTS_SQL,
    group_variants,
    extract_word_occurrences,
)
from snagmill.runtime import create_local_table
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import to_multiset, documents


def one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    prefix_length = len(commonprefix([shorter, longer]))
    return (
        shorter != longer
        and shorter[prefix_length + (len(shorter) == len(longer)) :]
        == longer[prefix_length + 1 :]
    )


@pytest.mark.parametrize("ranked_grams", [pivotal_grams.RANKED_GRAMS, 3])
def test_finds_all_single_edit_pairs_among_words_with_repeated_bigrams(
    spark, monkeypatch, ranked_grams
):
    monkeypatch.setattr(pivotal_grams, "RANKED_GRAMS", ranked_grams)
    rng = random.Random(13)
    words = {
        "".join(letters)
        for size in range(4, 9)
        for letters in itertools.product("ab", repeat=size)
    }
    for _ in range(120):
        word = "".join(rng.choices("aaabcdé𝔵", k=rng.randint(5, 14)))
        for position in rng.choices(range(len(word) + 1), k=6):
            words.add(
                word[:position]
                + rng.choice(["", "a", "z", "𝔵"])
                + word[position + rng.randint(0, 1) :]
            )
    pairs = pivotal_grams.find_single_edit_pairs(
        create_local_table(spark, [(word,) for word in words], "word string")
    ).collect()
    expected = [
        pair
        for pair in itertools.combinations(sorted(words), 2)
        if one_edit_apart(*pair)
    ]
    assert (
        sorted(tuple(sorted((row.one.word, row.other.word))) for row in pairs)
        == expected
    )


@pytest.mark.parametrize("count", [2, 3])
def test_selects_min_weight_disjoint_bigrams_as_pivots(count):
    rng = np.random.default_rng(0)
    positions = np.sort(
        [rng.choice(9, 2 * count - 1, replace=False) for _ in range(300)]
    )
    weights = rng.integers(0, 9, positions.shape)
    for row_positions, row_weights, selected in zip(
        positions,
        weights,
        pivotal_grams.select_min_weight_disjoint_grams(positions, weights, count),
    ):
        weight_by_position = dict(zip(row_positions, row_weights))
        candidates = [
            candidate
            for candidate in itertools.combinations(row_positions, count)
            if min(np.diff(candidate)) >= 2
        ]
        assert tuple(selected) in candidates
        assert sum(map(weight_by_position.get, selected)) == min(
            sum(map(weight_by_position.get, candidate)) for candidate in candidates
        )


def test_forms_and_roots_match_hand_computed_values(spark):
    long_word = "x" * 50_000
    word_counts = {
        "Colour": 12,
        "color": 6,
        "COLON": 3,
        "colons": 2,
        "tables": 6,
        "cables": 6,
        "fables": 3,
        "word": 9,
    }
    word_counts |= {"École": 5, "école": 3, long_word: 6, f"{long_word}y": 3}
    rows = [
        (None, f"{word}, 7")
        for word, count in word_counts.items()
        for _ in range(count)
    ] + [(1, None), (1, "")]
    variants_df = group_variants(extract_word_occurrences(documents(spark, rows)))
    assert to_multiset(
        variants_df, "word", "form", "root", "n", "n_near", "form_n"
    ) == Counter(
        [
            ("colour", None, "colour", 12, 1, None),
            ("color", "colour", "colour", 6, 2, 12),
            ("colon", "color", "colour", 3, 1, 6),
            ("tables", None, "tables", 6, 2, None),
            ("cables", None, "cables", 6, 2, None),
            ("fables", "cables", "cables", 3, 2, 6),
            ("École", None, "École", 5, 1, None),
            ("école", None, "école", 3, 1, None),
            (long_word, None, long_word, 6, 1, None),
            (f"{long_word}y", long_word, long_word, 3, 1, 6),
        ]
    )


def test_spelling_variants_match_sql(spark, small):
    assert_same_rows(
        group_variants(extract_word_occurrences(read_documents(spark, small))),
        run_sql(SPELLING_VARIANTS_SQL, small),
    )


def test_handles_empty_input(spark):
    assert group_variants(extract_word_occurrences(documents(spark, []))).isEmpty()
