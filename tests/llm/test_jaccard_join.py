import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from snagmill.llm import queries
from snagmill.llm.jaccard_join import JaccardJoin
from snagmill.llm.shingles import ShingleSets, JaccardThreshold
from tests import brute_force
from tests.helpers import read_rows
from tests.llm.corpus import to_multiset, documents, lower_ascii, random_words, words_of


def shingles(text: str | None, width: int) -> frozenset:
    words = words_of(lower_ascii(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    sets: list[frozenset], threshold_percent: int
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(sets), 2)
        if left
        and 100 * min(len(left), len(right))
        >= threshold_percent * max(len(left), len(right))
        if 100 * len(left & right) >= threshold_percent * len(left | right)
    ]


def brute_force_components(
    rows: list[tuple], width: int, threshold_percent: int
) -> Counter:
    sets = [shingles(text, width) for _, text in rows]
    components = brute_force.components(
        len(rows), brute_force_similar_pairs(sets, threshold_percent)
    )
    min_doc_ids = {
        components[i]: doc_id
        for doc_id, i in sorted(
            ((doc_id, i) for i, (doc_id, _) in enumerate(rows)), reverse=True
        )
    }
    return Counter(
        (doc_id, len(sets[i]), min_doc_ids[components[i]])
        for i, (doc_id, _) in enumerate(rows)
    )


@pytest.fixture(scope="module")
def crowded() -> list[tuple[int, str]]:
    """Return near-duplicates on both sides of the threshold, a chain of overlapping texts, and texts sharing a long passage."""
    rng = random.Random(0)
    base = random_words(rng, 130)
    stream = random_words(rng, 400)
    passage = random_words(rng, 90)
    texts = [
        [
            rng.choice(random_words(rng, 1)) if rng.random() < 0.02 else word
            for word in base
        ]
        for _ in range(120)
    ]
    texts += [stream[start : start + 60 + start // 20] for start in range(0, 300, 3)]
    texts += [passage + random_words(rng, rng.randrange(30)) for _ in range(60)] + [
        base
    ] * 20
    texts += [stream[:size] for size in range(30)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20)]
)
def test_sets_exactly_at_threshold_share_a_join_key(threshold):
    rng, texts = random.Random(1), []
    for union_size in [*range(2, 300), 1_023, 1_024, 1_100] * 2:
        n_differing = int(union_size * (1 - threshold))
        words = [str(rng.getrandbits(50)) for _ in range(union_size)]
        offset = rng.choice([0, n_differing // 2])
        texts += [
            " ".join(words[offset:]),
            " ".join(words[: union_size - n_differing + offset]),
        ] * (n_differing > 0)
    sets = ShingleSets.of_texts(pa.array(texts), 1)
    for labels in (
        np.zeros(len(sets.hashes), np.int64),
        (sets.hashes % np.uint64(9)).astype(np.int64),
    ):
        set_signatures, join_keys = JaccardThreshold(threshold).sign(sets, labels), [
            set() for _ in texts
        ]
        for set_index, signatures, blocks in zip(
            set_signatures.sets,
            set_signatures.signatures.to_pylist(),
            set_signatures.blocks.to_pylist(),
        ):
            join_keys[set_index].update(signatures, blocks)
        assert all(left & right for left, right in itertools.batched(join_keys, 2))


def test_components_match_brute_force_across_many_small_tiles(spark, crowded):
    components_df = JaccardJoin(4, 0.85, tile_sets=16).components(
        documents(spark, crowded)
    )
    assert to_multiset(components_df, "*") == brute_force_components(crowded, 4, 85)


def test_each_similar_pair_is_returned_once(spark, crowded):
    members_df, pairs_df = JaccardJoin(tile_shingles=5_000, common_shingles=50).links(
        documents(spark, crowded)
    )
    set_ids = dict(members_df.select("doc_id", "set_id").collect())
    sets = [shingles(text, 5) for _, text in crowded]
    expected = {
        (
            *sorted((set_ids[i], set_ids[j])),
            len(sets[i] & sets[j]) / len(sets[i] | sets[j]),
        )
        for i, j in brute_force_similar_pairs(sets, 80)
        if sets[i] != sets[j]
    }
    assert to_multiset(pairs_df, "*") == Counter(expected)


def test_large_near_duplicate_cluster_needs_no_cross_tile_comparisons(spark):
    base = random_words(random.Random(0), 150)
    join = JaccardJoin(tile_sets=50)
    _, members_df = join._prepare(
        documents(spark, [(n, " ".join([*base, str(n)])) for n in range(1_500)])
    )
    intra_tile_rows = join._inside_tiles(members_df).collect()
    assert (
        len({row.root for row in intra_tile_rows}) == 1
        and not any(row.loose for row in intra_tile_rows)
        and len(intra_tile_rows) < 3_200
    )


def test_texts_sharing_only_a_passage_are_pruned_before_tiling(spark):
    rng = random.Random(0)
    join = JaccardJoin(4, 0.85, tile_sets=50)
    passage = random_words(rng, 200)
    texts = [
        " ".join([*passage, *[str(rng.getrandbits(40)) for _ in range(20)]])
        for _ in range(2_000)
    ]
    _, members_df = join._prepare(
        documents(spark, list(enumerate([*texts, texts[0] + " more"])))
    )
    assert members_df.select("digest").distinct().count() == 2

    # The passage alone is similar to every text. With it as their pivot, no cross-tile comparisons are needed.
    _, members_df = join._prepare(
        documents(spark, list(enumerate([*texts, " ".join(passage)])))
    )
    intra_tile_rows = join._inside_tiles(members_df).collect()
    assert len({row.digest for row in intra_tile_rows}) == 2_001 and not any(
        row.loose for row in intra_tile_rows
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, None),
        (4, "Two Wörds"),
        (5, "two\twörds"),
        (6, "two wÖrds"),
    ]
    rows += [
        (None, long_text),
        (8, long_text + " x"),
        (8, long_text + " x"),
        (8, "same id"),
        (9, long_text[: len(long_text) * 3 // 4]),
    ]
    docs = documents(spark, rows)
    assert to_multiset(
        JaccardJoin().components(docs), "doc_id", "component_id"
    ) == Counter(
        [
            (1, 1),
            (2, 2),
            (3, 3),
            (None, None),
            (4, 4),
            (5, 4),
            (6, 6),
            (None, 8),
            (8, 8),
            (8, 8),
            (8, 8),
            (9, 9),
        ]
    )
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        rows[i] for i in (0, 1, 2, 3, 4, 6, 8, 10, 11)
    )


def test_handles_empty_input(spark):
    assert JaccardJoin().components(documents(spark, [])).isEmpty()


def test_near_duplicate_components_query_matches_brute_force(spark, small):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small, "documents")]
    assert to_multiset(
        queries.near_duplicate_components(spark, small), "*"
    ) == brute_force_components(rows, 4, 85)
