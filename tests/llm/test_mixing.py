import math
import random
from collections import Counter, defaultdict

import pytest

from snagmill.llm import mixing, queries
from snagmill.runtime import create_local_table
from tests.helpers import get_executed_plan, read_rows
from tests.llm.corpus import to_multiset, documents, words_of, xxhash64

SCHEMA = "doc_id bigint, text string, source string"


def assert_sample_counts(rows: list, target: float) -> None:
    """Assert that one source's rows are sampled at the rate implied by its target size.

    Each row's copy count must be the rate rounded up or down, and the cumulative count
    by document size must differ from its expected value by less than one copy.
    """
    source_size = sum(row.size for row in rows)
    rate = target / source_size if source_size else 0
    assert {row.source_size for row in rows} == {source_size} and rows[
        0
    ].target == pytest.approx(target)
    assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
    for max_size in {row.size for row in rows}:
        copy_counts = [row.copies for row in rows if row.size <= max_size]
        assert abs(sum(copy_counts) - rate * len(copy_counts)) < 1
    assert abs(sum(row.size * row.copies for row in rows) - target) <= max(
        row.size for row in rows
    )


def test_mix_handles_edge_case_rows_applies_caps_and_is_deterministic(spark):
    rng = random.Random(0)
    rows = (
        [(1, "same two", "hot")] * 1_000
        + [(None, "a\tb\x0bc\xa0d e", None)] * 25
        + [(2, None, None), (3, " ", "blank")]
    )
    rows += [
        (n, "w " * size, "wide") for n, size in enumerate(rng.sample(range(1, 100), 99))
    ] + [(4, "w " * 50, "wide")]
    rows += [(5, "w " * 100_000, "unlisted")]
    weights = [
        ("hot", 1),
        ("wide", 1),
        ("wide", 2),
        (None, 6),
        ("blank", 9),
        ("absent", 9),
        ("unlisted", None),
    ]
    docs, weights = documents(spark, rows, SCHEMA), create_local_table(
        spark, weights, "source string, weight int"
    )
    mix, repartitioned_mix = (
        mixing.mix_sources(df, weights, 9_100 / 107_100, salts=7)
        for df in (docs, docs.repartition(5))
    )

    plan = mix.plan.collect()
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.row.source].append(row)
    for source, target in {
        None: 200,
        "hot": 2_225,
        "wide": 6_675,
        "blank": 0,
        "unlisted": 0,
    }.items():
        assert_sample_counts(rows_by_source[source], target)
    assert len(plan) == len(rows) and mix.documents.columns == docs.columns
    assert to_multiset(repartitioned_mix.documents, "*") == Counter(
        tuple(row.row) for row in plan for _ in range(row.copies)
    )


def test_range_partitioning_of_skewed_cells_matches_window_sampling(spark):
    rows = [(None, "same two", None)] * 301 + [
        (n, "w " * (n % 7 // 5), None if n % 2 else "b") for n in range(400)
    ]
    docs = documents(spark, rows, SCHEMA)
    weights = create_local_table(
        spark, [(None, 4), ("b", 1)], "source string, weight int"
    )
    window_mix, range_mix = (
        mixing.mix_sources(docs, weights, 0.77, salts=2, cell_rows=limit)
        for limit in (1_000, 50)
    )
    assert "Union" in get_executed_plan(
        range_mix.plan
    ) and "Python" not in get_executed_plan(range_mix.plan)
    assert to_multiset(range_mix.plan, "*") == to_multiset(window_mix.plan, "*")


def test_handles_empty_input(spark):
    assert queries.build_weighted_mix(documents(spark, [], SCHEMA)).documents.isEmpty()


def test_weights_cycle_over_sources_in_code_point_order(spark):
    docs = documents(
        spark, [(1, "", source) for source in ("😀", None, "b", "B", "￿", "b")], SCHEMA
    )
    assert dict(mixing.cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "B": 5,
        "b": 2,
        "￿": 1,
        "😀": 5,
        None: 2,
    }


def test_source_mix_query_meets_targets_without_python_udf(spark, small):
    docs = {row["doc_id"]: row for row in read_rows(small, "documents")}
    source_sizes = Counter()
    for row in docs.values():
        source_sizes[row["source"]] += len(words_of(row["text"]))
    remaining_weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = {}
    while remaining_weights:
        size_per_weight = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_sources = [
            source
            for source in remaining_weights
            if size_per_weight * remaining_weights[source] > 2 * source_sizes[source]
        ]
        targets |= {
            source: min(
                size_per_weight * remaining_weights.pop(source),
                2 * source_sizes[source],
            )
            for source in capped_sources or list(remaining_weights)
        }
    result_df = queries.source_mix(spark, small)
    rows = result_df.collect()
    for source, target in targets.items():
        assert_sample_counts(
            [row for row in rows if docs[row.doc_id]["source"] == source], target
        )
    assert all(
        row.taken == row.size * row.copies for row in rows
    ) and "Python" not in get_executed_plan(result_df)


def test_copy_counts_match_reference_prefix_sum(spark):
    rng = random.Random(1)
    weights = {"a": 3, "b": 2}
    expected = {}
    rows = [(n, "w " * rng.randint(1, 6), rng.choice("aab")) for n in range(400)]
    word_counts = Counter(source for _, text, source in rows for _ in words_of(text))
    for source, weight in weights.items():
        rate = word_counts.total() * weight / 5 / word_counts[source]
        prefix_sum = (xxhash64(source, seed=3) % 2**64 >> 11) / 2**53
        sort_keys = [
            (len(words_of(text)), xxhash64(n, text, seed=3), n)
            for n, text, row_source in rows
            if row_source == source
        ]
        for *_, n in sorted(
            (size, row_hash % 7, row_hash, n) for size, row_hash, n in sort_keys
        ):
            expected[n], prefix_sum = (
                math.floor(prefix_sum + rate) - math.floor(prefix_sum),
                prefix_sum + rate,
            )
    weights_df = create_local_table(spark, weights.items(), "source string, weight int")
    mix = mixing.mix_sources(
        documents(spark, rows, SCHEMA), weights_df, seed=3, salts=7
    )
    assert dict(mix.plan.select("id", "copies").collect()) == expected
