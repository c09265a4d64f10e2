import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from snagmill.llm import queries
from snagmill.llm.exact_dedup import DigestIndex, text_digest
from tests.helpers import assert_same_rows, get_executed_plan, run_sql
from tests.llm.corpus import to_multiset, documents

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_deduplicates_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "a\x0bb"),
        (None, "ab "),
        (4, "a\xa0b"),
        (5, None),
        (6, ""),
        (7, "\r\n"),
    ]
    rows += [
        (8, "twice"),
        (8, "twice"),
        (8, "other"),
        (None, "nameless"),
        (9, long_text),
        (10, long_text + "y"),
    ]
    docs = documents(spark, rows)
    index = DigestIndex(spark)
    decisions_df = index.admit(docs, "first")
    assert to_multiset(decisions_df, *DECISION_COLUMNS) == Counter(
        [
            (1, 2, 4, False),
            (3, 2, 4, False),
            (2, 2, 4, True),
            (None, 2, 4, False),
            (4, 4, 1, True),
        ]
        + [
            (5, 7, 3, False),
            (6, 7, 3, False),
            (7, 7, 3, True),
            (8, 8, 2, True),
            (8, 8, 2, False),
            (8, 8, 1, True),
        ]
        + [(None, None, 1, True), (9, 9, 1, True), (10, 10, 1, True)]
    )
    assert (
        decisions_df.filter("doc_id = 3").first().digest
        == hashlib.sha256(b"ab").digest()
    )
    deduplicated_df = index.deduplicate(docs, "first")
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        rows[i] for i in (2, 4, 7, 8, 10, 11, 12, 13)
    )


def test_incremental_loads_join_stored_index_without_shuffling_it(spark, tmp_path):
    index_path = str(tmp_path / "the index")
    assert (
        DigestIndex(spark, index_path, buckets=3)
        .admit(documents(spark, []), "empty")
        .isEmpty()
    )
    DigestIndex(spark, index_path).admit(documents(spark, [(5, "old")]), "monday")
    index = DigestIndex(spark, index_path)
    new_docs = documents(spark, [(1, "o l d"), (2, "new"), (3, "new")])
    for _ in range(2):
        assert set(
            to_multiset(index.admit(new_docs, "tuesday"), *DECISION_COLUMNS)
        ) == {(1, 5, 1, False), (2, 2, 2, True), (3, 2, 2, False)}
    with index.table() as table:
        assert to_multiset(spark.table(table), "keep_id", "load") == Counter(
            [(5, "monday"), (2, "tuesday")]
        )
        plan = get_executed_plan(
            index.against(
                table, new_docs.select(text_digest("text").alias("digest")), "left_anti"
            )
        )
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
        and "Python" not in plan
    )
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, index_path, buckets=4)


def test_loads_with_same_name_match_dict_reference(spark):
    rng = random.Random(0)
    index = DigestIndex(spark, buckets=2)
    keep_ids = {}
    for first_id in (100, 0):
        rows = [
            (first_id + n, "".join(rng.choices("ab \n", k=rng.randrange(7))))
            for n in range(60)
        ]
        normalized = {doc_id: "".join(text.split()) for doc_id, text in rows}
        for doc_id, _ in sorted(rows, key=lambda row: (-len(row[1]), row[0])):
            keep_ids.setdefault(normalized[doc_id], doc_id)
        group_sizes = Counter(normalized.values())
        expected = Counter(
            (doc_id, keep_ids[text], group_sizes[text], keep_ids[text] == doc_id)
            for doc_id, text in normalized.items()
        )
        assert (
            to_multiset(
                index.admit(documents(spark, rows), "nightly"), *DECISION_COLUMNS
            )
            == expected
        )


def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_decisions(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path / "old"), buckets=2)
    schema = "doc_id string, text string"
    for load in range(2):
        rows = [(f"{load}-{n}", f"text {20 * load + n}") for n in range(30)]
        index.admit(documents(spark, rows, schema), f"load {load}")
    original_files = set((tmp_path / "old").rglob("*.parquet"))
    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path / "new"), buckets=3)
    file_digests = [
        pq.read_table(file)["digest"].to_pylist()
        for file in (tmp_path / "new").rglob("*.parquet")
    ]
    assert (
        len(file_digests) == 3
        and sum(map(len, file_digests)) == 50
        and all(digests == sorted(digests) for digests in file_digests)
    )
    assert (
        len(original_files) == 4
        and set((tmp_path / "old").rglob("*.parquet")) == original_files
    )
    new_docs = documents(
        spark, [("a", "text 25"), ("b", "text 49"), ("c", "text 50")], schema
    )
    assert to_multiset(
        compacted_index.admit(new_docs, "load 2"), *DECISION_COLUMNS
    ) == Counter(
        [("a", "0-25", 1, False), ("b", "1-29", 1, False), ("c", "c", 1, True)]
    )


def test_exact_duplicates_query_matches_sql(spark, small):
    assert_same_rows(
        queries.exact_duplicates(spark, small),
        run_sql(queries.EXACT_DUPLICATES_SQL, small),
    )
