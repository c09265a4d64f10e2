import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Regex, Tokenizer, pre_tokenizers

from snagmill.llm import packing, queries
from snagmill.llm.token_ids import TokenEncoder
from tests.helpers import read_rows
from tests.llm.corpus import to_multiset, documents, random_words, tokenizer_path


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        bin_items = []
        for size in list(remaining):
            if sum(bin_items) + size <= capacity:
                bin_items.append(remaining.pop(remaining.index(size)))
        swap_capacity = capacity - sum(bin_items[:-1])
        if pairs := [
            pair
            for pair in itertools.combinations(remaining, 2)
            if bin_items[-1] < sum(pair) <= swap_capacity
        ]:
            remaining = sorted([*remaining, bin_items.pop()], reverse=True)
            bin_items += [
                remaining.pop(remaining.index(size))
                for size in max(pairs, key=lambda pair: (sum(pair), pair[1]))
            ]
        bins.append(bin_items)
    return bins


def packed_bin_contents(lengths: list[int], capacity: int) -> list[list[int]]:
    assignments = sorted(
        zip(*packing.best_two_fit(np.array(lengths), capacity), lengths)
    )
    bins = [
        list(group) for _, group in itertools.groupby(assignments, lambda item: item[0])
    ]
    assert all(
        item[1] == sum(previous[2] for previous in bin_items[:i])
        for bin_items in bins
        for i, item in enumerate(bin_items)
    )
    return [[item[2] for item in bin_items] for bin_items in bins]


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert packed_bin_contents([4, 4, 3, 3, 3, 3], 10) == [[4, 3, 3], [4, 3, 3]]


def test_best_two_fit_matches_reference():
    for seed in range(300):
        rng = random.Random(seed)
        lengths = [
            rng.randint(1 + seed % 9, rng.choice([12, 20, 40]))
            for _ in range(rng.randint(1, 40))
        ]
        assert packed_bin_contents(lengths, 40) == reference_best_two_fit(lengths, 40)


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError):
        packing.best_two_fit(np.array([11]), 10)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_preserve_all_tokens_of_edge_case_rows(spark, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    fragments = [*" \t\n\x0b\x1c\x85\xa0ΣİA'se9.́😀", "<|endoftext|>", "<|ENDOFTEXT|>"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(30)))) for n in range(400)
    ]
    rows += [
        (None, None),
        (400, "a " * 63),
        (401, "a " * 64),
        (401, "a " * 64),
        (402, " ".join(random_words(rng, 30_000))),
    ]
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7], "<u4"
        )
        expected.update(
            (doc_id, start // 64, start, ids[start : start + 64].tobytes())
            for start in range(0, len(ids), 64)
        )

    chunks_df = packing.chunk_documents(
        documents(spark, rows), tokenizer_path(name), 64, end_id=7
    )
    packed_df = packing.pack_chunks(chunks_df, 64, shard_pieces=500)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length],
        )
        for row in packed_df.collect()
    )
    lengths = [row.length for row in sequences.values()]
    assert max(lengths) == 64 and len(lengths) <= sum(lengths) / 64 * 1.01


@pytest.mark.parametrize(
    ("added", "splitter", "shortcut"),
    [
        ([], None, True),
        (["ab"], None, False),
        ([], pre_tokenizers.WhitespaceSplit(), False),
        ([], pre_tokenizers.Split(Regex(r"[a-z]+|\S"), "removed", invert=True), False),
    ],
)
def test_plain_word_fast_path_skips_pre_tokenizer_only_when_equivalent(
    added, splitter, shortcut
):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    tokenizer.add_tokens(added)
    if splitter is not None:
        tokenizer.pre_tokenizer = splitter
    characters = [*map(chr, range(256)), *"abeST  .,'\u0301" * 30]
    texts = ["".join(rng.choices(characters, k=40)) for _ in range(1_000)]
    encoder = TokenEncoder(tokenizer.to_str())
    ids, offsets = encoder(pa.array(texts))
    assert encoder.knows_plain_words == shortcut
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_duplicate_rows_are_distributed_across_all_shards(spark):
    def get_assignments(n_partitions):
        chunks_df = spark.range(0, 2_000, numPartitions=n_partitions).selectExpr(
            "7 AS doc_id", "5L AS length"
        )
        return to_multiset(
            packing.pack_chunks(chunks_df, 10, shard_pieces=200),
            "sequence_id",
            "offset",
        )

    assignments = get_assignments(1)
    shard_sizes = Counter(sequence_id % 10 for sequence_id, _ in assignments)
    assert (
        len(assignments) == 2_000
        and len(shard_sizes) == 10
        and max(shard_sizes.values()) < 260
    )
    assert assignments == get_assignments(7)


def test_handles_empty_input(spark):
    assert queries.build_packing_plan(documents(spark, [])).isEmpty()


def test_packed_chunks_query_matches_tokenizer_and_is_deterministic(spark, tiny):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = Counter()
    for row in read_rows(tiny, "documents"):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        expected.update(
            (row["doc_id"], start, zlib.crc32(ids[start : start + 2048]))
            for start in range(0, len(ids), 2048)
        )
    plan_df = queries.packed_chunks(spark, tiny)
    assert to_multiset(plan_df, "doc_id", "start", "ids_crc32") == expected
    assert to_multiset(plan_df, "*") == to_multiset(
        queries.build_packing_plan(queries.read_documents(spark, tiny).repartition(2)),
        "*",
    )


def test_overwrites_existing_assignments_and_preserves_other_columns(spark):
    chunks_df = spark.range(2).selectExpr(
        "id + 3 AS length", "'old' AS sequence_id", "9 AS offset", "id AS serial"
    )
    packed_df = packing.pack_chunks(chunks_df, 7)
    assert packed_df.columns == ["length", "serial", "sequence_id", "offset"]
    assert sorted(packed_df.collect()) == [(3, 0, 0, 4), (4, 1, 0, 0)]
