import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from snagmill.llm.fingerprints import (
    OnePermutationMinHash,
    fingerprint_documents,
    to_hex,
)
from snagmill.runtime import create_local_table
from tests.helpers import get_executed_plan
from tests.llm.corpus import documents, random_words, to_int64, words_of, xxhash64


def reference_fingerprint(text: str | None, scheme: OnePermutationMinHash) -> str:
    word_hashes = list(map(xxhash64, words_of((text or "").lower())))
    minima = {}
    bit_string = ""
    for start in range(max(1, len(word_hashes) - scheme.shingle_words + 1)):
        shingle_hash = xxhash64(
            *word_hashes[start : start + scheme.shingle_words], seed=scheme.seed
        )
        bin_index, value = divmod(shingle_hash % (scheme.bins << 40), 1 << 40)
        minima[bin_index] = min(value, minima.get(bin_index, value))
    for bin_index in range(scheme.bins):
        candidates = {
            source_bin: (
                to_int64(xxhash64(bin_index * scheme.bins + source_bin) << 40),
                minima[source_bin],
            )
            for source_bin in minima
        }
        value = minima.get(bin_index, min(candidates.values())[1])
        bit_string += (
            f"{xxhash64(bin_index << 40 | value) % (1 << scheme.bits):0{scheme.bits}b}"
        )
    return f"{int(bit_string, 2):0{len(bit_string) // 4}x}"


@pytest.mark.parametrize(
    "scheme",
    [OnePermutationMinHash(), OnePermutationMinHash(96, 2, shingle_words=2, seed=7)],
)
def test_binning_densification_and_bit_packing_match_reference(spark, scheme):
    texts = [
        None,
        "Two WÖRDS",
        *[
            " ".join(random_words(random.Random(size), size))
            for size in (5, 6, 40, 2_000)
        ],
    ]
    fingerprints_df = fingerprint_documents(
        documents(spark, list(enumerate(texts))), scheme
    ).orderBy("doc_id")
    assert [
        row[0] for row in fingerprints_df.select(to_hex("fingerprint")).collect()
    ] == [reference_fingerprint(text, scheme) for text in texts]


@pytest.mark.parametrize("bits", [1, 4])
def test_jaccard_estimate_is_unbiased_for_sparse_and_full_bins(spark, bits):
    scheme = OnePermutationMinHash(bits=bits)
    rng = random.Random(bits)
    rows = []
    for n_shingles, n_shared in ((4, 2), (30, 24), (1_000, 750)):
        for _ in range(80):
            words = [
                f"w{rng.getrandbits(40)}" for _ in range(2 * n_shingles - n_shared + 4)
            ]
            rows.append(
                (
                    n_shared / (2 * n_shingles - n_shared),
                    " ".join(words[: n_shingles + 4]),
                    " ".join(words[-n_shingles - 4 :]),
                )
            )
    pairs_df = create_local_table(
        spark, rows, "jaccard double, left string, right string"
    )
    results = np.array(
        pairs_df.select(
            "jaccard", scheme.likeness(*map(scheme.fingerprint, ("left", "right")))
        ).collect()
    )
    for jaccard in np.unique(results[:, 0]):
        estimates = results[results[:, 0] == jaccard, 1]
        assert estimates.mean() == pytest.approx(jaccard, abs=0.03)
        assert estimates.std() < (0.11 if bits == 1 else 0.07)


def test_unrelated_short_texts_have_low_similarity(spark):
    scheme = OnePermutationMinHash()
    left, right = (scheme.fingerprint(F.concat(F.lit(prefix), "id")) for prefix in "ab")
    min_similarity, max_similarity = (
        spark.range(300)
        .select(scheme.likeness(left, right).alias("x"))
        .selectExpr("min(x)", "max(x)")
        .first()
    )
    assert min_similarity == 0 and max_similarity < 0.15


def test_fingerprints_edge_case_rows_without_python_udf_or_shuffle(spark):
    long_text = " ".join(map(str, range(300_000)))
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\t TWO",
        "two one",
        long_text,
        long_text + " x" * 5 + " ".join(map(hex, range(99_999))),
    ]
    fingerprints_df = fingerprint_documents(
        documents(spark, [(None, text) for text in texts])
    )
    fingerprints = [
        row[0] for row in fingerprints_df.select(to_hex("fingerprint")).collect()
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
    ] and set(map(len, fingerprints)) == {128}
    assert not any(
        operator in get_executed_plan(fingerprints_df)
        for operator in ("Python", "Exchange")
    )
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_rejects_bin_count_that_cannot_be_bit_packed():
    with pytest.raises(ValueError):
        OnePermutationMinHash(bins=10)
