import random
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from snagmill.llm import queries, transducer
from snagmill.llm.token_counts import count_tokens, scan_texts
from tests.helpers import read_rows
from tests.llm.corpus import to_multiset, documents, tokenizer_path

TOKENIZER_PATH = tokenizer_path("byte_bpe_50k.json")
SPECIAL_TOKENS = ["<|endoftext|>"]


@pytest.fixture(scope="module")
def counted():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def machine():
    return transducer.CountingTransducer(
        Path(TOKENIZER_PATH).read_text(encoding="utf-8")
    )


@pytest.mark.parametrize("width", [3, 128])
def test_counts_match_tokenizer_for_all_split_pattern_branches(machine, counted, width):
    fragments = [
        *"'''strevmld  \n\n\t\r\x0b\x1c\x85\xa0 ​09٣½.,=-éß漢😀́\0",
        "the",
        "ing",
        "<|end",
        *SPECIAL_TOKENS,
    ]
    rng = random.Random(width)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4_000)]
    assert scan_texts(machine, texts, SPECIAL_TOKENS, width).tolist() == list(
        map(counted, texts)
    )


def test_counts_match_tokenizer_for_random_code_points_and_token_sequences(
    machine, counted
):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    code_points = [*range(0xD800), *range(0xE000, 0x32000)]
    texts = ["a".join(map(chr, rng.choices(code_points, k=20))) for _ in range(300)]
    texts += [
        tokenizer.decode(rng.choices(range(50_256), k=12)).replace(" ", "")
        for _ in range(500)
    ]
    assert scan_texts(machine, texts, SPECIAL_TOKENS).tolist() == list(
        map(counted, texts)
    )


def test_periodic_runs_carry_state_across_chunks(machine, counted):
    texts = [
        prefix + unit * 5_003 + " end"
        for unit in ("a", "=", "0", "\n", " ", "ab", "!?-")
        for prefix in ("", "x ")
    ]
    assert scan_texts(machine, texts, SPECIAL_TOKENS, 50).tolist() == list(
        map(counted, texts)
    )


def test_state_cache_eviction_does_not_change_counts(machine, counted, monkeypatch):
    monkeypatch.setattr(transducer, "_MAX_TRANSITIONS", 5)
    for text in ("first words", "and the second's"):
        assert scan_texts(machine, [text], SPECIAL_TOKENS).tolist() == [counted(text)]


def test_counts_tokens_in_edge_case_rows(spark, counted):
    rows = [
        (1, None),
        (2, ""),
        (None, "né <|endoftext|>"),
        (3, "twice"),
        (3, "twice"),
        (4, "long, text's " * 100_000),
    ]
    expected = Counter(
        (doc_id, len((text or "").encode()), counted(text)) for doc_id, text in rows
    )
    assert (
        to_multiset(count_tokens(documents(spark, rows), TOKENIZER_PATH), "*")
        == expected
    )
    assert count_tokens(documents(spark, []), TOKENIZER_PATH).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), tokenizer_path("word_bpe_49k.json"))


def test_document_token_counts_query_matches_tokenizer(spark, tiny, counted):
    expected_counts = {
        row["doc_id"]: counted(row["text"]) for row in read_rows(tiny, "documents")
    }
    actual = to_multiset(
        queries.document_token_counts(spark, tiny), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == Counter(
        (doc_id, count, count > 1024) for doc_id, count in expected_counts.items()
    )
