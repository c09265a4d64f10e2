"""All personal data and credentials in this file are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from snagmill.llm import crf, pii, queries
from snagmill.llm.pii_examples import generate_synthetic_examples
from tests.helpers import get_executed_plan, read_rows
from tests.llm.corpus import documents


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (position % 2 + 1), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub(r"\D", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_tagger(generate_synthetic_examples(spark))


def test_pattern_spans_match_reference_regexes(tagger):
    fragments = [
        *"a_@@..++--  (é😀0",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "x@y.z",
        "4111 1111 1111 1111",
        "+1 555 0100",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(4_000)]
    for text, spans in zip(texts, pii.find_spans(pa.array(texts), tagger)):
        assert [span[:3] for span in spans if span.by_pattern] == reference_pii_spans(
            text
        )


def test_batched_viterbi_matches_sequential_viterbi():
    rng, n_labels = np.random.default_rng(0), 4
    model = crf.Crf(
        {"a": 0, "b": 1, "c": 2},
        rng.normal(size=(3, 5 * n_labels)),
        rng.normal(size=(n_labels, n_labels)),
    )
    model.transitions[np.diag_indices(n_labels)] += 9
    offsets = np.array([0, 0, 1, 900, 903, 2_000])
    batch = crf.SequenceBatch.of(
        [("a",), ("b", "c"), ("c",), ("unseen",)], rng.integers(4, size=2_000), offsets
    )
    emissions = batch.scores(
        crf._build_emission_tables(batch.feature_rows(model.features), model.weights),
        batch.word_places,
    )
    decoded = model.decode(batch)
    for start, end in zip(offsets, offsets[1:]):
        best_scores = np.where(np.arange(n_labels) == 0, 0, -np.inf)
        for emission in emissions[start:end]:
            best_scores = (best_scores[:, None] + model.transitions).max(
                axis=0
            ) + emission
        path = np.pad(decoded[start:end], 1)
        path_score = (
            emissions[np.arange(start, end), path[1:-1]].sum()
            + model.transitions[path[:-1], path[1:]].sum()
        )
        assert path_score == pytest.approx(
            (best_scores + model.transitions[:, 0]).max()
        )


def test_precision_and_recall_on_held_out_examples(spark, tagger):
    rows = generate_synthetic_examples(spark, 900, seed=1).toArrow().to_pylist()
    expected = {
        (n, *span.values())
        for n, row in enumerate(rows)
        for span in row["spans"]
        if span["kind"] != "card"
    }
    spans = pii.find_spans(pa.array([row["text"] for row in rows]), tagger)
    predicted = {
        (n, *span[:3])
        for n, doc_spans in enumerate(spans)
        for span in doc_spans
        if span.kind != "card"
    }
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_masks_pii_and_handles_edge_case_rows(spark, tagger):
    expected = {
        None: None,
        "": "",
        "😀 Ask Dr. Ada Quill or ring (202) 555-0143, thanks.": "😀 Ask Dr. [name] or ring [phone], thanks.",
        "mail ada [at] example [dot] org from 192.0.2.7.": "mail [email] from [ip].",
        "set password=0f3a9c77be41d2 now": "set password=[secret] now",
        "to 4111111111111111@example.org!": "to [email]!",
        "LOOK AT THIS!! Version 2.0, 2024-05-17 at 10:30.": "LOOK AT THIS!! Version 2.0, 2024-05-17 at 10:30.",
        "x" * 400_000
        + " "
        + "1" * 9_000
        + ".1.1.1 a@b.c": "x" * 400_000
        + " "
        + "1" * 9_000
        + ".1.1.1 [email]",
        "word " * 300_000 + "202-555-0199": "word " * 300_000 + "[phone]",
    }
    rows = [(None, text) for text in expected] + [(7, "a@b.c")] * 2
    masked_rows = pii.detect_pii(documents(spark, rows), tagger).collect()
    assert [(row.doc_id, row.masked) for row in masked_rows] == [
        (doc_id, expected.get(text, "[email]")) for doc_id, text in rows
    ]
    assert pii.detect_pii(documents(spark, []), tagger).isEmpty()


def test_long_email_list_is_scanned_once_and_fully_masked(spark, tagger):
    result_df = pii.detect_pii(
        documents(spark, [(1, "é ada@example.org " * 60_000)]), tagger
    )
    assert result_df.first().masked == "é [email] " * 60_000
    assert get_executed_plan(result_df).count(
        "apply("
    ) == 1 and "_mask_texts" not in get_executed_plan(result_df.drop("masked"))


def test_only_patterns_apply_without_training_examples(spark):
    untrained_tagger = pii.train_tagger(generate_synthetic_examples(spark, 0))
    assert pii.find_spans(pa.array(["a@b.c (202) 555-0143"]), untrained_tagger) == [
        [("email", 0, 5, True)]
    ]


def test_pii_report_query_matches_reference(spark, small):
    report = {row.doc_id: row for row in queries.pii_report(spark, small).collect()}
    for doc in read_rows(small, "documents"):
        row, expected_spans = report[doc["doc_id"]], reference_pii_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in pii.PATTERN_KINDS] == [
            sum(span[0] == kind for span in expected_spans)
            for kind in pii.PATTERN_KINDS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]{3}|@", doc["text"]) or expected_spans or not row.spans
