"""Detect and mask PII using strict regex patterns, plus a trained tagger for what they miss.

The patterns match email and IPv4 addresses, card numbers and international phone numbers. A
conditional random field (CRF) over word shapes adds less structured formats: local phone numbers,
obfuscated email addresses, IPv6, credentials, ID numbers and names that follow a title.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmill.llm.crf import SequenceBatch, Crf
from snagmill.llm.texts import (
    WORD_PATTERN,
    from_utf8_bytes,
    split_words,
    make_text_udf,
    to_utf8_bytes,
)
from snagmill.operators.arrays import to_numpy

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret", "id_number", "name")

# Keywords that help classify adjacent words, grouped by category.
CONTEXT_KEYWORDS = {
    "title": ("mr", "mrs", "ms", "dr", "prof", "herr", "frau", "mme", "sra"),
    "phone": ("phone", "telephone", "tel", "mobile", "fax", "call"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "token",
        "secret",
        "api_key",
        "apikey",
        "bearer",
    ),
    "id": ("ssn", "passport", "iban"),
    "harmless": (
        "version",
        "order",
        "invoice",
        "isbn",
        "commit",
        "checksum",
        "page",
        "total",
    ),
    "at": ("at",),
    "dot": ("dot",),
}

# The leading runs match on their own, so a long run without a full match is scanned once, not once per character.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
}
# Necessary conditions for each pattern to match, evaluated by Arrow over a whole batch.
_PREFILTER_PATTERNS = {
    "email": r"@[A-Za-z0-9-]+\.",
    "ip": r"\.[0-9]+\.[0-9]+\.[0-9]",
    "card": r"(?:[0-9][ -]?){13}",
    "phone": r"\+[0-9]",
}
# Minimum format requirements for spans predicted by the tagger.
_PLAUSIBILITY_PATTERNS = {
    "email": re.compile(
        r"(?i)\w ?(?:@|[(\[]at[)\]]) ?[\w-]+ ?(?:\.|[(\[]dot[)\]]) ?\w"
    ),
    "phone": re.compile(r"^\W*(?:\d\W*){7,15}$"),
    "secret": re.compile(r"^(?=\D*\d)\S{6,}$"),
    "id_number": re.compile(r"^(?:\D*\d){8}"),
    "name": re.compile(r"^\D+$"),
}
_OPENERS, _CLOSERS = "\"'<[{", "\"'>]}.,;:!?"
_ASSIGNMENT_PATTERN = re.compile(r"([A-Za-z_]+)[=:][\"']?(?=.)")
_INFORMATIVE_WORD_PATTERN = f"(?i)[0-9=:]|^[[:punct:]]*(?:{'|'.join(word for words in CONTEXT_KEYWORDS.values() for word in words)})[[:punct:]]*$"
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"X" * 26 + b"9" * 10 + b"x" * (26 + 128),
)
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)
SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)


class Span(NamedTuple):
    """A PII span over the code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def train_tagger(labelled_df: DataFrame, max_examples: int = 5_000) -> Crf:
    """Fit the tagger on short texts, given as rows of ``text`` and ``spans`` (kind, start, end) with kinds from `KINDS`.

    Rows are deduplicated, and at most ``max_examples`` are sampled by hash. Null spans mean that the
    text contains no PII. With no examples, the tagger adds nothing to the pattern matches.
    """
    distinct_df = (
        labelled_df.select("text", "spans").filter("text IS NOT NULL").distinct()
    )
    examples = (
        distinct_df.orderBy(F.xxhash64("text", "spans")).limit(max_examples).toArrow()
    )
    labels = [
        label
        for row in examples.to_pylist()
        for label in _spans_to_bio_labels(row["text"], row["spans"] or [])
    ]
    batch, _ = _build_sequence_batch(examples["text"].combine_chunks())
    return Crf.fit(batch, np.array(labels, np.int64), 2 * len(KINDS) + 1)


def detect_pii(
    docs: DataFrame, tagger: Crf, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's id, the PII ``spans`` detected in its full text, and the ``masked`` text.

    Spans are sorted in `KINDS` order and then by start. Pattern matches of different kinds may overlap;
    the tagger only adds spans that overlap no pattern match. Null and empty texts have no spans and are
    unchanged. Rows are processed independently, so null ids and duplicate rows are preserved and empty
    input gives empty output. Other columns are ignored.
    """
    find_spans_udf = make_text_udf(
        lambda texts: pa.array(find_spans(texts, tagger), _ARROW_SPANS_TYPE), SPANS_TYPE
    )
    spans_df = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        find_spans_udf(text_column).alias("spans"),
    )
    mask_udf = F.arrow_udf(_mask_texts, "string")
    return spans_df.select(
        F.col("id").alias(id_column), "spans", mask_udf("text", "spans").alias("masked")
    )


def _mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    has_spans = pc.greater(pc.list_value_length(spans), 0)
    masked = [
        _mask_spans(text.as_py(), text_spans.as_py())
        for text, text_spans in zip(texts.filter(has_spans), spans.filter(has_spans))
    ]
    return pc.replace_with_mask(texts, has_spans, pa.array(masked, texts.type))


def _mask_spans(text: str, spans: list[dict]) -> str:
    """Replace each span with a ``[kind]`` placeholder; overlapping spans share one placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def find_spans(texts: pa.Array, tagger: Crf) -> list[list[Span]]:
    """Return the PII spans for each text in a batch."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, pattern in _PATTERNS.items():
        for row in np.flatnonzero(
            to_numpy(pc.match_substring_regex(texts, _PREFILTER_PATTERNS[kind]))
        ):
            matches = pattern.finditer(texts[row].as_py())
            spans_by_row[row] += [
                Span(kind, *match.span(), True)
                for match in matches
                if match[1] and _is_valid(kind, match[0])
            ]

    batch, offsets = _build_sequence_batch(texts)
    labels = tagger.decode(batch)
    for row in np.unique(np.searchsorted(offsets, np.flatnonzero(labels), "right") - 1):
        text = texts[row].as_py()
        is_matched = np.zeros(len(text), bool)
        for span in spans_by_row[row]:
            is_matched[span.start : span.end] = True
        tagged_spans = _bio_labels_to_spans(
            text, labels[offsets[row] : offsets[row + 1]]
        )
        spans_by_row[row] += [
            span for span in tagged_spans if not is_matched[span.start : span.end].any()
        ]
        spans_by_row[row].sort(key=lambda span: (KINDS.index(span.kind), span.start))
    return spans_by_row


def _is_valid(kind: str, value: str) -> bool:
    """Validate a pattern match: octet range for IPs, length and Luhn checksum for cards, digit count for phones."""
    if kind == "ip":
        return all(
            len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
            for octet in value.split(".")
        )
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        luhn_terms = (
            int(digit) * (1 + position % 2)
            for position, digit in enumerate(reversed(digits))
        )
        return (
            13 <= len(digits) <= 19
            and sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
        )
    return kind != "phone" or 9 <= len(digits) <= 15


def _is_plausible(kind: str, value: str) -> bool:
    """Validate a span predicted by the tagger, since word shapes don't capture the actual digit values."""
    if kind == "ip":
        try:
            return ipaddress.ip_address(value) is not None
        except ValueError:
            return False
    return (
        _is_valid(kind, value)
        if kind == "card"
        else bool(_PLAUSIBILITY_PATTERNS[kind].search(value))
    )


def _build_sequence_batch(texts: pa.Array) -> tuple[SequenceBatch, np.ndarray]:
    """Return the CRF input batch and the word offsets of each text.

    Ordinary words are reduced to their shape first, so Python only processes a few distinct forms.
    """
    words = split_words(texts)
    data, offsets = to_utf8_bytes(words.distinct)
    shapes = from_utf8_bytes(np.frombuffer(_WORD_SHAPE_TABLE, np.uint8)[data], offsets)
    forms = pc.if_else(
        pc.match_substring_regex(words.distinct, _INFORMATIVE_WORD_PATTERN),
        words.distinct,
        shapes,
    ).dictionary_encode()
    features = [extract_word_features(form) for form in forms.dictionary.to_pylist()]
    return (
        SequenceBatch.of(features, to_numpy(forms.indices)[words.codes], words.offsets),
        words.offsets,
    )


def extract_word_features(word: str) -> tuple[str, ...]:
    """Return a word's CRF features: shape at several granularities, surrounding punctuation and context keyword.

    Keyword features are added if the word is a context keyword or starts with an assignment to one.
    """
    start, end = _trim_span(word, 0, len(word))
    shape = word[start:end].encode().translate(_WORD_SHAPE_TABLE).decode()
    short_shape = re.sub(r"(.)\1+", r"\1", shape)
    num_digits = shape.count("9")
    features = [
        "word",
        f"opens={word[:start][-1:]}",
        f"closes={word[end:][:1]}",
        f"brief={short_shape[:10]}",
    ]
    features += [f"has={char}" for char in sorted(set(short_shape))] + [
        f"changes={len(short_shape).bit_length()}"
    ]
    if num_digits:
        features += [
            f"shape={shape[:20]}",
            f"digits={min(num_digits, 20)}",
            f"length={len(shape).bit_length()}",
        ]
    assignment = _ASSIGNMENT_PATTERN.match(word, start, end)
    keyword = (assignment[1] if assignment else word.strip(string.punctuation)).lower()
    for category in (
        category
        for category, keywords in CONTEXT_KEYWORDS.items()
        if keyword in keywords
    ):
        features += (
            [f"assigns={category}"]
            if assignment
            else [f"cue={category}", f"cue={category}:{word[:start]}{short_shape[:1]}"]
        )
    return tuple(features)


def _trim_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Return the span's bounds excluding surrounding quotes, brackets and punctuation."""
    start = end - len(text[start:end].lstrip(_OPENERS))
    return start, start + len(text[start:end].rstrip(_CLOSERS))


def _spans_to_bio_labels(text: str, spans: list[dict]) -> Iterator[int]:
    """Yield one BIO label per word: 0 outside a span, 2k + 1 at the beginning of a span of kind k, 2k + 2 inside it."""
    previous_span = None
    for word in re.finditer(WORD_PATTERN, text):
        span = next(
            (
                candidate
                for candidate in spans
                if candidate["start"] < word.end() and word.start() < candidate["end"]
            ),
            None,
        )
        yield (
            0
            if span is None
            else 2 * KINDS.index(span["kind"]) + 1 + (span is previous_span)
        )
        previous_span = span


def _bio_labels_to_spans(text: str, labels: np.ndarray) -> Iterator[Span]:
    word_bounds = [word.span() for word in re.finditer(WORD_PATTERN, text)]
    kind_indices = (labels - 1) // 2
    is_continuation = np.append(
        (labels % 2 == 0) & (kind_indices == np.append(-1, kind_indices[:-1])), False
    )
    for first, last in zip(
        np.flatnonzero((labels > 0) & ~is_continuation[:-1]),
        np.flatnonzero((labels > 0) & ~is_continuation[1:]),
    ):
        kind, (start, end) = KINDS[kind_indices[first]], _trim_span(
            text, word_bounds[first][0], word_bounds[last][1]
        )
        if kind == "secret" and (
            assignment := _ASSIGNMENT_PATTERN.match(text, start, end)
        ):
            start = assignment.end()
        if start < end and _is_plausible(kind, text[start:end]):
            yield Span(kind, start, end, False)
