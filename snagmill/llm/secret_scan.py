"""Detect keys, tokens and passwords in text using regex patterns and Shannon entropy.

Regex patterns match well-known secret formats. In addition, every long run of token characters is a
candidate for entropy detection. For each character class, a window slides over the candidate's runs
of that class, incrementally updating the character counts and the entropy. Windows that reach the
class's threshold produce a span, unless the string is allow-listed.

The scanner uses only column expressions, so it needs no shuffle or Python UDF and supports streaming.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SecretPattern(NamedTuple):
    """A regex rule. ``secret_group`` must end the match and have at least ``min_length`` characters."""

    kind: str
    regex: str
    secret_group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """An entropy rule for runs of the given ASCII ``characters``.

    A run is flagged if any ``window`` consecutive characters (at most 127) reach ``min_bits`` per character.
    """

    kind: str
    characters: str
    window: int
    min_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Largest alphabet first. About 98% of random strings of one window's length reach each threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_base64", r"A-Za-z0-9+/_\-", 20, 3.7),
    CharacterClass("entropy_base32", "A-Z0-9", 20, 3.4),
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 2.9),
)

# High-entropy strings that are not secrets. A run is allowed if any regex matches anywhere in it.
ALLOW_LIST = (
    # Words, numbers, and identifiers or paths composed of them
    r"\A(?:(?:[A-Z]++|[a-z]*+(?:[A-Z][a-z]{2,}+|[A-Z][a-z](?![A-Z][a-z]?+(?![a-z])))*+)[0-9]*+(?:[+/_-]++|\z))++\z",
    # UUIDs
    r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",
    # Subresource Integrity hashes
    r"\Asha(?:256|384|512)-",
    # Alphabet sequences and placeholders
    r"(?i)abcdefgh|01234567|12345678|example|placeholder",
)

MASK = "[SECRET]"

# Entropy terms are summed in fixed point so that rounding errors do not accumulate.
_FIXED_POINT_SCALE = 1 << 30
_SPAN_TYPE = (
    "struct<start: int, rank: int, end: int, secret_start: int, entropy: double>"
)


@dataclass(frozen=True)
class SecretScanner:
    """A configurable secret detector. ``allowed_digests`` holds lowercase hex SHA-256 digests of known safe strings.

    The allow-list and digests suppress only entropy findings; pattern matches are always reported.
    """

    patterns: Sequence[SecretPattern] = PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    allowed_digests: Sequence[str] = ()

    def scan(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return one row per document with its id, `spans` and ``masked`` text.

        Texts are scanned in full, in roughly linear time. Null or empty texts have no spans and are
        returned unchanged. Ids are passed through, so rows with null or duplicate ids are retained.
        Other columns are ignored, and empty input produces empty output.
        """
        scanned_df = docs.select(
            F.col(id_column).alias("id"), F.col(text_column).alias("text")
        )
        scanned_df = scanned_df.withColumn("spans", self.spans(F.col("text")))
        masked_text = masked(F.col("text"), F.col("spans"))
        return scanned_df.select(
            F.col("id").alias(id_column), "spans", masked_text.alias("masked")
        )

    def spans(self, text: Column) -> Column:
        """Return an array of (kind, start, end, secret_start, entropy), with end-exclusive code point offsets.

        Spans are ordered by start, then by rule order. ``secret_start`` skips the name in an
        assignment. ``entropy`` is the maximum over all windows, in bits per character, and is null for
        pattern matches. Entropy spans contained in an earlier span are dropped.
        """
        text = F.coalesce(text, F.lit(""))
        pattern_spans = [
            _find_pattern_spans(text, rank, pattern)
            for rank, pattern in enumerate(self.patterns)
        ]
        kinds = F.lit([rule.kind for rule in (*self.patterns, *self.classes)])

        def drop_contained(spans: Column, max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: span.entropy.isNull()
                | (span.end > _previous_total(max_ends, i)),
            )

        sorted_spans = F.sort_array(F.concat(*pattern_spans, self._entropy_spans(text)))
        filtered_spans = _let(
            sorted_spans,
            lambda spans: _let(
                _prefix_scan(spans.end, F.greatest),
                lambda max_ends: drop_contained(spans, max_ends),
            ),
        )
        fields = ("start", "end", "secret_start", "entropy")
        return F.transform(
            filtered_spans,
            lambda span: _make_struct(
                kind=kinds[span.rank], **{name: span[name] for name in fields}
            ),
        )

    def _entropy_spans(self, text: Column) -> Column:
        """Extract candidates once and return each one's spans from the first character class that flags it."""
        empty_spans = F.array().cast(f"array<{_SPAN_TYPE}>")
        if not self.classes:
            return empty_spans

        def scan_candidate(candidate: Column) -> Column:
            ranked_classes = enumerate(self.classes, len(self.patterns))
            spans_by_class = [
                self._class_spans(candidate, rank, char_class)
                for rank, char_class in ranked_classes
            ]
            return F.coalesce(
                *[
                    _let(class_spans, lambda spans: F.when(F.size(spans) > 0, spans))
                    for class_spans in spans_by_class
                ],
                empty_spans,
            )

        characters = "".join(char_class.characters for char_class in self.classes)
        candidates = _find_matches(
            text,
            _build_run_regex(
                characters, min(char_class.window for char_class in self.classes)
            ),
        )
        return F.flatten(
            F.transform(F.filter(candidates, self._is_suspect), scan_candidate)
        )

    def _class_spans(
        self, candidate: Column, rank: int, char_class: CharacterClass
    ) -> Column:
        """Return one span per flagged run, from its first high-entropy window to its last.

        A remaining prefix or suffix shorter than one window is included in the span.
        """

        def to_span(run: Column, stats: Column) -> Column:
            length = F.length(run.value)
            offset = candidate.start + run.start
            start = offset + F.when(
                stats.first >= 2 * char_class.window, stats.first - char_class.window
            ).otherwise(0)
            end = offset + F.when(
                length - stats.last >= char_class.window, stats.last
            ).otherwise(length)
            entropy = math.log2(char_class.window) - stats.least / (
                char_class.window * _FIXED_POINT_SCALE
            )
            return F.when(
                stats.first.isNotNull(), _make_span(start, rank, end, start, entropy)
            )

        runs = F.filter(
            _find_matches(
                candidate.value,
                _build_run_regex(char_class.characters, char_class.window),
            ),
            self._is_suspect,
        )
        spans = F.transform(
            runs,
            lambda run: _let(
                scan_entropy_windows(run.value, char_class),
                lambda stats: to_span(run, stats),
            ),
        )
        return F.filter(spans, lambda span: span.isNotNull())

    def _is_suspect(self, match: Column) -> Column:
        is_allowed = (
            F.sha2(match.value, 256).isin(*self.allowed_digests)
            if self.allowed_digests
            else F.lit(False)
        )
        if self.allow_list:
            is_allowed |= match.value.rlike(
                "|".join(f"(?:{regex})" for regex in self.allow_list)
            )
        return ~is_allowed


def scan_entropy_windows(run: Column, char_class: CharacterClass) -> Column:
    """Compute sliding-window entropy statistics for an ASCII string.

    ``first`` and ``last`` are the end offsets of the first and last high-entropy windows, and ``least``
    is the minimum mass of any window. A window's mass is the sum of c * log2(c) over its character
    counts c, and its entropy is log2(window) - mass / window. Counts are stored as one byte per ASCII code.
    """
    masses = [
        round(_FIXED_POINT_SCALE * count * math.log2(max(count, 1)))
        for count in range(char_class.window + 1)
    ]
    mass_by_count = F.lit(masses).cast("array<bigint>")
    max_mass = (
        math.floor(
            (math.log2(char_class.window) - char_class.min_bits)
            * char_class.window
            * _FIXED_POINT_SCALE
        )
        + char_class.window
    )

    def update_histogram(histogram: Column, character: Column, delta: int) -> Column:
        def apply_delta(position: Column) -> Column:
            count = F.ascii(F.substring(histogram.counts, position, 1))
            counts = F.overlay(
                histogram.counts, F.char(count + delta).cast("binary"), position
            )
            return _make_struct(
                counts=counts,
                mass=histogram.mass
                + mass_by_count[count + delta]
                - mass_by_count[count],
            )

        return _let(F.ascii(character) + 1, apply_delta)

    def scan_bytes(data: Column) -> Column:
        def advance_window(state: Column, end: Column) -> Column:
            def update_state(histogram: Column) -> Column:
                mass = F.when(end >= char_class.window, histogram.mass)
                flagged_end = F.when(mass <= max_mass, end)
                first = F.coalesce(state.first, flagged_end)
                last = F.coalesce(flagged_end, state.last)
                return _make_struct(
                    tally=histogram,
                    least=F.least(state.least, mass),
                    first=first,
                    last=last,
                )

            after_removal = F.when(
                end > char_class.window,
                update_histogram(
                    state.tally, F.substring(data, end - char_class.window, 1), -1
                ),
            )
            after_addition = _let(
                after_removal.otherwise(state.tally),
                lambda histogram: update_histogram(
                    histogram, F.substring(data, end, 1), 1
                ),
            )
            return _let(after_addition, update_state)

        empty_histogram = _make_struct(
            counts=F.lit(bytes(128)), mass=F.lit(0).cast("bigint")
        )
        null_offset = F.lit(None).cast("int")
        initial_state = _make_struct(
            tally=empty_histogram,
            least=F.lit(None).cast("bigint"),
            first=null_offset,
            last=null_offset,
        )
        return F.aggregate(
            F.sequence(F.lit(1), F.length(data)), initial_state, advance_window
        )

    # Binary values support constant-time indexing; strings do not.
    return _let(run.cast("binary"), scan_bytes)


def masked(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace each secret with ``mask``, merging secrets that overlap or are adjacent."""

    def apply_masks(utf32_text: Column, secrets: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark for the decoder to consume, so that one in the text is preserved.
            with_bom = F.concat(
                F.lit("﻿".encode("utf-32-be")),
                F.substring(utf32_text, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(with_bom, "UTF-32")

        def mask_segment(secret: Column, i: Column) -> Column:
            starts_new_group = (i == 0) | (secret.start > _previous_total(max_ends, i))
            return F.when(
                starts_new_group,
                F.concat(
                    slice_text(_previous_total(max_ends, i), secret.start), F.lit(mask)
                ),
            )

        return F.concat(
            F.array_join(F.transform(secrets, mask_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    sorted_secrets = F.sort_array(
        F.transform(
            spans, lambda span: _make_struct(start=span.secret_start, end=span.end)
        )
    )
    inputs = _make_struct(
        wide=F.encode(text, "UTF-32"),
        secrets=sorted_secrets,
        reach=_prefix_scan(sorted_secrets.end, F.greatest),
    )
    return F.when(
        F.size(spans) > 0,
        _let(inputs, lambda args: apply_masks(args.wide, args.secrets, args.reach)),
    ).otherwise(text)


def _find_pattern_spans(text: Column, rank: int, pattern: SecretPattern) -> Column:
    def to_span(match: Column) -> Column:
        end = match.start + F.length(match.value)
        secret_length = F.length(
            F.regexp_extract(match.value, pattern.regex, pattern.secret_group)
        )
        return F.when(
            secret_length >= pattern.min_length,
            _make_span(match.start, rank, end, end - secret_length, F.lit(None)),
        )

    return F.filter(
        F.transform(_find_matches(text, pattern.regex), to_span),
        lambda span: span.isNotNull(),
    )


def _build_run_regex(characters: str, min_length: int) -> str:
    return f"(?<![{characters}])[{characters}]{{{min_length},}}+"


def _find_matches(text: Column, regex: str) -> Column:
    """Return the leftmost non-overlapping matches as (start, value), deriving offsets from gap and match lengths."""

    def add_offsets(values: Column) -> Column:
        strides = F.zip_with(
            F.split(text, regex),
            values,
            lambda gap, value: F.length(gap) + F.length(value),
        )
        ends = F.slice(_prefix_scan(strides, operator.add), 1, F.size(values))
        matches = F.zip_with(
            ends,
            values,
            lambda end, value: _make_struct(start=end - F.length(value), value=value),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return _let(F.regexp_extract_all(text, F.lit(regex), 0), add_offsets)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers.

    Uses stride doubling because appending one element at a time would be quadratic.
    """

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(initial))) - 1),
            initial,
            scan_step,
        )

    return _let(values, scan)


def _previous_total(totals: Column, index: Column) -> Column:
    return F.coalesce(F.get(totals, index - 1), F.lit(0))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _make_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _make_span(
    start: Column, rank: int, end: Column, secret_start: Column, entropy: Column
) -> Column:
    return _make_struct(
        start=start,
        rank=F.lit(rank),
        end=end,
        secret_start=secret_start,
        entropy=entropy,
    ).cast(_SPAN_TYPE)
