"""Split texts into sentences of normalised words and select the highest-scoring sentences.

Words are lowercased runs of letters. Runs separated only by punctuation or symbols are also emitted in
joined form, so "I.d.i.o.t!" yields "idiot". The same applies to whitespace-separated fragments of a known
word, as in "id iot". A sentence ends at a full stop, question mark or exclamation mark that is not followed
by a letter. A text without words has one empty sentence.
"""

from __future__ import annotations

import itertools
import re
import string
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from snagmill.llm.texts import (
    TokenizedTexts,
    from_utf8_bytes,
    split_words,
    make_text_udf,
    to_utf8_bytes,
)
from snagmill.operators.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_numpy,
)

# Longer sentences and words are split into windows of this size with 50% overlap.
MAX_SENTENCE_WORDS = 32
MAX_WORD_LENGTH = 20

_LETTERS = r"\p{L}\p{M}"
_SENTENCE_END = "."

WordScorer = Callable[[pa.Array], np.ndarray]


class SplitWordMerger:
    """Detects known words that are split across two or more tokens."""

    def __init__(self, known_words: Sequence[str] = ()):
        spans = [
            (word, *bounds)
            for word in known_words
            for bounds in itertools.combinations(range(len(word) + 1), 2)
        ]
        substrings = sorted({word[start:end] for word, start, end in spans})
        substring_ids = {substring: i for i, substring in enumerate(substrings)}
        transitions = {
            substring_ids[word[:start]] << 32
            | substring_ids[word[start:end]]: substring_ids[word[:end]]
            for word, start, end in spans
            if start
        }
        self._pieces = pa.array(substrings, pa.string())
        self._whole = np.isin(substrings, known_words)
        self._pairs = pa.array(list(transitions), pa.int64())
        self._grown = np.array(list(transitions.values()), np.int64)

    def find(
        self, words: pa.Array, codes: np.ndarray, is_sentence_start: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the start positions in ``codes`` and the merged words. Matches never cross sentence boundaries."""
        substring_ids = to_numpy(pc.index_in(words, self._pieces).fill_null(-1)).astype(
            np.int64
        )[codes]
        continuation_ids = np.where(is_sentence_start, -1, np.append(substring_ids, -1))
        positions = np.flatnonzero((substring_ids >= 0) & (continuation_ids[1:] >= 0))
        prefix_ids = substring_ids[positions]
        matches = [(positions[:0], positions[:0])]
        for length in itertools.takewhile(lambda _: len(positions), itertools.count(1)):
            transition_ids = to_numpy(
                pc.index_in(
                    prefix_ids << 32 | continuation_ids[positions + length], self._pairs
                ).fill_null(-1)
            )
            positions, prefix_ids = (
                positions[transition_ids >= 0],
                self._grown[transition_ids[transition_ids >= 0]],
            )
            matches.append(
                (
                    positions[self._whole[prefix_ids]],
                    prefix_ids[self._whole[prefix_ids]],
                )
            )
        positions, prefix_ids = map(np.concatenate, zip(*matches))
        return positions, self._pieces.take(prefix_ids)


def make_top_sentences_udf(
    word_scores: WordScorer, count: int, known_words: Sequence[str] = ()
) -> Callable[[str | Column], Column]:
    """Build a UDF that returns a text's top ``count`` sentences by ``total`` score over their distinct words.

    Results are ordered by descending score, then by position. Each ``sentence`` holds its words in sorted
    order. ``known_words`` are matched even when split across tokens.
    """
    select_top = partial(
        _select_top_sentences, word_scores, count, SplitWordMerger(known_words)
    )
    return make_text_udf(select_top, "array<struct<total: double, sentence: string>>")


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch vocabulary and the distinct (text index, word index) pairs as two arrays."""
    words, codes, offsets, text_offsets = _split_sentences(texts, SplitWordMerger())
    return words, *distinct_pairs(offsets_to_row_indices(offsets[text_offsets]), codes)


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of 32-bit integers."""
    keys = np.sort(left << 32 | right)
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> 32, keys & 0xFFFFFFFF


def _select_top_sentences(
    word_scores: WordScorer, count: int, mender: SplitWordMerger, texts: pa.Array
) -> pa.Array:
    words, codes, offsets, text_offsets = _split_sentences(texts, mender)
    totals = np.bincount(
        offsets_to_row_indices(offsets), word_scores(words)[codes], len(offsets) - 1
    ).astype(float)
    top_counts = np.minimum(np.diff(text_offsets), count)
    top_indices = np.lexsort((-totals, offsets_to_row_indices(text_offsets)))[
        concat_ranges(text_offsets[:-1], top_counts)
    ]
    lengths = np.diff(offsets)[top_indices]
    word_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths),
        words.take(codes[concat_ranges(offsets[top_indices], lengths)]),
    )
    top_sentences = pa.StructArray.from_arrays(
        [totals[top_indices], pc.binary_join(word_lists, " ")], ["total", "sentence"]
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(top_counts), top_sentences)


def _split_sentences(
    texts: pa.Array, mender: SplitWordMerger
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary, each sentence's distinct word codes, sentence offsets and text offsets.

    Sentence offsets index into the codes, and text offsets index into the sentences.
    """
    (words, codes, offsets), is_sentence_start = _words(texts)
    bounds = np.flatnonzero(is_sentence_start)
    stride = MAX_SENTENCE_WORDS // 2
    window_counts = np.maximum(1, (np.diff(bounds) - 1) // stride)
    sentence_ids = offsets_to_row_indices(bounds)
    window_offsets = lengths_to_offsets(window_counts)
    empty_texts_before = lengths_to_offsets(np.diff(offsets) == 0)
    stride_indices = (np.arange(len(codes)) - bounds[sentence_ids]) // stride
    base_window = (
        window_offsets[sentence_ids]
        + empty_texts_before[offsets_to_row_indices(offsets)]
    )
    left_window = base_window + np.maximum(stride_indices - 1, 0)
    right_window = base_window + np.minimum(
        stride_indices, window_counts[sentence_ids] - 1
    )

    merged_positions, merged_words = mender.find(words, codes, is_sentence_start)
    encoded = pa.concat_arrays([words, merged_words]).dictionary_encode()
    order = to_numpy(pc.sort_indices(encoded.dictionary))
    codes = np.argsort(order)[to_numpy(encoded.indices)][
        np.append(codes, len(words) + np.arange(len(merged_words)))
    ]
    left_window = np.append(left_window, left_window[merged_positions])
    right_window = np.append(right_window, right_window[merged_positions])
    overlap_positions = np.flatnonzero(left_window != right_window)
    window_ids, codes = distinct_pairs(
        np.append(left_window, right_window[overlap_positions]),
        np.append(codes, codes[overlap_positions]),
    )
    text_offsets = window_offsets[np.searchsorted(bounds, offsets)] + empty_texts_before
    return (
        encoded.dictionary.take(order),
        codes,
        lengths_to_offsets(np.bincount(window_ids, minlength=text_offsets[-1])),
        text_offsets,
    )


def _words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the normalised words in order and a sentence-start mask, which has a trailing sentinel entry."""
    tokens = split_words(_join_spaced_letters(texts))
    normalized = split_words(_normalize_tokens(pc.utf8_lower(tokens.distinct)))
    counts = np.diff(normalized.offsets)[tokens.codes]
    codes = normalized.codes[concat_ranges(normalized.offsets[tokens.codes], counts)]
    sentence_ends = np.flatnonzero(
        codes == pc.index(normalized.distinct, _SENTENCE_END).as_py()
    )
    offsets = lengths_to_offsets(counts)[tokens.offsets]
    offsets -= np.searchsorted(sentence_ends, offsets)
    is_sentence_start = np.zeros(len(codes) - len(sentence_ends) + 1, bool)
    is_sentence_start[offsets] = is_sentence_start[
        sentence_ends - np.arange(len(sentence_ends))
    ] = True
    return (
        TokenizedTexts(normalized.distinct, np.delete(codes, sentence_ends), offsets),
        is_sentence_start,
    )


def _normalize_tokens(tokens: pa.Array) -> pa.Array:
    """Convert each whitespace-free token to space-separated words and sentence-end markers."""
    # Fast path: most tokens are a single word with optional ASCII punctuation around it and need no regex.
    stripped = pc.ascii_trim(tokens, string.punctuation)
    with_terminators = pc.ascii_trim(tokens, re.sub("[.!?]", "", string.punctuation))
    no_leading_terminator = pc.equal(
        pc.ascii_ltrim(with_terminators, ".!?"), with_terminators
    )
    is_simple = pc.and_(
        pc.and_(pc.utf8_is_alpha(stripped), _within_length_limit(stripped)),
        no_leading_terminator,
    )
    simple_output = pc.binary_join_element_wise(
        stripped,
        pc.if_else(pc.equal(stripped, with_terminators), "", _SENTENCE_END),
        " ",
    )

    complex_tokens = tokens.filter(pc.invert(is_simple))
    with_breaks = pc.replace_substring_regex(
        complex_tokens, f"[.!?](?:[^{_LETTERS}]+|$)", "\n"
    )
    spaced = pc.replace_substring_regex(with_breaks, f"[^{_LETTERS}\n]+", " ")
    joined = pc.replace_substring(pc.replace_substring(spaced, " ", ""), "\n", "")
    joined_variant = pc.if_else(
        pc.and_(
            _within_length_limit(joined),
            pc.not_equal(joined, pc.ascii_trim_whitespace(spaced)),
        ),
        joined,
        "",
    )
    complex_output = pc.binary_join_element_wise(
        joined_variant, pc.replace_substring(spaced, "\n", f" {_SENTENCE_END} "), " "
    )
    is_too_long = pc.invert(_within_length_limit(joined))
    windowed = [
        re.sub(f"[^ ]{{{MAX_WORD_LENGTH + 1},}}", _split_into_windows, token)
        for token in complex_output.filter(is_too_long).to_pylist()
    ]
    return pc.replace_with_mask(
        simple_output,
        pc.invert(is_simple),
        pc.replace_with_mask(
            complex_output, is_too_long, pa.array(windowed, pa.string())
        ),
    )


def _within_length_limit(words: pa.Array) -> pa.Array:
    return pc.less_equal(pc.utf8_length(words), MAX_WORD_LENGTH)


def _split_into_windows(run: re.Match) -> str:
    word, stride = run[0], MAX_WORD_LENGTH // 2
    return " ".join(
        word[start : start + MAX_WORD_LENGTH]
        for start in range(0, len(word) - stride, stride)
    )


def _join_spaced_letters(texts: pa.Array) -> pa.Array:
    """Replace a space between two single ASCII letters with a hyphen, so that "i d i o t" is one token."""
    data, offsets = to_utf8_bytes(pc.binary_join_element_wise("  ", texts, "  ", ""))
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    in_word = is_letter | (data >= 128)
    letter_positions = (
        np.flatnonzero(is_letter[1:-1] & ~in_word[:-2] & ~in_word[2:]) + 1
    )
    gap_positions = letter_positions[:-1][np.diff(letter_positions) == 2] + 1
    hyphenated = data.copy()
    hyphenated[gap_positions[data[gap_positions] == ord(" ")]] = ord("-")
    return from_utf8_bytes(hyphenated, offsets)
