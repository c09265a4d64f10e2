"""Compile a byte-level BPE tokenizer to a deterministic transducer that counts tokens.

The transducer reads one code point per transition and emits the number of tokens that no further
input can change. Each state combines the state of the pre-tokenizer's split pattern with the bytes
of the current piece that can still be merged. States are compiled lazily, like a regex engine's
lazy DFA, because real text reaches only a tiny fraction of them.
"""

from __future__ import annotations

import json
from functools import cache, lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

START_STATE = 0
# Surrogates never occur in valid text, so two of them serve as sentinels for end of text and special tokens.
END, SPECIAL = "\ud800", "\ud801"

# Contraction suffixes that the byte-level split pattern treats as separate pieces.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_UNFINISHED_CONTRACTIONS = {
    word[:length] for word in _CONTRACTIONS for length in range(1, len(word))
}
_CHAR_CLASS_SAMPLES = {"letters": "a", "digits": "1", "signs": "#"}
_WHITESPACE_CLASS = "blanks"

_SYMBOL_BITS = 21
_TABLE_BITS = 21
_MAX_TRANSITIONS = 600_000

# (character class of the current run, bytes that can still merge, buffered characters not yet assigned to a piece)
_State = tuple[str, str, str]
_BOUNDARY_STATE: _State = ("", "", "")


def parse_special_tokens(tokenizer_json: str) -> list[str]:
    """Return the added tokens of a ``tokenizer.json``. Raises ValueError unless it describes plain byte-level BPE."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only byte-level BPE with the standard split pattern and no normaliser can be compiled"
        )
    return [token["content"] for token in added_tokens]


class CountingTransducer:
    """Token-counting transducer with integer state ids and a direct-mapped cache for vectorized transition lookups."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = tokenizer.model
        self._splitter = tokenizer.pre_tokenizer
        self._to_bytes = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._token_starts = {
            token[:length]
            for token in tokenizer.get_vocab(False)
            for length in range(1, len(token))
        }
        self._kind, self._spelling = cache(self._kind), cache(self._spelling)
        self._cuts = lru_cache(1 << 16)(self._cuts)
        self._forget()

    def _forget(self) -> None:
        self._states, self._numbers = [_BOUNDARY_STATE], {_BOUNDARY_STATE: START_STATE}
        self._transitions: dict[int, int] = {}
        self._table = np.full((1 << _TABLE_BITS, 2), -1, np.int64)

    def trim(self) -> None:
        """Bound memory use by resetting once too many transitions are compiled. Call only between texts."""
        if len(self._transitions) > _MAX_TRANSITIONS:
            self._forget()

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one transition to each state and return the next states and the emitted token counts."""
        keys = states << _SYMBOL_BITS | symbols
        slots = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - _TABLE_BITS)
        ).view(np.int64)
        cached_keys, results = self._table.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        if misses.size:
            missing_keys, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            new_results = np.array(
                [self._transition(key) for key in missing_keys.tolist()]
            )
            results[misses] = new_results[inverse]
            target_slots, insert_indices = np.unique(
                slots[misses[first_indices]], return_index=True
            )
            self._table[target_slots] = np.column_stack([missing_keys, new_results])[
                insert_indices
            ]
        return results >> 32, results & 0xFFFFFFFF

    def _transition(self, key: int) -> int:
        if key not in self._transitions:
            state_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
            state, emitted = self._read(self._states[state_id], chr(symbol))
            if state not in self._numbers:
                self._numbers[state] = len(self._states)
                self._states.append(state)
            self._transitions[key] = self._numbers[state] << 32 | emitted
        return self._transitions[key]

    def _read(self, state: _State, text: str, emitted: int = 0) -> tuple[_State, int]:
        for character in text:
            state, count = self._step(state, character)
            emitted += count
        return state, emitted

    def _step(self, state: _State, character: str) -> tuple[_State, int]:
        """Step the split-pattern automaton: contractions, then runs of one class with an optional leading space."""
        run, pending, buffered = state
        char_class = self._kind(character)
        if run == _WHITESPACE_CLASS:
            if char_class == _WHITESPACE_CLASS:
                return self._settled(
                    _WHITESPACE_CLASS, pending + self._spelling(buffered), character
                )
            if char_class is None:
                return self._read(
                    _BOUNDARY_STATE,
                    character,
                    self._count(pending + self._spelling(buffered)),
                )
            # Split off the last whitespace character before a word: a space prefixes the word, any other is its own piece.
            if buffered == " ":
                return self._read(
                    (char_class, self._spelling(buffered), ""),
                    character,
                    self._count(pending),
                )
            return self._read(
                _BOUNDARY_STATE,
                character,
                self._count(pending) + self._count(self._spelling(buffered)),
            )
        if buffered + character in _CONTRACTIONS:
            return _BOUNDARY_STATE, self._count(buffered + character)
        if not run and buffered + character in _UNFINISHED_CONTRACTIONS:
            return ("", "", buffered + character), 0
        if buffered:
            return self._read(("signs", buffered[0], ""), buffered[1:] + character)
        if run == char_class:
            return self._settled(run, pending + self._spelling(character), "")
        if run:
            return self._read(_BOUNDARY_STATE, character, self._count(pending))
        if char_class is None:
            return _BOUNDARY_STATE, int(character == SPECIAL)
        return (
            ((char_class, "", character), 0)
            if char_class == _WHITESPACE_CLASS
            else self._settled(char_class, self._spelling(character), "")
        )

    def _settled(self, run: str, pending: str, buffered: str) -> tuple[_State, int]:
        """Emit the tokens of ``pending`` that no further input can change.

        For any continuation, a token ends either at the end of ``pending`` or where a partial token may
        start. BPE tokenizes the bytes before a token boundary independently of what follows, so a
        boundary shared by all of those prefixes is final.
        """
        common_boundaries = self._cuts(pending)
        for start in range(len(pending)):
            if pending[start:] in self._token_starts:
                common_boundaries &= self._cuts(pending[:start])
        return (
            run,
            pending[common_boundaries.bit_length() - 1 :],
            buffered,
        ), common_boundaries.bit_count() - 1

    def _count(self, piece: str) -> int:
        return self._cuts(piece).bit_count() - 1

    def _cuts(self, piece: str) -> int:
        """Return the token boundaries of a short piece after BPE merges, as a bitmask with both ends set."""
        mask, end = 1, 0
        for token in self._model.tokenize(piece):
            end += len(token.value)
            mask |= 1 << end
        return mask

    def _kind(self, character: str) -> str | None:
        """Classify a character using the tokenizer's own Unicode tables, which may differ from Python's."""
        if character in (END, SPECIAL):
            return None
        matching_classes = (
            char_class
            for char_class, sample in _CHAR_CLASS_SAMPLES.items()
            if len(self._splitter.pre_tokenize_str(sample + character)) == 1
        )
        return next(matching_classes, _WHITESPACE_CLASS)

    def _spelling(self, character: str) -> str:
        """Return the character's UTF-8 bytes encoded in the vocabulary's byte-level alphabet."""
        return self._to_bytes.pre_tokenize_str(character)[0][0]
