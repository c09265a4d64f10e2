"""Token ids of whole texts inside tasks, exactly as a ``tokenizer.json`` gives them but with less work per word."""

from __future__ import annotations

import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from snagmill.llm.texts import split_words
from snagmill.llm.word_cache import WordCache
from snagmill.operators.arrays import to_numpy

_ARROW_IDS_TYPE = pa.list_(pa.uint32())
_WHITESPACE_PROBE = " One  word,\ttwo's\n\n3 4\x0b?!\x0c\r\ńfive "

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]?)")


class TokenEncoder:
    """Token ids for batches of texts. Two shortcuts apply only if probes show that they change nothing.

    A tokenizer that drops blanks sees each distinct word once. If it also spells Latin letters one by
    one and keeps them together, a plain word (letters and at most one closing mark) goes straight to its model.
    """

    def __init__(self, definition: str):
        # A task has one core, and each further thread would keep a cache of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = {ord(letter): self._spelling(letter) for letter in _LETTERS}
        self._marks = dict(zip(["", *_PUNCTUATION], self._in_full(["", *_PUNCTUATION])))
        drops_blanks = self._in_full([_WHITESPACE_PROBE])[0] == sum(
            self._in_full(_WHITESPACE_PROBE.split()), []
        )
        self.knows_plain_words = drops_blanks and self._plain_words_agree()
        by_word = self._with_plain_words if self.knows_plain_words else self._in_full
        self._cache = (
            WordCache(
                lambda new: pa.array(by_word(new.to_pylist()), _ARROW_IDS_TYPE),
                _ARROW_IDS_TYPE,
            )
            if drops_blanks
            else None
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the offsets between the texts."""
        if self._cache is None:
            encoded = pa.array(self._in_full(texts.to_pylist()), _ARROW_IDS_TYPE)
            return to_numpy(encoded.values), to_numpy(encoded.offsets)
        words = split_words(texts)
        encoded = self._cache(words.distinct).take(words.codes)
        return to_numpy(encoded.values), to_numpy(encoded.offsets)[words.offsets]

    def _in_full(self, texts: list[str]) -> list[list[int]]:
        return [
            each.ids
            for each in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _with_plain_words(self, words: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        spellings = self._spellings
        marks = self._marks
        matches = list(map(_PLAIN_WORD_PATTERN.fullmatch, words))
        others = iter(
            self._in_full([word for word, plain in zip(words, matches) if not plain])
        )
        return [
            (
                [token.id for token in tokenize(plain[1].translate(spellings))]
                + marks[plain[2]]
                if plain
                else next(others)
            )
            for plain in matches
        ]

    def _spelling(self, letter: str) -> str:
        """What the tokenizer's model is given for this letter."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        normal = normalizer.normalize_str(letter) if normalizer is not None else letter
        return (
            "".join(piece for piece, _ in splitter.pre_tokenize_str(normal))
            if splitter is not None
            else normal
        )

    def _plain_words_agree(self) -> bool:
        """Try every letter before every letter and mark. No added token may fit inside a plain word."""
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if any(
            set(unicodedata.normalize("NFKC", content)) <= set(_LETTERS + _PUNCTUATION)
            for content in added
        ):
            return False
        runs = [_LETTERS[at : at + 16] for at in range(0, len(_LETTERS), 16)]
        probes = [letter.join(run) + letter for letter in _LETTERS for run in runs]
        probes += [letter + mark for letter in _LETTERS for mark in _PUNCTUATION]
        return self._with_plain_words(probes) == self._in_full(probes)
