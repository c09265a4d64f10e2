"""A hashed maximum-entropy language model with a class-factored softmax (Goodman 2001; Mikolov et al. 2011).

A word is predicted by walking a tree of classes from the root down to the word (hierarchical softmax).
Each decision is a softmax over `BRANCHING_FACTOR` branches. Its logits are the branches' log frequencies plus
one row of weights per feature, looked up by hashing the feature's context words together with the class.

Vocabulary words are arranged in a Huffman tree. Out-of-vocabulary (OOV) words are reached through further
classes derived from their hash, so the same features predict them without the words having to be stored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snagmill.llm.texts import TokenizedTexts, hash_strings, mix64, to_utf8_bytes
from snagmill.operators.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_numpy,
)

BRANCHING_FACTOR = 8
# Each template is (word attribute, lags of the context words): a bigram, a trigram, a skip-bigram, and the
# three-byte suffix of the previous word, which is informative even for an unseen word.
FEATURE_TEMPLATES = (("word", (1,)), ("word", (1, 2)), ("word", (2,)), ("ending", (1,)))

_UNUSED_BRANCH_LOGIT = -60.0
_MAX_WEIGHT = 6.0
_TOKENS_PER_STEP = 2_048
_ROWS_PER_UPDATE = 1 << 14
# The float32 counts are flushed to the float64 total after at most about this many tokens.
_MAX_PENDING_TOKENS = 1 << 22
_CACHE_LINE_BYTES = 64
_EMPTY_INDICES = np.empty(0, np.int64)


class MaxentModel(NamedTuple):
    """A model whose outcomes are the vocabulary ``words``, the end-of-text token and an OOV class.

    Outcome ``i`` is reached by the decisions ``paths[path_offsets[i]:path_offsets[i + 1]]``, each encoded as
    ``class * BRANCHING_FACTOR + branch``. Below the OOV class, the path continues to a leaf: 0 for the unknown
    word, or one of ``hashed_leaves`` others. The classes ``n`` levels above those leaves start at ``levels[n]``.
    They use the second half of ``weights``, to avoid hash collisions with the large weights of frequent words.
    """

    words: pa.Array
    log_priors: np.ndarray
    paths: np.ndarray
    path_offsets: np.ndarray
    weights: np.ndarray
    hashed_leaves: int
    levels: np.ndarray

    @classmethod
    def untrained(
        cls,
        words: pa.Array,
        counts: np.ndarray,
        rows: int,
        leaf_counts: np.ndarray = _EMPTY_INDICES,
    ) -> MaxentModel:
        """Build a unigram model from positive ``counts`` of all outcomes and ``leaf_counts`` by `hash_to_leaf`."""
        padding = [(0, -1)] * (-(len(counts) - 1) % (BRANCHING_FACTOR - 1))
        heap, class_priors, parents = (
            sorted([*padding, *zip(counts.tolist(), range(len(counts)))]),
            [],
            {},
        )
        while len(heap) > 1:
            node_counts, children = zip(
                *(heapq.heappop(heap) for _ in range(BRANCHING_FACTOR))
            )
            parents |= {
                child: len(class_priors) * BRANCHING_FACTOR + branch
                for branch, child in enumerate(children)
            }
            heapq.heappush(heap, (sum(node_counts), len(counts) + len(class_priors)))
            class_priors.append(np.array(node_counts) / sum(node_counts))

        def build_path(node: int) -> list[int]:
            return (
                [
                    *build_path(len(counts) + parents[node] // BRANCHING_FACTOR),
                    parents[node],
                ]
                if node in parents
                else []
            )

        paths = [build_path(outcome) for outcome in range(len(counts))]
        log_priors = [_safe_log(np.array(class_priors))]
        node_counts = leaf_counts
        while len(node_counts) > 1:
            branch_counts = np.pad(
                node_counts, (0, -len(node_counts) % BRANCHING_FACTOR)
            ).reshape(-1, BRANCHING_FACTOR)
            node_counts = branch_counts.sum(axis=1)
            log_priors.append(
                _safe_log(branch_counts / np.maximum(node_counts, 1)[:, None])
            )
        return cls(
            words,
            np.concatenate(log_priors),
            np.concatenate(paths),
            lengths_to_offsets(list(map(len, paths))),
            np.zeros((2 * (rows + len(class_priors)), BRANCHING_FACTOR), np.float32),
            len(leaf_counts[1:]),
            lengths_to_offsets(list(map(len, log_priors)))[1:-1],
        )

    def log10_probabilities(
        self, texts: TokenizedTexts, unknown_at: np.ndarray = _EMPTY_INDICES
    ) -> np.ndarray:
        """Score each token's outcome or leaf (end-of-text included), then the unknown word at each ``unknown_at``."""
        log_probs = [
            np.add.reduceat(
                np.log10(
                    probs.take(BRANCHING_FACTOR * np.arange(len(branches)) + branches),
                    dtype=float,
                ),
                path_starts,
            )
            for _, branches, probs, path_starts in self._choices(texts, unknown_at)
        ]
        return np.concatenate(log_probs)

    def log10_leaf_shares(self, words: pa.Array) -> np.ndarray:
        """Return, for each OOV word, the log10 of its leaf's fraction of the total leaf count."""
        decisions = self._leaf_paths(
            hash_to_leaf(hash_strings(words), self.hashed_leaves)
        )
        return self.log_priors.take(decisions).sum(axis=1, dtype=float) / np.log(10)

    def feature_counts(self, texts: TokenizedTexts) -> np.ndarray:
        """Return the observed and expected count of every weight. Their difference is the log-likelihood gradient."""
        return self.summed_feature_counts([texts])

    def summed_feature_counts(self, batches: Iterable[TokenizedTexts]) -> np.ndarray:
        """Sum `feature_counts` over the batches.

        The observed and expected counts of a weight row share one cache line, and all batches reuse the same buffer.
        """
        total = np.zeros((2, *self.weights.shape))
        pending_tokens = 0
        counts = _aligned_zeros(total.size).reshape(-1, 2, BRANCHING_FACTOR)
        # View as complex64 to accumulate two branches per addition.
        observed = counts.ravel()
        expected = counts.ravel()[BRANCHING_FACTOR:].view(np.complex64)
        for texts in batches:
            for rows, branches, probs, _ in self._choices(texts):
                prob_pairs = np.ascontiguousarray(probs.view(np.complex64).T)
                for feature_rows in rows:
                    # Prefetch the cache lines: misses overlap during a read, but not during np.add.at.
                    indices = feature_rows * BRANCHING_FACTOR
                    expected.take(indices)
                    for pair_index, increments in enumerate(prob_pairs):
                        np.add.at(expected[pair_index:], indices, increments)
                    np.add.at(observed, 2 * indices + branches, np.float32(1))
            pending_tokens += len(texts.codes) + len(texts.offsets)
            if pending_tokens >= min(len(counts), _MAX_PENDING_TOKENS):
                total += counts.transpose(1, 0, 2)
                counts[:], pending_tokens = 0, 0
        if pending_tokens:
            total += counts.transpose(1, 0, 2)
        return total.reshape(2, -1)

    def updated(
        self, counts: np.ndarray, learning_rate: float, damping: float
    ) -> MaxentModel:
        """Return the model after one curvature-scaled gradient step. ``damping`` shrinks updates to rare features."""
        counts = counts.reshape(2, *self.weights.shape)
        weights = self.weights.copy()
        for start in range(0, len(weights), _ROWS_PER_UPDATE):
            observed, expected = counts[:, start : start + _ROWS_PER_UPDATE]
            weights[start : start + _ROWS_PER_UPDATE] += (
                learning_rate
                * (observed - expected)
                / ((observed + expected) / 2 + damping)
            )
        return self._replace(
            weights=np.clip(weights, -_MAX_WEIGHT, _MAX_WEIGHT, out=weights)
        )

    def _choices(
        self, texts: TokenizedTexts, unknown_at: np.ndarray = _EMPTY_INDICES
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per token chunk, each decision's weight rows, true branch and softmax, and each token's path start."""
        hashes = hash_strings(texts.distinct)
        word_outcomes, paths, path_offsets = self._outcomes(texts.distinct, hashes)
        end_id = len(self.words)
        unknown_id = len(self.words) + 2
        outcomes = np.append(
            np.insert(word_outcomes[texts.codes], texts.offsets[1:], end_id),
            np.full(len(unknown_at), unknown_id),
        )
        base_rows = self._starts(texts, hashes)
        base_rows = np.hstack([base_rows, base_rows[:, unknown_at]]).astype(
            np.min_scalar_type(len(self.weights))
        )
        depths = np.diff(path_offsets)
        ones = np.ones((BRANCHING_FACTOR, 1), np.float32)
        half_size = len(self.weights) // 2
        first_hashed_class = self.levels.min(initial=len(self.log_priors))
        for start in range(0, len(outcomes), _TOKENS_PER_STEP):
            chunk = outcomes[start : start + _TOKENS_PER_STEP]
            decisions = paths[concat_ranges(path_offsets[chunk], depths[chunk])]
            classes = decisions // BRANCHING_FACTOR
            branches = decisions - classes * BRANCHING_FACTOR
            rows = base_rows[:, start : start + _TOKENS_PER_STEP].repeat(
                depths[chunk], axis=1
            )
            # In NumPy, floor division by a constant is much faster than modulo.
            rows += (classes - classes // half_size * half_size).astype(rows.dtype)
            # Wrap modulo half_size: rows are unsigned, so those already in range underflow and keep their value.
            np.minimum(rows, rows - half_size, out=rows)
            rows += (classes >= first_hashed_class) * rows.dtype.type(half_size)
            rows = rows.astype(np.intp)
            probs = self.log_priors.take(classes, axis=0)
            for feature_rows in rows:
                probs += self.weights.take(feature_rows, axis=0)
            np.exp(probs, out=probs)
            probs *= 1 / (probs @ ones)
            yield rows, branches, probs, lengths_to_offsets(depths[chunk])[:-1]

    def _outcomes(
        self, words: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's outcome id, and the paths and offsets extended with the unknown word and OOV words."""
        outcomes = to_numpy(pc.index_in(words, self.words).fill_null(-1)).astype(
            np.int64
        )
        oov_indices = np.flatnonzero(outcomes < 0)
        outcomes[oov_indices] = len(self.words) + 3 + np.arange(len(oov_indices))
        leaf_paths = self._leaf_paths(
            np.append(0, hash_to_leaf(hashes[oov_indices], self.hashed_leaves))
        )
        extra_paths = np.hstack(
            [
                np.tile(self.paths[self.path_offsets[-2] :], (len(leaf_paths), 1)),
                leaf_paths,
            ]
        )
        extra_offsets = len(self.paths) + extra_paths.shape[1] * np.arange(
            1, len(extra_paths) + 1
        )
        return (
            outcomes,
            np.append(self.paths, extra_paths),
            np.append(self.path_offsets, extra_offsets),
        )

    def _leaf_paths(self, leaves: np.ndarray) -> np.ndarray:
        """Return the decisions on the path between each leaf and the OOV class."""
        decisions = np.empty((len(self.levels), len(leaves)), np.int64)
        for level, first_class in enumerate(self.levels):
            decisions[level] = (
                first_class * BRANCHING_FACTOR + leaves // BRANCHING_FACTOR**level
            )
        return decisions.T

    def _starts(self, texts: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
        """Hash the context of each feature and token to its base row in the weight table."""
        data, offsets = to_utf8_bytes(texts.distinct)
        suffixes = sum(
            data[np.maximum(offsets[1:] - lag, offsets[:-1])].astype(np.int64)
            << 8 * lag
            for lag in (1, 2, 3)
        )
        token_hashes = {
            attribute: np.insert(word_hashes[texts.codes], texts.offsets[1:], 0)
            for attribute, word_hashes in (
                ("word", hashes),
                ("ending", mix64(suffixes)),
            )
        }

        token_offsets = texts.offsets + np.arange(len(texts.offsets))
        positions = (
            np.arange(token_offsets[-1])
            - token_offsets[offsets_to_row_indices(token_offsets)]
        )
        required_lags = {
            (attribute, lag) for attribute, lags in FEATURE_TEMPLATES for lag in lags
        }
        lagged = {
            (attribute, lag): np.roll(token_hashes[attribute], lag) * (positions >= lag)
            for attribute, lag in required_lags
        }
        base_rows = np.empty((len(FEATURE_TEMPLATES), len(positions)), np.int64)
        n_rows = np.uint64(len(self.weights) // 2)
        for feature_index, (attribute, lags) in enumerate(FEATURE_TEMPLATES):
            context_hash = mix64(
                sum(lagged[attribute, lag] * np.uint64(2 * lag + 1) for lag in lags)
                + np.uint64(feature_index)
            )
            base_rows[feature_index] = (
                context_hash >> np.uint64(32)
            ) * n_rows >> np.uint64(32)
        return base_rows


def hash_to_leaf(hashes: np.ndarray, n_leaves: int) -> np.ndarray:
    """Map word hashes to leaves 1 to ``n_leaves``. With no leaves, every word maps to 0, the unknown word."""
    return (
        (hashes % np.uint64(n_leaves)).astype(np.int64) + 1
        if n_leaves
        else np.zeros(len(hashes), np.int64)
    )


def _aligned_zeros(size: int) -> np.ndarray:
    """Allocate a float32 array of zeros aligned to a cache line."""
    padded = np.zeros(size + _CACHE_LINE_BYTES, np.float32)
    return padded[-padded.ctypes.data % _CACHE_LINE_BYTES // padded.itemsize :][:size]


def _safe_log(probs: np.ndarray) -> np.ndarray:
    return np.log(
        probs, np.full(probs.shape, _UNUSED_BRANCH_LOGIT, np.float32), where=probs > 0
    )
