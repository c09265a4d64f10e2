"""The gap-weighted subsequence kernel (Lodhi et al. 2002) between words and a set of landmark words."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from snagmill.llm.texts import to_code_points
from snagmill.operators.arrays import SparseRows, concat_ranges

_WORD_START, _WORD_END = 1, 2
_SUBSEQUENCES_PER_BLOCK = 1 << 17
_WORDS_PER_BLOCK = 512
# Number of most widely shared subsequences to store densely. For these, a matrix product is faster than posting lists.
_DENSE_NODES = 256


class _SubsequenceIndices(NamedTuple):
    """Indices of a word's fixed-length subsequences. Each step extends the previous prefixes by one later position."""

    steps: list[tuple[np.ndarray, np.ndarray]]
    skipped: np.ndarray


@cache
def _enumerate_subsequences(size: int, length: int) -> _SubsequenceIndices:
    first_positions = last_positions = np.arange(size - length + 1)
    steps = [(np.zeros_like(last_positions), last_positions)]
    for depth in range(1, length):
        child_counts = size - length + depth - last_positions
        parents = np.arange(len(last_positions)).repeat(child_counts)
        last_positions = concat_ranges(last_positions + 1, child_counts)
        first_positions = first_positions[parents]
        steps.append((parents, last_positions))
    return _SubsequenceIndices(steps, last_positions - first_positions + 1 - length)


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences of ``length`` characters, including start and end markers.

    Subsequences may contain gaps of any size, and each skipped character multiplies the weight by
    ``decay``, so "stuxxpid" is similar to "stupid". The kernel is the cosine similarity of these features
    raised to the power ``degree``, which suppresses coincidental matches.
    """

    length: int = 4
    decay: float = 0.95
    degree: int = 2

    def spell(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of equal-length words as (row indices, code point matrix with one column per word).

        Words too short to contain a subsequence are skipped.
        """
        code_points, offsets = to_code_points(words)
        sizes = np.diff(offsets)
        for size in np.unique(sizes[sizes + 2 >= self.length]).tolist():
            rows = np.flatnonzero(sizes == size)
            unpadded = code_points[offsets[rows] + np.arange(size)[:, None]]
            char_matrix = np.pad(
                unpadded, ((1, 1), (0, 0)), constant_values=(_WORD_START, _WORD_END)
            )
            block_size = min(
                _WORDS_PER_BLOCK,
                _SUBSEQUENCES_PER_BLOCK // math.comb(size + 2, self.length) + 1,
            )
            for start in range(0, len(rows), block_size):
                yield rows[start : start + block_size], char_matrix[
                    :, start : start + block_size
                ]

    def gap_weights(self, size: int) -> np.ndarray:
        return self.decay ** _enumerate_subsequences(size, self.length).skipped

    def inverse_norms(self, char_matrix: np.ndarray) -> np.ndarray:
        """Return each word's inverse feature norm, computing its self-similarity by dynamic programming."""
        size = len(char_matrix)
        gaps = np.subtract.outer(np.arange(size), np.arange(size)) - 1
        decay_matrix = np.where(gaps >= 0, self.decay ** np.abs(gaps), 0).astype(
            np.float32
        )
        dp_table = matches = (char_matrix[:, None] == char_matrix).astype(np.float32)
        for _ in range(self.length - 1):
            dp_table = matches * (
                decay_matrix
                @ (decay_matrix @ dp_table.reshape(size, -1)).reshape(matches.shape)
            )
        return dp_table.sum(axis=(0, 1), dtype=float) ** -0.5


class LandmarkIndex:
    """A trie of landmark subsequences that scores a word against all landmarks in one traversal."""

    def __init__(self, kernel: SubsequenceKernel, words: pa.Array):
        self.kernel, self.count = kernel, len(words)
        alphabet = np.union1d(
            to_code_points(words)[0], [_WORD_START, _WORD_END]
        ).astype(np.int64)
        # Code 0 is reserved for unknown characters, and node 0 of each level for unknown subsequences.
        self._codes = np.zeros(alphabet[-1] + 2, np.intp)
        self._base = len(alphabet) + 1
        self._codes[alphabet] = np.arange(1, self._base)
        self._levels: list[np.ndarray] = []
        blocks, num_nodes = list(kernel.spell(words)), 1
        for _ in range(kernel.length):
            has_edge = np.zeros(num_nodes * self._base, bool)
            for _, char_matrix in blocks:
                has_edge[self._walk(char_matrix)] = True
            self._levels.append(np.int32(np.cumsum(has_edge) * has_edge))
            num_nodes = has_edge.sum() + 1

        entries = [(np.empty(0, np.int64), np.empty(0))]
        for rows, char_matrix in blocks:
            weights = np.outer(
                kernel.gap_weights(len(char_matrix)), kernel.inverse_norms(char_matrix)
            )
            entries.append(
                (
                    (np.int64(self._walk(char_matrix)) << 32 | rows).ravel(),
                    weights.ravel(),
                )
            )
        keys, weights = map(np.concatenate, zip(*entries))
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        leaf_offsets = np.searchsorted(unique_keys >> 32, np.arange(num_nodes + 1))
        # Renumber the leaves in descending order of how many landmarks share them.
        order = np.append(0, 1 + np.argsort(-np.diff(leaf_offsets[1:]), kind="stable"))
        self._levels[-1] = np.int32(np.argsort(order))[self._levels[-1]]
        postings = SparseRows(
            leaf_offsets, unique_keys & 0xFFFFFFFF, np.bincount(inverse, weights)
        ).take(order)
        self._dense = np.float32(
            postings.take(np.arange(min(num_nodes, _DENSE_NODES))).dense(self.count)
        )
        # Store the remaining posting lists in jagged diagonal format: all first entries, then all second, and so on.
        offsets = postings.offsets[len(self._dense) :]
        diagonal_indices = [
            offsets[:-1][np.diff(offsets) > k] + k
            for k in range(np.diff(offsets).max(initial=0))
        ]
        self._diagonals = [
            (postings.indices[idx], postings.values[idx].astype(np.float32))
            for idx in diagonal_indices
        ]

    def _walk(self, char_matrix: np.ndarray) -> np.ndarray:
        """Return the leaf for each subsequence of each word, or its next edge if the trie is still being built."""
        codes = self._codes.take(char_matrix, mode="clip")
        nodes = np.zeros((1, char_matrix.shape[1]), np.intp)
        for depth, (parents, positions) in enumerate(
            _enumerate_subsequences(len(char_matrix), self.kernel.length).steps
        ):
            edges = codes[positions]
            edges += (nodes * self._base)[parents]
            if depth == len(self._levels):
                return edges
            nodes = self._levels[depth].take(edges)
        return nodes

    def blocks(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and their kernel values against every landmark. Omitted words have all-zero values."""
        for rows, char_matrix in self.kernel.spell(words):
            cosines = self._products(
                self._walk(char_matrix), self.kernel.gap_weights(len(char_matrix))
            )
            cosines *= np.float32(self.kernel.inverse_norms(char_matrix))[:, None]
            yield rows, math.prod([cosines] * (self.kernel.degree - 1), start=cosines)

    def _products(self, nodes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return word-by-landmark dot products, given one column of ``nodes`` per word and one weight per row."""
        num_words = nodes.shape[1]
        num_dense = len(self._dense)
        feature_indices = np.minimum(nodes, num_dense) + np.arange(num_words) * (
            num_dense + 1
        )
        features = np.bincount(
            feature_indices.ravel(),
            weights.repeat(num_words),
            num_words * (num_dense + 1),
        ).reshape(num_words, -1)
        products = np.float32(features[:, :num_dense]) @ self._dense
        sparse_indices = np.flatnonzero(nodes >= num_dense)
        sort_keys = np.sort(
            (nodes.take(sparse_indices) - num_dense).astype(np.int64) << 32
            | sparse_indices
        )
        leaves = sort_keys >> 32
        sparse_indices = sort_keys & 0xFFFFFFFF
        subsequence_ids = sparse_indices // num_words
        row_offsets = (sparse_indices - subsequence_ids * num_words) * self.count
        gap_weights = weights.astype(np.float32).take(subsequence_ids)
        for landmarks, values in self._diagonals:
            active_leaves = leaves[: (end := leaves.searchsorted(len(landmarks)))]
            np.add.at(
                products.ravel(),
                row_offsets[:end] + landmarks.take(active_leaves),
                gap_weights[:end] * values.take(active_leaves),
            )
        return products

    def matrix(self, words: pa.Array) -> np.ndarray:
        """Return the word-by-landmark kernel matrix."""
        values = np.zeros((len(words), self.count), np.float32)
        for rows, block in self.blocks(words):
            values[rows] = block
        return values

    def weighted_sums(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``matrix(words) @ coefficients`` in bounded memory."""
        sums = np.zeros(len(words))
        for rows, block in self.blocks(words):
            sums[rows] = (block * coefficients.astype(np.float32)).sum(axis=1)
        return sums
