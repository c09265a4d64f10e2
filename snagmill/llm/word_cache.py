"""Cache expensive per-word computations across a worker's batches and tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snagmill.operators.arrays import to_numpy

_WORDS_PER_CALL = 8_192


class WordCache:
    """Memoize a per-word function. Above ``max_bytes``, the newer half of the cache (mostly rare words) is evicted."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        kind: pa.DataType,
        max_bytes: int = 64 << 20,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = pa.array([], kind)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the value for each of ``distinct_words``, computing only the cache misses."""
        # Build the hash table on the batch and probe it with the cache, because the cache is much larger.
        batch_indices = to_numpy(pc.index_in(self._words, distinct_words).fill_null(-1))
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        computed = [
            self._compute(new_words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        words = pa.concat_arrays([self._words, new_words])
        values = pa.concat_arrays([self._values, *computed])
        num_retained = (
            len(words)
            if words.nbytes + values.nbytes <= self._max_bytes
            else len(words) // 2
        )
        self._words, self._values = words[:num_retained], values[:num_retained]
        return values.take(cache_indices)
