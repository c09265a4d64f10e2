"""Shared executor-side text utilities: size-bounded batching, tokenization and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from snagmill.operators.arrays import lengths_to_offsets, to_numpy

# Word delimiters: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

MAX_BATCH_BYTES = 4 << 20

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes rather than only at 10,000 rows, unless a byte limit is already set."""
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, 7 * MAX_BATCH_BYTES // 4)


def iter_text_batches(
    texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive batches of at most ``max_bytes``, replacing nulls with empty strings.

    Texts are never split; one that exceeds the limit gets its own batch.
    """
    # Share the system allocator so that NumPy can reuse memory freed by Arrow.
    pa.set_memory_pool(pa.system_memory_pool())
    byte_offsets = lengths_to_offsets(to_numpy(pc.binary_length(texts).fill_null(0)))
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1,
        )
        yield texts[start:stop].fill_null("").cast(pa.string())
        start = stop


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[str | Column], Column]:
    """Build an Arrow UDF that maps ``batch_fn`` over `iter_text_batches`. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(batch) for batch in iter_text_batches(texts)])

    return F.arrow_udf(apply, return_type)


class WorkerSingleton:
    """An object built lazily from broadcast arguments, once per Python worker, and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on whitespace and dictionary-encode the words, so each is processed once per batch."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.values.dictionary_encode()
    vocabulary = encoded.dictionary
    codes = to_numpy(encoded.indices)
    offsets = to_numpy(tokens.offsets).astype(np.int64)
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_code = pc.index(vocabulary, "").as_py()
    if empty_code >= 0:
        is_word = codes != empty_code
        offsets -= np.searchsorted(np.flatnonzero(~is_word), offsets)
        codes = codes[is_word]
        codes -= codes > empty_code
        vocabulary = pa.concat_arrays(
            [vocabulary[:empty_code], vocabulary[empty_code + 1 :]]
        )
    return TokenizedTexts(vocabulary, codes, offsets)


def to_utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated UTF-8 bytes, and their offsets."""
    _, offsets, data = strings.buffers()
    if data is None or len(strings) == 0:
        return np.empty(0, np.uint8), np.zeros(len(strings) + 1, np.int32)
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of `to_utf8_bytes`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated code points and their offsets."""
    joined = str(to_utf8_bytes(strings)[0].data, "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        to_numpy(pc.utf8_length(strings))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    data, offsets = to_utf8_bytes(strings)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix64(positions << 8 | data), out=prefix_sums[1:])
    return mix64(np.diff(prefix_sums[offsets]))


class KeySet:
    """Sorted, distinct 64-bit hashes with a bitmap prefilter that rejects most misses before the binary search."""

    def __init__(self, keys: np.ndarray):
        num_bits = len(keys).bit_length() + 4
        self.keys = keys
        self._shift = np.uint64(64 - num_bits)
        self._flags = np.zeros(1 << num_bits, bool)
        self._flags[keys >> self._shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``values`` present in the set and their corresponding indices in ``keys``."""
        candidate_indices = np.flatnonzero(
            self._flags.take((values >> self._shift).view(np.int64))
        )
        candidates = values[candidate_indices]
        key_indices = np.minimum(
            np.searchsorted(self.keys, candidates), len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == candidates
        return candidate_indices[is_match], key_indices[is_match]
