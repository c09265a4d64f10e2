"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length.

`chunk_documents` tokenizes and splits, `pack_chunks` assigns chunks to sequences with best-two-fit bin
packing (Friesen and Langston 1991), and `assemble_sequences` concatenates their token ids.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snagmill.llm.texts import MAX_BATCH_BYTES, WorkerSingleton, iter_text_batches
from snagmill.llm.token_ids import TokenEncoder
from snagmill.operators.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    to_numpy,
)
from snagmill.runtime import materialize

_RUN_BITS = 16


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: the document id, ``piece`` (zero-based chunk index), ``start``, ``length``
    and ``ids`` (little-endian uint32).

    Each document is encoded with a ``tokenizer.json`` and terminated with ``end_id``; null or empty text
    yields only that id. Documents longer than ``capacity`` are split into full chunks and a remainder.
    Every row is treated as a document, including duplicates and rows with a null id. Other columns are ignored.
    """
    encoder = WorkerSingleton(
        docs.sparkSession,
        TokenEncoder,
        Path(tokenizer_path).read_text(encoding="utf-8"),
    )
    output_columns = [id_column, "piece", "start", "length", "ids"]

    def chunk_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        token_ids, offsets = encoder.get()(texts)
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
        doc_lengths = np.diff(offsets) + 1
        chunk_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
        doc_indices = offsets_to_row_indices(chunk_offsets)
        chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
        lengths = np.minimum(
            capacity, doc_lengths[doc_indices] - chunk_indices * capacity
        )
        buffers = [
            None,
            pa.py_buffer((4 * lengths_to_offsets(lengths)).astype(np.int32)),
            pa.py_buffer(token_ids),
        ]
        binary_ids = pa.Array.from_buffers(pa.binary(), len(chunk_indices), buffers)
        return pa.record_batch(
            [
                doc_ids.take(doc_indices),
                chunk_indices.astype(np.int32),
                chunk_indices * capacity,
                lengths,
                binary_ids,
            ],
            output_columns,
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_batches(batch[1], 2 * MAX_BATCH_BYTES):
                yield chunk_batch(batch[0].slice(row_offset, len(texts)), texts)
                row_offset += len(texts)

    input_df = docs.select(id_column, text_column)
    return input_df.mapInArrow(
        chunk_partition,
        f"`{id_column}` {input_df.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, shard_pieces: int = 20_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to rows whose ``length`` is 1 to ``capacity``.

    Chunks are hash-partitioned into shards of about ``shard_pieces`` rows, which are packed in parallel.
    Every shard follows the corpus's length distribution, so sharding wastes about half a sequence per shard.
    Chunks of equal length are ordered by that hash, which makes reruns deterministic. Duplicate rows are
    distributed like distinct ones, however many there are, and empty input gives empty output. Existing
    ``sequence_id`` and ``offset`` columns are replaced, so the output can be repacked; all others are preserved.
    """
    row_struct = F.struct("*").alias("row")
    input_df = chunks.drop("sequence_id", "offset")
    materialized_df = materialize(
        input_df.select(
            row_struct,
            F.xxhash64("*").alias("ticket"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    num_chunks = materialized_df.count()
    num_shards = max(1, math.ceil(num_chunks / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("ticket")
        bin_ids, offsets = best_two_fit(
            to_numpy(shard["length"].fill_null(0)), capacity
        )
        sequence_ids = bin_ids * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {"serial": shard["serial"], "sequence_id": sequence_ids, "offset": offsets}
        )

    rehashed_df = _rehash_duplicates(
        materialized_df.select("serial", "ticket", "row.length")
    )
    sharded_df = rehashed_df.withColumn("shard", F.pmod("ticket", F.lit(num_shards)))
    assignments_df = sharded_df.groupBy("shard").applyInArrow(
        pack_shard, "serial bigint, sequence_id bigint, offset bigint"
    )
    return materialized_df.join(assignments_df, "serial").select(
        "row.*", "sequence_id", "offset"
    )


def _rehash_duplicates(df: DataFrame) -> DataFrame:
    """Salt each ``ticket`` hash with its row number among duplicates, computed over short ranges of ``serial``."""
    runs_df = df.withColumn("run", F.shiftright("serial", _RUN_BITS))
    run_keys = ["ticket", "run"]
    preceding_count = F.sum("count").over(
        Window.partitionBy("ticket").orderBy("run")
    ) - F.col("count")
    run_offsets_df = (
        runs_df.groupBy(*run_keys).count().withColumn("before", preceding_count)
    )
    salt = F.col("before") + F.row_number().over(
        Window.partitionBy(*run_keys).orderBy("serial")
    )
    return runs_df.join(run_offsets_df.hint("merge"), run_keys).select(
        "serial", "length", F.xxhash64("ticket", salt).alias("ticket")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``length``, concatenated ``ids`` and chunk start offsets (``boundaries``)."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, X'', (a, b) -> concat(a, b)) AS ids",
            "parts.offset AS boundaries",
        )
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins and return each item's bin id and offset within that bin.

    Each bin is filled greedily with the largest items that fit. Its smallest item is then swapped for
    the best-fitting pair of unpacked items, if that pair leaves less unused space.
    """
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    unpacked = _UnpackedItems(lengths, capacity)
    bins = []
    while unpacked.sizes:
        bin_items, free_space = [], capacity
        while size := unpacked.take_largest(free_space):
            bin_items.append(size)
            free_space -= size
        if free_space and (
            pair := unpacked.tightest_pair(bin_items[-1], bin_items[-1] + free_space)
        ):
            unpacked.give_back(bin_items.pop())
            bin_items += [unpacked.take_largest(size) for size in pair]
        bins.append(bin_items)

    packed_sizes = np.concatenate(bins)
    bin_offsets = lengths_to_offsets([len(bin_items) for bin_items in bins])
    bin_ids = offsets_to_row_indices(bin_offsets)
    item_offsets = lengths_to_offsets(packed_sizes)
    packed_indices = np.empty(len(lengths), np.int64)
    packed_indices[np.argsort(lengths, kind="stable")] = np.argsort(
        packed_sizes, kind="stable"
    )
    return (
        bin_ids[packed_indices],
        (item_offsets[:-1] - item_offsets[bin_offsets[bin_ids]])[packed_indices],
    )


class _UnpackedItems:
    """A multiset of unpacked items, stored as a count per size and a sorted list of the remaining ``sizes``."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self._counts = np.bincount(lengths, minlength=capacity + 1)
        self.sizes = np.flatnonzero(self._counts).tolist()

    def take_largest(self, limit: int) -> int:
        """Remove the largest item up to ``limit`` and return its size, or 0 if there is none."""
        index = bisect_right(self.sizes, limit) - 1
        if index < 0:
            return 0
        size = self.sizes[index]
        self._counts[size] -= 1
        if not self._counts[size]:
            del self.sizes[index]
        return size

    def give_back(self, size: int) -> None:
        if not self._counts[size]:
            insort(self.sizes, size)
        self._counts[size] += 1

    def tightest_pair(self, lower_bound: int, limit: int) -> tuple[int, int] | None:
        """Return the pair with the largest sum in (``lower_bound``, ``limit``]; ties go to the most balanced pair."""
        if bisect_left(self.sizes, limit) == 0:
            return None
        sizes = np.flatnonzero(self._counts[:limit])
        smaller_idx = np.arange(np.searchsorted(sizes, limit // 2, "right"))[::-1]
        larger_idx = np.searchsorted(sizes, limit - sizes[smaller_idx], "right") - 1
        is_available = (larger_idx > smaller_idx) | (
            self._counts[sizes[smaller_idx]] > 1
        )
        sums = np.where(is_available, sizes[smaller_idx] + sizes[larger_idx], 0)
        if sums.max(initial=0) <= lower_bound:
            return None
        best = sums.argmax()
        return int(sizes[larger_idx[best]]), int(sizes[smaller_idx[best]])
