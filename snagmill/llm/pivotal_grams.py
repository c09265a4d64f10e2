"""Find all word pairs at edit distance 1 using the pivotal prefix filter (Deng, Li and Feng 2014).

A word's *prefix* is its three rarest bigrams, and its *pivots* are the two disjoint prefix bigrams
with the lowest combined frequency. A single edit can't change both pivots. So for any matching pair,
the word whose prefix ends first in the global bigram order has a pivot in the other word's prefix.

A position filter prunes the candidates further. Either the edit comes after the first pivot, which then
keeps its offset from the start of the word, or before the second, which keeps its offset from the end.

An alphabet has few distinct bigrams, so these buckets would still grow linearly with the vocabulary.
The join key therefore also includes the half of the word that the edit leaves unchanged, which loses no pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmill.llm.texts import to_code_points, make_text_udf
from snagmill.operators.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_list_array,
    to_numpy,
)
from snagmill.operators.joins import tiled_join
from snagmill.runtime import materialize, estimate_task_count

GRAM_SIZE = 2
NUM_PIVOTS = 2
PREFIX_LENGTH = 3
MIN_LENGTH = PREFIX_LENGTH + GRAM_SIZE - 1
# Any bigram order yields the same pairs, so only the most frequent are ranked and the rest are treated as rarest.
RANKED_GRAMS = 65_536

# An edit creates up to two new bigrams, which can shift a pivot back by that many positions among ties.
_PREFIX_LENGTH_WITH_TIES = PREFIX_LENGTH + GRAM_SIZE
_CODE_POINT_BITS = 21
_WORDS_PER_TASK = 50_000


def find_single_edit_pairs(words: DataFrame) -> DataFrame:
    """Return the distinct word pairs that differ by one code point insertion, deletion or substitution.

    Each pair appears once, as structs ``one`` and ``other``. ``words`` must have a unique ``word`` column
    of at least `MIN_LENGTH` code points and may have other small columns. It is scanned more than once,
    so it should be cheap to recompute.
    """
    num_partitions = estimate_task_count(
        words.sparkSession, words.count(), _WORDS_PER_TASK
    )
    signature_udf = make_text_udf(
        _GramOrder(words).choose,
        "boundary bigint, prefix array<int>, pivots array<int>",
    )
    entries_df = words.repartition(num_partitions, "word").select(
        F.struct("*").alias("entry"), signature_udf("word").alias("grams")
    )
    signatures_df = materialize(entries_df.select("entry", "grams.*")).selectExpr(
        "*", "entry.word", "length(entry.word) AS size"
    )

    pivots_df = signatures_df.selectExpr(
        "*", "size AS indexed_size", "posexplode(pivots) AS (from_end, place)"
    )
    probes_df = (
        signatures_df.withColumn("place", F.explode("prefix"))
        .withColumn("from_end", F.explode(F.lit([0, 1])))
        .withColumn("indexed_size", F.expr("explode(sequence(size - 1, size + 1))"))
        # There must be room for the other pivot.
        .filter(
            f"IF(from_end = 1, size - place, place + {GRAM_SIZE}) + {GRAM_SIZE} <= indexed_size"
        )
    )
    candidates_df = tiled_join(
        _assign_buckets(pivots_df, "one"),
        _assign_buckets(probes_df, "other"),
        "bucket",
        "one.word",
    )
    prefix_ends_first = "one_boundary < other_boundary OR one_boundary = other_boundary AND one.word < other.word"
    verified_df = candidates_df.filter(
        f"IF({prefix_ends_first}, levenshtein(one.word, other.word, 1) = 1, false)"
    )
    return verified_df.select("one", "other").distinct()


def _assign_buckets(grams_df: DataFrame, side: str) -> DataFrame:
    """Emit two ``bucket`` join keys per bigram and position, one for each half of a word of length ``indexed_size``."""
    gram_key = f"substr(word, place + 1, {GRAM_SIZE}), from_end, IF(from_end = 1, size - place, place), indexed_size"
    left_half = "left(word, int(indexed_size div 2))"
    right_half = "right(word, int((indexed_size + 1) div 2))"
    return grams_df.selectExpr(
        f"explode(array(xxhash64({gram_key}, 0, {left_half}), xxhash64({gram_key}, 1, {right_half}))) AS bucket",
        f"entry AS {side}",
        f"boundary AS {side}_boundary",
    )


class _GramOrder:
    """The global bigram order, based on the counts of the vocabulary's top `RANKED_GRAMS` bigrams."""

    def __init__(self, words: DataFrame):
        grams_df = words.select(
            F.explode(F.regexp_extract_all("word", F.lit("(?s)(?=(..))."), 1)).alias(
                "gram"
            )
        )
        top_grams = (
            grams_df.groupBy("gram")
            .count()
            .orderBy(F.desc("count"), "gram")
            .limit(RANKED_GRAMS)
            .toArrow()
        )
        code_points = to_code_points(
            top_grams["gram"].combine_chunks().cast(pa.string())
        )[0].astype(np.int64)
        codes = np.append(
            code_points[::2] << _CODE_POINT_BITS | code_points[1::2],
            np.iinfo(np.int64).max,
        )
        order = np.argsort(codes)
        self.codes = codes[order]
        self.counts = np.append(to_numpy(top_grams["count"]), 0)[order]
        self.ranks = np.unique(self.counts, return_inverse=True)[1]

    def choose(self, words: pa.Array) -> pa.Array:
        """Return each word's prefix and pivot positions, and the sort key of its last prefix bigram (``boundary``)."""
        code_points, offsets = to_code_points(words)
        num_grams = np.diff(offsets) - 1
        gram_starts = concat_ranges(offsets[:-1], num_grams)
        gram_offsets = lengths_to_offsets(num_grams)
        codes = (
            code_points[gram_starts].astype(np.int64) << _CODE_POINT_BITS
            | code_points[gram_starts + 1]
        )
        gram_ids = np.searchsorted(self.codes, codes)
        gram_ids[self.codes[gram_ids] != codes] = -1
        sort_keys = self.ranks[gram_ids] << (GRAM_SIZE * _CODE_POINT_BITS) | codes

        prefix_ranks = np.arange(_PREFIX_LENGTH_WITH_TIES)
        rarest_indices = np.lexsort((sort_keys, offsets_to_row_indices(gram_offsets)))[
            gram_offsets[:-1, None] + np.minimum(prefix_ranks, num_grams[:, None] - 1)
        ]
        boundary = sort_keys[rarest_indices[:, PREFIX_LENGTH - 1]]
        in_prefix = (prefix_ranks < num_grams[:, None]) & (
            sort_keys[rarest_indices] <= boundary[:, None]
        )
        positions = (rarest_indices - gram_offsets[:-1, None]).astype(np.int32)
        prefix = pa.ListArray.from_arrays(
            lengths_to_offsets(in_prefix.sum(axis=1)).astype(np.int32),
            positions[in_prefix],
        )

        sorted_positions = np.sort(positions[:, :PREFIX_LENGTH], axis=1)
        pivots = select_min_weight_disjoint_grams(
            sorted_positions,
            self.counts[gram_ids[gram_offsets[:-1, None] + sorted_positions]],
        )
        return pa.StructArray.from_arrays(
            [boundary, prefix, to_list_array(pivots)], ["boundary", "prefix", "pivots"]
        )


def select_min_weight_disjoint_grams(
    positions: np.ndarray, weights: np.ndarray, count: int = NUM_PIVOTS
) -> np.ndarray:
    """From each row of ascending bigram ``positions``, select ``count`` disjoint bigrams with minimum total weight.

    Uses dynamic programming, vectorized over all rows: ``min_cost[row, i]`` is the minimum weight of a
    selection that ends with bigram ``i``, and each iteration extends the selections by one bigram.
    """
    can_follow = positions[:, :, None] - positions[:, None, :] >= GRAM_SIZE
    min_cost, backpointers = weights.astype(float), []
    for _ in range(count - 1):
        candidate_costs = np.where(can_follow, min_cost[:, None, :], np.inf)
        backpointers.append(candidate_costs.argmin(axis=2))
        min_cost = candidate_costs.min(axis=2) + weights
    rows = np.arange(len(positions))
    selected = [min_cost.argmin(axis=1)]
    for backpointer in reversed(backpointers):
        selected.insert(0, backpointer[rows, selected[0]])
    return positions[rows[:, None], np.column_stack(selected)]
