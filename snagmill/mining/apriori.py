"""Level-wise mining of frequent and closed itemsets of any size, for baskets too long to enumerate their subsets.

Apriori (Agrawal and Srikant 1994) joins the frequent k-itemsets into (k+1)-item candidates and prunes
those with an infrequent subset before counting support. Words that always co-occur would still produce
every subset of a sentence, so closed itemsets are derived from their *generators*: itemsets with lower
support than each of their proper subsets (Pasquier et al. 1999). Generators are also downward closed,
and the intersection of all baskets that contain a generator is a closed itemset.

The number of frequent itemsets depends on the minimum support and basket length, not the basket count.
Candidates are broadcast in bounded chunks, and each task evaluates them against one bitmap per item.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmill.operators.arrays import rebatch, to_numpy
from snagmill.operators.joins import join_dimension, tiled_join, union_all
from snagmill.runtime import materialize, create_local_table

ITEMSETS_PER_PASS = 500_000
# Bounds task memory: a block of baskets at one bit per basket and item, plus as many bits for a candidate batch.
BLOCK_BITS = 1 << 24

ItemsetEvaluator = Callable[[np.ndarray, Iterator[np.ndarray]], dict[str, np.ndarray]]


@dataclass(frozen=True)
class Apriori:
    """Baskets and their frequent items in ascending support order. Itemsets are mined as indices into that list.

    There are at most (mean basket length / support) frequent items, so the list can be sent to every task.
    """

    baskets: DataFrame
    total: int
    min_count: int
    items: pa.Array
    item_counts: list[int]

    @classmethod
    def of(cls, baskets: DataFrame, min_support: Fraction) -> Apriori:
        """Build from rows with an ``items`` array of distinct strings. ``baskets`` should be cheap to rescan."""
        baskets = baskets.select("items")
        total = baskets.count()
        min_count = max(1, math.ceil(min_support * total))
        item_counts = (
            baskets.select(F.explode("items").alias("item")).groupBy("item").count()
        )
        frequent = (
            item_counts.filter(f"count >= {min_count}")
            .toArrow()
            .sort_by([("count", "ascending"), ("item", "ascending")])
        )
        return cls(
            baskets,
            total,
            min_count,
            frequent["item"].combine_chunks(),
            frequent["count"].to_pylist(),
        )

    def frequent_sets(self) -> DataFrame:
        """Return every frequent itemset as sorted ``items``, with its support count as ``reports``."""
        return self._named(union_all(self.levels()))

    def closed_sets(self) -> DataFrame:
        """Return the frequent itemsets that have no proper superset with the same support."""
        generators = union_all(self.levels(generators_only=True))
        masks = self._examined(
            generators, _find_common_items, "word bigint, mask bigint"
        )
        common_masks = (
            masks.groupBy("serial", "word")
            .agg(F.bit_and("mask").alias("mask"))
            .filter("mask != 0")
        )
        codes_expr = "transform(filter(sequence(0, 63), bit -> getbit(mask, bit) = 1), bit -> int(64 * word + bit))"
        closures = common_masks.groupBy("serial").agg(
            F.expr(f"sort_array(flatten(collect_list({codes_expr}))) AS codes")
        )
        return self._named(
            closures.join(generators.drop("codes"), "serial")
            .select("codes", "reports")
            .distinct()
        )

    def levels(self, generators_only: bool = False) -> Iterator[DataFrame]:
        """Yield the frequent itemsets of size 1, 2 and so on, as (codes, reports, serial)."""
        singletons = [
            ([code], support, code) for code, support in enumerate(self.item_counts)
        ]
        level = create_local_table(
            self.baskets.sparkSession,
            singletons,
            "codes array<int>, reports bigint, serial bigint",
        )
        support_filter = f"reports >= {self.min_count}" + (
            " AND reports < rarest_subset" if generators_only else ""
        )
        for size in count(2):
            yield level
            itemset_id = F.monotonically_increasing_id() + (size << 55)
            candidates = materialize(
                generate_candidates(level, size).withColumn("serial", itemset_id)
            )
            partial_counts = self._examined(
                candidates, _count_support, "reports bigint"
            ).groupBy("serial")
            with_support = candidates.join(
                partial_counts.agg(F.sum("reports").alias("reports")), "serial"
            )
            level = materialize(
                with_support.filter(support_filter).select(*level.columns)
            )
            if level.isEmpty():
                return

    def _examined(
        self, sets: DataFrame, evaluator: ItemsetEvaluator, schema: str
    ) -> DataFrame:
        """Evaluate the itemsets against each basket partition and return the partial results keyed by ``serial``."""
        spark, items, schema = sets.sparkSession, self.items, f"serial bigint, {schema}"

        def evaluate_chunk(chunk: pa.Table) -> DataFrame:
            broadcast = spark.sparkContext.broadcast(
                (
                    to_numpy(chunk["serial"]),
                    _pad_itemsets(chunk["codes"].combine_chunks()),
                )
            )

            def evaluate_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                itemset_ids, codes = broadcast.value
                results = evaluator(codes, _build_bitmaps(batches, items))
                yield pa.record_batch(
                    {"serial": itemset_ids[results.pop("set")], **results}
                )

            return self.baskets.mapInArrow(evaluate_partition, schema)

        num_passes = math.ceil(sets.count() / ITEMSETS_PER_PASS)
        chunks = (
            sets.filter(f"pmod(hash(serial), {num_passes}) = {bucket}").toArrow()
            for bucket in range(num_passes)
        )
        return union_all(
            [
                create_local_table(spark, [], schema),
                *[evaluate_chunk(chunk) for chunk in chunks if chunk.num_rows],
            ]
        )

    def _named(self, sets: DataFrame) -> DataFrame:
        items = self.items

        @F.arrow_udf("array<string>")
        def decode_items(codes: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(codes.offsets, items.take(codes.values))

        return sets.select(
            F.sort_array(decode_items("codes")).alias("items"), "reports"
        )


def generate_candidates(level: DataFrame, size: int) -> DataFrame:
    """Return the ``size``-itemsets whose immediate subsets are all in ``level``.

    ``rarest_subset`` is the minimum support count among those subsets.
    """
    prefixes = level.withColumn("stem", F.slice("codes", 1, size - 2))
    last_items = prefixes.select("stem", F.element_at("codes", -1).alias("last"))
    joined = tiled_join(
        prefixes.select("stem", "codes"), last_items, "stem", "codes"
    ).filter("last > element_at(codes, -1)")
    subsets = joined.selectExpr("array_append(codes, last) AS candidate").selectExpr(
        "candidate",
        "explode(transform(candidate, code -> array_remove(candidate, code))) AS codes",
    )
    matched_subsets = join_dimension(subsets, level, ["codes"], "inner").groupBy(
        F.col("candidate").alias("codes")
    )
    candidates = matched_subsets.agg(
        F.count("*").alias("subsets"), F.min("reports").alias("rarest_subset")
    )
    return candidates.filter(f"subsets = {size}").drop("subsets")


def _pad_itemsets(sets: pa.ListArray) -> np.ndarray:
    """Convert itemsets to matrix rows, padding shorter ones by repeating their last item."""
    offsets = to_numpy(sets.offsets)
    indices = offsets[:-1, None] + np.arange(np.diff(offsets).max())
    return to_numpy(sets.values)[np.minimum(indices, offsets[1:, None] - 1)]


def _build_bitmaps(
    batches: Iterator[pa.RecordBatch], items: pa.Array
) -> Iterator[np.ndarray]:
    """Yield a matrix per block of baskets: a row of 64-bit words per item, with a bit set for each basket containing it."""
    for table in rebatch(batches, BLOCK_BITS // len(items)):
        baskets = table["items"].combine_chunks()
        codes = to_numpy(pc.index_in(pc.list_flatten(baskets), items).fill_null(-1))
        words, bits = np.divmod(
            to_numpy(pc.list_parent_indices(baskets))[codes >= 0], 64
        )
        bitmaps = np.zeros((len(items), math.ceil(len(baskets) / 64)), np.uint64)
        np.bitwise_or.at(
            bitmaps, (codes[codes >= 0], words), np.uint64(1) << bits.astype(np.uint64)
        )
        yield bitmaps


def _count_support(
    sets: np.ndarray, blocks: Iterator[np.ndarray]
) -> dict[str, np.ndarray]:
    counts = np.zeros(len(sets), np.int64)
    for bitmaps in blocks:
        for start in range(0, len(sets), len(bitmaps)):
            batch = slice(start, start + len(bitmaps))
            counts[batch] += np.bitwise_count(
                np.bitwise_and.reduce(bitmaps[sets[batch].T])
            ).sum(axis=1, dtype=np.int64)
    return {"set": np.flatnonzero(counts), "reports": counts[counts > 0]}


def _find_common_items(
    sets: np.ndarray, blocks: Iterator[np.ndarray]
) -> dict[str, np.ndarray]:
    """For each itemset that occurs, return the intersection of the baskets containing it as 64-bit masks."""
    common_items: dict[int, np.ndarray] = {}
    num_words = 0
    for bitmaps in blocks:
        all_items = np.arange(len(bitmaps))
        num_words = math.ceil(len(bitmaps) / 64)
        for set_index, codes in enumerate(sets):
            if (basket_mask := np.bitwise_and.reduce(bitmaps[codes])).any():
                remaining = common_items.get(set_index, all_items)
                common_items[set_index] = remaining[
                    ~(basket_mask & ~bitmaps[remaining]).any(axis=1)
                ]
    masks = np.zeros((len(common_items), num_words), np.int64)
    for mask, codes in zip(masks, common_items.values()):
        np.bitwise_or.at(mask, codes // 64, 1 << codes % 64)
    set_indices = np.fromiter(common_items, np.int64)
    return {
        "set": set_indices.repeat(num_words),
        "word": np.tile(np.arange(num_words), len(common_items)),
        "mask": masks.ravel(),
    }
