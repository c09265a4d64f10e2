"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Identical shingle sets are deduplicated by digest, so exact duplicates add no further cost.
2. Signatures with no false negatives (`JaccardThreshold.sign`) group the distinct sets into *blocks*, each
   within one size band. Tiling whole bands instead would take time quadratic in the corpus size.
3. In an oversized block, the shingles unique to a set give an upper bound on its overlap with any other member.
   Sets that can't meet the threshold are pruned, so texts that merely share a passage are never paired.
4. Blocks are split into *tiles* of bounded size. Within a tile, a bitmap filter bounds each pair's overlap before
   the sorted arrays are intersected (`JaccardThreshold.links`). Non-matching pairs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snagmill.llm.documents import (
    collect_most_frequent,
    select_rows_by_key,
    document_key,
)
from snagmill.llm.shingles import ShingleSets, JaccardThreshold
from snagmill.llm.texts import (
    KeySet,
    WorkerSingleton,
    mix64,
    iter_text_batches,
    make_text_udf,
)
from snagmill.operators.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    to_numpy,
)
from snagmill.operators.graphs import connected_components, union_find
from snagmill.operators.joins import top_n_per_key, join_dimension
from snagmill.runtime import materialize_and_cleanup, materialize

_MIN_BATCH_FREQUENCY = 3
# Number of log-scale buckets per doubling, used to summarise the set sizes in a block.
_SIZE_STEPS = 64
_PROFILE_TYPE = """struct<digest: binary, size: bigint,
    bands: array<struct<tag: bigint, signatures: array<bigint>, blocks: array<bigint>>>>"""


class JaccardJoinResult(NamedTuple):
    """``members`` has each row's id, n_shingles and set_id; ``pairs`` has (left, right, jaccard) by set id."""

    members: DataFrame
    pairs: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``.

    ASCII letters are lower-cased, and a text shorter than ``shingle_words`` is a single shingle. Null, empty and
    blank texts have an empty set and match nothing. Texts are never truncated. Null ids and duplicate rows
    are treated like any other row, empty input gives empty output, and other columns are ignored.

    The last three settings limit memory use and never change the result: the number of sets and of shingles
    on one side of a tile, and the number of common shingles to broadcast.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    id_column: str = "doc_id"
    text_column: str = "text"
    tile_sets: int = 256
    tile_shingles: int = 500_000
    common_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0.5 <= self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be from 0.5 to 1, and a shingle needs a word"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
        return self._grouped(docs).select(
            F.col("key.id").alias(self.id_column),
            F.col("size").alias("n_shingles"),
            F.col("first.id").alias("component_id"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id (nulls last) in each component, with all its columns."""
        representatives = self._grouped(docs).filter("key = first")
        return select_rows_by_key(
            docs, representatives, self.id_column, self.text_column
        )

    def links(self, docs: DataFrame) -> JaccardJoinResult:
        """Return all matching pairs of distinct sets. A cluster of m near-duplicates has up to m(m - 1) / 2."""
        profiles, members = self._prepare(docs)
        matches = self._across_tiles(members, members, spanning=False).filter(
            "source < target"
        )
        pairs = matches.selectExpr(
            "hex(source) AS left", "hex(target) AS right", "jaccard"
        ).distinct()
        columns = (
            F.col("key.id").alias(self.id_column),
            F.col("size").alias("n_shingles"),
            F.hex("digest").alias("set_id"),
        )
        return JaccardJoinResult(profiles.select(*columns), pairs)

    @property
    def _similarity(self) -> JaccardThreshold:
        return JaccardThreshold(Fraction(self.threshold).limit_denominator(1_000_000))

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, its set size and ``first``, the key of its component's representative row.

        A block's pivot is replicated to all of its tiles. Sets connected to the pivot within their own tile
        need no further comparisons, so a huge cluster of near-duplicates takes linear time. Only the remaining
        sets are compared with the rest of their block.
        """

        def build() -> DataFrame:
            profiles, members = self._prepare(docs)
            tile_roots = materialize(self._inside_tiles(members))
            edges = tile_roots.selectExpr("digest AS source", "root AS target")
            if not (unresolved := tile_roots.filter("loose")).isEmpty():
                members = members.filter("tiles > 1")
                probes = members.join(unresolved, ["block", "digest"], "left_semi")
                edges = edges.unionByName(
                    self._across_tiles(probes, members, spanning=True).drop("jaccard")
                )
            components = connected_components(edges).withColumnRenamed("node", "digest")

            min_key = F.expr("min(struct(key.id IS NULL AS nameless, key)).key AS key")
            unique_sets = (
                profiles.filter("size > 0")
                .groupBy("digest")
                .agg(min_key)
                .join(components, "digest", "left")
            )
            unique_sets = materialize(
                unique_sets.withColumn("component", F.coalesce("component", "digest"))
            )
            representatives = (
                unique_sets.groupBy("component")
                .agg(min_key)
                .withColumnRenamed("key", "first")
            )
            assignments = join_dimension(
                unique_sets, representatives, ["component"]
            ).select("digest", "first")
            return join_dimension(
                profiles, assignments, ["digest"], hot_in=profiles
            ).selectExpr("key", "size", "nvl(first, key) AS first")

        return materialize_and_cleanup(docs.sparkSession, build)

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the row profiles and the block members. Members carry texts, which are smaller than shingle sets."""
        texts = docs.select(
            document_key(self.id_column, self.text_column),
            F.col(self.text_column).alias("text"),
        )
        common = self._common(texts)
        profile_udf = make_text_udf(
            partial(_build_set_profiles, self.shingle_words, self._similarity, common),
            _PROFILE_TYPE,
        )
        profiles = materialize(
            texts.select("key", profile_udf("text").alias("profile")).select(
                "key", "profile.*"
            )
        )
        members = materialize_and_cleanup(
            docs.sparkSession, lambda: self._members(profiles)
        )
        with_texts = members.join(
            top_n_per_key(texts, ["key"], ["key"]).hint("merge"), "key"
        )
        members = materialize(
            with_texts.drop("key").withColumn("serial", F.monotonically_increasing_id())
        )
        if not (oversized := members.filter("tiles > 1")).isEmpty():
            candidates = materialize_and_cleanup(
                docs.sparkSession, partial(self._hopeful, oversized, common)
            )
            members = members.filter("tiles = 1").unionByName(candidates)
        return profiles, members.drop("serial")

    def _hopeful(self, members: DataFrame, common: WorkerSingleton) -> DataFrame:
        """Prune members that can't match within their block, and recompute the block's ``tiles`` and ``pivot``.

        A set's ``reach`` is the size of the largest set it could match, given how many of its shingles are shared.
        Two sets can match only if each one's size is within the other's reach. The pivot is the set whose reach
        exceeds its size the most.
        """
        emit_shingles = partial(_emit_rare_shingles, self.shingle_words, common)
        shingles = members.select("block", "serial", "text").mapInArrow(
            emit_shingles, "shingle bigint, serial bigint"
        )
        serial_ranges = shingles.groupBy("shingle").agg(
            F.min("serial").alias("serial"), F.max("serial").alias("last")
        )
        unique_counts = serial_ranges.filter("serial = last").groupBy("serial").count()
        numerator, denominator = self._similarity.threshold.as_integer_ratio()
        reach_expr = f"(size - nvl(count, 0)) * {numerator + denominator} div {numerator} - size AS reach"
        with_counts = members.select("serial", "block", "digest", "size").join(
            unique_counts.hint("merge"), "serial", "left"
        )
        with_reach = materialize(
            with_counts.selectExpr("serial", "block", "digest", "size", reach_expr)
        )

        size_buckets = with_reach.groupBy(
            "block", F.expr(f"int({_SIZE_STEPS} * log2(size))")
        )
        bucket_bounds = size_buckets.agg(
            F.expr("struct(min(size) AS size, max(reach) AS reach) AS step")
        )
        block_bounds = bucket_bounds.groupBy("block").agg(
            F.collect_list("step").alias("front")
        )
        can_match = "exists(front, step -> step.size <= reach AND size <= step.reach)"
        candidates = materialize(
            join_dimension(with_reach, block_bounds, ["block"], "inner")
            .filter(can_match)
            .drop("front")
        )
        tiled = self._in_tiles(
            candidates, F.expr("min(struct(size - reach, digest)).digest")
        )
        return members.select("serial", "text").join(
            tiled.drop("reach").hint("merge"), "serial"
        )

    def _common(self, texts: DataFrame) -> WorkerSingleton:
        """Broadcast the shingles most frequent within batches, each labelled with the tag of a set containing it."""
        schema = "shingle bigint, count bigint, label bigint"
        batch_counts = texts.select("text").mapInArrow(
            partial(_find_frequent_shingles, self.shingle_words), schema
        )
        totals = batch_counts.groupBy("shingle").agg(
            F.sum("count").alias("count"), F.min("label").alias("label")
        )
        most_frequent = collect_most_frequent(materialize(totals), self.common_shingles)
        keys = to_numpy(most_frequent["shingle"]).view(np.uint64)
        labels = to_numpy(most_frequent["label"])
        order = np.argsort(keys)
        return WorkerSingleton(
            texts.sparkSession,
            lambda keys, labels: (KeySet(keys), labels),
            keys[order],
            labels[order],
        )

    def _members(self, profiles: DataFrame) -> DataFrame:
        """Assign sets to blocks. Sets that share a signature go to the block identified by their smallest tag."""
        bands = profiles.select("key", "digest", "size", F.inline("bands"))
        signatures = bands.select("tag", F.explode("signatures").alias("signature"))
        signature_blocks = signatures.withColumn(
            "block", F.min("tag").over(Window.partitionBy("signature"))
        ).filter("block != tag")
        direct_blocks = bands.select(
            F.explode(F.array_distinct("blocks")).alias("block"), "tag"
        )
        assignments = (
            signature_blocks.selectExpr("block", "explode(array(tag, block)) AS tag")
            .unionByName(direct_blocks)
            .distinct()
        )

        tagged = profiles.select(
            "key", "digest", "size", F.explode("bands.tag").alias("tag")
        )
        unique_sets = tagged.groupBy("tag", "digest", "size").agg(
            F.min("key").alias("key")
        )
        members = materialize(assignments.join(unique_sets, "tag").drop("tag"))
        return self._in_tiles(members, F.min("digest"))

    def _in_tiles(self, members: DataFrame, pivot: Column) -> DataFrame:
        """Drop singleton blocks, and add each block's tile count (``tiles``) and ``pivot`` to its members."""
        aggregations = (
            self._tiles_needed("tiles"),
            pivot.alias("pivot"),
            F.count("*").alias("n"),
        )
        blocks = members.groupBy("block").agg(*aggregations)
        return join_dimension(
            members, blocks.filter("n > 1").drop("n"), ["block"], "inner"
        )

    def _tiles_needed(self, alias: str) -> Column:
        return F.expr(
            f"int(ceil(greatest(count(*) / {self.tile_sets}, sum(size) / {self.tile_shingles}))) AS {alias}"
        )

    def _inside_tiles(self, members: DataFrame) -> DataFrame:
        """Find each member's ``root`` within its tile. ``loose`` flags those that still need cross-tile comparison."""
        link_tile = partial(_link_to_pivot, self.shingle_words, self._similarity)
        schema = "block bigint, digest binary, root binary, loose boolean"
        tile_id = F.expr(
            "explode(IF(digest = pivot, sequence(0, tiles - 1), array(pmod(hash(digest), tiles))))"
        )
        tiles = (
            members.withColumn("tile", tile_id)
            .withColumn("pivot", F.expr("digest = pivot"))
            .drop("size")
        )
        return tiles.groupBy("block", "tile").applyInArrow(
            lambda table: link_tile(table), schema
        )

    def _across_tiles(
        self, probes: DataFrame, members: DataFrame, spanning: bool
    ) -> DataFrame:
        """Match ``probes`` against all members of their block, replicating both sides over a grid of tiles."""
        verify_pairs = partial(
            _verify_candidate_pairs, self.shingle_words, self._similarity, spanning
        )
        schema = "source binary, target binary, jaccard double"
        grid_heights = materialize(
            probes.groupBy("block").agg(self._tiles_needed("height"))
        )
        probe_side = join_dimension(
            probes, grid_heights, ["block"], "inner"
        ).selectExpr(
            "*",
            "true AS is_probe",
            "pmod(hash(digest), height) AS y",
            "explode(sequence(0, tiles - 1)) AS x",
        )
        member_side = join_dimension(
            members, grid_heights, ["block"], "inner"
        ).selectExpr(
            "*",
            "false AS is_probe",
            "explode(sequence(0, height - 1)) AS y",
            "pmod(hash(digest), tiles) AS x",
        )
        tiles = probe_side.unionByName(member_side).select(
            "block", "x", "y", "is_probe", "digest", "text"
        )
        return tiles.groupBy("block", "x", "y").applyInArrow(
            lambda table: verify_pairs(table), schema
        )


def _find_frequent_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in (
        chunk for batch in batches for chunk in iter_text_batches(batch["text"])
    ):
        sets = ShingleSets.of_texts(texts, width)
        sorted_hashes = np.sort(sets.hashes)
        lag = _MIN_BATCH_FREQUENCY - 1
        keys = np.unique(
            sorted_hashes[lag:][sorted_hashes[lag:] == sorted_hashes[:-lag]]
        )
        positions, key_indices = KeySet(keys).find(sets.hashes)
        labels = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(
            labels,
            key_indices,
            _digests_to_tags(sets.digests())[
                offsets_to_row_indices(sets.offsets)[positions]
            ],
        )
        counts = np.bincount(key_indices, minlength=len(keys))
        yield pa.record_batch(
            [keys.view(np.int64), counts, labels], ["shingle", "count", "label"]
        )


def _build_set_profiles(
    width: int, similarity: JaccardThreshold, common: WorkerSingleton, texts: pa.Array
) -> pa.Array:
    sets, (common_keys, common_labels) = (
        ShingleSets.of_texts(texts, width),
        common.get(),
    )
    positions, key_indices = common_keys.find(sets.hashes)
    labels = np.zeros(len(sets.hashes), np.int64)
    digests = sets.digests()
    labels[positions] = common_labels[key_indices]
    blocking = similarity.sign(sets, labels)
    tags = mix64(_digests_to_tags(digests)[blocking.sets] + blocking.bands).view(
        np.int64
    )
    entries = pa.StructArray.from_arrays(
        [tags, blocking.signatures, blocking.blocks], ["tag", "signatures", "blocks"]
    )
    bands = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(blocking.sets, minlength=len(texts))), entries
    )
    digest_array = pa.array(digests, pa.binary(), mask=sets.sizes == 0)
    return pa.StructArray.from_arrays(
        [digest_array, sets.sizes, bands], ["digest", "size", "bands"]
    )


def _emit_rare_shingles(
    width: int, common: WorkerSingleton, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each member's shingles that are not in ``common``, with the block id mixed into the hash."""
    for batch in batches:
        block_ids = to_numpy(batch["block"])
        member_ids = to_numpy(batch["serial"])
        row_offset = 0
        for texts in iter_text_batches(batch["text"]):
            sets = ShingleSets.of_texts(texts, width)
            common_positions = common.get()[0].find(sets.hashes)[0]
            rows = (
                np.delete(offsets_to_row_indices(sets.offsets), common_positions)
                + row_offset
            )
            hashes = np.delete(sets.hashes, common_positions)
            yield pa.record_batch(
                [hashes.view(np.int64) ^ block_ids[rows], member_ids[rows]],
                ["shingle", "serial"],
            )
            row_offset += len(texts)


def _link_to_pivot(
    width: int, similarity: JaccardThreshold, tile: pa.Table
) -> pa.Table:
    """Run union-find over a tile's matches. The pivot sorts first, so root 0 means connected to the pivot."""
    tile, row_indices = tile.sort_by(
        [("pivot", "descending"), ("digest", "ascending")]
    ), np.arange(tile.num_rows)
    sets = ShingleSets.of_texts(tile["text"].combine_chunks(), width)
    roots = union_find(
        row_indices, similarity.links(sets, row_indices, row_indices, spanning=True)[:2]
    )
    columns = {
        "root": tile["digest"].take(roots),
        "loose": (roots > 0) & (to_numpy(tile["tiles"]) > 1),
    }
    return pa.table({"block": tile["block"], "digest": tile["digest"], **columns})


def _verify_candidate_pairs(
    width: int, similarity: JaccardThreshold, spanning: bool, tile: pa.Table
) -> pa.Table:
    sets = ShingleSets.of_texts(tile["text"].combine_chunks(), width)
    is_probe = to_numpy(tile["is_probe"])
    left, right, overlaps = similarity.links(
        sets, np.flatnonzero(is_probe), np.flatnonzero(~is_probe), spanning
    )
    jaccard = overlaps / (sets.sizes[left] + sets.sizes[right] - overlaps)
    return pa.table(
        {
            "source": tile["digest"].take(left),
            "target": tile["digest"].take(right),
            "jaccard": jaccard,
        }
    )


def _digests_to_tags(digests: list[bytes]) -> np.ndarray:
    """Derive a positive integer tag from each digest. Collisions only merge blocks and never lose a match."""
    return (np.frombuffer(b"".join(digests), np.uint64)[::2] >> np.uint64(2)).view(
        np.int64
    ) + 1
