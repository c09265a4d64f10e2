"""Find forest roots and connected components in a logarithmic number of passes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snagmill.operators.arrays import rebatch, to_list_array, to_numpy
from snagmill.operators.joins import top_n_per_key, join_dimension
from snagmill.runtime import checkpoint, materialize

_EDGES_IN_MEMORY = 500_000
_MAX_LOCAL_EDGES = 200_000


def find_roots(links: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, given acyclic (node, parent) links.

    Pointer jumping doubles the distance covered in each pass, so long chains need few passes.
    """
    state = checkpoint(
        links.selectExpr("node", "parent AS root", "1L AS depth", "false AS done")
    )
    while not state.filter("NOT done").isEmpty():
        ancestors = state.selectExpr(
            "node AS root", "struct(root, depth, done) AS ahead"
        )
        advanced = join_dimension(
            state.filter("NOT done"), ancestors, ["root"]
        ).selectExpr(
            "node",
            "coalesce(ahead.root, root) AS root",
            "depth + coalesce(ahead.depth, 0) AS depth",
            "coalesce(ahead.done, true) AS done",
        )
        state = checkpoint(state.filter("done").unionByName(advanced).hint("rebalance"))
    return state.drop("done")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked by (source, target) edges with its ``component``, identified by a member node."""
    return _contract_components(
        edges.selectExpr("0 AS graph", "source", "target")
    ).drop("graph")


def components_by_level(
    edges: DataFrame, levels: int, max_local_edges: int = _MAX_LOCAL_EDGES
) -> DataFrame:
    """Return one component label per level for each ``node`` linked by (source, target, level) edges.

    ``labels[i]`` uses the edges up to level ``i``. All levels are contracted as one graph: a node is isolated
    below its lowest edge level, and from that level on its edges can be moved to any node it is connected
    to at that level. Contraction stops once at most ``max_local_edges`` edges remain.
    """
    edges = checkpoint(
        edges.filter(f"source != target AND level < {levels}").select(
            "source", "target", "level"
        )
    )
    contractions = []
    while not contractions or edges.count() > max_local_edges:
        contractions.append(
            materialize(
                _find_initial_representatives(edges, levels, seed=len(contractions))
            )
        )
        for endpoint in ("source", "target"):
            leaders = contractions[-1].selectExpr(f"node AS {endpoint}", "leader")
            edges = (
                join_dimension(edges, leaders.hint("merge"), [endpoint], "inner")
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        grouped_edges = edges.filter("source != target").groupBy(
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        edges = checkpoint(
            grouped_edges.agg(F.min("level").alias("level")).hint("rebalance", "source")
        )

    labelled = _label_remaining_components(edges, levels)
    labels_expr = f"transform(sequence(0, {levels - 1}), at -> IF(at < level, node, nvl(later[at], leader))) AS labels"
    for leaders in reversed(contractions):
        leader_labels = labelled.selectExpr("node AS leader", "labels AS later")
        labelled = join_dimension(
            leaders, leader_labels.hint("merge"), ["leader"]
        ).selectExpr("node", labels_expr)
    return labelled


def _find_initial_representatives(
    edges: DataFrame, levels: int, seed: int
) -> DataFrame:
    """Return each node's lowest edge ``level`` and ``leader``, the minimum-hash node a task connects it to at that level."""

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, _EDGES_IN_MEMORY):
            (node_ids, pairs), edge_levels = _encode_edges(table), to_numpy(
                table["level"]
            ).astype(np.int64)
            ranks = np.empty(len(node_ids), np.int64)
            ranks[pairs] = [
                to_numpy(table["source_rank"]),
                to_numpy(table["target_rank"]),
            ]
            by_rank = np.argsort(ranks)
            pairs = np.argsort(by_rank)[pairs]
            min_levels = np.full(len(node_ids), levels)
            leaders = by_rank.copy()
            np.minimum.at(min_levels, pairs.ravel(), np.tile(edge_levels, 2))
            for level, roots in enumerate(
                _roots_by_level(len(node_ids), pairs, edge_levels, levels)
            ):
                leaders[min_levels == level] = by_rank[roots[min_levels == level]]
            columns = [
                node_ids.take(by_rank),
                min_levels,
                ranks[leaders],
                node_ids.take(leaders),
            ]
            yield pa.record_batch(columns, ["node", "level", "rank", "leader"])

    node_type = dict(edges.dtypes)["source"]
    ranked = edges.withColumns(
        {
            f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed))
            for endpoint in ("source", "target")
        }
    )
    candidates = ranked.mapInArrow(
        find_local_leaders,
        f"node {node_type}, level bigint, rank bigint, leader {node_type}",
    )
    return top_n_per_key(candidates, ["node"], ["level", "rank"]).drop("rank")


def _label_remaining_components(edges: DataFrame, levels: int) -> DataFrame:
    """Label the size-bounded remainder of a contracted graph in a single task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := list(filter(len, batches)):
            node_ids, pairs = _encode_edges(
                table := pa.Table.from_batches(non_empty_batches)
            )
            roots = np.column_stack(
                list(
                    _roots_by_level(
                        len(node_ids), pairs, to_numpy(table["level"]), levels
                    )
                )
            )
            yield pa.record_batch(
                {
                    "node": node_ids,
                    "labels": to_list_array(node_ids.take(roots.ravel()), levels),
                }
            )

    node_type = dict(edges.dtypes)["source"]
    return materialize(
        edges.coalesce(1).mapInArrow(
            label_partition, f"node {node_type}, labels array<{node_type}>"
        )
    )


def _roots_by_level(
    num_nodes: int, pairs: np.ndarray, pair_levels: np.ndarray, levels: int
) -> Iterator[np.ndarray]:
    roots = np.arange(num_nodes)
    for level in range(levels):
        yield (roots := union_find(roots, pairs[:, pair_levels == level]))


def union_find(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge ``pairs`` (2 x n) with in-memory union-find and return the smallest member of each element's set."""
    roots, unmerged = roots.copy(), roots[pairs]
    while (unmerged := unmerged[:, unmerged[0] != unmerged[1]]).size:
        np.minimum.at(roots, unmerged.max(axis=0), unmerged.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[unmerged]
    return roots


def _contract_components(edges: DataFrame) -> DataFrame:
    """Contract several graphs until no edges remain and return (graph, node, component).

    Each pass merges every node into the minimum-hash node that any task finds it connected to. This
    removes at least a constant fraction of the nodes (Boegeholz et al. 2020).

    The joins use merge hints to force a shuffle. Spark estimates edges expanded by tasks from the tasks' input
    size, and leader tables from their highly compressed files, so it would otherwise collect either side on
    the driver for a broadcast join.
    """
    contractions = []
    while True:
        ordered_endpoints = (
            "least(source, target) AS source",
            "greatest(source, target) AS target",
        )
        edges = edges.filter("source != target").selectExpr("graph", *ordered_endpoints)
        edges = checkpoint(edges.hint("rebalance", "graph", "source"))
        if contractions and edges.isEmpty():
            break
        contractions.append(materialize(_leaders(edges, seed=len(contractions))))
        for endpoint in ("source", "target"):
            leaders = contractions[-1].withColumnRenamed("node", endpoint)
            joined = join_dimension(
                edges, leaders.hint("merge"), ["graph", endpoint], "inner"
            )
            edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)

    labelled = contractions.pop()
    for leaders in reversed(contractions):
        final_labels = labelled.selectExpr(
            "graph", "node AS component", "component AS final"
        )
        resolved = join_dimension(
            leaders, final_labels.hint("merge"), ["graph", "component"]
        )
        labelled = resolved.selectExpr(
            "graph", "node", "nvl(final, component) AS component"
        )
    return labelled


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, _EDGES_IN_MEMORY):
            node_ids, pairs = _encode_edges(table)
            ranks = np.empty(len(node_ids), np.int64)
            ranks[pairs] = [
                to_numpy(table["source_rank"]),
                to_numpy(table["target_rank"]),
            ]
            by_rank = np.argsort(ranks)
            keys = (
                to_numpy(table["graph"]).astype(np.int64) * len(node_ids)
                + np.argsort(by_rank)[pairs]
            )
            unique_keys, pairs = np.unique(keys, return_inverse=True)
            graphs = (unique_keys // len(node_ids)).astype(np.int32)
            nodes = by_rank[unique_keys % len(node_ids)]
            leaders = nodes[union_find(np.arange(len(unique_keys)), pairs)]
            columns = [
                graphs,
                node_ids.take(nodes),
                node_ids.take(leaders),
                ranks[leaders],
            ]
            yield pa.record_batch(columns, ["graph", "node", "leader", "rank"])

    node_type = dict(edges.dtypes)["source"]
    ranked = edges.withColumns(
        {
            f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed))
            for endpoint in ("source", "target")
        }
    )
    candidates = ranked.mapInArrow(
        find_local_leaders,
        f"graph int, node {node_type}, leader {node_type}, rank bigint",
    )
    return candidates.groupBy("graph", "node").agg(
        F.min_by("leader", "rank").alias("component")
    )


def _encode_edges(table: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the edges, returning the distinct nodes and a 2 x n matrix of indices into them."""
    encoded = (
        pa.chunked_array(table["source"].chunks + table["target"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    return encoded.dictionary, to_numpy(encoded.indices).reshape(2, -1)
