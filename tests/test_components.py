import random
from unittest import mock

import pytest

from snagmill.operators import graphs
from snagmill.runtime import checkpoint, materialize, create_local_table


def test_edges_replicated_per_level_are_never_broadcast(spark):
    edges_df = materialize(
        spark.range(300, numPartitions=3).selectExpr(
            "id AS source", "id + 1 AS target", "0L AS level"
        )
    )
    with mock.patch.object(
        graphs, "checkpoint", side_effect=checkpoint
    ) as checkpoint_spy:
        components_df = graphs.components_by_level(edges_df, 18)
    assert components_df.selectExpr("count(*)", "count(DISTINCT labels)").first() == (
        301,
        1,
    )
    for df in [
        components_df,
        *[call.args[0] for call in checkpoint_spy.call_args_list],
    ]:
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("last_edges", [40, 1_000])
def test_all_levels_are_contracted_as_one_graph(spark, last_edges):
    rng = random.Random(1)
    edges = [
        (rng.randrange(400), rng.randrange(400), rng.randrange(6)) for _ in range(500)
    ]
    edges_df = create_local_table(
        spark, edges, "source bigint, target bigint, level bigint"
    ).repartition(3)
    with mock.patch.object(
        graphs, "checkpoint", side_effect=checkpoint
    ) as checkpoint_spy:
        labels_by_node = dict(
            graphs.components_by_level(edges_df, 6, last_edges).collect()
        )
    assert max(call.args[0].count() for call in checkpoint_spy.call_args_list) <= len(
        edges
    )
    assert labels_by_node.keys() == {
        endpoint
        for source, target, _ in edges
        if source != target
        for endpoint in (source, target)
    }
    for level in range(6):
        components = {node: {node} for node in range(400)}
        for source, target, _ in (edge for edge in edges if edge[2] <= level):
            components |= dict.fromkeys(
                merged := components[source] | components[target], merged
            )
        for node, labels in labels_by_node.items():
            assert {
                other
                for other in labels_by_node
                if labels_by_node[other][level] == labels[level]
            } == components[node]
