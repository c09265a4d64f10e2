import itertools
import math
import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from snagmill.operators import graphs, joins, ordering, sums
from snagmill.operators.anchored_windows import assign_anchored_windows
from snagmill.operators.intervals import Intervals, join_max_covering_value
from snagmill.runtime import (
    TooManyRowsError,
    collect_summary,
    materialize,
    create_local_table,
)
from tests import brute_force
from tests.helpers import at, get_executed_plan, settings


def collect_sorted_tuples(df, *columns):
    return sorted(map(tuple, df.selectExpr(*columns).collect()))


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000).selectExpr(
        "id", "IF(id % 3 = 0, 7, id * 7919 % 1000) AS value"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = ordering.add_row_numbers(df, [F.desc("value"), "id"], start=1)
    assert sorted(
        Counter(file.rpartition("/")[0] for file in numbered.rows.inputFiles()).values()
    ) == [1, 8]
    assert [
        position
        for *_, position in collect_sorted_tuples(
            numbered.rows, "-value", "id", "position"
        )
    ] == list(range(1, 5001))


def test_time_prefix_is_exact_with_many_tied_timestamps(spark):
    df = spark.range(40_000).selectExpr(
        "format_string('%05d', id) AS key",
        "timestamp_seconds(IF(id < 10, -1e6, 0)) AS time",
    )
    for prefix, size in zip(
        ordering.find_time_prefixes(df, "time", "key", [0, 0.0001, 0.7, 1]),
        [0, 4, 28_000, 40_000],
    ):
        prefix_stats = (
            df.filter(prefix.holds)
            .selectExpr("count(*)", "nvl(int(max(key)), -1) + 1")
            .first()
        )
        assert (prefix.size, *prefix_stats) == (size, size, size)


def test_quantiles_interpolate_like_numpy(spark):
    values = [0.5] * 40 + np.random.default_rng(0).normal(size=61).tolist()
    df = create_local_table(spark, enumerate([*values, None]), "key int, value double")
    probabilities = [0, 0.013, 0.5, 0.995, 1]
    assert ordering.exact_quantiles(df, "value", "key", probabilities) == pytest.approx(
        np.quantile(values, probabilities)
    )


def test_running_totals_carry_across_slices(spark):
    rows = [("hot" if n % 3 else f"k{n % 7}", n, n * n % 11) for n in range(200)]
    df = create_local_table(spark, rows, "key string, position bigint, total bigint")
    actual = collect_sorted_tuples(
        ordering.with_preceding_aggregates(df, "key", "position", 16, {"total": F.sum}),
        "position",
        "nvl(total, 0)",
    )
    assert actual == [
        (n, sum(value for other_key, m, value in rows if other_key == key and m < n))
        for key, n, _ in rows
    ]


def test_join_dimension_uses_skew_join_with_aggregated_dimension(spark):
    fact_df = spark.range(0, 120_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "sha2(string(id), 256) AS text"
    )
    joined_df = joins.join_dimension(fact_df, fact_df.groupBy("key").count(), ["key"])
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salting_distributes_hot_key_without_aqe(spark, how):
    fact_df = materialize(
        spark.range(0, 60_000, 1, 32).selectExpr(
            "id", "IF(id % 3 = 0, 0, id % 500) AS key"
        )
    )
    dimension_df = spark.range(450).selectExpr("id AS key", "-id AS value")
    no_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "1MB",
    }
    with settings(spark, no_aqe_conf):
        joined_df = joins.join_dimension(
            fact_df, dimension_df, ["key"], how, hot_in=fact_df
        )
        assert collect_sorted_tuples(joined_df, "*") == collect_sorted_tuples(
            fact_df.join(dimension_df, "key", how), "*"
        )
        assert (
            max(
                Counter(
                    collect_sorted_tuples(joined_df, "spark_partition_id()")
                ).values()
            )
            < 15_000
        )


def test_join_dimension_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        joins.join_dimension(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


@pytest.mark.parametrize("max_inlined", [1, 100])
def test_mapped_values_match_whether_inlined_or_joined(spark, max_inlined):
    entries = [
        ("", 0),
        ("${spark.master}", 1),
        ("back\\slash\n", 2),
        ("it's", 3),
        ("none", None),
    ]
    mapping_df = create_local_table(spark, entries, "key string, value int")
    mapped_df = joins.with_mapped_value(
        mapping_df.select("key"), mapping_df, "key", "value", max_inlined
    )
    assert collect_sorted_tuples(mapped_df, "*") == entries


def test_collect_summary_raises_instead_of_truncating(spark):
    assert len(collect_summary(spark.range(10), 10)) == 10
    with pytest.raises(TooManyRowsError):
        collect_summary(spark.range(10), 9)


def test_tiled_join_matches_inner_join(spark):
    left_df = materialize(
        spark.range(300).selectExpr("IF(id < 200, 0, id % 9) AS key", "id AS one")
    )
    right_df = left_df.withColumnRenamed("one", "other")
    joined_df = joins.tiled_join(left_df, right_df, "key", "one", tile_rows=25)
    assert collect_sorted_tuples(joined_df, "one", "other") == collect_sorted_tuples(
        left_df.join(right_df, "key"), "one", "other"
    )


@pytest.mark.parametrize("short_history", [256, 5])
def test_interval_join_handles_overlaps_gaps_and_boundaries(spark, short_history):
    rng = random.Random(1)
    starts = [(rng.choice("aaaaab"), rng.randrange(100)) for _ in range(20)]
    intervals = [
        (key, n, start, None if n == 2 else start + rng.randrange(-1, 9))
        for n, (key, start) in enumerate(starts)
    ]
    events = [
        (f"{key}{t}", key, t) for key in "abc" for t in np.arange(-1, 112, 0.5).tolist()
    ]
    versions_df = create_local_table(
        spark,
        [
            (key, n, at(start), None if end is None else at(end))
            for key, n, start, end in intervals
        ],
        "key string, version int, first timestamp, last timestamp",
    )
    event_rows = [(event_id, key, at(t)) for event_id, key, t in events]
    events_df = create_local_table(
        spark, event_rows, "id string, key string, time timestamp"
    )
    joined_df = join_max_covering_value(
        events_df,
        "id",
        "time",
        Intervals(versions_df, ["key"], "first", "last", "version"),
        short_history,
    )

    def get_covering_versions(key, t):
        return [
            n
            for interval_key, n, start, end in intervals
            if interval_key == key and start <= t and (end is None or t <= end)
        ]

    expected = {
        event_id: max(get_covering_versions(key, t), default=None)
        for event_id, key, t in events
    }
    assert dict(collect_sorted_tuples(joined_df, "id", "version")) == expected


def test_find_roots_on_long_chain_and_star_graphs(spark):
    edges = [(n, n - 1) for n in range(1, 150)] + [(n, 1000) for n in range(1001, 1100)]
    roots_df = graphs.find_roots(
        create_local_table(spark, edges, "node int, parent int")
    )
    assert collect_sorted_tuples(roots_df, "*") == [
        (n, 0, n) for n in range(1, 150)
    ] + [(n, 1000, 1) for n in range(1001, 1100)]


@pytest.mark.parametrize("edges_in_memory", [10_000, 60])
def test_components_by_level_match_brute_force(spark, edges_in_memory, monkeypatch):
    monkeypatch.setattr(graphs, "_EDGES_IN_MEMORY", edges_in_memory)
    rng = random.Random(2)
    edges = [(n, n + 1, rng.choice([0, 0, 0, 1, 2])) for n in range(150)]
    for _ in range(120):
        edges.append(
            (
                rng.randrange(151, 300),
                rng.choice([200, rng.randrange(151, 300)]),
                rng.randrange(3),
            )
        )
    edges_df = create_local_table(
        spark, edges, "source bigint, target bigint, level bigint"
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_in_memory)}
    ):
        labels_by_node = dict(
            collect_sorted_tuples(
                graphs.components_by_level(edges_df, 3), "node", "labels"
            )
        )
    assert set(labels_by_node) == {
        endpoint
        for source, target, _ in edges
        if source != target
        for endpoint in (source, target)
    }
    for level in range(3):
        expected = brute_force.components(
            300, [edge[:2] for edge in edges if edge[2] <= level]
        )
        actual = [labels[level] for labels in labels_by_node.values()]
        assert brute_force.is_same_partition(
            actual, [expected[node] for node in labels_by_node]
        )


@pytest.mark.parametrize("slice_rows", [7, 120])
def test_anchored_windows_match_sequential_scan(spark, slice_rows):
    rng = random.Random(6)
    events = [
        (
            rng.choice(["hot", "hot", "warm", f"k{n % 40}"]),
            n,
            2 * n - rng.choice([0, 0, 3, 200, -90]),
            1,
        )
        for n in range(1500)
    ]
    windows, expected = {}, []
    for key, sequence, time, _ in events:
        start, count = windows.get(key, (-math.inf, 0))
        windows[key] = (time, 1) if time > start + 60 else (start, count + 1)
        expected.append((sequence, *windows[key]))
    events_df = create_local_table(
        spark, events, "key string, sequence bigint, time bigint, weight bigint"
    )
    assert (
        collect_sorted_tuples(
            assign_anchored_windows(events_df, 60, slice_rows),
            "sequence",
            "start",
            "position",
        )
        == expected
    )


def test_sum_batch_matrices_handles_empty_partitions(spark):
    df = spark.range(0, 2_000, 1, 20).filter("id < 1000")
    totals = sums.sum_batch_matrices(
        df,
        lambda batch: np.array([[len(batch), 0, batch["id"].to_numpy().sum()]]),
        (1, 3),
    )
    assert totals.tolist() == [[1_000, 0, 499_500]]


def test_connected_components_distributes_edges_across_partitions(spark):
    edges_df = spark.range(4_000).selectExpr("id AS source", "id + 4000 AS target")
    coalescing_disabled = settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    with coalescing_disabled, mock.patch.object(
        graphs, "_leaders", wraps=graphs._leaders
    ) as leaders_spy:
        assert (
            graphs.connected_components(edges_df).select("component").distinct().count()
            == 4_000
        )
    partition_counts_df = (
        leaders_spy.call_args_list[0]
        .args[0]
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 1_000
