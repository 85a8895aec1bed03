"""Test that operators for large and skewed data match naive implementations and keep partitions balanced."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, row_number, spark_partition_id
from lakeferry.operators.graphs import connected_groups, shortest_distances_to
from lakeferry.operators.skew import (
    WEIGHT_COLUMN,
    cluster_by,
    lookup_join,
    rebalance_by,
    salted_join,
)
from lakeferry.operators.timelines import with_running_aggregates, with_row_number
from lakeferry.operators.upserts import latest_per_key
from lakeferry.queries import audit, files, reconcile, scope
from lakeferry.session import has_small_inputs
from lakeferry.sources.literals import local_rows
from tests.support import (
    count_rows_by_value,
    get_executed_plan,
    settings,
    to_sorted_tuples,
)

ROW_COUNT = 9000
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_skewed_df(spark, hot_value="id"):
    """Create a DataFrame where a third of the rows have key 0 and some have a null key."""
    return spark.range(ROW_COUNT, numPartitions=24).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id % 1000 END AS key",
        f"if(id % 3 = 0, {hot_value}, id) AS value",
    )


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def create_edges_df(spark, edges):
    return local_rows(
        spark, [{"start": src, "end": dst} for src, dst in edges], "start int, end int"
    )


def compute_shortest_distances(start, edges) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in {dst for src, dst in edges if src == node} - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, like_a_large_lake, how):
    left_df = create_skewed_df(spark)
    right_df = spark.range(1200).selectExpr(
        "CAST(id % 600 AS INT) AS key", "id AS partner"
    )
    assert count_rows_by_value(
        salted_join(left_df, right_df, ["key"], how)
    ) == count_rows_by_value(left_df.join(right_df, "key", how))


@pytest.mark.parametrize(
    "hot_value", ["id", "0"], ids=["different rows", "copies of one row"]
)
def test_hot_key_is_spread_across_partitions(spark, like_a_large_lake, hot_value):
    skewed_df = create_skewed_df(spark, hot_value)
    lookup_df = spark.range(1000).toDF("key")
    with settings(spark, MANY_PARTITIONS_CONF):
        assert get_max_partition_fraction(skewed_df.join(lookup_df, "key")) > 0.33
        assert (
            get_max_partition_fraction(salted_join(skewed_df, lookup_df, ["key"]))
            < 0.12
        )
        assert get_max_partition_fraction(cluster_by(skewed_df, ["key"])) < 0.12
        assert get_max_partition_fraction(rebalance_by(skewed_df, ["key"])) < 0.12


def test_cluster_by_splits_every_key_when_many_are_hot(spark, like_a_large_lake):
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "id % 300 AS key", "id AS value"
    )
    with settings(
        spark, MANY_PARTITIONS_CONF | {"spark.sql.shuffle.partitions": "200"}
    ):
        key_partitions = (
            cluster_by(df, ["key"])
            .select("key", spark_partition_id().alias("task"))
            .toPandas()
        )
    assert key_partitions.groupby("key")["task"].nunique().min() > 1


def test_rebalance_detects_hot_keys_from_precomputed_weights(spark, like_a_large_lake):
    weights_df = spark.range(3).select(
        col("id").alias("key"), lit(ROW_COUNT // 3).alias(WEIGHT_COLUMN)
    )
    with settings(
        spark, MANY_PARTITIONS_CONF | {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    ):
        assert (
            get_max_partition_fraction(
                rebalance_by(create_skewed_df(spark), ["key"], weigh=weights_df)
            )
            < 0.12
        )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(100_000, True), (1000, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, like_a_large_lake, limit, is_broadcast
):
    with settings(spark, {"spark.lakeferry.maxBroadcastBytes": str(limit)}):
        joined_df = lookup_join(
            create_skewed_df(spark), spark.range(1000).toDF("key"), ["key"]
        )
    assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast


def test_has_small_inputs_uses_total_input_size(spark):
    eight_kb_df = spark.range(1000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert has_small_inputs(eight_kb_df)
        assert not has_small_inputs(eight_kb_df.union(eight_kb_df).limit(1))


def test_running_aggregates_and_row_numbers_match_window_functions(spark):
    df = (
        create_skewed_df(spark)
        .dropna()
        .withColumns({"gain": col("value") % 7 - 3, "peak": F.hash("value")})
    )
    key_window = Window.partitionBy("key").orderBy("value")
    actual_df = with_running_aggregates(
        df,
        ["key"],
        ["value"],
        floor(col("value") / 100),
        sums=["gain"],
        maxima=["peak"],
    )
    expected_df = df.withColumns(
        {"gain": F.sum("gain").over(key_window), "peak": F.max("peak").over(key_window)}
    )
    assert count_rows_by_value(actual_df) == count_rows_by_value(expected_df)
    assert count_rows_by_value(
        with_row_number(df, ["key"], ["value"])
    ) == count_rows_by_value(df.select("*", row_number().over(key_window)))


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    plan = get_executed_plan(latest_per_key(["key"], "value")(create_skewed_df(spark)))
    assert re.search(r"(?s)Exchange.*WindowGroupLimit.*Partial", plan)


def test_connected_components_match_bfs(spark, like_a_large_lake):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 140)),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    undirected_edges = [*edges, *((dst, src) for src, dst in edges)]
    expected = {
        (src, min(compute_shortest_distances(src, undirected_edges)))
        for src, dst in undirected_edges
        if src != dst
    }
    assert to_sorted_tuples(connected_groups(create_edges_df(spark, edges))) == sorted(
        expected
    )


@pytest.mark.parametrize("spokes", [0, 60], ids=["chain", "chain through a hub"])
def test_shortest_distances_match_bfs(spark, spokes):
    edges = [*((node + 1, node) for node in range(9)), (0, 4), (7, 5), (3, 3)]
    edges += [
        edge
        for spoke in range(100, 100 + spokes)
        for edge in ((spoke, 9), (50, spoke), (spoke + 100, 50))
    ]
    targets = (0, 1)
    distances_by_node = {
        node: compute_shortest_distances(node, edges) for node, _ in edges
    }
    expected = [
        (node, target, distances[target])
        for node, distances in distances_by_node.items()
        for target in targets
        if distances.get(target)
    ]
    assert to_sorted_tuples(
        shortest_distances_to(create_edges_df(spark, edges), spark.range(len(targets)))
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (reconcile.reconcile_recount, ["payload", "record_id", "error_reason"]),
        (files.table_sizes, ["schema_fields"]),
        (audit.run_summary, ["error_reason", "source_location"]),
    ],
)
def test_unused_wide_columns_are_pruned(
    spark, sample_dir, like_a_large_lake, job, unread
):
    scans = [
        line
        for line in get_executed_plan(job(spark, sample_dir)).splitlines()
        if "FileScan" in line
    ]
    assert scans and not [
        column for column in unread for scan in scans if column in scan
    ]


def test_status_filter_is_pushed_down(spark, sample_dir):
    assert "EqualTo(status,uncloned)" in get_executed_plan(
        audit.failure_classify(spark, sample_dir)
    )


def test_candidate_databases_avoids_shuffle_on_type_of_data(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(scope.candidate_databases(spark, sample_dir))
    assert not re.search(
        r"hashpartitioning\(type_of_data#\d+, \d+\)|data_asset_config", plan
    )
