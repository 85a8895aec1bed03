"""Connected components and shortest distances, using a number of jobs logarithmic in the path length.

Each iteration is materialized in the shared folder to truncate lineage and let jobs survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from lakeferry.functions.fingerprints import fingerprint, row_digest
from lakeferry.functions.values import sum_or_zero
from lakeferry.operators.skew import salted_join, with_group_aggregates
from lakeferry.workspace import materialize, materialize_with_metrics

# Stop doubling the hop length once the self-join would exceed this multiple of the edge and result rows so far.
MAX_DOUBLING_FACTOR = 8


def connected_groups(edge_list: DataFrame) -> DataFrame:
    """Label each connected ``node`` in a two-column edge list with ``group``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until the edges converge to one star per component.
    """
    src, dst = (col(name) for name in edge_list.columns)
    edges = edge_list.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("peer")
    )
    edge_fingerprint = fingerprint(row_digest(edges.schema))
    edges, previous_metrics = materialize_with_metrics(
        edges.distinct(), state=edge_fingerprint
    )
    while True:
        edges, metrics = materialize_with_metrics(
            _small_star(_large_star(edges), weigh=edges), state=edge_fingerprint
        )
        if metrics == previous_metrics:
            return edges.union(edges.select("peer", "peer").distinct()).toDF(
                "node", "group"
            )
        previous_metrics = metrics


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(col("node").alias("peer")).agg(
        F.min("peer").alias("smallest")
    )
    return salted_join(edges, min_neighbours, ["peer"], "left").select(
        "node", coalesce("smallest", "peer").alias("peer")
    )


def _small_star(edges: DataFrame, weigh: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(
        edges, ["node"], F.min("peer").alias("smallest"), weigh=weigh
    )
    relinked_node = when(col("peer") == col("smallest"), col("node")).otherwise(
        col("peer")
    )
    return edges_with_min.select(
        relinked_node.alias("node"), col("smallest").alias("peer")
    ).distinct()


def shortest_distances_to(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the shortest path length from each ``node`` to each reachable ``goal`` over directed (from, to) edges.

    The search runs backwards from the goals, so it only visits pairs that belong in the result. Hop lengths
    double (1, 2, 4, ... edges), but stop growing when a high-degree node would cause a join explosion.
    """
    edges = edges.toDF("node", "via").distinct()
    goal_edges = salted_join(edges, goals.toDF("via").distinct(), ["via"], "left_semi")
    metric_exprs = {"rows": count("*"), "farthest": F.max("distance")}
    distances, metrics = materialize_with_metrics(
        goal_edges.select("node", col("via").alias("goal"), lit(1).alias("distance")),
        **metric_exprs,
    )
    non_terminal_edges = salted_join(
        edges, edges.select(col("node").alias("via")).distinct(), ["via"], "left_semi"
    )
    hops, hop_metrics = materialize_with_metrics(
        non_terminal_edges.select("node", "via"), rows=count("*")
    )
    total_rows = hop_metrics["rows"] + metrics["rows"]
    depth = 1
    hop_length = 1
    can_double = True

    while metrics["farthest"] == depth:
        can_double = can_double and (
            depth == 1 or _count_two_hop_paths(hops) <= MAX_DOUBLING_FACTOR * total_rows
        )
        if can_double and depth > 1:
            hops = materialize(_double_hops(hops))
            hop_length = 2 * hop_length
        frontier = distances.filter(
            col("distance") > depth - hop_length
        ).withColumnRenamed("node", "via")
        new_distances = (
            salted_join(hops, frontier, ["via"])
            .groupBy("node", "goal")
            .agg((F.min("distance") + hop_length).alias("distance"))
            .join(distances, ["node", "goal"], "left_anti")
        )
        new_distances, metrics = materialize_with_metrics(new_distances, **metric_exprs)
        distances = distances.unionByName(new_distances)
        depth = depth + hop_length
        total_rows = total_rows + metrics["rows"]
    return distances.filter(col("node") != col("goal"))


def _count_two_hop_paths(hops: DataFrame) -> float:
    """Compute the row count of the self-join in ``_double_hops`` from node degrees alone."""
    in_degrees = hops.groupBy("via").agg(count("*").cast("double").alias("arriving"))
    out_degrees = hops.groupBy(col("node").alias("via")).agg(
        count("*").alias("leaving")
    )
    return (
        in_degrees.join(out_degrees, "via")
        .select(sum_or_zero(col("arriving") * col("leaving")))
        .first()[0]
    )


def _double_hops(hops: DataFrame) -> DataFrame:
    return (
        salted_join(hops, hops.toDF("via", "end"), ["via"])
        .select("node", col("end").alias("via"))
        .distinct()
    )
