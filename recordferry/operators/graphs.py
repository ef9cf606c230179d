"""Compute chain endpoints, connected components and dependency levels for graphs of any depth."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordferry.operators.frames import can_broadcast_keys, union_all
from recordferry.operators.skew import salted_join
from recordferry.workspace import materialize_with_metric, save


def follow_links(edges: DataFrame) -> DataFrame:
    """Follow ``target`` from every ``node`` to its terminal node. Each node has at most one outgoing edge.

    Returns ``node``, ``end`` and ``hops``. The last two are null if the path reaches a cycle. Each iteration
    doubles the distance covered (pointer jumping), so a chain of a million nodes takes twenty iterations.
    Finite path lengths are contiguous, so once an iteration resolves no path, all remaining paths lead to cycles.
    """
    is_active = ~F.col("done")
    initial_paths = edges.select(
        "node",
        "target",
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(False).alias("done"),
    )
    paths, active_count = materialize_with_metric(save, initial_paths, F.count("*"))
    while active_count:
        successors = paths.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "done").alias("ahead"),
        )
        extended_paths = salted_join(
            paths.filter(is_active), successors, ["target"], "left", ["node"]
        ).select(
            "node",
            F.coalesce("ahead.target", "target").alias("target"),
            (F.col("hops") + F.coalesce("ahead.hops", F.lit(0))).alias("hops"),
            F.coalesce("ahead.done", F.lit(True)).alias("done"),
        )
        previous_active_count = active_count
        all_paths = paths.filter("done").unionByName(extended_paths).hint("rebalance")
        paths, active_count = materialize_with_metric(
            save, all_paths, F.count_if(is_active)
        )
        if active_count == previous_active_count:
            break
    result = F.when(~is_active, F.struct("target", "hops"))
    return paths.select(
        "node", result["target"].alias("end"), result["hops"].alias("hops")
    )


def _with_min_neighbour(edges: DataFrame, join_key: str, salt_column: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )
    return salted_join(edges, min_neighbours, [join_key], "left", [salt_column])


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, label each ``node`` with the minimum node of its ``component``.

    The minimum node itself is omitted. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which never add edges.
    """
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges, change_count = materialize_with_metric(
        save, oriented_edges.filter("high != low").distinct(), F.count("*")
    )
    while change_count:
        large_star_edges = _with_min_neighbour(edges, "low", "high").select(
            "high",
            F.coalesce("least", "low").alias("low"),
            F.col("least").isNotNull().alias("moved"),
        )
        large_star_edges, change_count = materialize_with_metric(
            save, large_star_edges, F.count_if("moved")
        )
        needs_relink = F.col("low") != F.col("least")
        small_star_edges = (
            _with_min_neighbour(large_star_edges, "high", "low")
            .groupBy(
                F.when(needs_relink, F.col("low"))
                .otherwise(F.col("high"))
                .alias("high"),
                F.col("least").alias("low"),
            )
            .agg(F.bool_or(needs_relink).alias("moved"))
        )
        edges, small_star_change_count = materialize_with_metric(
            save, small_star_edges, F.count_if("moved")
        )
        change_count += small_star_change_count
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def dependency_depths(edges: DataFrame) -> DataFrame:
    """Given ``graph``, ``child`` and ``parent`` edges, return each ``node`` with its longest path length to a root.

    Nodes on or downstream of a cycle have no ``depth`` and are omitted. The edges are materialized once. Each node
    tracks its remaining in-degree, and each iteration resolves one level of all graphs (Kahn, 1962). Resolved
    nodes stay in that iteration's output, so one deep graph does not cause the others to be rewritten.
    """
    edges = save(edges.select("graph", "child", F.col("parent").alias("node")))
    keys = ["graph", "node"]
    in_degree = F.col("waiting")

    def build_in_degree_deltas(child_edges: DataFrame, delta: int) -> DataFrame:
        return child_edges.select(
            "graph", F.col("child").alias("node"), F.lit(delta).alias("waiting")
        )

    nodes = edges.select(*keys, F.lit(0).alias("waiting"))
    deltas = build_in_degree_deltas(edges, 1)
    levels = []
    for level in count():
        degrees_df = (
            nodes.unionByName(deltas)
            .groupBy(keys)
            .agg(F.sum(in_degree).alias("waiting"))
        )
        degrees_df, (resolved_count, pending_count) = materialize_with_metric(
            save,
            degrees_df,
            F.array(F.count_if(in_degree == 0), F.count_if(in_degree > 0)),
        )
        nodes = degrees_df.filter(in_degree > 0)
        frontier = degrees_df.filter(in_degree == 0).select(keys)
        levels.append(frontier.withColumn("depth", F.lit(level)))
        if not (resolved_count and pending_count):
            return union_all(levels)
        frontier = (
            frontier
            if can_broadcast_keys(edges.sparkSession, resolved_count)
            else frontier.hint("merge")
        )
        deltas = build_in_degree_deltas(
            salted_join(edges, frontier, keys, "left_semi", ["child"]), -1
        )
