"""Iterative graph algorithms: chain resolution, traversal and connected components.

The number of iterations is logarithmic in the length of the longest chain. Each iteration is
materialized to shared storage, which truncates lineage and tolerates executor loss. Row counts
are collected during the write, so hot key detection needs no separate count job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    max_by,
    when,
    zeroifnull,
)

from hireloom.operators.ordered import OrderedGroups, max_before
from hireloom.operators.skew import skew_join, sample_key_distribution
from hireloom.runtime import checkpoint, observe_row_count, stage, stage_with_count


def resolve_chains(links: DataFrame, max_hops: int) -> DataFrame:
    """Resolve each `source` to the final `target` of its chain and count the `hops`.

    Expects one `target` per `source`. For cycles and other chains longer than `max_hops`, `hops` is
    only guaranteed to exceed `max_hops`.
    """
    paths, n_paths = stage_with_count(
        links.select("source", "target", lit(1).alias("hops"))
    )
    hop_limit = 1
    while hop_limit <= max_hops:
        hop_limit *= 2
        next_paths = paths.toDF("target", "beyond", "more")
        doubled = skew_join(
            paths, next_paths, ["target"], ["source"], "left", total=n_paths
        ).select(
            "source",
            coalesce("beyond", "target").alias("target"),
            (col("hops") + zeroifnull("more")).alias("hops"),
        )
        doubled, get_active_count = observe_row_count(doubled, col("hops") == hop_limit)
        paths = stage(doubled)
        if not get_active_count():
            break
    return paths


def traverse_from(
    starts: DataFrame, links: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Return every `node` each `walker` reaches from its start, with the 1-based `hop` of the first visit.

    `links` has one `successor` per `node`, and walkers may share nodes. Each iteration doubles the
    path length (pointer jumping) until all paths end or reach `max_hops`.
    """
    visited, n_visited = stage_with_count(
        starts.select("walker", "node", lit(1).alias("hop"))
    )
    jumps, n_jumps = stage_with_count(links)
    stride = 1
    while True:
        next_visits = skew_join(visited, jumps, ["node"], ["walker"], total=n_visited)
        next_visits = next_visits.select("walker", "successor", col("hop") + stride)
        stride *= 2
        expanded = (
            visited.union(next_visits)
            .groupBy("walker", "node")
            .agg(F.min("hop").alias("hop"))
        )
        expanded, get_active_count = observe_row_count(expanded, col("hop") == stride)
        visited, n_visited = stage_with_count(expanded)
        if max_hops is not None and stride >= max_hops:
            return visited.filter(col("hop") <= max_hops)
        if not get_active_count():
            return visited
        next_jumps = jumps.selectExpr("node AS successor", "successor AS beyond")
        doubled = skew_join(jumps, next_jumps, ["successor"], ["node"], total=n_jumps)
        jumps, n_jumps = stage_with_count(
            doubled.selectExpr("node", "beyond AS successor")
        )


def walk(nodes: DataFrame, group: str, node_column: str, start: int) -> DataFrame:
    """Return the rows reachable from node number `start` in each `group`, with their 1-based `hop`.

    The `successor` column references another node in the group or is null. Traversal stops at a null
    successor or before revisiting a node. Most nodes point to the next number, so each run of
    consecutive nodes is traversed in one step. A run's `head` is the start node or the target of a
    jump (a non-consecutive link), and the run ends at a jump or before the next head.
    """
    nodes, n_nodes = stage_with_count(nodes)
    node_no = col(node_column)
    run_key = [group, "head"]
    is_jump = ~col("successor").eqNullSafe(node_no.cast("bigint") + 1)
    jump_targets = (
        nodes.filter(is_jump)
        .select(group, col("successor").alias(node_column))
        .distinct()
    )
    annotated = nodes.join(
        jump_targets.withColumn("head", node_no), [group, node_column], "left"
    ).withColumn("head", when(node_no == start, node_no).otherwise(col("head")))
    annotated = OrderedGroups(nodes, [group], [node_column], n_nodes).annotate(
        annotated,
        last_head=max_before(col("head")),
        last_jump=max_before(when(is_jump, node_no)),
    )
    run_nodes = annotated.withColumn("head", coalesce("head", "last_head")).dropna(
        subset="head"
    )
    run_nodes, get_run_node_count = observe_row_count(
        run_nodes.filter(isnull("last_jump") | (col("last_jump") < col("head")))
    )
    run_nodes = checkpoint(run_nodes)
    runs = run_nodes.groupBy(*run_key).agg(
        max_by("successor", node_column).alias("successor"), count("*").alias("length")
    )
    hop = (col("hops_before") + (node_no - col("head")) + 1).cast("int")
    return skew_join(
        run_nodes,
        _find_reachable_runs(runs, group, start),
        run_key,
        [node_column],
        total=get_run_node_count(),
    ).select(*nodes.columns, hop.alias("hop"))


def _find_reachable_runs(runs: DataFrame, group: str, start: int) -> DataFrame:
    """Return each reachable run with its `hops_before`. Each iteration doubles the runs covered per step."""
    run_key = [group, "head"]
    hops_before = col("hops_before")
    length = col("length")
    runs, n_runs = stage_with_count(runs)
    start_runs = runs.filter(col("head") == start)
    visited = start_runs.select(
        *run_key, lit(0).alias("hops_before"), lit(1).alias("place")
    )
    stride = 1
    while True:
        next_visits = visited.join(runs, run_key).select(
            group, "successor", hops_before + length, col("place") + stride
        )
        stride *= 2
        expanded = (
            visited.union(next_visits)
            .groupBy(*run_key)
            .agg(F.min(hops_before).alias("hops_before"), F.min("place").alias("place"))
        )
        expanded, get_active_count = observe_row_count(expanded, col("place") == stride)
        visited = stage(expanded)
        if not get_active_count():
            return visited.drop("place")
        next_runs = runs.toDF(group, "successor", "beyond", "more")
        doubled = skew_join(
            runs, next_runs, [group, "successor"], ["head"], total=n_runs
        )
        runs, n_runs = stage_with_count(
            doubled.select(*run_key, "beyond", length + col("more")).toDF(*runs.columns)
        )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its connected component, in the `least` column.

    `links` is a two-column edge list; self-loops are ignored. Alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The edge count never grows, and no component is collected into a single row.
    """
    src, dst = links.columns
    pairs = links.select(
        greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
    )
    node = col("node")
    neighbour = col("neighbour")
    least = col("least")
    edges, n_edges = stage_with_count(pairs.filter(node != neighbour).distinct())
    while True:
        symmetric_edges = edges.union(edges.select(neighbour, node))
        labels = symmetric_edges.groupBy(node).agg(
            F.least(node, F.min(neighbour)).alias("least"), count("*").alias("degree")
        )
        # Converged when every component is a star: all nodes except its smallest have degree 1.
        labels, get_unconverged_count = observe_row_count(
            labels, (least < node) & (col("degree") > 1)
        )
        labels = stage(labels).drop("degree")
        if not get_unconverged_count():
            return labels
        key_distribution = sample_key_distribution(
            symmetric_edges, ["node"], total=2 * n_edges
        )
        large_star = key_distribution.join(
            symmetric_edges.filter(neighbour > node), labels, ["neighbour"]
        ).select(neighbour.alias("node"), least.alias("neighbour"))
        min_neighbours = large_star.groupBy(node).agg(F.min(neighbour).alias("least"))
        relinked_node = when(neighbour == least, node).otherwise(neighbour)
        small_star = key_distribution.join(
            large_star, min_neighbours, ["neighbour"]
        ).select(relinked_node, least)
        edges, n_edges = stage_with_count(
            small_star.toDF("node", "neighbour").distinct()
        )
