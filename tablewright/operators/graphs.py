"""Topological levels, cycle detection and shortest distances over `child` to `parent` edges.

Each iteration is a join and an aggregation. Iterations use pointer jumping over earlier results, so a chain of
length n takes about log n iterations.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import with_join_hint
from tablewright.operators.lineage import pin_table, materialize_as_parquet

# Approximate in-memory size of a node. On-disk size is a poor estimate because paths compress so well.
NODE_BYTES = 128

_SHORT_LIST = 16


def compute_topological_levels(links: DataFrame) -> DataFrame:
    """Compute the `level` of each `node`: 0 for a root, otherwise the maximum parent level plus one.

    A root is a child whose parent is null. The level is null if the node or an ancestor is in a cycle or has a
    parent that is not itself listed as a child.

    Each node tracks a lower bound on its level and a list of pending ancestors. Resolved ancestors are removed,
    and unresolved ones are replaced by their own pending ancestors. Only short lists may grow this way, which
    keeps the state proportional to the number of edges.
    """
    resolved_count = F.count_if(F.size("waiting") == 0)
    measures = {"finished": resolved_count, "nodes": F.count("*")}
    initial_df = links.groupBy(F.col("child").alias("node")).agg(
        F.expr("0L AS level"),
        F.expr(
            "collect_set(if(parent IS NULL, NULL, struct(parent, 1L AS hops))) AS waiting"
        ),
    )
    state_df, metrics = pin_table(initial_df, **measures)
    prev_resolved_count = 0
    while prev_resolved_count < metrics["finished"] < metrics["nodes"]:
        prev_resolved_count = metrics["finished"]
        state_df, metrics = pin_table(
            _compress_paths(state_df, metrics["nodes"]), **measures
        )
    return state_df.selectExpr(
        "node", "if(size(waiting) = 0, int(level), NULL) AS level"
    )


def _compress_paths(state_df: DataFrame, nodes: int) -> DataFrame:
    is_short = f"size(waiting) <= {_SHORT_LIST}"
    parents_df = state_df.selectExpr(
        "node AS parent", "level AS base", f"if({is_short}, waiting, NULL) AS further"
    )
    pending_df = state_df.selectExpr(
        "node", "level", f"{is_short} AS may_grow", "inline(waiting)"
    )
    replacements_expr = """if(array_size(further) <= 1 OR (may_grow AND further IS NOT NULL),
        further, array(struct(parent, 0L AS hops)))"""
    # Cap lengths at the node count. Only a walk around a cycle can exceed it, and would eventually overflow.
    compressed_df = (
        pending_df.join(
            with_join_hint(parents_df, nodes * NODE_BYTES), "parent", "left"
        )
        .withColumn("next", F.explode_outer(F.expr(replacements_expr)))
        .selectExpr(
            "node",
            f"least(greatest(level, hops + base), {nodes}) AS level",
            "next.parent",
            f"least(hops + next.hops, {nodes}) AS hops",
        )
    )
    regrouped_df = compressed_df.groupBy("node").agg(
        F.max("level").alias("level"),
        F.expr(
            "sort_array(collect_list(if(parent IS NULL, NULL, struct(parent, hops)))) AS waits"
        ),
    )
    longest_per_parent = "filter(waits, (wait, i) -> NOT wait.parent <=> get(waits, i + 1).parent) AS waiting"
    return regrouped_df.selectExpr("node", "level", longest_per_parent).unionByName(
        state_df.where("size(waiting) = 0")
    )


def find_cycle_nodes(links: DataFrame) -> DataFrame:
    """Return each `node` that is part of a cycle.

    Each node is labeled with its minimum ancestor and descendant, itself included. All nodes in a cycle share both
    labels, so edges whose endpoints differ are dropped. Where both labels are the same node, the remaining edges lie
    on cycles through it. The other edges go into the next iteration if they still lead to a cycle.
    """
    cycle_nodes_df = links.selectExpr("child AS node").limit(0)
    links, metrics = pin_table(_prune_terminal_edges(links), links=F.count("*"))
    while metrics["links"]:
        labels_df = _propagate_min_labels(links)
        matched_edges_df, metrics = pin_table(
            links.join(labels_df.withColumnRenamed("node", "child"), "child").join(
                labels_df.withColumnRenamed("node", "parent"),
                ["parent", "above", "below"],
            ),
            links=F.expr("count_if(above != below)"),
        )
        cycle_nodes_df = cycle_nodes_df.union(
            matched_edges_df.where("above = below").select("child")
        )
        if metrics["links"]:
            remaining_df = matched_edges_df.where("above != below").select(
                "child", "parent"
            )
            unresolved_df = compute_topological_levels(
                remaining_df.union(remaining_df.selectExpr("parent", "NULL"))
            ).where("level IS NULL")
            links, metrics = pin_table(
                remaining_df.join(unresolved_df.selectExpr("node AS parent"), "parent"),
                links=F.count("*"),
            )
    return cycle_nodes_df.distinct()


def _prune_terminal_edges(links: DataFrame) -> DataFrame:
    """Keep only edges that have both a predecessor and a successor edge."""
    with_successor_df = links.join(
        links.selectExpr("child AS parent"), "parent", "left_semi"
    )
    return with_successor_df.join(
        links.selectExpr("parent AS child").distinct(), "child", "left_semi"
    )


def _propagate_min_labels(links: DataFrame) -> DataFrame:
    """Propagate minimum node labels in both directions, ranking by hash to avoid worst-case ID orderings."""
    edges_df = links.selectExpr(
        "stack(2, true, child, parent, false, parent, child) AS (upward, node, source)"
    )
    nodes_df = edges_df.unionByName(
        edges_df.selectExpr("upward", "source AS node", "NULL AS source")
    )
    initial_df = nodes_df.groupBy("upward", "node").agg(
        F.min("source").alias("shortcut")
    )
    state_df, metrics = pin_table(
        initial_df.withColumn("least", F.expr("struct(xxhash64(node) AS rank, node)")),
        changed=F.count("*"),
    )
    while metrics["changed"]:
        sources_df = edges_df.withColumn("role", F.lit("link")).unionByName(
            state_df.selectExpr(
                "upward",
                "node",
                "stack(2, 'self', node, 'shortcut', shortcut) AS (role, source)",
            )
        )
        messages_df = sources_df.join(
            state_df.withColumnRenamed("node", "source"), ["upward", "source"]
        )
        merged_df = messages_df.groupBy("upward", "node").agg(
            F.min("least").alias("least"),
            F.expr("min(if(role = 'shortcut', shortcut, NULL)) AS shortcut"),
            F.expr("min(least) < min(if(role = 'self', least, NULL)) AS changed"),
        )
        state_df, metrics = pin_table(merged_df, changed=F.count_if("changed"))
    return state_df.groupBy("node").agg(
        F.expr("min(if(upward, least.node, NULL)) AS above"),
        F.expr("min(if(upward, NULL, least.node)) AS below"),
    )


def find_descendants(links: DataFrame, origins_df: DataFrame) -> DataFrame:
    """Pair each `origin` with itself and every descendant `node`, with the shortest `distance` in edges."""
    return _traverse_descendants(
        links, origins_df.selectExpr("origin", "origin AS node")
    )


def find_reachable_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the given nodes and all their descendants, with one row per distinct `node`."""
    return _traverse_descendants(
        links, nodes.selectExpr("if(false, node, NULL) AS origin", "node")
    ).select("node")


def _traverse_descendants(links: DataFrame, start_pairs_df: DataFrame) -> DataFrame:
    """Expand (`origin`, `node`) pairs to their descendants until no new pair or shorter path is found.

    Each iteration follows all edges from the current frontier. Edges to single-parent nodes also serve as
    pointer-jumping strides, whose length doubles while they make progress and then resets to one. A node has at
    most one stride, so the state never exceeds the combined size of the edges and the result.
    """
    links = materialize_as_parquet(
        links.selectExpr(
            "parent AS origin", "child AS node", "1L AS distance"
        ).distinct()
    )
    parent_counts_df = links.groupBy("node").agg(
        F.min("origin").alias("origin"), F.count("*").alias("distance")
    )
    initial_strides_df = parent_counts_df.where("distance = 1").select(links.columns)

    def extend_paths(paths_df: DataFrame, edges_df: DataFrame) -> DataFrame:
        # Force a sort-merge join: edges are far larger in memory, so their on-disk size must not trigger a broadcast.
        joined_df = paths_df.join(
            edges_df.toDF("node", "reached", "length").hint("merge"), "node"
        )
        return joined_df.selectExpr(
            "origin", "reached AS node", "distance + length AS distance"
        )

    # Dict order breaks ties between equally short paths: the earlier entry takes precedence.
    candidates = {
        "link": start_pairs_df.withColumn("distance", F.lit(0).cast("long")),
        "next stride": initial_strides_df,
    }
    while True:
        tagged_dfs = (
            paths_df.selectExpr(
                "origin",
                "node",
                f"struct(distance, {priority} AS order, '{path_type}' AS way) AS best",
            )
            for priority, (path_type, paths_df) in enumerate(candidates.items())
        )
        grouped_paths = reduce(DataFrame.union, tagged_dfs).groupBy(
            F.col("best.way") == "next stride", "origin", "node"
        )
        state_df, metrics = pin_table(
            grouped_paths.agg(F.min("best").alias("best")).select(
                "origin", "node", "best.distance", "best.way"
            ),
            fresh=F.expr("count_if(way IN ('stride', 'link'))"),
            by_stride=F.expr("count_if(way = 'stride')"),
        )
        pairs_df = state_df.where("way != 'next stride'")
        if not metrics["fresh"]:
            return pairs_df.selectExpr("origin", "node", "int(distance) AS distance")
        strides_df = state_df.where("way = 'next stride'").drop("way")
        candidates = {
            "known": pairs_df,
            "stride": extend_paths(pairs_df, strides_df),
            "link": extend_paths(pairs_df.where("way != 'known'"), links),
            "next stride": (
                extend_paths(strides_df, strides_df)
                if metrics["by_stride"]
                else initial_strides_df
            ),
        }
