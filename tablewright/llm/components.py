"""Connected components of a graph with 64-bit node ids, by iterative contraction.

Each iteration ranks the nodes randomly, and each task finds the local components of a bounded partition of the edges.
Every node is mapped to the lowest-ranked node that any task connected it to, and self-loops are dropped. The expected
node count shrinks by at least a constant factor per iteration, and a node's edges may span any number of partitions.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.lineage import pin_table, materialize_as_parquet

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in the (`a`, `b`) edge list to a `root`, an arbitrary representative of its component."""
    edges_df, metrics = pin_table(edges_df.select("a", "b"), links=F.count("*"))
    roots_df = edges_df.selectExpr("a AS node", "b AS root").limit(0)
    for iteration in count():
        if not metrics["links"]:
            return roots_df
        ranked_df = edges_df.repartition(
            math.ceil(metrics["links"] / links_per_task)
        ).select(
            "a",
            "b",
            *(
                F.xxhash64(F.lit(iteration), endpoint).alias(f"{endpoint}_rank")
                for endpoint in "ab"
            ),
        )
        candidates_df = ranked_df.mapInArrow(
            _propose_roots, "node long, root long, rank long"
        )
        mapping_df = materialize_as_parquet(
            candidates_df.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
        )
        roots_df = (
            materialize_as_parquet(_remap_nodes(roots_df, "root", mapping_df))
            if iteration
            else mapping_df
        )
        contracted_df = _remap_nodes(
            _remap_nodes(edges_df, "a", mapping_df), "b", mapping_df
        ).where("a != b")
        contracted_df = contracted_df.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        edges_df, metrics = pin_table(contracted_df, links=F.count("*"))


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest id in its component, given zero-based ids and edges (`src[i]`, `dst[i]`)."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        crosses_components = parents[src] != parents[dst]
        src = parents[src[crosses_components]]
        dst = parents[dst[crosses_components]]
    return parents


def _propose_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (partition := list(batches)):
        return
    src, dst, src_rank, dst_rank = (
        column.to_numpy() for column in pa.Table.from_batches(partition).columns
    )
    # xxHash64 is a bijection on 64-bit values, so distinct nodes have distinct ranks.
    ranks, first_indices, endpoints = np.unique(
        np.concatenate([src_rank, dst_rank]), return_index=True, return_inverse=True
    )
    nodes = np.concatenate([src, dst])[first_indices]
    labels = label_components(endpoints[: len(src)], endpoints[len(src) :], len(nodes))
    yield pa.record_batch({"node": nodes, "root": nodes[labels], "rank": ranks[labels]})


def _remap_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    lookup_df = mapping_df.select(
        F.col("node").alias(column), F.col("root").alias("target")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, F.coalesce("target", column))
        .select(df.columns)
    )
