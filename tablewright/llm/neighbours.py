"""Approximate nearest neighbour search by cosine similarity, using a forest of random-projection trees.

The forest is fitted on a bounded sample and broadcast, and every row is stored with its leaf in each tree. A query
selects leaves to probe using one priority queue shared by all trees, and their rows are scored exactly in blocks of
bounded size. The number of leaves to probe is tuned by running a brute-force search for a sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tablewright.llm.batches import split_batches, with_batch_columns
from tablewright.llm.columns import named
from tablewright.llm.forest import Forest
from tablewright.operators.lineage import pin_table, materialize_as_parquet

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class IndexConfig:
    """The forest is fitted on at most `sample_values` vector components, which also bounds each tree's size.

    `tuning_queries` queries are searched by brute force to find how many leaves to probe for the target `recall`.
    """

    trees: int = 8
    recall: float = 0.97
    sample_values: int = 1 << 21
    tuning_queries: int = 256
    block_rows: int = 8192
    seed: int = 42


@dataclass(frozen=True)
class VectorIndex:
    """A fitted forest and its `count` indexed `rows`, which have the columns `id`, `vector` and `leaves`."""

    rows: DataFrame
    count: int
    dimensions: int
    forest: Broadcast
    settings: IndexConfig


def build_index(
    vectors: DataFrame,
    settings: IndexConfig = IndexConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Index all valid rows. For n valid rows, each leaf holds about 2 * sqrt(n).

    A row is skipped if its id or vector is null, or if the vector is zero, has a null or non-finite component, or
    does not have the most common length. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors, id_column, vector_column)
    dimension_counts = valid_df.groupBy(F.size("vector").alias("dimensions")).count()
    dimensions, count = dimension_counts.orderBy(
        F.desc("count"), "dimensions"
    ).first() or (1, 0)
    valid_df = valid_df.where(F.size("vector") == dimensions)

    sampled_rows = _collect_sample(
        valid_df, count, max(1, settings.sample_values // dimensions), settings.seed
    )
    # Deduplicate the sample so that repeated vectors do not skew the median splits.
    sample = np.unique(_normalize_vectors(sampled_rows["vector"], dimensions), axis=0)
    depth = int(math.log2(max(1, min(math.sqrt(count / 2), len(sample) / 4))))
    forest = Forest.fit(sample, settings.trees, depth, settings.seed)
    broadcast_forest = vectors.sparkSession.sparkContext.broadcast(tuple(forest))

    def assign_leaves(values: pa.Array) -> list:
        leaves = Forest(*broadcast_forest.value).leaves(
            _normalize_vectors(values, dimensions)
        )
        return [pa.FixedSizeListArray.from_arrays(leaves.ravel(), settings.trees)]

    indexed_df = materialize_as_parquet(
        with_batch_columns(
            valid_df, [F.col("vector")], assign_leaves, "leaves array<int>"
        )
    )
    return VectorIndex(indexed_df, count, dimensions, broadcast_forest, settings)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    leaves: int | None = None,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and exact cosine similarity `score`.

    Ties go to the smaller id. The row with the query's own id is excluded. Rows or queries with the same id are
    deduplicated, keeping the best score. Invalid queries return no rows. `leaves` sets the number of leaves to probe;
    by default it is tuned to the index's target recall.
    """
    valid_queries = _filter_valid_queries(index, queries, id_column, vector_column)
    index = _limit_duplicate_vectors(index, k)
    num_probes = leaves or _tune_probe_count(index, valid_queries, k)
    broadcast_forest = index.forest
    dimensions = index.dimensions

    def select_leaves(values: pa.Array) -> list:
        traversals = map(
            Forest(*broadcast_forest.value).nearest_leaves,
            _normalize_vectors(values, dimensions),
        )
        return [[list(islice(traversal, num_probes)) for traversal in traversals]]

    def rank_block(block_queries: pa.Table, block_rows: pa.Table) -> pa.Table:
        return _search_block(block_queries, block_rows, dimensions, k)

    probes = materialize_as_parquet(
        with_batch_columns(
            valid_queries, [F.col("vector")], select_leaves, "leaves array<int>"
        )
    )
    block_counts = _count_blocks_per_leaf(probes, "query", index.settings).join(
        _count_blocks_per_leaf(index.rows, "row", index.settings), "leaf"
    )
    blocks = _group_by_block_pair(probes, block_counts, "query", "row").cogroup(
        _group_by_block_pair(index.rows, block_counts, "row", "query")
    )
    return _select_top_k(blocks.applyInArrow(rank_block, _NEIGHBOURS_SCHEMA), k)


def exact_search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Run the brute-force equivalent of `search` on a seeded sample of at most `tuning_queries` queries."""
    valid_queries = _filter_valid_queries(index, queries, id_column, vector_column)
    sample = _collect_sample(
        valid_queries,
        valid_queries.count(),
        index.settings.tuning_queries,
        index.settings.seed,
    )
    return _brute_force_search(_limit_duplicate_vectors(index, k), sample, k)


def recall(approximate_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are no exact neighbours."""
    pairs = exact_df.join(
        approximate_df.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return pairs.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))
    ).first()[0]


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        named(id_column).cast("long").alias("id"), named(vector_column).alias("vector")
    )
    return df.where(
        "id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )


def _filter_valid_queries(
    index: VectorIndex, queries: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return _filter_valid_vectors(queries, id_column, vector_column).where(
        F.size("vector") == index.dimensions
    )


def _limit_duplicate_vectors(index: VectorIndex, k: int) -> VectorIndex:
    """Keep the k + 1 smallest ids for each distinct vector. Further duplicates cannot be in any query's top k."""
    duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    capped_df = (
        index.rows.withColumn("copy_no", duplicate_rank)
        .where(F.col("copy_no") <= k + 1)
        .drop("copy_no")
    )
    pinned_df, stats = pin_table(capped_df.distinct(), count=F.count("*"))
    return replace(index, rows=pinned_df, **stats)


def _collect_sample(df: DataFrame, row_count: int, limit: int, seed: int) -> pa.Table:
    """Collect at most `limit` of the `row_count` rows, sampled by a hash of their ids."""
    id_hash = F.xxhash64(F.lit(seed), "id")
    return (
        df.where(F.pmod(id_hash, F.lit(max(row_count, 1))) < limit)
        .orderBy(id_hash)
        .limit(limit)
        .toArrow()
    )


def _tune_probe_count(index: VectorIndex, queries: DataFrame, k: int) -> int:
    """Find how many leaves must be probed to reach the target recall on a sample of the queries.

    The sample uses a different seed from `exact_search`, so that evaluation against it remains unbiased.
    """
    sample = _collect_sample(
        queries, queries.count(), index.settings.tuning_queries, index.settings.seed + 1
    )
    ground_truth = F.broadcast(
        _brute_force_search(index, sample, k).selectExpr("query_id", "vec_id AS id")
    )
    neighbour_leaves = dict(
        index.rows.join(ground_truth, "id")
        .groupBy("query_id")
        .agg(F.collect_list("leaves"))
        .collect()
    )
    forest = Forest(*index.forest.value)
    probe_counts = []
    for query_id, query_vector in zip(
        sample["id"].to_pylist(), _normalize_vectors(sample["vector"], index.dimensions)
    ):
        remaining = neighbour_leaves.get(query_id, [])
        for num_probes, leaf in enumerate(forest.nearest_leaves(query_vector), 1):
            probe_counts += [num_probes for leaves in remaining if leaf in leaves]
            if not (
                remaining := [leaves for leaves in remaining if leaf not in leaves]
            ):
                break
    return max(
        index.settings.trees,
        int(np.quantile(probe_counts or [0], index.settings.recall, method="higher")),
    )


def _brute_force_search(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    dimensions = index.dimensions

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield from _search_block(
                queries, pa.table(batch), dimensions, k
            ).to_batches()

    return _select_top_k(
        index.rows.select("id", "vector").mapInArrow(
            search_partition, _NEIGHBOURS_SCHEMA
        ),
        k,
    )


def _count_blocks_per_leaf(
    df: DataFrame, side: str, settings: IndexConfig
) -> DataFrame:
    """Count the blocks needed per `leaf` for one side (queries or indexed rows)."""
    num_blocks = F.ceil(F.count("*") / settings.block_rows).alias(f"{side}_blocks")
    return df.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(num_blocks)


def _group_by_block_pair(
    df: DataFrame, block_counts: DataFrame, side: str, other_side: str
) -> GroupedData:
    """Hash each vector to one block in each of its leaves, and replicate it for every block of the other side.

    `block_counts` has one row per leaf, so the broadcast is bounded by the size of the forest.
    """
    return (
        df.select("id", "vector", F.explode("leaves").alias("leaf"))
        .join(F.broadcast(block_counts), "leaf")
        .selectExpr(
            "id",
            "vector",
            "leaf",
            f"pmod(xxhash64(id), {side}_blocks) AS {side}_block",
            f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
        )
        .groupBy("leaf", "query_block", "row_block")
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate the candidates and keep each query's top `k`. Each block contributes its own top `k`, plus ties."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    deduplicated_df = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked_df = deduplicated_df.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.where(F.col("rank") <= k)


def _search_block(
    queries: pa.Table, rows: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Find each query's `k` nearest neighbours within one block.

    Candidates are selected with a matrix product. Its rounding depends on the block's shape, so the returned scores
    are recomputed pairwise, which gives a pair the same score in every block.
    """
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    (query_vectors, query_norms), (row_vectors, row_norms) = (
        _scale_vectors(side["vector"], dimensions) for side in (queries, rows)
    )
    # Over-fetch to allow for duplicate ids, which take up candidate slots but count only once.
    num_candidates = min(len(rows), k + len(rows) - len(np.unique(row_ids)))
    results = [(query_ids[:0], row_ids[:0], np.empty(0))]
    for batch_start in range(
        0, len(queries) if num_candidates else 0, _QUERY_BATCH_SIZE
    ):
        batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
        approx_scores = (
            query_vectors[batch]
            @ row_vectors.T
            / np.outer(query_norms[batch], row_norms)
        )
        approx_scores[query_ids[batch, None] == row_ids] = -np.inf
        threshold = np.partition(approx_scores, -num_candidates, axis=1)[
            :, -num_candidates, None
        ]
        query_idx, row_idx = np.nonzero(approx_scores > threshold - _ROUNDING_TOLERANCE)
        query_idx += batch_start
        scores = (query_vectors[query_idx] * row_vectors[row_idx]).sum(axis=1) / (
            query_norms[query_idx] * row_norms[row_idx]
        )
        results.append((query_ids[query_idx], row_ids[row_idx], scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )


def _scale_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled float64 vectors and their norms. Power-of-two scaling avoids overflow and preserves cosines."""
    values = (
        pc.list_flatten(vectors).cast(pa.float64()).to_numpy().reshape(-1, dimensions)
    )
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values, np.sqrt((values * values).sum(axis=1))


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    values, norms = _scale_vectors(vectors, dimensions)
    return (values / norms[:, None]).astype(np.float32)
