"""Partitioning of a corpus into size-limited shards using extendible hashing.

A bucket holds the rows whose hashes share a bit `prefix`. Only buckets over the byte limit are split on the next
bit. As a result, shards are a seeded shuffle of the corpus, a row's shard can be looked up in the directory by its
hash, and adding rows renames only the shards that have to split.

The directory is a table with one slot per value of the first `depth` bits. The few slots that are still oversized
get their own deeper level, so that one skewed prefix does not repeatedly double the whole directory.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.columns import passthrough_columns, named
from tablewright.operators.joins import with_join_hint
from tablewright.operators.lineage import pin_table, materialize_as_parquet
from tablewright.operators.ordering import with_preceding_aggregates
from tablewright.sources.files import without_wildcards

_HASH_BITS = 62
_BITS_PER_LEVEL = 4
_SLOT_BYTES = 100
_MAX_TASKS = 200_000


@dataclass(frozen=True)
class ShardingConfig:
    """A shard holds at most `max_bytes` of UTF-8 text. Rows are assigned by a seeded hash of their id and text."""

    max_bytes: int = 256 << 20
    seed: int = 42
    id_column: str = "doc_id"
    text: str = "text"

    def __post_init__(self):
        if self.max_bytes < 1:
            raise ValueError("max_bytes must be positive")

    def hash(self) -> Column:
        hashed = F.xxhash64(F.lit(self.seed), named(self.id_column), named(self.text))
        return F.shiftrightunsigned(hashed, 64 - _HASH_BITS)

    def size(self) -> Column:
        return F.coalesce(F.octet_length(named(self.text)), F.lit(0)).cast("long")

    def keys(self) -> list[Column]:
        return [self.hash().alias("hash"), self.size().alias("bytes")]


@dataclass(frozen=True)
class DirectoryLevel:
    """One directory level, mapping each occupied `slot` of `depth` bits to its bucket `prefix` and `overflows` flag."""

    depth: int
    slots: DataFrame
    count: int
    overflowing: int


def build_hash_directory(
    docs: DataFrame, config: ShardingConfig
) -> list[DirectoryLevel]:
    """Split buckets until each fits or holds a single hash. Texts are scanned once; later steps aggregate sizes."""
    row_sizes, metrics = pin_table(docs.select(*config.keys()), bytes=F.sum("bytes"))
    # If bytes are uniformly distributed, first-level slots are at most half full.
    previous_depth = -1
    depth = math.ceil(math.log2(max(1, (metrics["bytes"] or 0) / config.max_bytes))) + 1
    levels = []
    while True:
        slots, metrics = pin_table(
            _slots(row_sizes, previous_depth, depth, config.max_bytes),
            count=F.count("prefix"),
            overflowing=F.count_if("overflows"),
            unsettled=F.count_if(F.isnull("prefix")),
        )
        levels.append(
            DirectoryLevel(
                depth,
                slots.where("prefix IS NOT NULL"),
                metrics["count"],
                metrics["overflowing"],
            )
        )
        if not metrics["unsettled"]:
            return levels
        oversized_slots = with_join_hint(
            slots.where("prefix IS NULL").select("slot"),
            metrics["unsettled"] * _SLOT_BYTES,
        )
        row_sizes = materialize_as_parquet(
            row_sizes.join(
                oversized_slots, _hash_prefix(depth) == F.col("slot"), "left_semi"
            )
        )
        previous_depth = depth
        depth = min(depth + _BITS_PER_LEVEL, _HASH_BITS)


def assign_shards(docs: DataFrame, config: ShardingConfig) -> DataFrame:
    """Add a `shard` column: `s` followed by the bit prefix of the row's bucket.

    A null text counts as zero bytes, and a null id is hashed like any other. A text over the limit gets its own shard.
    Rows with the same id and text share a hash, so splitting cannot separate them. If together they exceed the limit,
    they spill into overflow shards suffixed `-1`, `-2` and so on.
    """
    return _assign_from_directory(docs, config, build_hash_directory(docs, config))


def write_shards(docs: DataFrame, path: str, config: ShardingConfig) -> DataFrame:
    """Write one Parquet file per shard under `<path>/shard=<name>/`, and return the written rows.

    Shards are assigned as in `assign_shards`, with rows sorted by hash. Fails if the path already exists.
    """
    levels = build_hash_directory(docs, config)
    sharded_df = _assign_from_directory(docs, config, levels)
    # Scale the partition count with the shard count, so that each task sorts only a few shards.
    num_partitions = min(max(1, sum(level.count for level in levels)), _MAX_TASKS)
    sorted_df = sharded_df.repartition(num_partitions, "shard").sortWithinPartitions(
        "shard", config.hash()
    )
    sorted_df.write.parquet(path, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(
        without_wildcards(path)
    )


def _assign_from_directory(
    docs: DataFrame, config: ShardingConfig, levels: list[DirectoryLevel]
) -> DataFrame:
    row = F.struct(*map(named, passthrough_columns(docs, None, ["shard"]))).alias("row")
    bucketed_df = docs.select(row, *config.keys(), F.lit(None).alias("bucket"))
    for level in levels:
        slots = level.slots.select(
            "slot", F.struct("prefix", "overflows").alias("found")
        )
        bucketed_df = bucketed_df.join(
            with_join_hint(slots, level.count * _SLOT_BYTES),
            _hash_prefix(level.depth) == F.col("slot"),
            "left",
        )
        bucketed_df = bucketed_df.withColumn(
            "bucket", F.coalesce("bucket", "found")
        ).drop("slot", "found")

    result = bucketed_df.where("NOT bucket.overflows").selectExpr(
        "row.*", "'s' || bucket.prefix AS shard"
    )
    if not any(level.overflowing for level in levels):
        return result
    overflow_df = bucketed_df.where("bucket.overflows").withColumn(
        "copy", F.monotonically_increasing_id()
    )
    ranked_df = with_preceding_aggregates(
        materialize_as_parquet(overflow_df),
        ["hash"],
        ["copy"],
        sums={"earlier": F.lit(1)},
    )
    overflow_index = (
        f"nullif(earlier DIV greatest({config.max_bytes}L DIV bytes, 1), 0)"
    )
    return result.union(
        ranked_df.selectExpr(
            "row.*", f"concat_ws('-', 's' || bucket.prefix, {overflow_index}) AS shard"
        )
    )


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("hash", _HASH_BITS - depth)


def _slots(
    row_sizes: DataFrame, previous_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each slot to the shallowest enclosing bucket that needs no split. `prefix` is null if there is none yet.

    All buckets down to `previous_depth` are known to be oversized.
    """
    sums = [F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")]
    hash_bounds = [F.min("least").alias("least"), F.max("greatest").alias("greatest")]
    slots = row_sizes.select(
        _hash_prefix(depth).alias("slot"), "bytes", F.lit(1).alias("rows"), "hash"
    )
    slots = (
        slots.withColumns({"least": F.col("hash"), "greatest": F.col("hash")})
        .groupBy("slot")
        .agg(*sums, *hash_bounds)
    )
    ancestors = slots.withColumn(
        "depth", F.explode(F.sequence(F.lit(previous_depth + 1), F.lit(depth)))
    )
    ancestors = ancestors.withColumn(
        "prefix", F.expr(f"left(lpad(bin(slot), {depth}, '0'), depth)")
    )
    eligible_buckets = (
        ancestors.groupBy("prefix")
        .agg(*sums, *hash_bounds)
        .where(f"bytes <= {max_bytes}L OR least = greatest")
        .selectExpr(
            "prefix",
            f"struct(prefix, bytes > {max_bytes}L AND rows > 1 AS overflows) AS bucket",
        )
    )
    candidates = ancestors.select("slot", "prefix").join(
        eligible_buckets.hint("rebalance"), "prefix", "left"
    )
    return (
        candidates.groupBy("slot")
        .agg(F.min("bucket").alias("bucket"))
        .select("slot", "bucket.*")
    )
