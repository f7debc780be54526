import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.llm import queries
from tablewright.llm.sharding import ShardingConfig, assign_shards, write_shards
from tablewright.sources.tables import create_small_df
from tests.llm.corpus import create_texts_df, with_conflicting_columns
from tests.support import assert_rows_equal, rows_of


def split(rows, limit, prefix=""):
    """Assign (hash, size) rows to shards by recursively splitting oversized buckets on the next hash bit."""
    if (
        sum(size for _, size in rows) <= limit
        or len({row_hash for row_hash, _ in rows}) == 1
    ):
        return [(*row, f"s{prefix}") for row in rows]
    buckets = {
        bit: [row for row in rows if f"{row[0]:062b}"[len(prefix)] == bit]
        for bit in "01"
    }
    return [
        assignment
        for bit, bucket in buckets.items()
        for assignment in split(bucket, limit, prefix + bit)
    ]


@pytest.mark.parametrize("limit", [9000, 10**9])
def test_splits_only_oversized_buckets(odd_docs, odd_rows, limit):
    config = ShardingConfig(limit)
    docs = with_conflicting_columns(
        odd_docs, "shard", "hash", "bytes", "slot", "bucket"
    )
    assignments = rows_of(
        assign_shards(docs, config).select(
            *config.keys(), F.substring_index("shard", "-", 1)
        )
    )
    assert len(assignments) == len(odd_rows)
    assert_rows_equal(assignments, split([row[:2] for row in assignments], limit))


def test_adding_rows_only_extends_shard_prefixes(spark):
    rng = random.Random(7)
    docs = create_texts_df(spark, ["x" * rng.randint(0, 100) for _ in range(1000)])
    snapshots = docs.where("doc_id < 900"), docs
    before, after = (
        dict(rows_of(assign_shards(df, ShardingConfig(3000)).select("doc_id", "shard")))
        for df in snapshots
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert set(before.values()) & set(after.values()) and set(before.values()) != set(
        after.values()
    )


def test_duplicate_rows_fill_overflow_shards(spark, as_if_large):
    rows = [(1, "a" * 10)] * 25 + [(2, "b" * 500)] * 2 + [(3, None)] * 40
    assignments = rows_of(
        assign_shards(
            create_small_df(spark, rows, "doc_id long, text string"),
            ShardingConfig(100),
        )
    )
    row_counts = Counter((doc_id, shard) for doc_id, _, shard in assignments)
    assert len({shard for _, shard in row_counts}) == len(row_counts)
    expected = [(1, 10), (1, 10), (1, 5), (2, 1), (2, 1), (3, 40)]
    assert_rows_equal(
        [(doc_id, count) for (doc_id, _), count in row_counts.items()], expected
    )


def test_writes_one_file_per_shard_and_preserves_all_rows(odd_docs, odd_rows, tmp_path):
    written = write_shards(odd_docs, str(tmp_path / "shards"), ShardingConfig(50_000))
    assert_rows_equal(written.drop("shard"), odd_rows)
    partition_dirs = [path.parent.name for path in tmp_path.glob("shards/*/*.parquet")]
    assert sorted(partition_dirs) == sorted(
        f"shard={name}" for (name,) in rows_of(written.select("shard").distinct())
    )


def test_empty_input_writes_no_shards(no_docs, tmp_path):
    assert (
        rows_of(write_shards(no_docs, str(tmp_path / "shards"), ShardingConfig())) == []
    )


def test_hash_shards_on_sample_data(spark, sample_dir, sample_docs):
    rows = rows_of(queries.hash_shards(spark, sample_dir))
    assert_rows_equal(
        [(row[0], row[2]) for row in rows],
        [(d.doc_id, len((d.text or "").encode())) for d in sample_docs],
    )
    assert all(shard_bytes <= limit for *_, shard_bytes, limit in rows)
