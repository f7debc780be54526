"""Near-duplicate detection using SimHash, with exact tile-by-tile comparison of fingerprints.

Distinct fingerprints are grouped into tiles by popcount. Two tiles are compared exhaustively by Hamming distance
(XOR and bit count), unless their popcounts differ by more than the radius.

That alone would be quadratic in the corpus size, so tiles are built within *regions*, buckets of roughly constant size.
Fingerprints within radius r match on at least one of any r + 1 disjoint bit bands. Each region is keyed by a band and
its value, and bands widen as the corpus grows. No match is missed, and the result is independent of the tiling.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablewright.llm.batches import with_batch_columns
from tablewright.llm.columns import named, row_hash, unique_column_name
from tablewright.llm.components import (
    EDGES_PER_TASK,
    connected_components,
    label_components,
)
from tablewright.operators.joins import join_key_aggregates
from tablewright.operators.lineage import pin_table, materialize_as_parquet

# Long texts are processed in chunks that end on word boundaries.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)
_ROW_BATCH_SIZE = 64


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate detection settings. The last three only affect performance."""

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    tile_rows: int = 2048
    region_rows: int = 16384
    links_per_task: int = EDGES_PER_TASK

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.radius < 64:
            raise ValueError(
                "Shingles need a word at least, and the radius must be from 0 to 63"
            )


def with_fingerprints(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a 64-bit `fingerprint`, with each bit set if it is set in more than half of the text's shingle hashes.

    ASCII letters are lowercased. A text shorter than a shingle forms one shingle. Null texts and texts with no words get 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list:
        fingerprints = b"".join(
            _compute_fingerprint(value or b"", config)
            for value in texts.cast(pa.large_binary()).to_pylist()
        )
        return [np.frombuffer(fingerprints, np.int64)]

    return with_batch_columns(
        docs, [named(text)], fingerprint_batch, "fingerprint long", keep
    )


def find_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the minimum id in its connected component of near duplicates.

    Rows with no words form one component. Rows with null ids are matched like any other, but `component_id` is null only
    if all ids in the component are. Duplicate rows are preserved, and other columns are ignored.
    """
    fingerprints = _materialize_fingerprints(
        docs.select(named(id_column).alias("key"), named(text).alias("text")), config
    )
    components = _assign_components(fingerprints, config)
    labels = join_key_aggregates(
        components, _min_key_per_component(components), "root"
    ).select("fingerprint", "least")
    labelled_df = join_key_aggregates(fingerprints, labels, "fingerprint")
    return labelled_df.select(
        F.col("key").alias(id_column),
        "fingerprint",
        F.col("least").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of `find_near_duplicates`.

    The row with the minimum id is kept. Null ids sort last, and ties are broken by row hash.
    """
    row_id = named(id_column)
    sort_key = F.struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        row_hash(docs).alias("content"),
    )
    fingerprints = _materialize_fingerprints(
        docs.select(sort_key.alias("key"), named(text).alias("text")), config
    )
    join_key = unique_column_name(docs, "identity")
    # Deduplicate and join on a string key. Spark would cast a struct key to match the stored one and reshuffle the texts.
    retained_keys = _min_key_per_component(
        _assign_components(fingerprints, config)
    ).select(F.col("least").cast("string").alias(join_key))
    distinct_rows = docs.withColumn(join_key, sort_key.cast("string")).dropDuplicates(
        [join_key]
    )
    return distinct_rows.join(retained_keys, join_key, "left_semi").drop(join_key)


def candidate_tile_pairs(
    fingerprints: DataFrame, num_fingerprints: int, config: SimHashConfig
) -> DataFrame:
    """Group distinct fingerprints into tiles and return the (`left`, `right`) pairs that may contain a match."""
    stride = 64 // (config.radius + 1)
    band_bits = min(
        stride, math.ceil(math.log2(max(1, num_fingerprints / config.region_rows)))
    )
    bands = [
        F.shiftrightunsigned("fingerprint", band * stride).bitwiseAND(
            (1 << band_bits) - 1
        )
        for band in range(config.radius + 1 if band_bits else 1)
    ]
    banded_df = fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.posexplode(F.array(*bands)).alias("field", "value"),
    )
    # Split skewed groups into several tiles, whose pairs are distributed across tasks like any others.
    group_keys = ["field", "value", "ones"]
    tile_counts = banded_df.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / config.tile_rows).alias("tiles")
    )
    tiled_df = join_key_aggregates(banded_df, tile_counts, group_keys).withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    )
    tiles = materialize_as_parquet(
        tiled_df.groupBy(*group_keys, "tile").agg(
            F.collect_list("fingerprint").alias("prints")
        )
    )

    left_tiles = tiles.selectExpr(
        "field",
        "value",
        "struct(ones, tile) AS origin",
        "prints AS left",
        f"explode(sequence(ones, ones + {config.radius})) AS ones",
    )
    pairs = left_tiles.join(tiles, group_keys).where("origin <= struct(ones, tile)")
    return pairs.select("left", F.col("prints").alias("right"))


def _compute_fingerprint(text: bytes, config: SimHashConfig) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, config.shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(config.seed)),
            np.uint64,
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _iter_shingles(
    text: bytes, shingle_size: int
) -> Iterator[Iterator[Sequence[bytes]]]:
    """Yield a text's shingles one chunk at a time to bound memory usage."""
    words, has_shingles = [], False
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= shingle_size:
            yield zip(*(words[offset:] for offset in range(shingle_size)))
            words, has_shingles = words[len(words) - shingle_size + 1 :], True
    if words and not has_shingles:
        yield iter([words])


def _materialize_fingerprints(
    keyed_texts: DataFrame, config: SimHashConfig
) -> DataFrame:
    return materialize_as_parquet(with_fingerprints(keyed_texts, config, keep=["key"]))


def _assign_components(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum `key` and the `root` of its connected component."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                yield _find_spanning_edges(
                    left.values.to_numpy(), right.values.to_numpy(), config.radius
                )

    distinct_df, metrics = pin_table(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")),
        rows=F.count("*"),
    )
    edges = (
        candidate_tile_pairs(distinct_df, metrics["rows"], config)
        .hint("rebalance")
        .mapInArrow(compare_tiles, "a long, b long")
    )
    roots = connected_components(edges, config.links_per_task).withColumnRenamed(
        "node", "fingerprint"
    )
    return distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _min_key_per_component(components: DataFrame) -> DataFrame:
    return components.groupBy("root").agg(F.min("key").alias("least"))


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Compare two tiles exhaustively and return just enough edges to connect all pairs within the Hamming radius."""
    rows = left.view(np.uint64)[:, None]
    columns = right.view(np.uint64)
    match_indices = [
        np.flatnonzero(
            np.bitwise_count(rows[start : start + _ROW_BATCH_SIZE] ^ columns) <= radius
        )
        + start * len(right)
        for start in range(0, len(left), _ROW_BATCH_SIZE)
    ]
    left_indices, right_indices = np.divmod(np.concatenate(match_indices), len(right))
    nodes = np.concatenate([left, right])
    roots = nodes[label_components(left_indices, len(left) + right_indices, len(nodes))]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
