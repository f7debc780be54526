"""Text scoring with a byte-level context-mixing language model. See `bit_mixer` for the underlying math.

Training uses every byte of every text. The model is a table of the corpus's n-gram counts, with no size limit.
N-grams are partitioned by the three bytes before the target byte, which co-locates all data for each context of three
or more bytes, so a single task can count it exactly. The counts for shorter contexts are small enough to broadcast.

Each partition is streamed through an online learner in a seeded order, weighted by count, and the learners'
parameters are averaged. The model is frozen for scoring, so a text's score is independent of the other texts, and
nothing is learned from held-out data. The code lengths of the most frequent n-grams, which are also the hot join
keys, are broadcast. All other n-grams, whether or not they were seen in training, are looked up with a join.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tablewright.llm import bit_mixer
from tablewright.llm.batches import (
    BATCH_BYTES,
    split_batches,
    lengths_to_offsets,
    flatten_utf8,
    map_batches,
    broadcast_worker_state,
    preaggregate_counts,
    with_batch_columns,
)
from tablewright.llm.bit_mixer import CONTEXTS, GRAM_BYTES, HASH_MULTIPLIER, BitCounters
from tablewright.llm.columns import passthrough_columns, named
from tablewright.operators.joins import join_key_aggregates
from tablewright.operators.lineage import pin_table

MAX_BROADCAST_GRAMS = 1_000_000

# Left-padding byte and end-of-text marker. Neither occurs in valid UTF-8.
_BEFORE, _END = 0xFE, 0xFF
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_POSITIONS_AT_ONCE = 1 << 20
# Counters below this order are broadcast. The rest are built per partition.
_PARTITION_ORDER = 3
_GRAM_BATCH_SIZE = 1024
_GRAMS_PER_SHARE = 250_000
# Fixed-point unit for code lengths. Summing integers keeps totals independent of how texts are batched.
_BIT_UNIT = 2.0**-20


@dataclass(frozen=True)
class MixingModel:
    """The (`gram`, `n`) count table, its row count, a getter for low-order counters, and the learned parameters."""

    counts: DataFrame
    distinct_grams: int
    low_orders: Callable[[], list[BitCounters]]
    parameters: bit_mixer.Parameters


def train(docs_df: DataFrame, text: str = "text") -> MixingModel:
    """Train on all texts, lowercasing A-Z and treating null as empty. An empty corpus yields eight bits per byte."""

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_batches = (
            grams
            for batch in split_batches(batches)
            for grams in _iter_gram_batches(_pad_and_concat(batch[0])[0], BATCH_BYTES)
        )
        return preaggregate_counts(
            (np.unique(grams, return_counts=True) for grams in gram_batches), "gram"
        )

    partial_counts_df = map_batches(
        docs_df.select(named(text).alias("text")), count_grams, "gram long, n long"
    )
    non_padding_df = partial_counts_df.where(
        F.shiftright("gram", 8 * (GRAM_BYTES - 1)) != _BEFORE
    )
    counts_df, metrics = pin_table(
        non_padding_df.groupBy("gram").agg(F.sum("n").alias("n")), grams=F.count("*")
    )
    get_low_order_counters = _broadcast_low_order_counters(counts_df)
    return MixingModel(
        counts_df,
        metrics["grams"],
        get_low_order_counters,
        _learn_parameters(counts_df, metrics["grams"], get_low_order_counters),
    )


def score(
    docs_df: DataFrame,
    model: MixingModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
    broadcast_grams: int = MAX_BROADCAST_GRAMS,
) -> DataFrame:
    """Add `score`, the log10 probability of each full text including its end marker, and `bits_per_byte`.

    The end marker counts as a byte, so null and empty texts are scored too. Results do not depend on `broadcast_grams`.
    """
    top_costs_df = _costs(
        model,
        _select_top_grams(model, broadcast_grams),
        min(broadcast_grams, model.distinct_grams),
    )
    get_cost_table = broadcast_worker_state(
        docs_df,
        _to_numpy_arrays(top_costs_df.toArrow(), "cost"),
        lambda arrays: _CodeLengthTable(*arrays),
    )

    def look_up_costs(texts: pa.Array) -> list:
        stream, offsets = _pad_and_concat(texts)
        cumulative_costs = np.zeros_like(offsets)
        rare_offsets = np.zeros_like(offsets)
        rare_grams = []
        batch_start = 0
        for grams in _iter_gram_batches(stream, _POSITIONS_AT_ONCE):
            costs, miss_indices = get_cost_table().costs(grams.view(np.uint64))
            cumulative_costs += lengths_to_offsets(costs)[
                (offsets - batch_start).clip(0, len(grams))
            ]
            rare_offsets += np.searchsorted(miss_indices, offsets - batch_start)
            rare_grams.append(grams[miss_indices])
            batch_start += len(grams)
        lengths = np.diff(offsets) - GRAM_BYTES + 1
        return [
            lengths,
            np.diff(cumulative_costs),
            pa.ListArray.from_arrays(rare_offsets, np.concatenate(rare_grams)),
        ]

    aliases = {
        f"kept_{i}": name
        for i, name in enumerate(
            passthrough_columns(docs_df, keep, ["score", "bits_per_byte"])
        )
    }
    input_df = docs_df.select(*map(named, [*aliases.values(), text])).toDF(
        *aliases, "text"
    )
    looked_up_df = with_batch_columns(
        input_df,
        [F.col("text")],
        look_up_costs,
        "bytes long, units long, rare array<long>",
        [*aliases],
    )
    # Row ids are nondeterministic, but stable once materialized.
    partial_scores_df, metrics = pin_table(
        looked_up_df.withColumn("row_no", F.monotonically_increasing_id()),
        rare=F.expr("coalesce(sum(size(rare)), 0)"),
    )
    rare_df = partial_scores_df.select("row_no", F.explode("rare").alias("gram"))
    rare_costs_df = join_key_aggregates(
        rare_df,
        _costs(model, rare_df.select("gram").distinct(), metrics["rare"]),
        "gram",
    )
    rare_totals_df = rare_costs_df.groupBy("row_no").agg(
        F.sum("cost").alias("rare_units")
    )
    total_bits = F.expr("units + coalesce(rare_units, 0)") * _BIT_UNIT
    return partial_scores_df.join(rare_totals_df, "row_no", "left").select(
        *(F.col(alias).alias(name) for alias, name in aliases.items()),
        (-total_bits * math.log10(2)).alias("score"),
        (total_bits / F.col("bytes")).alias("bits_per_byte"),
    )


class _CodeLengthTable:
    """Lookup table of code lengths for a subset of n-grams, in multiples of `_BIT_UNIT`."""

    def __init__(self, grams: np.ndarray, costs: np.ndarray):
        self._places = pd.Index(grams * HASH_MULTIPLIER)
        self._costs = np.append(costs, 0)

    def costs(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's code length (zero for misses and padding) and the indices of non-padding misses."""
        indices = self._places.get_indexer(grams * HASH_MULTIPLIER)
        misses = np.flatnonzero(indices < 0)
        return (
            self._costs.take(indices),
            misses[grams[misses] >> np.uint64(8 * (GRAM_BYTES - 1)) != _BEFORE],
        )


def _pad_and_concat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate lowercased texts with left padding and end markers. Return the bytes and per-text n-gram offsets."""
    data, offsets = flatten_utf8(texts)
    padding = [_BEFORE] * (GRAM_BYTES - 1)
    separators = padding + [_END, *padding] * len(texts)
    stream = np.insert(
        _LOWER_CASE[data], np.repeat(offsets, GRAM_BYTES)[1:], separators
    )
    return stream, offsets + GRAM_BYTES * np.arange(len(offsets))


def _iter_gram_batches(stream: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Yield the n-gram starting at each position, in batches no larger than `most`."""
    padded = np.append(stream, np.zeros(8 - GRAM_BYTES, np.uint8))
    windows = np.ndarray(len(stream) - GRAM_BYTES + 1, "<i8", padded, strides=1)
    for batch in np.array_split(windows, math.ceil(len(windows) / most)):
        yield batch & ((1 << 8 * GRAM_BYTES) - 1)


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(_GRAM_BATCH_SIZE, len(values), _GRAM_BATCH_SIZE))


def _to_numpy_arrays(
    table: pa.Table, value: str = "n"
) -> tuple[np.ndarray, np.ndarray]:
    return table["gram"].to_numpy().view(np.uint64), table[value].to_numpy()


def _broadcast_low_order_counters(grams: DataFrame) -> Callable[[], list[BitCounters]]:
    """Broadcast the counts of three-byte n-gram suffixes. Their cardinality is bounded regardless of corpus size."""
    suffix = (
        F.col("gram")
        .bitwiseAND(-1 << 8 * (GRAM_BYTES - _PARTITION_ORDER))
        .alias("gram")
    )
    counts = _to_numpy_arrays(
        grams.groupBy(suffix).agg(F.sum("n").alias("n")).toArrow()
    )
    return broadcast_worker_state(
        grams,
        counts,
        lambda arrays: [
            BitCounters(order, *arrays) for order in range(_PARTITION_ORDER)
        ],
    )


def _build_high_order_counters(
    grams: np.ndarray, counts: np.ndarray
) -> list[BitCounters]:
    return [
        BitCounters(order, grams, counts)
        for order in range(_PARTITION_ORDER, len(CONTEXTS))
    ]


def _partition_by_context(grams: DataFrame, rows: int) -> GroupedData:
    """Hash-partition n-grams to co-locate those sharing a high-order context. `rows` is a row count upper bound."""
    context = F.shiftright("gram", 8 * (GRAM_BYTES - 1 - _PARTITION_ORDER)) % (
        1 << 8 * _PARTITION_ORDER
    )
    num_partitions = max(1, math.ceil(rows / _GRAMS_PER_SHARE))
    return grams.withColumn(
        "share", F.pmod(F.xxhash64(context), F.lit(num_partitions))
    ).groupBy("share")


def _select_top_grams(model: MixingModel, limit: int) -> DataFrame:
    """Select the most frequent n-grams, using the lowest count threshold that yields at most `limit` rows.

    A corpus of N bytes has fewer than sqrt(2 N) distinct counts, so the histogram is small enough to collect.
    """
    if model.distinct_grams <= limit:
        return model.counts
    histogram = (
        model.counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    excluded_counts = histogram["n"].to_numpy()[
        histogram["count"].to_numpy().cumsum() > limit
    ]
    return model.counts.where(F.col("n") > int(excluded_counts.max()))


def _costs(model: MixingModel, query_df: DataFrame, most: int) -> DataFrame:
    """Compute the `cost`, in `_BIT_UNIT`, of each `gram` in `query_df`. Expects up to `most` rows, all distinct."""
    get_low_order_counters = model.low_orders
    parameters = model.parameters

    def compute_partition_costs(partition: pa.Table) -> pa.Table:
        grams, counts = _to_numpy_arrays(partition)
        is_query = counts == 0
        counters = get_low_order_counters() + _build_high_order_counters(
            grams[~is_query], counts[~is_query]
        )
        bits = [
            bit_mixer.code_lengths(batch, counters, parameters)
            for batch in _split_into_batches(grams[is_query])
        ]
        costs = np.ceil(np.concatenate(bits) / _BIT_UNIT).astype(np.int64)
        return pa.table({"gram": grams[is_query].view(np.int64), "cost": costs})

    combined_df = model.counts.unionByName(query_df.selectExpr("gram", "0L AS n"))
    return _partition_by_context(combined_df, model.distinct_grams + most).applyInArrow(
        compute_partition_costs, "gram long, cost long"
    )


def _learn_parameters(
    grams: DataFrame, rows: int, get_low_order_counters: Callable[[], list[BitCounters]]
) -> bit_mixer.Parameters:
    """Train one online learner per partition, and average each parameter over the learners that updated it."""

    def train_partition(partition: pa.Table) -> pa.Table:
        grams_and_counts = _to_numpy_arrays(partition.sort_by("turn"))
        learner = bit_mixer.OnlineLearner(
            get_low_order_counters() + _build_high_order_counters(*grams_and_counts)
        )
        for batch, counts in zip(*map(_split_into_batches, grams_and_counts)):
            learner.learn(batch, counts)
        updated_indices = {
            name: np.flatnonzero(curvature)
            for name, curvature in learner.curvature.items()
        }
        return pa.concat_tables(
            pa.table(
                {
                    "name": pa.repeat(name, len(indices)),
                    "place": indices,
                    "value": learner.parameters[name][indices],
                }
            )
            for name, indices in updated_indices.items()
        )

    partitions = _partition_by_context(
        grams.withColumn("turn", F.xxhash64("gram")), rows
    )
    parameters_df = partitions.applyInArrow(
        train_partition, "name string, place long, value float"
    )
    # Cast to decimal so the sum is exact and independent of aggregation order.
    means_df = parameters_df.groupBy("name", "place").agg(
        F.avg(F.col("value").cast("decimal(18, 9)")).cast("double")
    )
    parameters = bit_mixer.initial_parameters()
    for name, index, mean in means_df.collect():
        parameters[name][index] = mean
    return parameters
