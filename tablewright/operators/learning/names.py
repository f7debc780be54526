"""Generate synthetic names from a character-level Markov chain trained on real names.

Each state holds the most recent characters and the number of characters remaining, so generated names follow the
lengths, prefixes, suffixes and character n-grams of the real ones.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.draws import Seed
from tablewright.operators.generation.sampling import create_numbered_rows
from tablewright.operators.joins import join_key_aggregates, with_join_hint
from tablewright.operators.lineage import (
    materialize,
    materialize_with_metrics,
    pin_table,
)
from tablewright.operators.ordering import number_rows

# Chains with up to this many distinct transitions are broadcast. Larger chains are traversed with joins.
BROADCAST_MOVES = 500_000

# Both random walk implementations advance the key with these shifts (Marsaglia's xorshift64), so their output matches.
_SHIFTS = (13, -7, 17)
_CANDIDATES_PER_ROW = 2
_SPARE_CANDIDATES = 2000
_ROW_BYTES = 64


def generate_synthetic_names(
    table: DataFrame, column: str, num_rows: int, seed: Seed, context_length: int = 1
) -> DataFrame:
    """Generate `num_rows` rows of `row_no` and `invented_name`. Names may repeat but never match a source name.

    Each character depends on the previous `context_length` characters. A length of 2 is more realistic but needs a
    few thousand source names. If there are too few source names to produce a new one, `invented_name` is null.
    """
    spark = table.sparkSession
    distinct_df = (
        table.select(F.col(column).alias("name")).where("name != ''").distinct()
    )
    real_names_df, name_metrics = materialize_with_metrics(
        distinct_df, names=F.count("*"), text_bytes=F.sum(F.octet_length("name"))
    )
    row_numbers_df = create_numbered_rows(spark, num_rows, "row_no")
    null_names_df = row_numbers_df.withColumn(
        "invented_name", F.lit(None).cast("string")
    )
    if not name_metrics["names"]:
        return null_names_df
    name_bytes = name_metrics["text_bytes"] // name_metrics["names"] + _ROW_BYTES

    transitions_df = _extract_transitions(real_names_df, context_length)
    counts_df, chain_metrics = materialize_with_metrics(
        transitions_df.groupBy(transitions_df.columns).count(), moves=F.count("*")
    )
    trials_df = create_numbered_rows(
        spark, num_rows * _CANDIDATES_PER_ROW + _SPARE_CANDIDATES, "trial"
    )
    seeded_df = trials_df.withColumn(
        "key", seed.draws("names", column, F.col("trial")).below(1 << 52)
    )
    candidates_df = (
        _random_walk_in_tasks(seeded_df, counts_df)
        if chain_metrics["moves"] <= BROADCAST_MOVES
        else _random_walk_with_joins(seeded_df, transitions_df)
    )
    new_names_df = candidates_df.join(
        with_join_hint(real_names_df, name_metrics["names"] * name_bytes),
        "name",
        "left_anti",
    )
    accepted_df, num_accepted = number_rows(new_names_df, ["trial"], "pick")
    if not num_accepted:
        return null_names_df
    assigned_df = row_numbers_df.withColumn(
        "pick", F.col("row_no") % num_accepted
    ).join(with_join_hint(accepted_df, num_accepted * name_bytes), "pick")
    return assigned_df.selectExpr("row_no", "name AS invented_name")


def _extract_transitions(names_df: DataFrame, context_length: int) -> DataFrame:
    """Return one (`state`, `letter`, `next`) transition per character. The start state is `^` and the end is null."""

    def build_state_expr(position: str) -> str:
        context_chars = ", ".join(
            f"get(letters, {position} - {offset})"
            for offset in range(context_length, 0, -1)
        )
        return f"""CASE {position} WHEN 0 THEN '^' WHEN size(letters) THEN NULL
            ELSE concat_ws(' ', size(letters) - {position}, {context_chars}) END"""

    transitions_expr = f"transform(letters, (letter, i) -> struct({build_state_expr('i')}, letter, {build_state_expr('(i + 1)')}))"
    return names_df.selectExpr("split(name, '') AS letters").selectExpr(
        f"inline({transitions_expr}) AS (state, letter, next)"
    )


def _random_walk_in_tasks(seeded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Generate a `name` for each `trial` from a broadcast chain, vectorizing the walks within each Arrow batch."""
    transitions_pdf = counts_df.orderBy("state", "letter", "next").toArrow().to_pandas()
    state_codes, states = pd.factorize(transitions_pdf["state"])
    totals = np.bincount(state_codes, transitions_pdf["count"]).astype(np.int64)
    broadcast_chain = seeded_df.sparkSession.sparkContext.broadcast(
        (
            states.get_loc("^"),
            np.cumsum(totals) - totals,
            totals,
            np.cumsum(transitions_pdf["count"].to_numpy()),
            transitions_pdf["letter"].to_numpy(),
            states.get_indexer(transitions_pdf["next"]),
        )
    )

    def generate_name_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (
            start_state,
            state_offsets,
            state_totals,
            cumulative_counts,
            letters,
            next_states,
        ) = broadcast_chain.value
        for batch in batches:
            keys = batch["key"].to_numpy().astype(np.uint64)
            names = np.full(len(keys), "", dtype=object)
            active_indices = np.arange(len(keys))
            current_states = np.full(len(keys), start_state)
            while len(active_indices):
                for shift in _SHIFTS:
                    keys ^= (
                        keys << np.uint64(shift)
                        if shift > 0
                        else keys >> np.uint64(-shift)
                    )
                draws = (
                    state_offsets[current_states]
                    + (keys >> np.uint64(1)).astype(np.int64)
                    % state_totals[current_states]
                )
                transition_ids = np.searchsorted(cumulative_counts, draws, side="right")
                names[active_indices] += letters[transition_ids]
                has_next = next_states[transition_ids] >= 0
                active_indices = active_indices[has_next]
                current_states = next_states[transition_ids][has_next]
                keys = keys[has_next]
            yield pa.record_batch(
                [batch["trial"], pa.array(names, pa.string())], names=["trial", "name"]
            )

    return seeded_df.mapInArrow(generate_name_batches, "trial bigint, name string")


def _random_walk_with_joins(
    seeded_df: DataFrame, transitions_df: DataFrame
) -> DataFrame:
    """Generate names by appending one character to every unfinished name per join.

    Transitions are not deduplicated, so sampling rows uniformly weights them by frequency.
    """
    numbered_df, _ = number_rows(transitions_df, transitions_df.columns, "pick")
    ranges_df = numbered_df.groupBy(F.col("state").alias("next")).agg(
        F.min("pick").alias("first"), F.count("*").alias("n")
    )
    chain_df = materialize(
        join_key_aggregates(numbered_df, ranges_df, "next", "left").select(
            "pick", "letter", "first", "n"
        )
    ).hint("merge")
    start_range = ranges_df.where("next = '^'").first()
    active_df = seeded_df.selectExpr(
        "*", "'' AS name", f"{start_range.first} AS first", f"{start_range.n} AS n"
    )
    finished_dfs = []
    while True:
        for shift in _SHIFTS:
            shifted_key = (
                F.shiftleft("key", shift)
                if shift > 0
                else F.shiftrightunsigned("key", -shift)
            )
            active_df = active_df.withColumn(
                "key", F.col("key").bitwiseXOR(shifted_key)
            )
        sampled_df = active_df.selectExpr(
            "trial", "key", "name", "first + shiftrightunsigned(key, 1) % n AS pick"
        )
        extended_df = sampled_df.join(chain_df, "pick").selectExpr(
            "trial", "key", "name || letter AS name", "first", "n"
        )
        state_df, metrics = pin_table(extended_df, unfinished=F.count("n"))
        finished_dfs.append(state_df.where("n IS NULL").select("trial", "name"))
        if not metrics["unfinished"]:
            return reduce(DataFrame.union, finished_dfs)
        active_df = state_df.where("n IS NOT NULL")
