"""Mixing sources to target weights, where a document may belong to several sources.

Documents are aggregated by *pattern*, the set of sources they belong to. A minimum-cost flow allocates each pattern's
tokens to its sources. A pattern's documents are then ordered by a seeded hash and repeated over multiple passes, and
each source is assigned a consecutive range of that sequence. Only the range boundaries are stored, as hash
thresholds, so each document's copy count can be computed independently. Text columns are never shuffled.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablewright.llm import flow
from tablewright.llm.columns import passthrough_columns, named, unique_column_name
from tablewright.operators.lineage import materialize_as_parquet
from tablewright.operators.ordering import with_preceding_aggregates
from tablewright.sources.tables import create_small_df

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `weights` maps sources to weights, or is a function that builds that mapping from the sources, sorted by code point
    with null last. A source without a weight is allocated nothing. The mix is `budget` times the size of the corpus,
    and contains each document at most `max_repeats` times. The allocation is planned on the driver, so a corpus with
    more than `max_patterns` distinct source sets is rejected.
    """

    weights: Weights | Callable[[list[str | None]], Weights]
    budget: float = 1.0
    max_repeats: int = 2
    seed: int = 42
    max_patterns: int = 200_000

    def __post_init__(self):
        if self.budget < 0 or self.max_repeats < 1:
            raise ValueError(
                "The budget must not be negative, and max_repeats must be 1 or more"
            )


def cycle_weights(*weights: float) -> Callable[[list[str | None]], Weights]:
    """Return a function that assigns these weights to sources round-robin."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def allocate_copies(
    docs: DataFrame,
    config: MixConfig,
    size: Column,
    source_column: str = "source",
    id_column: str = "doc_id",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each document's `size`, its per-source `shares` and its total number of `copies` in the mix.

    `source_column` holds one name or an array of names. Null and empty arrays map to a separate null source. `shares`
    has one struct per source of the document: the `source`, its `source_size` and `target`, and the allocated `copies`.

    Targets are proportional to the weights, capped at `max_repeats` times a source's size. Documents are never split,
    so each range boundary is off by at most half a document. Rows with the same id, size and sources count as one
    document for that bound. A null or negative size is treated as 0. Overlapping sources may miss their targets when
    they compete for too few documents.
    """
    size = F.greatest(size.cast("long"), F.lit(0))
    passthrough = F.struct(
        *map(named, passthrough_columns(docs, keep, ["size", "shares", "copies"]))
    )
    keyed_df = docs.select(
        passthrough, _source_set(docs, source_column), named(id_column), size
    ).toDF("row", "pattern", "id", "size")
    keyed_df = keyed_df.withColumn("draw", F.xxhash64(F.lit(config.seed), "id", "size"))

    # Up to each boundary, a document appears once per full pass, plus once more if its hash is below the threshold.
    cumulative_copies_sql = (
        "transform(ends, end -> end.passes + int(end.cut IS NULL OR draw < end.cut))"
    )
    shares_sql = """transform(ends, (end, i) -> struct(
        end.source, end.source_size, end.target, reached[i] - coalesce(get(reached, i - 1), 0) AS copies))"""
    return (
        keyed_df.join(
            F.broadcast(
                _build_source_boundaries(
                    keyed_df.select("pattern", "draw", "size"), config
                )
            ),
            "pattern",
        )
        .withColumn("reached", F.expr(cumulative_copies_sql))
        .selectExpr(
            "row.*",
            "size",
            f"{shares_sql} AS shares",
            "element_at(reached, -1) AS copies",
        )
    )


def mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column,
    source_column: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the mixed corpus: each input row, unchanged, once per copy assigned by `allocate_copies`."""
    row_column = unique_column_name(docs, "row")
    packed_df = docs.withColumn(row_column, F.struct(*map(named, docs.columns)))
    allocated_df = allocate_copies(
        packed_df, config, size, source_column, id_column, keep=[row_column]
    )
    return allocated_df.select(
        row_column, F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select(f"{row_column}.*")


def _source_set(docs: DataFrame, source_column: str) -> Column:
    if not isinstance(docs.schema[source_column].dataType, ArrayType):
        return F.array(named(source_column).cast("string"))
    sources = F.array_sort(F.array_distinct(named(source_column).cast("array<string>")))
    return F.when(F.array_size(sources) > 0, sources).otherwise(
        F.array(F.lit(None).cast("string"))
    )


def _build_source_boundaries(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each `pattern`'s range boundaries as `ends`: the full `passes` and the exclusive hash threshold `cut`."""
    sizes_df = materialize_as_parquet(
        keyed_df.groupBy("pattern", "draw").agg(F.sum("size").alias("size"))
    )
    totals = (
        sizes_df.groupBy("pattern").sum("size").limit(config.max_patterns + 1).collect()
    )
    if len(totals) > config.max_patterns:
        raise ValueError(
            f"The documents have more than {config.max_patterns} distinct sets of sources"
        )
    schema = "pattern array<string>, turn int, source string, source_size long, target double, passes int, rest long"
    ranges_df = create_small_df(
        keyed_df.sparkSession,
        _plan_allocation({tuple(sources): size for sources, size in totals}, config),
        schema,
    )

    excluded_hash = F.when(F.expr("2 * start + size >= 2 * rest"), F.col("draw"))
    thresholds_df = (
        with_preceding_aggregates(
            sizes_df, ["pattern"], ["draw"], sums={"start": F.col("size")}
        )
        .join(F.broadcast(ranges_df), "pattern")
        .groupBy(*ranges_df.columns)
        .agg(F.min(excluded_hash).alias("cut"))
    )
    boundary = F.struct("turn", "source", "source_size", "target", "passes", "cut")
    return thresholds_df.groupBy("pattern").agg(
        F.array_sort(F.collect_list(boundary)).alias("ends")
    )


def _plan_allocation(
    sizes: Mapping[flow.SourceSet, int], config: MixConfig
) -> list[tuple]:
    """Allocate each pattern's tokens to the source targets, and return each range's end as full passes and a remainder."""

    def nulls_last_key(source: str | None) -> tuple[bool, str]:
        return source is None, source or ""

    sizes = {
        pattern: sizes[pattern]
        for pattern in sorted(
            sizes, key=lambda pattern: [*map(nulls_last_key, pattern)]
        )
    }
    source_sizes = Counter()
    for pattern, size in sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    weights = (
        config.weights(sorted(source_sizes, key=nulls_last_key))
        if callable(config.weights)
        else config.weights
    )
    caps = {source: config.max_repeats * size for source, size in source_sizes.items()}
    targets = flow.allocate_capped_shares(
        config.budget * sum(sizes.values()), weights, caps
    )
    allocations = flow.route_tokens(
        sizes,
        {source: round(target) for source, target in targets.items()},
        config.max_repeats,
    )
    return [
        (
            list(pattern),
            position,
            source,
            source_sizes[source],
            float(targets[source]),
            *divmod(end, sizes[pattern] or 1),
        )
        for pattern, tokens_by_source in allocations.items()
        for position, (source, end) in enumerate(
            zip(tokens_by_source, accumulate(tokens_by_source.values()))
        )
    ]
