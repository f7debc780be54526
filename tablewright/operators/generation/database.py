"""Generate a synthetic copy of related tables at any scale.

Each synthetic row is built from two source rows. The template row supplies its key relationships, which preserves
hierarchy, fan-out and hot keys. The donor row, sampled from rows of the same kind, supplies all its other values, which
preserves cross-column constraints. Names, codes, dates and amounts are then resampled or perturbed. Orphaned foreign
keys are not copied.

When a key has several copies, its references up to the mean count per key are distributed across all of them. The excess
goes to the first copy. Typical keys therefore keep their fan-out, and the hotter a key is, the better its share of
references is preserved.

The result is test data that closely resembles the source. It does not guarantee anonymity.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import finite_or_null, first_match
from tablewright.functions.draws import Draws, Seed
from tablewright.functions.generators import fill_pattern, pattern_token_regex
from tablewright.operators.generation.sampling import (
    WeightedLists,
    build_weighted_pools,
)
from tablewright.operators.generation.shapes import compute_depths
from tablewright.operators.joins import with_join_hint
from tablewright.operators.lineage import materialize_with_metrics
from tablewright.operators.ordering import number_rows
from tablewright.operators.profiling.dictionary import to_format_pattern
from tablewright.operators.spans import expand_rows

MAX_DATE_SHIFT_DAYS = 30
MAX_NOISE_RATIO = 0.05

_ROW_BYTES = 200
_MAX_DECIMAL_PLACES = 12


@dataclass(frozen=True)
class TableLayout:
    """Configuration for synthesizing one table. Keys are integers. Unlisted columns take the donor row's value.

    Attributes:
        key: The primary key column. Synthetic rows are assigned new keys.
        kind: The stratification column. Donors are sampled from rows that match the template on this column.
        parent: A self-referencing foreign key column.
        owner: A foreign key column and the table it references. Each synthetic owner gets as many rows as its
            template has.
        references: Other foreign key columns, mapped to the tables they reference. Those must not have an owner.
        shifted: Date and timestamp columns, all shifted by the same random number of days within a row.
        blurred: Numeric columns, perturbed by a few percent while keeping the source's range and decimal places.
        masked: Code columns, whose digits and uppercase letters are replaced with random ones.
        pooled: Columns sampled by weight from `pool.column`. New names become helper columns for `derived`.
        derived: SQL expressions over the synthetic row, evaluated last.
    """

    name: str
    key: str
    kind: str
    parent: str | None = None
    owner: tuple[str, str] | None = None
    references: Mapping[str, str] = field(default_factory=dict)
    shifted: Sequence[str] = ()
    blurred: Sequence[str] = ()
    masked: Sequence[str] = ()
    pooled: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def links(self) -> dict[str, str]:
        """Map each foreign key column, except the owner column, to the table it references."""
        return {**self.references, **({self.parent: self.name} if self.parent else {})}


def synthesize_tables(
    tables: Mapping[str, DataFrame],
    layouts: Sequence[TableLayout],
    value_pools: DataFrame,
    scale: float,
    seed: Seed,
) -> dict[str, DataFrame]:
    """Generate synthetic tables with about `scale` times the source rows. List each layout after those it references."""
    if scale <= 0:
        raise ValueError("The scale must be above 0")
    ratio = Fraction(scale).limit_denominator(10**6)
    pool_names = [name for layout in layouts for name in layout.pooled.values()]
    weighted_pools = (
        build_weighted_pools(value_pools, pool_names) if pool_names else None
    )
    key_mappings, synthetic_tables = {}, {}
    for layout in layouts:
        table = tables[layout.name]
        source_rows, row_count = _number_source_rows(table, layout, seed)
        templates = _with_copy_counts(source_rows, layout, ratio, key_mappings)
        keys = _with_key_skew(
            templates.selectExpr(f"{layout.key} AS key", "_first", "_copies"),
            tables,
            layouts,
            layout,
        )
        key_mappings[layout.name] = keys.select(
            "key", F.struct("_first", "_copies", "_excess").alias("image")
        )
        rows = _generate_row_keys(
            templates, layout, key_mappings, seed, row_count * scale * _ROW_BYTES
        )
        synthetic_tables[layout.name] = _mask_donor_values(
            _join_donor_rows(rows, source_rows, layout, seed),
            table,
            layout,
            weighted_pools,
            seed,
        )
    return synthetic_tables


def _number_source_rows(
    table: DataFrame, layout: TableLayout, seed: Seed
) -> tuple[DataFrame, int]:
    """Number the source rows in `_no`, ordered by hierarchy depth (parents first), then by kind, then randomly."""
    # The second field only breaks ties between duplicate rows, so that large groups of them can span several tasks.
    random_sort_key = F.struct(
        F.xxhash64(F.lit(seed.value), *table.columns), F.monotonically_increasing_id()
    )
    rows = table.withColumn("_shuffle", random_sort_key)
    if layout.parent:
        rows = rows.join(
            compute_depths(table, layout.key, layout.parent).toDF(layout.key, "_depth"),
            layout.key,
        )
    group_key = (
        F.struct("_depth", layout.kind) if layout.parent else F.struct(layout.kind)
    )
    return number_rows(
        rows.withColumn("_group", group_key), ["_group", "_shuffle"], "_no"
    )


def _with_copy_counts(
    source_rows: DataFrame,
    layout: TableLayout,
    scale: Fraction,
    key_mappings: Mapping[str, DataFrame],
) -> DataFrame:
    """Compute each source row's number of synthetic copies (`_copies`) and the index of its first copy (`_first`)."""

    def build_offset_sql(row_no: str) -> str:
        scaled = f"cast({row_no} AS decimal(19, 0)) * {scale.numerator}"
        return f"({scaled} + {scale.denominator - 1}) div {scale.denominator}"

    copy_count = f"{build_offset_sql('_no + 1')} - {build_offset_sql('_no')}"
    template_columns = [layout.key, "_group", *layout.links]
    if not layout.owner:
        return source_rows.selectExpr(
            *template_columns,
            f"{build_offset_sql('_no')} AS _first",
            f"{copy_count} AS _copies",
        )
    owner_column, owner_table = layout.owner
    return source_rows.join(
        key_mappings[owner_table].toDF(owner_column, "_owner"), owner_column, "left"
    ).selectExpr(
        *template_columns,
        "_owner",
        f"_no * {math.ceil(scale)} AS _first",
        f"coalesce(_owner._copies, {copy_count}) AS _copies",
    )


def _generate_row_keys(
    templates: DataFrame,
    layout: TableLayout,
    key_mappings: Mapping[str, DataFrame],
    seed: Seed,
    size_bytes: float,
) -> DataFrame:
    """Generate the primary and foreign keys of the synthetic rows.

    A foreign key references a copy of its source target, or the preceding synthetic row if the target has no copies.
    """
    for column, target in layout.links.items():
        templates = templates.join(
            key_mappings[target].toDF(column, f"_to_{column}"), column, "left"
        )
    rows = expand_rows(templates, ["_first"], "_copies", "_copy", size_bytes)
    keys = {layout.key: F.expr("_first + _copy + 1")}
    if layout.owner:
        keys[layout.owner[0]] = F.expr("_owner._first + _copy + 1")
    # An owned row samples with its owner's key, so the two share a foreign key whenever their templates do.
    sampling_key = F.coalesce(*reversed(keys.values()))
    for column, target in layout.links.items():
        key_mapping = F.col(f"_to_{column}")
        draws = seed.draws(target, "copy", sampling_key)
        use_first_copy = draws.below(1 << 30, "excess") < key_mapping["_excess"] * (
            1 << 30
        )
        copy_index = (
            F.when(key_mapping["_copies"] == 0, -1)
            .when(use_first_copy, 0)
            .otherwise(draws.below(key_mapping["_copies"]))
        )
        keys[column] = key_mapping["_first"] + copy_index + 1
    return rows.select("_group", *(value.alias(name) for name, value in keys.items()))


def _join_donor_rows(
    rows: DataFrame, source_rows: DataFrame, layout: TableLayout, seed: Seed
) -> DataFrame:
    ranges = source_rows.groupBy("_group").agg(
        F.min("_no").alias("_from"), F.count("*").alias("_size")
    )
    groups, metrics = materialize_with_metrics(
        ranges, size=F.sum(F.octet_length(F.to_json("_group")) + _ROW_BYTES)
    )
    donor_row_no = F.col("_from") + seed.draws(
        layout.name, "donor", F.col(layout.key)
    ).below(F.col("_size"))
    donor_assignments = rows.join(
        with_join_hint(groups, metrics["size"] or 0), "_group"
    ).withColumn("_no", donor_row_no)
    return donor_assignments.join(source_rows.drop(*rows.columns).hint("merge"), "_no")


def _mask_donor_values(
    rows: DataFrame,
    table: DataFrame,
    layout: TableLayout,
    weighted_pools: WeightedLists | None,
    seed: Seed,
) -> DataFrame:
    """Shift, mask, perturb and resample the donor values, then cast the rows to the source table's schema."""

    def get_draws(purpose: str) -> Draws:
        return seed.draws(layout.name, purpose, F.col(layout.key))

    date_shift = F.make_dt_interval(
        (
            get_draws("shift").below(2 * MAX_DATE_SHIFT_DAYS + 1) - MAX_DATE_SHIFT_DAYS
        ).cast("int")
    )
    updates: dict[str, Column] = {
        name: F.col(name).cast("timestamp_ntz") + date_shift for name in layout.shifted
    }
    for name in layout.masked:
        pattern_tokens = F.regexp_extract_all(
            to_format_pattern(F.col(name)), F.lit(pattern_token_regex(seed)), 0
        )
        updates[name] = fill_pattern(pattern_tokens, get_draws(name))
    if layout.blurred:
        column_stats = table.select(
            *(
                _aggregate_range_and_scale(finite_or_null(name))
                for name in layout.blurred
            )
        ).first()
        for name, (min_value, max_value, places) in zip(layout.blurred, column_stats):
            perturbed = F.round(
                finite_or_null(name)
                * (1 + MAX_NOISE_RATIO * (get_draws(name).below(2001) / 1000 - 1)),
                places or 0,
            )
            updates[name] = F.when(
                perturbed.isNotNull(),
                F.least(F.greatest(perturbed, F.lit(min_value)), F.lit(max_value)),
            )
    rows = rows.withColumns(updates)
    for name, pool_name in layout.pooled.items():
        value = (
            F.when(F.col(name).isNotNull(), F.col("_drawn"))
            if name in table.columns
            else F.col("_drawn")
        )
        rows = weighted_pools.draw(
            rows, pool_name, "_drawn", get_draws(name)
        ).withColumn(name, value)
    rows = rows.withColumns({name: F.expr(sql) for name, sql in layout.derived.items()})
    return rows.select(
        *(
            F.col(column.name).cast(column.dataType.simpleString())
            for column in table.schema
        )
    )


def _aggregate_range_and_scale(value: Column) -> Column:
    """Aggregate a numeric column's minimum, maximum and the number of decimal places needed to represent its values."""
    required_places = first_match(
        (F.round(value, places).eqNullSafe(value), places)
        for places in range(_MAX_DECIMAL_PLACES)
    )
    return F.struct(
        F.min(value),
        F.max(value),
        F.max(required_places.otherwise(_MAX_DECIMAL_PLACES)),
    )


def _with_key_skew(
    keys: DataFrame,
    tables: Mapping[str, DataFrame],
    layouts: Sequence[TableLayout],
    target: TableLayout,
) -> DataFrame:
    """Add `_excess`: the fraction of references to each `key` that exceeds the mean count across referenced keys."""
    references = [
        tables[layout.name].select(F.col(column).alias("key"))
        for layout in layouts
        for column, name in layout.references.items()
        if name == target.name
    ]
    if not references:
        return keys.withColumn("_excess", F.lit(0.0))
    reference_counts, metrics = materialize_with_metrics(
        reduce(DataFrame.union, references).dropna().groupBy("key").count(),
        mean=F.avg("count"),
    )
    excess = F.greatest(1 - F.lit(metrics["mean"] or 0.0) / F.col("count"), F.lit(0.0))
    return keys.join(reference_counts, "key", "left").withColumn("_excess", excess)
