"""Jobs that generate data without saving it: full rows, individual column types, keys and relationships.

Each per-type job covers all columns of that type in every valid spec and produces the same values as `generate_table`.
Except for `gen_nulls`, they return values before null injection.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import generators
from tablewright.functions.draws import DEFAULT_SEED
from tablewright.operators.generation import shapes
from tablewright.operators.generation.blocks import (
    expression_cells,
    generate_text_cells,
    text_rows,
)
from tablewright.operators.generation.blueprints import Blueprints, parse_and_bind_rules
from tablewright.operators.generation.cells import (
    cell_draws,
    expand_cell_positions,
    generate_cells,
    pack_rules,
)
from tablewright.operators.generation.lifelike import filter_specs_with_extended_types
from tablewright.operators.generation.pools import Pools
from tablewright.operators.generation.related import related_blueprints
from tablewright.operators.generation.sampling import (
    sample_parent_keys,
    sample_weighted_entries,
    build_weighted_pools,
)
from tablewright.operators.specs.parsing import filter_valid_spec_rules
from tablewright.queries.inputs import (
    load_validated_rules,
    load_value_pools,
    read_spec_texts,
)
from tablewright.sources.tables import read_table

_CELL_KEYS = ("spec_path", "rule.column_name", "row_no")


def generate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate all rows for every valid spec, each as an array of string values."""
    rows_df = text_rows(
        Blueprints.from_files(
            read_spec_texts(spark, data_dir), load_value_pools(spark, data_dir)
        )
    )
    return rows_df.selectExpr(
        "spec_path", "row_no", "size(cells) AS column_count", "cells"
    )


def gen_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate sequential key columns from a start value and a step."""
    return _load_cell_positions(spark, data_dir, "column_type = 'sequence'").select(
        *_CELL_KEYS, _generate_cell(generators.sequence)
    )


def gen_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate uniformly distributed integers and decimals within inclusive bounds."""

    def as_decimal(unscaled_value: Column) -> Column:
        millionths = (unscaled_value * F.expr("1000000 div rule.unit")).cast(
            "decimal(18, 0)"
        )
        return (millionths * F.expr("0.000001")).cast("decimal(18, 6)")

    is_wide = F.col("rule.generator") == "wide_number"
    sampled_value = F.when(
        is_wide, _generate_cell(generators.wide_uniform).cast("bigint")
    ).otherwise(_generate_cell(generators.uniform))
    cells_df = _load_cell_positions(
        spark, data_dir, "column_type IN ('int', 'decimal')"
    )
    return cells_df.select(
        *_CELL_KEYS,
        F.col("rule.scale").alias("places"),
        *_value_and_bound_columns(sampled_value, as_decimal),
    )


def gen_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate uniform dates and timestamps within inclusive bounds. Dates are returned as midnight timestamps."""

    def as_timestamp(epoch_offset: Column) -> Column:
        return generators.timestamp_from_epoch_seconds(
            epoch_offset * F.expr("if(rule.column_type = 'date', 86400, 1)")
        )

    cells_df = _load_cell_positions(
        spark, data_dir, "column_type IN ('date', 'timestamp')"
    )
    return cells_df.select(
        *_CELL_KEYS,
        "rule.column_type",
        *_value_and_bound_columns(_generate_cell(generators.uniform), as_timestamp),
    )


def gen_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate categorical and boolean values by weighted sampling."""
    cells_df = generate_cells(
        _load_packed_rules(spark, data_dir, "column_type = 'choice'"),
        DEFAULT_SEED,
        ["choice"],
    )
    return cells_df.selectExpr(
        *_CELL_KEYS, "rule.span AS total_weight", "full_cell AS cell"
    )


def gen_string_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate strings from a pattern in which `#` is a digit and `?` is an uppercase letter."""
    cells_df = _load_cell_positions(spark, data_dir, "column_type = 'pattern'")
    return cells_df.select(
        *_CELL_KEYS,
        F.col("rule.format").alias("pattern_format"),
        _generate_cell(generators.pattern),
    )


def gen_string_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic identifiers in UUID v4 format."""
    return _load_cell_positions(spark, data_dir, "column_type = 'uuid'").select(
        *_CELL_KEYS, _generate_cell(generators.uuid)
    )


def gen_string_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate placeholder text from a vocabulary."""
    word_count_bounds = (
        F.expr("rule.first AS min_words"),
        F.expr("rule.first + rule.span - 1 AS max_words"),
    )
    return _load_cell_positions(spark, data_dir, "column_type = 'words'").select(
        *_CELL_KEYS, *word_count_bounds, _generate_cell(generators.words)
    )


def gen_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate values for all three random string types: `pattern`, `uuid` and `words`."""
    string_types = ("pattern", "uuid", "words")
    cells_df = generate_cells(
        _load_packed_rules(spark, data_dir, f"column_type IN {string_types}"),
        DEFAULT_SEED,
        string_types,
    )
    return cells_df.selectExpr(*_CELL_KEYS, "rule.column_type", "full_cell AS cell")


def gen_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate lookup columns by sampling uniformly from each value pool's distinct entries."""
    pools = load_value_pools(spark, data_dir)
    cells_df = generate_cells(
        _load_packed_rules(spark, data_dir, "column_type = 'lookup'", pools),
        DEFAULT_SEED,
        (),
        pools,
    )
    return cells_df.selectExpr(
        *_CELL_KEYS, "rule.span AS pool_size", "full_cell AS cell"
    )


def gen_expression_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the specs' SQL expression columns, and return each value with the preceding cells in its row."""
    cells_df = expression_cells(
        Blueprints.from_files(
            read_spec_texts(spark, data_dir), load_value_pools(spark, data_dir)
        )
    )
    return cells_df.select(
        "spec_path", "column_name", "row_no", "sql_text", "inputs", "cell"
    )


def gen_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of nullable, non-expression columns before and after null injection."""
    pools = load_value_pools(spark, data_dir)
    rules_df = _load_packed_rules(
        spark, data_dir, "null_pct > 0 AND column_type != 'expr'", pools
    )
    cells_df = generate_cells(rules_df, DEFAULT_SEED, generators.GENERATORS, pools)
    return cells_df.select(*_CELL_KEYS, "rule.null_pct", "full_cell", "cell")


def gen_realistic_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate data for specs that use the extended (realistic) types, returning one row per cell."""
    specs_df = filter_specs_with_extended_types(read_spec_texts(spark, data_dir))
    return generate_text_cells(
        Blueprints.from_files(
            specs_df, load_value_pools(spark, data_dir), extended=True
        )
    )


def gen_realistic_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate data for all of `lifelike_specs`, including cross-dataset lookups, returning one row per cell."""
    specs_df = read_spec_texts(spark, data_dir, "lifelike_specs")
    pools = load_value_pools(spark, data_dir)
    return generate_text_cells(
        related_blueprints(
            parse_and_bind_rules(specs_df, pools, extended=True), pools, DEFAULT_SEED
        )
    )


def gen_lookup_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one row per enrollment, each with the keys of a uniformly sampled person."""
    people_df = read_table(spark, data_dir, "people").select("person_id", "org_id")
    row_count = read_table(spark, data_dir, "enrollments").count()
    return sample_parent_keys(
        people_df, ["person_id"], row_count, DEFAULT_SEED, "enrollments"
    )


def gen_lookup_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person a name and a town by weighted sampling from the value pools."""
    pool_by_column = {
        "given_name": "persons.given_name",
        "family_name": "persons.family_name",
        "town": "places.town",
    }
    weighted_pools = build_weighted_pools(
        read_table(spark, data_dir, "value_pools"), list(pool_by_column.values())
    )
    people_df = read_table(spark, data_dir, "people").select("person_id")
    return sample_weighted_entries(
        people_df,
        F.col("person_id"),
        weighted_pools,
        pool_by_column,
        DEFAULT_SEED,
        "people",
    )


def gen_unique_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each enrollment a unique pseudorandom code."""
    codes_df = shapes.generate_unique_codes(
        read_table(spark, data_dir, "enrollments"), "enrollment_id", "K-", DEFAULT_SEED
    )
    return codes_df.selectExpr("enrollment_id", "length(code) AS code_length", "code")


def gen_children_per_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a child table whose fan-out follows the distribution of enrollments per person."""
    people_df, enrollments_df = (
        read_table(spark, data_dir, name) for name in ("people", "enrollments")
    )
    return shapes.generate_child_rows(
        shapes.compute_fan_outs(
            people_df, enrollments_df, "person_id", "enrollment_id"
        ),
        DEFAULT_SEED,
    )


def gen_synthetic_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a forest with the same node count per depth as `orgs`, but without its invalid parent references."""
    return shapes.generate_forest(
        shapes.compute_depths(
            read_table(spark, data_dir, "orgs"), "org_id", "parent_id"
        ),
        DEFAULT_SEED,
    )


def _load_packed_rules(
    spark: SparkSession, data_dir: str, condition: str, pools: Pools | None = None
) -> DataFrame:
    rules_df = (
        parse_and_bind_rules(read_spec_texts(spark, data_dir), pools, False)
        if pools
        else load_validated_rules(spark, data_dir)
    )
    return pack_rules(filter_valid_spec_rules(rules_df).where(condition), DEFAULT_SEED)


def _load_cell_positions(
    spark: SparkSession, data_dir: str, condition: str
) -> DataFrame:
    return expand_cell_positions(_load_packed_rules(spark, data_dir, condition))


def _generate_cell(generator: generators.Generator) -> Column:
    return generator(F.col("rule"), cell_draws(DEFAULT_SEED)).alias("cell")


def _value_and_bound_columns(
    sampled_value: Column, convert: Callable[[Column], Column]
) -> list[Column]:
    raw_columns = {
        "low": F.col("rule.first"),
        "high": F.expr("rule.first + rule.span - 1"),
        "cell": sampled_value,
    }
    return [convert(value).alias(name) for name, value in raw_columns.items()]
