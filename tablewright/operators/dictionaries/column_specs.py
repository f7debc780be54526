"""Spec generation for data dictionary columns, based on their semantic types, declared types and constraints."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import nested_literal, first_match, evaluate_once
from tablewright.functions.paths import to_safe_name
from tablewright.operators.dictionaries.keys import TABLE_KEY, plan_keys
from tablewright.operators.dictionaries.meanings import (
    SEMANTIC_TYPES,
    infer_semantic_types,
)
from tablewright.operators.dictionaries.to_specs import build_spec_body
from tablewright.operators.generation.formulas import ARGUMENT_PREFIX
from tablewright.operators.generation.word_lists import FILLER_WORDS

OPTIONAL_NULL_PCT = 10

_HELPER_COLUMN = f"{ARGUMENT_PREFIX}1"
_TRAITS_SCHEMA = "rule string, low decimal(38, 18), high decimal(38, 18), places int, longest int, numbered string"

# SQL templates for the n-th value of a key, by key kind.
_NTH_VALUE_TEMPLATES = {
    "whole": "{n}",
    "fraction": "{n} * {unit}",
    "flag": "{n} = 1",
    "day": "date_from_unix_date(int(18261 + {n}))",
    "moment": "make_timestamp_ntz(2020, 1, 1, 0, 0, 0) + cast({n} AS INTERVAL MINUTE)",
    "uuid": "regexp_replace(md5(concat('{salt}', {n})), '(.{8})(.{4}).(...).(...)', '$1-$2-4$3-8$4-')",
    "text": "lpad(conv({n}, 10, 36), {width}, '0')",
}


def build_column_specs(columns: DataFrame, num_rows: int) -> DataFrame:
    """Add `meaning` (semantic type), `column_json` (spec) and `refusal` (rejection reason) to `read_any_layout` output.

    For a column derived from a hidden helper column, `column_json` contains both specs, separated by a comma.
    """
    traits = {
        semantic_type.name: {
            "rule": json.dumps(semantic_type.column),
            "places": semantic_type.column.get("scale", 2),
            "longest": semantic_type.longest,
            "numbered": semantic_type.numbered,
        }
        | (
            {"low": semantic_type.column["min"], "high": semantic_type.column["max"]}
            if "fraction" in semantic_type.families
            else {}
        )
        for semantic_type in SEMANTIC_TYPES
    }
    planned_df = plan_keys(infer_semantic_types(columns), num_rows).withColumn(
        "_traits", nested_literal(traits, f"map<string, struct<{_TRAITS_SCHEMA}>>")
    )
    traits_df = planned_df.selectExpr(
        "*", "_traits[meaning] AS own", "_traits[key.meaning] AS of_key"
    )
    rules_df = traits_df.withColumn(
        "design", evaluate_once(_choose_generation_rule(num_rows))
    )
    return rules_df.select(
        *columns.columns, "meaning", _column_json().alias("column_json"), "refusal"
    )


def assemble_specs(
    columns: DataFrame, num_rows: int, file_format: str = "csv"
) -> DataFrame:
    """Build one spec (`spec_path` and `body`) per document and table, or return the rejection reason in `refusal`.

    Each document maps to a directory.
    """
    tables = columns.groupBy(*TABLE_KEY, "refusal").agg(
        F.expr(
            "sort_array(collect_list(struct(position, column_json))).column_json AS columns"
        )
    )
    return tables.withColumn("num_rows", F.lit(num_rows)).select(
        *TABLE_KEY,
        F.format_string(
            "%s/%s.json", to_safe_name("doc_path"), to_safe_name("table_name")
        ).alias("spec_path"),
        F.when(F.col("refusal").isNull(), build_spec_body(file_format)).alias("body"),
        "refusal",
    )


def _choose_generation_rule(num_rows: int) -> Column:
    """Choose the generation `rule` for a column, or for its helper column when `sql` is set."""

    def case(
        condition: str, rule: str, sql: Column | None = None
    ) -> tuple[Column, Column]:
        return F.expr(condition), F.struct(
            F.expr(rule).alias("rule"), F.lit(sql).cast("string").alias("sql")
        )

    sequence_rule = "to_json(struct('sequence' AS type))"
    random_int_rule = (
        "to_json(struct('int' AS type, 1 AS min, greatest(capacity, 1) AS max))"
    )
    is_boolean = (
        "key.kind = 'flag' AND forall(key.values, value -> value IN ('true', 'false'))"
    )
    choice_rule = f"""to_json(struct('choice' AS type,
        transform(key.values, value -> if({is_boolean}, parse_json(value), cast(value AS variant))) AS values))"""
    is_narrow = f"most < if(meaning = 'serial_number', {num_rows}L, 10000)"
    max_words = f"(length + 1) DIV {max(map(len, FILLER_WORDS)) + 1}"
    short_text_rule = f"to_json(struct('words' AS type, 1 AS min, {max_words} AS max, array{tuple(FILLER_WORDS)} AS vocabulary))"
    cases = [
        case("stride > 0", sequence_rule, _sequential_value_sql(num_rows)),
        case(
            "is_reference",
            random_int_rule,
            _nth_value_sql(F.lit(_HELPER_COLUMN), num_rows),
        ),
        case("key.values IS NOT NULL", choice_rule),
        case(f"family = 'fraction' OR {is_narrow}", _uniform_range_sql()),
        case(
            f"meaning = 'free_text' AND own.longest > length AND {max_words} > 0",
            short_text_rule,
        ),
        case(
            "own.longest > length",
            "own.rule",
            F.format_string(f"rtrim(left({_HELPER_COLUMN}, %d))", "length"),
        ),
        case("true", "own.rule"),
    ]
    return first_match(cases)


def _sequential_value_sql(num_rows: int) -> Column:
    """Build SQL that enumerates a key group's values from the 1-based row number."""
    value_index = f"""if(stride = 1 AND capacity = {num_rows}L, '{_HELPER_COLUMN}',
        format_string('(({_HELPER_COLUMN} - 1) DIV %d %% %d + 1)', stride, greatest(capacity, 1)))"""
    null_after_last_row = f"if(last_row IS NULL, '%s', format_string('if({_HELPER_COLUMN} > %d, NULL, %%s)', last_row))"
    return F.printf(
        F.expr(null_after_last_row), _nth_value_sql(F.expr(value_index), num_rows)
    )


def _uniform_range_sql() -> str:
    """Build SQL for a uniform numeric rule over the semantic type's range, clamped to fit the declared type."""
    scale = "if(family = 'whole', 0, coalesce(places, own.places))"
    type_max = f"try_cast(concat(most, 'E-', {scale}) AS decimal(38, 18))"
    lower_bound = (
        f"if(own.low >= {type_max}, 0, greatest(coalesce(own.low, 0), -{type_max}))"
    )
    upper_bound = f"least(coalesce(own.high, 1000), {type_max})"
    return f"""to_json(struct(if(family = 'whole', 'int', 'decimal') AS type,
        cast({lower_bound} AS variant) AS min, cast({upper_bound} AS variant) AS max,
        if(family = 'whole', NULL, {scale}) AS scale))"""


def _nth_value_sql(value_index: Column, num_rows: int) -> Column:
    """Build SQL for the value at `value_index` in a column's key group."""
    num_digits = len(str(num_rows))
    literals = r"transform(key.values, v -> concat('\'', regexp_replace(v, r'[\\\x27]', r'\\$0'), '\''))"
    enum_lookup = F.format_string(
        "element_at(array(%s), int(%s))",
        F.expr(f"array_join({literals}, ', ')"),
        value_index,
    )
    fixed_text = (
        r"array_join(regexp_extract_all(of_key.numbered, r'\x27([^\x27]*)\x27'), '')"
    )
    fits_max_length = f"(length({fixed_text}) + {num_digits} > key.length) IS NOT TRUE"
    template = F.coalesce(
        F.expr(f"if(key.kind = 'text' AND {fits_max_length}, of_key.numbered, NULL)"),
        nested_literal(_NTH_VALUE_TEMPLATES, "map<string, string>")[F.col("key.kind")],
    )
    substitutions = {
        "{n}": value_index,
        "{salt}": F.col("key.salt"),
        "{unit}": F.expr("concat('1E-', coalesce(key.places, 2), 'BD')"),
        "{width}": F.expr(f"string(least(key.length, {max(8, num_digits)}))"),
    }
    for placeholder, value in substitutions.items():
        template = F.replace(template, F.lit(placeholder), value)
    return F.when(F.col("key.values").isNotNull(), enum_lookup).otherwise(template)


def _column_json() -> Column:
    def merge_json(fields: str, rule: str) -> str:
        return f"concat(regexp_replace(to_json(struct({fields})), r'}}\\z', ','), substr({rule}, 2))"

    is_key = "stride IS NOT NULL OR (NOT is_reference AND meaning IN ('serial_number', 'identifier'))"
    stored_type = "if(family = 'fraction' AND places IS NULL, 'double', NULL)"
    null_pct = f"if(is_required OR {is_key}, NULL, {OPTIONAL_NULL_PCT})"
    base_fields = (
        f"column_name AS name, {null_pct} AS null_pct, {stored_type} AS data_type"
    )
    helper_name = "column_name || '/source'"
    derived_spec = f"to_json(struct({base_fields}, 'expr' AS type, design.sql, array({helper_name}) AS arguments))"
    return F.expr(
        f"""if(design.sql IS NULL OR design.sql = '{_HELPER_COLUMN}', {merge_json(base_fields, "design.rule")},
        concat({merge_json(f"{helper_name} AS name, true AS hidden", "design.rule")}, ', ', {derived_spec}))"""
    )
