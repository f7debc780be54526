"""Parse JSON specs into dataset settings and one validated rule per column."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import json_values as js
from tablewright.functions.columns import first_match, evaluate_once
from tablewright.functions.paths import is_safe_name
from tablewright.functions.text import decimal_units, epoch_days, epoch_seconds
from tablewright.sources.formats import FILE_FORMATS, LINE_ENDINGS

# Parameter constraints for each column type. A parameter that is missing or has the wrong JSON type is null.
COLUMN_TYPES = {
    "sequence": "low IS NOT NULL AND step IS NOT NULL",
    "int": "low <= high",
    "decimal": "in_order AND coalesce(low <= high, true)",
    "date": "low <= high",
    "timestamp": "low <= high",
    "choice": "size(values) = size(weights) AND array_min(weights) >= 0 AND array_max(weights) > 0",
    "pattern": "format IS NOT NULL",
    "uuid": "true",
    "words": "low BETWEEN 1 AND high AND size(values) > 0 AND forall(values, w -> w != '' AND NOT contains(w, ' '))",
    "lookup": "pool IS NOT NULL AND pool_column IS NOT NULL",
    "expr": "sql IS NOT NULL",
}

# `low` and `high` are integers: units of 10^-scale, days, seconds, word counts or a sequence's start. `values`
# holds a choice's values, a vocabulary, or the original text of a decimal's bounds. The last three fields are set
# when a lookup is bound.
RULE_FIELDS = (
    "ordinal",
    "column_name",
    "column_type",
    "problem",
    "data_type",
    "null_pct",
    "low",
    "high",
    "step",
    "scale",
    "values",
    "weights",
    "format",
    "pool",
    "pool_column",
    "sql",
    "arguments",
    "hidden",
    "lifelike_type",
    "entry_bytes",
    "entries_digest",
    "parent_path",
)

_SPEC_KEYS = ("name", "num_rows", "file_format", "line_ending", "columns")
_COLUMN_KEYS = (
    "type",
    "null_pct",
    "start",
    "step",
    "min",
    "max",
    "scale",
    "values",
    "weights",
    "format",
    "vocabulary",
    "pool",
    "column",
    "sql",
    "data_type",
    "arguments",
    "hidden",
    "lifelike_type",
)
_NUMBER_LIMIT = 10**11


def normalize_specs(files: DataFrame) -> DataFrame:
    """Replace each file's `body` with the parsed settings and their defaults, or an `error_code` if it is invalid.

    Other columns pass through. `spec_id` uniquely identifies a spec and `draw_key` determines its random values; both
    default to `spec_path`. If `draw_key` is null, the dataset name is used instead.
    """
    with_keys = files.withColumns(
        {
            key: F.col("spec_path")
            for key in {"spec_id", "draw_key"} - set(files.columns)
        }
    )
    parsed = js.with_parsed_json(with_keys, "body", "document")
    with_spec = parsed.withColumn(
        "spec", evaluate_once(F.expr(js.get_fields("document", _SPEC_KEYS)))
    )
    settings = {
        "dataset_name": F.expr(js.or_default(js.as_string, "spec.name", "'dataset'")),
        "num_rows": F.expr(js.or_default(js.as_integer, "spec.num_rows", "1L")),
        "file_format": F.expr(js.or_default(js.as_string, "spec.file_format", "'csv'")),
        "line_ending": F.expr(
            js.or_default(js.as_string, "spec.line_ending", "'unix'")
        ),
        "columns": F.expr(js.or_default(js.as_array, "spec.columns", "array()")),
    }
    checks = {
        "invalid_json": F.col("document").isNotNull(),
        "not_object": F.col("spec").isNotNull(),
        "invalid_name": is_safe_name(F.col("dataset_name")),
        "invalid_num_rows": F.col("num_rows") >= 0,
        "unsupported_format": F.col("file_format").isin(*FILE_FORMATS),
        "invalid_line_ending": F.col("line_ending").isin(*LINE_ENDINGS),
        "invalid_columns": F.col("columns").isNotNull(),
    }
    error_code = first_match(
        (~is_valid.eqNullSafe(True), code) for code, is_valid in checks.items()
    )
    validated = with_spec.withColumns(settings).withColumn(
        "error_code", evaluate_once(error_code)
    )
    return validated.selectExpr(
        *sorted(set(with_keys.columns) - {"body"}),
        *(f"if(error_code IS NULL, {name}, NULL) AS {name}" for name in settings),
        "error_code",
    )


def parse_column_rules(specs: DataFrame, extended: bool = False) -> DataFrame:
    """Explode `columns` into one row per column with `RULE_FIELDS`. A spec without columns keeps one row of nulls.

    Every lookup has `problem` set to `empty_pool` until it is bound to a pool.

    The `extended` spec language, required by derived specs, has no limit on numeric magnitude, allows 38 decimal
    places, accepts any distinct column names and supports the keys `data_type`, `arguments` and `hidden`.
    """
    passthrough_columns = [name for name in specs.columns if name != "columns"]
    normalized_names_sql = (
        "names" if extended else "transform(names, name -> lower(name))"
    )
    with_names = specs.withColumn(
        "names",
        F.expr(f"transform(columns, c -> {js.as_string(js.get_field('c', 'name'))})"),
    )
    has_duplicates = F.expr("size(array_distinct(compared)) < size(compared)")
    exploded = (
        with_names.withColumn("compared", F.expr(normalized_names_sql))
        .withColumn("has_repeats", has_duplicates)
        .selectExpr(
            *passthrough_columns,
            f"""inline_outer(transform(columns, (c, i) -> struct(
            i + 1 AS ordinal,
            names[i] AS column_name,
            {js.as_string(js.get_field("c", "type"))} AS column_type,
            has_repeats AND array_position(compared, compared[i]) <= i AS repeated,
            {js.get_fields("c", _COLUMN_KEYS)} AS given)))""",
        )
    )
    with_parameters = exploded.selectExpr(
        "*",
        *(
            f"{sql} AS `{name}`"
            for name, sql in _parameter_expressions(extended).items()
        ),
    )
    with_bounds = with_parameters.selectExpr(
        "*",
        f"{_bound_sql('min')} AS low",
        f"{_bound_sql('max')} AS high",
        f"{_bounds_ordered_sql('min_text', 'max_text')} AS in_order",
    )
    weights = js.or_default(
        partial(js.array_of, js.as_integer),
        "given.weights",
        "array_repeat(1L, size(values))",
    )
    with_weights = with_bounds.withColumn(
        "weights", F.expr(f"if(column_type = 'choice', {weights}, NULL)")
    )
    derived_columns = {
        "problem": F.expr(_validation_error_sql(extended)),
        "data_type": F.expr(_data_type_sql(extended)),
        "values": F.expr(
            "if(column_type = 'decimal', array(min_text, max_text), values)"
        ),
    }
    # The `inline` generator blocks predicate pushdown, which would repeat the validation in every downstream filter.
    return with_weights.withColumns(derived_columns).selectExpr(
        *passthrough_columns, f"inline(array(struct({', '.join(RULE_FIELDS)})))"
    )


def filter_valid_spec_rules(rules: DataFrame) -> DataFrame:
    """Return the rules of specs that have at least one column and no validation errors in any column."""
    error_count = F.count("problem").over(Window.partitionBy("spec_id"))
    return (
        rules.where("ordinal IS NOT NULL")
        .withColumn("_problems", error_count)
        .where("_problems = 0")
        .drop("_problems")
    )


def _parameter_expressions(extended: bool) -> dict[str, str]:
    def when_type(column_type: str, value_sql: str) -> str:
        return f"if(column_type = '{column_type}', {value_sql}, NULL)"

    booleans = f"cast({js.array_of(js.as_boolean, 'given.values')} AS array<string>)"
    return {
        "null_pct": f"try_cast({js.or_default(js.as_integer, 'given.null_pct', '0')} AS int)",
        "step": when_type("sequence", js.or_default(js.as_integer, "given.step", "1")),
        "scale": f"if(column_type = 'decimal', try_cast({js.or_default(js.as_integer, 'given.scale', '2')} AS int), 0)",
        "min_text": f"if(column_type = 'decimal', {js.as_number_text('given.min')}, {js.as_string('given.min')})",
        "max_text": f"if(column_type = 'decimal', {js.as_number_text('given.max')}, {js.as_string('given.max')})",
        "values": f"""CASE column_type
            WHEN 'choice' THEN coalesce({js.as_strings("given.values")}, {booleans})
            WHEN 'words' THEN {js.as_strings("given.vocabulary")} END""",
        "format": when_type("pattern", js.as_string("given.format")),
        "pool": when_type("lookup", js.as_string("given.pool")),
        "pool_column": when_type("lookup", js.as_string("given.column")),
        "sql": when_type("expr", js.as_string("given.sql")),
        "arguments": (
            js.array_of(js.as_string, "given.arguments")
            if extended
            else "cast(NULL AS array<string>)"
        ),
        "hidden": f"{js.as_boolean('given.hidden')} IS TRUE" if extended else "false",
        "lifelike_type": (
            js.as_string("given.lifelike_type") if extended else "string(NULL)"
        ),
        "entry_bytes": "0D",
        "entries_digest": "bigint(NULL)",
        "parent_path": "string(NULL)",
    }


def _bound_sql(bound: str) -> str:
    return f"""cast(CASE
        WHEN column_type = 'sequence' THEN {js.or_default(js.as_integer, "given.start", "1")}
        WHEN column_type IN ('int', 'words') THEN {js.as_integer(f"given.{bound}")}
        WHEN column_type = 'decimal' AND scale BETWEEN 0 AND 38 THEN {decimal_units(f"{bound}_text", "scale")}
        WHEN column_type = 'date' THEN {epoch_days(f"{bound}_text")}
        WHEN column_type = 'timestamp' THEN {epoch_seconds(f"{bound}_text")} END AS decimal(38, 0))"""


def _bounds_ordered_sql(low: str, high: str) -> str:
    """Build SQL that checks `low <= high` before rounding: as exact decimals if they fit, otherwise as doubles."""
    exact, approximate = (
        f"try_cast({low} AS {t}) <= try_cast({high} AS {t})"
        for t in ("decimal(38, 26)", "double")
    )
    return f"if(column_type = 'decimal', coalesce({exact}, {approximate}), NULL)"


def _validation_error_sql(extended: bool) -> str:
    type_checks = " ".join(
        f"WHEN '{name}' THEN {constraint}" for name, constraint in COLUMN_TYPES.items()
    )
    digit_limit_check = r"RLIKE r'\A-?\d{1,11}(\.|\z)'"
    within_limits = f"""CASE
        WHEN column_type = 'decimal' THEN scale <= 6 AND min_text {digit_limit_check} AND max_text {digit_limit_check}
        WHEN column_type IN ('date', 'timestamp') THEN true
        ELSE greatest(0, abs(low), abs(high), abs(double(step)), array_max(weights)) < {_NUMBER_LIMIT} END"""
    is_valid = f"null_pct BETWEEN 0 AND 100 AND scale BETWEEN 0 AND 38 AND CASE column_type {type_checks} END"
    return f"""CASE
        WHEN ordinal IS NULL THEN NULL
        WHEN column_name IS NULL {"" if extended else "OR column_name = ''"} THEN 'bad_column'
        WHEN repeated THEN 'repeated_name'
        WHEN column_type IS NULL OR column_type NOT IN {tuple(COLUMN_TYPES)} THEN 'unknown_type'
        WHEN ({is_valid} AND {"true" if extended else within_limits}) IS NOT TRUE THEN 'bad_parameter'
        WHEN column_type = 'lookup' THEN 'empty_pool' END"""


def _data_type_sql(extended: bool) -> str:
    """Build SQL that infers a column's data type. Lookup and expression types are resolved later unless declared."""
    inferred_type = f"""CASE
        WHEN column_type IN ('sequence', 'int') THEN 'bigint'
        WHEN column_type = 'decimal' AND greatest(abs(low), abs(high)) < 1e17 AND scale <= 18
            THEN concat('decimal(18,', scale, ')')
        WHEN column_type = 'decimal' THEN if(low IS NULL OR high IS NULL, 'double', concat('decimal(38,', scale, ')'))
        WHEN column_type = 'date' THEN 'date'
        WHEN column_type = 'timestamp' THEN 'timestamp_ntz'
        WHEN column_type = 'choice' AND schema_of_variant(given.values) = 'ARRAY<BOOLEAN>' THEN 'boolean'
        WHEN column_type NOT IN ('lookup', 'expr') THEN 'string' END"""
    return (
        f"coalesce({js.as_string('given.data_type')}, {inferred_type})"
        if extended
        else inferred_type
    )
