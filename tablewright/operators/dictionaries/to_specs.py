"""Derive specs from a data dictionary using fixed rules.

Bounds and category values are copied into the specs, so this is not anonymisation. Correlations between columns
are not preserved.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import evaluate_once
from tablewright.functions.paths import is_safe_name, to_safe_name
from tablewright.functions.text import decimal_units, epoch_days, epoch_seconds

MAX_PATTERN_LENGTH = 32
FLOAT_DECIMAL_PLACES = 2

_MAX_NAME_LENGTH = 200
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_DECIMAL_TYPE = r"r'\Adecimal\((\d{1,2}), ?(\d{1,2})\)\z'"
_PRIMITIVE_TYPE = (
    r"(?:(?:tiny|small|big)?int|float|double|date|timestamp_ntz|string|boolean|binary)"
)
_NESTED_TYPE = rf"array<{_PRIMITIVE_TYPE}>|map<{_PRIMITIVE_TYPE}, ?{_PRIMITIVE_TYPE}>|struct<(?:[a-z_]\w*: ?{_PRIMITIVE_TYPE}(?:, ?(?!>)|(?=>)))+>"


def derive_columns(dictionary: DataFrame, scale: float | Fraction = 1) -> DataFrame:
    """Infer each dictionary column's `spec_type` and parameters, multiplying the row count by `scale`.

    The first matching rule applies: `expr` for an all-null column, `sequence` for a unique, non-null integer,
    `choice` for a column with categories, a uniform range for one with valid bounds, `pattern` for other strings,
    and otherwise `unknown_type`.
    """
    ratio = Fraction(scale).limit_denominator(10**9)
    normalized = dictionary.withColumn("data_type", F.lower("data_type")).selectExpr(
        "* EXCEPT (categories)",
        f"try_cast(regexp_extract(data_type, {_DECIMAL_TYPE}, 1) AS int) AS precision",
        f"try_cast(regexp_extract(data_type, {_DECIMAL_TYPE}, 2) AS int) AS declared_places",
        "sort_array(filter(categories, c -> c.value IS NOT NULL AND c.n > 0)) AS categories",
    )
    spec_type = """CASE
        WHEN null_count = row_count THEN 'expr'
        WHEN range_type = 'int' AND null_count = 0 AND distinct_count = row_count THEN 'sequence'
        WHEN array_size(categories) > 0 THEN 'choice'
        WHEN range_type IS NOT NULL THEN range_type
        WHEN data_type = 'string' AND max_length > 0 THEN 'pattern'
        ELSE 'unknown_type' END"""
    null_pct = f"""CASE WHEN (sign(null_count) * sign(row_count) > 0) IS NOT TRUE THEN 0
        WHEN null_count / row_count >= 1 THEN 100
        ELSE {_rounded_ratio("cast(null_count AS decimal(20, 0)) * 100", "row_count")} END"""
    classified = normalized.withColumn(
        "range_type", F.expr(_infer_range_type())
    ).withColumn("spec_type", evaluate_once(F.expr(spec_type)))
    row_count_numerator = (
        f"cast(greatest(row_count, 0) AS decimal(20, 0)) * {ratio.numerator}"
    )
    return classified.selectExpr(
        "table_name",
        "column_name",
        "ordinal",
        f"{_to_spark_type()} AS data_type",
        f"{_rounded_ratio(row_count_numerator, str(ratio.denominator))} AS num_rows",
        "spec_type",
        f"int({null_pct}) AS null_pct",
        "if(spec_type IN ('sequence', range_type), min_value, NULL) AS low",
        "if(spec_type = range_type, max_value, NULL) AS high",
        f"if(spec_type = 'decimal', coalesce(declared_places, {FLOAT_DECIMAL_PLACES}), NULL) AS places",
        f"if(spec_type = 'pattern', repeat('?', least(max_length, {MAX_PATTERN_LENGTH})), NULL) AS pattern_format",
        "if(spec_type = 'choice', categories, NULL) AS choices",
    )


def assemble_specs(columns: DataFrame, file_format: str = "parquet") -> DataFrame:
    """Build a spec (`spec_path` and `body`) per `table_name`, or set `refusal` if it has an `unknown_type` column.

    Each column records its declared type in `data_type`, which the extended spec language preserves on write.
    """

    def build_bound_sql(name: str) -> str:
        return f"""CASE WHEN spec_type IN ('int', 'decimal') THEN parse_json({name})
            WHEN spec_type IN ('date', 'timestamp') THEN cast({name} AS variant) END"""

    has_boolean_choices = (
        "data_type = 'boolean' AND forall(choices, c -> c.value IN ('true', 'false'))"
    )
    column_json = f"""to_json(struct(
        column_name AS name, spec_type AS type, data_type,
        if(spec_type = 'sequence', bigint(low), NULL) AS start,
        {build_bound_sql("low")} AS min, {build_bound_sql("high")} AS max, places AS scale, pattern_format AS format,
        if({has_boolean_choices},
            transform(choices, c -> parse_json(c.value)), transform(choices, c -> cast(c.value AS variant))) AS values,
        choices.n AS weights,
        if(spec_type = 'expr', concat('CAST(NULL AS ', data_type, ')'), NULL) AS sql,
        nullif(null_pct, 0) AS null_pct), map('ignoreNullFields', 'true'))"""
    tables = columns.groupBy("table_name").agg(
        F.max("num_rows").alias("num_rows"),
        F.expr(
            f"sort_array(collect_list(struct(ordinal, column_name, {column_json} AS json))).json AS columns"
        ),
        F.expr(
            "min(if(spec_type = 'unknown_type', concat('unknown_type: ', column_name), NULL)) AS refusal"
        ),
    )
    body = F.when(F.col("refusal").isNull(), build_spec_body(file_format))
    spec_path = F.concat(to_safe_name("table_name"), F.lit(".json"))
    return tables.select(
        "table_name", spec_path.alias("spec_path"), body.alias("body"), "refusal"
    )


def build_spec_body(file_format: str) -> Column:
    """Build a spec's JSON body from `table_name`, `num_rows` and `columns`, an array of JSON strings."""
    table_name = F.col("table_name")
    safe_name = F.when(
        is_safe_name(table_name) & (F.octet_length(table_name) <= _MAX_NAME_LENGTH),
        table_name,
    ).otherwise(to_safe_name(table_name))
    template = f'{{"name": "%s", "num_rows": %d, "file_format": "{file_format}", "columns": [\n  %s\n]}}\n'
    return F.format_string(
        template, safe_name, "num_rows", F.array_join("columns", ",\n  ")
    )


def _rounded_ratio(dividend: str, divisor: str) -> str:
    """Build SQL that divides two integers of the same sign using exact arithmetic, rounding half up."""
    return f"(2 * {dividend} + {divisor}) div (2 * cast({divisor} AS decimal(20, 0)))"


def _infer_range_type() -> str:
    """Build SQL that infers a column's uniform range type if its string bounds are valid for its type and min <= max."""
    bound_columns = ("min_value", "max_value")

    def bounds_have_scale(scale: str) -> str:
        return " AND ".join(
            rf"{bound} RLIKE r'\A-?(0|[1-9]\d*)(\.\d+)?\z' AND length(split_part({bound}, '.', 2)) = {scale}"
            for bound in bound_columns
        )

    low, high = (decimal_units(bound, "declared_places") for bound in bound_columns)
    integer_range_checks = " ".join(
        f"WHEN '{name}' THEN try_cast(min_value AS {name}) <= try_cast(max_value AS {name})"
        for name in _INTEGER_TYPES
    )
    return f"""CASE
        WHEN CASE data_type {integer_range_checks} END AND {bounds_have_scale("0")} THEN 'int'
        WHEN data_type IN ('float', 'double') AND {bounds_have_scale("4")}
            AND try_cast(min_value AS double) <= try_cast(max_value AS double) THEN 'decimal'
        WHEN precision IS NOT NULL AND {bounds_have_scale("declared_places")} AND {low} <= {high}
            AND length(string(greatest(abs({low}), abs({high})))) <= precision THEN 'decimal'
        WHEN data_type = 'date' AND {epoch_days("min_value")} <= {epoch_days("max_value")} THEN 'date'
        WHEN data_type = 'timestamp' AND {epoch_seconds("min_value")} <= {epoch_seconds("max_value")} THEN 'timestamp'
        END"""


def _to_spark_type() -> str:
    """Build SQL that maps the declared type to a Spark type. Unsupported types fall back to `string`."""
    normalized_type = r"regexp_replace(data_type, r'\btimestamp\b', 'timestamp_ntz')"
    return rf"""CASE
        WHEN precision BETWEEN greatest(declared_places, 1) AND 38 THEN data_type
        WHEN {normalized_type} RLIKE r'\A(?:{_PRIMITIVE_TYPE}|{_NESTED_TYPE})\z' THEN {normalized_type}
        ELSE 'string' END"""
