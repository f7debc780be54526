"""Strict JSON parsing and typed accessors for the resulting variants.

The accessors take and return SQL expression strings. Unlike casts, they never coerce types: `"12"` is not an
integer and `12` is not a string. Each returns null on a JSON type mismatch.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import evaluate_once
from tablewright.session import configure_session

_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[-0-9][-+.0-9E]*+|[^-"0-9]++'


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse `input_col` into the variant column `output_col`, which is null unless the input is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in an
    array with a sentinel appended, and is accepted only if the sentinel parses as the second element.
    """
    configure_session(df.sparkSession)
    sentinel = f"xxhash64({input_col})"
    wrapped = evaluate_once(
        F.expr(f"try_parse_json(concat('[', {input_col}, ',', {sentinel}, ']'))")
    )
    value = F.expr(
        f"if(try_variant_get(_sealed, '$[1]', 'bigint') = {sentinel}, variant_get(_sealed, '$[0]'), NULL)"
    )
    return (
        df.withColumn("_sealed", wrapped).withColumn(output_col, value).drop("_sealed")
    )


def get_field(value: str, key: str) -> str:
    return f"try_variant_get({value}, '$.{key}')"


def get_fields(value: str, keys: Iterable[str]) -> str:
    """Extract the given keys from a JSON object as a struct of variants."""
    fields = ", ".join(f"`{key}`: variant" for key in keys)
    return f"try_cast({value} AS struct<{fields}>)"


def is_present(value: str) -> str:
    """Check that a value is neither SQL NULL nor JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def or_default(read: Callable[[str], str], value: str, default: str) -> str:
    """Apply `read` if the value is present, otherwise use `default`. A type mismatch still returns null."""
    return f"if({is_present(value)}, {read(value)}, {default})"


def as_object(value: str) -> str:
    return f"try_cast({value} AS map<string, variant>)"


def as_array(value: str) -> str:
    return f"try_cast({value} AS array<variant>)"


def as_string(value: str) -> str:
    return _cast_if_type(value, "STRING")


def as_boolean(value: str) -> str:
    return _cast_if_type(value, "BOOLEAN")


def as_integer(value: str) -> str:
    """Read a JSON number that has no fraction or exponent and fits in 64 bits."""
    return _cast_if_type(value, "BIGINT")


def as_number_text(value: str) -> str:
    """Read any JSON number as a decimal string without scientific notation."""
    return f"""CASE left(schema_of_variant({value}), 7)
        WHEN 'BIGINT' THEN to_json({value})
        WHEN 'DECIMAL' THEN to_json({value})
        WHEN 'DOUBLE' THEN format_string('%.40f', cast({value} AS double)) END"""


def array_of(read: Callable[[str], str], value: str) -> str:
    """Apply `read` to each array element, returning null if any result is null."""
    return _first_array_without_nulls(
        f"transform({as_array(value)}, element -> {read('element')})"
    )


def as_strings(value: str) -> str:
    """Like `array_of` for strings, but with a single type check per array, which is faster for long word lists."""
    is_string_array = f"schema_of_variant({value}) IN ('ARRAY<STRING>', 'ARRAY<VOID>')"
    return _first_array_without_nulls(
        f"if({is_string_array}, try_cast({value} AS array<string>), NULL)"
    )


def json_equals(left: str, right: str) -> str:
    """Compare two variants as JSON values, ignoring key order, whitespace, escaping and number formatting.

    `to_json` already normalizes all of these except numbers in scientific notation, which serialize as floats.
    """
    tokens = ", ".join(
        f"regexp_extract_all(to_json({operand}), r'{_TOKEN}', 0)"
        for operand in (left, right)
    )
    is_float = r"RLIKE r'E|\.0\z'"
    token_matches = f"a = b OR ((a {is_float} OR b {is_float}) AND try_cast(a AS double) = try_cast(b AS double))"
    all_tokens_match = (
        f"forall(zip_with({tokens}, (a, b) -> {token_matches}), same -> same IS TRUE)"
    )
    return f"(to_json({left}) = to_json({right}) OR {all_tokens_match})"


def _first_array_without_nulls(elements: str) -> str:
    return f"get(filter(array({elements}), found -> forall(found, element -> element IS NOT NULL)), 0)"


def _cast_if_type(value: str, sql_type: str) -> str:
    return f"if(schema_of_variant({value}) = '{sql_type}', cast({value} AS {sql_type}), NULL)"
