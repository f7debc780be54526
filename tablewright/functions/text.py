"""Serialize values to canonical text and parse them back.

Integers are plain digits, decimals keep their full scale, floats are rounded half up to four places, dates are
`YYYY-MM-DD`, timestamps are `YYYY-MM-DD HH:MM:SS`, booleans are `true` or `false`, binary values are hex
and nested values are JSON. None of these formats depends on the session time zone.

These helpers take and return SQL expression strings, so they also compose with SQL defined in specs.
"""

import json
import re
from functools import lru_cache

from pyspark.errors import PySparkException
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

FLOATS = (FloatType, DoubleType)
INTEGERS = (ByteType, ShortType, IntegerType, LongType)
NESTED = (ArrayType, MapType, StructType, VariantType)
TIMESTAMPS = (TimestampType, TimestampNTZType)

# Matches the names of types whose canonical text is already valid JSON.
JSON_UNQUOTED_TYPE_PATTERN = (
    "^((tiny|small|big)?int$|decimal|float|double|boolean|array|map|struct)"
)

# Characters that require a CSV field to be quoted.
CSV_NEEDS_QUOTING_PATTERN = r'[",\r\n]'

# Characters that must be escaped in a JSON string.
JSON_NEEDS_ESCAPING_PATTERN = r'["\\\x00-\x1f]'

TYPE_MISMATCH_MESSAGE = "a value does not fit the type of its column"

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_SCALAR_TYPES = (
    *INTEGERS,
    *FLOATS,
    *TIMESTAMPS,
    DecimalType,
    DateType,
    BooleanType,
    BinaryType,
)
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def type_sql(data_type: DataType) -> str:
    """Return the DDL string for a type. Unlike `simpleString`, this quotes struct field names."""
    if not isinstance(data_type, NESTED):
        return data_type.simpleString()
    return (
        StructType([StructField("x", data_type)])
        .toNullable()
        .toDDL()
        .removeprefix("x ")
    )


def to_text(value: str, data_type: DataType) -> str:
    """Serialize a value to canonical text."""
    if isinstance(data_type, FLOATS):
        rounded = f"try_cast(try_cast({value} AS decimal(38, 4)) AS string)"
        return f"if({value} IS NULL, NULL, coalesce({rounded}, format_string('%.4f', {value})))"
    if isinstance(data_type, TIMESTAMPS):
        return f"substring_index(cast({value} AS string), '.', 1)"
    return to_exact_text(value, data_type)


def to_exact_text(value: str, data_type: DataType) -> str:
    """Like `to_text`, but floats and timestamps keep full precision."""
    if isinstance(data_type, NESTED):
        return f"to_json({value})"
    if isinstance(data_type, BinaryType):
        return f"hex({value})"
    return f"try_cast({value} AS string)"


def from_text(text: str, data_type: DataType, cast: str = "cast") -> str:
    """Parse canonical text as the given type. Integer types truncate any fractional part.

    With `cast="try_cast"`, invalid input returns null. Nested types always return null for invalid input.
    """
    if isinstance(data_type, NESTED):
        return _from_json(text, type_sql(data_type))
    if isinstance(data_type, BinaryType):
        return f"unhex({text})"
    if isinstance(data_type, INTEGERS):
        text = f"substring_index({text}, '.', 1)"
    return f"{cast}({text} AS {data_type.simpleString()})"


@lru_cache(maxsize=1024)
def storable_type(name: str) -> DataType | None:
    """Parse a DDL type, returning None unless it is serializable as text and supported by every file format."""

    def is_storable(data_type: DataType) -> bool:
        if isinstance(data_type, ArrayType):
            return is_storable(data_type.elementType)
        if isinstance(data_type, MapType):
            entry_types = data_type.keyType, data_type.valueType
            return not isinstance(data_type.keyType, NESTED) and all(
                map(is_storable, entry_types)
            )
        if isinstance(data_type, StructType):
            n_distinct_names = len({name.lower() for name in data_type.names})
            return 0 < len(data_type) == n_distinct_names and all(
                is_storable(field.dataType) for field in data_type
            )
        return isinstance(data_type, _SCALAR_TYPES) or data_type == StringType()

    try:
        schema = StructType.fromDDL(f"x {name}").toNullable()
    except PySparkException:
        return None
    return schema[0].dataType if len(schema) == 1 and is_storable(schema) else None


def nullify_non_finite(value: str, data_type: DataType) -> str:
    """Replace NaN and infinite values with null, leaving other values unchanged."""
    if isinstance(data_type, FLOATS):
        return f"if(abs({value}) < double('Infinity'), {value}, NULL)"
    return value


def epoch_days(text: str) -> str:
    """Return days since the Unix epoch, or null unless the text is a valid `YYYY-MM-DD` date."""
    return rf"if({text} RLIKE r'\A{_DATE_PATTERN}\z', unix_date(try_cast({text} AS date)), NULL)"


def epoch_seconds(text: str) -> str:
    """Return seconds since the Unix epoch, or null unless the text is a valid `YYYY-MM-DD HH:MM:SS` timestamp."""
    timestamp = rf"if({text} RLIKE r'\A{_DATE_PATTERN} \d\d:\d\d:\d\d\z', try_cast({text} AS timestamp_ntz), NULL)"
    return f"bigint({interval_since_epoch(timestamp)})"


def interval_since_epoch(timestamp: str) -> str:
    """Return seconds since the Unix epoch as an interval. `timestampdiff` would apply the session time zone."""
    return f"cast({timestamp} - {EPOCH} AS INTERVAL SECOND)"


def decimal_units(text: str, scale: str) -> str:
    """Convert a plain decimal string to its unscaled integer at `scale`, rounding half up. Null beyond 38 digits."""
    return f"try_cast(concat({text}, 'E', {scale}) AS decimal(38, 0))"


def json_string(text: str) -> str:
    """Encode text as a JSON string. For performance, `to_json` is only called when escaping is needed."""
    escaped = f"btrim(to_json(array({text})), '[]')"
    return f"""if({text} RLIKE r'{JSON_NEEDS_ESCAPING_PATTERN}', {escaped}, concat('"', {text}, '"'))"""


def csv_field(text: str) -> str:
    """Encode text as a CSV field. Empty strings are quoted to distinguish them from null."""
    return rf"""if({text} RLIKE r'{CSV_NEEDS_QUOTING_PATTERN}|\A\z', concat('"', replace({text}, '"', '""'), '"'), {text})"""


def json_field(text: str, is_unquoted: str) -> str:
    """Encode canonical text as a JSON value. `is_unquoted` is true for types matching `JSON_UNQUOTED_TYPE_PATTERN`."""
    return f"""CASE WHEN {text} IS NULL THEN 'null'
        WHEN {is_unquoted} AND NOT (endswith({text}, 'NaN') OR endswith({text}, 'Infinity')) THEN {text}
        ELSE {json_string(text)} END"""


def _from_json(text: str, target_type: str) -> str:
    """Parse a nested value. JSON keys are strings, so maps with other key types are cast in a second step."""
    json_type = re.sub(
        r"(`[^`]*`)|(?<=MAP<)\w+(?:\(\d+,\d+\))?",
        lambda match: match[1] or "STRING",
        target_type,
    )
    parsed = f"from_json({text}, {json.dumps(json_type, ensure_ascii=False)})"
    if json_type == target_type:
        return parsed
    # try_cast doesn't support casting map keys, but try_to_binary returns null on any error in its argument.
    value = f"cast({parsed} AS {target_type})"
    return f"if(try_to_binary(to_json({value}), 'utf-8') IS NULL, NULL, {value})"
