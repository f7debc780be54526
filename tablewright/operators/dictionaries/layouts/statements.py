"""Shared intermediate representation for parsed documents: one row per statement about a column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import let

# `lists` marks a column declaration. Other statements apply only if their column is declared somewhere.
# `unique_with` holds all columns of a unique constraint, including this one. If no column name could be parsed,
# `unread` holds the source text that resembled a column description.
STATEMENT_FIELDS = {
    "table_name": "string",
    "column_name": "string",
    "lists": "boolean",
    "data_type": "string",
    "description": "string",
    "is_required": "boolean",
    "unique_with": "array<string>",
    "refers_to": "struct<table_name: string, column_name: string>",
    "listed_values": "array<string>",
    "unread": "string",
}

QUOTED = r'"[^"\n]*+"|`[^`\n]*+`'
BRACKETED = r"\((?:[^()]|\([^()]*+\))*+\)"


def build_statement(**fields: Column | bool) -> Column:
    """Build a statement struct from a subset of `STATEMENT_FIELDS`.

    The data type is lowercased, and an empty data type or description becomes null.
    """
    values = {
        name: F.lit(fields.get(name)).cast(data_type)
        for name, data_type in STATEMENT_FIELDS.items()
    }
    values["data_type"] = filled(F.lower(trimmed(values["data_type"])))
    values["description"] = filled(trimmed(values["description"]))
    return F.struct(*(value.alias(name) for name, value in values.items()))


def explode_statements(
    df: DataFrame, position: Column, statements: Column
) -> DataFrame:
    """Explode a statement array into rows with `doc_path`, `position` (an integer array) and the statement fields."""
    exploded = df.select(
        "doc_path",
        position.alias("position"),
        F.posexplode_outer(statements).alias("place", "said"),
    )
    return exploded.where("said IS NOT NULL").selectExpr(
        "doc_path", "array_append(position, place) AS position", "said.*"
    )


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\n"))


def filled(text: Column) -> Column:
    return let(text, lambda value: F.when(value != "", value))


def bare_name(text: Column) -> Column:
    """Strip surrounding whitespace and quotes, backticks or bold markers. Return null if the result is empty."""
    return filled(
        trimmed(
            F.regexp_replace(trimmed(text), r"""(?s)\A(["`']|\*\*)(.*)\1\z""", "$2")
        )
    )


def extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match, or null if there is no match or the group is empty."""
    return filled(F.regexp_extract(text, pattern, group))


def extract_all(text: Column | str, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def build_reference(table: Column, column: Column) -> Column:
    """Build a foreign key reference struct. A null column name refers to the table's key."""
    target = F.struct(
        bare_name(table).alias("table_name"), bare_name(column).alias("column_name")
    )
    return let(
        target, lambda reference: F.when(reference["table_name"].isNotNull(), reference)
    )
