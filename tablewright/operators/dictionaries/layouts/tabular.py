"""Parse data dictionaries with one row per column: CSV files and Markdown pipe tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import evaluate_once
from tablewright.operators.dictionaries.layouts.statements import (
    extract_all,
    explode_statements,
    bare_name,
    extract_or_null,
    build_reference,
    build_statement,
    trimmed,
)

# Accepted header names for each metadata field.
HEADER_ALIASES = {
    "table": ("table", "entity", "table name"),
    "column": ("column", "field", "name", "column name", "field name"),
    "type": ("type", "data type"),
    "required": ("required", "mandatory"),
    "rules": ("rules", "constraints"),
    "description": ("description", "notes"),
}

_SEPARATOR = "if(contains(substring_index(body, '\\n', 1), ';'), ';', ',')"


def is_csv() -> Column:
    """Check whether the first line of `body` contains both a table header and a column header."""
    headers = _normalize_headers(
        _fields(F.substring_index("body", "\n", 1), F.expr(_SEPARATOR))
    )
    return (
        F.arrays_overlap(headers, F.lit(list(HEADER_ALIASES["table"])))
        & _find_header_index(headers, "column").isNotNull()
    )


def read_csv(documents: DataFrame) -> DataFrame:
    """Parse CSV documents into one row per record, with the `cells` and `headers` that `rows_to_statements` expects."""
    records = documents.withColumn("separator", F.expr(_SEPARATOR)).select(
        "doc_path",
        "separator",
        _normalize_headers(
            _fields(F.substring_index("body", "\n", 1), F.col("separator"))
        ).alias("headers"),
        extract_all("body", r'((?:"[^"]*+"|[^\n])++)').alias("records"),
    )
    data_rows = records.select(
        "*", F.posexplode_outer("records").alias("line_no", "line")
    ).where("line_no > 0")
    cells = _fields(F.col("line"), F.col("separator")).alias("cells")
    return data_rows.select(
        "doc_path",
        "line_no",
        "line",
        F.lit(None).cast("string").alias("heading"),
        "headers",
        cells,
    )


def read_pipe_tables(lines: DataFrame) -> DataFrame:
    """Parse pipe table lines into the same schema as `read_csv`. The first line of each contiguous block is the header."""
    cells = extract_all("line", r"\|(?!\z)((?:\\\||[^|])*+)")
    with_cells = lines.withColumn(
        "cells",
        F.transform(cells, lambda cell: F.replace(cell, F.lit(r"\|"), F.lit("|"))),
    )
    line_window = Window.partitionBy("doc_path").orderBy("line_no")
    with_header_flag = with_cells.withColumn(
        "is_first",
        ~(F.lag("line_no").over(line_window) + 1).eqNullSafe(F.col("line_no")),
    )
    headers = F.last(
        F.when(F.col("is_first"), _normalize_headers(F.col("cells"))), True
    ).over(line_window)
    data_rows = with_header_flag.withColumn("headers", headers).where(
        ~F.col("is_first") & ~F.col("line").rlike(r"\A[-|:\s]*+\z")
    )
    return data_rows.select(
        "doc_path", "line_no", "line", "heading", "headers", "cells"
    )


def rows_to_statements(rows: DataFrame) -> DataFrame:
    """Convert each row to a statement. Tables without a column name header are skipped."""
    row_fields = F.struct(
        *(
            trimmed(F.get("cells", _find_header_index(F.col("headers"), field))).alias(
                field
            )
            for field in HEADER_ALIASES
        )
    )
    parsed = rows.where(
        _find_header_index(F.col("headers"), "column").isNotNull()
    ).withColumn("row", evaluate_once(row_fields))
    name = bare_name(F.col("row.column"))
    constraints = F.concat(F.lit(";"), "row.rules", F.lit(";"))
    reference_pattern = r"(?i);\s*+(?:refers to|references)\s([^(;]++)(?:\(([^;]*)\))?"
    statement = build_statement(
        table_name=F.coalesce(bare_name(F.col("row.table")), "heading"),
        column_name=name,
        lists=True,
        data_type=F.col("row.type"),
        description=F.col("row.description"),
        is_required=F.lower("row.required").isin("yes", "y", "true")
        | constraints.rlike(r"(?i);\s*+(not null|primary key)"),
        unique_with=F.when(
            constraints.rlike(r"(?i);\s*+(unique|primary key)\s*+;"), F.array(name)
        ),
        refers_to=build_reference(
            extract_or_null(constraints, reference_pattern, 1),
            extract_or_null(constraints, reference_pattern, 2),
        ),
        listed_values=F.transform(
            F.split(extract_or_null(constraints, r"(?i);\s*+one of\s([^;]++)"), " / "),
            trimmed,
        ),
        unread=F.col("line"),
    )
    return explode_statements(parsed, F.array("line_no"), F.array(statement))


def _fields(record: Column, separator: Column) -> Column:
    pattern = F.format_string('%1$s((?:"[^"]*+"|[^%1$s])*+)', separator)

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(trimmed(field), r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )
        return F.when(trimmed(field).startswith('"'), unescaped).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(separator, record), pattern, 1), unquote
    )


def _normalize_headers(cells: Column) -> Column:
    return F.transform(
        cells,
        lambda cell: F.lower(F.translate(F.btrim(cell, F.lit(" \t*`")), "_", " ")),
    )


def _find_header_index(headers: Column, field: str) -> Column:
    """Return the zero-based index of the first header that matches an alias of `field`."""
    return F.array_min(
        F.transform(
            headers,
            lambda header, index: F.when(header.isin(*HEADER_ALIASES[field]), index),
        )
    )
