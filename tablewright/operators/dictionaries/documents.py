"""Importing hand-written data dictionaries from JSON.

Two common layouts are supported:

    {"tables": [{"name": ..., "columns": [{"name": ..., "type": ..., "required": ..., "description": ...}]}]}
    {"definitions": {TABLE: {"properties": {COLUMN: {"type": ..., "description": ...}}, "required": [COLUMN]}}}
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import json_values as js


def import_documents(documents: DataFrame) -> DataFrame:
    """Return one row per document, table and column, keeping the last definition of duplicate columns.

    A document without columns yields one row whose `problem` is `not_json` or `no_columns`.
    """
    column_definitions = js.with_parsed_json(documents, "body", "document").selectExpr(
        "doc_path",
        "if(document IS NULL, 'not_json', 'no_columns') AS problem",
        f"posexplode_outer({extract_columns_sql('document')}) AS (position, listing)",
    )
    grouped = column_definitions.groupBy(
        "doc_path", "listing.table_name", "listing.column_name", "problem"
    )
    return grouped.agg(F.max_by("listing", "position").alias("last")).selectExpr(
        "doc_path", "last.*", "if(last IS NULL, problem, NULL) AS problem"
    )


def extract_columns_sql(document: str) -> str:
    """Build SQL that extracts an array of all column definitions, with their table names, from a parsed document."""

    def get_string(value: str, key: str) -> str:
        return js.as_string(js.get_field(value, key))

    def get_array(value: str, key: str) -> str:
        return js.as_array(js.get_field(value, key))

    def get_entries(value: str, key: str) -> str:
        return f"map_entries({js.as_object(js.get_field(value, key))})"

    def build_column_struct(
        table_name: str, column_name: str, column: str, required: str
    ) -> str:
        return f"""struct({table_name} AS table_name, {column_name} AS column_name,
            lower(trim({get_string(column, "type")})) AS data_type,
            {required} IS TRUE AS is_required, {get_string(column, "description")} AS description)"""

    tables_struct = build_column_struct(
        get_string("t", "name"),
        get_string("c", "name"),
        "c",
        js.as_boolean(js.get_field("c", "required")),
    )
    is_required = f"exists({get_array('t.value', 'required')}, name -> {js.as_string('name')} = c.key)"
    definitions_struct = build_column_struct("t.key", "c.key", "c.value", is_required)
    columns_by_table = f"""coalesce(
        transform({get_array(document, "tables")}, t -> transform({get_array("t", "columns")}, c -> {tables_struct})),
        transform({get_entries(document, "definitions")},
            t -> transform({get_entries("t.value", "properties")}, c -> {definitions_struct})))"""
    return f"filter(flatten(array_compact({columns_by_table})), c -> c.table_name IS NOT NULL AND c.column_name IS NOT NULL)"
