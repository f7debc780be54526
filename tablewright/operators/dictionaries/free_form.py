"""Extract columns and their metadata from a data dictionary in any layout.

The two common JSON layouts are imported exactly. A document may also be SQL DDL, CSV, or any mix of Markdown lists,
pipe tables and prose. The parsers in `layouts` produce statements, which are merged here.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import json_values as js
from tablewright.functions.columns import evaluate_once
from tablewright.operators.dictionaries.documents import extract_columns_sql
from tablewright.operators.dictionaries.layouts import (
    definitions,
    outline,
    prose,
    tabular,
)
from tablewright.operators.dictionaries.layouts.statements import (
    explode_statements,
    build_statement,
)
from tablewright.operators.lineage import materialize

_JSON_FIELDS = ("table_name", "column_name", "data_type", "description", "is_required")


def read_any_layout(documents: DataFrame) -> DataFrame:
    """Return one row per column described in the documents, plus one per unparsed passage.

    Column rows have `doc_path`, `table_name`, `column_name`, `position` (a sort key), `data_type`, `description`,
    `is_required`, `unique_sets`, `refers_to` and `listed_values`. If a column is declared more than once, the last
    declaration takes precedence. The table name defaults to the file stem for columns without a heading.

    Passages that resemble a column description but have no column name, and constraints on undeclared columns, are
    returned with a null `column_name` and their source text in `unread`.
    """
    file_stem = F.expr("substring_index(substring_index(doc_path, '/', -1), '.', 1)")
    statements = _parse_statements(documents).withColumn(
        "table_name", F.coalesce("table_name", file_stem)
    )

    def last_value_sql(name: str, condition: str) -> str:
        return f"max_by({name}, if({condition}, position, NULL))"

    passage_key = F.expr("if(column_name IS NULL, position, NULL) AS passage")
    merged = statements.groupBy(
        "doc_path", "table_name", "column_name", passage_key
    ).agg(
        F.expr(
            f"coalesce({last_value_sql('position', 'lists')}, min(position)) AS position"
        ),
        F.expr(f"{last_value_sql('data_type', 'lists')} AS data_type"),
        F.expr(
            f"{last_value_sql('description', 'lists OR description IS NOT NULL')} AS description"
        ),
        F.expr(
            f"({last_value_sql('is_required', 'lists')} OR bool_or(is_required AND NOT lists)) IS TRUE AS is_required"
        ),
        F.expr(
            "sort_array(collect_set(sort_array(array_distinct(unique_with)))) AS unique_sets"
        ),
        F.expr(f"{last_value_sql('refers_to', 'refers_to IS NOT NULL')} AS refers_to"),
        F.expr(
            f"array_distinct({last_value_sql('listed_values', 'array_size(listed_values) > 0')}) AS listed_values"
        ),
        F.expr(
            "if(bool_or(lists) AND column_name IS NOT NULL, NULL, min(unread)) AS unread"
        ),
    )
    return merged.withColumn(
        "column_name", F.expr("if(unread IS NULL, column_name, NULL)")
    ).drop("passage")


def _parse_statements(documents: DataFrame) -> DataFrame:
    parsed = js.with_parsed_json(documents, "body", "document").withColumn(
        "listed", evaluate_once(F.expr(extract_columns_sql("document")))
    )
    normalized = parsed.withColumn(
        "body",
        evaluate_once(
            F.regexp_replace(F.btrim("body", F.lit("\ufeff\r\n")), r"\r\n?", "\n")
        ),
    )
    layout = (
        F.when(F.array_size("listed") > 0, "json")
        .when(F.col("body").rlike(r'\A\s*+(\{|\[\s*+[{"])'), "other json")
        .when(tabular.is_csv(), "csv")
        .when(definitions.is_sql(), "sql")
        .otherwise("text")
    )
    classified = materialize(
        normalized.select("doc_path", "body", "listed", layout.alias("layout"))
    )
    text_body = F.when(F.col("layout") == "text", F.col("body")).otherwise(
        outline.json_to_outline(F.col("body"))
    )
    text_documents = classified.where("layout IN ('text', 'other json')").withColumn(
        "body", text_body
    )
    lines = materialize(outline.classify_lines(text_documents))

    json_statements = F.transform(
        "listed",
        lambda column: build_statement(
            lists=True, **{name: column[name] for name in _JSON_FIELDS}
        ),
    )
    tabular_dfs = tabular.read_csv(
        classified.where("layout = 'csv'")
    ), tabular.read_pipe_tables(lines.where("kind = 'pipe'"))
    statement_dfs = [
        explode_statements(
            classified.where("layout = 'json'"), F.array(F.lit(0)), json_statements
        ),
        definitions.parse_ddl(classified.where("layout = 'sql'")),
        tabular.rows_to_statements(DataFrame.union(*tabular_dfs)),
        outline.parse_entries(lines.where("kind = 'entry'")),
        prose.parse_prose(lines.where("kind = 'text'")),
    ]
    return reduce(DataFrame.union, statement_dfs)
