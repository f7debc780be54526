"""Parse data dictionaries written as SQL CREATE TABLE statements. Other SQL and standalone comments are ignored."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import evaluate_once
from tablewright.operators.dictionaries.layouts.statements import (
    QUOTED,
    extract_all,
    explode_statements,
    bare_name,
    extract_or_null,
    build_reference,
    build_statement,
    trimmed,
)

_STRING = r"'(?:[^'\n]|'')*+'"
_COMMENT = r"--[^\n]*+"
_QUOTED_OR_COMMENT = f"{QUOTED}|{_STRING}|{_COMMENT}"
_NAME = rf"(?:{QUOTED}|[^\s(),;\"`'])++"
# Match balanced parentheses or angle brackets and their contents, up to a nesting depth no definition should exceed.
_BALANCED_PARENS = reduce(
    lambda inner, _: rf"\((?:{_QUOTED_OR_COMMENT}|{inner}|[^()])*+\)", range(8), "(?!)"
)
_BALANCED_ANGLE_BRACKETS = reduce(
    lambda inner, _: rf"(?<=\w)<(?:{inner}|[\w\s:,()])*+>", range(4), "(?!)"
)

_CREATE_TABLE = rf"(?i)\A(?:\s|{_COMMENT})*+create\s++(?:\w++\s++){{0,3}}?table\s++(?:if\s++not\s++exists\s++)?({_NAME})\s*+\("
# A table element ends at a top-level comma and includes any trailing comment on the same line.
_TABLE_ELEMENT = rf"\G(?:\s|{_COMMENT})*+((?:{_QUOTED_OR_COMMENT}|{_BALANCED_PARENS}|{_BALANCED_ANGLE_BRACKETS}|[^,()])++(?:,(?:[ \t]*+{_COMMENT})?)?)"
_CONSTRAINT_TYPES = "primary key|unique|foreign key|check"
_CONSTRAINT = rf"(?i)\A(?:constraint {_NAME} )?({_CONSTRAINT_TYPES})(?: (?:key|index)(?: {_NAME})?)? ?\("
_INDEX = rf"(?i)\A(?:key|index) {_NAME} ?\( ?[^\d\s]"
_KEYWORD = r"(?:not|null|primary|unique|references|check|default|constraint)\b"
_TYPE = rf"(?i)\A{_NAME} (?!{_KEYWORD})(\w++(?: precision| varying)?(?: ?\([^()]*+\)|{_BALANCED_ANGLE_BRACKETS})?)"
_REFERENCES = rf"(?i) references ({_NAME})(?: ?\(((?:{QUOTED}|[^()])*+)\))?"
_CHECK_IN = rf"(?i)\bcheck ?\( ?({_NAME}) in ?\(((?:{_STRING}|[^()])*+)\) ?\)"


def is_sql() -> Column:
    return F.exists(_split_statements(), lambda text: text.rlike(_CREATE_TABLE))


def parse_ddl(documents: DataFrame) -> DataFrame:
    """Parse columns and column- or table-level NOT NULL, PRIMARY KEY, UNIQUE, REFERENCES and CHECK IN constraints."""
    tables = documents.select(
        "doc_path", F.posexplode(_split_statements()).alias("table_no", "text")
    ).select(
        "doc_path",
        "table_no",
        bare_name(extract_or_null("text", _CREATE_TABLE)).alias("table_name"),
        extract_all(
            extract_or_null("text", rf"(?s){_CREATE_TABLE}(.*)", 2), _TABLE_ELEMENT
        ).alias("items"),
    )
    elements = tables.select(
        "doc_path",
        "table_no",
        "table_name",
        F.posexplode("items").alias("item_no", "item"),
    )
    normalized_code = F.regexp_replace(
        F.regexp_replace("item", rf"({QUOTED}|{_STRING})|{_COMMENT}", "$1"),
        r"\s++",
        " ",
    )
    elements = elements.withColumn(
        "code", evaluate_once(F.btrim(normalized_code, F.lit(" ,")))
    )

    is_table_level = F.col("code").rlike(_CONSTRAINT) | F.col("code").rlike(_INDEX)
    column_names = (
        F.when(
            ~is_table_level,
            _extract_identifiers(extract_or_null("code", rf"\A({_NAME})")),
        )
        .when(
            F.lower(extract_or_null("code", _CONSTRAINT)) == "check",
            _extract_identifiers(extract_or_null("code", _CHECK_IN)),
        )
        .otherwise(
            _extract_identifiers(
                extract_or_null("code", rf"{_CONSTRAINT}((?:{QUOTED}|[^()])*+)", 2)
            )
        )
    )
    element_fields = F.struct(
        is_table_level.alias("on_table"),
        F.coalesce(column_names, F.array(F.lit(None))).alias("subjects"),
        F.lower(
            F.regexp_replace("code", f"{QUOTED}|{_STRING}|{_BALANCED_PARENS}", "_")
        ).alias("keywords"),
        F.array_join(extract_all("item", rf"{QUOTED}|{_STRING}|--([^\n]*+)"), "").alias(
            "comment"
        ),
    )
    parsed = elements.select("*", F.inline(F.array(element_fields)))

    def build_column_statement(name: Column, index: Column) -> Column:
        allowed_values = extract_all(
            extract_or_null("code", _CHECK_IN, 2), rf"({_STRING}|[^,\s]++)"
        )
        return build_statement(
            table_name=F.col("table_name"),
            column_name=name,
            lists=~F.col("on_table"),
            data_type=F.when(~F.col("on_table"), extract_or_null("code", _TYPE)),
            description=F.when(~F.col("on_table"), F.col("comment")),
            is_required=F.col("keywords").rlike(" not null|primary key"),
            unique_with=F.when(
                F.col("keywords").rlike(r"primary key|(\A| )unique( |_?\z)"),
                F.col("subjects"),
            ),
            refers_to=build_reference(
                extract_or_null("code", _REFERENCES),
                F.get(
                    _extract_identifiers(extract_or_null("code", _REFERENCES, 2)), index
                ),
            ),
            listed_values=F.transform(
                allowed_values,
                lambda value: F.regexp_replace(value, r"\A'|'\z|(')'", "$1"),
            ),
            unread=trimmed(F.col("item")),
        )

    return explode_statements(
        parsed,
        F.array("table_no", "item_no"),
        F.transform("subjects", build_column_statement),
    )


def _split_statements() -> Column:
    without_block_comments = F.regexp_replace(
        "body", rf"(?s)({_QUOTED_OR_COMMENT})|/\*.*?(?:\*/|\z)", "$1"
    )
    return extract_all(without_block_comments, rf"((?:{_QUOTED_OR_COMMENT}|[^;])++)")


def _extract_identifiers(text: Column) -> Column:
    return F.transform(extract_all(text, f"({_NAME})"), bare_name)
