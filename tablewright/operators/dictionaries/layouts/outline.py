"""Parse data dictionaries written as outlines: Markdown bullets, indented `name: type` lines and non-standard JSON."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import first_match, evaluate_once
from tablewright.operators.dictionaries.layouts.statements import (
    explode_statements,
    bare_name,
    extract_or_null,
    build_statement,
    trimmed,
)

_NON_BRACE_TEXT = r"[^{}]*?"
_NAME_LOOKAHEAD = rf'(?={_NON_BRACE_TEXT}"(?:name|field|column)"\s*+:\s*+"([^"\n]+)")'
_TYPE_LOOKAHEAD = (
    rf'(?=(?:{_NON_BRACE_TEXT}"(?:data_?)?type"\s*+:\s*+\[?\s*+"([^"\n]*)")?)'
)
_DESCRIPTION_LOOKAHEAD = rf'(?=(?:{_NON_BRACE_TEXT}"description"\s*+:\s*+"([^"\n]*)")?)'

# Regex replacements that convert arbitrary, possibly truncated JSON to headings and bullets. Applied in order: tables,
# then columns defined as objects with a name field, then columns defined as object keys.
_JSON_TO_OUTLINE = (
    (
        r'"(?:name|table|title)"\s*+:\s*+"([^"\n]+)"(?=[^{}\[\]]*"(?:columns|fields|properties)"\s*+:)',
        "}\n## $1\n",
    ),
    (r'"([^"\n]+)"\s*+:\s*+\{(?=[^{}]*"properties"\s*+:)', "\n## $1\n"),
    (
        rf"\{{{_NAME_LOOKAHEAD}{_TYPE_LOOKAHEAD}{_DESCRIPTION_LOOKAHEAD}[^{{}}]*+(?!\{{)",
        "\n- $1 ($2): $3\n",
    ),
    (
        rf'"([^"\n]+)"\s*+:\s*+\{{(?={_NON_BRACE_TEXT}"type"\s*+:){_TYPE_LOOKAHEAD}{_DESCRIPTION_LOOKAHEAD}[^{{}}]*+(?!\{{)',
        "\n- $1 ($2): $3\n",
    ),
)

_HEADING = r"(?is)\A(?:#++|(?:table|entity|dataset)\h*+:(?=.))(.*)|\A([^\s:]++):\z"
_TYPE = r"\w++(?:\([\d, ]*+\)|<[^>]*+>)?"

# Entry patterns in priority order. Each captures a name, a type and a description.
_ENTRIES = (
    r"(?s)\A((?:(?! \(|: ).)++) \((.*?)\)(?::|\h++-|\z)(.*)",
    rf"(?s)\A([^:]++):\h*+({_TYPE})\h*+(?:[-,;#](.*))?\z",
    r"(?s)\A((?:[^\s:]++\h*+){1,5}?)()(?:(?::|-\h)(.*)|(?<![.!?])\z)",
)


def json_to_outline(body: Column) -> Column:
    for pattern, replacement in _JSON_TO_OUTLINE:
        body = F.regexp_replace(body, pattern, replacement)
    return F.array_join(F.regexp_extract_all(body, F.lit(r"(?m)^(?:##|-) .*"), 0), "\n")


def classify_lines(documents: DataFrame) -> DataFrame:
    """Return each trimmed `line` with its `line_no`, most recent `heading` and `kind`: heading, entry, pipe or text."""
    lines = documents.select(
        "doc_path", F.posexplode(F.split("body", "\n")).alias("line_no", "raw")
    )
    lines = lines.withColumn("line", trimmed(F.col("raw")))
    title = bare_name(
        F.concat(*(F.regexp_extract("line", _HEADING, group) for group in (1, 2)))
    )
    kind = (
        F.when(F.col("line").startswith("|"), "pipe")
        .when(F.col("line").rlike(_HEADING), "heading")
        .when(
            F.col("raw").rlike(
                rf"\A\h*+[-*]\h|\A\h++[^\s:]++\h*+:\h*+{_TYPE}\h*+(?:[-,;#]|\z)"
            ),
            "entry",
        )
        .otherwise("text")
    )
    heading = F.last(title, True).over(
        Window.partitionBy("doc_path").orderBy("line_no")
    )
    return lines.select(
        "doc_path", "line_no", "line", kind.alias("kind"), heading.alias("heading")
    )


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse `name (type): description`, `name: type` and `name: description` entries, with or without a bullet."""
    entries = lines.withColumn(
        "entry", evaluate_once(F.regexp_replace("line", r"\A[-*]\h++", ""))
    )
    parts = first_match(
        (
            F.col("entry").rlike(pattern),
            F.array(*(extract_or_null("entry", pattern, group) for group in (1, 2, 3))),
        )
        for pattern in _ENTRIES
    )
    statement = build_statement(
        table_name=F.col("heading"),
        column_name=bare_name(F.col("parts")[0]),
        lists=True,
        data_type=F.col("parts")[1],
        description=F.col("parts")[2],
        is_required=F.col("parts")[2].rlike(r"(?i)(?<!not )\b(required|mandatory)\b"),
        unread=F.col("line"),
    )
    return explode_statements(
        entries.withColumn("parts", evaluate_once(parts)),
        F.array("line_no"),
        F.array(statement),
    )
