"""Parse data dictionaries written in English prose.

Patterns match phrases rather than whole sentences. A sentence declares columns if it names or refers back to a table
and contains a keyword that introduces a list. A rule phrase applies to the adjacent column name in the most recently
declared table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import first_match, evaluate_once
from tablewright.operators.dictionaries.layouts.statements import (
    BRACKETED,
    QUOTED,
    extract_all,
    explode_statements,
    bare_name,
    extract_or_null,
    build_reference,
    build_statement,
)

_ARTICLE = "(?:an?|the|its|their)"
_NOUN = "(?:columns|fields|attributes)"
_TABLE = "(?:table|dataset|entity)"
_VERB = (
    "(?:has|have|holds?|contains?|stores|lists|records|keeps?|carr(?:y|ies)|includes?|tracks|captures|provides|"
    "comprises|consists of|(?:is )?(?:made up|composed) of|comes with|we (?:store|list|record|track|added)|find|gained)"
)
_LIST_START = rf"(?:\b(?:{_VERB}|{_NOUN} are|there are|with)(?= |:)|:)"
_LEAD_IN = rf"(?: (?:the|these))?(?: following| \w++(?= {_NOUN}))?(?: {_NOUN})?:? "

# A name is either quoted or consists of up to four words, none of which is a stop word.
_STOP_WORD = f"(?:{_ARTICLE}|this|that|same|each|every|of|in|for|and|to|is|are|we|also|which|{_TABLE})"
_NAME_WORD = rf"""(?!{_STOP_WORD}(?![^ ,:]))[^\s,:()"`]++"""
_NAME = rf"({QUOTED}|{_NAME_WORD}(?: {_NAME_WORD}){{0,3}}?)"
_AFTER_NAME = rf"(?=[,:]|\z| (?:{_VERB}|{_STOP_WORD}|with|you)(?![^ ,:]))"
_TABLE_MENTIONS = (
    rf"(?:{_ARTICLE} )?{_TABLE} (?:called|named) {_NAME}{_AFTER_NAME}",
    rf"(?:the|our|an?) {_NAME} {_TABLE}\b",
    rf"(?<!same |this |that )(?:the )?{_TABLE} (?!{_VERB} (?!{_VERB}|is ))(?!with ){_NAME}{_AFTER_NAME}",
    rf"\A(?:each|every) (?!(?:row|record|entry) ){_NAME}(?: record)?(?= {_VERB} )",
)
_SAME_TABLE = f"(?:it|they|(?:this|that|the|the same) {_TABLE}|(?:each|every) (?:row|record|entry))"
_PREVIOUS_TABLE_REFERENCE = (
    rf"(?i)\b{_SAME_TABLE}(?: also| further)? {_VERB} "
    rf"|\bwe (?:also )?(?:added|keep|store|record) |\b(?:its|the|other|further) {_NOUN} are "
)

_REQUIRED = (
    r"(?:required|mandatory|(?:never|not|cannot)(?: be)? (?:empty|null|blank|missing)|always (?:set|present|filled)|"
    r"primary key)"
)
_UNIQUE = r"(?:unique|primary key|never repeat(?:s|ed)?)"
_PREDICATE = r"(?= (?:is|are|must|may|can|cannot|never)\b)"

# Patterns by rule kind. The first capture group holds the column names the rule applies to.
_RULE_PATTERNS = {
    "remark": rf"\A(?:(?:a )?(?:note|word|remark) (?:on|about)|about|regarding|as for) ((?:{QUOTED}|[^:])++): (.*)",
    "refers": r"\A(.+?) (?:refers to|points (?:to|at)|links to|references|is a (?:reference|foreign key) to) (.+)",
    "values": r"\A(.+?) (?:(?:is|must be|takes) (?:always )?(?:one of|either)|(?:can|may) only be|takes only):? (.+)",
    "together": r"\A(?:no two \w+ (?:share|have) the same|the (?:combination|pair) of) (.+?)"
    r"(?: (?:is|must be) unique)?\z",
    "present": r"\A(?:every|each) \w+ (?:must have|needs|requires) (.+)",
    "flags": rf"\A(.+?){_PREDICATE}((?: (?:is|are|must|may|can|be|always|and|the|both|{_REQUIRED}|{_UNIQUE}),?)+)\z",
}
_MAX_NAME_WORDS = 5


def parse_prose(lines: DataFrame) -> DataFrame:
    """Parse lines of prose into statements. A paragraph ends at a blank line or a gap in line numbers."""
    line_window = Window.partitionBy("doc_path").orderBy("line_no")
    paragraphs = (
        lines.where("line != ''")
        .withColumn("paragraph", F.col("line_no") - F.row_number().over(line_window))
        .groupBy("doc_path", "paragraph")
        .agg(
            F.min("line_no").alias("line_no"),
            F.expr("sort_array(collect_list(struct(line_no, line))).line AS lines"),
        )
    )
    text = F.regexp_replace(F.array_join("lines", " "), r"\s++", " ")
    exploded_sentences = F.posexplode(
        extract_all(text, rf"\G ?((?:{QUOTED}|[^.!?]|[.!?](?! |\z))*+)[.!?]?")
    )
    sentences = paragraphs.select(
        "doc_path", "line_no", exploded_sentences.alias("sentence_no", "sentence")
    )

    parsed = sentences.withColumn("rule", evaluate_once(_parse_rule())).withColumn(
        "listing", evaluate_once(_parse_column_list())
    )
    current_table = F.last("listing.table", True).over(
        line_window.orderBy("line_no", "sentence_no")
    )
    column_list = F.coalesce("listing.items", "rule.names")
    with_items = (
        parsed.withColumn("topic", current_table)
        .where("topic IS NOT NULL")
        .withColumn("items", evaluate_once(_parse_list_items(column_list)))
    )
    return explode_statements(
        with_items,
        F.array("line_no", "sentence_no"),
        F.transform("items", _item_to_statement),
    )


def _parse_rule() -> Column:
    """Extract the rule `kind`, affected column `names` and remaining text (`rest`) from a sentence."""

    def match_rule(kind: str, pattern: str) -> tuple[Column, Column]:
        names, rest = (
            F.regexp_extract("sentence", f"(?i){pattern}()", group) for group in (1, 2)
        )
        parts = F.struct(
            F.lit(kind).alias("kind"), names.alias("names"), rest.alias("rest")
        )
        return F.col("sentence").rlike(f"(?i){pattern}"), parts

    return first_match(match_rule(*rule) for rule in _RULE_PATTERNS.items())


def _parse_column_list() -> Column:
    """Extract the column list (`items`) and the `table` name, if any, from a sentence."""

    def extract_column_list(table: Column, text: Column) -> Column:
        items = extract_or_null(
            text, rf"(?i){_LIST_START}{_LEAD_IN}(.+?)(?:,? (?:as well|too))?\z"
        )
        return F.when(
            items.isNotNull(), F.struct(table.alias("table"), items.alias("items"))
        )

    def match_table_mention(mention_pattern: str) -> tuple[Column, Column]:
        pattern = rf"(?i) ?(?<![^ ])(?:(?:of|in) )?{mention_pattern}"
        rest = F.regexp_replace("sentence", pattern, "")
        return F.col("sentence").rlike(pattern), extract_column_list(
            bare_name(extract_or_null("sentence", pattern)), rest
        )

    previous_table_case = F.col("sentence").rlike(
        _PREVIOUS_TABLE_REFERENCE
    ), extract_column_list(F.lit(None).cast("string"), F.col("sentence"))
    return F.when(
        F.col("rule").isNull(),
        first_match([*map(match_table_mention, _TABLE_MENTIONS), previous_table_case]),
    )


def _parse_list_items(column_list: Column) -> Column:
    """Parse each list item into a `name` and parenthesized `type`. Unquoted names over the word limit become null."""

    def parse_item(text: Column) -> Column:
        name = F.regexp_replace(text, rf"(?i)\A{_ARTICLE} (?=[^(])| ?{BRACKETED}\z", "")
        is_valid_name = name.rlike(
            rf"\A(?:{QUOTED}|\S++(?: \S++){{0,{_MAX_NAME_WORDS - 1}}})\z"
        )
        return F.struct(
            F.when(is_valid_name, bare_name(name)).alias("name"),
            extract_or_null(text, r" \((.*)\)\z").alias("type"),
        )

    return F.transform(_split_list(column_list, "and"), parse_item)


def _split_list(text: Column, conjunction: str) -> Column:
    separator = rf"(?:[,;] (?:{conjunction} )?| {conjunction} )"
    return extract_all(
        text, rf"(?i)\G{separator}?+((?:{QUOTED}|{BRACKETED}|(?!{separator}).)++)"
    )


def _item_to_statement(item: Column) -> Column:
    kind = F.col("rule.kind")
    rest = F.col("rule.rest")
    # Foreign key targets can be written as "the id of the orders table", "orders(id)" or just "the orders table".
    column_first_pattern = rf"(?i)\A(?:{_ARTICLE} )?({QUOTED}|.+) (?:of|in) (?:the )?(?:{_TABLE} )?(.+?)(?: {_TABLE})?\z"
    table_first_pattern = (
        rf"(?i)\A(?:the )?(?:{_TABLE} )?(.+?)(?: {_TABLE})?(?: ?\((.*)\))?\z"
    )
    target = F.coalesce(
        build_reference(
            extract_or_null(rest, column_first_pattern, 2),
            extract_or_null(rest, column_first_pattern, 1),
        ),
        build_reference(
            extract_or_null(rest, table_first_pattern, 1),
            extract_or_null(rest, table_first_pattern, 2),
        ),
    )

    def has_constraint(pattern: str) -> Column:
        return (kind == "flags") & rest.rlike(f"(?i){pattern}")

    return build_statement(
        table_name=F.col("topic"),
        column_name=item["name"],
        lists=kind.isNull(),
        data_type=item["type"],
        description=F.when(kind == "remark", rest),
        is_required=(kind == "present") | has_constraint(_REQUIRED),
        unique_with=F.when(kind == "together", F.col("items.name")).when(
            has_constraint(_UNIQUE), F.array(item["name"])
        ),
        refers_to=F.when(kind == "refers", target),
        listed_values=F.when(
            kind == "values", F.transform(_split_list(rest, "or"), bare_name)
        ),
        unread=F.col("sentence"),
    )
