"""Test data and helpers for the corpus operators."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.tables import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# All of these texts are synthetic, including the garbled ones.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "12 345 !?",
    "a b c d e a b c d e",
    "same line\nsame line\n \n \nother\nsame line\r\n",
    "ΟΔΟΣ İstanbul ǅ Straße ÉCOLE é ́x 日本語 😀👍🏽 ﬁ ½ ٣",
    "no break    a b 　c\x1cd\x85e \x00 ﻿",
    "It's  we'RE   they'll'd <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "x" * 30_000,
    "la " * 120_000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def create_texts_df(spark, texts) -> DataFrame:
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's output or temporary columns, or have edge-case names and types."""
    extra_columns = {name: F.lit("extra") for name in (*names, "_0", "row", "a.b`c")}
    return df.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("k"), F.array(F.lit(1)))}
    )
