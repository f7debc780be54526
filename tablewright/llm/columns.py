"""Column expressions and naming helpers shared by the corpus operators."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, the only whitespace that `\s` matches in Spark.
WORD_PATTERN = r"\S+"


def named(name: str) -> Column:
    """Return a quoted column reference, so the name may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def passthrough_columns(
    df: DataFrame, keep: Sequence[str] | None, output_columns: Iterable[str]
) -> list[str]:
    """Return the columns in `keep` (all columns if None), excluding any that an output column replaces."""
    replaced_names = {name.lower() for name in output_columns}
    return [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in replaced_names
    ]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def word_count(text_column: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(named(text_column), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of each row, regardless of data type."""
    hash_inputs = (
        expr
        for name in df.columns
        for expr in (named(name).isNull(), named(name).cast("string"))
    )
    return F.xxhash64(*hash_inputs)


def in_fold(id_column: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return (
        F.crc32(named(id_column).cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
