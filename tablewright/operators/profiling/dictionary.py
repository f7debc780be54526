"""Compute a data dictionary, category weights and text patterns from tables."""

import string
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField

from tablewright.functions.columns import nested_literal
from tablewright.functions.text import NESTED, quoted, to_text
from tablewright.operators.profiling.long_form import (
    LongForm,
    select_columns_by_type,
    type_name,
    profiled_value_sql,
)
from tablewright.sources.tables import create_small_df

MAX_CATEGORIES = 20

_SAMPLE_ROWS = 1000

_STATS_SCHEMA = """table_name string, column_name string, ordinal int, data_type string, row_count bigint,
    null_count bigint, max_length int, min_value string, max_value string, is_counted boolean"""


def profile_tables(
    tables: Mapping[str, DataFrame],
    max_categories: int = MAX_CATEGORIES,
    write: Callable[[str, DataType], str] = to_text,
) -> DataFrame:
    """Compute exact counts, min, max and max length per column, plus `categories` for low-cardinality columns.

    NaN and infinities count as nulls. Nested columns only get row and null counts. `write` builds the SQL that
    formats min, max and category values as strings.

    Counting distinct values is the only step that shuffles.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = LongForm(tables).columns
    stats_df = reduce(
        DataFrame.union, (_summarize(name, df, write) for name, df in tables.items())
    )
    stats_by_table = dict(stats_df.collect())
    low_cardinality_cols = {
        name: _find_low_cardinality_columns(df, max_categories)
        for name, df in tables.items()
    }

    rows = []
    counted_cols = {name: [] for name in tables}
    low_cardinality_flags = []
    for table_name, ordinal, field in columns:
        column_stats = stats_by_table[table_name][ordinal - 1]
        is_counted = not isinstance(field.dataType, NESTED)
        rows.append(
            (
                table_name,
                field.name,
                ordinal,
                type_name(field.dataType),
                *column_stats,
                is_counted,
            )
        )
        if is_counted:
            counted_cols[table_name].append(quoted(field.name))
            low_cardinality_flags.append(field.name in low_cardinality_cols[table_name])

    distinct_counts_df = _count_distinct_values(
        LongForm({name: tables[name].select(counted_cols[name]) for name in tables}),
        low_cardinality_flags,
        write,
    )
    distinct_count_sql = "if(is_counted, coalesce(values, 0), NULL)"
    return (
        create_small_df(spark, rows, _STATS_SCHEMA)
        .join(distinct_counts_df, ["table_name", "column_name"], "left")
        .selectExpr(
            "table_name",
            "column_name",
            "ordinal",
            "data_type",
            "row_count",
            "null_count",
            f"{distinct_count_sql} AS distinct_count",
            "min_value",
            "max_value",
            "max_length",
            f"if({distinct_count_sql} <= {max_categories}, coalesce(categories, array()), NULL) AS categories",
        )
    )


def _summarize(
    name: str, table: DataFrame, write: Callable[[str, DataType], str]
) -> DataFrame:
    """Aggregate a table into one row of per-column statistics. Adding a sketch here would prevent code generation."""

    def column_stats_sql(field: StructField) -> str:
        min_sql = max_sql = "string(NULL)"
        if not isinstance(field.dataType, NESTED):
            min_sql, max_sql = (
                write(f"{agg}({profiled_value_sql(field)})", field.dataType)
                for agg in ("min", "max")
            )
        return f"struct({basic_stats_sql(field)}, {min_sql} AS low, {max_sql} AS high)"

    return table.select(
        F.lit(name), F.expr(f"array({', '.join(map(column_stats_sql, table.schema))})")
    )


def _find_low_cardinality_columns(table: DataFrame, most: int) -> list[str]:
    """Like `may_have_few_values`, but check the first rows to prune high-cardinality columns before the full scan."""
    candidate_cols = may_have_few_values(table.limit(_SAMPLE_ROWS), most)
    return may_have_few_values(table.select(*map(quoted, candidate_cols)), most)


def basic_stats_sql(field: StructField) -> str:
    """Build the SQL aggregates for a column's `row_count`, `null_count` and `max_length`."""
    max_length_sql = (
        f"max(length({profiled_value_sql(field)}))"
        if isinstance(field.dataType, StringType)
        else "int(NULL)"
    )
    return f"count(*) AS row_count, count(*) - count({profiled_value_sql(field)}) AS null_count, {max_length_sql} AS max_length"


def _count_distinct_values(
    long_form: LongForm,
    low_cardinality_flags: list[bool],
    write: Callable[[str, DataType], str],
) -> DataFrame:
    """Count each column's distinct `values`, and collect them as `categories` for columns flagged as low-cardinality."""
    if not long_form.columns:
        categories_ddl = "categories array<struct<value: string, n: bigint>>"
        return create_small_df(
            long_form.spark,
            [],
            f"table_name string, column_name string, values bigint, {categories_ddl}",
        )
    category = F.expr(f"struct({long_form.text(write=write)} AS value, n)")
    categories = F.collect_list(
        F.when(
            nested_literal(low_cardinality_flags, "array<boolean>")[F.col("column_no")],
            category,
        )
    )
    return (
        long_form.value_counts()
        .groupBy("column_no")
        .agg(F.count("*").alias("values"), F.sort_array(categories).alias("categories"))
        .withColumn("about", long_form.described())
        .select("about.table_name", "about.column_name", "values", "categories")
    )


def count_categories(
    tables: Mapping[str, DataFrame], most: int = MAX_CATEGORIES
) -> DataFrame:
    """Return value counts for columns with up to `most` distinct values, numbered in their type's sort order."""
    long_form = LongForm(
        {
            name: df.select(*map(quoted, may_have_few_values(df, most)))
            for name, df in tables.items()
        }
    )
    if not long_form.columns:
        schema = "table_name string, column_name string, category_no int, category string, n bigint"
        return create_small_df(long_form.spark, [], schema)
    column_window = Window.partitionBy("column_no")
    ranked_df = long_form.value_counts().withColumns(
        {
            "about": long_form.described(),
            "category_no": F.row_number().over(column_window.orderBy(*long_form.slots)),
            "categories": F.count("*").over(column_window),
        }
    )
    return ranked_df.where(F.col("categories") <= most).selectExpr(
        "about.table_name",
        "about.column_name",
        "category_no",
        f"{long_form.text()} AS category",
        "n",
    )


def may_have_few_values(table: DataFrame, most: int) -> list[str]:
    """List the non-nested columns, except those with far more than `most` distinct values. No values are shuffled."""
    fields = [field for field in table.schema if not isinstance(field.dataType, NESTED)]
    candidate_flags = (
        table.selectExpr(
            *(_may_be_low_cardinality(field, most) for field in fields)
        ).first()
        if fields
        else []
    )
    return [
        field.name
        for field, is_candidate in zip(fields, candidate_flags)
        if is_candidate
    ]


def _may_be_low_cardinality(field: StructField, most: int) -> str:
    """Build an approximate SQL predicate that never rejects a column with up to `most` distinct values.

    The HyperLogLog sketch has several times `most` registers. At that cardinality it estimates from the number of
    occupied registers (linear counting), so `most` values cannot produce an estimate of twice `most`.
    """
    return f"approx_count_distinct({profiled_value_sql(field)}, {min(0.1, 0.5 / most**0.5)}) <= {2 * most}"


def find_text_patterns(
    tables: Mapping[str, DataFrame], min_percent: int = 1
) -> DataFrame:
    """Find patterns (`#` = digit, `?` = uppercase letter) matching at least `min_percent` of a column's non-null strings."""
    long_form = LongForm(select_columns_by_type(tables, StringType))
    strings_df = (
        long_form.cells()
        .selectExpr("column_no", f"{long_form.text()} AS value")
        .dropna()
    )
    value_counts_df = strings_df.groupBy("column_no", "value").count()
    patterns_df = value_counts_df.groupBy(
        "column_no", to_format_pattern(F.col("value")).alias("pattern_format")
    ).agg(F.sum("count").alias("n"), F.count("*").alias("distinct_values"))
    column_totals_df = value_counts_df.groupBy("column_no").agg(
        F.sum("count").alias("filled")
    )
    frequent_df = patterns_df.join(F.broadcast(column_totals_df), "column_no").where(
        f"n * 100 >= filled * {min_percent}"
    )
    return frequent_df.withColumn("about", long_form.described()).selectExpr(
        "about.table_name",
        "about.column_name",
        "pattern_format",
        "n",
        "n / filled AS share",
        "distinct_values",
    )


def to_format_pattern(text: Column) -> Column:
    """Replace each digit with `#` and each uppercase letter with `?`."""
    return F.translate(
        text, string.digits + string.ascii_uppercase, "#" * 10 + "?" * 26
    )
