"""Infer foreign keys between integer columns and profile known relationships."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tablewright.operators.lineage import materialize
from tablewright.operators.profiling.long_form import LongForm, select_columns_by_type


def infer_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Measure the containment of each int or bigint column in each candidate key (a unique, non-null column).

    Avoids pairwise joins by mapping each value to the set of columns that contain it and counting those sets.
    """
    long_form = LongForm(select_columns_by_type(tables, IntegerType, LongType))
    cells_df = long_form.cells().selectExpr(
        "column_no",
        f"bigint(coalesce({', '.join(long_form.slots)})) AS value",
        "1L AS n",
    )
    placeholders_df = long_form.column_numbers().selectExpr(
        "column_no", "bigint(NULL)", "0L"
    )
    value_counts_df = (
        cells_df.union(placeholders_df)
        .groupBy("column_no", "value")
        .agg(F.sum("n").alias("n"))
    )
    columns_by_value_df = value_counts_df.groupBy("value").agg(
        F.sort_array(F.collect_list(F.struct("column_no", "n"))).alias("holders")
    )
    column_set_counts_df = (
        columns_by_value_df.selectExpr(
            "if(value IS NULL, NULL, holders.column_no) AS shared_by", "inline(holders)"
        )
        .groupBy("column_no", "shared_by")
        .agg(F.count("*").alias("values"), F.sum("n").alias("rows"))
    )
    overlaps_df = (
        column_set_counts_df.withColumn("other_no", F.explode_outer("shared_by"))
        .groupBy("column_no", "other_no")
        .agg(F.expr("struct(sum(values) AS values, sum(rows) AS rows) AS overlap"))
    )
    column_stats_df = materialize(
        overlaps_df.groupBy("column_no")
        .agg(
            F.expr(
                "map_from_entries(collect_list(if(other_no IS NULL, NULL, struct(other_no, overlap)))) AS shared"
            ),
            F.expr("sum(if(other_no = column_no, overlap.values, 0)) AS values"),
            F.expr("sum(if(other_no = column_no, overlap.rows, 0)) AS rows"),
            F.expr("sum(if(other_no IS NULL, overlap.rows, 0)) AS nulls"),
        )
        .withColumn("about", long_form.described())
        .withColumn("name", F.expr("concat(about.table_name, '.', about.column_name)"))
    )
    candidate_keys_df = column_stats_df.where(
        "nulls = 0 AND rows > 0 AND values = rows"
    ).selectExpr("column_no AS key_no", "name AS parent_column", "rows AS key_rows")
    all_pairs_df = column_stats_df.withColumn(
        "key_no", F.expr(f"explode(sequence(0, {len(long_form.columns) - 1}))")
    )
    candidate_pairs_df = all_pairs_df.where("key_no != column_no").join(
        candidate_keys_df, "key_no"
    )
    matched_values_sql = "coalesce(try_element_at(shared, key_no).values, 0)"
    return candidate_pairs_df.selectExpr(
        "name AS child_column",
        "parent_column",
        "values AS child_values",
        f"{matched_values_sql} AS matched_values",
        "rows - coalesce(try_element_at(shared, key_no).rows, 0) AS orphan_rows",
        f"try_divide({matched_values_sql}, values) AS containment",
        f"{matched_values_sql} / key_rows AS coverage",
    )


def profile_relationships(
    tables: Mapping[str, DataFrame], relationships: Iterable[tuple[str, str, str, str]]
) -> DataFrame:
    """Measure referential integrity and skew for each (child table, foreign key, parent table, parent key).

    `top_share` is the fraction of child rows with the most frequent key; `unused_share` is that of unreferenced keys.
    """

    def profile_relationship(
        child_table: str, foreign_key: str, parent_table: str, parent_key: str
    ) -> DataFrame:
        references_df = tables[child_table].select(
            F.col(foreign_key).alias("key"), F.lit(1).alias("rows")
        )
        key_counts_df = (
            references_df.union(tables[parent_table].select(parent_key, F.lit(0)))
            .groupBy("key")
            .agg(F.sum("rows").alias("n"), F.expr("bool_or(rows = 0) AS known"))
        )
        return key_counts_df.selectExpr(
            "sum(n) AS child_rows",
            "sum(if(key IS NULL, n, 0)) AS null_rows",
            "sum(if(key IS NULL OR known, 0, n)) AS orphan_rows",
            "count_if(known) AS parent_keys",
            "try_divide(max(if(known, n, 0)), sum(n)) AS top_share",
            "try_divide(count_if(known AND n = 0), count_if(known)) AS unused_share",
        ).select(
            F.lit(f"{child_table}.{foreign_key}").alias("child_column"),
            F.lit(f"{parent_table}.{parent_key}").alias("parent_column"),
            "*",
        )

    return reduce(
        DataFrame.union,
        (profile_relationship(*relationship) for relationship in relationships),
    )
