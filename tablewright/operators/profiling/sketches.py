"""Approximate profiles. Each takes a single pass and shuffles only fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from tablewright.functions.columns import finite_or_null
from tablewright.functions.text import quoted
from tablewright.operators.profiling.long_form import profiled_value_sql

# 2^15 registers give a standard error of 0.6%.
_HLL_BITS = 15
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5000
# The count error is at most 3.5 / _TRACKED_VALUES of the total number of values.
_TRACKED_VALUES = 8192


def estimate_distinct_counts(table: DataFrame, period: Column) -> DataFrame:
    """Estimate each column's distinct count per `period`, and merge the sketches for an overall `all` estimate."""

    def summarize_column(field: StructField) -> Column:
        value_hash = F.expr(
            f"nvl2({profiled_value_sql(field)}, xxhash64({quoted(field.name)}), NULL)"
        )
        sketch = F.hll_sketch_agg(value_hash, _HLL_BITS)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(value_hash).alias("cells"),
            sketch.alias("sketch"),
        )

    periods_df = table.groupBy(period.alias("_period")).agg(
        F.array(*map(summarize_column, table.schema)).alias("columns")
    )
    sketches_df = periods_df.selectExpr("_period", "inline(columns)")
    return (
        sketches_df.withColumn("period", F.expr("explode(array(_period, 'all'))"))
        .groupBy("column_name", "period")
        .agg(
            F.sum("cells").alias("filled"),
            F.expr(
                "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(cells)) AS distinct_estimate"
            ),
        )
    )


def estimate_percentiles(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate percentiles 0 through 100 for each numeric column. The minimum and maximum are exact."""
    probabilities = F.expr(
        f"array({', '.join(f'{percent / 100}D' for percent in range(1, 100))})"
    )

    def summarize_column(name: str) -> Column:
        value = finite_or_null(quoted(name))
        approx_percentiles = F.percentile_approx(
            value, probabilities, _QUANTILE_ACCURACY
        )
        percentiles = F.sort_array(
            F.concat(F.array(F.min(value), F.max(value)), approx_percentiles)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n"),
            percentiles.alias("points"),
        )

    summaries_df = table.agg(
        F.array(*map(summarize_column, columns)).alias("columns")
    ).selectExpr("inline(columns)")
    percentiles_df = summaries_df.selectExpr(
        "*", "posexplode(points) AS (pct, quantile)"
    )
    return percentiles_df.select("column_name", "pct", "n", "quantile")


def find_heavy_hitters(table: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find values with relative frequency >= `min_support` in each bigint or string column, and none below half of it."""
    threshold = 0.75 * min_support
    max_items = int(1 / threshold) + 1

    def summarize_column(field: StructField) -> Column:
        name = quoted(field.name)
        top_k_sql = f"approx_top_k({name}, {2 * max_items}, {max(_TRACKED_VALUES, 16 * max_items)}) FILTER (WHERE {name} IS NOT NULL)"
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(name).alias("filled"),
            F.expr(
                f"cast({top_k_sql} AS array<struct<hot_value: string, count_estimate: bigint>>)"
            ).alias("top"),
        )

    summary_cols = [
        summarize_column(field)
        for field in table.schema
        if isinstance(field.dataType, (LongType, StringType))
    ]
    summaries_df = table.agg(F.array(*summary_cols).alias("columns")).selectExpr(
        "inline(columns)"
    )
    heavy_hitters_df = summaries_df.selectExpr("*", "inline(top)").where(
        f"count_estimate >= filled * {threshold}D"
    )
    return heavy_hitters_df.select(
        "column_name", "hot_value", "filled", "count_estimate"
    )
