"""Compare a synthetic table with its source table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.functions.columns import nested_literal
from tablewright.functions.text import FLOATS, INTEGERS, quoted, interval_since_epoch
from tablewright.operators.joins import join_key_aggregates, with_join_hint
from tablewright.operators.lineage import materialize, materialize_with_metrics
from tablewright.operators.ordering import with_preceding_aggregates
from tablewright.operators.profiling.long_form import LongForm, profiled_value_sql

_NUM_BUCKETS = 1024
_BUCKET_BYTES = 128
_BUCKET_KEYS = ["column_no", "bucket_no", "bucket_text"]

_TEXT_EQUIVALENT_TYPES = (
    *INTEGERS,
    DecimalType,
    DateType,
    TimestampNTZType,
    BooleanType,
)


def compute_ks_distances(source_df: DataFrame, synthetic_df: DataFrame) -> DataFrame:
    """Compute each column's exact Kolmogorov-Smirnov `distance`, using its type's sort order.

    Sorting all values would be expensive, so they are first counted in ordered buckets. This yields the CDF distance
    at the end of each bucket and an upper bound on the distance within it. Individual values are then counted only
    in buckets whose upper bound exceeds the maximum distance found.
    """
    long_form = LongForm({"source": source_df})
    source_cells_df = long_form.cells().withColumn("is_real", F.lit(True))
    synthetic_cells_df = (
        LongForm({"twin": synthetic_df.to(source_df.schema.toNullable())})
        .cells()
        .withColumn("is_real", F.lit(False))
    )
    cells_df = _with_buckets(
        source_cells_df.union(synthetic_cells_df).where(long_form.is_filled),
        long_form,
        synthetic_df,
    )

    buckets_df = materialize(
        _with_preceding_counts(
            _count_by_origin(cells_df, _BUCKET_KEYS), ["column_no"], _BUCKET_KEYS[1:]
        )
    )
    totals_df = buckets_df.groupBy("column_no").agg(
        F.sum("real").alias("source_values"), F.sum("fake").alias("twin_values")
    )
    bucket_distances_df = buckets_df.join(totals_df, "column_no").selectExpr(
        *_BUCKET_KEYS,
        "source_values",
        "twin_values",
        "real_below AS real_start",
        "fake_below AS fake_start",
        f"{_cdf_distance('real_below + real', 'fake_below + fake')} AS gap",
        f"greatest({_cdf_distance('real_below + real', 'fake_below')}, {_cdf_distance('real_below', 'fake_below + fake')}) AS limit",
    )
    max_distances_df = bucket_distances_df.groupBy("column_no").agg(
        F.max("gap").alias("greatest_gap")
    )
    candidates_df = join_key_aggregates(
        bucket_distances_df, max_distances_df, "column_no"
    ).where("limit > greatest_gap")
    materialized_df, metrics = materialize_with_metrics(
        candidates_df, buckets=F.count("*")
    )
    hinted_candidates_df = with_join_hint(
        materialized_df, metrics["buckets"] * _BUCKET_BYTES
    )

    value_counts_df = _count_by_origin(
        cells_df.join(hinted_candidates_df, _BUCKET_KEYS, "left_semi"),
        [*_BUCKET_KEYS, *long_form.slots],
    )
    cumulative_df = _with_preceding_counts(
        value_counts_df, _BUCKET_KEYS, list(long_form.slots)
    ).join(hinted_candidates_df, _BUCKET_KEYS)
    value_distances_df = cumulative_df.withColumn(
        "gap",
        F.expr(
            _cdf_distance(
                "real_start + real_below + real", "fake_start + fake_below + fake"
            )
        ),
    )
    group_cols = ["column_no", "source_values", "twin_values"]
    distances_df = bucket_distances_df.select(*group_cols, "gap").union(
        value_distances_df.select(*group_cols, "gap")
    )

    count_cols = ["source_values", "source_distinct", "twin_values"]
    return (
        long_form.column_numbers()
        .join(
            distances_df.groupBy(group_cols).agg(F.max("gap").alias("distance")),
            "column_no",
            "left",
        )
        .join(
            long_form.value_counts()
            .groupBy("column_no")
            .agg(F.count("*").alias("source_distinct")),
            "column_no",
            "left",
        )
        .fillna(0, count_cols)
        .select(
            long_form.described()["column_name"].alias("column_name"),
            *count_cols,
            "distance",
        )
    )


def _with_buckets(
    cells_df: DataFrame, long_form: LongForm, synthetic_df: DataFrame
) -> DataFrame:
    """Assign ordered buckets: equal-width over the synthetic range for numbers and times, and by prefix for strings."""

    def to_double_sql(value_sql: str, data_type: DataType) -> str:
        if isinstance(data_type, (DateType, TimestampNTZType)):
            return f"double(bigint({interval_since_epoch(f'cast({value_sql} AS timestamp_ntz)')}))"
        return (
            f"double({value_sql})"
            if isinstance(data_type, (NumericType, TimestampType))
            else "double(NULL)"
        )

    numeric_exprs = [
        to_double_sql(profiled_value_sql(field), field.dataType)
        for _, _, field in long_form.columns
    ]
    ranges = synthetic_df.selectExpr(
        *(f"array(min({expr}), max({expr}))" for expr in numeric_exprs)
    ).first()
    column_range = nested_literal(list(ranges), "array<array<double>>")[
        F.col("column_no")
    ]
    numeric_value = F.coalesce(
        *(
            F.expr(to_double_sql(slot, data_type))
            for slot, data_type in long_form.slots.items()
        )
    )
    prefixes = [
        F.left(slot, F.lit(2))
        for slot, data_type in long_form.slots.items()
        if isinstance(data_type, StringType)
    ]
    bucket_no = F.coalesce(
        F.width_bucket(numeric_value, column_range[0], column_range[1], _NUM_BUCKETS),
        F.lit(0),
    )
    return cells_df.withColumns(
        {"bucket_no": bucket_no, "bucket_text": F.coalesce(*prefixes, F.lit(""))}
    )


def _count_by_origin(cells_df: DataFrame, keys: list[str]) -> DataFrame:
    return cells_df.groupBy(keys).agg(
        F.count_if("is_real").alias("real"), F.expr("count_if(NOT is_real) AS fake")
    )


def _with_preceding_counts(
    counts_df: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    return with_preceding_aggregates(
        counts_df,
        keys,
        order_by,
        sums={"real_below": F.col("real"), "fake_below": F.col("fake")},
    )


def _cdf_distance(source_count_sql: str, synthetic_count_sql: str) -> str:
    return f"abs(try_divide({source_count_sql}, source_values) - try_divide({synthetic_count_sql}, twin_values))"


def measure_disclosure_risk(
    source_df: DataFrame, synthetic_df: DataFrame, column_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """For each column set, count the synthetic rows whose value combination also occurs in the source table.

    `singling_rows` counts those that match exactly one source row and therefore single out an individual. Rows with
    a null in any column of the set are skipped.
    """
    counts_df = reduce(
        DataFrame.union,
        (
            _count_combinations(source_df, synthetic_df, columns)
            for columns in column_sets
        ),
    )
    return counts_df.groupBy("column_set").agg(
        F.sum("real").alias("source_rows"),
        F.expr("count_if(real = 1) AS source_unique"),
        F.sum("fake").alias("twin_rows"),
        F.expr("sum(if(real > 0, fake, 0)) AS matching_rows"),
        F.expr("sum(if(real = 1, fake, 0)) AS singling_rows"),
    )


def _count_combinations(
    source_df: DataFrame, synthetic_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count source (`real`) and synthetic (`fake`) rows per value combination, comparing values as strings.

    Where native equality matches string equality, values are grouped in their native type, which is much cheaper.
    """
    keys = [f"value_{i}" for i in range(len(columns))]
    source_keys_df, synthetic_keys_df = (
        df.select(*map(quoted, columns)).toDF(*keys) for df in (source_df, synthetic_df)
    )
    all_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)

    def grouping_key_sql(key: str) -> str:
        source_type = source_keys_df.schema[key].dataType
        synthetic_type = synthetic_keys_df.schema[key].dataType
        if source_type == synthetic_type and isinstance(source_type, FLOATS):
            # Grouping normalizes -0.0 to 0.0. Null is a safe sentinel for it because rows with nulls are not counted.
            return f"if({key} = 0 AND string({key}) = '-0.0', NULL, {key})"
        return (
            key
            if source_type == synthetic_type
            and isinstance(source_type, _TEXT_EQUIVALENT_TYPES)
            else f"string({key})"
        )

    key_exprs = [
        f"if({all_not_null}, {grouping_key_sql(key)}, NULL) AS {key}" for key in keys
    ]
    combined_df = source_keys_df.selectExpr(
        *key_exprs, f"{all_not_null} AS is_real", "false AS is_fake"
    ).union(synthetic_keys_df.selectExpr(*key_exprs, "false", all_not_null))
    counts_df = combined_df.groupBy(keys).agg(
        F.count_if("is_real").alias("real"), F.count_if("is_fake").alias("fake")
    )
    return counts_df.select(
        F.lit(",".join(columns)).alias("column_set"), "real", "fake"
    )
