"""Row numbers and running aggregates that avoid sending an entire table or key to a single task.

Rows are range-partitioned into partitions of similar size. Each partition is processed independently, then
adjusted by the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import nested_literal
from tablewright.operators.lineage import materialize_with_metrics

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID in the upper bits.
ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers in the given order as `output_col`. Return the DataFrame and its row count."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partition_id = F.shiftright(output_col, ROW_BITS).cast("int")
    indexed_df, metrics = materialize_with_metrics(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id()),
        rows=F.count("*"),
        last_slice=F.max(partition_id),
    )
    if not metrics["last_slice"]:
        return indexed_df, metrics["rows"]
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(metrics["last_slice"])), initial=0
        )
    )
    row_number = nested_literal(offsets, "array<bigint>")[partition_id] + F.col(
        output_col
    ) % (1 << ROW_BITS)
    return indexed_df.withColumn(output_col, row_number), metrics["rows"]


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    greatest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same keys, excluding the current row.

    `sums` and `greatest` map output column names to the expressions to aggregate. With no preceding rows, a sum is 0
    and a maximum is null. `order_by` must be unique within each key. Null is treated as a regular key value.
    """
    sums, greatest = sums or {}, greatest or {}
    agg_funcs = {name: F.sum for name in sums} | {name: F.max for name in greatest}
    agg_inputs = {**sums, **greatest}

    def preceding_window(partition_cols: Sequence[str], order_cols: Sequence[str]):
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    helper_cols = {
        "_key": F.struct(*keys) if keys else F.lit(0),
        "_slice": F.spark_partition_id(),
    }
    partitioned_df, metrics = materialize_with_metrics(
        df.repartitionByRange(*keys, *order_by).withColumns(helper_cols),
        last_slice=F.max("_slice"),
    )
    output_cols = {
        name: agg(agg_inputs[name]).over(preceding_window(["_slice", *keys], order_by))
        for name, agg in agg_funcs.items()
    }
    output_cols |= {name: F.coalesce(output_cols[name], F.lit(0)) for name in sums}

    if metrics["last_slice"]:
        totals_df = partitioned_df.groupBy("_key", "_slice").agg(
            *(agg(agg_inputs[name]).alias(name) for name, agg in agg_funcs.items())
        )
        carry_window = preceding_window(["_key"], ["_slice"])
        carry_struct = F.struct(
            *(
                agg(name).over(carry_window).alias(name)
                for name, agg in agg_funcs.items()
            )
        )
        carry_df = totals_df.select(
            "_key",
            "_slice",
            F.when(F.count("*").over(carry_window) > 0, carry_struct).alias("_carried"),
        )
        # Only a partition's first key can continue from an earlier partition, so this broadcasts at most one row each.
        partitioned_df = partitioned_df.join(
            F.broadcast(carry_df.where("_carried IS NOT NULL")),
            ["_key", "_slice"],
            "left",
        )
        output_cols |= {
            name: output_cols[name] + F.coalesce(F.col("_carried")[name], F.lit(0))
            for name in sums
        }
        output_cols |= {
            name: F.greatest(output_cols[name], F.col("_carried")[name])
            for name in greatest
        }
    return partitioned_df.withColumns(output_cols).drop("_key", "_slice", "_carried")
