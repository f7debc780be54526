"""Uniform and weighted sampling of rows from tables of any size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import nested_literal, int_div
from tablewright.functions.draws import Draws, Seed
from tablewright.operators.joins import with_join_hint
from tablewright.operators.lineage import materialize_with_metrics
from tablewright.operators.ordering import number_rows, with_preceding_aggregates
from tablewright.operators.spans import expand_rows
from tablewright.session import estimate_task_count

_ROW_BYTES = 64


def create_numbered_rows(
    spark: SparkSession, num_rows: int, column_name: str, first: int = 0
) -> DataFrame:
    """Create `num_rows` rows with consecutive numbers in `column_name`."""
    return spark.range(
        first, first + num_rows, 1, estimate_task_count(spark, num_rows * _ROW_BYTES)
    ).toDF(column_name)


def sample_parent_keys(
    parents: DataFrame, order_by: Sequence[str], num_rows: int, seed: Seed, dataset: str
) -> DataFrame:
    """Sample `num_rows` parent rows uniformly with replacement, numbering the results in `row_no`.

    `order_by` must uniquely identify each parent. It makes sampling deterministic regardless of storage layout.
    """
    numbered, parent_count = number_rows(parents, order_by, "_parent_no")
    if not parent_count:
        raise ValueError("The parent table is empty, so there is no key to draw")
    size_bytes = numbered.select(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()[0]
    parent_index = seed.draws(dataset, "parent", F.col("row_no")).below(parent_count)
    children = create_numbered_rows(
        parents.sparkSession, num_rows, "row_no"
    ).withColumn("_parent_no", parent_index)
    return children.join(with_join_hint(numbered, size_bytes), "_parent_no").drop(
        "_parent_no"
    )


@dataclass(frozen=True)
class WeightedLists:
    """Named lists of values for weighted sampling.

    `tickets` holds each value's cumulative weight range. A list's total weight is split into about as many buckets as
    it has values, and a value is replicated to every bucket that its range overlaps. Sampling is then an equi-join
    that matches two candidates on average, and a high-weight value is spread over many join keys to avoid skew.
    """

    tickets: DataFrame
    totals: Mapping[str, int]
    bucket_widths: Mapping[str, int]
    sizes: Mapping[str, int]

    @classmethod
    def of(cls, entries: DataFrame, list_names: Sequence[str]) -> "WeightedLists":
        """Build lists from rows of `list_name`, `value` and integer `weight`, summing each value's positive weights."""
        valid_entries = entries.where(F.col("list_name").isin(*list_names)).where(
            "value IS NOT NULL AND weight > 0"
        )
        metric_exprs = {}
        for i, name in enumerate(list_names):
            in_list = F.col("list_name") == name
            metric_exprs[f"total_{i}"] = F.sum(F.when(in_list, F.col("weight")))
            metric_exprs[f"count_{i}"] = F.count_if(in_list)
            metric_exprs[f"bytes_{i}"] = F.sum(
                F.when(in_list, F.expr(f"octet_length(string(value)) + {_ROW_BYTES}"))
            )
        aggregated = valid_entries.groupBy("list_name", "value").agg(
            F.sum("weight").alias("weight")
        )
        weights, metrics = materialize_with_metrics(aggregated, **metric_exprs)
        totals, counts, sizes = (
            {name: metrics[f"{metric}_{i}"] or 0 for i, name in enumerate(list_names)}
            for metric in ("total", "count", "bytes")
        )
        widths = {
            name: -(-totals[name] // counts[name])
            for name in list_names
            if counts[name]
        }

        ranges = with_preceding_aggregates(
            weights, ["list_name"], ["value"], sums={"first_ticket": F.col("weight")}
        )
        ranges = ranges.withColumn("last_ticket", F.expr("first_ticket + weight - 1"))
        width = nested_literal(widths, "map<string, bigint>")[F.col("list_name")]
        first_bucket = int_div(F.col("first_ticket"), width)
        last_bucket = int_div(F.col("last_ticket"), width)
        spans = ranges.withColumn("buckets", last_bucket - first_bucket + 1)
        replicated = expand_rows(
            spans, ["first_ticket"], "buckets", "place", 2 * sum(sizes.values())
        )
        return cls(
            replicated.withColumn("bucket", first_bucket + F.col("place")),
            totals,
            widths,
            sizes,
        )

    def draw(
        self, df: DataFrame, list_name: str, output_col: str, draws: Draws
    ) -> DataFrame:
        """Add a column of values sampled from one list. The column is null if the list's total weight is zero."""
        if not self.totals[list_name]:
            return df.withColumn(
                output_col, F.lit(None).cast(self.tickets.schema["value"].dataType)
            )
        weight_ranges = self.tickets.where(F.col("list_name") == list_name).selectExpr(
            "bucket AS _bucket",
            "first_ticket AS _first",
            "last_ticket AS _last",
            "value AS _value",
        )
        return (
            df.withColumn("_ticket", draws.below(self.totals[list_name]))
            .withColumn(
                "_bucket", int_div(F.col("_ticket"), self.bucket_widths[list_name])
            )
            .join(with_join_hint(weight_ranges, 2 * self.sizes[list_name]), "_bucket")
            .where("_ticket BETWEEN _first AND _last")
            .withColumn(output_col, F.col("_value"))
            .drop("_ticket", "_bucket", "_first", "_last", "_value")
        )


def build_weighted_pools(
    value_pools: DataFrame, list_names: Sequence[str]
) -> WeightedLists:
    """Build weighted lists from a pools table. Each list name has the form `pool.column`."""
    pool_names = {name.rpartition(".")[0] for name in list_names}
    entries = value_pools.where(F.col("pool_name").isin(*pool_names)).selectExpr(
        "concat(pool_name, '.', column_name) AS list_name", "entry AS value", "weight"
    )
    return WeightedLists.of(entries, list(dict.fromkeys(list_names)))


def sample_weighted_entries(
    df: DataFrame,
    row_no: Column,
    lists: WeightedLists,
    columns: Mapping[str, str],
    seed: Seed,
    dataset: str,
) -> DataFrame:
    """Add columns that are sampled independently by weight. `columns` maps each new column to its list name."""
    for output_col, list_name in columns.items():
        df = lists.draw(
            df, list_name, output_col, seed.draws(dataset, output_col, row_no)
        )
    return df
