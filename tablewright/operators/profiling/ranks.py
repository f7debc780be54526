"""Exact ranks of numeric columns, and the correlations and quantiles derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import nested_literal, finite_or_null
from tablewright.functions.text import quoted
from tablewright.operators.lineage import materialize, materialize_with_metrics
from tablewright.operators.ordering import with_preceding_aggregates
from tablewright.session import get_broadcast_threshold


@dataclass(frozen=True)
class Ranks:
    """The distinct finite values of the selected columns, with their ranks.

    Ranks are computed from value counts, so rows are never sorted and ties add no cost. `rank_j` is a value's average
    rank among the rows where column j is non-null. `filled` and `distinct` are per-column non-null and distinct counts.
    """

    names: Sequence[str]
    rows: DataFrame
    values: DataFrame
    filled: Sequence[int]
    distinct: Sequence[int]

    @classmethod
    def of(cls, table: DataFrame, columns: Sequence[str]) -> "Ranks":
        col_indices = range(len(columns))
        rows_df = table.select(
            *(
                finite_or_null(quoted(name)).alias(f"x_{i}")
                for i, name in enumerate(columns)
            )
        )
        value_counts_df = (
            rows_df.select(
                "*", F.posexplode(F.array(*rows_df.columns)).alias("column_no", "value")
            )
            .dropna(subset="value")
            .groupBy("column_no", "value")
            .agg(*(F.count(f"x_{j}").alias(f"n_{j}") for j in col_indices))
        )
        cumulative_df = with_preceding_aggregates(
            value_counts_df,
            ["column_no"],
            ["value"],
            sums={f"below_{j}": F.col(f"n_{j}") for j in col_indices},
        )
        ranked_df = cumulative_df.selectExpr(
            "column_no",
            "value",
            f"array({', '.join(f'n_{j}' for j in col_indices)})[column_no] AS n",
            f"array({', '.join(f'below_{j}' for j in col_indices)})[column_no] AS below",
            *(f"below_{j} + (n_{j} + 1) / 2 AS rank_{j}" for j in col_indices),
        )
        non_null_aggs = {
            f"filled_{i}": F.expr(f"sum(if(column_no = {i}, n, 0))")
            for i in col_indices
        }
        distinct_aggs = {
            f"distinct_{i}": F.expr(f"count_if(column_no = {i})") for i in col_indices
        }
        values_df, metrics = materialize_with_metrics(
            ranked_df, **non_null_aggs, **distinct_aggs
        )
        return cls(
            columns,
            rows_df,
            values_df,
            [metrics[name] or 0 for name in non_null_aggs],
            [metrics[name] for name in distinct_aggs],
        )

    def correlations(self) -> DataFrame:
        """Compute `n`, `pearson` and `spearman` for each column pair, over the rows where both are non-null."""
        col_indices = range(len(self.names))
        # An all-null row does not affect the statistics, but keeps every pair in the result for an empty table.
        rows_df = self.rows.union(
            self.rows.sparkSession.range(0, 1, 1, 1).selectExpr(
                *("double(NULL)" for _ in col_indices)
            )
        )
        rows_df = self._with_ranks(rows_df)
        pairs_sql = ", ".join(
            f"struct({i} AS a, {j} AS b, nvl2(x_{j}, x_{i}, NULL) AS x, nvl2(x_{i}, x_{j}, NULL) AS y, "
            f"nvl2(x_{j}, ranks_{i}[{j}], NULL) AS rank_x, nvl2(x_{i}, ranks_{j}[{i}], NULL) AS rank_y)"
            for i, j in combinations(sorted(col_indices, key=self.names.__getitem__), 2)
        )

        def correlation_sql(x: str, y: str) -> str:
            coefficient_sql = (
                f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
            )
            return f"if(min(x) < max(x) AND min(y) < max(y), {coefficient_sql}, NULL)"

        correlations_df = (
            rows_df.selectExpr(f"inline(array({pairs_sql}))")
            .groupBy("a", "b")
            .agg(
                F.count("x").alias("n"),
                F.expr(f"{correlation_sql('x', 'y')} AS pearson"),
                F.expr(f"{correlation_sql('rank_x', 'rank_y')} AS spearman"),
            )
        )
        col_names = nested_literal(list(self.names), "array<string>")
        return correlations_df.select(
            col_names[F.col("a")].alias("column_a"),
            col_names[F.col("b")].alias("column_b"),
            "n",
            "pearson",
            "spearman",
        )

    def quantiles(self, num_steps: int) -> DataFrame:
        """Return each column's exact quantile `value` for each `step` from 0 (minimum) to `num_steps` (maximum)."""
        counts_df = self.values.withColumn(
            "filled",
            nested_literal(list(self.filled), "array<bigint>")[F.col("column_no")],
        )
        step_ranges_df = counts_df.selectExpr(
            "column_no",
            "value",
            f"if(below = 0, 0, below * {num_steps} div filled + 1) AS first_step",
            f"(below + n) * {num_steps} div filled AS last_step",
        )
        return step_ranges_df.where("first_step <= last_step").selectExpr(
            "column_no", "explode(sequence(first_step, last_step)) AS step", "value"
        )

    def _with_ranks(self, df: DataFrame) -> DataFrame:
        """Add a `ranks_i` array for each `x_i`. If the ranks are too large to broadcast, unpivot, join and pivot back."""
        col_indices = range(len(self.names))
        ranks_df = self.values.select(
            "column_no",
            "value",
            F.array(*(f"rank_{j}" for j in col_indices)).alias("ranks"),
        )
        if max(self.distinct) * 8 * (len(col_indices) + 5) <= get_broadcast_threshold(
            df.sparkSession
        ):
            for i in col_indices:
                column_ranks_df = ranks_df.where(f"column_no = {i}").selectExpr(
                    f"value AS x_{i}", f"ranks AS ranks_{i}"
                )
                df = df.join(F.broadcast(column_ranks_df), f"x_{i}", "left")
            return df
        indexed_df = materialize(
            df.selectExpr("monotonically_increasing_id() AS row", "array(*) AS values")
        )
        cells_df = indexed_df.selectExpr("row", "posexplode(values) AS (column_no, x)")
        # Salt null join keys with the row ID; otherwise they would all be shuffled to one task.
        joined_df = cells_df.withColumn("value", F.coalesce("x", "row")).join(
            ranks_df, ["column_no", "value"], "left"
        )
        ranked_cells_df = joined_df.withColumn("ranks", F.expr("nvl2(x, ranks, NULL)"))
        pivot_exprs = (
            f"max(if(column_no = {i}, {name}, NULL)) AS {name}_{i}"
            for i in col_indices
            for name in ("x", "ranks")
        )
        return ranked_cells_df.groupBy("row").agg(*map(F.expr, pivot_exprs))
