"""Incrementally update a table's data dictionary from a stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.text import FLOATS
from tablewright.operators.profiling.dictionary import (
    MAX_CATEGORIES,
    basic_stats_sql,
    may_have_few_values,
)
from tablewright.operators.profiling.long_form import LongForm, profiled_value_sql
from tablewright.sources.stored import KeyedTable
from tablewright.sources.tables import create_small_df
from tablewright.streaming.job import StreamJob


class LiveProfile(StreamJob):
    """Merges each micro-batch's statistics into one stored row per flat column, without rescanning earlier data.

    Each stored row also holds the exact min and max and, while cardinality stays low, the distinct values.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        max_categories: int = MAX_CATEGORIES,
    ):
        super().__init__(spark, folder)
        self.max_categories = max_categories
        self._form = LongForm({"stream": create_small_df(spark, [], schema)})
        self._value = StructType(
            [StructField(*slot) for slot in self._form.slots.items()]
        ).simpleString()
        state_schema = f"""column_name string, row_count bigint, null_count bigint, min_value string, max_value string,
            max_length int, category_count int, least {self._value}, greatest {self._value}, few array<{self._value}>"""
        self._dictionary = KeyedTable(
            spark,
            f"{self.folder}/dictionary",
            state_schema,
            ["column_name"],
            bucketed=False,
        )

    def read(self) -> DataFrame:
        return self._dictionary.read().drop("least", "greatest", "few")

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.writeStream.foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_stats_df = self._summarize(batch_df)
        distinct_sql = "array_distinct(flatten(collect_list(few)))"
        merged_df = (
            batch_stats_df.unionByName(
                self._dictionary.read().select(batch_stats_df.columns)
            )
            .groupBy("column_name")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("null_count").alias("null_count"),
                F.max("max_length").alias("max_length"),
                F.min("least").alias("least"),
                F.max("greatest").alias("greatest"),
                F.expr(
                    f"if(count(few) = count(*) AND size({distinct_sql}) <= {self.max_categories}, {distinct_sql}, NULL) AS few"
                ),
            )
        )
        min_max_exprs = (
            f"{self._form.text('least.{}')} AS min_value",
            f"{self._form.text('greatest.{}')} AS max_value",
        )
        self._dictionary.upsert(
            merged_df.selectExpr(
                "*", *min_max_exprs, "array_size(few) AS category_count"
            ),
            version=batch_id,
        )

    def _summarize(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a batch without shuffling its rows. Collect distinct values only for low-cardinality columns."""
        low_cardinality_columns = may_have_few_values(batch_df, self.max_categories)

        def build_column_summary(field: StructField) -> Column:
            def to_struct_sql(value_sql: str) -> str:
                return f"if({value_sql} IS NULL, NULL, struct({self._form.in_slots(value_sql, field)}))"

            value_sql = profiled_value_sql(field)
            if isinstance(field.dataType, FLOATS):
                value_sql = f"if({value_sql} = 0, abs({value_sql}), {value_sql})"
            distinct_sql = (
                f"transform(collect_set({value_sql}), found -> {to_struct_sql('found')})"
                if field.name in low_cardinality_columns
                else "NULL"
            )
            stats = F.expr(f"""struct({basic_stats_sql(field)},
                {to_struct_sql(f"min({value_sql})")} AS least, {to_struct_sql(f"max({value_sql})")} AS greatest,
                cast({distinct_sql} AS array<{self._value}>) AS few)""")
            return F.struct(
                F.lit(field.name).alias("column_name"), stats.alias("figures")
            )

        summaries_df = batch_df.agg(
            F.array(*map(build_column_summary, batch_df.schema)).alias("summaries")
        )
        return summaries_df.selectExpr("inline(summaries)").select(
            "column_name", "figures.*"
        )
