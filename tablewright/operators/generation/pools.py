"""Value pools: the lists that lookup columns sample from."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import evaluate_once
from tablewright.functions.text import NESTED, quoted, to_exact_text
from tablewright.operators.joins import join_key_aggregates, with_join_hint
from tablewright.operators.lineage import materialize_with_metrics
from tablewright.operators.ordering import number_rows
from tablewright.sources.tables import create_small_df

POOL_KEYS = ["pool", "pool_column"]

_ROW_OVERHEAD = 48


@dataclass(frozen=True)
class Pools:
    """Pools with deduplicated, indexed entries, so that sampling picks an index and a lookup is an equi-join.

    `entries` has `entry_no` and `entry`. `lists` has one row per pool and column, with its index range.
    `earlier` is the instance that the most recent pools were appended to.
    """

    entries: DataFrame
    lists: DataFrame
    count: int
    size_bytes: int
    earlier: "Pools | None" = None

    @classmethod
    def of(cls, value_pools: DataFrame, first_no: int = 0) -> "Pools":
        """Deduplicate and index a table of `pool_name`, `column_name`, `entry` and, for non-strings, `entry_type`."""
        entry_type = (
            F.col("entry_type")
            if "entry_type" in value_pools.columns
            else F.lit("string")
        )
        distinct = (
            get_pool_entries(value_pools)
            .select(*POOL_KEYS, "entry", entry_type.alias("entry_type"))
            .distinct()
        )
        numbered, count = number_rows(distinct, [*POOL_KEYS, "entry"], "entry_no")
        entries = numbered.withColumn("entry_no", F.col("entry_no") + first_no)
        ranges = entries.groupBy(*POOL_KEYS, "entry_type").agg(
            F.min("entry_no").alias("first_entry"),
            F.max("entry_no").alias("last_entry"),
            F.sum(F.octet_length("entry")).alias("text_bytes"),
            F.bit_xor(F.xxhash64("entry_type", "entry")).alias("digest"),
        )
        lists, metrics = materialize_with_metrics(
            ranges, text_bytes=F.sum("text_bytes")
        )
        size_bytes = (metrics["text_bytes"] or 0) + count * _ROW_OVERHEAD
        return cls(entries.select("entry_no", "entry"), lists, count, size_bytes)

    def followed_by(self, other: "Pools") -> "Pools":
        """Append pools whose indices start at this instance's `count`."""
        return Pools(
            self.entries.unionByName(other.entries),
            self.lists.unionByName(other.lists),
            self.count + other.count,
            self.size_bytes + other.size_bytes,
            self,
        )

    def leading(self, max_bytes: int) -> "Pools | None":
        """Return the longest prefix of the appended pools that fits in `max_bytes`, or None if none fits."""
        pools = self
        while pools and pools.size_bytes > max_bytes:
            pools = pools.earlier
        return pools

    def between(self, start: int, count: int, entry_bytes: float) -> "Pools":
        """Filter entries to one index range, so that a small list can be broadcast even when another is very large."""
        entries = self.entries.where(
            F.col("entry_no").between(start, start + count - 1)
        )
        return replace(
            self, entries=entries, size_bytes=int(count * (entry_bytes + _ROW_OVERHEAD))
        )

    def bind(self, rules: DataFrame) -> DataFrame:
        """Set the index range and clear `problem` for each unresolved lookup that has a matching list."""
        is_matched = "problem = 'empty_pool' AND first_entry IS NOT NULL"
        updates = {
            "problem": f"if({is_matched}, NULL, problem)",
            "low": f"if({is_matched}, first_entry, low)",
            "high": f"if({is_matched}, last_entry, high)",
            "data_type": f"if({is_matched}, coalesce(data_type, entry_type), data_type)",
            "entry_bytes": f"if({is_matched}, text_bytes / (last_entry - first_entry + 1), entry_bytes)",
            "entries_digest": f"if({is_matched}, digest, entries_digest)",
        }
        joined = rules.join(self.lists, POOL_KEYS, "left")
        bound = joined.withColumns(
            {name: F.expr(value) for name, value in updates.items()}
        )
        return bound.drop(
            "entry_type", "first_entry", "last_entry", "text_bytes", "digest"
        )

    def fetch(self, samples: DataFrame) -> DataFrame:
        """Replace the `entry_no` of each row with its `entry`."""
        return samples.join(
            with_join_hint(self.entries, self.size_bytes), "entry_no", "left"
        ).drop("entry_no")

    def fetch_many(self, samples: DataFrame) -> DataFrame:
        """Replace each row's `entry_nos` array with its `entries`. The pools must be small enough to broadcast."""
        lookup_df = self.entries.selectExpr(
            "min(entry_no) AS _first_no",
            "sort_array(collect_list(struct(entry_no, entry))).entry AS _listed",
        )
        entries = F.expr(
            "transform(entry_nos, no -> get(_listed, int(no - _first_no)))"
        )
        joined = samples.join(F.broadcast(lookup_df), F.size("entry_nos") > 0, "left")
        return joined.withColumn("entries", evaluate_once(entries)).drop(
            "entry_nos", *lookup_df.columns
        )


def get_pool_entries(value_pools: DataFrame) -> DataFrame:
    """Drop null entries and rename the join key columns to match those of lookup rules."""
    return value_pools.dropna(subset="entry").withColumnsRenamed(
        {"pool_name": "pool", "column_name": "pool_column"}
    )


def check_lookups(rules: DataFrame, value_pools: DataFrame) -> DataFrame:
    """Clear `problem` for each lookup with a matching pool. Cheaper than `Pools.bind` when no sampling is needed."""
    pool_keys = (
        get_pool_entries(value_pools)
        .select(*POOL_KEYS)
        .distinct()
        .withColumn("_served", F.lit(True))
    )
    problem = F.expr("if(problem = 'empty_pool' AND _served, NULL, problem)")
    return (
        join_key_aggregates(rules, pool_keys, POOL_KEYS, "left")
        .withColumn("problem", problem)
        .drop("_served")
    )


def tables_as_pools(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot each table into a pool of the same name, with one list per non-nested column."""
    pools = [
        create_small_df(
            spark,
            [],
            "pool_name string, column_name string, entry_type string, entry string",
        )
    ]
    for name, table in tables.items():
        cells = [
            F.struct(
                F.lit(name).alias("pool_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("entry_type"),
                F.expr(to_exact_text(quoted(field.name), field.dataType)).alias(
                    "entry"
                ),
            )
            for field in table.schema
            if not isinstance(field.dataType, NESTED)
        ]
        pools.append(table.select(F.inline(F.array(*cells))))
    return reduce(DataFrame.unionByName, pools)
