"""Input loaders and constants shared across jobs."""

import json
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.draws import Seed
from tablewright.operators.generation.pools import Pools, check_lookups, tables_as_pools
from tablewright.operators.specs.parsing import parse_column_rules, normalize_specs
from tablewright.sources.tables import read_table, read_tables, repartition_small_table

ROSTER_TABLES = ("orgs", "people", "enrollments")
ENROLLMENT_MEASURES = ("credits", "attendance", "study_hours", "score", "fee")

# Number of batches used to merge a backlog into a stored table.
BACKLOG_BATCHES = 2

# Synthetic users use a portable seed so that consumers can reproduce them without Spark.
PORTABLE_SEED = Seed(portable=True)


def read_roster_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, ROSTER_TABLES)


def read_spec_texts(
    spark: SparkSession, data_dir: str, table_name: str = "spec_files"
) -> DataFrame:
    return repartition_small_table(
        read_table(spark, data_dir, table_name).select("spec_path", "body")
    )


def load_value_pools(spark: SparkSession, data_dir: str) -> Pools:
    return Pools.of(read_table(spark, data_dir, "value_pools"))


def get_users_spec() -> dict:
    """Return the synthetic users spec. Its lookup column requires the pool from `load_nation_pool`."""
    return json.loads((files(__package__) / "users.json").read_text(encoding="utf-8"))


def load_nation_pool(spark: SparkSession, data_dir: str) -> Pools:
    return Pools.of(
        tables_as_pools(
            spark, {"nation": read_table(spark, data_dir, "nation").select("n_name")}
        )
    )


def load_validated_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column rules for all spec files, with lookups validated against the value pools."""
    rules_df = parse_column_rules(normalize_specs(read_spec_texts(spark, data_dir)))
    return check_lookups(rules_df, read_table(spark, data_dir, "value_pools"))
