"""Helpers for plain Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.session import configure_session
from tablewright.sources.files import without_wildcards

_SPLIT_BYTES = 128 << 20


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<base_dir>/<name>.parquet`."""
    return configure_session(spark).read.parquet(
        without_wildcards(f"{base_dir}/{name}.parquet")
    )


def read_tables(
    spark: SparkSession, base_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}


def repartition_small_table(table: DataFrame) -> DataFrame:
    """Repartition a small table with few input files across all cores, ahead of expensive per-row work.

    Other tables are returned unchanged. The first column must be the table's ID.
    """
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    if len(table.inputFiles()) >= parallelism:
        return table
    # Large files need no shuffle, since Spark splits them automatically.
    size_bytes = int(str(table._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    return (
        table.repartition(parallelism, table.columns[0])
        if size_bytes < parallelism * _SPLIT_BYTES
        else table
    )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(without_wildcards(path))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows on the driver, without starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
