"""Materialize intermediate results to shared storage so they survive executor loss."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from tablewright.session import ensure_checkpoint_dir, new_work_path
from tablewright.sources.tables import write_table


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute the named aggregate metrics in the same pass."""
    observed_df, observation = observe(df, **measures)
    return materialize(observed_df), observation.get


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table, which is smaller than a checkpoint and supports column pruning."""
    return write_table(df, new_work_path(df.sparkSession, "table"))


def pin_table(df: DataFrame, **measures: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize_with_metrics`, but backed by Parquet. Use it for iterative state and frequently scanned data.

    A checkpoint inherits its plan's size estimate, which a self-join squares on every iteration. A written table
    has accurate size statistics, so later joins are planned well regardless of the number of iterations.
    """
    observed_df, observation = observe(df, **measures)
    return materialize_as_parquet(observed_df), observation.get


def observe(df: DataFrame, **measures: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics to be computed during the next action."""
    observation = Observation()
    return (
        df.observe(observation, *(expr.alias(name) for name, expr in measures.items())),
        observation,
    )
