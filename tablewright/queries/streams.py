"""Jobs that backfill the streaming results from history tables. See `streaming.job.replay`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.runs import table_of
from tablewright.plans.stores import split_into_batches
from tablewright.queries.inputs import (
    BACKLOG_BATCHES,
    PORTABLE_SEED,
    load_nation_pool,
    load_value_pools,
    get_users_spec,
)
from tablewright.session import new_work_path
from tablewright.sources import schemas
from tablewright.sources.datasets import count_stored_rows
from tablewright.sources.tables import read_table
from tablewright.streaming.fake_feed import FakeFeed
from tablewright.streaming.job import JobFactory, replay
from tablewright.streaming.logs import FailureRate, UnsavedDatasets
from tablewright.streaming.profile import LiveProfile
from tablewright.streaming.run_progress import RunProgress
from tablewright.streaming.spec_inbox import SpecInbox

# Each source table's declared schema and arrival-order column.
_SOURCES = {
    "spec_edits": (schemas.SPEC_EDITS, "received_at"),
    "enrollments": (schemas.ENROLLMENTS, "recorded_at"),
    "run_outcomes": (schemas.RUN_OUTCOMES, "outcome_id"),
    "run_log": (schemas.RUN_LOG, "line_id"),
}


def stream_spec_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one dataset per edited spec, and report the edit each was built from and its stored row count."""
    spec_states = _replay_source(
        spark,
        data_dir,
        "spec_edits",
        partial(SpecInbox, pools=load_value_pools(spark, data_dir)),
    )
    built_specs = spec_states.where("output_path IS NOT NULL")
    specs_with_counts = built_specs.join(
        count_stored_rows(built_specs), "output_path", "left"
    )
    return specs_with_counts.unionByName(
        spec_states.where("output_path IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "spec_path",
        "latest_edit_id",
        "built_edit_id",
        "row_count AS rows_stored",
        "state",
    )


def stream_fake_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one deterministic synthetic user per enrollment ID to a JSON Lines dataset, and return that dataset."""
    users = table_of(
        spark, get_users_spec(), load_nation_pool(spark, data_dir), PORTABLE_SEED
    )
    records = _replay_source(
        spark,
        data_dir,
        "enrollments",
        partial(FakeFeed, table=users, key="enrollment_id"),
    )
    return records.withColumnRenamed("user_id", "enrollment_id")


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the number of completed, failing and recovered specs per run."""
    return _replay_source(spark, data_dir, "run_outcomes", RunProgress)


def stream_log_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the dataset failure rate over one-hour sliding windows of the run logs."""
    return _replay_source(spark, data_dir, "run_log", FailureRate)


def stream_unsaved_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the datasets that the logs show as requested but not saved."""
    return _replay_source(spark, data_dir, "run_log", UnsavedDatasets)


def stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the enrollments data dictionary without rereading earlier rows."""
    return _replay_source(
        spark, data_dir, "enrollments", partial(LiveProfile, schema=schemas.ENROLLMENTS)
    )


def _replay_source(
    spark: SparkSession, data_dir: str, table_name: str, job_factory: JobFactory
) -> DataFrame:
    schema, arrival_column = _SOURCES[table_name]
    batches = split_into_batches(
        read_table(spark, data_dir, table_name), arrival_column, BACKLOG_BATCHES
    )
    return replay(batches, schema, job_factory, new_work_path(spark, "stream"))
