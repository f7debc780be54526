"""Jobs that process the requests, logs and outcomes of past runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.lineage import materialize
from tablewright.operators.runs import logs, outcomes
from tablewright.operators.runs.requests import resolve_requests
from tablewright.plans.manifest import Manifest
from tablewright.plans.stores import DatasetRegistry, split_into_batches
from tablewright.queries.inputs import BACKLOG_BATCHES
from tablewright.session import new_work_path
from tablewright.sources.tables import read_table, repartition_small_table, write_table


def resolve_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve or reject each run request, and write the accepted requests as planned runs."""
    requests, spec_files = (
        read_table(spark, data_dir, name) for name in ("run_requests", "spec_files")
    )
    resolved = materialize(resolve_requests(requests, spec_files))
    write_table(
        resolved.where("refusal IS NULL").drop("refusal"),
        new_work_path(spark, "planned-runs"),
    )
    return resolved.select(
        "request_id",
        "output_root",
        "run_id",
        "run_id_stem",
        "id_source",
        "concurrency",
        "spec_count",
        "refusal",
    )


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load past outcomes into a manifest, and return it with attempt numbers and a latest-outcome flag."""
    manifest = Manifest(spark, new_work_path(spark, "output"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "run_outcomes"), "finished_at", BACKLOG_BATCHES
    ):
        manifest.append(batch)
    return outcomes.with_attempt_history(manifest.read()).select(
        "outcome_id",
        "run_id",
        "attempt_id",
        "attempt_no",
        "spec_path",
        "dataset_name",
        "status",
        "error_code",
        "rows_written",
        "output_path",
        "finished_at",
        "is_latest",
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count specs, successes and failures for every attempt of every run."""
    return outcomes.summarize_attempts(read_table(spark, data_dir, "run_outcomes"))


def run_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse run logs into a table of typed events. The stored table keeps the raw text of unrecognized lines."""
    parsed = logs.parse_lines(
        repartition_small_table(read_table(spark, data_dir, "run_log")).distinct()
    )
    events = parsed.withColumn(
        "line_text", F.expr("if(kind IN ('unparsed', 'other'), line_text, NULL)")
    )
    return write_table(events, new_work_path(spark, "log-events")).drop(
        "spec_count", "line_text"
    )


def run_log_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split appended logs into attempts, and identify incomplete attempts."""
    return logs.extract_log_attempts(
        repartition_small_table(read_table(spark, data_dir, "run_log"))
    )


def run_log_to_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store each dataset's outcome from interleaved log lines."""
    log_outcomes = logs.extract_log_outcomes(
        repartition_small_table(read_table(spark, data_dir, "run_log"))
    )
    return write_table(log_outcomes, new_work_path(spark, "rebuilt-manifest"))


def dataset_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert past outcomes into a registry that maps each output path to the attempt that wrote its current data."""
    registry = DatasetRegistry(spark, new_work_path(spark, "registry"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "run_outcomes"), "outcome_id", BACKLOG_BATCHES
    ):
        registry.merge(batch)
    return registry.read()


def stale_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan an incremental rebuild: find specs that were never built, are failing, or changed since their last build."""
    return outcomes.classify_staleness(
        read_table(spark, data_dir, "spec_files"),
        read_table(spark, data_dir, "run_outcomes"),
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each spec's streaks of consecutive failures and when it recovered."""
    return outcomes.find_failure_streaks(read_table(spark, data_dir, "run_outcomes"))


def run_throughput_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, failures and build times per week and file format."""
    return outcomes.compute_weekly_throughput(
        read_table(spark, data_dir, "run_outcomes")
    )


def run_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each attempt's peak number of concurrent dataset builds with the default limit."""
    return outcomes.compute_peak_concurrency(
        read_table(spark, data_dir, "run_outcomes")
    )
