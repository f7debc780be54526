"""Reports built from run manifest rows.

Rows are deduplicated by `outcome_id`. Outcomes are ordered by `finished_at`, then
`outcome_id`. An outcome is a success if its status is exactly `ok`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.paths import is_spec_file
from tablewright.functions.text import interval_since_epoch
from tablewright.operators.joins import join_key_aggregates
from tablewright.operators.ordering import with_preceding_aggregates
from tablewright.operators.runs.requests import DEFAULT_CONCURRENCY


def deduplicate_outcomes(outcomes: DataFrame, *columns: str) -> DataFrame:
    """Select `outcome_id` and the given SQL expressions, and drop duplicate rows."""
    return outcomes.selectExpr("outcome_id", *columns).distinct()


def summarize_attempts(outcomes: DataFrame) -> DataFrame:
    """Count the specs, successes and failures of each attempt, and report its most frequent error."""
    deduplicated = deduplicate_outcomes(
        outcomes,
        "run_id",
        "attempt_id",
        "finished_at",
        "status = 'ok' AS ok",
        "if(status = 'ok', rows_written, NULL) AS rows_written",
        "if(status = 'ok', NULL, error_code) AS error_code",
    )
    by_error = deduplicated.groupBy("run_id", "attempt_id", "error_code").agg(
        F.count("*").alias("outcomes"),
        F.count_if("ok").alias("successes"),
        F.sum("rows_written").alias("rows_written"),
        F.max("finished_at").alias("finished_at"),
    )
    return by_error.groupBy("run_id", "attempt_id").agg(
        F.sum("outcomes").alias("total"),
        F.sum("successes").alias("successful"),
        F.expr("sum(outcomes - successes) AS failed"),
        F.expr("coalesce(sum(rows_written), 0) AS rows_written"),
        F.max("finished_at").alias("finished_at"),
        F.expr(
            "min(if(error_code IS NULL, NULL, struct(-outcomes, error_code))).error_code AS top_error"
        ),
    )


def with_attempt_history(outcomes: DataFrame) -> DataFrame:
    """Deduplicate outcomes and, per run, add `attempt_no` and flag each spec's latest outcome with `is_latest`."""
    attempt_starts = outcomes.groupBy("run_id", "attempt_id").agg(
        F.min("finished_at").alias("first_at")
    )
    ranked = with_preceding_aggregates(
        attempt_starts,
        ["run_id"],
        ["first_at", "attempt_id"],
        sums={"earlier": F.lit(1)},
    )
    attempts = ranked.selectExpr(
        "run_id", "attempt_id", "int(earlier + 1) AS attempt_no"
    )
    latest = outcomes.groupBy("run_id", "spec_path").agg(
        F.expr("max(struct(finished_at, outcome_id)) AS last")
    )
    flagged = outcomes.dropDuplicates(["outcome_id"]).join(
        latest.selectExpr("last.outcome_id", "true AS is_latest"), "outcome_id", "left"
    )
    return flagged.fillna({"is_latest": False}).join(attempts, ["run_id", "attempt_id"])


def get_latest_saves(saves: DataFrame) -> DataFrame:
    """Aggregate successful outcomes into one registry row per `output_path`. The input must be deduplicated."""
    registry = saves.groupBy("output_path").agg(
        F.expr(
            "max(struct(finished_at, outcome_id, run_id, attempt_id, spec_path, rows_written)) AS last"
        ),
        F.min("finished_at").alias("first_saved_at"),
        F.count("*").alias("times_saved"),
    )
    return registry.select(
        "output_path", "last.*", "first_saved_at", "times_saved"
    ).withColumnRenamed("finished_at", "last_saved_at")


def classify_staleness(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Classify each spec as `never_built`, `failing`, `changed` (since its last build) or `fresh`."""
    builds_by_spec = outcomes.where("status = 'ok'").groupBy("spec_path")
    latest_builds = builds_by_spec.agg(
        F.expr("max(struct(finished_at, outcome_id, run_id)) AS build")
    )
    failures = deduplicate_outcomes(
        outcomes.where("status != 'ok'"), "spec_path", "finished_at"
    )
    recent_failures = join_key_aggregates(
        failures, latest_builds, "spec_path", "left"
    ).where(
        "build IS NULL OR (finished_at, outcome_id) > (build.finished_at, build.outcome_id)"
    )
    specs = files.where(is_spec_file("spec_path")).join(
        latest_builds, "spec_path", "left"
    )
    return specs.join(
        recent_failures.groupBy("spec_path").agg(F.count("*").alias("failures")),
        "spec_path",
        "left",
    ).selectExpr(
        "spec_path",
        """CASE WHEN build IS NULL THEN 'never_built' WHEN failures > 0 THEN 'failing'
            WHEN modified_at > build.finished_at THEN 'changed' ELSE 'fresh' END AS state""",
        "build.finished_at AS last_built_at",
        "build.run_id AS last_run_id",
        "coalesce(failures, 0) AS failures_since",
    )


def find_failure_streaks(outcomes: DataFrame) -> DataFrame:
    """Find each streak of consecutive failures per spec, and the success that ends it.

    Uses gaps-and-islands grouping: a streak and its recovery share the same count of preceding successes.
    """
    deduplicated = deduplicate_outcomes(
        outcomes,
        "spec_path",
        "finished_at",
        "run_id",
        "error_code",
        "status = 'ok' AS ok",
    )
    with_streak_ids = with_preceding_aggregates(
        deduplicated,
        ["spec_path"],
        ["finished_at", "outcome_id"],
        sums={"streak": F.expr("int(ok)")},
    )
    by_run = with_streak_ids.groupBy("spec_path", "streak", "ok", "run_id").agg(
        F.expr("min(struct(finished_at, outcome_id, error_code)) AS first"),
        F.max("finished_at").alias("last_at"),
        F.count("*").alias("outcomes"),
    )
    streaks = by_run.groupBy("spec_path", "streak").agg(
        F.expr("min(first) FILTER (WHERE NOT ok) AS first"),
        F.expr("sum(outcomes) FILTER (WHERE NOT ok) AS failures"),
        F.expr("count_if(NOT ok) AS runs"),
        F.expr("max(last_at) FILTER (WHERE NOT ok) AS last_failed_at"),
        F.expr("max(last_at) FILTER (WHERE ok) AS recovered_at"),
    )
    return streaks.where("runs > 0").selectExpr(
        "spec_path",
        "first.outcome_id AS first_outcome_id",
        "first.error_code AS first_error",
        "failures",
        "runs",
        "first.finished_at AS first_failed_at",
        "last_failed_at",
        "recovered_at",
    )


def compute_weekly_throughput(outcomes: DataFrame) -> DataFrame:
    """Report volume, failures, throughput and exact duration percentiles per week and format, and per week overall."""
    has_valid_timing = "status = 'ok' AND rows_written IS NOT NULL AND duration_s > 0 AND duration_s < double('Infinity')"
    deduplicated = deduplicate_outcomes(
        outcomes,
        "date_sub(date(finished_at), weekday(date(finished_at))) AS week_start",
        "file_format AS own_format",
        "status != 'ok' AS failed",
        f"if({has_valid_timing}, duration_s, NULL) AS duration_s",
        f"if({has_valid_timing}, double(rows_written), NULL) AS rows_written",
    )
    by_duration = (
        deduplicated.selectExpr(
            "*", "stack(2, false, own_format, true, NULL) AS (all_formats, file_format)"
        )
        .groupBy(
            F.struct("week_start", "all_formats", "file_format").alias("line"),
            "duration_s",
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if("failed").alias("failed"),
            F.sum("rows_written").alias("rows_written"),
        )
    )
    timed_count = F.expr("if(duration_s IS NULL, 0, n)")
    ranked = with_preceding_aggregates(
        by_duration, ["line"], ["duration_s"], sums={"shorter": timed_count}
    )
    totals = ranked.groupBy("line").agg(F.sum(timed_count).alias("timed"))

    def build_percentile_sql(percent: int) -> str:
        return f"min(if((shorter + n) * 100 >= timed * {percent}, duration_s, NULL))"

    report = (
        join_key_aggregates(ranked, totals, "line")
        .groupBy("line")
        .agg(
            F.sum("n").alias("datasets"),
            F.sum("failed").alias("failed"),
            F.expr("sum(rows_written) / sum(duration_s * n) AS rows_per_second"),
            F.expr(f"{build_percentile_sql(50)} AS median_s"),
            F.expr(f"{build_percentile_sql(95)} AS p95_s"),
        )
    )
    return report.selectExpr("line.*", "* EXCEPT (line)")


def compute_peak_concurrency(
    outcomes: DataFrame, limit: int = DEFAULT_CONCURRENCY
) -> DataFrame:
    """Compute each attempt's peak number of concurrent dataset builds and its total busy time.

    Start and end events at the same timestamp are netted first, so back-to-back builds don't count as overlapping.
    """
    intervals = deduplicate_outcomes(
        outcomes.where("duration_s BETWEEN 0.001D AND 1e9"),
        "run_id",
        "attempt_id",
        f"bigint(cast({interval_since_epoch('finished_at')} AS decimal(18, 6)) * 1000000) AS end_us",
        "bigint(cast(duration_s AS decimal(13, 3)) * 1000) * 1000 AS length_us",
    )
    events = (
        intervals.selectExpr(
            "run_id",
            "attempt_id",
            "stack(2, end_us - length_us, 1, end_us, -1) AS (moment, change)",
        )
        .groupBy("run_id", "attempt_id", "moment")
        .agg(F.sum("change").alias("net"), F.expr("count_if(change > 0) AS started"))
    )
    running_totals = with_preceding_aggregates(
        events,
        ["run_id", "attempt_id"],
        ["moment"],
        sums={"in_flight": F.col("net")},
        greatest={"previous": F.col("moment")},
    )
    return running_totals.groupBy("run_id", "attempt_id").agg(
        F.sum("started").alias("datasets"),
        F.max("in_flight").alias("peak"),
        (F.max("in_flight") > limit).alias("over_default"),
        F.expr("sum(if(in_flight > 0, moment - previous, 0)) div 1000 AS busy_ms"),
    )
