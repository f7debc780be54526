"""Resolve entry point invocations into planned runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.paths import is_safe_name
from tablewright.operators.joins import join_key_aggregates
from tablewright.operators.ordering import number_rows
from tablewright.operators.specs.discovery import resolve_arguments

DEFAULT_OUTPUT = ".output"
DEFAULT_CONCURRENCY = 5

# Any odd multiplier permutes the 32-bit integers; this one also spreads consecutive values far apart.
_HASH_MULTIPLIER = 0x61C88647


def resolve_requests(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve each request's output root, run ID, concurrency and spec count, and set `refusal` if it can't run.

    The run ID comes from the argument, then the environment, and is otherwise generated from the request timestamp.
    """
    resolved = requests.selectExpr(
        "request_id",
        "spec_arg",
        "requested_at",
        f"coalesce(output_arg, '{DEFAULT_OUTPUT}') AS output_root",
        """CASE WHEN run_id_arg != '' THEN 'argument' WHEN run_id_env != '' THEN 'environment'
            ELSE 'made' END AS id_source""",
        """coalesce(nullif(run_id_arg, ''), nullif(run_id_env, ''),
            translate(left(string(requested_at), 19), ' -:', '-')) AS run_id_stem""",
        rf"""CASE WHEN concurrency_arg IS NULL THEN {DEFAULT_CONCURRENCY}
            WHEN concurrency_arg RLIKE r'\A[0-9]{{1,9}}\z' THEN nullif(try_cast(concurrency_arg AS int), 0)
            END AS concurrency""",
    )
    with_explicit_ids = resolved.where("id_source != 'made'").withColumn(
        "run_id", F.col("run_id_stem")
    )
    with_run_ids = with_explicit_ids.unionByName(
        _with_generated_run_ids(resolved.where("id_source = 'made'"))
    )
    with_spec_counts = join_key_aggregates(
        with_run_ids, resolve_arguments(requests, files), "spec_arg", "left"
    ).fillna({"spec_count": 0})
    rejection_reason = (
        F.when(
            F.col("spec_arg").isNull() | F.col("concurrency").isNull(),
            "invalid_arguments",
        )
        .when(~is_safe_name(F.col("run_id")), "invalid_run_id")
        .otherwise(F.col("problem"))
    )
    return with_spec_counts.withColumn("refusal", rejection_reason).drop(
        "address", "problem"
    )


def _with_generated_run_ids(requests: DataFrame) -> DataFrame:
    """Append eight hex digits to `run_id_stem`. Same-second requests have consecutive ranks, so IDs never collide."""
    ranked, _ = number_rows(requests, ["run_id_stem", "request_id"], "rank")
    suffix = (
        f"((rank % {1 << 32}) * {_HASH_MULTIPLIER} + crc32(run_id_stem)) % {1 << 32}"
    )
    return ranked.withColumn(
        "run_id", F.expr(f"format_string('%s-%08x', run_id_stem, {suffix})")
    ).drop("rank")
