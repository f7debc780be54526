"""Entry points that operate on filesystem paths and individual DataFrames."""

import json
import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.draws import DEFAULT_SEED, Seed
from tablewright.functions.paths import require_safe_name
from tablewright.operators.generation.blueprints import Blueprints
from tablewright.operators.generation.pools import Pools
from tablewright.operators.generation.typed import TypedTable
from tablewright.operators.lineage import pin_table
from tablewright.plans.batch import BatchOptions, run_batch
from tablewright.plans.building import SAVE_ERRORS, describe_error
from tablewright.plans.manifest import Manifest
from tablewright.sources.bulk import utc_now
from tablewright.sources.datasets import save_dataset
from tablewright.sources.files import output_root
from tablewright.sources.publishing import new_attempt_id
from tablewright.sources.single_file import merge_part_files
from tablewright.sources.spec_paths import scan_spec_paths
from tablewright.sources.tables import create_small_df

_SAVE_SCHEMA = """run_id string, attempt_id string, spec_path string, dataset_name string, file_format string,
    line_ending string, status string, error_code string, error_detail string, rows_written bigint,
    output_path string, data_schema string, duration_s double, finished_at timestamp_ntz"""


class SaveFailed(RuntimeError):
    """Raised when a dataset cannot be saved. The manifest records the failure, and existing output is unchanged."""


def new_run_id() -> str:
    return f"{utc_now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"


def generate(
    spark: SparkSession,
    path: str,
    run_id: str | None = None,
    pools: Pools | None = None,
    options: BatchOptions | None = None,
) -> DataFrame:
    """Generate and save the datasets for a spec file or folder as a single run, and return their manifest rows."""
    return generate_runs(spark, {path: run_id}, pools, options)


def generate_runs(
    spark: SparkSession,
    runs: Mapping[str, str | None],
    pools: Pools | None = None,
    options: BatchOptions | None = None,
) -> DataFrame:
    """Like `generate`, but for multiple runs. `runs` maps each path to its run ID, or to None to create a new one.

    A missing path, a folder without specs or an invalid run ID raises `ValueError` before anything is written.
    Rows are seeded by dataset name rather than spec path, so moving a spec does not change the generated data.
    """
    path_run_ids = [
        (path, require_safe_name(run_id or new_run_id(), "run id"))
        for path, run_id in runs.items()
    ]
    first_error = F.min(F.expr("concat(problem, ': ', spec_arg)"))
    scanned_df, metrics = pin_table(scan_spec_paths(spark, runs), problem=first_error)
    if metrics["problem"]:
        raise ValueError(metrics["problem"])
    files_df = scanned_df.join(
        create_small_df(spark, path_run_ids, "spec_arg string, run_id string"),
        "spec_arg",
    )
    specs_df = files_df.selectExpr(
        "spec_path", "body", "run_id", "string(NULL) AS draw_key"
    )
    return run_batch(specs_df, pools, options or BatchOptions())


def table_of(
    spark: SparkSession,
    spec: str | Mapping,
    pools: Pools | None = None,
    seed: Seed = DEFAULT_SEED,
) -> TypedTable:
    """Build a `TypedTable` from an extended-language spec (JSON string or dict). Call `.rows()` for its DataFrame."""
    body = spec if isinstance(spec, str) else json.dumps(spec)
    spec_df = create_small_df(
        spark, [("spec", body, None)], "spec_path string, body string, draw_key string"
    )
    return TypedTable.only(Blueprints.from_files(spec_df, pools, seed, extended=True))


def save_to_run(
    df: DataFrame,
    output: str,
    run_id: str,
    name: str,
    file_format: str = "csv",
    line_ending: str = "unix",
    save: Callable[[DataFrame, str, str, str], int] = save_dataset,
) -> str:
    """Save a DataFrame to `<output>/<run_id>/<name>.<file_format>`, record the outcome and return the path."""
    spark = df.sparkSession
    start_time = time.perf_counter()
    target_path = dataset_path(spark, output, run_id, name, file_format)

    def record_outcome(*outcome_fields) -> None:
        attempt_fields = (
            run_id,
            new_attempt_id(),
            f"{name}.{file_format}",
            name,
            file_format,
            line_ending,
        )
        row = (
            *attempt_fields,
            *outcome_fields,
            time.perf_counter() - start_time,
            utc_now(),
        )
        Manifest(spark, output).append(create_small_df(spark, [row], _SAVE_SCHEMA))

    try:
        rows_written = save(df, target_path, file_format, line_ending)
    except SAVE_ERRORS as error:
        record_outcome(
            "failed", "generation_failed", describe_error(error), None, None, None
        )
        raise SaveFailed(f"{target_path}: {describe_error(error)}") from error
    record_outcome(
        "ok", None, None, rows_written, target_path, df.schema.toNullable().toDDL()
    )
    return target_path


def export_files(outcomes_df: DataFrame, folder: str) -> DataFrame:
    """Export each saved dataset in the given manifest rows as a single file, `<folder>/<run_id>/<file name>`.

    Returns a row for every spec, with either its `file_path` and `size_bytes` or the `problem` that prevented export.
    """
    folder = output_root(outcomes_df.sparkSession, folder)
    file_path = F.concat(F.lit(f"{folder}/"), F.substring_index("output_path", "/", -2))
    saved_df = (
        outcomes_df.where("status = 'ok'")
        .select("run_id", "spec_path", "output_path", "file_format")
        .distinct()
    )
    saved_df = saved_df.withColumn("file_path", file_path)
    exported_df = saved_df.join(
        merge_part_files(saved_df.drop("run_id", "spec_path").distinct(), folder),
        "file_path",
    ).selectExpr(
        "run_id",
        "spec_path",
        "output_path",
        "nvl2(problem, NULL, file_path) AS file_path",
        "size_bytes",
        "problem",
    )
    unsaved_by_spec = outcomes_df.join(
        saved_df, ["run_id", "spec_path"], "left_anti"
    ).groupBy("run_id", "spec_path")
    reason = F.expr(
        "concat_ws(': ', 'not saved', max_by(error_code, finished_at)) AS problem"
    )
    return exported_df.unionByName(
        unsaved_by_spec.agg(reason), allowMissingColumns=True
    )


def dataset_path(
    spark: SparkSession, output: str, run_id: str, name: str, file_format: str
) -> str:
    file_name = require_safe_name(f"{name}.{file_format}", "dataset name")
    return f"{output_root(spark, output)}/{require_safe_name(run_id, 'run id')}/{file_name}"
