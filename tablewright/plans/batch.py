"""Generate datasets from a DataFrame of spec files and record the outcomes in the manifest."""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.draws import DEFAULT_SEED, Seed
from tablewright.functions.paths import (
    parent_folder,
    is_spec_file,
    is_safe_name,
    to_safe_name,
)
from tablewright.operators.generation.blueprints import (
    Blueprints,
    parse_and_bind_rules,
    reject_specs,
)
from tablewright.operators.generation.pools import Pools
from tablewright.operators.generation.related import related_blueprints
from tablewright.operators.joins import join_key_aggregates
from tablewright.operators.ordering import number_rows
from tablewright.operators.runs.requests import DEFAULT_CONCURRENCY, DEFAULT_OUTPUT
from tablewright.plans.building import build_datasets
from tablewright.plans.manifest import Manifest
from tablewright.sources.datasets import list_complete_datasets
from tablewright.sources.files import output_root
from tablewright.sources.publishing import new_attempt_id

log = logging.getLogger(__name__)

# By default, progress is recorded in the manifest after about this much data, or this many specs.
_STEP_BYTES = 1 << 40
_STEP_SPECS = 1_000_000


@dataclass(frozen=True)
class BatchOptions:
    """Configuration for a batch run.

    Attributes:
        output: Root path under which each dataset is saved as `<run_id>/<name>.<file_format>`.
        concurrency: Maximum number of concurrent write jobs.
        extended: Accept lifelike column types and the rest of the extended spec language.
        related: Allow lookups to sample from other datasets in the same folder.
        resume: Skip specs already saved in this run with the same spec text, seed and lookup values.
        strict: Raise `BatchFailed` if any spec failed, after all have been attempted.
        steps: Number of steps in which to build and record the datasets. Derived from the batch size by default.
    """

    output: str = DEFAULT_OUTPUT
    seed: Seed = DEFAULT_SEED
    concurrency: int = DEFAULT_CONCURRENCY
    extended: bool = False
    related: bool = False
    resume: bool = False
    strict: bool = False
    steps: int | None = None

    def __post_init__(self) -> None:
        if self.concurrency < 1:
            raise ValueError("The concurrency must be at least 1")


class BatchFailed(RuntimeError):
    """Raised when any spec in a strict batch fails. The manifest lists the failed specs and their errors."""


def assign_run_ids_by_folder(files: DataFrame) -> DataFrame:
    """Filter to spec files and assign a distinct `run_id` to each folder."""
    return files.where(is_spec_file("spec_path")).select(
        "spec_path", "body", derive_folder_run_id().alias("run_id")
    )


def derive_folder_run_id() -> Column:
    """Derive a run id from the folder of `spec_path`. The id is deterministic, so a rerun finds its datasets."""
    return to_safe_name(parent_folder("spec_path"))


def run_batch(
    files: DataFrame, pools: Pools | None, options: BatchOptions
) -> DataFrame:
    """Save a dataset for each row of `spec_path`, `body` and `run_id`, and return this attempt's manifest rows.

    Failures are isolated per spec. A successful spec overwrites the run's dataset with the same name and format;
    a failed spec leaves it unchanged.
    """
    return save_batch(prepare_batch(files, pools, options), options)


def prepare_batch(
    files: DataFrame, pools: Pools | None, options: BatchOptions
) -> Blueprints:
    """Parse and validate the specs of a batch without saving anything.

    `spec_digest` covers every input that determines a spec's rows: the seed, the spec text and the lookup source
    values. It therefore changes with any edit to an ancestor that could leave the dataset with orphaned rows.
    """
    metadata_columns = {
        "spec_id": F.concat_ws("/", "run_id", "spec_path"),
        "spec_digest": F.sha2(F.concat(F.lit(repr(options.seed)), "body"), 256),
    }
    rules = parse_and_bind_rules(
        files.withColumns(metadata_columns), pools, options.extended
    )
    blueprints = (related_blueprints if options.related else Blueprints.from_rules)(
        rules, pools, options.seed
    )
    digest = "aggregate(array_compact(rules.entries_digest), spec_digest, (so_far, more) -> sha2(so_far || more, 256))"
    return blueprints.with_specs(
        blueprints.specs.withColumn("spec_digest", F.expr(digest))
    )


def save_batch(
    blueprints: Blueprints, options: BatchOptions, blocks_folder: str | None = None
) -> DataFrame:
    """Save all datasets of a prepared batch. If `blocks_folder` is set, also store the generated blocks there."""
    outcomes = reduce(
        DataFrame.union, save_in_steps(blueprints, options, blocks_folder)
    )
    if options.strict and (failed_count := outcomes.where("status != 'ok'").count()):
        raise BatchFailed(
            f"{failed_count} specs failed; see the manifest under {options.output}"
        )
    return outcomes


def save_in_steps(
    blueprints: Blueprints, options: BatchOptions, blocks_folder: str | None = None
) -> Iterator[DataFrame]:
    """Write each step's datasets and manifest rows, then yield those rows. Stop iterating to stop the batch."""
    spark = blueprints.specs.sparkSession
    attempt_id = new_attempt_id()
    output = output_root(spark, options.output)
    manifest = Manifest(spark, output)
    specs = _with_output_paths(blueprints.specs, output, options.related)
    if options.resume:
        specs = _drop_completed_specs(specs, manifest)

    num_steps = options.steps or math.ceil(
        max(blueprints.size_bytes / _STEP_BYTES, blueprints.count / _STEP_SPECS, 1)
    )
    if num_steps > 1:
        numbered, spec_count = number_rows(
            specs, ["error_code", "has_sql", "spec_id"], "turn"
        )
        num_steps = max(min(num_steps, spec_count), 1)
        # Assign specs round-robin so that the valid ones are spread evenly across steps.
        with_step = numbered.withColumn("step", F.pmod("turn", num_steps))
        specs_per_step = (
            with_step.where(F.col("step") == step) for step in range(num_steps)
        )
    else:
        specs_per_step = [specs]
    for step, step_specs in enumerate(specs_per_step, 1):
        step_blueprints = blueprints.narrowed_to(step_specs)
        log.info(
            "Attempt %s, step %d of %d: saving about %.3g bytes",
            attempt_id,
            step,
            num_steps,
            step_blueprints.size_bytes,
        )
        results = build_datasets(
            step_blueprints, output, attempt_id, options.concurrency, blocks_folder
        )
        yield manifest.append(
            _build_outcomes(step_blueprints.specs, results, attempt_id, options.seed)
        )


def _drop_completed_specs(specs: DataFrame, manifest: Manifest) -> DataFrame:
    """Drop specs whose dataset was last saved with the same digest and is still complete in storage."""
    saves_by_path = (
        manifest.read_runs(specs).where("status = 'ok'").groupBy("output_path")
    )
    latest_digests = saves_by_path.agg(
        F.max_by("spec_digest", "finished_at").alias("spec_digest")
    )
    valid_specs = specs.where("error_code IS NULL")
    completed = list_complete_datasets(
        valid_specs.join(latest_digests, ["output_path", "spec_digest"], "left_semi")
    )
    return valid_specs.join(completed, "output_path", "left_anti").unionByName(
        specs.where("error_code IS NOT NULL")
    )


def _with_output_paths(
    specs: DataFrame, output: str, allow_duplicates: bool
) -> DataFrame:
    """Add `output_path` to each valid spec, rejecting all specs in a run that share a name and format.

    With related datasets any of the duplicates could be a parent, so `allow_duplicates` keeps them and adds a suffix
    to the name of all but the first.
    """
    target_keys = ["run_id", "dataset_name", "file_format"]
    target_counts = specs.groupBy(target_keys).agg(
        F.count("*").alias("n"), F.min("spec_path").alias("first")
    )
    flagged = join_key_aggregates(
        specs, target_counts.where("n > 1").drop("n"), target_keys, "left"
    )
    if not allow_duplicates:
        detail = "another spec of this run has the same name and format"
        flagged = reject_specs(
            flagged, F.col("first").isNotNull(), "duplicate_target", detail
        )
    has_invalid_run_id = ~is_safe_name(F.col("run_id")).eqNullSafe(True)
    flagged = reject_specs(
        flagged,
        has_invalid_run_id,
        "invalid_run_id",
        "the run id cannot be a folder name",
    )
    suffix = F.expr(
        "if(first != spec_path, concat('-', left(sha2(spec_path, 256), 16)), '')"
    )
    path = F.format_string(
        "%s/%s/%s%s.%s", F.lit(output), "run_id", "dataset_name", suffix, "file_format"
    )
    return flagged.withColumn(
        "output_path", F.when(F.col("error_code").isNull(), path)
    ).drop("first")


def _build_outcomes(
    specs: DataFrame, results: DataFrame, attempt_id: str, seed: Seed
) -> DataFrame:
    is_saved = "rows_written IS NOT NULL"
    columns_ddl = """transform(filter(rules, rule -> NOT rule.hidden),
        rule -> concat('`', replace(rule.column_name, '`', '``'), '` ', rule.data_type))"""
    return specs.join(results.hint("merge"), "spec_id", "left").selectExpr(
        "run_id",
        f"'{attempt_id}' AS attempt_id",
        "spec_path",
        "dataset_name",
        "file_format",
        "num_rows AS rows_requested",
        "rows_written",
        f"if({is_saved}, output_path, NULL) AS output_path",
        f"if({is_saved}, 'ok', 'failed') AS status",
        f"if({is_saved}, NULL, coalesce(error_code, 'generation_failed')) AS error_code",
        "coalesce(error_detail, failure) AS error_detail",
        "duration_s",
        "coalesce(finished_at, convert_timezone('UTC', localtimestamp())) AS finished_at",
        "line_ending",
        f"if({is_saved}, array_join({columns_ddl}, ', '), NULL) AS data_schema",
        f"{seed.value} AS seed",
        "spec_digest",
    )
