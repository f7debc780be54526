"""Jobs that generate and save the datasets for all spec folders, with one run per folder."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.paths import parent_folder
from tablewright.operators.generation.related import generate_foreign_key_cells
from tablewright.operators.runs.outcomes import summarize_attempts
from tablewright.operators.specs.edits import changed_entries, build_initial_entries
from tablewright.plans.batch import (
    BatchOptions,
    assign_run_ids_by_folder,
    prepare_batch,
    run_batch,
    derive_folder_run_id,
    save_batch,
    save_in_steps,
)
from tablewright.plans.rebuilding import DatasetTree
from tablewright.plans.runs import export_files
from tablewright.queries.inputs import load_value_pools, read_spec_texts
from tablewright.queries.specs import spec_catalog_merge
from tablewright.session import new_work_path
from tablewright.sources.datasets import count_stored_rows
from tablewright.sources.tables import read_table, write_table


def generate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every folder's datasets, write the totals for each run, and return each spec's outcome."""
    options = BatchOptions(new_work_path(spark, "output"))
    outcomes_df = run_batch(
        assign_run_ids_by_folder(read_spec_texts(spark, data_dir)),
        load_value_pools(spark, data_dir),
        options,
    )
    write_table(summarize_attempts(outcomes_df), new_work_path(spark, "run-totals"))
    return outcomes_df.select(
        "spec_path",
        parent_folder("spec_path").alias("folder"),
        "dataset_name",
        "file_format",
        "rows_requested",
        "rows_written",
        "status",
        "error_code",
    )


def rerun_same_run_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all folders, rerun the edited specs with the same run IDs, and list the resulting datasets."""
    options = BatchOptions(new_work_path(spark, "output"))
    pools = load_value_pools(spark, data_dir)
    entries_df = build_initial_entries(read_table(spark, data_dir, "spec_files"))
    edited_df = changed_entries(
        entries_df, read_table(spark, data_dir, "spec_edits")
    ).where("change_kind != 'deleted'")
    attempts = [
        run_batch(assign_run_ids_by_folder(specs_df), pools, options)
        for specs_df in (read_spec_texts(spark, data_dir), edited_df)
    ]
    datasets_df = (
        _union_attempts(*attempts)
        .where("status = 'ok'")
        .groupBy("output_path", "dataset_name", "file_format")
        .agg(
            F.expr("max(struct(attempt, spec_path)) AS last"),
            F.expr("count(*) > 1 AS replaced"),
        )
    )
    return datasets_df.join(count_stored_rows(datasets_df), "output_path").select(
        parent_folder("last.spec_path").alias("folder"),
        "dataset_name",
        "file_format",
        "last.*",
        "row_count",
        "replaced",
    )


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a batch after the first of two steps, resume it, and report which attempt saved each spec's dataset."""
    options = BatchOptions(new_work_path(spark, "output"))
    pools = load_value_pools(spark, data_dir)
    specs_df = assign_run_ids_by_folder(read_spec_texts(spark, data_dir))
    first_attempt_df = next(
        save_in_steps(
            prepare_batch(specs_df, pools, options), replace(options, steps=2)
        )
    )
    resumed_attempt_df = run_batch(specs_df, pools, replace(options, resume=True))
    latest_outcomes_df = (
        _union_attempts(first_attempt_df, resumed_attempt_df)
        .groupBy("spec_path")
        .agg(
            F.expr(
                "max(struct(attempt, status, error_code, output_path, file_format)) AS last"
            ),
            F.expr("count_if(status = 'ok') AS times_saved"),
        )
        .select("spec_path", "last.*", "times_saved")
    )
    saved_df = latest_outcomes_df.where("status = 'ok'")
    row_counts_df = saved_df.join(
        count_stored_rows(saved_df), "output_path", "left"
    ).withColumn("saved_in", F.col("attempt"))
    return row_counts_df.unionByName(
        latest_outcomes_df.where("status != 'ok'"), allowMissingColumns=True
    ).selectExpr(
        "spec_path",
        "status",
        "error_code",
        "row_count AS rows_stored",
        "times_saved",
        "saved_in",
    )


def generate_related_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each folder's datasets with referential integrity, and return the foreign key values."""
    options = BatchOptions(new_work_path(spark, "output"), related=True)
    specs_df = read_spec_texts(spark, data_dir).withColumn(
        "run_id", derive_folder_run_id()
    )
    blueprints = prepare_batch(specs_df, load_value_pools(spark, data_dir), options)
    save_batch(blueprints, options)
    return generate_foreign_key_cells(blueprints)


def rebuild_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all related datasets, apply the spec edits, and return the stored rows with each dataset's action."""
    tree = DatasetTree(
        spark,
        BatchOptions(new_work_path(spark, "output")),
        load_value_pools(spark, data_dir),
    )
    tree.update(read_spec_texts(spark, data_dir))
    actions_df = tree.update(spec_catalog_merge(spark, data_dir))
    rows_df = tree.rows(actions_df.select("spec_path", "action"))
    return rows_df.selectExpr(
        "spec_path", "row_no", "action", "size(cells) AS column_count", "cells"
    )


def export_single_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every folder's datasets, export each as a single file, and count the rows in that file."""
    options = BatchOptions(new_work_path(spark, "output"))
    outcomes_df = run_batch(
        assign_run_ids_by_folder(read_spec_texts(spark, data_dir)),
        load_value_pools(spark, data_dir),
        options,
    )
    exports_df = outcomes_df.join(
        export_files(outcomes_df, new_work_path(spark, "export")),
        ["run_id", "spec_path", "output_path"],
    )
    successful_df = exports_df.where("problem IS NULL").withColumn(
        "output_path", F.col("file_path")
    )
    return successful_df.join(count_stored_rows(successful_df), "output_path").select(
        "spec_path", "dataset_name", "file_format", "row_count", "size_bytes"
    )


def _union_attempts(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    return first_df.withColumn("attempt", F.lit(1)).union(
        second_df.withColumn("attempt", F.lit(2))
    )
