"""Append rows or add columns to a saved dataset to match an updated spec."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import quoted
from tablewright.operators.generation.typed import TypedTable
from tablewright.plans.manifest import Manifest
from tablewright.plans.runs import dataset_path, save_to_run
from tablewright.sources import files
from tablewright.sources.datasets import save_dataset
from tablewright.sources.publishing import is_complete, move_files, restore


def append_missing_rows(table: TypedTable, output: str, run_id: str) -> int:
    """Append a saved dataset's missing rows as new part files and return the number of rows added.

    Each row depends only on its row number, so the result matches a full build. Existing files are not modified.
    """
    spark = table.blueprints.specs.sparkSession
    spec = table.spec
    target_path = dataset_path(
        spark, output, run_id, spec.dataset_name, spec.file_format
    )
    restore(target_path, spark)
    last_batch_no = _commit_staged_batches(spark, target_path)
    existing_rows = Manifest(spark, output).read_dataset(
        run_id, spec.dataset_name, spec.file_format
    )
    existing_count = existing_rows.count()
    if existing_count >= spec.num_rows:
        return 0
    missing_rows = table.rows(first_row=existing_count)
    if missing_rows.dtypes != existing_rows.dtypes:
        raise ValueError("The spec's columns differ from those of the saved dataset")

    def append_batch(
        rows: DataFrame, path: str, file_format: str, line_ending: str
    ) -> int:
        rows_written = save_dataset(
            rows, f"{path}/_batch-{last_batch_no + 1:05d}", file_format, line_ending
        )
        _commit_staged_batches(spark, path)
        return rows_written

    save_to_run(
        missing_rows,
        output,
        run_id,
        spec.dataset_name,
        spec.file_format,
        spec.line_ending,
        save=append_batch,
    )
    return spec.num_rows - existing_count


def with_batch_no(df: DataFrame) -> DataFrame:
    """Add `batch_no`, the batch that wrote each row, parsed from its source file name. The initial write is batch 1."""
    batch_no = r"coalesce(try_cast(regexp_extract(_metadata.file_name, r'^batch-(\d+)-', 1) AS int), 1)"
    return df.withColumn("batch_no", F.expr(batch_no))


def add_columns(table: TypedTable, output: str, run_id: str) -> None:
    """Rewrite a saved dataset with the columns of its new spec, preserving all existing values.

    Existing values are read rather than regenerated, since their pools may have changed. Backfilling the new columns
    requires each row's number, which is derived from a sequence column.
    """
    spark = table.blueprints.specs.sparkSession
    spec = table.spec
    existing_rows = Manifest(spark, output).read_dataset(
        run_id, spec.dataset_name, spec.file_format
    )
    existing_columns = tuple(existing_rows.columns)
    key_rules = [
        r
        for r in spec.rules
        if r.generator == "sequence"
        and r.step
        and not r.null_pct
        and r.column_name in existing_columns
    ]
    if not key_rules:
        raise ValueError(
            "The saved dataset has no sequence column that tells its rows apart"
        )
    row_no = F.expr(
        f"({quoted(key_rules[0].column_name)} - ({key_rules[0].first})) div ({key_rules[0].step})"
    )
    backfilled = table.rows_for(existing_rows, row_no, existing_columns)
    save_to_run(
        backfilled,
        output,
        run_id,
        spec.dataset_name,
        spec.file_format,
        spec.line_ending,
    )


def _commit_staged_batches(spark: SparkSession, path: str) -> int:
    """Move the files of completed staged batches into the dataset folder and return the latest batch number.

    This also recovers an append that was interrupted after moving only some of its files.
    """
    last_batch_no = 1
    for name in files.list_folder(path):
        if re.fullmatch(r"_batch-\d+", name) and is_complete(f"{path}/{name}"):
            last_batch_no = max(last_batch_no, int(name.removeprefix("_batch-")))
            prefix = f"{path}/{name.removeprefix('_')}-"
            part_files = files.list_data_files(f"{path}/{name}")
            move_files(
                [(part, prefix + part.rpartition("/")[2]) for part in part_files], spark
            )
    return last_batch_no
