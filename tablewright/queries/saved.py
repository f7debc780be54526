"""Jobs that load and audit the unvalidated output files of past runs."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.lineage import materialize, materialize_as_parquet
from tablewright.operators.saved import audits
from tablewright.operators.saved.records import split_cells, split_records
from tablewright.operators.specs.dependencies import get_parent_lookups
from tablewright.operators.specs.parsing import filter_valid_spec_rules
from tablewright.queries.inputs import load_validated_rules
from tablewright.session import new_work_path
from tablewright.sources.tables import read_table, repartition_small_table, write_table


def saved_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cells of all parseable files to a table, and parse errors to a sibling quarantine table.

    Both are written from the materialized records, so each file is parsed once. A single partitioned write would force
    every task to sort all its cells.
    """
    records = materialize_as_parquet(
        split_records(
            _read_dataset_files(spark, data_dir).select("output_path", "body")
        )
    )
    output_dir = new_work_path(spark, "loaded-files")
    write_table(
        records.where("problem IS NOT NULL").select("output_path", "problem"),
        f"{output_dir}/quarantine",
    )
    return write_table(
        split_cells(records.where("problem IS NULL")), f"{output_dir}/cells"
    )


def saved_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file's row count, columns and line ending match its spec."""
    return audits.audit_files(
        _read_dataset_files(spark, data_dir),
        filter_valid_spec_rules(load_validated_rules(spark, data_dir)),
    )


def saved_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every saved value against its column's rule, and write invalid cells to a quarantine table."""
    valid_rules = filter_valid_spec_rules(load_validated_rules(spark, data_dir))
    pools = read_table(spark, data_dir, "value_pools")
    validation_results = materialize(
        audits.validate_cells(_read_dataset_files(spark, data_dir), valid_rules, pools)
    )
    write_table(
        validation_results.where("offence IS NOT NULL").drop("cells", "nulls"),
        new_work_path(spark, "quarantine"),
    )
    return audits.summarize_violations(validation_results)


def saved_choice_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square goodness-of-fit test of the saved categories against the weights in their specs."""
    return audits.compute_choice_chi_square(
        _read_dataset_files(spark, data_dir),
        filter_valid_spec_rules(load_validated_rules(spark, data_dir)),
    )


def saved_references_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan foreign keys between datasets that were generated independently within the same run."""
    lookups = get_parent_lookups(load_validated_rules(spark, data_dir)).where(
        "parent_path IS NOT NULL"
    )
    return audits.count_orphan_keys(_read_dataset_files(spark, data_dir), lookups)


def _read_dataset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_table(read_table(spark, data_dir, "dataset_files"))
