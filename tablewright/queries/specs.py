"""Jobs that discover, validate and catalog spec files, and analyze their dependencies."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.specs.dependencies import (
    find_impacted_specs,
    compute_build_levels,
)
from tablewright.operators.specs.discovery import scan_specs
from tablewright.operators.specs.edits import detect_schema_changes
from tablewright.operators.specs.parsing import normalize_specs
from tablewright.plans.stores import SpecCatalog, split_into_batches
from tablewright.queries.inputs import (
    BACKLOG_BATCHES,
    load_validated_rules,
    read_spec_texts,
)
from tablewright.session import new_work_path
from tablewright.sources.tables import read_table


def spec_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested file or directory to its spec files, or report why none were found."""
    spec_files = read_table(spark, data_dir, "spec_files").selectExpr(
        "spec_path", "bigint(length(body)) AS body_chars"
    )
    return scan_specs(read_table(spark, data_dir, "run_requests"), spec_files)


def spec_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spec file's settings with defaults applied, or an error code if the spec is invalid."""
    return normalize_specs(read_spec_texts(spark, data_dir)).selectExpr(
        "spec_path",
        "dataset_name",
        "num_rows",
        "file_format",
        "line_ending",
        "array_size(columns) AS column_count",
        "error_code",
    )


def spec_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every column of every valid spec before any rows are generated."""
    column_rules = load_validated_rules(spark, data_dir).where("ordinal IS NOT NULL")
    return column_rules.select(
        "spec_path", "ordinal", "column_name", "column_type", "problem"
    )


def spec_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a catalog from the spec files, merge the edits in arrival order, and return its contents."""
    catalog = SpecCatalog(spark, new_work_path(spark, "catalog"))
    catalog.start_from(read_table(spark, data_dir, "spec_files"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "spec_edits"), "received_at", BACKLOG_BATCHES
    ):
        catalog.merge(batch)
    return catalog.read()


def spec_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that spec edits add, drop or change, to warn downstream consumers."""
    return detect_schema_changes(
        read_table(spark, data_dir, "spec_files"),
        read_table(spark, data_dir, "spec_edits"),
    )


def spec_dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order specs topologically, with parents before the specs that reference their keys, and detect cycles."""
    return compute_build_levels(load_validated_rules(spark, data_dir))


def spec_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every dataset that must be rebuilt because an upstream spec was edited."""
    return find_impacted_specs(
        load_validated_rules(spark, data_dir), read_table(spark, data_dir, "spec_edits")
    )
