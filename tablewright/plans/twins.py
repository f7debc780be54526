"""Generate and save synthetic tables from data dictionaries and source tables."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablewright.functions.draws import DEFAULT_SEED, Seed
from tablewright.functions.paths import require_safe_name
from tablewright.functions.text import to_exact_text, to_text
from tablewright.operators.dictionaries.to_specs import (
    FLOAT_DECIMAL_PLACES,
    assemble_specs,
    derive_columns,
)
from tablewright.operators.generation.blueprints import reject_specs
from tablewright.operators.generation.database import TableLayout, synthesize_tables
from tablewright.operators.lineage import materialize
from tablewright.operators.profiling.dictionary import profile_tables
from tablewright.plans.batch import BatchOptions, prepare_batch, save_batch
from tablewright.plans.runs import dataset_path, save_to_run, table_of
from tablewright.sources.datasets import save_dataset, save_text
from tablewright.sources.formats import read_dataset
from tablewright.sources.spec_paths import save_spec_files


def generate_from_dictionary(
    dictionary_df: DataFrame,
    run_id: str,
    options: BatchOptions,
    scale: float | Fraction = 1,
    blocks_folder: str | None = None,
) -> DataFrame:
    """Derive a spec per dictionary table, save its rows as Parquet with the declared types, and return the outcomes.

    Specs are written to `<output>/<run_id>/specs`. The manifest uses the table name as `spec_path` and records
    rejected tables with the reason. If `blocks_folder` is set, the raw generated cells are retained there.
    """
    specs_df = materialize(assemble_specs(derive_columns(dictionary_df, scale)))
    save_spec_files(
        specs_df, f"{options.output}/{require_safe_name(run_id, 'run id')}/specs"
    )
    run_specs_df = specs_df.select(
        F.col("table_name").alias("spec_path"),
        "body",
        "refusal",
        F.lit(run_id).alias("run_id"),
    )
    prepared = prepare_batch(run_specs_df, None, replace(options, extended=True))
    blueprints = prepared.with_specs(
        reject_specs(
            prepared.specs,
            F.col("refusal").isNotNull(),
            "unknown_type",
            F.col("refusal"),
        )
    )
    return save_batch(blueprints, options, blocks_folder)


def twin_table(
    table: DataFrame,
    name: str,
    output: str,
    run_id: str,
    scale: float = 1,
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Save a synthetic version of a table, with the same types and independent columns, and return the saved data.

    The table's data dictionary and derived spec are also saved to the run, so the data can be regenerated.
    """
    spark = table.sparkSession
    path = dataset_path(spark, output, run_id, name, "dictionary.parquet")
    profile_df = _profile_for_synthesis(table, name)
    save_dataset(profile_df, path, "parquet")
    dictionary_df = read_dataset(spark, path, "parquet", profile_df.schema)
    spec = assemble_specs(derive_columns(dictionary_df, scale)).first()
    if spec.refusal:
        raise ValueError(f"No spec can be derived for {name}: {spec.refusal}")
    save_text(spark, spec.body, dataset_path(spark, output, run_id, name, "spec.json"))
    return _save_and_reload(
        table_of(spark, spec.body, seed=seed).rows().to(table.schema.toNullable()),
        output,
        run_id,
        name,
    )


def twin_database(
    tables: Mapping[str, DataFrame],
    layouts: Sequence[TableLayout],
    value_pools: DataFrame,
    output: str,
    run_id: str,
    scale: float = 1,
    seed: Seed = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Save synthetic versions of related tables to a run, and return the saved tables."""
    synthetic_tables = synthesize_tables(tables, layouts, value_pools, scale, seed)
    return {
        name: _save_and_reload(df, output, run_id, name)
        for name, df in synthetic_tables.items()
    }


def _save_and_reload(df: DataFrame, output: str, run_id: str, name: str) -> DataFrame:
    return read_dataset(
        df.sparkSession,
        save_to_run(df, output, run_id, name, "parquet"),
        "parquet",
        df.schema,
    )


def _profile_for_synthesis(table: DataFrame, name: str) -> DataFrame:
    """Profile a table, keeping category values exact and rounding float bounds once, to the spec's decimal places."""

    def format_bound(column: str) -> Column:
        rounded = to_text(
            f"round(double({column}), {FLOAT_DECIMAL_PLACES})", DoubleType()
        )
        return F.expr(
            f"""CASE WHEN data_type IN ('float', 'double') THEN {rounded}
            WHEN data_type = 'timestamp' THEN substring_index({column}, '.', 1) ELSE {column} END"""
        )

    profile_df = profile_tables({name: table}, write=to_exact_text)
    return profile_df.withColumns(
        {column: format_bound(column) for column in ("min_value", "max_value")}
    )
