"""Jobs that import and maintain data dictionaries and generate data from them."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.paths import to_safe_name
from tablewright.operators.dictionaries import to_specs
from tablewright.operators.dictionaries.documents import import_documents
from tablewright.operators.dictionaries.profilings import current_entries, detect_drift
from tablewright.operators.generation.blocks import explode_blocks
from tablewright.operators.lineage import materialize
from tablewright.plans import twins
from tablewright.plans.batch import BatchOptions
from tablewright.plans.databases import Design, build_database
from tablewright.plans.runs import new_run_id
from tablewright.plans.stores import DictionaryStore, split_into_batches
from tablewright.queries.inputs import BACKLOG_BATCHES
from tablewright.session import new_work_path
from tablewright.sources.files import without_wildcards
from tablewright.sources.spec_paths import save_spec_files, save_text_files
from tablewright.sources.tables import read_table, repartition_small_table, write_table

# Synthetic table size: a fraction of the dictionary's row count, or a fixed default if it specifies none.
SAMPLE_SCALE = Fraction(1, 1000)
DATABASE_ROWS = 50


def dictionary_docs_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import column definitions from hand-written JSON dictionaries into a table, and quarantine invalid documents."""
    imported_df = materialize(
        import_documents(
            repartition_small_table(read_table(spark, data_dir, "dictionary_docs"))
        )
    )
    write_table(
        imported_df.where("problem IS NULL").drop("problem"),
        new_work_path(spark, "imported-columns"),
    )
    write_table(
        imported_df.where("problem IS NOT NULL").select("doc_path", "problem"),
        new_work_path(spark, "quarantine"),
    )
    return imported_df


def free_form_dictionary_to_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write specs for free-form dictionaries, and return each column's inferred semantic type and spec definition.

    Documents without columns, unparseable passages and rejected tables each produce a row with `problem` set.
    """
    return _design_columns_with_problems(
        repartition_small_table(read_table(spark, data_dir, "dictionary_docs"))
    )


def dictionary_texts_to_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `free_form_dictionary_to_specs`, but for dictionaries written as prose, SQL, CSV or Markdown tables."""
    return _design_columns_with_problems(
        repartition_small_table(read_table(spark, data_dir, "dictionary_texts"))
    )


def dictionary_file_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dictionary texts to files, build the tables that each describes, and return the saved cells."""
    folder = new_work_path(spark, "dictionaries")
    file_name = to_safe_name("doc_path").alias("name")
    texts_df = read_table(spark, data_dir, "dictionary_texts").select(
        "doc_path", file_name, "body"
    )
    save_text_files(texts_df, folder)
    database = build_database(
        spark, folder, DATABASE_ROWS, BatchOptions(new_work_path(spark, "output"))
    )
    return database.cells(texts_df.select("name", "doc_path"))


def dictionary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge table profiles into a dictionary store in arrival order, and return its contents."""
    store = DictionaryStore(spark, new_work_path(spark, "dictionary"))
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "dictionary_entries"),
        "received_at",
        BACKLOG_BATCHES,
    ):
        store.merge(batch_df)
    return store.read().select(
        "table_name",
        "column_name",
        "entry_id",
        "ordinal",
        "data_type",
        "row_count",
        "null_count",
        "distinct_count",
        "profiled_at",
    )


def dictionary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between consecutive profiles of each table."""
    return detect_drift(read_table(spark, data_dir, "dictionary_entries"))


def dictionary_to_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a spec file for each dictionary table, and return the type and parameters chosen for each column."""
    entries_df = current_entries(read_table(spark, data_dir, "dictionary_entries"))
    columns_df = materialize(to_specs.derive_columns(entries_df, SAMPLE_SCALE))
    save_spec_files(to_specs.assemble_specs(columns_df), new_work_path(spark, "specs"))
    choices = F.expr(
        "array_join(transform(choices, c -> concat(c.value, '=', c.n)), '|')"
    )
    return columns_df.drop("ordinal", "data_type").withColumn("choices", choices)


def generate_from_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive specs from the dictionary, save the synthetic tables, and return their raw generated cells."""
    entries_df = current_entries(read_table(spark, data_dir, "dictionary_entries"))
    options = BatchOptions(new_work_path(spark, "output"))
    blocks_path = new_work_path(spark, "blocks")
    outcomes_df = twins.generate_from_dictionary(
        entries_df, new_run_id(), options, SAMPLE_SCALE, blocks_folder=blocks_path
    )
    blocks_df = spark.read.parquet(
        without_wildcards(blocks_path), recursiveFileLookup=True
    )
    rows_df = explode_blocks(
        blocks_df.join(outcomes_df.where("status = 'ok'"), "spec_path", "left_semi")
    )
    return rows_df.selectExpr(
        "spec_path AS table_name", "row_no", "size(cells) AS column_count", "cells"
    )


def _design_columns_with_problems(documents_df: DataFrame) -> DataFrame:
    design = Design.of(documents_df)
    design.save(new_work_path(documents_df.sparkSession, "output"))
    spec_type = "element_at(from_json(concat('[', column_json, ']'), 'array<struct<type: string>>').type, -1)"
    columns_df = design.columns.selectExpr(
        "doc_path",
        "table_name",
        "column_name",
        "data_type",
        "meaning",
        f"{spec_type} AS spec_type",
        "column_json",
    )
    return columns_df.unionByName(design.problems, allowMissingColumns=True)
