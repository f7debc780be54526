"""Generate specs and synthetic tables from hand-written data dictionaries."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.paths import require_safe_name, to_safe_name
from tablewright.operators.dictionaries.column_specs import (
    assemble_specs,
    build_column_specs,
)
from tablewright.operators.dictionaries.free_form import read_any_layout
from tablewright.operators.generation.blueprints import reject_specs
from tablewright.operators.lineage import materialize
from tablewright.plans.batch import BatchOptions, prepare_batch, save_batch
from tablewright.sources.datasets import read_stored_rows, save_dataset
from tablewright.sources.files import output_root
from tablewright.sources.spec_paths import read_text_files, save_spec_files

DEFAULT_ROWS = 100


@dataclass(frozen=True)
class Design:
    """Column definitions and table specs derived from a set of data dictionaries.

    `columns` and `specs` come from the `column_specs` module. `problems` has `doc_path`, `table_name`, `problem` and
    `detail` for each document without columns (`no_columns`), unparsed passage (`unread`), and table with
    unsatisfiable constraints (`rules_cannot_hold`).
    """

    columns: DataFrame
    specs: DataFrame
    problems: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, num_rows: int = DEFAULT_ROWS) -> "Design":
        """Parse documents with `doc_path` and `body`, and build a spec of `num_rows` rows for each table."""
        if num_rows < 0:
            raise ValueError("The number of rows must not be negative")
        parsed = materialize(read_any_layout(documents))
        columns = materialize(
            build_column_specs(parsed.where("unread IS NULL").drop("unread"), num_rows)
        )
        specs = assemble_specs(columns, num_rows)
        valid_docs = columns.select("doc_path").distinct().hint("merge")
        empty_docs = documents.join(valid_docs, "doc_path", "left_anti").selectExpr(
            "doc_path", "NULL", "'no_columns'", "NULL"
        )
        unparsed = parsed.where("unread IS NOT NULL").selectExpr(
            "doc_path", "table_name", "'unread'", "unread"
        )
        rejected = specs.where("body IS NULL").selectExpr(
            "doc_path", "table_name", "'rules_cannot_hold'", "refusal"
        )
        problems = (
            unparsed.union(empty_docs)
            .union(rejected)
            .toDF("doc_path", "table_name", "problem", "detail")
        )
        return cls(columns, specs, problems)

    def save(self, output: str) -> None:
        """Write the specs, one folder per document, and `problems.parquet` to `<output>/_specs`."""
        save_spec_files(self.specs, f"{output}/_specs")
        save_dataset(self.problems, f"{output}/_specs/problems.parquet", "parquet")


@dataclass(frozen=True)
class Database:
    """A design and the manifest rows from the attempt to save its tables."""

    design: Design
    outcomes: DataFrame

    def cells(self, path_mapping: DataFrame | None = None) -> DataFrame:
        """Read the saved tables in long format: `doc_path`, `table_name`, `column_name`, `row_no` and string `cell`.

        `path_mapping` optionally maps each file's `name` to the `doc_path` to report. Only mapped files are then read.
        """
        column_names = F.expr(
            "sort_array(collect_list(struct(position, column_name))).column_name AS names"
        )
        tables = (
            self.design.columns.groupBy("doc_path", "table_name")
            .agg(column_names)
            .hint("merge")
        )
        saved = self.outcomes.where("status = 'ok'").select(
            "spec_path", "output_path", "file_format"
        )
        # Force a sort-merge join: the manifest's paths compress so well that its file size would trigger a broadcast.
        metadata = self.design.specs.join(saved.hint("merge"), "spec_path").join(
            tables, ["doc_path", "table_name"]
        )
        if path_mapping is not None:
            metadata = metadata.withColumnRenamed("doc_path", "name").join(
                path_mapping.hint("merge"), "name"
            )
        rows = read_stored_rows(
            saved, metadata.select("output_path", "doc_path", "table_name", "names")
        )
        # A single-column CSV stores null as an empty string, a value that these specs never generate.
        cell_sql = "if(size(names) = 1 AND cell = '', NULL, cell) AS cell"
        cells = rows.selectExpr(
            "* EXCEPT (cells)", "posexplode(cells) AS (place, cell)"
        )
        return cells.selectExpr(
            "doc_path",
            "table_name",
            "get(names, place) AS column_name",
            "row_no",
            cell_sql,
        )


def design_from_path(
    spark: SparkSession, path: str, num_rows: int = DEFAULT_ROWS
) -> Design:
    """Build a design from a data dictionary file, or recursively from a folder. Raise if the path does not exist."""
    return Design.of(
        materialize(read_text_files(spark, path).toDF("doc_path", "body")), num_rows
    )


def build_database(
    spark: SparkSession,
    path: str,
    num_rows: int = DEFAULT_ROWS,
    options: BatchOptions | None = None,
    run_id: str | None = None,
) -> Database:
    """Write specs for the data dictionaries at `path` and save each table as CSV.

    Each document is a separate run with an id derived from its path, unless `run_id` is given. The manifest also
    records rejected tables and documents without columns. Rerunning the spec files reproduces the same rows.
    """
    options = replace(options or BatchOptions(), extended=True)
    run_id_column = (
        F.lit(require_safe_name(run_id, "run id"))
        if run_id
        else to_safe_name("doc_path")
    )
    design = design_from_path(spark, path, num_rows)
    design.save(output_root(spark, options.output))

    empty_docs = design.problems.where("problem = 'no_columns'").selectExpr(
        "doc_path", "doc_path AS spec_path"
    )
    files = design.specs.unionByName(empty_docs, allowMissingColumns=True)
    blueprints = prepare_batch(
        files.withColumns(
            {"run_id": run_id_column, "draw_key": F.expr("string(NULL)")}
        ),
        None,
        options,
    )
    validated = reject_specs(
        blueprints.specs,
        F.col("refusal").isNotNull(),
        "rules_cannot_hold",
        F.col("refusal"),
    )
    validated = reject_specs(
        validated,
        F.col("table_name").isNull(),
        "no_columns",
        "the document describes no column",
    )
    return Database(design, save_batch(blueprints.with_specs(validated), options))
