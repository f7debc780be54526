"""Jobs that export roster tables and return the data read back from the output files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.manifest import Manifest
from tablewright.plans.runs import SaveFailed, export_files, new_run_id, save_to_run
from tablewright.queries.inputs import read_roster_tables
from tablewright.session import new_work_path
from tablewright.sources.datasets import count_stored_rows, save_dataset
from tablewright.sources.files import without_wildcards
from tablewright.sources.formats import FILE_FORMATS, LINE_ENDINGS, read_dataset
from tablewright.sources.single_file import read_numbered_lines, save_single_file
from tablewright.sources.tables import read_table


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write people as CSV with each line ending and read both back. Embedded line breaks are normalized to LF."""
    people = read_table(spark, data_dir, "people").select(
        "person_id",
        "given_name",
        "family_name",
        "email",
        "birth_date",
        "is_active",
        "balance",
        "remarks",
        "updated_at",
    )
    normalized_columns = [
        F.regexp_replace(name, "\r\n?", "\n").alias(name) if dtype == "string" else name
        for name, dtype in people.dtypes
    ]

    def round_trip(line_ending: str) -> DataFrame:
        path = f"{new_work_path(spark, line_ending)}/people.csv"
        save_dataset(people, path, "csv", line_ending)
        stored_df = read_dataset(spark, path, "csv", people.schema, line_ending)
        return stored_df.select(
            F.lit(line_ending).alias("line_ending"), *normalized_columns
        )

    return reduce(DataFrame.union, map(round_trip, LINE_ENDINGS))


def write_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write people as JSON Lines, including nested columns, and read each line back with its key count."""
    people = read_table(spark, data_dir, "people").select(
        "person_id",
        "family_name",
        "balance",
        "remarks",
        "fax",
        "languages",
        "home",
        "updated_at",
    )
    path = f"{new_work_path(spark, 'export')}/people.json"
    save_dataset(people, path, "json", "windows")
    person = F.from_json("value", people.schema, {"mode": "FAILFAST"})
    lines = spark.read.text(without_wildcards(path), lineSep=LINE_ENDINGS["windows"])
    return lines.select(
        F.inline(F.array(person)),
        F.size(F.json_object_keys("value")).alias("key_count"),
    )


def write_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export people as a single CSV file sorted by `person_id`, and return its lines."""
    people = read_table(spark, data_dir, "people").select(
        "person_id", "org_id", "birth_date", "is_active", "balance"
    )
    path = f"{new_work_path(spark, 'export')}/people.csv"
    save_single_file(people, path, order=["person_id"])
    return read_numbered_lines(spark, path)


def export_parquet_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write people to a run as Parquet part files, export them as a single file, and return its rows."""
    output_dir = new_work_path(spark, "output")
    run_id = new_run_id()
    people = read_table(spark, data_dir, "people")
    if len(people.inputFiles()) == 1:
        people = people.repartitionByRange(
            max(2, spark.sparkContext.defaultParallelism), "person_id"
        )
    save_to_run(people, output_dir, run_id, "people", "parquet")
    export_result = export_files(
        Manifest(spark, output_dir).read(run_id), new_work_path(spark, "export")
    ).first()
    if export_result.problem:
        raise SaveFailed(export_result.problem)
    return spark.read.parquet(without_wildcards(export_result.file_path))


def write_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orgs in each file format, and return the rows read back from each."""
    orgs = read_table(spark, data_dir, "orgs")
    export_dir = new_work_path(spark, "export")

    def round_trip(file_format: str) -> DataFrame:
        save_dataset(orgs, f"{export_dir}/orgs.{file_format}", file_format)
        stored_df = read_dataset(
            spark, f"{export_dir}/orgs.{file_format}", file_format, orgs.schema
        )
        return stored_df.select(F.lit(file_format).alias("file_format"), "*")

    return reduce(DataFrame.union, map(round_trip, FILE_FORMATS))


def write_run_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the roster tables to a new run, and compare the manifest's row counts with those of the files."""
    output_dir = new_work_path(spark, "output")
    run_id = new_run_id()
    formats = {"orgs": "csv", "people": "json", "enrollments": "parquet"}
    for name, table in read_roster_tables(spark, data_dir).items():
        save_to_run(table, output_dir, run_id, name, formats[name])
    outcomes = Manifest(spark, output_dir).read(run_id)
    return outcomes.join(count_stored_rows(outcomes), "output_path").selectExpr(
        "dataset_name",
        "file_format",
        "status",
        "rows_written",
        "row_count AS rows_stored",
    )
