"""Command-line interface: `python -m tablewright <command>`."""

import argparse
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.draws import DEFAULT_SEED, Seed
from tablewright.operators.generation.pools import Pools, tables_as_pools
from tablewright.operators.runs.outcomes import summarize_attempts
from tablewright.operators.runs.requests import DEFAULT_CONCURRENCY, DEFAULT_OUTPUT
from tablewright.plans.batch import BatchFailed, BatchOptions
from tablewright.plans.databases import DEFAULT_ROWS, build_database, design_from_path
from tablewright.plans.manifest import Manifest
from tablewright.plans.runs import SaveFailed, export_files, generate, new_run_id
from tablewright.plans.twins import twin_table
from tablewright.session import build_session

RUN_ID_ENV_VAR = "TABLEWRIGHT_RUN_ID"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if data could not be saved, 2 for an invalid request."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session()
    spark.sparkContext.setLogLevel(options.log_level)
    try:
        options.command(spark, options)
    except (ValueError, BatchFailed, SaveFailed) as error:
        print(f"tablewright: {error}", file=sys.stderr)
        return 2 if isinstance(error, ValueError) else 1
    return 0


def _run_generate(spark: SparkSession, options: argparse.Namespace) -> None:
    batch_options = BatchOptions(
        output=options.output,
        seed=Seed(options.seed, options.portable),
        concurrency=options.concurrency,
        extended=True,
        related=options.related,
        resume=options.resume,
        strict=options.strict,
    )
    outcomes = generate(
        spark, options.specs, options.run_id, _load_pools(spark, options), batch_options
    )
    _export_and_report(outcomes, options)


def _dictionary(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.specs_only:
        design = design_from_path(spark, options.path, options.rows)
        design.save(options.output)
    else:
        batch_options = BatchOptions(
            options.output, Seed(options.seed, options.portable), strict=options.strict
        )
        database = build_database(
            spark, options.path, options.rows, batch_options, options.run_id
        )
        design = database.design
        _export_and_report(database.outcomes, options)
    _print_tsv(design.problems.orderBy(design.problems.columns), options)
    print(f"The specs are in {options.output}/_specs")


def _export_and_report(outcomes: DataFrame, options: argparse.Namespace) -> None:
    _print_summary(outcomes, options)
    if options.export:
        not_exported = export_files(outcomes, options.export).where(
            "problem IS NOT NULL"
        )
        _print_tsv(
            not_exported.selectExpr("spec_path", "problem AS not_exported").orderBy(
                "spec_path"
            ),
            options,
        )
        if not not_exported.where("output_path IS NOT NULL").isEmpty():
            raise SaveFailed("Some saved datasets could not be exported")


def _run_twin(spark: SparkSession, options: argparse.Namespace) -> None:
    run_id = options.run_id or new_run_id()
    seed = Seed(options.seed, options.portable)
    table_name = options.table.rstrip("/").rpartition("/")[2].removesuffix(".parquet")
    twin_table(
        spark.read.parquet(options.table),
        table_name,
        options.output,
        run_id,
        options.scale,
        seed,
    )
    _print_summary(Manifest(spark, options.output).read(run_id), options)


def _run_summary(spark: SparkSession, options: argparse.Namespace) -> None:
    _print_summary(Manifest(spark, options.output).read(options.run_id), options)


def _print_summary(outcomes: DataFrame, options: argparse.Namespace) -> None:
    failures = outcomes.where("status != 'ok'").select(
        "spec_path", "error_code", "error_detail"
    )
    _print_tsv(failures.orderBy("spec_path"), options)
    _print_tsv(
        summarize_attempts(outcomes).orderBy("finished_at", ascending=False), options
    )


def _print_tsv(report: DataFrame, options: argparse.Namespace) -> None:
    """Print rows as tab-separated values, fetching one partition at a time to limit driver memory use."""
    for index, row in enumerate(report.toLocalIterator()):
        if index == options.limit:
            print("...")
            break
        if index == 0:
            print("\n" + "\t".join(report.columns))
        print(
            "\t".join(
                "" if value is None else " ".join(str(value).split()) for value in row
            )
        )


def _load_pools(spark: SparkSession, options: argparse.Namespace) -> Pools | None:
    if not options.pools and not options.pool_table:
        return None
    entries = tables_as_pools(
        spark, {name: spark.read.parquet(path) for name, path in options.pool_table}
    )
    if options.pools:
        explicit_entries = spark.read.parquet(options.pools).selectExpr(
            "*", "'string' AS entry_type"
        )
        entries = entries.unionByName(explicit_entries.select(entries.columns))
    return Pools.of(entries)


def _build_parser() -> argparse.ArgumentParser:
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "-o",
        "--output",
        default=DEFAULT_OUTPUT,
        help="root folder of all runs (default: %(default)s)",
    )
    common_args.add_argument(
        "--run-id",
        default=os.environ.get(RUN_ID_ENV_VAR) or None,
        help=f"the run (default: ${RUN_ID_ENV_VAR})",
    )
    common_args.add_argument(
        "--log-level", default="WARN", help="Spark's log level (default: %(default)s)"
    )
    common_args.add_argument(
        "--limit",
        type=int,
        metavar="N",
        help="print at most N rows of each report (default: all)",
    )
    save_args = argparse.ArgumentParser(add_help=False)
    save_args.add_argument(
        "--strict", action="store_true", help="exit with status 1 if any dataset fails"
    )
    save_args.add_argument(
        "--export", metavar="FOLDER", help="also deliver each dataset there as one file"
    )
    seed_args = argparse.ArgumentParser(add_help=False)
    seed_args.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_SEED.value,
        help="the same seed gives the same rows",
    )
    seed_args.add_argument(
        "--portable",
        action="store_true",
        help="draw with MD5, so that other tools can reproduce rows",
    )

    parser = argparse.ArgumentParser(
        "tablewright", description="Build synthetic datasets with Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    generate_cmd = commands.add_parser(
        "generate",
        parents=[common_args, seed_args, save_args],
        help="save the datasets of specs",
    )
    generate_cmd.add_argument("specs", help="a spec file, or a folder of .json specs")
    generate_cmd.add_argument(
        "--concurrency",
        type=int,
        default=DEFAULT_CONCURRENCY,
        help="the most write jobs at once",
    )
    generate_cmd.add_argument(
        "--pools",
        metavar="PATH",
        help="a Parquet table of pool_name, column_name and entry",
    )
    generate_cmd.add_argument(
        "--pool-table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PATH"),
        help="use a table as a pool",
    )
    generate_cmd.add_argument(
        "--related",
        action="store_true",
        help="let lookups draw from other datasets of the folder",
    )
    generate_cmd.add_argument(
        "--resume",
        action="store_true",
        help="skip the datasets that the run already holds",
    )
    generate_cmd.set_defaults(command=_run_generate)

    dictionary_cmd = commands.add_parser(
        "dictionary",
        parents=[common_args, seed_args, save_args],
        help="write specs for data dictionaries and save their tables",
    )
    dictionary_cmd.add_argument(
        "path",
        help="a dictionary in JSON, SQL, CSV, Markdown or prose, or a folder of them",
    )
    dictionary_cmd.add_argument(
        "--rows",
        type=int,
        default=DEFAULT_ROWS,
        help="rows per table (default: %(default)s)",
    )
    dictionary_cmd.add_argument(
        "--specs-only", action="store_true", help="stop after writing the specs"
    )
    dictionary_cmd.set_defaults(command=_dictionary)

    twin_cmd = commands.add_parser(
        "twin",
        parents=[common_args, seed_args],
        help="save a stand-in for a Parquet table",
    )
    twin_cmd.add_argument("table", help="the Parquet file or folder to imitate")
    twin_cmd.add_argument(
        "--scale", type=float, default=1, help="rows of the stand-in per real row"
    )
    twin_cmd.set_defaults(command=_run_twin)

    commands.add_parser(
        "summary", parents=[common_args], help="show the totals of past runs"
    ).set_defaults(command=_run_summary)
    return parser
