"""Discover, read and write spec files and other text files.

Spark's built-in readers skip empty files and names that start with `_`, and treat brackets in a name as a glob
pattern. To avoid this, tasks list directories and read files directly.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources import files
from tablewright.sources.publishing import new_attempt_id, publish
from tablewright.sources.tables import create_small_df
from tablewright.sources.tasks import map_rows


def scan_spec_paths(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Return `spec_arg`, `spec_path`, `body` and `problem` for each spec found at the given paths.

    A file is read regardless of its name. A directory expands to the non-hidden `.json` files directly inside it.
    A path with no specs produces one row with `problem` set to `no_specs` or `missing_path`. `body` is null
    if the file cannot be read as UTF-8.
    """
    requested_paths = [
        (path, files.qualify_path(spark, path) if path else None)
        for path in dict.fromkeys(paths)
    ]
    files_df = map_rows(
        create_small_df(spark, requested_paths, "spec_arg string, location string"),
        _list_spec_files,
        "spec_arg string, spec_path string, location string, problem string",
    )
    return map_rows(
        files_df,
        _read_spec_file,
        "spec_arg string, spec_path string, body string, problem string",
    )


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `name` and `body` of a file, or of all files in a directory tree, skipping dot-prefixed entries.

    Names are relative to the directory. Subdirectories are listed in parallel. A missing path raises `ValueError`.
    """
    root = files.qualify_path(spark, path) if path else None
    if not root or not files.exists(root):
        raise ValueError(f"missing_path: {path}")
    root, _, file_name = (
        root.rpartition("/") if files.info(root).is_file else (root, "", None)
    )

    def list_top_level(name: str | None) -> Iterator[tuple]:
        return (
            iter([(name,)])
            if name
            else ((entry,) for entry in files.list_folder(root) if entry[0] != ".")
        )

    def list_files_recursively(name: str) -> Iterator[tuple]:
        if files.info(f"{root}/{name}").is_file:
            return iter([(name,)])
        entries = files.list_folder(f"{root}/{name}", recursive=True).items()
        return (
            (f"{name}/{subpath}",)
            for subpath, entry in entries
            if entry.is_file and "/." not in f"/{subpath}"
        )

    # Spark would estimate the size of the file contents and all derived DataFrames from this one row, and broadcast
    # them regardless of their actual size. An RDD has no size estimate, so joins use runtime statistics instead.
    seed_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(file_name,)], 1), "name string"
    )
    top_level_df = map_rows(seed_df, list_top_level, "name string")
    files_df = map_rows(top_level_df, list_files_recursively, "name string")
    return map_rows(
        files_df,
        lambda name: [(name, _try_read_text(f"{root}/{name}"))],
        "name string, body string",
    )


def save_text_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each `body` to the relative path `name` under `output_dir`. A null body produces an empty file."""
    output_dir = files.qualify_path(files_df.sparkSession, output_dir)

    def write_file(name: str, body: str | None) -> Iterator[tuple]:
        files.write_text(f"{output_dir}/{name}", body or "")
        return iter(())

    filesystem, fs_path = files.resolve_filesystem(output_dir)
    filesystem.create_dir(fs_path)
    map_rows(files_df.select("name", "body"), write_file, "name string").count()


def save_spec_files(specs_df: DataFrame, output_dir: str) -> None:
    """Write each `body` to its relative `spec_path`, publishing `output_dir` once all files are written.

    The remaining columns of all rows, including those with a null body, are saved to `index.parquet` in that directory.
    """
    output_dir = files.qualify_path(specs_df.sparkSession, output_dir)
    with files.staging_folder(output_dir.rpartition("/")[0]) as staging_dir:

        def write_spec(body: str | None, **row) -> Iterator[tuple]:
            if body is not None:
                files.write_text(f"{staging_dir}/specs/{row['spec_path']}", body)
            yield tuple(row.values())

        map_rows(
            specs_df, write_spec, specs_df.drop("body").schema.toDDL()
        ).write.parquet(f"{staging_dir}/specs/index.parquet")
        publish(
            f"{staging_dir}/specs", output_dir, new_attempt_id(), specs_df.sparkSession
        )


def _list_spec_files(spec_arg: str, location: str | None) -> Iterator[tuple]:
    if not location or not files.exists(location):
        yield spec_arg, None, None, "missing_path"
    elif files.info(location).is_file:
        yield (
            (spec_arg, None, None, "missing_path")
            if spec_arg.endswith("/")
            else (spec_arg, spec_arg, location, None)
        )
    else:
        entries = files.list_folder(location).items()
        names = [
            name
            for name, entry in entries
            if entry.is_file and name.endswith(".json") and name[0] != "."
        ]
        yield from (
            (spec_arg, f"{spec_arg.rstrip('/')}/{name}", f"{location}/{name}", None)
            for name in names
        )
        if not names:
            yield spec_arg, None, None, "no_specs"


def _read_spec_file(
    spec_arg: str, spec_path: str | None, location: str | None, problem: str | None
) -> Iterator[tuple]:
    yield spec_arg, spec_path, location and _try_read_text(location), problem


def _try_read_text(location: str) -> str | None:
    try:
        return files.read_text(location)
    except (PermissionError, FileNotFoundError, UnicodeDecodeError):
        return None
