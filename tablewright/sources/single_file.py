"""Export each dataset as a single file, for consumers that cannot read a directory of part files.

Rows are sorted and encoded in parallel, as for any dataset. The part files are then concatenated.
"""

import json
import shutil
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.operators.lineage import materialize, materialize_with_metrics
from tablewright.operators.ordering import number_rows
from tablewright.sources import files
from tablewright.sources.datasets import read_csv_header
from tablewright.sources.formats import write_dataset
from tablewright.sources.publishing import is_complete, new_attempt_id, publish
from tablewright.sources.tables import create_small_df
from tablewright.sources.tasks import map_rows

# Up to this size, the task that lists a dataset's part files also copies them.
SMALL_DATASET_BYTES = 64 << 20

_COPY_BYTES = 8 << 20
_PART_OFFSET_SCHEMA = (
    "part string, skip bigint, draft string, start bigint, problem string"
)
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"


def save_single_file(
    df: DataFrame,
    target: str,
    order: Sequence[str],
    file_format: str = "csv",
    line_ending: str = "unix",
) -> None:
    """Write a single sorted file, publishing it to `target` only once it is complete."""
    target = files.output_root(df.sparkSession, target)
    with files.staging_folder(target.rpartition("/")[0]) as staging_dir:
        write_dataset(
            df.orderBy(*order), f"{staging_dir}/parts", file_format, line_ending
        )
        schema = "output_path string, file_format string, file_path string"
        datasets_df = create_small_df(
            df.sparkSession, [(f"{staging_dir}/parts", file_format, target)], schema
        )
        if error := merge_part_files(datasets_df, staging_dir).first().problem:
            raise OSError(f"{target}: {error}")


def merge_part_files(datasets_df: DataFrame, temp_dir: str) -> DataFrame:
    """Merge each dataset at `output_path` into one file at `file_path`, returning its `size_bytes` or a `problem`.

    A failed dataset does not affect the others, and leaves any existing target file unchanged. Temporary files are
    staged under `temp_dir`. On a mounted file system, the parts of a large text dataset are written to their byte
    offsets in parallel. HDFS, object stores and Parquet allow only one writer per file, so in those cases a single task
    streams a dataset's parts through a fixed-size buffer, or one row group at a time.
    """
    with files.staging_folder(temp_dir) as staging_dir:
        staged_df = datasets_df.withColumn(
            "draft", F.concat(F.lit(f"{staging_dir}/"), F.sha2("file_path", 256))
        )
        parts_df = map_rows(
            staged_df.select("output_path", "file_format", "draft"),
            _start_temp_file,
            _PART_OFFSET_SCHEMA,
        )
        pending_df, metrics = materialize_with_metrics(parts_df, parts=F.count("part"))
        if metrics["parts"]:
            map_rows(
                pending_df.where("problem IS NULL").drop("problem"),
                _copy_part_at_offset,
                "part string",
            ).count()
        errors_df = pending_df.select("draft", "problem").dropna()
        status_df = staged_df.select("draft", "file_path").join(
            errors_df, "draft", "left"
        )
        commit = partial(_commit_file, new_attempt_id())
        return materialize(
            map_rows(
                status_df, commit, "file_path string, size_bytes bigint, problem string"
            )
        )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single text file in parallel, returning `line_no` (1-based) and `line_text`."""
    lines_df = spark.read.text(files.without_wildcards(path)).selectExpr(
        "value AS line_text",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
    )
    numbered_df, _ = number_rows(lines_df, ["split", "position"], "line_no")
    return numbered_df.selectExpr("line_no + 1 AS line_no", "line_text")


def _start_temp_file(output_path: str, file_format: str, draft: str) -> Iterator[tuple]:
    """Write the temp file, or just its header. Task attempts can run concurrently, so each writes its own file."""
    try:
        if not is_complete(output_path) or not (
            part_sizes := files.list_data_files(output_path)
        ):
            raise FileNotFoundError("the dataset is missing or incomplete")
        attempt_path = f"{draft}.{uuid.uuid4().hex}"
        with files.create_file(attempt_path) as sink:
            if file_format == "parquet":
                _concat_row_groups(list(part_sizes), sink)
            else:
                yield from _concat_text_parts(part_sizes, file_format, draft, sink)
        files.move(attempt_path, draft)
    except (OSError, ValueError, pa.ArrowException) as error:
        yield None, None, draft, None, str(error)


def _concat_text_parts(
    part_sizes: dict[str, int], file_format: str, draft: str, sink: BinaryIO
) -> Iterator[tuple]:
    """Write the header, then either copy the part files or yield them with their offsets for parallel copying."""
    with files.open_file(next(iter(part_sizes))) as source:
        header = read_csv_header(source) if file_format == "csv" else b""
    copy_in_parallel = sum(
        part_sizes.values()
    ) > SMALL_DATASET_BYTES and files.supports_concurrent_writes(
        files.resolve_filesystem(draft)[0]
    )
    offset = sink.write(header)
    for part_path, size in part_sizes.items():
        if copy_in_parallel:
            yield part_path, len(header), draft, offset, None
            offset += size - len(header)
        else:
            _copy_part(part_path, len(header), sink)


def _concat_row_groups(part_paths: list[str], sink: BinaryIO) -> None:
    with files.open_file(part_paths[0]) as source:
        schema = pq.read_schema(source)
    # Only Spark's schema metadata records that its INT96 timestamps are timezone-aware.
    if spark_schema_json := (schema.metadata or {}).get(_SPARK_SCHEMA_KEY):
        schema = to_arrow_schema(StructType.fromJson(json.loads(spark_schema_json)))
    with pq.ParquetWriter(sink, schema) as writer:
        for part_path in part_paths:
            with files.open_file(part_path) as source:
                parquet_file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
                for group_index in range(parquet_file.num_row_groups):
                    writer.write_table(
                        parquet_file.read_row_group(group_index).cast(schema)
                    )


def _copy_part_at_offset(
    part: str, skip: int, draft: str, start: int
) -> Iterator[tuple]:
    with open(files.resolve_filesystem(draft)[1], "r+b") as sink:
        sink.seek(start)
        _copy_part(part, skip, sink)
    yield (part,)


def _copy_part(part: str, skip: int, sink: BinaryIO) -> None:
    with files.open_file(part) as source:
        source.seek(skip)
        shutil.copyfileobj(source, sink, _COPY_BYTES)


def _commit_file(
    attempt_id: str, draft: str, file_path: str, problem: str | None
) -> Iterator[tuple]:
    try:
        if not problem:
            publish(draft, file_path, attempt_id)
    except OSError as error:
        problem = str(error)
    yield file_path, None if problem else files.info(file_path).size, problem
