"""Save individual DataFrames through a staging directory, and inspect the files of saved datasets in bulk."""

import io
import json
import math
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.csv as pcsv
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.sources import files
from tablewright.sources.formats import write_dataset
from tablewright.sources.publishing import is_complete, new_attempt_id, publish, restore
from tablewright.sources.tasks import map_batches, map_rows

_READ_BYTES = 8 << 20
_CHUNK_ROWS = 2048
_BATCH_BYTES = 1 << 20


def save_dataset(
    df: DataFrame, target: str, file_format: str, line_ending: str = "unix"
) -> int:
    """Write a DataFrame to `target`, overwriting existing data only on success. Return the row count."""
    target = files.output_root(df.sparkSession, target)
    restore(target, df.sparkSession)
    with files.staging_folder(target.rpartition("/")[0]) as staging_dir:
        row_count = write_counted(
            df, f"{staging_dir}/dataset", file_format, line_ending
        )
        publish(f"{staging_dir}/dataset", target, new_attempt_id(), df.sparkSession)
    return row_count


def save_text(spark: SparkSession, text: str, target: str) -> None:
    """Save a small text file, such as a spec or a model, staging and publishing it like a dataset."""
    target = files.qualify_path(spark, target)
    with files.staging_folder(target.rpartition("/")[0]) as staging_dir:
        files.write_text(f"{staging_dir}/text", text)
        publish(f"{staging_dir}/text", target, new_attempt_id())


def write_counted(df: DataFrame, path: str, file_format: str, line_ending: str) -> int:
    """Write a new dataset and return the row count observed during the write."""
    observation = Observation()
    write_dataset(
        df.observe(observation, F.count("*").alias("rows")),
        path,
        file_format,
        line_ending,
    )
    return observation.get["rows"]


def list_complete_datasets(datasets: DataFrame) -> DataFrame:
    """Return the `output_path` of each fully written dataset."""

    def emit_if_complete(output_path: str) -> Iterator[tuple]:
        if is_complete(output_path):
            yield (output_path,)

    return map_rows(
        datasets.select("output_path"), emit_if_complete, "output_path string"
    )


def count_stored_rows(datasets: DataFrame) -> DataFrame:
    """Return the `row_count` of each dataset, given its `output_path` and `file_format`.

    Spark's readers support one schema at a time, so the files of many datasets are scanned directly, in parallel.
    """
    return (
        _count_part_records(datasets)
        .groupBy("output_path")
        .agg(F.sum("records").alias("row_count"))
    )


def read_stored_rows(datasets: DataFrame, metadata: DataFrame) -> DataFrame:
    """Read the files of each `output_path` and `file_format`, one part file per task, as `row_no` and string `cells`.

    Each row includes the other `metadata` columns for its `output_path`. These are joined at the part file level, so
    the rows themselves, whose count Spark cannot estimate, are neither shuffled nor broadcast.

    Intended for datasets written by batches. In a single-column CSV dataset, nulls are read back as empty strings.
    """
    metadata_schema = metadata.drop("output_path").schema
    metadata_columns = metadata_schema.names

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunks in _read_chunk_batches(batch):
                part_indices, first_rows, row_chunks = zip(*chunks)
                chunk_metadata = {
                    name: batch[name].take(pa.array(part_indices))
                    for name in metadata_columns
                }
                nested_rows = pa.ListArray.from_arrays(
                    [0, *accumulate(map(len, row_chunks))], pa.concat_arrays(row_chunks)
                )
                yield pa.record_batch(
                    chunk_metadata
                    | {
                        "first_row": pa.array(first_rows, pa.int64()),
                        "rows": nested_rows,
                    }
                )

    running_total = F.sum("records").over(
        Window.partitionBy("output_path").orderBy("part_no")
    )
    parts = _count_part_records(datasets, count_last=False).withColumn(
        "first_row", running_total - F.col("records")
    )
    chunk_schema = StructType(
        [
            *metadata_schema,
            *StructType.fromDDL("first_row long, rows array<array<string>>"),
        ]
    )
    chunks = map_batches(
        parts.join(metadata.hint("merge"), "output_path"), read_parts, chunk_schema
    )
    rows = chunks.select(
        *metadata_columns, "first_row", F.posexplode("rows").alias("place", "cells")
    )
    return rows.select(
        *metadata_columns, F.expr("first_row + place AS row_no"), "cells"
    )


def _read_chunk_batches(
    parts: pa.RecordBatch,
) -> Iterator[list[tuple[int, int, pa.ListArray]]]:
    """Yield batches of (part index, first row number, rows) chunks. Small part files are combined into one batch."""
    batch, batch_bytes = [], 0
    part_entries = zip(
        *parts.select(["part", "file_format", "first_row"]).to_pydict().values()
    )
    for part_index, (part_path, file_format, first_row) in enumerate(part_entries):
        with files.open_file(part_path) as source:
            for rows in _READERS[file_format](source) if source.size() else ():
                batch.append((part_index, first_row, rows))
                first_row, batch_bytes = (
                    first_row + len(rows),
                    batch_bytes + rows.get_total_buffer_size(),
                )
                if batch_bytes >= _BATCH_BYTES:
                    yield batch
                    batch, batch_bytes = [], 0
    if batch:
        yield batch


def _count_part_records(datasets: DataFrame, count_last: bool = True) -> DataFrame:
    """Count `records` per part file. If `count_last` is false, skip each dataset's last part and report 0 for it."""

    def list_parts(output_path: str, file_format: str) -> Iterator[tuple]:
        paths = files.list_data_files(output_path)
        return (
            (output_path, file_format, index, path, index == len(paths) - 1)
            for index, path in enumerate(paths)
        )

    def count_part(is_last: bool, **row) -> Iterator[tuple]:
        if is_last and not count_last:
            yield *row.values(), 0
            return
        with files.open_file(row["part"]) as source:
            yield *row.values(), _count_records(source, row["file_format"])

    part_schema = "output_path string, file_format string, part_no int, part string"
    parts = map_rows(
        datasets.select("output_path", "file_format"),
        list_parts,
        f"{part_schema}, is_last boolean",
    )
    return map_rows(parts, count_part, f"{part_schema}, records bigint")


def _count_records(source: pa.NativeFile, file_format: str) -> int:
    if file_format == "parquet":
        return pq.read_metadata(source).num_rows
    line_count, in_quotes = 0, False
    while chunk := source.read(_READ_BYTES):
        data = np.frombuffer(chunk, np.uint8)
        newline_mask = data == ord("\n")
        if file_format == "csv":
            quoted_mask = np.logical_xor.accumulate(data == ord('"')) ^ in_quotes
            newline_mask = newline_mask & ~quoted_mask
            in_quotes = quoted_mask[-1]
        line_count += int(newline_mask.sum())
    return max(line_count - 1, 0) if file_format == "csv" else line_count


def read_csv_header(source: pa.NativeFile) -> bytes:
    """Read through the first unquoted line feed, then rewind the file."""
    reader = io.BufferedReader(source)
    header = reader.readline()
    while header.count(b'"') % 2 and (next_line := reader.readline()):
        header += next_line
    reader.detach().seek(0)
    return header


def _read_csv_rows(source: pa.NativeFile) -> Iterator[pa.ListArray]:
    # Declare every column as a string to prevent Arrow's type inference. Quoted commas only add unused entries.
    column_types = {
        f"f{index}": pa.string()
        for index in range(read_csv_header(source).count(b",") + 1)
    }
    block_size = min(source.size() + 1, 8 * _READ_BYTES)
    batches = pcsv.open_csv(
        source,
        pcsv.ReadOptions(
            autogenerate_column_names=True, block_size=block_size, use_threads=False
        ),
        pcsv.ParseOptions(newlines_in_values=True),
        pcsv.ConvertOptions(
            column_types=column_types,
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )
    for batch_index, batch in enumerate(batches):
        for start in range(0 if batch_index else 1, len(batch), _CHUNK_ROWS):
            yield _columns_to_rows(batch.slice(start, _CHUNK_ROWS).columns)


def _read_json_rows(source: pa.NativeFile) -> Iterator[pa.ListArray]:
    parse = json.JSONDecoder(parse_float=Decimal).decode
    rows = (
        [*map(_to_text, parse(line.decode()).values())]
        for line in io.BufferedReader(source)
    )
    while chunk := list(islice(rows, _CHUNK_ROWS)):
        yield pa.array(chunk, pa.list_(pa.string()))


def _read_parquet_rows(source: pa.NativeFile) -> Iterator[pa.ListArray]:
    def cast_to_string(column: pa.Array) -> pa.Array:
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("s"), safe=False)
        if (
            pa.types.is_temporal(column.type)
            or pa.types.is_integer(column.type)
            or pa.types.is_string(column.type)
        ):
            return column.cast(pa.string())
        return pa.array([*map(_to_text, column.to_pylist())], pa.string())

    batches = pq.ParquetFile(source).iter_batches(_CHUNK_ROWS, use_threads=False)
    return (
        _columns_to_rows([*map(cast_to_string, batch.columns)]) for batch in batches
    )


def _columns_to_rows(columns: list[pa.Array]) -> pa.ListArray:
    """Transpose columns of the same type into one list of cells per row."""
    cells = pa.concat_arrays(columns)
    column_count = len(columns)
    row_major_indices = (
        np.arange(len(cells)).reshape(column_count, len(columns[0])).T.ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(0, len(cells) + 1, column_count, np.int32),
        cells.take(row_major_indices),
    )


def _to_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, int):
        return str(value).lower()
    if isinstance(value, float) and math.isfinite(value):
        value = Decimal(repr(value)).quantize(
            Decimal("0.0001"), context=Context(400, ROUND_HALF_UP)
        )
    if isinstance(value, (Decimal, bytes)):
        return f"{value:f}" if isinstance(value, Decimal) else value.hex().upper()
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), default=str)


_READERS = {
    "csv": _read_csv_rows,
    "json": _read_json_rows,
    "parquet": _read_parquet_rows,
}
