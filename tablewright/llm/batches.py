"""Helpers for running NumPy and Arrow code over a DataFrame in size-limited batches."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.llm.columns import passthrough_columns, named

BATCH_BYTES = 4 << 20
# Soft limit: Spark closes a batch after adding the row that pushes it over this size.
_TRANSFER_BYTES = 2_800_000

Built = TypeVar("Built")


def with_batch_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    result_ddl: str,
    keep: Sequence[str] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Compute the columns declared in `result_ddl` for every row, without a shuffle.

    `compute` receives one Arrow array per input column and returns one array or list per result column.
    """
    schema = StructType.fromDDL(result_ddl)
    result_types = to_arrow_schema(schema).types
    passthrough = passthrough_columns(df, keep, schema.names)
    columns = [*map(named, passthrough), *inputs]
    input_df = df.select(
        *(column.alias(f"_{index}") for index, column in enumerate(columns))
    )
    output_schema = StructType(
        input_df.schema.fields[: len(passthrough)] + schema.fields
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A reused Python worker may still hold memory allocated by a previous operator.
        gc.collect()
        pa.default_memory_pool().release_unused()
        for batch in split_batches(batches, batch_bytes):
            results = compute(*batch.columns[len(passthrough) :])
            arrays = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(results, result_types, strict=True)
            ]
            yield pa.record_batch(
                batch.columns[: len(passthrough)] + arrays, names=output_schema.names
            )

    return map_batches(input_df, process_partition, output_schema).toDF(
        *passthrough, *schema.names
    )


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Cap the session's Arrow batch size in bytes, then call `mapInArrow`.

    The default batch of 10,000 rows is tens of megabytes for long texts, with several copies in both JVM and Python.
    """
    df.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", _TRANSFER_BYTES
    )
    return df.mapInArrow(func, schema)


def broadcast_worker_state(
    df: DataFrame, data: Any, factory: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Broadcast plain data of bounded size and return a getter that lazily builds state from it per Python worker.

    The state, including any caches, is reused by the worker's later tasks and is released with the broadcast.
    """
    broadcast = df.sparkSession.sparkContext.broadcast({"data": data})

    def get_state() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["data"])
            del broadcast.value["data"]
        return broadcast.value["built"]

    return get_state


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each fits in `max_bytes` or has a single row. Empty batches are skipped."""
    for batch in batches:
        if batch.nbytes > max_bytes and len(batch) > 1:
            yield from split_batches(
                (batch[: len(batch) // 2], batch[len(batch) // 2 :]), max_bytes
            )
        elif len(batch):
            yield batch


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` and byte offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive items to boundary offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def preaggregate_counts(
    value_counts: Iterable[tuple], key_col: str, max_rows: int = 1_000_000
) -> Iterator[pa.RecordBatch]:
    """Sum counts per value before a shuffle, flushing a `(key_col, n)` batch whenever `max_rows` rows are buffered."""

    def merge_counts(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        values, counts = (
            column.combine_chunks() for column in pa.Table.from_batches(batches).columns
        )
        encoded = values.dictionary_encode()
        sums = np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(
            np.int64
        )
        return pa.record_batch({key_col: encoded.dictionary, "n": sums})

    buffer = []
    for values, counts in value_counts:
        buffer.append(pa.record_batch({key_col: values, "n": counts}))
        if sum(map(len, buffer)) >= max_rows:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)
