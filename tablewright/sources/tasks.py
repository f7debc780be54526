"""Running file system calls in tasks, one for each row of a table of paths."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 256


def map_rows(
    df: DataFrame, call: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call a function with each row's columns as keyword arguments, and gather the tuples that it yields."""
    struct = StructType.fromDDL(schema)
    layout = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in call(**row)
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=layout
            )

    return map_batches(df, run, struct)


def map_batches(
    df: DataFrame, run: Callable[..., Iterator[pa.RecordBatch]], schema: StructType
) -> DataFrame:
    """Like `mapInArrow`, but first share the rows among all cores: they are tiny, but each one waits for storage."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        run, schema
    )
