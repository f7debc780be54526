"""Expand row counts into rows, balancing the work across tasks even when the counts are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.session import estimate_task_count

_RANGE_ROWS = 4096


def split_into_ranges(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    range_size: Column,
    num_tasks: int,
) -> DataFrame:
    """Explode each row into consecutive ranges, `first_row` to `last_row`, that cover 0 to `count_col - 1`.

    A count of 0 yields one empty range. Only a few chunks per task are generated before the shuffle; they are
    exploded into ranges after it. The result is partitioned by the added `portion` column.
    """
    with_range_bounds = df.withColumn("_size", range_size).withColumn(
        "_last", F.expr(f"(greatest({count_col}, 1) - 1) div _size")
    )
    stride = f"(_last div {4 * num_tasks} + 1)"
    chunks = with_range_bounds.withColumn(
        "_from", F.expr(f"explode(sequence(0L, _last, {stride}))")
    )
    repartitioned = chunks.withColumn(
        "portion", F.xxhash64(*keys, "_from")
    ).repartition(num_tasks, "portion")
    ranges = repartitioned.withColumn(
        "_no", F.expr(f"explode(sequence(_from, least(_from + {stride} - 1, _last)))")
    )
    return ranges.withColumns(
        {
            "first_row": F.expr("_no * _size"),
            "last_row": F.expr(f"least((_no + 1) * _size, {count_col}) - 1"),
        }
    ).drop("_size", "_last", "_from", "_no")


def expand_rows(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    index_col: str,
    output_bytes: float,
) -> DataFrame:
    """Repeat each row `count_col` times, adding a zero-based index in `index_col`."""
    num_tasks = estimate_task_count(df.sparkSession, output_bytes)
    ranges = split_into_ranges(
        df.where(F.col(count_col) > 0), keys, count_col, F.lit(_RANGE_ROWS), num_tasks
    )
    return ranges.select(
        *df.columns, F.explode(F.sequence("first_row", "last_row")).alias(index_col)
    )
