"""Join helpers that handle data skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import get_broadcast_threshold, configure_session


def with_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if `size_bytes` is within the session's broadcast threshold, otherwise a sort-merge hint.

    Use this when joining generated rows. Spark estimates their size from their tiny input and might broadcast them.
    """
    return (
        F.broadcast(df)
        if size_bytes <= get_broadcast_threshold(df.sparkSession)
        else df.hint("merge")
    )


def join_key_aggregates(
    df: DataFrame,
    aggregates_df: DataFrame,
    join_keys: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join rows to their per-key aggregates, allowing hot keys to be split across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. An aggregate
    over the join keys would not, so a rebalance hint adds one.
    """
    configure_session(df.sparkSession)
    return df.join(aggregates_df.hint("rebalance"), join_keys, how)
