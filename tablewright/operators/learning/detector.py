"""Measure how well a model can distinguish synthetic rows from real ones."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import finite_or_null
from tablewright.functions.draws import Seed
from tablewright.operators.lineage import pin_table

_MAX_DEPTH = 7
_MIN_LEAF_SIZE = 8

# Decision trees only compare values, so a sentinel below all other values can represent missing data.
_MISSING_SENTINEL = -1e300


def score_synthetic_table(
    source_df: DataFrame,
    synthetic_df: DataFrame,
    feature_cols: Sequence[str],
    seed: Seed,
) -> DataFrame:
    """Return the rows of both tables with their `origin`, `fold` and out-of-fold `fake_probability`.

    Rows of each origin are assigned round-robin to two folds. The probability is the fraction of synthetic rows in a
    leaf of a decision tree, which captures both marginal distributions and dependencies between columns.
    """
    real_df, fake_df = (
        df.select(F.lit(origin).alias("origin"), *feature_cols)
        for origin, df in (("real", source_df), ("fake", synthetic_df))
    )
    fold_expr = ((F.monotonically_increasing_id() + F.spark_partition_id()) % 2).cast(
        "int"
    )
    folds_df, metrics = pin_table(
        real_df.union(fake_df).withColumn("fold", fold_expr),
        rows=F.count("*"),
        ones=F.sum("fold"),
    )
    if not metrics["ones"] or metrics["ones"] == metrics["rows"]:
        return folds_df.select(
            "origin", "fold", *feature_cols, F.lit(0.5).alias("fake_probability")
        )
    features = array_to_vector(
        F.array(
            *(
                F.coalesce(finite_or_null(name), F.lit(_MISSING_SENTINEL))
                for name in feature_cols
            )
        )
    )
    labeled_df = folds_df.withColumns(
        {"features": features, "label": F.expr("double(origin = 'fake')")}
    )

    def score_fold(fold: int) -> DataFrame:
        tree = DecisionTreeRegressor(
            maxDepth=_MAX_DEPTH, minInstancesPerNode=_MIN_LEAF_SIZE, seed=seed.value
        )
        return tree.fit(labeled_df.where(F.col("fold") != fold)).transform(
            labeled_df.where(F.col("fold") == fold)
        )

    with ThreadPoolExecutor(2) as pool:
        first_future, second_future = (
            pool.submit(
                inheritable_thread_target(source_df.sparkSession)(score_fold), fold
            )
            for fold in (0, 1)
        )
    scored_df = first_future.result().union(second_future.result())
    return scored_df.select(
        "origin", "fold", *feature_cols, F.col("prediction").alias("fake_probability")
    )
