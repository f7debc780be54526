"""Predict how long a dataset will take to build."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.runs.outcomes import deduplicate_outcomes
from tablewright.sources.formats import FILE_FORMATS

# Knots of the piecewise linear fit, as log10 row counts.
_KNOTS = (0, 2, 3, 3.5, 4, 4.5, 5, 6, 8)


def get_timed_builds(outcomes_df: DataFrame) -> DataFrame:
    """Return deduplicated successful builds that have a valid row count and duration."""
    is_valid = "status = 'ok' AND rows_requested >= 0 AND duration_s > 0 AND duration_s < double('Infinity')"
    return deduplicate_outcomes(
        outcomes_df.where(is_valid),
        "finished_at",
        "rows_requested",
        "file_format",
        "duration_s",
    )


def fit_duration_model(builds_df: DataFrame) -> PipelineModel:
    """Fit log duration as a piecewise linear function of log row count, with interaction terms for each file format.

    This captures the fixed startup cost of small datasets and the per-row cost of large ones. The normal equation
    solver needs only one pass over the builds.
    """
    log_rows = "log10(greatest(rows_requested, 0) + 1D)"
    basis_exprs = ["1D", *(f"greatest({log_rows} - {knot}, 0)" for knot in _KNOTS)]
    terms = basis_exprs[1:] + [
        f"if(file_format = '{file_format}', {term}, 0)"
        for file_format in FILE_FORMATS
        for term in basis_exprs
    ]
    feature_cols = [f"term_{i}" for i in range(len(terms))]
    select_list = ", ".join(
        f"{term} AS {name}" for term, name in zip(terms, feature_cols)
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LinearRegression(labelCol="log_duration", solver="normal", regParam=0.001),
    ]
    return Pipeline(stages=stages).fit(
        builds_df.withColumn("log_duration", F.ln("duration_s"))
    )


def predict_duration(model: PipelineModel, planned_df: DataFrame) -> DataFrame:
    """Add `predicted_s` to rows that have `rows_requested` and `file_format`."""
    return model.transform(planned_df).selectExpr(
        *planned_df.columns, "exp(least(prediction, 700)) AS predicted_s"
    )
