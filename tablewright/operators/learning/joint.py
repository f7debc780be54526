"""Gaussian copula that preserves the marginal distributions and rank correlations of numeric columns."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import nested_literal
from tablewright.functions.draws import Seed
from tablewright.functions.text import INTEGERS
from tablewright.operators.generation.sampling import create_numbered_rows
from tablewright.operators.profiling.ranks import Ranks
from tablewright.sources import files
from tablewright.sources.datasets import save_text

_QUANTILE_STEPS = 1000
_DRAW_RANGE = 1 << 40
_SERIES_TERMS = 40


@dataclass(frozen=True)
class MarginalDistribution:
    """A single column's distribution: evenly spaced quantiles from minimum to maximum, and its null fraction."""

    name: str
    data_type: str
    is_whole: bool
    null_share: float
    quantiles: list[float]


@dataclass(frozen=True)
class JointModel:
    """Marginal distributions and the `loadings` that transform independent normal samples into correlated ones.

    The model size depends only on the number of columns.
    """

    source_rows: int
    margins: list[MarginalDistribution]
    loadings: list[list[float]]

    @classmethod
    def fit(cls, table: DataFrame, column_names: Sequence[str]) -> "JointModel":
        """Fit the model using exact ranks, so the result doesn't depend on how the table is partitioned."""
        ranks = Ranks.of(table, column_names)
        num_rows = table.count()
        quantile_rows = sorted(ranks.quantiles(_QUANTILE_STEPS).collect())
        marginals = [
            MarginalDistribution(
                name,
                table.schema[name].dataType.simpleString(),
                isinstance(table.schema[name].dataType, INTEGERS),
                1 - ranks.filled[column_index] / max(num_rows, 1),
                [row.value for row in quantile_rows if row.column_no == column_index],
            )
            for column_index, name in enumerate(column_names)
        ]
        latent_corr = np.eye(len(column_names))
        for pair in ranks.correlations().where("spearman IS NOT NULL").collect():
            a = column_names.index(pair.column_a)
            b = column_names.index(pair.column_b)
            latent_corr[a, b] = latent_corr[b, a] = _latent_correlation(
                round(pair.spearman, 5), marginals[a], marginals[b]
            )
        return cls(
            num_rows,
            marginals,
            _factor_correlation_matrix(latent_corr).round(9).tolist(),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_text(spark, json.dumps(asdict(self)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "JointModel":
        with files.open_file(files.qualify_path(spark, path)) as model_file:
            payload = json.loads(model_file.read())
        return cls(
            payload["source_rows"],
            [MarginalDistribution(**marginal) for marginal in payload["margins"]],
            payload["loadings"],
        )

    def sample(self, spark: SparkSession, num_rows: int, seed: Seed) -> DataFrame:
        """Sample synthetic rows, indexed by `row_no`, in a single projection."""

        def draw_uniform(name: str, salt: str) -> Column:
            return (
                seed.draws("joint", name, F.col("row_no")).below(_DRAW_RANGE, salt)
                + 0.5
            ) / _DRAW_RANGE

        normals = [
            (
                F.sqrt(-2 * F.ln(draw_uniform(m.name, "r")))
                * F.cos(2 * math.pi * draw_uniform(m.name, "a"))
            ).alias(f"normal_{i}")
            for i, m in enumerate(self.margins)
        ]
        correlated_exprs = [
            " + ".join(f"{weight!r}D * normal_{i}" for i, weight in enumerate(row))
            for row in self.loadings
        ]
        # A logistic function with a cubic term approximates the normal CDF to within 0.0002.
        position_exprs = [
            f"least({_QUANTILE_STEPS} / (1 + exp(-1.5976D * z_{i} - 0.070566D * pow(z_{i}, 3))), {_QUANTILE_STEPS} - 1e-9) AS at_{i}"
            for i in range(len(correlated_exprs))
        ]
        positions_df = (
            create_numbered_rows(spark, num_rows, "row_no")
            .select("row_no", *normals)
            .selectExpr(
                "row_no",
                *(f"{expr} AS z_{i}" for i, expr in enumerate(correlated_exprs)),
            )
            .selectExpr("row_no", *position_exprs)
        )
        columns = []
        for i, marginal in enumerate(self.margins):
            quantiles = nested_literal(marginal.quantiles, "array<double>")
            position = F.col(f"at_{i}")
            index = F.floor(position).cast("int")
            lower = F.get(quantiles, index)
            upper = F.get(quantiles, index + 1)
            fraction = position - index
            if marginal.is_whole:
                value = F.when(fraction < 0.5, lower).otherwise(upper)
            else:
                value = F.least(lower + (upper - lower) * fraction, upper)
            nullable_value = F.when(
                draw_uniform(marginal.name, "n") >= marginal.null_share, value
            )
            columns.append(nullable_value.cast(marginal.data_type).alias(marginal.name))
        return positions_df.select("row_no", *columns)


def _latent_correlation(
    spearman: float, a: MarginalDistribution, b: MarginalDistribution
) -> float:
    """Find the latent normal correlation that yields `spearman` for these marginals, accounting for ties.

    By Mehler's formula, the rank correlation is a power series in the latent correlation whose coefficients are
    products of Hermite coefficients. The series increases monotonically, so it is inverted on a grid.
    """
    coefficients = _hermite_rank_coefficients(a.quantiles) * _hermite_rank_coefficients(
        b.quantiles
    )
    if not coefficients.any():
        return 0.0
    grid = np.linspace(-1, 1, 2001)
    rank_correlations = np.maximum.accumulate(
        np.polynomial.polynomial.polyval(grid, [0, *coefficients])
    )
    return float(np.interp(spearman, rank_correlations, grid))


def _hermite_rank_coefficients(quantiles: Sequence[float]) -> np.ndarray:
    """Return the Hermite coefficients of a column's standardized mean rank, a step function of its latent normal."""
    probabilities = np.unique(quantiles, return_counts=True)[1] / len(quantiles)
    if len(probabilities) < 2:
        return np.zeros(_SERIES_TERMS)
    mean_ranks = np.cumsum(probabilities) - probabilities / 2
    thresholds = np.array(
        [NormalDist().inv_cdf(p) for p in np.cumsum(probabilities)[:-1]]
    )
    weights = (
        np.diff(mean_ranks) * np.exp(-(thresholds**2) / 2) / math.sqrt(2 * math.pi)
    )
    norms = np.sqrt(
        [float(math.factorial(degree)) for degree in range(1, _SERIES_TERMS + 1)]
    )
    rank_stddev = math.sqrt(probabilities @ (mean_ranks - 0.5) ** 2)
    return (
        weights
        @ np.polynomial.hermite_e.hermevander(thresholds, _SERIES_TERMS - 1)
        / norms
        / rank_stddev
    )


def _factor_correlation_matrix(correlations: np.ndarray) -> np.ndarray:
    """Factor a correlation matrix, clipping negative eigenvalues because pairwise estimates can be inconsistent."""
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    matrix_sqrt = (eigenvectors * np.sqrt(eigenvalues.clip(min=0))) @ eigenvectors.T
    return matrix_sqrt / np.linalg.norm(matrix_sqrt, axis=1, keepdims=True)
