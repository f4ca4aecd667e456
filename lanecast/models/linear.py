"""Ordinary least squares with an intercept, exact even when features are collinear.

A full set of indicators is collinear with the intercept. MLlib then falls back to an iterative solver and returns
one of many approximate solutions; this module returns the minimum-norm solution. Spark SQL computes the Gram matrix
of the centred columns, so the input rows stay in the JVM and only that small matrix is solved in numpy.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    flatten,
    get,
    lit,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
    zip_with,
)

from lanecast.errors import EmptyTrainingSetError
from lanecast.functions.text import column_named
from lanecast.models.shipping import ship_package

# A variance below this fraction of the sum of squares it was computed from is treated as rounding error.
RANK_TOLERANCE = 1e-10

# Spark generates code for a plain sum but interprets lambdas. Sums with more terms nest too deeply for the planner.
MAX_CODEGEN_TERMS = 64


def _compute_gram_sums(
    df: DataFrame, key: Column, col_names: Sequence[str]
) -> tuple[DataFrame, np.ndarray]:
    """Return the Gram matrix ``sums`` per ``key`` of a constant 1 and the centred columns, and the global means.

    The matrix is symmetric, so each row stores only the half starting at the diagonal, wrapping around at the end.
    """
    columns = [column_named(name).cast("double") for name in col_names]
    means = [mean or 0.0 for mean in df.agg(*map(avg, columns)).first()]
    centred = [lit(1.0), *(column - mean for column, mean in zip(columns, means))]
    offsets = range(len(centred) // 2 + 1)
    circular_array = array(*centred, *centred[: len(offsets)]).alias("ring")
    # One group per matrix row keeps the size of the generated code linear in the number of features.
    gram_df = (
        df.select(key.alias("key"), circular_array)
        .select(
            "*", posexplode(F.slice("ring", 1, len(centred))).alias("line", "factor")
        )
        .groupBy("key", "line")
        .agg(
            array(
                *(F.sum(col("factor") * get("ring", col("line") + i)) for i in offsets)
            ).alias("sums")
        )
        .groupBy("key")
        .agg(
            flatten(sort_array(collect_list(struct("line", "sums")))["sums"]).alias(
                "sums"
            )
        )
    )
    return gram_df, np.array(means)


def _to_symmetric_matrix(sums: Sequence[float], size: int) -> np.ndarray:
    packed = np.reshape(sums, (size, -1))
    matrix = np.empty((size, size))
    row, offset = np.indices(packed.shape)
    matrix[row, (row + offset) % size] = matrix[(row + offset) % size, row] = packed
    return matrix


def _solve_normal_equations(
    gram: Sequence[float], global_means: np.ndarray, selected: Sequence[int]
) -> np.ndarray:
    """Return the intercept followed by the coefficients of the selected features. The target is the last column."""
    gram = _to_symmetric_matrix(gram, len(global_means) + 1)
    selected = np.array(selected, int)
    n_rows = gram[0, 0]
    sum_squares = np.diag(gram)[1:]
    means = global_means + gram[0, 1:] / n_rows
    scatter = gram[1:, 1:] - np.outer(gram[0, 1:], gram[0, 1:]) / n_rows
    noise_floor = RANK_TOLERANCE * (
        sum_squares + RANK_TOLERANCE * n_rows * (1 + means**2)
    )
    non_constant = selected[(np.diag(scatter) > noise_floor)[selected]]

    # Determine the rank from the scale-invariant correlation matrix, then minimise the norm in the original units.
    scale = np.sqrt(np.diag(scatter)[non_constant])
    eigvals, eigvecs = np.linalg.eigh(
        scatter[np.ix_(non_constant, non_constant)] / np.outer(scale, scale)
    )
    is_nonzero = eigvals > RANK_TOLERANCE
    basis = eigvecs[:, is_nonzero] / scale[:, None]
    nullspace = np.linalg.qr(eigvecs[:, ~is_nonzero] / scale[:, None])[0]
    solution = basis @ (basis.T @ scatter[non_constant, -1] / eigvals[is_nonzero])
    coefficients = np.zeros(len(means))
    coefficients[non_constant] = solution - nullspace @ (nullspace.T @ solution)
    return np.concatenate([[means[-1] - means @ coefficients], coefficients[selected]])


def linear_prediction(weights: Column, features: Sequence[str]) -> Column:
    """Return the prediction for a ``weights`` array holding the intercept followed by one coefficient per feature."""
    if len(features) <= MAX_CODEGEN_TERMS:
        values = (column_named(name).cast("double") for name in features)
        return sum(
            (
                get(weights, index) * value
                for index, value in enumerate(values, start=1)
            ),
            get(weights, 0),
        )
    terms = zip_with(
        weights,
        array(lit(1.0), *map(column_named, features)),
        lambda weight, value: weight * value,
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one coefficient per feature."""

    family: ClassVar[str] = "lr"
    title: ClassVar[str] = "Linear Regression"

    features: list[str]
    intercept: float
    coefficients: list[float]

    def prediction(self, exclude: Sequence[str] = ()) -> Column:
        """Return the prediction as a native Spark expression, omitting the terms of the features in ``exclude``."""
        weights = {
            name: weight
            for name, weight in zip(self.features, self.coefficients)
            if name not in exclude
        }
        return linear_prediction(
            lit([self.intercept, *weights.values()]), list(weights)
        )

    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as column ``output_col``."""
        return df.withColumn(output_col, self.prediction())

    def write(self, _spark: SparkSession, _model_dir: str) -> dict:
        """Return the parameters that ``read`` needs. They are small, so nothing is written to the model directory."""
        return {"intercept": self.intercept, "coefficients": self.coefficients}

    @classmethod
    def read(
        cls,
        _spark: SparkSession,
        _model_dir: str,
        features: list[str],
        parameters: dict,
    ) -> "LinearModel":
        """Restore the model from the parameters returned by ``write``."""
        return cls(features, **parameters)


class LeastSquares:
    """A solver that computes the Gram matrix once, then fits any feature subset without rescanning the data."""

    def __init__(self, df: DataFrame, features: Sequence[str], target: str):
        gram_df, self._means = _compute_gram_sums(df, lit("all"), [*features, target])
        if not (gram_rows := gram_df.collect()):
            raise EmptyTrainingSetError("no complete rows to train on")
        self.features = list(features)
        self._sums = gram_rows[0].sums

    def fit(self, features: Sequence[str] | None = None) -> LinearModel:
        """Fit a model on the given features, or on all features by default."""
        features = self.features if features is None else list(features)
        intercept, *coefficients = _solve_normal_equations(
            self._sums, self._means, list(map(self.features.index, features))
        ).tolist()
        return LinearModel(features, intercept, coefficients)


def fit_per_key(
    df: DataFrame, key: str, features: Sequence[str], target: str
) -> DataFrame:
    """Fit one model per value of an integer key. The ``weights`` array holds the intercept, then the coefficients."""
    ship_package(df.sparkSession)
    gram_df, means = _compute_gram_sums(df, col(key), [*features, target])

    @pandas_udf("array<double>")
    def solve(matrices: pd.Series) -> pd.Series:
        return matrices.map(
            lambda matrix: _solve_normal_equations(matrix, means, range(len(means) - 1))
        )

    return gram_df.select(col("key").alias(key), solve("sums").alias("weights"))
