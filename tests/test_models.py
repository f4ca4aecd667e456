"""Tests for the distributed estimators, against NumPy where an exact solution exists and on held-out rows otherwise."""

import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.sql.functions import col, lit

from lanecast.errors import EmptyTrainingSetError
from lanecast.models import linear
from lanecast.models.inputs import TrainingPoints, vectors_to_structs
from tests.support import fit_least_squares

FEATURES = ["wave", "slope", "year", "kind.a", "kind `b`", "constant", "noise"]
NOISE = 20


def table(seed, n_rows):
    """Generate data with collinear features (two complementary indicators and a constant), skewed towards key 0."""
    rng = np.random.default_rng(seed)
    wave = rng.uniform(0, 6, n_rows)
    slope = rng.uniform(0, 1, n_rows)
    kind = rng.integers(2, size=n_rows)
    values = [
        wave,
        slope,
        rng.integers(2015, 2018, n_rows),
        kind,
        1 - kind,
        np.full(n_rows, 3.3),
        rng.random(n_rows),
    ]
    pdf = pd.DataFrame(dict(zip(FEATURES, values)))
    y = 1000 + 400 * np.sin(wave) + 300 * slope * kind + rng.normal(0, NOISE, n_rows)
    return pdf.assign(id=range(n_rows), key=rng.choice([0, 0, 0, 1, 2], n_rows), y=y)


TRAIN, HELD_OUT = table(1, 3000), table(2, 500)


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(pa.Table.from_pandas(TRAIN))


@pytest.fixture(scope="module")
def held_out(spark):
    return spark.createDataFrame(pa.Table.from_pandas(HELD_OUT))


@pytest.fixture(scope="module")
def points(train):
    return TrainingPoints.of(train, FEATURES, "y")


def collect_column(df, name="prediction"):
    return np.array([row[name] for row in df.orderBy("id").collect()])


def collect_predictions(model, df):
    return collect_column(model.transform(df, "prediction"))


def test_least_squares_returns_minimum_norm_solution_for_any_feature_subset(train):
    solver = linear.LeastSquares(train.repartition(7), FEATURES, "y")
    for feature_subset in (FEATURES, ["slope", "kind.a"]):
        model = solver.fit(feature_subset)
        intercept, coefficients = fit_least_squares(
            TRAIN[feature_subset].to_numpy(float), TRAIN["y"]
        )
        assert [model.intercept, *model.coefficients] == pytest.approx(
            [intercept, *coefficients], rel=1e-8, abs=1e-8
        )
    constant_model = solver.fit(["constant"])
    assert (constant_model.intercept, constant_model.coefficients) == (
        pytest.approx(TRAIN["y"].mean()),
        [0],
    )


def test_fit_per_key_fits_each_group_independently(train):
    weights_df = linear.fit_per_key(train.repartition(5), "key", FEATURES, "y")
    predictions_df = train.join(weights_df, "key").withColumn(
        "prediction", linear.linear_prediction(col("weights"), FEATURES)
    )
    expected = np.empty(len(TRAIN))
    for _, group_pdf in TRAIN.groupby("key"):
        intercept, coefficients = fit_least_squares(
            group_pdf[FEATURES].to_numpy(float), group_pdf["y"]
        )
        expected[group_pdf.index] = intercept + group_pdf[FEATURES] @ coefficients
    assert collect_column(predictions_df) == pytest.approx(expected, rel=1e-9)


def test_fits_sparse_indicators_exactly_even_when_all_zero_for_a_key(spark):
    rare_indicators = {
        f"rare {i}": ((TRAIN["id"] % 40 == i) & (TRAIN["key"] != i)) * 1
        for i in range(4)
    }
    pdf = TRAIN.assign(
        **rare_indicators,
        never=0,
        below=-1e6 - TRAIN["slope"],
        y=TRAIN["y"] + 500 * rare_indicators["rare 1"],
    )
    features = ["wave", "never", "below", *rare_indicators]
    sparse_df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    weights = dict(linear.fit_per_key(sparse_df, "key", features, "y").collect())
    for key, group_pdf in pdf.groupby("key"):
        intercept, coefficients = fit_least_squares(
            group_pdf[features].to_numpy(float), group_pdf["y"]
        )
        assert weights[key] == pytest.approx(
            [intercept, *coefficients], rel=1e-8, abs=1e-8
        )


def test_rejects_empty_training_set(train):
    for constructor in (linear.LeastSquares, TrainingPoints.of):
        with pytest.raises(EmptyTrainingSetError):
            constructor(train.limit(0), FEATURES, "y")


def test_wide_rows_are_encoded_as_sparse_vectors(spark):
    indicators = {f"label {i}": (col("id") == i).cast("int") for i in range(300)}
    wide_df = TrainingPoints.of(
        spark.range(3).withColumns(indicators), list(indicators), "id"
    ).rows.orderBy("label")
    assert [row.features for row in wide_df.collect()] == [
        SparseVector(300, {i: 1}) for i in range(3)
    ]
    assert [row.x for row in vectors_to_structs(wide_df).collect()] == [
        (300, [i], [1]) for i in range(3)
    ]


@pytest.mark.parametrize("n_columns", [2, 3])
def test_aggregates_only_half_of_symmetric_gram_matrix(train, n_columns):
    sums_df, means = linear._compute_gram_sums(train, lit(0), FEATURES[:n_columns])
    packed_sums = sums_df.first().sums
    size = n_columns + 1
    centred = np.column_stack(
        [np.ones(len(TRAIN)), TRAIN[FEATURES[:n_columns]] - means]
    )
    assert len(packed_sums) == size * (size // 2 + 1)
    assert linear._to_symmetric_matrix(packed_sums, size) == pytest.approx(
        centred.T @ centred, abs=1e-6
    )


def assert_received_dense_vectors(mock_method):
    vector = mock_method.call_args.args[0].first().features
    assert isinstance(vector, DenseVector)
    assert list(vector) == [1] + 19 * [0]
