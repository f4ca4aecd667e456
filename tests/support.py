"""Test helpers for building small input tables and comparing results."""

import uuid
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from lanecast.definitions import load_sql_definition
from lanecast.sources.tables import (
    EVENTS,
    FEED_LINES,
    FORECAST_LOG,
    FORECAST_REQUESTS,
    FORM_OPTIONS,
    READINGS,
)

TABLES = {
    table.name: table
    for table in (
        READINGS,
        FEED_LINES,
        FORECAST_REQUESTS,
        FORECAST_LOG,
        FORM_OPTIONS,
        EVENTS,
    )
}
HOUR = timedelta(hours=1)
BASE_MONDAY = datetime(2017, 5, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_reading(hour=0, **overrides):
    """Build a valid reading ``hour`` hours after ``BASE_MONDAY``, which falls in the training period."""
    timestamp = BASE_MONDAY + hour * HOUR
    return {
        "station_id": 1,
        "holiday": "None",
        "temp": 280.0,
        "rain_1h": 0.0,
        "snow_1h": 0.0,
        "clouds_all": 20,
        "weather_main": "Clear",
        "weather_description": "open sky",
        "date_time": timestamp,
        "traffic_volume": 1000,
        "received_at": (overrides.get("date_time") or timestamp) + HOUR,
    } | overrides


def add_row_numbers(rows, column="ingest_seq"):
    return [{column: row_number, **row} for row_number, row in enumerate(rows, start=1)]


def write_tables(data_dir, **rows_by_table):
    """Append a Parquet file to each input table in ``data_dir``; unspecified tables get a file with no rows."""
    for name, table in TABLES.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in table.columns.items()]
        )
        path = Path(table.path(data_dir))
        path.mkdir(parents=True, exist_ok=True)
        # Write, then rename atomically, so a running streaming query never reads a partial file.
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            path / "_unfinished",
        )
        (path / "_unfinished").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def run_reference_sql(name, data_dir):
    """Run the named SQL definition in DuckDB over ``data_dir`` and return a pandas DataFrame."""
    with duckdb.connect() as conn:
        for table in TABLES.values():
            path = Path(table.path(data_dir))
            conn.execute(
                f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        cursor = conn.execute(load_sql_definition(name))
        return pd.DataFrame(
            cursor.fetchall(),
            columns=[column[0] for column in cursor.description],
            dtype=object,
        )


def to_pandas(df):
    """Collect a Spark DataFrame to pandas with object dtype, so integers keep their precision and nulls stay None."""
    return pd.DataFrame(df.collect(), columns=df.columns, dtype=object)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert equal columns and rows, ignoring row order; floats are compared within the relative tolerance."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_cols = [
        name
        for name in actual
        if any(isinstance(value, float) for value in actual[name])
    ]
    exact_cols = [name for name in actual if name not in float_cols]
    actual, expected = (
        pdf.sort_values(exact_cols + float_cols, ignore_index=True)
        for pdf in (actual, expected)
    )
    for name in exact_cols:
        np.testing.assert_array_equal(
            actual[name].to_numpy(object), expected[name].to_numpy(object), err_msg=name
        )
    for name in float_cols:
        pair = (actual[name].astype(float), expected[name].astype(float))
        np.testing.assert_allclose(
            *pair, rtol=tolerance, atol=tolerance / 100, err_msg=name
        )


def read_report(report_dir):
    """Read a report that was written as a single CSV file."""
    (path,) = Path(report_dir).glob("*.csv")
    return pd.read_csv(path)


def rmse(actual, predicted):
    return float(
        np.sqrt(
            np.mean((np.asarray(actual, float) - np.asarray(predicted, float)) ** 2)
        )
    )


def to_feature_matrix(pdf, features):
    """Convert feature rows to a NumPy matrix, one-hot encoding the weather categories."""

    def get_feature_values(name):
        return (
            pdf[f"{name[:2]}_feature"] == name
            if name.startswith(("wm_", "wd_"))
            else pdf[name]
        )

    return np.column_stack(
        [get_feature_values(name).astype(float) for name in features]
    )


def fit_least_squares(x, y):
    """Return the intercept and the minimum-norm least-squares coefficients."""
    y = np.asarray(y, float)
    coefficients = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-11)[0]
    return y.mean() - x.mean(0) @ coefficients, coefficients
