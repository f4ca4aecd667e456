"""Column-level data profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, sqrt, try_divide, when
from pyspark.sql.types import NumericType, TimestampNTZType

from lanecast.functions.reshape import explode_items
from lanecast.operators.ordering import with_running_total
from lanecast.operators.quantiles import QUARTILES, quantiles
from lanecast.session import create_small_dataframe, staged

_VALUE_COLUMN_TYPES = {"value": "double", "time": "timestamp_ntz", "text": "string"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column, with null and distinct counts and either exact numeric statistics or a time range.

    The table is scanned once to compute value counts per column. All statistics are derived from those counts.
    """

    def get_value_col(name: str) -> str:
        dtype = df.schema[name].dataType
        return (
            "value"
            if isinstance(dtype, NumericType)
            else "time" if isinstance(dtype, TimestampNTZType) else "text"
        )

    def to_value_cols(name: str) -> dict[str, Column]:
        values = dict.fromkeys(_VALUE_COLUMN_TYPES, lit(None)) | {
            get_value_col(name): col(name)
        }
        return {
            value_col: values[value_col].cast(dtype)
            for value_col, dtype in _VALUE_COLUMN_TYPES.items()
        }

    counts_df = staged(
        df.select(explode_items("column_name", df.columns, to_value_cols))
        .groupBy("column_name", *_VALUE_COLUMN_TYPES)
        .count()
    )
    value, count = col("value"), col("count")
    is_null = value.isNull() & col("time").isNull() & col("text").isNull()
    base_stats_df = counts_df.groupBy("column_name").agg(
        F.sum(count).alias("n_rows"),
        F.sum(when(is_null, count)).alias("n_null"),
        count_if(~is_null).alias("n_distinct"),
        F.sum(when(value == 0, count)).alias("n_zero"),
        (F.sum(value * count) / F.sum(when(~is_null, count))).alias("mean"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    variance = try_divide(F.sum(count * (value - col("mean")) ** 2), F.sum(count) - 1)
    numeric_stats_df = (
        with_running_total(
            counts_df.filter(value.isNotNull()), ["column_name"], ["value"], count
        )
        .join(broadcast(base_stats_df), "column_name")
        .groupBy("column_name")
        .agg(sqrt(variance).alias("std"), *quantiles(QUARTILES))
    )
    column_metadata = (
        {"column_name": name, "is_numeric": get_value_col(name) == "value"}
        for name in df.columns
    )
    return (
        create_small_dataframe(
            df.sparkSession, column_metadata, "column_name string, is_numeric boolean"
        )
        .join(broadcast(base_stats_df), "column_name", "left")
        .join(broadcast(numeric_stats_df), "column_name", "left")
        .fillna(0, ["n_rows", "n_null", "n_distinct", "n_zero"])
        .select(
            "column_name",
            "n_rows",
            "n_null",
            try_divide(100 * col("n_null"), "n_rows").alias("null_pct"),
            "n_distinct",
            when(col("is_numeric"), col("n_zero")).alias("n_zero"),
            "mean",
            "std",
            "min_value",
            *QUARTILES,
            "max_value",
            "first_time",
            "last_time",
        )
    )
