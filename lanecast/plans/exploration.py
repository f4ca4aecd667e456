"""Profile the raw readings before cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    min_by,
    percentile_approx,
    struct,
    trunc,
    xxhash64,
)

from lanecast.functions.text import normalise_label
from lanecast.operators.ordering import with_rank
from lanecast.operators.profile import profile_columns
from lanecast.operators.quantiles import QUARTILES
from lanecast.plans.duplicates import with_weather_severity, with_markers_as_null
from lanecast.sources.tables import (
    LABEL_COLUMNS,
    NUMERIC_COLUMNS,
    READINGS,
    SOURCE_COLUMNS,
    STATION_TIME,
    TEXT_COLUMNS,
)
from lanecast.sources.workspace import Workspace

COLUMN_TYPES_PATH = "reports/source_column_types.json"

# The relative rank error of percentile_approx is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

# HyperLogLog sketches use 2 ** SKETCH_BITS buckets, giving a standard error below 1%.
SKETCH_BITS = 14


def _value_counts(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        with_markers_as_null(readings)
        .unpivot([], list(columns), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("n_rows"))
    )


def explore_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the data types of the source columns as stored in Parquet, then profile each column over all readings."""
    raw = spark.read.parquet(READINGS.path(data_dir))
    dtypes = dict(raw.dtypes)
    Workspace(spark, output_dir).save_json(
        COLUMN_TYPES_PATH, {name: dtypes.get(name) for name in SOURCE_COLUMNS}
    )
    return profile_columns(
        with_markers_as_null(READINGS.conform(raw)).select(*SOURCE_COLUMNS)
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank every raw holiday and weather label, including nulls."""
    readings = READINGS.read(spark, data_dir)
    order_by = [desc("n_rows"), asc_nulls_first("raw_value")]
    ranked = with_rank(
        _value_counts(readings, TEXT_COLUMNS), ["column_name"], order_by, "value_rank"
    )
    share = F.col("n_rows") / readings.agg(count("*")).scalar()
    return ranked.select(
        "column_name", "value_rank", "raw_value", "n_rows", share.alias("share")
    )


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw spellings of each normalised weather label and report the most frequent one."""
    return (
        _value_counts(READINGS.read(spark, data_dir), LABEL_COLUMNS)
        .groupBy(
            "column_name", normalise_label(F.col("raw_value")).alias("clean_label")
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_spellings"),
            min_by("raw_value", struct(-F.col("n_rows"), "raw_value")).alias(
                "top_spelling"
            ),
        )
        .filter(F.col("clean_label").isNotNull())
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each station's numeric columns in one pass, with approximate quartiles from a fixed-size sketch."""
    return (
        with_markers_as_null(READINGS.read(spark, data_dir))
        .unpivot("station_id", list(NUMERIC_COLUMNS), "column_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("station_id", "column_name")
        .agg(
            count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            percentile_approx("value", list(QUARTILES.values()), SKETCH_ACCURACY).alias(
                "quartiles"
            ),
            F.max("value").alias("max_value"),
        )
        .select(
            "station_id",
            "column_name",
            "n_values",
            "min_value",
            *(
                F.col("quartiles")[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ),
            "max_value",
        )
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly cardinality of stations, station-time keys and descriptions to size cleaning and encoding."""
    sketch_inputs = {
        "n_stations": F.col("station_id"),
        "n_station_times": xxhash64(*STATION_TIME),
        "n_descriptions": F.col("weather_description"),
    }
    return (
        with_weather_severity(READINGS.read(spark, data_dir))
        .groupBy(trunc(F.col("date_time").cast("date"), "month").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_estimate(hll_sketch_agg(col, SKETCH_BITS)).alias(name)
                for name, col in sketch_inputs.items()
            ),
        )
    )
