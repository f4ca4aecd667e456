"""Distribution statistics and anomaly diagnostics for raw hourly volumes."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    std,
    when,
)

from lanecast.operators.ordering import with_rank
from lanecast.operators.quantiles import QUARTILES, cumulative_value_counts, quantiles
from lanecast.session import create_small_dataframe, staged
from lanecast.sources.tables import READINGS, STATION_TIME

HISTOGRAM_BINS = 50
DENSITY_POINTS = 200

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5

# Number of rows to include before and after each zero-volume reading.
CONTEXT_ROWS = 6


def compute_histogram(
    df: DataFrame, column: str, n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram of an integer column, including empty bins. The last bin includes the maximum."""
    spark = df.sparkSession
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return create_small_dataframe(
            spark, [], "bin_no int, bin_low double, bin_high double, n_rows bigint"
        )

    if min_value == max_value:
        range_start = min_value - 0.5
        range_width = 1
        bin_index = lit(n_bins // 2)
    else:
        # Use integer arithmetic, since floating-point rounding would put values on a bin edge into the wrong bin.
        range_start = min_value
        range_width = max_value - min_value
        bin_index = expr(
            f"least((cast(value as decimal(20)) - ({min_value})) * {n_bins} div {range_width}, {n_bins - 1})"
        )
    bin_counts_df = (
        _count_values(df, column)
        .groupBy(bin_index.alias("id"))
        .agg(F.sum("count").alias("n_rows"))
    )

    bin_id = col("id")
    return (
        spark.range(n_bins, numPartitions=1)
        .join(bin_counts_df, "id", "left")
        .select(
            (bin_id + 1).cast("int").alias("bin_no"),
            (range_start + bin_id * float(range_width) / n_bins).alias("bin_low"),
            (range_start + (bin_id + 1) * float(range_width) / n_bins).alias(
                "bin_high"
            ),
            coalesce("n_rows", lit(0)).alias("n_rows"),
        )
    )


def compute_kernel_density(
    df: DataFrame, column: str, n_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth, over distinct values weighted by count."""
    value = col(column).cast("double")
    n_values, min_value, max_value, stddev = df.agg(
        count(value), F.min(value), F.max(value), std(value)
    ).first()
    if min_value == max_value:
        return create_small_dataframe(
            df.sparkSession,
            [],
            "point_no int, volume double, density double, bandwidth double",
        )

    bandwidth = stddev * n_values ** (-1 / 5)
    grid_point = min_value + (col("point_no") - 1) * (max_value - min_value) / (
        n_points - 1
    )
    distance = (grid_point - col("value")) / bandwidth
    density = F.sum(col("count") * exp(-distance * distance / 2)) / (
        n_values * bandwidth * math.sqrt(math.tau)
    )
    return (
        _count_values(df, column)
        .withColumn("point_no", explode(sequence(lit(1), lit(n_points))))
        .groupBy("point_no")
        .agg(
            grid_point.alias("volume"),
            F.round(density, 12).alias("density"),
            lit(bandwidth).alias("bandwidth"),
        )
    )


def _count_values(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(col(column).isNotNull()).groupBy(col(column).alias("value")).count()
    )


def compute_box_plot_stats(df: DataFrame, key: str, column: str) -> DataFrame:
    """Compute exact box plot quartiles, whiskers and outlier counts per key."""
    value_counts_df = cumulative_value_counts(df, [key], column)
    quartiles_df = staged(
        value_counts_df.groupBy(key).agg(
            F.sum("count").alias("n_values"), *quantiles(QUARTILES)
        )
    )

    value = col("value")
    q25 = col("q25")
    q75 = col("q75")
    is_low_outlier = value < q25 - IQR_MULTIPLIER * (q75 - q25)
    is_high_outlier = value > q75 + IQR_MULTIPLIER * (q75 - q25)
    return (
        value_counts_df.join(quartiles_df, key)
        .groupBy(*quartiles_df.columns)
        .agg(
            least(F.min(when(~is_low_outlier, value)), q25).alias("whisker_low"),
            greatest(F.max(when(~is_high_outlier, value)), q75).alias("whisker_high"),
            F.sum(when(is_low_outlier, col("count")).otherwise(0)).alias("n_low"),
            F.sum(when(is_high_outlier, col("count")).otherwise(0)).alias("n_high"),
        )
    )


def volume_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram of raw hourly volumes."""
    return compute_histogram(READINGS.read(spark, data_dir), "traffic_volume")


def volume_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density curve that overlays the volume histogram."""
    return compute_kernel_density(READINGS.read(spark, data_dir), "traffic_volume")


def volume_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of raw volumes per station."""
    return compute_box_plot_stats(
        READINGS.read(spark, data_dir), "station_id", "traffic_volume"
    )


def zero_volume_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """List zero volumes with nearby rows, to distinguish road closures (gradual drop) from sensor faults (sudden drop)."""
    value_cols = ["traffic_volume", "weather_main"]
    readings_df = READINGS.read(spark, data_dir).filter(col("date_time").isNotNull())
    ranked_df = with_rank(
        readings_df.select("ingest_seq", *STATION_TIME, *value_cols),
        ["station_id"],
        ["date_time", "ingest_seq"],
        "row_no",
    ).withColumn("row_position", col("row_no") - 1)

    context_positions_df = (
        ranked_df.filter(col("traffic_volume") == 0)
        .withColumn("step", explode(sequence(lit(-CONTEXT_ROWS), lit(CONTEXT_ROWS))))
        .groupBy(
            "station_id", (col("row_position") + col("step")).alias("row_position")
        )
        .agg(F.min(F.abs("step")).alias("zero_distance"))
    )
    return ranked_df.join(context_positions_df, ["station_id", "row_position"]).select(
        "ingest_seq",
        "station_id",
        "row_position",
        "date_time",
        *value_cols,
        "zero_distance",
    )
