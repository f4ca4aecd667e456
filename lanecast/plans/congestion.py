"""Summarise recorded traffic using the same congestion bands as the forecasts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, median, struct, weekday

from lanecast.functions.bands import HEAVY, SEVERE, band_name, band_number
from lanecast.functions.calendar import is_rush_hour
from lanecast.functions.clock import epoch_hour, hour_start, is_train
from lanecast.operators.runs import find_hour_runs
from lanecast.plans.duplicates import full_hour_volumes
from lanecast.sources.tables import READINGS


def congestion_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's share of hours in each of the five congestion bands, in and outside rush hour."""
    volume = col("traffic_volume")
    return (
        full_hour_volumes(READINGS.read(spark, data_dir))
        .groupBy(
            "station_id",
            is_rush_hour(col("date_time")).cast("int").alias("is_rush_hour"),
            band_number(volume).alias("band_no"),
            band_name(volume).alias("band"),
        )
        .agg(count("*").alias("n_hours"))
        .withColumn(
            "share",
            col("n_hours")
            / F.sum("n_hours").over(Window.partitionBy("station_id", "is_rush_hour")),
        )
    )


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive hours of heavy or severe traffic, with its duration and earliest peak."""
    volume = col("traffic_volume")
    hour = epoch_hour(col("date_time"))
    congested_hours = (
        full_hour_volumes(READINGS.read(spark, data_dir))
        .filter(volume >= HEAVY.start)
        .select(
            "station_id",
            hour.alias("hour"),
            (volume >= SEVERE.start).cast("long").alias("severe_hours"),
            struct((-volume).alias("negated_volume"), "date_time").alias("peak"),
        )
    )
    return find_hour_runs(
        congested_hours, "station_id", {"severe_hours": F.sum, "peak": F.min}
    ).select(
        "station_id",
        hour_start(col("first_hour")).alias("start_time"),
        hour_start(col("last_hour")).alias("end_time"),
        "n_hours",
        "severe_hours",
        (-col("peak.negated_volume")).alias("peak_volume"),
        col("peak.date_time").alias("peak_time"),
    )


def weekly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean volume, median volume and band per station and hour of the week over the training years."""
    time = col("date_time")
    # Each group has at most one value per calendar week, so the built-in exact median needs little memory.
    return (
        full_hour_volumes(READINGS.read(spark, data_dir).filter(is_train(time)))
        .groupBy(
            "station_id", weekday(time).alias("day_of_week"), F.hour(time).alias("hour")
        )
        .agg(
            count("*").alias("n_hours"),
            avg("traffic_volume").alias("mean_volume"),
            median("traffic_volume").alias("median_volume"),
        )
        .withColumn("band", band_name(col("median_volume")))
    )
