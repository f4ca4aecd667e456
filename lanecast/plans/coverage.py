"""Report hourly data coverage and gaps for each station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from lanecast.functions.clock import epoch_hour, hour_start, is_on_the_hour
from lanecast.operators.runs import find_hour_gaps, find_hour_runs
from lanecast.plans.duplicates import distinct_station_times
from lanecast.sources.tables import READINGS


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's time range, percentage of missing hours and longest gap-free run."""
    time = col("date_time")
    reported_hours = (
        distinct_station_times(READINGS.read(spark, data_dir))
        .groupBy("station_id", epoch_hour(time).alias("hour"))
        .agg(
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            count_if(~is_on_the_hour(time)).alias("off_hour_times"),
        )
    )
    runs = find_hour_runs(
        reported_hours,
        "station_id",
        {"first_time": F.min, "last_time": F.max, "off_hour_times": F.sum},
    )
    hours_expected = F.max("last_hour") - F.min("first_hour") + 1
    hours_present = F.sum("n_hours")
    return runs.groupBy("station_id").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        hours_expected.alias("slots"),
        hours_present.alias("hours_present"),
        (100 * (hours_expected - hours_present) / hours_expected).alias("missing_pct"),
        F.max("n_hours").alias("longest_run"),
        F.sum("off_hour_times").alias("off_hour_times"),
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every outage between two reported hours, to request backfills and explain missing lags."""
    time = col("date_time")
    timestamped = READINGS.read(spark, data_dir).filter(time.isNotNull())
    reported_hours = timestamped.select(
        "station_id", epoch_hour(time).alias("hour")
    ).distinct()
    return find_hour_gaps(reported_hours, "station_id").select(
        "station_id",
        hour_start(col("first_hour")).alias("gap_start"),
        hour_start(col("last_hour")).alias("gap_end"),
        col("n_hours").alias("missing_hours"),
    )
