"""Profile duplicate readings and deduplicate them to one row per station and timestamp.

Stations send one row per weather condition in an hour, and also resend rows with different spellings or corrections.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    size,
    sort_array,
    when,
)

from lanecast.functions.clock import is_on_the_hour
from lanecast.functions.text import normalise_label, number_or_null, text_or_null
from lanecast.functions.weather import severity
from lanecast.operators.dedup import deduplicate_with_counts, first_per_key
from lanecast.operators.ordering import with_rank
from lanecast.session import staged
from lanecast.sources.tables import (
    LABEL_COLUMNS,
    READINGS,
    SOURCE_COLUMNS,
    STATION_TIME,
)

REPORTED_VALUES = tuple(name for name in SOURCE_COLUMNS if name != "date_time")

# Deduplication keeps the first reading in this sort order for each station and timestamp.
DEDUP_ORDER_COLUMNS = ("severity", "ingest_seq")


def with_markers_as_null(readings: DataFrame) -> DataFrame:
    """Replace NaN and missing-value placeholder strings with null."""
    converters = {"string": text_or_null, "double": number_or_null}
    return readings.withColumns(
        {
            name: converters[dtype](col(name))
            for name, dtype in SOURCE_COLUMNS.items()
            if dtype in converters
        }
    )


def drop_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Drop exact duplicates, keeping the first ingested row of each group and the group size as ``n_copies``."""
    normalised = with_markers_as_null(readings).select(
        "ingest_seq", "station_id", *SOURCE_COLUMNS
    )
    return deduplicate_with_counts(normalised, sequence="ingest_seq")


def with_weather_severity(readings: DataFrame) -> DataFrame:
    """Drop readings with a null timestamp, normalise the weather labels and add a ``severity`` column."""
    return (
        with_markers_as_null(readings.filter(col("date_time").isNotNull()))
        .withColumns({name: normalise_label(col(name)) for name in LABEL_COLUMNS})
        .withColumn("severity", severity(col("weather_main")))
    )


def select_most_severe_readings(
    readings: DataFrame, value_columns: Sequence[str] = REPORTED_VALUES
) -> DataFrame:
    """Keep the reading with the most severe weather per station and timestamp, breaking ties by load order.

    Only the key, ``value_columns``, ``severity``, ``ingest_seq`` and the ``n_reports`` count are shuffled.
    """
    candidates = with_weather_severity(readings).select(
        *STATION_TIME, *DEDUP_ORDER_COLUMNS, *value_columns
    )
    return first_per_key(
        candidates, STATION_TIME, DEDUP_ORDER_COLUMNS, n_reports=count("*")
    )


def deduplicated_volumes(readings: DataFrame) -> DataFrame:
    """Return the volume of each deduplicated reading. Later cleaning never changes volumes, so jobs can skip it."""
    return select_most_severe_readings(readings, ["traffic_volume"]).select(
        *STATION_TIME, "traffic_volume"
    )


def full_hour_volumes(readings: DataFrame) -> DataFrame:
    """Return the deduplicated, non-null volumes with a timestamp exactly on the hour."""
    return deduplicated_volumes(
        readings.filter(is_on_the_hour(col("date_time")))
    ).filter(col("traffic_volume").isNotNull())


def distinct_station_times(readings: DataFrame) -> DataFrame:
    """Return the distinct (station, timestamp) pairs, excluding null timestamps."""
    return (
        readings.filter(col("date_time").isNotNull()).select(*STATION_TIME).distinct()
    )


def dedup_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate readings, keeping the first occurrence."""
    return drop_duplicate_readings(READINGS.read(spark, data_dir))


def dedup_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most severe reading per station and timestamp, including its ``ingest_seq`` for traceability."""
    deduped = select_most_severe_readings(READINGS.read(spark, data_dir))
    return deduped.select(
        *STATION_TIME, "ingest_seq", *REPORTED_VALUES, "severity", "n_reports"
    )


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's exact duplicates, duplicate timestamps and timestamps with conflicting volumes."""
    key_counts = (
        drop_duplicate_readings(READINGS.read(spark, data_dir))
        .groupBy(*STATION_TIME)
        .agg(
            F.sum("n_copies").alias("n_rows"),
            count("*").alias("n_variants"),
            (F.min("traffic_volume") < F.max("traffic_volume")).alias("conflicts"),
        )
    )
    n_rows = col("n_rows")
    has_time = col("date_time").isNotNull()
    return key_counts.groupBy("station_id").agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum(n_rows - col("n_variants")).alias("exact_repeats"),
        F.sum(when(has_time, n_rows - 1).otherwise(0)).alias("time_repeats"),
        count_if(has_time & (n_rows > 1)).alias("repeated_times"),
        count_if(has_time & col("conflicts")).alias("conflicting_times"),
    )


def duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every reading with a duplicate (station, timestamp) key, numbered in load order within its group."""
    value_columns = [*LABEL_COLUMNS, "traffic_volume"]
    timestamped = READINGS.read(spark, data_dir).filter(col("date_time").isNotNull())
    duplicate_keys = staged(
        timestamped.groupBy(*STATION_TIME).count().filter(col("count") > 1)
    )
    duplicates = timestamped.select("ingest_seq", *STATION_TIME, *value_columns).join(
        duplicate_keys, list(STATION_TIME), "left_semi"
    )
    ranked = with_rank(
        duplicates, STATION_TIME, ["ingest_seq"], "member_no", "group_size"
    )
    return ranked.select(
        "ingest_seq", *STATION_TIME, "group_size", "member_no", *value_columns
    )


def multi_label_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the combinations of weather categories reported together, the main cause of duplicate timestamps."""
    # collect_set deduplicates during map-side aggregation, so duplicate rows don't grow the buffers.
    return (
        with_weather_severity(READINGS.read(spark, data_dir))
        .groupBy(*STATION_TIME)
        .agg(
            sort_array(collect_set("weather_main")).alias("kinds"),
            count("weather_main").alias("n_rows"),
        )
        .filter(size("kinds") > 1)
        .groupBy(array_join("kinds", " + ").alias("combination"))
        .agg(
            count("*").alias("n_times"),
            count_distinct("station_id").alias("n_stations"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
