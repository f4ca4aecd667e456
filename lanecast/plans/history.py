"""Traffic history features: lags, rolling means, and median imputation of values missing due to gaps."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    hour,
    lit,
    percentile_approx,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from lanecast.functions.clock import (
    HOURS_PER_WEEK,
    epoch_hour,
    hour_start,
    is_train,
    split_name,
)
from lanecast.functions.reshape import explode_items
from lanecast.operators.history import with_exact_time_history, with_gap_aware_history
from lanecast.operators.series import SeriesSpec
from lanecast.plans.duplicates import deduplicated_volumes, distinct_station_times
from lanecast.sources.tables import EVENTS, READINGS
from lanecast.sources.workspace import Workspace

HOUR_MEDIANS_PATH = "models/hour_medians"

VOLUME_SERIES = SeriesSpec("station_id", "date_time", "traffic_volume")

# History feature names mapped to their lookback in hours.
LAGS = {"traffic_lag_1h": 1, "traffic_lag_24h": 24, "traffic_lag_168h": 168}
ROLLING_MEAN_WINDOWS = {"traffic_roll_mean_3h": 3, "traffic_roll_mean_24h": 24}
HISTORY_FEATURES = (*LAGS, *ROLLING_MEAN_WINDOWS)
LOOKBACK_WEEKS = math.ceil(max((LAGS | ROLLING_MEAN_WINDOWS).values()) / HOURS_PER_WEEK)

STATION_HOUR = ("station_id", "hour")

# The approximate median's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def add_history_features(df: DataFrame) -> DataFrame:
    """Add the five gap-aware history features. Input rows must be unique by station and time."""
    return with_gap_aware_history(df, VOLUME_SERIES, LAGS, ROLLING_MEAN_WINDOWS)


def compute_hour_medians(
    history_df: DataFrame, keys: Sequence[str] = STATION_HOUR
) -> DataFrame:
    """Return a ``medians`` struct per key, with each history feature's count ``n_values`` and median ``fill_value``.

    A k-hour feature is non-null only where k hours contain exactly k rows. The number of values per station and hour
    of day is therefore bounded by the date range, regardless of reporting frequency, so they are safe to collect and
    sort. This is cheaper than the built-in median, which builds and shuffles a map of counts per value.
    """

    def build_median_struct(name: str) -> Column:
        n_values = size(name)
        low, high = (
            get(name, shiftright(index, 1)) for index in (n_values - 1, n_values)
        )
        return struct(
            n_values.cast("long").alias("n_values"),
            (low / 2 + high / 2).alias("fill_value"),
        ).alias(name)

    sorted_values_df = history_df.groupBy(*keys).agg(
        *(sort_array(collect_list(name)).alias(name) for name in HISTORY_FEATURES)
    )
    return sorted_values_df.select(
        *keys, struct(*map(build_median_struct, HISTORY_FEATURES)).alias("medians")
    )


def impute_history_features(history_df: DataFrame, medians_df: DataFrame) -> DataFrame:
    """Fill null history features with the medians from ``compute_hour_medians``, where available.

    Pass the medians as a materialized table so that Spark can broadcast them while they are small, and otherwise
    split the skewed join partitions of stations with many rows.
    """
    return (
        history_df.join(medians_df, medians_df.drop("medians").columns, "left")
        .withColumns(
            {
                name: coalesce(name, f"medians.{name}.fill_value")
                for name in HISTORY_FEATURES
            }
        )
        .select(*history_df.columns)
    )


def _build_history_with_hour(readings_df: DataFrame) -> DataFrame:
    return add_history_features(deduplicated_volumes(readings_df)).withColumn(
        "hour", hour("date_time")
    )


def _load_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training history. Features only use past rows, so the test period can be filtered out at the scan."""
    return _build_history_with_hour(
        READINGS.read(spark, data_dir).filter(is_train(col("date_time")))
    )


def gap_aware_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling means that never span a gap, leaving missing history null."""
    return add_history_features(deduplicated_volumes(READINGS.read(spark, data_dir)))


def exact_time_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the volume exactly an hour, a day and a week earlier, even across gaps."""
    return with_exact_time_history(
        deduplicated_volumes(READINGS.read(spark, data_dir)), VOLUME_SERIES, LAGS, {}
    )


def lag_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per station the row-offset lags that return the wrong hour, and the valid gap-aware and exact-time lags."""
    lag_hours = list(LAGS.values())
    presence_spec = VOLUME_SERIES._replace(value="present")
    times_df = distinct_station_times(READINGS.read(spark, data_dir)).withColumn(
        "present", lit(1)
    )
    times_df = with_gap_aware_history(
        times_df,
        presence_spec,
        {f"gap_aware_{hours}": hours for hours in lag_hours},
        {},
    )
    times_df = with_exact_time_history(
        times_df,
        presence_spec,
        {f"exact_time_{hours}": hours for hours in lag_hours},
        {},
    )

    def build_lag_counts(hours: int) -> dict:
        n_shifted = greatest(count("*") - hours, lit(0))
        n_gap_aware = count(f"gap_aware_{hours}")
        return {
            "n_rows": count("*"),
            "n_shifted": n_shifted,
            "n_gap_aware": n_gap_aware,
            "n_wrong_hour": n_shifted - n_gap_aware,
            "n_exact_time": count(f"exact_time_{hours}"),
        }

    return times_df.groupBy("station_id").agg(
        explode_items("lag_hours", lag_hours, build_lag_counts)
    )


def fit_hour_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save the history feature medians per station and hour of day, using the training years."""
    medians_df = Workspace(spark, output_dir).save(
        HOUR_MEDIANS_PATH, compute_hour_medians(_load_training_history(spark, data_dir))
    )
    return (
        medians_df.select(*STATION_HOUR, "medians.*")
        .unpivot(list(STATION_HOUR), list(HISTORY_FEATURES), "feature", "fit")
        .select(*STATION_HOUR, "feature", "fit.*")
    )


def approx_hour_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network-wide hour-of-day medians, as fill values for stations without training history."""
    return (
        _load_training_history(spark, data_dir)
        .unpivot("hour", list(HISTORY_FEATURES), "feature", "value")
        .filter(col("value").isNotNull())
        .groupBy("hour", "feature")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("value", 0.5, SKETCH_ACCURACY).alias("fill_value"),
        )
    )


def history_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per split how many history values are missing due to gaps, how many are imputed, and how many stay null."""
    counts_df = (
        _build_history_with_hour(READINGS.read(spark, data_dir))
        .groupBy(*STATION_HOUR, split_name(col("date_time")).alias("split"))
        .agg(
            explode_items(
                "feature",
                HISTORY_FEATURES,
                lambda name: {"n_rows": count("*"), "n_values": count(name)},
            )
        )
    )
    cross_split_window = Window.partitionBy(*STATION_HOUR, "feature")
    has_median = bool_or((col("split") == "train") & (col("n_values") > 0)).over(
        cross_split_window
    )
    null_count = col("n_rows") - col("n_values")
    n_missing = F.sum(null_count)
    n_unfilled = F.sum(when(col("has_median"), 0).otherwise(null_count))
    return (
        counts_df.withColumn("has_median", has_median)
        .groupBy("split", "feature")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            n_missing.alias("n_missing"),
            (100 * n_missing / F.sum("n_rows")).alias("missing_pct"),
            (n_missing - n_unfilled).alias("n_filled"),
            n_unfilled.alias("n_left"),
            (n_unfilled == 0).alias("resolved"),
        )
    )


def event_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate an event log into hourly counts per event type, and add gap-aware lags and rolling means."""
    hourly_counts_df = (
        EVENTS.read(spark, data_dir)
        .filter(col("ts").isNotNull() & col("event_type").isNotNull())
        .groupBy("event_type", hour_start(epoch_hour(col("ts"))).alias("hour_start"))
        .agg(count("*").alias("n_events"))
    )
    lags = {f"lag_{hours}h": hours for hours in LAGS.values()}
    rolling_means = {
        f"roll_mean_{hours}h": hours for hours in ROLLING_MEAN_WINDOWS.values()
    }
    return with_gap_aware_history(
        hourly_counts_df,
        SeriesSpec("event_type", "hour_start", "n_events"),
        lags,
        rolling_means,
    )
