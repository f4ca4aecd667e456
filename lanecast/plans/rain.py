"""Outlier cap for hourly rainfall, which keeps faulty gauge readings of thousands of millimetres out of the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile_approx,
    struct,
    when,
)

from lanecast.functions.clock import is_train
from lanecast.functions.weather import clip_upper
from lanecast.operators.quantiles import cumulative_value_counts, quantile
from lanecast.plans.duplicates import select_most_severe_readings
from lanecast.session import create_small_dataframe, staged
from lanecast.sources.tables import READINGS
from lanecast.sources.workspace import Workspace

RAIN_CAPS = "models/rain_caps.json"

# The cap is this quantile of the positive hourly rainfall values.
CAP_QUANTILE = 0.999

# The approximate quantile's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 20_000


def compute_rain_cap(deduplicated_df: DataFrame) -> float | None:
    """Return the exact rain cap for deduplicated readings, or None if there is no positive rainfall."""
    return (
        cumulative_value_counts(
            deduplicated_df.filter(col("rain_1h") > 0), [], "rain_1h"
        )
        .agg(quantile(CAP_QUANTILE))
        .first()[0]
    )


def fit_rain_cap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the cap on all years and on training years only, save both caps, and report the effect of each."""
    workspace = Workspace(spark, output_dir)
    rain = col("rain_1h")
    deduplicated_df = staged(
        select_most_severe_readings(READINGS.read(spark, data_dir), ["rain_1h"]).select(
            "date_time", rain
        )
    )
    period_filters = {"all": lit(True), "train": is_train(col("date_time"))}

    matching_periods = array_compact(
        array(*(when(in_period, name) for name, in_period in period_filters.items()))
    )
    positive_rain_df = deduplicated_df.filter(rain > 0).select(
        explode(matching_periods).alias("fit_on"), rain
    )
    caps_df = (
        cumulative_value_counts(positive_rain_df, ["fit_on"], "rain_1h")
        .groupBy("fit_on")
        .agg(F.sum("count").alias("n_positive"), quantile(CAP_QUANTILE).alias("cap"))
    )
    fits = {
        name: {"fit_on": name, "n_positive": 0, "cap": None} for name in period_filters
    }
    fits.update({row.fit_on: row.asDict() for row in caps_df.collect()})
    workspace.save_json(RAIN_CAPS, fits)

    saved_fits = workspace.load_json(RAIN_CAPS)
    capping_stats = deduplicated_df.agg(
        *(
            struct(
                count_if(rain > lit(fit["cap"])).alias("n_capped"),
                F.max(rain).alias("max_before"),
                F.max(clip_upper(rain, fit["cap"])).alias("max_after"),
            ).alias(name)
            for name, fit in saved_fits.items()
        )
    ).first()
    return create_small_dataframe(
        spark,
        ({**fit, **capping_stats[name].asDict()} for name, fit in saved_fits.items()),
        "fit_on string, n_positive bigint, cap double, n_capped bigint, max_before double, max_after double",
    )


def approx_rain_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cap with a fixed-size sketch instead of a sort, and report the exact count of values above it."""
    rain = col("rain_1h")
    positive_rain_df = staged(
        select_most_severe_readings(READINGS.read(spark, data_dir), ["rain_1h"])
        .filter(rain > 0)
        .select(rain)
    )
    cap = lit(
        positive_rain_df.agg(
            percentile_approx(rain, CAP_QUANTILE, SKETCH_ACCURACY)
        ).first()[0]
    ).cast("double")
    return positive_rain_df.agg(
        count("*").alias("n_positive"),
        F.max(rain).alias("max_rain"),
        cap.alias("cap"),
        count_if(rain > cap).alias("n_capped"),
    )
