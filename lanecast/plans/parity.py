"""Detect training-serving skew by replaying historical rows as forecast form requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, floor, hour, inline, lit, struct

from lanecast.functions.weather import ZERO_CELSIUS_IN_KELVIN, indicator_names
from lanecast.plans.feature_lists import NUMERIC_FEATURES
from lanecast.plans.features import Features
from lanecast.plans.requests import (
    CHOICE_COLUMNS,
    TYPED_HISTORY,
    with_categories,
    with_request_features,
)
from lanecast.plans.training_data import is_complete
from lanecast.session import create_small_dataframe
from lanecast.sources.tables import FORM_OPTIONS
from lanecast.sources.workspace import Workspace

TOLERANCE = 1e-6


def _to_forecast_requests(features_df: DataFrame, options_df: DataFrame) -> DataFrame:
    """Convert each feature row to the equivalent form input, keeping the source row in the ``original`` struct."""
    indicators = indicator_names(col("category"), col("category"))
    joined_df = features_df
    for (field, choice_col), (name, indicator) in zip(
        CHOICE_COLUMNS.items(), indicators.items()
    ):
        grouped_options = options_df.filter(col("form_field") == field).groupBy(
            indicator.alias(name)
        )
        joined_df = joined_df.join(
            grouped_options.agg(F.min("option_label").alias(choice_col)), name, "left"
        )
    return joined_df.select(
        struct(*features_df.columns).alias("original"),
        col("date_time").cast("date").alias("target_date"),
        hour("date_time").alias("target_hour"),
        col("is_holiday").cast("boolean"),
        *CHOICE_COLUMNS.values(),
        (col("temp") - ZERO_CELSIUS_IN_KELVIN).alias("temp_c"),
        "rain_1h",
        "snow_1h",
        "clouds_all",
        *(
            floor(col(feature) + 0.5).alias(field)
            for feature, field in TYPED_HISTORY.items()
        ),
    )


def _feature_differences() -> Column:
    """Return an array of (feature, absolute difference) structs comparing a replayed row with its original."""
    original = col("original")
    differences = [
        (lit(name), F.abs(col(name).cast("double") - original[name]))
        for name in NUMERIC_FEATURES
    ]
    for name in ("wm_feature", "wd_feature"):
        # A category mismatch flips two one-hot indicators: the original and the replayed one.
        mismatch = (~col(name).eqNullSafe(original[name])).cast("double")
        differences += [(original[name], mismatch), (col(name), mismatch)]
    return array(
        *(
            struct(feature.alias("feature"), difference.alias("difference"))
            for feature, difference in differences
        )
    )


def training_scoring_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feature, the test rows whose value differs between the training and form scoring pipelines."""
    features = Features.from_readings(data_dir, Workspace(spark))
    options_df = FORM_OPTIONS.read(spark, data_dir)
    test_df = features.rows.filter((col("split") == "test") & is_complete())
    difference = col("difference")
    mismatches_df = (
        with_request_features(
            with_categories(_to_forecast_requests(test_df, options_df), options_df)
        )
        .select(inline(_feature_differences()))
        .filter(difference > 0)
        .groupBy("feature")
        .agg(
            count_if(difference > TOLERANCE).alias("n_differ"),
            F.max(difference).alias("max_difference"),
        )
    )
    n_rows = test_df.count()
    feature_records = (
        {"feature": name, "n_rows": n_rows} for name in features.lists.tree
    )
    return (
        create_small_dataframe(spark, feature_records, "feature string, n_rows bigint")
        .join(mismatches_df, "feature", "left")
        .withColumn("max_difference", F.round("max_difference", 6))
        .fillna(0)
    )
