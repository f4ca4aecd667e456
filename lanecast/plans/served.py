"""Evaluation of served forecasts against actual traffic volumes."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_format,
    hour,
    lit,
    lpad,
    row_number,
    try_divide,
    when,
)

from lanecast.functions.bands import band_name
from lanecast.functions.calendar import is_rush_hour
from lanecast.functions.clock import is_train
from lanecast.functions.metrics import (
    REPORT_DECIMALS,
    mae,
    regression_metrics,
    rmse,
    round_metric,
    rounded_metrics,
)
from lanecast.functions.text import number_or_null
from lanecast.operators.dedup import first_per_key, last_per_key
from lanecast.operators.quantiles import cumulative_value_counts, discrete_quantile
from lanecast.plans.cleaning import holiday_flag
from lanecast.plans.duplicates import select_most_severe_readings
from lanecast.session import staged
from lanecast.sources.tables import FORECAST_LOG, READINGS, STATION_TIME
from lanecast.sources.workspace import Workspace

RESIDUALS = "reports/forecast_residuals"
RANKING = "reports/served_model_ranking"

FORECAST_KEY = ("model_name", *STATION_TIME)

# The served model that the other models are compared against.
BASELINE_MODEL_NAME = "rf"

TOP_N_ERRORS = 20
MARGIN_COVERAGE = Fraction(9, 10)


def latest_forecasts(log: DataFrame) -> DataFrame:
    """Return the latest forecast per model, station and time, ignoring entries without a prediction."""
    valid_df = log.filter(number_or_null(col("prediction")).isNotNull()).select(
        *FORECAST_LOG.columns
    )
    return last_per_key(valid_df, FORECAST_KEY, ["issued_at", "forecast_id"])


def join_forecasts_to_actuals(
    log: DataFrame, readings_df: DataFrame, context_cols: Sequence[str] = ()
) -> DataFrame:
    """Inner join the latest forecasts to non-null actuals, adding ``y_true``, ``residual`` and the ``context_cols``."""
    actuals_df = select_most_severe_readings(
        readings_df, ["traffic_volume", *context_cols]
    ).select(*STATION_TIME, col("traffic_volume").alias("y_true"), *context_cols)
    return (
        latest_forecasts(log)
        .join(actuals_df.filter(col("y_true").isNotNull()), list(STATION_TIME))
        .withColumn("residual", col("y_true") - col("prediction"))
    )


def _pairs(
    spark: SparkSession, data_dir: str, context_cols: Sequence[str] = ()
) -> DataFrame:
    return join_forecasts_to_actuals(
        FORECAST_LOG.read(spark, data_dir), READINGS.read(spark, data_dir), context_cols
    )


def forecast_residuals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the served forecasts to the actual volumes and save the residuals."""
    residuals_df = _pairs(spark, data_dir).select(
        *FORECAST_KEY, "forecast_id", "y_true", "prediction", "residual"
    )
    return Workspace(spark, output_dir).save(RESIDUALS, residuals_df)


def forecast_model_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the served models by test-period RMSE, and report each model's RMSE difference from the baseline."""
    metrics_df = (
        _pairs(spark, data_dir)
        .filter(~is_train(col("date_time")))
        .groupBy("model_name")
        .agg(
            count("*").alias("n_pairs"),
            *regression_metrics(col("y_true"), col("prediction")),
            try_divide(mae(col("residual")), avg("y_true")).alias("relative_mae"),
        )
    )
    # There is only one row per served model, so single-partition windows are safe.
    baseline_rmse = F.max(
        when(col("model_name") == BASELINE_MODEL_NAME, col("rmse"))
    ).over(Window.partitionBy())
    rank = row_number().over(Window.orderBy("rmse", "model_name"))
    ranking_df = staged(
        metrics_df.withColumns(
            {"delta_rmse": col("rmse") - baseline_rmse, "rmse_rank": rank}
        )
    )
    rounded_columns = {
        **rounded_metrics(),
        "delta_rmse": round_metric(col("delta_rmse"), REPORT_DECIMALS["rmse"]),
    }
    Workspace(spark, output_dir).save_report(
        RANKING, ranking_df.withColumns(rounded_columns), order="rmse_rank"
    )
    return ranking_df


def forecast_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each served model's error by rush hour, hour of day, month and weather."""
    timestamp = col("date_time")
    residual = col("residual")
    segments = {
        "rush": when(is_rush_hour(timestamp), "rush").otherwise("off_peak"),
        "hour": lpad(hour(timestamp).cast("string"), 2, "0"),
        "month": date_format(timestamp.cast("date"), "yyyy-MM"),
        "weather": coalesce("weather_main", lit("(none)")),
    }
    return (
        _pairs(spark, data_dir, ["weather_main"])
        .withColumns(segments)
        .unpivot(["model_name", "residual"], list(segments), "dimension", "segment")
        .groupBy("model_name", "dimension", "segment")
        .agg(
            count("*").alias("n_pairs"),
            avg(residual).alias("bias"),
            mae(residual).alias("mae"),
            rmse(residual).alias("rmse"),
        )
    )


def worst_forecast_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each served model's largest absolute errors with the corresponding weather and holiday flag."""
    error_window = Window.partitionBy("model_name").orderBy(
        F.abs("residual").desc(), "date_time", "station_id"
    )
    # Spark also applies the row_number limit before the shuffle, so each task emits only its top N rows per model.
    return (
        _pairs(spark, data_dir, ["weather_main", "holiday"])
        .withColumn("miss_rank", row_number().over(error_window))
        .filter(col("miss_rank") <= TOP_N_ERRORS)
        .select(
            "model_name",
            "miss_rank",
            *STATION_TIME,
            "y_true",
            "prediction",
            "residual",
            "weather_main",
            holiday_flag(),
        )
    )


def band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix of actual versus predicted congestion bands."""
    return (
        _pairs(spark, data_dir)
        .groupBy(
            "model_name",
            band_name(col("y_true")).alias("actual_band"),
            band_name(col("prediction")).alias("predicted_band"),
        )
        .agg(count("*").alias("n_pairs"))
        .withColumn(
            "share",
            col("n_pairs")
            / F.sum("n_pairs").over(Window.partitionBy("model_name", "actual_band")),
        )
    )


def best_model_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each station's best served model by training-period RMSE, and report its test-period RMSE."""

    def build_period_metrics(prefix: str, in_period: Column) -> list[Column]:
        residual = when(in_period, col("residual"))
        return [
            count(residual).alias(f"{prefix}_pairs"),
            rmse(residual).alias(f"{prefix}_rmse"),
        ]

    in_train_period = is_train(col("date_time"))
    candidates_df = (
        _pairs(spark, data_dir)
        .groupBy("station_id", "model_name")
        .agg(
            *build_period_metrics("val", in_train_period),
            *build_period_metrics("test", ~in_train_period),
        )
        .filter(col("val_pairs") > 0)
    )
    # Round before comparing, so that floating-point summation order can't break ties between models.
    rounded_df = candidates_df.withColumn("compared_rmse", F.round("val_rmse", 6))
    return first_per_key(
        rounded_df, ["station_id"], ["compared_rmse", "model_name"]
    ).select(*candidates_df.columns)


def error_margin_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's test coverage for two margins fitted on the training period: MAE and 90th-percentile error."""
    error = col("error")
    in_train_period = col("is_earlier")
    errors_df = staged(
        _pairs(spark, data_dir).select(
            "model_name",
            is_train(col("date_time")).alias("is_earlier"),
            F.abs("residual").alias("error"),
        )
    )
    margins_df = staged(
        cumulative_value_counts(
            errors_df.filter(in_train_period), ["model_name"], "error"
        )
        .groupBy("model_name")
        .agg(
            F.sum("count").alias("fit_pairs"),
            (F.sum(col("value") * col("count")) / F.sum("count")).alias("margin_mae"),
            discrete_quantile(MARGIN_COVERAGE).alias("margin_90"),
        )
    )
    coverage_df = (
        errors_df.filter(~in_train_period)
        .join(margins_df, "model_name")
        .groupBy("model_name")
        .agg(
            count("*").alias("test_pairs"),
            avg((error <= col("margin_mae")).cast("int")).alias("coverage_mae"),
            avg((error <= col("margin_90")).cast("int")).alias("coverage_90"),
        )
    )
    return margins_df.join(coverage_df, "model_name", "left").fillna({"test_pairs": 0})
