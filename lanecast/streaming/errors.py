"""Daily error metrics for served models, with forecasts and observed volumes arriving in any order."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide

from lanecast.operators.changes import detect_changed_rows
from lanecast.operators.dedup import first_per_key
from lanecast.operators.weeks import weeks_around
from lanecast.plans.duplicates import DEDUP_ORDER_COLUMNS, with_weather_severity
from lanecast.plans.served import FORECAST_KEY, latest_forecasts
from lanecast.session import checkpoint_dataframe
from lanecast.sources.keyed_table import KeyedTable
from lanecast.sources.tables import FORECAST_LOG, READINGS, STATION_TIME
from lanecast.sources.workspace import Workspace
from lanecast.streaming.history import DEDUPLICATED_VOLUME_COLUMNS
from lanecast.streaming.incremental import IncrementalJob

_MODEL_DAY_COLUMNS = {"model_name": "string", "forecast_day": "date"}
_ERROR_SUM_COLUMNS = {
    "n_pairs": "bigint",
    "absolute_errors": "double",
    "squared_errors": "double",
}


class ErrorTracker(IncrementalJob):
    """Maintains error sums per model and day from a combined stream of readings and logged forecasts.

    A forecast or its matching reading can be superseded later. Subtracting the old error would accumulate rounding
    error, so sums for the batch's weeks are recomputed: first for the affected stations, then across all stations.
    """

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, "live_errors")
        self.volumes = self.table(
            "volumes", DEDUPLICATED_VOLUME_COLUMNS, STATION_TIME, "date_time"
        )
        self.forecasts = self.table(
            "forecasts", FORECAST_LOG.columns, FORECAST_KEY, "date_time"
        )
        station_day_keys = {"station_id": "bigint", **_MODEL_DAY_COLUMNS}
        self.station_days = self.table(
            "station_days",
            station_day_keys | _ERROR_SUM_COLUMNS,
            station_day_keys,
            "forecast_day",
        )
        self.days = self.table(
            "days",
            _MODEL_DAY_COLUMNS | _ERROR_SUM_COLUMNS,
            _MODEL_DAY_COLUMNS,
            "forecast_day",
            area="reports",
        )

    def apply(self, batch_df: DataFrame, revision: int) -> None:
        batch_weeks_df = checkpoint_dataframe(weeks_around(batch_df))

        def merge(
            table: KeyedTable,
            incoming_df: DataFrame,
            deduplicate: Callable[[DataFrame], DataFrame],
        ) -> DataFrame:
            existing_df = table.rows_in(batch_weeks_df, revision).drop("revision")
            merged_df = checkpoint_dataframe(
                deduplicate(incoming_df.select(*table.columns).unionByName(existing_df))
            )
            table.upsert(
                detect_changed_rows(merged_df, existing_df, table.keys), revision
            )
            return merged_df

        is_forecast = col("forecast_id").isNotNull()
        select_most_severe = partial(
            first_per_key, keys=STATION_TIME, order=DEDUP_ORDER_COLUMNS
        )
        volumes_df = merge(
            self.volumes,
            with_weather_severity(batch_df.filter(~is_forecast)),
            select_most_severe,
        )
        forecasts_df = merge(
            self.forecasts, batch_df.filter(is_forecast), latest_forecasts
        )

        # The left join keeps unmatched forecasts, so a day with no remaining pairs is overwritten with a count of 0.
        error = col("traffic_volume") - col("prediction")
        station_errors_df = (
            forecasts_df.join(volumes_df, list(STATION_TIME), "left")
            .groupBy(
                "station_id",
                "model_name",
                col("date_time").cast("date").alias("forecast_day"),
            )
            .agg(
                count(error).alias("n_pairs"),
                F.sum(F.abs(error)).alias("absolute_errors"),
                F.sum(error * error).alias("squared_errors"),
            )
        )
        self.station_days.upsert(station_errors_df, revision)

        all_stations_df = self.station_days.rows_in(
            batch_weeks_df.select("week").distinct(), revision + 1
        )
        self.days.upsert(
            all_stations_df.groupBy(*_MODEL_DAY_COLUMNS).agg(
                *(F.sum(name).alias(name) for name in _ERROR_SUM_COLUMNS)
            ),
            revision,
        )

    def result(self) -> DataFrame:
        n_pairs = col("n_pairs")
        return (
            self.days.read()
            .filter(n_pairs > 0)
            .select(
                *_MODEL_DAY_COLUMNS,
                n_pairs,
                try_divide("absolute_errors", n_pairs).alias("mae"),
                sqrt(try_divide("squared_errors", n_pairs)).alias("rmse"),
            )
        )


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track daily MAE and RMSE per served model, joining forecasts to observed volumes as either arrives."""
    readings_df = READINGS.stream(spark, data_dir)
    forecasts_df = FORECAST_LOG.stream(spark, data_dir)
    combined_df = readings_df.unionByName(forecasts_df, allowMissingColumns=True)
    return ErrorTracker(Workspace(spark, output_dir)).run(combined_df, every)
