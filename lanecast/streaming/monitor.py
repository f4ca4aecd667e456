"""Streaming data quality monitoring for sensor faults and late readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lanecast.functions.clock import is_late
from lanecast.functions.text import number_or_null
from lanecast.functions.weather import PUBLISHED_RAIN_CAP, nullify_invalid_temp
from lanecast.sources.tables import READINGS
from lanecast.sources.workspace import Workspace
from lanecast.streaming.incremental import IncrementalJob, accumulate


def _daily_count_conditions() -> dict[str, Column]:
    """Map each daily count column to the condition that a reading must meet to be counted."""
    return {
        "n_rows": lit(True),
        "n_no_time": col("date_time").isNull(),
        "n_temp_dropouts": nullify_invalid_temp(col("temp")).isNull(),
        "n_rain_spikes": number_or_null(col("rain_1h")) > PUBLISHED_RAIN_CAP,
        "n_zero_volume": col("traffic_volume") == 0,
        "n_null_volume": col("traffic_volume").isNull(),
        "n_late": is_late(col("date_time"), col("received_at")),
    }


class QualityMonitor(IncrementalJob):
    """Maintains fault counts per station and day. Readings with a null timestamp are counted on the day received."""

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, "live_quality")
        keys = {"station_id": "bigint", "report_day": "date"}
        self.days = self.table(
            "days",
            keys | dict.fromkeys(_daily_count_conditions(), "bigint"),
            keys,
            "report_day",
            area="reports",
        )

    def apply(self, batch_df: DataFrame, revision: int) -> None:
        flags = {
            name: when(condition, 1).otherwise(0)
            for name, condition in _daily_count_conditions().items()
        }
        report_day = coalesce("date_time", "received_at").cast("date")
        accumulate(
            self.days,
            batch_df.withColumns({"report_day": report_day, **flags}),
            dict.fromkeys(flags, F.sum),
            revision,
        )

    def result(self) -> DataFrame:
        return self.days.read().drop("revision")


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count sensor faults and late readings per station and day as data arrives, with no lateness cutoff."""
    return QualityMonitor(Workspace(spark, output_dir)).run(
        READINGS.stream(spark, data_dir), every
    )
