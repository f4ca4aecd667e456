"""Incremental updates to history features when late readings fill a gap or supersede a volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from lanecast.functions.clock import is_late, epoch_week
from lanecast.operators.changes import change_type, detect_changed_rows
from lanecast.operators.dedup import first_per_key
from lanecast.operators.weeks import STATION_WEEK, in_weeks, weeks_around
from lanecast.plans.duplicates import DEDUP_ORDER_COLUMNS, select_most_severe_readings
from lanecast.plans.history import (
    HISTORY_FEATURES,
    LOOKBACK_WEEKS,
    add_history_features,
)
from lanecast.session import staged
from lanecast.sources.tables import READINGS, STATION_TIME
from lanecast.sources.workspace import Workspace
from lanecast.streaming.incremental import IncrementalJob

# Schema of a deduplicated volume, including the ordering columns that decide whether a later reading supersedes it.
DEDUPLICATED_VOLUME_COLUMNS = {
    "station_id": "bigint",
    "date_time": "timestamp_ntz",
    "severity": "int",
    "ingest_seq": "bigint",
    "traffic_volume": "bigint",
}
_VALUE_COLUMNS = ("traffic_volume", *HISTORY_FEATURES)


class HistoryFeatureUpdater(IncrementalJob):
    """Maintains history features per station and timestamp, recomputing only the weeks that a batch can affect."""

    def __init__(self, workspace: Workspace, name: str = "live_history"):
        super().__init__(workspace, name)
        columns = (
            DEDUPLICATED_VOLUME_COLUMNS
            | dict.fromkeys(HISTORY_FEATURES, "double")
            | {"change_type": "string"}
        )
        self.features = self.table("features", columns, STATION_TIME, "date_time")

    def apply(self, batch_df: DataFrame, revision: int) -> None:
        incoming_df = staged(
            select_most_severe_readings(batch_df, ["traffic_volume"]).select(
                *DEDUPLICATED_VOLUME_COLUMNS
            )
        )
        affected_weeks_df = staged(weeks_around(incoming_df, ahead=LOOKBACK_WEEKS))
        required_weeks_df = staged(
            weeks_around(incoming_df, back=LOOKBACK_WEEKS, ahead=LOOKBACK_WEEKS)
        )
        existing_df = self.features.rows_in(required_weeks_df, revision)

        # Carry existing values in a struct alongside the key to avoid another shuffle when comparing old and new rows.
        compare_columns = [
            name
            for name in (*DEDUPLICATED_VOLUME_COLUMNS, *HISTORY_FEATURES)
            if name not in STATION_TIME
        ]
        previous_df = existing_df.select(
            *STATION_TIME, struct(*compare_columns).alias("previous")
        )
        coalesce_exprs = {
            name: coalesce(name, f"previous.{name}")
            for name in compare_columns
            if name in DEDUPLICATED_VOLUME_COLUMNS
        }
        combined_df = incoming_df.unionByName(previous_df, allowMissingColumns=True)
        # Partition by station and week: adjacent hours share most of their values, so the shuffle compresses well.
        partitioned_df = combined_df.withColumn(
            "week", epoch_week(col("date_time"))
        ).repartition(*STATION_WEEK)
        deduplicated_df = first_per_key(
            partitioned_df.withColumns(coalesce_exprs),
            [*STATION_WEEK, "date_time"],
            DEDUP_ORDER_COLUMNS,
            previous=F.max("previous"),
        )

        recomputed_df = in_weeks(
            add_history_features(deduplicated_df.drop("week")), affected_weeks_df
        ).select(*STATION_TIME, *compare_columns, "previous")
        value_change_type = change_type(
            struct(*_VALUE_COLUMNS), col("previous").dropFields(*DEDUP_ORDER_COLUMNS)
        )
        changed_df = detect_changed_rows(
            recomputed_df, "previous", STATION_TIME
        ).withColumn("change_type", value_change_type)
        self.features.upsert(changed_df, revision)

    def result(self) -> DataFrame:
        return self.features.read().select(*STATION_TIME, *_VALUE_COLUMNS)

    def changes(self, revision: int) -> DataFrame:
        """Return the rows that a revision inserted, or whose volume or features it updated."""
        changed_df = self.features.written_by(revision).filter(
            col("change_type").isNotNull()
        )
        return changed_df.select(*STATION_TIME, "change_type", *_VALUE_COLUMNS)


def stream_history_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain gap-aware lags and rolling means as readings arrive, recomputing rows affected by late data."""
    return HistoryFeatureUpdater(Workspace(spark, output_dir)).run(
        READINGS.stream(spark, data_dir), every
    )


def refresh_late_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late readings into the stored history features, and return the changed rows.

    If the feature table does not exist in the output directory, it is first built from the on-time readings.
    """
    readings_df = READINGS.read(spark, data_dir)
    is_late_reading = is_late(col("date_time"), col("received_at"))
    updater = HistoryFeatureUpdater(Workspace(spark, output_dir), "history")
    if updater.features.next_revision() == 0:
        on_time_df = add_history_features(
            select_most_severe_readings(
                readings_df.filter(~is_late_reading), ["traffic_volume"]
            )
        )
        updater.features.upsert(on_time_df.withColumn("change_type", lit("insert")), 0)
    revision = updater.features.next_revision()
    updater.apply(readings_df.filter(is_late_reading), revision)
    return updater.changes(revision)
