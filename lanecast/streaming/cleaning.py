"""Incremental updates to the cleaned table when a more severe report or a valid temperature arrives later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lanecast.functions.weather import (
    PUBLISHED_RAIN_CAP,
    clip_upper,
    nullify_invalid_temp,
)
from lanecast.operators import interpolation
from lanecast.operators.changes import detect_changed_rows
from lanecast.operators.dedup import first_per_key
from lanecast.operators.weeks import STATION_WEEK, weeks_around
from lanecast.plans.cleaning import CLEANED_COLUMNS, TEMPERATURE_SERIES, holiday_flag
from lanecast.plans.duplicates import DEDUP_ORDER_COLUMNS, select_most_severe_readings
from lanecast.session import checkpoint_dataframe
from lanecast.sources.tables import READINGS, STATION_TIME
from lanecast.sources.workspace import Workspace
from lanecast.streaming.incremental import IncrementalJob

_MEASURED_TEMPERATURE = TEMPERATURE_SERIES._replace(value="measured_temp")

# Schema of a deduplicated reading before temperature interpolation.
_DEDUPLICATED_COLUMNS = {
    **{
        name: dtype
        for name, dtype in READINGS.columns.items()
        if name not in ("holiday", "temp", "received_at")
    },
    "is_holiday": "int",
    "measured_temp": "double",
    "severity": "int",
    "n_reports": "bigint",
}


class IncrementalCleaner(IncrementalJob):
    """Maintains one cleaned row per station and timestamp, with rainfall clipped to the published cap.

    A new reading can change an interpolated temperature arbitrarily far away in time. Each week therefore also stores
    a link to the nearest measured temperatures outside it, and a batch re-interpolates both the weeks it contains and
    the weeks whose link changed.
    """

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, "live_cleaning")
        self.cleaned = self.table(
            "cleaned",
            _DEDUPLICATED_COLUMNS | {"temp": "double"},
            STATION_TIME,
            "date_time",
        )
        self.links = self.table(
            "week_links",
            {"station_id": "bigint", **interpolation.LINK_COLUMNS},
            STATION_WEEK,
        )
        self.untimed = self.table(
            "readings_without_time", READINGS.columns, ["ingest_seq"], area="quarantine"
        )

    def apply(self, batch_df: DataFrame, revision: int) -> None:
        self.untimed.upsert(batch_df.filter(col("date_time").isNull()), revision)

        cleaning_exprs = {
            "measured_temp": nullify_invalid_temp(col("temp")),
            "rain_1h": clip_upper(col("rain_1h"), PUBLISHED_RAIN_CAP),
            "is_holiday": holiday_flag(),
        }
        incoming_df = checkpoint_dataframe(
            select_most_severe_readings(batch_df)
            .withColumns(cleaning_exprs)
            .select(*_DEDUPLICATED_COLUMNS)
        )
        batch_weeks_df = weeks_around(incoming_df)
        existing_df = self.cleaned.rows_in(batch_weeks_df, revision)
        candidates_df = incoming_df.unionByName(
            existing_df.select(*_DEDUPLICATED_COLUMNS)
        )
        deduplicated_df = checkpoint_dataframe(
            first_per_key(
                candidates_df,
                STATION_TIME,
                DEDUP_ORDER_COLUMNS,
                n_reports=F.sum("n_reports"),
            )
        )

        links_df = self._relink(deduplicated_df, batch_weeks_df, revision)
        relinked_weeks_df = (
            self.links.written_by(revision)
            .select(*STATION_WEEK)
            .join(batch_weeks_df, STATION_WEEK, "left_anti")
        )
        relinked_rows_df = self.cleaned.rows_in(relinked_weeks_df, revision)

        affected_rows_df = deduplicated_df.unionByName(
            relinked_rows_df.select(*_DEDUPLICATED_COLUMNS)
        )
        interpolated_df = interpolation.with_nearest_known_values(
            affected_rows_df, _MEASURED_TEMPERATURE, links_df
        ).select(
            *_DEDUPLICATED_COLUMNS,
            interpolation.interpolate_by_position(col("before"), col("after")).alias(
                "temp"
            )
        )
        self.cleaned.upsert(
            detect_changed_rows(
                interpolated_df, existing_df.unionByName(relinked_rows_df), STATION_TIME
            ),
            revision,
        )

    def _relink(
        self, deduplicated_df: DataFrame, batch_weeks_df: DataFrame, revision: int
    ) -> DataFrame:
        """Upsert the week links changed by the batch, and return all links for the batch's stations."""
        existing_df = self.links.rows_in(batch_weeks_df.select("station_id"), revision)
        summaries_df = interpolation.summarise_weeks(
            deduplicated_df, _MEASURED_TEMPERATURE
        )
        other_weeks_df = existing_df.join(
            batch_weeks_df, STATION_WEEK, "left_anti"
        ).select(*summaries_df.columns)
        links_df = checkpoint_dataframe(
            interpolation.link_adjacent_weeks(
                summaries_df.unionByName(other_weeks_df), _MEASURED_TEMPERATURE
            )
        )
        self.links.upsert(
            detect_changed_rows(links_df, existing_df, STATION_WEEK), revision
        )
        return links_df

    def result(self) -> DataFrame:
        return self.cleaned.read().select(*CLEANED_COLUMNS, "ingest_seq", "n_reports")


def stream_clean_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the cleaned table as readings arrive, recomputing any existing rows they affect."""
    return IncrementalCleaner(Workspace(spark, output_dir)).run(
        READINGS.stream(spark, data_dir), every
    )
