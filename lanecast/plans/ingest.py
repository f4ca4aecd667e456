"""CSV feed ingestion. Each line is skipped, accepted or quarantined, so malformed lines never fail a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lanecast.plans.duplicates import REPORTED_VALUES, select_most_severe_readings
from lanecast.session import cached, checkpoint_dataframe
from lanecast.sources import csv_feed
from lanecast.sources.keyed_table import KeyedTable
from lanecast.sources.tables import FEED_LINES, READINGS, SOURCE_COLUMNS, STATION_TIME
from lanecast.sources.workspace import Workspace

FEED_READINGS = "processed/feed_readings"
HOURLY_READINGS = "processed/hourly_readings"
REJECTED_LINES = "quarantine/feed_lines"


def ingest_lines(lines_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Parse the lines, overwrite the accepted and quarantine tables, and return the accepted rows."""
    with cached(csv_feed.parse_lines(lines_df)) as parsed_df:
        workspace.save(REJECTED_LINES, csv_feed.rejected(parsed_df))
        return workspace.save(FEED_READINGS, csv_feed.accepted(parsed_df))


def ingest_csv_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV feed into a typed table of raw readings, quarantining malformed lines."""
    return ingest_lines(FEED_LINES.read(spark, data_dir), Workspace(spark, output_dir))


def ingest_csv_folder(
    spark: SparkSession, csv_dir: str, output_dir: str, station_id: int = 0
) -> DataFrame:
    """Load a directory of CSV files. Also write a readings table, so the output can be used as a ``data_dir``."""
    workspace = Workspace(spark, output_dir)
    accepted_df = ingest_lines(
        csv_feed.read_csv_folder(spark, csv_dir, station_id), workspace
    )
    workspace.save(READINGS.file_name, csv_feed.to_readings(accepted_df))
    return accepted_df


def quarantine_feed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save malformed feed lines with their rejection reason, so they can be fixed and resubmitted."""
    parsed_df = csv_feed.parse_lines(FEED_LINES.read(spark, data_dir))
    return Workspace(spark, output_dir).save(
        REJECTED_LINES, csv_feed.rejected(parsed_df)
    )


def get_hourly_table(workspace: Workspace) -> KeyedTable:
    """Return the readings table keyed by station and time, including each row's source line and merge action."""
    columns = {
        "station_id": "bigint",
        **SOURCE_COLUMNS,
        "severity": "int",
        "line_id": "bigint",
        "action": "string",
    }
    return KeyedTable(
        workspace, HOURLY_READINGS, columns, STATION_TIME, dated_by="date_time"
    )


def upsert_by_severity(table: KeyedTable, accepted_df: DataFrame) -> DataFrame:
    """Insert new hours, and update existing ones only if the incoming row reports strictly more severe weather.

    Returns the full table, with the action this merge applied to each row.
    """
    revision = table.next_revision()
    incoming_df = checkpoint_dataframe(
        select_most_severe_readings(
            csv_feed.to_readings(accepted_df)
        ).withColumnRenamed("ingest_seq", "line_id")
    )
    existing_df = table.rows_like(incoming_df, revision).select(
        *STATION_TIME, col("severity").alias("to_beat")
    )
    existing_severity = col("to_beat")
    action = when(existing_severity.isNull(), "insert").when(
        col("severity") < existing_severity, "update"
    )
    joined_df = incoming_df.join(existing_df, list(STATION_TIME), "left").withColumn(
        "action", action
    )
    table.upsert(joined_df.filter(col("action").isNotNull()), revision)

    is_current_revision = col("revision") == revision
    return table.read().select(
        *STATION_TIME,
        *REPORTED_VALUES,
        when(is_current_revision, col("line_id")).alias("line_id"),
        when(is_current_revision, col("action"))
        .otherwise("keep")
        .alias("merge_action"),
    )


def upsert_feed_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the hourly table, initializing the table from the readings if it doesn't exist."""
    workspace = Workspace(spark, output_dir)
    table = get_hourly_table(workspace)
    if table.next_revision() == 0:
        lineage_columns = {"line_id": lit(None).cast("bigint"), "action": lit("insert")}
        table.upsert(
            select_most_severe_readings(READINGS.read(spark, data_dir)).withColumns(
                lineage_columns
            ),
            0,
        )
    return upsert_by_severity(
        table, ingest_lines(FEED_LINES.read(spark, data_dir), workspace)
    )
