"""Streaming ingestion of CSV files, with an audit ledger that accounts for every line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lanecast.session import cached
from lanecast.sources import csv_feed
from lanecast.sources.tables import FEED_LINES
from lanecast.sources.workspace import Workspace
from lanecast.streaming.incremental import IncrementalJob, accumulate

_VERDICTS_BY_COUNT_COLUMN = {
    "n_skipped": ("skipped",),
    "n_accepted": ("accepted",),
    "n_rejected": csv_feed.REJECTION_REASONS,
}
_COUNT_COLUMNS = ("n_lines", *_VERDICTS_BY_COUNT_COLUMN)


class FeedLoader(IncrementalJob):
    """Loads typed rows, quarantines rejected lines, and maintains one ledger row per source file."""

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, "live_feed")
        self.readings = self.table("readings", csv_feed.ACCEPTED_COLUMNS, ["line_id"])
        self.rejected = self.table(
            "lines", csv_feed.REJECTED_COLUMNS, ["line_id"], area="quarantine"
        )
        ledger_columns = {
            "file_name": "string",
            **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
            "first_time": "timestamp_ntz",
            "last_time": "timestamp_ntz",
            # Volumes are not range-checked, so use a wide decimal to stop an outlier overflowing the sum and failing the stream.
            "total_volume": "decimal(38)",
        }
        self.ledger = self.table("ledger", ledger_columns, ["file_name"])

    def apply(self, batch_df: DataFrame, revision: int) -> None:
        is_accepted = col("verdict") == "accepted"
        with cached(csv_feed.parse_lines(batch_df)) as parsed_df:
            self.readings.upsert(csv_feed.accepted(parsed_df), revision)
            self.rejected.upsert(csv_feed.rejected(parsed_df), revision)
            line_metrics_df = parsed_df.select(
                "file_name",
                lit(1).alias("n_lines"),
                *(
                    col("verdict").isin(*verdicts).cast("int").alias(name)
                    for name, verdicts in _VERDICTS_BY_COUNT_COLUMN.items()
                ),
                when(is_accepted, col("date_time")).alias("first_time"),
                when(is_accepted, col("date_time")).alias("last_time"),
                when(is_accepted, col("traffic_volume").cast("decimal(38)")).alias(
                    "total_volume"
                ),
            )
            aggregations = {
                **dict.fromkeys(_COUNT_COLUMNS, F.sum),
                "first_time": F.min,
                "last_time": F.max,
                "total_volume": F.sum,
            }
            accumulate(self.ledger, line_metrics_df, aggregations, revision)

    def result(self) -> DataFrame:
        return (
            self.ledger.read()
            .drop("revision")
            .withColumn("total_volume", col("total_volume").try_cast("bigint"))
        )


def stream_ingest_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest CSV files into the typed and quarantine tables as they arrive, and return the per-file ledger."""
    return FeedLoader(Workspace(spark, output_dir)).run(
        FEED_LINES.stream(spark, data_dir), every
    )
