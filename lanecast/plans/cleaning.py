"""Cleaning stage: deduplicate by station and timestamp, interpolate temperatures, cap rainfall and flag holidays."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when

from lanecast.errors import JobError
from lanecast.functions.clock import TEST_YEAR, is_train
from lanecast.functions.text import text_or_null
from lanecast.functions.weather import clip_upper, nullify_invalid_temp
from lanecast.operators.dedup import first_per_key
from lanecast.operators.interpolation import (
    interpolate_by_position,
    interpolate_by_time,
    with_nearest_known_values,
)
from lanecast.operators.ordering import with_rank
from lanecast.operators.profile import profile_columns
from lanecast.operators.series import SeriesSpec
from lanecast.plans.duplicates import (
    REPORTED_VALUES,
    drop_duplicate_readings,
    select_most_severe_readings,
)
from lanecast.plans.quality import quality_report
from lanecast.plans.rain import compute_rain_cap
from lanecast.session import run_concurrently, staged
from lanecast.sources.tables import LABEL_COLUMNS, READINGS, STATION_TIME
from lanecast.sources.workspace import Workspace

CLEANED_PATH = "processed/cleaned"
CLEANED_CSV_PATH = "processed/cleaned_csv"
QUARANTINE_PATH = "quarantine/readings_without_time"
STEP_REPORT_PATH = "reports/cleaning_steps"
QUALITY_REPORT_PATH = "reports/cleaned_quality"
APPLIED_RAIN_CAP_PATH = "models/applied_rain_cap.json"

WEATHER_MEASURES = ("temp", "rain_1h", "snow_1h", "clouds_all")
CLEANED_COLUMNS = (
    *STATION_TIME,
    *WEATHER_MEASURES,
    *LABEL_COLUMNS,
    "traffic_volume",
    "is_holiday",
)

TEMPERATURE_SERIES = SeriesSpec("station_id", "date_time", "temp")


def holiday_flag() -> Column:
    """Return the ``is_holiday`` column for deduplicated readings: 1 if ``holiday`` is non-null, else 0."""
    return col("holiday").isNotNull().cast("int").alias("is_holiday")


def with_dropouts_as_null(readings: DataFrame) -> DataFrame:
    """Replace invalid temperatures caused by sensor dropouts with null."""
    return readings.withColumn("temp", nullify_invalid_temp(col("temp")))


@dataclass(frozen=True)
class Cleaning:
    """Deduplicated readings and their fitted rain cap, used to build the cleaned table and its step report.

    If ``sealed_year`` is set, data from that year onward does not affect earlier rows.
    """

    readings: DataFrame
    kept: DataFrame
    rain_cap: float | None
    sealed_year: int | None

    @classmethod
    def of(cls, readings: DataFrame, sealed_year: int | None = None) -> "Cleaning":
        """Deduplicate the readings once and fit the rain cap. The load-order tie-break also drops exact duplicates."""
        deduped = staged(
            select_most_severe_readings(READINGS.conform(readings)).select(
                *STATION_TIME, *REPORTED_VALUES
            )
        )
        fit_df = (
            deduped
            if sealed_year is None
            else deduped.filter(is_train(col("date_time"), sealed_year))
        )
        return cls(readings, deduped, compute_rain_cap(fit_df), sealed_year)

    def rows(self) -> DataFrame:
        """Build the cleaned table."""
        before, after = col("before"), col("after")
        if self.sealed_year is not None:
            is_before_cutoff = partial(is_train, test_year=self.sealed_year)
            after = when(
                is_before_cutoff(after["time"]) | ~is_before_cutoff(col("date_time")),
                after,
            )
        cleaning_exprs = {
            "temp": interpolate_by_position(before, after),
            "rain_1h": clip_upper(col("rain_1h"), self.rain_cap),
            "is_holiday": holiday_flag(),
        }
        with_neighbours = with_nearest_known_values(
            with_dropouts_as_null(self.kept), TEMPERATURE_SERIES
        )
        return with_neighbours.withColumns(cleaning_exprs).select(*CLEANED_COLUMNS)

    def store(self, workspace: Workspace) -> DataFrame:
        """Save the cleaned table and the rain cap applied to it."""
        workspace.save_json(APPLIED_RAIN_CAP_PATH, {"cap": self.rain_cap})
        return workspace.save(CLEANED_PATH, self.rows())

    def step_counts(self, cleaned: DataFrame) -> DataFrame:
        """Count the rows per station that each step dropped, interpolated, capped or flagged to produce ``cleaned``."""
        has_time = col("date_time").isNotNull()
        n_copies = col("n_copies")
        temp = col("temp")
        raw_counts = (
            drop_duplicate_readings(self.readings)
            .groupBy("station_id")
            .agg(
                F.sum(n_copies).alias("n_raw"),
                F.sum(when(~has_time, n_copies)).alias("n_no_time"),
                F.sum(when(has_time, n_copies - 1)).alias("n_exact_repeats"),
                count_if(has_time).alias("n_different"),
            )
        )
        deduped_counts = self.kept.groupBy("station_id").agg(
            count("*").alias("n_clean"),
            count_if(temp == 0).alias("n_temp_zero"),
            count_if(nullify_invalid_temp(temp).isNull()).alias("n_dropouts"),
            count_if(col("rain_1h") > lit(self.rain_cap)).alias("n_rain_capped"),
            count("holiday").alias("n_holiday"),
        )
        null_counts = cleaned.groupBy("station_id").agg(
            count_if(temp.isNull()).alias("n_temp_left")
        )
        counts = reduce(
            partial(DataFrame.join, on="station_id", how="left"),
            [raw_counts, deduped_counts, null_counts],
        )
        return counts.fillna(0).select(
            "station_id",
            "n_raw",
            "n_no_time",
            "n_exact_repeats",
            (col("n_different") - col("n_clean")).alias("n_outranked"),
            "n_clean",
            "n_temp_zero",
            (col("n_dropouts") - col("n_temp_left")).alias("n_temp_repaired"),
            "n_temp_left",
            "n_rain_capped",
            "n_holiday",
        )


def store_cleaned(data_dir: str, workspace: Workspace) -> DataFrame:
    """Clean the readings in ``data_dir`` and save the table for downstream jobs, skipping the reports."""
    return Cleaning.of(READINGS.read(workspace.spark, data_dir)).store(workspace)


def load_rain_cap(workspace: Workspace) -> float | None:
    """Load the rain cap applied to the stored cleaned table, or None if no rain was recorded."""
    if not workspace.has(APPLIED_RAIN_CAP_PATH):
        raise JobError(
            f"{workspace.root} has no learned rain cap; clean the readings there first"
        )
    return workspace.load_json(APPLIED_RAIN_CAP_PATH)["cap"]


def run_cleaning(
    readings: DataFrame, workspace: Workspace, sealed_year: int | None = None
) -> DataFrame:
    """Save the cleaned table, quarantine readings with a null timestamp, and write the step and quality reports."""
    cleaning = Cleaning.of(readings, sealed_year)
    cleaned = cleaning.store(workspace)
    run_concurrently(
        workspace.spark,
        [
            lambda: workspace.save(
                QUARANTINE_PATH, readings.filter(col("date_time").isNull())
            ),
            lambda: workspace.save_csv(STEP_REPORT_PATH, cleaning.step_counts(cleaned)),
            lambda: workspace.save_report(
                QUALITY_REPORT_PATH, quality_report(cleaned), order="check_name"
            ),
        ],
    )
    return cleaned


def export_cleaned(workspace: Workspace) -> DataFrame:
    """Export the stored cleaned table as CSV with a header and return the data read back from those files."""
    cleaned = workspace.load(CLEANED_PATH)
    workspace.save_csv(CLEANED_CSV_PATH, cleaned)
    return workspace.load_csv(CLEANED_CSV_PATH, cleaned.schema)


def clean_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    also_csv: bool = False,
) -> DataFrame:
    """Clean the readings and save the result as Parquet, and optionally CSV, along with its reports."""
    workspace = Workspace(spark, output_dir)
    cleaned = run_cleaning(READINGS.read(spark, data_dir), workspace)
    if also_csv:
        export_cleaned(workspace)
    return cleaned


def export_cleaned_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the readings, export them as CSV for external tools, and return the data read back from the export."""
    workspace = Workspace(spark, output_dir)
    store_cleaned(data_dir, workspace)
    return export_cleaned(workspace)


def clean_without_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the readings without leaking test data into the rain cap or the interpolated training temperatures."""
    return Cleaning.of(READINGS.read(spark, data_dir), sealed_year=TEST_YEAR).rows()


def cleaning_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per station that cleaning drops, interpolates, caps or flags."""
    cleaning = Cleaning.of(READINGS.read(spark, data_dir))
    return cleaning.step_counts(cleaning.rows())


def cleaned_quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the cleaned table and check it for duplicate keys, nulls and values that scoring would reject."""
    return quality_report(store_cleaned(data_dir, Workspace(spark, output_dir)))


def profile_cleaned_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each column of the cleaned table for comparison with the raw profile."""
    return profile_columns(
        store_cleaned(data_dir, Workspace(spark, output_dir)).drop("station_id")
    )


def cleaned_weather_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the weather labels that remain after cleaning and are available to the models."""
    counts = (
        select_most_severe_readings(READINGS.read(spark, data_dir), LABEL_COLUMNS)
        .unpivot([], list(LABEL_COLUMNS), "column_name", "label")
        .dropna()
        .groupBy("column_name", "label")
        .agg(count("*").alias("n_rows"))
    )
    return with_rank(counts, ["column_name"], [desc("n_rows"), "label"], "label_rank")


def repair_temperature_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each temperature dropout with values interpolated by row position and, for comparison, by elapsed time."""
    deduped = staged(
        select_most_severe_readings(READINGS.read(spark, data_dir), ["temp"]).select(
            *TEMPERATURE_SERIES
        )
    )
    before, after = col("before"), col("after")
    return (
        with_nearest_known_values(with_dropouts_as_null(deduped), TEMPERATURE_SERIES)
        .filter(col("temp").isNull())
        .select(
            *STATION_TIME,
            before["time"].alias("prev_time"),
            after["time"].alias("next_time"),
            interpolate_by_position(before, after).alias("temp_by_position"),
            interpolate_by_time(before, after, col("date_time")).alias("temp_by_time"),
        )
    )


def holiday_whole_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all of each station's rows on holiday dates; ``is_holiday`` flags only rows that have a holiday name."""
    readings = READINGS.read(spark, data_dir)
    day = col("date_time").cast("date")
    holiday_names = readings.select(
        "station_id",
        day.alias("day"),
        "ingest_seq",
        text_or_null(col("holiday")).alias("holiday_name"),
    )
    holidays = first_per_key(
        holiday_names.dropna(), ["station_id", "day"], ["ingest_seq"]
    )
    return (
        select_most_severe_readings(readings, ["holiday", "traffic_volume"])
        .withColumn("day", day)
        .join(holidays, ["station_id", "day"])
        .select(*STATION_TIME, "holiday_name", holiday_flag(), "traffic_volume")
    )
