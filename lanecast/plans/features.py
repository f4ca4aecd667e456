"""Feature stage: build calendar, weather and history features, split by year and impute from training data only."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from lanecast.functions.calendar import (
    CALENDAR_FEATURES,
    calendar_columns,
    day_name,
    day_part,
)
from lanecast.functions.clock import SPLITS, TEST_YEAR, is_train, split_name
from lanecast.functions.reshape import explode_items
from lanecast.plans.cleaning import CLEANED_PATH, WEATHER_MEASURES, store_cleaned
from lanecast.plans.feature_lists import (
    NUMERIC_FEATURES,
    TARGET,
    FeatureLists,
    count_features,
    feature_value,
    with_indicator_names,
)
from lanecast.plans.history import (
    HISTORY_FEATURES,
    HOUR_MEDIANS_PATH,
    impute_history_features,
    compute_hour_medians,
    add_history_features,
)
from lanecast.session import run_concurrently, staged
from lanecast.sources.tables import READINGS, STATION_TIME
from lanecast.sources.workspace import Workspace

FEATURE_ROWS_PATH = "processed/feature_rows"
FEATURE_SET_PATHS = {"linear": "processed/linear_set", "tree": "processed/tree_set"}
NULL_REPORT_PATH = "reports/feature_nulls"

FEATURE_COLUMNS = (
    *STATION_TIME,
    "split",
    *CALENDAR_FEATURES,
    *WEATHER_MEASURES,
    "wm_feature",
    "wd_feature",
    "is_holiday",
    *HISTORY_FEATURES,
    TARGET,
)

# Maps each history feature to the flag column that distinguishes recorded values from imputed medians.
RECORDED_FLAGS = {name: f"{name}_recorded" for name in HISTORY_FEATURES}


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def with_calendar(df: DataFrame) -> DataFrame:
    """Add the calendar features derived from ``date_time``."""
    return df.withColumns(calendar_columns(col("date_time")))


def build_unimputed_features(cleaned: DataFrame) -> DataFrame:
    """Add calendar features, weather indicator names and history features, without imputing missing history."""
    return with_calendar(with_indicator_names(add_history_features(cleaned)))


def stage_unimputed_features(cleaned: DataFrame) -> DataFrame:
    """Materialise ``build_unimputed_features``. Calendar features are cheap to recompute, so only ``hour`` is kept."""
    columns = (
        name for name in FEATURE_COLUMNS if name not in ("split", *CALENDAR_FEATURES)
    )
    return staged(build_unimputed_features(cleaned).select(*columns, "hour"))


def feature_set(df: DataFrame, features: list[str]) -> DataFrame:
    """Select the key columns, the split, one column per listed feature and the target, in that order."""
    return df.select(*STATION_TIME, "split", *map(feature_value, features), TARGET)


def store_feature_rows(
    cleaned: DataFrame, workspace: Workspace, test_year: int = TEST_YEAR
) -> DataFrame:
    """Save the imputation medians and the feature rows. Neither depends on the cardinality of the weather labels."""
    time = col("date_time")
    flags = {flag: col(name).isNotNull() for name, flag in RECORDED_FLAGS.items()}
    unimputed = stage_unimputed_features(cleaned).withColumns(flags)
    medians = workspace.save(
        HOUR_MEDIANS_PATH,
        compute_hour_medians(unimputed.filter(is_train(time, test_year))),
    )
    imputed = with_calendar(impute_history_features(unimputed, medians)).withColumn(
        "split", split_name(time, test_year)
    )
    return workspace.save(FEATURE_ROWS_PATH, imputed.select(*FEATURE_COLUMNS, *flags))


def build_null_report(df: DataFrame, n_features: Mapping[str, int]) -> DataFrame:
    """Count the rows, rows with nulls and null values per split and feature set."""

    def build_null_metrics(set_name: str) -> dict[str, Column]:
        return {
            "n_features": lit(n_features[set_name]),
            "n_rows": count("*"),
            "n_rows_with_null": count_if(col("n_null") > 0),
            "n_null_values": F.sum("n_null"),
        }

    # Indicators are never null, so the null counts for both feature sets come from the numeric features.
    n_null = sum(col(name).isNull().cast("int") for name in NUMERIC_FEATURES)
    return (
        df.withColumn("n_null", n_null)
        .groupBy("split")
        .agg(explode_items("feature_set", FEATURE_SET_PATHS, build_null_metrics))
    )


@dataclass(frozen=True)
class Features:
    """Stored feature rows and the feature lists used to one-hot encode their two indicator name columns."""

    rows: DataFrame
    lists: FeatureLists

    @classmethod
    def derive(
        cls, cleaned: DataFrame, workspace: Workspace, test_year: int = TEST_YEAR
    ) -> "Features":
        """Build and save the imputation medians, feature rows and feature lists from a stored cleaned table."""
        feature_lists = FeatureLists.learn(cleaned)
        feature_lists.save(workspace)
        return cls(store_feature_rows(cleaned, workspace, test_year), feature_lists)

    @classmethod
    def from_readings(cls, data_dir: str, workspace: Workspace) -> "Features":
        """Clean the readings and derive their features, skipping the reports and exports of the full stages."""
        return cls.derive(store_cleaned(data_dir, workspace), workspace)

    @classmethod
    def load_or_derive(cls, data_dir: str, workspace: Workspace) -> "Features":
        """Load the workspace's features, running only the missing stages so existing outputs are not overwritten."""
        if cls.exist_in(workspace):
            return cls.load(workspace)
        if workspace.has_table(CLEANED_PATH):
            return cls.derive(workspace.load(CLEANED_PATH), workspace)
        return cls.from_readings(data_dir, workspace)

    @staticmethod
    def exist_in(workspace: Workspace) -> bool:
        """Return whether ``derive`` has completed in the workspace."""
        return workspace.has_table(FEATURE_ROWS_PATH)

    @classmethod
    def load(cls, workspace: Workspace) -> "Features":
        """Load the feature rows and feature lists saved by ``derive``."""
        return cls(workspace.load(FEATURE_ROWS_PATH), FeatureLists.load(workspace))

    def publish(self, workspace: Workspace) -> DataFrame:
        """Save the linear and tree feature sets partitioned by split, and report their remaining nulls."""

        def save_feature_set(name: str) -> None:
            workspace.save(
                FEATURE_SET_PATHS[name],
                feature_set(self.rows, self.lists.sets[name]),
                partition_by="split",
            )

        report = build_null_report(
            self.rows,
            {name: len(features) for name, features in self.lists.sets.items()},
        )
        save_report = partial(
            workspace.save_report,
            NULL_REPORT_PATH,
            report,
            order=["split", "feature_set"],
        )
        run_concurrently(
            workspace.spark,
            [
                save_report,
                *(partial(save_feature_set, name) for name in FEATURE_SET_PATHS),
            ],
        )
        return self.rows.select(*FEATURE_COLUMNS)

    def export(self, workspace: Workspace) -> None:
        """Write each split of each feature set as CSV, e.g. to ``processed/train_linear_csv``."""
        for split in SPLITS:
            split_df = self.rows.filter(col("split") == split)
            for name, features in self.lists.sets.items():
                workspace.save_csv(
                    f"processed/{split}_{name}_csv",
                    feature_set(split_df, features).drop("split"),
                )


def run_features(workspace: Workspace, test_year: int = TEST_YEAR) -> DataFrame:
    """Build and save all training inputs from the stored cleaned table."""
    return Features.derive(workspace.load(CLEANED_PATH), workspace, test_year).publish(
        workspace
    )


def build_feature_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the readings, then save both feature sets with their feature lists and imputation medians."""
    workspace = Workspace(spark, output_dir)
    return Features.from_readings(data_dir, workspace).publish(workspace)


def feature_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per split and feature set that still contain nulls and cannot be used by any model."""
    workspace = Workspace(spark)
    feature_rows = store_feature_rows(store_cleaned(data_dir, workspace), workspace)
    return build_null_report(feature_rows, count_features(feature_rows))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar table: time fields, flags, cyclical encodings and display labels per distinct timestamp."""
    time = col("date_time")
    timestamps = (
        READINGS.read(spark, data_dir).filter(time.isNotNull()).select(time).distinct()
    )
    return timestamps.withColumns(
        {
            **calendar_columns(time),
            "day_name": day_name(time),
            "day_part": day_part(time),
        }
    )
