"""Ordered feature lists that must match between training and scoring."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode

from lanecast.errors import JobError, LeakageError
from lanecast.functions.calendar import CALENDAR_FEATURES
from lanecast.functions.weather import (
    DESCRIPTION_PREFIX,
    KIND_PREFIX,
    indicator_names,
    group_rare_kinds,
)
from lanecast.plans.cleaning import WEATHER_MEASURES
from lanecast.plans.duplicates import select_most_severe_readings
from lanecast.plans.history import HISTORY_FEATURES
from lanecast.session import create_small_dataframe
from lanecast.sources.tables import LABEL_COLUMNS, READINGS
from lanecast.sources.workspace import Workspace

FEATURE_LISTS_PATH = "processed/feature_lists.json"

TARGET = "traffic_volume"

_FIXED_GROUPS = {
    "calendar": CALENDAR_FEATURES,
    "weather": WEATHER_MEASURES,
    "holiday": ("is_holiday",),
    "history": HISTORY_FEATURES,
}
NUMERIC_FEATURES = tuple(name for names in _FIXED_GROUPS.values() for name in names)

# Maps each one-hot group to the column holding the name of the row's active indicator.
_INDICATOR_SOURCES = {"kind": "wm_feature", "description": "wd_feature"}


def feature_group(feature: str) -> str:
    """Return the feature's group: ``calendar``, ``weather``, ``kind``, ``description``, ``holiday`` or ``history``."""
    if feature.startswith(KIND_PREFIX):
        return "kind"
    if feature.startswith(DESCRIPTION_PREFIX):
        return "description"
    for group, names in _FIXED_GROUPS.items():
        if feature in names:
            return group
    raise JobError(f"{feature!r} is not a known feature")


def feature_value(feature: str) -> Column:
    """Return a feature's column, one-hot encoding indicator names. Null or unseen labels encode as all zeros."""
    source_column = _INDICATOR_SOURCES.get(feature_group(feature))
    return (
        col(source_column).eqNullSafe(feature).cast("int").alias(feature)
        if source_column
        else col(feature)
    )


def with_indicators(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a 0/1 column for each one-hot indicator in ``features``."""
    return df.select(
        "*", *(feature_value(name) for name in features if name not in NUMERIC_FEATURES)
    )


def with_indicator_names(cleaned: DataFrame) -> DataFrame:
    """Add ``wm_feature`` and ``wd_feature`` to rows with normalised weather labels."""
    return cleaned.withColumns(
        indicator_names(
            group_rare_kinds(col("weather_main")), col("weather_description")
        )
    )


def distinct_indicators(df: DataFrame) -> DataFrame:
    """Return the distinct names in ``wm_feature`` and ``wd_feature`` as a ``feature`` column, at any cardinality."""
    return (
        df.select(explode(array(*_INDICATOR_SOURCES.values())).alias("feature"))
        .dropna()
        .distinct()
    )


def count_features(df: DataFrame) -> dict[str, int]:
    """Count the features in each set from the indicator name columns, without collecting the names to the driver."""
    indicator_counts = {
        "linear": count_if(col("feature").startswith(KIND_PREFIX)),
        "tree": F.count("*"),
    }
    totals = distinct_indicators(df).agg(
        *(
            (count + len(NUMERIC_FEATURES)).alias(name)
            for name, count in indicator_counts.items()
        )
    )
    return totals.first().asDict()


@dataclass(frozen=True)
class FeatureLists:
    """Input features for linear and tree models. Only tree models use the weather description indicators."""

    linear: list[str]
    tree: list[str]
    target: str = TARGET

    @classmethod
    def learn(cls, cleaned: DataFrame) -> "FeatureLists":
        """Build the feature lists with one indicator per weather label in ``cleaned``, sorted by code point."""
        indicators = sorted(
            row.feature
            for row in distinct_indicators(with_indicator_names(cleaned)).collect()
        )

        def build_list(*groups: str) -> list[str]:
            selected = [
                name
                for group in groups
                for name in indicators
                if feature_group(name) == group
            ]
            return [
                *CALENDAR_FEATURES,
                *WEATHER_MEASURES,
                *selected,
                "is_holiday",
                *HISTORY_FEATURES,
            ]

        return cls(linear=build_list("kind"), tree=build_list("kind", "description"))

    @classmethod
    def load(
        cls, workspace: Workspace, path: str = FEATURE_LISTS_PATH
    ) -> "FeatureLists":
        """Load the feature lists from the workspace."""
        return cls(**workspace.load_json(path))

    def save(self, workspace: Workspace, path: str = FEATURE_LISTS_PATH) -> None:
        """Save both feature lists and the target column name as JSON."""
        workspace.save_json(path, asdict(self))

    @property
    def sets(self) -> dict[str, list[str]]:
        """The feature lists, keyed by feature set name."""
        return {"linear": self.linear, "tree": self.tree}

    def require_target_excluded(self) -> None:
        """Raise ``LeakageError`` if either feature list contains the target."""
        for name, features in self.sets.items():
            if self.target in features:
                raise LeakageError(
                    f"the {name} features include the target, {self.target}"
                )


def feature_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the ordered feature lists, then read them back as one row per feature set and feature."""
    workspace = Workspace(spark, output_dir)
    FeatureLists.learn(
        select_most_severe_readings(READINGS.read(spark, data_dir), LABEL_COLUMNS)
    ).save(workspace)
    records = (
        {
            "feature_set": name,
            "feature_no": position,
            "feature": feature,
            "feature_group": feature_group(feature),
        }
        for name, features in FeatureLists.load(workspace).sets.items()
        for position, feature in enumerate(features, start=1)
    )
    return create_small_dataframe(
        spark,
        records,
        "feature_set string, feature_no int, feature string, feature_group string",
    )
