"""Model-ready feature sets, filtered to complete rows and checked for leakage before training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from lanecast.errors import LeakageError
from lanecast.functions.metrics import regression_metrics
from lanecast.models.families import Model
from lanecast.models.inputs import TrainingPoints
from lanecast.models.linear import LeastSquares
from lanecast.plans.feature_lists import NUMERIC_FEATURES, TARGET, FeatureLists
from lanecast.plans.features import (
    FEATURE_SET_PATHS,
    Features,
    feature_set,
    all_not_null,
)
from lanecast.session import create_small_dataframe
from lanecast.sources.workspace import Workspace

_SPLIT_SIZES_SCHEMA = "split string, used_rows bigint, rows_with_nulls bigint, first_year int, last_year int"


def is_complete() -> Column:
    """Return a predicate that is true when all numeric features and the target are non-null."""
    return all_not_null([*NUMERIC_FEATURES, TARGET])


def evaluate_model(model: Model, df: DataFrame) -> dict[str, float | None]:
    """Return the model's ``mae``, ``rmse`` and ``r2`` on ``df``."""
    predictions_df = model.transform(df, "prediction")
    return (
        predictions_df.agg(*regression_metrics(col(TARGET), col("prediction")))
        .first()
        .asDict()
    )


@dataclass(frozen=True)
class TrainingData:
    """The feature lists, the ``linear`` and ``tree`` feature sets, and the size of each split."""

    lists: FeatureLists
    sets: dict[str, DataFrame]
    sizes: dict[str, Row]

    @classmethod
    def load(cls, workspace: Workspace) -> "TrainingData":
        """Load the feature sets and feature lists saved by the feature stage."""
        feature_sets = {
            name: workspace.load(path) for name, path in FEATURE_SET_PATHS.items()
        }
        return cls.checked(FeatureLists.load(workspace), feature_sets)

    @classmethod
    def from_readings(cls, data_dir: str, workspace: Workspace) -> "TrainingData":
        """Clean the readings in ``data_dir`` and derive their features."""
        return cls.of(Features.from_readings(data_dir, workspace))

    @classmethod
    def of(cls, features: Features) -> "TrainingData":
        """Derive the feature sets lazily from the feature rows. They match the sets saved by the feature stage."""
        feature_sets = {
            name: feature_set(features.rows, feature_names)
            for name, feature_names in features.lists.sets.items()
        }
        return cls.checked(features.lists, feature_sets)

    @classmethod
    def checked(
        cls, feature_lists: FeatureLists, feature_sets: dict[str, DataFrame]
    ) -> "TrainingData":
        """Build an instance, raising ``LeakageError`` if the target is a feature or train and test years overlap."""
        feature_lists.require_target_excluded()
        by_split = feature_sets["tree"].groupBy("split")
        split_sizes_df = by_split.agg(
            count_if(is_complete()).alias("used_rows"),
            count_if(~is_complete()).alias("rows_with_nulls"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        sizes = {row.split: row for row in split_sizes_df.collect()}
        if {"train", "test"} <= sizes.keys() and sizes["train"].last_year >= sizes[
            "test"
        ].first_year:
            raise LeakageError("train and test years overlap")
        return cls(feature_lists, feature_sets, sizes)

    def rows(self, split: str, set_name: str = "tree") -> DataFrame:
        """Return a split's complete rows from one feature set. The tree set includes all columns of the linear set."""
        return self.sets[set_name].filter((col("split") == split) & is_complete())

    def n_rows(self, split: str) -> int:
        """Return the number of complete rows in a split."""
        return self.sizes[split].used_rows if split in self.sizes else 0

    def size_report(self) -> DataFrame:
        """Report the rows used, the rows dropped for nulls, and the year range of each split."""
        return create_small_dataframe(
            self.sets["tree"].sparkSession,
            (row.asDict() for row in self.sizes.values()),
            _SPLIT_SIZES_SCHEMA,
        )

    def points(self, df: DataFrame | None = None) -> TrainingPoints:
        """Convert rows of the tree feature set to tree model input. Defaults to all training rows."""
        return TrainingPoints.of(
            self.rows("train") if df is None else df, self.lists.tree, TARGET
        )

    def least_squares(self) -> LeastSquares:
        """Build the least-squares problem for linear models from the training rows of the linear feature set."""
        return LeastSquares(self.rows("train", "linear"), self.lists.linear, TARGET)
