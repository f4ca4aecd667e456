"""Audit the stored features for look-ahead and target leakage."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lag, lit, when

from lanecast.errors import LeakageError
from lanecast.functions.clock import TEST_YEAR, epoch_hour, hour_interval, is_train
from lanecast.functions.reshape import explode_items
from lanecast.operators.history import rolling_count_and_mean, with_exact_time_history
from lanecast.plans.cleaning import CLEANED_PATH
from lanecast.plans.feature_lists import TARGET
from lanecast.plans.features import RECORDED_FLAGS, Features
from lanecast.plans.history import LAGS, ROLLING_MEAN_WINDOWS, VOLUME_SERIES
from lanecast.sources.tables import STATION_TIME
from lanecast.sources.workspace import Workspace

AUDIT_REPORT_PATH = "reports/leakage_audit"

MEAN_TOLERANCE = 1e-6


def _compute_expected_history(cleaned: DataFrame) -> DataFrame:
    """Compute the expected value of each non-imputed history feature, independently of the feature job.

    Lags are looked up by timestamp instead of row offset; means come from running totals over the preceding rows.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        hour, means = col("clock_hour"), {}
        for name, span in ROLLING_MEAN_WINDOWS.items():
            _, mean = rolling_count_and_mean(col(TARGET), window, -span, -1)
            means[f"true_{name}"] = when(
                lag(hour, span).over(window) >= hour - span, mean
            )
        return {**means, "previous_time": lag("date_time").over(window)}

    volumes = cleaned.select(
        *VOLUME_SERIES, epoch_hour(col("date_time")).alias("clock_hour")
    )
    lags = {f"true_{name}": span for name, span in LAGS.items()}
    return with_exact_time_history(
        volumes, VOLUME_SERIES, lags, {}, build_window_columns
    ).drop(TARGET, "clock_hour")


def check_leakage(
    cleaned: DataFrame, features: Features, test_year: int = TEST_YEAR
) -> DataFrame:
    """Return the checked and violation counts for each of the seven leakage checks, ignoring imputed values."""
    time = col("date_time")
    in_train = col("split") == "train"
    is_recorded = {name: col(flag) for name, flag in RECORDED_FLAGS.items()}

    def count_mismatches(name: str, tolerance: float) -> Column:
        within_tolerance = F.abs(col(name) - col(f"true_{name}")) <= tolerance
        return count_if(is_recorded[name] & ~within_tolerance.eqNullSafe(True))

    latest_source_time = greatest(
        *(
            when(is_recorded[name], time - hour_interval(span))
            for name, span in LAGS.items()
        ),
        *(
            when(is_recorded[name], col("previous_time"))
            for name in ROLLING_MEAN_WINDOWS
        ),
    )
    feature_names = features.lists.linear + features.lists.tree
    checks = {
        "year_overlap": (
            count("*"),
            count_if(~in_train.eqNullSafe(is_train(time, test_year))),
        ),
        **{
            f"lag_{span}h": (count_if(is_recorded[name]), count_mismatches(name, 0))
            for name, span in LAGS.items()
        },
        "rolling_excludes_current": (
            sum(count_if(is_recorded[name]) for name in ROLLING_MEAN_WINDOWS),
            sum(
                count_mismatches(name, MEAN_TOLERANCE) for name in ROLLING_MEAN_WINDOWS
            ),
        ),
        "target_not_feature": (
            lit(len(feature_names)),
            lit(feature_names.count(TARGET)),
        ),
        "train_boundary": (
            count_if(in_train & greatest(*is_recorded.values())),
            count_if(in_train & ~is_train(latest_source_time, test_year)),
        ),
    }
    return (
        features.rows.join(
            _compute_expected_history(cleaned), list(STATION_TIME), "left"
        )
        .agg(
            explode_items(
                "check_name",
                checks,
                lambda name: dict(zip(("n_checked", "n_violations"), checks[name])),
            )
        )
        .withColumn("passed", col("n_violations") == 0)
    )


def run_audit(workspace: Workspace, test_year: int = TEST_YEAR) -> DataFrame:
    """Audit the stored features against the stored cleaned table, save the report, then raise if any check failed."""
    results = check_leakage(
        workspace.load(CLEANED_PATH), Features.load(workspace), test_year
    )
    report = workspace.save(AUDIT_REPORT_PATH, results)
    failed_checks = [
        f"{row.check_name} ({row.n_violations})"
        for row in report.collect()
        if not row.passed
    ]
    if failed_checks:
        raise LeakageError(
            "the leakage audit found violations: " + ", ".join(failed_checks)
        )
    return report


def audit_leakage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the seven leakage checks on the features in the output directory, building the features first if missing."""
    workspace = Workspace(spark, output_dir)
    Features.load_or_derive(data_dir, workspace)
    return run_audit(workspace)
