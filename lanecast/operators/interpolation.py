"""Linear interpolation of missing values across gaps of any length.

Each series is partitioned by week. Neighbours outside a week come from one summary row per week, so only those
summaries are sorted per series. Non-null rows are shuffled once, with only their key, time and value, and only those
next to a null or at a week boundary are searched. A neighbour is a struct of the non-null row's ``time`` and
``value`` and its ``distance`` in rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from lanecast.functions.clock import seconds_between, epoch_week
from lanecast.operators.series import SeriesSpec
from lanecast.session import checkpoint_dataframe

# Output schema of ``link_adjacent_weeks``, excluding the series key.
LINK_COLUMNS = {
    "week": "bigint",
    "n_rows": "bigint",
    **dict.fromkeys(
        ("first_known", "last_known", "earlier", "later"),
        "struct<place: bigint, time: timestamp_ntz, value: double>",
    ),
}


def _select_boundary_rows(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Select rows that are null, next to a null, or first or last in their ``week``, with row number ``_place``.

    Non-null rows store their value in the struct ``_known``; null rows keep all their columns in ``_row``.
    """
    time = col(series.time)
    value = col(series.value)
    week_window = Window.partitionBy(series.key, "week").orderBy(time)
    is_boundary = (
        value.isNull()
        | lag(value).over(week_window).isNull()
        | lead(value).over(week_window).isNull()
    )
    known_point = struct(
        col("_place").alias("place"), time.alias("time"), value.alias("value")
    )
    return (
        df.select(
            *series,
            epoch_week(time).alias("week"),
            when(value.isNull(), struct("*")).alias("_row")
        )
        .withColumns(
            {
                "_place": row_number().over(week_window).cast("long"),
                "_is_edge": is_boundary,
            }
        )
        .filter("_is_edge")
        .withColumn("_known", when(value.isNotNull(), known_point))
    )


def _shift_position(point: Column, offset: Column) -> Column:
    return point.withField("place", point["place"] + offset)


def summarise_weeks(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Return one row per series and ``week``, with ``n_rows`` and the ``first_known`` and ``last_known`` values."""
    return _summarise_boundary_rows(_select_boundary_rows(df, series), series)


def _summarise_boundary_rows(boundary_df: DataFrame, series: SeriesSpec) -> DataFrame:
    return boundary_df.groupBy(series.key, "week").agg(
        F.max("_place").alias("n_rows"),
        F.min("_known").alias("first_known"),
        F.max("_known").alias("last_known"),
    )


def link_adjacent_weeks(summary_df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add the nearest non-null values ``earlier`` and ``later`` than each week, with positions relative to its start."""
    past_weeks = (
        Window.partitionBy(series.key)
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    future_weeks = (
        Window.partitionBy(series.key)
        .orderBy(desc("week"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = col("_start")
    return (
        summary_df.withColumn(
            "_start", coalesce(F.sum("n_rows").over(past_weeks), lit(0))
        )
        .withColumn(
            "earlier",
            last(_shift_position(col("last_known"), start), ignorenulls=True).over(
                past_weeks
            ),
        )
        .withColumn(
            "later",
            last(_shift_position(col("first_known"), start), ignorenulls=True).over(
                future_weeks
            ),
        )
        .select(
            *summary_df.columns,
            *(
                _shift_position(col(side), -start).alias(side)
                for side in ("earlier", "later")
            )
        )
    )


def with_nearest_known_values(
    df: DataFrame, series: SeriesSpec, links_df: DataFrame | None = None
) -> DataFrame:
    """Add ``before`` and ``after``: the nearest non-null row in each direction, which may be the row itself.

    Given ``links_df`` from ``link_adjacent_weeks``, ``df`` may be any subset of complete weeks from longer series.
    """
    boundary_df = _select_boundary_rows(df, series)
    week_keys = [series.key, "week"]
    if links_df is None:
        boundary_df = checkpoint_dataframe(boundary_df)
        links_df = link_adjacent_weeks(
            _summarise_boundary_rows(boundary_df, series), series
        )

    def find_nearest(order: Column, fallback_col: str) -> Column:
        # Use an expanding frame in both directions, because Spark re-evaluates a shrinking frame for every row.
        frame = (
            Window.partitionBy(*week_keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return coalesce(last("_known", ignorenulls=True).over(frame), col(fallback_col))

    def with_distance(side: str) -> Column:
        point = col(side)
        return (
            point.withField("distance", F.abs(point["place"] - col("_place")))
            .dropFields("place")
            .alias(side)
        )

    missing_df = (
        boundary_df.join(
            links_df.select(*week_keys, "earlier", "later"), week_keys, "left"
        )
        .withColumn("before", find_nearest(asc(series.time), "earlier"))
        .withColumn("after", find_nearest(desc(series.time), "later"))
        .filter(col("_known").isNull())
        .select("_row.*", with_distance("before"), with_distance("after"))
    )
    time = col(series.time)
    value = col(series.value)
    current = struct(
        time.alias("time"), value.alias("value"), lit(0).cast("long").alias("distance")
    )
    return (
        df.filter(value.isNotNull())
        .withColumns({"before": current, "after": current})
        .unionByName(missing_df)
    )


def _interpolate_linear(
    before: Column, after: Column, offset: Column, span: Column
) -> Column:
    slope = try_divide(after["value"] - before["value"], span)
    return coalesce(before["value"] + slope * offset, before["value"])


def interpolate_by_position(before: Column, after: Column) -> Column:
    """Interpolate as if rows were evenly spaced: null before the first known value, forward-filled after the last."""
    return _interpolate_linear(
        before, after, before["distance"], before["distance"] + after["distance"]
    )


def interpolate_by_time(before: Column, after: Column, time: Column) -> Column:
    """Interpolate by elapsed time: null before the first known value, forward-filled after the last."""
    start = before["time"]
    return _interpolate_linear(
        before,
        after,
        seconds_between(start, time),
        seconds_between(start, after["time"]),
    )
