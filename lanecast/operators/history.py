"""Lags and rolling means for hourly series with gaps.

No window spans a whole series. Each series is partitioned into four-week blocks, and the rows at the end of a block
are replicated into the next one to cover the longest lookback. This is exact, takes one shuffle, and limits each
window partition to a few weeks of one series, regardless of the series length.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lit,
    sequence,
    shiftright,
    try_divide,
    when,
)

from lanecast.functions.clock import (
    HOURS_PER_WEEK,
    MICROSECONDS_PER_HOUR,
    epoch_hour,
    hour_interval,
    epoch_microseconds,
    interval_since_hour_start,
)
from lanecast.operators.series import SeriesSpec

BLOCK_HOURS = 4 * HOURS_PER_WEEK


def assign_overlapping_blocks(df: DataFrame, time_col: str, lookback: int) -> DataFrame:
    """Add ``_hour`` and ``_block``. Copy rows within ``lookback`` hours of the next block into it, flagged ``_lent``."""
    block_hours = max(BLOCK_HOURS, lookback)
    own_block = floor(col("_hour") / block_hours)
    last_block = floor((col("_hour") + lookback) / block_hours)
    return (
        df.withColumn("_hour", epoch_hour(col(time_col)))
        .withColumn("_block", explode(sequence(own_block, last_block)))
        .withColumn("_lent", col("_block") != own_block)
    )


def rolling_count_and_mean(
    value: Column, window: WindowSpec, start: int, end: int
) -> tuple[Column, Column]:
    """Return the count and mean of the non-null integers from row offset ``start`` to ``end``, inclusive.

    Spark re-aggregates a sliding frame for every row, so this subtracts running totals instead. The high and low
    bits are summed separately, which keeps the totals exact and avoids overflow.
    """
    through_end, before_start = (
        window.rowsBetween(Window.unboundedPreceding, bound)
        for bound in (end, start - 1)
    )
    aggs = (
        F.sum(shiftright(value.cast("long"), 32)),
        F.sum(value.bitwiseAND(2**32 - 1)),
        F.count(value),
    )
    high, low, count = (
        agg.over(through_end) - coalesce(agg.over(before_start), lit(0)) for agg in aggs
    )
    return count, try_divide(high * 2.0**32 + low, count)


def with_gap_aware_history(
    df: DataFrame, series: SeriesSpec, lags: Mapping[str, int], means: Mapping[str, int]
) -> DataFrame:
    """Add lags and rolling means that never span a gap. ``lags`` and ``means`` map output column names to hours.

    A k-hour lag is the value k rows back if that row is exactly k hours earlier. A w-hour mean averages the previous
    w rows if all are non-null and there is one in each of the w preceding clock hours. Otherwise the result is null.
    """
    time = col(series.time)
    value = col(series.value).cast("double")
    window = Window.partitionBy(series.key, "_block").orderBy(series.time)

    features = {
        name: when(
            lag(time, hours).over(window) == time - hour_interval(hours),
            lag(value, hours).over(window),
        )
        for name, hours in lags.items()
    }
    for name, hours in means.items():
        frame = window.rowsBetween(1 - hours, 0)
        features[name] = when(
            F.count("_previous").over(frame) == hours, avg("_previous").over(frame)
        )

    is_consecutive = col("_hour") - lag("_hour").over(window) == 1
    return (
        assign_overlapping_blocks(
            df, series.time, max([*lags.values(), *means.values()])
        )
        .withColumn("_previous", when(is_consecutive, lag(value).over(window)))
        .withColumns(features)
        .filter(~col("_lent"))
        .select(*df.columns, *features)
    )


def with_exact_time_history(
    df: DataFrame,
    series: SeriesSpec,
    lags: Mapping[str, int],
    means: Mapping[str, int],
    build_extra_cols: Callable[[WindowSpec], Mapping[str, Column]] | None = None,
) -> DataFrame:
    """Add lags and rolling means looked up by exact timestamp, regardless of any rows or gaps in between.

    A k-hour lag is the value exactly k hours earlier. A w-hour mean averages the values exactly 1 to w hours
    earlier, and is null unless all exist. ``build_extra_cols`` computes additional columns in the same pass, from a
    time-ordered window that covers at least the longest lookback of these features.
    """
    time = col(series.time)
    value = col(series.value).cast("double")
    time_window = Window.partitionBy(series.key, "_block").orderBy("_instant")
    offsets = {name: -hours * MICROSECONDS_PER_HOUR for name, hours in lags.items()}
    lag_cols = {
        name: F.max(value).over(time_window.rangeBetween(offset, offset))
        for name, offset in offsets.items()
    }
    extra_cols = build_extra_cols(time_window) if build_extra_cols else {}

    # Only rows with the same offset into the hour can be whole hours apart, so a partition has at most one row per hour.
    hour_window = Window.partitionBy(series.key, "_block", "_phase").orderBy("_hour")
    mean_cols = {}
    for name, hours in means.items():
        frame = hour_window.rangeBetween(-hours, -1)
        mean_cols[name] = when(
            F.count(value).over(frame) == hours, avg(value).over(frame)
        )

    return (
        assign_overlapping_blocks(
            df, series.time, max([*lags.values(), *means.values()])
        )
        .withColumns(
            {
                "_instant": epoch_microseconds(time),
                "_phase": interval_since_hour_start(time),
            }
        )
        .withColumns({**lag_cols, **extra_cols})
        .withColumns(mean_cols)
        .filter(~col("_lent"))
        .select(*df.columns, *lag_cols, *mean_cols, *extra_cols)
    )
