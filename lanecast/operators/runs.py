"""Gaps-and-islands detection: runs of consecutive hours and the gaps between them.

The input has one row per key and ``hour``, an integer clock-hour index. Hours are compared within blocks; only rows
at block boundaries, at most two per block, are compared across a whole series.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lit, pmod, when

BLOCK_HOURS = 1024


def _assign_blocks(hours_df: DataFrame) -> DataFrame:
    return hours_df.withColumn("_block", floor(col("hour") / BLOCK_HOURS))


def find_hour_runs(
    hours_df: DataFrame,
    key: str,
    extra_aggs: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive hours, with ``first_hour``, ``last_hour`` and ``n_hours``.

    ``extra_aggs`` maps additional columns to aggregates that can be reapplied to partial results, such as ``F.sum``.
    """
    aggs = {
        "first_hour": F.min,
        "last_hour": F.max,
        "n_hours": F.sum,
        **(extra_aggs or {}),
    }

    def merge_adjacent(runs_df: DataFrame) -> DataFrame:
        # The cumulative count of missing hours changes only at a gap, so it identifies a group of adjacent runs.
        window = (
            Window.partitionBy(key, "_block")
            .orderBy("first_hour")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            runs_df.withColumn(
                "_absent", col("last_hour") - F.sum("n_hours").over(window)
            )
            .groupBy(key, "_block", "_absent")
            .agg(*(agg_func(name).alias(name) for name, agg_func in aggs.items()))
        )

    hour = col("hour")
    block_runs_df = merge_adjacent(
        _assign_blocks(hours_df).withColumns(
            {"first_hour": hour, "last_hour": hour, "n_hours": lit(1)}
        )
    )
    is_interior = (pmod("first_hour", BLOCK_HOURS) > 0) & (
        pmod("last_hour", BLOCK_HOURS) < BLOCK_HOURS - 1
    )
    return merge_adjacent(
        block_runs_df.withColumn("_block", when(is_interior, col("_block")))
    ).select(key, *aggs)


def find_hour_gaps(hours_df: DataFrame, key: str) -> DataFrame:
    """Return one row per gap between two observed hours, with the same columns as ``find_hour_runs``."""
    blocks_df = _assign_blocks(hours_df)
    block_window = Window.partitionBy(key, "_block").orderBy("hour")
    within_block_df = blocks_df.select(
        key, lag("hour").over(block_window).alias("previous"), "hour"
    )
    cross_block_df = (
        blocks_df.groupBy(key, "_block")
        .agg(F.min("hour").alias("hour"), F.max("hour").alias("closing"))
        .select(
            key,
            lag("closing")
            .over(Window.partitionBy(key).orderBy("_block"))
            .alias("previous"),
            "hour",
        )
    )
    hour, prev_hour = col("hour"), col("previous")
    return (
        within_block_df.unionByName(cross_block_df)
        .filter(hour - prev_hour > 1)
        .select(
            key,
            (prev_hour + 1).alias("first_hour"),
            (hour - 1).alias("last_hour"),
            (hour - prev_hour - 1).alias("n_hours"),
        )
    )
