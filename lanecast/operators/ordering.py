"""Ranks and running totals within groups of any size.

A window over a group sorts the whole group in one task. Instead, rows are split into range partitions of similar
size, totals are computed per partition, and a group that spans partitions is offset by its totals in the earlier ones.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from lanecast.session import checkpoint_dataframe


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add ``preceding``, the sum of ``weight`` over the group's earlier rows, and ``total``, the sum over all its rows.

    ``order`` must be unique within each group.
    """
    local_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    # Range boundaries are sampled, so checkpoint to make both branches of the plan see the same partitioning.
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(*keys, *order)
        .withColumn("_slice", spark_partition_id())
        .withColumns(_running_total_columns(weight, local_window))
    ).withColumn("_group", struct(*keys))

    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    subtotal = struct("_group", "total")
    global_totals = _running_total_columns(
        col("total"), Window.partitionBy("_group").orderBy("_slice")
    )
    offsets_df = (
        partitioned_df.filter(col("preceding") == 0)
        .groupBy("_slice")
        .agg(inline(array_distinct(array(F.min(subtotal), F.max(subtotal)))))
        .select(
            "_slice",
            "_group",
            global_totals["preceding"].alias("_offset"),
            global_totals["total"].alias("_whole"),
        )
    )
    return partitioned_df.join(
        broadcast(offsets_df), ["_slice", "_group"], "left"
    ).select(
        *df.columns,
        (col("preceding") + coalesce("_offset", lit(0))).alias("preceding"),
        coalesce("_whole", "total").alias("total"),
    )


def _running_total_columns(weight: Column, window: WindowSpec) -> dict[str, Column]:
    return {
        "preceding": F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - weight,
        "total": F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group as ``rank_col`` and, optionally, the group size as ``size_col``."""
    totals_df = with_running_total(df, keys, order, lit(1))
    group_size = [col("total").alias(size_col)] if size_col else []
    return totals_df.select(
        *df.columns, (col("preceding") + 1).alias(rank_col), *group_size
    )


def is_in_first_fraction(
    df: DataFrame, order: Sequence[str], fraction: Fraction
) -> Column:
    """Return a predicate matching exactly the first ``floor(fraction * n)`` of n rows. ``fraction`` must be below 1.

    The first excluded row is located column by column from value counts, so the rows are never sorted.
    """
    bounds = []
    cutoff_index = expr(f"total * {fraction.numerator} div {fraction.denominator}")
    for name in order:
        counts_df = with_running_total(
            df.groupBy(name).count(), [], [name], col("count")
        )
        offset = cutoff_index - col("preceding")
        cutoff_row = (
            counts_df.filter((offset >= 0) & (offset < col("count")))
            .select(col(name).cast("string").alias("text"), offset.alias("ahead"))
            .first()
        )
        if cutoff_row is None:
            return lit(False)
        bound = lit(cutoff_row.text).cast(df.schema[name].dataType)
        bounds.append(bound.alias(name))
        df = df.filter(col(name) == bound)
        cutoff_index = lit(cutoff_row.ahead)
    return struct(*order) < struct(*bounds)
