"""Deduplication by aggregation, so that partial aggregation reduces hot keys before the shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct


def deduplicate_with_counts(rows: DataFrame, sequence: str | None = None) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``n_copies``. Nulls compare equal.

    The ``sequence`` column is excluded from the comparison; each group keeps its minimum value.
    """
    group_cols = [name for name in rows.columns if name != sequence]
    min_sequence = [F.min(sequence).alias(sequence)] if sequence else []
    return (
        rows.groupBy(*group_cols)
        .agg(*min_sequence, count("*").alias("n_copies"))
        .select(*rows.columns, "n_copies")
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus the named aggregates ``totals`` over all of the key's rows."""
    return _select_row_per_key(F.min, rows, keys, order, totals)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the last row per key by ``order``, plus the named aggregates ``totals`` over all of the key's rows."""
    return _select_row_per_key(F.max, rows, keys, order, totals)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*keys, *order, *totals)]
    return (
        rows.groupBy(*keys)
        .agg(
            agg_func(struct(*order, *other_cols)).alias("_winner"),
            *(agg.alias(name) for name, agg in totals.items())
        )
        .select(*keys, "_winner.*", *totals)
    )
