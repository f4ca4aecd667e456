"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. These functions instead count each
value, compute cumulative counts in parallel, and look up only the values at the required positions.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, when

from lanecast.operators.ordering import with_running_total

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-null values with their ``count``, ``preceding`` count and group ``total``."""
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, col(value_col).alias("value"))
        .count()
    )
    return with_running_total(counts_df, keys, ["value"], col("count"))


def _value_at_index(index: Column) -> Column:
    """Aggregate ``cumulative_value_counts`` to the value at a zero-based index in sorted order."""
    offset = index - col("preceding")
    return F.max(
        when((offset >= 0) & (offset < col("count")), col("value").cast("double"))
    )


def quantile(probability: float) -> Column:
    """Aggregate ``cumulative_value_counts`` to a quantile, linearly interpolated at index ``p * (n - 1)``."""
    index = (col("total") - 1) * probability
    low = _value_at_index(floor(index))
    high = _value_at_index(ceil(index))
    return when(low == high, low).otherwise(
        low + (high - low) * F.max(index - floor(index))
    )


def quantiles(probabilities: Mapping[str, float]) -> list[Column]:
    """Return one aliased ``quantile`` aggregate per named probability."""
    return [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]


def discrete_quantile(probability: Fraction) -> Column:
    """Aggregate ``cumulative_value_counts`` to the smallest value whose empirical CDF is at least ``probability``."""
    return _value_at_index(
        expr(f"(total * {probability.numerator} - 1) div {probability.denominator}")
    )
