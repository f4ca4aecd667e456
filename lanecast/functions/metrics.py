"""Forecast evaluation metrics. All support map-side partial aggregation and ignore null errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide, var_pop

# Decimal places for each metric in reports and model cards.
REPORT_DECIMALS = {"mae": 2, "rmse": 2, "r2": 4}


def mae(error: Column) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(error))


def rmse(error: Column) -> Column:
    """Return the root mean squared error."""
    return sqrt(avg(error * error))


def r2(actual: Column, error: Column) -> Column:
    """Return the coefficient of determination, or null if the actual values have zero variance."""
    return 1 - try_divide(avg(error * error), var_pop(actual))


def regression_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``r2`` aggregate expressions."""
    error = actual - predicted
    return [
        mae(error).alias("mae"),
        rmse(error).alias("rmse"),
        r2(actual, error).alias("r2"),
    ]


def round_metric(value: Column, decimals: int) -> Column:
    """Round the value, normalising negative zero to zero."""
    return F.round(value, decimals) + 0.0


def rounded_metrics(prefix: str = "") -> dict[str, Column]:
    """Return the three metric columns rounded to report precision, for use with ``withColumns``."""
    return {
        prefix + name: round_metric(col(prefix + name), decimals)
        for name, decimals in REPORT_DECIMALS.items()
    }
