"""Calendar features and labels shared by training and scoring."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    format_string,
    get,
    lit,
    month,
    weekday,
    when,
    year,
)

# Commuting hours, Monday to Friday.
RUSH_HOURS = (7, 8, 9, 16, 17, 18)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Calendar features used by every model, in the order the models expect.
CALENDAR_FEATURES = (
    "hour",
    "day_of_week",
    "month",
    "year",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
    "is_weekend",
    "is_rush_hour",
)


def is_weekend(time: Column) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return weekday(time) >= DAY_NAMES.index("Saturday")


def is_rush_hour(time: Column) -> Column:
    """Return whether the timestamp falls in a weekday commuting hour."""
    return F.hour(time).isin(*RUSH_HOURS) & ~is_weekend(time)


def _cyclical_encoding(name: str, index: Column, period: int) -> dict[str, Column]:
    """Encode a cyclic index as sine and cosine, using literal lookup arrays to avoid per-row computation."""
    angles = [math.tau * i / period for i in range(period)]
    return {
        f"{name}_{trig_fn.__name__}": get(
            lit([round(trig_fn(angle), 12) or 0.0 for angle in angles]), index
        )
        for trig_fn in (math.sin, math.cos)
    }


def calendar_columns(time: Column) -> dict[str, Column]:
    """Return the ``CALENDAR_FEATURES`` columns for a timestamp.

    Monday is day 0. The cyclical encoding makes 23:00 adjacent to midnight.
    """
    return {
        "hour": F.hour(time),
        "day_of_week": weekday(time),
        "month": month(time),
        "year": year(time),
        **_cyclical_encoding("hour", F.hour(time), 24),
        **_cyclical_encoding("dow", weekday(time), 7),
        **_cyclical_encoding("month", month(time) - 1, 12),
        "is_weekend": is_weekend(time).cast("int"),
        "is_rush_hour": is_rush_hour(time).cast("int"),
    }


def day_name(time: Column) -> Column:
    """Return the English name of the day of the week."""
    return get(lit(list(DAY_NAMES)), weekday(time))


def day_part(time: Column) -> Column:
    """Return ``day`` for hours 6-17, ``evening`` for 18-21 and ``night`` for all other hours."""
    hour = F.hour(time)
    return (
        when(hour.between(6, 17), "day")
        .when(hour.between(18, 21), "evening")
        .when(hour.isNotNull(), "night")
    )


def format_time_label(time: Column) -> Column:
    """Format the date and hour for display, such as ``Mon Jan 01, 2018 — 08:00``."""
    return concat(
        date_format(time.cast("date"), "EEE MMM dd, yyyy"),
        format_string(" — %02d:00", F.hour(time)),
    )
