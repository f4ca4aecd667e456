"""Arithmetic on wall-clock timestamps.

Station timestamps have no time zone. ``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` are avoided because
they convert through the session time zone, which shifts timestamps that fall in a daylight saving time gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, make_dt_interval, unix_date, when

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
MICROSECONDS_PER_HOUR = 3_600_000_000

# First year of the test period. Models are trained on earlier years.
TEST_YEAR = 2018
SPLITS = ("train", "test")


def hour_interval(hours: Column | int) -> Column:
    """Return an interval of the given number of hours."""
    return make_dt_interval(hours=lit(hours))


def epoch_hour(time: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return unix_date(time.cast("date")).cast("long") * HOURS_PER_DAY + F.hour(time)


def epoch_microseconds(time: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return ((time - hour_start(lit(0))).cast("decimal(24, 6)") * 1_000_000).cast("long")


def epoch_week(time: Column) -> Column:
    """Return the number of whole seven-day periods since the Unix epoch."""
    return floor(epoch_hour(time) / HOURS_PER_WEEK)


def hour_start(epoch_hours: Column) -> Column:
    """Convert an epoch hour to the timestamp at which it starts."""
    return lit("1970-01-01").cast("timestamp_ntz") + hour_interval(epoch_hours)


def at_hour(date: Column, hour: Column) -> Column:
    """Combine a date and an hour of the day into a timestamp."""
    return date.cast("timestamp_ntz") + hour_interval(hour)


def interval_since_hour_start(time: Column) -> Column:
    """Return the interval elapsed since the start of the hour."""
    return time - hour_start(epoch_hour(time))


def is_on_the_hour(time: Column) -> Column:
    """Return whether the timestamp falls exactly on an hour boundary."""
    return time == hour_start(epoch_hour(time))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return (end - start).cast("decimal(24, 6)").cast("double")


def is_late(time: Column, received_at: Column) -> Column:
    """Return whether a report arrived more than a day after its event time."""
    return received_at > time + hour_interval(HOURS_PER_DAY)


def is_train(time: Column, test_year: int = TEST_YEAR) -> Column:
    """Return whether the timestamp precedes the test period. The predicate can be pushed down to Parquet scans."""
    return time < lit(f"{test_year:04d}-01-01").cast("timestamp_ntz")


def split_name(time: Column, test_year: int = TEST_YEAR) -> Column:
    """Return ``train`` for timestamps before the test period and ``test`` otherwise."""
    return when(is_train(time, test_year), "train").otherwise("test")
