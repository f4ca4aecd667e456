"""Column specification for time series tables."""

from typing import NamedTuple


class SeriesSpec(NamedTuple):
    """Names of the series key, timestamp and value columns.

    Key and time are never null, and together they uniquely identify a row.
    """

    key: str
    time: str
    value: str
