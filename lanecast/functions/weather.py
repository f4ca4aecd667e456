"""Ranking and grouping of weather labels."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, isnan, lit, when

from lanecast.functions.text import lookup

# Weather categories, ordered from most to least disruptive to traffic.
KINDS_BY_SEVERITY = (
    "thunderstorm",
    "snow",
    "rain",
    "drizzle",
    "fog",
    "mist",
    "haze",
    "smoke",
    "squall",
    "clouds",
    "clear",
)

# Categories too rare for their own indicator feature, and the group they are merged into.
RARE_KINDS = ("smoke", "squall")
OTHER_KIND = "other"

# Name prefixes of the one-hot indicator features for categories and descriptions.
KIND_PREFIX = "wm_"
DESCRIPTION_PREFIX = "wd_"

# Rain cap in mm per hour for live data, where a cap cannot be fitted in advance.
PUBLISHED_RAIN_CAP = 43.78

ZERO_CELSIUS_IN_KELVIN = 273.15


def severity(kind: Column) -> Column:
    """Return a normalised category's rank in ``KINDS_BY_SEVERITY``. Unknown and null categories rank last."""
    return lookup(
        kind,
        {name: rank for rank, name in enumerate(KINDS_BY_SEVERITY)},
        len(KINDS_BY_SEVERITY),
    )


def group_rare_kinds(kind: Column) -> Column:
    """Map rare categories to ``other`` and leave the rest unchanged."""
    return when(kind.isin(*RARE_KINDS), OTHER_KIND).otherwise(kind)


def indicator_names(group: Column, description: Column) -> dict[str, Column]:
    """Return the names of a row's active one-hot features for its weather category and description."""
    return {
        "wm_feature": concat(lit(KIND_PREFIX), group),
        "wd_feature": concat(lit(DESCRIPTION_PREFIX), description),
    }


def nullify_invalid_temp(kelvin: Column) -> Column:
    """Return the temperature, or null for a sensor dropout (reported as 0 K, NaN or null)."""
    return when((kelvin != 0) & ~isnan(kelvin), kelvin)


def clip_upper(value: Column, cap: Column | float | None) -> Column:
    """Clip the value to an upper bound. Unlike ``least``, this preserves null values. A null cap has no effect."""
    return when(value > lit(cap), lit(cap)).otherwise(value)
