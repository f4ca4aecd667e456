"""Missing-value markers and label normalisation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    lower,
    map_from_arrays,
    nanvl,
    nullif,
    try_element_at,
    when,
)

# Sentinel strings that stations report for missing values.
NULL_MARKERS = ("", "None", "NA")

# Characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def text_or_null(text: Column, markers: tuple[str, ...] = NULL_MARKERS) -> Column:
    """Replace text that exactly matches one of the markers with null."""
    return when(~text.isin(*markers), text)


def number_or_null(number: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every other value."""
    return nanvl(number, lit(None).cast("double"))


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def normalise_label(raw_label: Column) -> Column:
    """Trim and lowercase a label. Null markers and blank strings become null."""
    return nullif(lower(strip_whitespace(text_or_null(raw_label))), lit(""))


def lookup(key: Column, mapping: Mapping[str, object], default: object) -> Column:
    """Look up the key in the mapping, returning the default for null or unknown keys."""
    if not mapping:
        return lit(default)
    map_col = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(map_col, key), lit(default))


def column_named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are taken literally."""
    return col("`" + name.replace("`", "``") + "`")
