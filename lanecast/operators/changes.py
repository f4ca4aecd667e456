"""Change detection between incoming and stored rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when


def change_type(current: Column, previous: Column) -> Column:
    """Return ``insert`` if the previous struct is null, ``update`` if it differs (null-safe), and null otherwise."""
    return when(previous.isNull(), "insert").when(
        ~current.eqNullSafe(previous), "update"
    )


def detect_changed_rows(
    new_df: DataFrame, old: DataFrame | str, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``new_df`` that are inserts or updates relative to ``old``, tagged with ``change_type``.

    Only the columns of ``new_df`` are compared, using null-safe equality. If ``new_df`` already has a struct column
    of the old values, pass that column's name as ``old`` to skip the join.
    """
    prev_col = old if isinstance(old, str) else "_previous"
    values = struct(*(name for name in new_df.columns if name not in (*keys, prev_col)))
    df = (
        new_df
        if isinstance(old, str)
        else new_df.join(old.select(*keys, values.alias(prev_col)), list(keys), "left")
    )
    return df.filter(~values.eqNullSafe(col(prev_col))).select(
        *new_df.columns, change_type(values, col(prev_col)).alias("change_type")
    )
