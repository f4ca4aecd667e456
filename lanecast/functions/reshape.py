"""Helpers for unpivoting columns into rows."""

from collections.abc import Callable, Iterable, Mapping
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct, transform

T = TypeVar("T")


def explode_items(
    label_col: str,
    items: Iterable[T],
    build_columns: Callable[[T], Mapping[str, Column]],
) -> Column:
    """Return a generator expression that emits one row per item: the item in ``label_col``, then its columns.

    The columns may be aggregates, so a report with one row per feature or model needs only one pass over the data.
    """
    structs = (
        struct(
            lit(item).alias(label_col),
            *(column.alias(name) for name, column in build_columns(item).items())
        )
        for item in items
    )
    return inline(array(*structs))


def without_wholestage_codegen(value: Column) -> Column:
    """Wrap the value in an identity lambda to exclude the enclosing ``select`` from whole-stage code generation.

    Many long expressions would make the generated method too large for the JVM to compile. Outside whole-stage
    code generation, Spark splits their code into smaller methods.
    """
    return transform(array(value), lambda x: x)[0]
