"""Feature vector assembly for tree models. Indicator columns are mostly zero, so vectors are stored sparse."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    sequence,
    size,
    struct,
    transform,
    unwrap_udt,
    xxhash64,
)

from lanecast.errors import EmptyTrainingSetError
from lanecast.functions.text import column_named
from lanecast.session import checkpoint_dataframe

# Training makes hundreds of passes over the data, so a partition should be large enough to amortise task overhead and
# small enough to fit in memory. Both limits are measured in rows times features.
MIN_PARTITION_VALUES = 500_000
MAX_PARTITION_VALUES = 50_000_000


def dense_vector(features: Sequence[str]) -> Column:
    """Return the features as a dense MLlib vector, in the given order and at single precision.

    Casting through ``transform`` keeps this long expression out of whole-stage codegen, where the generated method
    would be too large for the JVM to compile.
    """
    return array_to_vector(
        transform(
            array(*map(column_named, features)), lambda value: value.cast("float")
        )
    )


def with_vectors(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``dense_vector`` as column ``features``, converted to sparse where that is smaller."""
    dense = dense_vector(features).alias(
        "_dense", metadata={"ml_attr": {"num_attrs": len(features)}}
    )
    return (
        VectorAssembler(inputCols=["_dense"], outputCol="features")
        .transform(df.select("*", dense))
        .drop("_dense")
    )


def vectors_to_structs(df: DataFrame) -> DataFrame:
    """Replace the ``features`` vector with an Arrow-compatible struct ``x`` of its size, indices and values."""
    vector = unwrap_udt("features")
    vector_struct = struct(
        coalesce(vector["size"], size(vector["values"])).alias("size"),
        coalesce(vector["indices"], sequence(lit(0), size(vector["values"]) - 1)).alias(
            "indices"
        ),
        vector["values"].cast("array<float>").alias("values"),
    )
    return df.withColumn("x", vector_struct).drop("features")


def to_labelled_points(
    df: DataFrame, features: Sequence[str], target: str, *keys: str
) -> DataFrame:
    """Select the keys, a ``row_hash`` for reproducible sampling, ``features``, and the target as ``label``."""
    other_cols = sorted(set(df.columns) - set(features))
    row_hash = xxhash64(unwrap_udt("features"), *other_cols).alias("row_hash")
    return with_vectors(df, features).select(
        *keys, row_hash, "features", col(target).cast("double").alias("label")
    )


@dataclass(frozen=True)
class TrainingPoints:
    """The output of ``to_labelled_points``, partitioned and checkpointed once for reuse across tree models."""

    rows: DataFrame
    features: list[str]
    n_rows: int
    mean_label: float

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], target: str
    ) -> "TrainingPoints":
        """Build the training set with cluster-independent partitioning and order, which seeded sampling relies on."""
        n_rows, mean_label = df.agg(count("*"), avg(target)).first()
        if n_rows == 0:
            raise EmptyTrainingSetError("no complete rows to train on")
        n_values = n_rows * len(features)
        n_partitions = math.ceil(
            max(
                2,
                math.sqrt(n_values / MIN_PARTITION_VALUES),
                n_values / MAX_PARTITION_VALUES,
            )
        )
        points_df = to_labelled_points(df, features, target).repartition(
            n_partitions, "row_hash"
        )
        return cls(
            checkpoint_dataframe(points_df.sortWithinPartitions("row_hash")),
            list(features),
            n_rows,
            mean_label,
        )
