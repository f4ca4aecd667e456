"""Pack documents into training sequences of several allowed lengths.

Best-fit decreasing bin packing runs over the open sequences of all lengths together. A piece that fits in none opens a
new sequence of the length with the lowest cost per expected token. Finally, each sequence is shrunk to the cheapest
length that holds its contents. Pieces are hash-partitioned into shards of a fixed target size, so every shard has the
corpus's length distribution and can be packed independently.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from itertools import accumulate
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from lanecast.errors import JobError
from lanecast.llm.corpus import DOCUMENTS, materialise
from lanecast.llm.tokens import count_tokens
from lanecast.models.shipping import ship_package

# Training cost per sequence, in tokens: a fixed overhead, the sequence length, and a quadratic attention term.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32_768
    for length in (512, 1024, 2048, 4096, 8192)
}
PIECES_PER_SHARD = 5_000

_PIECE_COLUMNS = ["doc_id", "token_start", "n_tokens"]
_PLACEMENT_COLUMNS = ["sequence", "capacity", "offset"]


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Return (sequence, capacity, offset) for each piece. ``sizes`` must be positive and in descending order."""
    suffix_sums = [*accumulate(reversed(sizes), initial=0)][::-1]
    loads: list[int] = []
    open_bins: list[tuple[int, int]] = []
    placements, total_free = [], 0

    def estimate_load(length: int, index: int) -> float:
        """Estimate a new sequence's load: pieces of this size, plus the gap's share of the remaining smaller pieces."""
        gap = length % sizes[index]
        filler_tokens = suffix_sums[bisect_left(sizes, -gap, key=neg)]
        return min(
            length - gap + gap * min(filler_tokens / max(total_free + gap, 1), 1),
            suffix_sums[index],
        )

    for index, size in enumerate(sizes):
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            space, sequence = open_bins.pop(best_fit_index)
        else:
            _, space = min(
                (costs[length] / estimate_load(length, index), length)
                for length in costs
                if length >= size
            )
            sequence, total_free = len(loads), total_free + space
            loads.append(0)
        placements.append((sequence, loads[sequence]))
        loads[sequence] += size
        total_free -= size
        if space > size:
            insort(open_bins, (space - size, sequence))
    capacities = [
        min((cost, length) for length, cost in costs.items() if length >= load)[1]
        for load in loads
    ]
    return [(sequence, capacities[sequence], offset) for sequence, offset in placements]


def pack_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack ``lengths`` (``doc_id``, ``n_tokens``) into sequences. ``costs`` maps each allowed length to its cost.

    Returns one row per piece: ``n_tokens`` tokens of ``doc_id``, starting at ``token_start``, are placed at ``offset``
    in sequence ``sequence_id`` of length ``capacity``. Only documents longer than the maximum length are split.

    A null, zero or negative count gives one row with zero tokens and a null sequence. Ties in size are broken by id.
    Null ids and duplicate rows are packed like any other row, other columns are ignored, and empty input gives empty
    output. If there are no duplicate rows, the result doesn't depend on the input partitioning.
    """
    if not costs or min(costs) < 1:
        raise JobError(
            "packing needs at least one sequence length, and all must be positive"
        )
    pieces = materialise(
        _split_into_pieces(lengths, max(costs)).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    non_empty = pieces.filter(col("n_tokens") > 0)
    n_shards = max(math.ceil(non_empty.count() / shard_pieces), 1)

    # Identical pieces would all hash to one shard, so partition them by row id instead to avoid skew.
    duplicates = materialise(
        non_empty.groupBy("identity").count().filter(col("count") > 1)
    )
    shard_key = when(col("count").isNull(), col("identity")).otherwise(xxhash64("row"))
    sharded = non_empty.join(duplicates, "identity", "left").select(
        *_PIECE_COLUMNS, pmod(shard_key, n_shards).alias("shard")
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("token_start", "ascending"),
            ]
        )
        placements = np.array(
            best_fit_decreasing(shard["n_tokens"].to_pylist(), costs), np.int64
        )
        return pa.table(
            [*shard.columns, *placements.T],
            names=[*shard.column_names, *_PLACEMENT_COLUMNS],
        )

    ship_package(lengths.sparkSession)
    schema = sharded.withColumns(
        dict.fromkeys(_PLACEMENT_COLUMNS, lit(None).cast("long"))
    ).schema
    sequence_id = (col("sequence") * n_shards + col("shard")).alias("sequence_id")
    return (
        sharded.groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .select(*_PIECE_COLUMNS, sequence_id, "capacity", "offset")
        .unionByName(
            pieces.filter(col("n_tokens") == 0).select(*_PIECE_COLUMNS),
            allowMissingColumns=True,
        )
    )


def _split_into_pieces(lengths: DataFrame, max_length: int) -> DataFrame:
    total = greatest(col("n_tokens").cast("long"), lit(0))
    starts = F.sequence(
        lit(0).cast("long"), greatest(total - 1, lit(0)), lit(max_length).cast("long")
    )
    size = least(col("total") - col("token_start"), lit(max_length))
    return (
        lengths.select(
            "doc_id", total.alias("total"), explode(starts).alias("token_start")
        )
        .select("doc_id", "token_start", size.alias("n_tokens"))
        .withColumn("identity", xxhash64(*_PIECE_COLUMNS))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document's tokens in training sequences of 512 to 8,192 tokens."""
    return pack_sequences(count_tokens(DOCUMENTS.read(spark, data_dir)))
