"""Cluster near-duplicate texts with MinHash LSH, without materialising the candidate pairs of any bucket.

1. Deduplicate exact copies into one item. Items that share no LSH bucket with another need no further comparison.
2. Shuffle every other item once, with its text, grouped by its anchor: the lowest item id that it shares a bucket
   with. Split large groups into blocks of bounded size, and replicate the group's most central item (its hub) to each
   block. One task clusters a block, and the hub connects the blocks. This resolves nearly everything in linear time.
3. A bucket is unresolved if its members span both multiple clusters and multiple blocks. Split these buckets into
   tiles, skipping the pairs within their largest cluster. Tiles compare signatures only, and emit the items that need
   a full comparison between two blocks. No candidate pair is capped or skipped unless it is known to be connected.
4. Run connected components on the resulting edges to merge the clusters.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from lanecast.llm.components import find_connected_components
from lanecast.llm.corpus import materialise
from lanecast.llm.minhash import MAX_BANDS, SIGNATURE_TYPE, Banding, MinHashConfig
from lanecast.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    HASH_MULTIPLIER,
    Batches,
    Words,
    map_in_arrow,
    map_texts,
)

MAX_BLOCK_ITEMS = 256

# When sizing blocks, a text counts as one extra item for every this many bytes.
_POSITION_BYTES = 8192


def cluster_similar_texts(
    texts: DataFrame, config: MinHashConfig, max_block_items: int = MAX_BLOCK_ITEMS
) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` and ``first_place``, the minimum ``place`` in the text's cluster.

    ``place`` can be any orderable type and need not be unique. ``first_place`` is null for a text with no exact or
    near duplicate. ``max_block_items`` limits the work per task and does not affect the result.
    """
    sketches = materialise(_compute_signatures(texts, config))
    items = materialise(
        sketches.where(col("signature").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("place").alias("place"),
            count("*").alias("copies"),
            first("signature").alias("signature"),
        )
        .withColumn("item", monotonically_increasing_id())
    )
    candidates = materialise(
        _join_texts(
            items.join(
                materialise(_collect_shared_buckets(items, config.banding)), "item"
            ),
            texts,
        )
    )
    labelled = materialise(_cluster_within_blocks(candidates, config, max_block_items))

    unresolved_buckets = materialise(
        _find_unresolved_buckets(labelled, max_block_items)
    )
    if not unresolved_buckets.isEmpty():
        edges = _find_cross_block_edges(
            labelled,
            _find_cross_block_candidates(labelled, unresolved_buckets, config),
            config,
        )
        roots = find_connected_components(materialise(edges)).withColumnRenamed(
            "node", "label"
        )
        labelled = labelled.join(roots, "label", "left").withColumn(
            "label", coalesce("root", "label")
        )

    clusters = labelled.groupBy("label").agg(
        F.min("place").alias("first_place"), count("*").alias("size")
    )
    near_duplicates = labelled.join(
        materialise(clusters.where(col("size") > 1)), "label"
    ).select("fingerprint", "first_place")
    first_occurrences = (
        near_duplicates.union(
            items.where(col("copies") > 1).select("fingerprint", "place")
        )
        .groupBy("fingerprint")
        .agg(F.min("first_place").alias("first_place"))
    )
    return sketches.join(materialise(first_occurrences), "fingerprint", "left").drop(
        "fingerprint", "signature"
    )


def _fingerprint() -> Column:
    return unhex(substring(sha2("text", 256), 1, 32))


def _compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def sketch_batch(batch: Sequence[bytes]) -> list:
        words = Words.split(batch, WHITESPACE_SPLIT_TABLE)
        shingles = words.shingles(config.shingle_words)
        is_duplicate = (
            pd.Series(
                shingles.hashes + shingles.owners.view(np.uint64) * HASH_MULTIPLIER
            )
            .duplicated()
            .to_numpy()
        )
        signatures = [
            signature.tobytes() for signature in config.banding.signatures(shingles)
        ]
        return [
            np.bincount(shingles.owners[~is_duplicate], minlength=len(batch)),
            pa.array(
                signatures, pa.binary(), mask=words.counts < max(config.min_words, 1)
            ),
        ]

    return map_texts(
        texts.withColumn("fingerprint", _fingerprint()),
        sketch_batch,
        "n_shingles long, signature binary",
    )


def _collect_shared_buckets(items: DataFrame, banding: Banding) -> DataFrame:
    """Return each item's shared ``buckets``, their lowest item id (``anchor``) and total size (``centrality``)."""
    band_bytes = banding.rows * SIGNATURE_TYPE.itemsize
    band = col("band")
    band_hash = xxhash64(substring("signature", band * band_bytes + 1, band_bytes))
    # The low bits of a bucket id encode its band index.
    members = items.select(
        "item", "signature", explode(lit(list(range(banding.bands)))).alias("band")
    ).select("item", (band_hash.bitwiseAND(-MAX_BANDS) + band).alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("item").alias("lowest"), count("*").alias("size")
    )
    return (
        members.join(materialise(bucket_stats.where(col("size") > 1)), "bucket")
        .groupBy("item")
        .agg(
            collect_list("bucket").alias("buckets"),
            F.min("lowest").alias("anchor"),
            F.sum("size").alias("centrality"),
        )
    )


def _join_texts(items: DataFrame, texts: DataFrame) -> DataFrame:
    # Salt the join key with ``place`` to avoid skew: a text's copies spread over all tasks and only one matches its item.
    salted_texts = texts.select(
        _fingerprint().alias("fingerprint"), xxhash64("place").alias("spread"), "text"
    )
    join_keys = ["fingerprint", "spread"]
    return (
        items.withColumn("spread", xxhash64("place"))
        .join(salted_texts, join_keys)
        .dropDuplicates(join_keys)
    )


def _partition_by_group(df: DataFrame, *keys: Column | str) -> DataFrame:
    return (
        df.withColumn("group", xxhash64(*keys))
        .repartition("group")
        .sortWithinPartitions("group")
    )


def _iter_group_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch the output of ``_partition_by_group`` on group boundaries, yielding each batch with its group slices."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = [0, *(np.flatnonzero(np.diff(rows["group"].to_numpy())) + 1).tolist()]
        if starts[-1]:
            yield rows[: starts[-1]], [slice(*bounds) for bounds in pairwise(starts)]
        pending = [rows[starts[-1] :]]
    for rows in pending:
        yield rows, [slice(0, len(rows))]


def _to_numpy_columns(batch: pa.RecordBatch, *column_names: str) -> list[np.ndarray]:
    """Return the signatures as a matrix, followed by the named columns as NumPy arrays."""
    signatures, *columns = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("signature", *column_names)
    )
    return [
        np.frombuffer(b"".join(signatures), SIGNATURE_TYPE).reshape(len(batch), -1),
        *columns,
    ]


def _cluster_within_blocks(
    candidates: DataFrame, config: MinHashConfig, max_block_items: int
) -> DataFrame:
    """Assign each candidate a ``block`` and a cluster ``label`` shared by the candidates found to be connected."""
    weighted_size = F.sum(1 + floor(octet_length("text") / _POSITION_BYTES))
    oversized_groups = (
        candidates.groupBy("anchor")
        .agg(
            least(ceil(weighted_size / max_block_items), count("*")).alias("n_parts"),
            F.max(struct("centrality", "item"))["item"].alias("hub"),
        )
        .where(col("n_parts") > 1)
    )
    primary_part = coalesce(pmod(xxhash64("fingerprint"), "n_parts"), lit(0))
    is_hub = col("item").eqNullSafe(col("hub"))
    parts = when(is_hub, sequence(lit(0), col("n_parts") - 1)).otherwise(
        array(primary_part)
    )
    block_assignments = (
        candidates.join(materialise(oversized_groups), "anchor", "left")
        .withColumn("part", explode(parts))
        .select(
            *("item", "fingerprint", "place", "signature", "buckets"),
            col("text").cast("binary"),
            xxhash64("anchor", "part").alias("block"),
            is_hub.alias("is_hub"),
            (col("part") == primary_part).alias("is_home"),
        )
    )

    def cluster_blocks(batches: Batches) -> Batches:
        for batch, blocks in _iter_group_batches(batches):
            signatures, texts, items, is_hub = _to_numpy_columns(
                batch, "text", "item", "is_hub"
            )
            labels = np.empty_like(items)
            for block in blocks:
                merged = config.merge(signatures[block], texts[block], items[block])
                for hub in np.flatnonzero(is_hub[block]):
                    merged[merged == merged[hub]] = items[block][hub]
                labels[block] = merged
            yield batch.append_column("label", pa.array(labels)).filter(
                batch["is_home"]
            )

    partitioned = _partition_by_group(block_assignments, "block")
    return map_in_arrow(
        partitioned, cluster_blocks, partitioned.withColumn("label", col("item")).schema
    )


def _find_unresolved_buckets(labelled: DataFrame, max_block_items: int) -> DataFrame:
    """Return each unresolved bucket's largest cluster (``main``) and the part counts for it and the other members."""
    largest_cluster = F.max(struct("size", "label"))
    return (
        labelled.select("label", "block", explode("buckets").alias("bucket"))
        .groupBy("bucket", "label")
        .agg(
            count("*").alias("size"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            largest_cluster["label"].alias("main"),
            ceil(largest_cluster["size"] / max_block_items).alias("main_parts"),
            ceil((F.sum("size") - largest_cluster["size"]) / max_block_items).alias(
                "other_parts"
            ),
            (F.min("low") != F.max("high")).alias("spans_blocks"),
        )
        .where(col("spans_blocks") & (col("other_parts") > 0))
    )


def _find_cross_block_candidates(
    labelled: DataFrame, unresolved_buckets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """For each block pair (``low``, ``high``), return every ``item`` with a likely match across blocks and clusters."""
    # The main cluster's parts are numbered last and are only compared with the other parts, never with each other.
    other_parts = col("other_parts")
    is_main = col("label") == col("main")
    item_hash = xxhash64("item")
    part = when(is_main, other_parts + pmod(item_hash, "main_parts")).otherwise(
        pmod(item_hash, other_parts)
    )
    partners = sequence(
        lit(0), other_parts + when(is_main, 0).otherwise(col("main_parts")) - 1
    )
    tiles = (
        labelled.select("item", "label", "block", explode("buckets").alias("bucket"))
        .join(unresolved_buckets, "bucket")
        .join(labelled.select("item", "signature"), "item")
        .withColumn("partner", explode(partners))
        .select(
            "bucket",
            "item",
            "label",
            "block",
            "signature",
            part.alias("part"),
            "partner",
        )
    )
    output_columns = ["low", "high", "items"]

    def find_tile_candidates(batches: Batches) -> Batches:
        for batch, slices in _iter_group_batches(batches):
            columns = _to_numpy_columns(
                batch, "bucket", "item", "label", "block", "part", "partner"
            )
            candidates = []
            for tile in slices:
                signatures, buckets, items, labels, blocks, parts, partners = (
                    column[tile] for column in columns
                )
                pair_mask = (
                    (labels[:, None] != labels)
                    & (blocks[:, None] != blocks)
                    & (parts[:, None] == partners)
                )
                pairs = config.promising(
                    signatures, pair_mask, first_band=buckets[0] % MAX_BANDS
                )
                endpoints = np.column_stack(
                    [
                        np.sort(blocks[pairs], axis=1).repeat(2, axis=0),
                        items[pairs.ravel()],
                    ]
                )
                candidates.append(
                    pd.DataFrame(endpoints).drop_duplicates().to_numpy()
                    if len(pairs) > len(items)
                    else endpoints
                )
            table = pa.table(list(np.concatenate(candidates).T), names=output_columns)
            items_by_block_pair = table.group_by(
                output_columns[:2], use_threads=False
            ).aggregate([("items", "distinct")])
            yield from items_by_block_pair.rename_columns(output_columns).to_batches()

    partitioned = _partition_by_group(
        tiles, "bucket", least("part", "partner"), greatest("part", "partner")
    )
    return (
        map_in_arrow(
            partitioned, find_tile_candidates, "low long, high long, items array<long>"
        )
        .groupBy("low", "high")
        .agg(explode(array_distinct(flatten(collect_list("items")))).alias("item"))
    )


def _find_cross_block_edges(
    labelled: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return just enough label edges (``one``, ``other``) to connect the clusters of matching candidates."""

    def compute_edges(batches: Batches) -> Batches:
        for batch, slices in _iter_group_batches(batches):
            signatures, texts, labels = _to_numpy_columns(batch, "text", "label")
            merged = np.concatenate(
                [
                    config.merge(signatures[group], texts[group], labels[group])
                    for group in slices
                ]
            )
            edges = np.unique(
                [labels[merged != labels], merged[merged != labels]], axis=1
            )
            yield pa.record_batch(list(edges), names=["one", "other"])

    candidate_texts = candidates.join(
        labelled.select("item", "label", "signature", "text"), "item"
    )
    return map_in_arrow(
        _partition_by_group(candidate_texts, "low", "high"),
        compute_edges,
        "one long, other long",
    )
