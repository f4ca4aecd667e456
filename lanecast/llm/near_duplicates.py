"""Near-duplicate document detection: MinHash LSH candidates, sequential Bayesian pruning, and exact verification."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from lanecast.llm.corpus import DOCUMENTS, broadcast_if_small, materialise
from lanecast.llm.minhash import Banding, MinHashConfig, SequentialTest
from lanecast.llm.similarity import cluster_similar_texts

MAX_HASHES = 384


def build_minhash_config(
    shingle_words: int = 5, threshold_percent: int = 80, miss_probability: float = 1e-5
) -> MinHashConfig:
    """Build a config in which banding and pruning each miss a pair at the threshold with at most ``miss_probability``.

    Pairs above the threshold are missed far less often, and there are no false positives.
    """
    banding = Banding.tuned(threshold_percent / 100, miss_probability, MAX_HASHES)
    return MinHashConfig(
        shingle_words, threshold_percent, banding, SequentialTest(miss_probability)
    )


def _place(docs: DataFrame) -> Column:
    """Build a sort key that orders documents by id, nulls last, and distinguishes different texts with the same id."""
    doc_id = docs["doc_id"]
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def _cluster_documents(docs: DataFrame, config: MinHashConfig | None) -> DataFrame:
    return cluster_similar_texts(
        docs.select(_place(docs).alias("place"), "text"),
        config or build_minhash_config(),
    )


def group_near_duplicates(
    docs: DataFrame, config: MinHashConfig | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. A text shorter than the
    shingle size counts as a single shingle.

    Null texts and texts without words have no shingles and never match. Duplicate rows each produce an output row,
    different texts with the same id are separate documents, and ``component_id`` is null only if all ids in the
    component are null. Other columns are ignored, and empty input gives empty output.
    """
    component_id = coalesce("first_place", "place")["doc_id"]
    is_kept = component_id.eqNullSafe(col("place.doc_id"))
    return _cluster_documents(docs, config).select(
        "place.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig | None = None
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_near_duplicates`` component, with all its columns unchanged.

    Among rows with the same id and text, an arbitrary one is kept. Null texts and texts without words are all kept.
    """
    is_first = col("place") == col("first_place")
    clustered = _cluster_documents(docs, config).filter(col("first_place").isNotNull())
    duplicate_keys = broadcast_if_small(
        clustered.groupBy("place", is_first.alias("is_first"))
        .count()
        .filter(~col("is_first") | (col("count") > 1))
    )
    keyed_docs = docs.select(struct("*").alias("document"), _place(docs).alias("place"))
    deduped = keyed_docs.join(duplicate_keys, "place", "left_anti")
    tied_first_keys = materialise(duplicate_keys.filter("is_first"))
    if not tied_first_keys.isEmpty():
        deduped = deduped.unionByName(
            keyed_docs.join(tied_first_keys, "place", "left_semi").dropDuplicates(
                ["place"]
            )
        )
    return deduped.select("document.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 80 percent Jaccard similarity of word bigrams, and flag the one kept from each group."""
    return group_near_duplicates(
        DOCUMENTS.read(spark, data_dir), build_minhash_config(shingle_words=2)
    )
