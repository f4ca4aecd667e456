"""Benchmark contamination detection using a set similarity join with prefix filtering.

Each window of a benchmark item is represented as a set of positional shingles. A document span that contains all but
k of them must contain at least one of any k + 1, so the join only uses each window's k + 1 shingles with the lowest
corpus frequency. The shingle's positions in the window and in the document determine how the two align. Candidates
that would extend past either end of the document are dropped, and the rest are verified word by word.

The benchmark remains a distributed table and can be of any size. Only a fixed-size bitmap is broadcast, which filters
out nearly all non-matching shingles before the join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    when,
)

from lanecast.errors import JobError
from lanecast.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    document_key,
    broadcast_if_small,
    materialise,
)
from lanecast.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    Batches,
    Words,
    iter_text_chunks,
    map_in_arrow,
    map_texts,
)

_BITMAP_BITS = 26
_CANDIDATES_TYPE = pa.list_(
    pa.struct({"shingle": pa.int64(), "place": pa.int64(), "context": pa.binary()})
)


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a document span to a benchmark window.

    A span matches if it has the window's length and contains at least ``containment_percent`` percent of the window's
    shingles at the same positions, so 100 requires an exact match. An item shorter than a window is treated as one
    window, and a window shorter than a shingle as one shingle.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment_percent: int = 100

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words
            and 0 < self.containment_percent <= 100
        ):
            raise JobError(f"{self} describes no overlap")

    def spare_shingles(self, n_shingles: Column) -> Column:
        """Return the maximum number of a window's shingles that may be missing from a match."""
        return floor(n_shingles * (100 - self.containment_percent) / 100).cast("int")


class _BitmapFilter:
    """An 8 MB single-hash Bloom filter over shingles, with no false negatives and few false positives."""

    def __init__(self, shingles: DataFrame):
        self.widths = [
            row.width for row in shingles.select("width").distinct().collect()
        ]
        cells = (
            shingles.select(
                shiftrightunsigned("shingle", 64 - _BITMAP_BITS).alias("bit")
            )
            .groupBy(shiftright("bit", 6).alias("cell"))
            .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(1 << (_BITMAP_BITS - 6), np.int64)
        bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        self._bitmap = shingles.sparkSession.sparkContext.broadcast(bitmap)

    def passing(self, words: Words) -> np.ndarray:
        """Return a (text index, position, hash) row for each shingle that passes the filter."""
        candidates = [np.empty((0, 3), np.int64)]
        for width in self.widths:
            shingles = words.shingles(width)
            bits = (shingles.hashes >> np.uint64(64 - _BITMAP_BITS)).view(np.int64)
            hit_indices = np.flatnonzero(
                self._bitmap.value[bits >> 6] >> (bits & 63) & 1
            )
            text_indices = shingles.owners[hit_indices]
            hashes = shingles.hashes[hit_indices].view(np.int64)
            candidates.append(
                np.column_stack(
                    [text_indices, hit_indices - shingles.bounds[text_indices], hashes]
                )
            )
        return np.concatenate(candidates)


def _build_benchmark_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return one row per item and sliding ``window`` of space-separated words, with its ``shingles`` and ``width``."""
    window_type = pa.list_(
        pa.struct(
            {
                "window": pa.binary(),
                "width": pa.int32(),
                "shingles": pa.list_(pa.int64()),
            }
        )
    )

    def extract_windows(texts: Sequence[bytes]) -> list[pa.Array]:
        words = Words.split(texts, PUNCTUATION_SPLIT_TABLE)
        shingles_by_width = {
            width: words.shingles(width)
            for width in range(1, overlap.shingle_words + 1)
        }
        windows = [[] for _ in texts]
        for item_idx, n_words in enumerate(words.counts.tolist()):
            size, width = min(n_words, overlap.window_words), min(
                n_words, overlap.shingle_words
            )
            for start in range(n_words - size + 1 if n_words else 0):
                first_idx = shingles_by_width[width].bounds[item_idx] + start
                shingles = (
                    shingles_by_width[width]
                    .hashes[first_idx : first_idx + size - width + 1]
                    .view(np.int64)
                )
                windows[item_idx].append(
                    (
                        b" ".join(words.of_text(item_idx, start, start + size)),
                        width,
                        shingles,
                    )
                )
        return [pa.array(windows, window_type)]

    added_schema = (
        "windows array<struct<window: binary, width: int, shingles: array<long>>>"
    )
    return map_texts(
        benchmark.select("item_id", "text"), extract_windows, added_schema
    ).select("item_id", inline("windows"))


def _build_prefix_index(
    windows: DataFrame, docs: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return each distinct window's prefix shingles and their ``offset``. Any match must contain at least one."""
    window_shingles = windows.select(
        "window", "width", posexplode("shingles").alias("offset", "shingle")
    )
    bitmap_filter = _BitmapFilter(window_shingles)

    def count_shingles(batches: Batches) -> Batches:
        for _, texts in iter_text_chunks(batches):
            hashes = bitmap_filter.passing(Words.split(texts, PUNCTUATION_SPLIT_TABLE))[
                :, 2
            ]
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), names=["shingle", "n"]
            )

    partial_counts = map_in_arrow(
        docs.select("text"), count_shingles, "shingle long, n long"
    )
    frequencies = materialise(
        partial_counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))
    )
    sorted_by_frequency = sort_array(
        collect_set(struct("frequency", "shingle", "offset"))
    )
    prefix = F.slice("ranked", 1, overlap.spare_shingles(F.size("ranked")) + 1)
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .groupBy("window", "width")
        .agg(sorted_by_frequency.alias("ranked"))
        .select("window", "width", inline(prefix))
        # Shingles absent from the corpus have a null frequency and sort first. They cannot match, so skip them.
        .filter(col("frequency").isNotNull())
        .drop("frequency")
    )


def _find_candidate_shingles(
    docs: DataFrame, prefixes: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return each document's ``n_words`` and its candidate prefix shingles, each with its surrounding words."""
    bitmap_filter = _BitmapFilter(prefixes)
    context_radius = overlap.window_words - 1

    def find_candidates(texts: Sequence[bytes]) -> list:
        words = Words.split(texts, PUNCTUATION_SPLIT_TABLE)
        candidates = [[] for _ in texts]
        for text_idx, position, shingle in bitmap_filter.passing(words).tolist():
            context = words.of_text(
                text_idx,
                max(position - context_radius, 0),
                position + context_radius + 1,
            )
            candidates[text_idx].append((shingle, position, b" ".join(context)))
        return [words.counts, pa.array(candidates, _CANDIDATES_TYPE)]

    added_schema = "n_words long, candidates array<struct<shingle: long, place: long, context: binary>>"
    return map_texts(
        docs.select(document_key(docs).alias("key"), "text"),
        find_candidates,
        added_schema,
    )


def _verify_candidates(
    candidates: DataFrame, prefixes: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return the verified matches: document ``key``, ``window``, ``start`` word position and ``size`` in words."""
    start = col("start")
    size = col("size")
    width = col("width")
    start_in_context = (
        least("place", lit(overlap.window_words - 1)) - col("offset")
    ).cast("int")
    n_shingles = size - width + 1
    mismatches = F.filter(
        sequence(lit(1), n_shingles),
        lambda pos: F.slice("expected", pos, width)
        != F.slice("around", start_in_context + pos, width),
    )
    in_bounds = (start >= 0) & (start + size <= col("n_words"))
    return (
        candidates.select("key", "n_words", inline("candidates"))
        .join(prefixes, "shingle")
        .withColumn("expected", split(col("window").cast("string"), " "))
        .withColumn("around", split(col("context").cast("string"), " "))
        .withColumns(
            {"start": col("place") - col("offset"), "size": F.size("expected")}
        )
        .filter(
            when(in_bounds, F.size(mismatches) <= overlap.spare_shingles(n_shingles))
        )
        .select("key", "window", "start", "size")
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    windows = materialise(_build_benchmark_windows(benchmark, overlap))
    prefixes = materialise(_build_prefix_index(windows, docs, overlap))
    candidates = materialise(_find_candidate_shingles(docs, prefixes, overlap))
    return windows, candidates, _verify_candidates(candidates, prefixes, overlap)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and the matching benchmark ``item_ids`` for each row of ``docs``.

    Words are split on non-alphanumeric ASCII characters, and ASCII letters are compared case-insensitively.
    ``hit_words`` holds the zero-based positions of the words covered by any match of a window from ``benchmark``
    (``item_id``, ``text``).

    Null and empty texts in either input have no words. ``item_ids`` is deduplicated, even if an item matches several
    times or is repeated in the benchmark. An item with a null id contributes to ``hit_words`` but is not listed.
    Documents with null ids and duplicate rows are processed normally, and other columns are ignored. An empty
    benchmark produces no matches, and empty ``docs`` produces no rows.
    """
    windows, candidates, matches = _find_benchmark_matches(docs, benchmark, overlap)
    matches = materialise(matches)
    word_positions = explode(sequence("start", col("start") + col("size") - 1)).alias(
        "word"
    )
    match_details = matches.select("key", word_positions).unionByName(
        matches.select("key", "window")
        .distinct()
        .join(windows, "window")
        .select("key", "item_id"),
        allowMissingColumns=True,
    )
    array_cols = {"hit_words": "word", "item_ids": "item_id"}
    hits = match_details.groupBy("key").agg(
        *(
            sort_array(collect_set(source)).alias(name)
            for name, source in array_cols.items()
        )
    )
    return candidates.join(materialise(hits), "key", "left").select(
        "key.doc_id",
        "n_words",
        *(coalesce(name, array()).alias(name) for name in array_cols),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows with a benchmark match, as defined by ``find_contamination``. All columns are preserved."""
    *_, matches = _find_benchmark_matches(docs, benchmark, overlap)
    contaminated_keys = broadcast_if_small(matches.select("key").distinct())
    return docs.join(
        contaminated_keys, document_key(docs) == contaminated_keys["key"], "left_anti"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match ten-word benchmark passages, and from which items."""
    contamination = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


# DuckDB reference query that computes the same result by joining every window to every span of every document.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0),
stretches AS (
    SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest([words[skip + 1 : skip + size] FOR skip IN range(len(words) - size + 1)]) AS stretch
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 10)
),
hits AS (
    SELECT doc.id, CAST(item.id AS VARCHAR) AS item_id, unnest(range(doc.start, doc.start + doc.size)) AS word
    FROM stretches doc JOIN stretches item USING (stretch)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
"""
