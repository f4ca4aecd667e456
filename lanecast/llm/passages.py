"""Deduplicate passages across the corpus, keeping the first occurrence of each.

Texts are split into paragraphs at line breaks and bucketed by MinHash LSH, tuned for high recall. Candidates are
verified by exact Jaccard similarity and clustered into connected components. Only the first of each component is kept.

Paragraph matching misses a passage pasted into the middle of a paragraph, so MinHash is also applied over a sliding
window (winnowing): the minimum hash in each window selects an excerpt of ``min_words`` words. Every passage of
``passage_words`` words contains a full window, so all its copies select the same excerpt regardless of position. The
words around the outermost excerpts are then compared with those at the first occurrence to find the passage boundaries.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from lanecast.errors import JobError
from lanecast.llm.corpus import DOCUMENTS, document_key, materialise
from lanecast.llm.minhash import Banding, MinHashConfig
from lanecast.llm.similarity import cluster_similar_texts
from lanecast.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    Batches,
    Words,
    sizes_to_offsets,
    iter_text_chunks,
    map_in_arrow,
)

_WORD_WITH_SPACE = re.compile(r"\S+\s*", re.ASCII)
_CONTEXT_WORDS_TYPE = pa.list_(
    pa.struct(
        {
            "at": pa.int64(),
            "before": pa.list_(pa.binary()),
            "after": pa.list_(pa.binary()),
        }
    )
)
_REMOVAL_COLUMNS = {
    "text": pa.string(),
    "n_repeated_words": pa.int64(),
    "n_removed_words": pa.int64(),
    "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
}


@dataclass(frozen=True)
class PassageDedupConfig:
    """Passage deduplication settings. Repeats under ``min_words`` are ignored, to preserve headings and stock phrases.

    Repeats confined to a single document, such as a refrain, count only if ``within_documents`` is set.
    """

    min_words: int = 32
    passage_words: int = 50
    shingle_words: int = 5
    threshold_percent: int = 80
    miss_probability: float = 1e-3
    max_hashes: int = 64
    within_documents: bool = False

    def __post_init__(self):
        if not 2 <= self.min_words <= self.passage_words:
            raise JobError(
                "min_words must be at least 2, and no more than passage_words"
            )

    @property
    def likeness(self) -> MinHashConfig:
        """The MinHash config for paragraphs, which misses a pair at the threshold with at most ``miss_probability``."""
        banding = Banding.tuned(
            self.threshold_percent / 100, self.miss_probability, self.max_hashes
        )
        return MinHashConfig(
            self.shingle_words,
            self.threshold_percent,
            banding,
            min_words=self.min_words,
        )


def _find_repeated_paragraphs(
    texts: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    paragraphs = (
        texts.select("key", posexplode(split("text", "\n")).alias("at", "text"))
        .filter(octet_length("text") >= 2 * config.min_words - 1)
        .select(struct("key", "at").alias("place"), "text")
    )
    return cluster_similar_texts(paragraphs, config.likeness).filter(
        col("first_place").isNotNull()
    )


def _select_excerpts(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Select excerpts by winnowing, returning each one's word offset ``at`` and its ``head`` and ``tail`` hashes."""
    half_words = (config.min_words + 1) // 2
    tail_offset = config.min_words - half_words
    window_size = config.passage_words - config.min_words + 1

    def winnow_batches(batches: Batches) -> Batches:
        for keys, batch in iter_text_chunks(batches):
            shingles = Words.split(batch, WHITESPACE_SPLIT_TABLE).shingles(half_words)
            n_remaining = shingles.bounds[shingles.owners + 1] - np.arange(
                len(shingles.hashes)
            )
            starts = np.flatnonzero(n_remaining >= window_size + tail_offset)
            if not len(starts):
                continue
            selected = (
                starts
                + sliding_window_view(shingles.hashes, window_size).argmin(axis=1)[
                    starts
                ]
            )
            selected = selected[np.diff(selected, prepend=-1) > 0]
            text_indices = shingles.owners[selected]
            hashes = shingles.hashes.view(np.int64)
            columns = [
                keys["key"].take(text_indices),
                selected - shingles.bounds[text_indices],
                hashes[selected],
                hashes[selected + tail_offset],
            ]
            yield pa.record_batch(columns, names=["key", "at", "head", "tail"])

    key_type = texts.schema["key"].dataType.simpleString()
    return map_in_arrow(
        texts, winnow_batches, f"key {key_type}, at long, head long, tail long"
    )


def _find_repeated_excerpts(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    excerpts = materialise(_select_excerpts(texts, config))
    duplicate_heads = materialise(
        excerpts.groupBy("head").count().filter(col("count") > 1)
    )
    candidates = materialise(
        excerpts.join(duplicate_heads, "head", "left_semi")
    ).withColumn("place", struct("key", "at"))
    groups = candidates.groupBy("head", "tail").agg(
        F.min("place").alias("first_place"), count("*").alias("size")
    )
    duplicates = candidates.join(
        materialise(groups.filter(col("size") > 1)), ["head", "tail"]
    )
    return (
        duplicates.filter(col("place") != col("first_place"))
        .select("place", "first_place")
        .distinct()
    )


def _extract_context_words(
    texts: DataFrame, positions: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Return the words ``before`` and ``after`` the excerpt at each ``place``, within window range, nearest first."""
    context_size = config.passage_words - config.min_words

    def extract_contexts(batches: Batches) -> Batches:
        for rows, batch in iter_text_chunks(batches):
            words = Words.split(batch, WHITESPACE_SPLIT_TABLE)
            contexts = [[] for _ in batch]
            for text_index, starts in enumerate(rows["starts"].to_pylist()):
                for start in starts:
                    n_before = min(start, context_size)
                    span = words.of_text(
                        text_index, start - n_before, start + config.passage_words
                    )
                    contexts[text_index].append(
                        (
                            start,
                            span[:n_before][::-1],
                            span[n_before + config.min_words :],
                        )
                    )
            yield pa.record_batch(
                [rows["key"], pa.array(contexts, _CONTEXT_WORDS_TYPE)],
                names=["key", "flanks"],
            )

    texts_with_starts = texts.join(
        materialise(positions.groupBy("key").agg(collect_set("at").alias("starts"))),
        "key",
    )
    context_ddl = (
        "flanks array<struct<at: long, before: array<binary>, after: array<binary>>>"
    )
    contexts = map_in_arrow(
        texts_with_starts,
        extract_contexts,
        f"{texts_with_starts.select('key').schema.toDDL()}, {context_ddl}",
    )
    return contexts.select("key", inline("flanks")).select(
        struct("key", "at").alias("place"), "before", "after"
    )


def _find_passage_boundaries(
    texts: DataFrame, excerpts: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Shift the outermost excerpts of each repeated run outwards for as long as they match their first occurrence."""
    position = col("place")
    first_position = col("first_place")
    doc_window = Window.partitionBy(position["key"]).orderBy(position["at"])
    gaps = (
        F.abs(offset_fn(position["at"]).over(doc_window) - position["at"])
        for offset_fn in (lag, lead)
    )
    is_run_start, is_run_end = (gap.isNull() | (gap > config.min_words) for gap in gaps)
    outermost = materialise(
        excerpts.withColumn("is_outermost", is_run_start | is_run_end)
        .filter("is_outermost")
        .select(position, first_position)
    )
    contexts = materialise(
        _extract_context_words(
            texts, outermost.select(inline(array(position, first_position))), config
        ).distinct()
    )

    def common_prefix_length(side: str) -> Column:
        matches = zip_with(
            side, f"{side}_first", lambda word, original: word.eqNullSafe(original)
        )
        return array_position(array_append(matches, False), False) - 1

    shifted_cols = (
        col(name).withField("at", col(name)["at"] + col("shift")).alias(name)
        for name in outermost.columns
    )
    return (
        outermost.join(contexts, "place")
        .join(
            contexts.toDF("first_place", "before_first", "after_first"), "first_place"
        )
        .withColumn(
            "shift",
            explode(
                array(-common_prefix_length("before"), common_prefix_length("after"))
            ),
        )
        .select(*shifted_cols)
    )


def _group_repeats_by_document(
    paragraphs: DataFrame, excerpts: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Collect per document ``key`` the lines and excerpts to remove, their ``source_ids``, and those copied elsewhere."""
    position = col("place")
    first_position = col("first_place")

    def build_marks(repeats: DataFrame, kind: str, span_length: int) -> DataFrame:
        # In periodic text an excerpt can overlap its own first occurrence, which must not be removed along with it.
        is_self_repeat = lit(config.within_documents) & (
            position["at"] >= first_position["at"] + span_length
        )
        is_copy = col("side") == 0
        return (
            repeats.filter((position["key"] != first_position["key"]) | is_self_repeat)
            .select(
                first_position,
                posexplode(array(position, first_position)).alias("side", "unit"),
            )
            .select(
                "unit.key",
                when(is_copy, col("unit.at")).alias(f"removed_{kind}"),
                when(~is_copy, col("unit.at")).alias(f"source_{kind}"),
                when(is_copy, first_position["key"]["doc_id"]).alias("source_ids"),
            )
        )

    marks = build_marks(paragraphs, "lines", 1).unionByName(
        build_marks(excerpts, "excerpts", config.min_words), allowMissingColumns=True
    )
    return marks.groupBy("key").agg(
        *(sort_array(collect_set(name)).alias(name) for name in marks.columns[1:])
    )


def _remove_marked_spans(
    text: str, marks: dict[str, Sequence[int]], excerpt_words: int
) -> tuple[str, int, int, list]:
    word_bounds = (
        len(text)
        - sizes_to_offsets(
            [len(word) for word in _WORD_WITH_SPACE.findall(text)][::-1]
        )[::-1]
    )
    line_bounds = np.searchsorted(
        word_bounds[:-1], sizes_to_offsets([len(line) + 1 for line in text.split("\n")])
    )

    def build_word_mask(lines: Sequence[int], excerpts: Sequence[int]) -> np.ndarray:
        mask = np.zeros(len(word_bounds) - 1, bool)
        for line in lines:
            mask[line_bounds[line] : line_bounds[line + 1]] = True
        for start in excerpts:
            mask[start : start + excerpt_words] = True
        return mask

    removed_mask = build_word_mask(marks["removed_lines"], marks["removed_excerpts"])
    repeated_mask = removed_mask | build_word_mask(
        marks["source_lines"], marks["source_excerpts"]
    )
    span_bounds = word_bounds[
        np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
    ].tolist()
    deduped_text = "".join(
        text[start:end]
        for start, end in zip([0, *span_bounds[1::2]], [*span_bounds[::2], len(text)])
    )
    return (
        deduped_text,
        repeated_mask.sum(),
        removed_mask.sum(),
        list(zip(span_bounds[::2], span_bounds[1::2])),
    )


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text`` without the passages that occur earlier, and removal details for each row of ``docs``.

    Occurrences are ordered by id, then by position in the text. ``n_repeated_words`` counts the words in repeated
    passages, including first occurrences, and ``n_removed_words`` counts the words removed. ``removed`` holds the
    removed spans as code point offsets into the original text, and ``source_ids`` lists the documents containing their
    first occurrences. A passage inside a paragraph is removed in full, unless an even earlier text contains a part of
    it that stops just short of either end.

    Null, empty and short texts are unchanged. Null ids sort first. Duplicate rows tie, so a passage is either kept in
    all of them or removed from all of them. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(document_key(docs).alias("key"), "text")
    paragraphs = materialise(_find_repeated_paragraphs(texts, config))
    seed_excerpts = materialise(_find_repeated_excerpts(texts, config))
    excerpts = seed_excerpts.unionByName(
        _find_passage_boundaries(texts, seed_excerpts, config)
    )
    repeats = materialise(_group_repeats_by_document(paragraphs, excerpts, config))
    marked_texts = texts.join(repeats, "key", "left").withColumn(
        "is_null", col("text").isNull()
    )

    def apply_removals(batches: Batches) -> Batches:
        for rows, batch in iter_text_chunks(batches):
            results = []
            for marks, text_bytes in zip(rows.drop_columns("key").to_pylist(), batch):
                text = None if marks["is_null"] else text_bytes.decode(errors="replace")
                is_marked = marks["source_ids"] is not None
                results.append(
                    _remove_marked_spans(text, marks, config.min_words)
                    if is_marked
                    else (text, 0, 0, [])
                )
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*results), _REMOVAL_COLUMNS.values())
            ]
            yield pa.record_batch(
                [rows["key"], rows["source_ids"], *columns],
                ["key", "source_ids", *_REMOVAL_COLUMNS],
            )

    passthrough_ddl = marked_texts.select("key", "source_ids").schema.toDDL()
    removal_ddl = "text string, n_repeated_words long, n_removed_words long, removed array<struct<start: long, end: long>>"
    return map_in_arrow(
        marked_texts, apply_removals, f"{passthrough_ddl}, {removal_ddl}"
    ).select(
        "key.doc_id",
        *_REMOVAL_COLUMNS,
        coalesce("source_ids", array()).alias("source_ids"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the paragraphs and passages found in earlier ones, along with the removed spans."""
    return remove_repeated_passages(DOCUMENTS.read(spark, data_dir))
