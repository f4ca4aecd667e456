"""Quality filtering by importance weights, using only built-in Spark SQL functions.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is fitted on trusted
documents and another on the whole corpus. A document's score is the mean log ratio of the two over its features: near
or above zero for text that resembles the trusted set, and far below zero for text found only in the raw corpus.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lanecast.llm.corpus import DOCUMENTS, LABELS, broadcast_if_small, prevent_inlining

N_BUCKETS = 16_384

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_FIELDS = ("first", "second", "third")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept. ``min_log_ratio`` is inclusive and measured in nats per feature."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.35


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, n_buckets: int = N_BUCKETS
) -> list[float]:
    """Return each bucket's log ratio of its probability in the trusted documents to its probability in all ``docs``.

    ``trusted`` lists ``doc_id`` values; null, unknown and duplicate ids have no effect. The trusted counts are smoothed
    with ``n_buckets`` pseudocounts that follow the corpus distribution, so without any trusted text all log ratios are
    0. The texts are scanned once, and each task emits at most ``n_buckets`` rows.
    """
    trusted_ids = broadcast_if_small(
        trusted.select("doc_id").distinct().withColumn("is_trusted", lit(True))
    )
    counts = (
        _explode_features(
            docs.select("doc_id", "text").join(trusted_ids, "doc_id", "left")
        )
        .groupBy(pmod("feature", lit(n_buckets)).alias("bucket"))
        .agg(F.count("*").alias("raw"), F.count("is_trusted").alias("target"))
        .collect()
    )
    raw_total = sum(row.raw for row in counts)
    target_total = sum(row.target for row in counts)
    log_ratios = [0.0] * n_buckets
    for bucket, raw_count, target_count in counts:
        raw_prob = raw_count / raw_total
        target_prob = (target_count + n_buckets * raw_prob) / (target_total + n_buckets)
        log_ratios[bucket] = round(math.log(target_prob / raw_prob), 4)
    return log_ratios


def assess_quality(
    docs: DataFrame, log_ratios: Sequence[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, full-text metrics, the score and the filter result for each row of ``docs``, without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters in
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    in trigrams that occur more than once. ``base_failed`` flags texts that are too short or too repetitive; the others
    are ``kept`` if their ``log_ratio`` meets the threshold.

    Null and empty texts get 0 for all metrics and the score, and fail. Null ids and duplicate rows are scored like any
    other row, other columns are ignored, and empty input gives empty output.
    """
    return _compute_quality_metrics(
        docs, col("doc_id"), log_ratios, rules
    ).withColumnRenamed("carried", "doc_id")


def drop_low_quality(
    docs: DataFrame, log_ratios: Sequence[float], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as kept, with all their columns unchanged."""
    return (
        _compute_quality_metrics(docs, struct("*"), log_ratios, rules)
        .filter("kept")
        .select("carried.*")
    )


def _compute_quality_metrics(
    docs: DataFrame,
    passthrough: Column,
    log_ratios: Sequence[float],
    rules: QualityRules,
) -> DataFrame:
    text, words = col("text"), col("words")
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    is_too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    metrics = struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        _mean_log_ratio(col("tokens"), log_ratios).alias("log_ratio"),
    )
    return (
        docs.select(passthrough.alias("carried"), coalesce(text, lit("")).alias("text"))
        .withColumn(
            "lines",
            prevent_inlining(
                F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
            ),
        )
        .withColumn(
            "tokens",
            prevent_inlining(transform(_tokenise(text), lambda token: F.hash(token))),
        )
        .withColumn(
            "words",
            prevent_inlining(
                _split_at_spaces(regexp_replace(text, r"[\x09-\x0D]", " "))
            ),
        )
        .withColumn("windows", prevent_inlining(_sorted_trigrams(words)))
        .select("carried", inline(array(metrics)))
        .withColumn(
            "base_failed", (col("n_words") < rules.min_words) | is_too_repetitive
        )
        .withColumn(
            "kept", ~col("base_failed") & (col("log_ratio") >= rules.min_log_ratio)
        )
        .select("carried", *counts, "base_failed", "kept", "log_ratio")
    )


def _split_at_spaces(text: Column) -> Column:
    return array_remove(split(text, " "), "")


def _tokenise(text: Column) -> Column:
    """Tokenise text, making punctuation runs separate tokens so markup scores the same next to any word."""
    return _split_at_spaces(regexp_replace(text, r"[\p{Punct}\x09-\x0D]+", " $0 "))


def _hash_ngram_features(tokens: Column) -> Column:
    """Return unigram and bigram hashes from hashed tokens. The last token is paired with the end of the text."""
    return concat(
        tokens, transform(tokens, lambda token, i: F.hash(token, get(tokens, i + 1)))
    )


def _explode_features(docs: DataFrame) -> DataFrame:
    """Emit one row per ``_hash_ngram_features`` value. Unlike lambdas, this compiles into one loop with the aggregation."""
    unigram_hash = F.hash("token")
    next_token = get("tokens", col("place") + 1)
    bigram_hash = F.hash(unigram_hash, when(next_token.isNotNull(), F.hash(next_token)))
    return (
        docs.withColumn("tokens", prevent_inlining(_tokenise(col("text"))))
        .select("*", posexplode("tokens").alias("place", "token"))
        .withColumn("feature", explode(array(unigram_hash, bigram_hash)))
    )


def _mean_log_ratio(tokens: Column, log_ratios: Sequence[float]) -> Column:
    # Catalyst constant-folds this into a single array literal.
    lookup = from_json(lit(json.dumps(list(log_ratios))), "array<double>")
    total = aggregate(
        _hash_ngram_features(tokens),
        lit(0.0),
        lambda acc, feature: acc + get(lookup, pmod(feature, len(log_ratios))),
    )
    return total / greatest(2 * size(tokens), lit(1))


def _sorted_trigrams(words: Column) -> Column:
    """Return the word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = greatest(size(words) - len(_WINDOW_FIELDS) + 1, lit(0))
    shifted = [
        F.slice(words, start, n_trigrams).alias(name)
        for start, name in enumerate(_WINDOW_FIELDS, start=1)
    ]
    positions = F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams).alias("place")
    return sort_array(arrays_zip(*shifted, positions))


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_next(index: Column) -> Column:
        current = get(trigrams, index)
        following = get(trigrams, index + 1)
        return (
            (current.third == following.third)
            & (current.second == following.second)
            & (current.first == following.first)
        )

    def get_pair_word_positions(index: Column) -> Column:
        starts = (get(trigrams, index).place, get(trigrams, index + 1).place)
        return array(
            *(
                start + offset
                for start in starts
                for offset in range(len(_WINDOW_FIELDS))
            )
        )

    duplicate_indices = F.filter(sequence(lit(0), size(trigrams)), equals_next)
    return size(
        array_distinct(flatten(transform(duplicate_indices, get_pair_word_positions)))
    )


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the documents labelled as high quality."""
    return LABELS.read(spark, data_dir).filter(col("quality") == 1).select("doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using the trusted documents as the target distribution."""
    docs = DOCUMENTS.read(spark, data_dir)
    return assess_quality(
        docs, fit_log_ratios(docs, trusted_documents(spark, data_dir))
    )
