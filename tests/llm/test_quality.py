"""Tests for quality metrics against a pure-Python reference, and for quality filtering of held-out documents."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from lanecast.llm.quality import (
    N_BUCKETS,
    QualityRules,
    assess_quality,
    fit_log_ratios,
    drop_low_quality,
    quality_verdicts,
)
from tests.llm.support import (
    assert_jvm_only_plan,
    documents,
    to_sorted_tuples,
    prose,
    with_edge_case_rows,
    write_corpus,
)

# Synthetic texts, deliberately corrupted for these tests.
LOW_QUALITY_TEXTS = [
    prose(seed, 150).replace(" ", f"{filler} ")
    for seed, filler in enumerate(["$$$", " |", "!!"] * 3)
]


def reference_quality_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    unique_words = [f"w{i}" for i in range(75)]
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n\n \n \nx\nx \nX\nx",
        "<#> 5$ && |",
        *LOW_QUALITY_TEXTS[:2],
    ]
    texts += [
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
        *(" ".join(unique_words + unique_words[:n]) for n in (25, 26)),
    ]
    rows = with_edge_case_rows([*texts, prose(0, 60_000) + " loop" * 60_000])
    quality_df = assess_quality(documents(spark, rows), [0.0] * 8)
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    assert to_sorted_tuples(quality_df.collect()) == to_sorted_tuples(
        (*row, not row[-1], 0.0) for row in expected
    )
    assert_jvm_only_plan(quality_df)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    docs = documents(spark, [(1, "a b"), (2, "a!")])
    log_ratios = fit_log_ratios(docs, docs.filter(col("doc_id") == 1))

    def log_ratio(target_count, raw_count):
        return math.log(
            (target_count + N_BUCKETS * raw_count / 8)
            / (4 + N_BUCKETS)
            / (raw_count / 8)
        )

    expected = {
        1: (log_ratio(1, 2) + 3 * log_ratio(1, 1)) / 4,
        2: (log_ratio(1, 2) + 3 * log_ratio(0, 1)) / 4,
    }
    actual = {
        row.doc_id: row.log_ratio for row in assess_quality(docs, log_ratios).collect()
    }
    assert actual == pytest.approx(expected, abs=5e-5)


def test_keeps_unlabelled_clean_texts_and_drops_low_quality_texts(spark, tmp_path):
    rows = list(
        enumerate(
            [*(prose(f"clean {seed}", 400) for seed in range(120)), *LOW_QUALITY_TEXTS]
        )
    )
    labels = [
        *((doc_id, 1) for doc_id in range(90)),
        (0, 1),
        (None, 1),
        (999, 1),
        (120, 0),
        (121, None),
    ]
    verdicts = quality_verdicts(
        spark, write_corpus(tmp_path, documents=rows, labels=labels)
    ).collect()
    assert not any(row.base_failed for row in verdicts)
    assert sorted(row.doc_id for row in verdicts if row.kept) == list(range(120))


def test_filter_threshold_is_inclusive_and_columns_are_preserved(spark):
    docs = documents(spark, [(1, prose(1, 64)), (2, None)])
    rules = QualityRules(min_log_ratio=-0.25)
    assert (
        drop_low_quality(docs, [-0.25], rules).collect()
        == docs.filter("doc_id = 1").collect()
    )
    assert drop_low_quality(docs, [-0.26], rules).collect() == []


def test_log_ratios_are_zero_when_trusted_set_or_corpus_is_empty(spark):
    empty_df = documents(spark, [])
    for docs in (documents(spark, enumerate(LOW_QUALITY_TEXTS)), empty_df):
        assert set(fit_log_ratios(docs, trusted=empty_df)) == {0}
    assert assess_quality(empty_df, [0.0]).collect() == []


def test_fitting_and_scoring_use_same_features(spark):
    docs = documents(
        spark,
        [(1, f"{prose(1, 30)}\n\té 😀 <b>x</b>"), (2, "other"), (3, None), (4, "")],
    )
    trusted_bucket_mask = [
        float(ratio > 0)
        for ratio in fit_log_ratios(docs, docs.filter("doc_id = 1"), n_buckets=1024)
    ]
    assert {
        row.doc_id: row.log_ratio
        for row in assess_quality(docs, trusted_bucket_mask).collect()
    } == {1: 1, 2: 0, 3: 0, 4: 0}
