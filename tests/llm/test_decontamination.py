"""Tests comparing the prefix-filtered join with a brute-force sliding-window reference."""

import hashlib
import random

import pytest

from lanecast.llm.decontamination import (
    OverlapConfig,
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    documents,
    mutate_words,
    to_sorted_tuples,
    tokenize_lowercase,
    prose,
    with_edge_case_rows,
    write_corpus,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = prose("question", 30)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, QUESTION),
    (2, QUESTION),
    (3, "Short item, four words"),
    (4, "lone"),
    (5, "two words"),
]
BENCHMARK_ITEMS += [(6, None), (7, "?!"), (None, "an item without an id")]


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_ngram_overlap(text, items, config):
    doc_words = tokenize_lowercase(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_lowercase(item_text, WORD_PATTERN)
        window_size, shingle_size = min(len(item_words), config.window_words), min(
            len(item_words), config.shingle_words
        )
        offsets = range(window_size - shingle_size + 1)
        for item_start in range(len(item_words) - window_size + 1 if item_words else 0):
            for doc_start in range(len(doc_words) - window_size + 1):
                item_window, doc_window = (
                    item_words[item_start : item_start + window_size],
                    doc_words[doc_start : doc_start + window_size],
                )
                n_matches = sum(
                    item_window[i : i + shingle_size]
                    == doc_window[i : i + shingle_size]
                    for i in offsets
                )
                if 100 * n_matches >= config.containment_percent * len(offsets):
                    hit_positions |= set(range(doc_start, doc_start + window_size))
                    matched_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(matched_ids - {None})


def test_finds_exact_window_matches_at_any_position(spark, tmp_path):
    words = QUESTION.split()
    texts = [
        f"{prose(1, 20)} {QUESTION} {prose(2, 20)}",
        ", ".join(words[5:15]).title(),
        " ".join(words[:9]),
    ]
    texts += [
        mutate_words(QUESTION, 0, 1),
        "SHORT-item four_words; short item",
        "alone lone",
        "an item without an id",
        "two",
    ]
    rows = with_edge_case_rows(texts)
    expected = []
    for doc_id, text in rows:
        n_words, hit_positions, matched_ids = reference_ngram_overlap(
            text, BENCHMARK_ITEMS, OverlapConfig()
        )
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    actual_df = benchmark_contamination(
        spark, write_corpus(tmp_path, documents=rows, benchmark=BENCHMARK_ITEMS)
    )
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(expected)


@pytest.mark.parametrize("overlap", [OverlapConfig(6, 3, 100), OverlapConfig(8, 2, 70)])
def test_prefix_filter_has_no_false_negatives_when_all_shingles_are_common(
    spark, with_settings, overlap
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(40))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randrange(5, 14))))
        for item_id in range(8)
    ]
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items), overlap
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, *reference_ngram_overlap(text, items, overlap))
        for doc_id, text in rows
    )
    assert 10 < sum(bool(row.hit_words) for row in actual) < 55


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "also fine"), (3, None)]
    contaminated_rows = [
        (1, QUESTION),
        (None, QUESTION),
        (4, f"{prose(4, 600_000)} {QUESTION}"),
    ]
    actual_df = drop_contaminated(
        documents(spark, clean_rows + contaminated_rows),
        benchmark(spark, BENCHMARK_ITEMS),
    )
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(
        documents(spark, clean_rows).collect()
    )


def test_empty_tables_produce_no_matches(spark):
    docs_df = documents(spark, [(1, QUESTION)])
    assert find_contamination(docs_df, benchmark(spark, [])).collect() == [
        (1, 30, [], [])
    ]
    assert (
        find_contamination(
            docs_df.limit(0), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
