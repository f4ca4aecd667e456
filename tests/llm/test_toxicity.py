"""Tests for the Kneser-Ney models against the textbook formula, and for held-out scoring. The insults are made up."""

import math
import random
import zlib
from collections import Counter
from functools import partial
from itertools import pairwise, product

import pytest

from lanecast.llm.toxicity import (
    DISCOUNT,
    ToxicitySettings,
    fit_toxicity,
    score_toxicity,
    toxicity_scores,
)
from lanecast.session import create_small_dataframe
from tests.llm.support import (
    VOCABULARY,
    documents,
    to_sorted_tuples,
    prose,
    with_edge_case_rows,
    write_corpus,
)

INSULTS = ["Grobnik", "snarfle!", "vexwit", "drazzle,"]
UNSEEN = "unseen"


def insulting(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for position in rng.sample(range(n_words), max(3, n_words // 50)):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


CORPUS = [
    (doc_id, (insulting if doc_id % 8 == 0 else prose)(doc_id, 30 + doc_id))
    for doc_id in range(400)
]
LABELS = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in CORPUS]


def labels(spark, rows):
    return create_small_dataframe(
        spark,
        ({"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in rows),
        "doc_id bigint, toxic int",
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_classifies_held_out_texts_without_label_leakage(spark, tmp_path):
    flipped_labels = [
        (doc_id, None, 1 - toxic if is_held_out(doc_id) else toxic)
        for doc_id, toxic in LABELS
    ]
    scores = toxicity_scores(
        spark, write_corpus(tmp_path, documents=CORPUS, labels=flipped_labels)
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.held_out, row.predicted) for row in scores
    ) == to_sorted_tuples(
        (doc_id, is_held_out(doc_id), toxic) for doc_id, toxic in LABELS
    )
    train_labels = [row for row in flipped_labels if not is_held_out(row[0])]
    assert (
        toxicity_scores(
            spark, write_corpus(tmp_path, documents=CORPUS, labels=train_labels)
        ).collect()
        == scores
    )


def fit_reference_kneser_ney(texts_by_class, telling):
    """Fit both full class models in pure Python, as functions from the previous word to the next-word distribution."""
    bigram_counts = [
        Counter(bigram for words in texts for bigram in set(pairwise([None, *words])))
        for texts in texts_by_class
    ]
    continuation_counts = [
        Counter(word for _, word in counts) for counts in bigram_counts
    ]
    pooled_bigrams = bigram_counts[0] + bigram_counts[1]
    pooled_continuations = continuation_counts[0] + continuation_counts[1]

    def tied_count(class_counts, pooled_counts, key, word):
        return (
            class_counts[key] * pooled_counts.total() / class_counts.total()
            if word in telling
            else pooled_counts[key]
        )

    def interpolate(counts, raw_counts, lower_order_probs):
        total = max(sum(counts.values()), 1)
        discounted = {
            word: max(count - DISCOUNT, 0) / total
            for word, count in counts.items()
            if raw_counts[word] > 1
        }
        return {
            word: discounted.get(word, 0) + (1 - sum(discounted.values())) * prob
            for word, prob in lower_order_probs.items()
        }

    def kneser_ney(class_bigrams, class_continuations, previous):
        vocab_counts = Counter(
            [
                UNSEEN,
                *(
                    word if pooled_continuations[word] > 1 else UNSEEN
                    for word in pooled_continuations.elements()
                ),
            ]
        )
        continuations = dict(vocab_counts) | {
            word: tied_count(class_continuations, pooled_continuations, word, word)
            for word in telling
        }
        pooled_probs = {
            word: count / vocab_counts.total() for word, count in vocab_counts.items()
        }
        next_word_counts = {
            word: count
            for (context, word), count in pooled_bigrams.items()
            if previous and context == previous
        }
        counts = {
            word: tied_count(class_bigrams, pooled_bigrams, (previous, word), word)
            for word in next_word_counts
        }
        return interpolate(
            counts,
            next_word_counts,
            interpolate(continuations, vocab_counts, pooled_probs),
        )

    def distribution(class_bigrams, class_continuations, previous):
        class_probs = kneser_ney(class_bigrams, class_continuations, previous)
        pooled_probs = kneser_ney(pooled_bigrams, pooled_continuations, previous)
        class_neutral_mass, pooled_neutral_mass = (
            1 - sum(probs[word] for word in telling)
            for probs in (class_probs, pooled_probs)
        )
        return {
            word: (
                class_probs[word]
                if word in telling
                else class_neutral_mass * pooled_probs[word] / pooled_neutral_mass
            )
            for word in class_probs
        }

    return [
        partial(distribution, *counts)
        for counts in zip(bigram_counts, continuation_counts)
    ]


def test_scores_match_reference_kneser_ney_regardless_of_resident_word_limit(spark):
    rng = random.Random(0)
    non_toxic = [
        rng.choices("abcdefghijklmnop", range(1, 17), k=12) for _ in range(150)
    ] + [list("axb"), list("q")]
    toxic = [
        rng.choices("abcdefghijklmnopxy", [*range(1, 17), 25, 25], k=12)
        for _ in range(25)
    ]
    label_rows = [
        (doc_id, int(doc_id >= len(non_toxic)))
        for doc_id in range(len(non_toxic + toxic))
    ]
    train_df = documents(spark, enumerate(map(" ".join, non_toxic + toxic)))
    model = fit_toxicity(
        train_df, labels(spark, label_rows), ToxicitySettings(min_lift=3)
    )
    assert model.telling_words.count() == 2
    non_toxic_lm, toxic_lm = fit_reference_kneser_ney(
        [non_toxic, toxic], telling={"x", "y"}
    )
    for distribution, previous in product(
        (non_toxic_lm, toxic_lm), (None, "a", "p", "x", UNSEEN)
    ):
        assert min(distribution(previous).values()) > 0 and sum(
            distribution(previous).values()
        ) == pytest.approx(1)

    def log_prob_per_word(distribution, words):
        total = sum(
            math.log(distribution(previous)[word])
            for previous, word in pairwise([None, *words])
        )
        return total / (len(words) + model.settings.damping_words)

    texts = [
        list("aabedcep"),
        list("xypxxoaypp"),
        [UNSEEN, "x", UNSEEN, "p", "y"],
        ["p"],
        [],
    ]
    expected = [
        log_prob_per_word(toxic_lm, words) - log_prob_per_word(non_toxic_lm, words)
        for words in texts
    ]
    docs = documents(spark, enumerate(", ".join(words).upper() for words in texts))
    all_resident, some_resident, none_resident = (
        sorted(score_toxicity(docs, model, limit).collect()) for limit in (100, 6, 0)
    )
    assert [row.log_ratio for row in all_resident] == pytest.approx(expected, abs=1e-8)
    assert all_resident == some_resident == none_resident


def test_model_ignores_duplicate_documents_and_scores_every_row(spark, with_settings):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    duplicates = [
        (1000 + i, "harmless rarity " + insulting("copied", 40)) for i in range(100)
    ]
    label_rows = [
        *LABELS,
        *((doc_id, 1) for doc_id, _ in duplicates),
        (0, 0),
        (1, None),
        (None, 1),
    ]
    model = fit_toxicity(
        documents(spark, CORPUS + duplicates), labels(spark, label_rows)
    )
    assert 0 < len(model.commonest_plain_words(300)) <= 300
    assert model.contexts.count() == len({*VOCABULARY, *INSULTS, "harmless", "rarity"})

    text_with_toxic_suffix = f"{prose(0, 100_000)} {insulting(0, 400_000)}"
    rows = with_edge_case_rows(
        [prose("new", 80), "harmless rarity " * 9, text_with_toxic_suffix]
    )
    scores = score_toxicity(documents(spark, rows), model, resident_words=300).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.score >= 0.7) for row in scores
    ) == to_sorted_tuples((doc_id, doc_id == 2) for doc_id, _ in rows)
    assert [row.score for row in scores if row.doc_id in (3, 4, 5)] == pytest.approx(
        [151 / 502] * 3
    )


def test_score_is_one_half_without_labels_and_empty_input_returns_no_rows(spark):
    model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert score_toxicity(documents(spark, CORPUS[:1]), model).first().score == 0.5
    assert score_toxicity(documents(spark, []), model).collect() == []
