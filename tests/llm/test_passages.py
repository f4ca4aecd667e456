"""Tests for passage deduplication on injected duplicates, including a round trip from the removed spans."""

import pytest

from lanecast.llm.passages import (
    PassageDedupConfig,
    remove_repeated_passages,
    repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    jaccard_components,
    prose,
    shingle_set,
    write_corpus,
)

PARAGRAPH = prose("paragraph", 90)
PASSAGE = prose("passage", 50)
FOOTER = prose("footer", 31)
TEXTS = {
    1: f"{prose(1, 40)}\n{PARAGRAPH}\n{prose(2, 17)} {PASSAGE} {prose(3, 40)}",
    2: f" 😀 Title\n\n{mutate_words(PARAGRAPH, 0, 1).replace('a', 'A')}\nend",
    3: f"{prose(4, 300_000)} {PASSAGE} {prose(5, 7)}",
    4: "before " + PASSAGE.replace(" ", "\n"),
    5: f"first {FOOTER}",
    6: f"second\n{FOOTER}",
    7: "round " * 500,
    8: f"{prose(8, 60)}\nbetween\n{prose(8, 60)}",
    9: prose(9, 70),
    None: prose(10, 70),
    10: f"{PASSAGE} {prose(11, 30)}",
    **dict(enumerate(EDGE_CASE_TEXTS, start=20)),
    **{
        100 + shift: f"{prose(100 + shift, 15 + shift)} own{shift} {PASSAGE} own{shift}"
        for shift in range(25)
    },
}


@pytest.fixture(scope="module")
def results(spark):
    rows = remove_repeated_passages(
        documents(spark, [*TEXTS.items(), (9, TEXTS[9]), (10, TEXTS[10])])
    ).collect()
    assert len(rows) == len(TEXTS) + 2
    return {row.doc_id: row for row in rows}


def test_removes_near_duplicate_paragraph_and_keeps_first_occurrence(results):
    assert (results[1].text, results[1].n_removed_words) == (TEXTS[1], 0)
    assert results[1].n_repeated_words == 90 + 50
    assert (results[2].text, results[2].n_removed_words, results[2].source_ids) == (
        " 😀 Title\n\nend",
        90,
        [1],
    )


def test_removes_entire_duplicate_passage_at_any_offset(results):
    for doc_id in (3, 4, 10, *range(100, 125)):
        ((start, end),) = results[doc_id].removed
        assert " ".join(TEXTS[doc_id][start:end].split()) == PASSAGE
        assert results[doc_id].n_removed_words == 50
        assert results[doc_id].source_ids == [1]


def test_preserves_short_repeats_within_document_repeats_duplicate_ids_and_edge_cases(
    results,
):
    for doc_id in (5, 6, 7, 8, 9, None, *range(20, 20 + len(EDGE_CASE_TEXTS))):
        assert (results[doc_id].text, results[doc_id].removed) == (TEXTS[doc_id], [])


def test_within_document_dedup_keeps_first_occurrence_even_in_periodic_text(spark):
    docs = documents(spark, [(7, TEXTS[7]), (8, TEXTS[8])])
    periodic_doc, repeated_doc = sorted(
        remove_repeated_passages(
            docs, PassageDedupConfig(within_documents=True)
        ).collect()
    )
    assert 32 <= len(periodic_doc.text.split()) <= 50
    assert repeated_doc.text == f"{prose(8, 60)}\nbetween\n"


def test_reinserting_removed_spans_restores_original_text(results):
    for doc_id, original in TEXTS.items():
        restored = results[doc_id].text
        for start, end in results[doc_id].removed:
            restored = restored[:start] + original[start:end] + restored[start:]
        assert restored == original
        assert (
            len((original or "").split()) - len((results[doc_id].text or "").split())
            == results[doc_id][3]
        )


def test_paragraph_clusters_match_all_pairs_comparison(spark):
    paragraphs = [
        mutate_words(prose(seed % 3, 120), seed, seed % 5) for seed in range(90)
    ]
    paragraph_only_config = PassageDedupConfig(passage_words=1000)
    rows = sorted(
        remove_repeated_passages(
            documents(spark, enumerate(paragraphs)), paragraph_only_config
        ).collect()
    )
    canonical_ids = [
        min(members)
        for members in jaccard_components([shingle_set(text, 5) for text in paragraphs])
    ]
    assert 10 < len(set(canonical_ids)) < 80
    assert [(row.text, row.source_ids) for row in rows] == [
        (text, []) if canonical_id == doc_id else ("", [canonical_id])
        for doc_id, (text, canonical_id) in enumerate(zip(paragraphs, canonical_ids))
    ]


def test_empty_corpus_returns_no_repeated_passages(spark, tmp_path):
    assert repeated_passages(spark, write_corpus(tmp_path)).collect() == []
