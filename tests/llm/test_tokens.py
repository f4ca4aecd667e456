"""Tests for token counts against SentencePiece encoding of the full texts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lanecast.errors import JobError
from lanecast.llm.tokens import DEFAULT_MODEL, TokenCounter, count_tokens, token_counts
from tests.llm.support import (
    documents,
    to_sorted_tuples,
    prose,
    with_edge_case_rows,
    write_corpus,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        ";\r",
        "<s>",
        "<0x0A>",
        "the",
        "ing",
        "12",
        "...",
        "é",
        "𝔘",
    ]
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.load()


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library, texts):
    assert counter.count([text.encode() for text in texts]).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_counts_match_sentencepiece_for_concatenated_vocabulary_pieces(
    counter, library
):
    pieces = library.id_to_piece(list(range(library.get_piece_size())))
    texts = [first + second for first, second in zip(pieces, pieces[7:])]
    assert counter.count([text.encode() for text in texts]).tolist() == list(
        map(len, library.encode(texts))
    )


def test_in_vocabulary_words_are_counted_without_merging():
    counter = TokenCounter.load()
    counter._merger = None
    assert counter.count([b"The house, the road."]).tolist() == [6]


def test_rejects_tokenizer_with_normalisation(library):
    whitespace_normalising_proto = (
        library.serialized_model_proto() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(JobError, match="normalises"):
        TokenCounter(whitespace_normalising_proto)


def test_counts_every_row_without_truncation(spark, library, tmp_path):
    rows = with_edge_case_rows(
        [prose(0, 400_000), "x" * 50_000, "a" + " a" * 4095, "a" + " a" * 4096]
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in rows
    ]
    actual = token_counts(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*row, row[2] > 4096) for row in expected
    )
    assert to_sorted_tuples(
        count_tokens(documents(spark, rows[2:9])).collect()
    ) == to_sorted_tuples(expected[2:9])


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(documents(spark, [])).collect() == []
