"""End-to-end tests of the pipeline stages on a synthetic corpus. The secret in it is fake."""

import corpus_pipeline
from lanecast.llm.corpus import materialise
from lanecast.llm.tokens import TokenCounter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    to_sorted_tuples,
    prose,
    write_corpus,
)

QUESTION = prose("question", 20)
CLEAN_DOCS = [
    *((doc_id, prose(doc_id, 400)) for doc_id in range(60)),
    (60, prose(60, 30_000)),
    (None, prose(61, 400)),
]
LOW_QUALITY_DOCS = [
    *enumerate(EDGE_CASE_TEXTS, start=100),
    (110, prose(110, 200).replace(" ", "$$$ ")),
    (111, "again and " * 100),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1],
    (200, CLEAN_DOCS[0][1]),
    (201, mutate_words(CLEAN_DOCS[2][1], 0, 2)),
]
CONTAMINATED_DOCS = [(300, f"{prose(300, 200)} {QUESTION}")]
DOCS_WITH_SECRET = [(400, f"{prose(400, 400)} token=x8Kq2mZp4")]
REDACTED_DOCS = [(400, f"{prose(400, 400)} token=[SECRET]")]
ALL_DOCS = (
    CLEAN_DOCS
    + LOW_QUALITY_DOCS
    + DUPLICATE_DOCS
    + CONTAMINATED_DOCS
    + DOCS_WITH_SECRET
)


def write_data_dir(directory, rows):
    labels = [(doc_id, 1) for doc_id in range(20, 61)]
    return write_corpus(
        directory, documents=rows, labels=labels, benchmark=[(0, QUESTION)]
    )


def test_each_stage_processes_previous_output_with_broadcast_joins_disabled(
    spark, tmp_path, with_settings, monkeypatch
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("lanecast.llm.corpus.MAX_BROADCAST_ROWS", -1)
    data_dir = write_data_dir(tmp_path, [])
    docs = documents(spark, ALL_DOCS)
    remaining_by_stage = [
        DUPLICATE_DOCS + CONTAMINATED_DOCS + DOCS_WITH_SECRET,
        CONTAMINATED_DOCS + DOCS_WITH_SECRET,
        DOCS_WITH_SECRET,
        REDACTED_DOCS,
    ]
    for (name, stage), remaining in zip(
        corpus_pipeline.STAGES[:-1], remaining_by_stage, strict=True
    ):
        docs = materialise(stage(spark, docs, data_dir))
        expected = documents(spark, CLEAN_DOCS + remaining)
        assert docs.dtypes == expected.dtypes
        assert to_sorted_tuples(docs.collect()) == to_sorted_tuples(
            expected.collect()
        ), name

    token_totals_df = (
        corpus_pipeline.pack(spark, docs, data_dir).groupBy("doc_id").sum("n_tokens")
    )
    doc_ids, texts = zip(*CLEAN_DOCS, *REDACTED_DOCS)
    assert dict(token_totals_df.collect()) == dict(
        zip(doc_ids, TokenCounter.load().count([text.encode() for text in texts]))
    )


def test_redaction_updates_n_chars_only_for_redacted_rows(spark):
    docs = documents(spark, DOCS_WITH_SECRET + CLEAN_DOCS[:1]).selectExpr(
        "doc_id", "text", "-1L AS n_chars"
    )
    lengths_df = corpus_pipeline.remove_secrets(spark, docs, "unused").select(
        "doc_id", "n_chars"
    )
    assert dict(lengths_df.collect()) == {400: len(REDACTED_DOCS[0][1]), 0: -1}


def test_pipeline_completes_when_first_stage_drops_all_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(tmp_path, LOW_QUALITY_DOCS[:3])
        ).collect()
        == []
    )
