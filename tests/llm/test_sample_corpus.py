"""Tests for the jobs with default settings on the sample corpus, against its labels and reference implementations."""

import os
import re

import duckdb
import pandas as pd
import pytest

from lanecast.llm.decontamination import (
    BENCHMARK_CONTAMINATION_SQL,
    benchmark_contamination,
)
from lanecast.llm.near_duplicates import near_duplicate_groups
from lanecast.llm.quality import quality_verdicts
from lanecast.llm.surrogates import surrogate_texts
from lanecast.llm.toxicity import toxicity_scores
from tests.llm.support import to_sorted_tuples, jaccard_components, shingle_set

PII_PATTERN = re.compile(
    r"[\w.]+@[\w.]+\w|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b"
)


@pytest.fixture(scope="module")
def labelled_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def test_toxicity_has_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, labelled_dir
):
    scores_pdf = (
        toxicity_scores(spark, labelled_dir)
        .toPandas()
        .merge(table(labelled_dir, "labels"))
    )
    positive_rate_by_label = (
        scores_pdf[scores_pdf["held_out"]].groupby("toxic")["predicted"].mean()
    )
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.02


def test_quality_verdict_matches_label_for_documents_passing_base_rules(
    spark, labelled_dir
):
    verdicts_pdf = (
        quality_verdicts(spark, labelled_dir)
        .toPandas()
        .merge(table(labelled_dir, "labels"))
    )
    base_passed_pdf = verdicts_pdf[~verdicts_pdf["base_failed"]]
    assert list(base_passed_pdf["kept"]) == list(base_passed_pdf["quality"] == 1)


def test_near_duplicates_match_all_pairs_comparison(spark, sample_dir):
    docs = table(sample_dir, "documents")
    components = jaccard_components([shingle_set(text, 2) for text in docs["text"]])
    expected = {
        doc_id: docs["doc_id"][list(members)].min()
        for doc_id, members in zip(docs["doc_id"], components)
    }
    assert (
        dict(
            near_duplicate_groups(spark, sample_dir)
            .select("doc_id", "component_id")
            .collect()
        )
        == expected
    )


def test_contamination_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.register(name, table(sample_dir, name))
        expected = conn.execute(BENCHMARK_CONTAMINATION_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert to_sorted_tuples(
        benchmark_contamination(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)


def test_replaces_pii_and_preserves_surrounding_text(spark, labelled_dir):
    replaced = dict(
        surrogate_texts(spark, labelled_dir).select("doc_id", "text").collect()
    )
    originals = dict(
        table(labelled_dir, "documents")[["doc_id", "text"]].itertuples(index=False)
    )
    original_pii, surrogate_pii = (
        {*PII_PATTERN.findall(" ".join(texts.values()))}
        for texts in (originals, replaced)
    )
    assert len(original_pii) == len(surrogate_pii - original_pii) > 20
    for doc_id, text in originals.items():
        assert PII_PATTERN.split(replaced[doc_id]) == PII_PATTERN.split(text)
