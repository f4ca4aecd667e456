"""Corpus table definitions and shared helpers for materialising and joining intermediate results."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    length,
    struct,
    translate,
    when,
    xxhash64,
)

from lanecast.session import staged
from lanecast.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = InputTable("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
PAGES = InputTable("pages", {"page_id": "bigint", "url": "string", "html": "string"})
BENCHMARK = InputTable("benchmark", {"item_id": "bigint", "text": "string"})

MAX_BROADCAST_ROWS = 1_000_000

_MATERIALISE_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialise(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, so that it survives executor loss.

    Skew join optimisation is forced during the write, even if it adds a shuffle. Shuffle files are cleaned up
    afterwards, so a job only needs scratch space for its largest step rather than for all steps combined.
    """
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALISE_CONF}
    try:
        for name, value in _MATERIALISE_CONF.items():
            conf.set(name, value)
        return staged(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows.

    Intended for joining a few numeric columns to the documents. Larger tables fall back to a shuffle join.
    """
    staged_df = materialise(df)
    return (
        broadcast(staged_df) if staged_df.count() <= MAX_BROADCAST_ROWS else staged_df
    )


def top_by_count(counts: DataFrame, count_col: Column, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest counts from a materialised table.

    Tied rows are kept or dropped together.
    """
    remaining = limit
    # Safe to collect: counts that sum to n have fewer than sqrt(2 n) distinct values.
    for value, n_rows in sorted(
        counts.groupBy(count_col).count().collect(), reverse=True
    ):
        remaining -= n_rows
        if remaining < 0:
            return counts.filter(count_col > value)
    return counts


def document_key(docs: DataFrame) -> Column:
    """Build a join key that identifies documents even if ``doc_id`` is null or reused. Duplicate rows share a key."""
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(docs["text"]).alias("text_hash")
    )


def replace_document_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``document`` struct column, replacing its text and updating ``n_chars`` if present.

    A document is left unchanged if its new text is null.
    """
    updated_doc = col("document").withField("text", col("new_text"))
    doc_schema = df.schema["document"].dataType
    if "n_chars" in doc_schema.names:
        updated_doc = updated_doc.withField(
            "n_chars", length("new_text").cast(doc_schema["n_chars"].dataType)
        )
    output_doc = when(col("new_text").isNull(), col("document")).otherwise(updated_doc)
    return df.select("document", text.alias("new_text")).select(
        inline(array(output_doc))
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def prevent_inlining(value: Column) -> Column:
    """Wrap the value in a generator so that Catalyst cannot inline it into a filter or into each lambda call."""
    return explode(array(value))
