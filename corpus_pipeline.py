"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Every stage except the last returns the retained documents with
all input columns, regardless of their names. Empty input produces empty output. Each stage documents how it handles
nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from lanecast.llm.corpus import BENCHMARK, DOCUMENTS, materialise
from lanecast.llm.credentials import redact_secrets
from lanecast.llm.decontamination import drop_contaminated
from lanecast.llm.near_duplicates import drop_near_duplicates
from lanecast.llm.packing import pack_sequences
from lanecast.llm.quality import fit_log_ratios, drop_low_quality, trusted_documents
from lanecast.llm.tokens import count_tokens


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, and those that do not resemble the trusted documents.

    Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(
        docs, fit_log_ratios(docs, trusted_documents(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80 percent of their five-word shingles, keeping one row with the smallest id.

    Null texts and texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or an entire shorter item. Keep null texts."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. No rows are dropped, and null texts remain null."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into training sequences. Null and empty texts produce a row with no sequence."""
    return pack_sequences(count_tokens(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
