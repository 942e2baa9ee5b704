"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from fillhouse.llm.decontamination import drop_contaminated
from fillhouse.llm.documents import read_table
from fillhouse.llm.language import filter_identified_documents, train_language_model
from fillhouse.llm.near_duplicates import drop_near_duplicates
from fillhouse.llm.pii import train_span_model, redact_documents
from fillhouse.llm.queries import build_packing_manifest
from fillhouse.llm.sketches import SimilarityConfig
from fillhouse.sources.scratch import advance_state


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop documents that match no known language.

    Rows whose text is null, empty or has no letters are dropped. A null `lang` alone does not drop a row,
    and duplicate rows are either all kept or all dropped.
    """
    return filter_identified_documents(docs, train_language_model(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate group to a single row with the lowest id. Texts with no words are all kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return redact_documents(docs, train_span_model(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token chunk of each input row, with its sequence position. Null or empty text is one token."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = advance_state(docs, stage(spark, docs, sf_dir))
    return docs
