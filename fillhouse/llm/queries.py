"""Queries that run the corpus operators with production settings on the tables in a directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from fillhouse.llm import (
    decontamination,
    html_extraction,
    language,
    lm_scoring,
    near_duplicates,
    packing,
    pii,
    quality,
    token_counts,
)
from fillhouse.llm.documents import in_fold, read_table
from fillhouse.llm.pii_labelers import BASE_KINDS
from fillhouse.llm.sketches import SimilarityConfig
from fillhouse.llm.tokenizer import TextEncoder
from fillhouse.sources.scratch import materialize

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def load_production_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TextEncoder:
    """Load the word-level BPE encoder from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return TextEncoder(spark, path, by_word=True)


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each chunk's position in the packed sequences, with its token ids replaced by their CRC-32."""
    encoder = load_production_encoder(documents.sparkSession)
    chunks = packing.chunk_documents(
        documents, encoder, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is excluded from training and flagged `held_out`."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(5, 0)
    prediction = language.identify_language(
        spark, language.train_language_model(documents.filter(~held_out))
    )
    return documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", "found.*")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts per base kind and a hash of the base spans."""
    documents = read_table(spark, sf_dir, "documents")
    spans_sql = "array_join(transform({}, s -> concat_ws(':', s.kind, string(s.start), string(s.end))), ',')"
    return pii.find_pii(documents, pii.train_span_model(documents)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind.name}'))) as n_{kind.name}"
            for kind in BASE_KINDS
        ),
        f"sha2({spans_sql.format('filter(spans, s -> s.base)')}, 256) as base_sha256",
        f"{spans_sql.format('spans')} as spans",
    )


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's log10 probability with an RNN. One of seven folds is `held_out` from training."""
    return lm_scoring.score_documents(
        read_table(spark, sf_dir, "documents"), held_out=in_fold(7, 2)
    )


def token_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the document count, quantile and truncation statistics for each distinct length in tokens."""
    documents = read_table(spark, sf_dir, "documents")
    return token_counts.length_profile(
        token_counts.length_histogram(documents, load_production_encoder(spark))
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers, names and units."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(documents, benchmark)


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page and add its length in characters."""
    extracted = html_extraction.extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using two-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return one row per chunk."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"))


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, minimal policy failure flag and standard policy result."""
    metrics_df = materialize(
        quality.compute_quality_metrics(read_table(spark, sf_dir, "documents"))
    )
    result_df = quality.apply_policy(metrics_df).withColumn(
        "base_failed", ~quality.passes_policy(quality.MINIMAL)
    )
    leading_columns = ["doc_id", *quality.MEASUREMENTS[:5], "base_failed", "kept"]
    return result_df.select(*leading_columns, *result_df.drop(*leading_columns).columns)
