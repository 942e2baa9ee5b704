"""Test the queries against the sample tables using production settings."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256
from math import log10

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fillhouse.llm import queries
from fillhouse.specification import specification_sql
from tests.compare import assert_same_rows, values
from tests.llm.corpus import lower_words
from tests.llm.test_pii import REFERENCE_PII_RULES, find_pii_spans_brute_force


@pytest.fixture(scope="module")
def rows_of(sample_folder):
    return lambda table_name: pq.read_table(
        f"{sample_folder}/{table_name}.parquet"
    ).to_pylist()


def compute_fold(row: dict, num_folds: int) -> int:
    return zlib.crc32(str(row["doc_id"]).encode()) % num_folds


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.quality_ledger]
)
def test_query_matches_reference_sql(spark, sample_folder, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(specification_sql(query.__name__)))
    assert_same_rows(query(spark, sample_folder).toArrow(), expected)


def test_language_id_accuracy_on_held_out_documents(spark, sample_folder, rows_of):
    predicted = dict(
        values(
            queries.language_id(spark, sample_folder).filter("held_out"),
            "doc_id",
            "lang_pred",
        )
    )
    expected = {
        row["doc_id"]: row["lang"]
        for row in rows_of("documents")
        if compute_fold(row, 5) == 0
    }

    assert predicted.keys() == expected.keys() and len(
        predicted.items() & expected.items()
    ) >= 0.98 * len(expected)


def test_neural_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_folder, rows_of
):
    counts_by_split = {True: Counter(), False: Counter()}
    for row in rows_of("documents"):
        counts_by_split[compute_fold(row, 7) == 2].update(
            [*lower_words(row["text"]), None]
        )
    smoothed_total = counts_by_split[False].total() + len(counts_by_split[False]) + 1
    expected = sum(
        count * log10((counts_by_split[False][token] + 1) / smoothed_total)
        for token, count in counts_by_split[True].items()
    )
    scores_df = queries.document_likelihood(spark, sample_folder).filter("held_out")
    baseline_score, model_score = scores_df.selectExpr(
        "sum(base_score)", "sum(score)"
    ).first()

    assert (
        baseline_score == pytest.approx(expected, rel=1e-10)
        and model_score > 0.97 * baseline_score
    )


def test_pii_counts_and_digests_match_brute_force(spark, sample_folder, rows_of):
    def build_expected_row(row: dict) -> tuple:
        spans = find_pii_spans_brute_force(row["text"] or "")
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        kinds = [kind for kind, _, _ in spans]
        return (
            row["doc_id"],
            *map(kinds.count, REFERENCE_PII_RULES),
            sha256(serialized_spans.encode()).hexdigest(),
        )

    pii_df = queries.personal_data(spark, sample_folder).drop("spans")
    assert values(pii_df) == sorted(map(build_expected_row, rows_of("documents")))


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_folder, rows_of
):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].casefold()))

    benchmark_texts = list(map(normalize_text, rows_of("benchmark")))
    contaminated_ids = [
        row["doc_id"]
        for row in rows_of("documents")
        if any(map(normalize_text(row).__contains__, benchmark_texts))
    ]

    flagged_df = queries.benchmark_leaks(spark, sample_folder).filter("contaminated")
    assert values(flagged_df, "doc_id") == sorted(contaminated_ids) != []


def test_page_text_matches_article_element(spark, sample_folder, rows_of):
    def extract_article(row: dict) -> tuple:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", row["html"])[1]
        )
        cleaned = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, cleaned))
        return row["page_id"], row["url"], text, len(text)

    assert values(queries.page_text(spark, sample_folder)) == sorted(
        map(extract_article, rows_of("pages"))
    )
