import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from fillhouse.sources.scratch import materialize
from tests.compare import values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, make_df


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_df(
        spark,
        {"item_id": pa.int64(), "text": pa.string()},
        [(1, generate_text(77, 20))],
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rows = [
        (1, generate_text(1, 300), "en"),
        (2, generate_text(1, 300) + " thereon", "en"),
        (3, f"{generate_text(3, 50)} {generate_text(77, 20)}", "en"),
        # Synthetic email address.
        (4, generate_text(4, 300, "de") + " someone@host.example", "de"),
        (5, generate_text(5, 300, "es"), "es"),
        (6, "совсем другой язык", None),
        *(row for row in EDGE_CASE_ROWS if row[0] != 9005),
    ]
    input_df = docs_df = documents(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    stage_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        stage_ids[name] = values(docs_df, "doc_id")
        assert docs_df.dtypes == input_df.dtypes
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)

    edge_case_ids = [9006, 9007, 9008, 9009, 9009, None]
    assert stage_ids["language_id"] == [
        1,
        2,
        3,
        4,
        5,
        *edge_case_ids[:3],
        *edge_case_ids[2:],
    ]
    assert stage_ids["near_dedup"] == [1, 3, 4, 5, *edge_case_ids]
    assert (
        stage_ids["decontamination"]
        == stage_ids["pii"]
        == values(chunks_df.filter("piece = 0"), "doc_id")
        == [1, 4, 5, *edge_case_ids]
    )
    redacted_text = generate_text(4, 300, "de") + " <EMAIL>"
    assert values(docs_df.exceptAll(input_df), "doc_id", "text", "n_chars") == [
        (4, redacted_text, len(redacted_text))
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[1:-1]))
def test_intermediate_stages_preserve_null_and_empty_texts(spark, folder, stage):
    blank_df = documents(spark, EDGE_CASE_ROWS[:3])
    assert values(
        dict(corpus_pipeline.STAGES)[stage](spark, blank_df, folder)
    ) == values(blank_df)


def test_empty_input(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
