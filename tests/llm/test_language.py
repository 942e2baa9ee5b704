import pyarrow as pa
import pytest

from fillhouse.llm.language import (
    identify_language,
    filter_identified_documents,
    train_language_model,
)
from tests.compare import values
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    # "thingtion" has English n-grams but appears only in the German training data.
    rows += [
        (100, "thingtion " * 3, "de"),
        (101, None, "en"),
        (102, "123", "xx"),
        (103, "unlabelled", None),
    ]
    return train_language_model(documents(spark, rows))


def predict(model, *texts):
    predictions = model.predict(pa.array(texts))
    return list(zip(predictions["lang_pred"], predictions["score"]))


def test_identifies_language_of_unseen_texts(model):
    expected = [lang for lang in SYLLABLES for _ in range(100)]
    predictions = predict(
        model, *(generate_text(1000 + n, 3, lang) for n, lang in enumerate(expected))
    )

    assert model.languages == ["de", "en", "es"]
    assert (
        sum(
            lang == expected_lang
            for (lang, _), expected_lang in zip(predictions, expected)
        )
        >= 297
    )


def test_known_word_takes_precedence_over_ngrams(model):
    assert [
        lang for lang, _ in predict(model, "thingtion", "THINGTION!", "thtioning")
    ] == ["de", "de", "en"]


def test_unknown_word_backs_off_to_character_unigrams(model):
    (lang, score), unknown_script = predict(model, "жжñжж", "жжж")

    assert lang == "es" and score > 0.9
    assert unknown_script == ("de", 0)


def test_long_text_is_not_truncated(model):
    assert (
        predict(model, generate_text(1, 20_000) + " " + generate_text(2, 30_000, "es"))[
            0
        ][0]
        == "es"
    )


def test_edge_case_rows(spark, model):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    predictions = values(
        docs_df.select("doc_id", identify_language(spark, model).alias("f")),
        "doc_id",
        "f.lang_pred",
        "f.score",
    )
    filtered_df = filter_identified_documents(docs_df, model)

    assert predictions[:4] == [
        (doc_id, "und", 0) for doc_id in (9001, 9002, 9003, 9004)
    ]
    assert [lang for _, lang, _ in predictions[7:]] == ["en", "en", "de", "es", "en"]
    assert all(lang != "und" and 0 <= score <= 1 for _, lang, score in predictions[4:])
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id") == [
        doc_id for doc_id, _, score in predictions if score >= 0.5
    ]


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    )
    assert predict(tied_model, "words") == [("a", 0.5)]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_df = documents(spark, [])
    model = train_language_model(empty_df)

    assert predict(model, "words") == [("und", 0)]
    assert values(
        filter_identified_documents(
            documents(spark, [(1, "words"), (2, "2"), (3, None)]), model
        ),
        "doc_id",
    ) == [1]
    assert empty_df.select(identify_language(spark, model)).collect() == []
