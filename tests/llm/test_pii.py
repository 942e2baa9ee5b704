"""All names, addresses, numbers and keys in these tests are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

from fillhouse.llm.pii import find_pii, train_span_model, redact_documents
from fillhouse.llm.weak_labels import estimate_accuracies, fit_classifier
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    sorted_rows,
    generate_text,
)

KEY = "0a1b2c3d4e5f" * 3


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in "0123456789"]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_pii_spans_brute_force(text: str) -> list[tuple]:
    rules = REFERENCE_PII_RULES.items()
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def prior_model(spark):
    return train_span_model(documents(spark, []))


def test_base_spans_match_brute_force(spark, prior_model):
    rng = random.Random(1)
    fragments = [
        *"a@.+- (😀é\n",
        "b.c",
        "x@y.z",
        "1.2.",
        "255",
        "256",
        "007",
        "4242",
        "4242 4242 4242",
        "+1 (555) 010-",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(2000)
    ]
    pii_df = find_pii(documents(spark, rows), prior_model)
    base_spans = sorted_rows(
        (row.doc_id, [span[:3] for span in row.spans if span.base])
        for row in pii_df.collect()
    )

    assert_no_python_udfs(pii_df)
    assert base_spans == [
        (doc_id, find_pii_spans_brute_force(text)) for doc_id, text in rows
    ]
    assert {
        kind for _, spans in base_spans for kind, _, _ in spans
    } == REFERENCE_PII_RULES.keys()


def test_labeling_functions_detect_pii_without_false_positives(spark):
    cases = {
        "Yesterday Maria Lopez wrote to Dr. Quill.": "Yesterday <NAME> wrote to <NAME>.",
        "My name is Zed Quux, from New York.": "My name is <NAME>, from New York.",
        f'token = "{KEY}" in commit {KEY}': f'token = "<SECRET>" in commit {KEY}',
        "call (212) 555-0100 or +1 (212) 555-0100": "call <LOCAL_PHONE> or <PHONE>",
        "ssn 123-45-6789, part 000-45-6789": "ssn <NATIONAL_ID>, part 000-45-6789",
        "pay DE89 3704 0044 0532 0130 00 now": "pay <IBAN> now",
        "she lives at 12 Elm Tree Road.": "she lives at <STREET_ADDRESS>.",
        "born on 1.2.1990; shipped on 3.4.2020": "born on <BIRTH_DATE>; shipped on 3.4.2020",
        "card 4242 4242 4242 4241, order 4242424242424241": "card <ACCOUNT_NUMBER>, order 4242424242424241",
        "😀 a@1.2.3.4 and 4242424242424242@b.example": "😀 <EMAIL> and <EMAIL>",
    }
    clean_texts = [
        "The General Public License, version 3.",
        "Thon Ered and more",
        generate_text(1, 500),
    ]
    cases |= dict(zip(clean_texts, clean_texts))
    docs_df = documents(spark, enumerate(cases))

    assert values(
        redact_documents(docs_df, train_span_model(docs_df)), "doc_id", "text"
    ) == list(enumerate(cases.values()))


def test_splits_adjacent_numbers_into_separate_spans(spark):
    cases = {
        "paid by 4242 4242 4242 4242 12/29 today": "paid by <RUN_ON_CARD> 12/29 today",
        "4242424242424242 5555555555554444": "<RUN_ON_CARD> <RUN_ON_CARD>",
        "at +1 (212) 555-0100 192.0.2.17 today": "at <RUN_ON_PHONE> <IP> today",
        "at +1 (212) 555-0100 4242 4242 4242 4242": "at <RUN_ON_PHONE> <RUN_ON_CARD>",
        "at +44 20 7946 0958. 2024 went well": "at <RUN_ON_PHONE>. 2024 went well",
    }
    clean_texts = [
        "4242424242424241 4242424242424243",
        "in 1999 2000 2001 2002 2003 2004",
        "0.4242424242424242 12345",
    ]
    cases |= dict(zip(clean_texts, clean_texts))
    docs_df = documents(spark, enumerate(cases))

    assert values(
        redact_documents(docs_df, train_span_model(docs_df)), "doc_id", "text"
    ) == list(enumerate(cases.values()))


def test_number_failing_checksum_is_redacted_only_with_context_keyword(spark):
    no_keyword_rows = [
        (n, f"{generate_text(n, 5)} 4242424242424241 {generate_text(n + 50, 5)}")
        for n in range(1, 30)
    ]
    docs_df = documents(spark, [(0, "my card 4000000000000001"), *no_keyword_rows])
    redacted_rows = values(
        redact_documents(docs_df, train_span_model(docs_df)), "doc_id", "text"
    )

    assert redacted_rows == [(0, "my card <ACCOUNT_NUMBER>"), *no_keyword_rows]


def test_adversarial_and_edge_case_rows_are_unchanged(spark):
    adversarial_rows = [
        (1, "1" * 200_000),
        (2, "1 " * 100_000),
        (3, "a" * 200_000 + "@"),
        (4, "Aa " * 3_000),
    ]
    docs_df = documents(spark, adversarial_rows + EDGE_CASE_ROWS).withColumn(
        "n_chars", length("text").cast("long")
    )
    redacted_df = redact_documents(docs_df, train_span_model(docs_df))

    assert_no_python_udfs(redacted_df)
    assert redacted_df.columns == docs_df.columns and values(redacted_df) == values(
        docs_df
    )


def test_redacts_long_text_with_thousands_of_spans(spark, prior_model):
    text = (
        "".join(f"é😀 {'x' * (n % 9)} user{n}@host.example " for n in range(5000))
        + "a@"
        + "b." * 50_000
        + "c"
    )
    docs_df = documents(spark, [(1, text)]).withColumn("n_chars", lit(0))
    expected = re.sub(r"\S+@\S+", "<EMAIL>", text)

    assert values(redact_documents(docs_df, prior_model), "text", "n_chars") == [
        (expected, len(expected))
    ]


def test_empty_input(spark, prior_model):
    assert find_pii(documents(spark, []), prior_model).collect() == []


def test_estimates_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.8, 0.7, 0.6])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, labels, -labels) * (
        rng.random((50_000, 4)) < 0.7
    )

    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_downweights_labeling_function_that_conflicts_with_others(spark, prior_model):
    # In these rows, "key" always precedes a value that the format and boundary labeling functions reject as a secret.
    misleading_rows = [(n, f"key {10**22 + n}@") for n in range(1, 200)]
    ambiguous_df = documents(spark, [(0, f"key {KEY}")])
    model = train_span_model(documents(spark, misleading_rows))

    assert (
        model.accuracies["secret"]["context_before"]
        < 0.6
        < 0.9
        < model.accuracies["secret"]["format"]
    )
    assert [
        len(find_pii(ambiguous_df, m).first().spans) for m in (prior_model, model)
    ] == [1, 0]


def test_classifier_generalises_to_spans_without_votes():
    votes = np.repeat([[1, 1], [-1, -1]], 200, axis=0)
    weights = fit_classifier(
        votes, np.repeat([[0], [1]], 200, axis=0), np.array([0.9, 0.9]), buckets=3
    )

    assert weights[0] > 1.5 and weights[1] < -1.5 and weights[2] == 0
