import random
import re
from collections import Counter

from fillhouse.llm import quality
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    generate_text,
    split_words,
)


def compute_quality_metrics_brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\n", "A ", "é#\t", "\n", "<b>\r\n", " "]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(300)
    ] + EDGE_CASE_ROWS
    metrics_df = quality.compute_quality_metrics(documents(spark, rows))

    assert values(metrics_df, "doc_id", *quality.MEASUREMENTS[:5]) == sorted_rows(
        (n, *compute_quality_metrics_brute_force(t)) for n, t in rows
    )


def test_each_rule_sets_its_own_failure_bit(spark):
    words = generate_text(1, 40).split()
    text_by_failed_rule = {
        "": " ".join(words),
        "too_short": None,
        "repeated_phrases": " ".join(words + words[:10]),
        "symbols": "# ".join(words),
        "repeated_lines": "\n".join(
            [*words[:8], words[0], words[2], words[4], words[6]]
        ),
        "odd_word_length": " ".join(word * 9 for word in words),
        "few_letters": " ".join(f"{word} {100 + n}" for n, word in enumerate(words)),
        "bullets": "\n".join(
            "- " + " ".join(words[i : i + 5]) for i in range(0, 40, 5)
        ),
        "ellipses": "...\n".join(" ".join(words[i : i + 5]) for i in range(0, 40, 5)),
        "shouting": " ".join(words).upper(),
        "stuttering": " ".join(f"{word} {word}" for word in words),
    }
    result_df = quality.apply_policy(
        quality.compute_quality_metrics(
            documents(spark, enumerate(text_by_failed_rule.values()))
        )
    )

    assert values(result_df, "doc_id", "failed_rules", "failure_bits", "kept") == [
        (doc_id, rule, quality.RULE_BITS.get(rule, 0), not rule)
        for doc_id, rule in enumerate(text_by_failed_rule)
    ]


def test_value_at_threshold_passes(spark):
    words = [f"word{n}" for n in range(45)]
    word_lists = [words[:10], words[:9], words + words[:5], words[:44] + words[:5]]
    metrics_df = quality.compute_quality_metrics(
        documents(spark, enumerate(map(" ".join, word_lists)))
    )

    assert values(
        quality.apply_policy(metrics_df, quality.MINIMAL), "doc_id", "kept"
    ) == [
        (0, True),
        (1, False),
        (2, True),
        (3, False),
    ]


def test_policies_and_ablations_require_only_stored_metrics(spark):
    short_bit, repeats_bit, symbols_bit = (
        quality.RULE_BITS[rule] for rule in ("too_short", "repeated_phrases", "symbols")
    )
    rows = [
        (0, 50),
        (short_bit, 5),
        (short_bit, 6),
        (short_bit | repeats_bit, 7),
        (symbols_bit, 80),
    ]
    metrics_df = spark.createDataFrame(rows, "failure_bits long, n_words long")
    policies = [
        quality.MINIMAL,
        quality.QualityPolicy("trial", ("too_short", "symbols")),
    ]

    assert [
        quality.apply_policy(metrics_df, policy).filter("kept").count()
        for policy in policies
    ] == [2, 1]
    assert values(quality.ablate_rules(metrics_df, policies)) == [
        ("trial", "symbols", 1, 1, 1, 80),
        ("trial", "too_short", 1, 3, 3, 18),
        ("v1", "repeated_phrases", 2, 1, 0, 0),
        ("v1", "too_short", 2, 3, 2, 11),
    ]


def test_empty_input(spark):
    metrics_df = quality.compute_quality_metrics(documents(spark, []))
    assert (
        quality.apply_policy(metrics_df).collect()
        == quality.ablate_rules(metrics_df).collect()
        == []
    )
