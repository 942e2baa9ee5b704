"""Text quality filters: metrics are computed once, and filtering uses a bitmask of failed rules.

Persist the metrics to a table. A policy is a mask over the failure bits, so evaluating a new policy or running a
rule ablation never rescans the text. Most rules follow Rae et al., "Scaling Language Models" (2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
)

from fillhouse.llm.batches import Columns, apply_text_udf
from fillhouse.llm.words import Words, window_starts

REPEAT_WINDOW = 5

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_letter_words",
    "n_upper_words",
    "n_stutters",
)

# Failure condition for each rule. A rule's index is its bit position in persisted tables, so only append new rules.
RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_dup_lines > 1 and 100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 12 * n_words",
    "few_letters": "100 * n_letter_words < 70 * n_words",
    "bullets": "100 * n_bullet_lines > 90 * n_lines",
    "ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "shouting": "100 * n_upper_words > 60 * n_words",
    "stuttering": "100 * n_stutters > 30 * n_words",
}
RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass. Published versions must not be modified."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))


MINIMAL = QualityPolicy("v1", ("too_short", "repeated_phrases"))
LENIENT = QualityPolicy(
    "v2",
    (*MINIMAL.rules, "symbols", "repeated_lines", "odd_word_length", "few_letters"),
)
STANDARD = QualityPolicy(
    "v3", (*LENIENT.rules, "bullets", "ellipses", "shouting", "stuttering")
)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, the `MEASUREMENTS` of the full `text` and its `failure_bits`, without a shuffle.

    Words are split on ASCII whitespace, and blank lines are ignored. Null and empty texts get 0 for every metric
    and fail only `too_short`. A value exactly at a threshold passes. Each input row produces one output row, even
    if its id is null or duplicated; other columns are ignored.
    """
    schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    metrics = apply_text_udf(
        documents.sparkSession, _compute_text_metrics, schema, "text"
    )
    failures = (
        when(F.expr(expr), RULE_BITS[rule]).otherwise(0).cast("long")
        for rule, expr in RULES.items()
    )
    return (
        documents.select("doc_id", metrics.alias("measured"))
        .select("doc_id", "measured.*")
        .withColumn("failure_bits", reduce(Column.bitwiseOR, failures))
    )


def passes_policy(policy: QualityPolicy) -> Column:
    """Return a predicate that is true for metrics rows that pass every rule in the policy."""
    return _mask_failure_bits(policy.mask) == 0


def apply_policy(metrics_df: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add the `policy` version, a `kept` flag and the comma-separated `failed_rules` to each metrics row."""
    failed_rules = (
        when(_mask_failure_bits(RULE_BITS[rule]) != 0, rule) for rule in policy.rules
    )
    return metrics_df.withColumns(
        {
            "policy": lit(policy.version),
            "kept": passes_policy(policy),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def ablate_rules(
    metrics_df: DataFrame,
    policies: Sequence[QualityPolicy] = (MINIMAL, LENIENT, STANDARD),
) -> DataFrame:
    """Report the effect of removing each `rule` from each `policy`. Empty input produces no rows.

    `docs_kept` counts the documents that pass the policy, and `docs_failing` those that fail the rule.
    `docs_regained` and `words_regained` count the additional documents and words kept without the rule.
    """
    ablations = [
        struct(*(lit(value).alias(name) for name, value in fields.items()))
        for policy in policies
        for fields in (
            dict(policy=policy.version, rule=r, mask=policy.mask, bit=RULE_BITS[r])
            for r in policy.rules
        )
    ]
    is_only_failure = _mask_failure_bits(col("mask")) == col("bit")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        metrics_df.groupBy("failure_bits")
        .agg(count("*").alias("docs"), F.sum("n_words").alias("words"))
        .select("*", inline(array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("docs", _mask_failure_bits(col("mask")) == 0).alias("docs_kept"),
            sum_if("docs", _mask_failure_bits(col("bit")) != 0).alias("docs_failing"),
            sum_if("docs", is_only_failure).alias("docs_regained"),
            sum_if("words", is_only_failure).alias("words_regained"),
        )
    )


def _mask_failure_bits(mask: int | Column) -> Column:
    return col("failure_bits").bitwiseAND(mask)


def _compute_text_metrics(texts: pa.Array) -> Columns:
    words = Words.of(texts)
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    text_indices = words.owners()
    has_word = np.asarray(pc.not_equal(pc.ascii_trim_whitespace(lines.vocabulary), ""))
    distinct_lines = np.unique(
        (lines.owners() * len(has_word) + lines.codes)[has_word[lines.codes]]
    )
    is_consecutive_repeat = (np.diff(words.codes) == 0) & (np.diff(text_indices) == 0)

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    return {
        "n_words": words.lengths,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        "n_dup_lines": lines.total(has_word)
        - count_per_text(distinct_lines // len(has_word)),
        "n_repeat_words": count_per_text(
            text_indices[_in_repeated_window(words, text_indices)]
        ),
        "n_lines": lines.total(has_word),
        "n_bullet_lines": lines.total(
            pc.match_substring_regex(lines.vocabulary, r"^\s*[-*•‣▪]\s")
        ),
        "n_ellipsis_lines": lines.total(
            pc.match_substring_regex(lines.vocabulary, r"(\.\.\.|…)\s*$")
        ),
        "n_letter_words": words.total(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_upper_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "n_stutters": count_per_text(text_indices[1:][is_consecutive_repeat]),
    }


def _in_repeated_window(words: Words, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text.

    N-grams are grouped by text, then the groups are refined one word at a time, dropping singletons at each
    step. Grouping uses word codes rather than hashes, so the result is exact.
    """
    starts = window_starts(words.bounds, REPEAT_WINDOW)
    groups = text_indices[starts]
    for step in range(REPEAT_WINDOW):
        group_keys = (
            groups.astype(np.int64) * len(words.vocabulary) + words.codes[starts + step]
        )
        groups = pa.array(group_keys).dictionary_encode().indices.to_numpy()
        repeated = np.bincount(groups)[groups] > 1
        starts = starts[repeated]
        groups = groups[repeated]
    covered = np.zeros(len(words.codes), bool)
    for step in range(REPEAT_WINDOW):
        covered[starts + step] = True
    return covered
