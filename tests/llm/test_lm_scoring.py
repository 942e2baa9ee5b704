import random
from collections import Counter
from math import isfinite, log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fillhouse.llm import lm_scoring
from fillhouse.llm.recurrent import END, GatedNetwork
from fillhouse.llm.words import segment_offsets
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    lower_words,
    generate_text,
)


@pytest.fixture
def network():
    untrained = GatedNetwork.untrained(np.arange(1.0, 17), embedding=3, hidden=4)
    return untrained.with_flat(
        np.random.default_rng(1).normal(0, 0.7, len(untrained.flat()))
    )


def reference_log_probs(network: GatedNetwork, units) -> list[float]:
    w = network.weights
    state = np.zeros(4)
    prev_unit = END
    log_probs = []
    for unit in units:
        input_proj = w["input"] @ w["embedding"][prev_unit] + w["gate_bias"][:, 0]
        hidden_proj = w["recurrent"] @ state
        update, reset = np.split(1 / (1 + np.exp(-(input_proj + hidden_proj)[:8])), 2)
        state = update * state + (1 - update) * np.tanh(
            input_proj[8:] + reset * hidden_proj[8:]
        )
        class_scores = np.exp(w["class"] @ state + w["class_bias"][:, 0])
        member_scores = np.exp(
            w["member"][unit // 4] @ state + w["member_bias"][unit // 4, :, 0]
        )
        log_probs.append(
            np.log(
                class_scores[unit // 4]
                / class_scores.sum()
                * member_scores[unit % 4]
                / member_scores.sum()
            )
        )
        prev_unit = unit
    return log_probs


def test_hidden_state_resets_only_at_document_boundaries(network):
    rng = np.random.default_rng(2)
    sequences = [
        [*rng.integers(1, 16, length), END]
        for length in [0, 15, 16, 17, 9000, *range(60)]
    ]
    actual = network.log_probabilities(
        np.concatenate(sequences).astype(np.uint16),
        segment_offsets(list(map(len, sequences))),
    )

    assert actual == pytest.approx(
        [
            log_prob
            for sequence in sequences
            for log_prob in reference_log_probs(network, sequence)
        ],
        abs=1e-5,
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(3)
    sequence = np.array([*rng.integers(1, 16, 5), END, *rng.integers(1, 16, 4), END])
    window = (
        np.roll(sequence, 1)[:, None],
        sequence[:, None],
        np.ones((len(sequence), 1), bool),
    )
    gradients, _ = network.gradients(*window, np.zeros((4, 1)))

    def compute_loss(delta: np.ndarray) -> float:
        perturbed = network.with_flat(network.flat() + delta)
        return -np.mean(
            reference_log_probs(perturbed, sequence[:6])
            + reference_log_probs(perturbed, sequence[6:])
        )

    numerical_gradients = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.flat()))
    ]
    assert GatedNetwork(gradients).flat() == pytest.approx(
        numerical_gradients, abs=1e-7
    )


def test_counts_and_base_scores_match_brute_force(spark):
    rows = [(n, generate_text(n, n).title()) for n in range(60)] + EDGE_CASE_ROWS
    held_out_ids = {
        doc_id for doc_id, _ in rows if doc_id is not None and doc_id % 3 == 0
    }
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id not in held_out_ids
        for token in [*lower_words(text), None]
    )
    total = counts.total()

    def compute_expected_row(doc_id: int, text: str) -> tuple:
        token_counts = [counts[token] for token in [*lower_words(text), None]]
        base_score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
        )
        return (
            doc_id,
            doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            base_score,
        )

    actual = values(
        lm_scoring.score_documents(documents(spark, rows), col("doc_id") % 3 == 0)
    )
    expected = sorted_rows(compute_expected_row(*row) for row in rows)

    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert all(isfinite(score) and score < 0 for *_, score, _ in actual)


def test_training_learns_word_order_and_excludes_held_out_documents(spark):
    rng = random.Random(4)
    sequences = [[f"w{(start + n) % 20}" for n in range(60)] for start in range(302)]
    rng.shuffle(sequences[301])
    rows = [
        *enumerate(map(" ".join, sequences)),
        *((n, "only held out") for n in range(302, 400)),
    ]
    corpus = lm_scoring.encode_corpus(
        documents(spark, rows), col("doc_id") >= 300, classes=8
    )
    scores_df = lm_scoring.score_corpus(
        corpus, lm_scoring.train_network(corpus)
    ).filter("held_out")
    ordered, shuffled, unseen = scores_df.orderBy("doc_id").take(3)

    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 2 < 20 < shuffled.perplexity
    assert (unseen.n_tokens, unseen.n_known) == (4, 1) and unseen.perplexity > 1000


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, "a b")], [(3, 0, 0, 0.0)])])
def test_empty_training_set(spark, rows, expected):
    scores_df = lm_scoring.score_documents(documents(spark, rows), lit(True))
    assert (
        values(scores_df, "n_tokens", "n_known", "train_tokens", "base_score")
        == expected
    )


def test_top_512_words_are_encoded_as_distinct_units(spark):
    text = " ".join(f"w{index}ing" for index in range(512))
    corpus = lm_scoring.encode_corpus(documents(spark, [(1, text)]), lit(False))
    [units] = values(corpus.documents, "units")
    assert len(set(np.frombuffer(units, "<u2")) - {END}) == 512
