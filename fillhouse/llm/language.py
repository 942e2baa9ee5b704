"""Language identification by word-first backoff (Jauhiainen, Lindén and Jauhiainen, VarDial 2016).

A word in any language's vocabulary is scored by its log frequency in each language. Out-of-vocabulary words back
off to the mean score of their known character n-grams, using the longest length with a match. The language with
the highest total score is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log10

from fillhouse.llm.batches import (
    Columns,
    map_blocks,
    broadcast_model,
    apply_text_udf,
    sanitize_text,
)
from fillhouse.llm.words import (
    Words,
    hash_strings,
    segment_offsets,
    concat_ranges,
    to_python_strings,
    window_hashes,
)
from fillhouse.operators.joins import skew_join
from fillhouse.sources.scratch import advance_state, materialize, release

UNDETERMINED = "und"

# 16 bytes per entry.
MAX_MODEL_ENTRIES = 20_000_000

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"
_WHOLE_WORD = 0


@dataclass(frozen=True)
class LanguageModel:
    """Parallel arrays of feature hash (word or n-gram), language index and gain, sorted by `features`.

    A gain is the feature's log10 frequency in a language minus the penalty score for an unseen feature.
    """

    languages: list[str]
    longest_ngram: int
    features: np.ndarray
    language_numbers: np.ndarray
    gains: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return `lang_pred` and `score` for each text."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = _tokenize_words(texts)
        gains, is_matched = self._score_words(words.vocabulary)
        word_counts = np.maximum(words.lengths, 1)
        # Words are strongly correlated, so scale the evidence to grow with the square root of the word count.
        log_scores = np.array(
            [words.total(language_gains) for language_gains in gains]
        ) / np.sqrt(word_counts)
        posterior = 1 / (10 ** (log_scores - log_scores.max(axis=0))).sum(axis=0)
        predictions = np.array(self.languages, object)[log_scores.argmax(axis=0)]
        return {
            "lang_pred": np.where(words.lengths > 0, predictions, UNDETERMINED),
            "score": posterior * words.total(is_matched) / word_counts,
        }

    def _score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a (language, word) gain matrix and a mask of words that match at least one feature."""
        gains, is_matched = self._look_up(
            hash_strings(words), np.arange(len(words)), len(words)
        )
        for width in range(self.longest_ngram, 0, -1):
            unmatched = np.flatnonzero(~is_matched)
            word_indices, ngram_hashes = _hash_ngrams(words.take(unmatched), width)
            gains[:, unmatched], is_matched[unmatched] = self._look_up(
                ngram_hashes, word_indices, len(unmatched)
            )
        return gains, is_matched

    def _look_up(
        self, features: np.ndarray, word_indices: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gain per language over its matched features, and a mask of words with a match."""
        order = np.argsort(features, kind="stable")
        features = features[order]
        word_indices = word_indices[order]
        starts = np.searchsorted(self.features, features)
        language_counts = np.searchsorted(self.features, features, "right") - starts
        entries = concat_ranges(starts, language_counts)
        flat_indices = self.language_numbers[entries].astype(
            np.int64
        ) * n_words + np.repeat(word_indices, language_counts)
        gain_sums = np.bincount(
            flat_indices, self.gains[entries], len(self.languages) * n_words
        )
        match_counts = np.bincount(word_indices[language_counts > 0], minlength=n_words)
        return (
            gain_sums.reshape(len(self.languages), n_words)
            / np.maximum(match_counts, 1),
            match_counts > 0,
        )


def train_language_model(
    labelled: DataFrame, longest_ngram: int = 5, min_frequency: float = 1e-6
) -> LanguageModel:
    """Train a model from word and n-gram counts over the full `text` of each row with a non-null `lang`.

    A feature is kept for a language if it accounts for at least `min_frequency` of that language's words, or of its
    n-grams of the same length. This caps each group at 1 / `min_frequency` entries regardless of corpus size. Texts
    without letters are ignored, duplicate rows are counted each time, and empty input yields a model with no languages.
    """

    def count_features(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            words = block["word"]
            labels = block["lang"].dictionary_encode()
            for width in range(longest_ngram + 1):
                is_word = width == _WHOLE_WORD
                word_indices, features = (
                    (np.arange(len(words)), hash_strings(words))
                    if is_word
                    else _hash_ngrams(words, width)
                )
                columns = {
                    "lang": labels.take(word_indices),
                    "feature": features.view(np.int64),
                    "n": block["n"].take(word_indices),
                }
                sums = (
                    pa.table(columns)
                    .group_by(["lang", "feature"], use_threads=False)
                    .aggregate([("n", "sum")])
                )
                lang, feature, n = (
                    sums[name].combine_chunks() for name in ("lang", "feature", "n_sum")
                )
                yield {
                    "lang": lang,
                    "width": np.full(len(n), width),
                    "feature": feature,
                    "n": n,
                }

    texts = labelled.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    word_counts = map_blocks(texts, _count_words, "lang string, word string, n long")
    word_counts = word_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    feature_counts = map_blocks(
        word_counts, count_features, "lang string, width int, feature long, n long"
    )
    feature_counts = materialize(
        feature_counts.groupBy("lang", "width", "feature").agg(F.sum("n").alias("n"))
    )
    totals = feature_counts.groupBy("lang", "width").agg(F.sum("n").alias("total"))
    frequency = col("n") / col("total")
    feature_gains = advance_state(
        feature_counts,
        skew_join(feature_counts, totals, ["lang", "width"])
        .filter(frequency >= min_frequency)
        .select(
            "feature",
            "lang",
            log10(frequency / (min_frequency / 10)).cast("float").alias("gain"),
        ),
    )
    if (n_entries := feature_gains.count()) > MAX_MODEL_ENTRIES:
        raise ValueError(
            f"A model of {n_entries} entries is too large to broadcast. Raise min_frequency."
        )
    entries = feature_gains.toArrow()
    release(feature_gains)
    languages = sorted(entries["lang"].unique().to_pylist())
    language_indices = pc.index_in(
        entries["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    features = entries["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    return LanguageModel(
        languages,
        longest_ngram,
        features[order],
        language_indices[order],
        entries["gain"].to_numpy()[order],
    )


def identify_language(
    spark: SparkSession, model: LanguageModel, text: str | Column = "text"
) -> Column:
    """Return a struct column of `lang_pred` and a `score` from 0 to 1, based only on the full text.

    The score is the predicted language's probability times the fraction of words that match any feature, so text
    in an unknown script scores 0. Null texts and texts without letters return `und` with score 0, as do all texts
    if the model has no languages. Ties go to the language that sorts first.
    """
    model_broadcast = broadcast_model(spark, model)
    return apply_text_udf(
        spark,
        lambda texts: model_broadcast.value.predict(texts),
        "lang_pred string, score double",
        text,
    )


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows whose language score is positive and at least `min_score`.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    score = identify_language(documents.sparkSession, model)["score"]
    return documents.filter(score >= min_score if min_score > 0 else score > 0)


def _tokenize_words(texts: pa.Array) -> Words:
    words = Words.of(texts)
    return Words(pc.utf8_lower(words.vocabulary), words.codes, words.bounds).matches(
        _WORD_PATTERN
    )


def _count_words(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block in blocks:
        words = _tokenize_words(block["text"])
        labels = block["lang"].dictionary_encode()
        token_labels = np.repeat(
            labels.indices.to_numpy().astype(np.int64), words.lengths
        )
        packed_keys, counts = np.unique(
            token_labels << 32 | words.codes, return_counts=True
        )
        label_indices, word_indices = np.divmod(packed_keys, 1 << 32)
        yield {
            "lang": labels.dictionary.take(label_indices),
            "word": words.vocabulary.take(word_indices),
            "n": counts,
        }


def _hash_ngrams(words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each character n-gram. If `width` > 1, words are space-padded at both ends."""
    padding = " " if width > 1 else ""
    padded = pc.binary_join_element_wise(padding, words, padding, "")
    code_points = np.frombuffer(
        "".join(to_python_strings(padded)).encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(padded).to_numpy()
    _, ngram_hashes = window_hashes(code_points, segment_offsets(lengths), width)
    return (
        np.repeat(np.arange(len(words)), np.maximum(lengths - width + 1, 0)),
        ngram_hashes,
    )
