"""Finding and redacting personal data by weak supervision, with built-in expressions alone.

Well-formed e-mail addresses, IP addresses, card and phone numbers are always spans. For names, secrets and other
doubtful candidates, regex, gazetteer and context labelers vote. Their agreement over the whole corpus shows how
reliable each is, and the weighted votes train the classifier that decides. Finding spans shuffles nothing.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    count,
    element_at,
    exp,
    explode,
    floor,
    from_json,
    get,
    greatest,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from fillhouse.llm.arrays import let, prefix_scan
from fillhouse.llm.pii_labelers import (
    BASE_KINDS,
    KINDS,
    LABELERS,
    LEARNED_KINDS,
    find_candidates,
    is_base_span,
    is_open,
    apply_labelers,
)
from fillhouse.llm.weak_labels import estimate_accuracies, fit_classifier
from fillhouse.sources.scratch import materialize, release

_NUM_FEATURES = 5
_NUM_BUCKETS = 512
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class SpanModel:
    """By learned kind: the estimated accuracy of each labeler, and the weights of the span classifier."""

    accuracies: dict[str, dict[str, float]]
    weights: dict[str, list[float]]

    def probability(self, candidate: Column) -> Column:
        """The chance that a candidate of a learned kind is personal data."""
        table = json.dumps(
            [self.weights.get(kind.name, []) for kind in KINDS], separators=(",", ":")
        )
        weights = from_json(lit(table), "array<array<double>>")[candidate["kind"]]
        ballots = transform(
            apply_labelers(candidate),
            lambda vote, labeler: _NUM_BUCKETS + 3 * labeler + 1 + vote,
        )
        log_odds = aggregate(
            concat(_extract_features(candidate), ballots),
            lit(0.0),
            lambda s, n: s + weights[n],
        )
        return 1 / (1 + exp(-log_odds))


def train_span_model(
    documents: DataFrame, max_training_spans: int = 50_000
) -> SpanModel:
    """Estimate the labelers' accuracies from every candidate of every `text`, and train the classifier.

    Only the count of each pattern of votes is collected, and for the classifier a sample, drawn by hash, of at
    most `max_training_spans` distinct examples. A corpus without candidates gives the prior beliefs.
    """
    found = documents.select(
        explode(_get_unresolved_candidates(col("text"))).alias("found")
    )
    candidate = col("found")
    described = found.select(
        "found.kind",
        apply_labelers(candidate).alias("votes"),
        _extract_features(candidate).alias("features"),
    )
    examples = materialize(
        described.groupBy("kind", "votes", "features").agg(count("*").alias("n"))
    )
    patterns = sorted(
        examples.groupBy("kind", "votes").agg(F.sum("n").alias("n")).collect()
    )
    sample = (
        examples.orderBy(xxhash64("kind", "votes", "features"))
        .limit(max_training_spans)
        .collect()
    )
    release(examples)

    def matrix(rows: list, kind: int, field: str, width: int) -> np.ndarray:
        return np.array(
            [row[field] for row in rows if row.kind == kind], np.int64
        ).reshape(-1, width)

    accuracies, weights = {}, {}
    for number, kind in enumerate(LEARNED_KINDS, len(BASE_KINDS)):
        counts = matrix(patterns, number, "n", 1).ravel()
        estimated = estimate_accuracies(
            matrix(patterns, number, "votes", len(LABELERS)), counts
        )
        seen = matrix(sample, number, "votes", len(LABELERS)), matrix(
            sample, number, "features", _NUM_FEATURES
        )
        accuracies[kind.name] = dict(zip(LABELERS, estimated.tolist()))
        weights[kind.name] = (
            fit_classifier(*seen, estimated, _NUM_BUCKETS).round(3).tolist()
        )
    return SpanModel(accuracies, weights)


def detect_pii_spans(
    text: Column, model: SpanModel, min_probability: float = 0.75
) -> Column:
    """The spans of a whole text, by `start` and then kind: `kind`, `start`, `end`, `base` and `probability`.

    Positions are code points from 0, end exclusive. Spans of different kinds may overlap or start together. Base
    spans have probability 1. Null and empty texts have no spans, and equal texts have equal ones.
    """

    def span(candidate: Column, probability: Column) -> Column:
        return struct(
            *(candidate[name].alias(name) for name in ("start", "kind", "end")),
            probability.alias("p"),
        )

    def named(found: Column) -> Column:
        return struct(
            lit([kind.name for kind in KINDS])[found["kind"]].alias("kind"),
            found["start"].alias("start"),
            found["end"].alias("end"),
            (found["kind"] < len(BASE_KINDS)).alias("base"),
            found["p"].alias("probability"),
        )

    base = transform(
        F.filter(find_candidates(text, BASE_KINDS), is_base_span),
        lambda each: span(each, lit(1.0)),
    )
    judged = transform(
        _get_unresolved_candidates(text),
        lambda each: span(each, model.probability(each)),
    )
    accepted = F.filter(judged, lambda each: each["p"] >= min_probability)
    return transform(sort_array(concat(base, accepted)), named)


def find_pii(documents: DataFrame, model: SpanModel) -> DataFrame:
    """`doc_id` and the `spans` of every row, whether or not ids are null or repeated. Other columns are ignored."""
    return documents.select(
        "doc_id", detect_pii_spans(col("text"), model).alias("spans")
    )


def redact_documents(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Every row, with each span of `text` replaced by its kind, as in `<EMAIL>`, and `n_chars` counted anew.

    Overlapping spans become one placeholder, that of the first. A null text stays null, and a text without spans
    and all other columns stay as they are.
    """
    text = col("text")
    redacted = let(
        detect_pii_spans(text, model),
        lambda s: when(size(s) > 0, _redact(text, s)).otherwise(text),
    )
    result = documents.withColumn("text", redacted)
    return (
        result.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in result.columns
        else result
    )


def _get_unresolved_candidates(text: Column) -> Column:
    return F.filter(find_candidates(text, LEARNED_KINDS), is_open)


def _extract_features(candidate: Column) -> Column:
    """The buckets of a candidate's shape, its first and last characters, and the words before and after it."""
    value = shape = left(candidate["value"], lit(64))
    for characters, symbol in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]", "9")):
        shape = regexp_replace(shape, characters, symbol)
    traits = [
        shape,
        left(value, lit(4)),
        right(candidate["value"], lit(4)),
        lower(regexp_extract(candidate["before"], r"(\p{L}++)\P{L}*+\z", 1)),
        lower(regexp_extract(candidate["after"], r"\p{L}+", 0)),
    ]
    return array(
        *(
            pmod(F.hash(lit(number), trait), lit(_NUM_BUCKETS))
            for number, trait in enumerate(traits)
        )
    )


def _redact(text: Column, spans: Column) -> Column:
    """Finding a position in a string means reading up to it, so pieces are cut from short chunks of the text."""

    def rebuild(chunks: Column, reached: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            numbers = sequence(floor(start / _CHUNK_CHARS), floor(end / _CHUNK_CHARS))
            around = array_join(
                transform(numbers, lambda number: get(chunks, number.cast("int"))), ""
            )
            return substring(
                around,
                (start % _CHUNK_CHARS + 1).cast("int"),
                (end - start).cast("int"),
            )

        def up_to_placeholder(span: Column, place: Column) -> Column:
            piece = concat(
                between(reached[place], span["start"]),
                lit("<"),
                upper(span["kind"]),
                lit(">"),
            )
            return when(span["start"] >= reached[place], piece)

        rest = between(element_at(reached, -1), length(text))
        return concat(array_join(transform(spans, up_to_placeholder), ""), rest)

    cut = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    return let(
        cut,
        lambda chunks: let(
            prefix_scan(spans["end"], greatest),
            lambda reached: rebuild(chunks, reached),
        ),
    )
