"""Topic classification from market text, used to tag markets that were backfilled without tags.

The model is naive Bayes, stored as a table of counts by word and tag, so neither vocabulary nor tag count is limited.
Every market is scored against every tag in tiles, each pairing a hash bucket of markets with a hash bucket of tags.
A common word's counts are shuffled once per tile rather than per market, and a tile emits only each market's best tag.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    get,
    lit,
    ln,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    upper,
    when,
)

from fillhouse.models.learning import train_test_split
from fillhouse.operators.joins import skew_join
from fillhouse.operators.rows import keep_first
from fillhouse.sources.scratch import materialize

SMOOTHING = 0.05
# Tile sizes only control partitioning; they do not affect predictions.
MARKETS_PER_TILE = 2_048
TAGS_PER_TILE = 256

_WORD = r"\p{L}+"
# Sentinel keys for each tag's prior and unseen-word weights. They cannot collide with real words.
_PRIOR, _UNSEEN = "#prior", "#unseen"


def market_tag_model(markets: DataFrame) -> DataFrame:
    """Return a `predicted_tag` for every market with a question, using its first tag as the `label`.

    Markets with no in-vocabulary words get the most common tag.
    """
    label = get("tags", 0)
    # Descriptions are mostly fine print, where words mean something else, so uppercase them as separate features.
    words = concat(
        regexp_extract_all(lower("question"), lit(_WORD), 0),
        regexp_extract_all(upper(coalesce("description", lit(""))), lit(_WORD), 0),
    )
    examples = materialize(
        markets.filter("question is not null").select(
            "condition_id",
            label.alias("label"),
            when(label.isNull(), "unlabelled")
            .otherwise(train_test_split("condition_id"))
            .alias("split"),
            array_distinct(words).alias("words"),
        )
    )
    train_df = examples.filter("split = 'train'").withColumnRenamed("label", "tag")
    counts = materialize(
        train_df.select("tag", explode("words").alias("word"))
        .groupBy("word", "tag")
        .count()
    )
    tag_stats = train_df.groupBy("tag").agg(
        count("*").alias("markets"), F.sum(size("words")).alias("mentions")
    )
    most_common_tag = (
        tag_stats.orderBy(desc("markets"), "tag").limit(1).select("tag").scalar()
    )

    best_tags = keep_first(
        _best_tag_per_tile(examples, counts, tag_stats),
        ["condition_id"],
        [desc("score"), "tag"],
    )
    return examples.join(best_tags, "condition_id", "left").select(
        "condition_id",
        "label",
        "split",
        coalesce("tag", most_common_tag).alias("predicted_tag"),
    )


def _compute_weights(counts: DataFrame, tag_stats: DataFrame) -> DataFrame:
    """Compute the naive Bayes `weight` for each `word` and `tag`.

    A tag's log probability is its `_PRIOR` weight, plus its `_UNSEEN` weight for each in-vocabulary word of the
    market, plus the weights of those words that occurred with the tag in training.
    """
    vocab_size = counts.select("word").distinct().count()
    unseen_weight = ln(SMOOTHING / (col("mentions") + SMOOTHING * max(vocab_size, 1)))
    return (
        counts.select("word", "tag", log1p(col("count") / SMOOTHING).alias("weight"))
        .union(tag_stats.select(lit(_PRIOR), "tag", ln("markets")))
        .union(tag_stats.select(lit(_UNSEEN), "tag", unseen_weight))
    )


def _best_tag_per_tile(
    examples: DataFrame, counts: DataFrame, tag_stats: DataFrame
) -> DataFrame:
    """Return each market's most likely `tag` in each tag bucket, with its log probability as `score`.

    The scoring function is nested so that it is serialized with the task.
    """

    def score_tile(markets: pa.Table, model: pa.Table) -> pa.Table:
        entries = pc.list_flatten(model["weights"]).combine_chunks()
        tags = entries.field("tag").unique().sort()
        if not len(tags):
            return pa.table(
                {
                    "condition_id": markets["condition_id"][:0],
                    "tag": tags,
                    "score": np.zeros(0),
                }
            )
        tag_indices = pc.index_in(entries.field("tag"), tags).to_numpy()
        weights = entries.field("weight").to_numpy()
        end_offsets = np.cumsum(
            pc.list_value_length(model["weights"]).fill_null(0).to_numpy()
        )
        spans = dict(
            zip(model["word"].to_pylist(), map(slice, [0, *end_offsets], end_offsets))
        )

        words = markets["words"].combine_chunks()
        occurrences = pa.table(
            {"word": words.flatten(), "row": words.value_parent_indices()}
        )
        inverted_index = (
            occurrences.group_by("word", use_threads=False)
            .aggregate([("row", "list")])
            .sort_by("word")
        )
        scores = np.zeros((len(markets), len(tags)))
        in_vocab_counts = np.zeros((len(markets), 1))
        for word, postings in zip(
            inverted_index["word"].to_pylist(), inverted_index["row_list"]
        ):
            if span := spans.get(word):
                row_indices = postings.values.to_numpy()
                scores[np.ix_(row_indices, tag_indices[span])] += weights[span]
                in_vocab_counts[row_indices] += 1
        for span, multiplier in ((spans[_PRIOR], 1), (spans[_UNSEEN], in_vocab_counts)):
            scores[:, tag_indices[span]] += multiplier * weights[span]
        scores = scores.round(9)
        predictions = {
            "tag": tags.take(scores.argmax(axis=1)),
            "score": scores.max(axis=1),
        }
        return pa.table({"condition_id": markets["condition_id"], **predictions})

    n_market_buckets = 1 + examples.count() // MARKETS_PER_TILE
    n_tag_buckets = 1 + tag_stats.count() // TAGS_PER_TILE
    tag_buckets = explode(sequence(lit(0), lit(n_tag_buckets - 1)))
    model = materialize(
        _compute_weights(counts, tag_stats)
        .groupBy("word", pmod(F.hash("tag"), lit(n_tag_buckets)).alias("of_tags"))
        .agg(collect_list(struct("tag", "weight")).alias("weights"))
    )
    bucket = pmod(F.hash("condition_id"), lit(n_market_buckets))
    lookup_word = explode(concat("words", array(lit(_PRIOR), lit(_UNSEEN))))
    lookup_keys = examples.select(
        bucket.alias("of_markets"), lookup_word.alias("word")
    ).distinct()
    in_vocab_keys = skew_join(
        lookup_keys, model.select("word").distinct(), "word", "left_semi"
    )
    # Left join: a word seen only in other tag buckets is still in the vocabulary, so keep it with null weights.
    tile_weights = skew_join(
        in_vocab_keys.withColumn("of_tags", tag_buckets),
        model,
        ["word", "of_tags"],
        "left",
    )
    markets = examples.select(
        "condition_id",
        "words",
        bucket.alias("market_band"),
        tag_buckets.alias("tag_band"),
    )
    tiles = markets.groupBy("market_band", "tag_band").cogroup(
        tile_weights.groupBy("of_markets", "of_tags")
    )
    return tiles.applyInArrow(
        score_tile, "condition_id string, tag string, score double"
    )
