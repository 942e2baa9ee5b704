"""Detect benchmark items in a corpus, even when their numbers, names or units have been changed.

Items and documents are normalised to templates, and their token windows are joined on the template hash. A Bloom
filter built from the benchmark drops nearly all corpus windows before the shuffle; the benchmark can be any size.
Aligned windows are then checked for slot consistency: a re-parameterised question substitutes each value the same
way throughout and keeps distinct names distinct, while a text that only shares its wording does not.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fillhouse.llm.batches import Columns, map_blocks, broadcast_model, sanitize_text
from fillhouse.llm.documents import document_key, anti_join_keys
from fillhouse.llm.templates import NAME, TYPE_BITS, Canonicaliser, HashFilter, tokenize
from fillhouse.operators.joins import skew_join
from fillhouse.sources.scratch import advance_state, materialize, release

_WINDOW_SCHEMA = "position long, template long, slots array<long>"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    An item is leaked if matching windows cover at least `min_tokens` of its tokens, or all of them. Items shorter
    than `window` are matched in full, and items shorter than `shortest_item` are skipped as too short to match
    reliably. If a passage has more than `max_conflicts` slot conflicts, only its unchanged windows count.
    """

    window: int = 8
    min_tokens: int = 13
    shortest_item: int = 5
    max_conflicts: int = 0


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and `n_items`, the number of distinct item texts it leaks.

    `item_id`, `coverage` (0 to 1) and `changed_slots` describe the item with the highest coverage, with ties broken
    by lowest id. Null and empty texts never match on either side, and long texts are not truncated. Items are
    deduplicated by text. Duplicate rows get the same result, and rows with a null or duplicate id are evaluated on
    their own text. Other columns are ignored. If the benchmark is empty, no document is flagged.
    """
    best_match = max_by(
        struct("item_id", "coverage", "changed_slots"),
        struct("coverage", bitwise_not("item_id")),
    )
    leaks = (
        find_leaks(documents, benchmark, rule)
        .groupBy("key")
        .agg(count("*").alias("n_items"), best_match.alias("best"))
    )
    return skew_join(
        documents.select(document_key().alias("key")), leaks, "key", "left"
    ).select(
        "key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        zeroifnull("best.coverage").alias("coverage"),
        "best.changed_slots",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop documents that leak a benchmark item and return the remaining rows unchanged."""
    return anti_join_keys(documents, find_leaks(documents, benchmark, rule))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return each pair of document `key` and leaked `item_id`, with its `coverage` and `changed_slots`."""
    spark = documents.sparkSession
    items = materialize(
        benchmark.groupBy(sanitize_text().alias("text")).agg(
            F.min("item_id").alias("item_id")
        )
    )
    canonicaliser = broadcast_model(spark, Canonicaliser.for_benchmark(items))

    def extract_item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tokens = tokenize(batch["text"])
            widths = np.unique(
                np.minimum(
                    tokens.lengths[tokens.lengths >= rule.shortest_item], rule.window
                )
            )
            for windows in canonicaliser.value.windows(tokens, widths.tolist()):
                item_columns = {
                    name: batch[name].take(windows["text"])
                    for name in ("item", "item_id")
                }
                yield {
                    **windows,
                    **item_columns,
                    "tokens": tokens.lengths[windows["text"]],
                }

    hashed_items = items.withColumn("item", xxhash64("text"))
    item_windows = map_blocks(
        hashed_items,
        extract_item_windows,
        f"item long, item_id long, tokens long, {_WINDOW_SCHEMA}",
    )
    item_windows = advance_state(
        items, item_windows.filter(size("slots") == least("tokens", lit(rule.window)))
    )
    item_windows = advance_state(item_windows, _flag_common_phrases(item_windows, rule))
    widths = [
        width for (width,) in item_windows.select(size("slots")).distinct().collect()
    ]
    bloom_filter = broadcast_model(spark, HashFilter.of(item_windows, "template"))

    def extract_document_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in batches:
            for windows in canonicaliser.value.windows(
                tokenize(batch["text"]), widths, bloom_filter.value
            ):
                yield {**windows, "key": batch["key"].take(windows["text"])}

    texts = documents.select(document_key().alias("key"), sanitize_text().alias("text"))
    document_windows = map_blocks(
        texts,
        extract_document_windows,
        f"key {texts.schema['key'].dataType.simpleString()}, {_WINDOW_SCHEMA}",
    )
    document_windows = materialize(
        document_windows.withColumnsRenamed(
            {"position": "seen_at", "slots": "seen_slots"}
        )
    )
    leaks = materialize(_judge(_match_windows(document_windows, item_windows), rule))
    release(document_windows, item_windows)
    return leaks


def _flag_common_phrases(item_windows: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Flag each item's most frequent windows as `stock` while their combined span stays below the leak threshold."""
    template_counts = item_windows.groupBy("template").agg(count("*").alias("uses"))
    by_frequency = Window.partitionBy("item").orderBy(desc("uses"), "position")
    token_span = (
        F.max("position").over(by_frequency)
        - F.min("position").over(by_frequency)
        + size("slots")
    )
    is_common = (col("uses") > 1) & (token_span < least("tokens", lit(rule.min_tokens)))
    return (
        skew_join(item_windows, template_counts, "template")
        .withColumn("stock", is_common)
        .drop("uses")
    )


def _match_windows(seen: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return all matching windows for document-item pairs that share at least one non-`stock` window.

    `seen` holds the document windows. Every leak includes a non-`stock` window, so phrases common to many items and
    documents do not need to generate candidate pairs.
    """
    distinctive_matches = skew_join(seen, item_windows.filter("not stock"), "template")
    common_windows = skew_join(
        distinctive_matches.select("key", "item").distinct(),
        item_windows.filter("stock"),
        "item",
    )
    return distinctive_matches.unionByName(
        skew_join(seen, common_windows, ["key", "template"])
    )


def _judge(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Aggregate matching windows into leaks. Windows with the same offset form a passage no longer than its item."""
    tokens = matches.select(
        "*", posexplode("slots").alias("step", "original")
    ).withColumns(
        {"token": col("position") + col("step"), "filler": expr("seen_slots[step]")}
    )
    is_slot = col("original") != 0
    is_name = col("original").bitwiseAND(TYPE_BITS) == NAME

    def count_distinct_if(condition: Column, *columns: str) -> Column:
        return size(collect_set(when(condition, xxhash64(*columns))))

    value_conflicts = count_distinct_if(
        is_slot, "original", "filler"
    ) - count_distinct_if(is_slot, "original")
    name_collisions = count_distinct_if(
        is_name, "original", "filler"
    ) - count_distinct_if(is_name, "filler")
    is_consistent = value_conflicts + name_collisions <= rule.max_conflicts
    unchanged_tokens = collect_set(
        when(col("slots") == col("seen_slots"), col("token"))
    )
    changed_count = count_distinct_if(col("original") != col("filler"), "token")
    group_keys = ["key", "item", "item_id", "tokens"]
    return (
        tokens.groupBy(*group_keys, (col("seen_at") - col("position")).alias("shift"))
        .agg(
            when(is_consistent, collect_set("token"))
            .otherwise(unchanged_tokens)
            .alias("covered"),
            when(is_consistent, changed_count).otherwise(0).alias("changed"),
        )
        .select(*group_keys, "changed", explode("covered").alias("token"))
        .groupBy(*group_keys)
        .agg(
            size(collect_set("token")).alias("covered"),
            F.max("changed").alias("changed_slots"),
        )
        .filter(col("covered") >= least("tokens", lit(rule.min_tokens)))
        .select(
            "key",
            "item_id",
            (col("covered") / col("tokens")).alias("coverage"),
            "changed_slots",
        )
    )
