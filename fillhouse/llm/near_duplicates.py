"""Near-duplicate document clustering, using bottom-k MinHash sketches with verification on full shingle sets.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is added to an inverted index under every value in its sketch. Posting lists are split by the values
   that follow, so a common phrase does not become a hot key. Prefix filtering then drops each node from as many of
   its longest posting lists as possible without missing a match.
3. Posting lists with the same pivot form a neighbourhood, which is partitioned into tiles of bounded size. Within a
   tile, pairs with overlapping sketches are filtered by the similarity estimated from their union's sketch, then
   verified on full sets. A tile emits only the edges that merge two components rather than all matching pairs, so a
   large cluster of duplicates takes linear work.
4. In a multi-tile neighbourhood, nodes outside the largest component are then compared with the remaining candidates.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from fillhouse.llm.batches import Columns, map_blocks, apply_text_udf, sanitize_text
from fillhouse.llm.documents import document_key, semi_join_keys, anti_join_keys
from fillhouse.llm.sketches import SimilarityConfig
from fillhouse.operators.components import connected_components
from fillhouse.operators.joins import skew_join
from fillhouse.sources.scratch import advance_state, materialize, release

# Approximate text size per tile side; a single longer text may exceed it. Each node also adds a fixed overhead.
_TILE_BYTES = 4 << 20
_NODE_BYTES = 4 << 10
_EDGES_PER_TASK = 1_000_000


def find_near_duplicates(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept` flag.

    Null texts and texts without words have no shingles and match nothing. Texts are never truncated, and the
    similarity threshold is inclusive. Duplicate rows get the same result, and rows that share an id are evaluated on
    their own texts. A component id is null only if the component has no non-null id. Other columns are ignored, and
    empty input returns no rows.
    """
    return _assign_groups(documents, resemblance).selectExpr(
        "key.doc_id",
        "size as n_shingles",
        "survivor.doc_id as component_id",
        "key.doc_id <=> survivor.doc_id as kept",
    )


def drop_near_duplicates(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per group: the one with the smallest id, even if that row is duplicated.

    Rows without words belong to no group and are all kept.
    """
    key_counts = (
        _assign_groups(documents, resemblance)
        .filter("size > 0")
        .groupBy("key", "survivor")
        .count()
    )
    affected_keys = materialize(key_counts.filter("key != survivor or count > 1"))
    unaffected = anti_join_keys(documents, affected_keys)
    repeated_keys = affected_keys.filter("key = survivor")
    if repeated_keys.isEmpty():
        return unaffected
    rows = semi_join_keys(documents, repeated_keys).select(
        document_key().alias("key"), struct("*").alias("row")
    )
    return unaffected.union(
        rows.groupBy("key")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _assign_groups(documents: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Return each row's `key`, its shingle set `size`, and the key of the row its group keeps (`survivor`)."""
    schema = "size long, fingerprint binary, sketch array<int>"
    summary = apply_text_udf(documents.sparkSession, resemblance.sketch, schema, "text")
    weight = least(
        octet_length("text").cast("long") + _NODE_BYTES, lit(_TILE_BYTES)
    ).alias("weight")
    sketches = documents.select(
        document_key().alias("key"), weight, summary.alias("summary")
    )
    sketches = materialize(sketches.select("key", "weight", "summary.*"))
    sort_key = struct(col("key.doc_id").isNull(), "key")
    nodes = materialize(
        sketches.filter("size > 0")
        .groupBy("fingerprint")
        .agg(min_by(struct("key", "weight", "size", "sketch"), sort_key).alias("first"))
        .select("fingerprint", "first.*", monotonically_increasing_id().alias("node"))
    )
    members = _build_neighbourhoods(_build_inverted_index(nodes, resemblance))
    node_texts = _with_texts(nodes.join(members, "node", "left_semi"), documents)
    groups = _link(_assign_overlapping_tiles(members), node_texts, resemblance)
    if not (multi_tile_members := members.filter("tiles > 1")).isEmpty():
        tiles = _assign_cross_component_tiles(
            _with_component(multi_tile_members, groups), node_texts, resemblance
        )
        merged = _link(tiles, node_texts, resemblance).selectExpr(
            "node as component", "component as merged"
        )
        linked = groups.union(merged.select("component", "component")).distinct()
        groups = skew_join(linked, merged, "component", "left").selectExpr(
            "node", "nvl(merged, component) component"
        )
    release(members, node_texts)

    grouped = _with_component(nodes, groups)
    survivors = grouped.groupBy("component").agg(
        min_by("key", sort_key).alias("survivor")
    )
    survivor_by_fingerprint = skew_join(grouped, survivors, "component").select(
        "fingerprint", "survivor"
    )
    return skew_join(sketches, survivor_by_fingerprint, "fingerprint", "left").select(
        "key", "size", coalesce("survivor", "key").alias("survivor")
    )


def _build_inverted_index(nodes: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Build index entries (`run`, `node`, `weight`) such that similar nodes share at least one run.

    Uses prefix filtering: matching nodes share n runs, so the rarest shared run remains after each node drops its
    n - 1 most frequent runs.
    """
    node_columns = ["node", "size", "weight"]
    positions = nodes.select(
        "*", explode(sequence(lit(0), F.size("sketch") - 1)).alias("place")
    )
    entries = positions.select(
        resemblance.run_at(col("sketch"), col("place")).alias("run"), *node_columns
    )
    shared_runs = materialize(entries.groupBy("run").count().filter("count > 1"))
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "run")
    return advance_state(
        shared_runs,
        entries.join(shared_runs, "run")
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") >= resemblance.runs_needed(col("size")))
        .select("run", "node", "weight"),
    )


def _build_neighbourhoods(entries: DataFrame) -> DataFrame:
    """Return distinct (`pivot`, `node`) pairs, with the number of `tiles` needed to hold each pivot's nodes.

    A posting list's pivot is its minimum node hash, so lists with similar members usually share a pivot.
    """
    pivots = entries.groupBy("run").agg(
        F.min(xxhash64("node")).alias("pivot"), count("*").alias("count")
    )
    members = (
        skew_join(entries, pivots.filter("count > 1"), "run")
        .select("pivot", "node", "weight")
        .distinct()
    )
    tile_counts = members.groupBy("pivot").agg(_count_tiles(lit(True)).alias("tiles"))
    return advance_state(entries, skew_join(members, tile_counts, "pivot"))


def _with_texts(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Join nodes to their documents, returning `node`, `size`, `sketch` and `text`."""
    nodes = materialize(nodes.select("key", "node", "size", "sketch"))
    texts = semi_join_keys(documents, nodes).select(
        document_key().alias("key"), sanitize_text().alias("text")
    )
    return advance_state(
        nodes, nodes.join(texts.dropDuplicates(["key"]), "key").drop("key")
    )


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into tiles, replicating one member in eight to a second tile for overlap."""
    primary, replica, sample = (
        xxhash64("pivot", "node", lit(salt)) for salt in range(3)
    )
    tile_ids = array(
        pmod(primary, "tiles"),
        pmod(when(sample % 8 == 0, replica).otherwise(primary), "tiles"),
    )
    assigned = members.withColumn("number", explode(array_distinct(tile_ids)))
    return assigned.select(
        xxhash64("pivot", "number").alias("tile"),
        "node",
        col("node").alias("component"),
    )


def _assign_cross_component_tiles(
    members: DataFrame, listed: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Assign tiles so that every pair in a neighbourhood that could still link two components shares a tile.

    The smaller set in such a pair must have enough shared (`public`) shingles to match a set of its own size.
    Members outside the largest component that meet this condition are compared with all members. Those that do not
    only need to be compared with members of the largest component that do.
    """
    component_weights = members.groupBy("pivot", "component").agg(
        F.sum("weight").alias("weight")
    )
    pivot_stats = component_weights.groupBy("pivot").agg(
        max_by("component", struct("weight", "component")).alias("largest"),
        (F.sum("weight") - F.max("weight")).alias("stranger_bytes"),
    )
    members = materialize(
        skew_join(members, pivot_stats.filter("stranger_bytes > 0"), "pivot")
    )
    in_largest = col("component") == col("largest")
    may_be_smaller = lit(True)
    if not members.filter(col("stranger_bytes") > 2 * _TILE_BYTES).isEmpty():
        size, shared = col("size"), col("public")
        members = _with_shared_shingle_counts(members, listed, resemblance).filter(
            resemblance.reached(shared, size, shared)
        )
        may_be_smaller = resemblance.reached(shared, size, size)

    role_filters = {
        (0, True): ~in_largest & may_be_smaller,
        (0, False): lit(True),
        (1, True): ~in_largest & ~may_be_smaller,
        (1, False): in_largest & may_be_smaller,
    }
    roles = (
        when(cond, expr(f"struct({grid} as grid, {row} as is_row)"))
        for (grid, row), cond in role_filters.items()
    )
    assigned = members.select("*", inline(array_compact(array(*roles))))
    is_row = col("is_row")
    dimensions = _count_tiles(is_row).alias("rows"), _count_tiles(~is_row).alias(
        "columns"
    )
    grids = (
        assigned.groupBy("pivot", "grid")
        .agg(*dimensions)
        .filter("rows > 0 and columns > 0")
    )
    return (
        skew_join(assigned, grids, ["pivot", "grid"])
        .withColumn("own", expr("pmod(xxhash64(node), if(is_row, rows, columns))"))
        .withColumn(
            "other", expr("explode(sequence(0, if(is_row, columns, rows) - 1))")
        )
        .selectExpr(
            "xxhash64(pivot, grid, if(is_row, own, other), if(is_row, other, own)) tile",
            "node",
            "component",
        )
    )


def _with_shared_shingle_counts(
    members: DataFrame, listed: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Add each member's `size` and the number of shingles it shares with another component (`public`).

    Only these shingles can contribute to a cross-component match. Counting them pays off when many members are
    outside the largest component, because it prunes documents that merely quote the same passage.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = list(resemblance.hashed_sets(batch["text"]))
            parents = batch.drop_columns("text").take(
                np.repeat(np.arange(len(sets)), list(map(len, sets)))
            )
            yield {
                "shingle": np.concatenate(sets).view(np.int64),
                **dict(zip(parents.column_names, parents.columns)),
            }

    texts = listed.drop("sketch").join(
        members.select("node", "component").distinct(), "node"
    )
    shingles = materialize(
        map_blocks(
            texts,
            explode_shingles,
            "shingle long, node long, size long, component long",
        )
    )
    shared = (
        shingles.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("spread"))
        .filter("spread")
    )
    shared_counts = (
        skew_join(shingles, shared, "shingle")
        .groupBy("node", "size")
        .agg(count("*").alias("public"))
    )
    return advance_state(shingles, members.join(shared_counts, "node"))


def _link(
    tiles: DataFrame, listed: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Map each component in `tiles` that has an edge (returned as `node`) to its merged `component`."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return resemblance.links(tile.combine_chunks().to_batches()[0])

    edges = materialize(
        skew_join(tiles, listed, "node")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "a long, b long")
    )
    if not (num_edges := edges.count()):
        return edges.toDF("node", "component").limit(0)
    return connected_components(edges.coalesce(ceil(num_edges / _EDGES_PER_TASK)))


def _with_component(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return rows.join(groups, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _count_tiles(condition: Column) -> Column:
    return F.ceil(F.sum(when(condition, col("weight"))) / _TILE_BYTES)
