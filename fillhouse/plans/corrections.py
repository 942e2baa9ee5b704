"""Reconcile stored fills against the feeds and apply corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    lit,
    struct,
    when,
)

from fillhouse.functions.ids import packed, unpack_ids
from fillhouse.ingest.blocks import with_block_timestamp
from fillhouse.ingest.logs import (
    REMOVED,
    decode_validated_logs,
    deduplicate_fills,
    validate_logs,
    get_valid_logs,
)
from fillhouse.operators.joins import bloom_prefilter, split_by_bloom_filter
from fillhouse.operators.rows import keep_last, in_range_of
from fillhouse.session import run_concurrently
from fillhouse.sources.feeds import Feeds
from fillhouse.sources.scratch import materialize, release
from fillhouse.sources.store import Store, Transaction
from fillhouse.sources.tables import FILL_KEY, FILLS


def reconcile_fills(fills: DataFrame, feeds: Feeds) -> DataFrame:
    """Return the fills that differ between the store and the log feed within their overlapping block range."""
    first_block, last_block, exchanges = run_concurrently(
        feeds.spark,
        lambda: feeds.logs.agg(F.min("block_number")).first()[0],
        lambda: fills.agg(F.max("block_number")).first()[0],
        lambda: feeds.exchanges,
    )
    in_overlap = col("block_number").between(lit(first_block), lit(last_block))
    feed_fills = deduplicate_fills(
        get_valid_logs(feeds.logs.filter(in_overlap & exchanges.is_listed()), exchanges)
    )
    feed_fills = with_block_timestamp(feed_fills, feeds.blocks.filter(in_overlap))

    value_cols = sorted(set(FILLS.columns) - set(FILL_KEY))
    stored, feed = col("stored"), col("feed")
    differing_cols = array_compact(
        array(
            *(
                expr(f"if(stored.{name} <=> feed.{name}, null, '{name}')")
                for name in value_cols
            )
        )
    )
    finding = when(stored.isNull(), "missing_in_store").when(
        feed.isNull(), "missing_in_feed"
    )
    return (
        fills.filter(in_overlap)
        .select(*FILL_KEY, struct(*value_cols).alias("stored"))
        .join(
            feed_fills.select(*FILL_KEY, struct(*value_cols).alias("feed")),
            list(FILL_KEY),
            "full",
        )
        .filter(~stored.eqNullSafe(feed))
        .select(
            *FILL_KEY,
            coalesce(finding, lit("differs")).alias("finding"),
            stored["block_number"].alias("stored_block"),
            feed["block_number"].alias("feed_block"),
            when(finding.isNull(), differing_cols)
            .otherwise(array())
            .alias("differing"),
        )
    )


def rollback_reorgs(store: Store, feeds: Feeds) -> None:
    """Apply the log feed as a changelog in a single commit, using the last change to arrive for each fill.

    A removal event deletes the stored fill; a valid log upserts the entire row.
    """
    validated = validate_logs(
        feeds.logs.filter(feeds.exchanges.is_listed()), feeds.exchanges
    )
    changes = materialize(
        unpack_ids(get_latest_changes(packed(decode_validated_logs(validated))))
    )
    with store.transaction() as transaction:
        apply_changes(transaction, changes, feeds.blocks)
    release(changes)


def get_latest_changes(decoded: DataFrame) -> DataFrame:
    """Return the last valid log or removal event to arrive for each fill, given validated and `decoded` logs."""
    return keep_last(
        decoded.filter(col("reason").isNull() | (col("reason") == REMOVED)),
        FILL_KEY,
        ["arrival_seq"],
    )


def apply_changes(
    transaction: Transaction, changes: DataFrame, blocks: DataFrame
) -> None:
    """Merge `changes`, the materialised output of `get_latest_changes`, into the stored fills.

    Only fills that differ are written, so reapplying changes leaves nothing to commit. Only changes that may
    match a stored fill are shuffled for comparison.
    """
    fill = struct(*FILLS.columns)
    key_cols = list(FILL_KEY)
    headers = blocks.filter(in_range_of(changes, "block_number"))
    stored = materialize(
        bloom_prefilter(
            transaction.read(FILLS), changes.select(key_cols), changes.count()
        )
    )
    candidates, unmatched = map(
        packed, split_by_bloom_filter(changes, stored.select(key_cols), stored.count())
    )
    diff = materialize(
        with_block_timestamp(candidates, headers)
        .select(*key_cols, when(col("reason").isNull(), fill).alias("new"))
        .join(packed(stored).select(*key_cols, fill.alias("old")), key_cols, "left")
        .filter("old is distinct from new")
        .drop(*key_cols)
    )
    deletes = unpack_ids(diff.filter("old is not null").select("old.*"))
    transaction.delete(FILLS, deletes, within=in_range_of(deletes, "block_number"))
    inserts = with_block_timestamp(unmatched.filter("reason is null"), headers).select(
        FILLS.columns
    )
    transaction.append(
        FILLS,
        unpack_ids(diff.filter("new is not null").select("new.*").unionByName(inserts)),
    )
    release(stored, diff)


def repair_block_times(store: Store, blocks: DataFrame) -> DataFrame:
    """Backfill null block timestamps. Return each fill that was missing one, with a `repaired` flag."""
    missing_timestamps = (
        store.read(FILLS).filter("block_timestamp is null").drop("block_timestamp")
    )
    is_repaired = col("block_timestamp").isNotNull()
    backfilled = materialize(with_block_timestamp(missing_timestamps, blocks))
    with store.transaction() as transaction:
        transaction.upsert(FILLS, backfilled.filter(is_repaired))
    return backfilled.select(
        *FILL_KEY, "block_number", "block_timestamp", is_repaired.alias("repaired")
    )
