"""Streaming ingestion from the raw feeds into the store. Each call processes files added since the last run."""

import logging
from collections import Counter
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from fillhouse.functions.amounts import from_base_units
from fillhouse.ingest.blocks import with_block_timestamp
from fillhouse.ingest.entries import (
    get_latest_markets,
    get_latest_tokens,
    get_rejected_entries,
    get_unparseable_bodies,
)
from fillhouse.ingest.listing import parse_listing_entries
from fillhouse.ingest.logs import (
    REMOVED,
    decode_validated_logs,
    deduplicate_fills,
    validate_logs,
    get_valid_logs,
)
from fillhouse.operators.joins import bloom_prefilter, exclude_existing_keys
from fillhouse.plans.corrections import apply_changes, get_latest_changes
from fillhouse.plans.indexing import IndexReport, count_outcomes
from fillhouse.plans.metadata import upsert_with_timestamp
from fillhouse.session import run_concurrently
from fillhouse.sources.feeds import Feeds
from fillhouse.sources.scratch import materialize, release
from fillhouse.sources.store import Store, Transaction
from fillhouse.sources.tables import (
    FILLS,
    LISTING_QUARANTINE,
    MARKETS,
    RAW_LOGS,
    TOKENS,
    UNREADABLE_PAGES,
    Table,
)
from fillhouse.streaming.live import StreamRun, IncrementalAggregate
from fillhouse.streaming.rollups import update_candles
from fillhouse.streaming.views import (
    APPLIED_CHANGES,
    LAST_PRICES,
    ORIGIN_TABLES,
    last_prices,
)
from fillhouse.trades import priced_fills

log = logging.getLogger(__name__)


def index_logs(store: Store, feeds: Feeds) -> IndexReport:
    """Append new fills from known exchange contracts, keeping the first valid log for each key.

    Deduplicates against the table instead of using a watermark, so duplicates are dropped however late they arrive.
    """
    run = StreamRun(store, "index_logs")
    exchanges = feeds.exchanges
    exchange_logs_df = feeds.stream(RAW_LOGS).filter(exchanges.is_listed())
    decoded_df = run.journal(
        decode_validated_logs(validate_logs(exchange_logs_df, exchanges))
    )
    valid_df = decoded_df.filter("reason is null")
    (decoded_count, skipped_counts), (min_block, max_block) = run_concurrently(
        store.spark,
        partial(count_outcomes, decoded_df),
        valid_df.agg(F.min("block_number"), F.max("block_number")).first,
    )
    blocks_df = feeds.blocks.filter(
        col("block_number").between(lit(min_block), lit(max_block))
    )
    with run.merging() as transaction:
        new_df = exclude_existing_keys(
            deduplicate_fills(valid_df),
            transaction.read(FILLS),
            valid_df.select(*FILLS.key),
            decoded_count,
        )
        fills_df = transaction.append(FILLS, with_block_timestamp(new_df, blocks_df))
    report = IndexReport(
        fills_df, None, decoded_count, fills_df.count(), skipped_counts
    )
    log.info("%s", report)
    return report


def follow_chain(store: Store, feeds: Feeds) -> Counter[str]:
    """Apply new logs to the store as change events, then update the hourly candles.

    The change with the highest `arrival_seq` wins for each fill, regardless of file arrival order: a valid log
    upserts the fill, and a removal event deletes it. Candles use only committed fills. Returns the number of skipped
    logs by reason.
    """
    run = StreamRun(store, "follow_chain")
    exchanges = feeds.exchanges
    decoded_df = run.journal(
        decode_validated_logs(
            validate_logs(
                feeds.stream(RAW_LOGS).filter(exchanges.is_listed()), exchanges
            )
        )
    )
    _, skipped_counts = count_outcomes(decoded_df.filter(col("reason") != REMOVED))
    with run.merging() as transaction:
        key_cols = list(FILLS.key)
        changes_df = get_latest_changes(decoded_df)
        applied_df = bloom_prefilter(
            transaction.read(APPLIED_CHANGES),
            decoded_df.select(key_cols),
            decoded_df.count(),
        )
        max_seq_df = applied_df.groupBy(key_cols).agg(
            F.max("arrival_seq").alias("applied")
        )
        newer_df = materialize(
            changes_df.join(max_seq_df, key_cols, "left").filter(
                "applied is null or arrival_seq > applied"
            )
        )
        apply_changes(transaction, newer_df, feeds.blocks)
        transaction.append(APPLIED_CHANGES, newer_df)
    release(newer_df)
    update_candles(store)
    if skipped_counts:
        log.warning("skipped malformed logs: %s", dict(skipped_counts))
    return skipped_counts


def update_last_prices(store: Store, feeds: Feeds) -> DataFrame:
    """Update each token's latest price, in chain order, directly from the logs. Returns all latest prices."""
    run = StreamRun(store, LAST_PRICES.name)
    exchanges = feeds.exchanges
    aggregate = IncrementalAggregate(LAST_PRICES.key, {"latest": F.max})
    price_cols = ("token_id", struct(*LAST_PRICES.columns[1:]).alias("latest"))

    decoded_df = get_valid_logs(
        feeds.stream(RAW_LOGS).filter(exchanges.is_listed()), exchanges
    )
    prices_df = (
        priced_fills(decoded_df)
        .withColumn("shares", from_base_units("share_units"))
        .select(*price_cols)
    )
    changes_df = run.journal(prices_df)
    with run.merging() as transaction:
        latest_df = aggregate.updated(
            transaction.read(LAST_PRICES).select(*price_cols), changes_df
        )
        transaction.upsert(LAST_PRICES, latest_df.select("token_id", "latest.*"))
    return last_prices(store)


def upsert_markets(store: Store, feeds: Feeds) -> int:
    """Upsert markets and tokens from listing pages. A late-arriving page never overwrites a newer one.

    Quarantines invalid entries and returns their count.
    """
    run = StreamRun(store, "market_upserts")
    entries_df = run.journal(parse_listing_entries(feeds.page_stream))
    with run.merging() as transaction:
        invalid_count, unparseable_count, _, _ = run_concurrently(
            store.spark,
            lambda: transaction.upsert(
                LISTING_QUARANTINE, get_rejected_entries(entries_df)
            ).rows.count(),
            lambda: transaction.upsert(
                UNREADABLE_PAGES, get_unparseable_bodies(entries_df)
            ).rows.count(),
            lambda: _upsert_newer(transaction, MARKETS, get_latest_markets(entries_df)),
            lambda: _upsert_newer(transaction, TOKENS, get_latest_tokens(entries_df)),
        )
    if invalid_count or unparseable_count:
        log.warning(
            "quarantined %d invalid listing entries and %d unreadable pages",
            invalid_count,
            unparseable_count,
        )
    return invalid_count


def _upsert_newer(
    transaction: Transaction, table: Table, updates_df: DataFrame
) -> None:
    origin = struct("page_id", "position")
    stored_df = transaction.read(ORIGIN_TABLES[table]).select(
        *table.key, origin.alias("stored_origin")
    )
    joined_df = updates_df.join(stored_df, list(table.key), "left")
    newer_df = materialize(
        joined_df.filter(
            col("stored_origin").isNull() | (origin > col("stored_origin"))
        )
    )
    upsert_with_timestamp(transaction, table, newer_df)
    transaction.upsert(ORIGIN_TABLES[table], newer_df)
    release(newer_df)
