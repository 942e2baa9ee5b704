"""The end-to-end indexing pipeline as a single job."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Row

from fillhouse.analytics.health import store_stats
from fillhouse.ingest.blocks import REORG_BUFFER
from fillhouse.plans.indexing import FLUSH_EVERY, IndexReport, index_chain
from fillhouse.plans.metadata import (
    BackfillReport,
    ListingReport,
    backfill_tokens,
    sync_listing,
)
from fillhouse.plans.trade_table import TradesReport, update_trades
from fillhouse.session import run_concurrently
from fillhouse.sources.feeds import Feeds
from fillhouse.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncReport:
    listing: ListingReport | None
    chain: IndexReport
    backfill: BackfillReport
    trades: TradesReport
    stats: Row


def sync(
    store: Store,
    feeds: Feeds,
    *,
    contracts: str = "v2",
    from_block: int = 0,
    max_blocks: int | None = None,
    commit_every: int | None = None,
    flush_every: int | None = FLUSH_EVERY,
    reorg_buffer: int = REORG_BUFFER,
    skip_markets: bool = False,
    refresh: bool = True,
    on_commit: Callable[[IndexReport], None] | None = None,
) -> SyncReport:
    """Ingest the listing, index new fills, backfill their unknown tokens, and update the trades table.

    Each stage is idempotent and commits independently, and fills are committed in batches as in `index_chain`,
    so an interrupted sync can safely be rerun. An existing trades table is updated incrementally, or
    rebuilt if `refresh` is False.
    """
    listing_report, index_report, backfill_report = take_in_feeds(
        store,
        feeds,
        skip_markets=skip_markets,
        contracts=contracts,
        from_block=from_block,
        max_blocks=max_blocks,
        commit_every=commit_every,
        flush_every=flush_every,
        reorg_buffer=reorg_buffer,
        on_commit=on_commit,
    )
    trades_report, stats = run_concurrently(
        store.spark,
        lambda: update_trades(store, refresh=refresh),
        lambda: store_stats(store).first(),
    )
    log.info("store holds %s", stats.asDict())
    return SyncReport(
        listing_report, index_report, backfill_report, trades_report, stats
    )


def take_in_feeds(
    store: Store, feeds: Feeds, *, skip_markets: bool = False, **chain_options
) -> tuple[ListingReport | None, IndexReport, BackfillReport]:
    """Ingest the listing and chain logs concurrently, as they share no tables, then backfill unknown tokens."""
    listing_report, index_report = run_concurrently(
        store.spark,
        lambda: None if skip_markets else sync_listing(store, feeds.pages),
        lambda: index_chain(store, feeds, **chain_options),
    )
    return listing_report, index_report, backfill_tokens(store, feeds.answers)
