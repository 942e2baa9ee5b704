"""Quarantine feed records that cannot be loaded into the store, so that format changes can be investigated."""

from pyspark.sql import DataFrame

from fillhouse.ingest import logs
from fillhouse.ingest.entries import get_rejected_entries, get_unparseable_bodies
from fillhouse.ingest.listing import parse_listing_entries
from fillhouse.ingest.lookups import parse_lookup_entries
from fillhouse.sources.feeds import Feeds
from fillhouse.sources.scratch import materialize, release
from fillhouse.sources.store import Store
from fillhouse.sources.tables import (
    LISTING_QUARANTINE,
    LOG_QUARANTINE,
    LOOKUP_QUARANTINE,
    STRICT_FILLS,
    UNREADABLE_RESPONSES,
    UNREADABLE_PAGES,
    Table,
)


def quarantine_logs(store: Store, feeds: Feeds) -> DataFrame:
    """Quarantine each raw log that cannot become a fill, in full with its rejection reason, and return the table."""
    return _overwrite_table(
        store, LOG_QUARANTINE, logs.rejected_logs(feeds.logs, feeds.exchanges)
    )


def quarantine_listing(store: Store, feeds: Feeds) -> DataFrame:
    """Quarantine each invalid listing entry, in full with its rejection reason, and return the table."""
    return _quarantine_entries(
        store, parse_listing_entries(feeds.pages), LISTING_QUARANTINE, UNREADABLE_PAGES
    )


def quarantine_lookups(store: Store, feeds: Feeds) -> DataFrame:
    """Quarantine each invalid lookup response entry, in full with its rejection reason, and return the table."""
    return _quarantine_entries(
        store,
        parse_lookup_entries(feeds.answers),
        LOOKUP_QUARANTINE,
        UNREADABLE_RESPONSES,
    )


def decode_strict(store: Store, feeds: Feeds) -> DataFrame:
    """Write the fills from blocks with no malformed logs and return the validation result for every block."""
    validation_df = materialize(logs.strict_verdicts(feeds.logs, feeds.exchanges))
    _overwrite_table(
        store,
        STRICT_FILLS,
        logs.decode_valid_blocks(
            feeds.logs, feeds.blocks, feeds.exchanges, validation_df
        ),
    )
    return validation_df


def _quarantine_entries(
    store: Store, entries: DataFrame, quarantine_table: Table, unreadable_table: Table
) -> DataFrame:
    """Write invalid entries and unparseable JSON bodies to separate tables in one commit."""
    invalid_df = materialize(entries.filter("reason is not null"))
    with store.transaction() as transaction:
        transaction.replace(unreadable_table, get_unparseable_bodies(invalid_df))
        quarantined_df = transaction.replace(
            quarantine_table, get_rejected_entries(invalid_df)
        )
    release(invalid_df)
    return quarantined_df


def _overwrite_table(store: Store, table: Table, df: DataFrame) -> DataFrame:
    with store.transaction() as transaction:
        return transaction.replace(table, df)
