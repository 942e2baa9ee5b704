"""Maintenance tasks for a store with frequent writes."""

from fillhouse.sources.store import Store
from fillhouse.sources.tables import DERIVED_TABLES, STORE_TABLES
from fillhouse.streaming.views import STREAM_TABLES


def compact_store(store: Store) -> list[str]:
    """Compact each table's small files, one commit per table, and return the directories no longer referenced."""
    for table in filter(store.has, (*STORE_TABLES, *DERIVED_TABLES, *STREAM_TABLES)):
        with store.transaction() as transaction:
            transaction.compact(table)
    return store.unused_paths()
