"""Sync the store's markets and tokens from the market listing and lookup responses."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from fillhouse.functions.clock import utc_now
from fillhouse.ingest.entries import (
    UNREADABLE,
    get_entry_key_columns,
    get_latest_markets,
    get_latest_tokens,
    get_rejected_entries,
    get_unparseable_bodies,
    get_valid_tokens,
)
from fillhouse.ingest.listing import parse_listing_entries
from fillhouse.ingest.lookups import parse_lookup_entries
from fillhouse.operators.joins import skew_join
from fillhouse.session import run_concurrently
from fillhouse.sources.feeds import Feeds
from fillhouse.sources.scratch import materialize, release
from fillhouse.sources.store import Store, Transaction, UpsertResult
from fillhouse.sources.tables import (
    FILLS,
    LISTING_QUARANTINE,
    LOOKUP_QUARANTINE,
    MARKETS,
    TOKENS,
    UNREADABLE_RESPONSES,
    UNREADABLE_PAGES,
    Table,
)
from fillhouse.trades import unmatched_token_ids

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ListingReport:
    """Totals for a listing sync. Counts include duplicate entries, except for `new_markets` and `new_tokens`."""

    pages: int
    markets: int
    tokens: int
    invalid: int
    new_markets: int
    new_tokens: int
    unreadable: int = 0


@dataclass(frozen=True)
class BackfillReport:
    """Counts of unmatched token IDs before and after a backfill, and of skipped entries and responses."""

    requested: int
    resolved: int
    still_missing: int
    invalid: int
    unreadable: int = 0


def sync_metadata(
    store: Store, feeds: Feeds, *, backfill: bool = False, keep_known: bool = False
) -> tuple[ListingReport, BackfillReport | None]:
    """Sync the listing, then, if `backfill` is set, backfill the traded tokens it did not cover."""
    listing_report = sync_listing(store, feeds.pages)
    return listing_report, (
        backfill_tokens(store, feeds.answers, keep_known=keep_known)
        if backfill
        else None
    )


def sync_listing(store: Store, pages: DataFrame) -> ListingReport:
    """Upsert the latest valid listing entry for each key and quarantine invalid entries.

    An upsert overwrites every column of the stored row. Nothing is deleted. Pages that are not valid JSON are
    stored and counted separately.
    """
    entries = materialize(parse_listing_entries(pages))
    is_valid = col("reason").isNull()
    totals = entries.agg(
        count_if(col("position") == 0),
        count_if(is_valid),
        coalesce(F.sum(when(is_valid, array_size("tokens"))), lit(0)),
        count_if(col("reason") != UNREADABLE),
        count_if(col("reason") == UNREADABLE),
    )
    with store.transaction() as transaction:
        (*counts, unreadable), new_markets, new_tokens, _, _ = run_concurrently(
            store.spark,
            totals.first,
            lambda: upsert_with_timestamp(
                transaction, MARKETS, get_latest_markets(entries)
            ).count_new(),
            lambda: upsert_with_timestamp(
                transaction, TOKENS, get_latest_tokens(entries)
            ).count_new(),
            lambda: transaction.upsert(
                LISTING_QUARANTINE, get_rejected_entries(entries)
            ),
            lambda: transaction.upsert(
                UNREADABLE_PAGES, get_unparseable_bodies(entries)
            ),
        )
    release(entries)
    report = ListingReport(*counts, new_markets, new_tokens, unreadable)
    log.log(
        logging.WARNING if report.invalid or unreadable else logging.INFO, "%s", report
    )
    return report


def backfill_tokens(
    store: Store, responses: DataFrame, *, keep_known: bool = False
) -> BackfillReport:
    """Upsert the lookup entries that reference a traded token missing from the store, along with all their tokens.

    An entry overwrites every column of a stored row, even though the lookup service provides no tags, fees, prices
    or winners. With `keep_known`, stored values are preserved wherever the entry has none. If there are no
    unmatched tokens, the responses are not read.
    """
    missing_ids, lazy_entries = run_concurrently(
        store.spark,
        lambda: materialize(unmatched_token_ids(store.read(FILLS), store.read(TOKENS))),
        lambda: parse_lookup_entries(responses),
    )
    if missing_ids.isEmpty():
        release(missing_ids)
        return BackfillReport(requested=0, resolved=0, still_missing=0, invalid=0)

    entries = materialize(lazy_entries)
    key = get_entry_key_columns(entries)
    tokens = get_valid_tokens(entries)
    matched_df = entries.join(
        skew_join(tokens, missing_ids, "token_id", "left_semi").select(key),
        key,
        "left_semi",
    )
    found_ids = tokens.select("token_id", lit(True).alias("found")).distinct()
    totals = missing_ids.join(found_ids, "token_id", "left").agg(
        count("*"), count("found")
    )

    with store.transaction() as transaction:

        def upsert(table: Table, df: DataFrame) -> None:
            upsert_with_timestamp(
                transaction,
                table,
                (
                    _coalesce_with_stored(df, store.read(table), table)
                    if keep_known
                    else df
                ),
            )

        (requested, resolved), invalid, unreadable, _, _ = run_concurrently(
            store.spark,
            totals.first,
            lambda: transaction.upsert(
                LOOKUP_QUARANTINE, get_rejected_entries(entries)
            ).rows.count(),
            lambda: transaction.upsert(
                UNREADABLE_RESPONSES, get_unparseable_bodies(entries)
            ).rows.count(),
            lambda: upsert(MARKETS, get_latest_markets(matched_df)),
            lambda: upsert(TOKENS, get_latest_tokens(matched_df)),
        )
    release(missing_ids, entries)
    report = BackfillReport(
        requested, resolved, requested - resolved, invalid, unreadable
    )
    log.log(logging.WARNING if invalid or unreadable else logging.INFO, "%s", report)
    return report


def upsert_with_timestamp(
    transaction: Transaction, table: Table, df: DataFrame
) -> UpsertResult:
    """Upsert `df` with `updated_at` set to the current time."""
    return transaction.upsert(table, df.withColumn("updated_at", utc_now()))


def _coalesce_with_stored(
    df: DataFrame, stored_df: DataFrame, table: Table
) -> DataFrame:
    """Fill nulls in `df` from the stored row with the same key. For `tags`, the stored value takes precedence."""
    value_cols = [
        name for name in table.columns if name in df.columns and name not in table.key
    ]
    joined_df = df.join(
        stored_df.select(*table.key, struct(*value_cols).alias("stored")),
        list(table.key),
        "left",
    )
    precedence = {
        name: [f"stored.{name}", name] if name == "tags" else [name, f"stored.{name}"]
        for name in value_cols
    }
    return joined_df.withColumns(
        {name: coalesce(*sources) for name, sources in precedence.items()}
    )
