"""Build, incrementally refresh and query the materialised trades table."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from fillhouse.functions.ids import packed, unpack_ids
from fillhouse.operators.joins import (
    clustered_join,
    bloom_prefilter,
    split_by_bloom_filter,
    skew_join,
)
from fillhouse.sources.scratch import materialize, release
from fillhouse.sources.store import Store, Transaction
from fillhouse.sources.tables import (
    FILL_KEY,
    FILLS,
    MARKETS,
    TOKENS,
    TRADES,
    TRADES_PARTITION_SECONDS,
    Table,
)
from fillhouse.trades import as_base_trades, live_trades, token_context

log = logging.getLogger(__name__)

# Snapshots of the source tables as of the last write to the trades table.
_SOURCE_SNAPSHOTS = {
    table: replace(table, name=f"{TRADES.name}.{table.name}")
    for table in (FILLS, TOKENS, MARKETS)
}
_DROPS_UNMATCHED = f"{TRADES.name}.drop_unmatched"


@dataclass(frozen=True)
class TradesReport:
    rows: int
    unmatched: int


def build_trades(store: Store, *, drop_unmatched: bool = False) -> TradesReport:
    """Build the trades table, overwriting any existing one. `drop_unmatched` excludes fills of unknown tokens."""
    with store.transaction() as transaction:
        transaction.replace(
            TRADES,
            _apply_unmatched_filter(live_trades(store, clustered=True), drop_unmatched),
            is_clustered=True,
        )
        transaction.properties[_DROPS_UNMATCHED] = drop_unmatched
        _snapshot_sources(transaction)
    return _build_report(store)


def update_trades(
    store: Store, *, drop_unmatched: bool = False, refresh: bool = False
) -> TradesReport:
    """Refresh the trades table if `refresh` is set and it was built with the same `drop_unmatched`; else rebuild it."""
    if not refresh or store.get_property(_DROPS_UNMATCHED) != drop_unmatched:
        return build_trades(store, drop_unmatched=drop_unmatched)
    release(refresh_trades(store))
    return _build_report(store)


def refresh_trades(store: Store) -> DataFrame:
    """Merge source table changes into the trades table and return the affected rows with a `change` column.

    Only fills in files changed since the last build, and fills of tokens whose context has changed, are
    reprocessed. A sync never removes a fill, so its changes are 'inserted' or 'updated'. A trade whose
    fill was removed by a reorg is marked 'deleted'.
    """
    if not store.has(_SOURCE_SNAPSHOTS[FILLS]):
        raise ValueError(
            f"{store.root} has no trades table to refresh; build it first."
        )
    if all(
        store.paths(table) == store.paths(snapshot)
        for table, snapshot in _SOURCE_SNAPSHOTS.items()
    ):
        return TRADES.read(store.spark, []).withColumn(
            "change", lit(None).cast("string")
        )

    removed_paths, added_paths = store.paths_since(FILLS, _SOURCE_SNAPSHOTS[FILLS])
    unchanged_paths = sorted(set(store.paths(FILLS)) - set(added_paths))
    contexts = materialize(_compare_token_contexts(store))
    candidates = _changed_fills(store, removed_paths, added_paths).unionByName(
        _fills_with_changed_context(store, unchanged_paths, contexts)
    )
    changes = materialize(
        _changed_trades(candidates, contexts, store.get_property(_DROPS_UNMATCHED))
    )
    release(contexts)
    with store.transaction() as transaction:
        stale_trades = changes.filter("change != 'inserted'")
        if not stale_trades.isEmpty():
            transaction.delete(TRADES, stale_trades)
        transaction.append(
            TRADES, changes.filter("change != 'deleted'"), is_clustered=True
        )
        _snapshot_sources(transaction)
    return changes


def find_trades(
    store: Store,
    *,
    token_id: str | None = None,
    since: int | None = None,
    until: int | None = None,
) -> DataFrame:
    """Return materialised trades, optionally filtered by token and by the range [since, until) in epoch seconds."""
    paths, predicate = store.paths(TRADES), lit(True)
    if token_id is not None:
        predicate &= col("token_id") == token_id
    if since is not None:
        predicate &= col("block_timestamp") >= since
        paths = [
            path
            for path in paths
            if _parse_period(path) >= since // TRADES_PARTITION_SECONDS
        ]
    if until is not None:
        predicate &= col("block_timestamp") < until
        paths = [
            path
            for path in paths
            if _parse_period(path) <= max(until, 0) // TRADES_PARTITION_SECONDS
        ]
    return TRADES.read(store.spark, paths).filter(predicate)


def _compare_token_contexts(store: Store) -> DataFrame:
    """Return each token's current (`now`) and snapshot (`before`) context; null if it was unknown at the time."""

    def read_context(alias: str, tokens: Table, markets: Table) -> DataFrame:
        context = token_context(packed(store.read(tokens)), packed(store.read(markets)))
        return context.select(
            "token_id",
            struct(*context.drop("token_id", "has_market").columns).alias(alias),
        )

    previous_context = read_context(
        "before", _SOURCE_SNAPSHOTS[TOKENS], _SOURCE_SNAPSHOTS[MARKETS]
    )
    return unpack_ids(
        read_context("now", TOKENS, MARKETS).join(previous_context, "token_id", "full")
    )


def _changed_fills(
    store: Store, removed_paths: list[str], added_paths: list[str]
) -> DataFrame:
    """Diff the base trades in fill files added or removed since the build; `change` is null for unchanged rows.

    A Bloom filter limits the shuffle of new fills to those that may have a previous version to compare with.
    """

    def read_fills(paths: list[str], tokens: Table) -> DataFrame:
        fills = FILLS.read(store.spark, paths)
        if store.get_property(_DROPS_UNMATCHED):
            return skew_join(fills, store.read(tokens), "token_id", "left_semi")
        return fills

    def to_keyed_struct(alias: str, fills: DataFrame) -> DataFrame:
        return _base_trades(fills).select(*FILL_KEY, struct("*").alias(alias))

    previous_keys = FILLS.read(store.spark, removed_paths).select(*FILL_KEY)
    possible_matches, new_fills = split_by_bloom_filter(
        read_fills(added_paths, TOKENS), previous_keys, previous_keys.count()
    )
    old, new = col("old"), col("new")
    change = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(~old.eqNullSafe(new), "updated")
    )
    return (
        to_keyed_struct("old", read_fills(removed_paths, _SOURCE_SNAPSHOTS[TOKENS]))
        .join(to_keyed_struct("new", possible_matches), list(FILL_KEY), "full")
        .select(coalesce(new, old).alias("trade"), change.alias("change"))
        .select("trade.*", "change")
        .unionByName(_base_trades(new_fills).withColumn("change", lit("inserted")))
    )


def _fills_with_changed_context(
    store: Store, unchanged_paths: list[str], contexts: DataFrame
) -> DataFrame:
    """Return base trades in unchanged fill files whose token context may have changed, without shuffling fills."""
    changed_tokens = contexts.filter("now is distinct from before").select("token_id")
    token_count = changed_tokens.count()
    fills = bloom_prefilter(
        FILLS.read(store.spark, unchanged_paths if token_count else []),
        changed_tokens,
        token_count,
    )
    return _base_trades(fills).withColumn("change", lit(None).cast("string"))


def _changed_trades(
    candidates: DataFrame, contexts: DataFrame, drop_unmatched: bool
) -> DataFrame:
    """Join base trades to their token context and return those whose fill or context changed, clustered by day."""
    now = col("now")
    before = col("before")
    context_change = lit("updated")
    if drop_unmatched:
        context_change = (
            when(before.isNull(), "inserted")
            .when(now.isNull(), "deleted")
            .otherwise(context_change)
        )
    changes = (
        clustered_join(
            candidates, packed(contexts), "token_id", expr(TRADES.cluster_by)
        )
        .withColumn(
            "change", coalesce("change", when(~now.eqNullSafe(before), context_change))
        )
        .filter("change is not null")
        .withColumn("shown", when(col("change") == "deleted", before).otherwise(now))
        .select("*", "shown.*", isnull("shown").alias("unmatched_market"))
    )
    return unpack_ids(changes.select(*TRADES.columns, "change"))


def _base_trades(fills: DataFrame) -> DataFrame:
    """Return the trade columns derived from fills alone, with packed ids."""
    trades = as_base_trades(packed(fills))
    return trades.select([name for name in trades.columns if name in TRADES.fields])


def _build_report(store: Store) -> TradesReport:
    report = TradesReport(
        *store.read(TRADES).agg(count("*"), count_if("unmatched_market")).first()
    )
    log.info("%s", report)
    return report


def _apply_unmatched_filter(trades: DataFrame, drop_unmatched: bool) -> DataFrame:
    return trades.filter("not unmatched_market") if drop_unmatched else trades


def _snapshot_sources(transaction: Transaction) -> None:
    for table, snapshot in _SOURCE_SNAPSHOTS.items():
        transaction.snapshot(table, snapshot)


def _parse_period(path: str) -> int:
    return int(path.rpartition("=")[2].partition("/")[0])
