"""Dry runs of the store's jobs.

Each function takes a session and a folder containing a store and its raw feeds, runs a job on a temporary
working copy, and returns the job's output. The source folder is never modified.
"""

from contextlib import suppress
from dataclasses import asdict
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fillhouse.analytics.health import store_stats
from fillhouse.functions.ids import packed, unpack_ids
from fillhouse.ingest.logs import get_valid_logs
from fillhouse.plans import (
    adhoc,
    corrections,
    export,
    indexing,
    maintenance,
    metadata,
    previews,
    quarantine,
    trade_table,
)
from fillhouse.plans.sync import sync, take_in_feeds
from fillhouse.sources.feeds import Feeds
from fillhouse.sources.files import HadoopFileSystem
from fillhouse.sources.scratch import scratch_folder
from fillhouse.sources.store import Store, Transaction, empty_store, working_copy
from fillhouse.sources.tables import (
    CHECKPOINTS,
    FILLS,
    MARKET_COLUMNS,
    MARKETS,
    TOKEN_COLUMNS,
    TOKENS,
    TRADES,
)
from fillhouse.trades import as_trades, with_token_context


class _SimulatedCrash(Exception):
    """Raised to abort a run in a crash recovery simulation."""


def full_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages (listing, chain logs, backfill and trades) and return the trades table."""
    store = working_copy(spark, folder)
    sync(store, Feeds(spark, folder), flush_every=None)
    return store.read(TRADES)


def first_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync both contract generations from the feeds into an empty store and return its statistics."""
    store = empty_store(spark)
    sync(store, Feeds(spark, folder), contracts="all", flush_every=None)
    return store_stats(Store(spark, store.root))


def sync_skip_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Return store statistics after an incremental sync that skips the market listing."""
    store = working_copy(spark, folder)
    sync(store, Feeds(spark, folder), skip_markets=True, flush_every=None)
    return store_stats(store)


def resume_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate crash recovery on a new store and return its statistics after each of three syncs.

    The first sync crashes after its first commit of fills, the second resumes, and the third is a no-op.
    """
    store = empty_store(spark)
    feeds = Feeds(spark, folder)
    blocks = indexing.next_block_range(store, feeds, "all")
    decoded_count = (
        get_valid_logs(
            indexing.matching_logs(feeds, "all", blocks), feeds.exchanges
        ).count()
        if blocks
        else 0
    )

    def simulate_crash(_: indexing.IndexReport) -> None:
        raise _SimulatedCrash

    run_stats = []
    for run_number, options in enumerate(
        [dict(on_commit=simulate_crash), {}, dict(skip_markets=True)], start=1
    ):
        if run_number == 1 and not blocks:
            metadata.sync_listing(store, feeds.pages)
        else:
            with suppress(_SimulatedCrash):
                sync(
                    store,
                    feeds,
                    contracts="all",
                    flush_every=max(ceil(decoded_count / 3), 1),
                    **options,
                )
        store = Store(spark, store.root)
        trade_count = store.read(TRADES).count() if store.has(TRADES) else None
        run_stats.append(
            store_stats(store).select(
                lit(run_number).alias("run"), "*", *_counts(trades=trade_count)
            )
        )
    return reduce(DataFrame.union, run_stats)


def build_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the materialised trades table."""
    store = working_copy(spark, folder)
    trade_table.build_trades(store)
    return store.read(TRADES)


def build_trades_drop_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the materialised trades table, excluding fills of unknown tokens."""
    store = working_copy(spark, folder)
    trade_table.build_trades(store, drop_unmatched=True)
    return store.read(TRADES)


def refresh_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows inserted or updated in an existing trades table after ingesting the feeds."""
    store = working_copy(spark, folder)
    feeds = Feeds(spark, folder)
    trade_table.build_trades(store)
    take_in_feeds(store, feeds)
    return trade_table.refresh_trades(store)


def refresh_trades_after_reorg(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows inserted, updated or deleted in an existing trades table by reorg removals and redeliveries."""
    store = working_copy(spark, folder)
    trade_table.build_trades(store)
    corrections.rollback_reorgs(store, Feeds(spark, folder))
    return trade_table.refresh_trades(store)


def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the store and return all fills, with their file counts before and after compaction."""
    store = working_copy(spark, folder)
    files_before = len(store.read(FILLS).inputFiles())
    maintenance.compact_store(store)
    fills = Store(spark, store.root).read(FILLS)
    return fills.select(
        "*", *_counts(files_before=files_before, files_after=len(fills.inputFiles()))
    )


def restore_store(spark: SparkSession, folder: str) -> DataFrame:
    """Restore a store from a relocated export, index new logs, and return its trades with a `restored` flag."""
    export_path, import_path = (
        f"{scratch_folder(spark, label)}/export" for label in ("sent", "received")
    )
    export.export_store(Store(spark, folder), export_path)
    # A rename transfers the export without copying data through the driver, and leaves nothing at the old path.
    HadoopFileSystem(spark, export_path).move(export_path, import_path)
    store = export.restore_store(spark, import_path, scratch_folder(spark, "store"))
    restored_paths = store.paths(FILLS)
    indexing.index_chain(store, Feeds(spark, folder))

    store = Store(spark, store.root)
    paths_by_flag = {
        True: restored_paths,
        False: [path for path in store.paths(FILLS) if path not in restored_paths],
    }
    fills = (
        FILLS.read(spark, paths).withColumn("restored", lit(flag))
        for flag, paths in paths_by_flag.items()
    )
    tables = reduce(DataFrame.union, fills), store.read(TOKENS), store.read(MARKETS)
    enriched_fills = with_token_context(*map(packed, tables), in_bulk=True)
    return unpack_ids(as_trades(enriched_fills).select(*TRADES.columns, "restored"))


def export_store(spark: SparkSession, folder: str) -> DataFrame:
    """Export the four datasets, read them back, and return their row, column and null counts."""
    export_path = scratch_folder(spark, "export")
    export.export_store(Store(spark, folder), export_path)
    return export.profile_export(spark, export_path)


def adhoc_sql(
    spark: SparkSession,
    folder: str,
    statement: str = adhoc.TOP_QUESTIONS,
    limit: int = adhoc.DEFAULT_LIMIT,
) -> DataFrame:
    """Run a SQL statement. The default returns the top ten questions by volume."""
    return adhoc.run_sql(Store(spark, folder), statement, limit)


def index_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Return all fills after indexing the v2 logs from their checkpoint."""
    store = working_copy(spark, folder)
    indexing.index_chain(store, Feeds(spark, folder))
    return store.read(FILLS)


def index_chain_all_generations(spark: SparkSession, folder: str) -> DataFrame:
    """Index both contract generations under the "all" mode's checkpoint and return the newly inserted fills."""
    return indexing.index_chain(
        working_copy(spark, folder), Feeds(spark, folder), contracts="all"
    ).fills


def index_block_range(
    spark: SparkSession,
    folder: str,
    from_block: int | None = None,
    to_block: int | None = None,
) -> DataFrame:
    """Index a block range into a new store and return its fills.

    Defaults to the last three quarters of the block range covered by the logs.
    """
    store = empty_store(spark)
    feeds = Feeds(spark, folder)
    min_block, max_block = (
        feeds.logs.agg(F.min("block_number"), F.max("block_number")).fillna(0).first()
    )
    from_block = (
        min_block + (max_block - min_block) // 4 if from_block is None else from_block
    )
    to_block = max_block if to_block is None else to_block
    indexing.index_chain(
        store, feeds, contracts="all", from_block=from_block, to_block=to_block
    )
    return store.read(FILLS)


def index_chain_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate crash recovery and return the fill count and checkpoint visible to readers after each run.

    The four runs are: limited to half the blocks, aborted before commit, resumed, and a no-op.
    """
    root = working_copy(spark, folder).root
    feeds = Feeds(spark, folder)

    def index_first_half(store: Store) -> None:
        if blocks := indexing.next_block_range(store, feeds):
            indexing.index_chain(
                store, feeds, max_blocks=(blocks.end - blocks.start) // 2
            )

    def write_without_commit(store: Store) -> None:
        if blocks := indexing.next_block_range(store, feeds):
            [batch] = indexing.prepare_batches(store, feeds, "v2", blocks)
            indexing.write_batch(Transaction(store), "v2", batch)

    def index_remaining(store: Store) -> None:
        indexing.index_chain(store, feeds)

    run_stats = []
    for run_number, run in enumerate(
        [index_first_half, write_without_commit, index_remaining, index_remaining],
        start=1,
    ):
        run(Store(spark, root))
        reader = Store(spark, root)
        fill_count = reader.read(FILLS).agg(F.count("*")).scalar()
        run_stats.append(
            _read_checkpoint(reader, "v2").select(
                lit(run_number).alias("run"), fill_count.alias("fills"), "*"
            )
        )
    return reduce(DataFrame.union, run_stats)


def index_chain_in_stretches(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate crash recovery across six batches and return one row per committed batch.

    The first run aborts before committing the third batch, and the second resumes from the checkpoint.
    """
    root = working_copy(spark, folder).root
    feeds = Feeds(spark, folder)
    full_range = indexing.next_block_range(Store(spark, root), feeds)
    rows = []
    for run_number in (1, 2):
        store = Store(spark, root)
        if not (blocks := indexing.next_block_range(store, feeds)):
            break
        for batch in indexing.prepare_batches(
            store, feeds, "v2", blocks, ceil((full_range.end - full_range.start) / 6)
        ):
            transaction = Transaction(store)
            report = indexing.write_batch(transaction, "v2", batch)
            if run_number == 1 and len(rows) == 2:
                break
            transaction.commit()
            checkpoint = indexing.read_checkpoints(store)["v2"]
            counts = (
                report.decoded,
                report.skipped,
                report.inserted,
                store.read(FILLS).count(),
            )
            rows.append(
                (
                    len(rows) + 1,
                    run_number,
                    batch.blocks.start,
                    *counts,
                    checkpoint.last_block,
                    checkpoint.rows_seen,
                )
            )
    metric_columns = (
        "from_block",
        "decoded",
        "skipped",
        "inserted",
        "fills",
        "last_block",
        "rows_seen",
    )
    return spark.createDataFrame(
        rows,
        "stretch int, run int, "
        + ", ".join(f"{name} bigint" for name in metric_columns),
    )


def index_chain_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Index v1, v2 and then both generations into one store, and return each run's counts and checkpoint."""
    store = working_copy(spark, folder)
    feeds = Feeds(spark, folder)
    run_stats = []
    for mode in ("v1", "v2", "all"):
        report = indexing.index_chain(store, feeds, contracts=mode)
        counts = _counts(
            decoded=report.decoded, skipped=report.skipped, inserted=report.inserted
        )
        run_stats.append(
            _read_checkpoint(store, mode).select(
                lit(indexing.stream_name(mode)).alias("stream"), *counts, "*"
            )
        )
    return reduce(DataFrame.union, run_stats)


def index_plan(spark: SparkSession, folder: str, from_block: int = 0) -> DataFrame:
    """Return the next block range and the number of pending logs for each indexing mode."""
    return indexing.index_plan(Store(spark, folder), Feeds(spark, folder), from_block)


def reconcile_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Return all discrepancies between the stored fills and the log feed."""
    return corrections.reconcile_fills(
        Store(spark, folder).read(FILLS), Feeds(spark, folder)
    )


def rollback_reorgs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all fills after applying the feed's reorg removals and redeliveries."""
    store = working_copy(spark, folder)
    corrections.rollback_reorgs(store, Feeds(spark, folder))
    return store.read(FILLS)


def repair_block_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fills that had no timestamp, with the value backfilled from late-arriving block headers."""
    return corrections.repair_block_times(
        working_copy(spark, folder), Feeds(spark, folder).blocks
    )


def header_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the blocks whose header is missing or malformed, with the fills and logs that depend on it."""
    return previews.header_worklist(
        Store(spark, folder).read(FILLS), Feeds(spark, folder)
    )


def withdrawn_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fills removed by reorgs, flagging those that still have a stale row in the store."""
    return previews.withdrawn_fills(
        Store(spark, folder).read(FILLS), Feeds(spark, folder)
    )


def token_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the token ids with a conflicting market or outcome across the store and the feeds."""
    return previews.token_conflicts(
        Store(spark, folder).read(TOKENS), Feeds(spark, folder)
    )


def sync_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Return all markets after ingesting the listing."""
    store = working_copy(spark, folder)
    metadata.sync_listing(store, Feeds(spark, folder).pages)
    return store.read(MARKETS).select(MARKET_COLUMNS)


def sync_market_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return all tokens after ingesting the listing."""
    store = working_copy(spark, folder)
    metadata.sync_listing(store, Feeds(spark, folder).pages)
    return store.read(TOKENS).select(TOKEN_COLUMNS)


def sync_markets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the listing and return its summary counts."""
    report = metadata.sync_listing(
        working_copy(spark, folder), Feeds(spark, folder).pages
    )
    return (
        spark.range(1, numPartitions=1)
        .select(_counts(**asdict(report)))
        .drop("unreadable")
    )


def backfill_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Return all markets after backfilling the traded tokens missing from the store."""
    store = working_copy(spark, folder)
    metadata.backfill_tokens(store, Feeds(spark, folder).answers)
    return store.read(MARKETS).select(MARKET_COLUMNS)


def backfill_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return all tokens after backfilling the traded tokens missing from the store."""
    store = working_copy(spark, folder)
    metadata.backfill_tokens(store, Feeds(spark, folder).answers)
    return store.read(TOKENS).select(TOKEN_COLUMNS)


def backfill_keep_known(spark: SparkSession, folder: str) -> DataFrame:
    """Return all markets after a backfill that never clears a stored value."""
    store = working_copy(spark, folder)
    metadata.backfill_tokens(store, Feeds(spark, folder).answers, keep_known=True)
    return store.read(MARKETS).select(MARKET_COLUMNS)


def sync_markets_with_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens left unmatched by the listing, and those then resolved by the backfill."""
    _, report = metadata.sync_metadata(
        working_copy(spark, folder), Feeds(spark, folder), backfill=True
    )
    return (
        spark.range(1, numPartitions=1)
        .select(_counts(**asdict(report)))
        .drop("invalid", "unreadable")
    )


def decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined logs with their rejection reasons."""
    rejects = quarantine.quarantine_logs(empty_store(spark), Feeds(spark, folder))
    return rejects.select(
        "arrival_seq", "block_number", "transaction_hash", "log_index", "reason"
    )


def decode_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each block passes strict decoding and, if not, which log caused the failure."""
    return quarantine.decode_strict(empty_store(spark), Feeds(spark, folder))


def clob_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined listing entries with their rejection reasons."""
    rejects = quarantine.quarantine_listing(empty_store(spark), Feeds(spark, folder))
    return rejects.select("page_id", "position", "condition_id", "reason")


def gamma_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined lookup entries with their rejection reasons."""
    rejects = quarantine.quarantine_lookups(empty_store(spark), Feeds(spark, folder))
    return rejects.select("response_id", "position", "condition_id", "reason")


def _read_checkpoint(store: Store, mode: str) -> DataFrame:
    """Return the mode's checkpoint as a single row, with nulls if it has none."""
    checkpoint = store.read(CHECKPOINTS).filter(
        col("stream") == indexing.stream_name(mode)
    )
    return checkpoint.coalesce(1).selectExpr(
        "max(last_block) as last_block", "max(rows_seen) as rows_seen"
    )


def _counts(**counts: int | None) -> list[Column]:
    return [lit(count).cast("bigint").alias(name) for name, count in counts.items()]
