"""Test that streaming jobs produce the same tables regardless of batch boundaries and failure points."""

import random
from contextlib import suppress
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fillhouse import Feeds, Store
from fillhouse.plans.indexing import index_chain
from fillhouse.session import run_concurrently
from fillhouse.sources.store import Transaction, working_copy
from fillhouse.sources.tables import (
    FILLS,
    LISTING_PAGES,
    LISTING_QUARANTINE,
    MARKETS,
    RAW_LOGS,
    TOKENS,
)
from fillhouse.specification import specification_sql
from fillhouse.streaming import ingest, rollups, views
from fillhouse.streaming.live import IncrementalAggregate
from tests import awkward
from tests.compare import assert_same_rows, run_sql, values
from tests.rows import (
    BASE_EPOCH_SECONDS,
    fill,
    create_dataframe,
    append_data_file,
    raw_log,
    write_test_store,
)

EDGE_CASE_TABLES = awkward.generate_tables(seed=7)
STREAMING_JOB_SPECIFICATIONS = {
    rollups.append_trades: "trades",
    rollups.update_candles: "timed_hourly_ohlc",
    rollups.update_daily_volume: "daily_volume",
    rollups.update_positions: "token_positions",
    rollups.update_sessions: "taker_sessions",
}


class SimulatedFailure(Exception):
    pass


def stop(*_) -> None:
    raise SimulatedFailure


@pytest.fixture
def feed_in_parts(spark, awkward_folder, tmp_path, monkeypatch):
    """Write a table in three parts and run the job after each; the second run fails just before its merge commits."""
    original_commit = Transaction.commit

    def fail_on_merge_commit(transaction: Transaction) -> None:
        if any(name.endswith(".merged") for name in transaction.properties):
            raise SimulatedFailure
        original_commit(transaction)

    def run_incrementally(job, table, rows):
        root = working_copy(spark, awkward_folder).root
        feeds = Feeds(
            spark,
            write_test_store(
                tmp_path, **EDGE_CASE_TABLES | {table.name: rows[: len(rows) // 3]}
            ),
        )
        job(Store(spark, root), feeds)

        append_data_file(tmp_path, table, rows[len(rows) // 3 : len(rows) // 2])
        with monkeypatch.context() as patch, suppress(SimulatedFailure):
            patch.setattr(Transaction, "commit", fail_on_merge_commit)
            job(Store(spark, root), feeds)

        append_data_file(tmp_path, table, rows[len(rows) // 2 : -9])
        append_data_file(tmp_path, table, rows[-9:])
        store = Store(spark, root)
        return store, job(store, replace(feeds, batch_bytes=1))

    return run_incrementally


@pytest.fixture
def expected(awkward_folder):
    return lambda name: run_sql(awkward_folder, specification_sql(name))


def get_shuffled_rows(table) -> list[dict]:
    return random.Random(8).sample(
        EDGE_CASE_TABLES[table.name], len(EDGE_CASE_TABLES[table.name])
    )


def commit_fills(store: Store, rows: list[dict]) -> None:
    with store.transaction() as transaction:
        transaction.append(FILLS, create_dataframe(store.spark, FILLS, rows))


@pytest.mark.parametrize("job, statement", STREAMING_JOB_SPECIFICATIONS.items())
def test_out_of_order_fills_match_batch_result(
    spark, tmp_path, monkeypatch, expected, job, statement
):
    """Check the result after a failed run, an uncommitted write, a compaction, and corrective updates and deletes."""
    rows = get_shuffled_rows(FILLS)
    incorrect = [
        row
        | {"block_timestamp": BASE_EPOCH_SECONDS - 9 * 86_400, "token_id": "mistaken"}
        for row in rows[-9:]
    ]
    to_delete = [
        row | {"log_index": 999 + number} for number, row in enumerate(rows[:30])
    ]
    store = Store(
        spark,
        write_test_store(
            tmp_path,
            **EDGE_CASE_TABLES | {FILLS.name: rows[: len(rows) // 2] + to_delete},
        ),
    )
    job(store)

    commit_fills(store, rows[len(rows) // 2 : -9] + incorrect)
    Transaction(store).append(FILLS, create_dataframe(spark, FILLS, [fill(1)]))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Transaction, "commit", stop)
        job(store)
    with store.transaction() as transaction:
        transaction.compact(FILLS)
    job(Store(spark, store.root))

    with store.transaction() as transaction:
        transaction.upsert(
            FILLS,
            create_dataframe(spark, FILLS, rows[-9:]),
            also_delete=create_dataframe(spark, FILLS, to_delete),
        )

    assert_same_rows(job(store).toArrow(), expected(statement))
    if job is rollups.update_candles:
        assert values(views.untimed_fills(store)) == values(
            store.read(FILLS).filter("block_timestamp is null")
        )


def test_streaming_jobs_consume_indexer_commits(spark, awkward_folder, tmp_path):
    store = working_copy(spark, awkward_folder)
    feeds = Feeds(spark, awkward_folder)
    for indexer in (index_chain, ingest.index_logs):
        assert indexer(store, feeds).inserted > 0
        results = run_concurrently(
            spark,
            *(
                partial(job, Store(spark, store.root))
                for job in STREAMING_JOB_SPECIFICATIONS
            ),
        )
    indexed_folder = write_test_store(
        tmp_path,
        **EDGE_CASE_TABLES | {FILLS.name: store.read(FILLS).toArrow().to_pylist()},
    )

    for result, spec_name in zip(results, STREAMING_JOB_SPECIFICATIONS.values()):
        assert_same_rows(
            result.toArrow(), run_sql(indexed_folder, specification_sql(spec_name))
        )


def test_last_prices_handle_out_of_order_logs(feed_in_parts, expected):
    _, result = feed_in_parts(
        ingest.update_last_prices, RAW_LOGS, get_shuffled_rows(RAW_LOGS)
    )
    assert_same_rows(result.toArrow(), expected("last_prices"))


def test_candles_reflect_reorgs_with_out_of_order_and_duplicate_logs(
    feed_in_parts, expected
):
    store, _ = feed_in_parts(
        ingest.follow_chain,
        RAW_LOGS,
        get_shuffled_rows(RAW_LOGS) + get_shuffled_rows(RAW_LOGS)[:50],
    )

    assert_same_rows(store.read(FILLS).toArrow(), expected("fills_after_reorgs"))
    assert_same_rows(
        views.hourly_candles(store).toArrow(), expected("candles_after_reorgs")
    )


def test_index_logs_deduplicates_fills(feed_in_parts, expected, spark, awkward_folder):
    sorted_logs = sorted(
        EDGE_CASE_TABLES[RAW_LOGS.name], key=lambda log: log["arrival_seq"]
    )
    store, _ = feed_in_parts(
        ingest.index_logs, RAW_LOGS, sorted_logs + sorted_logs[:20]
    )

    inserted_df = store.read(FILLS).exceptAll(Store(spark, awkward_folder).read(FILLS))
    assert_same_rows(inserted_df.toArrow(), expected("streamed_fills"))


def test_late_arriving_page_does_not_overwrite_newer_data(feed_in_parts, expected):
    store, _ = feed_in_parts(
        ingest.upsert_markets, LISTING_PAGES, get_shuffled_rows(LISTING_PAGES)
    )

    assert_same_rows(
        store.read(MARKETS).drop("updated_at").toArrow(),
        expected("markets_after_listing"),
    )
    assert_same_rows(
        store.read(TOKENS).drop("updated_at").toArrow(),
        expected("tokens_after_listing"),
    )
    assert (
        store.read(LISTING_QUARANTINE).count()
        == expected("rejected_listing_entries").num_rows
    )


def test_late_fill_merges_sessions_and_deleting_it_splits_them(spark, tmp_path):
    store = Store(
        spark,
        write_test_store(tmp_path, order_fills=[fill(0), fill(3_600), fill(5_401)]),
    )
    assert values(rollups.update_sessions(store), "fills") == [1, 1, 1]

    late_fills = [fill(9_000, block_timestamp=BASE_EPOCH_SECONDS + 1_800)]
    commit_fills(store, late_fills)
    assert values(rollups.update_sessions(store), "fills") == [1, 3]

    version = store.version
    assert values(rollups.update_sessions(store), "fills") == [1, 3]
    assert store.version == version

    with store.transaction() as transaction:
        transaction.delete(FILLS, create_dataframe(spark, FILLS, late_fills))
    assert values(rollups.update_sessions(store), "fills") == [1, 1, 1]


def test_failed_batch_is_reprocessed(spark, tmp_path):
    append_data_file(tmp_path, FILLS, [fill(1), fill(2)])
    [file] = Path(tmp_path).glob("*/*.parquet")
    original_bytes = file.read_bytes()
    append_data_file(tmp_path, FILLS, [fill(3)])
    # Simulate a corrupt Parquet file.
    file.write_bytes(bytes(len(original_bytes)))
    store = Store(spark, str(tmp_path))

    with pytest.raises(StreamingQueryException):
        rollups.update_positions(store)
    file.write_bytes(original_bytes)

    assert values(rollups.update_positions(store), "legs", "net_shares") == [
        (3, -300),
        (3, 300),
    ]


def test_incremental_candle_update_reads_only_affected_hours(
    spark, tmp_path, monkeypatch, capsys, configure
):
    store = Store(spark, write_test_store(tmp_path, order_fills=[fill(1)]))
    original_updated = IncrementalAggregate.updated
    rollups.update_candles(store)
    commit_fills(store, [fill(7_201)])
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    monkeypatch.setattr(
        IncrementalAggregate,
        "updated",
        lambda self, stored, new: stored.explain()
        or original_updated(self, stored, new),
    )

    assert rollups.update_candles(store).count() == 2
    assert (
        f"GreaterThanOrEqual(hour_start,{BASE_EPOCH_SECONDS + 7_200})"
        in capsys.readouterr().out
    )


def test_single_token_update_rewrites_only_one_position_file(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    fills = [
        fill(number, token=str(number % 100), maker=number) for number in range(3_000)
    ]
    store = Store(spark, write_test_store(tmp_path, order_fills=fills))
    original_files = set(rollups.update_positions(store).inputFiles())
    commit_fills(store, [row | {"log_index": 1} for row in fills[::100]])

    assert (
        len(original_files) == 16
        and len(original_files - set(rollups.update_positions(store).inputFiles())) == 1
    )


def test_rerun_without_new_logs_does_not_double_count(spark, tmp_path):
    folder = write_test_store(
        tmp_path, raw_logs=[raw_log(1), raw_log(1), raw_log(2, removed=True)]
    )
    store = Store(spark, folder)
    feeds = Feeds(spark, folder)
    reports = [ingest.index_logs(store, feeds) for _ in range(2)]

    assert [
        (report.decoded, report.skipped, report.inserted) for report in reports
    ] == [(2, 1, 1), (0, 0, 0)]
