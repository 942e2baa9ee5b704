"""Test the operational guarantees of store jobs: resumability, idempotency and leaving unrelated data unchanged."""

import json
import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from fillhouse import Feeds, Store
from fillhouse.ingest.listing import schema_drift
from fillhouse.plans import (
    adhoc,
    corrections,
    export,
    indexing,
    metadata,
    quarantine,
    trade_table,
)
from fillhouse.plans.indexing import BlockRange
from fillhouse.plans.maintenance import compact_store
from fillhouse.plans.sync import sync, take_in_feeds
from fillhouse.sources.store import ConcurrentCommit, working_copy
from fillhouse.sources.tables import (
    CHECKPOINTS,
    FILLS,
    LISTING_QUARANTINE,
    MARKETS,
    STORE_TABLES,
    STRICT_FILLS,
    TOKENS,
    TRADES,
    UNREADABLE_RESPONSES,
    UNREADABLE_PAGES,
)
from fillhouse.trades import live_trades
from tests.compare import values
from tests.rows import (
    BASE_EPOCH_SECONDS,
    BASE_DATETIME,
    UNIT,
    make_lookup_response,
    make_checkpoint,
    fill,
    make_block_header,
    append_data_file,
    market,
    make_listing_page,
    raw_log,
    make_token,
    write_test_store,
)


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that builds a store and its feeds from the supplied table rows."""

    def build(**tables) -> tuple[Store, Feeds]:
        folder = write_test_store(tmp_path / "given", **tables)
        return Store(spark, folder), Feeds(spark, folder)

    return build


def read_checkpoints(store: Store) -> list[tuple]:
    return values(store.read(CHECKPOINTS), "stream", "last_block", "rows_seen")


def test_indexing_resolves_start_and_end_blocks(given):
    store, feeds = given(
        raw_logs=[raw_log(30)],
        raw_blocks=[make_block_header(200)],
        checkpoints=[make_checkpoint("both", 50)],
    )

    assert indexing.next_block_range(store, feeds, "both", from_block=40) == BlockRange(
        50, 136
    )
    assert indexing.next_block_range(
        store, feeds, "all", from_block=40, to_block=199
    ) == BlockRange(40, 199)
    assert indexing.next_block_range(store, feeds, max_blocks=5) == BlockRange(30, 35)
    assert indexing.next_block_range(
        store, feeds, max_blocks=500, reorg_buffer=0
    ) == BlockRange(30, 200)
    assert indexing.next_block_range(store, feeds, to_block=30) is None
    assert indexing.next_block_range(store, feeds, "v1") is None
    assert values(
        indexing.index_plan(store, feeds, from_block=20),
        "mode",
        "start_block",
        "pending_logs",
    ) == [
        ("all", 20, 1),
        ("both", 50, 0),
        ("v1", 20, 0),
        ("v2", 20, 1),
    ]


def test_indexing_deduplicates_fills_and_advances_checkpoint(given):
    store, feeds = given(
        order_fills=[fill(1, token="stored")],
        raw_logs=[
            raw_log(1),
            raw_log(2),
            raw_log(2),
            raw_log(3, removed=True),
            raw_log(4, data="0x"),
            raw_log(36),
        ],
        raw_blocks=[make_block_header(100)],
        checkpoints=[make_checkpoint("v1", 5, 5), make_checkpoint("v2", 1, 10)],
    )
    first_run = indexing.index_chain(store, feeds, max_blocks=10)
    run_without_logs = indexing.index_chain(store, feeds)
    version = store.version
    noop_run = indexing.index_chain(store, feeds)

    assert (first_run.decoded, first_run.inserted, first_run.skipped_by_reason) == (
        3,
        1,
        {"removed": 1, "short_data": 1},
    )
    assert (run_without_logs.inserted, noop_run.blocks, store.version) == (
        0,
        None,
        version,
    )
    assert values(store.read(FILLS), "block_number", "token_id") == [
        (1, "stored"),
        (2, "1001"),
    ]
    assert read_checkpoints(store) == [
        ("order_filled:v1", 5, 5),
        ("order_filled:v2", 36, 11),
    ]


def test_failed_run_keeps_committed_batches_and_resumes(given):
    logs = [
        raw_log(0),
        raw_log(5, removed=True),
        raw_log(11),
        raw_log(12, side=7),
        raw_log(25),
    ]
    store, feeds = given(raw_logs=logs)

    with pytest.raises(indexing.MalformedLogsError, match="invalid_side"):
        indexing.index_chain(store, feeds, to_block=26, commit_every=10, strict=True)
    assert read_checkpoints(store) == [("order_filled:v2", 10, 1)]
    resumed_run = indexing.index_chain(store, feeds, to_block=26, commit_every=10)

    assert (values(resumed_run.fills, "block_number"), resumed_run.skipped) == (
        [11, 25],
        1,
    )
    assert read_checkpoints(store) == [("order_filled:v2", 26, 3)]


def test_listing_sync_is_rerunnable_and_timestamps_only_upserted_rows(given):
    newer_entry = {"condition_id": "a", "tokens": [{"token_id": "1"}]}
    invalid_entry = {"condition_id": "b", "question": 1}
    store, feeds = given(
        markets=[market("a"), market("b")],
        tokens=[make_token("1", "a"), make_token("2", "a")],
        clob_pages=[
            make_listing_page(2, newer_entry, invalid_entry),
            make_listing_page(1, {"condition_id": "a", "question": "older"}),
        ],
    )
    for _ in range(2):
        report = metadata.sync_listing(store, feeds.pages)

    assert report == metadata.ListingReport(
        pages=2, markets=2, tokens=1, invalid=1, new_markets=0, new_tokens=0
    )
    assert values(store.read(MARKETS), "condition_id", "question") == [
        ("a", None),
        ("b", "b?"),
    ]
    assert values(store.read(LISTING_QUARANTINE), "condition_id", "reason") == [
        ("b", "bad_text")
    ]
    for table in (MARKETS, TOKENS):
        timestamps = values(store.read(table), *table.key, "updated_at")
        assert [updated_at == BASE_DATETIME for _, updated_at in timestamps] == [
            False,
            True,
        ]


@pytest.mark.parametrize(
    "keep_known, expected", [(False, ([], None, None)), (True, (["kept"], 2.0, 0.5))]
)
def test_backfill_overwrites_existing_values_unless_keep_known(
    given, keep_known, expected
):
    store, feeds = given(
        order_fills=[fill(1, token="2"), fill(2, token="nowhere")],
        markets=[market("a", tags=["kept"], maker_base_fee=2.0)],
        tokens=[make_token("1", "a", price=0.5)],
        gamma_responses=[
            make_lookup_response(
                1,
                {"conditionId": "a", "clobTokenIds": '["1", "2"]'},
                {"conditionId": "unwanted"},
            )
        ],
    )
    first_run = metadata.backfill_tokens(store, feeds.answers, keep_known=keep_known)
    version = store.version
    second_run = metadata.backfill_tokens(store, feeds.answers, keep_known=keep_known)

    assert (
        first_run.requested,
        first_run.resolved,
        second_run.requested,
        store.version,
    ) == (2, 1, 1, version)
    [stored_market] = store.read(MARKETS).collect()
    assert (
        stored_market.tags,
        stored_market.maker_base_fee,
        values(store.read(TOKENS), "price")[0],
    ) == expected


def test_build_trades_derives_sides_size_and_price(given):
    store, _ = given(
        order_fills=[
            fill(1, fee=Decimal(1_000)),
            fill(2, side=1, usd=42 * UNIT, token="2"),
            fill(3, shares=0, token="3"),
        ],
        tokens=[make_token("1001", "a"), make_token("2", "lost")],
        markets=[market("a")],
    )
    assert trade_table.build_trades(store) == trade_table.TradesReport(
        rows=3, unmatched=1
    )
    columns = [
        "block_number",
        "maker_side",
        "taker_side",
        "shares",
        "price",
        "fee",
        "question",
        "unmatched_market",
    ]
    assert values(store.read(TRADES), *columns) == [
        (1, "BUY", "SELL", 100, 0.55, 0.001, "a?", False),
        (2, "SELL", "BUY", 100, 0.42, 0, None, False),
        (3, "BUY", "SELL", 0, None, 0, None, True),
    ]
    assert trade_table.update_trades(
        store, drop_unmatched=True, refresh=True
    ) == trade_table.TradesReport(2, 0)


def test_find_trades_prunes_partitions_by_time(given):
    later_timestamp = BASE_EPOCH_SECONDS + 100 * 86_400
    fills = [
        fill(1),
        fill(2, token="2"),
        fill(3, block_timestamp=later_timestamp),
        fill(4, block_timestamp=None),
    ]
    store, _ = given(order_fills=fills)
    trade_table.build_trades(store)

    recent_df = trade_table.find_trades(store, since=later_timestamp)
    assert values(recent_df, "block_number") == [3] and len(recent_df.inputFiles()) == 1
    assert values(
        trade_table.find_trades(store, token_id="1001", until=later_timestamp),
        "block_number",
    ) == [1]
    assert values(trade_table.find_trades(store, token_id="1001"), "block_number") == [
        1,
        3,
        4,
    ]


@pytest.mark.parametrize("drop_unmatched", [False, True])
def test_incremental_refresh_matches_full_rebuild(
    spark, awkward_folder, drop_unmatched
):
    store = working_copy(spark, awkward_folder)
    feeds = Feeds(spark, awkward_folder)
    trade_table.build_trades(store, drop_unmatched=drop_unmatched)

    steps = {
        take_in_feeds: {"inserted", "updated"},
        corrections.rollback_reorgs: {"inserted", "updated", "deleted"},
    }
    for run_job, expected_changes in steps.items():
        run_job(store, feeds)
        assert (
            set(values(trade_table.refresh_trades(store), "change")) == expected_changes
        )
        rebuilt_df = live_trades(store).filter(
            "not unmatched_market" if drop_unmatched else "true"
        )
        assert values(store.read(TRADES)) == values(rebuilt_df)

    version = store.version
    assert trade_table.refresh_trades(store).isEmpty() and store.version == version
    assert (
        trade_table.find_trades(store, since=1).count()
        == rebuilt_df.filter("block_timestamp > 0").count()
    )


def test_refresh_after_correction_skips_unchanged_fill_files(given):
    store, feeds = given(order_fills=[fill(1)], raw_logs=[raw_log(2, removed=True)])
    [unchanged_file] = Path(feeds.folder).glob("order_fills.parquet/*")
    append_data_file(feeds.folder, FILLS, [fill(2), fill(3)])
    trade_table.build_trades(store)
    corrections.rollback_reorgs(store, feeds)
    # Corrupt the file so that any attempt to read it fails.
    unchanged_file.write_bytes(b"not parquet")

    assert values(trade_table.refresh_trades(store), "block_number", "change") == [
        (2, "deleted")
    ]
    assert values(store.read(TRADES), "block_number") == [1, 3]


def test_sync_is_idempotent(spark, awkward_folder):
    store = working_copy(spark, awkward_folder)
    feeds = Feeds(spark, awkward_folder)
    first_run = sync(store, feeds, skip_markets=True)
    trades = values(store.read(TRADES))
    paths = store.paths(TRADES)
    second_run = sync(store, feeds, skip_markets=True)

    assert first_run.chain.inserted > 0 and second_run.chain.inserted == 0
    assert second_run.stats == first_run.stats and values(store.read(TRADES)) == trades
    assert (
        store.paths(TRADES) == paths
        and len(store.files.children(f"{store.root}/data/{TRADES.name}")) == 1
    )


def test_reorg_rollback_applies_latest_change_per_fill_and_is_idempotent(given):
    store, feeds = given(
        order_fills=[fill(1), fill(2), fill(3)],
        raw_logs=[
            raw_log(1, removed=True, data=None),
            raw_log(2, removed=True),
            raw_log(2, arrival_seq=20, block_number=22),
            raw_log(3, data="0x"),
        ],
    )
    for _ in range(2):
        corrections.rollback_reorgs(store, feeds)
        assert values(store.read(FILLS), "block_number", "block_timestamp") == [
            (3, BASE_EPOCH_SECONDS + 3),
            (22, None),
        ]
        assert store.version == 1


def test_repair_block_times_updates_only_missing_timestamps(given):
    null_timestamp = dict(block_timestamp=None)
    store, feeds = given(
        order_fills=[fill(1, **null_timestamp), fill(2, **null_timestamp), fill(3)],
        raw_blocks=[
            make_block_header(1, "5"),
            make_block_header(1, hex(BASE_EPOCH_SECONDS + 1)),
            make_block_header(2, "soon"),
            make_block_header(3, "9"),
        ],
    )
    corrections.repair_block_times(store, feeds.blocks)

    stored_fills = [
        row.asDict() for row in store.read(FILLS).orderBy("block_number").collect()
    ]
    assert stored_fills == [fill(1), fill(2, **null_timestamp), fill(3)]


def test_strict_decoding_writes_only_blocks_without_malformed_logs(given):
    in_block_one = dict(block_number=1, data=None)
    in_block_three = dict(block_number=3, data=None, removed=True)
    store, feeds = given(
        raw_logs=[
            raw_log(1),
            raw_log(2, **in_block_one),
            raw_log(3),
            raw_log(4, **in_block_three),
        ]
    )

    assert values(quarantine.decode_strict(store, feeds), "passed") == [False, True]
    assert values(store.read(STRICT_FILLS), "arrival_seq") == [3]


def test_export_preserves_values_and_replaces_previous_export(spark, given, tmp_path):
    store, feeds = given(
        order_fills=[fill(1, token=str(2**256 - 1), usd=2**100)], raw_logs=[raw_log(2)]
    )
    output_dir = str(tmp_path / "new" / "folder")
    export.export_store(store, output_dir)
    indexing.index_chain(store, feeds, to_block=3)
    datasets = export.export_store(store, output_dir)
    copy_dir = shutil.copytree(output_dir, tmp_path / "copy")

    assert export.describe_export(spark, output_dir) == datasets
    assert all(
        str(copy_dir) in dataset.path
        for dataset in export.describe_export(spark, str(copy_dir))
    )
    assert pq.read_table(copy_dir / "order_fills.parquet").num_rows == 2
    assert pq.read_table(copy_dir / "_earlier/000001/order_fills.parquet").num_rows == 1
    assert [dataset.name for dataset in datasets] == [
        "markets",
        "tokens",
        "order_fills",
        "trades",
    ]
    assert values(spark.read.parquet(datasets[2].path)) == values(store.read(FILLS))
    file = max(
        Path(datasets[2].path.removeprefix("file:")).glob("*.parquet"),
        key=lambda path: path.stat().st_size,
    )
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
    assert datasets[2].size_bytes >= file.stat().st_size


def test_sql_reads_latest_commit_and_limits_rows(spark, given):
    store, feeds = given(order_fills=map(fill, range(60)), raw_logs=[raw_log(70)])
    assert adhoc.run_sql(store, "SELECT * FROM trades").count() == 50

    indexing.index_chain(Store(spark, store.root), feeds, to_block=71)

    latest_df = adhoc.run_sql(
        store, "SELECT block_number FROM trades ORDER BY 1 DESC;", limit=2
    )
    assert latest_df.collect() == [(70,), (59,)]
    assert values(adhoc.run_sql(store, "SELECT rows_seen FROM checkpoints")) == [1]


def test_sql_cannot_write_to_the_store(given):
    store, _ = given(checkpoints=[make_checkpoint("v2", 5)])
    with pytest.raises(AnalysisException):
        adhoc.run_sql(
            store, "INSERT OVERWRITE checkpoints SELECT 'other', 1, 1, localtimestamp()"
        )
    assert read_checkpoints(store) == [("order_filled:v2", 5, 0)]


def test_sql_ranks_by_exact_sums(given):
    amounts = {"a": 2**70, "b": 2**70 + 1, "c": 10**38 - 1} | {
        f"d{n}": 2**80 for n in range(8)
    }
    store, _ = given(
        order_fills=[
            fill(i, token=name, usd=usd)
            for i, (name, usd) in enumerate(amounts.items())
        ],
        tokens=[make_token(name, name) for name in amounts],
        markets=map(market, amounts),
    )
    top_rows = adhoc.run_sql(store, adhoc.TOP_QUESTIONS).collect()
    assert (top_rows[0].question, top_rows[0].volume, top_rows[-1].question) == (
        "c?",
        pytest.approx(1e32),
        "b?",
    )


def test_batched_indexing_scans_existing_fills_once(given):
    duplicate_logs = [
        raw_log(1, arrival_seq=0, block_number=25),
        raw_log(2, arrival_seq=-1, block_number=15),
    ]
    store, feeds = given(
        order_fills=[fill(1)],
        raw_logs=[raw_log(2), raw_log(12), raw_log(22), *duplicate_logs],
    )
    [fills_file] = Path(feeds.folder).glob("order_fills.parquet/*")

    def corrupt_fills_file(_) -> None:
        """Corrupt the existing fills after the first commit so that a second scan would fail."""
        fills_file.write_text("x")

    report = indexing.index_chain(
        store, feeds, to_block=30, commit_every=10, on_commit=corrupt_fills_file
    )

    assert values(report.fills, "block_number") == [2, 12, 22]


def test_batched_indexing_detects_concurrent_writer(spark, given):
    store, feeds = given(raw_logs=[raw_log(2), raw_log(12)])

    def commit_concurrently(_) -> None:
        indexing.index_chain(store, feeds, contracts="all", to_block=20)

    with pytest.raises(ConcurrentCommit):
        indexing.index_chain(
            store, feeds, to_block=20, commit_every=10, on_commit=commit_concurrently
        )
    assert values(store.read(FILLS), "block_number") == [2, 12]


def test_sync_commits_at_block_boundary_when_batch_is_full(given):
    blocks = [1, 1, 1, 1, 2, 3, 70_000, 70_001, 200_000, 200_000, 200_001]
    logs = [raw_log(i, block_number=block) for i, block in enumerate(blocks)]
    store, feeds = given(
        raw_logs=[*logs, raw_log(99, block_number=2, data="0x")],
        raw_blocks=[make_block_header(300_064)],
    )
    commits = []
    sync(store, feeds, flush_every=3, on_commit=commits.append)

    assert [(commit.blocks.end, commit.inserted) for commit in commits] == [
        (2, 4),
        (70_001, 3),
        (200_001, 3),
        (300_000, 1),
    ]


def test_backfill_skips_reading_responses_when_all_tokens_match(given):
    store, feeds = given(order_fills=[fill(1)], tokens=[make_token("1001", "a")])
    [responses_file] = Path(feeds.folder).glob("gamma_responses.parquet/*")
    # Corrupt the file so that any attempt to read it fails.
    responses_file.write_text("x")

    assert metadata.backfill_tokens(store, feeds.answers) == metadata.BackfillReport(
        0, 0, 0, 0
    )


def test_extracts_entries_from_bodies_exceeding_json_parser_limits(given):
    long_key = "n" * 60_000
    nested_json = "[" * 5_000 + '{"a":"]"}' + "]" * 5_000
    oversized = [
        '"x":' + "9" * 1_001,
        '"x":"' + "a" * 20_000_001 + '"',
        f'"{long_key}":1',
        f'"x":{nested_json}',
    ]
    # Synthetic unreadable bodies: missing, truncated, and deeply nested with a syntax error at the innermost level.
    unreadable = [
        None,
        '{"data": [',
        '{"data": [{"condition_id": "no", "x": %s}]}' % nested_json.replace(":", ""),
    ]
    invalid_entry = f'{{"condition_id":1,"{long_key}":{nested_json}}}'
    listing_entries = [
        f'{{"condition_id":"p{n}",{field}}},{{"condition_id":"q{n}"}}'
        for n, field in enumerate(oversized)
    ]
    responses = [
        f'[{{"conditionId":"r{n}","clobTokenIds":"[1001]",{field}}}]'
        for n, field in enumerate(oversized)
    ]
    responses.append(
        json.dumps([{"conditionId": "r4", "clobTokenIds": f"[1001,{nested_json}]"}])
    )
    pages = [f'{{"data":[{entries}]}}' for entries in [*listing_entries, invalid_entry]]
    store, feeds = given(
        order_fills=[fill(1)],
        clob_pages=[
            make_listing_page(i, body=body) for i, body in enumerate(pages + unreadable)
        ],
        gamma_responses=[
            make_lookup_response(i, body=body)
            for i, body in enumerate(responses + unreadable)
        ],
    )
    listing, backfill = metadata.sync_metadata(store, feeds, backfill=True)

    assert values(store.read(MARKETS), "condition_id") == [
        *(f"{prefix}{n}" for prefix in "pqr" for n in range(4)),
        "r4",
    ]
    assert (
        listing.invalid,
        listing.unreadable,
        backfill.invalid,
        backfill.unreadable,
    ) == (1, 3, 0, 3)
    assert values(store.read(LISTING_QUARANTINE), "entry") == [invalid_entry]
    assert values(schema_drift(feeds.pages.filter("page_id = 2")), "field") == [
        "condition_id",
        long_key,
    ]
    for table in (UNREADABLE_PAGES, UNREADABLE_RESPONSES):
        assert values(store.read(table), *table.key, "body") == list(
            enumerate(unreadable, 5)
        )


def test_compaction_merges_small_files_once_and_preserves_rows(given):
    store, feeds = given(checkpoints=[make_checkpoint("v2", 5)])
    for i in range(5):
        for table, row in (
            (FILLS, fill(i)),
            (TOKENS, make_token(str(i), "a")),
            (MARKETS, market(str(i))),
        ):
            append_data_file(feeds.folder, table, [row])
    rows_before = [values(store.read(table)) for table in STORE_TABLES]
    compact_store(store)
    version = store.version
    compact_store(store)

    assert [values(store.read(table)) for table in STORE_TABLES] == rows_before
    assert [len(store.read(table).inputFiles()) for table in STORE_TABLES] == [
        1
    ] * 4 and store.version == version


def test_export_does_not_overwrite_non_export_data(spark, given):
    store, feeds = given(order_fills=[fill(1)])
    with pytest.raises(ValueError, match="no export"):
        export.export_store(working_copy(spark, store.root), feeds.folder)


def test_restore_rejects_invalid_export_or_existing_store(spark, given, tmp_path):
    store, feeds = given(order_fills=[fill(1)])
    restore_root = str(tmp_path / "restored")
    with pytest.raises(ValueError, match="already holds"):
        export.restore_store(spark, feeds.folder, store.root)
    with pytest.raises(FileNotFoundError, match="lacks markets"):
        export.restore_store(spark, str(tmp_path), restore_root)
    append_data_file(feeds.folder, FILLS, [fill(1)])
    with pytest.raises(ValueError, match="order_fills .* repeated key"):
        export.restore_store(spark, feeds.folder, restore_root)
    spark.range(1).write.mode("append").parquet(f"{feeds.folder}/tokens.parquet")
    with pytest.raises(ValueError, match="tokens .* wrong columns: id"):
        export.restore_store(spark, feeds.folder, restore_root)
    assert not Path(restore_root).exists()
