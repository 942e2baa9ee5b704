"""Tests for shuffle volume and driver result size in store jobs. All hashes, addresses and token IDs are synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from fillhouse import Feeds, Store
from fillhouse.analytics.health import store_stats
from fillhouse.functions.ids import packed, unpack_ids
from fillhouse.operators import joins
from fillhouse.plans import corrections, export, indexing, trade_table
from fillhouse.plans import queries as jobs
from fillhouse.sources.tables import FILLS, MARKETS, TOKENS, TRADES
from fillhouse.trades import trades, unmatched_token_ids
from tests.compare import values
from tests.rows import (
    BASE_EPOCH_SECONDS,
    fill,
    create_dataframe,
    append_data_file,
    market,
    raw_log,
    make_token,
    write_test_store,
)

NUM_ROWS = 4_000


@pytest.fixture
def traffic(spark, tmp_path_factory):
    """Return a context manager that sums task metrics for its `with` block, using a dedicated event log."""

    @contextmanager
    def capture_task_metrics():
        sc = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        log_dir = tmp_path_factory.mktemp("events")
        conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf,
            sc.hadoopConfiguration(),
        )
        totals = Counter()
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield totals
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, (log_dir / "tasks").read_text().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                totals["shuffled_rows"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                totals["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                totals["collected_bytes"] += task_metrics["Result Size"]

    return capture_task_metrics


@pytest.fixture
def too_large_to_broadcast(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def sha256_hex(seed: object) -> str:
    return sha256(str(seed).encode()).hexdigest()


def random_fill(number: int) -> dict:
    """Build a fill with high-entropy IDs that compress as poorly as real ones."""
    maker, taker, token_id = (
        int(sha256_hex((role, number)), 16) for role in ("maker", "taker", "token")
    )
    hashes = {
        name: f"0x{sha256_hex((name, number))}"
        for name in ("transaction_hash", "order_hash")
    }
    return fill(
        number, maker=maker >> 96, taker=taker >> 96, token=str(token_id), **hashes
    )


def recompute_trades(store: Store) -> list:
    return values(trades(*map(store.read, (FILLS, TOKENS, MARKETS))))


def test_packed_ids_of_any_format_round_trip_without_collisions(spark):
    raw_ids = [
        "",
        "0",
        "00",
        "007",
        "1",
        "10",
        "0x",
        "0x0",
        "0x00",
        "0x0a",
        "0x0A",
        "0X0a",
        "0xa\n",
        "0xg",
        "é",
        "\0",
    ]
    rows = [
        (raw_id, raw_id)
        for raw_id in (*sorted([*raw_ids, str(2**256 - 1), f"0x{sha256_hex(1)}"]), None)
    ]
    packed_df = packed(
        spark.createDataFrame(rows, "maker string, token_id string").coalesce(1)
    )

    assert values(unpack_ids(packed_df)) == rows
    assert all(len(set(column)) == len(rows) for column in zip(*packed_df.collect()))


def test_clustered_join_matches_left_join_and_splits_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "RANGE_ROWS", 100)
    left_df = spark.range(1_000).selectExpr(
        "id", "if(id < 600, 0, nullif(id % 9, 8)) k", "nullif(id div 600, 0) as day"
    )
    right_df = spark.range(8).selectExpr(
        "nullif(id % 6, 5) as k", "nullif(id, 3) as detail"
    )
    joined_df = joins.clustered_join(left_df, right_df, "k", col("day"))

    assert values(joined_df) == values(
        left_df.join(right_df, "k", "left"), *joined_df.columns
    )
    assert (
        max(
            Counter(
                partition_id
                for partition_id, _ in set(
                    values(joined_df, spark_partition_id(), "id")
                )
            ).values()
        )
        < 300
    )


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_build_trades_shuffles_fills_once_with_packed_ids(spark, tmp_path, traffic):
    fills = map(random_fill, range(NUM_ROWS))
    store = Store(
        spark,
        write_test_store(tmp_path, order_fills=fills, tokens=[make_token("1", "a")]),
    )
    with traffic() as metrics:
        trade_table.build_trades(store)

    assert 0 < metrics["shuffled_bytes"] < 450 * NUM_ROWS
    assert values(store.read(TRADES)) == recompute_trades(store)


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_refresh_does_not_shuffle_unchanged_trades(
    spark, tmp_path, traffic, monkeypatch
):
    monkeypatch.setattr("fillhouse.sources.store.MAX_BROADCAST_KEYS", 10)
    fills = [
        fill(
            n,
            token="2" if n % 101 else "1",
            block_timestamp=BASE_EPOCH_SECONDS + 1_000 * n,
        )
        for n in range(NUM_ROWS)
    ]
    store = Store(
        spark,
        write_test_store(
            tmp_path,
            order_fills=fills,
            tokens=[make_token("1", "a"), make_token("2", "b")],
        ),
    )
    trade_table.build_trades(store)
    with store.transaction() as transaction:
        transaction.append(MARKETS, create_dataframe(spark, MARKETS, [market("a")]))
    with traffic() as metrics:
        changes_df = trade_table.refresh_trades(store)

    assert 0 < metrics["shuffled_rows"] < NUM_ROWS / 10
    assert values(changes_df, "block_number", "question", "change") == [
        (n, "a?", "updated") for n in range(0, NUM_ROWS, 101)
    ]
    assert values(store.read(TRADES)) == recompute_trades(store)
    assert values(
        trade_table.find_trades(store, since=BASE_EPOCH_SECONDS + 3_000_000),
        "block_number",
    ) == list(range(3_000, NUM_ROWS))


def test_delete_removes_rows_by_position_in_file_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fillhouse.sources.store.MAX_BROADCAST_KEYS", 4)
    store_dir = tmp_path / "plain files, 100%"
    block_numbers = [*range(599), 0]
    deleted_blocks = [0, 63, 64, 199, 327, 400]
    for start in (0, 200, 400):
        append_data_file(
            store_dir, FILLS, map(fill, block_numbers[start : start + 200])
        )
    store = Store(spark, str(store_dir))
    with store.transaction() as transaction:
        assert (
            transaction.delete(
                FILLS, create_dataframe(spark, FILLS, map(fill, deleted_blocks))
            )
            == len(deleted_blocks) + 1
        )

    assert values(store.read(FILLS), "block_number") == [
        n for n in block_numbers if n not in deleted_blocks
    ]
    assert len(store.paths(FILLS)) > 1


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_fills_known_to_be_new_skip_comparison_shuffle(spark, tmp_path, traffic):
    logs = [
        raw_log(1, removed=True),
        raw_log(2, block_number=5),
        *map(raw_log, range(10, NUM_ROWS + 10)),
    ]
    store_dir = write_test_store(
        tmp_path,
        order_fills=map(fill, (1, 2, 3)),
        raw_logs=logs,
        tokens=[make_token("1001", "a")],
    )
    store = Store(spark, store_dir)
    trade_table.build_trades(store)
    with traffic() as rollback_metrics:
        corrections.rollback_reorgs(store, Feeds(spark, store_dir))
    with traffic() as refresh_metrics:
        changes_df = trade_table.refresh_trades(store)

    # The rollback shuffles by key, by block and for the write; the refresh shuffles only for the write.
    assert (
        NUM_ROWS < rollback_metrics["shuffled_rows"] < 3.1 * NUM_ROWS
        and NUM_ROWS < refresh_metrics["shuffled_rows"] < 1.1 * NUM_ROWS
    )
    assert Counter(values(changes_df, "change")) == {
        "inserted": NUM_ROWS,
        "updated": 1,
        "deleted": 1,
    }
    assert values(store.read(TRADES)) == recompute_trades(store)


def test_split_by_log_count_does_not_collect_per_block_counts(spark, traffic):
    logs_df = spark.range(600_000, numPartitions=2).selectExpr(
        "id div 2 as block_number"
    )
    with traffic() as metrics:
        ranges = indexing._split_by_log_count(
            logs_df, indexing.BlockRange(0, 300_007), 200_001
        )

    assert [block_range.end for block_range in ranges] == [100_001, 200_002, 300_007]
    assert 0 < metrics["collected_bytes"] < 300_000


def test_store_stats_and_unmatched_token_ids_do_not_collect_tokens(
    spark, tmp_path, traffic
):
    fills = [random_fill(number) for number in range(3 * NUM_ROWS)]
    tokens = [make_token(row["token_id"], "a") for row in fills[1:]]
    store = Store(spark, write_test_store(tmp_path, order_fills=fills, tokens=tokens))
    with traffic() as metrics:
        assert store_stats(store).first().unmatched_fills == 1
        assert values(unmatched_token_ids(store.read(FILLS), store.read(TOKENS))) == [
            fills[0]["token_id"]
        ]

    assert 0 < metrics["collected_bytes"] < 30 * len(fills)


def test_upsert_does_not_collect_keys(spark, tmp_path, traffic):
    ids = sorted(random_fill(number)["token_id"] for number in range(10 * NUM_ROWS))
    for id_batch in (ids[::2], ids[1::2]):
        append_data_file(
            tmp_path / "store",
            TOKENS,
            [make_token(token_id, "a") for token_id in id_batch],
        )
    source_store = Store(
        spark,
        write_test_store(
            tmp_path / "listed",
            tokens=[make_token(token_id, "b") for token_id in ids[1:]],
        ),
    )
    store = Store(spark, str(tmp_path / "store"))
    with traffic() as metrics, store.transaction() as transaction:
        assert (
            transaction.upsert(TOKENS, source_store.read(TOKENS)).replaced
            == len(ids) - 1
        )

    assert 0 < metrics["collected_bytes"] < 30 * len(ids)
    assert dict(
        values(store.read(TOKENS), "token_id", "condition_id")
    ) == dict.fromkeys(ids, "b") | {ids[0]: "a"}


def test_delete_matches_keys_with_wider_data_type(spark, tmp_path):
    for block_numbers in ((1, 2), (3, 4)):
        append_data_file(tmp_path, FILLS, map(fill, block_numbers))
    keys_df = create_dataframe(spark, FILLS, map(fill, (2, 3))).withColumn(
        "log_index", col("log_index").cast("bigint")
    )
    store = Store(spark, str(tmp_path))
    with store.transaction() as transaction:
        assert transaction.delete(FILLS, keys_df) == 2

    assert values(store.read(FILLS), "block_number") == [1, 4]


def test_build_trades_does_not_collect_markets(spark, tmp_path, traffic):
    ids = [f"0x{sha256_hex(number)}" for number in range(5 * NUM_ROWS)]
    tables = dict(
        order_fills=[fill(1, token="1")],
        tokens=[make_token("1", ids[0])],
        markets=map(market, ids),
    )
    store = Store(spark, write_test_store(tmp_path, **tables))
    with traffic() as metrics:
        trade_table.build_trades(store)

    assert 0 < metrics["collected_bytes"] < 30 * len(ids)
    assert values(store.read(TRADES)) == recompute_trades(store)


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_restore_does_not_shuffle_keys_or_ids_as_strings(spark, tmp_path, traffic):
    export_dir = write_test_store(
        tmp_path,
        order_fills=map(random_fill, range(NUM_ROWS)),
        tokens=[make_token("1", "a")],
    )
    with traffic() as metrics:
        restored_df = (
            jobs.restore_store(spark, export_dir).drop("restored").localCheckpoint()
        )

    assert 0 < metrics["shuffled_bytes"] < 660 * NUM_ROWS
    assert values(restored_df) == recompute_trades(Store(spark, export_dir))


@pytest.mark.parametrize("in_block_order", [True, False])
def test_restore_shuffles_fills_only_when_not_clustered_by_block(
    spark, tmp_path, traffic, configure, in_block_order
):
    configure({"spark.sql.files.minPartitionNum": "8"})
    export_dir = write_test_store(tmp_path / "export")
    fill_numbers = range(NUM_ROWS)
    for file_index in range(4):
        batch = (
            n
            for n in fill_numbers
            if (4 * n // NUM_ROWS if in_block_order else n % 4) == file_index
        )
        append_data_file(
            export_dir, FILLS, [fill(n, block_number=500 * n) for n in batch]
        )
    with traffic() as metrics:
        store = export.restore_store(spark, export_dir, str(tmp_path / "store"))

    # Key hashes are shuffled in both cases.
    assert metrics["shuffled_rows"] // NUM_ROWS == (1 if in_block_order else 2)
    assert values(store.read(FILLS)) == values(Store(spark, export_dir).read(FILLS))


def test_restore_avoids_full_shuffle_with_few_late_arriving_fills(
    spark, tmp_path, traffic, configure
):
    configure({"spark.sql.files.minPartitionNum": "8"})
    export_dir = write_test_store(tmp_path / "export")
    for file in range(4):
        batch = (
            n
            for n in range(NUM_ROWS)
            if (4 * n // NUM_ROWS if n % 25 else n % 4) == file
        )
        append_data_file(
            export_dir,
            FILLS,
            [fill(n, block_number=500 * n) for n in sorted(batch, reverse=True)],
        )
    with traffic() as metrics:
        store = export.restore_store(spark, export_dir, str(tmp_path / "store"))

    assert metrics["shuffled_rows"] // NUM_ROWS == 1
    assert values(store.read(FILLS)) == values(Store(spark, export_dir).read(FILLS))
    for file in store.read(FILLS).inputFiles():
        block_numbers = [
            row.block_number for row in FILLS.read(spark, [file]).collect()
        ]
        assert block_numbers == sorted(block_numbers)


def test_write_sorts_fills_within_partitions_with_packed_ids(
    spark, tmp_path, monkeypatch
):
    original_sort = type(spark.range(0)).sortWithinPartitions
    hash_dtypes = []

    def sort_spy(df, *sort_cols):
        hash_dtypes.append(dict(df.dtypes)["order_hash"])
        return original_sort(df, *sort_cols)

    monkeypatch.setattr(type(spark.range(0)), "sortWithinPartitions", sort_spy)
    fills_df = create_dataframe(spark, FILLS, map(random_fill, (2, 3, 1))).coalesce(1)
    output_dir = str(tmp_path / "fills")
    FILLS.write(fills_df, output_dir, is_clustered=True)

    assert hash_dtypes == ["binary"]
    assert (
        FILLS.read(spark, [output_dir]).collect()
        == fills_df.orderBy("block_number").collect()
    )


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_restore_does_not_shuffle_fills_for_hot_tokens(spark, tmp_path, traffic):
    fills = [
        random_fill(n) | ({"token_id": str(n % 7)} if n % 10 else {})
        for n in range(NUM_ROWS)
    ]
    tokens = [
        make_token("1", "a"),
        make_token("2", "b"),
        make_token(fills[0]["token_id"], "a"),
    ]
    export_dir = write_test_store(
        tmp_path, order_fills=fills, tokens=tokens, markets=[market("a")]
    )
    with traffic() as metrics:
        restored_df = (
            jobs.restore_store(spark, export_dir).drop("restored").localCheckpoint()
        )

    # All key hashes are shuffled. The export's and the store's trades each add one count and one fill per rare token.
    min_shuffled_rows = NUM_ROWS + 2 * 2 * NUM_ROWS // 10
    assert min_shuffled_rows <= metrics["shuffled_rows"] < min_shuffled_rows + 100
    assert values(restored_df) == recompute_trades(Store(spark, export_dir))


@pytest.mark.usefixtures("too_large_to_broadcast")
@pytest.mark.parametrize("most_keys", [0, 3, 100])
def test_hot_key_join_matches_left_join_for_any_broadcast_key_limit(
    spark, monkeypatch, most_keys
):
    monkeypatch.setattr(joins, "MAX_BUSY_KEYS", most_keys)
    left_df = spark.range(1_000).selectExpr(
        "id", "if(id < 900, nullif(id % 9, 8), id % 50) as k"
    )
    right_df = spark.range(60).selectExpr(
        "int(nullif(id % 40, 5)) as k", "nullif(id, 3) as detail"
    )
    joined_df = joins.hot_key_join(left_df, right_df, "k")
    expected_df = left_df.join(right_df, "k", "left")

    assert joined_df.dtypes == expected_df.dtypes
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_restore_preserves_distinct_keys_on_hash_collision(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0))
    export_dir = write_test_store(tmp_path / "export", order_fills=[fill(1), fill(2)])
    assert values(
        export.restore_store(spark, export_dir, str(tmp_path / "store")).read(FILLS),
        "block_number",
    ) == [1, 2]
