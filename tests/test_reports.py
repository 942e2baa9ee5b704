"""Test reports against hand-calculated results, and check their parameters and sort order."""

from itertools import pairwise

import duckdb
import pytest

from fillhouse.analytics import prices, profit, queries
from fillhouse.operators.joins import tiled_join
from fillhouse.sources.store import read_tables
from fillhouse.sources.tables import FILLS, TOKENS
from fillhouse.specification import specification_sql
from fillhouse.surveillance import copy_trading
from fillhouse.surveillance.copy_trading import copy_trading_pairs
from tests.compare import assert_same_rows, run_sql, values
from tests.rows import (
    BASE_EPOCH_SECONDS,
    UNIT,
    address,
    fill,
    create_dataframe,
    make_sell_fill,
    make_token,
    write_test_store,
)


@pytest.fixture
def history(spark):
    """Address 1 sells 5 shares it does not hold, buys 10 for $2 and 10 for $6, then sells 8 for $4."""
    trades = [(1, 2, 5, 4), (2, 1, 10, 2), (2, 1, 10, 6), (1, 1, 99, 99), (1, 2, 8, 4)]
    fills = [
        make_sell_fill(number, seller, buyer, shares=shares * UNIT, usd=usd * UNIT)
        for number, (seller, buyer, shares, usd) in enumerate(trades)
    ]
    return create_dataframe(spark, FILLS, fills)


def test_fifo_realized_pnl(history):
    assert values(profit.fifo_realized_pnl(history))[0][2:] == pytest.approx(
        (13, 2 + 1.8, 8, 7, 4.2)
    )


def test_average_cost(history):
    assert values(profit.average_cost_positions(history))[0][2:] == pytest.approx(
        (12, 4.8, 0.4, 5)
    )


def test_volatility_is_zero_for_equal_prices_with_large_amounts(spark):
    sizes = [11**power for power in range(35)]
    fills = [
        fill(number, usd=3 * size, shares=7 * size) for number, size in enumerate(sizes)
    ]
    assert len({float(3 * size) / float(7 * size) for size in sizes}) > 1

    assert values(
        prices.daily_volatility(create_dataframe(spark, FILLS, fills)),
        "moves",
        "volatility",
    ) == [(34, 0.0)]


def test_calibration_buckets_are_exact(spark):
    amounts = [
        (3, 10),
        (3 * 10**30 - 1, 10**31),
        (10, 10),
        (11, 10),
        (55 * 10**36, 10**38 - 1),
    ]
    fills_df = create_dataframe(
        spark,
        FILLS,
        [fill(n, usd=usd, shares=shares) for n, (usd, shares) in enumerate(amounts)],
    )
    settled_tokens_df = create_dataframe(
        spark, TOKENS, [make_token("1001", "m", winner=True)]
    )

    assert values(prices.price_calibration(fills_df, settled_tokens_df), "bucket") == [
        2,
        3,
        5,
        9,
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("crowd_size", [0, 4])
def test_copy_trading_skew_handling_preserves_all_pairs(
    spark, request, tables, crowd_size
):
    folder = request.getfixturevalue(f"{tables}_folder")
    actual_df = copy_trading_pairs(
        *read_tables(spark, folder, FILLS), crowd_size=crowd_size
    )
    assert_same_rows(
        actual_df.toArrow(), run_sql(folder, specification_sql("copy_trading_pairs"))
    )


def test_copy_trading_avoids_join_explosion_for_200_000_takers_in_one_minute(spark):
    hot_fills_df = spark.range(200_000).selectExpr(
        "'hot' as token_id",
        "0Y as maker_side",
        "printf('0x%040x', id) as taker",
        f"{BASE_EPOCH_SECONDS} + id % 60",
    )
    pair_fills = [
        fill(taker, taker=taker, token=token_id)
        for taker in (1, 2)
        for token_id in "ab"
    ]
    fills_df = (
        create_dataframe(spark, FILLS, pair_fills)
        .select("token_id", "maker_side", "taker", "block_timestamp")
        .union(hot_fills_df)
    )

    assert values(copy_trading_pairs(fills_df)) == [(address(1), address(2), 3, 3)]


def test_copy_trading_avoids_join_explosion_for_takers_in_three_hot_tokens(
    spark, monkeypatch
):
    hot_fills_df = spark.range(60_000).selectExpr(
        "string(id % 3) as token_id",
        "0Y as maker_side",
        "string(id div 3) as taker",
        f"{BASE_EPOCH_SECONDS} + 600 * pmod(hash(id), 100) + pmod(xxhash64(id), 60) as block_timestamp",
    )
    expected = duckdb.from_arrow(hot_fills_df.toArrow()).query(
        "fills",
        """SELECT a.taker, b.taker, 3, 3 FROM fills a JOIN fills b
           ON a.token_id = b.token_id AND a.block_timestamp // 600 = b.block_timestamp // 600
           WHERE b.block_timestamp > a.block_timestamp GROUP BY 1, 2 HAVING count(*) = 3""",
    )
    joined_dfs = []
    monkeypatch.setattr(
        copy_trading,
        "tiled_join",
        lambda *args: joined_dfs.append(tiled_join(*args)) or joined_dfs[-1],
    )

    assert values(copy_trading_pairs(hot_fills_df)) == sorted(expected.fetchall()) != []
    # Pairing all takers in just one of the three tokens would produce four million rows.
    assert sum(df.count() for df in joined_dfs) < 200_000


def test_reports_filter_by_token_and_case_insensitive_address(spark, tmp_path):
    folder = write_test_store(
        tmp_path,
        order_fills=[fill(1), fill(2), fill(3, token="7", maker=0xAB, taker=3)],
    )

    assert values(
        queries.token_trades(spark, folder, "7"), "block_number", "unmatched_market"
    ) == [(3, True)]
    assert values(queries.token_hourly_ohlc(spark, folder, "7"), "volume_usd") == [55]
    assert values(queries.address_positions(spark, folder, address(0xAB).upper())) == [
        (None, None, 100, -55)
    ]


@pytest.mark.parametrize(
    "query, rank",
    [
        (queries.daily_volume, lambda row: -row.day.toordinal()),
        (queries.top_markets, lambda row: -row.volume_usd),
        (queries.top_outcome_vwap, lambda row: -row.volume_usd),
        (queries.top_traders, lambda row: -row.volume_usd),
        (queries.token_hourly_ohlc, lambda row: (row.bucket is None, row.bucket)),
        (queries.address_positions, lambda row: -abs(row.net_usd)),
        (queries.unmatched_health, lambda row: (-row.fills, row.token_id)),
        (queries.contract_split, lambda row: -row.fills),
    ],
)
def test_report_rows_are_sorted(spark, awkward_folder, query, rank):
    assert all(
        a <= b for a, b in pairwise(map(rank, query(spark, awkward_folder).collect()))
    )
