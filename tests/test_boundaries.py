"""Test reports against hand-computed results for window boundaries and ties."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from fillhouse.analytics import queries
from fillhouse.surveillance.queries import round_trip_trades
from tests.compare import values
from tests.rows import (
    BASE_EPOCH_SECONDS,
    UNIT,
    address,
    fill,
    market,
    make_sell_fill,
    make_token,
    make_tx_hash,
    write_test_store,
)

HOUR, DAY, WEEK = 3_600, 86_400, 604_800
A, B, C, D = map(address, (1, 2, 3, 4))


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, fills, *columns, **tables) -> list:
        return values(
            query(spark, write_test_store(tmp_path, order_fills=fills, **tables)),
            *columns,
        )

    return run_report


def terms(offset_seconds: int | None, usd: int, shares: int) -> dict:
    """Build `fill` keyword arguments from seconds since Monday 2 March 2026, whole dollars and whole shares."""
    return dict(
        block_timestamp=(
            None if offset_seconds is None else BASE_EPOCH_SECONDS + offset_seconds
        ),
        usd=usd * UNIT,
        shares=shares * UNIT,
    )


def test_outcome_price_parity(report):
    fills = [
        fill(1, token="yes", **terms(0, 1, 2)),
        fill(2, token="no", **terms(2 * HOUR - 1, 1, 4)),
        fill(4, token="yes", **terms(2 * HOUR, 3, 4)),
        fill(3, token="yes", **terms(2 * HOUR, 1, 8)),
        fill(5, token="no", **terms(4 * HOUR, 1, 0)),
        fill(6, token="no", **terms(5 * HOUR, 1, 2)),
        fill(7, token="alone", **terms(0, 1, 2)),
    ]
    tokens = [make_token("yes", "m"), make_token("no", "m"), make_token("alone", "n")]
    assert report(queries.outcome_price_parity, fills, tokens=tokens) == [
        ("m", datetime(2026, 3, 2, 1), 2, 0.75, 7_200),
        ("m", datetime(2026, 3, 2, 2), 2, 1.0, 3_601),
        ("m", datetime(2026, 3, 2, 5), 2, 1.25, 14_400),
    ]


def test_fill_markouts(report):
    time_offsets = [0, 300, 300, 301, 3_600, 3_601]
    fills = [
        fill(number, **terms(offset, number, 1))
        for number, offset in enumerate(time_offsets, 1)
    ]
    fills += [fill(7, **terms(300, 9, 0)), fill(8, **terms(None, 9, 1))]
    assert report(queries.fill_markouts, fills, "price", "price_5m", "price_1h") == [
        (1, 3, 5),
        (2, 4, 6),
        (3, 4, 6),
        (4, 4, 6),
        (5, 6, 6),
        (6, 6, 6),
    ]


def test_rolling_vwap(report):
    fills = [
        fill(1, **terms(0, 1, 1)),
        fill(2, **terms(DAY - 1, 6, 3)),
        fill(3, **terms(DAY, 3, 1)),
        fill(4, **terms(DAY, 16, 4)),
        fill(5, token="other", **terms(DAY, 5, 1)),
    ]
    assert report(queries.rolling_vwap, fills, "price", "window_fills", "vwap_24h") == [
        (1, 1, 1),
        (2, 2, 1.75),
        (3, 3, 3.125),
        (4, 3, 3.125),
        (5, 1, 5),
    ]


def test_round_trip_trades(report):
    fills = [
        make_sell_fill(1, 1, 2, **terms(0, 1, 5)),
        make_sell_fill(2, 1, 2, **terms(1, 1, 5)),
        make_sell_fill(3, 2, 1, **terms(2, 1, 6)),
        make_sell_fill(4, 2, 1, **terms(3_601, 1, 5)),
        make_sell_fill(5, 2, 1, **terms(3_601, 1, 5)),
        make_sell_fill(6, 1, 2, **terms(3_601, 1, 5)),
    ]
    assert report(
        round_trip_trades, fills, "transaction_hash", "seller", "return_hash", "seconds"
    ) == [
        (make_tx_hash(2), A, make_tx_hash(4), 3_600),
        (make_tx_hash(4), B, make_tx_hash(6), 0),
        (make_tx_hash(5), B, make_tx_hash(6), 0),
    ]


def test_daily_candles_gapless(report):
    fills = [
        fill(1, **terms(DAY - 1, 1, 2)),
        fill(2, **terms(5, 3, 4)),
        fill(3, **terms(0, 1, 4)),
        fill(4, **terms(DAY, 7, 0)),
        fill(5, **terms(2 * DAY, 1, 1)),
    ]
    assert report(queries.daily_candles_gapless, fills) == [
        ("1001", date(2026, 3, 2), 0.5, 0.75, 0.25, 0.25, 3, 5),
        ("1001", date(2026, 3, 3), 0.25, 0.25, 0.25, 0.25, 0, 0),
        ("1001", date(2026, 3, 4), 1, 1, 1, 1, 1, 1),
    ]


def test_sweep_slippage(report):
    fill_specs = [
        (1, 1, 2, 4),
        (1, 3, 6, 8),
        (1, 3, 1, 4),
        (1, 4, 9, 0),
        (0, 1, 2, 4),
        (0, 1, 1, 4),
    ]
    fills = [
        fill(1, log_index=log_index, side=side, maker=maker, **terms(0, usd, shares))
        for log_index, (side, maker, usd, shares) in enumerate(fill_specs)
    ]
    assert report(queries.sweep_slippage, [*fills, fill(2)]) == [
        (make_tx_hash(1), B, "1001", "BUY", 3, 2, 16, 0.5, 0.75, 0.5625),
        (make_tx_hash(1), B, "1001", "SELL", 2, 1, 8, 0.5, 0.25, 0.375),
    ]


def test_order_executions(report):
    fills = [
        fill(2, order_hash="a", maker=4, side=1, token="later", **terms(10, 1, 4)),
        fill(1, order_hash="a", **terms(None, 2, 4)),
        fill(3, order_hash="a", taker=3, **terms(70, 1, 0)),
        fill(4, order_hash="b", side=1, **terms(None, 1, 0)),
    ]
    assert report(queries.order_executions, fills) == [
        ("a", A, "1001", "BUY", 3, 2, 8, 4, 0.5, 60),
        ("b", A, "1001", "SELL", 1, 1, 0, 1, None, None),
    ]


def test_order_flow_imbalance(report):
    fills = [
        fill(1, side=1, **terms(0, 3, 1)),
        fill(2, **terms(HOUR - 1, 1, 1)),
        fill(3, **terms(HOUR, 0, 1)),
        fill(4, **terms(3 * HOUR, 5, 0)),
        fill(5, **terms(None, 9, 1)),
    ]
    assert report(queries.order_flow_imbalance, fills) == [
        ("1001", datetime(2026, 3, 2, 0), 3, 1, 0.5, 2),
        ("1001", datetime(2026, 3, 2, 1), 0, 0, None, 2),
        ("1001", datetime(2026, 3, 2, 3), 0, 5, -1, -3),
    ]


def test_open_interest_daily(report):
    fills = [
        make_sell_fill(1, 1, 2, **terms(0, 1, 5)),
        make_sell_fill(2, 1, 3, **terms(DAY - 1, 1, 2)),
        make_sell_fill(3, 2, 1, **terms(DAY, 1, 5)),
        make_sell_fill(4, 4, 4, **terms(3 * DAY, 1, 9)),
        make_sell_fill(5, 3, 1, **terms(4 * DAY, 1, 2)),
        make_sell_fill(6, 1, 2, **terms(None, 1, 9)),
    ]
    assert report(
        queries.open_interest_daily, fills, "day", "holders", "open_shares"
    ) == [
        (date(2026, 3, 2), 2, 7),
        (date(2026, 3, 3), 1, 2),
        (date(2026, 3, 5), 1, 2),
        (date(2026, 3, 6), 0, 0),
    ]


def test_top_holders(report):
    fills = [
        make_sell_fill(buyer, 99, buyer, **terms(None, 1, 5 if buyer == 12 else 1))
        for buyer in range(1, 13)
    ]
    fills += [
        make_sell_fill(20, 1, 2, token="closed"),
        make_sell_fill(21, 2, 1, token="closed"),
    ]
    assert report(queries.top_holders, fills) == [
        ("1001", 1, address(12), 5, 0.3125),
        *(("1001", rank, address(rank - 1), 1, 0.0625) for rank in range(2, 11)),
    ]


def test_trader_pnl(report):
    fills = [
        make_sell_fill(1, 1, 2, token="won", **terms(0, 3, 10)),
        make_sell_fill(2, 1, 2, token="lost", **terms(0, 2, 10)),
        make_sell_fill(4, 3, 4, token="open", **terms(0, 3, 4)),
        make_sell_fill(3, 3, 4, token="open", **terms(9, 1, 4)),
        make_sell_fill(5, 3, 4, token="open", **terms(9, 1, 0)),
    ]
    assert report(
        queries.trader_pnl,
        fills,
        tokens=[make_token("won", "m", winner=True), make_token("lost", "m")],
    ) == [
        (A, 5, 0, 10, -5),
        (B, -5, 10, 0, 5),
        (C, 5, 0, 6, -1),
        (D, -5, 6, 0, 1),
    ]


def test_cohort_retention(report):
    fills = [
        make_sell_fill(1, 1, 1, **terms(0, 1, 1)),
        make_sell_fill(2, 1, 2, **terms(WEEK - 1, 1, 1)),
        make_sell_fill(3, 3, 3, **terms(WEEK, 1, 1)),
        make_sell_fill(4, 3, 1, **terms(2 * WEEK, 1, 1)),
        make_sell_fill(5, 4, 2, **terms(None, 1, 1)),
    ]
    assert report(queries.cohort_retention, fills) == [
        (date(2026, 3, 2), 0, 2, 2, 1),
        (date(2026, 3, 2), 2, 1, 2, 0.5),
        (date(2026, 3, 9), 0, 1, 1, 1),
        (date(2026, 3, 9), 1, 1, 1, 1),
    ]


def test_tag_weekly_volume(report):
    fills = [
        fill(1, token="1", **terms(0, 1, 1)),
        fill(2, token="2", taker=3, **terms(WEEK - 1, 2, 1)),
        fill(3, token="3", **terms(WEEK, 4, 1)),
        fill(4, token="unknown", **terms(WEEK, 8, 1)),
        fill(5, token="unknown", **terms(0, 16, 1)),
    ]
    tokens = [make_token(token_id, token_id) for token_id in "123"]
    markets = [
        market("1", tags=["a", "a", "A", None]),
        market("2", tags=["a"]),
        market("3", tags=[None]),
    ]
    assert report(queries.tag_weekly_volume, fills, tokens=tokens, markets=markets) == [
        ("A", date(2026, 3, 2), 1, 1, 1, 1),
        ("a", date(2026, 3, 2), 2, 3, 2, 2),
        (None, date(2026, 3, 2), 1, 16, 1, 0),
        (None, date(2026, 3, 9), 2, 12, 1, 1),
    ]


def test_maker_concentration(report):
    fill_specs = [
        (3, "yes", 3),
        (2, "yes", 1),
        (2, "no", 2),
        (1, "no", 2),
        (4, "no", 0),
        (1, "free", 0),
        (1, "x", 9),
    ]
    fills = [
        fill(n, maker=maker, token=token_id, **terms(0, usd, 1))
        for n, (maker, token_id, usd) in enumerate(fill_specs)
    ]
    tokens = [make_token("yes", "m"), make_token("no", "m"), make_token("free", "n")]
    assert report(queries.maker_concentration, fills, tokens=tokens) == [
        ("m", 8, 4, B, 0.375, 0.34375)
    ]


@pytest.mark.parametrize(
    "fills, total",
    [
        ([], (0, 0, 0, 0, None)),
        ([fill(1, fee=Decimal(UNIT), **terms(None, 4, 1))], (1, 1, 1, 4, 0.25)),
    ],
)
def test_fee_rollup_always_has_one_grand_total_row(report, fills, total):
    assert [row for row in report(queries.fee_rollup, fills) if row[0] == 0] == [
        (0, None, None, None, *total)
    ]
