"""Definitions of the stream-maintained tables and their read views.

Tables store exact amounts and any other state needed for incremental merges. Views convert these to USD,
shares and timestamps.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fillhouse.analytics.positions import POSITION_KEY
from fillhouse.functions.amounts import from_base_units
from fillhouse.functions.clock import DAY, utc_time
from fillhouse.sources.store import Store
from fillhouse.sources.tables import AMOUNT, FILLS, MARKETS, TOKENS, TRADES, Table
from fillhouse.trades import CHAIN_ORDER

STREAMED_TRADES = replace(TRADES, name="streamed_trades")
UNTIMED_FILLS = Table("untimed_fills", FILLS.fields, FILLS.key)

_TICK = "struct<block_number:bigint,log_index:int,transaction_hash:string,price:double>"

CANDLES = Table(
    "hourly_candles",
    {
        "token_id": "string",
        "hour_start": "bigint",
        "first_tick": _TICK,
        "last_tick": _TICK,
        "high": "double",
        "low": "double",
        "share_units": AMOUNT,
        "usd_units": AMOUNT,
    },
    key=("token_id", "hour_start"),
    cluster_by=f"hour_start div {DAY}",
    sort_by=("token_id", "hour_start"),
)
TOKEN_DAYS = Table(
    "token_days",
    {
        "day_start": "bigint",
        "token_id": "string",
        "fills": "bigint",
        "usd_units": AMOUNT,
    },
    key=("day_start", "token_id"),
    cluster_by="day_start",
)
DAILY_VOLUME = Table(
    "daily_volume",
    {
        "day": "timestamp_ntz",
        "fills": "bigint",
        "volume_usd": "double",
        "active_tokens": "bigint",
    },
    key=("day",),
)
POSITIONS = Table(
    "positions",
    {
        "address": "string",
        "token_id": "string",
        "legs": "bigint",
        "signed_share_units": AMOUNT,
        "signed_usd_units": AMOUNT,
        "last_block": "bigint",
    },
    key=POSITION_KEY,
    cluster_by="token_id",
    sort_by=("address",),
)
SESSIONS = Table(
    "taker_sessions",
    {
        "taker": "string",
        "first_second": "bigint",
        "last_second": "bigint",
        "fills": "bigint",
        "usd_units": AMOUNT,
    },
    key=("taker", "first_second"),
    cluster_by=f"last_second div {DAY}",
    sort_by=("taker",),
)

# Column order matters: the non-key columns define the sort order used to select a token's latest log.
LAST_PRICES = Table(
    "last_prices",
    {
        "token_id": "string",
        "block_number": "bigint",
        "log_index": "int",
        "transaction_hash": "string",
        "arrival_seq": "bigint",
        "price": "double",
        "shares": "double",
    },
    key=("token_id",),
)

# Lineage: the source listing entry of each streamed market and token row.
_ENTRY_POSITION_FIELDS = {"page_id": "bigint", "position": "int"}
ORIGIN_TABLES = {
    MARKETS: Table(
        "market_origins",
        {"condition_id": "string", **_ENTRY_POSITION_FIELDS},
        MARKETS.key,
    ),
    TOKENS: Table(
        "token_origins", {"token_id": "string", **_ENTRY_POSITION_FIELDS}, TOKENS.key
    ),
}

# Arrival sequence numbers of the changes already applied to each fill.
APPLIED_CHANGES = Table(
    "applied_changes",
    {"transaction_hash": "string", "log_index": "int", "arrival_seq": "bigint"},
)

_FILL_DERIVED_TABLES = (
    STREAMED_TRADES,
    UNTIMED_FILLS,
    CANDLES,
    TOKEN_DAYS,
    DAILY_VOLUME,
    POSITIONS,
    SESSIONS,
)
STREAM_TABLES = (
    *_FILL_DERIVED_TABLES,
    LAST_PRICES,
    APPLIED_CHANGES,
    *ORIGIN_TABLES.values(),
)


def streamed_trades(store: Store) -> DataFrame:
    return store.read(STREAMED_TRADES)


def untimed_fills(store: Store) -> DataFrame:
    """Return the fills that the candle stream quarantined because they have no timestamp."""
    return store.read(UNTIMED_FILLS)


def hourly_candles(store: Store) -> DataFrame:
    return store.read(CANDLES).select(
        "token_id",
        utc_time("hour_start").alias("bucket"),
        col("first_tick.price").alias("open"),
        "high",
        "low",
        col("last_tick.price").alias("close"),
        from_base_units("share_units").alias("volume_shares"),
        from_base_units("usd_units").alias("volume_usd"),
    )


def daily_volume(store: Store) -> DataFrame:
    return store.read(DAILY_VOLUME)


def positions(store: Store) -> DataFrame:
    return store.read(POSITIONS).select(
        *POSITION_KEY,
        "legs",
        from_base_units("signed_share_units").alias("net_shares"),
        from_base_units("signed_usd_units").alias("net_usd"),
        "last_block",
    )


def taker_sessions(store: Store) -> DataFrame:
    return store.read(SESSIONS).select(
        "taker",
        utc_time("first_second").alias("session_start"),
        utc_time("last_second").alias("session_end"),
        "fills",
        from_base_units("usd_units").alias("volume_usd"),
    )


def last_prices(store: Store) -> DataFrame:
    return store.read(LAST_PRICES).select("token_id", "price", "shares", *CHAIN_ORDER)


def live_views(store: Store) -> dict[str, DataFrame]:
    """Return the views of the streams that have run against this store, keyed by table name."""
    views_by_table = {
        STREAMED_TRADES: streamed_trades,
        UNTIMED_FILLS: untimed_fills,
        CANDLES: hourly_candles,
        DAILY_VOLUME: daily_volume,
        POSITIONS: positions,
        SESSIONS: taker_sessions,
        LAST_PRICES: last_prices,
    }
    return {
        table.name: view(store)
        for table, view in views_by_table.items()
        if store.has(table)
    }
