"""Dry runs of the streaming jobs.

Each function takes a session and a directory containing a store and its raw feeds, processes all available
data in a temporary store, and returns the resulting table. The input directory is not modified.
"""

from pyspark.sql import DataFrame, SparkSession

from fillhouse.sources.feeds import Feeds
from fillhouse.sources.store import empty_store, working_copy
from fillhouse.sources.tables import MARKET_COLUMNS, MARKETS
from fillhouse.streaming import ingest, rollups, views


def stream_index_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fills that the log stream adds to the store."""
    return ingest.index_logs(working_copy(spark, folder), Feeds(spark, folder)).fills


def stream_logs_to_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly candles after applying the log stream's inserts, updates and deletes to the stored fills."""
    store = working_copy(spark, folder)
    ingest.follow_chain(store, Feeds(spark, folder))
    return views.hourly_candles(store)


def stream_last_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest price of each token in the log stream."""
    return ingest.update_last_prices(empty_store(spark), Feeds(spark, folder))


def stream_market_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all markets after upserting from the listing page stream."""
    store = working_copy(spark, folder)
    ingest.upsert_markets(store, Feeds(spark, folder))
    return store.read(MARKETS).select(MARKET_COLUMNS)


def stream_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Process the fill stream and return the live trades table."""
    return rollups.append_trades(working_copy(spark, folder))


def stream_hourly_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    """Process the fill stream and return hourly candles per token."""
    return rollups.update_candles(working_copy(spark, folder))


def stream_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Process the fill stream and return the daily fill count, USD volume and traded token count."""
    return rollups.update_daily_volume(working_copy(spark, folder))


def stream_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Process the fill stream and return net positions per address and token."""
    return rollups.update_positions(working_copy(spark, folder))


def stream_trader_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Process the fill stream and return trading sessions per taker."""
    return rollups.update_sessions(working_copy(spark, folder))
