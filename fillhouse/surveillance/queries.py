"""Named surveillance reports. Each takes a SparkSession and a store directory, and is read-only."""

from pyspark.sql import DataFrame, SparkSession

from fillhouse.analytics.traders import busiest_address
from fillhouse.sources.store import read_tables
from fillhouse.sources.tables import FILLS, MARKETS, TOKENS
from fillhouse.surveillance import copy_trading, insiders, network, wash_trading


def round_trip_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely wash trades: lots sold back to their seller within an hour."""
    return wash_trading.round_trip_trades(*read_tables(spark, folder, FILLS))


def wallet_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find rings of addresses that trade identical lots back and forth."""
    return wash_trading.wallet_rings(*read_tables(spark, folder, FILLS))


def copy_trading_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find takers who repeatedly copy another taker's trades within a minute."""
    return copy_trading.copy_trading_pairs(*read_tables(spark, folder, FILLS))


def trader_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score addresses by PageRank over the USD payment graph."""
    return network.trader_rank(*read_tables(spark, folder, FILLS))


def share_flow_trace(
    spark: SparkSession, folder: str, address: str | None = None
) -> DataFrame:
    """Trace the possible recipients of shares sold by `address`, which defaults to the most active address."""
    [fills] = read_tables(spark, folder, FILLS)
    return network.share_flow_trace(fills, address or busiest_address(fills))


def similar_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of markets with similar sets of traders."""
    return network.similar_markets(*read_tables(spark, folder, FILLS, TOKENS))


def unusual_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Score addresses for large, late winning bets placed from new wallets."""
    return insiders.unusual_wallets(*read_tables(spark, folder, FILLS, TOKENS, MARKETS))
