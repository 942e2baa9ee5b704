"""Named model queries. Each takes a SparkSession and a store folder, trains a model and returns predictions."""

from pyspark.sql import DataFrame, SparkSession

from fillhouse.models import churn, segments, topics, winners
from fillhouse.sources.store import read_tables
from fillhouse.sources.tables import FILLS, MARKETS, TOKENS


def trader_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster traders into five segments by activity, volume, distinct tokens and maker share."""
    return segments.trader_segments(*read_tables(spark, folder, FILLS))


def winner_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each outcome's win probability from its early trading only."""
    return winners.winner_model(*read_tables(spark, folder, FILLS, TOKENS))


def market_tag_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each market's topic tag from its question and description."""
    return topics.market_tag_model(*read_tables(spark, folder, MARKETS))


def trader_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each trader's churn probability over a two-week horizon."""
    return churn.trader_churn_model(*read_tables(spark, folder, FILLS))
