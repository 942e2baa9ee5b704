"""Trader graph analytics: USD flows, share flows and market similarity by trader overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fillhouse.functions.amounts import sum_from_base_units
from fillhouse.operators.joins import skew_join
from fillhouse.operators.pagerank import pagerank
from fillhouse.operators.reachability import trace_moves
from fillhouse.operators.similarity import similar_sets
from fillhouse.sources.scratch import materialize
from fillhouse.trades import priced_fills, with_trade_terms


def trader_rank(fills: DataFrame) -> DataFrame:
    """Compute each address's PageRank over buyer-to-seller USD payments, to within 0.1%, and its `payers` count."""
    payments = (
        with_trade_terms(fills)
        .filter("maker != taker and usd_units > 0")
        .groupBy(col("buyer").alias("source"), col("seller").alias("target"))
        .agg(sum_from_base_units("usd_units").alias("weight"))
    )
    return pagerank(payments).selectExpr(
        "node as address", "in_edges as payers", "score"
    )


def share_flow_trace(fills: DataFrame, source: str | None) -> DataFrame:
    """Return, per token, the addresses that shares sold by `source` could have reached through later resales."""
    source = source and source.lower()
    sales = priced_fills(fills).filter(col("buyer") != lit(source))
    sold_tokens = (
        sales.filter(col("seller") == lit(source)).select("token_id").distinct()
    )
    edges = skew_join(sales, sold_tokens, "token_id", "left_semi").selectExpr(
        "token_id as graph",
        "seller as sender",
        "buyer as receiver",
        "block_number as time",
    )
    return (
        trace_moves(materialize(edges), source)
        .groupBy(col("graph").alias("token_id"), col("receiver").alias("address"))
        .agg(F.min("time").alias("first_block"), count("*").alias("traced_fills"))
    )


def similar_markets(
    fills: DataFrame, tokens: DataFrame, threshold: float = 0.3, min_traders: int = 10
) -> DataFrame:
    """Return all market pairs whose trader sets have a Jaccard similarity of at least `threshold`."""
    counterparties = fills.select("token_id", "maker", "taker")
    market_counterparties = skew_join(
        counterparties, tokens.select("token_id", "condition_id"), "token_id"
    )
    market_traders = market_counterparties.selectExpr(
        "condition_id as set_id", "explode(array(maker, taker)) as element"
    )
    return similar_sets(market_traders, threshold, min_traders).toDF(
        "condition_a", "condition_b", "shared_traders", "jaccard"
    )
