"""Wash trade detection: lots traded back and forth between two addresses suggest that one party controls both."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from fillhouse.functions.amounts import from_base_units
from fillhouse.functions.clock import HOUR
from fillhouse.operators.components import connected_components
from fillhouse.operators.history import SlicedWindow, next_non_null
from fillhouse.operators.joins import skew_join
from fillhouse.sources.scratch import materialize
from fillhouse.sources.tables import FILL_KEY
from fillhouse.trades import TIME_ORDER, timestamped_fills, transfers

# A lot is identified by its token, share quantity and unordered address pair.
_LOT_KEY = ("token_id", "share_units", "a", "b")


def _lots(fills: DataFrame) -> DataFrame:
    return transfers(fills).selectExpr(
        "token_id",
        "share_units",
        "least(maker, taker) as a",
        "greatest(maker, taker) as b",
        "seller < buyer as a_sells",
        *TIME_ORDER,
    )


def round_trip_trades(fills: DataFrame, within_seconds: int = HOUR) -> DataFrame:
    """Return fills whose exact lot the buyer sells back within `within_seconds`, each with its earliest return fill.

    Each fill is matched only to the next fill in the opposite direction, so a lot traded n times costs O(n).
    """
    fill_ref = struct("block_timestamp", *FILL_KEY)
    a_sells = col("a_sells")
    with_next_fills = SlicedWindow(
        _lots(timestamped_fills(fills)), _LOT_KEY, TIME_ORDER
    ).measure(
        next_by_a=next_non_null(when(a_sells, fill_ref)),
        next_by_b=next_non_null(when(~a_sells, fill_ref)),
    )
    return (
        with_next_fills.withColumn("back", expr("if(a_sells, next_by_b, next_by_a)"))
        .select(
            *FILL_KEY,
            "token_id",
            expr("if(a_sells, a, b)").alias("seller"),
            expr("if(a_sells, b, a)").alias("buyer"),
            from_base_units("share_units").alias("shares"),
            col("back.transaction_hash").alias("return_hash"),
            col("back.log_index").alias("return_log_index"),
            expr("back.block_timestamp - block_timestamp").alias("seconds"),
        )
        .filter(col("seconds") <= within_seconds)
    )


def wallet_rings(fills: DataFrame) -> DataFrame:
    """Return connected components of addresses linked by lots traded in both directions, with no time limit."""
    lot_directions = (
        _lots(fills)
        .groupBy(*_LOT_KEY)
        .agg(expr("min(a_sells) != max(a_sells)").alias("returned"))
    )
    edges = materialize(lot_directions.filter("returned").select("a", "b").distinct())
    degrees = (
        edges.selectExpr("explode(array(a, b)) as node")
        .groupBy("node")
        .agg(count("*").alias("links"))
    )
    members = connected_components(edges)
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"), count("*").alias("ring_size")
    )
    return (
        skew_join(members, rings, "component")
        .join(degrees, "node")
        .select(col("node").alias("address"), "ring_id", "ring_size", "links")
    )
