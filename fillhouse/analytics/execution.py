"""Execution analytics: order flow imbalance, markouts, sweeps and partial fills."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    last,
    max_by,
    min_by,
    struct,
)

from fillhouse.functions.amounts import ratio, sum_from_base_units, from_base_units
from fillhouse.functions.clock import HOUR, MINUTE, period_start, utc_time
from fillhouse.operators.joins import skew_join
from fillhouse.operators.timeline import Timeline
from fillhouse.sources.tables import FILL_KEY
from fillhouse.trades import (
    CHAIN_ORDER,
    maker_side_label,
    priced_fills,
    taker_side_label,
    timestamped_fills,
    with_trade_terms,
)

MARKOUT_HORIZONS = {"price_5m": 5 * MINUTE, "price_1h": HOUR}


def order_flow_imbalance(fills: DataFrame) -> DataFrame:
    """Compute taker buy and sell USD volume, imbalance and cumulative net flow per token and hour."""
    hourly = (
        with_trade_terms(timestamped_fills(fills))
        .groupBy("token_id", period_start(HOUR).alias("hour"))
        .agg(
            expr("sum(if(maker_side = 0, 0, usd_units))").alias("bought"),
            expr("sum(if(maker_side = 0, usd_units, 0))").alias("sold"),
        )
    )
    bought, sold = col("bought"), col("sold")
    cumulative_window = (
        Window.partitionBy("token_id")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return hourly.select(
        "token_id",
        utc_time("hour").alias("bucket"),
        from_base_units(bought).alias("buy_usd"),
        from_base_units(sold).alias("sell_usd"),
        ratio(bought - sold, bought + sold).alias("imbalance"),
        from_base_units(F.sum(bought - sold).over(cumulative_window)).alias(
            "cumulative_net_usd"
        ),
    )


def fill_markouts(fills: DataFrame) -> DataFrame:
    """Return each fill's price with the token's last price as of five minutes and one hour later.

    Prices that move against makers right after they trade are a sign of adverse selection.
    """
    ticks = priced_fills(timestamped_fills(fills))
    join_keys = ["token_id", "block_timestamp"]
    closes = ticks.groupBy(join_keys).agg(
        max_by("price", struct(*CHAIN_ORDER)).alias("close")
    )
    timeline = Timeline(*join_keys, ahead=max(MARKOUT_HORIZONS.values()))
    markout_exprs = {
        name: last("close").over(timeline.up_to(horizon))
        for name, horizon in MARKOUT_HORIZONS.items()
    }
    return skew_join(
        ticks, timeline.measure(closes, **markout_exprs), join_keys
    ).select(
        *FILL_KEY,
        "maker",
        maker_side_label().alias("maker_side"),
        "price",
        *MARKOUT_HORIZONS
    )


def sweep_slippage(fills: DataFrame) -> DataFrame:
    """Report price slippage for taker orders that hit multiple resting orders in one transaction."""
    return (
        priced_fills(fills)
        .withColumn("taker_side", taker_side_label())
        .groupBy("transaction_hash", "taker", "token_id", "taker_side")
        .agg(
            count("*").alias("fills"),
            count_distinct("maker").alias("makers"),
            sum_from_base_units("share_units").alias("shares"),
            min_by("price", "log_index").alias("first_price"),
            expr("if(taker_side = 'BUY', max(price), min(price))").alias("worst_price"),
            ratio(F.sum("usd_units"), F.sum("share_units")).alias("average_price"),
        )
        .filter("fills >= 2")
    )


def order_executions(fills: DataFrame) -> DataFrame:
    """Aggregate fills into one row per resting order, taking maker, token and side from its first fill."""
    order_attrs = struct("maker", "token_id", maker_side_label().alias("maker_side"))
    agg_exprs = {
        "fills": count("*"),
        "takers": count_distinct("taker"),
        "shares": sum_from_base_units("share_units"),
        "volume_usd": sum_from_base_units("usd_units"),
        "average_price": ratio(F.sum("usd_units"), F.sum("share_units")),
        "duration_seconds": F.max("block_timestamp") - F.min("block_timestamp"),
    }
    return (
        with_trade_terms(fills)
        .groupBy("order_hash")
        .agg(
            min_by(order_attrs, struct(*CHAIN_ORDER)).alias("first"),
            *(c.alias(n) for n, c in agg_exprs.items())
        )
        .select("order_hash", "first.*", *agg_exprs)
    )
