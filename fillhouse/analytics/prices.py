"""Prices over time: candles, averages, volatility, parity and calibration.

Plain windows here run over one row per period of a token, so the calendar bounds them, however many fills
a token has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    expr,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from fillhouse.functions.amounts import ratio, ratios_equal, sum_from_base_units
from fillhouse.functions.clock import DAY, HOUR, period_start, utc_day, utc_time
from fillhouse.operators.history import SlicedWindow, previous_non_null
from fillhouse.operators.joins import skew_join
from fillhouse.operators.timeline import Timeline
from fillhouse.sources.scratch import materialize
from fillhouse.sources.tables import FILL_KEY
from fillhouse.trades import (
    CHAIN_ORDER,
    TIME_ORDER,
    payouts,
    priced_fills,
    timestamped_fills,
    with_token_context,
)


def busiest_token(fills: DataFrame) -> str | None:
    """The token with the most fills; of several, the lowest as text."""
    busiest = (
        fills.groupBy("token_id").count().orderBy(desc("count"), "token_id").first()
    )
    return busiest.token_id if busiest else None


def candles(fills: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Open, high, low, close and volume per token and period. Fills without a time get a null bucket."""
    return (
        priced_fills(fills)
        .groupBy("token_id", utc_time(period_start(seconds)).alias("bucket"))
        .agg(
            *_ohlc(),
            sum_from_base_units("share_units").alias("volume_shares"),
            sum_from_base_units("usd_units").alias("volume_usd"),
        )
    )


def token_candles(
    fills: DataFrame, token_id: str | None, seconds: int = HOUR
) -> DataFrame:
    """One token's candles in order of time."""
    own = fills.filter(col("token_id") == lit(token_id))
    return candles(own, seconds).drop("token_id").orderBy(asc_nulls_last("bucket"))


def _ohlc() -> list[Column]:
    place = struct(*CHAIN_ORDER)
    return [
        min_by("price", place).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", place).alias("close"),
    ]


def daily_candles_gapless(fills: DataFrame) -> DataFrame:
    """Daily candles from each token's first to its last trading day. A quiet day repeats the last close."""
    traded = (
        priced_fills(timestamped_fills(fills))
        .groupBy("token_id", utc_day().alias("traded_day"))
        .agg(
            *_ohlc(),
            count("*").alias("fills"),
            sum_from_base_units("usd_units").alias("volume_usd"),
        )
    )
    next_day = lead("traded_day").over(
        Window.partitionBy("token_id").orderBy("traded_day")
    )
    spans = traded.withColumn("until", coalesce(date_sub(next_day, 1), "traded_day"))
    return spans.withColumn("day", explode(sequence("traded_day", "until"))).selectExpr(
        "token_id",
        "day",
        *(
            f"if(day = traded_day, {price}, close) as {price}"
            for price in ("open", "high", "low", "close")
        ),
        *(
            f"if(day = traded_day, {amount}, 0) as {amount}"
            for amount in ("fills", "volume_usd")
        ),
    )


def top_outcome_vwap(
    fills: DataFrame, tokens: DataFrame, markets: DataFrame, top: int = 25
) -> DataFrame:
    """Volume-weighted average price of the outcomes with the most dollars. Unknown tokens form one group."""
    per_token = (
        priced_fills(fills)
        .groupBy("token_id")
        .agg(
            F.sum("usd_units").alias("usd_units"),
            F.sum("share_units").alias("share_units"),
        )
    )
    return (
        with_token_context(per_token, tokens, markets)
        .groupBy("question", "outcome")
        .agg(
            F.sum("usd_units").alias("usd_units"),
            ratio(F.sum("usd_units"), F.sum("share_units")).alias("vwap"),
            sum_from_base_units("usd_units").alias("volume_usd"),
        )
        .orderBy(
            desc("usd_units"), asc_nulls_last("question"), asc_nulls_last("outcome")
        )
        .limit(top)
        .drop("usd_units")
    )


def rolling_vwap(fills: DataFrame) -> DataFrame:
    """Each fill's price beside its token's average over the 24 hours that end with the fill's second."""
    ticks = priced_fills(timestamped_fills(fills))
    second = ["token_id", "block_timestamp"]
    per_second = ticks.groupBy(second).agg(
        count("*").alias("fills"),
        F.sum("usd_units").alias("usd"),
        F.sum("share_units").alias("shares"),
    )
    timeline = Timeline(*second, back=DAY)

    def trailing(name: str) -> Column:
        return F.sum(name).over(timeline.up_to(0)) - coalesce(
            F.sum(name).over(timeline.up_to(-DAY)), lit(0)
        )

    averages = timeline.measure(
        per_second,
        window_fills=trailing("fills"),
        vwap_24h=ratio(trailing("usd"), trailing("shares")),
    )
    return skew_join(ticks, averages, second).select(
        *FILL_KEY, "token_id", "price", "window_fills", "vwap_24h"
    )


def daily_volatility(fills: DataFrame) -> DataFrame:
    """Per token and day, the root of the summed squared moves from fill to fill, and the largest move."""
    ticks = priced_fills(timestamped_fills(fills)).select(
        "token_id", *TIME_ORDER, "usd_units", "share_units"
    )
    paired = SlicedWindow(ticks, ["token_id"], TIME_ORDER).measure(
        before=previous_non_null(struct("usd_units", "share_units"))
    )
    now = [col("usd_units"), col("share_units")]
    before = [col("before.usd_units"), col("before.share_units")]
    jump = F.abs(ratio(*now) - ratio(*before))
    # Amounts beyond 53 bits lose digits as doubles, which must not pass for a move.
    is_noise = (jump > 0) & (jump < 1e-15 * ratio(*now)) & ratios_equal(*now, *before)
    return (
        paired.filter("before is not null")
        .select(
            "token_id",
            utc_day().alias("day"),
            when(is_noise, 0.0).otherwise(jump).alias("move"),
        )
        .groupBy("token_id", "day")
        .agg(
            count("*").alias("moves"),
            expr("sqrt(sum(move * move))").alias("volatility"),
            F.max("move").alias("largest_move"),
        )
    )


def outcome_price_parity(fills: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per market and trading hour, the sum of its outcomes' latest prices, which should be about one.

    A market appears once all of its two or more outcomes have traded.
    """
    sizes = (
        tokens.groupBy("condition_id")
        .agg(count("*").alias("outcomes"))
        .filter("outcomes >= 2")
    )
    outcomes = skew_join(
        tokens.select("token_id", "condition_id"), sizes, "condition_id"
    )
    closes = materialize(
        priced_fills(timestamped_fills(fills))
        .groupBy("token_id", period_start(HOUR).alias("hour"))
        .agg(
            max_by("price", struct(*TIME_ORDER)).alias("price"),
            F.max("block_timestamp").alias("second"),
        )
        .join(outcomes, "token_id")
    )
    of_market = Window.partitionBy("condition_id")
    calendars = materialize(
        closes.select("condition_id", "hour")
        .distinct()
        .withColumn("number", row_number().over(of_market.orderBy("hour")))
        .withColumn("hours", count("*").over(of_market).cast("int"))
    )
    # A close stands for each of its market's trading hours until its token trades again.
    replaced_at = lead("number").over(Window.partitionBy("token_id").orderBy("number"))
    standing = (
        skew_join(closes, calendars, ["condition_id", "hour"])
        .withColumn("until", coalesce(replaced_at - 1, "hours"))
        .withColumn("number", explode(sequence("number", "until")))
    )
    return (
        standing.groupBy("condition_id", "number", "outcomes")
        .agg(
            F.max("hour").alias("hour"),
            count("*").alias("quoted"),
            F.sum("price").alias("price_sum"),
            F.min("second").alias("oldest"),
        )
        .filter("quoted = outcomes")
        .select(
            "condition_id",
            utc_time("hour").alias("bucket"),
            "outcomes",
            "price_sum",
            (col("hour") + HOUR - col("oldest")).alias("stalest_seconds"),
        )
    )


def price_calibration(fills: DataFrame, tokens: DataFrame) -> DataFrame:
    """For fills of settled markets, per tenth of the price range: mean price, win rate and Brier score."""
    # Integer division keeps a price of exactly 0.3 out of the tenth below.
    tenth = expr(
        "least(coalesce(try_multiply(usd_units, 10) div share_units, floor(price * 10)), 9)"
    )
    per_token = (
        priced_fills(fills)
        .filter("usd_units <= share_units")
        .groupBy("token_id", tenth.cast("int").alias("bucket"))
        .agg(
            count("*").alias("fills"),
            F.sum("price").alias("prices"),
            expr("sum(price * price)").alias("error_if_lost"),
            expr("sum((1 - price) * (1 - price))").alias("error_if_won"),
        )
    )
    return (
        per_token.join(payouts(tokens).filter("payout is not null"), "token_id")
        .groupBy("bucket")
        .agg(
            F.sum("fills").alias("fills"),
            expr("sum(prices) / sum(fills)").alias("mean_price"),
            expr("sum(payout * fills) / sum(fills)").alias("win_rate"),
            expr("sum(if(payout = 1, error_if_won, error_if_lost)) / sum(fills)").alias(
                "brier"
            ),
        )
    )
