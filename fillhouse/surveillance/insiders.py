"""Score wallets for signals of insider trading."""

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, when

from fillhouse.functions.amounts import ratio, from_base_units
from fillhouse.functions.clock import DAY, iso_to_epoch_seconds, utc_time
from fillhouse.operators.joins import skew_join
from fillhouse.trades import explode_legs, payouts, timestamped_fills, transfers

LATENESS_HALF_LIFE = 2 * DAY
FRESHNESS_HALF_LIFE = 7 * DAY

# Winnings in USD at which the score's size factor reaches 0.5.
NOTABLE_WINNINGS_USD = 1_000.0

# Score multiplier for a signal that is zero or unknown.
MISSING_SIGNAL_SCORE = 0.25


def unusual_wallets(
    fills: DataFrame, tokens: DataFrame, markets: DataFrame
) -> DataFrame:
    """Score every address with a timestamped buy or sell from 0 to 1, sorted by descending score.

    A winning bet is a purchase, priced below one dollar, of an outcome that went on to win. It is weighted by the
    fraction of shares retained: a wallet that resold half of an outcome is credited with half of those bets.
    A high score requires large winnings and high values for three signals, each from 0 to 1:

    - `lateness`: the winning bets were placed close to the market's end date;
    - `freshness`: they were placed soon after the wallet was first seen, and it was first seen well after the
      start of the store's history, since the age of an earlier wallet is unknown;
    - `focus`: winning bets make up most of the wallet's USD spend.

    The score is a ranking for analyst review, not evidence.
    """
    timestamp = col("block_timestamp")
    usd = from_base_units("usd_units")
    is_winning_bet = col("buys") & (col("payout") == 1) & (col("price") < 1)
    gain = when(is_winning_bet, from_base_units(col("share_units") - col("usd_units")))
    lateness_weight = _decay(F.abs(col("ends_at") - timestamp), LATENESS_HALF_LIFE)
    bought_share_units = F.sum(when(col("buys"), col("share_units")))
    holdings = (
        explode_legs(
            skew_join(
                transfers(timestamped_fills(fills)),
                _winning_tokens(tokens, markets),
                "token_id",
                "left",
            )
        )
        .groupBy("address", when(col("payout") == 1, col("token_id")))
        .agg(
            F.min(timestamp).alias("first_second"),
            count("*").alias("fills"),
            F.sum(when(col("buys"), usd)).alias("spent"),
            greatest(
                ratio(F.sum("signed_share_units"), bought_share_units), lit(0.0)
            ).alias("kept"),
            count(gain).alias("bets"),
            F.sum(when(is_winning_bet, usd)).alias("staked"),
            F.sum(gain).alias("gain"),
            F.sum(gain * timestamp).alias("gain_seconds"),
            F.sum(gain * lateness_weight).alias("late_gain"),
        )
    )

    def sum_retained(col_name: str) -> Column:
        return F.sum(col(col_name) * col("kept"))

    wallets = holdings.groupBy("address").agg(
        F.min("first_second").alias("first_second"),
        F.sum("fills").alias("fills"),
        F.sum(when(col("kept") > 0, col("bets")).otherwise(0)).alias("winning_bets"),
        sum_retained("gain").alias("winnings_usd"),
        ratio(sum_retained("gain_seconds"), sum_retained("gain")).alias("won_at"),
        ratio(sum_retained("late_gain"), sum_retained("gain")).alias("lateness"),
        ratio(sum_retained("staked"), F.sum("spent")).alias("focus"),
    )
    first_seen = col("first_second")
    history_start = fills.agg(F.min(timestamp)).scalar()
    new_wallet_confidence = 1 - _decay(first_seen - history_start, FRESHNESS_HALF_LIFE)
    freshness = new_wallet_confidence * _decay(
        col("won_at") - first_seen, FRESHNESS_HALF_LIFE
    )
    size_factor = col("winnings_usd") / (col("winnings_usd") + NOTABLE_WINNINGS_USD)
    signals = ["lateness", "freshness", "focus"]
    return (
        wallets.withColumn("freshness", freshness)
        .fillna(0.0, ["winnings_usd", *signals])
        .select(
            "address",
            utc_time(first_seen).alias("first_seen"),
            "fills",
            "winning_bets",
            "winnings_usd",
            *signals,
            prod(
                (
                    MISSING_SIGNAL_SCORE + (1 - MISSING_SIGNAL_SCORE) * col(signal)
                    for signal in signals
                ),
                start=size_factor,
            ).alias("score"),
        )
        .orderBy(desc("score"), "address")
    )


def _winning_tokens(tokens: DataFrame, markets: DataFrame) -> DataFrame:
    """Return each winning token with its market's scheduled end in epoch seconds (null if missing or unparseable)."""
    market_end_times = markets.select(
        "condition_id", iso_to_epoch_seconds("end_date_iso").alias("ends_at")
    )
    return skew_join(
        payouts(tokens).filter("payout = 1"), market_end_times, "condition_id", "left"
    ).drop("condition_id")


def _decay(elapsed_seconds: Column, half_life: int) -> Column:
    """Return an exponential decay weight: 1 at zero or negative elapsed time, halving every `half_life`; null if unknown."""
    return F.pow(
        0.5, when(elapsed_seconds < 0, 0).otherwise(elapsed_seconds) / half_life
    )
