"""Position reports. A buy adds shares and subtracts cash, and a sell does the reverse. Fees are excluded."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lit, lower

from fillhouse.functions.amounts import ratio, sum_from_base_units, from_base_units
from fillhouse.functions.clock import utc_day
from fillhouse.operators.history import SlicedWindow, running_sum
from fillhouse.operators.rows import top_per_key
from fillhouse.sources.tables import FILL_KEY
from fillhouse.trades import (
    CHAIN_ORDER,
    explode_legs,
    timestamped_fills,
    with_token_context,
    with_trade_terms,
)

POSITION_KEY = ("address", "token_id")


def token_positions(fills: DataFrame) -> DataFrame:
    """Compute exact net `share_units` and `usd_units` per address and token."""
    return (
        explode_legs(with_trade_terms(fills))
        .groupBy(*POSITION_KEY)
        .agg(
            F.sum("signed_share_units").alias("share_units"),
            F.sum("signed_usd_units").alias("usd_units"),
        )
    )


def net_positions(fills: DataFrame, tokens: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute net shares and USD per address, question and outcome. Unknown tokens are grouped together."""
    return (
        with_token_context(token_positions(fills), tokens, markets)
        .groupBy("address", "question", "outcome")
        .agg(
            sum_from_base_units("share_units").alias("net_shares"),
            sum_from_base_units("usd_units").alias("net_usd"),
        )
    )


def address_positions(
    fills: DataFrame, tokens: DataFrame, markets: DataFrame, address: str | None
) -> DataFrame:
    """Return net positions for one address (case-insensitive), largest absolute cash flow first."""
    target_address = lower(lit(address))
    address_fills = fills.filter(
        (col("maker") == target_address) | (col("taker") == target_address)
    )
    return (
        net_positions(address_fills, tokens, markets)
        .filter(col("address") == target_address)
        .drop("address")
        .orderBy(
            F.abs("net_usd").desc(),
            asc_nulls_last("question"),
            asc_nulls_last("outcome"),
        )
    )


def position_ledger(fills: DataFrame) -> DataFrame:
    """Build two signed ledger entries per fill, with running share and cash balances per address and token."""
    order_cols = [*CHAIN_ORDER, "role"]
    entries = explode_legs(with_trade_terms(fills)).select(
        *POSITION_KEY, *order_cols, "signed_share_units", "signed_usd_units"
    )
    balances = SlicedWindow(entries, POSITION_KEY, order_cols).measure(
        shares=running_sum("signed_share_units"), cash=running_sum("signed_usd_units")
    )
    return balances.select(
        *FILL_KEY,
        "role",
        *POSITION_KEY,
        from_base_units("signed_share_units").alias("signed_shares"),
        from_base_units("signed_usd_units").alias("signed_usd"),
        from_base_units("shares").alias("balance_shares"),
        from_base_units("cash").alias("balance_usd"),
    )


def open_interest_daily(fills: DataFrame) -> DataFrame:
    """Compute the end-of-day count of long holders and their total shares per token and trading day.

    Each address contributes a delta only on the days it trades, and a cumulative sum over the token's
    days gives the totals. Both windows have at most one row per day in each partition.
    """

    def cumulative_window(*partition_cols: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    balances = (
        explode_legs(with_trade_terms(timestamped_fills(fills)))
        .groupBy(*POSITION_KEY, utc_day().alias("day"))
        .agg(F.sum("signed_share_units").alias("moved"))
        .withColumn("closing", F.sum("moved").over(cumulative_window(*POSITION_KEY)))
        .withColumn("opening", col("closing") - col("moved"))
    )
    daily_deltas = balances.groupBy("token_id", "day").agg(
        expr("count_if(closing > 0) - count_if(opening > 0)").alias("holders"),
        expr("sum(greatest(closing, 0) - greatest(opening, 0))").alias("long_units"),
    )
    return daily_deltas.select(
        "token_id",
        "day",
        F.sum("holders").over(cumulative_window("token_id")).alias("holders"),
        from_base_units(F.sum("long_units").over(cumulative_window("token_id"))).alias(
            "open_shares"
        ),
    )


def top_holders(fills: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the largest holders of each token, with their share of its total long position."""
    holders = (
        token_positions(fills)
        .filter("share_units > 0")
        .select(*POSITION_KEY, "share_units")
    )
    token_totals = holders.groupBy("token_id").agg(
        F.sum("share_units").alias("held_units")
    )
    return (
        top_per_key(holders, ["token_id"], [desc("share_units"), "address"], top_n)
        .join(token_totals, "token_id")
        .select(
            "token_id",
            "rank",
            "address",
            from_base_units("share_units").alias("net_shares"),
            ratio("share_units", "held_units").alias("holding_share"),
        )
    )
