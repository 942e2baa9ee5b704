"""Profit and loss (PnL) reports: mark-to-market, FIFO and moving average cost. Fees are excluded."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    least,
    lit,
    log,
    max_by,
    struct,
    when,
)

from fillhouse.analytics.positions import POSITION_KEY, token_positions
from fillhouse.functions.amounts import ratio, sum_from_base_units, from_base_units
from fillhouse.operators.history import (
    SLICE,
    SlicedWindow,
    WindowFrame,
    running_sum,
    total,
)
from fillhouse.operators.joins import skew_join
from fillhouse.trades import (
    CHAIN_ORDER,
    explode_legs,
    payouts,
    transfers,
    with_trade_terms,
)


def token_marks(fills: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the mark price of each traded token: its payout if settled, else its last price, else 0."""
    sort_key = when(col("price").isNotNull(), struct(*CHAIN_ORDER))
    return (
        with_trade_terms(fills)
        .groupBy("token_id")
        .agg(max_by("price", sort_key).alias("last_price"))
        .join(payouts(tokens), "token_id", "left")
        .select("token_id", coalesce("payout", "last_price", lit(0.0)).alias("mark"))
    )


def trader_pnl(fills: DataFrame, tokens: DataFrame) -> DataFrame:
    """Compute net cash, mark-to-market long and short position values, and total PnL per address."""
    shares = col("share_units")
    market_value = from_base_units(F.abs(shares)) * col("mark")
    return (
        skew_join(token_positions(fills), token_marks(fills, tokens), "token_id")
        .groupBy("address")
        .agg(
            sum_from_base_units("usd_units").alias("net_usd"),
            F.sum(when(shares > 0, market_value).otherwise(0.0)).alias("long_value"),
            F.sum(when(shares < 0, market_value).otherwise(0.0)).alias("short_value"),
        )
        .withColumn("pnl_usd", expr("net_usd + long_value - short_value"))
    )


def fifo_realized_pnl(fills: DataFrame) -> DataFrame:
    """Compute FIFO realised PnL per address and token, matching the n-th share sold to the n-th share bought.

    No lot-to-lot join is needed: on each side, the first min(bought, sold) shares are the matched ones.
    """
    lots = explode_legs(transfers(fills)).select(
        *POSITION_KEY, *CHAIN_ORDER, "buys", "share_units", "usd_units"
    )
    bought = expr("if(buys, share_units, 0)")
    sold = expr("if(buys, 0, share_units)")
    lots_with_totals = SlicedWindow(lots, POSITION_KEY, CHAIN_ORDER).measure(
        bought_so_far=running_sum(bought),
        sold_so_far=running_sum(sold),
        bought=total(bought),
        sold=total(sold),
    )
    matched_lots = lots_with_totals.filter("bought > 0 and sold > 0").selectExpr(
        "*",
        "if(buys, bought_so_far, sold_so_far) - share_units as shares_before",
        "least(greatest(least(bought, sold) - shares_before, 0), share_units) as matched_units",
    )

    def sum_matched_usd(sign_expr: str) -> Column:
        """Sum matched USD. Full lots sum exactly; only the one partially matched lot per side is prorated."""
        full_lots_sql = (
            f"sum(if(matched_units = share_units, {sign_expr} * usd_units, 0))"
        )
        partial_lots_sql = f"sum(if(matched_units < share_units, {sign_expr} * double(usd_units) * matched_units / share_units, 0))"
        return from_base_units(expr(f"{full_lots_sql} + {partial_lots_sql}"))

    return matched_lots.groupBy(*POSITION_KEY).agg(
        from_base_units(F.max(least("bought", "sold"))).alias("matched_shares"),
        sum_matched_usd("if(buys, 1, 0)").alias("cost_usd"),
        sum_matched_usd("if(buys, 0, 1)").alias("proceeds_usd"),
        from_base_units(F.max(col("bought") - col("sold"))).alias("open_shares"),
        sum_matched_usd("if(buys, -1, 1)").alias("realized_usd"),
    )


def average_cost_positions(fills: DataFrame) -> DataFrame:
    """Compute holdings and moving-average cost basis per address and token, as if trades were replayed in order.

    A sale is capped at the current holding and reduces the cost basis proportionally; any excess is uncovered.
    The replay has a closed form. Total uncovered shares equal the running net position's maximum shortfall
    below zero. Each purchase's cost is scaled by the product of the fractions retained after all later sales,
    which is zero if any of them closes the position.
    """
    lots = explode_legs(transfers(fills)).selectExpr(
        *POSITION_KEY,
        *CHAIN_ORDER,
        "signed_share_units as moved",
        "if(buys, double(usd_units), 0) as cost",
    )
    sliced_window = SlicedWindow(lots, POSITION_KEY, CHAIN_ORDER)
    # This overstates the holding before the last sale that closes the position, but that sale zeroes all earlier cost.
    held_units = col("net") + col("uncovered")
    share_delta = col("moved")
    retained_fraction = when(share_delta > 0, 1.0).otherwise(
        ratio(held_units, held_units - share_delta)
    )
    steps = _with_net_and_max_shortfall(sliced_window).withColumn(
        "log_kept", coalesce(log(retained_fraction), lit(float("-inf")))
    )

    per_slice = _compose_cost_steps(
        steps, sliced_window.inside_slice(WindowFrame.LATER), [*POSITION_KEY, SLICE]
    )
    per_position = _compose_cost_steps(
        per_slice, sliced_window.across_slices(WindowFrame.LATER), list(POSITION_KEY)
    )
    final_held_units = col("moved") + col("uncovered")
    return per_position.select(
        *POSITION_KEY,
        from_base_units(final_held_units).alias("held_shares"),
        from_base_units("cost").alias("held_cost_usd"),
        ratio("cost", final_held_units).alias("average_price"),
        from_base_units("uncovered").alias("uncovered_shares"),
    )


def _with_net_and_max_shortfall(sliced_window: SlicedWindow) -> DataFrame:
    """Add `net`, the running sum of `moved`, and `uncovered`, its maximum shortfall below zero per key."""
    net_in_slice = F.sum("moved").over(sliced_window.inside_slice(WindowFrame.SO_FAR))
    df = sliced_window.rows.withColumn("net", net_in_slice)
    df = df.withColumn(
        "lowest", F.min("net").over(sliced_window.inside_slice(WindowFrame.ALL))
    )
    if sliced_window.split_rows is not None:
        per_slice = (
            sliced_window.split_rows.withColumn("net", net_in_slice)
            .groupBy(*POSITION_KEY, SLICE)
            .agg(F.sum("moved").alias("moved"), F.min("net").alias("low"))
            .withColumn(
                "start",
                coalesce(
                    F.sum("moved").over(
                        sliced_window.across_slices(WindowFrame.EARLIER)
                    ),
                    lit(0),
                ),
            )
            .withColumn(
                "key_low",
                F.min(col("start") + col("low")).over(
                    sliced_window.across_slices(WindowFrame.ALL)
                ),
            )
        )
        df = sliced_window.join_slices(
            df, per_slice.select(*POSITION_KEY, SLICE, "start", "key_low")
        ).withColumns(
            {
                "net": expr("net + coalesce(start, 0)"),
                "lowest": coalesce("key_low", "lowest"),
            }
        )
    return df.withColumn("uncovered", expr("greatest(-lowest, 0)"))


def _compose_cost_steps(
    steps: DataFrame, following_window: WindowSpec, group_cols: list[str]
) -> DataFrame:
    """Reduce consecutive steps to one per group. Each step scales the running cost basis and adds its own cost."""
    retained_fraction = exp(
        coalesce(F.sum("log_kept").over(following_window), lit(0.0))
    )
    return (
        steps.withColumn("cost", col("cost") * retained_fraction)
        .groupBy(group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("moved", "cost", "log_kept")),
            F.max("uncovered").alias("uncovered"),
        )
    )
