"""Trader analytics: top traders, active trader counts and cohort retention.

A fill counts once for its maker and once for its taker, so a self-trade counts twice for its address.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from fillhouse.functions.amounts import from_base_units
from fillhouse.functions.clock import utc_day, utc_week
from fillhouse.trades import explode_legs, timestamped_fills, with_trade_terms

ACTIVITY_WINDOWS = {"traders_1d": 1, "traders_7d": 7, "traders_30d": 30}

# 2^14 registers give a standard error of 0.8% in at most 16 kB per sketch.
_HLL_LG_CONFIG_K = 14


def busiest_address(fills: DataFrame) -> str | None:
    """Return the address with the most maker and taker fills combined, breaking ties by the lowest address."""
    addresses = fills.select(explode(array("maker", "taker")).alias("address"))
    top_row = (
        addresses.groupBy("address").count().orderBy(desc("count"), "address").first()
    )
    return top_row.address if top_row else None


def top_traders(fills: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the top addresses by USD volume."""
    return (
        explode_legs(with_trade_terms(fills))
        .groupBy("address")
        .agg(count("*").alias("fills"), F.sum("usd_units").alias("usd_units"))
        .orderBy(desc("usd_units"), "address")
        .limit(top_n)
        .select("address", "fills", from_base_units("usd_units").alias("volume_usd"))
    )


def cohort_retention(fills: DataFrame) -> DataFrame:
    """Compute weekly active traders and retention, with cohorts defined by each address's first trading week."""
    weekly_activity = (
        explode_legs(with_trade_terms(timestamped_fills(fills)))
        .select("address", utc_week().alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("address")))
    )
    return (
        weekly_activity.groupBy(
            "cohort_week",
            expr("int(datediff(week, cohort_week) div 7)").alias("weeks_since"),
        )
        .agg(count("*").alias("active_traders"))
        .withColumn(
            "cohort_size",
            F.max("active_traders").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_traders") / col("cohort_size"))
    )


def approx_active_traders(fills: DataFrame) -> DataFrame:
    """Estimate distinct traders over the trailing 1, 7 and 30 days for each trading day.

    Fills are scanned once into a HyperLogLog sketch per day; the longer windows merge those sketches.
    """
    daily_sketches = (
        explode_legs(with_trade_terms(timestamped_fills(fills)))
        .groupBy(utc_day().alias("day"))
        .agg(
            count_if("is_maker").alias("fills"),
            hll_sketch_agg("address", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    day_offset = col("age")
    estimates = (
        hll_sketch_estimate(
            hll_union_agg(when(day_offset < window_days, col("sketch")), True)
        ).alias(name)
        for name, window_days in ACTIVITY_WINDOWS.items()
    )
    return (
        daily_sketches.withColumn(
            "age", expr(f"explode(sequence(0, {max(ACTIVITY_WINDOWS.values()) - 1}))")
        )
        .groupBy(date_add("day", day_offset).alias("day"))
        .agg(F.sum(when(day_offset == 0, col("fills"))).alias("fills"), *estimates)
        .filter("fills is not null")
    )
