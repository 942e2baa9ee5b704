"""Trading volume aggregations by time, market, contract and token.

Fills are aggregated per token before joining to metadata, so hot tokens do not skew the joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    asc_nulls_last,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    grouping_id,
    lit,
    min_by,
    percentile_approx,
    struct,
    zeroifnull,
)

from fillhouse.functions.amounts import ratio, sum_from_base_units, from_base_units
from fillhouse.functions.clock import DAY, period_start, utc_day, utc_time, utc_week
from fillhouse.operators.joins import skew_join
from fillhouse.trades import timestamped_fills, with_token_context, with_trade_terms


def daily_volume(fills: DataFrame) -> DataFrame:
    """Return the fill count, USD volume and active token count per UTC day, newest first."""
    per_token = (
        with_trade_terms(timestamped_fills(fills))
        .groupBy(period_start(DAY).alias("day_start"), "token_id")
        .agg(count("*").alias("fills"), F.sum("usd_units").alias("usd_units"))
    )
    return total_days(per_token).orderBy(desc("day"))


def total_days(daily_token_totals: DataFrame) -> DataFrame:
    """Aggregate `fills` and `usd_units` into daily totals. Expects one row per `day_start` and token."""
    return daily_token_totals.groupBy(utc_time("day_start").alias("day")).agg(
        F.sum("fills").alias("fills"),
        sum_from_base_units("usd_units").alias("volume_usd"),
        count("*").alias("active_tokens"),
    )


def top_markets(
    fills: DataFrame, tokens: DataFrame, markets: DataFrame, top_n: int = 25
) -> DataFrame:
    """Return the top markets by USD volume. Markets with the same question and slug are grouped together."""
    per_token = (
        with_trade_terms(fills)
        .groupBy("token_id")
        .agg(
            F.sum("usd_units").alias("usd_units"),
            count("*").alias("fills"),
            F.min("block_timestamp").alias("first_second"),
            F.max("block_timestamp").alias("last_second"),
        )
    )
    return (
        with_token_context(per_token, tokens, markets)
        .filter("question is not null")
        .groupBy("question", "market_slug")
        .agg(
            F.sum("usd_units").alias("usd_units"),
            sum_from_base_units("usd_units").alias("volume_usd"),
            F.sum("fills").alias("fills"),
            utc_time(F.min("first_second")).alias("first_trade"),
            utc_time(F.max("last_second")).alias("last_trade"),
        )
        .orderBy(desc("usd_units"), "question", asc_nulls_last("market_slug"))
        .limit(top_n)
        .drop("usd_units")
    )


def contract_split(fills: DataFrame) -> DataFrame:
    """Return the fill count, USD volume and block range per exchange contract and version, most fills first."""
    return (
        with_trade_terms(fills)
        .groupBy("exchange_name", "exchange_version")
        .agg(
            count("*").alias("fills"),
            sum_from_base_units("usd_units").alias("volume_usd"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
        .orderBy(desc("fills"), "exchange_name", "exchange_version")
    )


def tag_weekly_volume(
    fills: DataFrame, tokens: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return USD volume and fill, taker and market counts per tag and week. Untagged fills get a null tag."""
    per_taker = (
        with_trade_terms(timestamped_fills(fills))
        .groupBy("token_id", utc_week().alias("week"), "taker")
        .agg(count("*").alias("fills"), F.sum("usd_units").alias("usd_units"))
    )
    market_tags = markets.select(
        "condition_id", array_distinct(array_compact("tags")).alias("tags")
    )
    token_tags = skew_join(
        tokens.select("token_id", "condition_id"), market_tags, "condition_id", "left"
    )
    return (
        skew_join(per_taker, token_tags, "token_id", "left")
        .withColumn("tag", explode_outer("tags"))
        .groupBy("tag", "week")
        .agg(
            F.sum("fills").alias("fills"),
            sum_from_base_units("usd_units").alias("volume_usd"),
            count_distinct("taker").alias("takers"),
            count_distinct("condition_id").alias("markets"),
        )
    )


def fee_rollup(fills: DataFrame) -> DataFrame:
    """Roll up fees and the effective fee rate: grand total (level 0), then by version, contract and day (level 3)."""
    dimensions = ["exchange_version", "exchange_name", "day"]
    # Pre-aggregate at the finest grain so the rollup does not expand every fill to all four levels.
    daily_totals = (
        with_trade_terms(fills)
        .withColumn("day", utc_day())
        .groupBy(dimensions)
        .agg(
            count("*").alias("fills"),
            count_if(col("fee") > 0).alias("paying_fills"),
            F.sum("fee").alias("fee_units"),
            F.sum("usd_units").alias("usd_units"),
        )
    )
    aggs = (
        zeroifnull(F.sum("fills")).alias("fills"),
        zeroifnull(F.sum("paying_fills")).alias("paying_fills"),
        zeroifnull(sum_from_base_units("fee_units")).alias("fee_usd"),
        zeroifnull(sum_from_base_units("usd_units")).alias("volume_usd"),
        ratio(F.sum("fee_units"), F.sum("usd_units")).alias("fee_rate"),
    )
    subtotals = daily_totals.rollup(dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("level"), *aggs
    )
    # A rollup of empty input has no grand total row, whereas a global aggregate always returns one.
    grand_total = daily_totals.agg(lit(0).alias("level"), *aggs)
    all_levels = subtotals.filter("level > 0").unionByName(
        grand_total, allowMissingColumns=True
    )
    return all_levels.select(
        "level",
        *dimensions,
        "fills",
        "paying_fills",
        "fee_usd",
        "volume_usd",
        "fee_rate",
    )


def maker_concentration(fills: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each market's top maker and the Herfindahl-Hirschman index of its makers' USD volume."""
    per_token = (
        with_trade_terms(fills)
        .groupBy("token_id", "maker")
        .agg(F.sum("usd_units").alias("usd_units"))
    )
    per_maker = (
        skew_join(per_token, tokens.select("token_id", "condition_id"), "token_id")
        .groupBy("condition_id", "maker")
        .agg(F.sum("usd_units").alias("usd_units"))
    )
    maker_volume = col("usd_units")
    market_volume = F.sum("usd_units")
    return (
        per_maker.groupBy("condition_id")
        .agg(
            from_base_units(market_volume).alias("volume_usd"),
            count("*").alias("makers"),
            min_by("maker", struct(-maker_volume, "maker")).alias("top_maker"),
            ratio(F.max(maker_volume), market_volume).alias("top_share"),
            ratio(F.sum(F.pow(maker_volume, 2)), F.pow(market_volume, 2)).alias("hhi"),
        )
        .filter("volume_usd > 0")
    )


def size_quantiles(fills: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Return the maximum and approximate quantiles of fill size per token, with rank error of about 1/`accuracy`."""
    size_usd = from_base_units("usd_units")
    size_stats = (
        with_trade_terms(fills)
        .groupBy("token_id")
        .agg(
            count("*").alias("fills"),
            F.max(size_usd).alias("max_usd"),
            percentile_approx(size_usd, [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
    )
    return size_stats.selectExpr(
        "token_id",
        "fills",
        "max_usd",
        "at[0] as p50_usd",
        "at[1] as p90_usd",
        "at[2] as p99_usd",
    )
