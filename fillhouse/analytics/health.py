"""Store statistics, data quality checks and metadata coverage reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from fillhouse.functions.amounts import sum_from_base_units, from_base_units
from fillhouse.functions.clock import utc_day, utc_time
from fillhouse.operators.history import SlicedWindow, running_count
from fillhouse.sources.scratch import materialize
from fillhouse.sources.store import Store
from fillhouse.sources.tables import CHECKPOINTS, FILLS, MARKETS, TOKENS
from fillhouse.trades import (
    known_token_ids,
    unmatched_token_ids,
    with_token_context,
    with_trade_terms,
)

# Number of token ids the lookup service accepts per request.
LOOKUP_BATCH_SIZE = 20


def store_stats(store: Store) -> DataFrame:
    """Return one summary row: table row counts, unmatched fills, block and time range, and a line per checkpoint."""
    tokens = store.read(TOKENS)
    per_token = (
        store.read(FILLS)
        .groupBy("token_id")
        .agg(
            count("*").alias("fills"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
            F.min("block_timestamp").alias("first_second"),
            F.max("block_timestamp").alias("last_second"),
        )
    )
    fill_stats = per_token.join(
        known_token_ids(tokens).withColumn("known", lit(True)), "token_id", "left"
    ).agg(
        coalesce(F.sum("fills"), lit(0)).alias("fills"),
        expr("coalesce(sum(fills) filter (where known is null), 0)").alias(
            "unmatched_fills"
        ),
        F.min("first_block").alias("first_block"),
        F.max("last_block").alias("last_block"),
        utc_time(F.min("first_second")).alias("first_time"),
        utc_time(F.max("last_second")).alias("last_time"),
    )
    line = expr(
        "concat(stream, ': block ', last_block, ', ', rows_seen, ' rows')"
    ).alias("line")
    checkpoint_lines = store.read(CHECKPOINTS).agg(
        sort_array(collect_list(struct("stream", line)))["line"]
    )
    return fill_stats.select(
        store.read(MARKETS).agg(count("*")).scalar().alias("markets"),
        tokens.agg(count("*")).scalar().alias("tokens"),
        "*",
        checkpoint_lines.scalar().alias("checkpoints"),
    )


def store_audit(fills: DataFrame, tokens: DataFrame, markets: DataFrame) -> DataFrame:
    """Run referential integrity and fill validity checks, returning rows checked and violations per check."""
    fill_checks = {
        "fill_without_time": "block_timestamp is null",
        "zero_shares": "share_units = 0",
        "price_above_one": "share_units > 0 and usd_units > share_units",
        "self_trade": "maker = taker",
        "unknown_exchange": "exchange_name = 'unknown'",
    }
    per_token = (
        with_trade_terms(fills)
        .groupBy("token_id")
        .agg(
            count("*").alias("fills"),
            *(expr(f"count_if({c}) as {n}") for n, c in fill_checks.items()),
        )
    )
    fill_results = _run_checks(
        with_token_context(per_token, tokens, markets),
        *(_build_check(name, "fills", name) for name in fill_checks),
        _build_check("fill_without_token", "fills", "if(has_market is null, fills, 0)"),
        _build_check("fill_without_market", "fills", "if(not has_market, fills, 0)"),
    )
    per_market = (
        tokens.groupBy("condition_id")
        .agg(count("*").alias("tokens"))
        .join(
            markets.select("condition_id", lit(1).alias("markets")),
            "condition_id",
            "full",
        )
    )
    metadata_results = _run_checks(
        per_market,
        _build_check(
            "token_without_market", "tokens", "if(markets is null, tokens, 0)"
        ),
        _build_check(
            "market_without_token", "markets", "if(tokens is null, markets, 0)"
        ),
    )
    return fill_results.union(metadata_results)


def _build_check(name: str, checked_expr: str, violations_expr: str) -> Column:
    return expr(
        f"struct('{name}' as check_name, coalesce(sum({checked_expr}), 0) as checked,"
        f" coalesce(sum({violations_expr}), 0) as violations)"
    )


def _run_checks(df: DataFrame, *checks: Column) -> DataFrame:
    return df.agg(array(*checks).alias("checks")).select(inline("checks"))


def metadata_gaps_daily(
    fills: DataFrame, tokens: DataFrame, markets: DataFrame
) -> DataFrame:
    """Aggregate daily trading by match status: 'matched', 'no_token' or 'no_market' (token row but no market row)."""
    per_token = (
        with_trade_terms(fills)
        .groupBy("token_id", utc_day().alias("day"))
        .agg(count("*").alias("fills"), F.sum("usd_units").alias("usd_units"))
    )
    match_status = expr(
        "case has_market when true then 'matched' when false then 'no_market' else 'no_token' end"
    )
    return (
        with_token_context(per_token, tokens, markets)
        .groupBy("day", match_status.alias("state"))
        .agg(
            F.sum("fills").alias("fills"),
            count("*").alias("tokens"),
            sum_from_base_units("usd_units").alias("volume_usd"),
        )
        .withColumn(
            "fill_share", col("fills") / F.sum("fills").over(Window.partitionBy("day"))
        )
    )


def unmatched_health(fills: DataFrame, tokens: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top tokens with no metadata, ranked by fill count."""
    return (
        with_trade_terms(fills)
        .groupBy("token_id")
        .agg(count("*").alias("fills"), F.sum("usd_units").alias("usd_units"))
        .join(tokens, "token_id", "left_anti")
        .select("token_id", "fills", from_base_units("usd_units").alias("volume_usd"))
        .orderBy(desc("fills"), "token_id")
        .limit(top_n)
    )


def backfill_worklist(
    fills: DataFrame, tokens: DataFrame, batch_size: int = LOOKUP_BATCH_SIZE
) -> DataFrame:
    """Assign unmatched token ids, in lexicographic order, to numbered batches for the lookup service."""
    unmatched_ids = materialize(unmatched_token_ids(fills, tokens))
    numbered_ids = SlicedWindow(unmatched_ids, [], ["token_id"]).measure(
        number=running_count()
    )
    return numbered_ids.selectExpr(
        "token_id",
        f"(number - 1) div {batch_size:d} as batch_no",
        f"int((number - 1) % {batch_size:d}) as slot",
    )
