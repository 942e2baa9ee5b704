"""Derive trades from fills: buyer, seller, share quantity, USD amount and market.

With maker_side 0 the maker pays USD and receives shares; otherwise the maker sells shares. Columns named
`*_units` hold exact base units.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from fillhouse.functions.amounts import ratio, from_base_units
from fillhouse.functions.clock import utc_time
from fillhouse.functions.ids import packed, unpack_ids
from fillhouse.operators.joins import clustered_join, skew_join, hot_key_join
from fillhouse.sources.store import Store
from fillhouse.sources.tables import FILLS, MARKETS, TOKENS, TRADES

CHAIN_ORDER = ("block_number", "log_index", "transaction_hash")
TIME_ORDER = ("block_timestamp", *CHAIN_ORDER)


def with_trade_terms(fills: DataFrame) -> DataFrame:
    """Add `usd_units`, `share_units`, `buyer`, `seller` and `price`, which is null for zero shares."""
    return fills.selectExpr(
        "*",
        "if(maker_side = 0, maker_amount_filled, taker_amount_filled) as usd_units",
        "if(maker_side = 0, taker_amount_filled, maker_amount_filled) as share_units",
        "if(maker_side = 0, maker, taker) as buyer",
        "if(maker_side = 0, taker, maker) as seller",
    ).withColumn("price", ratio("usd_units", "share_units"))


def timestamped_fills(fills: DataFrame) -> DataFrame:
    """Return fills with a non-null block timestamp."""
    return fills.filter("block_timestamp is not null")


def priced_fills(fills: DataFrame) -> DataFrame:
    """Add trade terms and keep fills with a positive share quantity, and therefore a price."""
    return with_trade_terms(fills).filter("share_units > 0")


def transfers(fills: DataFrame) -> DataFrame:
    """Return priced fills with their trade terms, excluding self-trades."""
    return priced_fills(fills).filter("maker != taker")


def explode_legs(fills_with_terms: DataFrame) -> DataFrame:
    """Explode each fill into maker and taker legs, adding `role`, `address`, a `buys` flag and signed amounts."""
    return fills_with_terms.selectExpr(
        "*", "explode(array(true, false)) as is_maker"
    ).selectExpr(
        "*",
        "if(is_maker, 'maker', 'taker') as role",
        "if(is_maker, maker, taker) as address",
        "is_maker = (maker_side = 0) as buys",
        "if(is_maker = (maker_side = 0), share_units, -share_units) as signed_share_units",
        "if(is_maker = (maker_side = 0), -usd_units, usd_units) as signed_usd_units",
    )


def maker_side_label() -> Column:
    return expr("if(maker_side = 0, 'BUY', 'SELL')")


def taker_side_label() -> Column:
    return expr("if(maker_side = 0, 'SELL', 'BUY')")


def token_context(tokens: DataFrame, markets: DataFrame) -> DataFrame:
    """Build a per-token lookup of the token and market metadata used to enrich trades.

    After a left join to this lookup, `has_market` is null for an unknown token and false if only the market is
    unknown. Joining the two smaller tables first means that fills are shuffled at most once.
    """
    market_metadata = markets.select(
        "condition_id", "question", "market_slug", "neg_risk", lit(1).alias("found")
    )
    outcomes = tokens.select("token_id", "condition_id", "outcome", "outcome_index")
    joined = skew_join(outcomes, market_metadata, "condition_id", "left")
    return joined.withColumn("has_market", col("found").isNotNull()).drop("found")


def with_token_context(
    df: DataFrame, tokens: DataFrame, markets: DataFrame, *, in_bulk: bool = False
) -> DataFrame:
    """Left join token and market metadata on `token_id`, keeping rows whose token is unknown.

    Use `in_bulk` for a full fills table: rows are counted by token first, and rows with hot keys are not shuffled.
    """
    context = token_context(tokens, markets)
    return (
        hot_key_join(df, context, "token_id")
        if in_bulk
        else skew_join(df, context, "token_id", "left")
    )


def known_token_ids(tokens: DataFrame) -> DataFrame:
    """Return token ids with a sort-merge join hint, for joining to rows that are already grouped by token.

    Spark underestimates the size of these long ids and would otherwise collect and broadcast hundreds of thousands.
    """
    return tokens.select("token_id").hint("merge")


def unmatched_token_ids(fills: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the distinct traded token ids that are missing from `tokens`."""
    return (
        fills.select("token_id")
        .distinct()
        .join(known_token_ids(tokens), "token_id", "left_anti")
    )


def payouts(tokens: DataFrame) -> DataFrame:
    """Return every token with its `payout`: 1 or 0 once its market has a winner, null until then."""
    settled_markets = (
        tokens.filter("winner")
        .select("condition_id", lit(True).alias("settled"))
        .distinct()
    )
    payout = when(col("settled"), when(col("winner"), 1.0).otherwise(0.0)).alias(
        "payout"
    )
    return skew_join(tokens, settled_markets, "condition_id", "left").select(
        "token_id", "condition_id", payout
    )


def trades(
    fills: DataFrame, tokens: DataFrame, markets: DataFrame, *, in_bulk: bool = False
) -> DataFrame:
    """Enrich every fill with market context, both sides, size and price. Unless `in_bulk`, `fills` may be a stream."""
    return as_trades(
        with_token_context(fills, tokens, markets, in_bulk=in_bulk)
    ).select(TRADES.columns)


def as_trades(fills_with_context: DataFrame) -> DataFrame:
    """Derive the trade columns, including `unmatched_market`, preserving all other columns."""
    return as_base_trades(fills_with_context).withColumn(
        "unmatched_market", col("has_market").isNull()
    )


def as_base_trades(fills: DataFrame) -> DataFrame:
    """Derive the trade columns that depend only on the fill, preserving all other columns."""
    derived_cols = {
        "block_time": utc_time(),
        "maker_side": maker_side_label(),
        "taker_side": taker_side_label(),
        "shares": from_base_units("share_units"),
        "usd_size": from_base_units("usd_units"),
        "fee": from_base_units("fee"),
    }
    return with_trade_terms(fills).withColumns(derived_cols)


def live_trades(store: Store, *, clustered: bool = False) -> DataFrame:
    """Compute all trades from the store's current tables. If `clustered`, partition them like the trades table's files.

    To filter by id, use `trades` instead, whose scans support data skipping on ids.
    """
    fills, tokens, markets = (
        packed(store.read(table)) for table in (FILLS, TOKENS, MARKETS)
    )
    if not clustered:
        return unpack_ids(trades(fills, tokens, markets, in_bulk=True))
    context = token_context(tokens, markets.hint("merge"))
    day = expr(TRADES.cluster_by)
    return unpack_ids(
        as_trades(
            clustered_join(fills.drop("exchange"), context, "token_id", day)
        ).select(TRADES.columns)
    )
