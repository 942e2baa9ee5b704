"""Named report entry points. Each takes a Spark session and a store directory, and never modifies the store."""

from pyspark.sql import DataFrame, SparkSession

from fillhouse.analytics import (
    execution,
    health,
    positions,
    prices,
    profit,
    traders,
    volume,
)
from fillhouse.sources.store import Store, read_tables
from fillhouse.sources.tables import FILLS, MARKETS, TOKENS
from fillhouse.trades import trades


def store_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return store statistics: row counts, unmatched fills, block and time range, and checkpoints."""
    return health.store_stats(Store(spark, folder))


def store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations for each referential integrity and fill validity check."""
    return health.store_audit(*read_tables(spark, folder, FILLS, TOKENS, MARKETS))


def metadata_gaps_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily trading by match status: matched, missing token row, or missing only the market row."""
    return health.metadata_gaps_daily(
        *read_tables(spark, folder, FILLS, TOKENS, MARKETS)
    )


def unmatched_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 tokens with no metadata, ranked by fill count."""
    return health.unmatched_health(*read_tables(spark, folder, FILLS, TOKENS))


def backfill_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """List traded token ids missing from the tokens table, in lookup batches of 20."""
    return health.backfill_worklist(*read_tables(spark, folder, FILLS, TOKENS))


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fill count, USD volume and traded token count per day."""
    return volume.daily_volume(*read_tables(spark, folder, FILLS))


def top_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 markets by USD volume."""
    return volume.top_markets(*read_tables(spark, folder, FILLS, TOKENS, MARKETS))


def contract_split(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fill count, USD volume and block range per exchange contract."""
    return volume.contract_split(*read_tables(spark, folder, FILLS))


def tag_weekly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly USD volume, market count and taker count per market tag."""
    return volume.tag_weekly_volume(*read_tables(spark, folder, FILLS, TOKENS, MARKETS))


def fee_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up fee revenue and fee rate by generation, contract and day, with subtotals."""
    return volume.fee_rollup(*read_tables(spark, folder, FILLS))


def maker_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated each market's liquidity is among makers."""
    return volume.maker_concentration(*read_tables(spark, folder, FILLS, TOKENS))


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate fill size quantiles per token."""
    return volume.size_quantiles(*read_tables(spark, folder, FILLS))


def live_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every fill with current market metadata, both sides, size and price, without writing a table."""
    return trades(*read_tables(spark, folder, FILLS, TOKENS, MARKETS))


def token_trades(
    spark: SparkSession, folder: str, token_id: str | None = None
) -> DataFrame:
    """Return one token's trades from the live view, defaulting to the token with the most fills."""
    fills, tokens, markets = read_tables(spark, folder, FILLS, TOKENS, MARKETS)
    token_id = token_id or prices.busiest_token(fills)
    return trades(
        fills.filter(fills.token_id == token_id),
        tokens.filter(tokens.token_id == token_id),
        markets,
    )


def token_hourly_ohlc(
    spark: SparkSession, folder: str, token_id: str | None = None
) -> DataFrame:
    """Build hourly OHLC candles for one token, defaulting to the token with the most fills."""
    [fills] = read_tables(spark, folder, FILLS)
    return prices.token_candles(fills, token_id or prices.busiest_token(fills))


def hourly_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    """Build hourly OHLC candles for every token."""
    return prices.candles(*read_tables(spark, folder, FILLS))


def daily_candles_gapless(spark: SparkSession, folder: str) -> DataFrame:
    """Build daily candles per token, forward-filling days with no trades."""
    return prices.daily_candles_gapless(*read_tables(spark, folder, FILLS))


def top_outcome_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the volume-weighted average price (VWAP) of the top 25 outcomes by USD volume."""
    return prices.top_outcome_vwap(*read_tables(spark, folder, FILLS, TOKENS, MARKETS))


def rolling_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fill's price with the token's trailing 24-hour VWAP."""
    return prices.rolling_vwap(*read_tables(spark, folder, FILLS))


def daily_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute realised volatility and the largest absolute price change per token and day."""
    return prices.daily_volatility(*read_tables(spark, folder, FILLS))


def outcome_price_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the latest outcome prices per market and trading hour to check that they total one dollar."""
    return prices.outcome_price_parity(*read_tables(spark, folder, FILLS, TOKENS))


def price_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the calibration of traded prices as probabilities against settlement outcomes."""
    return prices.price_calibration(*read_tables(spark, folder, FILLS, TOKENS))


def order_flow_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly taker order flow imbalance per token."""
    return execution.order_flow_imbalance(*read_tables(spark, folder, FILLS))


def fill_markouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fill's price with the token's price five minutes and one hour later."""
    return execution.fill_markouts(*read_tables(spark, folder, FILLS))


def sweep_slippage(spark: SparkSession, folder: str) -> DataFrame:
    """Report price slippage for taker orders that swept multiple resting orders."""
    return execution.sweep_slippage(*read_tables(spark, folder, FILLS))


def order_executions(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate partial fills into one row per resting order."""
    return execution.order_executions(*read_tables(spark, folder, FILLS))


def address_positions(
    spark: SparkSession, folder: str, address: str | None = None
) -> DataFrame:
    """Return one address's net positions per question and outcome, defaulting to the address with the most fills."""
    fills, tokens, markets = read_tables(spark, folder, FILLS, TOKENS, MARKETS)
    return positions.address_positions(
        fills, tokens, markets, address or traders.busiest_address(fills)
    )


def net_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net positions per address, question and outcome."""
    return positions.net_positions(*read_tables(spark, folder, FILLS, TOKENS, MARKETS))


def position_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build two signed ledger entries per fill, with running balances per address and token."""
    return positions.position_ledger(*read_tables(spark, folder, FILLS))


def open_interest_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute holder count and total long shares per token at the end of each trading day."""
    return positions.open_interest_daily(*read_tables(spark, folder, FILLS))


def top_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 largest holders of each token."""
    return positions.top_holders(*read_tables(spark, folder, FILLS))


def trader_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PnL per address, marking positions at the payout if settled, otherwise at the last price."""
    return profit.trader_pnl(*read_tables(spark, folder, FILLS, TOKENS))


def fifo_realized_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Compute FIFO realised PnL per address and token."""
    return profit.fifo_realized_pnl(*read_tables(spark, folder, FILLS))


def average_cost_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute holdings and moving-average entry price per address and token."""
    return profit.average_cost_positions(*read_tables(spark, folder, FILLS))


def top_traders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 addresses by USD volume."""
    return traders.top_traders(*read_tables(spark, folder, FILLS))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly trader retention, with cohorts defined by the week of first trade."""
    return traders.cohort_retention(*read_tables(spark, folder, FILLS))


def approx_active_traders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active traders."""
    return traders.approx_active_traders(*read_tables(spark, folder, FILLS))
