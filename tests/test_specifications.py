"""Compare every query expressible in SQL with DuckDB on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from fillhouse.analytics import queries as reports
from fillhouse.ingest import queries as feeds
from fillhouse.plans import queries as jobs
from fillhouse.specification import specification_sql
from fillhouse.streaming import queries as streams
from fillhouse.surveillance import queries as surveillance
from tests.compare import assert_same_rows, run_sql

JOB_SPECIFICATIONS = {
    jobs.full_sync: "trades_after_sync",
    jobs.first_sync: "stats_after_first_sync",
    jobs.sync_skip_markets: "stats_after_top_up",
    jobs.build_trades: "trades",
    jobs.build_trades_drop_unmatched: "matched_trades",
    jobs.refresh_trades: "trades_changed_by_sync",
    jobs.refresh_trades_after_reorg: "trades_changed_by_reorgs",
    jobs.resume_sync: "stats_of_resumed_sync",
    jobs.restore_store: "trades_after_restore",
    jobs.export_store: "export_profile",
    jobs.adhoc_sql: "top_questions",
    jobs.index_chain: "fills_after_indexing",
    jobs.index_chain_all_generations: "fills_new_in_all_generations",
    jobs.index_block_range: "fills_of_block_range",
    jobs.index_chain_restart: "recovery_drill",
    jobs.index_chain_cursors: "indexing_totals_by_mode",
    jobs.index_chain_in_stretches: "committed_stretches",
    jobs.index_plan: "index_plan",
    jobs.reconcile_fills: "fill_disagreements",
    jobs.rollback_reorgs: "fills_after_reorgs",
    jobs.repair_block_times: "repaired_block_times",
    jobs.header_worklist: "header_worklist",
    jobs.withdrawn_fills: "withdrawn_fills",
    jobs.token_conflicts: "token_conflicts",
    jobs.sync_markets: "markets_after_listing",
    jobs.sync_market_tokens: "tokens_after_listing",
    jobs.sync_markets_report: "listing_totals",
    jobs.backfill_markets: "markets_after_backfill",
    jobs.backfill_tokens: "tokens_after_backfill",
    jobs.backfill_keep_known: "markets_after_careful_backfill",
    jobs.sync_markets_with_backfill: "backfill_totals_after_listing",
    jobs.decode_rejects: "rejected_logs",
    jobs.decode_strict: "strict_verdicts",
    jobs.clob_rejects: "rejected_listing_entries",
    jobs.gamma_rejects: "rejected_lookup_entries",
    feeds.decode_logs: "decoded_logs",
    feeds.decode_summary: "decode_summary",
    feeds.block_times: "block_times",
    feeds.feed_lateness_daily: "feed_lateness_daily",
    feeds.clob_markets: "listing_markets",
    feeds.clob_tokens: "listing_tokens",
    feeds.gamma_markets: "lookup_markets",
    feeds.gamma_tokens: "lookup_tokens",
    feeds.unreadable_bodies: "refetch_worklist",
    feeds.clob_crawl_walk: "crawl_walks",
    feeds.clob_schema_drift: "listing_schema_drift",
    feeds.market_status_history: "market_status_history",
    reports.store_stats: "store_stats",
    reports.store_audit: "store_audit",
    reports.metadata_gaps_daily: "metadata_gaps_daily",
    reports.unmatched_health: "unmatched_health",
    reports.backfill_worklist: "backfill_worklist",
    reports.daily_volume: "daily_volume",
    reports.top_markets: "top_markets",
    reports.contract_split: "contract_split",
    reports.tag_weekly_volume: "tag_weekly_volume",
    reports.fee_rollup: "fee_rollup",
    reports.maker_concentration: "maker_concentration",
    reports.live_trades: "trades",
    reports.token_trades: "token_trades",
    reports.token_hourly_ohlc: "token_hourly_ohlc",
    reports.hourly_ohlc: "hourly_ohlc",
    reports.daily_candles_gapless: "daily_candles_gapless",
    reports.top_outcome_vwap: "top_outcome_vwap",
    reports.rolling_vwap: "rolling_vwap",
    reports.daily_volatility: "daily_volatility",
    reports.outcome_price_parity: "outcome_price_parity",
    reports.price_calibration: "price_calibration",
    reports.order_flow_imbalance: "order_flow_imbalance",
    reports.fill_markouts: "fill_markouts",
    reports.sweep_slippage: "sweep_slippage",
    reports.order_executions: "order_executions",
    reports.address_positions: "address_positions",
    reports.net_positions: "net_positions",
    reports.position_ledger: "position_ledger",
    reports.open_interest_daily: "open_interest_daily",
    reports.top_holders: "top_holders",
    reports.trader_pnl: "trader_pnl",
    reports.fifo_realized_pnl: "fifo_realized_pnl",
    reports.average_cost_positions: "average_cost_positions",
    reports.top_traders: "top_traders",
    reports.cohort_retention: "cohort_retention",
    surveillance.round_trip_trades: "round_trip_trades",
    surveillance.wallet_rings: "wallet_rings",
    surveillance.copy_trading_pairs: "copy_trading_pairs",
    surveillance.share_flow_trace: "share_flow_trace",
    surveillance.similar_markets: "similar_markets",
    surveillance.unusual_wallets: "unusual_wallets",
    streams.stream_index_logs: "streamed_fills",
    streams.stream_logs_to_candles: "candles_after_reorgs",
    streams.stream_last_prices: "last_prices",
    streams.stream_market_upserts: "markets_after_listing",
    streams.stream_trades: "trades",
    streams.stream_hourly_ohlc: "timed_hourly_ohlc",
    streams.stream_daily_volume: "daily_volume",
    streams.stream_positions: "token_positions",
    streams.stream_trader_sessions: "taker_sessions",
}
DATASET_NAMES = ("sample", "awkward", "empty")


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases on Spark and DuckDB, a few at a time because a single case leaves most cores idle."""
    sessions = {dataset: spark.newSession() for dataset in DATASET_NAMES}
    folders = {
        dataset: request.getfixturevalue(f"{dataset}_folder")
        for dataset in DATASET_NAMES
    }

    def run_case(query, tables):
        expected = run_sql(
            folders[tables], specification_sql(JOB_SPECIFICATIONS[query])
        )
        return query(sessions[tables], folders[tables]).toArrow(), expected

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(3)
    yield {
        (case["query"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", DATASET_NAMES)
@pytest.mark.parametrize("query", JOB_SPECIFICATIONS, ids=lambda query: query.__name__)
def test_query_matches_sql_specification(results, query, tables):
    actual, expected = results[query, tables].result()
    assert expected.num_rows or tables == "empty"
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "other", [{"x": [1.0]}, {"x": [1.0, 1.000001]}, {"x": [1.0, None]}, {"x": [1, 1]}]
)
def test_assert_same_rows_detects_small_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": [1.0, 1.0]}), pa.table(other))
