"""Test physical plan properties that matter on a cluster but cannot be checked by comparing results."""

import re

import pytest
from pyspark.sql.functions import expr, lit

from fillhouse import Feeds
from fillhouse.analytics import execution, prices, queries
from fillhouse.ingest import queries as feeds
from fillhouse.ingest.blocks import with_block_timestamp
from fillhouse.ingest.logs import deduplicate_fills, get_valid_logs
from fillhouse.operators.joins import (
    MAX_BROADCAST_KEYS,
    bloom_prefilter,
    exclude_existing_keys,
)
from fillhouse.plans import queries as jobs
from fillhouse.plans.indexing import BlockRange
from fillhouse.sources.store import read_tables
from fillhouse.sources.tables import FILLS, MARKETS, TOKENS
from fillhouse.trades import trades
from tests.rows import BASE_EPOCH_SECONDS, fill


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def get_executed_plan(df, mode="simple") -> str:
        df.toArrow()
        df.explain(mode)
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    return get_executed_plan


@pytest.fixture
def as_on_a_cluster(configure):
    """Simulate cluster-scale data by disabling automatic broadcast joins and lowering the AQE size thresholds."""
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )


@pytest.fixture
def hot_fills(spark):
    """Skewed fills: a third of the rows share the same token, block and timestamp."""
    skewed_key = expr("if(id % 3 = 0, 0, id % 900)")
    columns = {name: lit(value) for name, value in fill(0).items()} | {
        "transaction_hash": expr("sha2(string(id), 256)"),
        "token_id": skewed_key,
        "block_number": skewed_key,
        "block_timestamp": skewed_key + BASE_EPOCH_SECONDS,
    }
    return spark.range(45_000, numPartitions=6).select(
        [c.cast(FILLS.fields[n]).alias(n) for n, c in columns.items()]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_joins_split_skewed_partitions(spark, sample_folder, hot_fills, plan_of):
    joined_dfs = [
        trades(hot_fills, *read_tables(spark, sample_folder, TOKENS, MARKETS)),
        with_block_timestamp(
            hot_fills.drop("block_timestamp"), Feeds(spark, sample_folder).blocks
        ),
        prices.rolling_vwap(hot_fills),
        execution.fill_markouts(hot_fills),
    ]
    for plan in map(plan_of, joined_dfs):
        assert "skew=true" in plan and "Broadcast" not in plan


@pytest.mark.usefixtures("as_on_a_cluster")
def test_small_batch_does_not_shuffle_existing_keys(spark, plan_of):
    batch_df = spark.range(10)
    assert "hashpartitioning" not in plan_of(
        exclude_existing_keys(batch_df, spark.range(5, 10_000), batch_df, 10)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_batch_applies_bloom_filter_before_shuffling_existing_keys(
    spark, plan_of
):
    batch_size = MAX_BROADCAST_KEYS + 1
    batch_df = spark.range(batch_size)
    existing_df = spark.range(batch_size - 1_000, 4 * batch_size)
    plan = plan_of(
        exclude_existing_keys(batch_df, existing_df, batch_df, batch_size)
        .groupBy()
        .count()
    )

    assert re.search(
        r"Exchange hashpartitioning\(id.*\n.*Project.*\n.*BroadcastHashJoin \[_word",
        plan,
    )
    assert (
        1_000
        <= bloom_prefilter(existing_df, batch_df, batch_size).count()
        < 1_000 + existing_df.count() // 500
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_only_withdrawn_keys_are_shuffled(spark, sample_folder, plan_of):
    plan = plan_of(jobs.withdrawn_fills(spark, sample_folder))
    assert len(re.findall(r"BroadcastHashJoin .*LeftSemi", plan)) == 2


def test_price_parity_avoids_per_row_calendar_arrays(spark, sample_folder, plan_of):
    assert not re.search(
        "collect_|array_position",
        plan_of(queries.outcome_price_parity(spark, sample_folder)),
    )


def test_partially_deduplicates_before_shuffle_and_pushes_down_block_range(
    spark, sample_folder, plan_of
):
    raw_feeds = Feeds(spark, sample_folder)
    plan = plan_of(
        deduplicate_fills(
            get_valid_logs(
                BlockRange(7, 10**9).select(raw_feeds.logs), raw_feeds.exchanges
            )
        )
    )

    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(block_number,7\)", plan)
    assert plan.count("unhex(") == 1


def test_decode_codegen_stays_below_jit_method_size_limit(
    spark, sample_folder, plan_of
):
    generated_code = plan_of(feeds.decode_logs(spark, sample_folder), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8_000


@pytest.mark.parametrize(
    "query", [feeds.clob_markets, feeds.clob_tokens, feeds.gamma_markets]
)
def test_parses_body_once_and_shuffles_only_small_feeds(
    spark, sample_folder, plan_of, monkeypatch, query
):
    small_feed_plan = plan_of(query(spark, sample_folder))
    monkeypatch.setattr("fillhouse.sources.feeds.SPLIT_BYTES", 1)
    large_feed_plan = plan_of(query(spark, sample_folder))

    for plan in (small_feed_plan, large_feed_plan):
        assert plan.count("replace(body") == 1
        # The Python UDF receives only the strings that the built-in parser could not parse.
        assert all(
            input_col.endswith("_unreadable")
            for input_col in re.findall(r"shorten_refused\((\w+)", plan)
        )
        assert len(re.findall("Python|InArrow", plan)) == plan.count(
            "ArrowEvalPython [shorten_refused("
        )
    assert "Exchange" not in large_feed_plan
    assert (
        small_feed_plan.count("Exchange")
        == small_feed_plan.partition("replace(body")[2].count("Exchange")
        == 1
    )


def test_predicate_pushdown_and_column_pruning(spark, awkward_folder, plan_of):
    assert "EqualTo(token_id,9)" in plan_of(
        queries.token_hourly_ohlc(spark, awkward_folder, "9")
    )
    assert re.search(
        r"PushedFilters: \[Or\(EqualTo\(maker,",
        plan_of(queries.address_positions(spark, awkward_folder)),
    )
    assert "hash:" not in plan_of(queries.daily_volume(spark, awkward_folder))
    assert "description" not in plan_of(queries.top_markets(spark, awkward_folder))
