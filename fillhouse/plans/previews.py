"""Reports to review before a correction or sync: headers to fetch, fills removed by reorgs and token conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, nvl2, when

from fillhouse.functions.hexwords import to_prefixed_hex
from fillhouse.ingest.blocks import parse_header_timestamp
from fillhouse.ingest.entries import get_valid_tokens
from fillhouse.ingest.listing import parse_listing_entries
from fillhouse.ingest.logs import REMOVED, get_fill_keys, validate_logs
from fillhouse.ingest.lookups import parse_lookup_entries
from fillhouse.operators.joins import bloom_prefilter, skew_join
from fillhouse.sources.feeds import Feeds
from fillhouse.sources.scratch import materialize
from fillhouse.sources.tables import FILL_KEY


def header_worklist(fills: DataFrame, feeds: Feeds) -> DataFrame:
    """Return the blocks whose headers must be fetched to supply missing timestamps for fills and raw logs.

    The `problem` column indicates whether the header is 'missing' or 'unreadable'.
    """
    block_refs = (
        fills.filter("block_timestamp is null")
        .select("block_number", lit("fill").alias("kind"))
        .union(
            feeds.logs.filter(feeds.exchanges.matches("all")).select(
                "block_number", lit("log")
            )
        )
        .union(
            feeds.blocks.select(
                "block_number",
                nvl2(parse_header_timestamp(), lit("time"), lit("unreadable")),
            )
        )
    )
    return (
        block_refs.groupBy("block_number")
        .agg(
            expr("if(bool_or(kind = 'unreadable'), 'unreadable', 'missing')").alias(
                "problem"
            ),
            expr("count_if(kind = 'fill')").alias("untimed_fills"),
            expr("count_if(kind = 'log')").alias("logs"),
            expr("bool_or(kind = 'time')").alias("has_time"),
        )
        .filter("not has_time and untimed_fills + logs > 0")
        .drop("has_time")
    )


def withdrawn_fills(fills: DataFrame, feeds: Feeds) -> DataFrame:
    """Return every fill removed by a reorg, with the blocks it was restored in and stored under, if any.

    `stale` is true if a stored fill was never restored, or was restored in a different block. Logs and fills
    are prefiltered on the removed keys before they are shuffled.
    """
    exchange_logs = feeds.logs.filter(feeds.exchanges.is_listed())
    removed_keys = materialize(
        get_fill_keys(exchange_logs.filter("removed")).distinct()
    )
    logs, key_count = (
        exchange_logs.withColumn(
            "transaction_hash", to_prefixed_hex("transaction_hash")
        ),
        removed_keys.count(),
    )
    logs, fills = (bloom_prefilter(df, removed_keys, key_count) for df in (logs, fills))
    removal_seq = when(col("reason") == REMOVED, col("arrival_seq"))
    delivery_seq = when(col("reason").isNull(), col("arrival_seq"))
    is_restored = F.max(delivery_seq) > F.max(removal_seq)
    return (
        validate_logs(logs, feeds.exchanges)
        .groupBy(*FILL_KEY)
        .agg(
            max_by("block_number", removal_seq).alias("withdrawn_block"),
            when(is_restored, max_by("block_number", delivery_seq)).alias(
                "restored_block"
            ),
        )
        .filter("withdrawn_block is not null")
        .join(
            fills.select(*FILL_KEY, col("block_number").alias("stored_block")),
            list(FILL_KEY),
            "left",
        )
        .withColumn(
            "stale",
            expr(
                "stored_block is not null and stored_block is distinct from restored_block"
            ),
        )
    )


def token_conflicts(tokens: DataFrame, feeds: Feeds) -> DataFrame:
    """Return all mappings of token IDs whose market, outcome or outcome index conflicts across the store and feeds.

    An upsert silently keeps the latest mapping, which relabels all of the token's trades.
    """
    mapping_cols = ["token_id", "condition_id", "outcome", "outcome_index"]
    mappings = tokens.select(*mapping_cols, lit("store").alias("source"))
    for source, entries in (
        ("clob", parse_listing_entries(feeds.pages)),
        ("gamma", parse_lookup_entries(feeds.answers)),
    ):
        mappings = mappings.union(
            get_valid_tokens(entries).select(*mapping_cols, lit(source))
        )
    summary_df = materialize(
        mappings.groupBy(mapping_cols).agg(
            expr("bool_or(source = 'store')").alias("stored"),
            expr("count_if(source = 'clob')").alias("listing_mentions"),
            expr("count_if(source = 'gamma')").alias("lookup_mentions"),
        )
    )
    return skew_join(
        summary_df,
        summary_df.groupBy("token_id").count().filter("count > 1"),
        "token_id",
        "left_semi",
    )
