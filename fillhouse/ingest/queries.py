"""Read-only entry points for inspecting a landing folder. Each takes a SparkSession and the folder path."""

from pyspark.sql import DataFrame, SparkSession

from fillhouse.ingest import (
    blocks,
    crawls,
    entries,
    lateness,
    listing,
    logs,
    lookups,
    refetch,
)
from fillhouse.sources.feeds import Feeds


def decode_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every valid fill log into a typed fill with its block timestamp and contract name."""
    feeds = Feeds(spark, folder)
    return logs.decode_logs(feeds.logs, feeds.blocks, feeds.exchanges)


def decode_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count decoded and rejected logs by contract and reason."""
    feeds = Feeds(spark, folder)
    return logs.decode_summary(feeds.logs, feeds.exchanges)


def block_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return one timestamp for each block with a parseable header."""
    return blocks.block_times(Feeds(spark, folder).blocks)


def feed_lateness_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count late, redelivered and removed logs by date received."""
    return lateness.feed_lateness_daily(Feeds(spark, folder).logs)


def clob_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid listing entries as typed market rows."""
    return entries.get_valid_markets(
        listing.parse_listing_entries(Feeds(spark, folder).pages)
    )


def clob_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome tokens of valid listing entries, excluding placeholders."""
    return entries.get_valid_tokens(
        listing.parse_listing_entries(Feeds(spark, folder).pages)
    )


def gamma_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid lookup entries as typed market rows."""
    return entries.get_valid_markets(
        lookups.parse_lookup_entries(Feeds(spark, folder).answers)
    )


def gamma_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the token ids of valid lookup entries, paired with their outcomes."""
    return entries.get_valid_tokens(
        lookups.parse_lookup_entries(Feeds(spark, folder).answers)
    )


def unreadable_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listing pages and lookup responses that are not valid JSON, so they can be refetched."""
    feeds = Feeds(spark, folder)
    return refetch.refetch_worklist(feeds.pages, feeds.answers)


def clob_crawl_walk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the progress and termination reason of each listing crawl."""
    return crawls.summarize_crawls(Feeds(spark, folder).pages)


def clob_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fields and JSON types observed in the listing, with first and last seen timestamps."""
    return listing.schema_drift(Feeds(spark, folder).pages)


def market_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each market's status history, with one version per change."""
    return listing.build_status_history(
        listing.parse_listing_entries(Feeds(spark, folder).pages)
    )
