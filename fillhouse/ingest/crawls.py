"""Classify listing crawls as complete, truncated or stuck in a pagination loop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    nullif,
    when,
)

from fillhouse.functions import loose_json as J
from fillhouse.ingest.listing import parse_pages
from fillhouse.operators.chains import follow_pointers
from fillhouse.operators.rows import compute_once, keep_last
from fillhouse.sources.scratch import materialize

# Pagination cursors that mark the start and end of the listing.
FIRST_CURSOR = "MA=="
END_CURSOR = "LTE="


def summarize_crawls(pages: DataFrame) -> DataFrame:
    """Follow each crawl's cursors from the first page and return its page count, entry count and stop reason.

    Retried pages are deduplicated to the last attempt. A crawl is stuck once a next cursor repeats, so one that
    loops back to the start counts the first page twice.
    """
    links = materialize(
        keep_last(_build_page_links(pages), ["graph", "node"], ["page_id"])
    )
    is_first_page = col("node") == FIRST_CURSOR
    reachable_pages = follow_pointers(
        links.withColumn("reached", is_first_page)
    ).withColumn("met", lit(True))

    is_reachable = col("met")
    has_entries = col("entries") > 0
    crawl_stats = (
        links.join(reachable_pages, ["graph", "node"], "left")
        .groupBy(col("graph").alias("crawl_id"))
        .agg(
            count_if(is_reachable & has_entries).alias("pages"),
            F.sum(when(is_reachable, col("entries")).otherwise(0)).alias("entries"),
            F.max(when(is_first_page, col("entries"))).alias("first_entries"),
            bool_or(is_reachable & (col("jump") == FIRST_CURSOR)).alias("returns"),
            F.max(when(is_reachable, col("stop_reason"))).alias("stop_reason"),
            count_distinct(when(is_reachable, col("jump"))).alias("cursors"),
        )
    )
    # If every reachable page has a next cursor, either a cursor repeats or the last one points to a missing page.
    loops_to_start = col("returns")
    has_cycle = loops_to_start | (col("cursors") < col("pages"))
    return crawl_stats.select(
        "crawl_id",
        (col("pages") + when(loops_to_start, 1).otherwise(0)).alias("pages"),
        (
            col("entries") + when(loops_to_start, col("first_entries")).otherwise(0)
        ).alias("entries"),
        coalesce(
            "stop_reason", when(has_cycle, "stuck").otherwise("missing_page")
        ).alias("stop_reason"),
    )


def _build_page_links(pages: DataFrame) -> DataFrame:
    """Convert each page to a graph node with either a pointer to the next page or a stop reason."""
    parsed = compute_once(
        parse_pages(pages),
        entries=coalesce(array_size(J.elements(col("data"))), lit(0)),
        cursor=nullif(J.as_text(col("next_cursor")), lit("")),
    )
    stop_reason = (
        when(col("entries") == 0, "empty_page")
        .when(col("cursor").isNull(), "no_cursor")
        .when(col("cursor") == END_CURSOR, "last_page")
    )
    return parsed.select(
        col("crawl_id").alias("graph"),
        col("request_cursor").alias("node"),
        when(stop_reason.isNull(), col("cursor")).alias("jump"),
        stop_reason.alias("stop_reason"),
        "entries",
        "page_id",
    )
