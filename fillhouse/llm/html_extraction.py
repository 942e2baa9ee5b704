"""Extract the main text of web pages using per-host wrappers (page templates) inferred from all of a host's pages."""

from collections.abc import Iterator
from dataclasses import replace
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fillhouse.llm.batches import Columns, map_blocks, sanitize_text
from fillhouse.llm.main_text import extract_article_text
from fillhouse.llm.words import to_python_strings
from fillhouse.llm.wrappers import (
    ARTICLES_PER_FIXED_TEXT,
    SLOT,
    Term,
    dump,
    generalise,
    load,
    matched_slots,
    page_expression,
)
from fillhouse.operators.joins import skew_join
from fillhouse.sources.scratch import materialize, release

MAX_BROADCAST_BYTES = 32 << 20

_NUM_SALTS = 256
_BYTES_PER_HOST = _BYTES_PER_PAGE = 128
_BYTES_PER_SLOT = 56
_PAGES_PER_SALT = 2_000
# 16 bytes per host. Any host outside the N largest holds at most 1/N of all pages.
_MAX_SALTED_HOSTS = 100_000

_SLOT_OCCURRENCE_SCHEMA = "key long, slot long, content long, article long, holds_article boolean, prose_chars long, link_chars long"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return the `wrapper` and page count `n_pages` for each `host` with more than one page.

    Data that can grow with the size of a host is stored in separate rows with a null `host`: one for each fixed
    `content` of a `slot`, and one with the `totals` of each `slot` missing from the wrapper. If a host has too many
    layouts for a single wrapper, every slot gets a `totals` row.
    """
    host_wrappers = _align_wrappers(pages)
    occurrences = _extract_slot_occurrences(pages, host_wrappers)
    wrappers = materialize(
        host_wrappers.unionByName(
            _find_fixed_slot_contents(occurrences), allowMissingColumns=True
        )
    )
    release(host_wrappers, occurrences)
    return wrappers


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from the full `html` of each row.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are removed.
    Character references are decoded, whitespace within a text block is collapsed, and text blocks are joined by a
    blank line. Pass `wrappers` to reuse those from an earlier crawl; otherwise they are inferred from `pages`.

    Null or empty HTML, or a page without an article, yields empty text. A page whose URL is null or has no host
    is processed without a wrapper. Ties between candidate articles go to the first. Duplicate rows are preserved,
    and duplicate pages never cause an article to be classified as template text. Other columns are ignored.
    """

    def extract_texts(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        load_cached = lru_cache(maxsize=64)(load)
        for block in blocks:
            rows = zip(
                to_python_strings(block["html"]),
                to_python_strings(block["wrapper"]),
                block["facts"].to_pylist(),
            )
            texts = [
                _extract_page_text(html, blob and load_cached(blob), stats or [])
                for html, blob, stats in rows
            ]
            yield {"page_id": block["page_id"], "url": block["url"], "text": texts}

    host_wrappers = (
        _align_wrappers(pages)
        if wrappers is None
        else wrappers.filter("host is not null")
    )
    occurrences = _extract_slot_occurrences(pages, host_wrappers)
    slot_stats = (
        materialize(_find_fixed_slot_contents(occurrences))
        if wrappers is None
        else wrappers.filter("host is null")
    )
    page_stats = _build_page_slot_stats(occurrences, slot_stats)
    release(occurrences, slot_stats)
    joined = _with_wrappers(
        _join_slot_stats(_with_host_and_page_key(pages), page_stats), host_wrappers
    )
    return map_blocks(joined, extract_texts, "page_id long, url string, text string")


def _align_wrappers(pages: DataFrame) -> DataFrame:
    """Return the `wrapper` and `n_pages` for each `host` with more than one page.

    Uses every page without shuffling the HTML. Each record batch produces one partial wrapper per host, and these
    are merged in two stages. The first stage is salted to spread large hosts across many tasks.
    """

    def build_partial_wrappers(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            wrappers_by_host = {}
            for host, html in zip(
                to_python_strings(block["host"]), to_python_strings(block["html"])
            ):
                _merge_host_wrapper(
                    wrappers_by_host, host, page_expression(html, hashed=False)
                )
            yield _wrappers_to_columns(wrappers_by_host)

    def merge_partial_wrappers(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Merge wrappers per host. Rows are sorted by host, so only a batch's last host can continue in the next."""
        wrappers_by_host = {}
        for block in blocks:
            for host, blob in zip(
                to_python_strings(block["host"]), to_python_strings(block["wrapper"])
            ):
                _merge_host_wrapper(wrappers_by_host, host, load(blob))
            carryover = dict([wrappers_by_host.popitem()])
            yield _wrappers_to_columns(wrappers_by_host)
            wrappers_by_host = carryover
        yield _wrappers_to_columns(wrappers_by_host)

    schema = "host string, wrapper binary, n_pages long"
    hosted = pages.select(
        _extract_host().alias("host"), sanitize_text("html").alias("html")
    ).filter("host != ''")
    partial_wrappers = map_blocks(hosted, build_partial_wrappers, schema)
    for partition_keys in (
        ["host", pmod(xxhash64("wrapper"), lit(_NUM_SALTS))],
        ["host"],
    ):
        sorted_df = partial_wrappers.repartition(*partition_keys).sortWithinPartitions(
            "host", desc("n_pages"), "wrapper"
        )
        partial_wrappers = map_blocks(
            sorted_df, merge_partial_wrappers, schema, block_bytes=1 << 18
        )
    return materialize(partial_wrappers.filter("n_pages > 1"))


def _extract_slot_occurrences(pages: DataFrame, host_wrappers: DataFrame) -> DataFrame:
    """Return the `slots` of each `page` that has a wrapper: page-level `key`, host-level `slot`, and hashes.

    A slot missing from the wrapper is identified by its path, and also carries the character counts that the
    wrapper would otherwise track.
    """

    def to_occurrence(page_slot: Term, wrapper_slot: Term | None) -> tuple:
        char_counts = (
            (None, None)
            if wrapper_slot
            else (page_slot.prose_chars, page_slot.link_chars)
        )
        return (
            page_slot.key,
            (wrapper_slot or page_slot).key,
            *page_slot.contents,
            *page_slot.articles,
            page_slot.holds_article,
            *char_counts,
        )

    def extract_occurrences(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        load_cached = lru_cache(maxsize=64)(load)
        for block in blocks:
            rows = zip(
                to_python_strings(block["html"]), to_python_strings(block["wrapper"])
            )
            matches = (
                matched_slots(page_expression(html), load_cached(blob))
                for html, blob in rows
            )
            slots = [
                [
                    to_occurrence(page_slot, wrapper_slot)
                    for page_slot, wrapper_slot in pairs
                ]
                for pairs in matches
            ]
            yield {"host": block["host"], "page": block["page"], "slots": slots}

    joined = _with_wrappers(_with_host_and_page_key(pages), host_wrappers).filter(
        "wrapper is not null"
    )
    schema = f"host string, page long, slots array<struct<{_SLOT_OCCURRENCE_SCHEMA}>>"
    return materialize(
        map_blocks(
            joined.select("host", "page", "html", "wrapper"),
            extract_occurrences,
            schema,
        )
    )


def _explode_slots(occurrences: DataFrame) -> DataFrame:
    return occurrences.select("host", "page", inline("slots")).withColumn(
        "slot", xxhash64("host", "slot")
    )


def _find_fixed_slot_contents(occurrences: DataFrame) -> DataFrame:
    """Return each `content` of every fixed `slot`, using exact distinct counts of texts and articles over all pages.

    Text that is the article in all of its occurrences is never fixed, regardless of what other pages have in that
    slot. Additional rows hold the `totals` of slots that are not in any wrapper.
    """
    slots = _explode_slots(occurrences)
    contents = slots.groupBy("slot", "content").agg(
        bool_and("holds_article").alias("is_article")
    )
    article_counts = slots.groupBy("slot").agg(
        count_distinct("article").alias("articles")
    )
    slot_counts = contents.groupBy("slot").count().join(article_counts, "slot")
    fixed_slots = slot_counts.filter(
        col("articles") >= ARTICLES_PER_FIXED_TEXT * col("count")
    )
    fixed_contents = skew_join(
        contents.filter("not is_article"), fixed_slots, "slot", "left_semi"
    ).drop("is_article")
    totals_expr = struct(
        count("*").alias("pages"),
        *(F.sum(name).alias(name) for name in ("prose_chars", "link_chars")),
    )
    totals = (
        slots.filter("prose_chars is not null")
        .groupBy("slot")
        .agg(totals_expr.alias("totals"))
    )
    return fixed_contents.unionByName(totals, allowMissingColumns=True)


def _build_page_slot_stats(occurrences: DataFrame, slot_stats: DataFrame) -> DataFrame:
    """Collect slot statistics into `facts` for each `page` that has any. Null `totals` marks a fixed slot."""
    slots = _explode_slots(occurrences)
    totals = slot_stats.filter("totals is not null").select("slot", "totals")
    fixed_slots = skew_join(slots, slot_stats, ["slot", "content"], "left_semi")
    overflow_slots = skew_join(slots.filter("prose_chars is not null"), totals, "slot")
    combined = fixed_slots.unionByName(overflow_slots, allowMissingColumns=True)
    return materialize(
        combined.groupBy("host", "page").agg(
            collect_set(struct("key", "totals")).alias("facts")
        )
    )


def _extract_page_text(html: str, wrapper: Term | None, slot_stats: list[dict]) -> str:
    fixed_keys = {entry["key"] for entry in slot_stats if not entry["totals"]}
    overflow = {
        entry["key"]: Term(SLOT, **entry["totals"])
        for entry in slot_stats
        if entry["totals"]
    }
    return extract_article_text(
        html, replace(wrapper, overflow=overflow) if overflow else wrapper, fixed_keys
    )


def _join_slot_stats(hosted: DataFrame, page_stats: DataFrame) -> DataFrame:
    row_bytes = size("facts") * _BYTES_PER_SLOT + octet_length("host") + _BYTES_PER_PAGE
    estimated_bytes = page_stats.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    join_hint = "broadcast" if estimated_bytes <= MAX_BROADCAST_BYTES else "merge"
    return skew_join(hosted, page_stats.hint(join_hint), ["host", "page"], "left")


def _with_wrappers(hosted: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Left join each page to its host's `wrapper`.

    If the wrappers are too large to broadcast, salt the join key of large hosts in proportion to their page count.
    """
    lookup = wrappers.select("host", "wrapper")
    estimated_bytes = lookup.agg(
        zeroifnull(F.sum(length("wrapper") + octet_length("host") + _BYTES_PER_HOST))
    ).first()[0]
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return hosted.join(broadcast(lookup), "host", "left")

    skewed_hosts = broadcast(
        wrappers.filter(col("n_pages") > _PAGES_PER_SALT)
        .groupBy(xxhash64("host").alias("host_hash"))
        .agg(ceil(F.max("n_pages") / _PAGES_PER_SALT).alias("salts"))
        .orderBy(desc("salts"), "host_hash")
        .limit(_MAX_SALTED_HOSTS)
    )
    hosted, lookup = (
        df.withColumn("host_hash", xxhash64("host"))
        .join(skewed_hosts, "host_hash", "left")
        .fillna(1, "salts")
        for df in (hosted, lookup)
    )
    # Pages without a host never match a wrapper, so they can go to any partition.
    row_hash = xxhash64("page_id", "url")
    hosted = hosted.withColumn(
        "salt", when(col("host") != "", pmod(row_hash, "salts")).otherwise(row_hash)
    )
    lookup = lookup.select(
        "host", "wrapper", expr("explode(sequence(0, salts - 1))").alias("salt")
    )
    return hosted.drop("host_hash", "salts").join(lookup, ["host", "salt"], "left")


def _with_host_and_page_key(pages: DataFrame) -> DataFrame:
    """Add `host` and a hashed surrogate key `page`, since page IDs may be null or duplicated."""
    hosted = pages.select(
        "page_id",
        "url",
        _extract_host().alias("host"),
        sanitize_text("html").alias("html"),
    )
    return hosted.withColumn("page", xxhash64("page_id", "url", "html"))


def _extract_host() -> Column:
    return lower(
        regexp_extract(
            sanitize_text("url"), r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        )
    )


def _merge_host_wrapper(
    wrappers_by_host: dict[str, Term], host: str, expression: Term
) -> None:
    if host in wrappers_by_host:
        generalise(wrappers_by_host[host], expression)
        # `_find_fixed_slot_contents` counts overflow slots across all pages, so the wrapper need not store them.
        if overflow := wrappers_by_host[host].overflow:
            overflow.clear()
    else:
        wrappers_by_host[host] = expression


def _wrappers_to_columns(wrappers_by_host: dict[str, Term]) -> Columns:
    wrappers = wrappers_by_host.values()
    return {
        "host": list(wrappers_by_host),
        "wrapper": [dump(w) for w in wrappers],
        "n_pages": [w.pages for w in wrappers],
    }
