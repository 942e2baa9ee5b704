"""Index fill logs into the store. Runs are resumable and idempotent, and stay behind the chain head."""

import logging
import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    struct,
    when,
)

from fillhouse.functions.clock import utc_now
from fillhouse.functions.ids import packed, unpack_ids
from fillhouse.functions.search import bisect_right
from fillhouse.ingest.blocks import REORG_BUFFER, get_head_block, with_block_timestamp
from fillhouse.ingest.logs import REMOVED, get_fill_keys, validate_logs, get_valid_logs
from fillhouse.operators.joins import exclude_existing_keys
from fillhouse.operators.rows import keep_first
from fillhouse.session import run_concurrently
from fillhouse.sources.exchanges import MODES, versions_for_mode
from fillhouse.sources.feeds import Feeds
from fillhouse.sources.scratch import materialize, release
from fillhouse.sources.store import ConcurrentCommit, Store, Transaction
from fillhouse.sources.tables import CHECKPOINTS, FILLS

log = logging.getLogger(__name__)

# Number of decoded logs that the CLI and `sync` accumulate before committing.
FLUSH_EVERY = 50_000

_BLOCKS_PER_BUCKET = 65_536


class MalformedLogsError(ValueError):
    """Raised in strict mode when a batch contains logs that cannot be decoded. Nothing from that batch is written."""


@dataclass(frozen=True)
class BlockRange:
    """A block range from `start` (inclusive) to `end` (exclusive)."""

    start: int
    end: int

    def select(self, df: DataFrame) -> DataFrame:
        return df.filter(
            (col("block_number") >= self.start) & (col("block_number") < self.end)
        )

    def cut(self, length: int | None) -> list["BlockRange"]:
        """Split into consecutive ranges of at most `length` blocks, or return `[self]` if `length` is None."""
        if length is None:
            return [self]
        if length < 1:
            raise ValueError("A range must have at least one block.")
        return [
            BlockRange(start, min(start + length, self.end))
            for start in range(self.start, self.end, length)
        ]


@dataclass(frozen=True)
class BlockBatch:
    """A block range committed in one transaction, with its new fills and log counts."""

    blocks: BlockRange
    fills: DataFrame
    decoded: int
    skipped: Counter[str]


@dataclass(frozen=True)
class IndexReport:
    """Summary of an indexing run. `blocks` is None if there was no range to index; `fills` holds the inserted rows."""

    fills: DataFrame = field(repr=False)
    blocks: BlockRange | None
    decoded: int
    inserted: int
    skipped_by_reason: Counter[str]

    @property
    def skipped(self) -> int:
        return self.skipped_by_reason.total()


def stream_name(contracts: str) -> str:
    """Return the checkpoint stream name for an indexing mode.

    Each mode has its own checkpoint, so switching modes never skips another contract version's blocks.
    """
    versions_for_mode(contracts)
    return f"order_filled:{contracts}"


def read_checkpoints(store: Store) -> dict[str, Row]:
    """Return the existing checkpoints, keyed by indexing mode."""
    mode_by_stream = {stream_name(mode): mode for mode in MODES}
    rows = store.read(CHECKPOINTS).filter(col("stream").isin(*mode_by_stream)).collect()
    return {mode_by_stream[row.stream]: row for row in rows}


def index_chain(
    store: Store,
    feeds: Feeds,
    *,
    contracts: str = "v2",
    from_block: int = 0,
    to_block: int | None = None,
    max_blocks: int | None = None,
    commit_every: int | None = None,
    flush_every: int | None = None,
    reorg_buffer: int = REORG_BUFFER,
    strict: bool = False,
    on_commit: Callable[[IndexReport], None] | None = None,
) -> IndexReport:
    """Insert the next block range's new fills and advance the checkpoint to its end in one commit.

    To limit the work lost on interruption, the range can be committed in batches: every `commit_every` blocks or,
    if that is unset, after each block that brings the uncommitted decoded log count to `flush_every`. `on_commit`
    is called with each batch's report. Removed and malformed logs are skipped and counted; with `strict`, a
    malformed log fails its batch. See `next_block_range` for the other arguments.
    """
    blocks = next_block_range(
        store, feeds, contracts, from_block, to_block, max_blocks, reorg_buffer
    )
    initial_paths = expected_paths = store.paths(FILLS)
    batches = (
        prepare_batches(store, feeds, contracts, blocks, commit_every, flush_every)
        if blocks
        else []
    )
    reports, start_time = [], time.monotonic()
    for batch in batches:
        if strict and batch.skipped.keys() - {REMOVED}:
            raise MalformedLogsError(
                f"{batch.blocks} holds logs to skip: {dict(batch.skipped)}"
            )
        with store.transaction() as transaction:
            if store.paths(FILLS) != expected_paths:
                raise ConcurrentCommit(
                    f"{FILLS.name} changed in {store.root} during the job."
                )
            reports.append(write_batch(transaction, contracts, batch))
        expected_paths = store.paths(FILLS)
        rate = (batch.blocks.end - blocks.start) / (time.monotonic() - start_time)
        log.info("%s: %s at %.0f blocks/s", stream_name(contracts), reports[-1], rate)
        if on_commit:
            on_commit(reports[-1])
    return IndexReport(
        FILLS.read(store.spark, sorted(set(expected_paths) - set(initial_paths))),
        blocks,
        decoded=sum(report.decoded for report in reports),
        inserted=sum(report.inserted for report in reports),
        skipped_by_reason=sum(
            (report.skipped_by_reason for report in reports), Counter()
        ),
    )


def next_block_range(
    store: Store,
    feeds: Feeds,
    contracts: str = "v2",
    from_block: int = 0,
    to_block: int | None = None,
    max_blocks: int | None = None,
    reorg_buffer: int = REORG_BUFFER,
) -> BlockRange | None:
    """Return the next block range to index, or None if there is nothing to index.

    The range starts at the mode's checkpoint, falling back to `from_block` if positive, then to the first matching
    log. It ends at `to_block` if given, otherwise `reorg_buffer` blocks behind the head, and is capped at
    `max_blocks` blocks.
    """

    def find_start() -> int | None:
        if checkpoint := read_checkpoints(store).get(contracts):
            return checkpoint.last_block
        if from_block > 0:
            return from_block
        return (
            feeds.logs.filter(feeds.exchanges.matches(contracts))
            .agg(F.min("block_number"))
            .first()[0]
        )

    def find_end() -> int | None:
        if to_block is not None:
            return to_block
        head = get_head_block(feeds.blocks)
        return None if head is None else head - reorg_buffer

    start, end = run_concurrently(store.spark, find_start, find_end)
    if start is None or end is None:
        return None
    if max_blocks is not None:
        end = min(end, start + max_blocks)
    return BlockRange(start, end) if end > start else None


def prepare_batches(
    store: Store,
    feeds: Feeds,
    contracts: str,
    blocks: BlockRange,
    commit_every: int | None = None,
    flush_every: int | None = None,
) -> Iterator[BlockBatch]:
    """Yield a block range's batches in order, decoding logs and checking for existing fills once for all batches.

    Duplicate fills are deduplicated by keeping the earliest-arriving log in the earliest batch that contains them.
    """
    logs = matching_logs(feeds, contracts, blocks)
    validated_logs = validate_logs(logs, feeds.exchanges)
    ranges = blocks.cut(commit_every)
    outcomes = _outcomes_by_range(validated_logs, ranges)
    if flush_every and not commit_every and outcomes[0][None] >= flush_every:
        ranges = _split_by_log_count(
            validated_logs.filter("reason is null"), blocks, flush_every
        )
        outcomes = _outcomes_by_range(validated_logs, ranges)

    batched_df = packed(get_valid_logs(logs, feeds.exchanges)).withColumn(
        "stretch", _range_index(ranges)
    )
    deduped_df = keep_first(batched_df, FILLS.key, ["stretch", "arrival_seq"])
    log_count = sum(map(Counter.total, outcomes))
    new_fills = exclude_existing_keys(
        deduped_df, packed(store.read(FILLS)), packed(get_fill_keys(logs)), log_count
    )
    fills = with_block_timestamp(new_fills, blocks.select(feeds.blocks))
    if len(ranges) > 1:
        fills = materialize(fills.hint("rebalance", "stretch"), folder_by="stretch")
    for index, (batch_range, counts) in enumerate(zip(ranges, outcomes)):
        yield BlockBatch(
            batch_range,
            unpack_ids(fills.filter(col("stretch") == index)),
            counts.pop(None, 0),
            counts,
        )
    release(fills)


def write_batch(
    transaction: Transaction, contracts: str, batch: BlockBatch
) -> IndexReport:
    """Write a batch's new fills and its checkpoint. Neither is visible until the transaction commits."""
    fills = transaction.append(FILLS, batch.fills)
    # Count from the written files: task metrics would double-count tasks retried after an executor is lost.
    inserted_count = fills.count()
    _advance_checkpoint(
        transaction, stream_name(contracts), batch.blocks.end, inserted_count
    )
    return IndexReport(
        fills, batch.blocks, batch.decoded, inserted_count, batch.skipped
    )


def matching_logs(feeds: Feeds, contracts: str, blocks: BlockRange) -> DataFrame:
    """Return the logs in the block range that match the indexing mode."""
    return blocks.select(feeds.logs).filter(feeds.exchanges.matches(contracts))


def count_outcomes(screened: DataFrame) -> tuple[int, Counter[str]]:
    """Given validated logs, return the decodable count and the skipped counts by reason."""
    counts = Counter(dict(screened.groupBy("reason").count().collect()))
    return counts.pop(None, 0), counts


def _outcomes_by_range(screened: DataFrame, ranges: list[BlockRange]) -> list[Counter]:
    """Count each range's logs by skip reason. Decodable logs are counted under the key None."""
    outcomes = [Counter() for _ in ranges]
    for index, reason, count in (
        screened.groupBy(_range_index(ranges).alias("range"), "reason")
        .count()
        .collect()
    ):
        outcomes[index][reason] = count
    return outcomes


def _range_index(ranges: list[BlockRange]) -> Column:
    """Return the index of the range containing each row's block. The ranges must be consecutive."""
    if len(ranges) == 1:
        return lit(0)
    end_blocks = from_json(
        lit(str([block_range.end for block_range in ranges])), "array<bigint>"
    )
    return bisect_right(end_blocks, len(ranges), col("block_number"))


def _split_by_log_count(
    logs: DataFrame, blocks: BlockRange, min_logs: int
) -> list[BlockRange]:
    """Split `blocks` after each block that brings a range's log count to `min_logs`. The last range may have fewer.

    Each boundary depends on the previous one, so they are found sequentially from running totals within block
    buckets. Only one row per bucket and one per boundary is collected to the driver.
    """
    running_total = F.sum("count").over(
        Window.partitionBy("band").orderBy("block_number")
    )
    counts = (
        logs.groupBy("block_number")
        .count()
        .withColumn("band", expr(f"block_number div {_BLOCKS_PER_BUCKET}"))
    )
    totals = materialize(
        counts.select("band", "block_number", running_total.alias("total"))
    )
    boundaries = {blocks.start, blocks.end}
    threshold = min_logs
    for bucket, bucket_total in sorted(
        totals.groupBy("band").agg(F.max("total")).collect()
    ):
        while threshold <= bucket_total:
            candidates = totals.filter(
                (col("band") == bucket) & (col("total") >= threshold)
            )
            boundary_row = candidates.orderBy("total").first()
            boundaries.add(boundary_row.block_number + 1)
            threshold = boundary_row.total + min_logs
        threshold -= bucket_total
    release(totals)
    return [BlockRange(*bounds) for bounds in pairwise(sorted(boundaries))]


def _advance_checkpoint(
    transaction: Transaction, stream: str, next_block: int, inserted_count: int
) -> None:
    checkpoints = transaction.read(CHECKPOINTS).coalesce(1)
    updated_checkpoint = checkpoints.filter(col("stream") == stream).agg(
        lit(stream).alias("stream"),
        lit(next_block).alias("last_block"),
        (coalesce(F.sum("rows_seen"), lit(0)) + inserted_count).alias("rows_seen"),
        utc_now().alias("updated_at"),
    )
    other_checkpoints = checkpoints.filter(col("stream") != stream)
    transaction.replace(
        CHECKPOINTS, other_checkpoints.unionByName(updated_checkpoint).coalesce(1)
    )


def index_plan(
    store: Store, feeds: Feeds, from_block: int = 0, reorg_buffer: int = REORG_BUFFER
) -> DataFrame:
    """Return each mode's next start block, target block and pending log count, using a single scan of the logs."""
    checkpoints, head, exchanges = run_concurrently(
        store.spark,
        lambda: read_checkpoints(store),
        lambda: get_head_block(feeds.blocks),
        lambda: feeds.exchanges,
    )
    block = col("block_number")
    head = lit(head).cast("bigint")
    target = head - reorg_buffer

    def build_mode_plan(mode: str) -> Column:
        is_pending = col(mode) & (block < target)
        if mode in checkpoints or from_block > 0:
            start = lit(
                checkpoints[mode].last_block if mode in checkpoints else from_block
            ).cast("bigint")
            source = lit("checkpoint" if mode in checkpoints else "from_block")
            is_pending &= block >= start
        else:
            start = F.min(when(col(mode), block))
            source = when(start.isNull(), "none").otherwise("first_log")
        return struct(
            lit(mode).alias("mode"),
            start.alias("start_block"),
            source.alias("start_source"),
            head.alias("head_block"),
            target.alias("target_block"),
            count_if(is_pending).alias("pending_logs"),
            coalesce(target <= start, lit(True)).alias("up_to_date"),
        )

    matches = feeds.logs.select(
        block, *(exchanges.matches(mode).alias(mode) for mode in MODES)
    )
    return matches.agg(array(*map(build_mode_plan, MODES)).alias("plans")).select(
        inline("plans")
    )
