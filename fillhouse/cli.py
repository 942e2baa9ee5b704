"""Command-line interface with one subcommand per job, for use with a scheduler or spark-submit."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from fillhouse.analytics import queries as analytics
from fillhouse.analytics.health import store_stats
from fillhouse.ingest import queries as inspections
from fillhouse.ingest.blocks import REORG_BUFFER
from fillhouse.models import queries as models
from fillhouse.plans import (
    adhoc,
    corrections,
    export,
    indexing,
    metadata,
    previews,
    quarantine,
    trade_table,
)
from fillhouse.plans.maintenance import compact_store
from fillhouse.plans.sync import sync
from fillhouse.session import build_session
from fillhouse.sources.exchanges import MODES
from fillhouse.sources.feeds import Feeds
from fillhouse.sources.store import ConcurrentCommit, Store
from fillhouse.sources.tables import (
    CHECKPOINTS,
    FILLS,
    PARQUET_OPTIONS,
    TOKENS,
    UNREADABLE_RESPONSES,
    UNREADABLE_PAGES,
)
from fillhouse.streaming import ingest, rollups
from fillhouse.surveillance import queries as surveillance


def get_public_functions(*modules) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


STORE_REPORTS = get_public_functions(analytics, surveillance, models)
FEED_REPORTS = get_public_functions(inspections)
PREVIEWS = {
    "headers": (previews.header_worklist, FILLS),
    "withdrawals": (previews.withdrawn_fills, FILLS),
    "conflicts": (previews.token_conflicts, TOKENS),
}
FEED_STREAMS = {
    "logs": ingest.index_logs,
    "chain": ingest.follow_chain,
    "markets": ingest.upsert_markets,
    "last-prices": ingest.update_last_prices,
}
FILL_STREAMS = {
    "trades": rollups.append_trades,
    "candles": rollups.update_candles,
    "daily-volume": rollups.update_daily_volume,
    "positions": rollups.update_positions,
    "sessions": rollups.update_sessions,
}

# argparse settings for each command parameter. Defaults come from the command's signature.
_ARGUMENTS = {
    "contracts": dict(choices=list(MODES), help="which contract generations to index"),
    "from_block": dict(
        type=int, help="where to start if the mode has no checkpoint yet"
    ),
    "to_block": dict(
        type=int, help="stop before this block instead of behind the chain's head"
    ),
    "max_blocks": dict(type=int, help="index at most this many blocks"),
    "commit_every": dict(
        type=int, help="commit after this many blocks, so that a stop loses less work"
    ),
    "flush_every": dict(
        type=int,
        help="without --commit-every, commit after this many fills; 0 commits once",
    ),
    "reorg_buffer": dict(
        type=int, help="how many blocks to stay behind the chain's head"
    ),
    "strict": dict(
        action="store_true", help="fail on a malformed log instead of skipping it"
    ),
    "skip_markets": dict(action="store_true", help="leave the market listing out"),
    "backfill": dict(
        action="store_true", help="also look up traded tokens that the listing lacks"
    ),
    "keep_known": dict(action="store_true", help="let no look-up erase a stored value"),
    "drop_unmatched": dict(
        action="store_true", help="leave out fills whose token is unknown"
    ),
    "refresh": dict(
        action=argparse.BooleanOptionalAction,
        help="merge changes into the trades table, or rebuild it",
    ),
    "folder": dict(help="the folder of an export"),
    "out": dict(help="the folder to write to"),
    "limit": dict(type=int, help="how many rows to print"),
    "statement": dict(help="one Spark SQL statement"),
    "report": dict(
        choices=sorted(STORE_REPORTS | FEED_REPORTS),
        metavar="report",
        help="one of %(choices)s",
    ),
    "subject": dict(choices=list(PREVIEWS)),
    "stream": dict(choices=[*FEED_STREAMS, *FILL_STREAMS]),
    "token_id": dict(help="the token, for reports on one token"),
    "address": dict(help="the address, for reports on one address"),
    "every": dict(
        type=float,
        metavar="SECONDS",
        help="keep running, with this pause between catch-ups",
    ),
}


class Commands:
    """CLI commands. Each public method is a subcommand, and its keyword-only parameters are the options."""

    def __init__(self, spark: SparkSession, store: str, feeds: Feeds):
        self._spark = spark
        self._root = store
        self._feeds = feeds
        self._open = partial(Store, spark, store)
        self._open_or_create = partial(Store.create, spark, store)

    def sync(
        self,
        *,
        contracts="v2",
        from_block=0,
        max_blocks=None,
        commit_every=None,
        flush_every=indexing.FLUSH_EVERY,
        reorg_buffer=REORG_BUFFER,
        skip_markets=False,
        refresh=True,
    ):
        """Run the listing, chain, backfill and trades stages, and print statistics."""
        report = sync(
            self._open_or_create(),
            self._feeds,
            contracts=contracts,
            from_block=from_block,
            max_blocks=max_blocks,
            commit_every=commit_every,
            flush_every=flush_every,
            reorg_buffer=reorg_buffer,
            skip_markets=skip_markets,
            refresh=refresh,
        )
        self._print_stats(report.stats)

    def markets(self, *, backfill=False, keep_known=False):
        """Ingest the market listing into the store."""
        store = self._open_or_create()
        reports = metadata.sync_metadata(
            store, self._feeds, backfill=backfill, keep_known=keep_known
        )
        print(*filter(None, reports), sep="\n")

    def chain(
        self,
        *,
        contracts="v2",
        from_block=0,
        to_block=None,
        max_blocks=None,
        commit_every=None,
        flush_every=indexing.FLUSH_EVERY,
        reorg_buffer=REORG_BUFFER,
        strict=False,
    ):
        """Index new fill logs, resuming from the checkpoint."""
        report = indexing.index_chain(
            self._open_or_create(),
            self._feeds,
            contracts=contracts,
            from_block=from_block,
            to_block=to_block,
            max_blocks=max_blocks,
            commit_every=commit_every,
            flush_every=flush_every,
            reorg_buffer=reorg_buffer,
            strict=strict,
        )
        print(report)

    def plan(self, *, from_block=0, reorg_buffer=REORG_BUFFER):
        """Show the block range that the next run of each indexing mode would process."""
        _show_or_write(
            indexing.index_plan(self._open(), self._feeds, from_block, reorg_buffer)
        )

    def trades(self, *, drop_unmatched=False, refresh=False):
        """Materialise the trades table."""
        print(
            trade_table.update_trades(
                self._open(), drop_unmatched=drop_unmatched, refresh=refresh
            )
        )

    def stats(self):
        """Print store statistics."""
        self._print_stats(store_stats(self._open()).first())

    def export(self, *, out="data/export"):
        """Write markets, tokens, fills and trades as Parquet datasets."""
        for dataset in export.export_store(self._open(), out):
            print(f"{dataset.size_bytes:>18,} bytes  {dataset.path}")

    def restore(self, folder):
        """Create a new store from an export instead of reindexing the full history."""
        self._print_stats(
            store_stats(export.restore_store(self._spark, folder, self._root)).first()
        )

    def query(self, statement, *, limit=adhoc.DEFAULT_LIMIT):
        """Run one SQL statement over the store's tables and the live trades view."""
        _show_or_write(adhoc.run_sql(self._open(), statement, limit), limit)

    def report(
        self,
        report,
        *,
        token_id=None,
        address=None,
        out=None,
        limit=adhoc.DEFAULT_LIMIT,
    ):
        """Print the first rows of a store or feed report, or write the full report to a new directory."""
        report_fn = (STORE_REPORTS | FEED_REPORTS)[report]
        report_args = {
            name: value
            for name, value in [("token_id", token_id), ("address", address)]
            if value
        }
        if (
            unsupported_args := report_args.keys()
            - inspect.signature(report_fn).parameters.keys()
        ):
            raise ValueError(f"{report} takes no {' or '.join(unsupported_args)}.")
        input_dir = self._root if report in STORE_REPORTS else self._feeds.folder
        _show_or_write(report_fn(self._spark, input_dir, **report_args), limit, out)

    def stream(self, stream, *, every=None):
        """Incrementally update a live table from newly landed files or the store's fills."""
        while True:
            if stream in FEED_STREAMS:
                FEED_STREAMS[stream](self._open_or_create(), self._feeds)
            else:
                FILL_STREAMS[stream](self._open())
            if every is None:
                return
            time.sleep(every)

    def reconcile(self, *, out=None, limit=adhoc.DEFAULT_LIMIT):
        """List mismatches between the stored fills and the log feed."""
        _show_or_write(
            corrections.reconcile_fills(self._open().read(FILLS), self._feeds),
            limit,
            out,
        )

    def preview(self, subject, *, out=None, limit=adhoc.DEFAULT_LIMIT):
        """List missing block headers, fills removed by a reorg, or tokens with conflicting metadata across sources."""
        preview_fn, table = PREVIEWS[subject]
        _show_or_write(preview_fn(self._open().read(table), self._feeds), limit, out)

    def rollback_reorgs(self):
        """Delete or correct fills that were removed or moved by a chain reorg."""
        corrections.rollback_reorgs(self._open(), self._feeds)

    def repair_times(self):
        """Backfill missing fill timestamps from block headers."""
        _show_or_write(
            corrections.repair_block_times(self._open(), self._feeds.blocks)
            .groupBy("repaired")
            .count()
        )

    def quarantine(self):
        """Rebuild the quarantine tables for rejected logs, entries and response bodies, and print row counts."""
        store = self._open_or_create()
        for rebuild in (
            quarantine.quarantine_logs,
            quarantine.quarantine_listing,
            quarantine.quarantine_lookups,
        ):
            _show_or_write(
                rebuild(store, self._feeds).groupBy("reason").count().orderBy("reason")
            )
        _print_fields(
            {
                table.name: store.read(table).count()
                for table in (UNREADABLE_PAGES, UNREADABLE_RESPONSES)
            }
        )

    def compact(self):
        """Compact the small files left by frequent runs, and list unreferenced directories."""
        print(*compact_store(self._open()), sep="\n")

    def _print_stats(self, stats: Row) -> None:
        update_times = (
            self._open()
            .read(CHECKPOINTS)
            .orderBy("stream")
            .select("updated_at")
            .collect()
        )
        lines = [
            f"{line}, updated {ts:%Y-%m-%d %H:%M:%S} UTC"
            for line, (ts,) in zip(stats.checkpoints, update_times)
        ]
        _print_fields(stats.asDict() | {"checkpoints": lines})


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fillhouse", description="Index and analyse prediction-market fills."
    )
    parser.add_argument(
        "--store",
        default="data/store",
        help="the store's folder (default: %(default)s)",
    )
    parser.add_argument(
        "--feeds",
        default="data/feeds",
        help="the landing folder (default: %(default)s)",
    )
    parser.add_argument(
        "--feed-format", default="parquet", choices=["parquet", "json", "orc"]
    )
    parser.add_argument(
        "-v",
        "--verbose",
        action="store_true",
        help="log each stage's totals, and errors in full",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(method=method)
        for parameter in list(inspect.signature(method).parameters.values())[1:]:
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=parameter.default, **_ARGUMENTS[parameter.name]
                )
            else:
                subparser.add_argument(parameter.name, **_ARGUMENTS[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    verbose = options.pop("verbose")
    logging.getLogger("fillhouse").setLevel(
        logging.INFO if verbose else logging.WARNING
    )
    spark = SparkSession.getActiveSession() or build_session()
    if not verbose:
        spark.sparkContext.setLogLevel("ERROR")
    feeds = Feeds(spark, options.pop("feeds"), options.pop("feed_format"))
    commands = Commands(spark, options.pop("store"), feeds)
    method = options.pop("method")
    try:
        method(commands, **options)
    except (
        AnalysisException,
        ConcurrentCommit,
        FileNotFoundError,
        ValueError,
    ) as error:
        if verbose:
            raise
        raise SystemExit(f"fillhouse: {str(error).strip()}") from None


def _show_or_write(
    df: DataFrame, limit: int = adhoc.DEFAULT_LIMIT, output_dir: str | None = None
) -> None:
    if output_dir:
        df.write.options(**PARQUET_OPTIONS).parquet(output_dir)
    elif df.columns:
        df.show(limit, truncate=False)


def _print_fields(fields: dict) -> None:
    for name, value in fields.items():
        for item in value if isinstance(value, list) else [value]:
            print(f"{name:<16} {item}")
