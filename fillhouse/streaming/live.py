"""Incremental, exactly-once updates of the store's tables from a raw feed.

Each run has two phases. A streaming query processes the files added since its last run and appends the
resulting changes to a journal, partitioned by run number. A transaction then merges the pending runs into
the tables and records that number. Spark's checkpoint guarantees exactly-once processing for the first
phase and the store's commit for the second, so a job can safely be restarted after stopping at any point.

Long-term state lives in the tables themselves. There is no watermark, so late data is never dropped.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from fillhouse.sources.store import Store, Transaction
from fillhouse.sources.tables import PARQUET_OPTIONS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregation by `key` that can be computed incrementally, with a `merge` function per column.

    Only rows matching the `where` predicate are included.
    """

    key: tuple[str, ...]
    merge: Mapping[str, Callable[[str], Column]]
    where: str = "true"

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.merge]

    def of(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(self.where)
            .groupBy(*self.key)
            .agg(*(f(name).alias(name) for name, f in self.merge.items()))
        )

    def updated(self, stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the updated aggregates for the keys in `changes_df`."""
        affected_df = stored_df.join(
            changes_df.select(*self.key).distinct(), list(self.key), "left_semi"
        )
        return self.of(
            affected_df.select(self.columns).union(changes_df.select(self.columns))
        )


class StreamRun:
    """A single run of the stream `name` against `store`."""

    def __init__(self, store: Store, name: str):
        self.store, self.name = store, name
        self.folder = f"{store.root}/streams/{name}"
        self._started = f"stream.{name}.started"
        self._merged = f"stream.{name}.merged"
        self.number = store.get_property(self._started, 0) + 1
        self._last_merged = store.get_property(self._merged, 0)
        if self._last_merged and not store.files.exists(f"{self.folder}/checkpoint"):
            raise RuntimeError(
                f"{self.folder} has no checkpoint; starting over would count rows twice."
            )
        with store.transaction() as transaction:
            transaction.properties[self._started] = self.number

    def journal(self, stream_df: DataFrame) -> DataFrame:
        """Append the available data from `stream_df` to the journal and return all unmerged rows."""
        with_run_df = stream_df.withColumn("run", lit(self.number))
        run_until_caught_up(with_run_df.writeStream.partitionBy("run"), self.folder)
        spark = self.store.spark
        journal_df = spark.read.schema(with_run_df.schema).parquet(
            f"{self.folder}/rows"
        )
        pending_df = journal_df.filter(col("run") > self._last_merged)
        # Read explicit files so Spark knows their size and can broadcast a small batch in joins with the target tables.
        files = [
            unquote(row[0])
            for row in pending_df.select("_metadata.file_path").distinct().collect()
        ]
        return (
            spark.read.schema(stream_df.schema).parquet(*files)
            if files
            else pending_df.drop("run").limit(0)
        )

    @contextmanager
    def merging(self) -> Iterator[Transaction]:
        """Yield a transaction that also marks the journal as merged on commit."""
        with self.store.transaction() as transaction:
            yield transaction
            transaction.properties[self._merged] = self.number


def run_until_caught_up(writer: DataStreamWriter, folder: str) -> None:
    """Append a stream to the Parquet table `folder/rows` until all available files are processed."""
    writer = writer.format("parquet").options(
        checkpointLocation=f"{folder}/checkpoint", **PARQUET_OPTIONS
    )
    query = (
        writer.outputMode("append").trigger(availableNow=True).start(f"{folder}/rows")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    log.info(
        "%s took %d rows",
        folder,
        sum(progress.numInputRows for progress in query.recentProgress),
    )
