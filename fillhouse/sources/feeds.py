"""Readers with explicit schemas for the raw feeds that collectors write to the landing folder."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fillhouse.sources import tables
from fillhouse.sources.exchanges import Exchanges
from fillhouse.sources.files import HadoopFileSystem

# Spark's default input split size (spark.sql.files.maxPartitionBytes).
SPLIT_BYTES = 128 * 2**20

BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class Feeds:
    """Reader for raw feeds, each stored as the file or folder `<folder>/<feed name>.<file_format>`.

    `batch_bytes` limits the input size of a streaming micro-batch; any remaining backlog is processed in
    later batches.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    batch_bytes: int = BATCH_BYTES

    def read(self, table: tables.Table) -> DataFrame:
        reader = (
            self.spark.read.format(self.file_format)
            .schema(table.schema)
            .option("mode", "FAILFAST")
        )
        return reader.load(self._path(table))

    def stream(self, table: tables.Table) -> DataFrame:
        if not HadoopFileSystem(self.spark, self.folder).exists(self._path(table)):
            raise FileNotFoundError(f"Path does not exist: {self._path(table)}")
        # Use a glob pattern so that the source can be either a single file or a folder.
        pattern = f"{self.folder}/{{{table.name}.{self.file_format}}}"
        return file_stream(
            self.spark, table, pattern, self.file_format, self.batch_bytes
        )

    @property
    def logs(self) -> DataFrame:
        return self.read(tables.RAW_LOGS)

    @property
    def blocks(self) -> DataFrame:
        return self.read(tables.RAW_BLOCKS)

    @property
    def pages(self) -> DataFrame:
        return self._spread(self.read, tables.LISTING_PAGES)

    @property
    def page_stream(self) -> DataFrame:
        return self._spread(self.stream, tables.LISTING_PAGES)

    @property
    def answers(self) -> DataFrame:
        return self._spread(self.read, tables.LOOKUP_RESPONSES)

    @cached_property
    def exchanges(self) -> Exchanges:
        return Exchanges.from_tables(
            self.read(tables.EXCHANGE_CONTRACTS), self.read(tables.EVENT_LAYOUTS)
        )

    def _path(self, table: tables.Table) -> str:
        return f"{self.folder}/{table.name}.{self.file_format}"

    def _spread(
        self, load: Callable[[tables.Table], DataFrame], table: tables.Table
    ) -> DataFrame:
        """Load a feed of JSON payloads, repartitioning by id if it has too few input splits to use every core.

        Payloads compress tenfold and cost far more to parse than to shuffle, so even a small file is expensive.
        """
        payloads = load(table)
        parallelism = self.spark.sparkContext.defaultParallelism
        is_small = (
            HadoopFileSystem(self.spark, self.folder).size(self._path(table))
            < parallelism * SPLIT_BYTES
        )
        return (
            payloads.repartition(parallelism, table.columns[0])
            if is_small
            else payloads
        )


def file_stream(
    spark: SparkSession,
    table: tables.Table,
    pattern: str,
    file_format: str,
    batch_bytes: int,
) -> DataFrame:
    """Read the files matching `pattern` as a stream with the table's schema."""
    reader = spark.readStream.format(file_format).schema(table.schema)
    # By default Spark ignores files over a week older than the newest, which would skip backfilled files.
    return reader.options(
        mode="FAILFAST", maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    ).load(pattern)
