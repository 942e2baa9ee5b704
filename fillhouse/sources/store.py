"""Transactional table store built on Parquet directories and a log of small commit files.

Spark writes every change to a new directory. Publishing the next numbered commit file then makes all of a
transaction's directories visible atomically, which keeps fills consistent with their checkpoint. A job that
stops before committing leaves only unreferenced directories. Files are never modified or deleted.

A directory of plain `<table>.parquet` datasets is a valid store with no commits, and can be used as is.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass
from threading import Lock
from typing import Any, Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, broadcast, col, count, expr, lit

from fillhouse.functions.ids import packed
from fillhouse.operators.joins import MAX_BROADCAST_KEYS, split_by_bloom_filter
from fillhouse.sources.files import HadoopFileSystem, base_name, parent
from fillhouse.sources.scratch import scratch_folder
from fillhouse.sources.tables import PARTITION_COLUMN, STORE_TABLES, Table

# Target file size for compaction. Files of at least half this size are skipped.
COMPACT_FILE_BYTES = 128 * 2**20

# Spark writes a schema-only file for an empty DataFrame; it is well below this size.
_EMPTY_FOLDER_BYTES = 8_192

# A row's physical position: its file, its 64-row chunk in that file, and its bit in the chunk's bitmap.
_ROW_POSITION_EXPRS = (
    "_metadata.file_path as _file",
    "_metadata.row_index div 64 as _run",
    "shiftleft(1L, int(_metadata.row_index % 64)) as _bit",
)


class ConcurrentCommit(RuntimeError):
    """A concurrent job modified the same table or property first. Nothing was committed; retry the job."""


class Store:
    """The tables under `root`, as of the latest commit seen on open, refresh or commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.root
        self.version = 0
        self._state: dict[str, dict] = {"tables": {}, "properties": {}}
        self._committing = Lock()
        self.refresh()

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> Self:
        """Open the store at `root`, creating any missing core tables as empty tables."""
        store = cls(spark, root)
        store.publish(
            store,
            {table.name: [] for table in STORE_TABLES if not store.has(table)},
            {},
        )
        return store

    def fork(self, root: str) -> Self:
        """Create a shallow clone at `root` that references this store's data files without copying them."""
        fork = type(self)(self.spark, root)
        if fork.files.children(fork.root):
            raise FileExistsError(f"{root} is not empty.")
        table_names = {
            *self._state["tables"],
            *(table.name for table in STORE_TABLES if self.has(table)),
        }
        fork.publish(
            fork,
            {name: self._paths(name) for name in table_names},
            self._state["properties"],
        )
        return fork

    def refresh(self) -> None:
        """Load the latest commit, using exponential search to avoid listing a long commit log."""
        latest, step = self.version, 1
        while step:
            if self.files.exists(self._commit_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        if latest > self.version:
            self.version, self._state = latest, json.loads(
                self.files.read_text(self._commit_file(latest))
            )

    def has(self, table: Table) -> bool:
        return table.name in self._state["tables"] or self.files.exists(
            self.paths(table)[0]
        )

    def paths(self, table: Table) -> list[str]:
        """Return the directories and files that make up `table`."""
        return self._paths(table.name)

    def read(self, table: Table) -> DataFrame:
        return table.read(self.spark, self.paths(table))

    def paths_since(self, table: Table, snapshot: Table) -> tuple[list[str], list[str]]:
        """Return the (removed, added) paths of `table` since `snapshot`. Without a snapshot, all count as added."""
        current = set(self.paths(table))
        previous = (
            set(self.files.expand(self.paths(snapshot), around=current))
            if self.has(snapshot)
            else set()
        )
        return sorted(previous - current), sorted(current - previous)

    def get_property(self, name: str, default: Any = None) -> Any:
        """Return a small metadata value that a job committed along with its data."""
        return self._state["properties"].get(name, default)

    def unused_paths(self) -> list[str]:
        """Return the superseded or uncommitted data directories that this version does not reference."""
        referenced = set()
        for name in self._state["tables"]:
            for path in self._paths(name):
                referenced |= {path, parent(path), parent(parent(path))}
        table_dirs = self.files.children(f"{self.root}/data")
        return [
            path
            for table_dir in table_dirs
            for path in self.files.children(table_dir)
            if path not in referenced
        ]

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Yield a transaction and commit it on exit, unless the block raises."""
        transaction = Transaction(self)
        yield transaction
        transaction.commit()

    def publish(
        self, base: Self, tables: dict[str, list[str]], properties: dict[str, Any]
    ) -> None:
        """Commit table paths and properties that were computed against the `base` snapshot.

        Uses optimistic concurrency: later commits conflict only if they changed the same tables or properties.
        """
        relative_paths = {
            name: [p.removeprefix(f"{self.root}/") for p in paths]
            for name, paths in tables.items()
        }
        base_state = base._state
        changes = {
            kind: {
                name: value
                for name, value in values.items()
                if value != base_state[kind].get(name)
            }
            for kind, values in (("tables", relative_paths), ("properties", properties))
        }
        changed_keys = [(kind, name) for kind in changes for name in changes[kind]]
        with self._committing:
            while changed_keys:
                self.refresh()
                if conflicts := [
                    n
                    for kind, n in changed_keys
                    if self._state[kind].get(n) != base_state[kind].get(n)
                ]:
                    raise ConcurrentCommit(
                        f"{', '.join(conflicts)} changed in {self.root} during the job."
                    )
                new_state = {
                    kind: self._state[kind] | changes[kind] for kind in changes
                }
                commit_json = json.dumps({"id": uuid4().hex, **new_state}, indent=1)
                if self.files.publish_text(
                    self._commit_file(self.version + 1), commit_json
                ):
                    self.version, self._state = self.version + 1, new_state
                    return

    def _paths(self, name: str) -> list[str]:
        paths = self._state["tables"].get(name, [f"{name}.parquet"])
        return [path if ":/" in path else f"{self.root}/{path}" for path in paths]

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}/commit.json"


@dataclass(frozen=True)
class UpsertResult:
    """The rows written by an upsert and the number of existing rows they replaced."""

    rows: DataFrame
    replaced: int

    def count_new(self) -> int:
        return self.rows.count() - self.replaced


class Transaction:
    """A set of writes committed atomically. Different tables may be written from different threads."""

    def __init__(self, store: Store):
        self.properties: dict[str, Any] = {}
        self._store, self._base = store, copy(store)
        self._spark = store.spark
        self._files = store.files
        self._tables: dict[str, list[str]] = {}

    def read(self, table: Table) -> DataFrame:
        """Read `table` as of the transaction's start, including its own writes. A missing table reads as empty."""
        return table.read(self._spark, self._paths(table))

    def append(
        self, table: Table, df: DataFrame, is_clustered: bool = False
    ) -> DataFrame:
        """Append `df` and return the written rows. `is_clustered` skips the shuffle for already clustered input."""
        written_paths = self._write(table, df, is_clustered)
        self._swap(table, [], written_paths)
        return table.read(self._spark, written_paths)

    def replace(
        self, table: Table, df: DataFrame, is_clustered: bool = False
    ) -> DataFrame:
        """Overwrite the table with `df` and return the written rows. See `append` for `is_clustered`."""
        self._tables[table.name] = self._write(table, df, is_clustered)
        return self.read(table)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        also_delete: DataFrame | None = None,
        within: Column | None = None,
    ) -> UpsertResult:
        """Upsert `df`, which must have one row per key. See `delete` for `within`."""
        written_paths = self._write(table, df)
        written_df = table.read(self._spark, written_paths)
        keys_df = written_df.select(*table.key)
        if also_delete is not None:
            keys_df = keys_df.union(also_delete.select(*table.key))
        replaced_count = (
            self.delete(table, keys_df, within)
            if written_paths or also_delete is not None
            else 0
        )
        self._swap(table, [], written_paths)
        return UpsertResult(written_df, replaced_count)

    def delete(
        self, table: Table, keys_df: DataFrame, within: Column | None = None
    ) -> int:
        """Delete the rows matching `keys_df` and return their count. Only files with a match are rewritten.

        Deleted rows are tracked in row-position bitmaps, so the remaining rows are neither shuffled nor sorted.
        `within` is a predicate used for file skipping; every row to delete must satisfy it.
        """
        if not self._paths(table):
            return 0
        key_cols = list(table.key)
        target_df = self.read(table).filter(lit(True) if within is None else within)
        positions_df = target_df.select(*key_cols, *map(expr, _ROW_POSITION_EXPRS))
        # Equal keys produce the same hash only if they have the same type.
        keys_df = keys_df.select(
            [col(name).try_cast(table.fields[name]).alias(name) for name in key_cols]
        )
        if len(positions_df.inputFiles()) > 1:
            positions_df, _ = split_by_bloom_filter(
                positions_df, keys_df, keys_df.count()
            )
        # Force a sort-merge join: Spark underestimates the size of long IDs and would otherwise broadcast them.
        matched_df = packed(positions_df).join(
            packed(keys_df).hint("merge"), key_cols, "left_semi"
        )
        bitmaps_df = (
            matched_df.groupBy("_file", "_run")
            .agg(bit_or("_bit").alias("_marks"))
            .persist()
        )
        try:
            agg_exprs = count("*").alias("runs"), F.sum(bit_count("_marks")).alias(
                "rows"
            )
            file_stats = (
                bitmaps_df.groupBy(col("_file").alias("file")).agg(*agg_exprs).collect()
            )
            for files in _batch_files(file_stats):
                self._drop_marked(
                    table,
                    list(map(unquote, files)),
                    bitmaps_df.filter(col("_file").isin(files)),
                )
        finally:
            bitmaps_df.unpersist()
        return sum(stats.rows for stats in file_stats)

    def compact(self, table: Table) -> None:
        """Compact the table's small files up to the target size, if that reduces the file count."""
        candidates_by_partition = defaultdict(list)
        for path in self._paths(table):
            files = self._files.children(path)
            size = self._files.size(path)
            if 2 * size < len(files) * COMPACT_FILE_BYTES:
                candidates_by_partition[
                    base_name(parent(files[0])) if table.folder_by else None
                ].append((path, len(files), size))
        for candidates in candidates_by_partition.values():
            paths, file_counts, sizes = zip(*candidates)
            if (num_files := 1 + sum(sizes) // COMPACT_FILE_BYTES) < sum(file_counts):
                df = table.read(self._spark, paths)
                sort_cols = (
                    [expr(table.cluster_by), *table.sort_by, *table.key]
                    if table.cluster_by
                    else []
                )
                compacted_df = (
                    df.repartitionByRange(num_files, *sort_cols)
                    if sort_cols
                    else df.repartition(num_files)
                )
                self._swap(
                    table, paths, self._write(table, compacted_df, is_clustered=True)
                )

    def snapshot(self, table: Table, alias: Table) -> None:
        """Save a zero-copy snapshot of the current contents of `table` as `alias`."""
        self._tables[alias.name] = self._paths(table)

    def commit(self) -> None:
        self._store.publish(self._base, self._tables, self.properties)

    def _paths(self, table: Table) -> list[str]:
        if table.name in self._tables:
            return self._tables[table.name]
        return self._base.paths(table) if self._base.has(table) else []

    def _swap(
        self, table: Table, old_paths: Sequence[str], new_paths: list[str]
    ) -> None:
        """Replace `old_paths` with `new_paths`, expanding a partially removed directory into its remaining files."""
        current_paths = self._files.expand(self._paths(table), around=old_paths)
        removed_paths = set(old_paths)
        self._tables[table.name] = [
            path for path in current_paths if path not in removed_paths
        ] + new_paths

    def _drop_marked(
        self, table: Table, files: list[str], bitmaps_df: DataFrame
    ) -> None:
        """Rewrite files from one partition without the rows marked for deletion, preserving row order."""
        df = table.read(self._spark, files).selectExpr("*", *_ROW_POSITION_EXPRS)
        retained_df = df.join(broadcast(bitmaps_df), ["_file", "_run"], "left").filter(
            "coalesce(_marks & _bit, 0) = 0"
        )
        written_paths = self._write(
            Table(table.name, table.fields),
            retained_df,
            sub_folder=_partition_folder(files[0]),
        )
        self._swap(table, files, written_paths)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        is_clustered: bool = False,
        sub_folder: str = "",
    ) -> list[str]:
        """Write `df` to a new directory and return the paths to commit, or an empty list if it has no rows."""
        output_dir = f"{self._base.root}/data/{table.name}/{self._base.version:010d}-{uuid4().hex[:12]}{sub_folder}"
        table.write(df, output_dir, is_clustered)
        if table.folder_by:
            return self._files.children(output_dir)
        may_be_empty = self._files.size(output_dir) < _EMPTY_FOLDER_BYTES
        return (
            []
            if may_be_empty and table.read(self._spark, [output_dir]).isEmpty()
            else [output_dir]
        )


def _partition_folder(file_path: str) -> str:
    """Return a file's partition directory with a leading slash, or an empty string if unpartitioned."""
    dir_name = base_name(parent(file_path))
    return f"/{dir_name}" if dir_name.startswith(f"{PARTITION_COLUMN}=") else ""


def _batch_files(file_stats: list[Row]) -> Iterator[list[str]]:
    """Yield per-partition batches of files whose combined deletion bitmaps are small enough to broadcast."""
    stats_by_partition = defaultdict(list)
    for stats in sorted(file_stats):
        stats_by_partition[_partition_folder(stats.file)].append(stats)
    for partition_stats in stats_by_partition.values():
        batch, bitmap_count = [], 0
        for stats in partition_stats:
            if batch and bitmap_count + stats.runs > MAX_BROADCAST_KEYS:
                yield batch
                batch, bitmap_count = [], 0
            batch.append(stats.file)
            bitmap_count += stats.runs
        yield batch


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from the store in `folder`, all as of the same commit."""
    store = Store(spark, folder)
    return [store.read(table) for table in tables]


def working_copy(spark: SparkSession, folder: str) -> Store:
    """Create a temporary fork of the store in `folder`, for dry runs that leave the original unchanged."""
    return Store(spark, folder).fork(scratch_folder(spark, "store"))


def empty_store(spark: SparkSession) -> Store:
    """Create a temporary store whose four core tables are empty."""
    return Store.create(spark, scratch_folder(spark, "store"))
