"""Incremental streaming of changes to the store's fills between commits.

Each consumer keeps a snapshot of the `order_fills` file list from its last run, and streams the files committed
since. Its output tables and new snapshot are committed atomically, so an interrupted run is safe to retry and
uncommitted directories are never read.

If a compaction or correction has also replaced files, the old and new files are diffed first. Only fills that
differ are reported, as inserts or deletes.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fillhouse.sources.feeds import BATCH_BYTES, file_stream
from fillhouse.sources.files import TemporaryFolder
from fillhouse.sources.scratch import shared_folder
from fillhouse.sources.store import Store, Transaction
from fillhouse.sources.tables import FILLS, PARQUET_OPTIONS
from fillhouse.streaming.live import run_until_caught_up


@dataclass(frozen=True)
class FillChanges:
    """A change set: `arrived` holds rows derived from inserted fills, and `withdrawn` holds deleted fills, if any.

    An updated fill appears as a delete of its old values and an insert of its new ones.
    """

    transaction: Transaction
    derive: Callable[[DataFrame], DataFrame]
    arrived: DataFrame
    withdrawn: DataFrame | None


@contextmanager
def follow_fills(
    store: Store,
    name: str,
    derive: Callable[[DataFrame], DataFrame],
    batch_bytes: int = BATCH_BYTES,
) -> Iterator[FillChanges]:
    """Stream fills not yet processed by consumer `name` through `derive`, and commit the block's writes on exit."""
    store.refresh()
    spark = store.spark
    snapshot = replace(FILLS, name=f"{name}.{FILLS.name}")
    temp_dir = TemporaryFolder(spark, shared_folder(spark), "stream")
    try:
        with store.transaction() as transaction:
            removed, added = store.paths_since(FILLS, snapshot)
            if removed:
                removed, added = _write_fill_diffs(spark, removed, added, temp_dir)
            derived_df = derive(
                _fill_stream(spark, added, batch_bytes)
                if added
                else FILLS.read(spark, [])
            )
            if added:
                run_until_caught_up(derived_df.writeStream, temp_dir.root)
                derived_df = spark.read.schema(derived_df.schema).parquet(
                    f"{temp_dir.root}/rows"
                )
            yield FillChanges(
                transaction,
                derive,
                derived_df,
                FILLS.read(spark, removed) if removed else None,
            )
            transaction.snapshot(FILLS, snapshot)
    finally:
        temp_dir.remove()


def _write_fill_diffs(
    spark: SparkSession, old: list[str], new: list[str], temp_dir: TemporaryFolder
) -> list[list[str]]:
    """Diff the `old` and `new` paths, write the deleted and inserted fills, and return the paths of each."""
    old_df, new_df = (
        FILLS.read(spark, paths).withColumn("sign", lit(sign))
        for paths, sign in ((old, -1), (new, 1))
    )
    net_df = (
        old_df.union(new_df)
        .groupBy(FILLS.columns)
        .agg(F.sum("sign").alias("net"))
        .filter("net != 0")
    )
    diff_df = net_df.withColumn("is_new", col("net") > 0).drop("net")
    diff_df.write.partitionBy("is_new").options(**PARQUET_OPTIONS).parquet(
        f"{temp_dir.root}/differences"
    )
    partition_dirs = (
        f"{temp_dir.root}/differences/is_new={is_new}" for is_new in ("false", "true")
    )
    return [[path] if temp_dir.exists(path) else [] for path in partition_dirs]


def _fill_stream(spark: SparkSession, paths: list[str], batch_bytes: int) -> DataFrame:
    """Stream fills from exactly these paths, using one glob pattern per file system."""
    paths_by_fs = defaultdict(list)
    for path in paths:
        fs_uri, relative_path = re.fullmatch(
            r"(?s)([^:]+:(?://[^/]*)?)/(.*)", path
        ).groups()
        paths_by_fs[fs_uri].append(re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", relative_path))
    # Check that every path exists: unlike a glob, a direct read fails on a missing path.
    FILLS.read(spark, paths)
    patterns = (
        f"{fs_uri}/{{{','.join(escaped_paths)}}}"
        for fs_uri, escaped_paths in paths_by_fs.items()
    )
    return reduce(
        DataFrame.union,
        (
            file_stream(spark, FILLS, pattern, "parquet", batch_bytes)
            for pattern in patterns
        ),
    )
