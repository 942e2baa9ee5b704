"""Export the store as plain Parquet datasets that any tool can read, and restore a new store from them."""

import logging
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, spark_partition_id, when, xxhash64

from fillhouse.session import run_concurrently
from fillhouse.sources.files import HadoopFileSystem, TemporaryFolder, base_name
from fillhouse.sources.store import Store
from fillhouse.sources.tables import (
    CHECKPOINTS,
    FILLS,
    MARKETS,
    STORE_TABLES,
    TOKENS,
    TRADES,
    Table,
)
from fillhouse.trades import live_trades

log = logging.getLogger(__name__)

_STORED_TABLES = (MARKETS, TOKENS, FILLS)
_TRADES = replace(TRADES, name="trades")

# Marks a directory as an export and archives the datasets replaced by later exports. Parquet readers skip it.
_PREVIOUS_EXPORT = "_earlier"

# Maximum fraction of a clustered table's rows allowed in small fragments, meaning (cluster, partition) groups
# that hold at most a third of both their cluster and their partition.
_MAX_UNCLUSTERED_FRACTION = 0.25


@dataclass(frozen=True)
class Dataset:
    name: str
    path: str
    size_bytes: int


def export_store(store: Store, output_dir: str) -> list[Dataset]:
    """Write markets, tokens, order_fills and trades as ZSTD Parquet to `output_dir/<name>.parquet`.

    Creates `output_dir` if needed. All four datasets are fully staged before they replace a previous export, so a
    failed job leaves that export intact. Replaced datasets are archived in `output_dir/_earlier` for manual cleanup.
    Datasets that were not written by an export are never overwritten.
    """
    fs = HadoopFileSystem(store.spark, output_dir)
    tables = (*_STORED_TABLES, _TRADES)
    archive_dir = f"{fs.root}/{_PREVIOUS_EXPORT}"
    existing_tables = [table for table in tables if fs.exists(_path(fs.root, table))]
    if fs.root == store.root or (existing_tables and not fs.exists(archive_dir)):
        raise ValueError(
            f"{output_dir} is a store or holds datasets that are no export; choose another folder."
        )

    staging = TemporaryFolder(store.spark, archive_dir, "draft")
    table_dfs = {table: store.read(table) for table in _STORED_TABLES} | {
        _TRADES: live_trades(store)
    }
    writes = (
        partial(Table(t.name, t.fields).write, df, _path(staging.root, t))
        for t, df in table_dfs.items()
    )
    run_concurrently(store.spark, *writes)
    versions = [
        int(name)
        for name in map(base_name, fs.children(archive_dir))
        if name.isdecimal()
    ]
    for table in existing_tables:
        fs.move(
            _path(fs.root, table),
            _path(f"{archive_dir}/{max(versions, default=0) + 1:06d}", table),
        )
    for table in tables:
        fs.move(_path(staging.root, table), _path(fs.root, table))
    staging.remove()
    datasets = describe_export(store.spark, output_dir)
    log.info("exported %s", datasets)
    return datasets


def describe_export(spark: SparkSession, export_dir: str) -> list[Dataset]:
    """Return the name, path and size of the four datasets in `export_dir`, even if it was copied from elsewhere."""
    fs = HadoopFileSystem(spark, export_dir)
    paths = {table.name: _path(fs.root, table) for table in (*_STORED_TABLES, _TRADES)}
    if missing := [name for name, path in paths.items() if not fs.exists(path)]:
        raise FileNotFoundError(
            f"The export in {export_dir} lacks {', '.join(missing)}."
        )
    return [Dataset(name, path, fs.size(path)) for name, path in paths.items()]


def profile_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return row, column and null counts for each exported dataset, as a downstream consumer would read it."""

    def profile_dataset(dataset: Dataset) -> DataFrame:
        df = spark.read.parquet(dataset.path)
        non_null_count_sql = " + ".join(f"count(`{name}`)" for name in df.columns)
        return df.selectExpr(
            f"'{dataset.name}' as dataset",
            "count(*) as row_count",
            f"{len(df.columns)} as column_count",
            f"count(*) * {len(df.columns)} - ({non_null_count_sql}) as null_cells",
        )

    return reduce(
        DataFrame.union, map(profile_dataset, describe_export(spark, export_dir))
    )


def restore_store(spark: SparkSession, export: str, root: str) -> Store:
    """Create a store at `root` with its own copy of an export's markets, tokens and fills, and no checkpoints.

    An export with a missing table, schema mismatch or duplicate key is rejected before anything is written.
    """
    store = Store(spark, root)
    if any(store.has(table) and store.paths(table) for table in STORE_TABLES):
        raise ValueError(f"{root} already holds a store.")
    validated_dfs = run_concurrently(
        spark,
        *(
            partial(_read_validated_dataset, spark, export, table)
            for table in _STORED_TABLES
        ),
    )
    table_dfs = {
        **dict(zip(_STORED_TABLES, validated_dfs)),
        CHECKPOINTS: CHECKPOINTS.read(spark, []),
    }
    with store.transaction() as transaction:

        def load_table(table: Table, df: DataFrame) -> None:
            transaction.replace(table, df, is_clustered=_is_clustered(table, df))

        run_concurrently(
            spark, *(partial(load_table, table, df) for table, df in table_dfs.items())
        )
    return store


def _read_validated_dataset(
    spark: SparkSession, export: str, table: Table
) -> DataFrame:
    if not HadoopFileSystem(spark, export).exists(_path(export, table)):
        raise FileNotFoundError(f"The export in {export} lacks {table.name}.")
    df = spark.read.option("mergeSchema", "true").parquet(_path(export, table))
    if mismatched_fields := set(df.dtypes) ^ set(table.fields.items()):
        raise ValueError(
            f"{table.name} in {export} has wrong columns: {', '.join(sorted(dict(mismatched_fields)))}."
        )
    # Unique hashes imply unique keys, so the full keys are shuffled only if a duplicate hash is found.
    key_hashes = df.select(xxhash64(*table.key).alias("hash"))
    if _find_first_duplicate(key_hashes) and (
        duplicate := _find_first_duplicate(df.select(*table.key))
    ):
        raise ValueError(
            f"{table.name} in {export} has a repeated key: {duplicate[:-1]}."
        )
    return df


def _is_clustered(table: Table, df: DataFrame) -> bool:
    """Check whether the partitions of `df` already roughly follow the table's clustering, as in a store's export.

    Fragments are weighted by row count: late writes create many tiny fragments, which do not justify a full shuffle.
    """
    if not table.cluster_by:
        return False
    layout_df = df.select(
        expr(table.cluster_by).alias("cluster"), spark_partition_id().alias("task")
    )
    min_total = least(
        *(F.sum("count").over(Window.partitionBy(name)) for name in layout_df.columns)
    )
    fragments = (
        layout_df.groupBy(layout_df.columns).count().withColumn("whole", min_total)
    )
    size = col("count")
    unclustered_count, total_count = fragments.agg(
        F.sum(when(3 * size <= col("whole"), size)), F.sum(size)
    ).first()
    return (
        not unclustered_count
        or unclustered_count <= _MAX_UNCLUSTERED_FRACTION * total_count
    )


def _find_first_duplicate(df: DataFrame) -> Row | None:
    return df.groupBy(df.columns).count().filter(col("count") > 1).first()


def _path(directory: str, table: Table) -> str:
    return f"{directory}/{table.name}.parquet"
