"""Intermediate tables, written to the cluster's shared storage so that they survive executor loss."""

import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from fillhouse.session import is_local
from fillhouse.sources.files import TemporaryFolder
from fillhouse.sources.tables import PARQUET_OPTIONS

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fillhouse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return TemporaryFolder(spark, shared_folder(spark), label).root


def materialize(df: DataFrame, folder_by: str | None = None) -> DataFrame:
    """Compute `df` once and truncate its lineage.

    Writing to Parquet enables column pruning downstream and gives Spark accurate size statistics
    when it chooses between a broadcast and a shuffle join. If `folder_by` is set, the output is
    partitioned by that column to allow partition pruning.
    """
    spark = df.sparkSession
    folder = TemporaryFolder(spark, shared_folder(spark), "step")
    df.write.options(**PARQUET_OPTIONS).parquet(
        folder.root, mode="append", partitionBy=folder_by
    )
    materialized_df = spark.read.schema(df.schema).parquet(folder.root)
    _folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must no longer be in use. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _folders.pop(df, None):
            folder.remove()


def advance_state(state: DataFrame, next_state: DataFrame) -> DataFrame:
    """Materialise the next state of a loop and release the previous one."""
    next_state = materialize(next_state)
    release(state)
    return next_state
