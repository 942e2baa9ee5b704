"""Read a corpus and filter its documents by key with minimal shuffling of their text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, struct, xxhash64

from fillhouse.operators.joins import MAX_FILTER_KEYS, split_by_bloom_filter, skew_join
from fillhouse.sources.files import HadoopFileSystem

# About 40 MB as a broadcast hash table.
MAX_BROADCAST_KEYS = 500_000

_REPARTITION_BYTES_RANGE = range(1 << 20, 64 << 20)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning small datasets that have too few files to use every core."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < cores
        and (size := HadoopFileSystem(spark, path).size(path))
        in _REPARTITION_BYTES_RANGE
    ):
        return df.repartition(min(cores, size // _REPARTITION_BYTES_RANGE.start))
    return df


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def document_key() -> Column:
    """Build a composite key of id and text hash. Only duplicate rows share a key, even if ids are null or reused."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def semi_join_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `document_key` is in the `key` column of the materialised `keys` DataFrame."""
    return _join_keys(documents, keys, "left_semi")


def anti_join_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `document_key` is not in the `key` column of the materialised `keys` DataFrame."""
    return _join_keys(documents, keys, "left_anti")


def _join_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Broadcast small key sets to avoid shuffling text. For larger sets, a Bloom filter avoids most of the shuffle."""
    keys, num_keys = keys.select("key"), keys.count()
    keyed = documents.select(document_key().alias("key"), struct("*").alias("document"))
    if num_keys <= MAX_BROADCAST_KEYS:
        return keyed.join(broadcast(keys), "key", how).select("document.*")
    candidates, unmatched = (
        split_by_bloom_filter(keyed, keys, num_keys)
        if num_keys <= MAX_FILTER_KEYS
        else (keyed, keyed.limit(0))
    )
    joined = skew_join(candidates, keys, "key", how)
    return (joined.unionByName(unmatched) if how == "left_anti" else joined).select(
        "document.*"
    )
