"""Join strategies that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    first,
    greatest,
    inline_outer,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fillhouse.session import shuffle_partitions
from fillhouse.sources.scratch import materialize

# About 50 MB of fill keys.
MAX_BROADCAST_KEYS = 500_000

# Maximum number of 64-bit words in a Bloom filter: about 100 MB as a broadcast table.
MAX_FILTER_WORDS = 2**21
# Above this key count, even the largest filter has too many false positives to justify an extra scan.
MAX_FILTER_KEYS = 16 * MAX_FILTER_WORDS
_KEYS_PER_WORD = 2
_BITS_PER_KEY = 5

TILE_ROWS = 2_048

# About 100 MB of trades while a task sorts them.
RANGE_ROWS = 150_000

# At or above this row count, broadcasting a key's lookup data is cheaper than shuffling its rows.
HOT_KEY_ROWS = 32
# About 50 MB of token contexts.
MAX_BUSY_KEYS = 200_000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split a hot key.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffles and
    nothing downstream relies on their partitioning. Aggregating by the join key, before or after, silently
    disables that optimisation. Adding the key's hash to the join keys forces dedicated shuffles. Spark
    can still broadcast a side that is small enough.
    """
    on = [on] if isinstance(on, str) else list(on)
    left, right = (
        side.withColumn("_key_hash", xxhash64(*on)) for side in (left, right)
    )
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def hot_key_join(rows: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Left join `rows` to `lookup`, shuffling only cold keys. `rows` should be cheap to scan, such as a table.

    Lookup data for a bounded number of the hottest keys is broadcast, so their rows need no shuffle.
    Those rows are sorted by key hash within each partition so that repeated lookup values compress well in Parquet.
    """
    # Equal keys have the same hash only if they have the same type.
    lookup, key_hash = lookup.withColumn(
        on, col(on).try_cast(rows.schema[on].dataType)
    ), xxhash64(on)
    counts = (
        rows.groupBy(key_hash.alias("_busy"))
        .count()
        .filter(col("count") >= HOT_KEY_ROWS)
    )
    hot_keys = broadcast(
        materialize(counts.orderBy(desc("count")).limit(MAX_BUSY_KEYS).select("_busy"))
    )
    (hot_rows, cold_rows), (hot_lookup, cold_lookup) = (
        [
            side.join(hot_keys, key_hash == col("_busy"), how)
            for how in ("left_semi", "left_anti")
        ]
        for side in (rows, lookup)
    )
    hot_joined = hot_rows.join(broadcast(hot_lookup), on, "left").sortWithinPartitions(
        key_hash
    )
    return hot_joined.unionByName(skew_join(cold_rows, cold_lookup, on, "left"))


def clustered_join(
    rows: DataFrame, lookup: DataFrame, on: str, cluster: Column
) -> DataFrame:
    """Left join `rows` to `lookup` and range-partition by the numeric `cluster`, shuffling `rows` only once.

    Instead of shuffling rows by join key and again by cluster, lookup data is replicated to every cluster that
    contains its key and attached to the rows with a window function. Keys that are skewed within a cluster are salted.
    """
    rows = rows.withColumn("_cluster", coalesce(cluster, lit(0)))
    group_cols = ["_cluster", on]
    counts = materialize(rows.groupBy(group_cols).count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    groups = counts.select(*group_cols, ceil(col("count") / RANGE_ROWS).alias("_parts"))
    salted = rows.join(
        broadcast(groups.filter("_parts > 1")), group_cols, "left"
    ).withColumn(
        "_part",
        when(isnull("_parts"), 0).otherwise(pmod(xxhash64(*rows.columns), "_parts")),
    )
    by_key = lookup.groupBy(on).agg(
        collect_list(struct(*lookup.drop(on).columns)).alias("_details")
    )
    replicated = groups.join(by_key.hint("merge"), on).withColumn(
        "_part", explode(expr("sequence(0, _parts - 1)"))
    )

    partitions = max(
        total // RANGE_ROWS,
        min(total // TILE_ROWS, rows.sparkSession.sparkContext.defaultParallelism),
        1,
    )
    window = (
        Window.partitionBy(*group_cols, "_part")
        .orderBy(isnull("_details"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted.unionByName(replicated, allowMissingColumns=True)
        .drop("_parts")
        .repartitionByRange(partitions, *group_cols, "_part")
        .withColumn("_found", first("_details").over(window))
        .filter("_details is null")
        .select(*rows.drop("_cluster").columns, inline_outer("_found"))
    )


def bloom_prefilter(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Filter `rows` to those whose key is in `keys`, allowing false positives, without shuffling `rows`.

    `keys` holds the key columns, should be cheap to scan, and has at most `key_count` rows. Small key sets are
    broadcast directly. Larger ones are broadcast as a Bloom filter of bounded size, with a false positive rate
    of 0.1% for up to four million keys and 10% for thirty million.
    """
    if key_count <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(keys), keys.columns, "left_semi")
    return split_by_bloom_filter(rows, keys, key_count)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches using a Bloom filter of `keys`."""
    key_cols = keys.columns
    word_index = pmod(
        F.hash(*key_cols), lit(min(key_count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS))
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )
    keys, hashed = (
        side.withColumns({"_word": word_index, "_hash": xxhash64(*key_cols)})
        for side in (keys, rows)
    )
    words = keys.groupBy("_word").agg(bit_or(mask).alias("_set"))
    probed = hashed.join(broadcast(words), "_word", "left")
    is_hit = col("_set").bitwiseAND(mask) == mask
    return tuple(
        probed.filter(cond).drop("_word", "_hash", "_set")
        for cond in (is_hit, isnull("_set") | ~is_hit)
    )


def exclude_existing_keys(
    batch: DataFrame, stored: DataFrame, batch_keys: DataFrame, batch_size: int
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `stored`, which is scanned once and never fully shuffled.

    `batch_keys` and `batch_size` correspond to `keys` and `key_count` in `bloom_prefilter`. Keys are compared exactly.
    """
    existing = bloom_prefilter(
        stored.select(batch_keys.columns), batch_keys, batch_size
    )
    return batch.join(
        broadcast(existing) if batch_size <= MAX_BROADCAST_KEYS else existing,
        existing.columns,
        "left_anti",
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many equi-join of distinct rows, salting both sides to spread hot keys across tasks.

    AQE detects skew from a join's input size, not its output, so it misses a key whose few thousand rows
    per side produce millions of matches. Each side of a key is hashed into bands of about `tile_rows` rows,
    and every pair of left and right bands becomes a separate join key. The number of bands per key is
    estimated from a sample of both inputs, which affects only load balancing and never the result.
    """
    fraction = min(1.0, 32 / tile_rows)
    tagged_keys = left.select(*on, lit("left").alias("side")).union(
        right.select(*on, lit("right"))
    )
    band_counts = (
        tagged_keys.sample(fraction, seed=0)
        .groupBy(*on)
        .agg(
            ceil(count_if(col("side") == "left") / fraction / tile_rows).alias(
                "_left_bands"
            ),
            ceil(count_if(col("side") == "right") / fraction / tile_rows).alias(
                "_right_bands"
            ),
        )
    )
    hot_keys = materialize(band_counts.filter("_left_bands > 1 or _right_bands > 1"))
    tile_key = [*on, "_left_band", "_right_band"]

    def add_salt(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        this_bands, other_bands = (
            greatest(f"_{side}_bands", lit(1)) for side in (this_side, other_side)
        )
        # A fixed partition count stops Spark from coalescing small inputs back into a few tasks.
        return (
            skew_join(rows, hot_keys, on, "left")
            .withColumn(f"_{this_side}_band", pmod(xxhash64(*rows.columns), this_bands))
            .withColumn(
                f"_{other_side}_band", explode(sequence(lit(0), other_bands - 1))
            )
            .drop("_left_bands", "_right_bands")
            .repartition(shuffle_partitions(rows.sparkSession), *tile_key)
        )

    return (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left"), tile_key)
        .drop(*tile_key[-2:])
    )
