"""Exact Jaccard similarity join over set membership rows, using prefix filtering (Xiao et al., WWW 2008)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr

from fillhouse.operators.history import SlicedWindow, running_count
from fillhouse.operators.joins import skew_join, tiled_join
from fillhouse.sources.scratch import materialize

_BITMAP = [f"bits{word}" for word in range(4)]

# Number of a pair's shared elements in the prefix. Each one beyond the bucket count guarantees a signature match.
_PREFIX_LENGTH_SQL = "(buckets + 1 + buckets div 4)"


def similar_sets(members: DataFrame, threshold: float, min_size: int = 1) -> DataFrame:
    """Return all pairs `set_a` < `set_b` with `jaccard` >= `threshold`, and their `shared` element count.

    `members` has `set_id` and `element` columns. When each set is sorted by ascending element frequency, similar
    sets must have overlapping prefixes. If they share more prefix elements than there are hash buckets, two must
    fall into the same bucket. A candidate pair therefore requires two rare elements in common, which seldom
    happens by chance even with few distinct elements. An element present in nearly every set generates almost no
    candidates, but still counts during verification. No set is ever collected into a single row.
    """
    numer, denom = Fraction(str(threshold)).as_integer_ratio()

    def min_overlap(total_size: str) -> str:
        """Return SQL for the overlap required of two sets whose sizes sum to `total_size`."""
        return f"((({total_size}) * {numer} + {numer + denom - 1}) div {numer + denom})"

    def min_overlap_as_larger(size: str) -> str:
        """Return SQL for the minimum overlap required with any set of equal or smaller size."""
        return min_overlap(
            f"{size} + greatest({min_size}, (({size}) * {numer} + {denom - 1}) div {denom})"
        )

    def level(size: str) -> str:
        """Return SQL for the larger set's bucket level: a power of two buckets up to half the overlap, 0 at level 0."""
        return f"(length(bin({min_overlap_as_larger(size)})) - 1)"

    members = materialize(members.select("set_id", "element").distinct())
    ranked = _ordered_members(members, min_size).filter("popularity > 1")
    probe_levels = (
        f"explode(sequence({level('size')}, {level(f'size * {denom} div {numer}')}))"
    )
    small_sigs = _build_signatures(
        ranked,
        probe_levels,
        f"greatest({min_overlap('2 * size')}, 2 * buckets)",
        "small",
    )
    large_sigs = _build_signatures(
        ranked, level("size"), min_overlap_as_larger("size"), "large"
    )

    # The Hamming distance between two XOR bitmaps is a lower bound on the size of the sets' symmetric difference.
    hamming_distance = " + ".join(
        f"bit_count(small_{word} ^ large_{word})" for word in _BITMAP
    )
    candidates = (
        tiled_join(small_sigs, large_sigs, ["buckets", "signature"])
        .selectExpr(
            "*",
            "small_size + large_size as total_size",
            f"{min_overlap('total_size')} as needed",
        )
        .filter(f"least(small_rest, large_rest) > needed - {_PREFIX_LENGTH_SQL}")
        .filter(f"total_size - ({hamming_distance}) >= 2 * needed")
        .filter(
            "small_size < large_size or small_size = large_size and small_set_id < large_set_id"
        )
        .groupBy("small_set_id", "large_set_id", "total_size", "needed", "buckets")
        .count()
        .filter(f"count >= {_PREFIX_LENGTH_SQL} - buckets")
    )
    candidate_elements = skew_join(
        candidates, members.withColumnRenamed("set_id", "small_set_id"), "small_set_id"
    )
    return (
        skew_join(
            candidate_elements,
            members.withColumnRenamed("set_id", "large_set_id"),
            ["large_set_id", "element"],
        )
        .groupBy("small_set_id", "large_set_id", "total_size", "needed")
        .agg(count("*").alias("shared"))
        .filter("shared >= needed")
        .selectExpr(
            "least(small_set_id, large_set_id) as set_a",
            "greatest(small_set_id, large_set_id) as set_b",
            "shared",
            "shared / (total_size - shared) as jaccard",
        )
    )


def _build_signatures(
    ranked: DataFrame, level_sql: str, overlap_sql: str, side: str
) -> DataFrame:
    """Build a signature for each pair of a set's prefix elements in the same bucket, or for each one at level 0.

    A bucket holds only a few elements regardless of set size, since larger sets have more buckets.
    """
    set_cols = ["set_id", "size", *_BITMAP]
    return (
        ranked.withColumn("level", expr(level_sql))
        .withColumn("buckets", expr("shiftleft(1L, level) div 2"))
        .filter(f"rest > {overlap_sql} - {_PREFIX_LENGTH_SQL}")
        .groupBy(
            *set_cols,
            "buckets",
            expr("pmod(xxhash64(element), if(buckets > 0, buckets, size))"),
        )
        .agg(
            expr("collect_list(struct(rest, xxhash64(element) as name))").alias(
                "bucket"
            )
        )
        .withColumn("first", explode("bucket"))
        .withColumn("second", explode("bucket"))
        .filter("if(buckets > 0, first.rest > second.rest, first.rest = second.rest)")
        .selectExpr(
            "buckets",
            "xxhash64(first.name, second.name) as signature",
            f"second.rest as {side}_rest",
            *(f"{name} as {side}_{name}" for name in set_cols),
        )
    )


def _ordered_members(members: DataFrame, min_size: int) -> DataFrame:
    """Add each member's set size, set bitmap, element frequency (`popularity`) and inclusive suffix length (`rest`)."""
    bit = f"pmod(hash(element), {64 * len(_BITMAP)})"
    bitmap = (
        expr(
            f"bit_xor(if({bit} div 64 = {index}, shiftleft(1L, {bit} % 64), 0))"
        ).alias(word)
        for index, word in enumerate(_BITMAP)
    )
    set_stats = (
        members.groupBy("set_id")
        .agg(count("*").alias("size"), *bitmap)
        .filter(col("size") >= min_size)
    )
    element_counts = members.groupBy("element").agg(count("*").alias("popularity"))
    enriched = materialize(
        skew_join(skew_join(members, element_counts, "element"), set_stats, "set_id")
    )
    ranked = SlicedWindow(enriched, ["set_id"], ["popularity", "element"]).measure(
        rank=running_count()
    )
    return materialize(ranked.withColumn("rest", expr("size - rank + 1")))
