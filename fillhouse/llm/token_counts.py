"""Exact corpus token statistics, computed from a single histogram of document lengths in tokens.

A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths, so the histogram is small. Its suffix sums
give totals, quantiles and the effect of any context limit without tokenizing the corpus again.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    zeroifnull,
)

from fillhouse.llm.batches import Columns, map_blocks, sanitize_text
from fillhouse.llm.tokenizer import TOKEN_ID, TextEncoder
from fillhouse.sources.scratch import materialize

_LENGTHS_PER_BUCKET = 4096


def length_histogram(documents: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Count documents (`n_docs`) by the number of tokens (`n_tokens`) in their full `text`.

    Null and empty texts have length 0, duplicate rows are counted separately, and other columns are ignored.
    Empty input produces no rows.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "n_tokens": pc.binary_length(encoder.encode(batch["text"])).to_numpy()
                // TOKEN_ID.itemsize
            }

    texts = documents.select(sanitize_text().alias("text"))
    return (
        map_blocks(texts, count_tokens, "n_tokens long")
        .groupBy("n_tokens")
        .agg(count("*").alias("n_docs"))
    )


def length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums to the histogram, treating each `n_tokens` as a context limit.

    `docs_over` and `tokens_over` count the longer documents and all their tokens. Truncating them to the limit
    leaves `truncated_tokens` out of `total_tokens`. `quantile` is the fraction of `total_docs` within the limit.
    """
    bucketed_df = materialize(histogram).withColumn(
        "band", expr(f"n_tokens div {_LENGTHS_PER_BUCKET}")
    )
    bucketed_df = bucketed_df.withColumns(
        {"docs": col("n_docs"), "tokens": col("n_docs") * col("n_tokens")}
    )
    higher_buckets = Window.orderBy(desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_buckets = higher_buckets.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    longer_rows = (
        Window.partitionBy("band")
        .orderBy(desc("n_tokens"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    measures = ("docs", "tokens")
    bucket_totals_df = (
        bucketed_df.groupBy("band")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "band",
            *(
                zeroifnull(F.sum(name).over(higher_buckets)).alias(f"{name}_beyond")
                for name in measures
            ),
            *(
                F.sum(name).over(all_buckets).alias(f"total_{name}")
                for name in measures
            ),
        )
    )
    suffix_sums = {
        f"{name}_over": col(f"{name}_beyond")
        + zeroifnull(F.sum(name).over(longer_rows))
        for name in measures
    }
    return (
        bucketed_df.join(bucket_totals_df, "band")
        .withColumns(suffix_sums)
        .selectExpr(
            "n_tokens",
            "n_docs",
            "docs_over",
            "tokens_over",
            "total_tokens - tokens_over + n_tokens * docs_over as truncated_tokens",
            "(total_docs - docs_over) / total_docs as quantile",
            "total_docs",
            "total_tokens",
        )
    )


def length_quantiles(profile: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """For each `share` from 0 to 1, return the smallest `n_tokens` covering at least that fraction of documents."""
    decimal_quantiles = array(
        *(lit(Decimal(str(quantile))).cast("decimal(13,12)") for quantile in quantiles)
    )
    return (
        profile.withColumn("share", explode(decimal_quantiles))
        .filter("total_docs - docs_over >= share * total_docs")
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each `context_limit`, return `docs_over`, `total_tokens` and the `truncated_tokens` left after truncation."""
    return (
        profile.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<long>"))
        )
        .groupBy("context_limit", "total_tokens")
        .agg(
            expr("max(if(n_tokens > context_limit, docs_over + n_docs, 0))").alias(
                "docs_over"
            ),
            expr(
                "max(if(n_tokens > context_limit, tokens_over + n_docs * n_tokens, 0))"
            ).alias("tokens_over"),
        )
        .selectExpr(
            "context_limit",
            "docs_over",
            "total_tokens - tokens_over + context_limit * docs_over as truncated_tokens",
            "total_tokens",
        )
    )
