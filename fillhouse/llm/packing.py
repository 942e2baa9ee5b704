"""Pack tokenised documents into fixed-capacity training sequences, splitting only documents that exceed capacity."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from fillhouse.llm.batches import Columns, map_blocks, sanitize_text
from fillhouse.llm.packing_plan import PackingPattern, plan_sequences
from fillhouse.llm.tokenizer import TOKEN_ID, TextEncoder
from fillhouse.llm.words import to_python_strings
from fillhouse.sources.scratch import materialize


def chunk_documents(
    documents: DataFrame, encoder: TextEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split into chunks of `capacity` tokens (the last may be shorter).

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and the
    binary `ids`. A null or empty text yields only `end_id`. Every row produces chunks, even if its id is null or
    duplicated. Other columns are ignored.
    """
    end_token = np.array([end_id], TOKEN_ID).tobytes()
    stride = capacity * TOKEN_ID.itemsize

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            encoded = enumerate(
                ids + end_token
                for ids in to_python_strings(encoder.encode(batch["text"]))
            )
            row_indices, chunk_indices, chunks = zip(
                *(
                    (row, i // stride, ids[i : i + stride])
                    for row, ids in encoded
                    for i in range(0, len(ids), stride)
                )
            )
            yield {
                "doc_id": batch["doc_id"].take(pa.array(row_indices)),
                "piece": chunk_indices,
                "start": [index * capacity for index in chunk_indices],
                "length": [len(ids) // TOKEN_ID.itemsize for ids in chunks],
                "ids": chunks,
            }

    texts = documents.select("doc_id", sanitize_text().alias("text"))
    return map_blocks(
        texts,
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and a contiguous `offset`, replacing any existing columns of those names.

    Only the `length` histogram is collected and only the plan is broadcast; `capacity` bounds both. Each chunk is
    placed by its rank among chunks of the same length. Ranks are computed per input partition to avoid skew on
    common lengths. Ties are placed in input order, duplicate rows are placed separately, and empty input returns
    no rows. Raises ValueError if a length is null or not between 1 and `capacity`.
    """
    staged = materialize(
        chunks.drop("sequence_id", "offset").select(
            col("length").cast("long"),
            spark_partition_id().alias("split"),
            monotonically_increasing_id().alias("arrival"),
            struct("*").alias("given"),
        )
    )
    counts = dict(
        staged.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")
    placements = _build_placements(
        chunks.sparkSession, plan_sequences(counts, capacity)
    )

    cumulative = Window.partitionBy("length").orderBy("split")
    splits = staged.groupBy("length", "split").count()
    splits = splits.select(
        "length",
        "split",
        (F.sum("count").over(cumulative) - col("count")).alias("earlier"),
    )
    rank_window = Window.partitionBy("length", "split").orderBy("arrival")
    return (
        staged.join(splits, ["length", "split"])
        .withColumn("rank", col("earlier") + row_number().over(rank_window) - 1)
        .join(broadcast(placements), "length")
        .filter("rank >= first_rank and rank < end_rank")
        .selectExpr(
            "given.*",
            "first_sequence + (rank - first_rank) div uses as sequence_id",
            "first_offset + (rank - first_rank) % uses * length as offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate binary `ids` per `sequence_id`, with the chunks' `doc_ids` and `lengths` for attention masks."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _build_placements(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build a lookup table of the rank range, first sequence and first offset for each length in each pattern."""
    rows, ranks, sequence_id = [], Counter(), 0
    for chunks, repeats in patterns:
        offset = 0
        for length, count in chunks.items():
            rows.append(
                (
                    length,
                    ranks[length],
                    ranks[length] + count * repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            ranks[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    columns = [
        "length",
        "first_rank",
        "end_rank",
        "uses",
        "first_sequence",
        "first_offset",
    ]
    return spark.createDataFrame(
        pa.table(
            list(np.array(rows, np.int64).reshape(-1, len(columns)).T), names=columns
        )
    )
