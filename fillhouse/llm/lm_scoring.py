"""Score full documents with a gated recurrent language model trained on the corpus itself.

The vocabulary covers every word in the training texts and remains a distributed table. The network predicts units:
each of the most frequent words has a dedicated unit, and all others are hashed by suffix into shared units. Within
a shared unit, a word's probability is proportional to its add-one smoothed count, with one extra pseudocount
reserved for out-of-vocabulary words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    right,
    xxhash64,
)

from fillhouse.llm.batches import Columns, map_blocks, sanitize_text
from fillhouse.llm.recurrent import END, GatedNetwork
from fillhouse.llm.words import Words, segment_offsets, segment_sums, to_python_strings
from fillhouse.sources.scratch import materialize, release

# End-of-document token. It is whitespace, so it cannot collide with a word.
_END_TOKEN = " "
_SUFFIX_CHARS = 3
_UNIT, _CODE = np.dtype("<u2"), np.dtype("<i4")
_BLOCK_BYTES = 16 << 20

_ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "within_units": pa.float64(),
        "units": pa.binary(),
    }
)
_METRICS_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double"
)


@dataclass(frozen=True)
class EncodedCorpus:
    """Documents encoded as unit sequences, with smoothed unit counts and the number of training tokens."""

    documents: DataFrame
    unit_counts: np.ndarray
    train_tokens: int


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents where `held_out` is false or null, then score all documents.

    Texts are split on ASCII whitespace, ASCII-lowercased, and terminated with an end token. Each output row has
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, the log10 probability
    under an add-one unigram model (`base_score`) and under the network (`score`), and the network's `perplexity`.

    Null or empty text consists of only the end token. Texts are never truncated. Duplicate rows are counted and
    returned separately, IDs may be null, other columns are ignored, and empty input yields no rows. With no
    training documents, every token is out of vocabulary and the network is untrained.
    """
    corpus = encode_corpus(documents, held_out)
    return score_corpus(corpus, train_network(corpus))


def encode_corpus(
    documents: DataFrame, held_out: Column, classes: int = 32
) -> EncodedCorpus:
    """Compute exact training token counts and encode every document using `classes` squared possible units.

    Texts are tokenized once, in blocks. Only each block's distinct words are joined with the vocabulary, so a
    frequent word is shuffled once per block rather than once per occurrence.
    """
    if not 2 <= classes <= 256:
        raise ValueError("There must be from 2 to 256 classes.")
    texts = documents.select(
        col("doc_id"),
        coalesce(held_out, lit(False)).alias("held_out"),
        sanitize_text().alias("text"),
        monotonically_increasing_id().alias("row"),
    )
    schema = "block long, place int, n long, doc_id long, held_out boolean, codes binary, word string"
    blocks = materialize(map_blocks(texts, _tokenize_blocks, schema, _BLOCK_BYTES))
    word_counts = materialize(
        blocks.filter("word is not null and n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("count"))
    )

    top_words = (
        word_counts.filter(col("word") != _END_TOKEN)
        .orderBy(desc("count"), "word")
        .limit(classes**2 // 2)
    )
    shortlist_words = [row.word for row in top_words.collect()]
    shortlist_words.insert(END, _END_TOKEN)
    shortlist = pa.table(
        {"word": shortlist_words, "unit": np.arange(len(shortlist_words))}
    )
    suffix_unit = len(shortlist) + pmod(
        xxhash64(right("word", lit(_SUFFIX_CHARS))), lit(classes**2 - len(shortlist))
    )

    def with_unit(words: DataFrame) -> DataFrame:
        joined = words.join(
            broadcast(words.sparkSession.createDataFrame(shortlist)), "word", "left"
        )
        return joined.withColumn("unit", coalesce("unit", suffix_unit))

    unit_counts, train_tokens, vocab_size = (
        (np.arange(classes**2) >= len(shortlist)).astype(np.float64),
        0,
        0,
    )
    for unit, count, words in (
        with_unit(word_counts)
        .groupBy("unit")
        .agg(F.sum("count"), F.count("*"))
        .collect()
    ):
        unit_counts[unit] += count + words
        train_tokens, vocab_size = train_tokens + count, vocab_size + words
    unit_counts = np.maximum(unit_counts, 1)

    def encode_block(block_docs: pa.Table, dictionary: pa.Table) -> pa.Table:
        block_docs = block_docs.sort_by("place")
        dictionary = dictionary.sort_by("code")
        counts = dictionary["count"].to_numpy()
        units = dictionary["unit"].to_numpy().astype(_UNIT)
        offsets = segment_offsets(block_docs["n"].to_numpy())
        codes = _decompress(block_docs["codes"][0].as_py(), offsets[-1])
        word_metrics = (
            counts > 0,
            np.log10((counts + 1) / (train_tokens + vocab_size + 1)),
            np.log10((counts + 1) / unit_counts[units]),
        )
        doc_metrics = (segment_sums(values[codes], offsets) for values in word_metrics)
        columns = [
            block_docs["doc_id"],
            block_docs["held_out"],
            np.diff(offsets),
            *doc_metrics,
            _pack(units[codes], offsets),
        ]
        return pa.table(columns, schema=_ENCODED_SCHEMA)

    words = blocks.filter("word is not null").selectExpr(
        "block as of_block", "place as code", "word"
    )
    dictionaries = (
        with_unit(words.join(word_counts, "word", "left"))
        .drop("word")
        .fillna(0, "count")
    )
    doc_rows = blocks.filter("word is null").drop("word")
    cogrouped = doc_rows.groupBy("block").cogroup(dictionaries.groupBy("of_block"))
    encoded = materialize(
        cogrouped.applyInArrow(
            encode_block, f"{_METRICS_SCHEMA}, within_units double, units binary"
        )
    )
    release(blocks, word_counts)
    return EncodedCorpus(encoded, unit_counts, train_tokens)


def train_network(
    corpus: EncodedCorpus,
    embedding_dim: int = 8,
    hidden_dim: int = 16,
    rounds: int = 4,
    epochs: int = 1,
    learning_rate: float = 0.01,
) -> GatedNetwork:
    """Train the network with parameter averaging, using every training document once per epoch.

    In each of an epoch's `rounds`, every task trains a model replica on its partition of the documents, and Spark
    averages the replicas. The weights therefore depend slightly on how the corpus is partitioned.
    """
    network = GatedNetwork.untrained(corpus.unit_counts, embedding_dim, hidden_dim)
    train_docs = corpus.documents.filter("not held_out")
    for step in range(rounds * epochs):
        shard = train_docs.filter(
            pmod(xxhash64("doc_id"), lit(rounds)) == step % rounds
        ).select("units")
        network = _train_averaged_round(
            shard, network, learning_rate * (1 - step / (rounds * epochs))
        )
    return network


def score_corpus(corpus: EncodedCorpus, network: GatedNetwork) -> DataFrame:
    """Score an encoded corpus, carrying the hidden state through each full document.

    See `score_documents` for the output columns.
    """

    def score_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            units, offsets = _unpack(block["units"], _UNIT)
            unit_scores = segment_sums(
                network.log_probabilities(units, offsets), offsets
            ) / np.log(10)
            yield {
                **dict(zip(block.column_names, block.columns)),
                "score": unit_scores + block["within_units"].to_numpy(),
            }

    return map_blocks(
        corpus.documents, score_blocks, f"{_METRICS_SCHEMA}, score double", _BLOCK_BYTES
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(corpus.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        expr("pow(10, -score / n_tokens)").alias("perplexity"),
    )


def _train_averaged_round(
    documents: DataFrame, network: GatedNetwork, learning_rate: float
) -> GatedNetwork:
    def train_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        replica, n_seen = network.trained(
            (_unpack(block["units"], _UNIT)[0] for block in blocks), learning_rate
        )
        if n_seen:
            yield {"seen": [n_seen], "weights": [replica.flat()]}

    replicas = map_blocks(
        documents, train_partition, "seen double, weights array<float>"
    )
    mean_weights = (
        replicas.select("seen", posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg(expr("float(sum(weight * seen) / sum(seen))").alias("weight"))
        .toArrow()
    )
    return (
        network.with_flat(mean_weights.sort_by("place")["weight"].to_numpy())
        if len(mean_weights)
        else network
    )


def _tokenize_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Tokenize and dictionary-encode each block.

    Yields one row per document (`n` is its token count), then one per distinct `word` (`n` is its training count).
    The first document row holds the `codes` for the whole block: each token's index (`place`) in its dictionary.
    """
    for block in blocks:
        words = Words.of(pc.ascii_lower(block["text"]))
        block_id = block["row"][0].as_py()
        dictionary = pa.concat_arrays(
            [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
        )
        codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary)).astype(
            _CODE, copy=False
        )
        train_mask = np.repeat(~np.asarray(block["held_out"]), words.lengths + 1)
        yield {
            "block": np.full(len(block), block_id),
            "place": np.arange(len(block)),
            "n": words.lengths + 1,
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "codes": [_compress(codes), *[None] * (len(block) - 1)],
        }
        yield {
            "block": np.full(len(dictionary), block_id),
            "place": np.arange(len(dictionary)),
            "word": dictionary,
            "n": np.bincount(codes[train_mask], minlength=len(dictionary)),
        }


def _compress(codes: np.ndarray) -> bytes:
    """Byte-shuffle and compress the codes. Grouping by significance helps because high bytes are nearly identical."""
    return pa.compress(
        codes.view(np.uint8).reshape(len(codes), -1).T.tobytes(), "zstd", asbytes=True
    )


def _decompress(compressed: bytes, n_codes: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, n_codes * _CODE.itemsize, "zstd"), np.uint8
    )
    return np.stack(byte_planes.reshape(-1, n_codes), axis=1).ravel().view(_CODE)


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of `values` between consecutive `offsets` into one binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(to_python_strings(packed)), dtype),
        segment_offsets(pc.binary_length(packed)) // dtype.itemsize,
    )
