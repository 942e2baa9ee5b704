"""Tests for tokenization, token length statistics and sequence packing."""

import os
import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fillhouse.llm import packing, token_counts
from fillhouse.llm.packing_plan import plan_sequences
from fillhouse.llm.queries import build_packing_manifest, load_production_encoder
from fillhouse.llm.tokenizer import TextEncoder
from tests.compare import values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_rows, generate_text

ROWS = [(n, generate_text(n, n % 70, "de")) for n in range(200)] + EDGE_CASE_ROWS


def vocabulary(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_full_text_tokenization(spark, name, by_word):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(vocabulary(name))
    fragments = [
        *"abSÉª!%.,'1İΣß日😀   \n\x0b\x1c\x85 ́​",
        "it's",
        "'ll",
        "<|endoftext|>",
        "tion ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    encoder = TextEncoder(spark, vocabulary(name), by_word)
    actual = [
        ids
        for i in range(0, 3000, 1000)
        for ids in encoder.encode(pa.array(texts[i : i + 1000])).to_pylist()
    ]

    assert actual == [
        pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]


def test_length_profile_gives_truncated_totals_and_quantiles(spark, ids_of):
    lengths = sorted(len(ids_of(text)) for _, text in ROWS)
    histogram_df = token_counts.length_histogram(
        documents(spark, ROWS), load_production_encoder(spark)
    )
    profile_df = token_counts.length_profile(histogram_df)
    num_docs = len(lengths)
    total_tokens = sum(lengths)

    def expected_row(limit: int) -> tuple:
        over_limit = [n for n in lengths if n > limit]
        retained_tokens = sum(min(n, limit) for n in lengths)
        return (
            limit,
            lengths.count(limit),
            len(over_limit),
            sum(over_limit),
            retained_tokens,
            (num_docs - len(over_limit)) / num_docs,
            num_docs,
            total_tokens,
        )

    limits = [0, 1, 77, 4096, 10**9]
    assert values(profile_df) == [
        expected_row(length) for length in sorted(set(lengths))
    ]
    assert values(token_counts.truncated_totals(profile_df, limits)) == [
        (n, expected_row(n)[2], expected_row(n)[4], total_tokens) for n in limits
    ]
    assert values(token_counts.length_quantiles(profile_df, [0, 0.25, 0.99, 1])) == [
        (0, 0),
        (0.25, lengths[52]),
        (0.99, lengths[209]),
        (1, lengths[-1]),
    ]


def test_manifest_has_chunk_checksums_and_contiguous_offsets(spark, ids_of):
    manifest = build_packing_manifest(documents(spark, ROWS)).collect()
    docs_with_eos = [(doc_id, [*ids_of(text), 1]) for doc_id, text in ROWS]
    chunks = [
        (doc_id, i, ids[i : i + 4096])
        for doc_id, ids in docs_with_eos
        for i in range(0, len(ids), 4096)
    ]

    assert sorted_rows(row[:5] for row in manifest) == sorted_rows(
        (doc_id, start // 4096, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, start, ids in chunks
    )
    sequence_lengths = Counter()
    for row in sorted(manifest, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 4096 and len(sequence_lengths) == -(
        -sequence_lengths.total() // 4096
    )


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    rows = ROWS[:80]
    packed_df = packing.pack_chunks(
        packing.chunk_documents(
            documents(spark, rows), load_production_encoder(spark), 64, 1
        ),
        64,
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }

    def get_token_ids(chunk) -> bytes:
        return sequences[chunk.sequence_id].ids[
            4 * chunk.offset : 4 * (chunk.offset + chunk.length)
        ]

    chunks_by_doc = groupby(
        sorted(packed_df.drop("ids").collect()), lambda chunk: chunk.doc_id
    )
    assert [b"".join(map(get_token_ids, chunks)) for _, chunks in chunks_by_doc] == [
        pack_token_ids([*ids_of(t), 1]) for _, t in rows
    ]
    assert all(
        4 * sum(row.lengths) == len(row.ids) <= 256 for row in sequences.values()
    )


def test_exact_fit_packing_outperforms_best_fit_decreasing():
    # Best-fit decreasing would pair 5 with 4 and need a third sequence.
    assert plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 1, 3: 2}, 1),
    ]
    assert plan_sequences({40: 10**12, 20: 3 * 10**12}, 100) == [
        ({40: 2, 20: 1}, 5 * 10**11),
        ({20: 5}, 5 * 10**11),
    ]
    assert plan_sequences({55: 2, 17: 2, 15: 2, 13: 2}, 100) == [
        ({55: 1, 17: 1, 15: 1, 13: 1}, 2)
    ]


@pytest.mark.parametrize("seed", range(40))
def test_plan_assigns_each_chunk_once_within_capacity(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64, 300])
    length_counts = {
        rng.randint(1, capacity): rng.choice([1, 1, 2, 5, 10**9])
        for _ in range(rng.randrange(40))
    }
    plan = plan_sequences(length_counts, capacity)
    assigned_counts = Counter()
    for pattern, repeats in plan:
        assert repeats > 0 and 0 < sum(pattern.elements()) <= capacity
        assigned_counts += Counter(
            {length: count * repeats for length, count in pattern.items()}
        )

    assert assigned_counts == length_counts
    assert (
        sum(
            repeats
            for pattern, repeats in plan
            if 2 * sum(pattern.elements()) <= capacity
        )
        <= 1
    )


def test_equal_length_chunks_are_ranked_across_partitions(spark):
    chunks_df = spark.range(3000, numPartitions=7).selectExpr(
        "id as rank", "3 as length", "'old' as offset"
    )
    assignments = values(packing.pack_chunks(chunks_df, 9), "sequence_id", "offset")

    assert assignments == [
        (sequence_id, offset) for sequence_id in range(1000) for offset in (0, 3, 6)
    ]
    with pytest.raises(ValueError, match="3000 pieces"):
        packing.pack_chunks(chunks_df, 2)


def test_empty_input(spark):
    empty_df = documents(spark, [])
    profile_df = token_counts.length_profile(
        token_counts.length_histogram(empty_df, load_production_encoder(spark))
    )
    assert profile_df.collect() == build_packing_manifest(empty_df).collect() == []
