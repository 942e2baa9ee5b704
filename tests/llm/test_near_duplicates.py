import random
from itertools import combinations

import pytest

from fillhouse.llm import near_duplicates
from fillhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from fillhouse.llm.sketches import SimilarityConfig
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    lower_words,
    generate_text,
)


def brute_force_clusters(rows: list[tuple], width: int) -> list[tuple]:
    shingles = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))} - {()}
        for w in map(words, rows)
    ]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (overlap := len(shingles[a] & shingles[b])) and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    min_ids = [
        min((rows[m][0] for m in cluster if rows[m][0] is not None), default=None)
        for cluster in clusters
    ]
    return sorted_rows(
        (row[0], len(s), min_id, row[0] == min_id)
        for row, s, min_id in zip(rows, shingles, min_ids)
    )


def words(row: tuple) -> list[str]:
    return lower_words(row[1])


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.random()}"
    return " ".join(tokens)


@pytest.mark.parametrize("width, tile_bytes", [(2, 4 << 20), (2, 20_000), (5, 200_000)])
def test_clusters_match_brute_force(spark, monkeypatch, width, tile_bytes):
    monkeypatch.setattr(near_duplicates, "_TILE_BYTES", tile_bytes)
    rng = random.Random(width)
    texts = ["One", "ONE ", "one two", "É", "é"]
    for length in (5, 6, 8, 9, 12, 30, 100, 140, 600):
        base, edit_budget = generate_text(length, length), length // (9 * width)
        texts += [
            base,
            base.upper(),
            f"{base} more",
            *(apply_random_edits(base, edit_budget + n % 2, rng) for n in range(8)),
        ]
    chain_words = generate_text(1, 900).split()
    passage = generate_text(2, 70)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 10)]
    texts += [f"{passage} {generate_text(100 + n, 2 + n % 30)}" for n in range(90)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts)) + EDGE_CASE_ROWS

    assert values(
        find_near_duplicates(documents(spark, rows), SimilarityConfig(width))
    ) == brute_force_clusters(rows, width)


def test_tile_assignments_stay_bounded_for_many_similar_documents(spark, monkeypatch):
    rng = random.Random(3)
    base = generate_text(1, 150)
    passage = generate_text(2, 100)
    tile_sizes = []
    near_duplicate_rows = [(n, apply_random_edits(base, 2, rng)) for n in range(1000)]
    shared_passage_rows = [
        (n, passage + "".join(f" own{n}x{k}" for k in range(20)))
        for n in range(1000, 2000)
    ]
    original_link = near_duplicates._link

    def link_spy(tiles, *args):
        tile_sizes.extend(count for _, count in tiles.groupBy("tile").count().collect())
        return original_link(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_TILE_BYTES", 100_000)
    monkeypatch.setattr(near_duplicates, "_link", link_spy)
    clusters_df = find_near_duplicates(
        documents(spark, near_duplicate_rows + shared_passage_rows), SimilarityConfig(2)
    )

    assert values(clusters_df.filter("kept"), "doc_id") == [0, *range(1000, 2000)]
    assert sum(tile_sizes) < 10 * 2000 and max(tile_sizes) < 100


def test_keeps_one_row_per_cluster(spark):
    base = generate_text(5, 200)
    docs_df = documents(
        spark,
        [
            (3, base),
            (2, f"{base} more"),
            (None, base),
            (2, base),
            *EDGE_CASE_ROWS,
            (9002, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [
        2,
        9001,
        9002,
        *range(9002, 9010),
        9009,
        None,
    ]


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="would miss links"):
        SimilarityConfig(sketch_size=16)
