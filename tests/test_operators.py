"""Test the distributed operators against native windows, native joins and brute-force results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from fillhouse.operators import history as H
from fillhouse.operators import reachability, similarity
from fillhouse.operators.components import connected_components
from fillhouse.operators.joins import (
    MAX_BROADCAST_KEYS,
    tiled_join,
    exclude_existing_keys,
)
from fillhouse.operators.pagerank import pagerank
from fillhouse.operators.reachability import trace_moves
from fillhouse.operators.similarity import similar_sets
from fillhouse.operators.timeline import Timeline
from fillhouse.sources.scratch import materialize
from tests.compare import values


@pytest.fixture(scope="module")
def events(spark):
    """Skewed events: one key has a third of the rows, all in the same second, and the null key has a sixth."""
    return materialize(
        spark.range(30_000).selectExpr(
            "case when id % 3 = 0 then 'hot' when id % 6 != 1 then string(id % 500) end as key",
            "if(id % 3 = 0, 5, pmod(hash(id), 40)) as second",
            "concat('é\"', md5(string(id))) as name",
            "pmod(hash(id, 1), 21) - 10 as amount",
            "if(id % 2000 < 3, id, null) as rare",
        )
    )


@pytest.mark.parametrize("keys", [["key"], [], ["name"]])
def test_sliced_window_matches_native_window(events, keys):
    order_cols = ["second", "name"]
    actual_df = H.SlicedWindow(events, keys, order_cols, slices=60).measure(
        number=H.running_count(),
        balance=H.running_sum("amount"),
        peak=H.running_max("rare"),
        whole=H.total("amount"),
        before=H.previous_non_null("rare"),
        after=H.next_non_null("rare"),
    )
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    expected_df = events.select(
        "*",
        count("*").over(window),
        F.sum("amount").over(window),
        F.max("rare").over(window),
        F.sum("amount").over(Window.partitionBy(*keys)),
        expr("lag(rare) ignore nulls").over(window),
        expr("lead(rare) ignore nulls").over(window),
    )
    assert values(actual_df) == values(expected_df)


def test_sliced_window_splits_only_hot_keys_into_balanced_slices(events):
    window = H.SlicedWindow(events, ["key"], ["second", "name"], slices=60)

    assert values(window.split_rows.select("key").distinct()) == ["hot", None]
    assert (
        max(values(window.rows.groupBy("key", H.SLICE).count(), "count"))
        < 2.5 * 30_000 / 60
    )


def test_timeline_matches_sliding_window_across_days(spark):
    df = spark.range(-200, 200).selectExpr(
        "id % 2 = 0 as key", "id * 1800 - pmod(id, 3) as second", "id as amount"
    )
    lookback, lookahead = 100_800, 3_600
    timeline = Timeline("key", "second", lookback, lookahead)
    sum_before_window = coalesce(
        F.sum("amount").over(timeline.up_to(-lookback)), lit(0)
    )
    sliding_window = (
        Window.partitionBy("key")
        .orderBy("second")
        .rangeBetween(1 - lookback, lookahead)
    )

    actual_df = timeline.measure(
        df, near=F.sum("amount").over(timeline.up_to(lookahead)) - sum_before_window
    )

    assert values(actual_df) == values(
        df.select("key", "second", F.sum("amount").over(sliding_window))
    )


def test_tiled_join_matches_native_join(spark):
    left = spark.range(400).selectExpr("if(id < 300, 0, id % 7) as key", "id as a")
    right = spark.range(300).selectExpr(
        "if(id < 90, 0, if(id < 250, 1, id % 11)) as key", "id as b"
    )

    assert values(tiled_join(left, right, ["key"], tile_rows=40)) == values(
        left.join(right, "key")
    )


@pytest.mark.parametrize("claimed_rows", [6, MAX_BROADCAST_KEYS + 1])
def test_excludes_existing_keys_with_broadcast_and_shuffle_joins(spark, claimed_rows):
    batch_df = spark.range(6)
    assert values(
        exclude_existing_keys(batch_df, spark.range(3, 100), batch_df, claimed_rows)
    ) == [0, 1, 2]


@pytest.mark.parametrize("partitions_merge", ["true", "false"])
def test_connected_components_of_long_chain_star_and_pairs(
    spark, configure, partitions_merge
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": partitions_merge})
    nodes = [f"n{number}" for number in random.Random(3).sample(range(10**6), 1_000)]
    chain = nodes[:600]
    star = nodes[600:900]
    pair_nodes = nodes[900:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *pairs,
        *pairs,
        ("alone", "alone"),
    ]

    nodes_by_component = defaultdict(list)
    edges_df = materialize(
        spark.createDataFrame(edges, "a string, b string").repartition(8)
    )
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)

    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs, ["alone"]])
    )


@pytest.mark.parametrize("shard_edges", [10, 10_000])
def test_pagerank_matches_exact_solution(spark, shard_edges):
    rng, size = random.Random(4), 120
    weights = {(0, node): 1.0 for node in range(1, size)}
    weights |= {
        (rng.randrange(60), rng.randrange(60, size)): rng.expovariate(1)
        for _ in range(200)
    }
    weights |= {(node, node + 1): 1.0 for node in range(70, 90)}
    # Heavily weighted cycles act as rank sinks, which slow the convergence of plain power iteration.
    weights |= dict.fromkeys([(1, 2), (2, 1), (3, 4), (4, 5), (5, 3)], 1e15)
    matrix = np.zeros((size, size))
    for (source, target), weight in weights.items():
        matrix[target, source] = weight
    matrix[:, matrix.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * matrix / matrix.sum(axis=0), np.full(size, 0.15 / size)
    )

    edges_df = spark.createDataFrame(
        [(*e, w) for e, w in weights.items()], "source int, target int, weight double"
    )
    nodes, in_degrees, scores = zip(
        *values(pagerank(edges_df, shard_edges=shard_edges))
    )

    assert scores == pytest.approx(expected, rel=1e-3) and sum(scores) == pytest.approx(
        1, abs=1e-12
    )
    assert Counter(dict(zip(nodes, in_degrees))) == Counter(
        target for _, target in weights
    )


@pytest.mark.parametrize("slices", [1, 12])
def test_trace_moves_follows_paths_with_strictly_increasing_times(spark, slices):
    rng = random.Random(5)
    moves = [("chain", str(step), str(step + 1), step) for step in range(300)] + [
        ("chain", "300", "late", 299)
    ]
    moves += [
        (rng.choice("aab"), *map(str, rng.choices(range(90), k=2)), rng.randrange(25))
        for _ in range(700)
    ]
    expected, earliest_arrival = [], {}
    for graph, sender, receiver, time in sorted(moves, key=lambda move: move[3]):
        if sender == "0" or earliest_arrival.get((graph, sender), time) < time:
            expected.append((graph, sender, receiver, time))
            earliest_arrival.setdefault((graph, receiver), time)

    moves_df = materialize(
        spark.createDataFrame(
            moves, "graph string, sender string, receiver string, time bigint"
        )
    )

    assert values(trace_moves(moves_df, "0", slices), *moves_df.columns) == sorted(
        expected
    )


@pytest.mark.parametrize("slices, most_passes", [(1, 1), (4, 3), (16, 4), (64, 5)])
def test_long_chain_pass_count_is_logarithmic_in_slice_count(
    spark, monkeypatch, slices, most_passes
):
    chain_df = spark.range(20_000).selectExpr(
        "'g' graph", "string(id) sender", "string(id + 1) receiver", "id time"
    )
    passes = []
    original_pass_over = reachability._pass_over
    monkeypatch.setattr(
        reachability,
        "_pass_over",
        lambda moves: passes.append(moves) or original_pass_over(moves),
    )

    assert trace_moves(materialize(chain_df), "0", slices).count() == 20_000
    assert len(passes) <= most_passes


def test_trace_moves_does_not_merge_full_slices(spark, monkeypatch, configure):
    monkeypatch.setattr(reachability, "SLICE_ROWS", 1_000)
    chain_df = spark.range(5_000).selectExpr(
        "'g' graph", "string(id) sender", "string(id + 1) receiver", "id time"
    )
    max_slice_sizes = []
    original_pass_over = reachability._pass_over

    def record_max_slice_size(moves):
        max_slice_sizes.append(max(values(moves.groupBy(H.SLICE).count(), "count")))
        return original_pass_over(moves)

    monkeypatch.setattr(reachability, "_pass_over", record_max_slice_size)
    # AQE would otherwise coalesce these small slices into one task, which resolves the chain in the first pass.
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    assert trace_moves(materialize(chain_df), "0").count() == 5_000
    # The initial slice boundaries come from a sample, so those slices may somewhat exceed the limit.
    assert max(max_slice_sizes[1:]) <= max(max_slice_sizes[0], 1_000)


def test_similar_sets_limits_candidate_pairs_for_low_cardinality_elements(
    spark, monkeypatch
):
    rng, joined_dfs = random.Random(7), []
    rows = [
        (set_id, element)
        for set_id in range(2_000)
        for element in rng.sample(range(300), 12)
    ]
    monkeypatch.setattr(
        similarity,
        "tiled_join",
        lambda *args: joined_dfs.append(tiled_join(*args)) or joined_dfs[-1],
    )
    similar_sets(spark.createDataFrame(rows, "set_id int, element int"), 0.3, 10)

    # Joining on single elements would produce a million rows.
    assert joined_dfs[0].filter("small_set_id != large_set_id").count() < 125_000


@pytest.mark.parametrize("threshold, min_size", [(0.3, 10), (0.75, 1)])
def test_similar_sets_matches_brute_force_jaccard(spark, threshold, min_size):
    rng = random.Random(6)
    # The first two sets have a Jaccard similarity of exactly 0.3 once the element common to all sets is added.
    sets = [set(range(1, 13)), set(range(8, 20))]
    for size in rng.choices([1, 3, 9, 10, 25, 80, 400], k=50):
        base = rng.sample(range(1, 900), size)
        sets += [
            {n if rng.random() < keep_prob else rng.randrange(900) for n in base}
            for keep_prob in (1, 0.9, 0.5)
        ]
        sets.append(set(base[: size // 3 + 1]))
    sets = [members | {0} for members in sets]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= min_size
        and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    ]

    rows = [
        (set_id, element) for set_id, members in enumerate(sets) for element in members
    ] * 2
    assert (
        values(
            similar_sets(
                spark.createDataFrame(rows, "set_id int, element int"),
                threshold,
                min_size,
            )
        )
        == expected
    )
