"""Validate approximate queries against exact results, and models against held-out data."""

import math
import random
from collections import Counter
from datetime import timedelta
from functools import partial

import numpy as np
import pytest

from fillhouse.analytics import queries as reports
from fillhouse.analytics.traders import ACTIVITY_WINDOWS
from fillhouse.models import queries as models
from fillhouse.models.churn import trader_churn_model
from fillhouse.models.segments import trader_segments
from fillhouse.models.topics import SMOOTHING, market_tag_model
from fillhouse.models.winners import winner_model
from fillhouse.sources.tables import FILLS, MARKETS, TOKENS
from fillhouse.specification import specification_sql
from fillhouse.surveillance import queries as surveillance
from fillhouse.surveillance.insiders import unusual_wallets
from tests.compare import assert_same_rows, run_sql, values
from tests.rows import (
    BASE_EPOCH_SECONDS,
    UNIT,
    address,
    fill,
    create_dataframe,
    market,
    make_sell_fill,
    make_token,
    write_test_store,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def learnable_folder(tmp_path_factory) -> str:
    """Write synthetic tables with a learnable signal for each model, mixed with edge-case rows.

    Winning tokens tend to trade higher, every third taker churns after 20 days, and questions contain topic keywords.
    """
    rng = random.Random(9)
    topics = {
        "sports": "match cup",
        "météo": "pluie rain",
        "tech ": "chip app",
        "": "other",
    }
    markets, tokens, fills = [], [], []
    for index in range(240):
        condition_id = f"0x{index:x}"
        topic = rng.choice(list(topics))
        question = f"Will the {rng.choice(topics[topic].split())}\nof {index} happen?"
        markets.append(
            market(
                condition_id,
                question=rng.choices(
                    [question, question.upper(), "", None], [20, 4, 1, 1]
                )[0],
                description=rng.choice([None, "", "Disputes go to the panel. " * 50]),
                tags=rng.choices([[topic, "weekly"], [], [None]], [10, 1, 1])[0],
            )
        )
        for is_winner in (True, False):
            token_id = f"{index}{is_winner:d}"
            tokens.append(
                make_token(
                    token_id, condition_id, winner=is_winner if index % 10 else None
                )
            )
            for _ in range(rng.randrange(1, 12)):
                taker = rng.randrange(200)
                cents = rng.randrange(35, 100) if is_winner else rng.randrange(1, 66)
                timestamp = BASE_EPOCH_SECONDS + rng.randrange(
                    (60 if taker % 3 else 20) * SECONDS_PER_DAY
                )
                defaults = dict(
                    token=token_id,
                    taker=taker,
                    usd=cents * UNIT,
                    block_timestamp=timestamp,
                )
                edge_cases = [
                    dict(shares=0),
                    dict(usd=2**80),
                    dict(block_timestamp=None),
                    dict(maker=taker),
                    dict(token="?"),
                ]
                fills.append(
                    fill(
                        len(fills),
                        **defaults
                        | (rng.choice(edge_cases) if rng.random() < 0.1 else {}),
                    )
                )
    return write_test_store(
        tmp_path_factory.mktemp("learnable"),
        order_fills=fills,
        tokens=tokens,
        markets=markets,
    )


@pytest.fixture(params=["awkward", "learnable", "large"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def has_signal(folder, awkward_folder) -> bool:
    """Return whether the dataset has a learnable signal. The `awkward_folder` tables are random and have none."""
    return folder != awkward_folder


def query_fill_legs(folder: str, statement: str):
    return run_sql(
        folder, f"WITH legs AS ({specification_sql('fill_legs')}) {statement}"
    )


def test_active_traders_are_within_five_percent(spark, folder):
    days = query_fill_legs(
        folder,
        """SELECT block_time::DATE AS day, count(*) // 2 AS fills, list(DISTINCT address) AS traders
           FROM legs WHERE block_time IS NOT NULL GROUP BY ALL ORDER BY day""",
    ).to_pylist()
    estimates = reports.approx_active_traders(spark, folder).orderBy("day").collect()

    assert [(row.day, row.fills) for row in estimates] == [
        (day["day"], day["fills"]) for day in days
    ]
    for row in estimates:
        for name, window_days in ACTIVITY_WINDOWS.items():
            traders_in_window = [
                day["traders"]
                for day in days
                if row.day - timedelta(window_days) < day["day"] <= row.day
            ]
            assert row[name] == pytest.approx(
                len(set().union(*traders_in_window)), rel=0.05, abs=2
            )


def test_size_quantile_rank_error_is_within_half_a_percent(spark, folder):
    statement = "SELECT token_id, list(usd::DOUBLE / 1e6 ORDER BY usd) FROM legs WHERE sign = 1 GROUP BY ALL"
    sizes_by_token = dict(zip(*query_fill_legs(folder, statement).to_pydict().values()))
    estimates = reports.approx_size_quantiles(spark, folder).collect()

    assert {row.token_id: row.fills for row in estimates} == {
        token_id: len(fill_sizes) for token_id, fill_sizes in sizes_by_token.items()
    }
    for row in estimates:
        fill_sizes = sizes_by_token[row.token_id]
        assert (
            row.p50_usd
            <= row.p90_usd
            <= row.p99_usd
            <= row.max_usd
            == pytest.approx(fill_sizes[-1])
        )
        for estimate, quantile in [
            (row.p50_usd, 0.5),
            (row.p90_usd, 0.9),
            (row.p99_usd, 0.99),
        ]:
            min_rank = max(math.floor((quantile - 0.005) * len(fill_sizes)), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * len(fill_sizes)) + 1, len(fill_sizes)
            )
            assert (
                fill_sizes[min_rank - 1] * (1 - 1e-15)
                <= estimate
                <= fill_sizes[max_rank - 1] * (1 + 1e-15)
            )


def test_trader_rank_matches_reference_pagerank(spark, folder):
    statement = """SELECT buyer, seller, sum(usd)::DOUBLE AS paid FROM legs
                   WHERE sign = 1 AND usd > 0 AND maker <> taker GROUP BY ALL"""
    edges = query_fill_legs(folder, statement).to_pandas()
    nodes, node_indices = np.unique(
        edges[["buyer", "seller"]].to_numpy().T, return_inverse=True
    )
    (source, target), num_nodes = node_indices, len(nodes)
    out_weights = np.bincount(source, edges.paid, num_nodes)
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(300):
        inflow = np.bincount(
            target, expected[source] * edges.paid / out_weights[source], num_nodes
        )
        expected = 0.15 / num_nodes + 0.85 * (
            inflow + expected[out_weights == 0].sum() / num_nodes
        )

    addresses, payers, scores = zip(*values(surveillance.trader_rank(spark, folder)))

    assert list(addresses) == list(nodes) and list(payers) == list(
        np.bincount(target, minlength=num_nodes)
    )
    assert scores == pytest.approx(expected, rel=1e-3)


def test_segment_clusters_are_compact_and_converged(spark, folder):
    result = models.trader_segments(spark, folder).toArrow()
    profiles_sql = """SELECT address, count(*) AS legs, sum(usd)::DOUBLE / 1e6 AS volume_usd,
                  count(DISTINCT token_id) AS tokens, avg(if(role = 'maker', 1, 0)) AS maker_share
                  FROM legs GROUP BY address"""
    assert_same_rows(
        result.drop_columns("segment"), query_fill_legs(folder, profiles_sql)
    )

    traders = result.to_pandas()
    features = np.column_stack(
        [np.log1p(traders[["legs", "volume_usd", "tokens"]]), traders.maker_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[traders.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(features)), traders.segment]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= (features**2).sum() / 2


def test_winner_model_rows_and_held_out_brier_score(spark, folder, has_signal):
    result = models.winner_model(spark, folder).toArrow()
    labels_sql = f"""
        SELECT token_id, condition_id, (count(*) + 1) // 2 AS early_fills,
               if(payout IS NULL, 'open', if(regexp_matches(condition_id, '[0-3]$'), 'test', 'train')) AS split,
               payout = 1 AS won
        FROM order_fills JOIN tokens USING (token_id) LEFT JOIN ({specification_sql("token_payouts")}) USING (token_id)
        GROUP BY ALL"""
    assert_same_rows(
        result.drop_columns("win_probability"), run_sql(folder, labels_sql)
    )

    rows = result.to_pandas()
    assert rows.win_probability.between(0, 1).all()
    if has_signal:
        train, test = (
            rows[rows.split == split].astype({"won": float})
            for split in ("train", "test")
        )
        assert ((test.win_probability - test.won) ** 2).mean() <= 0.9 * (
            (train.won.mean() - test.won) ** 2
        ).mean()


def test_churn_model_rows_and_held_out_auc(spark, folder, has_signal):
    result = models.trader_churn_model(spark, folder).toArrow()
    labels_sql = """
        SELECT address, count(*) FILTER (block_timestamp <= cutoff) AS past_legs,
               if(regexp_matches(address, '[0-3]$'), 'test', 'train') AS split,
               bool_and(block_timestamp <= cutoff) AS churned
        FROM (SELECT *, max(block_timestamp) OVER () - 14 * 86400 AS cutoff FROM legs)
        GROUP BY address HAVING past_legs > 0"""
    assert_same_rows(
        result.drop_columns("churn_probability"), query_fill_legs(folder, labels_sql)
    )

    rows = result.to_pandas()
    assert rows.churn_probability.between(0, 1).all()
    if has_signal:
        test = rows[rows.split == "test"]
        churned_scores, retained_scores = (
            test.churn_probability[test.churned == label].to_numpy()
            for label in (True, False)
        )
        assert (
            np.sign(churned_scores[:, None] - retained_scores).mean() + 1
        ) / 2 >= 0.75


def test_tag_model_rows_and_held_out_accuracy(spark, folder, has_signal):
    result = models.market_tag_model(spark, folder).toArrow()
    labels_sql = """
        SELECT condition_id, tags[1] AS label,
               if(label IS NULL, 'unlabelled', if(regexp_matches(condition_id, '[0-3]$'), 'test', 'train')) AS split
        FROM markets WHERE question IS NOT NULL"""
    assert_same_rows(result.drop_columns("predicted_tag"), run_sql(folder, labels_sql))

    rows = result.to_pandas()
    assert set(rows.predicted_tag) <= (set(rows.label[rows.split == "train"]) or {None})
    if has_signal:
        test = rows[rows.split == "test"]
        assert (test.predicted_tag == test.label).mean() >= 0.6


def test_tag_model_stays_accurate_with_3_000_tags(spark):
    markets = spark.range(24_000).selectExpr(
        "concat(id % 3000, '-', id div 3000) as condition_id",
        "concat('Will the ', translate(string(id % 3000), '0123456789', 'abcdefghij'), ' win?') as question",
        "'The same small print.' as description",
        "array(string(id % 3000)) as tags",
    )
    held_out = market_tag_model(markets).where("split = 'test'")
    assert held_out.where("predicted_tag = label").count() == 12_000


def test_tag_model_predicts_all_3_000_tags_with_shared_vocabulary(spark):
    markets = spark.range(6_000).selectExpr(
        "concat(id % 3000, '-', id div 3000 * 9) as condition_id",
        "translate(concat('place', id % 50, ' topic', id % 3000 div 50), '0123456789', 'abcdefghij') as question",
        "string(null) as description",
        "array(string(id % 3000)) as tags",
    )
    assert (
        market_tag_model(markets)
        .where("split = 'test' and predicted_tag = label")
        .count()
        == 3_000
    )


def test_tag_model_matches_full_naive_bayes_on_skewed_tags(spark):
    rng = random.Random(3)
    word_pool = [first + second for first in "abcdefgh" for second in "abcdefgh"]
    train = [
        (f"t{int(600 * rng.random() ** 3)}", rng.sample(word_pool, rng.randrange(6)))
        for _ in range(2_500)
    ]
    train.append(("lone", ["rare"]))
    unlabelled = [
        rng.sample([*word_pool, "rare", "new"], rng.randrange(8)) for _ in range(300)
    ]
    docs_per_tag = Counter(tag for tag, _ in train)
    words_per_tag = Counter(tag for tag, words in train for _ in words)
    word_tag_counts = Counter((word, tag) for tag, words in train for word in words)
    vocabulary = {word for word, _ in word_tag_counts}

    def score_tag(words: list[str], tag: str) -> float:
        likelihoods = [
            (word_tag_counts[w, tag] + SMOOTHING)
            / (words_per_tag[tag] + SMOOTHING * len(vocabulary))
            for w in words
            if w in vocabulary
        ]
        return round(math.log(docs_per_tag[tag]) + sum(map(math.log, likelihoods)), 9)

    rows = [
        (f"{n:04}-9", " ".join(words), None, [tag])
        for n, (tag, words) in enumerate(train)
    ]
    rows += [
        (f"{n:04}-0", " ".join(words), None, []) for n, words in enumerate(unlabelled)
    ]
    schema = (
        "condition_id string, question string, description string, tags array<string>"
    )
    predictions = market_tag_model(spark.createDataFrame(rows, schema)).where(
        "split = 'unlabelled'"
    )

    expected = [
        max(sorted(docs_per_tag), key=partial(score_tag, words)) for words in unlabelled
    ]
    assert [
        tag for _, tag in values(predictions, "condition_id", "predicted_tag")
    ] == expected


def test_win_probabilities_ignore_late_fills_listed_prices_and_test_labels(spark):
    def predict(hidden: bool) -> list[float]:
        fills, tokens = [], []
        for index in range(32):
            condition_id = f"m{index // 2:x}"
            is_favourite = index % 2 == 0
            won = is_favourite != (hidden and condition_id[-1] in "0123")
            tokens.append(
                make_token(str(index), condition_id, winner=won, price=float(hidden))
            )
            prices = [70, 75] if is_favourite else [30, 25]
            for step, price in enumerate([*prices, 99 if hidden else 1]):
                fills.append(fill(index * 3 + step, token=str(index), usd=price * UNIT))
        result = winner_model(
            create_dataframe(spark, FILLS, fills),
            create_dataframe(spark, TOKENS, tokens),
        )
        return [
            probability
            for _, probability in values(result, "token_id", "win_probability")
        ]

    baseline = predict(hidden=False)
    assert baseline[0] > 0.5 > baseline[1] and predict(hidden=True) == pytest.approx(
        baseline
    )


def test_churn_probabilities_ignore_test_address_activity_after_cutoff(spark):
    past_fills = [
        fill(n * 10 + step, maker=n, taker=99)
        for n in range(32)
        for step in range(1 + n % 2 * 5)
    ]
    future_fills = [
        fill(20 * SECONDS_PER_DAY + n, maker=n, taker=100) for n in range(32) if n % 2
    ]

    def predict(fills) -> dict[str, float]:
        return dict(
            values(
                trader_churn_model(create_dataframe(spark, FILLS, fills)),
                "address",
                "churn_probability",
            )
        )

    future_train_fills = [row for row in future_fills if row["maker"][-1] not in "0123"]
    assert predict(past_fills + future_fills) == pytest.approx(
        predict(past_fills + future_train_fills)
    )


def test_models_handle_insufficient_training_data(spark, empty_folder):
    for query in (
        *(
            models.trader_segments,
            models.winner_model,
            models.market_tag_model,
            models.trader_churn_model,
        ),
        *(reports.approx_active_traders, reports.approx_size_quantiles),
        *(surveillance.trader_rank, surveillance.unusual_wallets),
    ):
        assert query(spark, empty_folder).collect() == []

    one_fill = create_dataframe(spark, FILLS, [fill(1)])
    assert values(trader_segments(one_fill), "segment") == [0, 1]
    assert values(
        winner_model(
            one_fill, create_dataframe(spark, TOKENS, [make_token("1001", "m9")])
        ),
        "win_probability",
    ) == [0.5]
    for tags, expected_tag in [([], None), (["only"], "only"), ([""], "")]:
        markets = create_dataframe(
            spark,
            MARKETS,
            [market("m9", tags=tags, question=""), market("m0", tags=["unseen"])],
        )
        assert values(market_tag_model(markets), "predicted_tag") == [expected_tag] * 2


def test_new_wallet_with_large_late_win_scores_highest(spark):
    market_end, counterparty = 40 * SECONDS_PER_DAY, 9
    large_bet = dict(usd=10_000 * UNIT, shares=100_000 * UNIT)
    wallets = {
        "insider": [(market_end - 600, "won", large_bet)],
        "veteran": [(1, "lost", {}), (market_end - 601, "won", large_bet)],
        "early": [(market_end - 20 * SECONDS_PER_DAY, "won", large_bet)],
        "long after the end": [(market_end + 300 * SECONDS_PER_DAY, "won", large_bet)],
        "sold at once": [(market_end - 650, "won", large_bet)],
        "small": [(market_end - 602, "won", dict(usd=UNIT, shares=10 * UNIT))],
        "gambler": [
            (market_end - 603, "won", large_bet),
            *((market_end - 700 - n, "lost", large_bet) for n in range(30)),
        ],
        "loser": [
            (market_end - 604, "lost", large_bet),
            (market_end - 605, "unknown", large_bet),
            (market_end - 606, "won", dict(shares=0)),
        ],
    }
    fills = [
        make_sell_fill(offset_seconds, counterparty, wallet_id, token=outcome, **size)
        for wallet_id, bets in enumerate(wallets.values())
        for offset_seconds, outcome, size in bets
    ]
    fills.append(
        make_sell_fill(
            market_end - 649,
            list(wallets).index("sold at once"),
            counterparty,
            token="won",
            **large_bet,
        )
    )
    scored_wallets = unusual_wallets(
        create_dataframe(spark, FILLS, fills),
        create_dataframe(
            spark,
            TOKENS,
            [make_token("won", "m", winner=True), make_token("lost", "m")],
        ),
        create_dataframe(
            spark, MARKETS, [market("m", end_date_iso="2026-04-11T00:00:00Z")]
        ),
    )
    scores_by_address = dict(values(scored_wallets, "address", "score"))
    scores = {
        name: scores_by_address[address(wallet_id)]
        for wallet_id, name in enumerate(wallets)
    }

    assert scores.pop("insider") > 0.9 and scores.pop("sold at once") == 0
    assert scores.pop("loser") == scores_by_address[address(counterparty)] == 0
    assert all(0 < score < 0.4 for score in scores.values())
