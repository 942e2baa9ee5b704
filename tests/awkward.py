"""Synthetic store tables and feeds for the tests, with many ties, skewed keys and corrupted text."""

import json
import random
from datetime import timedelta
from decimal import Decimal

from tests import rows
from tests.rows import BASE_EPOCH_SECONDS, UNIT

TOKEN_IDS = [
    2**256 - 1,
    2**255 + 12345,
    10**40,
    2**64,
    10**18,
    999_999_999,
    9,
    10,
    *range(100, 132),
]
QUESTIONS = [
    "Will it rain?",
    "will it rain?",
    "Will it rain? ",
    "Café\nopen?",
    "Café?",
    "～",
    "😀",
    None,
]

FLAGS = [
    True,
    False,
    None,
    "",
    " ",
    "true",
    " YES ",
    "1",
    "2",
    "no",
    0,
    2,
    -0.5,
    0.0,
    [],
    [0],
    {},
    {"a": None},
]
VALID_NUMBERS = [
    0,
    5,
    0.01,
    1e-7,
    True,
    False,
    None,
    "0.5",
    " 1e-2 ",
    "+.5",
    "-3.",
    "\t7\n",
    10**40,
]
INVALID_NUMBERS = [
    "1d",
    "1f",
    " ",
    "nan",
    "inf",
    "0x10",
    "1_000",
    "1,5",
    ".",
    "1e",
    "٣",
    [],
    {},
    [1],
]
TEXTS = [
    *QUESTIONS,
    "",
    "~",
    '~"quoted" \\',
    "null",
    "true",
    "12",
    "[1]",
    '{"a": "b"}',
    "\\",
]
ABSENT = object()


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "order_fills": _fills(rng),
        "markets": [_market(rng, index) for index in range(9)],
        "tokens": [
            _token(rng, index, token_id)
            for index, token_id in enumerate(TOKEN_IDS[:16])
        ],
        "checkpoints": [
            rows.make_checkpoint("v2", 420, 17),
            rows.make_checkpoint("both", 5_000, 3),
        ],
        "raw_logs": _logs(rng),
        "raw_blocks": _headers(rng),
        "clob_pages": _pages(rng),
        "gamma_responses": _lookup_responses(rng),
    }


def _skewed_choice(rng, values):
    """Pick the first value a third of the time; otherwise sample with a bias towards earlier values."""
    return (
        values[0]
        if rng.random() < 1 / 3
        else values[int(len(values) * rng.random() ** 2)]
    )


def _choice_with_edge_cases(rng, typical_values, edge_cases, rate=0.04):
    return rng.choice(edge_cases if rng.random() < rate else typical_values)


def _drop_absent_fields(**fields) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}


def _fills(rng) -> list[dict]:
    # Offsets straddle every time boundary used by the queries. Timestamps are independent of block order.
    offsets = [
        0,
        1,
        59,
        60,
        61,
        300,
        301,
        1_800,
        1_801,
        3_599,
        3_600,
        3_601,
        83_000,
        86_399,
    ]
    fills = {}
    for _ in range(1_500):
        tx_number = rng.randrange(600)
        shares = _choice_with_edge_cases(
            rng, [10 * UNIT, 10 * UNIT, 30 * UNIT, 7_654_321], [0, 0, 1, 2**70 + 1]
        )
        timestamp = (
            BASE_EPOCH_SECONDS
            + _skewed_choice(rng, [1, 0, 2, 6, 7, 30]) * 86_400
            + rng.choice(offsets)
        )
        fill = rows.fill(
            tx_number,
            shares=shares,
            usd=_choice_with_edge_cases(
                rng, [shares * rng.randrange(11) // 10], [0, 3 * shares, shares // 3]
            ),
            side=rng.randrange(2),
            maker=_skewed_choice(rng, range(1, 60)),
            taker=_skewed_choice(rng, [2, 1, *range(3, 60)]),
            token=str(_skewed_choice(rng, TOKEN_IDS)),
            log_index=rng.randrange(6),
            block_number=tx_number // 3 * 3,
            block_timestamp=_choice_with_edge_cases(rng, [timestamp], [None]),
            order_hash=rows.make_tx_hash(_skewed_choice(rng, range(200))),
            exchange_name=rng.choice(["exchange_v2", "exchange_v2", "unknown"]),
            exchange_version=rng.choice(["v1", "v2"]),
            fee=Decimal(rng.choice([0, 0, 1_234])),
        )
        fills[tx_number, fill["log_index"]] = fill
    return list(fills.values())


def _market(rng, index: int) -> dict:
    return rows.market(
        f"m{index}" if index else "",
        question=rng.choice(QUESTIONS),
        description=rng.choice([None, "stored"]),
        market_slug=rng.choice([None, "slug"]),
        neg_risk=rng.choice([None, True, False]),
        maker_base_fee=0.5,
        tags=rng.choice([[], [None], ["a", "a", "A"], ["a ", None, "b"], ["b"]]),
    )


def _token(rng, index: int, token_id: int) -> dict:
    return rows.make_token(
        str(token_id),
        f"m{[1, 1, 1, 2, 2, 3, 4, 4, 5, 5, 6, 6, 50, 50, 7, 7][index]}",
        outcome=rng.choice(["Yes", "No", "NO", None]),
        price=0.5,
        winner=rng.choice([True, False, False, None]),
    )


def _logs(rng) -> list[dict]:
    logs = []
    for step in range(700):
        tx_number = rng.randrange(400, 900)
        large_amounts = [
            2**56 - 1,
            2**56,
            2**60 - 1,
            2**60,
            2**120 + 1,
            10**38,
            2**256 - 1,
        ]
        amounts = [
            _choice_with_edge_cases(rng, [UNIT, 3 * UNIT, 0], large_amounts)
            for _ in range(3)
        ]
        log = rows.raw_log(
            tx_number,
            version=rng.choice(["v1", "v2", "v2"]),
            side=_choice_with_edge_cases(rng, [0, 1], [2, 256, 2**200]),
            token=_choice_with_edge_cases(
                rng,
                TOKEN_IDS,
                [0, rng.getrandbits(256), rng.getrandbits(130)],
                rate=0.2,
            ),
            amounts=amounts,
            arrival_seq=step * 3,
            block_number=_choice_with_edge_cases(
                rng, [tx_number // 3 * 3], [tx_number + 70, tx_number - 70], rate=0.1
            ),
            removed=_choice_with_edge_cases(rng, [False, None], [True], rate=0.08),
            received_at=rows.BASE_DATETIME
            + timedelta(hours=step // 5 + rng.randrange(30)),
        )
        address, data = log["address"], log["data"]
        log["address"] = _choice_with_edge_cases(
            rng,
            [address],
            [*rows.CONTRACTS.values(), address.upper(), "0xbad"],
            rate=0.2,
        )
        corrupted = [
            data[:-1],
            data + "zz",
            data[:70] + rng.choice("gé٣-") + data[71:],
            " " + data,
        ]
        log["data"] = _choice_with_edge_cases(
            rng, [data], [*corrupted, rows.encode_abi_words(*range(1, 8))], rate=0.1
        )
        for name in (
            "transaction_hash",
            "data",
            "topic0",
            "topic1",
            "topic2",
            "topic3",
        ):
            log[name] = _choice_with_edge_cases(
                rng, [log[name]], [log[name].upper(), log[name][2:]], rate=0.1
            )
            if name != "transaction_hash":
                log[name] = _choice_with_edge_cases(
                    rng, [log[name]], [None, "", "0x", "0xabc"], rate=0.02
                )
        logs += [log] * _choice_with_edge_cases(rng, [1], [2, 30])
    rng.shuffle(logs)
    return logs


def _headers(rng) -> list[dict]:
    headers = [
        rows.make_block_header(None, "5"),
        {"block_number": 940, "block_timestamp": None},
    ]
    for block_number in rng.choices(range(0, 900, 3), k=500):
        timestamp = BASE_EPOCH_SECONDS + block_number + rng.randrange(2)
        parseable = [
            str(timestamp),
            hex(timestamp),
            f"0x{timestamp:030X}",
            f"{timestamp:030d}",
        ]
        unparseable = [
            "",
            "0x",
            f"0X{timestamp:x}",
            f" {timestamp}",
            f"{timestamp}\n",
            f"+{timestamp}",
            "-5",
            "1e9",
        ]
        unparseable += [hex(2**63), "9" * 19]
        headers.append(
            rows.make_block_header(
                block_number,
                _choice_with_edge_cases(rng, parseable, unparseable, rate=0.3),
            )
        )
    return headers


def _condition_id(rng):
    return _choice_with_edge_cases(
        rng,
        [_skewed_choice(rng, [f"m{index}" for index in range(1, 14)])],
        ["", None, ABSENT, 7, ["m1"]],
        0.1,
    )


def _text(rng):
    return _choice_with_edge_cases(
        rng, [*TEXTS, ABSENT], [0, 1.5, False, [], {"url": "x"}], rate=0.02
    )


def _number(rng):
    return _choice_with_edge_cases(
        rng, [*VALID_NUMBERS, "", ABSENT], INVALID_NUMBERS, rate=0.06
    )


def _token_id(rng, candidates):
    token_id = rng.choice(candidates)
    return _choice_with_edge_cases(
        rng, [token_id, str(token_id)], [None, "", 0, "0"], rate=0.2
    )


def _listing_entry(rng):
    tokens = [
        _drop_absent_fields(
            token_id=_choice_with_edge_cases(
                rng, [_token_id(rng, TOKEN_IDS[6:22])], [ABSENT]
            ),
            outcome=_text(rng),
            price=_choice_with_edge_cases(rng, [*VALID_NUMBERS, ABSENT], ["", "even"]),
            winner=rng.choice(FLAGS),
        )
        for _ in range(rng.randrange(4))
    ]
    entry = _drop_absent_fields(
        rewards={"question": 7, "tokens": [{"token_id": "5"}]},
        condition_id=_condition_id(rng),
        question=_text(rng),
        Question=rng.choice([1, ABSENT]),
        icon=_text(rng),
        active=_choice_with_edge_cases(rng, [True], FLAGS, rate=0.4),
        neg_risk=rng.choice(FLAGS),
        minimum_tick_size=_number(rng),
        taker_base_fee=_number(rng),
        tags=rng.choice(
            [
                ABSENT,
                None,
                "",
                "solo",
                ["b", "a", "b", 2026, 10**30, ""],
                [],
                5,
                {"a": 1},
                True,
            ]
        ),
        tokens=_choice_with_edge_cases(
            rng,
            [tokens, [None, *tokens], ["9", [], *tokens]],
            [None, ABSENT, "x", {"token_id": "9"}],
            0.1,
        ),
        source="elsewhere",
    )
    return _choice_with_edge_cases(rng, [entry], [None, 3, "m1", [entry]])


def _maybe_corrupt_json(rng, payload) -> str | None:
    body = json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    malformed = [
        None,
        "",
        "null",
        "<html>",
        body[:-1],
        body[: len(body) // 2],
        body + "]",
        body + " x",
        body * 2,
    ]
    return _choice_with_edge_cases(
        rng,
        [body, f" {body}\n"],
        [*malformed, body.replace('"', "'"), json.dumps(body)],
        rate=0.12,
    )


def _pages(rng) -> list[dict]:
    pages = []
    for crawl_id in range(30):
        cursors = ["MA==", *(f"c{step}" for step in range(rng.randrange(6))), "LTE="]
        for cursor, next_cursor in zip(cursors, cursors[1:]):
            for _ in range(_choice_with_edge_cases(rng, [1], [0, 2], rate=0.15)):
                entries = [_listing_entry(rng) for _ in range(rng.randrange(1, 7))]
                payload = _drop_absent_fields(
                    data=_choice_with_edge_cases(rng, [entries], [[], None, "[1]", {}]),
                    next_cursor=_choice_with_edge_cases(
                        rng, [next_cursor], [*cursors, "", None, ABSENT, 4], rate=0.25
                    ),
                )
                pages.append(
                    rows.make_listing_page(
                        len(pages),
                        crawl_id=crawl_id,
                        request_cursor=cursor,
                        body=_maybe_corrupt_json(rng, payload),
                    )
                )
    return pages


def _lookup_entry(rng):
    def make_array_field(values):
        encoded = json.dumps(values)
        return _choice_with_edge_cases(
            rng,
            [encoded, values],
            [ABSENT, None, "", [], "[]", encoded[:-1], encoded + "x", '"9"', "{}"],
            rate=0.3,
        )

    def make_token_ids():
        return make_array_field(
            [_token_id(rng, TOKEN_IDS[:32]) for _ in range(rng.randrange(4))]
        )

    entry = _drop_absent_fields(
        conditionId=_choice_with_edge_cases(
            rng, [_condition_id(rng)], [ABSENT, "", 0, False], rate=0.3
        ),
        condition_id=rng.choice([ABSENT, _condition_id(rng)]),
        question=_text(rng),
        slug=_text(rng),
        market_slug=_text(rng),
        negRisk=rng.choice(FLAGS),
        neg_risk=True,
        orderMinSize=_number(rng),
        taker_base_fee="ignored",
        tags=[{"label": "ignored"}],
        clobTokenIds=make_token_ids(),
        clob_token_ids=make_token_ids(),
        outcomes=make_array_field(
            rng.choices(["Yes", 'N"o', "", None, 0, 12], k=rng.randrange(4))
        ),
    )
    return _choice_with_edge_cases(rng, [entry], [None, 3, "m1"])


def _lookup_responses(rng) -> list[dict]:
    responses = []
    for index in range(80):
        entries = [_lookup_entry(rng) for _ in range(rng.randrange(4))]
        envelopes = [
            entries,
            {"markets": entries},
            {"data": entries},
            {"markets": 2, "data": entries},
        ]
        payload = _choice_with_edge_cases(
            rng,
            envelopes,
            [{"markets": [], "data": entries}, {"error": "busy"}],
            rate=0.1,
        )
        responses.append(
            rows.make_lookup_response(index, body=_maybe_corrupt_json(rng, payload))
        )
    return responses
