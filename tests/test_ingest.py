"""Test decoding and normalisation against hand-computed results. The malformed logs and entries are synthetic."""

import json

import pytest

from fillhouse import Feeds
from fillhouse.ingest import crawls, entries, listing, logs, lookups, refetch
from fillhouse.sources.exchanges import MAX_SETTINGS_ROWS
from fillhouse.sources.tables import (
    LISTING_PAGES,
    LOOKUP_RESPONSES,
    RAW_BLOCKS,
    RAW_LOGS,
)
from tests.compare import values
from tests.rows import (
    CONTRACTS,
    TOPICS,
    UNIT,
    make_lookup_response,
    fill,
    create_dataframe,
    make_block_header,
    make_listing_page,
    raw_log,
    encode_abi_words,
    write_test_store,
)


@pytest.fixture(scope="module")
def exchanges(spark, empty_folder):
    return Feeds(spark, empty_folder).exchanges


def test_decode_logs_normalises_hex_case_and_prefix(spark, exchanges):
    canonical = raw_log(7)
    hex_fields = ["transaction_hash", "data", "topic0", "topic1", "topic2", "topic3"]
    uppercase = canonical | {
        name: canonical[name].upper() for name in [*hex_fields, "address"]
    }
    unprefixed = canonical | {name: canonical[name][2:] for name in hex_fields}

    logs_df = create_dataframe(spark, RAW_LOGS, [canonical, uppercase, unprefixed])
    decoded_df = logs.decode_logs(
        logs_df,
        create_dataframe(
            spark, RAW_BLOCKS, [make_block_header(7), make_block_header(7)]
        ),
        exchanges,
    )

    assert [row.asDict() for row in decoded_df.drop("arrival_seq").collect()] == [
        fill(7)
    ] * 3


def test_decodes_side_and_token_for_both_event_layouts(spark, exchanges):
    raw_logs = [
        raw_log(1, side=1, token=2**256 - 1, amounts=(2**70, 10**38 - 1, 0)),
        raw_log(2, version="v1", side=0, token=777),
        raw_log(3, version="v1", side=1, token=777),
        raw_log(4, version="v1", side=1, token=0, address="0xElsewhere"),
    ]
    decoded_df = logs.decode_logs(
        create_dataframe(spark, RAW_LOGS, raw_logs),
        create_dataframe(spark, RAW_BLOCKS, []),
        exchanges,
    )

    assert values(
        decoded_df,
        "arrival_seq",
        "exchange_name",
        "maker_side",
        "token_id",
        "taker_amount_filled",
    ) == [
        (1, "exchange_v2", 1, str(2**256 - 1), 10**38 - 1),
        (2, "exchange_v1", 0, "777", 100 * UNIT),
        (3, "exchange_v1", 1, "777", 100 * UNIT),
        (4, "unknown", 0, "0", 100 * UNIT),
    ]
    assert values(decoded_df, "block_timestamp") == [None] * 4


def test_rejected_logs_report_first_matching_reason(spark, exchanges):
    cases = {
        "removed": dict(removed=True, topic1=None),
        "too_few_topics": dict(topic3="", topic0="0x01"),
        "unknown_topic": dict(topic0="0x01", data=None),
        "short_data": dict(data="0x" + "z" * (7 * 64 - 1)),
        "bad_hex": dict(data=encode_abi_words(5, 1, 1, 1)[:-1] + "z" * 193),
        "no_collateral_leg": dict(
            version="v1", data=encode_abi_words(1, 2, 10**38, 1, 1)
        ),
        "invalid_side": dict(side=2, amounts=(10**38, 1, 1)),
        "amount_overflow": dict(amounts=(1, 1, 10**38)),
    }
    invalid_logs = [
        raw_log(i, **overrides) for i, overrides in enumerate(cases.values())
    ]
    log_with_bad_unused_words = raw_log(
        99, data=encode_abi_words(0, 1, 1, 1, 1) + "z" * 128
    )

    rejected_df = logs.rejected_logs(
        create_dataframe(spark, RAW_LOGS, [*invalid_logs, log_with_bad_unused_words]),
        exchanges,
    )

    expected = [log | {"reason": reason} for log, reason in zip(invalid_logs, cases)]
    assert [
        row.asDict() for row in rejected_df.orderBy("arrival_seq").collect()
    ] == expected


def test_mode_filter_requires_matching_contract_and_event(spark, exchanges):
    mixed_version_log = raw_log(3, address=CONTRACTS["v2"], topic0=TOPICS["v1"])
    logs_df = create_dataframe(
        spark,
        RAW_LOGS,
        [
            raw_log(1, version="v1"),
            raw_log(2),
            mixed_version_log,
            raw_log(4, address="0x0"),
        ],
    )

    for mode, expected in {
        "v1": [1],
        "v2": [2],
        "all": [1, 2, 3],
        "both": [1, 2, 3],
    }.items():
        assert (
            values(logs_df.filter(exchanges.matches(mode)), "arrival_seq") == expected
        )
    with pytest.raises(ValueError, match="v3"):
        exchanges.matches("v3")


def test_rejects_settings_exceeding_row_limit(spark, tmp_path):
    layouts = [
        {"topic0": hex(n), "exchange_version": "v2"}
        for n in range(MAX_SETTINGS_ROWS + 1)
    ]
    with pytest.raises(ValueError, match="limited"):
        Feeds(
            spark, write_test_store(tmp_path, event_layouts=layouts)
        ).exchanges.layout()


def test_listing_tokens_preserve_outcome_index_and_id_precision(spark):
    tokens = [
        {"token_id": ""},
        None,
        {"token_id": 2**255, "winner": 2},
        {"token_id": "0", "winner": "2"},
    ]
    entries_df = listing.parse_listing_entries(
        create_dataframe(
            spark,
            LISTING_PAGES,
            [make_listing_page(1, {"condition_id": "m", "tokens": tokens})],
        )
    )

    actual = values(
        entries.get_valid_tokens(entries_df), "outcome_index", "token_id", "winner"
    )
    assert actual == [(2, str(2**255), True), (3, "0", False)]


def test_rejected_entries_keep_full_payload_and_yield_no_tokens(spark):
    valid_token = {"token_id": "1"}
    invalid_entries = {
        "bad_condition_id": ["not", "an object"],
        "bad_text": {"condition_id": "m", "question": 404, "minimum_tick_size": "1d"},
        "bad_float": {
            "condition_id": "m",
            "minimum_tick_size": "1d",
            "note": 'a "b" \\',
            "tokens": [valid_token],
        },
        "bad_token": {
            "condition_id": "m",
            "tokens": [valid_token, {"token_id": 2**255, "price": ""}],
        },
    }
    entries_df = listing.parse_listing_entries(
        create_dataframe(
            spark, LISTING_PAGES, [make_listing_page(1, *invalid_entries.values())]
        )
    )

    assert {
        row.reason: json.loads(row.entry)
        for row in entries.get_rejected_entries(entries_df).collect()
    } == invalid_entries
    assert (
        entries.get_valid_markets(entries_df).isEmpty()
        and entries.get_valid_tokens(entries_df).isEmpty()
    )


def test_duplicate_json_keys_use_last_value(spark):
    body = '{"data": 1, "data": [{"condition_id": 5, "x": 1, "condition_id": "m", "x": [], "x": null, "X": true}]}'
    pages_df = create_dataframe(spark, LISTING_PAGES, [make_listing_page(1, body=body)])

    assert values(
        entries.get_valid_markets(listing.parse_listing_entries(pages_df)),
        "condition_id",
    ) == ["m"]
    assert values(listing.schema_drift(pages_df), "field", "json_type", "entries") == [
        ("X", "boolean", 1),
        ("condition_id", "text", 1),
        ("x", "null", 1),
    ]


def test_lookup_token_ids_match_outcomes_by_position(spark):
    entry = {
        "conditionId": "",
        "condition_id": "m",
        "clobTokenIds": f'["", {2**255}, "7"]',
        "outcomes": '["a", 1]',
    }
    malformed_entry = {"conditionId": "n", "clobTokenIds": '["8"] and more'}
    entries_df = lookups.parse_lookup_entries(
        create_dataframe(
            spark, LOOKUP_RESPONSES, [make_lookup_response(1, entry, malformed_entry)]
        )
    )

    assert values(entries.get_valid_markets(entries_df), "condition_id") == ["m", "n"]
    assert values(
        entries.get_valid_tokens(entries_df), "outcome_index", "token_id", "outcome"
    ) == [
        (1, str(2**255), "1"),
        (2, "7", None),
    ]


def test_crawl_summary_handles_long_and_cyclic_pagination(spark):
    cursors_by_crawl = {
        1: ["MA==", *map(str, range(150)), "LTE="],
        2: ["MA==", *map(str, range(40)), "17"],
        3: ["MA==", "a", "MA=="],
        4: ["MA==", "MA=="],
        5: ["MA==", "lost"],
        6: ["a", "b", "a"],
    }
    links = [
        (crawl_id, *pair)
        for crawl_id, cursors in cursors_by_crawl.items()
        for pair in zip(cursors, cursors[1:])
    ]
    pages = [
        make_listing_page(
            page_id,
            {},
            {},
            crawl_id=crawl_id,
            request_cursor=cursor,
            next_cursor=next_cursor,
        )
        for page_id, (crawl_id, cursor, next_cursor) in enumerate(links)
    ]

    assert values(
        crawls.summarize_crawls(create_dataframe(spark, LISTING_PAGES, pages))
    ) == [
        (1, 151, 302, "last_page"),
        (2, 41, 82, "stuck"),
        (3, 3, 6, "stuck"),
        (4, 2, 4, "stuck"),
        (5, 1, 2, "missing_page"),
        (6, 0, 0, "missing_page"),
    ]


def test_refetch_worklist_classifies_malformed_bodies(spark):
    bodies = [
        None,
        "null",
        " \n",
        ' {"data": [',
        "[] trailing",
        "<html>502</html>",
        "{}",
        "[" * 2_000 + "]" * 2_000,
    ]
    pages_df = create_dataframe(
        spark,
        LISTING_PAGES,
        [make_listing_page(i, body=body) for i, body in enumerate(bodies)],
    )
    responses_df = create_dataframe(
        spark,
        LOOKUP_RESPONSES,
        [make_lookup_response(i, body=body) for i, body in enumerate(bodies)],
    )
    problems = list(
        enumerate(["missing", "missing", "empty", "broken", "broken", "not_json"])
    )
    actual = values(
        refetch.refetch_worklist(pages_df, responses_df), "source", "body_id", "problem"
    )

    assert actual == [
        (source, *problem) for source in ("clob", "gamma") for problem in problems
    ]
