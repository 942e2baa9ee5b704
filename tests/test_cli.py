import json

import pytest

from fillhouse import Store
from fillhouse.cli import main
from fillhouse.sources.tables import FILLS
from tests.compare import values
from tests.rows import (
    CONTRACTS,
    TOPICS,
    make_lookup_response,
    make_block_header,
    make_listing_page,
    raw_log,
    write_test_store,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    feeds_dir = write_test_store(
        tmp_path / "feeds",
        raw_logs=[
            raw_log(1),
            raw_log(2, token=7),
            raw_log(3, version="v1"),
            raw_log(4, side=9),
        ],
        raw_blocks=[make_block_header(1), make_block_header(100)],
        clob_pages=[
            make_listing_page(
                1,
                {
                    "condition_id": "a",
                    "question": "Listed?",
                    "tokens": [{"token_id": "1001"}],
                },
            )
        ],
        gamma_responses=[
            make_lookup_response(
                1, {"conditionId": "b", "question": "Looked up?", "clobTokenIds": "[7]"}
            )
        ],
    )

    def run_cli(*args: str) -> str:
        main(["--store", str(tmp_path / "store"), "--feeds", feeds_dir, *args])
        return " ".join(capsys.readouterr().out.split())

    return run_cli


def test_sync_then_query_report_and_export(spark, run, tmp_path):
    assert "markets 2 tokens 2 fills 3 unmatched_fills 0" in run(
        "sync", "--contracts", "all"
    )
    assert "order_filled:all: block 36, 3 rows, updated 20" in run("stats")
    assert "Looked up?" in run(
        "query", "SELECT question FROM trades_mat ORDER BY 1 DESC", "--limit", "1"
    )
    assert run("export", "--out", str(tmp_path / "export")).count(".parquet") == 4
    assert "invalid_side" in run("report", "decode_summary")

    assert "fills 3" in run(
        "--store", str(tmp_path / "restored"), "restore", str(tmp_path / "export")
    )

    run("report", "token_trades", "--token-id", "7", "--out", str(tmp_path / "report"))
    assert values(spark.read.parquet(str(tmp_path / "report")), "block_number") == [2]


def test_stages_run_individually(run):
    assert "inserted=1" in run("chain", "--max-blocks", "1")
    assert "inserted=1" in run("chain", "--to-block", "9")
    assert "|v2 |9 |checkpoint" in run("plan")
    assert "rows=0" in run("trades", "--drop-unmatched")
    assert "resolved=1" in run("markets", "--backfill")
    assert "rows=2" in run("trades", "--drop-unmatched", "--refresh")
    run("stream", "logs")
    assert "/data/order_fills/" in run("compact")
    assert "fills 3" in run("stats")


def test_validation_and_repair_commands(run):
    run("chain")
    assert "missing_in_store" not in run("reconcile")
    assert "|2 |missing|1 |1 |" in run("preview", "headers")
    run("rollback-reorgs")
    assert "|false |2 |" in run("repair-times")
    output = run("quarantine")
    assert "|invalid_side|1 |" in output and "unreadable_pages 0" in output


def test_streaming_tables_are_queryable(run):
    run("stream", "last-prices")
    assert "|0.55 |" in run(
        "query", "SELECT price FROM last_prices WHERE token_id = '7'"
    )
    run("chain")
    run("stream", "positions")
    assert "|4 |" in run("query", "SELECT sum(legs) FROM positions")


def test_user_errors_exit_with_message(run):
    with pytest.raises(SystemExit, match="Path does not exist"):
        run("stats")
    with pytest.raises(SystemExit, match="Path does not exist"):
        run("--feed-format", "orc", "stream", "logs")
    with pytest.raises(SystemExit, match="daily_volume takes no address"):
        run("report", "daily_volume", "--address", "0xab")


def test_reads_json_lines_feeds(spark, tmp_path):
    row_by_feed = {
        "raw_logs": raw_log(1, received_at="2026-03-02T00:00:00"),
        "raw_blocks": make_block_header(100),
        "exchange_contracts": {
            "address": CONTRACTS["v2"],
            "exchange_name": "main",
            "exchange_version": "v2",
        },
        "event_layouts": {"topic0": TOPICS["v2"], "exchange_version": "v2"},
    }
    for name, row in row_by_feed.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(row))

    main(
        [
            "--store",
            str(tmp_path / "store"),
            "--feeds",
            str(tmp_path),
            "--feed-format",
            "json",
            "chain",
        ]
    )

    assert values(
        Store(spark, str(tmp_path / "store")).read(FILLS), "exchange_name", "token_id"
    ) == [("main", "1001")]
