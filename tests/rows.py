"""Test data builders. All addresses, hashes and event topics are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from fillhouse.sources import tables as T

INPUT_TABLES = (
    *T.STORE_TABLES,
    T.RAW_LOGS,
    T.RAW_BLOCKS,
    T.LISTING_PAGES,
    T.LOOKUP_RESPONSES,
    T.EXCHANGE_CONTRACTS,
    T.EVENT_LAYOUTS,
)

BASE_EPOCH_SECONDS = 1_772_409_600
BASE_DATETIME = datetime(2026, 3, 2)
UNIT = 1_000_000

CONTRACTS = {"v1": "0x" + "c1" * 20, "v2": "0x" + "c2" * 20}
TOPICS = {"v1": "0x" + "e1" * 32, "v2": "0x" + "e2" * 32}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    T.AMOUNT: pa.decimal128(38, 0),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def address(number: int) -> str:
    return f"0x{number:040x}"


def make_tx_hash(number: int) -> str:
    return f"0x{number:064x}"


def fill(
    number: int,
    *,
    usd=55 * UNIT,
    shares=100 * UNIT,
    side=0,
    maker=1,
    taker=2,
    token="1001",
    **other,
) -> dict:
    maker_amount, taker_amount = (usd, shares) if side == 0 else (shares, usd)
    return {
        "transaction_hash": make_tx_hash(number),
        "log_index": 0,
        "block_number": number,
        "block_timestamp": BASE_EPOCH_SECONDS + number,
        "exchange": CONTRACTS["v2"],
        "exchange_name": "exchange_v2",
        "exchange_version": "v2",
        "order_hash": make_tx_hash(number),
        "maker": address(maker),
        "taker": address(taker),
        "maker_side": side,
        "token_id": token,
        "maker_amount_filled": Decimal(maker_amount),
        "taker_amount_filled": Decimal(taker_amount),
        "fee": Decimal(0),
    } | other


def make_sell_fill(number: int, seller: int, buyer: int, **other) -> dict:
    return fill(number, side=1, maker=seller, taker=buyer, **other)


def encode_abi_words(*values: int) -> str:
    return "0x" + "".join(f"{value:064x}" for value in values)


def raw_log(
    number: int,
    *,
    version="v2",
    side=0,
    token=1001,
    amounts=(55 * UNIT, 100 * UNIT, 0),
    **other,
) -> dict:
    """Build a raw event log that decodes to `fill(number)` by default."""
    v1_assets = (0, token) if side == 0 else (token, 0)
    return {
        "arrival_seq": number,
        "block_number": number,
        "transaction_hash": make_tx_hash(number),
        "log_index": 0,
        "address": CONTRACTS[version],
        "data": (
            encode_abi_words(side, token, *amounts, 0, 0)
            if version == "v2"
            else encode_abi_words(*v1_assets, *amounts)
        ),
        "topic0": TOPICS[version],
        "topic1": make_tx_hash(number),
        "topic2": make_tx_hash(1),
        "topic3": make_tx_hash(2),
        "removed": False,
        "received_at": BASE_DATETIME,
    } | other


def make_block_header(number: int | None, raw_timestamp: str | None = None) -> dict:
    return {
        "block_number": number,
        "block_timestamp": (
            str(BASE_EPOCH_SECONDS + number) if raw_timestamp is None else raw_timestamp
        ),
    }


def market(condition_id: str, **other) -> dict:
    row = {
        "condition_id": condition_id,
        "question": f"{condition_id}?",
        "tags": [],
        "source": "clob",
    }
    return row | {"updated_at": BASE_DATETIME} | other


def make_token(token_id: str, condition_id: str, **other) -> dict:
    row = {
        "token_id": token_id,
        "condition_id": condition_id,
        "outcome": "Yes",
        "outcome_index": 0,
    }
    return row | {"updated_at": BASE_DATETIME} | other


def make_checkpoint(mode: str, last_block: int, rows_seen: int = 0) -> dict:
    row = {
        "stream": f"order_filled:{mode}",
        "last_block": last_block,
        "rows_seen": rows_seen,
    }
    return row | {"updated_at": BASE_DATETIME}


def make_listing_page(number: int, *entries, next_cursor="LTE=", **other) -> dict:
    return {
        "page_id": number,
        "crawl_id": 1,
        "request_cursor": "MA==",
        "fetched_at": BASE_DATETIME + timedelta(minutes=number),
        "body": json.dumps({"data": entries, "next_cursor": next_cursor}),
    } | other


def make_lookup_response(number: int, *entries, **other) -> dict:
    return {
        "response_id": number,
        "fetched_at": BASE_DATETIME,
        "body": json.dumps(entries),
    } | other


def create_arrow_table(table: T.Table, rows) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.fields.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_dataframe(spark, table: T.Table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def append_data_file(folder, table: T.Table, rows) -> None:
    """Write the rows to a new Parquet file in the table's directory."""
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows), table_dir / f"{uuid4().hex}.parquet"
    )


def write_test_store(folder, **rows_by_table) -> str:
    """Write the store and feed tables. Omitted tables are empty, except the exchange config, which has defaults."""
    default_rows = {
        "exchange_contracts": [
            {"address": addr, "exchange_name": f"exchange_{v}", "exchange_version": v}
            for v, addr in CONTRACTS.items()
        ],
        "event_layouts": [
            {"topic0": topic, "exchange_version": v} for v, topic in TOPICS.items()
        ],
    }
    assert rows_by_table.keys() <= {table.name for table in INPUT_TABLES}
    for table in INPUT_TABLES:
        append_data_file(
            folder, table, (default_rows | rows_by_table).get(table.name, [])
        )
    return str(folder)
