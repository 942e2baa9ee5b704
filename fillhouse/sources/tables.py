"""Schemas, keys and file layouts for the store's tables and the raw feeds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fillhouse.functions.ids import ID_COLUMNS, packed, unpack_ids

PARTITION_COLUMN = "period"

# Hashes and addresses compress poorly with Snappy, and do not benefit from higher ZSTD levels.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table definition.

    Attributes:
        fields: Ordered mapping of column name to Spark type.
        folder_by: SQL expression for a row's numeric partition value.
        cluster_by: SQL expression for the clustering key, used to co-locate rows in files.
        sort_by: Columns to sort each cluster by within a file.
    """

    name: str
    fields: Mapping[str, str]
    key: tuple[str, ...] = ()
    folder_by: str | None = None
    cluster_by: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.fields.items())

    def read(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read `paths` with the declared schema, or return an empty DataFrame if there are none."""
        if paths:
            return spark.read.schema(self.schema).parquet(*paths)
        null_exprs = (
            f"cast(null as {dtype}) as `{name}`" for name, dtype in self.fields.items()
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)

    def write(self, df: DataFrame, output_dir: str, is_clustered: bool = False) -> None:
        """Write `df` to a new directory as ZSTD Parquet, using the table's schema and layout."""
        df = df.selectExpr(
            *(
                f"cast(`{name}` as {dtype}) `{name}`"
                for name, dtype in self.fields.items()
            )
        )
        partition_cols = [PARTITION_COLUMN] if self.folder_by else []
        if self.folder_by:
            df = df.withColumn(PARTITION_COLUMN, expr(self.folder_by))
        if self.cluster_by:
            df = df.withColumn("cluster", expr(self.cluster_by))
            # Unlike repartitioning, rebalancing splits a skewed cluster across several tasks.
            df = df if is_clustered else packed(df).hint("rebalance", "cluster")
            # Packed rows take less memory to sort, but IDs only sort correctly as strings.
            df = packed(df) if ID_COLUMNS.isdisjoint(self.sort_by) else unpack_ids(df)
            df = unpack_ids(
                df.sortWithinPartitions(*partition_cols, "cluster", *self.sort_by)
            ).drop("cluster")
        df.write.partitionBy(partition_cols).options(**PARQUET_OPTIONS).parquet(
            output_dir
        )


# Exact amount in base units; 1,000,000 units equal one dollar or one share.
AMOUNT = "decimal(38,0)"

FILL_KEY = ("transaction_hash", "log_index")

MARKET_TEXT_COLUMNS = (
    "question_id",
    "question",
    "description",
    "market_slug",
    "end_date_iso",
    "game_start_time",
    "icon",
)
MARKET_FLAG_COLUMNS = (
    "active",
    "closed",
    "archived",
    "accepting_orders",
    "neg_risk",
    "enable_order_book",
)
MARKET_NUMERIC_COLUMNS = (
    "minimum_tick_size",
    "minimum_order_size",
    "maker_base_fee",
    "taker_base_fee",
)

MARKETS = Table(
    "markets",
    {
        "condition_id": "string",
        **{name: "string" for name in MARKET_TEXT_COLUMNS if name != "icon"},
        **dict.fromkeys(MARKET_FLAG_COLUMNS, "boolean"),
        **dict.fromkeys(MARKET_NUMERIC_COLUMNS, "double"),
        "icon": "string",
        "tags": "array<string>",
        "source": "string",
        "updated_at": "timestamp_ntz",
    },
    key=("condition_id",),
)

TOKENS = Table(
    "tokens",
    {
        "token_id": "string",
        "condition_id": "string",
        "outcome": "string",
        "outcome_index": "int",
        "price": "double",
        "winner": "boolean",
        "updated_at": "timestamp_ntz",
    },
    key=("token_id",),
)

MARKET_COLUMNS = [name for name in MARKETS.columns if name != "updated_at"]
TOKEN_COLUMNS = [name for name in TOKENS.columns if name != "updated_at"]

# Clustered by block range, so a correction near the chain head rewrites few files.
FILLS = Table(
    "order_fills",
    {
        "transaction_hash": "string",
        "log_index": "int",
        "block_number": "bigint",
        "block_timestamp": "bigint",
        "exchange": "string",
        "exchange_name": "string",
        "exchange_version": "string",
        "order_hash": "string",
        "maker": "string",
        "taker": "string",
        "maker_side": "tinyint",
        "token_id": "string",
        "maker_amount_filled": AMOUNT,
        "taker_amount_filled": AMOUNT,
        "fee": AMOUNT,
    },
    key=FILL_KEY,
    cluster_by="block_number div 100000",
    sort_by=("block_number", "log_index"),
)

# last_block is the next block to read, not the last one read.
CHECKPOINTS = Table(
    "checkpoints",
    {
        "stream": "string",
        "last_block": "bigint",
        "rows_seen": "bigint",
        "updated_at": "timestamp_ntz",
    },
    key=("stream",),
)

TRADES_PARTITION_SECONDS = 28 * 86_400

# Partitioned by four-week period, clustered by day and sorted by token: time filters prune partitions
# and files, and token filters skip row groups.
TRADES = Table(
    "trades_mat",
    {
        "transaction_hash": "string",
        "log_index": "int",
        "block_number": "bigint",
        "block_timestamp": "bigint",
        "block_time": "timestamp_ntz",
        "exchange_name": "string",
        "exchange_version": "string",
        "order_hash": "string",
        "maker": "string",
        "taker": "string",
        "token_id": "string",
        "condition_id": "string",
        "outcome": "string",
        "outcome_index": "int",
        "question": "string",
        "market_slug": "string",
        "neg_risk": "boolean",
        "maker_side": "string",
        "taker_side": "string",
        "shares": "double",
        "usd_size": "double",
        "price": "double",
        "fee": "double",
        "unmatched_market": "boolean",
    },
    key=FILL_KEY,
    folder_by=f"coalesce(block_timestamp div {TRADES_PARTITION_SECONDS}, 0)",
    cluster_by="block_timestamp div 86400",
    sort_by=("token_id", "block_timestamp"),
)

STORE_TABLES = (MARKETS, TOKENS, FILLS, CHECKPOINTS)

RAW_LOGS = Table(
    "raw_logs",
    {
        "arrival_seq": "bigint",
        "block_number": "bigint",
        "transaction_hash": "string",
        "log_index": "int",
        "address": "string",
        "data": "string",
        "topic0": "string",
        "topic1": "string",
        "topic2": "string",
        "topic3": "string",
        "removed": "boolean",
        "received_at": "timestamp_ntz",
    },
)
RAW_BLOCKS = Table(
    "raw_blocks", {"block_number": "bigint", "block_timestamp": "string"}
)
LISTING_PAGES = Table(
    "clob_pages",
    {
        "page_id": "bigint",
        "crawl_id": "bigint",
        "request_cursor": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
)
LOOKUP_RESPONSES = Table(
    "gamma_responses",
    {"response_id": "bigint", "fetched_at": "timestamp_ntz", "body": "string"},
)
EXCHANGE_CONTRACTS = Table(
    "exchange_contracts",
    {"address": "string", "exchange_name": "string", "exchange_version": "string"},
)
EVENT_LAYOUTS = Table(
    "event_layouts", {"topic0": "string", "exchange_version": "string"}
)

_REJECTED_ENTRY_FIELDS = {
    "position": "int",
    "fetched_at": "timestamp_ntz",
    "condition_id": "string",
    "reason": "string",
    "entry": "string",
}
LOG_QUARANTINE = Table("log_quarantine", {**RAW_LOGS.fields, "reason": "string"})
LISTING_QUARANTINE = Table(
    "listing_quarantine",
    {"page_id": "bigint", **_REJECTED_ENTRY_FIELDS},
    key=("page_id", "position"),
)
LOOKUP_QUARANTINE = Table(
    "lookup_quarantine",
    {"response_id": "bigint", **_REJECTED_ENTRY_FIELDS},
    key=("response_id", "position"),
)
_UNREADABLE_BODY_FIELDS = {"fetched_at": "timestamp_ntz", "body": "string"}
UNREADABLE_PAGES = Table(
    "unreadable_pages",
    {"page_id": "bigint", **_UNREADABLE_BODY_FIELDS},
    key=("page_id",),
)
UNREADABLE_RESPONSES = Table(
    "unreadable_answers",
    {"response_id": "bigint", **_UNREADABLE_BODY_FIELDS},
    key=("response_id",),
)
STRICT_FILLS = Table("strict_fills", {"arrival_seq": "bigint", **FILLS.fields})

QUARANTINES = (
    LOG_QUARANTINE,
    LISTING_QUARANTINE,
    LOOKUP_QUARANTINE,
    UNREADABLE_PAGES,
    UNREADABLE_RESPONSES,
)
DERIVED_TABLES = (TRADES, STRICT_FILLS, *QUARANTINES)
