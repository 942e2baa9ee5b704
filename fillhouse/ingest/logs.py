"""Validate raw event logs and decode the valid ones into fills.

A log's data is a sequence of 64-digit hex words, of which only the first five are used:

    v2: side, token, maker amount, taker amount, fee, and two unused words
    v1: maker asset, taker asset, maker amount, taker amount, fee

v1 has no side field. Asset 0 is the dollar collateral, so a maker who provides asset 0 is buying the other asset.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    min_by,
    when,
)

from fillhouse.functions.hexwords import (
    WORD_DIGITS,
    decode_leading_words,
    to_prefixed_hex,
    topic_to_address,
    with_decimal_string,
    strip_hex_prefix,
    word_at,
    word_literal,
    word_to_amount,
)
from fillhouse.ingest.blocks import with_block_timestamp
from fillhouse.operators.joins import skew_join
from fillhouse.operators.rows import compute_once, keep_first
from fillhouse.sources.exchanges import Exchanges
from fillhouse.sources.tables import FILL_KEY, FILLS, RAW_LOGS

REMOVED = "removed"

_AMOUNT_COLUMNS = ("maker_amount_filled", "taker_amount_filled", "fee")
_WORD_COLUMNS = (
    "first_word",
    "second_word",
    *(f"{amount}_word" for amount in _AMOUNT_COLUMNS),
)
_ZERO_WORD = word_literal(0)

# Maps each rejection reason to its SQL predicate. The first matching rule determines the reason.
REJECT_RULES = {
    REMOVED: "removed",
    "too_few_topics": " or ".join(
        f"coalesce(topic{index}, '') = ''" for index in range(4)
    ),
    "unknown_topic": "exchange_version is null",
    "short_data": f"coalesce(length(digits), 0) < if(exchange_version = 'v2', 7, 5) * {WORD_DIGITS}",
    "bad_hex": "words is null",
    "no_collateral_leg": f"exchange_version = 'v1' and least(first_word, second_word) > {_ZERO_WORD}",
    "invalid_side": f"exchange_version = 'v2' and first_word > {word_literal(1)}",
    "amount_overflow": f"greatest({', '.join(_WORD_COLUMNS[2:])}) >= {word_literal(10**38)}",
}


def validate_logs(logs: DataFrame, exchanges: Exchanges) -> DataFrame:
    """Add the exchange name, layout version, data words and rejection `reason` (null if valid) to each log."""
    digits = strip_hex_prefix("data")
    words = decode_leading_words(digits, len(_WORD_COLUMNS))
    parsed = compute_once(
        logs, exchange_version=exchanges.layout(), digits=digits, words=words
    ).withColumns(
        {name: word_at("words", index) for index, name in enumerate(_WORD_COLUMNS)}
    )
    when_clauses = " ".join(
        f"when {rule} then '{reason}'" for reason, rule in REJECT_RULES.items()
    )
    validated_logs = compute_once(parsed, reason=expr(f"case {when_clauses} end"))
    return validated_logs.drop("digits", "words").withColumn(
        "exchange_name", exchanges.name()
    )


def decode_validated_logs(validated_logs: DataFrame) -> DataFrame:
    """Decode each validated log into `arrival_seq`, `reason` and all fill columns except the timestamp.

    For rejected logs (non-null `reason`), only the fill key and block number are meaningful.
    """
    # In both layouts, the maker is buying if and only if the first word is zero.
    maker_sells = expr(f"first_word != {_ZERO_WORD}")
    sells_first_asset = maker_sells & (col("exchange_version") == "v1")
    decoded = validated_logs.select(
        "arrival_seq",
        "reason",
        to_prefixed_hex("transaction_hash").alias("transaction_hash"),
        "log_index",
        "block_number",
        lower("address").alias("exchange"),
        "exchange_name",
        "exchange_version",
        to_prefixed_hex("topic1").alias("order_hash"),
        topic_to_address("topic2").alias("maker"),
        topic_to_address("topic3").alias("taker"),
        maker_sells.cast("tinyint").alias("maker_side"),
        when(sells_first_asset, col("first_word"))
        .otherwise(col("second_word"))
        .alias("token_word"),
        *(word_to_amount(f"{amount}_word").alias(amount) for amount in _AMOUNT_COLUMNS),
    )
    return with_decimal_string(decoded, "token_word", "token_id").drop("token_word")


def get_valid_logs(logs: DataFrame, exchanges: Exchanges) -> DataFrame:
    """Return the decoded valid logs without timestamps. Keeps duplicates and requires no shuffle."""
    return decode_validated_logs(
        validate_logs(logs, exchanges).filter("reason is null")
    ).drop("reason")


def decode_logs(logs: DataFrame, blocks: DataFrame, exchanges: Exchanges) -> DataFrame:
    """Return `arrival_seq` and all fill columns for every valid log, including duplicates."""
    return with_block_timestamp(get_valid_logs(logs, exchanges), blocks).select(
        "arrival_seq", *FILLS.columns
    )


def deduplicate_fills(fills: DataFrame) -> DataFrame:
    """Deduplicate by fill key, keeping the earliest arrival."""
    return keep_first(fills, FILL_KEY, ["arrival_seq"])


def get_fill_keys(logs: DataFrame) -> DataFrame:
    """Return the fill key of each log, normalised to the format used in the store."""
    return logs.select(
        to_prefixed_hex("transaction_hash").alias("transaction_hash"), "log_index"
    )


def rejected_logs(logs: DataFrame, exchanges: Exchanges) -> DataFrame:
    """Return the logs that fail validation, with all raw columns unchanged plus the rejection reason."""
    return (
        validate_logs(logs, exchanges)
        .filter("reason is not null")
        .select(*RAW_LOGS.columns, "reason")
    )


def decode_summary(logs: DataFrame, exchanges: Exchanges) -> DataFrame:
    """Return the log count and block range per contract and status. An upstream layout change appears as a new row."""
    status = coalesce("reason", lit("decoded")).alias("status")
    return (
        validate_logs(logs, exchanges)
        .groupBy("exchange_name", status)
        .agg(
            count("*").alias("logs"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
    )


def strict_verdicts(logs: DataFrame, exchanges: Exchanges) -> DataFrame:
    """Validate each block as a batch that fails on its first malformed log. Removed logs are skipped, not failed."""
    failing_seq = when(col("reason") != REMOVED, col("arrival_seq"))
    passed = count(failing_seq) == 0
    return (
        validate_logs(logs, exchanges)
        .groupBy("block_number")
        .agg(
            count("*").alias("logs"),
            passed.alias("passed"),
            when(passed, count_if(col("reason").isNull())).otherwise(0).alias("fills"),
            F.min(failing_seq).alias("failed_seq"),
            min_by("reason", failing_seq).alias("reason"),
        )
    )


def decode_valid_blocks(
    logs: DataFrame,
    blocks: DataFrame,
    exchanges: Exchanges,
    validation_results: DataFrame,
) -> DataFrame:
    """Return the fills of valid blocks. Joins validation results to timestamps first so logs are shuffled only once."""
    valid_blocks = with_block_timestamp(
        validation_results.filter("passed").select("block_number"), blocks
    )
    return skew_join(get_valid_logs(logs, exchanges), valid_blocks, "block_number")
