"""Derive the chain head and per-block timestamps from block headers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, regexp_extract, when

from fillhouse.operators.joins import skew_join

# Blocks within this distance of the head may still be removed by a chain reorg.
REORG_BUFFER = 64

# Matches at most 63 bits, ignoring leading zeros.
_HEX_TIMESTAMP_PATTERN = r"\A0x0*([0-7]?[0-9a-fA-F]{1,15})\z"
_DECIMAL_TIMESTAMP_PATTERN = r"\A[0-9]+\z"


def parse_header_timestamp() -> Column:
    """Parse a header's 0x-prefixed hex or decimal timestamp to epoch seconds, or null if it is invalid."""
    raw_ts = col("block_timestamp")
    from_hex = conv(regexp_extract(raw_ts, _HEX_TIMESTAMP_PATTERN, 1), 16, 10)
    return (
        when(raw_ts.rlike(_DECIMAL_TIMESTAMP_PATTERN), raw_ts)
        .otherwise(from_hex)
        .try_cast("bigint")
    )


def block_times(blocks: DataFrame) -> DataFrame:
    """Return epoch seconds for each block with a valid header, keeping the latest timestamp if headers conflict."""
    return (
        blocks.groupBy("block_number")
        .agg(F.max(parse_header_timestamp()).alias("block_timestamp"))
        .dropna()
    )


def with_block_timestamp(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add `block_timestamp` by joining on `block_number`. It is null for blocks with no valid header yet."""
    return skew_join(df, block_times(blocks), "block_number", "left")


def get_head_block(blocks: DataFrame) -> int | None:
    """Return the highest block number with a header, even if its timestamp is invalid."""
    return blocks.agg(F.max("block_number")).first()[0]
