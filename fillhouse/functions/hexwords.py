"""Decode hex strings and 256-bit words using only built-in expressions. A word is 32 bytes, big-endian."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, lower, substring, unhex, when

WORD_BYTES = 32
WORD_DIGITS = 2 * WORD_BYTES

_CHUNK_BITS = 28
_NUM_CHUNKS = 10
_LIMB_BASE = 10**9
_NUM_LIMBS = 9


def word_literal(value: int) -> str:
    """Format `value` as a 32-byte SQL binary literal. Comparing words preserves numeric order."""
    return f"X'{value:0{WORD_DIGITS}x}'"


def strip_hex_prefix(column: str) -> Column:
    """Strip the 0x prefix from a hex string, if present."""
    return expr(f"substr({column}, if(substr({column}, 1, 2) in ('0x', '0X'), 3, 1))")


def to_unprefixed_hex(column: str) -> Column:
    """Normalise a hex string to lowercase without a 0x prefix."""
    return lower(strip_hex_prefix(column))


def to_prefixed_hex(column: str) -> Column:
    """Normalise a hex string to lowercase, adding the 0x prefix if it is missing."""
    return concat(lit("0x"), to_unprefixed_hex(column))


def topic_to_address(column: str) -> Column:
    """Extract the address from the last 20 bytes of an event topic."""
    return concat(lit("0x"), substring(to_unprefixed_hex(column), -40, 40))


def decode_leading_words(hex_digits: Column, num_words: int) -> Column:
    """Decode the first `num_words` words of a hex string to binary, or null if they contain non-hex characters."""
    # Slicing binary takes constant time, whereas slicing a string scans every character.
    return unhex(
        substring(hex_digits.cast("binary"), 1, num_words * WORD_DIGITS).cast("string")
    )


def word_at(column: str, index: int) -> Column:
    """Return the word at the zero-based `index` of a binary column."""
    return substring(column, index * WORD_BYTES + 1, WORD_BYTES)


def word_to_amount(column: str) -> Column:
    """Convert a word to an exact decimal, or null if >= 10^38. Nearly all values take the 56-bit fast path."""
    high, middle, low = (
        f"cast({_uint56_sql(column, index)} as decimal(38,0))" for index in (2, 1, 0)
    )
    return expr(
        f"case when {column} < {word_literal(2**56)} then {low}"
        f" when {column} < {word_literal(10**38)} then ({high} * {2**56}BD + {middle}) * {2**56}BD + {low} end"
    )


def with_decimal_string(df: DataFrame, word_col: str, output_col: str) -> DataFrame:
    """Add `output_col` containing `word_col` as an exact decimal string of up to 78 digits.

    No Spark numeric type holds 256 bits, so the word is split into 28-bit chunks whose place values are
    constants in base 10^9. Each limb of the result is then a sum of ten products plus a carry, which stays
    below 10 * 2^28 * 10^9 + 2^32 and so fits in a bigint.
    """
    # The lambda also breaks whole-stage codegen here. If fused with the upstream decoding, this arithmetic
    # would generate a method too large for the JIT compiler and take over twice as long.
    chunk_pairs = expr(
        f"transform(sequence(0, {_NUM_CHUNKS // 2 - 1}), i -> {_uint56_sql(word_col, 'i')})"
    )
    chunks = {f"_chunk{index}": expr(_chunk_sql(index)) for index in range(_NUM_CHUNKS)}
    limb_sums = (
        df.withColumn("_pairs", chunk_pairs)
        .withColumns(chunks)
        .selectExpr("*", *map(_limb_sum_sql, range(_NUM_LIMBS)))
    )

    zero = expr(word_literal(0))
    decimal_string = when(col(word_col) > zero, expr(_limbs_to_string_sql())).when(
        col(word_col) == zero, "0"
    )
    return limb_sums.select(*df.columns, decimal_string.alias(output_col))


def _chunk_sql(index: int) -> str:
    pair_index, offset = divmod(index, 2)
    return f"shiftright(coalesce(get(_pairs, {pair_index}), 0), {offset * _CHUNK_BITS}) & {2**_CHUNK_BITS - 1}"


def _limb_sum_sql(limb: int) -> str:
    """Build SQL that sums each chunk's contribution to one limb, plus the carry from the previous limb."""
    weights = (
        2 ** (_CHUNK_BITS * index) // _LIMB_BASE**limb % _LIMB_BASE
        for index in range(_NUM_CHUNKS)
    )
    terms = [
        f"_chunk{index} * {weight}" for index, weight in enumerate(weights) if weight
    ]
    carry = [f"_sum{limb - 1} div {_LIMB_BASE}"] if limb else []
    return f"{' + '.join(terms + carry)} as _sum{limb}"


def _limbs_to_string_sql() -> str:
    """Build SQL that concatenates the most significant limb and the remaining limb pairs, trimming leading zeros."""
    lower_pairs = (
        f"lpad(string(_sum{limb + 1} % {_LIMB_BASE} * {_LIMB_BASE} + _sum{limb} % {_LIMB_BASE}), 18, '0')"
        for limb in reversed(range(0, _NUM_LIMBS - 1, 2))
    )
    return f"trim(leading '0' from concat(string(_sum{_NUM_LIMBS - 1}), {', '.join(lower_pairs)}))"


def _uint56_sql(word_col: str, index: int | str) -> str:
    """Build SQL that extracts one base-2^56 digit of a word as a bigint. Index 0 is the least significant."""
    return f"bigint(conv(hex(substr({word_col}, -7 - 7 * {index}, 7)), 16, 10))"
