"""Validate market entries from either feed and split them into markets, tokens and rejected records.

An *entries* DataFrame has one row per element of a response body's array. It contains the body's id column,
`fetched_at`, `position`, a rejection `reason` (null if valid), the `entry` as JSON if it is invalid, the market
columns, and `tokens` as an array of structs. A body that is not valid JSON produces a single row instead, with a
null position, the reason `UNREADABLE` and the raw body in `entry`.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, isnull, lit, posexplode_outer, when

from fillhouse.functions import loose_json as J
from fillhouse.ingest.documents import restore_placeholders
from fillhouse.operators.rows import compute_once, keep_last
from fillhouse.sources.tables import (
    MARKET_COLUMNS,
    MARKET_FLAG_COLUMNS,
    MARKET_NUMERIC_COLUMNS,
    MARKET_TEXT_COLUMNS,
    TOKEN_COLUMNS,
)

UNREADABLE = "unreadable_body"


def explode_entries(
    bodies: DataFrame, id_column: str, json_array: Column, field_names: Iterable[str]
) -> DataFrame:
    """Explode `json_array` into one row per element, with its `value` and a `fields` struct of `field_names`."""
    exploded = bodies.withColumn("unreadable", isnull("document")).select(
        id_column,
        "fetched_at",
        "unreadable",
        col("document_unreadable").alias("body"),
        col("document_stand_ins").alias("stand_ins"),
        posexplode_outer(J.elements(json_array)).alias("position", "value"),
    )
    return compute_once(
        exploded.filter("position is not null or unreadable"),
        fields=J.extract_fields(col("value"), field_names),
    )


def normalise_entries(
    exploded: DataFrame,
    json_values: Mapping[str, Column],
    *,
    source: str,
    tags: Column,
    tokens: Column,
    has_bad_token: Column,
) -> DataFrame:
    """Validate `exploded` and convert it to the entries schema. `json_values` maps market columns to JSON values."""
    id_column = exploded.columns[0]
    numeric_columns = [name for name in MARKET_NUMERIC_COLUMNS if name in json_values]
    invalid_text_conditions = [
        ~J.is_string(json_values[name]) for name in MARKET_TEXT_COLUMNS
    ]
    invalid_number_conditions = [
        ~J.is_blank(json_values[name]) & col(name).isNull() for name in numeric_columns
    ]
    reason = (
        when(col("unreadable"), UNREADABLE)
        .when(col("condition_id").isNull(), "bad_condition_id")
        .when(reduce(or_, invalid_text_conditions), "bad_text")
        .when(reduce(or_, invalid_number_conditions), "bad_float")
        .when(has_bad_token, "bad_token")
    )
    converted = compute_once(
        exploded,
        condition_id=J.as_text(json_values["condition_id"]),
        **{name: J.as_number(json_values[name]) for name in numeric_columns},
    )
    market_exprs = {
        **{name: lit(None).cast("double") for name in MARKET_NUMERIC_COLUMNS},
        **{name: col(name) for name in ["condition_id", *numeric_columns]},
        **{name: J.as_text(json_values[name]) for name in MARKET_TEXT_COLUMNS},
        **{name: J.as_flag(json_values[name]) for name in MARKET_FLAG_COLUMNS},
        "tags": tags,
        "source": lit(source),
    }
    raw_entry = when(col("unreadable"), col("body")).otherwise(
        restore_placeholders(J.to_json(col("value")), col("stand_ins"))
    )
    return compute_once(converted, reason=reason).select(
        id_column,
        "position",
        "fetched_at",
        "reason",
        when(col("reason").isNotNull(), raw_entry).alias("entry"),
        *(market_exprs[name].alias(name) for name in MARKET_COLUMNS),
        tokens.alias("tokens"),
    )


def get_entry_key_columns(entries: DataFrame) -> list[str]:
    """Return the body id and position column names, which together sort entries in fetch order."""
    return entries.columns[:2]


def get_valid_markets(entries: DataFrame) -> DataFrame:
    """Return one market row per valid entry, without deduplicating."""
    return entries.filter("reason is null").select(
        *get_entry_key_columns(entries), *MARKET_COLUMNS
    )


def get_valid_tokens(entries: DataFrame) -> DataFrame:
    """Return one token row per outcome of each valid entry. All tokens of an invalid entry are dropped."""
    exploded = entries.filter("reason is null").select(
        *get_entry_key_columns(entries), "condition_id", inline("tokens")
    )
    return exploded.select(*get_entry_key_columns(entries), *TOKEN_COLUMNS)


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the invalid entries with their full JSON and rejection reason."""
    invalid = entries.filter(col("reason") != UNREADABLE)
    return invalid.select(
        *get_entry_key_columns(entries), "fetched_at", "condition_id", "reason", "entry"
    )


def get_unparseable_bodies(entries: DataFrame) -> DataFrame:
    """Return the raw response bodies that are null or malformed JSON."""
    return entries.filter("position is null").select(
        entries.columns[0], "fetched_at", col("entry").alias("body")
    )


def get_latest_markets(entries: DataFrame) -> DataFrame:
    """Return the most recently fetched valid entry for each market."""
    return keep_last(
        get_valid_markets(entries), ["condition_id"], get_entry_key_columns(entries)
    )


def get_latest_tokens(entries: DataFrame) -> DataFrame:
    """Return the latest record for each token across the valid entries."""
    return keep_last(
        get_valid_tokens(entries),
        ["token_id"],
        [*get_entry_key_columns(entries), "outcome_index"],
    )
