"""Parse market listing pages (source 'clob') of the form {"data": [entry, ...], "next_cursor": text}."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    exists,
    explode,
    inline,
    lit,
    reverse,
    size,
    struct,
    transform,
    when,
)

from fillhouse.functions import loose_json as J
from fillhouse.ingest.documents import parse_documents, restore_placeholders
from fillhouse.ingest.entries import normalise_entries, explode_entries
from fillhouse.operators.history import (
    SlicedWindow,
    next_non_null,
    previous_non_null,
    running_count,
    total,
)
from fillhouse.operators.rows import compute_once
from fillhouse.sources.scratch import materialize
from fillhouse.sources.tables import (
    MARKET_FLAG_COLUMNS,
    MARKET_NUMERIC_COLUMNS,
    MARKET_TEXT_COLUMNS,
)

_PAGE_FIELDS = ("data", "next_cursor")
_SCALAR_FIELDS = (
    "condition_id",
    *MARKET_TEXT_COLUMNS,
    *MARKET_FLAG_COLUMNS,
    *MARKET_NUMERIC_COLUMNS,
)
_TOKEN_FIELDS = ("token_id", "outcome", "price", "winner")
_STATUS_FIELDS = ("active", "closed", "accepting_orders")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add `data` and `next_cursor` as JSON values. Both are null if the body is not a complete JSON object."""
    documents = parse_documents(pages, document=col("body"))
    parsed = compute_once(
        documents, envelope=J.extract_fields(col("document"), _PAGE_FIELDS)
    )
    return parsed.withColumns(
        {name: J.field(col("envelope"), name) for name in _PAGE_FIELDS}
    )


def parse_listing_entries(pages: DataFrame) -> DataFrame:
    """Parse listing pages into normalised entries. Supports streaming input and requires no shuffle."""
    entries = explode_entries(
        parse_pages(pages), "page_id", col("data"), [*_SCALAR_FIELDS, "tags", "tokens"]
    )
    fields = col("fields")
    entries = compute_once(
        entries, outcomes=_drop_placeholder_tokens(J.field(fields, "tokens"))
    )
    return normalise_entries(
        entries,
        {name: J.field(fields, name) for name in _SCALAR_FIELDS},
        source="clob",
        tags=_parse_tags(J.field(fields, "tags")),
        tokens=transform("outcomes", _parse_token),
        has_bad_token=exists("outcomes", _is_invalid_token),
    )


def _drop_placeholder_tokens(tokens: Column) -> Column:
    """Index the tokens and drop those without an id, which are placeholders for markets with no order book."""
    indexed_tokens = transform(
        J.elements(tokens),
        lambda value, index: struct(
            index.alias("place"), J.extract_fields(value, _TOKEN_FIELDS).alias("fields")
        ),
    )
    return F.filter(
        indexed_tokens, lambda token: ~J.is_falsy(J.field(token["fields"], "token_id"))
    )


def _parse_token(token: Column) -> Column:
    fields = token["fields"]
    return struct(
        _parse_label(J.field(fields, "token_id")).alias("token_id"),
        J.as_text(J.field(fields, "outcome")).alias("outcome"),
        token["place"].alias("outcome_index"),
        J.as_number(J.field(fields, "price")).alias("price"),
        J.as_flag(J.field(fields, "winner")).alias("winner"),
    )


def _is_invalid_token(token: Column) -> Column:
    outcome = J.field(token["fields"], "outcome")
    price = J.field(token["fields"], "price")
    return ~J.is_string(outcome) | (price.isNotNull() & J.as_number(price).isNull())


def _parse_label(value: Column) -> Column:
    return restore_placeholders(J.as_label(value), col("stand_ins"))


def _parse_tags(value: Column) -> Column:
    return (
        when(J.is_array(value), transform(J.elements(value), _parse_label))
        .when(J.is_string(value) & ~J.is_blank(value), array(J.as_text(value)))
        .otherwise(array())
    )


def schema_drift(pages: DataFrame) -> DataFrame:
    """Return the entry count and first and last seen timestamps for each listing field and JSON type."""
    entry = explode(J.elements(col("data"))).alias("value")
    entries = parse_pages(pages).select(
        "fetched_at", col("document_stand_ins").alias("stand_ins"), entry
    )
    objects = compute_once(
        entries.filter(J.is_object(col("value"))),
        members=J.object_entries(col("value")),
    )
    objects_with_keys = compute_once(objects, names_backwards=reverse("members.key"))
    # If an object has duplicate keys, keep the last occurrence of each.
    last_occurrences = F.filter(
        "members",
        lambda member, index: array_position("names_backwards", member["key"]) + index
        == size("members"),
    )
    has_duplicate_keys = size(array_distinct("names_backwards")) < size("members")
    unique_members = when(has_duplicate_keys, last_occurrences).otherwise(
        col("members")
    )
    restored_key = J.parse(
        restore_placeholders(J.to_json(col("key")), col("stand_ins"))
    )
    key = when(col("stand_ins").isNull(), col("key")).otherwise(restored_key)
    return (
        objects_with_keys.select("fetched_at", "stand_ins", inline(unique_members))
        .groupBy(
            J.as_text(key).alias("field"), J.type_name(col("value")).alias("json_type")
        )
        .agg(
            count("*").alias("entries"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def build_status_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per run of consecutive listings with the same market status."""
    partition_cols = ["condition_id"]
    order_cols = ["page_id", "position"]
    observations = materialize(
        entries.filter("reason is null").select(
            *partition_cols, *order_cols, "fetched_at", *_STATUS_FIELDS
        )
    )
    status = struct(*_STATUS_FIELDS)
    numbered = SlicedWindow(observations, partition_cols, order_cols).measure(
        number=running_count(),
        listings=total(lit(1)),
        status_before=previous_non_null(status),
    )
    status_changes = materialize(
        numbered.filter(~status.eqNullSafe(col("status_before"))).drop("status_before")
    )
    versions = SlicedWindow(status_changes, partition_cols, ["number"]).measure(
        version=running_count(), next_run=next_non_null(struct("number", "fetched_at"))
    )
    return versions.select(
        "condition_id",
        col("version").cast("int"),
        *_STATUS_FIELDS,
        (coalesce("next_run.number", col("listings") + 1) - col("number")).alias(
            "observations"
        ),
        col("fetched_at").alias("valid_from"),
        col("next_run.fetched_at").alias("valid_to"),
    )
