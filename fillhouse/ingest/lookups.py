"""Parse responses from the lookup service (source 'gamma'), which covers markets dropped from the listing."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    lit,
    struct,
    transform,
    when,
)

from fillhouse.functions import loose_json as J
from fillhouse.ingest.documents import parse_documents, restore_placeholders
from fillhouse.ingest.entries import normalise_entries, explode_entries
from fillhouse.operators.rows import compute_once

# Source field names for each market column. The second is a fallback for when the first is missing or empty.
FIELD_NAMES = {
    "condition_id": ("conditionId", "condition_id"),
    "question_id": ("questionID", "question_id"),
    "question": ("question",),
    "description": ("description",),
    "market_slug": ("slug", "market_slug"),
    "end_date_iso": ("endDate", "end_date_iso"),
    "game_start_time": ("gameStartTime",),
    "active": ("active",),
    "closed": ("closed",),
    "archived": ("archived",),
    "accepting_orders": ("acceptingOrders",),
    "neg_risk": ("negRisk",),
    "enable_order_book": ("enableOrderBook",),
    "minimum_tick_size": ("orderPriceMinTickSize",),
    "minimum_order_size": ("orderMinSize",),
    "icon": ("icon",),
}
LIST_FIELD_NAMES = ("clobTokenIds", "clob_token_ids", "outcomes")


def parse_lookup_entries(responses: DataFrame) -> DataFrame:
    """Parse lookup responses into normalised entries. The service provides no fees, tags, prices or winners."""
    documents = parse_documents(responses, document=col("body"))
    document = col("document")
    parsed = compute_once(
        documents, envelope=J.extract_fields(document, ["markets", "data"])
    )
    markets, data = (J.field(col("envelope"), name) for name in ("markets", "data"))
    entry_array = (
        when(J.is_array(document), document)
        .when(J.is_array(markets), markets)
        .otherwise(data)
    )

    entries = explode_entries(
        parsed,
        "response_id",
        entry_array,
        chain(*FIELD_NAMES.values(), LIST_FIELD_NAMES),
    )
    token_ids, fallback_ids, outcomes = map(_get_field_with_fallback, LIST_FIELD_NAMES)
    token_ids = when(
        J.is_blank(token_ids) | (token_ids == "[]"), fallback_ids
    ).otherwise(token_ids)
    return normalise_entries(
        _with_parsed_lists(entries, ids=token_ids, names=outcomes),
        {
            column: _get_field_with_fallback(*names)
            for column, names in FIELD_NAMES.items()
        },
        source="gamma",
        tags=array().cast("array<string>"),
        tokens=array_compact(transform("ids", _parse_token)),
        has_bad_token=lit(False),
    )


def _get_field_with_fallback(name: str, fallback: str | None = None) -> Column:
    value = J.field(col("fields"), name)
    return (
        J.coalesce_falsy(value, J.field(col("fields"), fallback)) if fallback else value
    )


def _with_parsed_lists(entries: DataFrame, **values: Column) -> DataFrame:
    """Parse each value, a JSON array or a string encoding one, into an array column. Anything else becomes null."""
    parsed = parse_documents(
        entries, **{f"inner_{name}": J.as_text(value) for name, value in values.items()}
    )
    return compute_once(
        parsed,
        **{
            name: J.elements(coalesce(f"inner_{name}", v)) for name, v in values.items()
        },
    )


def _parse_label(element: Column, list_name: str) -> Column:
    return restore_placeholders(
        J.as_label(element), coalesce(f"inner_{list_name}_stand_ins", "stand_ins")
    )


def _parse_token(token_id: Column, place: Column) -> Column:
    token = struct(
        _parse_label(token_id, "ids").alias("token_id"),
        _parse_label(get("names", place), "names").alias("outcome"),
        place.alias("outcome_index"),
        lit(None).cast("double").alias("price"),
        lit(None).cast("boolean").alias("winner"),
    )
    return when(~J.is_falsy(token_id), token)
