"""Parse JSON documents, including those that exceed Spark's parser limits.

Spark's parser rejects keys over 50,000 characters and nesting over 1,000 levels, and neither limit is configurable.
Only rejected documents are sent to a Python UDF, which replaces the oversized parts with short placeholders.
Spark then parses the result as usual, and `restore_placeholders` substitutes the originals back on output.
"""

import json
import re
from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    isnull,
    replace,
    when,
)

from fillhouse.functions import loose_json as J
from fillhouse.operators.rows import compute_once

_LONG_KEY_THRESHOLD = 10_000
_NESTING_THRESHOLD = 200
_JSON_TOKEN_PATTERN = (
    r'(?s)(?P<text>"(?:[^"\\]++|\\.)*+"?)(?P<colon>\s*+:)?|[^"\[\]{}]++|.'
)


def parse_documents(rows: DataFrame, **texts: Column) -> DataFrame:
    """Parse each JSON string into a column of the given name, which is null unless the input is one complete value.

    Also adds `<name>_stand_ins` for `restore_placeholders`, and `<name>_unreadable` with the raw string if the
    parsed value is null.
    """
    shorten_udf = _make_shorten_json_udf()
    first_pass = compute_once(
        rows, **{name: J.parse(text) for name, text in texts.items()}
    )
    rejected_cols = {
        f"{name}_unreadable": when(isnull(name), text) for name, text in texts.items()
    }
    shortened_cols = {
        f"{name}_short": shorten_udf(f"{name}_unreadable") for name in texts
    }
    reparsed_cols = {
        f"{name}_value": coalesce(name, J.parse(col(f"{name}_short.text")))
        for name in texts
    }
    parsed = compute_once(
        compute_once(first_pass, **rejected_cols).withColumns(shortened_cols),
        **reparsed_cols,
    )
    for name in texts:
        value = col(f"{name}_value")
        parsed = parsed.withColumns(
            {
                name: value,
                f"{name}_stand_ins": col(f"{name}_short.stand_ins"),
                f"{name}_unreadable": when(value.isNull(), col(f"{name}_unreadable")),
            }
        )
    return parsed.drop(*shortened_cols, *reparsed_cols)


def restore_placeholders(json_text: Column, placeholders: Column) -> Column:
    """Replace the placeholders in a parsed document's JSON text with their original content."""
    return coalesce(
        aggregate(
            placeholders, json_text, lambda acc, pair: replace(acc, pair[0], pair[1])
        ),
        json_text,
    )


def _make_shorten_json_udf() -> Callable[[str], Column]:
    """Build the UDF that replaces long keys and deeply nested values with placeholders.

    The functions are nested so they are pickled by value and executors do not need this package installed.
    """

    def shorten_json(document: str) -> dict | None:
        placeholders = {}
        fragments = []
        bracket_stack = []

        def add_placeholder(original: str) -> str:
            json.loads(original, parse_int=str, parse_float=str, parse_constant=int)
            placeholders.setdefault(
                placeholder := f'"{sha256(original.encode()).hexdigest()}"', original
            )
            return placeholder

        try:
            for token in re.finditer(_JSON_TOKEN_PATTERN, document):
                is_long_key = (
                    token["colon"] and len(token["text"]) > _LONG_KEY_THRESHOLD
                )
                fragments.append(
                    add_placeholder(token["text"]) + token["colon"]
                    if is_long_key
                    else token[0]
                )
                if token[0] in "[{":
                    bracket_stack.append(len(fragments) - 1)
                elif (
                    token[0] in "]}"
                    and (start := bracket_stack.pop())
                    and len(bracket_stack) % _NESTING_THRESHOLD == 0
                ):
                    fragments[start:] = [add_placeholder("".join(fragments[start:]))]
        except (IndexError, ValueError):
            return None
        # Outer fragments may contain placeholders for inner ones, so they must be restored first.
        return (
            {"text": "".join(fragments), "stand_ins": list(placeholders.items())[::-1]}
            if placeholders
            else None
        )

    @arrow_udf("text string, stand_ins array<array<string>>")
    def shorten_json_batch(documents: pa.Array) -> pa.Array:
        return_type = pa.struct(
            {"text": pa.string(), "stand_ins": pa.list_(pa.list_(pa.string()))}
        )
        return pa.array(
            [shorten_json(doc) if doc else None for doc in documents.to_pylist()],
            return_type,
        )

    return shorten_json_batch
