"""Array column expressions with no built-in Spark equivalent."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
)

_STRIDE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it repeatedly or inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return 0 followed by the running totals of an integer array. `combine` must be associative, with identity 0.

    Each append copies the array, so the scan runs in chunks to stay efficient on very long arrays.
    """
    zero = lit(0).cast("long")

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, item: array_append(acc, combine(element_at(acc, -1), item)),
        )

    def split_into_chunks(items: Column) -> Column:
        starts = sequence(lit(1), size(items) + 1, lit(_STRIDE))
        return transform(starts, lambda start: F.slice(items, start, _STRIDE))

    def scan_chunks(chunks: Column) -> Column:
        chunk_totals = transform(
            chunks, lambda chunk: aggregate(chunk, zero, lambda acc, x: combine(acc, x))
        )
        return let(
            scan(chunk_totals, zero),
            lambda offsets: transform(
                chunks, lambda chunk, i: F.slice(scan(chunk, offsets[i]), 2, _STRIDE)
            ),
        )

    return concat(
        array(zero), flatten(let(let(values, split_into_chunks), scan_chunks))
    )
