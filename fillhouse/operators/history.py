"""Skew-resistant window functions that spread each key's ordered rows across multiple tasks.

A standard window sorts all rows of a key in one task, and one token or address can hold a third of a table.
This module samples the input to find skewed keys and the boundaries that split them into evenly sized
slices. Windows are evaluated within each slice. Cross-slice values, such as the sum of all preceding
rows, are computed from one summary row per slice and joined back. Sampling affects only the
partitioning: every row is processed, and results match those of a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from fillhouse.functions.search import bisect_right
from fillhouse.session import shuffle_partitions

SLICE = "slice"

# Target two slices per shuffle partition over the whole input, or more if slices would be too large.
# MAX_SLICES bounds the size of the sample, the boundary list and the broadcast summaries.
SLICES_PER_PARTITION = 2
LARGE_SLICE_ROWS = 5_000_000
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16


class WindowFrame(Enum):
    """The rows of a key that a measure covers, relative to the current row."""

    SO_FAR = auto()
    EARLIER = auto()
    LATER = auto()
    ALL = auto()

    def window(
        self, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_by)
        if self is WindowFrame.ALL:
            return window
        # Spark evaluates an expanding frame in one pass but recomputes a shrinking frame for every row.
        if self is WindowFrame.LATER:
            order_by = [desc(name) for name in order_by]
        return window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, 0 if self is WindowFrame.SO_FAR else -1
        )


@dataclass(frozen=True)
class WindowMeasure:
    """A window aggregate that can be computed by merging partial aggregates.

    `summarise(value, sort_key)` aggregates a whole slice, and `combine(within_slice, cross_slice)` merges
    the result within a row's slice with the result over the other slices.
    """

    value: Column | str
    span: WindowFrame
    aggregate: Callable[[Column | str], Column]
    summarise: Callable[[Column | str, Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum through the current row. `value` must never be null."""
    return WindowMeasure(
        value,
        WindowFrame.SO_FAR,
        F.sum,
        lambda v, _: F.sum(v),
        lambda a, b: coalesce(a + b, a),
    )


def running_count() -> WindowMeasure:
    """Return a measure for the 1-based row number within each key."""
    return running_sum(lit(1))


def running_max(value: Column | str) -> WindowMeasure:
    return WindowMeasure(
        value, WindowFrame.SO_FAR, F.max, lambda v, _: F.max(v), greatest
    )


def total(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over all rows of each key."""
    return WindowMeasure(
        value,
        WindowFrame.ALL,
        F.sum,
        lambda v, _: F.sum(v),
        lambda a, b: coalesce(b, a),
    )


def previous_non_null(value: Column | str) -> WindowMeasure:
    """Return a measure for the nearest preceding non-null value."""
    return _nearest_non_null(value, WindowFrame.EARLIER, max_by)


def next_non_null(value: Column | str) -> WindowMeasure:
    """Return a measure for the nearest following non-null value."""
    return _nearest_non_null(value, WindowFrame.LATER, min_by)


def _nearest_non_null(
    value: Column | str, frame: WindowFrame, select_by: Callable
) -> WindowMeasure:
    return WindowMeasure(
        value,
        frame,
        lambda v: last(v, ignorenulls=True),
        lambda v, sort_key: select_by(v, when(isnotnull(v), sort_key)),
        coalesce,
    )


class SlicedWindow:
    """A window over `rows`, partitioned by `keys` and sorted ascending by `order`, that slices skewed keys.

    The `order` columns must be integers or strings, and must uniquely identify a row within its key.
    The input is read more than once, so it should be a plain scan or a materialised table.

    Attributes:
        rows: the input with a `SLICE` column that is non-decreasing in each key's sort order.
        split_rows: the subset of `rows` whose key spans multiple slices, or None if no key is split.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slices: int | None = None,
    ):
        self.keys, self.order = list(keys), list(order)
        self._key_hash = key_hash = xxhash64(lit(0), *keys)
        sort_key = struct(key_hash.alias("key_hash"), *order)
        sort_keys = rows.select(sort_key.alias("place"))
        bounds = _compute_slice_boundaries(sort_keys, slices)
        if not bounds:
            self.rows = rows.withColumn(SLICE, lit(0))
            self.split_rows = None
            return
        bounds_json = lit(f"[{','.join(bound.place for bound in bounds)}]")
        bounds_array = sort_array(
            from_json(bounds_json, ArrayType(sort_keys.schema["place"].dataType))
        )
        is_split = key_hash.isin(sorted({bound.key_hash for bound in bounds}))
        self.rows = rows.withColumn(
            SLICE,
            when(is_split, bisect_right(bounds_array, len(bounds), sort_key)).otherwise(
                0
            ),
        )
        self.split_rows = self.rows.filter(is_split)

    def inside_slice(self, frame: WindowFrame) -> WindowSpec:
        return frame.window([*self.keys, SLICE], self.order)

    def across_slices(self, frame: WindowFrame) -> WindowSpec:
        """Return a window spec for a DataFrame with one row per slice."""
        return frame.window(self.keys, [SLICE])

    def join_slices(self, rows: DataFrame, summaries: DataFrame) -> DataFrame:
        """Left join `rows` to `summaries`, which has one row per slice of `split_rows`.

        There are at most two such slices per boundary, so at most 4 * MAX_SLICES rows are broadcast.
        """
        aliases = {name: f"_summary_{name}" for name in [*self.keys, SLICE]}
        join_condition = [
            col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
        ]
        summaries = broadcast(summaries.withColumnsRenamed(aliases))
        return rows.join(summaries, join_condition, "left").drop(*aliases.values())

    def measure(self, **measures: WindowMeasure) -> DataFrame:
        """Return the input with one new column per measure."""
        within_slice = {
            name: m.aggregate(m.value).over(self.inside_slice(m.span))
            for name, m in measures.items()
        }
        rows = self.rows.withColumns(within_slice)
        if self.split_rows is None:
            return rows.drop(SLICE)

        sort_key = struct(*self.order)
        summaries = self.split_rows.groupBy(*self.keys, SLICE).agg(
            F.max(self._key_hash).alias("key_hash"),
            *(
                m.summarise(m.value, sort_key).alias(name)
                for name, m in measures.items()
            ),
        )
        cross_slice = {}
        for name, m in measures.items():
            frame = WindowFrame.EARLIER if m.span is WindowFrame.SO_FAR else m.span
            cross_slice[f"_outside_{name}"] = m.aggregate(name).over(
                frame.window(["key_hash", *self.keys], [SLICE])
            )
        combined = {
            name: m.combine(col(name), col(f"_outside_{name}"))
            for name, m in measures.items()
        }
        joined = self.join_slices(
            rows, summaries.withColumns(cross_slice).drop("key_hash", *measures)
        )
        return joined.withColumns(combined).drop(SLICE, *cross_slice)


def _compute_slice_boundaries(sort_keys: DataFrame, slices: int | None) -> list[Row]:
    """Return at most 2 * `slices` boundaries that split skewed keys into slices of about 1/`slices` of all rows."""
    count = sort_keys.count()
    slices = slices or max(
        SLICES_PER_PARTITION * shuffle_partitions(sort_keys.sparkSession),
        count // LARGE_SLICE_ROWS,
    )
    sample_size = min(slices, MAX_SLICES) * SAMPLES_PER_SLICE
    sample = sort_keys.sample(min(1.0, sample_size / max(count, 1)), seed=0).limit(
        2 * sample_size
    )
    row_number = F.row_number().over(
        Window.partitionBy("place.key_hash").orderBy("place")
    )
    bounds = sample.withColumn("number", row_number).filter(
        col("number") % SAMPLES_PER_SLICE == 0
    )
    return bounds.select("place.key_hash", to_json("place").alias("place")).collect()
