"""Apply vectorised Python functions to text in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20

# Estimated size of a row excluding its text, so blocks of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 32
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def sanitize_text(column: str | Column = "text") -> Column:
    """Make text safe to pass to Python by converting nulls to empty strings and replacing invalid UTF-8."""
    return coalesce(make_valid_utf8(column), lit(""))


def map_blocks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to the blocks of each partition. `func` yields output rows as mappings of column name to array.

    A block holds about `block_bytes` of string and binary data, and rows are never split. Omitted columns are null.
    """
    arrow_schema = _prepare_arrow(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_blocks(batches, block_bytes)):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Columns],
    schema: str,
    text: str | Column,
) -> Column:
    """Apply `func` to blocks of texts and return a struct column. Nulls are passed to `func` as empty strings."""
    arrow_schema = _prepare_arrow(spark, schema)

    @arrow_udf(schema)
    def process_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _iter_blocks(
            (pa.record_batch({"text": array}) for array in texts), BLOCK_BYTES
        ):
            yield _to_record_batch(func(block["text"]), arrow_schema).to_struct_array()

    return process_texts(sanitize_text(text))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def _prepare_arrow(spark: SparkSession, schema: str) -> pa.Schema:
    """Convert `schema` to an Arrow schema, and cap the session's Arrow batch size unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BLOCK_BYTES)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    arrays = [
        (
            pa.array(columns[f.name], f.type)
            if f.name in columns
            else pa.nulls(num_rows, f.type)
        )
        for f in schema
    ]
    return pa.record_batch(arrays, schema=schema)


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, remaining_bytes = [], block_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(_estimate_row_bytes(batch))
            num_rows = min(
                len(batch), int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1
            )
            buffer.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                block = pa.concat_batches(buffer)
                buffer = []
                remaining_bytes = block_bytes
                yield block
    if buffer:
        yield pa.concat_batches(buffer)


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), _ROW_OVERHEAD_BYTES)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes
