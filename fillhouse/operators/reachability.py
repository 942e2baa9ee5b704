"""Temporal reachability: trace time-respecting paths of moves (timestamped edges) from an origin node."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, row_number, when

from fillhouse.operators.history import SLICE, SlicedWindow, WindowFrame
from fillhouse.operators.joins import skew_join
from fillhouse.sources.scratch import advance_state, materialize

SLICE_ROWS = 2_000_000

_NEIGHBOURS_MERGED = 4
_CHUNK_ROWS = 8_192


def trace_moves(
    moves: DataFrame, origin: str | None, slices: int | None = None
) -> DataFrame:
    """Return the moves whose sender is `origin` or received a traced move in the same graph at an earlier time.

    `moves` is a materialised table with string columns `graph`, `sender` and `receiver` and a bigint `time`.

    One pass in time order resolves a graph, regardless of path length. A graph with over `SLICE_ROWS` moves is
    split into time slices that are scanned in parallel, and arrival times are then propagated between slices.
    Moves that cannot improve an arrival time are pruned, and adjacent slices merge if they fit in `SLICE_ROWS`.
    This repeats until convergence. The iteration count is roughly logarithmic in the number of slices if they can
    merge, and up to one per slice along a path that keeps them full.
    """
    from_origin = col("sender").eqNullSafe(lit(origin))
    window = SlicedWindow(
        moves,
        ["graph"],
        ["time", "sender", "receiver"],
        slices or 1 + moves.count() // SLICE_ROWS,
    )
    arrivals = materialize(
        _earliest_arrivals(_pass_over(window.rows.withColumn("traced", from_origin)))
    )

    pending = window.split_rows
    while pending is not None:
        candidates = _with_arrival(pending, arrivals, "receiver").filter(
            "arrived is null or time < arrived"
        )
        annotated = _with_arrival(candidates.drop("arrived"), arrivals, "sender")
        annotated = annotated.withColumn("traced", expr("(arrived < time) is true"))
        pending = advance_state(pending, annotated.drop("arrived"))
        if pending.filter("traced").isEmpty():
            break
        pending = advance_state(pending, _merge_slices(pending, window))
        arrivals = advance_state(
            arrivals, _earliest_arrivals(arrivals.union(_pass_over(pending)))
        )

    downstream = _with_arrival(moves.filter(~from_origin), arrivals, "sender").filter(
        "arrived < time"
    )
    return moves.filter(from_origin).unionByName(downstream.drop("arrived"))


def _merge_slices(moves: DataFrame, window: SlicedWindow) -> DataFrame:
    """Merge each group of adjacent slices that has at most `SLICE_ROWS` moves in total."""
    slice_index = row_number().over(window.across_slices(WindowFrame.SO_FAR)) - 1
    sizes = (
        moves.groupBy("graph", SLICE)
        .count()
        .withColumn("block", floor(slice_index / _NEIGHBOURS_MERGED))
    )
    by_block = WindowFrame.ALL.window(["graph", "block"], [])
    merged = when(
        F.sum("count").over(by_block) <= SLICE_ROWS, F.min(SLICE).over(by_block)
    ).otherwise(col(SLICE))
    joined = window.join_slices(
        moves, sizes.select("graph", SLICE, merged.alias("merged"))
    )
    return joined.withColumn(SLICE, col("merged")).drop("merged")


def _with_arrival(moves: DataFrame, arrivals: DataFrame, node_col: str) -> DataFrame:
    return skew_join(
        moves, arrivals.withColumnRenamed("node", node_col), ["graph", node_col], "left"
    )


def _earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("graph", "node").agg(F.min("arrived").alias("arrived"))


def _pass_over(moves: DataFrame) -> DataFrame:
    """Find each node's earliest arrival via a `traced` move, or a move reachable from one in the same partition.

    Each task streams its moves in chunks and retains only the earliest arrivals of the current graph. The
    helper functions are nested so that they are serialised with the task.
    """

    def encode(*columns: pa.Array) -> np.ndarray:
        return (
            pa.concat_arrays(columns)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    def find_first_arrivals(chunk: pa.RecordBatch) -> pa.RecordBatch:
        count = len(chunk)
        graph = encode(chunk["graph"])
        time = chunk["time"].to_numpy()
        node_ids = encode(
            pa.array(
                encode(chunk["sender"], chunk["receiver"]) * count + np.tile(graph, 2)
            )
        )
        (sender, receiver), row = np.split(node_ids, 2), np.arange(count)
        time_rank = np.maximum.accumulate(
            row * np.append(True, (time[1:] != time[:-1]) | (graph[1:] != graph[:-1]))
        )
        # Point each move to its sender's most recent earlier incoming move, or to itself if there is none.
        incoming = np.sort(receiver * count + row)
        node, latest = np.divmod(
            incoming[np.searchsorted(incoming, sender * count + time_rank) - 1], count
        )
        pointers = [np.where((node == sender) & (latest < time_rank), latest, row)]
        while not np.array_equal(ancestors := pointers[-1][pointers[-1]], pointers[-1]):
            pointers.append(ancestors)

        traced = np.zeros(count, bool)
        first_arrival = np.full(2 * count, count)
        frontier = np.asarray(chunk["traced"])
        while frontier.any():
            traced |= frontier
            for pointer in pointers:
                traced |= traced[pointer]
            np.minimum.at(first_arrival, receiver[traced], row[traced])
            frontier = (first_arrival[sender] < time_rank) & ~traced
        return chunk.filter(pa.array(first_arrival[receiver] == row))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state, buffer = [], []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max(_CHUNK_ROWS, sum(map(len, state)) // 2):
                arrivals = find_first_arrivals(pa.concat_batches(state + buffer))
                in_current_graph = (
                    np.asarray(arrivals["graph"]) == batch["graph"][-1].as_py()
                )
                yield arrivals.filter(pa.array(~in_current_graph))
                carryover = arrivals.filter(pa.array(in_current_graph))
                state = [
                    carryover.set_column(
                        0, batch.schema[0], pa.repeat(True, len(carryover))
                    )
                ]
                buffer = []
        if sum(map(len, state + buffer)):
            yield find_first_arrivals(pa.concat_batches(state + buffer))

    ordered = moves.repartition("graph", SLICE).sortWithinPartitions("graph", "time")
    ordered = ordered.select("traced", "graph", "time", "sender", "receiver")
    return ordered.mapInArrow(process_partition, ordered.schema).selectExpr(
        "graph", "receiver node", "time arrived"
    )
