"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, struct, xxhash64

from fillhouse.operators.joins import skew_join
from fillhouse.sources.scratch import advance_state, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`, identified by one member node.

    Each iteration gives nodes a pseudorandom rank and merges every node into the lowest-ranked node it is connected
    to within any partition. The graph shrinks by a constant factor per iteration even if it is one long chain,
    and much faster when neighbors share a partition. `edges` should be materialized.
    """
    leader_mappings: list[DataFrame] = []
    remaining_edges = edges.select("a", "b")
    while not leader_mappings or not remaining_edges.isEmpty():
        leader_mappings.append(
            materialize(_elect_leaders(remaining_edges, seed=len(leader_mappings)))
        )
        remaining_edges = advance_state(
            remaining_edges, _contract(remaining_edges, leader_mappings[-1])
        )

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = skew_join(
            leaders,
            labels.selectExpr("node as component", "component as merged"),
            "component",
            "left",
        )
        labels = joined.selectExpr("node", "coalesce(merged, component) as component")
    return labels


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        joined = skew_join(edges, leaders.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run union-find on one partition. Loads the whole input split into memory; Spark bounds its size."""
        if not (batches := list(batches)):
            return
        partition = pa.Table.from_batches(batches)
        endpoints = pa.concat_tables(
            partition.select([e, f"{e}_lot"]).rename_columns(["node", "lot"])
            for e in "ab"
        )
        nodes = endpoints.group_by(["node", "lot"]).aggregate([]).sort_by("lot")
        a, b = np.split(pc.index_in(endpoints["node"], nodes["node"]).to_numpy(), 2)
        root = np.arange(len(nodes))
        while not np.array_equal(root[a], root[b]):
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while not np.array_equal(root, root[root]):
                root = root[root]
        leaders = nodes.take(root)
        yield from pa.table(
            {"node": nodes["node"], "leader": leaders["node"], "lot": leaders["lot"]}
        ).to_batches()

    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.select(
            "a",
            "b",
            *(
                xxhash64(endpoint, lit(seed)).alias(f"{endpoint}_lot")
                for endpoint in "ab"
            ),
        )
        .mapInArrow(
            merge_partition, f"node {node_type}, leader {node_type}, lot bigint"
        )
        .groupBy("node")
        .agg(min_by("leader", struct("lot", "leader")).alias("component"))
    )
