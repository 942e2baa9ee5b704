"""Weighted PageRank with a guaranteed relative error bound for every node.

Scores solve y = 1 + M y, where M is the damped transition matrix, and are normalised to sum to 1. The
normalisation accounts for dangling nodes. If no node's residual 1 + M y - y exceeds e, then every
y is within a factor 1 +/- e of the solution, which gives a rigorous convergence criterion.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from fillhouse.operators.joins import skew_join
from fillhouse.sources.scratch import advance_state, materialize, release

# Above this out-degree, a node's outgoing edges are sharded across multiple tasks.
SHARD_EDGES = 250_000

_PARTITION_EDGES = 2_000_000
_HOPS = 6
_RESIDUAL_COLUMNS = [f"r{hop}" for hop in range(_HOPS + 1)]


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    shard_edges: int = SHARD_EDGES,
) -> DataFrame:
    """Compute `in_edges` and `score` for each `node` from distinct (`source`, `target`, positive `weight`) edges."""
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "inline(array(struct(source as node, weight), struct(target as node, double(null) as weight)))"
    )
    nodes = materialize(
        endpoints.groupBy("node")
        .agg(
            F.sum("weight").alias("out_weight"),
            count_if(col("weight").isNull()).alias("in_edges"),
            greatest(ceil(count("weight") / shard_edges), lit(1)).alias("shards"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    edge_count, max_shards = (
        nodes.agg(F.sum("in_edges"), F.max("shards")).fillna(0).first()
    )
    join_keys = ["id", "shard"] if max_shards > 1 else ["id"]
    partitions = max(
        edge_count // _PARTITION_EDGES,
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    stored_links = advance_state(edges, _build_links(edges, nodes, damping))
    # Partition and cache the edges once so that iterations shuffle only the much smaller scores.
    links = stored_links.repartition(partitions, *join_keys).persist()
    try:
        propagated = state = nodes.selectExpr("id", "shards", "0D as y", "1D as r0")
        max_residual = 1.0
        while max_residual > tolerance / (2 + tolerance):
            propagated = advance_state(propagated, _propagate(state, links, join_keys))
            state, max_residual = _minimize_residual(propagated)
    finally:
        links.unpersist()
        release(stored_links)
    score = col("y") / state.agg(F.sum("y")).scalar()
    return nodes.join(state, "id").select("node", "in_edges", score.alias("score"))


def _build_links(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return edges by numeric id with their damped `share`, plus a null-share self-loop to carry each node's state."""
    sources = nodes.selectExpr("node as source", "id", "shards", "out_weight")
    targets = nodes.selectExpr("node as target", "id as next_id")
    indexed_edges = skew_join(skew_join(edges, sources, "source"), targets, "target")
    transitions = indexed_edges.select(
        "id",
        pmod(xxhash64("next_id"), "shards").alias("shard"),
        "next_id",
        (damping * col("weight") / col("out_weight")).alias("share"),
    )
    return transitions.union(nodes.selectExpr("id", "0L", "id", "double(null)"))


def _propagate(state: DataFrame, links: DataFrame, join_keys: list[str]) -> DataFrame:
    """Add columns r1, r2, ... holding the residual r0 propagated one, two and more hops along the edges."""
    for prev_col, next_col in zip(_RESIDUAL_COLUMNS, _RESIDUAL_COLUMNS[1:]):
        passthrough = [
            f"max({name}) filter (where share is null) as {name}"
            for name in state.columns[1:]
        ]
        if "shard" in join_keys:
            state = state.withColumn("shard", expr("explode(sequence(0, shards - 1))"))
        state = (
            links.join(state.hint("shuffle_hash"), join_keys)
            .groupBy(col("next_id").alias("id"))
            .agg(
                *map(expr, passthrough),
                expr(f"coalesce(sum(share * {prev_col}), 0) as {next_col}"),
            )
        )
    return state


def _minimize_residual(propagated: DataFrame) -> tuple[DataFrame, float]:
    """Return the next state and its maximum absolute residual.

    Adding all hops to y is plain power iteration. Weighting them to minimise the residual (one GMRES cycle)
    needs about half as many hops. Choosing the update with the smaller L1 residual guarantees progress.
    """
    deltas = [f"({a} - {b})" for a, b in zip(_RESIDUAL_COLUMNS, _RESIDUAL_COLUMNS[1:])]
    dot_products = ", ".join(
        f"coalesce(sum({a} * {b}), 0)" for a in deltas for b in [*deltas, "r0"]
    )
    normal_equations = np.reshape(
        propagated.selectExpr(f"array({dot_products})").first()[0], (_HOPS, _HOPS + 1)
    )
    weights = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-14
    )[0]

    def weighted_sum_sql(terms: list[str]) -> str:
        return " + ".join(
            f"{weight:.17e}D * {term}" for weight, term in zip(weights, terms)
        )

    updates = [
        (
            f"y + {weighted_sum_sql(_RESIDUAL_COLUMNS)}",
            f"r0 - ({weighted_sum_sql(deltas)})",
        ),
        (f"y + {' + '.join(_RESIDUAL_COLUMNS[:-1])}", _RESIDUAL_COLUMNS[-1]),
    ]
    norms = propagated.selectExpr(
        *(f"array(sum(abs({r})), max(abs({r})))" for _, r in updates)
    ).first()
    (_, max_residual), (y, residual) = min(
        zip(norms, updates), key=lambda candidate: candidate[0][0] or 0.0
    )
    return (
        propagated.selectExpr("id", "shards", f"{y} as y", f"{residual} as r0"),
        max_residual or 0.0,
    )
