"""Traverse pointer chains of any length with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from fillhouse.operators.joins import skew_join
from fillhouse.sources.scratch import advance_state


def follow_pointers(nodes: DataFrame) -> DataFrame:
    """Return the (graph, node) pairs reachable from a start node, using pointer doubling.

    `nodes` has one row per `graph` and `node`, with its successor in `jump` (null for terminal nodes) and
    `reached` true for start nodes. Each iteration marks the targets of reached nodes and doubles the jump
    distance, so a chain or cycle of n nodes takes about log2(n) iterations and is never loaded into one task.
    """
    state = nodes.select("graph", "node", "jump", "reached")
    prev_num_reached = 0
    while True:
        num_reached, num_pointers = (
            state.filter("reached").agg(count("*"), count("jump")).first()
        )
        if num_reached == prev_num_reached or not num_pointers:
            return state.filter("reached").select("graph", "node")
        prev_num_reached = num_reached

        targets = state.selectExpr("graph", "node as jump", "jump as onward")
        hops = skew_join(state, targets, ["graph", "jump"])
        updates = hops.selectExpr(
            "graph",
            "inline(array(named_struct('node', node, 'jump', onward, 'reached', false),"
            " named_struct('node', jump, 'jump', null, 'reached', reached)))",
        )
        grouped = updates.unionByName(
            state.drop("jump"), allowMissingColumns=True
        ).groupBy("graph", "node")
        state = advance_state(
            state,
            grouped.agg(
                F.max("jump").alias("jump"), bool_or("reached").alias("reached")
            ),
        )
