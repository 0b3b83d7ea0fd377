"""Graph algorithms that converge in a number of iterations logarithmic in the path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, greatest, least

from salesweave.operators.joins import (
    KeySkewProfile,
    Lookup,
    null_safe_join,
    lookup_join,
)
from salesweave.storage import LoopCheckpointer, checkpoint_with_metrics


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their parents. A node's parent is its smallest neighbour with a lower ID.

    An edge from a node to its parent keeps the node and links it to its grandparent. Any other edge is moved to link
    the two parents. Connectivity is preserved, and path lengths halve with each iteration.
    """
    a_parents = Lookup.of(edges.groupBy("a").agg(F.min("b").alias("above_a")), ["a"])
    b_parents = Lookup(
        a_parents.rows.toDF("b", "above_b"), ("b",), a_parents.size_bytes
    )
    profile = KeySkewProfile(edges, ["a"], ["b"])
    contracted = b_parents.join(
        a_parents.join(edges, "left", profile), "left", profile
    ).selectExpr(
        "if(b = above_a, a, above_a) AS one",
        "coalesce(above_b, b) AS other",
        "b != above_a OR above_b IS NOT NULL AS moved",
    )
    endpoints = greatest("one", "other").alias("a"), least("one", "other").alias("b")
    return (
        contracted.filter("one != other")
        .groupBy(*endpoints)
        .agg(bool_or("moved").alias("moved"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node linked to another by an (a, b) edge.

    Each component is identified by its smallest node. Edges are directed from the larger node to the smaller and
    contracted until each component is a star graph centred on its smallest node.
    """
    state = (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
    checkpointer = LoopCheckpointer()
    state, metrics = checkpoint_with_metrics(state, checkpointer, moved=count("*"))
    while metrics["moved"]:
        state, metrics = checkpoint_with_metrics(
            _contract_edges(state), checkpointer, moved=count_if("moved")
        )
    return (
        state.select("a", "b")
        .union(state.select("b").distinct().select("b", "b"))
        .toDF("node", "component")
    )


def resolve_hierarchy(nodes: DataFrame) -> DataFrame:
    """Resolve (node, parent, amount) to (node, amount, root, depth, subtree_amount) by pointer doubling.

    `parent` is null for a root and otherwise references another node. The three derived columns are null for nodes
    in or below a cycle. After k iterations, `above` is the ancestor 2**k levels up, and `subtree_amount` covers the
    descendants fewer than 2**k levels down. Each iteration doubles both ranges without building the transitive closure.
    """
    state = nodes.selectExpr(
        "node",
        "amount",
        "parent AS above",
        "if(parent IS NULL, node, null) AS root",
        "if(parent IS NULL, 0L, 1L) AS depth",
        "amount AS subtree_amount",
    )
    prev_unresolved = None
    checkpointer = LoopCheckpointer()
    while True:
        state, metrics = checkpoint_with_metrics(
            state, checkpointer, open=count("above")
        )
        # If an iteration resolves nothing, no deeper node can exist, so any unresolved node is in or below a cycle.
        if metrics["open"] in (0, prev_unresolved):
            break
        prev_unresolved = metrics["open"]
        state = pointer_doubling_step(state)
    return state.selectExpr(
        "node",
        "amount",
        "root",
        "if(root IS NULL, null, int(depth)) AS depth",
        "if(root IS NULL, null, subtree_amount) AS subtree_amount",
    )


def pointer_doubling_step(state: DataFrame) -> DataFrame:
    """Run one pointer-doubling iteration. Resolved nodes skip the ancestor join to avoid skew on the null key."""
    descendants = state.dropna(subset=["above"]).groupBy(col("above").alias("node"))
    totals = null_safe_join(
        state,
        descendants.agg(F.sum("subtree_amount").alias("further_down")),
        ["node"],
        "left",
    )
    totals = totals.withColumn(
        "subtree_amount", expr("subtree_amount + coalesce(further_down, 0)")
    )
    ancestors = state.selectExpr(
        "node AS above",
        "above AS next_above",
        "root AS next_root",
        "depth AS next_depth",
    )
    advanced = lookup_join(
        totals.filter("above IS NOT NULL"), ancestors, ["above"]
    ).selectExpr(
        "node",
        "amount",
        "next_above",
        "next_root",
        "depth + coalesce(next_depth, 0)",
        "subtree_amount",
    )
    return totals.filter("above IS NULL").select(state.columns).union(advanced)
