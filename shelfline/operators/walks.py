"""Resolve walks by pointer jumping in a graph where each node has at most one outgoing edge.

Each iteration joins every unfinished walk to the walk starting at its end node, doubling its
length. A chain of n edges takes about log2(n) iterations, and no row ever stores a full path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import join_summary
from shelfline.session import materialize


def resolve_walks(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Follow the (start, stop) ``edges`` from each of the ``origins`` until the walk ends.

    Returns ``start``, the edge count ``moves``, the source node ``last`` of the final edge, and
    the ``outcome``: ``settled`` if that edge is a self-loop, ``failed`` if its target has no
    outgoing edge, or ``loop`` if it revisits an earlier node. Origins with no outgoing edge are
    omitted; intermediate nodes may be included.
    """
    reachable = origins.toDF("start").union(
        edges.filter("start <> stop").select("stop")
    )
    single_hops = materialize(
        edges.join(reachable.distinct(), "start", "left_semi").selectExpr(
            "start",
            "stop",
            "start AS last",
            "1L AS moves",
            "if(start = stop, 'settled', NULL) AS outcome",
            "start AS lowest",
            "false AS has_lapped",
        )
    )
    walks, cyclic_count = _extend_while(
        single_hops, "outcome IS NULL AND NOT has_lapped"
    )
    if cyclic_count:
        unfinished = walks.filter("outcome IS NULL")
        cycles = _resolve_cycles(unfinished, single_hops)
        tail_edges = single_hops.join(unfinished, "start", "left_semi").join(
            cycles, "start", "left_anti"
        )
        cyclic_walks, _ = _extend_while(
            materialize(cycles.unionByName(tail_edges)), "outcome IS NULL"
        )
        walks = walks.filter("outcome IS NOT NULL").unionByName(cyclic_walks)
    return walks.select("start", "last", "moves", "outcome")


def _extend_while(walks: DataFrame, condition: str) -> tuple[DataFrame, int]:
    """Double the walks until none meets ``condition``; return them with the unfinished count."""
    while True:
        walks = materialize(_double_walks(walks))
        active_count, unfinished_count = walks.selectExpr(
            f"count_if({condition})", "count_if(outcome IS NULL)"
        ).first()
        if not active_count:
            return walks, unfinished_count


def _double_walks(walks: DataFrame) -> DataFrame:
    successors = walks.selectExpr("start AS stop", "struct(*) AS onward")
    # Cycle detection: if both halves have the same minimum node, the walk has visited it twice.
    extended = (
        walks.filter("outcome IS NULL")
        .join(successors, "stop", "left")
        .selectExpr(
            "start",
            "coalesce(onward.stop, stop) AS stop",
            "coalesce(onward.last, last) AS last",
            "moves + coalesce(onward.moves, 0) AS moves",
            "if(onward IS NULL, 'failed', onward.outcome) AS outcome",
            "least(lowest, onward.lowest) AS lowest",
            "has_lapped OR onward.has_lapped OR lowest = onward.lowest AS has_lapped",
        )
    )
    return walks.filter("outcome IS NOT NULL").unionByName(extended)


def _resolve_cycles(cyclic_walks: DataFrame, single_hops: DataFrame) -> DataFrame:
    """Return a finished walk for each node on a cycle, traversing the cycle once.

    All ``cyclic_walks`` have the same length, so their end nodes are exactly the nodes on cycles.
    The ``lowest`` value of such a node identifies its cycle.
    """
    end_nodes = cyclic_walks.selectExpr("stop AS start").distinct()
    cycle_nodes = cyclic_walks.join(end_nodes, "start", "left_semi").select(
        "start", "lowest"
    )
    cycle_lengths = cycle_nodes.groupBy("lowest").agg(F.count("*").alias("moves"))
    return (
        join_summary(cycle_nodes, cycle_lengths, ["lowest"])
        .join(single_hops.select("start", "stop"), "start")
        .selectExpr(
            "stop AS start",
            "stop",
            "start AS last",
            "moves",
            "'loop' AS outcome",
            "lowest",
            "true AS has_lapped",
        )
    )
