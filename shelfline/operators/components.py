"""Connected components by iterative graph contraction.

In each pass, every task contracts its partition's edges into stars around local roots. A node
assigned to multiple roots connects those roots, producing a much smaller graph for the next pass.
Roots are randomized in each pass, so even a long chain shrinks by a constant factor every time.
Once the edge count is small enough, a single task finishes the job, saving several passes.
"""

from collections.abc import Callable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import join_summary
from shelfline.session import materialize

# Bounds a task's memory: two million edges at Spark's default batch size.
MAX_BUFFERED_BATCHES = 200
LAST_PASS_EDGES_SETTING = "spark.shelfline.lastPassEdges"
LAST_PASS_EDGES = 250_000

_STAR_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each endpoint of ``edges``, (node, hub) pairs of 64-bit ids.

    Each component is labelled with the id of an arbitrary one of its nodes.
    """
    last_pass_threshold = int(
        edges.sparkSession.conf.get(LAST_PASS_EDGES_SETTING, str(LAST_PASS_EDGES))
    )
    labels_by_pass = []
    for pass_index in count():
        edges = materialize(edges.toDF("node", "hub").filter("node <> hub"))
        if edges.count() <= last_pass_threshold:
            final_stars = edges.coalesce(1).mapInArrow(
                _make_contraction_fn(pass_index, None), _STAR_SCHEMA
            )
            labels_by_pass.append(materialize(final_stars.toDF("node", "component")))
            break
        # Co-locate edges by hub while letting Spark split skewed partitions.
        rebalanced = edges.hint("rebalance", "hub")
        stars = materialize(
            rebalanced.mapInArrow(
                _make_contraction_fn(pass_index, MAX_BUFFERED_BATCHES), _STAR_SCHEMA
            )
        )
        roots = stars.groupBy("node").agg(
            F.min("root").alias("component"),
            (F.min("root") != F.max("root")).alias("is_split"),
        )
        labels_by_pass.append(roots.select("node", "component"))
        edges = join_summary(stars, roots.filter("is_split"), ["node"]).select(
            "root", "component"
        )
    components = labels_by_pass.pop()
    for labels in reversed(labels_by_pass):
        merged = components.toDF("component", "merged")
        components = join_summary(labels, merged, ["component"], "left").selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components


def with_component_summaries(
    nodes: DataFrame, edges: DataFrame, *agg_exprs
) -> DataFrame:
    """Add per-component aggregates to ``nodes``. An ``id`` without edges is its own component."""
    components = connected_components(edges).withColumnRenamed("node", "id")
    labelled = nodes.join(components, "id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "id"))
    return join_summary(
        labelled, labelled.groupBy("component").agg(*agg_exprs), ["component"]
    )


def _make_contraction_fn(seed: int, max_batches: int | None) -> Callable:
    # Multiplying by an odd number permutes the 64-bit ids identically in every task.
    multiplier = np.random.default_rng(seed).integers(2**63, dtype=np.uint64) * 2 + 1

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, max_batches)):
            endpoints = np.concatenate(
                [
                    column.to_numpy()
                    for column in pa.Table.from_batches(buffered).columns
                ]
            )
            _, first_indices, node_indices = np.unique(
                endpoints.view(np.uint64) * multiplier,
                return_index=True,
                return_inverse=True,
            )
            nodes = endpoints[first_indices]
            root = np.arange(len(first_indices))
            left, right = node_indices.reshape(2, -1)
            while len(left):
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
                while (root != root[root]).any():
                    root = root[root]
                roots_differ = root[left] != root[right]
                left = root[left[roots_differ]]
                right = root[right[roots_differ]]
            yield pa.record_batch({"node": nodes, "root": nodes[root]})

    return contract_edges
