"""Connected components by randomised contraction.

Edges are partitioned into blocks of bounded size, and each block contracts its edges to stars. Each node
is then labelled with the centre that ranks first in a random order, and the edges between different
labels form a smaller graph. On average each pass removes at least a quarter of the nodes, so the number of
passes is logarithmic even for long chains. Partitioning by edge, not by node, keeps hubs from becoming hot keys.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.arrays import mix64
from loanloom.llm.frames import Materializer, skew_safe_join, block_number

LINKS_PER_BLOCK = 500_000


def label_local_components(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node, numbered from 0, with the smallest node in its connected component."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent


def _contract_to_stars(edges: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    """Return each `node` per block, with the `centre` of its local component and that centre's random `order`."""

    def contract_block(block: pa.Table) -> pa.Table:
        nodes = np.concatenate([block["a"].to_numpy(), block["b"].to_numpy()])
        order, first_index, ranks = np.unique(
            mix64(nodes, seed), return_index=True, return_inverse=True
        )
        centre = label_local_components(
            ranks[: len(block)], ranks[len(block) :], len(order)
        )
        return pa.table(
            {
                "node": nodes[first_index],
                "centre": nodes[first_index[centre]],
                "order": order[centre],
            }
        )

    edges_by_block = edges.withColumn(
        "block", block_number(num_blocks, "a", "b")
    ).groupBy("block")
    return edges_by_block.applyInArrow(
        contract_block, "node bigint, centre bigint, order bigint"
    )


def connected_components(
    edges: DataFrame, materialize: Materializer, block_size: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return each `node` of the edge list (`a`, `b`), with the smallest node connected to it as `component`.

    Self-loops and edges with a null endpoint are ignored. The result depends on tables written by `materialize`.
    """
    a = F.col("a").cast("bigint")
    b = F.col("b").cast("bigint")

    def deduplicate_edges(df: DataFrame) -> DataFrame:
        return materialize(
            df.filter(a != b)
            .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
            .distinct()
        )

    edges = deduplicate_edges(edges)
    labels_by_pass = []
    while num_blocks := math.ceil(edges.count() / block_size):
        stars = materialize(
            _contract_to_stars(edges, num_blocks, seed=len(labels_by_pass))
        )
        if num_blocks == 1:
            labels_by_pass.append(stars.select("node", F.col("centre").alias("name")))
            break
        labels = materialize(
            stars.groupBy("node").agg(F.min_by("centre", "order").alias("name"))
        )
        labels_by_pass.append(labels)
        star_edges = materialize(
            stars.join(labels, "node")
            .select("centre", F.col("name").alias("a"))
            .distinct()
        )
        edges = deduplicate_edges(
            skew_safe_join(
                star_edges, labels.toDF("centre", "b"), "centre", spread_by="a"
            )
        )
    if not labels_by_pass:
        return edges.toDF("node", "component")

    final_labels = labels_by_pass.pop()
    for pass_labels in reversed(labels_by_pass):
        relabelled = skew_safe_join(
            pass_labels, final_labels.toDF("name", "later"), "name", spread_by="node"
        )
        final_labels = materialize(
            relabelled.select("node", F.coalesce("later", "name").alias("name"))
        )
    component_ids = materialize(
        final_labels.groupBy("name").agg(F.min("node").alias("component"))
    )
    return skew_safe_join(final_labels, component_ids, "name", spread_by="node").select(
        "node", "component"
    )
