"""Connected components of a graph with integer nodes.

The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). The number of steps is logarithmic in the length of the longest path, the
number of edges never grows, and no task needs to hold a whole component.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from pricewatch.operators.skew import skew_join
from pricewatch.runtime.scratch import make_rolling_materializer


def build_edges_by_key(df: DataFrame, node_column: str, *keys: str) -> DataFrame:
    """Connect nodes that share a key with one edge from each to the group's minimum node, avoiding all-pairs edges."""
    node_ranges = df.groupBy(*keys).agg(
        F.min(node_column).alias("hub"), F.max(node_column).alias("highest")
    )
    hubs = node_ranges.filter(col("hub") < col("highest")).drop("highest")
    return skew_join(df, hubs, keys, row_id=node_column).select(node_column, "hub")


def connected_components(edges: DataFrame, edges_per_block: int = 1 << 19) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the minimum node of its component.

    Roots and isolated nodes are omitted. Between steps, tasks contract the components within blocks of
    ``edges_per_block`` edges, which saves most steps and bounds memory use per task.
    """
    endpoints = [col(name).cast("long") for name in edges.columns]
    checkpoint = make_rolling_materializer()
    directed_edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    forest = checkpoint(directed_edges.filter(col("node") > col("root")))
    while True:
        num_blocks = max(1, math.ceil(forest.count() / edges_per_block))
        forest = checkpoint(
            _contract_local_components(forest.coalesce(num_blocks), edges_per_block)
        )
        if num_blocks == 1 or _has_converged(forest):
            return forest
        forest = checkpoint(_small_star(checkpoint(_large_star(forest))).distinct())


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory block of edges and the minimum node of each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return nodes, nodes[parent]


def with_component(
    nodes: DataFrame, node_column: str, edges: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column`` to the distinct ``nodes``: the component's minimum node, or the node itself if isolated."""
    roots = connected_components(edges).toDF(node_column, output_column)
    return nodes.join(roots, node_column, "left").withColumn(
        output_column, coalesce(output_column, node_column)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    joined = skew_join(edges, min_neighbours, ["root"], "left", row_id="node")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        skew_join(edges, min_neighbours, ["node"], row_id="root")
        .select(source_node, "lowest")
        .toDF("node", "root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form stars, where every node that points to a root has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter((col("points") == 1) & (col("degree") > 1)).isEmpty()


def _contract_local_components(edges: DataFrame, edges_per_block: int) -> DataFrame:
    def contract_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, roots = find_local_components(
            *(column.to_numpy() for column in pa.Table.from_batches(block).columns)
        )
        return pa.record_batch(
            [nodes[nodes != roots], roots[nodes != roots]], names=["node", "root"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= edges_per_block:
                yield contract_block(block)
                block = []
        if block:
            yield contract_block(block)

    return edges.mapInArrow(contract_partition, "node long, root long")
