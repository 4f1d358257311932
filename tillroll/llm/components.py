"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Every edge points from a `high` node to a `low` one. The steps redirect edges to smaller nodes without adding
any, until each component is a star around its smallest node. A chain of n nodes takes about log n iterations.
Both sides of every join grow with the edge count, so neither is broadcast: that would collect the graph on
every iteration.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.joins import salted_lookup_join
from tillroll.sources.scratch import materialise

# Number of Arrow batches that a task contracts at a time (one million edges by default).
_BATCHES_PER_BLOCK = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each connected `node` with its `component`, the smallest node reachable from it.

    `edges_df` has two numeric or two string columns. Direction and duplicates do not matter; self-loops and edges
    with a null endpoint are ignored. Each iteration is written to shared storage, so losing an executor costs at
    most one iteration.
    """
    oriented_edges = edges_df.toDF("a", "b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialise(
        oriented_edges.filter("high != low")
        .distinct()
        .mapInArrow(_contract_blocks, oriented_edges.schema)
    )
    while not _is_star_forest(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    return (
        edges.select(F.explode(F.array("high", "low")), "low")
        .toDF("node", "component")
        .distinct()
    )


def _contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each block of a partition's edges into stars, which saves most iterations on dense clusters."""
    while block := list(islice(batches, _BATCHES_PER_BLOCK)):
        edges = pa.Table.from_batches(block)
        nodes = (
            pa.chunked_array([*edges["high"].chunks, *edges["low"].chunks])
            .unique()
            .sort()
        )
        high, low = (
            pc.index_in(edges[endpoint], nodes).to_numpy()
            for endpoint in ("high", "low")
        )
        root = np.arange(len(nodes))
        while (root[high] != root[low]).any():
            np.minimum.at(
                root,
                np.maximum(root[high], root[low]),
                np.minimum(root[high], root[low]),
            )
            while (root != root[root]).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(leaves), nodes.take(root[leaves])], schema=edges.schema
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    parents = (
        edges.groupBy("high").agg(F.min("low").alias("parent")).toDF("low", "parent")
    )
    with_parent = salted_lookup_join(edges, parents, "low", "high", may_broadcast=False)
    return with_parent.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    with_parent = salted_lookup_join(edges, parents, "high", "low", may_broadcast=False)
    return with_parent.select(child, "parent").toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or(F.col("end") == "high") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").count() == 0
