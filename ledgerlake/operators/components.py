"""Compute the connected components of a graph from its edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020): each node is labelled with a nearby node chosen by hash, edges are
relabelled to match, and self-loops are dropped. The graph shrinks by a constant factor in each
iteration, so even a long chain converges in a logarithmic number of iterations. Here "nearby" means
connected within one size-bounded block of edges, which lets an iteration cover multiple hops.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import lookup_join
from ledgerlake.schemas import build_schema
from ledgerlake.storage.scratch import materialize

EDGES_PER_BLOCK = 500_000


def connected_components(
    edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge to another node.

    ``edges`` has two columns of the same type; direction and duplicates are ignored. Each component
    is identified by one of its nodes. Every iteration is materialized to limit recomputation after
    an executor failure.
    """
    edges = _deduplicate_edges(edges)
    label_history = []
    while not edges.isEmpty():
        labels = materialize(
            _compute_node_labels(edges, len(label_history), links_per_block)
        )
        label_history.append(labels)
        for endpoint in ("a", "b"):
            labelled_edges = lookup_join(
                edges, labels.withColumnRenamed("node", endpoint), [endpoint], "inner"
            )
            edges = labelled_edges.withColumn(endpoint, F.col("component")).select(
                "a", "b"
            )
        edges = _deduplicate_edges(edges)

    components = (
        label_history.pop() if label_history else edges.toDF("node", "component")
    )
    for labels in reversed(label_history):
        resolved = lookup_join(
            labels, components.toDF("component", "final"), ["component"]
        )
        components = materialize(
            resolved.select("node", F.coalesce("final", "component").alias("component"))
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least(*edges.columns), F.greatest(*edges.columns)
    ).toDF("a", "b")
    return materialize(canonical_edges.filter(F.col("a") != F.col("b")).distinct())


def _compute_node_labels(
    edges: DataFrame, seed: int, links_per_block: int
) -> DataFrame:
    """Label each node with the lowest-hash node reachable within any single block of edges."""

    def priority(node_col: str):
        return F.xxhash64(node_col, F.lit(seed))

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_label_block_components, _rebatch(batches, links_per_block))

    node_type = edges.schema["a"].dataType
    candidate_labels = edges.select("a", "b", priority("a"), priority("b")).mapInArrow(
        label_blocks, build_schema(node=node_type, component=node_type)
    )
    min_label = F.min(F.struct(priority("component"), "component"))
    return candidate_labels.groupBy("node").agg(
        min_label["component"].alias("component")
    )


def _rebatch(batches: Iterator[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    """Regroup a task's batches into tables of at most ``max_rows`` rows."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        while table.num_rows > max_rows:
            yield table.slice(0, max_rows)
            table = table.slice(max_rows)
        pending_batches = table.to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _label_block_components(block: pa.Table) -> pa.RecordBatch:
    """Label each node with the lowest-priority node of its component within the block."""
    a, b, priority_a, priority_b = (column.combine_chunks() for column in block.columns)
    endpoints = pa.concat_arrays([a, b])
    priority_order = np.argsort(pa.concat_arrays([priority_a, priority_b]).to_numpy())
    # Ids are assigned in order of first appearance, so a lower id means a lower priority.
    dict_encoded = endpoints.take(priority_order).dictionary_encode()
    node_ids = np.empty(len(endpoints), dtype=np.int64)
    node_ids[priority_order] = dict_encoded.indices.to_numpy()
    left, right = node_ids.reshape(2, -1)

    root = np.arange(len(dict_encoded.dictionary))
    while (root[left] != root[right]).any():
        lower, higher = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, higher, lower)
        while (root[root] != root).any():
            root = root[root]
    nodes = dict_encoded.dictionary
    return pa.record_batch([nodes, nodes.take(root)], names=["node", "component"])
