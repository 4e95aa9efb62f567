"""Connected components by iterative contraction, for graphs of any size or diameter.

Each iteration splits the edges into bounded chunks and contracts each chunk's local components
to a representative node chosen by hash. Local components that share a node are linked, and these
edges form the smaller graph for the next iteration. Even a long path loses a third of its nodes
per iteration on average, and the edges of a high-degree node are distributed across chunks.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from curbline.operators.lookup import LookupTable, lookup
from curbline.storage.workspace import materialize

CHUNK_BYTES = 64 * 1024 * 1024
# Use a single partition up to this edge count; more partitions would only add iterations.
FEW_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected graph ``edges(source, target)``.

    Node ids may be strings or numbers. Returns ``node`` and ``component``, an arbitrary
    representative node of that component. Use a self-loop to include an isolated node.
    """
    label_stack: list[DataFrame] = []
    edges = edges.select("source", "target").distinct()
    while (edge_count := edges.count()) or not label_stack:
        is_small = edge_count <= FEW_EDGES
        partitioned = (
            edges.repartition(1)
            if is_small
            else edges.repartitionByRange("source", "target")
        )
        local_components = materialize(
            _find_local_components(partitioned, seed=len(label_stack))
        )
        is_link = col("piece") != col("component")
        label_stack.append(
            local_components.filter(~is_link).select("node", "component")
        )
        links = local_components.filter(is_link).select("component", "piece")
        edges = links.toDF("source", "target").distinct()

    labels = label_stack.pop()
    for prev_labels in reversed(label_stack):
        component_lookup = LookupTable.measured(
            labels.toDF("component", "merged"), "component"
        )
        component = coalesce("merged", "component").alias("component")
        labels = lookup(prev_labels, component_lookup).select("node", component)
    return labels


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its local components (``piece``) and their minimum (``component``).

    A node has at most one row per chunk, which bounds the window partition size.
    """
    node_type = edges.schema["source"].dataType.simpleString()
    hashes = [
        xxhash64(lit(seed), name).alias(f"{name}_draw") for name in ("source", "target")
    ]
    local_components = (
        edges.sortWithinPartitions("source")
        .select("*", *hashes)
        .mapInArrow(
            partial(_label_chunks, CHUNK_BYTES), f"node {node_type}, piece {node_type}"
        )
    )
    min_label = F.min("piece").over(Window.partitionBy("node"))
    return local_components.withColumn("component", min_label).distinct()


def _label_chunks(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk, size_bytes = [], 0
    for batch in batches:
        chunk.append(batch)
        size_bytes += batch.nbytes
        if size_bytes >= chunk_bytes:
            yield _label_chunk(pa.Table.from_batches(chunk))
            chunk, size_bytes = [], 0
    if chunk:
        yield _label_chunk(pa.Table.from_batches(chunk))


def _label_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the lowest-hash node in its local component, using union-find."""
    endpoints = pa.concat_arrays(
        edges["source"].chunks + edges["target"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
    hashes[codes] = np.concatenate([edges["source_draw"], edges["target_draw"]])
    hash_order = np.argsort(hashes)
    sources, targets = np.split(np.argsort(hash_order)[codes], 2)

    parent = np.arange(len(hash_order))
    while not np.array_equal(left := parent[sources], right := parent[targets]):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent

    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch({"node": nodes, "piece": nodes.take(parent)})
