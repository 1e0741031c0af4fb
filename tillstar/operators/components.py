"""Connected components by randomised contraction.

Each pass labels every node with the lowest-hash node it is known to be connected to, and the
contracted graph of labels is the input to the next pass. A pass removes a constant fraction of
the nodes on average, regardless of path lengths, and fully contracted components drop out. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize

# Maximum number of Arrow batches (10,000 edges each by default) a task holds in memory at once.
_BATCHES_IN_MEMORY = 400


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` connected to another node, with a `label` identifying its component.

    `edges` has two bigint columns. The label is one of the component's nodes.
    """
    edges = materialize(edges.toDF("node", "other").filter("node != other"))
    labels_by_pass = []
    while not edges.isEmpty():
        labels = materialize(_compute_labels(edges, seed=len(labels_by_pass)))
        labels_by_pass.append(labels)
        edges = materialize(_contract_edges(edges, labels))

    components = labels_by_pass.pop() if labels_by_pass else edges.toDF("node", "label")
    for labels in reversed(labels_by_pass):
        relabelled = lookup_join(
            labels, components.toDF("label", "later_label"), "label", "left"
        )
        components = materialize(
            relabelled.selectExpr("node", "coalesce(later_label, label) AS label")
        )
    return components


def _compute_labels(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    # For a fixed seed this hash is one-to-one on 64-bit integers.
    hashes = {
        f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("node", "other")
    }
    # Rebalancing co-locates a node's edges, but splits those of a high-degree node across tasks.
    return (
        symmetric_edges.hint("rebalance", "node")
        .withColumns(hashes)
        .mapInArrow(_make_partition_labeller(), "node bigint, label bigint")
        .groupBy("node")
        .agg(F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias("label"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("node", "other"):
        edges = lookup_join(edges, labels.toDF(endpoint, f"{endpoint}_label"), endpoint)
    return (
        edges.filter("node_label != other_label")
        .select(
            F.least("node_label", "other_label").alias("node"),
            F.greatest("node_label", "other_label").alias("other"),
        )
        .distinct()
    )


def _make_partition_labeller() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Return the labelling function as a closure, so executors don't need this package installed."""

    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_IN_MEMORY)):
            src, dst, *hashes = map(np.asarray, pa.Table.from_batches(chunk).columns)
            # Nodes are indexed in hash order, so the lowest index is the label.
            hashes = np.concatenate(hashes)
            _, first_idx, inverse_idx = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            node_ids = np.concatenate([src, dst])[first_idx]
            src_idx, dst_idx = np.split(inverse_idx, 2)
            # Union-find: link each edge's higher root to its lower root until convergence.
            root = np.arange(len(node_ids))
            while (root[src_idx] != root[dst_idx]).any():
                edge_roots = np.stack([root[src_idx], root[dst_idx]])
                np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
            unique_src_idx = np.unique(src_idx)
            yield pa.record_batch(
                {
                    "node": node_ids[unique_src_idx],
                    "label": node_ids[root[unique_src_idx]],
                }
            )

    return label_nodes
