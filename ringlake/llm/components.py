"""Connected components over edges between integer ids, computed mostly within partitions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ringlake.llm.workers import prepare_workers
from ringlake.operators.components import component_roots
from ringlake.scratch import materialize


def connected_components(edges: DataFrame, task_links: int = 2**20) -> DataFrame:
    """Map each `node` to `root`, the smallest id in its component. Roots get no row of their own.

    Each task first contracts about `task_links` edges into stars locally. This leaves only short
    chains, so the distributed star contraction converges in a few iterations.
    """
    prepare_workers(edges.sparkSession)
    materialized = materialize(edges.toDF("node", "other"))
    num_partitions = max(1, -(-materialized.count() // task_links))
    partitioned = materialized.repartitionByRange(num_partitions, "other", "node")
    return component_roots(
        partitioned.mapInArrow(_contract_edges, "node long, root long")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.array([batch["node"], batch["other"]]) for batch in batches]
    if not endpoints:
        return
    nodes, (left, right) = np.unique(np.hstack(endpoints), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        lower, higher = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, higher, lower)
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})
