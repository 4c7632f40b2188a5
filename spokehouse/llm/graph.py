"""Connected components for text and embedding deduplication."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import label_connected_components
from spokehouse.llm.tasks import Batches
from spokehouse.operators.components import connected_components

EDGE_SCHEMA = "node long, root long"


def find_connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the lowest ID in its connected component.

    ``edges`` is read twice and should be materialized. Each partition is first contracted into star
    graphs with the same connectivity, so the distributed iterations start with fewer edges and
    shorter paths. Partitioning by edge rather than by node avoids skew from high-degree nodes.
    """
    num_partitions = edges.count() // links_per_task + 1
    return connected_components(
        edges.repartition(num_partitions).mapInArrow(_contract_edges, EDGE_SCHEMA)
    )


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Yield a minimal set of ``(node, root)`` edges with the same connectivity as the input."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = ids[
        label_connected_components(
            len(ids), endpoints[: len(src)], endpoints[len(src) :]
        )
    ]
    yield [ids[ids != roots], roots[ids != roots]]


def _contract_edges(batches: Batches) -> Batches:
    if buffered := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        yield from (
            pa.record_batch(edges, ["node", "root"])
            for edges in build_star_edges(*endpoints)
        )
