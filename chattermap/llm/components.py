"""Compute the connected components of a document graph.

Alternates the large-star and small-star steps of Kiveris et al. (2014), converging in few
iterations even on long chains. Each task also contracts its edges locally, which handles
high-degree nodes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chattermap.functions.columns import aggregate_columns
from chattermap.llm.joins import salted_join
from chattermap.sources.workspace import ScratchDirectory

LINK_SCHEMA = "node long, other long"


def connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each non-root ``node`` to its root, ``other``: the smallest id in its component."""
    while True:
        edges = scratch.table(
            edges.mapInArrow(_contract_links, LINK_SCHEMA)
            .repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_links, LINK_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        min_neighbours = edges.groupBy("node").min("other").toDF("other", "further")
        edges = salted_join(edges, min_neighbours, "other", "left").selectExpr(
            "node", "coalesce(further, other) AS other"
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, other, 0) AS (id, pointing)", "1 AS degree"
    )
    degrees = endpoints.groupBy("id").agg(
        *aggregate_columns("sum", "pointing", "degree")
    )
    return degrees.where("pointing > 0 AND degree > 1").count() == 0


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges with edges to the smallest node of each local component.

    The largest node's edge is carried over, since the next batch may have more edges for that node.
    """
    carry = np.zeros((2, 0), np.int64)
    for batch in batches:
        stars = _to_stars(np.hstack((carry, [batch["node"], batch["other"]])))
        carry = stars[:, -1:]
        yield pa.record_batch(list(stars[:, :-1]), names=["node", "other"])
    yield pa.record_batch(list(carry), names=["node", "other"])


def _to_stars(edges: np.ndarray) -> np.ndarray:
    ids, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.ascontiguousarray(np.stack((ids, ids[root]))[:, ids != ids[root]])
