"""Tests for position storage and message passing between t-SNE blocks."""

import numpy as np
import pyarrow as pa

from chattermap.functions.vectors import to_lists
from chattermap.operators import tsne


def test_position_is_stored_once_when_referenced_by_multiple_blocks(spark):
    num_nodes, rng = 400, np.random.default_rng(0)
    node_ids = np.arange(num_nodes)
    nodes = {
        "node": node_ids,
        "user_id": node_ids,
        "embedding": to_lists(rng.normal(size=(num_nodes, 4))),
        "found": to_lists(
            (node_ids[:, None] + np.arange(25, num_nodes, 25)) % num_nodes
        ),
        "distances": to_lists(np.sort(rng.random((num_nodes, 15)))),
    }
    graph, positions = tsne._build_blocks(
        spark.createDataFrame(pa.table(nodes)), num_nodes, perplexity=5
    )
    assert positions.count() == num_nodes

    messages = tsne._build_position_messages(
        graph.where("block = 1").toArrow(), positions.where("block = 1").toArrow()
    )
    assert sorted(messages["block"].to_pylist()) == sorted(
        row.block for row in graph.collect()
    )
