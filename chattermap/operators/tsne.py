"""Distributed t-SNE (van der Maaten and Hinton, 2008) for any number of authors.

Each author is attracted by their nearest neighbours, found with NN-descent, and repelled by all
other authors. t-SNE needs hundreds of iterations, and a join-based implementation would shuffle on
each one. Instead, the graph is partitioned into blocks of consecutive nodes, which have similar
vectors and are often each other's neighbours. In each round, every block runs many iterations
independently:

- Forces within the block are exact and use current positions.
- Attraction to neighbours in other blocks uses their positions at the start of the round.
- Repulsion from authors in other blocks is approximated by a grid of counts and centroids,
  aggregated at the start of the round.

Only the fixed-size grid and one boundary per block are collected to the driver. Positions are
materialized once per round. Blocks exchange edges and positions as packed arrays.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import aggregate_columns, sql_to_columns
from chattermap.functions.layout import (
    BlockContext,
    compute_affinities,
    compute_repulsion,
)
from chattermap.functions.vectors import fingerprint, to_matrix
from chattermap.operators.neighbour_graph import build_neighbour_graph
from chattermap.operators.pca import with_principal_components
from chattermap.operators.skew import join_lookup
from chattermap.operators.vector_set import SEED, VectorSet
from chattermap.sources.workspace import cached, materialize, run_concurrently

PERPLEXITY = 30.0
# Missed neighbours are mostly the farthest ones, which contribute the least attraction.
GRAPH_RECALL = 0.95
# (steps, exaggeration) for each round. High exaggeration forms the clusters. A value below 1
# lets the layout expand in a few rounds, which would otherwise take thousands of steps.
OPTIMIZATION_SCHEDULE = ((25, 4.0), *[(60, 1.0)] * 4, *[(60, 0.7)] * 3)
INITIAL_SCALE = 10.0
MIN_BLOCKS = 8
BLOCK_ROWS = 2048
GRID_SIDE = 48
_NEIGHBOUR_LIST_BATCH_SIZE = 4096

_POSITION_SCHEMA = "block int, node bigint, x double, y double"
_EDGE_TYPES = {"tails": "i4", "heads": "i8", "weights": "f4"}
_EDGE_SCHEMA = "block int, tails binary, heads binary, weights binary"
_GRAPH_SCHEMA = "block int, degrees binary, heads binary, weights binary, watchers binary, watched binary"
_MESSAGE_SCHEMA = "block int, source int, first bigint, places binary"


def with_tsne_coordinates(
    vectors: DataFrame,
    perplexity: float = PERPLEXITY,
    seed: int = SEED,
    schedule: Sequence[tuple[int, float]] = OPTIMIZATION_SCHEDULE,
) -> DataFrame:
    """Replace ``embedding`` with ``x`` and ``y``. Identical vectors get identical coordinates."""
    # Gradient descent amplifies rounding errors, and a mean's low-order bits depend on row order.
    vectors = vectors.withColumn("embedding", F.col("embedding").cast("array<float>"))
    vectors = materialize(vectors.withColumn("_kind", fingerprint("embedding")))
    unique_vectors = vectors.groupBy("_kind").agg(
        *sql_to_columns("min(user_id) AS user_id", "first(embedding) AS embedding")
    )
    unique_vectors = materialize(unique_vectors)
    points = VectorSet(unique_vectors.drop("_kind"))
    if points.size < 2:
        return vectors.drop("_kind", "embedding").selectExpr("*", "0D AS x", "0D AS y")

    perplexity = max(min(perplexity, (points.size - 1) / 3), 1.0)
    nodes = build_neighbour_graph(points, int(3 * perplexity), GRAPH_RECALL, seed).nodes
    graph, positions = _build_blocks(nodes, points.size, perplexity)
    with cached(_repartition_round_robin(graph)) as graph:
        for steps, exaggeration in schedule:
            update_fn = partial(
                _update_block_positions, _Grid(positions), steps, exaggeration
            )
            messages = _apply_per_block(
                graph["block", "watchers", "watched"],
                positions,
                _build_position_messages,
                _MESSAGE_SCHEMA,
            )
            edges = graph.drop("watchers", "watched")
            positions = materialize(
                _apply_per_block(edges, messages, update_fn, _POSITION_SCHEMA)
            )
    coords = positions.join(nodes, "node").join(unique_vectors, "user_id")
    return join_lookup(
        vectors.drop("embedding"), coords["_kind", "x", "y"], "_kind"
    ).drop("_kind")


def _repartition_round_robin(df: DataFrame) -> DataFrame:
    """Distribute blocks evenly across partitions, avoiding the skew of hash partitioning."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(num_partitions, "block")


def _apply_per_block(
    graph: DataFrame,
    df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup ``graph`` and ``df`` by block and apply ``func`` to each group."""
    cogrouped = graph.groupBy("block").cogroup(
        _repartition_round_robin(df).groupBy("block")
    )
    return cogrouped.applyInArrow(func, schema)


def _build_blocks(
    nodes: DataFrame, num_nodes: int, perplexity: float
) -> tuple[DataFrame, DataFrame]:
    """Return the packed edges (one row per block) and each node's block and initial position."""
    bounds = _compute_block_bounds(nodes, num_nodes)

    @F.arrow_udf("int")
    def block_id_udf(node_ids: pa.Array) -> pa.Array:
        return pa.array(_get_block_ids(bounds, np.asarray(node_ids)))

    def build_graph() -> DataFrame:
        edges = _repartition_round_robin(
            _build_edges(nodes, bounds, perplexity)
        ).groupBy("block")
        graph = edges.applyInArrow(
            lambda table: _pack_edges(bounds, table), _GRAPH_SCHEMA
        )
        return materialize(graph)

    def build_positions() -> DataFrame:
        positions = _initialise_positions(nodes)
        return materialize(
            positions.select(block_id_udf("node").alias("block"), "node", "x", "y")
        )

    return tuple(run_concurrently(nodes.sparkSession, [build_graph, build_positions]))


def _compute_block_bounds(nodes: DataFrame, num_nodes: int) -> np.ndarray:
    """Return each block's first node ID, splitting each ID range where the fewest edges cross."""
    num_blocks = max(MIN_BLOCKS, math.ceil(num_nodes / BLOCK_ROWS))
    range_id = F.expr(f"(node * {num_blocks} + {num_nodes // 2}) DIV {num_nodes}")
    endpoints_expr = (
        "stack(2, least(node, other), 1, greatest(node, other), -1) AS (node, change)"
    )
    cut_size_expr = "sum(change) OVER (PARTITION BY stretch ORDER BY node)"
    split_points = (
        nodes.selectExpr("node", "explode(found) AS other")
        .selectExpr(endpoints_expr)
        .groupBy(range_id.alias("stretch"), "node")
        .agg(*aggregate_columns("sum", "change"))
        .withColumn("crossing", F.expr(cut_size_expr))
        .groupBy("stretch")
        .agg(F.expr("IF(stretch = 0, -1, min(struct(crossing, node)).node) AS cut"))
    )
    return np.sort(split_points.toArrow()["cut"]) + 1


def _get_block_ids(bounds: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    return (np.searchsorted(bounds, node_ids, "right") - 1).astype(np.int32)


def _initialise_positions(nodes: DataFrame) -> DataFrame:
    """Initialise node positions from the first two principal components, rescaled."""
    positions = materialize(
        with_principal_components(nodes.select("node", "user_id", "embedding"))
    )
    scale = INITIAL_SCALE / (positions.selectExpr("stddev_pop(x)").first()[0] or 1)
    return positions.withColumns(
        {axis: F.round(F.col(axis) * scale, 4) for axis in "xy"}
    )


def _build_edges(nodes: DataFrame, bounds: np.ndarray, perplexity: float) -> DataFrame:
    """Build weighted edges in both directions, packed by the tail's block. Heads attract tails."""

    def build_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _NEIGHBOUR_LIST_BATCH_SIZE):
                yield to_edge_batch(batch.slice(start, _NEIGHBOUR_LIST_BATCH_SIZE))

    def to_edge_batch(knn: pa.RecordBatch) -> pa.RecordBatch:
        weights = compute_affinities(to_matrix(knn["distances"]), perplexity)
        endpoints = [
            np.repeat(knn["node"], weights.shape[1]),
            np.asarray(knn["found"].flatten()),
        ]
        order = np.argsort(np.concatenate(endpoints), kind="stable")
        half_weights = [weights.ravel() / 2] * 2
        edges = [
            np.concatenate(pair)[order]
            for pair in (endpoints, endpoints[::-1], half_weights)
        ]
        block_ids, offsets = np.unique(
            _get_block_ids(bounds, edges[0]), return_index=True
        )
        edges[0] -= bounds[_get_block_ids(bounds, edges[0])]
        arrays = {
            name: [
                chunk.tobytes() for chunk in np.split(array.astype(dtype), offsets[1:])
            ]
            for (name, dtype), array in zip(_EDGE_TYPES.items(), edges)
        }
        return pa.record_batch({"block": block_ids, **arrays})

    return nodes.select("node", "found", "distances").mapInArrow(
        build_edge_batches, _EDGE_SCHEMA
    )


def _pack_edges(bounds: np.ndarray, edges: pa.Table) -> pa.Table:
    """Pack a block's edges into one row, using block-local node indices.

    The block's own nodes are indexed first, then its remote neighbours, each in node ID order.
    ``watchers`` pairs each adjacent block with the number of local nodes it is connected to.
    ``watched`` holds the indices of those nodes, concatenated in the same block order.
    """
    block = edges["block"][:1]
    tails, heads, weights = (
        np.frombuffer(b"".join(edges[col].to_pylist()), dtype)
        for col, dtype in _EDGE_TYPES.items()
    )
    order = np.lexsort([weights, heads, tails])
    tails = tails[order]
    heads = heads[order]
    weights = weights[order]
    degrees = np.bincount(tails)
    head_blocks = _get_block_ids(bounds, heads).astype(np.int64)
    is_remote = head_blocks != block[0].as_py()
    head_indices = heads - bounds[block[0].as_py()]
    head_indices[is_remote] = (
        len(degrees) + np.unique(heads[is_remote], return_inverse=True)[1]
    )
    block_node_pairs = np.unique(
        head_blocks[is_remote] * len(degrees) + tails[is_remote]
    )
    dest_blocks, boundary_nodes = np.divmod(block_node_pairs, len(degrees))
    arrays = {
        "degrees": degrees.astype(np.int32),
        "heads": head_indices.astype(np.int32),
        "weights": weights,
        "watchers": np.column_stack(np.unique(dest_blocks, return_counts=True)).astype(
            np.int32
        ),
        "watched": boundary_nodes.astype(np.int32),
    }
    return pa.table(
        {"block": block, **{name: [array.tobytes()] for name, array in arrays.items()}}
    )


class _Grid:
    """Point counts and coordinate sums for each non-empty cell of a square grid."""

    def __init__(self, spots: DataFrame):
        [extent] = spots.selectExpr("max(greatest(abs(x), abs(y), 1D))").first()
        self._cell = 2 * extent / GRID_SIDE
        cells = (F.floor(F.col(axis) / self._cell) for axis in "xy")
        # Sum as decimals so that the result does not depend on row order.
        sums = (
            F.sum(F.col(axis).cast("decimal(18, 6)")).cast("double") for axis in "xy"
        )
        self._rows = np.array(
            sorted(spots.groupBy(*cells).agg(F.count("*"), *sums).collect())
        )
        centroids, counts = self.without(np.empty((0, 2)))
        self.mean_closeness = (
            np.average(
                compute_repulsion(centroids, centroids, counts)[1], weights=counts
            )
            - 1
        )

    def without(self, spots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell centroids and counts, excluding the points in ``spots``."""
        deltas = np.column_stack(
            [np.floor(spots / self._cell), -np.ones(len(spots)), -spots]
        )
        rows = np.vstack([self._rows, deltas])
        cells, cell_indices = np.unique(
            rows[:, :2].astype(np.int64), axis=0, return_inverse=True
        )
        totals = np.zeros((len(cells), 3))
        np.add.at(totals, cell_indices, rows[:, 2:])
        totals = totals[totals[:, 0] > 0]
        return totals[:, 1:] / totals[:, :1], totals[:, 0]


def _build_position_messages(graph: pa.Table, spots: pa.Table) -> pa.Table:
    """Build one position message for the block itself and one for each adjacent block.

    The block receives all of its own positions. Adjacent blocks receive only those they need, as
    float32, because they use them only for attraction, which is computed in single precision.
    """
    [graph_row] = graph.to_pylist()
    spots = spots.sort_by("node")
    positions = np.column_stack([spots["x"], spots["y"]])
    dest_blocks, sizes = np.frombuffer(graph_row["watchers"], np.int32).reshape(-1, 2).T
    boundary_positions = positions[
        np.frombuffer(graph_row["watched"], np.int32)
    ].astype(np.float32)
    payloads = [positions, *np.split(boundary_positions, sizes.cumsum())[:-1]]
    return pa.table(
        {
            "block": np.append(graph_row["block"], dest_blocks).astype(np.int32),
            "source": np.full(len(payloads), graph_row["block"], np.int32),
            "first": np.full(len(payloads), spots["node"][0].as_py()),
            "places": [payload.tobytes() for payload in payloads],
        }
    )


def _update_block_positions(
    grid: _Grid, steps: int, exaggeration: float, graph: pa.Table, news: pa.Table
) -> pa.Table:
    """Run gradient descent on one block and return its updated positions.

    Blocks hold consecutive nodes, so sorting the messages in ``news`` by source gives node order.
    """
    [graph_row] = graph.to_pylist()
    is_local = np.asarray(news["source"]) == graph_row["block"]
    [local_message] = news.filter(is_local).to_pylist()
    positions = np.frombuffer(local_message["places"]).reshape(-1, 2)
    remote_payload = b"".join(
        news.filter(~is_local).sort_by("source")["places"].to_pylist()
    )
    context = BlockContext(
        np.repeat(
            np.arange(len(positions)), np.frombuffer(graph_row["degrees"], np.int32)
        ),
        np.frombuffer(graph_row["heads"], np.int32).astype(np.intp),
        np.frombuffer(graph_row["weights"], np.float32),
        np.frombuffer(remote_payload, np.float32).reshape(-1, 2),
        *grid.without(positions),
        grid.mean_closeness,
    )
    new_positions = context.descend(positions, steps, exaggeration)
    return pa.table(
        {
            "block": np.full(len(new_positions), graph_row["block"], np.int32),
            "node": local_message["first"] + np.arange(len(new_positions)),
            "x": new_positions[:, 0],
            "y": new_positions[:, 1],
        }
    )
