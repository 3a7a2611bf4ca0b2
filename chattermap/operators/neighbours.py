"""Exact and approximate nearest-neighbour search over authors, without comparing all pairs.

The approximate search uses NN-descent, whose cost per author grows slowly with the author count.

The exact search partitions the space into cells around k-means centers. Each query first searches
its own cell, which gives an upper bound on the distance to its true neighbours. Another cell is
searched only if both its bounding sphere and the bisecting hyperplane between the two centers are
closer than that radius. Nearby cells are packed into cell groups (``district``) sized to fit in a
task. A query is shuffled once per group, however many of the group's cells it searches, and keeps
one neighbour list across them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chattermap.functions.columns import (
    element_of,
    sql_to_columns,
    add_pushdown_barrier,
)
from chattermap.functions.links import Links
from chattermap.functions.scores import RANK_DECIMALS, round_score
from chattermap.functions.vectors import (
    ROUNDING_TOLERANCE,
    DistanceCalculator,
    fingerprint,
    find_nearest_centers,
    to_matrix,
)
from chattermap.operators.cell_search import (
    CELL_ITERATIONS,
    pack_cell_groups,
    append_columns,
)
from chattermap.operators.kmeans import quantize
from chattermap.operators.neighbour_graph import build_neighbour_graph
from chattermap.operators.skew import join_lookup, get_top_per_group
from chattermap.operators.vector_set import VectorSet
from chattermap.sources.workspace import materialize

DEFAULT_NUM_NEIGHBOURS = 10
# Approximate per-task limit on indexed vectors, and likewise on queries. Larger cells are sharded.
TILE_ROWS = 65_536
# Distances within this tolerance may tie after rounding, in which case the id breaks the tie.
TIE_TOLERANCE = 2 * 10.0**-RANK_DECIMALS
# Per-task batch sizes for queries and for the candidates they are compared with.
_GUESTS_AT_ONCE, _HOSTS_AT_ONCE = 2048, 1024

_RESULT_SCHEMA = "user_id bigint, rank int, neighbour_id bigint, distance double"
_CANDIDATE_SCHEMA = pa.schema({"user_id": "i8", "neighbour_id": "i8", "distance": "f8"})
_LOCAL_SEARCH_COLUMNS = (
    "district bigint, found array<bigint>, distances array<double>, radius double,"
    " visits array<bigint>"
)


def find_nearest_neighbours(
    vectors: DataFrame,
    count: int = DEFAULT_NUM_NEIGHBOURS,
    recall: float | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each user's ``count`` nearest neighbours, ranked. Exact unless ``recall`` is given."""
    vectors = vectors.select(
        "user_id", "embedding", fingerprint("embedding").alias("vector_id")
    )
    # Ties go to the smaller id, so only the first few duplicates of a vector can be neighbours,
    # and one query serves them all. Lists have one extra entry as they may include the user.
    list_size = count + 1
    indexed_df = materialize(
        get_top_per_group(vectors, "vector_id", ["user_id"], list_size, rank="copy")
    )
    deduplicated_df = indexed_df.where("copy = 1").select("user_id", "embedding")
    if recall is not None and (distinct := VectorSet(deduplicated_df)).size > 1:
        candidates = _get_graph_candidates(
            build_neighbour_graph(distinct, count, recall).nodes, indexed_df
        )
    elif (points := VectorSet(indexed_df)).size:
        candidates = _CellIndex(points, list_size, tile_rows).candidates()
    else:
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    lists_df = (
        get_top_per_group(
            candidates, "user_id", [round_score("distance"), "neighbour_id"], list_size
        )
        .groupBy("user_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rank, neighbour_id, distance))) AS nearest"
            )
        )
    )
    lists_by_vector = indexed_df.join(lists_df, "user_id").select(
        "vector_id", "nearest"
    )
    neighbours_expr = (
        f"slice(filter(nearest, other -> other.neighbour_id != user_id), 1, {count})"
    )
    return (
        join_lookup(vectors, lists_by_vector, "vector_id")
        .selectExpr("user_id", f"posexplode({neighbours_expr}) AS (place, other)")
        .selectExpr(
            "user_id", "place + 1 AS rank", "other.neighbour_id", "other.distance"
        )
    )


def _get_graph_candidates(nodes: DataFrame, indexed_df: DataFrame) -> DataFrame:
    """Expand each graph node and its neighbours into the indexed users that share those vectors."""
    users = indexed_df.groupBy("vector_id").agg(
        *sql_to_columns("min(user_id) AS user_id", "collect_list(user_id) AS holders")
    )
    users = users.join(nodes, "user_id").select("node", "holders")
    links = "arrays_zip(array_append(found, node), array_append(distances, 0D))"
    links = nodes.selectExpr("user_id", f"inline({links}) AS (node, distance)")
    candidates = join_lookup(links, users, "node")
    return candidates.selectExpr(
        "user_id", "explode(holders) AS neighbour_id", "distance"
    )


class _CellIndex:
    """An index of vectors partitioned by cell and cell group.

    ``homes`` holds each vector with its local search results and the cell groups left to search.
    """

    def __init__(self, points: VectorSet, list_size: int, tile_rows: int):
        self._listed = list_size
        self._tile_rows = tile_rows
        self._cores = points.frame.sparkSession.sparkContext.defaultParallelism
        # A cell needs several times ``list_size`` vectors, or its search radii are too loose.
        num_cells = math.ceil(
            min(math.sqrt(points.size) / 2, points.size / (6 * list_size))
        )
        centers = quantize(points, num_cells, CELL_ITERATIONS)
        assignments = points.frame.withColumn("place", _assign_cell(centers))
        assignments = (
            add_pushdown_barrier(assignments, "place")
            .select("*", "place.*")
            .drop("place")
        )
        sizes = np.zeros(len(centers), np.int64)
        cell_radii = np.full(len(centers), -np.inf)
        cell_stats = assignments.groupBy("cell").agg(
            *sql_to_columns("count(*)", "max(offset)")
        )
        for cell, size, radius in cell_stats.collect():
            sizes[cell], cell_radii[cell] = size, radius
        shard_counts = -(-sizes // tile_rows)
        group_rows = min(tile_rows, points.size // math.isqrt(2 * self._cores))
        group_ids = pack_cell_groups(centers, sizes, shard_counts, group_rows)
        self._cells = metadata = _CellMetadata(
            centers, cell_radii, shard_counts, group_ids
        )

        def search_local_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard = pa.Table.from_batches(batches).combine_chunks()
            ids = np.asarray(shard["user_id"])
            candidates = to_matrix(shard["embedding"])
            for queries in shard.to_batches(_GUESTS_AT_ONCE):
                lists = _NeighbourLists(
                    queries, np.full(len(queries), np.inf), list_size
                )
                lists.meet(np.arange(len(queries)), ids, candidates)
                result_columns = {
                    "district": metadata.districts[queries["cell"]]
                    + np.asarray(queries["piece"]),
                    **lists.narrow().to_lists(np.arange(len(queries))),
                    "radius": lists.radii,
                    "visits": metadata.visits(queries, lists.radii),
                }
                yield append_columns(queries, result_columns)

        shard_id = F.pmod(F.hash("user_id"), element_of(shard_counts.clip(1), "cell"))
        assignments = assignments.drop("offset").withColumn("piece", shard_id)
        schema = f"{assignments.schema.toDDL()}, {_LOCAL_SEARCH_COLUMNS}"
        self.homes = materialize(
            assignments.groupBy("cell", "piece").applyInArrow(
                search_local_shard, schema
            )
        )

    def candidates(self) -> DataFrame:
        """Return candidates for each distinct vector from the cells within its search radius."""
        queries = self.homes.where("copy = 1")
        remote_queries = queries.selectExpr(
            "user_id",
            "embedding",
            "radius",
            "cell",
            "piece",
            "explode(visits) AS district",
        )
        local_results_expr = (
            "inline(arrays_zip(found, distances)) AS (neighbour_id, distance)"
        )
        return queries.selectExpr("user_id", local_results_expr).unionByName(
            self._visit(remote_queries)
        )

    def _visit(self, remote_queries: DataFrame) -> DataFrame:
        """Search each cell group, salting its queries and replicating it per salt (``lane``)."""
        counts = dict(remote_queries.groupBy("district").count().collect())
        counts = np.array(
            [counts.get(group, 0) for group in range(max(counts, default=0) + 1)]
        )
        rows_per_salt = min(self._tile_rows, 2 * counts.sum() // self._cores + 1)
        num_salts = element_of(np.ceil(counts / rows_per_salt), "district")
        salted_df = remote_queries.withColumn(
            "lane", F.pmod(F.hash("user_id"), num_salts)
        )
        # Both sides share lineage, so alias the columns to avoid ambiguity in the cogroup.
        replicated_df = self.homes.where(num_salts > 0).select(
            *(
                F.col(name).alias(name)
                for name in ("user_id", "embedding", "cell", "district")
            ),
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("lane"),
        )
        list_size, metadata = self._listed, self._cells

        def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            batches = _search_cells(metadata, queries, candidates, list_size)
            return pa.Table.from_batches(batches, _CANDIDATE_SCHEMA)

        tiles = salted_df.groupBy("district", "lane").cogroup(
            replicated_df.groupBy("district", "lane")
        )
        return tiles.applyInArrow(search_tile, from_arrow_schema(_CANDIDATE_SCHEMA))


@dataclass(frozen=True)
class _CellMetadata:
    """Each cell's center, bounding radius, shard count and the group id of its first shard."""

    centers: np.ndarray
    spreads: np.ndarray
    pieces: np.ndarray
    districts: np.ndarray

    def within(
        self, queries: pa.RecordBatch, radii: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Return a mask of which ``cells`` may contain a vector within each query's radius."""
        points = to_matrix(queries["embedding"])
        query_cells = np.asarray(queries["cell"])
        in_range = np.empty((len(queries), len(cells)), bool)
        for query_cell in np.unique(query_cells):
            query_idx = np.flatnonzero(query_cells == query_cell)
            calculator = DistanceCalculator(self.centers[[query_cell, *cells]])
            denominators = 2 * np.linalg.norm(
                self.centers[cells] - self.centers[query_cell], axis=1
            )
            denominators[denominators == 0] = np.inf
            for rows, sq_dists in calculator.squared_in_chunks(points[query_idx]):
                plane_dists = (
                    np.maximum(sq_dists[:, 1:] - sq_dists[:, :1], 0) / denominators
                )
                lower_bounds = np.maximum(
                    plane_dists, np.sqrt(sq_dists[:, 1:]) - self.spreads[cells]
                )
                in_range[query_idx[rows]] = lower_bounds < radii[query_idx[rows], None]
        return in_range

    def visits(self, queries: pa.RecordBatch, radii: np.ndarray) -> pa.Array:
        """For queries from a single shard, list the cell groups with other shards in range."""
        cells = np.repeat(np.arange(len(self.centers)), self.pieces)
        shard_ids = np.arange(len(cells)) - np.searchsorted(cells, cells)
        is_remote = (cells != queries["cell"][0].as_py()) | (
            shard_ids != queries["piece"][0].as_py()
        )
        query_idx, shard_idx = np.nonzero(
            self.within(queries, radii, cells) & is_remote
        )
        group_ids = self.districts[cells] + shard_ids
        search_mask = np.zeros((len(queries), group_ids.max() + 1), bool)
        search_mask[query_idx, group_ids[shard_idx]] = True
        offsets = np.append(0, search_mask.sum(axis=1).cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.nonzero(search_mask)[1])


class _NeighbourLists:
    """The nearest ``count`` candidates seen so far per query. ``radii`` shrink as lists fill."""

    def __init__(self, queries: pa.RecordBatch, radii: np.ndarray, count: int):
        self.radii = radii.copy()
        self._points = to_matrix(queries["embedding"])
        self._count = count
        self._parts = [Links(*np.empty((2, 0), np.int64), np.empty(0))]
        self._fresh = 0

    def meet(
        self, query_idx: np.ndarray, ids: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Compare the queries at ``query_idx`` with ``candidates`` and update their lists."""
        points = self._points[query_idx]
        for start in range(0, len(candidates), _HOSTS_AT_ONCE):
            batch = candidates[start : start + _HOSTS_AT_ONCE]
            for rows, sq_dists in DistanceCalculator(batch).squared_in_chunks(points):
                # Shortlist pairs with a matrix product, then recompute their distances exactly.
                row_idx, col_idx = self._contenders(
                    sq_dists, self.radii[query_idx[rows]]
                )
                chunks = np.array_split(
                    np.arange(len(row_idx)), 1 + len(row_idx) // _HOSTS_AT_ONCE
                )
                diffs = (
                    points[rows][row_idx[chunk]] - batch[col_idx[chunk]]
                    for chunk in chunks
                )
                distances = np.concatenate(
                    [np.linalg.norm(diff, axis=1) for diff in diffs]
                )
                self._parts.append(
                    Links(query_idx[rows][row_idx], ids[start + col_idx], distances)
                )
                self._fresh += len(row_idx)
                if self._fresh > self._count * len(self.radii):
                    self.narrow()

    def narrow(self) -> Links:
        """Prune each list to its nearest ``count`` entries and return them in rank order."""
        query_idx, ids, distances = map(np.concatenate, zip(*self._parts))
        order = np.lexsort(
            [ids, np.floor(distances * 10**RANK_DECIMALS + 0.5), query_idx]
        )
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[ranks < self._count]
        kth = order[ranks == self._count - 1]
        np.minimum.at(self.radii, query_idx[kth], distances[kth] + TIE_TOLERANCE)
        self._parts, self._fresh = [
            Links(query_idx[top_k], ids[top_k], distances[top_k])
        ], 0
        return self._parts[0]

    def _contenders(
        self, sq_dists: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row and column indices that may be in range and in their row's top ``count``."""

        def is_within(limits: np.ndarray) -> np.ndarray:
            return (
                sq_dists
                <= (limits**2 + ROUNDING_TOLERANCE * (limits**2 + sq_dists[:, 0]))[
                    :, None
                ]
            )

        in_range = is_within(radii)
        if np.count_nonzero(in_range) > self._count * len(sq_dists):
            upper_bounds = np.sqrt(_kth_smallest_upper_bound(sq_dists, self._count))
            in_range = is_within(np.minimum(radii, upper_bounds + TIE_TOLERANCE))
        return np.divmod(np.flatnonzero(in_range), sq_dists.shape[1])


def _search_cells(
    metadata: _CellMetadata, queries: pa.Table, candidates: pa.Table, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's nearest ``count`` candidates within its radius in one cell group."""
    if not len(candidates):
        return
    candidates = candidates.sort_by("cell")
    ids = np.asarray(candidates["user_id"])
    vectors = to_matrix(candidates["embedding"])
    cells, starts = np.unique(candidates["cell"], return_index=True)
    shard_ids = candidates["district"][0].as_py() - metadata.districts[cells]
    for batch in filter(len, queries.sort_by("cell").to_batches(_GUESTS_AT_ONCE)):
        lists = _NeighbourLists(batch, np.asarray(batch["radius"]), count)
        is_local = np.equal.outer(batch["cell"], cells) & np.equal.outer(
            batch["piece"], shard_ids
        )
        search_mask = metadata.within(batch, lists.radii, cells) & ~is_local
        for mask, *cell in zip(
            search_mask.T, np.split(ids, starts[1:]), np.split(vectors, starts[1:])
        ):
            if mask.any():
                lists.meet(np.flatnonzero(mask), *cell)
        query_idx, *results = lists.narrow()
        yield pa.record_batch(
            [np.asarray(batch["user_id"])[query_idx], *results],
            schema=_CANDIDATE_SCHEMA,
        )


def _assign_cell(centers: np.ndarray) -> Column:
    """Return each vector's nearest ``cell`` and its distance (``offset``) to that cell's center."""

    @F.arrow_udf("struct<cell: int, offset: double>")
    def assign(embeddings: pa.Array) -> pa.Array:
        points = to_matrix(embeddings)
        cells = find_nearest_centers(points, centers)
        distances = np.linalg.norm(points - centers[cells], axis=1)
        assignments = pa.record_batch(
            {"cell": cells.astype(np.int32), "offset": distances}
        )
        return assignments.to_struct_array()

    return assign("embedding")


def _kth_smallest_upper_bound(matrix: np.ndarray, count: int) -> np.ndarray:
    """Return a close upper bound on the ``count``-th smallest value in each row.

    Selecting from the minima of column groups is much cheaper than selecting from all columns.
    """
    num_rows, num_cols = matrix.shape
    num_groups = min(num_cols, 16 * count)
    minima = (
        matrix[:, : num_cols - num_cols % num_groups]
        .reshape(num_rows, -1, num_groups)
        .min(axis=1)
    )
    return np.partition(minima, count - 1, axis=1)[:, count - 1]
