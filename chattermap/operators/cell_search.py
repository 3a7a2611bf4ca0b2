"""Build initial neighbour lists for a large table with an IVF index (Sivic and Zisserman, 2003).

The inverted file (IVF) partitions the space into cells around k-means centers, and each vector
searches its nearest cells. The number of cells needed for the target recall is estimated from the
exact neighbours of sample queries (probes).

Nearby cells are packed into cell groups (the ``district`` column). A vector searches its own group
first and is then shuffled once to every other group with cells to search, which returns only closer
candidates. Each shuffled vector thus yields thousands of distances, computed as matrix products.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import element_of
from chattermap.functions.links import MAX_QUERY_POINTS, Links, find_neighbors_in_cells
from chattermap.functions.vectors import (
    DistanceCalculator,
    find_nearest_centers,
    to_matrix,
)
from chattermap.operators.kmeans import quantize
from chattermap.operators.vector_set import VectorSet
from chattermap.sources.workspace import ScratchDirectory

CELL_ITERATIONS = 4
MIN_CELL_GROUPS = 16
# A task holds at most about this many indexed vectors, and half as many query vectors.
CELL_GROUP_ROWS = 131_072

NEIGHBOR_LIST_COLUMNS = "found array<bigint>, distances array<double>"
_CANDIDATE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "found": pa.list_(pa.int64()),
        "distances": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class CellSearch:
    """An IVF search for ``count`` neighbours in each vector's ``stops`` nearest cells.

    A cell with more than ``rows`` vectors is split into ``pieces`` shards, which are assigned to
    consecutive cell groups starting at the cell's entry in ``districts``.
    """

    centers: np.ndarray
    sizes: np.ndarray
    pieces: np.ndarray
    districts: np.ndarray
    rows: int
    stops: int
    count: int

    @classmethod
    def fit(
        cls,
        points: VectorSet,
        probes: np.ndarray,
        radii: np.ndarray,
        num_neighbors: int,
        target_recall: float,
        seed: int,
    ) -> "CellSearch":
        """Fit a search that slightly exceeds ``target_recall`` within the probes' radii."""
        # Reusing the probes' seed would initialize a center at each probe and inflate their recall.
        centers = quantize(points, math.isqrt(points.size), CELL_ITERATIONS, seed ^ 1)
        cell_ranks = (
            DistanceCalculator(centers)
            .squared(probes)
            .argsort(kind="stable")
            .argsort()
            .astype("i4")
        )

        def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
            vectors = to_matrix(batch["embedding"])
            cells = find_nearest_centers(vectors, centers)
            neighbor_idx, probe_idx = np.nonzero(
                DistanceCalculator(probes).squared(vectors) <= radii**2
            )
            histogram_inputs = (cells, cell_ranks[probe_idx, cells[neighbor_idx]])
            return np.stack(
                [
                    np.bincount(values, minlength=len(centers))
                    for values in histogram_inputs
                ]
            )

        sizes, hits_by_rank = (
            points.sum(compute_histograms).reshape(2, -1).astype(np.int64)
        )
        cumulative_hits = hits_by_rank.cumsum() - len(probes)
        num_search_cells = (
            int(
                np.searchsorted(
                    cumulative_hits,
                    (target_recall + (1 - target_recall) / 4) * cumulative_hits[-1],
                )
            )
            + 1
        )
        centers, sizes = centers[sizes > 0], sizes[sizes > 0]
        max_group_rows = min(CELL_GROUP_ROWS, math.ceil(points.size / MIN_CELL_GROUPS))
        shard_counts = -(-sizes // max_group_rows)
        group_ids = pack_cell_groups(centers, sizes, shard_counts, max_group_rows)
        return cls(
            centers,
            sizes,
            shard_counts,
            group_ids,
            max_group_rows,
            num_search_cells,
            num_neighbors,
        )

    def offers(self, nodes: DataFrame, scratch: ScratchDirectory) -> DataFrame:
        """Return each node with its local neighbours, plus candidate rows from other groups."""

        def search_local_group(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            indexed = pa.Table.from_batches(batches)
            queries = indexed.append_column("radius", [np.full(len(indexed), np.inf)])
            for batch, neighbor_lists in self._search(queries, indexed):
                yield append_columns(batch.drop_columns("radius"), neighbor_lists)

        def search_remote_bucket(queries: pa.Table, indexed: pa.Table) -> pa.Table:
            result_batches = []
            for batch, neighbor_lists in self._search(queries, indexed):
                has_candidates = np.asarray(neighbor_lists["found"].value_lengths()) > 0
                result_batches.append(
                    append_columns(batch.select(["node"]), neighbor_lists).filter(
                        has_candidates
                    )
                )
            return pa.Table.from_batches(result_batches, _CANDIDATE_SCHEMA)

        num_groups = int((self.districts + self.pieces).max())
        routed_schema = (
            f"{nodes.schema.toNullable().toDDL()}, cell int, district int, reach double"
        )
        routed_schema += ", away array<int>"
        routed = nodes.mapInArrow(self._route, routed_schema).repartitionById(
            num_groups, "district"
        )
        local_results = routed.groupBy("district").applyInArrow(
            search_local_group, f"{routed_schema}, {NEIGHBOR_LIST_COLUMNS}"
        )
        local_results = scratch.table(local_results, release_shuffles=False)

        radius_sql = (
            f"coalesce(get(distances, {self.count - 1}), double('Infinity')) AS radius"
        )
        remote_queries = local_results.selectExpr(
            "node", "embedding", "reach", radius_sql, "explode(away) AS district"
        )
        query_counts = dict(remote_queries.groupBy("district").count().collect())
        bucket_counts = np.array(
            [
                math.ceil(2 * query_counts.get(group_id, 0) / self.rows)
                for group_id in range(num_groups)
            ]
        )
        first_bucket, num_buckets = (
            element_of(values, "district")
            for values in (bucket_counts.cumsum() - bucket_counts, bucket_counts)
        )
        query_side = remote_queries.withColumn(
            "lane", first_bucket + F.pmod(F.hash("node"), num_buckets)
        )
        # Both sides derive from one DataFrame, so alias the columns to disambiguate the cogroup.
        index_side = local_results.where(num_buckets > 0).select(
            *(F.col(name).alias(name) for name in ("node", "embedding", "cell")),
            F.explode(F.sequence(first_bucket, first_bucket + num_buckets - 1)).alias(
                "lane"
            ),
        )
        query_side, index_side = (
            side.repartitionById(max(int(bucket_counts.sum()), 1), "lane").groupBy(
                "lane"
            )
            for side in (query_side, index_side)
        )
        remote_candidates = query_side.cogroup(index_side).applyInArrow(
            search_remote_bucket, f"node bigint, {NEIGHBOR_LIST_COLUMNS}"
        )
        local_candidates = local_results.select(*nodes.columns, "found", "distances")
        return local_candidates.unionByName(remote_candidates, allowMissingColumns=True)

    def _route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each vector's cell, cell group and search routing columns.

        ``reach`` is the squared distance cutoff for cell centers, and ``away`` lists the other
        groups that hold cells within that cutoff.
        """
        shard_cells = np.repeat(np.arange(len(self.centers)), self.pieces)
        shard_groups = (
            self.districts[shard_cells]
            + np.arange(len(shard_cells))
            - np.searchsorted(shard_cells, shard_cells)
        )
        center_distances = DistanceCalculator(self.centers)
        for batch in batches:
            vectors = to_matrix(batch["embedding"])
            for rows, sq_distances in center_distances.squared_in_chunks(vectors):
                cells = find_nearest_centers(vectors[rows], self.centers)
                cutoffs = self._reach(sq_distances)
                local_groups = (
                    self.districts[cells]
                    + np.asarray(batch["node"][rows]) % self.pieces[cells]
                )
                search_mask = np.zeros((len(cells), shard_groups.max() + 1), bool)
                vector_idx, shard_idx = np.nonzero(
                    (sq_distances <= cutoffs[:, None])[:, shard_cells]
                )
                search_mask[vector_idx, shard_groups[shard_idx]] = True
                search_mask[np.arange(len(cells)), local_groups] = False
                offsets = np.append(0, search_mask.sum(axis=1).cumsum()).astype("i4")
                remote_groups = pa.ListArray.from_arrays(
                    offsets, np.nonzero(search_mask)[1].astype("i4")
                )
                assignment = {
                    "cell": cells.astype("i4"),
                    "district": local_groups.astype("i4"),
                }
                yield append_columns(
                    batch[rows], {**assignment, "reach": cutoffs, "away": remote_groups}
                )

    def _reach(self, sq_distances: np.ndarray) -> np.ndarray:
        """Return each vector's squared distance to the center of the farthest cell to search.

        The cutoff is widened if those cells hold too few vectors to fill the neighbour list.
        """

        def compute_cutoffs(distance_rows: np.ndarray, num_cells: int) -> np.ndarray:
            kth = min(num_cells, distance_rows.shape[1]) - 1
            return (
                np.partition(distance_rows, kth)[:, kth] * (1 + 1e-9)
                + 1e-12 * distance_rows[:, 0]
            )

        cutoffs = compute_cutoffs(sq_distances, self.stops)
        is_underfilled = (sq_distances <= cutoffs[:, None]) @ self.sizes <= self.count
        cutoffs[is_underfilled] = compute_cutoffs(
            sq_distances[is_underfilled], self.count + 1
        )
        return cutoffs

    def _search(
        self, queries: pa.Table, indexed: pa.Table
    ) -> Iterator[tuple[pa.RecordBatch, dict[str, pa.Array]]]:
        """Yield batches of queries with their nearest neighbours among the indexed vectors."""
        indexed = indexed.sort_by([("cell", "ascending"), ("node", "ascending")])
        indexed_vectors = to_matrix(indexed["embedding"])
        indexed_ids = np.asarray(indexed["node"])
        cells, starts, sizes = np.unique(
            indexed["cell"], return_index=True, return_counts=True
        )
        center_distances = DistanceCalculator(self.centers[[0, *cells]])
        for batch in (
            queries.sort_by("node").combine_chunks().to_batches(MAX_QUERY_POINTS)
        ):
            query_vectors = to_matrix(batch["embedding"])
            query_ids = np.asarray(batch["node"])
            search_mask = center_distances.squared(query_vectors)[
                :, 1:
            ].T <= np.asarray(batch["reach"])
            # Search the most queried cells first to shrink the search radii as early as possible.
            cell_scans = (
                (np.flatnonzero(search_mask[i]), range(starts[i], starts[i] + sizes[i]))
                for i in np.argsort(-search_mask.sum(axis=1), kind="stable")
                if search_mask[i].any()
            )
            radii = np.asarray(batch["radius"])
            # Request one extra neighbour because a query matches itself in its own group.
            links = find_neighbors_in_cells(
                cell_scans, query_vectors, indexed_vectors, radii, self.count + 1
            )
            links = Links(
                query_ids[links.nodes], indexed_ids[links.found], links.distances
            )
            non_self_links = Links(
                *(column[links.nodes != links.found] for column in links)
            )
            yield batch, Links.nearest([non_self_links], self.count).to_lists(query_ids)


def pack_cell_groups(
    centers: np.ndarray,
    sizes: np.ndarray,
    shard_counts: np.ndarray,
    max_group_rows: int,
) -> np.ndarray:
    """Greedily pack nearby cells into size-limited groups. A split cell gets a group per shard."""
    group_ids = np.full(len(centers), -1)
    next_group_id = 0
    while len(unassigned := np.flatnonzero(group_ids < 0)):
        nearest_cells = unassigned[
            np.argsort(
                np.linalg.norm(centers[unassigned] - centers[unassigned[0]], axis=1)
            )
        ]
        members = nearest_cells[
            : max(np.searchsorted(sizes[nearest_cells].cumsum(), max_group_rows), 1)
        ]
        group_ids[members] = next_group_id
        next_group_id += shard_counts[members].max()
    return group_ids


def append_columns(
    batch: pa.RecordBatch, arrays: dict[str, np.ndarray | pa.Array]
) -> pa.RecordBatch:
    """Return the record batch with ``arrays`` appended as columns."""
    return pa.record_batch({**dict(zip(batch.column_names, batch.columns)), **arrays})
