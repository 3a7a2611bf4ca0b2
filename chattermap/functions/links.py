"""Task-local nearest-neighbor search over small candidate groups, with top-k selection."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from chattermap.functions.vectors import squared_norms

# Approximate float32 error in squared distances, relative to the squared norms.
_FLOAT32_TOLERANCE = np.float32(1e-5)
# Pairs per batch, sized so that their difference vectors fit in the CPU cache.
_PAIR_BATCH_SIZE = 1024
# Query (guest) and reference (host) points per batch, sized so their product fits in the CPU cache.
_GUESTS_AT_ONCE, _HOSTS_AT_ONCE = 256, 1024
# Candidates are packed into int64 keys for fast sorting: query, squared distance, reference.
_GUEST_SHIFT, _HOST_BITS = 51, 20
MAX_QUERY_POINTS = 1 << (63 - _GUEST_SHIFT)

# Indices of query points, and indices of the candidates each of them is compared with.
CandidateGroup = tuple[np.ndarray, np.ndarray]


class Links(NamedTuple):
    """Edge list where ``found[i]`` is a candidate neighbor of ``nodes[i]`` at ``distances[i]``."""

    nodes: np.ndarray
    found: np.ndarray
    distances: np.ndarray

    @classmethod
    def from_lists(cls, rows: pa.RecordBatch) -> Self:
        """Build links from rows with a ``node`` and list columns ``found`` and ``distances``."""
        nodes = np.repeat(rows["node"], rows["found"].value_lengths())
        return cls(
            nodes,
            *(np.asarray(rows[name].flatten()) for name in ("found", "distances")),
        )

    @classmethod
    def nearest(cls, parts: Sequence[Self], count: int) -> Self:
        """Return each node's ``count`` nearest distinct candidates, sorted by distance, then ID."""
        links = cls(*map(np.concatenate, zip(*parts)))
        links = links._take(np.lexsort([links.found, links.distances, links.nodes]))
        links = links._take(np.diff(links[:2], prepend=-1).any(axis=0))
        ranks = np.arange(len(links.nodes)) - np.searchsorted(links.nodes, links.nodes)
        return links._take(ranks < count)

    def to_lists(self, nodes: np.ndarray) -> dict[str, pa.Array]:
        """Group ``found`` and ``distances`` into one list per node.

        Both ``nodes`` and the links must be sorted by node in ascending order.
        """
        offsets = np.append(np.searchsorted(self.nodes, nodes), len(self.nodes)).astype(
            np.int32
        )
        columns = {"found": self.found, "distances": self.distances}
        return {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in columns.items()
        }

    def _take(self, indexer: np.ndarray) -> Self:
        return type(self)(*(column[indexer] for column in self))


def find_neighbors_in_groups(
    groups: Iterable[CandidateGroup], points: np.ndarray, radii: np.ndarray, count: int
) -> Links:
    """Find each point's ``count`` nearest neighbors within its radius across candidate groups.

    Candidates are filtered with float32 matrix products, then exact distances are computed once
    per pair.
    """
    thresholds = radii**2
    pairs = [np.empty(0, np.int64)]
    for query_idx, candidate_idx in groups:
        lower, upper = squared_distance_bounds(points[query_idx], points[candidate_idx])
        if len(candidate_idx) > count + 1:
            thresholds[query_idx] = np.minimum(
                thresholds[query_idx], np.partition(upper, count)[:, count]
            )
        for src, dst, sq_dists in (
            (query_idx, candidate_idx, lower),
            (candidate_idx, query_idx, lower.T),
        ):
            pairs.append(
                np.add.outer(src * len(points), dst)[sq_dists <= thresholds[src, None]]
            )
    pairs = np.sort(np.concatenate(pairs))
    nodes, found = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(points))
    nodes, found = nodes[nodes != found], found[nodes != found]
    return Links.nearest([_build_exact_links(points, nodes, points, found)], count)


def find_neighbors_in_cells(
    visits: Iterable[tuple[np.ndarray, range]],
    queries: np.ndarray,
    references: np.ndarray,
    radii: np.ndarray,
    count: int,
) -> Links:
    """Find each query's ``count`` nearest reference points within its radius in the probed cells.

    Supports up to ``MAX_QUERY_POINTS`` queries. Each item in ``visits`` pairs query indices with
    the range of reference points to search. Neighbors are selected in float32, then their exact
    distances are computed.
    """
    thresholds = (radii**2).astype(np.float32)

    def prune_to_top_k(key_batches: list[np.ndarray]) -> np.ndarray:
        keys = np.sort(np.concatenate(key_batches))
        sizes = np.bincount(keys >> _GUEST_SHIFT, minlength=len(queries))
        offsets = sizes.cumsum() - sizes
        is_full = sizes >= count
        kth_dist_bits = (
            keys[offsets[is_full] + count - 1] % (1 << _GUEST_SHIFT)
        ) >> _HOST_BITS
        thresholds[is_full] = kth_dist_bits.astype(np.int32).view(np.float32)
        return keys[np.arange(len(keys)) < np.repeat(offsets + count, sizes)]

    candidates = [np.empty(0, np.int64)]
    num_pending = 0
    for query_idx, ref_start, sq_dists in _approx_squared_distances(
        visits, queries, references
    ):
        in_range = sq_dists <= thresholds[query_idx, None]
        if np.count_nonzero(in_range) > 2 * count * len(query_idx):
            kth_sq_dists = np.partition(sq_dists, count - 1)[:, count - 1]
            thresholds[query_idx] = np.minimum(thresholds[query_idx], kth_sq_dists)
            in_range = sq_dists <= thresholds[query_idx, None]
        flat_idx = np.flatnonzero(in_range)
        rows, columns = np.divmod(flat_idx, sq_dists.shape[1])
        dist_bits = sq_dists.ravel()[flat_idx].view(np.int32).clip(0).astype(np.int64)
        candidates.append(
            query_idx[rows] << _GUEST_SHIFT
            | dist_bits << _HOST_BITS
            | ref_start + columns
        )
        if (num_pending := num_pending + len(flat_idx)) > count * len(queries):
            candidates = [prune_to_top_k(candidates)]
            num_pending = 0
    keys = prune_to_top_k(candidates)
    return _build_exact_links(
        queries, keys >> _GUEST_SHIFT, references, keys % (1 << _HOST_BITS)
    )


def _approx_squared_distances(
    visits: Iterable[tuple[np.ndarray, range]],
    queries: np.ndarray,
    references: np.ndarray,
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield batches of (query indices, first reference index, float32 squared distances)."""

    def augment(vectors: np.ndarray, origin: np.ndarray) -> np.ndarray:
        rows = np.ones((len(vectors), len(origin) + 2), np.float32)
        rows[:, :-2] = vectors - origin
        rows[:, -1] = squared_norms(rows[:, :-2])
        return rows

    for query_idx, cell in visits:
        for start in cell[::_HOSTS_AT_ONCE]:
            ref_batch = augment(
                references[start : cell.stop][:_HOSTS_AT_ONCE], references[start]
            )
            factors = np.vstack(
                [-2 * ref_batch.T[:-2], ref_batch.T[-1], ref_batch.T[-2]]
            )
            batch_size = _GUESTS_AT_ONCE * (_HOSTS_AT_ONCE // len(ref_batch))
            for batch_idx in np.split(
                query_idx, range(batch_size, len(query_idx), batch_size)
            ):
                yield batch_idx, start, augment(
                    queries[batch_idx], references[start]
                ) @ factors


def _build_exact_links(
    left: np.ndarray, nodes: np.ndarray, right: np.ndarray, found: np.ndarray
) -> Links:
    """Build links between ``left[nodes]`` and ``right[found]`` with exact distances."""
    batches = np.array_split(np.arange(len(nodes)), 1 + len(nodes) // _PAIR_BATCH_SIZE)
    sq_dists = [
        squared_norms(left[nodes[batch]] - right[found[batch]]) for batch in batches
    ]
    return Links(nodes, found, np.sqrt(np.concatenate(sq_dists)))


def squared_distance_bounds(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return tight lower and upper bounds on pairwise squared distances between two matrices."""
    left, right = ((matrix - right[0]).astype(np.float32) for matrix in (left, right))
    sq_norm_sums = np.add.outer(squared_norms(left), squared_norms(right))
    sq_dists = sq_norm_sums - 2 * left @ right.T
    tolerance = _FLOAT32_TOLERANCE * sq_norm_sums
    return sq_dists - tolerance, sq_dists + tolerance
