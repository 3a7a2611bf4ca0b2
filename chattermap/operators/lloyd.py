"""Lloyd iterations that skip vectors whose assignment cannot have changed (Hamerly, 2010).

An assignment snapshot (``census`` in the code) records, for every vector and trial, the nearest
center and the margin to the second nearest. By the triangle inequality, an assignment cannot change
until the combined shift of its center and another exceeds that margin. Later scans compute
distances only for vectors that fail this bound, and update the snapshot's sums for those that were
reassigned.

A snapshot depends only on the vectors and the centers captured in its plan, so caching is enough:
lost partitions are recomputed, and lineage does not grow across iterations.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chattermap.functions.vectors import (
    DistanceCalculator,
    group_sums,
    find_nearest_centers,
    squared_norms,
    to_lists,
    to_matrix,
)
from chattermap.operators.vector_set import VECTOR_BATCH_SIZE, VectorSet

# A snapshot costs about two full distance passes plus this many distance computations.
CENSUS_OVERHEAD = 20_000_000
# Up to this many centers, vectors with stable assignments are filtered out before reaching Python.
# With more centers, the filter would prune few rows.
MAX_FILTERED_CENTERS = 128
# Margins are reduced by this fraction of the vector norms to cover floating-point error.
_BOUND_TOLERANCE = 4e-6
_ASSIGNMENT_STATE_SCHEMA = (
    "counted binary, nearest array<smallint>, margins array<float>, sums binary"
)

# Centers keyed by trial ID. IDs are stable across iterations.
CentersByTrial = Mapping[int, np.ndarray]


class ClusterSums:
    """Incrementally counts and sums vectors by nearest center, for centers that shift gradually.

    Use as a context manager. ``measured`` is the number of distances computed so far, and
    ``spared`` is the number of additional distances that scans without pruning would have needed.
    """

    def __init__(self, points: VectorSet):
        self.measured = self.spared = 0
        self._points = points
        self._census: DataFrame | None = None
        self._census_trials: CentersByTrial = {}
        self._since_census = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._release()

    def under(self, trials: CentersByTrial) -> list[np.ndarray]:
        """Return a matrix per trial with one row per center: its vector count, then their sum."""
        ends = np.cumsum([len(centers) for centers in trials.values()])
        full_scan_cost = self._points.size * int(ends[-1])
        cost = 0
        has_snapshot = all(
            len(self._census_trials.get(t, ())) == len(trials[t]) for t in trials
        )
        # Rebuild the snapshot once stale bounds have cost more than a rebuild would.
        if (
            not has_snapshot
            or self._since_census > 2 * full_scan_cost + CENSUS_OVERHEAD
        ):
            self._take_census(trials)
            cost = full_scan_cost
        losses = {
            t: _max_margin_decrease(self._census_trials[t], trials[t]) for t in trials
        }
        set_sizes = {
            trial_id: len(centers) for trial_id, centers in self._census_trials.items()
        }
        to_scan = (
            self._needed_rows(losses)
            if ends[-1] <= MAX_FILTERED_CENTERS
            else self._census
        )
        totals = self._points.sum(
            partial(_corrected_sums, set_sizes, trials, losses), to_scan
        )
        self._since_census += int(totals[-1])
        cost += int(totals[-1])
        self.measured, self.spared = (
            self.measured + cost,
            self.spared + full_scan_cost - cost,
        )
        return np.split(totals[:-1].reshape(ends[-1], -1), ends[:-1])

    def _needed_rows(self, losses: CentersByTrial) -> DataFrame:
        """Filter the snapshot to rows that hold partial sums or may be reassigned in any trial."""
        predicates = ["sums IS NOT NULL"]
        for index, trial_id in enumerate(self._census_trials):
            if trial_id in losses:
                thresholds = ", ".join(f"double('{loss}')" for loss in losses[trial_id])
                predicates.append(
                    f"margins[{index}] <= array({thresholds})[nearest[{index}]]"
                )
        return self._census.where(" OR ".join(predicates))

    def _take_census(self, trials: CentersByTrial) -> None:
        self._release()
        vectors = self._points.frame.select("embedding")
        build_snapshot = partial(_census, [*trials.values()])
        self._census = vectors.mapInArrow(
            build_snapshot, _ASSIGNMENT_STATE_SCHEMA
        ).persist()
        self._census_trials, self._since_census = dict(trials), 0

    def _release(self) -> None:
        if self._census is not None:
            self._census.unpersist()


def _census(
    trials: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one snapshot row per vector, storing each output batch's ``sums`` in its first row.

    Spark limits batches by row count, so small rows keep task memory low in later scans.
    """
    for batch in batches:
        for start in range(0, len(batch), VECTOR_BATCH_SIZE):
            vectors = to_matrix(batch["embedding"][start : start + VECTOR_BATCH_SIZE])
            augmented = np.column_stack([np.ones(len(vectors)), vectors])
            calculator, lengths = DistanceCalculator(vectors), np.sqrt(
                squared_norms(vectors)
            )
            nearest, margins = zip(
                *(_compute_margins(calculator, lengths, centers) for centers in trials)
            )
            sums = [
                group_sums(augmented, labels, len(centers))
                for labels, centers in zip(nearest, trials)
            ]
            columns = {
                "counted": _pack_rows(augmented),
                "nearest": to_lists(np.array(nearest, np.int16).T),
                "margins": to_lists(np.array(margins, np.float32).T),
                "sums": [np.vstack(sums).tobytes(), *[None] * (len(vectors) - 1)],
            }
            yield pa.record_batch(columns)


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of doubles to binary, which Spark copies much faster than an array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix[0].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def _unpack_rows(packed: pa.Array) -> np.ndarray:
    """Deserialize one or more packed rows into a matrix."""
    packed = packed.cast(pa.binary())
    _, offsets, data = packed.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [packed.offset, packed.offset + len(packed)]
    ]
    return np.frombuffer(data[start:end]).reshape(len(packed), -1)


def _compute_margins(
    calculator: DistanceCalculator, lengths: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest center and a lower bound on its margin to the second nearest."""
    nearest = np.zeros(len(lengths), np.int16)
    best, second_best = np.full((2, len(lengths)), np.inf)
    for rows, chunk in calculator.squared_in_chunks(centers):
        for center_index, squared_distances in enumerate(chunk, rows.start):
            np.putmask(nearest, squared_distances < best, center_index)
            np.minimum(
                second_best, np.maximum(best, squared_distances), out=second_best
            )
            np.minimum(best, squared_distances, out=best)
    # Distances use the first vector as the origin, so its norm adds to the rounding error.
    scale = lengths + lengths[0] + np.sqrt(squared_norms(centers).max())
    return nearest, np.sqrt(second_best) - np.sqrt(best) - _BOUND_TOLERANCE * scale


def _corrected_sums(
    set_sizes: Mapping[int, int],
    trials: CentersByTrial,
    losses: CentersByTrial,
    batch: pa.RecordBatch,
) -> np.ndarray:
    """Return a snapshot batch's updated sums, flattened, then the number of distances computed.

    ``set_sizes`` gives the number of centers in each of the snapshot's trials, in snapshot order.
    """
    trial_indices = {trial_id: index for index, trial_id in enumerate(set_sizes)}
    ends = np.cumsum([*set_sizes.values()])
    augmented = _unpack_rows(batch["counted"])
    nearest, margins = (
        np.asarray(batch[name].flatten()).reshape(len(batch), -1).T.copy()
        for name in ("nearest", "margins")
    )
    sums = np.zeros((ends[-1], augmented.shape[1]))
    for packed_sums in batch["sums"].drop_null():
        sums += np.frombuffer(packed_sums.as_buffer()).reshape(sums.shape)
    totals, num_distances = [], 0
    for trial_id, centers in trials.items():
        index, k = trial_indices[trial_id], len(centers)
        trial_sums = sums[ends[index] - k : ends[index]]
        to_recheck = np.flatnonzero(
            margins[index] <= losses[trial_id].take(nearest[index])
        )
        num_distances += len(to_recheck) * k
        vectors = augmented.take(to_recheck, axis=0)
        old_labels = nearest[index].take(to_recheck)
        new_labels = find_nearest_centers(vectors[:, 1:], centers)
        if len(reassigned := np.flatnonzero(old_labels != new_labels)):
            trial_sums += group_sums(vectors[reassigned], new_labels[reassigned], k)
            trial_sums -= group_sums(vectors[reassigned], old_labels[reassigned], k)
        totals.append(trial_sums)
    return np.append(np.vstack(totals), num_distances)


def _max_margin_decrease(
    old_centers: np.ndarray, new_centers: np.ndarray
) -> np.ndarray:
    """Return an upper bound per cluster on how much the center shifts reduced its margins."""
    shifts = np.sqrt(squared_norms(new_centers - old_centers))
    second_largest, largest = np.sort(np.append(shifts, 0))[-2:]
    return shifts + np.where(shifts == largest, second_largest, largest)
