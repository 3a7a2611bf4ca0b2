"""Vectorized top-k selection using a batch of small, fixed-size heaps."""

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


class TopKHeaps:
    """Binary heaps of ``size`` (score, id) pairs, each with its lowest-ranked pair at the root.

    Pairs rank by descending score, then ascending id. A heap's contents do not depend on insertion
    order, so the top k of several heaps' entries equals the top k of all their inputs.
    """

    def __init__(self, count: int, size: int):
        self._size = size
        # Pad with maximum-score sentinels so that every real node has two children.
        self._pairs = np.full((count, 2 * size + 1, 2), LOWEST)
        self._pairs[:, size:, 0] = HIGHEST

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Update each heap from its row of ``scores``, skipping entries equal to ``LOWEST``.

        ``ids`` must be in ascending order. ``scores`` is modified in place.
        """
        heap_indices = np.arange(len(scores))
        while len(heap_indices):
            max_indices = np.arange(len(heap_indices)), scores.argmax(axis=1)
            candidates = np.column_stack([scores[max_indices], ids[max_indices[1]]])
            scores[max_indices] = LOWEST
            should_insert = _is_better(candidates, self._pairs[heap_indices, 0])
            heap_indices = heap_indices[should_insert]
            scores = scores[should_insert]
            self._replace_roots(heap_indices, candidates[should_insert])

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the heap index, score and id of every stored entry."""
        heap_indices, positions = np.nonzero(self._pairs[:, : self._size, 0] > LOWEST)
        return heap_indices, *self._pairs[heap_indices, positions].T

    def _replace_roots(self, heap_indices: np.ndarray, pairs: np.ndarray) -> None:
        positions = np.zeros(len(heap_indices), np.intp)
        while len(heap_indices):
            left = 2 * positions + 1
            min_child_positions = left + _is_better(
                self._pairs[heap_indices, left], self._pairs[heap_indices, left + 1]
            )
            child = self._pairs[heap_indices, min_child_positions]
            sift_down = _is_better(pairs, child)
            self._pairs[heap_indices, positions] = np.where(
                sift_down[:, None], child, pairs
            )
            heap_indices = heap_indices[sift_down]
            positions = min_child_positions[sift_down]
            pairs = pairs[sift_down]


def _is_better(pairs: np.ndarray, other_pairs: np.ndarray) -> np.ndarray:
    (scores, ids), (other_scores, other_ids) = pairs.T, other_pairs.T
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))
