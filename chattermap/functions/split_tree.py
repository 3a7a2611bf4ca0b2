"""Randomized, locality-sensitive sort keys that tend to place similar vectors together."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Minimum number of sampled vectors required to split a node.
MIN_SPLIT_ROWS = 48
# Minimum fraction of rows on each side of a split, which bounds the tree depth.
MIN_SIDE = 0.2
SPLIT_ITERATIONS = 3
RANDOM_PROJECTION_BITS = 48


class _Split(NamedTuple):
    """An internal node with a hyperplane and two children, each a subtree or a leaf mean."""

    normal: np.ndarray
    cut: float
    lower: "_Split | np.ndarray"
    upper: "_Split | np.ndarray"


class SplitTree:
    """A random projection tree (Dasgupta and Freund, 2008) whose hyperplanes separate clusters.

    The tree is fitted on a sample. Each leaf is further partitioned by random hyperplanes through
    its mean, so the ordering scales to tables of any size.
    """

    def __init__(self, sample: np.ndarray, rng: np.random.Generator):
        self._root = _build_tree(sample, rng)
        self._further = rng.normal(size=(RANDOM_PROJECTION_BITS, sample.shape[1]))

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return each point's sort key: its leaf index, then one bit per random hyperplane."""
        keys = np.empty(len(points), np.int64)
        bit_weights = 1 << np.arange(RANDOM_PROJECTION_BITS)
        for leaf_idx, (mean, rows) in enumerate(
            _iter_leaves(self._root, points, np.arange(len(points)))
        ):
            sign_bits = np.einsum("ij,kj->ik", points[rows] - mean, self._further) > 0
            keys[rows] = (leaf_idx << RANDOM_PROJECTION_BITS) + sign_bits @ bit_weights
        return keys


def _build_tree(sample: np.ndarray, rng: np.random.Generator) -> _Split | np.ndarray:
    """Recursively split the sample with a few 2-means iterations seeded by two random vectors."""
    if len(sample) < MIN_SPLIT_ROWS:
        return sample.mean(axis=0)
    lower, upper = rng.choice(sample, (2, 1), replace=False)
    sizes = np.arange(int(MIN_SIDE * len(sample)), int((1 - MIN_SIDE) * len(sample)))
    for _ in range(SPLIT_ITERATIONS):
        normal = upper.mean(axis=0) - lower.mean(axis=0)
        order = np.argsort(sample @ normal, kind="stable")
        projections = sample[order] @ normal
        prefix_sums = np.cumsum(projections - projections.mean())[sizes - 1]
        split_idx = sizes[np.argmax(prefix_sums**2 / (sizes * (len(sample) - sizes)))]
        lower, upper = np.split(sample[order], [split_idx])
    threshold = projections[split_idx - 1 : split_idx + 1].mean()
    return _Split(normal, threshold, _build_tree(lower, rng), _build_tree(upper, rng))


def _iter_leaves(
    tree: _Split | np.ndarray, points: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each leaf's mean and the row indices assigned to it, in leaf order."""
    if isinstance(tree, _Split):
        is_above = np.einsum("ij,j->i", points[rows], tree.normal) > tree.cut
        yield from _iter_leaves(tree.lower, points, rows[~is_above])
        yield from _iter_leaves(tree.upper, points, rows[is_above])
    else:
        yield tree, rows
