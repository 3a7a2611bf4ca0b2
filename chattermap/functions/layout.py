"""t-SNE affinities, forces and gradient descent for one block of authors."""

from dataclasses import dataclass

import numpy as np

from chattermap.functions.vectors import squared_norms

MOMENTUM = 0.7
# Points per chunk when computing repulsion, sized to fit in the CPU cache.
_CHUNK_ROWS = 64


def compute_affinities(distances: np.ndarray, perplexity: float) -> np.ndarray:
    """Convert each row of distances to Gaussian weights of the given perplexity that sum to 1."""
    sq_dists = distances**2 - distances.min(axis=1, keepdims=True) ** 2
    sq_dists /= np.maximum(sq_dists.max(axis=1, keepdims=True), np.finfo(float).tiny)
    log_precision = np.zeros((len(sq_dists), 1))
    step = 12.0
    while step > 1e-4:
        exponents = sq_dists * np.exp(log_precision)
        weights = np.exp(-exponents)
        total = weights.sum(axis=1, keepdims=True)
        entropy = (
            np.log(total) + (weights * exponents).sum(axis=1, keepdims=True) / total
        )
        log_precision += np.where(entropy > np.log(perplexity), step, -step)
        step /= 2
    return weights / total


def compute_repulsion(
    points: np.ndarray, sources: np.ndarray, masses: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each point's repulsive force from weighted sources and its Student-t kernel sum."""
    augmented = np.column_stack(
        [points, squared_norms(points) + 1, np.ones(len(points))]
    ).astype("f4")
    ones = np.ones(len(sources))
    factors = np.vstack([-2 * sources.T, ones, squared_norms(sources)]).astype("f4")
    moments = (np.column_stack([sources, ones]) * masses[:, None]).astype("f4")
    masses = masses.astype("f4")
    moment_sums = np.empty((len(points), 3))
    kernel_sums = np.empty(len(points))
    for start in range(0, len(points), _CHUNK_ROWS):
        rows = slice(start, start + _CHUNK_ROWS)
        kernel = augmented[rows] @ factors
        np.reciprocal(kernel, out=kernel)
        kernel_sums[rows] = kernel @ masses
        moment_sums[rows] = np.square(kernel, out=kernel) @ moments
    return moment_sums[:, 2:] * points - moment_sums[:, :2], kernel_sums


@dataclass(frozen=True)
class BlockContext:
    """State that stays fixed while a block's coordinates are optimized.

    Edge ``i`` attracts the block's point ``tails[i]`` to ``heads[i]``, an index into the block's
    points followed by its external ``neighbours``. Repulsion from authors outside the block is
    approximated by a few ``sources`` weighted by ``masses``. ``mean_closeness`` is the mean kernel
    sum per author.
    """

    tails: np.ndarray
    heads: np.ndarray
    weights: np.ndarray
    neighbours: np.ndarray
    sources: np.ndarray
    masses: np.ndarray
    mean_closeness: float

    def descend(
        self, points: np.ndarray, num_steps: int, exaggeration: float
    ) -> np.ndarray:
        """Run gradient descent with momentum and adaptive gains, and return the new coordinates."""
        points, velocity, gains = (
            points.copy(),
            np.zeros_like(points),
            np.ones_like(points),
        )
        for _ in range(num_steps):
            force = exaggeration * self._attraction(points) + self._repulsion(points)
            gains = np.maximum(
                np.where(velocity * force > 0, gains + 0.2, gains * 0.8), 0.01
            )
            velocity = MOMENTUM * velocity + gains * force / exaggeration
            points += velocity
        return points

    def _attraction(self, points: np.ndarray) -> np.ndarray:
        coords = (
            np.vstack([points, self.neighbours]).astype("f4").view(np.complex64).ravel()
        )
        diffs = coords[self.heads] - coords[self.tails]
        strengths = self.weights / (1 + diffs.real**2 + diffs.imag**2)
        forces = (strengths * diffs.real, strengths * diffs.imag)
        return np.column_stack(
            [np.bincount(self.tails, force, len(points)) for force in forces]
        )

    def _repulsion(self, points: np.ndarray) -> np.ndarray:
        masses = np.concatenate([np.ones(len(points)), self.masses])
        forces, kernel_sums = compute_repulsion(
            points, np.vstack([points, self.sources]), masses
        )
        normalizer = (kernel_sums - 1).sum() + self.masses.sum() * self.mean_closeness
        return forces * masses.sum() / max(normalizer, 1e-3)
