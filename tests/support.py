"""Test helpers for comparing results and computing brute-force reference values."""

import itertools
import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from chattermap.sources.reports import Report


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a dataset directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a result as tuples in a deterministic order."""
    columns = (column.to_pylist() for column in _as_table(result).columns)
    return sorted(zip(*columns), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    tables = [_as_table(actual), _as_table(expected)]
    assert tables[0].column_names == tables[1].column_names, [
        t.column_names for t in tables
    ]
    actual_rows, expected_rows = map(rows_of, tables)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            row, expected_row
        ), f"{row!r:.600} instead of {expected_row!r:.600}"


def _as_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_key(row: tuple) -> tuple:
    exact_values, rounded_floats = [], []
    for value in row:
        for item in value if isinstance(value, list) else [value]:
            if isinstance(item, float):
                rounded_floats.append(round(item, 7))
            else:
                exact_values.append(repr(item))
    return exact_values, rounded_floats


def _is_close(left: object, right: object) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return False


def column_to_numpy(table: pa.Table, name: str) -> np.ndarray:
    """Convert a column to a NumPy array; a vector column becomes a matrix."""
    return np.array(table[name].to_pylist())


def load_author_vectors(data_dir: str) -> np.ndarray:
    """Load a dataset's author vectors, ordered by user ID."""
    return column_to_numpy(
        run_sql(data_dir, "FROM author_vectors ORDER BY user_id"), "embedding"
    )


def read_report_text(report) -> str:
    """Return the concatenated raw text of a report's part files."""
    files = sorted(Path(report.path.removeprefix("file:")).glob("part-*"))
    return "".join(file.read_bytes().decode() for file in files)


def read_json_records(report) -> list[dict]:
    """Read the records of a JSON report without Spark."""
    return [json.loads(line) for line in read_report_text(report).split("\n") if line]


@contextmanager
def killed_after(renames: int) -> Iterator[None]:
    """Simulate a crash after the given number of report renames, with no chance to clean up."""
    original_move = Report._move
    move_counter = itertools.count()

    def move_or_exit(report: Report, source: str, target: str) -> None:
        if next(move_counter) >= renames:
            raise SystemExit
        original_move(report, source, target)

    with mock.patch.object(Report, "_move", move_or_exit), pytest.raises(SystemExit):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance matrix between two sets of vectors."""
    return np.stack([np.linalg.norm(right - vector, axis=1) for vector in left])


def brute_force_silhouette(vectors: np.ndarray, labels: np.ndarray) -> float:
    """Compute the mean silhouette score directly from its definition."""
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = []
    for vector, label in zip(vectors, labels):
        distance_sums = np.bincount(labels, np.linalg.norm(vectors - vector, axis=1))
        num_peers = sizes[label] - 1
        intra = distance_sums[label] / max(num_peers, 1)
        inter = np.delete(distance_sums / sizes, label).min()
        scores.append(
            (inter - intra) / max(intra, inter)
            if num_peers and max(intra, inter)
            else 0.0
        )
    return float(np.mean(scores))


def cluster_means(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the centroid of each non-empty cluster, ordered by label."""
    return np.stack(
        [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def assert_good_clustering(
    vectors: np.ndarray, labels: np.ndarray, num_clusters: int
) -> None:
    """Assert that k-means converged with a cost close to the best of ten reference fits."""
    assert sorted(set(labels)) == list(range(num_clusters))
    assert len({(v.tobytes(), k) for v, k in zip(vectors, labels)}) == len(
        {vector.tobytes() for vector in vectors}
    )
    distances = pairwise_distances(cluster_means(vectors, labels), vectors)
    assigned_dist = distances[labels, np.arange(len(vectors))]
    assert (assigned_dist <= distances.min(axis=0) + 1e-9).mean() >= 0.99
    if len(vectors) >= 200:
        assert (assigned_dist**2).sum() <= 1.1 * min(
            _reference_kmeans_cost(vectors, num_clusters, s) for s in range(10)
        )


def _reference_kmeans_cost(vectors: np.ndarray, num_clusters: int, seed: int) -> float:
    centers = np.random.default_rng(seed).choice(vectors, num_clusters, replace=False)
    labels = None
    for _ in range(300):
        nearest = ((centers**2).sum(axis=1) - 2 * vectors @ centers.T).argmin(axis=1)
        if np.array_equal(nearest, labels):
            break
        labels = np.unique(nearest, return_inverse=True)[1]
        centers = cluster_means(vectors, labels)
    return float(((vectors - centers[labels]) ** 2).sum())


def rank_projection_neighbours(
    vectors: np.ndarray, coordinates: np.ndarray, k: int = 10
) -> np.ndarray:
    """Return the 1-based original-space ranks of each author's k nearest projected neighbours."""
    original_dist = pairwise_distances(vectors, vectors)
    projected_dist = pairwise_distances(coordinates, coordinates)
    np.fill_diagonal(original_dist, np.inf)
    np.fill_diagonal(projected_dist, np.inf)
    ranks = original_dist.argsort(axis=1).argsort(axis=1) + 1
    return np.take_along_axis(ranks, projected_dist.argsort(axis=1)[:, :k], axis=1)


def trustworthiness(ranks: np.ndarray) -> float:
    """Score a projection: 1 if it preserves nearest neighbours, about 0.5 if it is random."""
    n, k = ranks.shape
    return 1 - 2 * (ranks - k).clip(0).sum() / (n * k * (2 * n - 3 * k - 1))
