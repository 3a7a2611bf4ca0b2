"""Exact inner products of integer vectors using Strassen's algorithm (1969).

Floating-point libraries round large products, and there is no fast library for integer matrices.
Each recursion level uses seven half-size products instead of eight, saving work over naive
multiplication. Sums wrap modulo 2 ** 64, so any result that fits in 64 bits is exact even if
intermediate values overflow.
"""

import numpy as np

# Base case: vectors with at most this many components are multiplied directly.
LEAF_WIDTH = 16


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` for int64 matrices, treating shorter rows as zero-padded."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    if width <= LEAF_WIDTH:
        return left @ right.T
    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b21, b12, b22 = _split_quadrants(right)
    m1 = inner_products(a11 + a22, b11 + b22)
    m2 = inner_products(a21 + a22, b11)
    m3 = inner_products(a11, b12 - b22)
    m4 = inner_products(a22, b21 - b11)
    m5 = inner_products(a11 + a12, b22)
    m6 = inner_products(a21 - a11, b11 + b12)
    m7 = inner_products(a12 - a22, b21 + b22)
    padded = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return padded[: len(left), : len(right)]


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split a matrix into four equal blocks in row-major order, zero-padding odd dimensions."""
    if any(dim % 2 for dim in matrix.shape):
        matrix = np.pad(matrix, [(0, dim % 2) for dim in matrix.shape])
    mid_row, mid_col = (dim // 2 for dim in matrix.shape)
    top, bottom = matrix[:mid_row], matrix[mid_row:]
    return top[:, :mid_col], top[:, mid_col:], bottom[:, :mid_col], bottom[:, mid_col:]
