"""Prune dissimilar sets with a bitmap filter (Sandes, Teodoro and Melo, 2020).

Each member of a set flips one bit of a bitmap sized at two to four bits per member. Shared members
flip the same bits, so the Hamming distance between two bitmaps is a lower bound on the size of the
sets' symmetric difference. The filter therefore has no false negatives.
"""

import itertools

import numpy as np

from chattermap.llm.arrays import RaggedArray

BITS_PER_MEMBER = 2
_WORD_BITS = 64


def parity_bitmap(members: np.ndarray) -> bytes:
    """Build a set's parity bitmap. The width is a power of two so it can be folded to less."""
    width = max(_WORD_BITS, 1 << (BITS_PER_MEMBER * len(members) - 1).bit_length())
    flip_counts = np.bincount(members.view(np.int64) & (width - 1), minlength=width)
    return np.packbits(flip_counts & 1).tobytes()


def find_candidate_groups(
    bitmaps: RaggedArray,
    sizes: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    ratio: tuple[int, int],
) -> np.ndarray:
    """Label each set with a row index that identifies its connected component of candidate pairs.

    A left set and a right set are a candidate pair unless their ``sizes`` and bitmaps (stored as
    64-bit words) prove that their Jaccard similarity is below the fraction ``ratio``.
    """
    numerator, denominator = ratio
    group_ids = np.arange(len(sizes))
    widths = bitmaps.sizes
    rows_by_width = (
        [np.flatnonzero(side & (widths == width)) for width in np.unique(widths[side])]
        for side in (is_left, is_right)
    )
    for left_rows, right_rows in itertools.product(*rows_by_width):
        narrow_rows, wide_rows = sorted(
            (left_rows, right_rows), key=lambda rows: widths[rows[0]]
        )
        if denominator * sizes[narrow_rows].max() < numerator * sizes[wide_rows].min():
            continue
        width = widths[narrow_rows[0]]
        right_bitmaps = np.ascontiguousarray(_folded(bitmaps, right_rows, width).T)
        right_sizes = sizes[right_rows]
        for row, left_bitmap in zip(left_rows, _folded(bitmaps, left_rows, width)):
            distances = np.bitwise_count(right_bitmaps ^ left_bitmap[:, None]).sum(
                axis=0, dtype=np.int64
            )
            is_candidate = (denominator + numerator) * distances <= (
                denominator - numerator
            ) * (sizes[row] + right_sizes)
            linked_groups = group_ids[right_rows[is_candidate]]
            if (linked_groups != group_ids[row]).any():
                group_ids[np.isin(group_ids, linked_groups)] = group_ids[row]
    return group_ids


def _folded(bitmaps: RaggedArray, rows: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold equal-width bitmaps to ``width`` words, as if they had been built at that width."""
    words = np.stack([bitmaps[row] for row in rows])
    return np.bitwise_xor.reduce(words.reshape(len(rows), -1, width), axis=1)
