"""Split texts into overlapping segments so that identical windows share the same segment anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the fixed-size substring with the lowest
hash. It depends only on the window's bytes, and adjacent windows usually share it. A segment spans
a run of windows with the same anchor, so every window belongs to exactly one segment.
"""

from collections.abc import Callable, Iterator

import numpy as np
import xxhash

from chattermap.llm.arrays import RaggedArray, run_starts

# Sized so that a chunk's intermediate arrays fit in the CPU cache.
_WINDOWS_PER_CHUNK = 1 << 14
# Fibonacci hashing constant: the odd integer closest to 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BIT_MASK = np.uint64(2**32 - 1)


def split_into_segments(
    texts: RaggedArray, window_size: int, anchor_size: int
) -> dict[str, np.ndarray]:
    """Split one or more texts, each at least ``window_size`` bytes long, into segments.

    Each segment has its text index (``owner``), its ``start`` and ``size`` in that text, its
    ``anchor`` hash, the anchor's occurrence count (``sightings``), and a 128-bit content digest
    split across ``kind`` and ``subkind``.
    """
    window_starts, positions, anchors = map(
        np.concatenate, zip(*_iter_minimizers(texts.values, window_size, anchor_size))
    )
    window_starts = window_starts[run_starts(positions)]
    anchors = anchors[run_starts(positions)]
    splits = np.union1d(window_starts, texts.offsets[:-1])
    splits = splits[
        splits + window_size
        <= texts.offsets[np.searchsorted(texts.offsets, splits, "right")]
    ]
    text_idx = np.searchsorted(texts.offsets, splits, "right") - 1
    anchors = anchors[np.searchsorted(window_starts, splits, "right") - 1]
    local_starts = splits - texts.offsets[text_idx]

    # Periodic text repeats the same anchor, so split such runs only once per window size.
    is_start = (
        run_starts(text_idx)
        | run_starts(anchors)
        | run_starts(local_starts // window_size)
    )
    start_idx = np.flatnonzero(is_start)
    starts = splits[start_idx]
    text_idx = text_idx[start_idx]
    next_starts = np.append(starts[1:], len(texts.values))
    ends = np.minimum(next_starts + window_size - 1, texts.offsets[text_idx + 1])
    data = memoryview(texts.values)
    digests = (
        xxhash.xxh3_128_digest(data[a:b])
        for a, b in zip(starts.tolist(), ends.tolist())
    )
    digest_prefixes, digest_suffixes = (
        np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    )
    return {
        "owner": text_idx,
        "start": local_starts[start_idx],
        "size": ends - starts,
        "anchor": anchors[start_idx].view(np.int64),
        "sightings": np.diff(start_idx, append=len(splits)),
        "kind": digest_prefixes,
        "subkind": digest_suffixes,
    }


def deduplicate_segments(segments: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Sum ``copies`` into each segment's first occurrence and flag its duplicates as ``folded``.

    Consecutive duplicates in a text are merged into one span; only its location is meaningful.
    """
    digests = (
        np.column_stack([segments["kind"], segments["subkind"]]).view("V16").ravel()
    )
    _, first_idx, group_ids = np.unique(digests, return_index=True, return_inverse=True)
    is_duplicate = first_idx[group_ids] != np.arange(len(group_ids))
    copies = np.bincount(group_ids, segments["copies"]).astype(np.int64)[group_ids]
    start_idx = np.flatnonzero(
        ~is_duplicate | run_starts(is_duplicate) | run_starts(segments["owner"])
    )
    ends = np.maximum.reduceat(segments["start"] + segments["size"], start_idx)
    columns = {**segments, "copies": copies, "folded": is_duplicate}
    merged = {name: column[start_idx] for name, column in columns.items()}
    return {**merged, "size": ends - merged["start"]}


def _iter_minimizers(
    data: np.ndarray, window_size: int, anchor_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the window offsets where the minimizer changes, with its new position and hash.

    Ties are broken by leftmost position.
    """
    for offset in range(0, len(data) - window_size + 1, _WINDOWS_PER_CHUNK):
        hashes = _sliding_hashes(
            data[offset : offset + _WINDOWS_PER_CHUNK + window_size - 1], anchor_size
        )
        packed_keys = hashes & ~_LOW_32_BIT_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_keys = _widen_windows(
            packed_keys, 1, window_size - anchor_size + 1, np.minimum
        )
        window_starts = np.flatnonzero(run_starts(min_keys))
        positions = (min_keys[window_starts] & _LOW_32_BIT_MASK).astype(np.int64)
        yield window_starts + offset, positions + offset, hashes[positions]


def _sliding_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` bytes."""
    word_size = min(size, 8)
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) - word_size + 1, "<u8", padded, strides=1) & (
        256**word_size - 1
    )
    hashes = _widen_windows(
        words * _HASH_MULTIPLIER,
        word_size,
        size,
        lambda left, right: _mix_hashes(left) + right,
    )
    return _mix_hashes(hashes)


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by combining pairs."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER
