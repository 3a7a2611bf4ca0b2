"""Vectorized patched frame-of-reference (PFOR) encoding of 32-bit ids (Zukowski et al., 2006).

Each block stores 256 ids as deltas from the block minimum. All numbers are little-endian:

    minimum      4 bytes
    width        1 byte: number of low bits packed per id
    exceptions   1 byte: number of ids that exceed that width
    patch size   1 byte: number of bytes per patch
    bit planes   32 bytes per packed bit, least significant first
    positions    1 byte per exception
    patches      the remaining high bits of each exception
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chattermap.llm.arrays import RaggedArray

BLOCK_IDS = 256
PERCENTILE = 90
_PLANE_BYTES = BLOCK_IDS // 8
_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch", "u1")]
)


def encode_blocks(
    ids: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array of ids, returning the bytes and each block's start offset.

    Each block uses the smallest bit width that fits ``percentile`` percent of its ids. The last
    block is padded by repeating the last id.
    """
    blocks = np.pad(ids.astype("<u4"), (0, -len(ids) % BLOCK_IDS), "edge").reshape(
        -1, BLOCK_IDS
    )
    sorted_blocks = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"] = minimum = sorted_blocks[:, 0]
    percentile_value = sorted_blocks[
        :, max(1, math.ceil(BLOCK_IDS * percentile / 100)) - 1
    ]
    headers["width"] = width = _bit_length(percentile_value - minimum)
    headers["patch"] = (_bit_length((sorted_blocks[:, -1] - minimum) >> width) + 7) // 8

    deltas = blocks - minimum[:, None]
    overflow = (deltas >> width[:, None]).ravel()
    exception_indices = np.flatnonzero(overflow != 0)
    headers["exceptions"] = counts = np.bincount(
        exception_indices // BLOCK_IDS, minlength=len(blocks)
    )
    sizes = _HEADER.itemsize + _PLANE_BYTES * width + counts * (1 + headers["patch"])
    block_offsets = np.cumsum(sizes) - sizes

    data = np.zeros(sizes.sum(), np.uint8)
    _sliding_windows(data, _HEADER.itemsize)[block_offsets] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for bit in range(width.max()):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        planes = np.packbits(delta_bytes & (1 << bit % 8), bitorder="little").reshape(
            len(blocks), -1
        )
        _sliding_windows(data, _PLANE_BYTES)[
            _bit_plane_offset(block_offsets, bit)[width > bit]
        ] = planes[width > bit]
    _, position_offsets, patch_offsets, patch_sizes = _exception_layout(
        headers, block_offsets
    )
    data[position_offsets] = exception_indices % BLOCK_IDS
    patches = overflow[exception_indices]
    for byte_index in range(headers["patch"].max()):
        has_byte = patch_sizes > byte_index
        data[patch_offsets[has_byte] + byte_index] = (
            patches[has_byte] >> 8 * byte_index
        ).astype(np.uint8)
    return data, block_offsets


def decode_blocks(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at ``block_offsets`` into a flat array with 256 ids per block."""
    block_offsets = block_offsets.astype(np.int64)
    headers = (
        _sliding_windows(data, _HEADER.itemsize)[block_offsets].view(_HEADER).ravel()
    )
    width = headers["width"]
    deltas = np.zeros(len(block_offsets) * BLOCK_IDS, "<u4")
    for start_bit in range(0, width.max(), 8):
        delta_bytes = np.zeros(len(deltas), np.uint8)
        for bit in range(start_bit, min(start_bit + 8, width.max())):
            planes = np.zeros((len(block_offsets), _PLANE_BYTES), np.uint8)
            planes[width > bit] = _sliding_windows(data, _PLANE_BYTES)[
                _bit_plane_offset(block_offsets, bit)[width > bit]
            ]
            delta_bytes |= np.unpackbits(planes, bitorder="little") * np.uint8(
                1 << bit % 8
            )
        deltas |= delta_bytes.astype("<u4") << start_bit
    block_indices, position_offsets, patch_offsets, patch_sizes = _exception_layout(
        headers, block_offsets
    )
    patches = np.zeros(len(block_indices), "<u4")
    for byte_index in range(headers["patch"].max()):
        has_byte = patch_sizes > byte_index
        patches[has_byte] |= (
            data[patch_offsets[has_byte] + byte_index].astype("<u4") << 8 * byte_index
        )
    deltas[block_indices * BLOCK_IDS + data[position_offsets]] |= (
        patches << width[block_indices]
    )
    return (deltas.reshape(-1, BLOCK_IDS) + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint32)


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view whose row ``i`` is the ``size`` bytes starting at offset ``i``."""
    return sliding_window_view(data, size, writeable=data.flags.writeable)


def _bit_plane_offset(block_offsets: np.ndarray, bit: int | np.ndarray) -> np.ndarray:
    return block_offsets + _HEADER.itemsize + _PLANE_BYTES * bit


def _exception_layout(
    headers: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's block index, position offset, patch offset and patch size."""
    counts = headers["exceptions"].astype(np.int64)
    exceptions = RaggedArray.from_sizes(
        np.repeat(np.arange(len(block_offsets)), counts), counts
    )
    block_indices = exceptions.values
    ordinals = exceptions.places
    list_offsets = _bit_plane_offset(block_offsets, headers["width"].astype(np.int64))[
        block_indices
    ]
    patch_sizes = headers["patch"][block_indices]
    return (
        block_indices,
        list_offsets + ordinals,
        list_offsets + counts[block_indices] + ordinals * patch_sizes,
        patch_sizes,
    )
