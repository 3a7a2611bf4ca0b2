"""Convert variable-length rows between Arrow and NumPy in bounded-size chunks."""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import ArrayLike, DTypeLike

# Target amount of text a task processes at a time. A longer document forms its own chunk.
CHUNK_BYTES = 4 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 256


@dataclass(frozen=True)
class RaggedArray:
    """Numeric rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: ArrayLike) -> Self:
        """Split flat values into rows of the given sizes."""
        return cls(values, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))))

    @classmethod
    def from_binary(cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike) -> Self:
        """Reinterpret the bytes of a binary or string column as values of ``dtype``."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def concatenate(cls, arrays: Sequence[Self]) -> Self:
        """Concatenate the rows of one or more ragged arrays."""
        values = np.concatenate([array.values for array in arrays])
        return cls.from_sizes(values, np.concatenate([array.sizes for array in arrays]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        non_empty = np.flatnonzero(self.sizes)
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, keeping every row."""
        return self.from_sizes(self.values[mask], self.sums(mask))

    def take(self, indices: ArrayLike) -> Self:
        """Select rows by index, in the given order."""
        return self.from_binary(self.to_binary().take(indices), self.values.dtype)

    def astype(self, dtype: DTypeLike) -> Self:
        """Cast the values to ``dtype``."""
        return type(self)(self.values.astype(dtype), self.offsets)

    def between(self, start: int, stop: int) -> Self:
        """Return a zero-copy slice of the rows from ``start`` to ``stop`` (exclusive)."""
        offsets = self.offsets[start : stop + 1]
        return type(self)(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def stretches(self, size: int) -> Iterator[Self]:
        """Yield zero-copy slices of about ``size`` values. Empty input yields one empty slice."""
        bounds = np.flatnonzero(np.diff(self.offsets[:-1] // size)) + 1
        return itertools.starmap(
            self.between, itertools.pairwise([0, *bounds, len(self)])
        )

    def expand(self, lookup: pa.Array, dtype: DTypeLike) -> Self:
        """Replace each value with the ``lookup`` entry it indexes, flattened within its row."""
        entries = self.from_binary(lookup.take(self.values), dtype)
        return type(self)(entries.values, entries.offsets[self.offsets])

    def to_binary(self) -> pa.Array:
        """Convert each row to bytes, which Spark transfers without per-element processing."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_lists(self, dtype: DTypeLike) -> pa.Array:
        """Convert to an Arrow list array with elements of ``dtype``."""
        offsets = pa.array(self.offsets, pa.int32())
        return pa.ListArray.from_arrays(offsets, self.values.astype(dtype))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows, emitting each batch once it reaches ``limit`` bytes.

    ``column`` holds either the payload or its size in bytes. Batch boundaries depend only on the
    rows, not on how Spark batched them.
    """
    pending, remaining = [], limit
    for batch in batches:
        sizes = batch[column]
        if not pa.types.is_integer(sizes.type):
            sizes = pc.binary_length(sizes)
        offsets = np.concatenate(
            ([0], np.cumsum(sizes.to_numpy() + ROW_BYTES, dtype=np.int64))
        )
        start = 0
        while (
            stop := int(np.searchsorted(offsets, offsets[start] + remaining))
        ) <= len(batch):
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending, remaining, start = [], limit, stop
        if start < len(batch):
            pending.append(batch[start:])
            remaining -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)
    # Python workers are reused, so Arrow would otherwise retain the largest chunk's memory.
    pa.default_memory_pool().release_unused()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def compress_ints(values: np.ndarray) -> bytes:
    """Compress mostly small 32-bit integers with a byte shuffle followed by Zstandard."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def decompress_ints(data: bytes) -> np.ndarray:
    """Restore the integers compressed by ``compress_ints``."""
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.frombuffer(byte_planes.T.tobytes(), "<u4")
