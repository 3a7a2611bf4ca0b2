"""Vectorised hashing of words, word n-grams and shingle sets.

Texts are split on ASCII whitespace, and only A to Z are lowercased. Hashes are 64-bit, so the
chance of a shingle collision between two million-word documents is about one in ten million.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chattermap.llm.arrays import RaggedArray, run_starts

SHINGLE_WORDS = 5
# The two multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_SHORT_BYTES = 32
# Text chunk size, small enough for the intermediate arrays to fit in the CPU cache.
_STRETCH_BYTES = 1 << 18
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data = RaggedArray.from_binary(strings, np.uint8)
    return _span_hashes(data.values, data.offsets[:-1], data.sizes)


def dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, RaggedArray]:
    """Return the hashed vocabulary and each text encoded as indices into it."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = split.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    offsets = (
        RaggedArray.from_sizes(non_empty, split.value_lengths().to_numpy())
        .where(non_empty)
        .offsets
    )
    encoded = tokens.filter(non_empty).dictionary_encode()
    return string_hashes(encoded.dictionary), RaggedArray(
        encoded.indices.to_numpy(), offsets
    )


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return the sequence of word hashes for each text."""
    return RaggedArray.concatenate(list(_iter_word_hash_chunks(texts)))


def ngrams(words: RaggedArray, size: int) -> RaggedArray:
    """Hash the ``size``-word n-gram ending at each word, truncated at the start of the text."""
    hashes = words.values.copy()
    row_starts = words.offsets[:-1][words.sizes > 0]
    for _ in range(size - 1):
        prefix_hashes = _mix_hashes(np.roll(hashes, 1))
        prefix_hashes[row_starts] = 0
        hashes = prefix_hashes + words.values
    return RaggedArray(hashes, words.offsets)


def distinct(rows: RaggedArray) -> RaggedArray:
    """Return each row's distinct values in ascending order."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.offsets)
    for row in np.flatnonzero(rows.sizes > 1):
        sorted_rows[row].sort()
    is_first = run_starts(sorted_rows.values)
    is_first[rows.offsets[:-1][rows.sizes > 0]] = True
    return sorted_rows.where(is_first)


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> RaggedArray:
    """Return shingles in order, with duplicates. A text under ``size`` words forms one shingle."""
    chunks = []
    for words in _iter_word_hash_chunks(texts):
        is_shingle_end = words.places >= size - 1
        is_shingle_end[words.offsets[1:][words.sizes > 0] - 1] = True
        chunks.append(ngrams(words, size).where(is_shingle_end))
    return RaggedArray.concatenate(chunks)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> RaggedArray:
    """Return the sorted, distinct shingles of each text."""
    return distinct(shingles(texts, size))


def _iter_word_hash_chunks(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield word hashes per chunk of texts, hashing buffer spans without copying out each word."""
    empty, space = pa.array(["", " "], texts.type)
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
    for chunk in RaggedArray.from_binary(terminated, np.uint8).stretches(
        _STRETCH_BYTES
    ):
        codes = chunk.values
        is_whitespace = (codes == ord(" ")) | (
            (codes >= ord("\t")) & (codes <= ord("\r"))
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T
        )
        hashes = _span_hashes(codes, starts, ends - starts)
        yield RaggedArray(hashes, np.searchsorted(starts, chunk.offsets))


def _span_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte span. Short spans use a vectorised path that reads eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def update_hashes(
        hashes: np.ndarray, offsets: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        return _mix_hashes(
            hashes
            ^ uint64_view[offsets] & _PREFIX_BYTE_MASKS.take(remaining, mode="clip")
        )

    hashes = update_hashes(sizes.astype(np.uint64) * _MIX_MULTIPLIERS[0], starts, sizes)
    rows = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_BYTES, 8):
        remaining = sizes[rows] - offset
        hashes[rows] = update_hashes(hashes[rows], starts[rows] + offset, remaining)
        rows = rows[remaining > 8]
    for row in rows:
        hashes[row] = xxhash.xxh3_64_intdigest(
            data[starts[row] : starts[row] + sizes[row]]
        )
    return hashes


def _mix_hashes(numbers: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in place, so distinct inputs stay distinct."""
    for multiplier in _MIX_MULTIPLIERS:
        numbers *= multiplier
        numbers ^= numbers >> np.uint64(31)
    return numbers
