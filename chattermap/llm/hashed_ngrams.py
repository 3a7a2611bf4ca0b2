"""Vectorized CRC-32 feature hashing of word n-grams, without materializing the n-grams.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
its words joined by single spaces. CRC-32 is linear, so an n-gram's checksum can be computed with
table lookups from the checksums of its (n - 1)-gram prefix and its last word.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chattermap.llm.arrays import RaggedArray

# Words up to this many bytes use the vectorized checksum; longer ones are hashed individually.
_SHORT_BYTES = 32
# Bytes of text per chunk, sized so the intermediate arrays fit in the CPU cache.
_STRETCH_BYTES = 1 << 18
# Maps each byte to its case-folded value, or to 0 if it is a word separator.
_CASE_FOLD_TABLE = np.array(
    [
        code if code > 127 else ord(chr(code).lower()) * chr(code).isalnum()
        for code in range(256)
    ],
    np.uint8,
)
# Entry [i, 256 * n + value]: the contribution of that value in checksum byte i after n more bytes.
_CRC_SHIFT_TABLE = np.array(
    [
        [
            zlib.crc32(bytes(suffix_length), value << 8 * byte_index)
            ^ zlib.crc32(bytes(suffix_length))
            for suffix_length in range(_SHORT_BYTES + 2)
            for value in range(256)
        ]
        for byte_index in range(4)
    ],
    np.uint32,
)


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps all n-grams of up to ``longest`` words into ``buckets`` buckets."""

    longest: int = 3
    buckets: int = 10_000

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Count the features in each bucket across all texts."""
        totals = np.zeros(self.buckets + 1, np.int64)
        for _, features in self._features(texts):
            totals += np.bincount(features.ravel(), minlength=len(totals))
        return totals[:-1]

    def weigh(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return three rows: each text's word count, feature count and sum of bucket weights."""
        weights, sums = np.append(weights, 0), []
        for words, features in self._features(texts):
            per_word_totals = (
                (features < self.buckets).sum(axis=0),
                weights[features].sum(axis=0),
            )
            sums.append([words.sizes, *map(words.sums, per_word_totals)])
        return np.hstack(sums)

    def _features(self, texts: pa.Array) -> Iterator[tuple[RaggedArray, np.ndarray]]:
        """Yield each chunk's word offsets and the buckets of the n-grams ending at each word.

        N-grams that would start before their text get a sentinel index one past the last bucket.
        """
        empty, space = pa.array(["", " "], texts.type)
        space_terminated = pc.binary_join_element_wise(texts, empty, space)
        for chunk in RaggedArray.from_binary(space_terminated, np.uint8).stretches(
            _STRETCH_BYTES
        ):
            text_bytes = _CASE_FOLD_TABLE.take(chunk.values)
            starts, ends = (
                np.flatnonzero(np.diff(text_bytes > 0, prepend=False)).reshape(-1, 2).T
            )
            words = RaggedArray(starts, np.searchsorted(starts, chunk.offsets))
            checksums = _ngram_checksums(
                text_bytes, starts, ends - starts, self.longest
            )
            features = (checksums % np.uint32(self.buckets)).astype(np.intp)
            features[words.places < np.arange(self.longest)[:, None]] = self.buckets
            yield words, features


def _ngram_checksums(
    text_bytes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_order: int
) -> np.ndarray:
    """Return a matrix whose row ``n`` holds the CRC-32 of the (n + 1)-gram ending at each word."""
    long_words = {
        i: text_bytes[starts[i] : starts[i] + sizes[i]]
        for i in np.flatnonzero(sizes > _SHORT_BYTES)
    }
    sizes = np.minimum(sizes, _SHORT_BYTES)
    checksums = np.empty((max_order, len(starts)), np.uint32)
    checksums[0] = _short_checksums(text_bytes, starts, sizes)
    for i, word in long_words.items():
        checksums[0, i] = zlib.crc32(word)
    shifted_space_crcs = _shift_checksums(
        np.uint32(zlib.crc32(b" ")), np.arange(_SHORT_BYTES + 1)
    )
    suffix_crcs = shifted_space_crcs[sizes] ^ checksums[0]
    for previous_crcs, current_crcs in zip(checksums, checksums[1:]):
        prefix_crcs = np.roll(previous_crcs, 1)
        current_crcs[:] = _shift_checksums(prefix_crcs, sizes + 1) ^ suffix_crcs
        for i, word in long_words.items():
            current_crcs[i] = zlib.crc32(word, zlib.crc32(b" ", prefix_crcs[i]))
    return checksums


def _short_checksums(
    text_bytes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute each span's CRC-32 with the standard bytewise table, vectorized across spans."""
    table = _CRC_SHIFT_TABLE[0, 256:512]
    states = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    active, offset = np.arange(len(starts)), 0
    while len(active):
        state = states[active]
        states[active] = (
            table.take(state.astype(np.uint8) ^ text_bytes[starts[active] + offset])
            ^ state >> 8
        )
        offset += 1
        active = active[sizes[active] > offset]
    return ~states


def _shift_checksums(checksums: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Advance each checksum by ``suffix_lengths`` bytes, ready to XOR with the suffix's CRC."""
    table_offsets = 256 * suffix_lengths
    shifted = np.zeros(len(suffix_lengths), np.uint32)
    for byte_index, table in enumerate(_CRC_SHIFT_TABLE):
        shifted ^= table[table_offsets + (checksums >> 8 * byte_index & 255)]
    return shifted
