"""MinHash document fingerprints (Broder et al., 1998) and near-duplicate clustering by LSH banding.

A fingerprint is the minimum hash of a text's shingles under each of many universal hash functions.
The fraction of matching positions in two fingerprints estimates the texts' Jaccard similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from chattermap.llm.arrays import RaggedArray, rebatch_by_size
from chattermap.llm.linking import Sketch, group_similar_documents
from chattermap.llm.shingles import ngrams, shingles

_VALUE_TYPE = np.dtype(">u4")
_HALF_WORD_BITS = np.uint64(32)
# Approximate number of shingles hashed per chunk, sized to fit in the CPU cache.
_STRETCH = 1 << 16


@dataclass(frozen=True)
class MinHash(Sketch):
    """MinHash with ``permutations`` hash functions, split into LSH bands of ``band_rows`` values.

    With the defaults, two texts at the threshold have a 1 in 20 million chance of sharing no band.
    Fingerprints are comparable across runs with the same ``permutations``, ``seed`` and shingling.
    """

    permutations: int = 128
    band_rows: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        Sketch.__post_init__(self)
        if self.permutations % self.band_rows:
            raise ValueError("The permutations must fill whole bands")

    def fingerprints(
        self, rows: DataFrame, text: str = "text", *other_cols: str
    ) -> DataFrame:
        """Replace the given text columns with their fingerprints (four bytes per permutation).

        For each of ``other_cols``, add a ``near_<name>`` column: the fraction of positions (0 to 1)
        where its fingerprint matches that of ``text``. Null and blank texts have the same
        fingerprint. Remaining columns pass through unless their names clash with an output column.
        """
        text_cols = (text, *other_cols)
        similarity_cols = [f"near_{name}" for name in other_cols]
        passthrough_schema = rows.drop(*text_cols, *similarity_cols).schema

        def fingerprint_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in rebatch_by_size(batches, text):
                signatures = self._of_texts(
                    pa.concat_arrays([chunk[name] for name in text_cols])
                )
                signatures = signatures.reshape(len(text_cols), len(chunk), -1)
                sizes = np.full(len(chunk), self.permutations)
                fingerprints = [
                    RaggedArray.from_sizes(matrix.ravel(), sizes).to_binary()
                    for matrix in signatures
                ]
                similarities = (signatures[1:] == signatures[0]).mean(axis=2)
                columns = [
                    *chunk.select(passthrough_schema.names).columns,
                    *fingerprints,
                    *similarities,
                ]
                yield pa.record_batch(
                    columns,
                    names=[*passthrough_schema.names, *text_cols, *similarity_cols],
                )

        new_fields = [StructField(name, BinaryType()) for name in text_cols]
        new_fields += [StructField(name, DoubleType()) for name in similarity_cols]
        return rows.fillna("", list(text_cols)).mapInArrow(
            fingerprint_batches, StructType([*passthrough_schema, *new_fields])
        )

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id``, the smallest id among its near-duplicates.

        Documents that share a band are linked if their exact Jaccard similarity meets the
        threshold. A null or blank text forms a singleton class, and duplicate rows get the same
        result.
        """
        return group_similar_documents(documents, self).selectExpr(
            "doc_id", "group_id AS class_id"
        )

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return one signature per set: its minimum under each permutation of the 32-bit integers.

        Each permutation is a * x + b with odd a, whose high bits are universal (Dietzfelbinger,
        1996). The second half are bitwise complements of the first and have the same form, so one
        multiplication yields two hashes. A function and its complement select different set
        elements and fall in different bands, so the estimate stays unbiased and the false negative
        rate does not increase. Duplicate values within a row do not affect the result.
        """
        num_base_hashes = -(-self.permutations // 2)
        random_values = [
            xxhash.xxh32_intdigest(str(n), self.seed)
            for n in range(2 * num_base_hashes)
        ]
        coefficients = np.array(random_values, np.uint32).reshape(-1, 2) | np.array(
            [1, 0], np.uint32
        )
        chunk_signatures = [
            _min_max_hashes(chunk, coefficients) for chunk in sets.stretches(_STRETCH)
        ]
        return np.vstack(chunk_signatures)[:, : self.permutations]

    def keys(self, sets: RaggedArray) -> RaggedArray:
        """Return the LSH bucket keys: one hash per band of each signature."""
        num_bands = self.permutations // self.band_rows
        position_bits = np.arange(self.permutations, dtype=np.uint64) << _HALF_WORD_BITS
        values = (self.signatures(sets) | position_bits).ravel()
        bands = RaggedArray.from_sizes(
            values, np.full(len(sets) * num_bands, self.band_rows)
        )
        hashes = ngrams(bands, self.band_rows).values[bands.offsets[1:] - 1]
        return RaggedArray.from_sizes(hashes, np.full(len(sets), num_bands))

    def _of_texts(self, texts: pa.Array) -> np.ndarray:
        """Compute text signatures, shingling each distinct text once across rows and columns."""
        encoded = texts.dictionary_encode()
        chunks = rebatch_by_size([pa.record_batch({"text": encoded.dictionary})])
        chunk_signatures = [
            self.signatures(shingles(c["text"], self.shingle_words)) for c in chunks
        ]
        return np.vstack(chunk_signatures, dtype=_VALUE_TYPE)[encoded.indices]


def _min_max_hashes(sets: RaggedArray, coefficients: np.ndarray) -> np.ndarray:
    """Return each set's minimum under each hash function, then under each bitwise complement."""
    nonempty_rows = np.flatnonzero(sets.sizes)
    starts = sets.offsets[nonempty_rows]
    elements = (sets.values >> _HALF_WORD_BITS).astype(np.uint32)
    min_hashes, max_hashes = np.empty(
        (2, len(coefficients), len(nonempty_rows)), np.uint32
    )
    hashed = np.empty_like(elements)
    for i, (multiplier, increment) in enumerate(coefficients.tolist()):
        np.multiply(elements, multiplier, out=hashed)
        hashed += increment
        np.minimum.reduceat(hashed, starts, out=min_hashes[i])
        np.maximum.reduceat(hashed, starts, out=max_hashes[i])
    signatures = np.full(
        (len(sets), 2 * len(coefficients)), np.iinfo(np.uint32).max, np.uint32
    )
    signatures[nonempty_rows] = np.vstack((min_hashes, ~max_hashes)).T
    return signatures
