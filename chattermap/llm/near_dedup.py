"""Find near-duplicates with bottom-k sketches (Broder, 1997; Cohen and Kaplan, 2007).

A document's sketch is the k smallest hashes of its shingles, under one hash function. An inverted
index on those hashes finds overlapping sketches. Candidates are filtered by a similarity estimate
from the k smallest hashes in the union of two sketches, then verified against the full sets.
"""

import itertools
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.llm.arrays import RaggedArray
from chattermap.llm.linking import SIMILARITY_THRESHOLD, Sketch, group_similar_documents
from chattermap.llm.selection import without


@dataclass(frozen=True)
class BottomK(Sketch):
    """Bottom-k sketch of ``size`` hashes. ``miss_rate`` bounds the per-link false negative rate."""

    size: int = 64
    miss_rate: float = 1e-9

    @cached_property
    def least_overlap(self) -> int:
        """The minimum overlap of similar sets in a full union sketch, subject to ``miss_rate``."""
        size, p = self.size, self.threshold
        pmf = (math.comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size))
        return max(1, sum(cdf <= self.miss_rate for cdf in itertools.accumulate(pmf)))

    def keys(self, sets: RaggedArray) -> RaggedArray:
        """Return the ``size`` smallest hashes of each set."""
        return sets.where(sets.places < self.size)

    def buckets(self, shared_keys: DataFrame) -> DataFrame:
        """Select the least frequent hashes of each sketch (prefix filtering).

        Two sketches that share n hashes still overlap after each drops its n - 1 most frequent.
        This avoids the long posting lists of shared boilerplate without losing any links.
        """
        numerator, denominator = self.ratio
        min_overlap = f"least({self.least_overlap}, ({numerator} * n_shingles + {denominator - 1}) DIV {denominator})"
        return (
            shared_keys.groupBy("doc_id", "n_shingles")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(count, bucket))).bucket AS by_rarity"
                )
            )
            .withColumn("needed", F.expr(f"size(by_rarity) - {min_overlap} + 1"))
            .selectExpr(
                "doc_id", "explode(slice(by_rarity, 1, greatest(needed, 0))) AS bucket"
            )
        )

    def alike(self, query: np.ndarray, candidates: RaggedArray) -> np.ndarray:
        """Filter candidates by estimated similarity, then verify the rest on their full sets."""
        min_estimate = min(self.threshold, self.least_overlap / self.size)
        is_similar = self.estimate(query, candidates) >= min_estimate - 1e-9
        is_similar[is_similar] = Sketch.alike(
            self, query, candidates.take(np.flatnonzero(is_similar))
        )
        return is_similar

    def estimate(self, query: np.ndarray, candidates: RaggedArray) -> np.ndarray:
        """Estimate each candidate's Jaccard similarity to ``query`` from their union sketch."""
        query_keys = query[: self.size]
        candidate_keys = self.keys(candidates)
        query_ranks = np.searchsorted(query_keys, candidate_keys.values)
        is_shared = query_keys.take(query_ranks, mode="clip") == candidate_keys.values
        # A shared hash's union rank is the sum of its two ranks minus the shared hashes before it.
        rank_sums = RaggedArray(
            query_ranks + candidate_keys.places, candidate_keys.offsets
        ).where(is_shared)
        overlap = rank_sums.sums(rank_sums.values - rank_sums.places < self.size)
        return overlap / np.minimum(
            self.size, len(query_keys) + candidate_keys.sizes - rank_sums.sizes
        )


def find_near_duplicates(
    documents: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents are linked if the Jaccard similarity of their five-word shingles is at least
    ``threshold``. Each connected component is identified by its smallest id, and that document is
    kept. Null or blank text has no shingles and is never linked. Duplicate rows get the same result.
    """
    groups = group_similar_documents(documents, BottomK(threshold))
    return groups.selectExpr(
        "doc_id", "n_shingles", "group_id AS component_id", "doc_id = group_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the rows of documents kept by ``find_near_duplicates``, preserving all columns."""
    return without(
        documents, find_near_duplicates(documents, threshold).where("NOT kept")
    )
