"""Group documents with similar shingle sets, using a sketch that buckets similar sets together.

Buckets can be huge, so their pairs are never materialized, yet no pair in a bucket is missed:

1. Documents with identical sets are deduplicated, keeping the smallest id.
2. A document is pruned if too many of its shingles occur in no other candidate. This removes pages
   that only share a template or a passage.
3. Each remaining document is compared with one *anchor*, the most representative document in its
   buckets. This resolves a cluster of near-duplicates in linear time, regardless of its size.
4. Documents are grouped (``crew``) by their anchor, whether they matched it and whether they are
   ``distant``. Groups that share a bucket are compared in large tiles that hold only parity
   bitmaps. Pairs are skipped if both matched the same anchor, or if both are distant and therefore
   have too many unique shingles to be similar.
5. Documents that pass the bitmap filter form candidate groups (``circle``). Only these are joined
   to their full sets, and each candidate group is verified separately in small tiles. Pages that
   fill one template with different common values are filtered out before this step.

Every link is verified by the exact Jaccard similarity of two full sets. Step 4 is quadratic in the
group size, but uses only a few bits per shingle and is distributed evenly across tasks.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import sql_to_columns
from chattermap.llm.arrays import RaggedArray, rebatch_by_size
from chattermap.llm.components import LINK_SCHEMA, connected_components
from chattermap.llm.corpus import select_texts
from chattermap.llm.joins import salted_join
from chattermap.llm.parities import find_candidate_groups, parity_bitmap
from chattermap.llm.selection import flag_possible_matches
from chattermap.llm.shingles import SHINGLE_WORDS, shingle_sets
from chattermap.operators.skew import repartition_if_small
from chattermap.sources.workspace import ScratchDirectory, materialize

SIMILARITY_THRESHOLD = 0.8
# One side of a tile holds about this many documents, or this many shingles for long documents.
TILE_DOCUMENTS = 64
TILE_SHINGLES = 1 << 16
# The equivalent limits for bitmap prefilter tiles, where this many shingles take at most 4 MB.
SCREEN_DOCUMENTS = 1 << 14
PREFILTER_SHINGLES = 1 << 23

_CANDIDATE_GROUP_SCHEMA = (
    "tile string, doc_id long, asks boolean, answers boolean, circle long, parts long,"
    " rival_parts long"
)


@dataclass(frozen=True)
class Sketch(ABC):
    """Base class for finding and verifying similar shingle sets. Subclasses provide bucket keys."""

    threshold: float = SIMILARITY_THRESHOLD
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @abstractmethod
    def keys(self, sets: RaggedArray) -> RaggedArray:
        """Return a bounded number of 64-bit keys per set. Similar sets share at least one key."""

    def buckets(self, shared_keys: DataFrame) -> DataFrame:
        """Select ``doc_id`` and ``bucket`` rows from the keys shared by multiple documents.

        ``shared_keys`` also has each document's ``n_shingles`` and each bucket's ``count``.
        """
        return shared_keys.select("doc_id", "bucket")

    def alike(self, query: np.ndarray, candidates: RaggedArray) -> np.ndarray:
        """Return whether each candidate's Jaccard similarity to ``query`` meets the threshold."""
        indices = np.searchsorted(query, candidates.values)
        overlap = candidates.sums(query.take(indices, mode="clip") == candidates.values)
        numerator, denominator = self.ratio
        return denominator * overlap >= numerator * (
            len(query) + candidates.sizes - overlap
        )


def group_similar_documents(documents: DataFrame, sketch: Sketch) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``group_id`` for each row.

    ``group_id`` is the smallest id in the document's connected component. Text without words is
    never linked. Rows that share an id are treated as one document; if their texts differ, the set
    with the lowest digest is used.
    """
    texts = repartition_if_small(select_texts(documents))
    with ScratchDirectory(documents.sparkSession, "links") as scratch:
        sketches = scratch.table(_compute_sketches(texts, sketch))
        nonempty_docs = sketches.where("n_shingles > 0").select(
            "doc_id", "n_shingles", "digest"
        )
        canonical_ids = nonempty_docs.groupBy("digest").agg(
            F.expr("min(doc_id) AS node")
        )
        members = scratch.table(
            salted_join(nonempty_docs, canonical_ids, "digest").drop("digest")
        )

        distinct_sketches = sketches.join(
            members.where("doc_id = node"), "doc_id", "left_semi"
        )
        buckets = scratch.table(
            sketch.buckets(_find_shared_keys(distinct_sketches, scratch))
        )
        sets = scratch.table(
            _build_candidate_shingle_sets(
                texts, buckets.select("doc_id").distinct(), sketch
            )
        )
        roots = connected_components(
            scratch.table(_links(buckets, sets, sketch, scratch)), scratch
        )

        grouped = salted_join(members, roots, "node", "left")
        empty_docs = sketches.where("n_shingles = 0").select(
            "doc_id", "n_shingles", "doc_id"
        )
        return materialize(
            grouped.selectExpr(
                "doc_id", "n_shingles", "coalesce(other, node) AS group_id"
            ).union(empty_docs)
        )


def _compute_sketches(texts: DataFrame, sketch: Sketch) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches):
            sets = shingle_sets(chunk["text"], sketch.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "digest": _hash_sets(sets),
                    "n_shingles": sets.sizes,
                    "keys": sketch.keys(sets).to_lists(np.int64),
                }
            )

    schema = "doc_id long, digest binary, n_shingles long, keys array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _hash_sets(sets: RaggedArray) -> list[bytes]:
    return [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    row_number = F.expr("row_number() OVER (PARTITION BY doc_id ORDER BY digest)")
    return (
        rows.withColumn("place", row_number).where("place = 1").drop("place", "digest")
    )


def _find_shared_keys(sketches: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return the postings of keys shared by multiple documents, with each key's ``count``."""
    deduplicated = scratch.table(_deduplicate_by_id(sketches))
    postings = deduplicated.selectExpr(
        "doc_id", "n_shingles", "explode(keys) AS bucket"
    )
    return salted_join(
        postings, postings.groupBy("bucket").count().where("count > 1"), "bucket"
    )


def _build_candidate_shingle_sets(
    texts: DataFrame, candidate_ids: DataFrame, sketch: Sketch
) -> DataFrame:
    """Build full shingle sets for the candidates. Sets of other documents are never stored."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches):
            sets = shingle_sets(chunk["text"], sketch.shingle_words)
            columns = {"digest": _hash_sets(sets), "shingles": sets.to_lists(np.int64)}
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    possible_matches = (
        flag_possible_matches(texts, candidate_ids).where("possible").drop("possible")
    )
    sets = possible_matches.mapInArrow(
        shingle_batches, "doc_id long, digest binary, shingles array<long>"
    )
    return _deduplicate_by_id(sets.join(candidate_ids, "doc_id", "left_semi"))


def _links(
    buckets: DataFrame, sets: DataFrame, sketch: Sketch, scratch: ScratchDirectory
) -> DataFrame:
    """Return links that connect every similar pair in a bucket, directly or transitively."""

    def compare_to_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_sets, anchor_sets = _as_sets(batch["shingles"]), _as_sets(
                batch["anchor_shingles"]
            )
            matched = [
                sketch.alike(doc_sets[i], anchor_sets.between(i, i + 1))[0]
                for i in range(len(doc_sets))
            ]
            bitmaps = [parity_bitmap(doc_sets[i]) for i in range(len(doc_sets))]
            yield (
                batch.drop_columns(["shingles", "anchor_shingles"])
                .append_column("matched", pa.array(matched, pa.bool_()))
                .append_column("size", doc_sets.sizes)
                .append_column("bitmap", pa.array(bitmaps, pa.binary()))
            )

    anchored = scratch.table(
        _assign_anchors(
            buckets.join(_filter_by_shingle_overlap(sets, sketch), "doc_id"), scratch
        )
    )
    with_anchors = salted_join(
        anchored, sets.toDF("anchor", "anchor_shingles"), "anchor"
    )
    pairs = with_anchors.join(sets, "doc_id")
    base_schema = pairs.drop("shingles", "anchor_shingles").schema.toDDL()
    compared = pairs.mapInArrow(
        compare_to_anchors, f"{base_schema}, matched boolean, size long, bitmap binary"
    )
    members = scratch.table(
        compared.selectExpr(
            "doc_id",
            "buckets",
            "size",
            "bitmap",
            "struct(anchor, matched, distant) AS crew",
        )
    )
    anchor_links = members.where("crew.matched").selectExpr(
        "doc_id AS node", "crew.anchor AS other"
    )
    candidates = scratch.table(_prefilter_by_bitmap(members, sketch))
    tiles = _tiles(salted_join(candidates, sets, "doc_id"), "shingles").groupBy("tile")
    return anchor_links.union(
        tiles.applyInArrow(lambda tile: _find_tile_links(tile, sketch), LINK_SCHEMA)
    )


def _filter_by_shingle_overlap(sets: DataFrame, sketch: Sketch) -> DataFrame:
    """Keep the documents that share enough shingles to possibly match another document.

    ``own_share`` is the fraction of a document's shingles that are unique to it. Two similar sets
    have at most 1 / threshold - 1 unshared shingles per shared shingle. A document whose unique
    shingles alone exceed half of that budget is flagged as ``distant``.
    """
    numerator, denominator = sketch.ratio
    unique_counts = (
        sets.selectExpr("doc_id", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(*sql_to_columns("count(*) AS holders", "min(doc_id) AS doc_id"))
        .where("holders = 1")
        .groupBy("doc_id")
        .agg(F.expr("count(*) AS own"))
    )
    return (
        sets.selectExpr("doc_id", "CAST(size(shingles) AS BIGINT) AS size")
        .join(unique_counts, "doc_id", "left")
        .fillna({"own": 0})
        .where(f"{denominator} * (size - own) >= {numerator} * size")
        .withColumn(
            "distant",
            F.expr(f"{2 * numerator} * own > {denominator - numerator} * (size - own)"),
        )
        .selectExpr("doc_id", "own / size AS own_share", "distant")
    )


def _assign_anchors(postings: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return the ``buckets`` and ``anchor`` of each document that shares a bucket with another.

    The anchor is the document with the lowest ``own_share`` across those buckets.
    """
    postings = scratch.table(postings)
    bucket_stats = postings.groupBy("bucket").agg(
        *sql_to_columns("min(struct(own_share, doc_id)) AS leader", "count(*) AS size")
    )
    shared_postings = salted_join(postings, bucket_stats.where("size > 1"), "bucket")
    return shared_postings.groupBy("doc_id", "distant").agg(
        *sql_to_columns(
            "min(leader).doc_id AS anchor", "collect_list(bucket) AS buckets"
        )
    )


def _prefilter_by_bitmap(members: DataFrame, sketch: Sketch) -> DataFrame:
    """Keep members that pass the bitmap filter, regrouped by tile, candidate group and side."""
    tiles = _tiles(_expand_group_pairs(members), "size", "bitmap").groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: _find_tile_candidate_groups(tile, sketch), _CANDIDATE_GROUP_SCHEMA
    ).selectExpr(
        "doc_id",
        "struct(tile, circle, asks AS side) AS crew",
        "struct(tile, circle, answers AS side) AS rival",
        "parts",
        "rival_parts",
    )


def _expand_group_pairs(members: DataFrame) -> DataFrame:
    """Replicate each member for every group (``rival``) that its own group is compared with.

    ``parts`` and ``rival_parts`` are the partition counts of the two groups.
    """
    weight = f"greatest(size / {PREFILTER_SHINGLES}, 1 / {SCREEN_DOCUMENTS})"
    partition_counts = members.groupBy("crew").agg(
        F.expr(f"least(count(*), ceil(sum({weight}))) AS parts")
    )
    bucket_groups = members.selectExpr("explode(buckets) AS bucket", "crew").distinct()
    group_pairs = (
        bucket_groups.join(bucket_groups.toDF("bucket", "rival"), "bucket")
        .where("NOT (crew.anchor = rival.anchor AND crew.matched AND rival.matched)")
        .where("NOT (crew.distant AND rival.distant)")
        .select("crew", "rival")
        .distinct()
        .join(partition_counts.toDF("rival", "rival_parts"), "rival")
        .join(partition_counts, "crew")
    )
    return salted_join(members.drop("buckets"), group_pairs, "crew")


def _tiles(rows: DataFrame, *carried: str) -> DataFrame:
    """Replicate each row for every ``tile`` that pairs its partition with one of the other group's.

    ``asks`` and ``answers`` flag the left and right sides of the tile.
    """
    return (
        rows.withColumn("rival_part", F.expr("explode(sequence(0L, rival_parts - 1))"))
        .selectExpr(
            "doc_id",
            *carried,
            "struct(crew, pmod(xxhash64(doc_id, crew), parts) AS part) AS home",
            "struct(rival AS crew, rival_part AS part) AS away",
        )
        .selectExpr(
            "md5(to_json(array_sort(array(home, away)))) AS tile",
            "doc_id",
            *carried,
            "home <= away AS asks",
            "home >= away AS answers",
        )
    )


def _find_tile_candidate_groups(tile: pa.Table, sketch: Sketch) -> pa.Table:
    """Return a tile's possible matches, with their candidate groups and partition counts."""
    sizes, is_left, is_right = (
        tile[name].to_numpy() for name in ("size", "asks", "answers")
    )
    bitmaps = RaggedArray.from_binary(tile["bitmap"], np.uint64)
    group_ids = find_candidate_groups(bitmaps, sizes, is_left, is_right, sketch.ratio)
    weights = np.clip(sizes / TILE_SHINGLES, 1 / TILE_DOCUMENTS, 1)
    left_partitions, right_partitions = (
        np.ceil(np.bincount(group_ids, weights * side)).astype(np.int64)[group_ids]
        for side in (is_left, is_right)
    )
    return (
        tile.select(["tile", "doc_id", "asks", "answers"])
        .append_column("circle", pa.array(group_ids))
        .append_column(
            "parts", pa.array(np.where(is_left, left_partitions, right_partitions))
        )
        .append_column(
            "rival_parts",
            pa.array(np.where(is_left, right_partitions, left_partitions)),
        )
        .filter(np.bincount(group_ids)[group_ids] > 1)
    )


def _find_tile_links(tile: pa.Table, sketch: Sketch) -> pa.Table:
    """Link similar documents across a tile's two sides, skipping pairs already connected."""
    sets = _as_sets(tile["shingles"].combine_chunks())
    doc_ids = tile["doc_id"].to_numpy()
    is_right = tile["answers"].to_numpy().copy()
    group_ids = doc_ids.copy()
    for row in np.flatnonzero(tile["asks"].to_numpy()):
        is_right[row] = False
        candidates = np.flatnonzero(is_right & (group_ids != group_ids[row]))
        linked_groups = group_ids[
            [row, *candidates[sketch.alike(sets[row], sets.take(candidates))]]
        ]
        group_ids[np.isin(group_ids, linked_groups)] = linked_groups.min()
    return pa.table({"node": doc_ids, "other": group_ids}).filter(doc_ids != group_ids)


def _as_sets(lists: pa.Array) -> RaggedArray:
    values = lists.flatten().to_numpy().view(np.uint64)
    return RaggedArray.from_sizes(values, lists.value_lengths().to_numpy())
