"""Approximate k-nearest-neighbour graph construction with NN-descent (Dong et al., 2011).

A neighbour's neighbour is likely to be a neighbour. Each vector keeps a list of the nearest found
so far, initialised from the leaves of a few random trees. In each iteration, a query node
(``guest``) samples pivot nodes (``host``) from its list and is compared with each pivot's
neighbourhood (``company``), updating the lists on both sides. Each query therefore costs about the
same number of distance computations per iteration, regardless of its in-degree.

Recall is estimated from a few random probe vectors, which are compared with all vectors once.
Iteration continues until the probes reach the target recall. If the lists converge below it, the
list length and the number of sampled pivots are increased.

The ``node`` ids follow the order of the first tree. Consecutive nodes share many neighbours, so a
vector is shuffled once per block of pivots rather than once per query-pivot pair. Skewed blocks
are salted.

In a large table, a leaf contains few of a vector's neighbours and a block's nodes share few, so
convergence would take many iterations that each shuffle every vector dozens of times. Large tables
are instead initialised by searching the nearest cells, tuned to the target recall. NN-descent then
runs only if that search falls short.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.links import CandidateGroup, Links, find_neighbors_in_groups
from chattermap.functions.split_tree import SplitTree
from chattermap.functions.vectors import (
    CHUNK_CELLS,
    DistanceCalculator,
    to_lists,
    to_matrix,
)
from chattermap.operators.cell_search import NEIGHBOR_LIST_COLUMNS, CellSearch
from chattermap.operators.skew import KeyLoad, rank_in_group, get_top_per_group
from chattermap.operators.vector_set import SEED, VectorSet
from chattermap.sources.workspace import ScratchDirectory, materialize, run_concurrently

logger = logging.getLogger(__name__)

TARGET_RECALL = 0.97
NUM_RECALL_PROBES = 500
NUM_TREES = 3
# Sample size for fitting the trees, which only determine the initial lists and the node order.
TREE_SAMPLE_SIZE = 4096
LEAF_ROWS = 256
# Maximum number of vectors for which the lists are initialised from tree leaves.
MAX_LEAF_START = 32_768
# Minimum neighbour list length. Shorter lists produce too few new candidates.
MIN_WIDTH = 60
# Approximate initial and maximum number of pivots sampled per node in each iteration.
DRAWS, MAX_DRAWS = 30, 240
# Approximate number of pairs that a task compares at a time.
BLOCK_PAIRS = 1 << 22
# Lists have converged once an iteration replaces less than this fraction of their entries.
SETTLED = 0.05
MAX_ROUNDS = 40
# Maximum number of queries compared with a pivot's neighbourhood in one batch.
_MAX_LOCAL_JOIN_QUERIES = 1024


@dataclass(frozen=True)
class NeighbourGraph:
    """Each vector's ``node`` id and its neighbours (``found``), sorted by ascending ``distances``.

    ``recalls`` holds the estimated recall after initialisation and after each iteration.
    """

    nodes: DataFrame
    recalls: tuple[float, ...]


def build_neighbour_graph(
    points: VectorSet,
    count: int,
    target_recall: float = TARGET_RECALL,
    seed: int = SEED,
) -> NeighbourGraph:
    """Find ``count`` approximate nearest neighbours per vector, or all others if there are fewer.

    Requires at least two distinct vectors. Recall is approximately ``target_recall`` or higher.
    Distances are exact, and the result depends only on the ids, vectors and seed. If the target is
    not met within ``MAX_ROUNDS`` iterations, a warning reports the recall achieved.
    """
    spark, count = points.frame.sparkSession, min(count, points.size - 1)
    sample = (
        points.sample(TREE_SAMPLE_SIZE, seed).select("user_id", "embedding").toArrow()
    )
    descent = _Descent(points.size, max(count, MIN_WIDTH), DRAWS, seed)
    vectors = to_matrix(sample["embedding"])
    build_probes = partial(_RecallProbes, points, sample[:NUM_RECALL_PROBES], count)
    with ScratchDirectory(spark, "neighbours") as scratch:
        if points.size <= MAX_LEAF_START:
            jobs = [lambda: materialize(descent.start(points, vectors)), build_probes]
            lists_df, probes = run_concurrently(spark, jobs)
        else:
            probes = build_probes()
            search = CellSearch.fit(
                points, probes.vectors, probes.radii, count, target_recall, seed
            )
            lists_df = descent.start_in_cells(points, vectors, search, scratch)
            lists_df = scratch.table(lists_df, release_shuffles=False)
        recalls = [probes.recall(lists_df)]
        while recalls[-1] < target_recall and len(recalls) <= MAX_ROUNDS:
            descent = descent.widened() if probes.replaced < SETTLED else descent
            lists_df = scratch.table(
                descent.improve(lists_df, len(recalls)), release_shuffles=False
            )
            recalls.append(probes.recall(lists_df))
        truncated_columns = {
            name: F.slice(name, 1, count) for name in ("found", "distances")
        }
        nodes = materialize(lists_df.withColumns(truncated_columns))
    level = logging.INFO if recalls[-1] >= target_recall else logging.WARNING
    logger.log(
        level,
        "Recall of the neighbours by round: %s of %s",
        np.round(recalls, 3),
        target_recall,
    )
    return NeighbourGraph(nodes, tuple(recalls))


@dataclass(frozen=True)
class _Descent:
    """NN-descent over ``size`` nodes, each with ``width`` neighbours and about ``draws`` pivots."""

    size: int
    width: int
    draws: int
    seed: int

    def widened(self) -> "_Descent":
        """Return a copy with longer lists and more pivots, unless already at the per-task limit."""
        if self.draws >= MAX_DRAWS:
            return self
        return replace(self, width=self.width * 3 // 2, draws=self.draws * 3 // 2)

    def start(self, points: VectorSet, sample: np.ndarray) -> DataFrame:
        """Initialise the lists by comparing all pairs within equal-sized leaves of each tree."""
        width = self.width
        num_leaves = max(self.size // max(LEAF_ROWS, 2 * width), 1)

        def search_leaf(leaf: pa.Table) -> pa.Table:
            leaf = leaf.drop_columns(["tree", "leaf"]).sort_by("node")
            indices = np.arange(len(leaf))
            lists = _search_neighbourhoods(
                [(indices, indices)], leaf, np.full(len(leaf), np.inf), width
            )
            return pa.table({**dict(zip(leaf.column_names, leaf.columns)), **lists})

        nodes = points.frame.join(
            _compute_tree_positions(points, sample, self.seed, NUM_TREES), "user_id"
        )
        nodes = nodes.selectExpr("places[0] AS node", "user_id", "embedding", "places")
        assignments = nodes.selectExpr(
            "node",
            "user_id",
            "embedding",
            f"posexplode(transform(places, at -> at * {num_leaves} DIV {self.size})) AS (tree, leaf)",
        ).withColumn("user_id", F.expr("IF(tree = 0, user_id, NULL)"))
        schema = f"{assignments.drop('tree', 'leaf').schema.toDDL()}, {NEIGHBOR_LIST_COLUMNS}"
        candidates = assignments.groupBy("tree", "leaf").applyInArrow(
            search_leaf, schema
        )
        first_tree_embedding = F.expr("IF(user_id IS NULL, NULL, embedding)")
        return self._merged(candidates.withColumn("embedding", first_tree_embedding))

    def start_in_cells(
        self,
        points: VectorSet,
        sample: np.ndarray,
        search: CellSearch,
        scratch: ScratchDirectory,
    ) -> DataFrame:
        """Initialise the lists with a cell search. Node ids still come from the first tree."""
        nodes = points.frame.join(
            _compute_tree_positions(points, sample, self.seed, 1), "user_id"
        )
        nodes = nodes.selectExpr("places[0] AS node", "user_id", "embedding")
        return self._merged(search.offers(nodes, scratch))

    def improve(self, lists_df: DataFrame, number: int) -> DataFrame:
        """Run NN-descent iteration ``number`` and return the updated neighbour lists."""
        width = self.width

        def search_block(neighbourhoods: pa.Table, members: pa.Table) -> pa.Table:
            members = members.sort_by("node")
            groups = _iter_neighbourhoods(neighbourhoods, np.asarray(members["node"]))
            candidates = _search_neighbourhoods(
                groups, members, np.asarray(members["radius"]), width
            )
            has_candidates = np.asarray(candidates["found"].value_lengths()) > 0
            return pa.table({"node": members["node"], **candidates}).filter(
                has_candidates
            )

        neighbourhoods, group_keys = self._seats(lists_df, number)
        radius_expr = (
            f"coalesce(get(distances, {width - 1}), double('Infinity')) AS radius"
        )
        member_expr = "explode(coalesce(company, array(guest))) AS node"
        # Both sides share lineage, so alias the keys to avoid ambiguous columns in the cogroup.
        members = (
            neighbourhoods.selectExpr(
                *(f"{name} AS {name}" for name in group_keys), member_expr
            )
            .distinct()
            .join(
                lists_df.selectExpr("node", "embedding", radius_expr).hint("merge"),
                "node",
            )
        )
        cogrouped = neighbourhoods.groupBy(*group_keys).cogroup(
            members.groupBy(*group_keys)
        )
        candidates = cogrouped.applyInArrow(
            search_block, f"node bigint, {NEIGHBOR_LIST_COLUMNS}"
        )
        return self._merged(lists_df.unionByName(candidates, allowMissingColumns=True))

    def _seats(self, lists_df: DataFrame, number: int) -> tuple[DataFrame, list[str]]:
        """Return each pivot's neighbourhood and sampled query rows, plus their grouping keys."""
        block_rows = self._block_rows(lists_df)
        block = F.expr(f"host DIV {block_rows}")
        pivots = lists_df.selectExpr(
            "node AS host", "array_prepend(found, node) AS company"
        )
        sample_bucket = (
            f"pmod(xxhash64(guest, host, {number}, {self.seed}), {self.width})"
        )
        queries = lists_df.selectExpr("node AS guest", "explode(found) AS host")
        queries = queries.where(f"{sample_bucket} < {self.draws}").withColumn(
            "block", block
        )
        key_load = KeyLoad.measure(
            queries, "block", min_rows=3 * block_rows * self.draws
        )
        pivots = key_load.replicate(pivots.withColumn("block", block))
        return (
            pivots.unionByName(key_load.salt(queries), allowMissingColumns=True),
            key_load.join_keys,
        )

    def _merged(self, candidates: DataFrame) -> DataFrame:
        """Merge each node's nearest candidates into its single row with a non-null ``user_id``."""
        width = self.width
        node_columns = ["node", "user_id", "embedding"]

        def merge_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            node_rows, links = [], []
            for batch in batches:
                node_rows.append(
                    batch.select(node_columns).filter(batch["user_id"].is_valid())
                )
                links.append(Links.from_lists(batch))
                if sum(len(part.nodes) for part in links[1:]) > CHUNK_CELLS:
                    links = [Links.nearest(links, width)]
            node_rows = pa.concat_batches(node_rows).sort_by("node")
            lists = Links.nearest(links, width).to_lists(np.asarray(node_rows["node"]))
            yield pa.record_batch(
                {**dict(zip(node_columns, node_rows.columns)), **lists}
            )

        blocks = candidates.withColumn(
            "block", F.expr(f"node DIV {self._block_rows(candidates)}")
        )
        return blocks.groupBy("block").applyInArrow(merge_block, candidates.schema)

    def _block_rows(self, df: DataFrame) -> int:
        cores = df.sparkSession.sparkContext.defaultParallelism
        return min(
            BLOCK_PAIRS // (self.draws * self.width), math.ceil(self.size / (2 * cores))
        )


class _RecallProbes:
    """Sampled vectors and their exact k-th neighbour distances, used to estimate recall.

    ``replaced`` is the fraction of their list entries that were new at the latest measurement.
    """

    def __init__(self, points: VectorSet, probes: pa.Table, count: int):
        ids = np.asarray(probes["user_id"])
        vectors = to_matrix(probes["embedding"])

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            calculator = DistanceCalculator(vectors)
            top_k = np.empty((len(ids), 0))
            for batch in batches:
                for _, sq_dists in calculator.squared_in_chunks(
                    to_matrix(batch["embedding"])
                ):
                    top_k = np.hstack([top_k, sq_dists.T])
                    top_k = np.partition(top_k, min(count, top_k.shape[1] - 1))[
                        :, : count + 1
                    ]
            yield pa.record_batch(
                {"probe": ids.repeat(top_k.shape[1]), "square": top_k.ravel()}
            )

        nearest = points.frame.mapInArrow(
            search_partition, "probe bigint, square double"
        )
        # Take one extra result, since each probe is in the dataset and matches itself first.
        kth_nearest = get_top_per_group(nearest, "probe", ["square"], count + 1).where(
            f"rank > {count}"
        )
        self._radii = dict(
            kth_nearest.selectExpr("probe", "sqrt(square) * (1 + 1e-6)").collect()
        )
        # Distances computed from dot products cannot resolve differences below this tolerance.
        self._blur = 1e-6 * np.linalg.norm(vectors - vectors[0], axis=1).mean()
        self.vectors, self.radii = (
            vectors,
            np.array([self._radii[n] for n in ids]) + self._blur,
        )
        self._count = count
        self._links = set()
        self.replaced = 1.0

    def recall(self, lists_df: DataFrame) -> float:
        """Return the fraction of the probes' true neighbours found, and update ``replaced``."""
        rows = lists_df.where(f"user_id IN ({', '.join(map(str, self._radii))})")
        rows = rows.select("user_id", "found", "distances").collect()
        hits = sum(
            min(
                np.searchsorted(distances, self._radii[probe] + self._blur, "right"),
                self._count,
            )
            for probe, _, distances in rows
        )
        previous_links, self._links = self._links, {
            (row[0], node) for row in rows for node in row[1]
        }
        self.replaced = len(self._links - previous_links) / len(self._links)
        return hits / (self._count * len(rows))


def _compute_tree_positions(
    points: VectorSet, sample: np.ndarray, seed: int, count: int
) -> DataFrame:
    """Return each vector's 0-based positions (``places``) in ``count`` trees, sorting only ids."""
    trees = [
        SplitTree(sample, np.random.default_rng([seed, tree])) for tree in range(count)
    ]

    @F.arrow_udf("array<bigint>")
    def compute_tree_keys(embeddings: pa.Array) -> pa.Array:
        vectors = to_matrix(embeddings)
        return to_lists(np.column_stack([tree.keys(vectors) for tree in trees]))

    keys = materialize(
        points.frame.select("user_id", compute_tree_keys("embedding").alias("keys"))
    )
    keys = keys.selectExpr("user_id", "posexplode(keys) AS (tree, key)")
    positions_sql = ", ".join(
        f"max(IF(tree = {tree}, rank - 1, NULL))" for tree in range(count)
    )
    ranked = rank_in_group(keys, "tree", ["key", "user_id"])
    return (
        ranked.groupBy("user_id")
        .agg(F.expr(f"array({positions_sql}) AS places"))
        .hint("merge")
    )


def _iter_neighbourhoods(
    neighbourhoods: pa.Table, nodes: np.ndarray
) -> Iterator[CandidateGroup]:
    """Yield each pivot's query batches and candidates as indices into the sorted ``nodes``."""
    pivots = neighbourhoods.select(["host", "company"]).drop_null()
    queries = neighbourhoods.select(["host", "guest"]).drop_null().sort_by("host")
    query_idx = np.searchsorted(nodes, queries["guest"])
    starts, stops = (
        np.searchsorted(queries["host"], pivots["host"], s) for s in ("left", "right")
    )
    for candidates, start, stop in zip(pivots["company"].to_numpy(), starts, stops):
        for offset in range(start, stop, _MAX_LOCAL_JOIN_QUERIES):
            yield query_idx[offset:stop][:_MAX_LOCAL_JOIN_QUERIES], np.searchsorted(
                nodes, candidates
            )


def _search_neighbourhoods(
    groups: Iterable[CandidateGroup], members: pa.Table, radii: np.ndarray, count: int
) -> dict[str, pa.Array]:
    """Search the candidate groups and return each member's neighbour list, in node order."""
    nodes = np.asarray(members["node"])
    links = find_neighbors_in_groups(
        groups, to_matrix(members["embedding"]), radii, count
    )
    return Links(nodes[links.nodes], nodes[links.found], links.distances).to_lists(
        nodes
    )
