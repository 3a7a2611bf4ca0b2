"""FP-growth (Han, Pei and Yin, 2000) on DataFrames, with weights and a depth limit.

An FP-tree is stored as a table of distinct paths and their counts. An itemset's *conditional
pattern base* holds its prefix paths, and counting the tokens in that base extends the itemset by
one token. Each iteration extends all itemsets of one size, then derives their conditional bases.

MLlib's FPGrowth enumerates all 2^n subsets of a frequent basket and sends all paths for a token to
one task. Here identical paths are aggregated before any shuffle, and bases are partitioned by path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import aggregate_columns, sql_to_columns
from chattermap.operators.skew import join_small
from chattermap.sources.workspace import ScratchDirectory, materialize

_WEIGHTS = ("total", "support")


def mine_minimal_itemsets(
    baskets: DataFrame, min_support: int, max_depth: int, condition: Column
) -> DataFrame:
    """Return the itemsets that satisfy ``condition`` and have no proper subset that does.

    Each basket has distinct ``tokens``, the ``total`` number of rows it represents, and how many of
    those count as ``support``. Both are summed over the baskets containing an itemset, and
    ``condition`` is evaluated on the sums. Only itemsets with at most ``max_depth`` tokens and at
    least ``min_support`` support are considered. The output columns are ``needs`` (the itemset,
    rarest token first), ``total`` and ``support``.
    """
    if max_depth < 1:
        raise ValueError("A set has at least one token")
    with ScratchDirectory(baskets.sparkSession, "patterns") as scratch:
        empty_itemset_expr = "CAST(array() AS ARRAY<STRING>) AS needs"
        bases = scratch.table(
            _with_branch_id(
                baskets.selectExpr(empty_itemset_expr, "tokens AS path", *_WEIGHTS)
            )
        )
        all_itemsets = level_itemsets = scratch.table(
            _frequent_extensions(bases, min_support)
        )
        for _ in range(1, max_depth):
            frontier = level_itemsets.where(~condition)
            bases = scratch.table(_with_branch_id(_conditional_bases(bases, frontier)))
            level_itemsets = scratch.table(
                _prune_redundant_itemsets(
                    _frequent_extensions(bases, min_support), frontier
                )
            )
            all_itemsets = all_itemsets.unionByName(level_itemsets)
        return materialize(all_itemsets.where(condition))


def _with_branch_id(bases: DataFrame) -> DataFrame:
    return bases.withColumn("branch", F.monotonically_increasing_id())


def _explode_paths(bases: DataFrame) -> DataFrame:
    """Explode each path into one row per ``token``, with the extended itemset in ``grown``."""
    nodes = bases.withColumn("token", F.explode("path")).drop("path")
    return nodes.withColumn("grown", F.expr("concat(needs, array(token))"))


def _frequent_extensions(bases: DataFrame, min_support: int) -> DataFrame:
    """Return each itemset's one-token extensions that are frequent in its conditional base."""
    extensions = _explode_paths(bases).groupBy(F.col("grown").alias("needs"))
    return extensions.agg(*aggregate_columns("sum", *_WEIGHTS)).where(
        F.col("support") >= min_support
    )


def _conditional_bases(bases: DataFrame, frontier: DataFrame) -> DataFrame:
    """Prune each base to its extensions in ``frontier`` and build their conditional bases.

    Paths run from the rarest token to the root, so common tokens get short paths that merge well.
    """
    counts = frontier.selectExpr("needs AS grown", "total AS count")
    return (
        join_small(_explode_paths(bases), counts, "grown")
        .groupBy("branch", "needs", *_WEIGHTS)
        .agg(F.expr("sort_array(collect_list(struct(count, token))).token AS path"))
        .selectExpr("needs", "path", *_WEIGHTS, "posexplode(path) AS (place, token)")
        .where("place + 1 < size(path)")
        .groupBy(
            F.expr("concat(needs, array(token)) AS needs"),
            F.expr("slice(path, place + 2, size(path)) AS path"),
        )
        .agg(*aggregate_columns("sum", *_WEIGHTS))
    )


def _prune_redundant_itemsets(itemsets: DataFrame, frontier: DataFrame) -> DataFrame:
    """Keep k-itemsets whose (k - 1)-subsets are all in ``frontier`` and strictly more frequent.

    Otherwise one token is redundant: any qualifying superset would also qualify without it. This
    avoids a combinatorial explosion over the tokens of a long template.
    """
    subsets = itemsets.withColumn(
        "part",
        F.expr(
            "explode(transform(needs, token -> sort_array(array_remove(needs, token))))"
        ),
    )
    counts = frontier.selectExpr("sort_array(needs) AS part", "total AS count")
    return (
        join_small(subsets, counts, "part")
        .groupBy("needs", *_WEIGHTS)
        .agg(*sql_to_columns("count(*) AS parts", "min(count) AS narrowest"))
        .where("parts = size(needs) AND total < narrowest")
        .select("needs", *_WEIGHTS)
    )
