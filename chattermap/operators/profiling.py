"""Exact summary statistics and data quality checks for the input datasets."""

from pyspark.sql import DataFrame

from chattermap.functions.columns import aggregate_columns
from chattermap.functions.scores import IS_SCORED
from chattermap.sources.inputs import REACTION_FIELDS, normalise_reactions

# Row-level checks, each mapped to the SQL condition that identifies a failing row.
_COMMON_CHECKS = {"null_fid": "fid IS NULL", "missing_time": "datetime IS NULL"}
_ROW_CHECKS = {
    "posts": {**_COMMON_CHECKS, "no_text": "NOT has_text"},
    "reactions": {**_COMMON_CHECKS, "other_type": f"NOT {IS_SCORED}"},
}
# Checks on per-key aggregates, each mapped to a SQL expression for the number of failing rows.
_KEY_CHECKS = {
    "posts": {
        "missing_key": "IF(post_key != '', 0, posts)",
        "repeated_key": "IF(post_key != '', posts - 1, 0)",
        "unknown_parent": "IF(post_key != '' AND posts IS NULL, replies, 0)",
    },
    "reactions": {
        "missing_key": "IF(post_key != '', 0, reactions)",
        "repeated_row": "reactions - distinct_reactions",
        "unknown_target": "IF(post_key != '' AND posts IS NULL, reactions, 0)",
    },
}


def profile_dataset(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Return one row with exact post, reaction and author counts and the posts' time range."""
    return posts.selectExpr(
        "count(*) AS post_count",
        "count(DISTINCT fid) AS author_count",
        "min(datetime) AS first_post_time",
        "max(datetime) AS last_post_time",
    ).select(
        "post_count",
        reactions.selectExpr("count(*)").scalar().alias("reaction_count"),
        "author_count",
        "first_post_time",
        "last_post_time",
    )


def build_input_quality_report(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Count the rows in each input that fail each data quality check.

    Posts, replies and reactions are counted by key in one aggregation, which detects duplicate and
    orphaned keys without a join.
    """
    distinct_reactions = reactions.groupBy(
        *(field.name for field in REACTION_FIELDS)
    ).count()
    post_counts = posts.selectExpr(
        "post_key", "1L AS posts", *_build_row_check_exprs("posts", weight="1L")
    )
    reply_counts = posts.where("is_reply").selectExpr(
        "parent_key AS post_key", "1L AS replies"
    )
    reaction_counts = normalise_reactions(distinct_reactions).selectExpr(
        "post_key",
        "count AS reactions",
        "1L AS distinct_reactions",
        *_build_row_check_exprs("reactions", weight="count"),
    )
    counts = post_counts.unionByName(reply_counts, allowMissingColumns=True)
    counts = counts.unionByName(reaction_counts, allowMissingColumns=True)
    counts_by_key = counts.groupBy("post_key").agg(
        *aggregate_columns("sum", *counts.columns[1:])
    )

    stack_rows = []
    for source, key_checks in _KEY_CHECKS.items():
        row_checks = {check: f"{source}_{check}" for check in _ROW_CHECKS[source]}
        stack_rows += [
            f"'{source}', '{check}', coalesce(sum({count_expr}), 0), coalesce(sum({source}), 0)"
            for check, count_expr in (row_checks | key_checks).items()
        ]
    return counts_by_key.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (source, problem, bad_rows, total_rows)"
    )


def _build_row_check_exprs(source: str, weight: str) -> list[str]:
    return [
        f"IF({condition}, {weight}, 0L) AS {source}_{check}"
        for check, condition in _ROW_CHECKS[source].items()
    ]
