"""Engagement scoring for likes, reposts and replies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reaction types that count towards a score (exact, case-sensitive match).
LIKE = "Like"
RECAST = "Recast"
IS_LIKE = f"reaction_type <=> '{LIKE}'"
IS_RECAST = f"reaction_type <=> '{RECAST}'"
IS_SCORED = f"({IS_LIKE} OR {IS_RECAST})"

# Points for a repost and for a reply; a like is one point.
RECAST_POINTS = 3
REPLY_POINTS = 5

# Round scores to this many decimals so that floating-point error doesn't affect rankings.
RANK_DECIMALS = 6


def engagement_score(
    likes: str = "likes_count",
    recasts: str = "recasts_count",
    replies: str = "reply_count",
) -> Column:
    """Return the weighted sum of the three counts, each a column name or SQL expression."""
    return F.expr(f"{likes} + {RECAST_POINTS} * {recasts} + {REPLY_POINTS} * {replies}")


def reaction_score() -> Column:
    """Return the engagement score from ``likes_count`` and ``recasts_count`` only."""
    return engagement_score(replies="0")


def round_score(score: str) -> Column:
    """Round a floating-point score to the precision used for ranking."""
    return F.round(score, RANK_DECIMALS)
