"""Jobs that read, profile and validate the raw posts and reactions."""

from pyspark.sql import DataFrame, SparkSession

from chattermap.operators import profiling, sketches
from chattermap.sources.inputs import Dataset


def scan_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all post rows with their post key, parent key, timestamp, and reply and text flags."""
    return Dataset(spark, data_dir).posts.select(
        "fid",
        "hash",
        "text",
        "post_key",
        "is_reply",
        "parent_key",
        "has_text",
        "datetime",
    )


def scan_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all reaction rows with their timestamp and the target post's hash and key."""
    reactions = Dataset(spark, data_dir).reactions
    return reactions.select(
        "fid", "reaction_type", "target_hash", "post_key", "datetime"
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both inputs and report row counts, author count and time range."""
    data = Dataset(spark, data_dir)
    return profiling.profile_dataset(data.posts, data.reactions)


def dataset_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors and posts per month and overall, in one cheap scan."""
    return sketches.build_monthly_profile(Dataset(spark, data_dir).posts)


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, duplicates and orphaned references in both inputs before a run."""
    data = Dataset(spark, data_dir)
    return profiling.build_input_quality_report(data.posts, data.reactions)


_DATETIME_SQL = """
CASE WHEN timestamp_s BETWEEN -63745056000 AND 251792841599
     THEN TIMESTAMP '2021-01-01' + to_microseconds(timestamp_s * 1000000) END"""

NORMALISED_POSTS_SQL = f"""
SELECT *, lower(trim(hash)) AS post_key,
       coalesce(parent_cast_id <> '', false) AS is_reply,
       CASE WHEN parent_cast_id <> ''
            THEN lower(trim(regexp_replace(parent_cast_id, '^[^:]*:', ''))) END AS parent_key,
       coalesce(text <> '', false) AS has_text,
       {_DATETIME_SQL} AS datetime
FROM posts"""

SCAN_POSTS_SQL = f"""
SELECT fid, hash, text, post_key, is_reply, parent_key, has_text, datetime
FROM ({NORMALISED_POSTS_SQL})"""

NORMALISED_REACTIONS_SQL = f"""
SELECT *, regexp_replace(target_cast_id, '^[^:]*:', '') AS target_hash,
       lower(trim(target_hash)) AS post_key,
       {_DATETIME_SQL} AS datetime
FROM reactions"""

SCAN_REACTIONS_SQL = f"""
SELECT fid, reaction_type, target_hash, post_key, datetime FROM ({NORMALISED_REACTIONS_SQL})"""

DATASET_PROFILE_SQL = f"""
SELECT count(*) AS post_count, (SELECT count(*) FROM reactions) AS reaction_count,
       count(DISTINCT fid) AS author_count,
       min(datetime) AS first_post_time, max(datetime) AS last_post_time
FROM ({SCAN_POSTS_SQL})"""

INPUT_QUALITY_REPORT_SQL = f"""
WITH p AS ({NORMALISED_POSTS_SQL}),
r AS ({NORMALISED_REACTIONS_SQL}),
known AS (SELECT post_key FROM p WHERE post_key <> ''),
problems(source, problem, bad_rows) AS (
    SELECT 'posts', 'null_fid', count(*) FROM p WHERE fid IS NULL
    UNION ALL SELECT 'posts', 'missing_key', count(*) FROM p WHERE coalesce(post_key, '') = ''
    UNION ALL SELECT 'posts', 'missing_time', count(*) FROM p WHERE datetime IS NULL
    UNION ALL SELECT 'posts', 'no_text', count(*) FROM p WHERE NOT has_text
    UNION ALL SELECT 'posts', 'repeated_key', count(*) - count(DISTINCT post_key) FROM known
    UNION ALL SELECT 'posts', 'unknown_parent', count(*) FROM p
              WHERE parent_key <> '' AND parent_key NOT IN (FROM known)
    UNION ALL SELECT 'reactions', 'null_fid', count(*) FROM r WHERE fid IS NULL
    UNION ALL SELECT 'reactions', 'missing_key', count(*) FROM r WHERE coalesce(post_key, '') = ''
    UNION ALL SELECT 'reactions', 'missing_time', count(*) FROM r WHERE datetime IS NULL
    UNION ALL SELECT 'reactions', 'other_type', count(*) FROM r
              WHERE coalesce(reaction_type, '') NOT IN ('Like', 'Recast')
    UNION ALL SELECT 'reactions', 'repeated_row',
                     count(*) - count(DISTINCT (target_cast_id, reaction_type, timestamp_s, fid))
              FROM r
    UNION ALL SELECT 'reactions', 'unknown_target', count(*) FROM r
              WHERE post_key <> '' AND post_key NOT IN (FROM known)
)
SELECT *, IF(source = 'posts', (SELECT count(*) FROM p), (SELECT count(*) FROM r)) AS total_rows
FROM problems"""
