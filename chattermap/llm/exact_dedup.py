"""Find exact duplicates by progressive refinement, using only built-in expressions.

Candidates are narrowed by length, then by prefix hash, and finally grouped by SHA-256. Only the
small set of remaining candidates is hashed in full, and no text is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import sql_to_columns
from chattermap.llm.corpus import select_texts
from chattermap.llm.joins import salted_join
from chattermap.llm.selection import flag_possible_matches, without
from chattermap.sources.workspace import materialize

PREFIX_CHARS = 256
# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def find_exact_duplicates(
    documents: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Group duplicates, returning ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` per row.

    Texts are compared after ``normalise_whitespace``, and the smallest id in each group is kept.
    Null and empty texts form one group. Identical rows each count towards ``group_size`` and get
    the same result. The prefix is only a prefilter; equality is always based on the full text.
    """
    texts = select_texts(documents)
    fingerprints = materialize(
        texts.select("doc_id", normalise_whitespace("text").alias("text")).selectExpr(
            "doc_id",
            "octet_length(text) AS length",
            f"xxhash64(octet_length(text), left(text, {prefix_chars})) AS prefix",
        )
    )
    candidates = _filter_duplicate_keys(
        _filter_duplicate_keys(fingerprints, "length"), "prefix"
    )
    digest = F.when(
        F.col("possible"), F.unhex(F.sha2(normalise_whitespace("text"), 256))
    )
    digests = materialize(
        flag_possible_matches(texts, candidates).select(
            "doc_id", digest.alias("digest")
        )
    )

    hashed = digests.where("digest IS NOT NULL")
    groups = hashed.groupBy("digest").agg(
        *sql_to_columns("min(doc_id) AS keep_id", "count(*) AS group_size")
    )
    singletons = digests.where("digest IS NULL").selectExpr("doc_id", "doc_id", "1L")
    return (
        salted_join(hashed, groups, "digest")
        .select("doc_id", "keep_id", "group_size")
        .union(singletons)
        .withColumn("kept", F.expr("doc_id = keep_id"))
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one full row per ``find_exact_duplicates`` group, also deduplicating identical rows."""
    duplicates = find_exact_duplicates(documents).where("group_size > 1")
    keep_flags = materialize(
        duplicates.groupBy("doc_id").agg(F.expr("bool_or(kept) AS kept"))
    )
    return without(
        documents, keep_flags.where("NOT kept"), repeated=keep_flags.where("kept")
    )


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, dropping the key column."""
    duplicate_keys = df.groupBy(key).count().where("count > 1").select(key)
    return materialize(salted_join(df, duplicate_keys, key, "left_semi").drop(key))
