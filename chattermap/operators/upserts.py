"""Incrementally updated tables. Applying a batch is idempotent."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import aggregate_columns
from chattermap.operators.cleaning import dedup_posts, filter_usable_posts
from chattermap.operators.embeddings import merge_embeddings
from chattermap.operators.encoders import Encoder
from chattermap.operators.engagement import ENGAGEMENT_COUNT_COLUMNS, engagement_counts
from chattermap.operators.labelling import get_latest_themes, theme_summary
from chattermap.operators.skew import join_small
from chattermap.sources.tables import Batch, Output
from chattermap.sources.workspace import materialize

logger = logging.getLogger(__name__)


def derive_period_name(posts: DataFrame) -> str:
    """Derive a name from the row count and checksum, independent of path, files and row order."""
    row_hash = "CAST(xxhash64(fid, hash, text, timestamp_s) AS DECIMAL(38, 0))"
    row_count, checksum = posts.selectExpr("count(*)", f"sum({row_hash})").first()
    return f"{row_count} posts, checksum {int(checksum or 0) % 2**64:016x}"


class PostCountStore:
    """Reaction and reply counts per post, with the first and last batch that referenced it."""

    def __init__(self, output: Output):
        self.table = output.merging_table("post_counts", self._merge)

    def add(self, batch_id: int, posts: DataFrame, reactions: DataFrame) -> bool:
        """Merge a batch's counts, in any batch order. Return False if it was already applied."""
        counts = engagement_counts(posts, reactions)
        delta = counts.withColumns(
            {"first_batch": F.lit(batch_id), "last_batch": F.lit(batch_id)}
        )
        return self.table.add(delta, Batch(f"batch {batch_id}"))

    @staticmethod
    def _merge(counts: DataFrame) -> DataFrame:
        return counts.groupBy("post_key").agg(
            *aggregate_columns("sum", *ENGAGEMENT_COUNT_COLUMNS),
            *aggregate_columns("min", "first_batch"),
            *aggregate_columns("max", "last_batch"),
        )


class ClusterLabelStore:
    """Each cluster's theme and topics from the highest-numbered run that labelled it."""

    def __init__(self, output: Output):
        self.table = output.table("cluster_labels")

    def add(self, answers: DataFrame) -> DataFrame:
        """Upsert labels from any runs. Failed or older answers never overwrite a stored label."""
        themes = theme_summary(answers)
        if self.table.exists():
            themes = themes.unionByName(self.table.read())
        return self.table.replace(get_latest_themes(themes))


class PostEmbeddingStore:
    """One embedding per current usable post, recomputed only if the text or encoder changes."""

    def __init__(self, output: Output, encoder: Encoder):
        self.table = output.table("post_embeddings", compression="zstd")
        self._encoder = encoder

    def load(self, posts: DataFrame) -> DataFrame:
        """Sync the table to match the usable posts in a snapshot, and return it.

        Loads are numbered from 1, and ``encoded_in`` records the load that last encoded each post.
        Only new or changed posts are written.
        """
        batch = Batch("load", (self.table.latest_number("load") or 0) + 1)
        # The digest includes the encoder name, so changing the encoder invalidates every embedding.
        digest = F.sha2(F.concat(F.lit(f"{self._encoder.name}\n"), "cleaned_text"), 256)
        current = filter_usable_posts(dedup_posts(posts)).select(
            "post_key", "fid", "cleaned_text", digest.alias("digest")
        )
        if not self.table.exists():
            return self.table.replace(self._encode(current, batch.number), batch)
        stored = self.table.read()
        previous = stored.selectExpr(
            "post_key", "fid AS old_fid", "unhex(digest) AS old_digest"
        )
        changes = materialize(
            current.join(previous, "post_key", "full")
            .withColumn("same_text", F.expr("unhex(digest) <=> old_digest"))
            .where("NOT (same_text AND fid <=> old_fid)")
        )
        # Author changes are rare, so this join seldom shuffles the stored embeddings.
        author_changes = changes.where("same_text").select("post_key", "fid")
        reassigned_posts = join_small(stored.drop("fid"), author_changes, "post_key")
        to_encode = changes.where("digest IS NOT NULL AND NOT same_text").select(
            current.columns
        )
        stale_keys = changes.where("old_digest IS NOT NULL").select("post_key")
        upserts = self._encode(to_encode, batch.number).unionByName(reassigned_posts)
        return self.table.patch(stale_keys, upserts, batch)

    def _encode(self, posts: DataFrame, load_number: int) -> DataFrame:
        encoded = self._encoder.encode(posts).drop("cleaned_text")
        return encoded.withColumn("encoded_in", F.lit(load_number))


class AuthorVectorStore:
    """Each author's mean vector over all periods, with the ``action`` from the latest merge."""

    def __init__(self, output: Output):
        self.table = output.table("author_vectors")

    def start_from(self, vectors: DataFrame) -> None:
        """Initialise the table from saved vectors if it does not exist."""
        if not self.table.exists():
            self.table.replace(vectors.withColumn("action", F.lit("kept")))

    def add(self, period: str, vectors: DataFrame) -> bool:
        """Merge a period's vectors, weighted by post count. Return False if already applied."""
        if self.table.has_applied(Batch(period)):
            logger.warning(
                "The period %s is in the vectors already and is skipped", period
            )
            return False
        stored = self.table.read() if self.table.exists() else vectors.limit(0)
        self.table.replace(merge_embeddings(stored, vectors), Batch(period))
        return True
