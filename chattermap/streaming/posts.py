"""Streaming jobs that process incoming posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.vectors import distance, weighted_mean
from chattermap.operators.centers import with_nearest_center
from chattermap.operators.cleaning import (
    dedup_posts,
    filter_posts_missing_key,
    merge_deliveries,
    filter_usable_posts,
)
from chattermap.operators.embeddings import (
    compute_author_means,
    sum_author_vectors,
    embed_nonzero_posts,
)
from chattermap.operators.encoders import Encoder
from chattermap.operators.topics import tag_posts
from chattermap.operators.vector_sums import mean_vector, merge_vector_sums, sum_vectors
from chattermap.sources.tables import Batch, Output
from chattermap.sources.workspace import cached
from chattermap.streaming.job import StreamingJob

CENTER_DECAY = 0.9


class PostIngest(StreamingJob):
    """Upserts one current row per post and quarantines rows with a missing key."""

    def __init__(self, output: Output):
        super().__init__(output)
        self.posts = output.merging_table("posts", merge_deliveries)
        self.quarantine = output.merging_table("quarantined_posts")

    def changes(self, posts: DataFrame) -> DataFrame:
        return posts

    def apply(self, changes: DataFrame, batch: Batch) -> None:
        with cached(changes):
            self.posts.add(dedup_posts(changes), batch)
            self.quarantine.add(filter_posts_missing_key(changes), batch)

    def result(self) -> DataFrame:
        return self.posts.read()


class LiveUserEmbeddings(StreamingJob):
    """Maintains each author's mean embedding. Sums are stored, so each post is encoded once."""

    def __init__(self, output: Output, encoder: Encoder):
        super().__init__(output)
        self._encoder = encoder
        self.sums = output.merging_table(
            "vector_sums", lambda sums: merge_vector_sums(sums, "fid")
        )

    def changes(self, posts: DataFrame) -> DataFrame:
        return posts.select("fid", "text", "has_text")

    def apply(self, changes: DataFrame, batch: Batch) -> None:
        self.sums.add(sum_author_vectors(changes, self._encoder), batch)

    def result(self) -> DataFrame:
        return compute_author_means(self.sums.read())


class PostTagger(StreamingJob):
    """Assigns each usable post to the nearest saved cluster and appends the result."""

    def __init__(self, output: Output, encoder: Encoder, centers: DataFrame):
        super().__init__(output)
        self._encoder = encoder
        self._centers = centers
        self.tagged = output.merging_table("tagged_posts")

    def changes(self, posts: DataFrame) -> DataFrame:
        return posts.select("fid", "hash", "text")

    def apply(self, changes: DataFrame, batch: Batch) -> None:
        tagged = tag_posts(changes, self._centers, self._encoder)
        self.tagged.add(tagged.select("fid", "hash", "cluster", "similarity"), batch)

    def result(self) -> DataFrame:
        return self.tagged.read()


class DriftingCenters(StreamingJob):
    """Mini-batch k-means that updates saved cluster centers from incoming posts.

    Each batch sets a center to the weighted mean of its assigned posts and its previous position,
    which carries the accumulated ``weight``. That weight is multiplied by ``decay`` on every batch
    to discount old topics. ``drift`` is the distance from the saved center, and signals when a
    cluster needs a new label.
    """

    def __init__(
        self,
        output: Output,
        encoder: Encoder,
        centers: DataFrame,
        decay: float = CENTER_DECAY,
    ):
        super().__init__(output)
        self._encoder = encoder
        self._decay = decay
        self._initial = centers.selectExpr(
            "cluster",
            "center",
            "center AS saved_center",
            "CAST(vector_count AS DOUBLE) AS weight",
            "0L AS post_count",
        )
        self.centers = output.table("drifting_centers")

    def changes(self, posts: DataFrame) -> DataFrame:
        return posts.select("text")

    def apply(self, changes: DataFrame, batch: Batch) -> None:
        if self.centers.has_applied(batch):
            return
        centers = self._current()
        vectors = embed_nonzero_posts(filter_usable_posts(changes), self._encoder)
        assigned = with_nearest_center(
            vectors.withColumn("vector", F.col("embedding")), centers
        )
        joined = centers.join(
            sum_vectors(assigned, "cluster", "vector"), "cluster", "left"
        )
        decayed = joined.withColumns(
            {"weight": F.col("weight") * self._decay, "pull": mean_vector()}
        )
        updated_centers = decayed.select(
            "cluster",
            weighted_mean("center", "weight", "pull", "vector_count").alias("center"),
            "saved_center",
            F.expr("weight + coalesce(vector_count, 0) AS weight"),
            F.expr("post_count + coalesce(vector_count, 0) AS post_count"),
        )
        self.centers.replace(updated_centers, batch)

    def result(self) -> DataFrame:
        drift = distance("center", "saved_center").alias("drift")
        return self._current().select(
            "cluster", "center", "weight", "post_count", drift
        )

    def _current(self) -> DataFrame:
        return self.centers.read() if self.centers.exists() else self._initial
