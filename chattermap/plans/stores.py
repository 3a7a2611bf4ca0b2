"""Jobs that write and incrementally update the vector and label tables."""

from pyspark.sql import DataFrame, SparkSession

from chattermap.operators.centers import cluster_centers
from chattermap.operators.embeddings import user_embeddings
from chattermap.operators.encoders import Encoder
from chattermap.operators.upserts import (
    AuthorVectorStore,
    ClusterLabelStore,
    PostEmbeddingStore,
    derive_period_name,
)
from chattermap.plans.embeddings import ALL_USER_EMBEDDINGS_SQL, resolve_encoder
from chattermap.plans.labels import replay_answers
from chattermap.plans.saved_clusters import CLUSTER_CENTERS_SQL
from chattermap.sources.inputs import Dataset
from chattermap.sources.tables import Output


def vector_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``user_embeddings`` and ``cluster_centers`` tables and return their union."""
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    users = output.table("user_embeddings").replace(data.author_vectors)
    centers = output.table("cluster_centers").replace(
        cluster_centers(data.labelled_vectors)
    )
    return users.selectExpr(
        "'user' AS kind",
        "user_id AS vector_id",
        "embedding",
        "cast_count AS item_count",
    ).union(centers.selectExpr("'center'", "cluster", "center", "vector_count"))


def post_embedding_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Sync the post embedding table with the input posts, encoding only new or changed texts.

    ``encoded_in`` is the 1-based number of the load that last encoded the post.
    """
    data = Dataset(spark, data_dir)
    store = PostEmbeddingStore(
        Output(spark, output_dir), resolve_encoder(data, encoder)
    )
    stored_embeddings = store.load(data.posts)
    return stored_embeddings.select("post_key", "fid", "embedding", "encoded_in")


def user_embeddings_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
    period: str | None = None,
) -> DataFrame:
    """Merge the posts' embeddings into a stored copy of the saved author vectors, once per period.

    ``period`` defaults to a name derived from the posts' content. Repeats are logged and skipped.
    """
    data = Dataset(spark, data_dir)
    store = AuthorVectorStore(Output(spark, output_dir))
    store.start_from(data.author_vectors)
    vectors = user_embeddings(data.posts, resolve_encoder(data, encoder))
    store.add(period or derive_period_name(data.posts), vectors)
    return store.table.read()


def cluster_labels_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert cluster themes from the reply log in two batches: earlier runs, then the last run."""
    reply_log = Dataset(spark, data_dir).model_replies
    store = ClusterLabelStore(Output(spark, output_dir))
    [last_run_id] = reply_log.selectExpr("coalesce(max(run_id), 0)").first()
    for run_filter in (f"run_id < {last_run_id}", f"run_id = {last_run_id}"):
        store.add(replay_answers(reply_log.where(run_filter)))
    return store.table.read()


VECTOR_TABLES_SQL = f"""
SELECT 'user' AS kind, user_id AS vector_id, embedding, cast_count AS item_count FROM author_vectors
UNION ALL SELECT 'center', cluster, center, vector_count FROM ({CLUSTER_CENTERS_SQL})"""

USER_EMBEDDINGS_MERGE_SQL = f"""
SELECT user_id,
       CASE WHEN a.user_id IS NULL THEN b.embedding WHEN b.user_id IS NULL THEN a.embedding
            ELSE [(x[1] * a.cast_count + x[2] * b.cast_count) / (a.cast_count + b.cast_count)
                  FOR x IN list_zip(a.embedding, b.embedding)] END AS embedding,
       coalesce(a.cast_count, 0) + coalesce(b.cast_count, 0) AS cast_count,
       CASE WHEN a.user_id IS NULL THEN 'inserted' WHEN b.user_id IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM author_vectors a FULL JOIN ({ALL_USER_EMBEDDINGS_SQL}) b USING (user_id)"""
