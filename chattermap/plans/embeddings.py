"""Jobs that embed posts and average the embeddings per author.

Where a job takes an ``encoder``, the default is built from the dataset's token vectors.
"""

from pyspark.sql import DataFrame, SparkSession

from chattermap.operators import embeddings
from chattermap.operators.cleaning import filter_usable_posts
from chattermap.operators.encoders import (
    Encoder,
    HashingEncoder,
    build_pretrained_encoder,
    build_token_encoder,
)
from chattermap.operators.skew import repartition_if_small
from chattermap.operators.timelines import filter_posts_by_authors
from chattermap.plans.cleaning import TOKEN_SQL, USABLE_POSTS_SQL, WORD_SQL
from chattermap.plans.ranking import TOP_USERS_SQL, rank_authors
from chattermap.sources.inputs import Dataset
from chattermap.sources.tables import Output
from chattermap.sources.workspace import materialize


def resolve_encoder(data: Dataset, encoder: Encoder | None = None) -> Encoder:
    """Return ``encoder`` if given, otherwise build one from the dataset's token vectors."""
    return encoder or build_token_encoder(data.token_vectors)


def embed_text(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Compute an L2-normalised embedding for each usable post row."""
    data = Dataset(spark, data_dir)
    encoded = resolve_encoder(data, encoder).encode(
        filter_usable_posts(repartition_if_small(data.posts))
    )
    return encoded.select("fid", "hash", "embedding")


def embed_text_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each usable post row as a sparse unit vector by feature hashing. Needs no model."""
    encoded = HashingEncoder().encode_sparse(
        filter_usable_posts(repartition_if_small(Dataset(spark, data_dir).posts))
    )
    return encoded.select("fid", "hash", "buckets", "weights")


def embed_text_sentence_model(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Run ``embed_text`` with a pretrained sentence model (384 dimensions by default)."""
    return embed_text(spark, data_dir, encoder or build_pretrained_encoder())


def user_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Write the top authors' mean embeddings to ``user_embeddings`` and report the totals."""
    data = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    posts = filter_posts_by_authors(
        data.posts, materialize(rank_authors(data)), data.post_loads
    )
    vectors = embeddings.user_embeddings(
        posts, resolve_encoder(data, encoder), data.post_loads
    )
    stored_vectors = output.table("user_embeddings").replace(vectors)
    output.csv("embedding_totals").replace(embeddings.embedding_totals(stored_vectors))
    return stored_vectors


def all_user_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Write every author's mean embedding to ``all_user_embeddings``, regardless of popularity."""
    data = Dataset(spark, data_dir)
    vectors = embeddings.user_embeddings(data.posts, resolve_encoder(data, encoder))
    return Output(spark, output_dir).table("all_user_embeddings").replace(vectors)


def embedding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top authors and posts that reach the embedding stage, and the authors skipped."""
    data = Dataset(spark, data_dir)
    return embeddings.compute_embedding_coverage(
        data.posts, materialize(rank_authors(data))
    )


# Embeds each distinct cleaned text. The enclosing query must define a relation named `wanted`.
VECTORS_OF_TEXTS_SQL = f"""
WITH texts AS (SELECT DISTINCT cleaned_text, md5_number(cleaned_text) AS id FROM wanted),
uses AS (SELECT id, unnest(regexp_extract_all(cleaned_text, {WORD_SQL})) AS token FROM texts),
weights AS (SELECT token, generate_subscripts(embedding, 1) AS i, unnest(embedding)::DOUBLE AS x
            FROM token_vectors),
sums AS (SELECT id, i, sum(x) AS x FROM uses JOIN weights USING (token) GROUP BY ALL),
totals AS (SELECT id, list(x ORDER BY i) AS total, sqrt(sum(x * x)) AS norm FROM sums GROUP BY id)
SELECT cleaned_text,
       CASE WHEN norm > 0 THEN [x / norm FOR x IN total]
            ELSE (SELECT [0::DOUBLE FOR x IN embedding] FROM token_vectors LIMIT 1)
       END AS embedding
FROM texts LEFT JOIN totals USING (id)"""

TEXT_VECTORS_SQL = f"WITH wanted AS ({USABLE_POSTS_SQL}) FROM ({VECTORS_OF_TEXTS_SQL})"

EMBEDDED_POSTS_SQL = f"""
SELECT * FROM ({USABLE_POSTS_SQL}) JOIN ({TEXT_VECTORS_SQL}) USING (cleaned_text)"""

EMBED_TEXT_SQL = f"SELECT fid, hash, embedding FROM ({EMBEDDED_POSTS_SQL})"

EMBED_TEXT_HASHED_SQL = f"""
WITH usable AS ({USABLE_POSTS_SQL}),
uses AS (SELECT cleaned_text, unnest(regexp_extract_all(cleaned_text, {TOKEN_SQL})) AS token
         FROM (SELECT DISTINCT cleaned_text FROM usable)),
hits AS (SELECT cleaned_text, (('0x' || left(md5(token), 8))::BIGINT % 384)::INT AS bucket,
                count(*) AS n
         FROM uses GROUP BY ALL),
sparse AS (SELECT cleaned_text, list(bucket ORDER BY bucket) AS buckets,
                  list(n ORDER BY bucket) AS counts, sqrt(sum(n * n)) AS norm
           FROM hits GROUP BY cleaned_text)
SELECT fid, hash, buckets, [n / norm FOR n IN counts] AS weights
FROM usable JOIN sparse USING (cleaned_text)"""

ALL_USER_EMBEDDINGS_SQL = f"""
SELECT fid AS user_id, list(mean ORDER BY i) AS embedding, max(posts) AS cast_count
FROM (SELECT fid, i, avg(x) AS mean, count(*) AS posts
      FROM (SELECT fid, generate_subscripts(embedding, 1) AS i, unnest(embedding) AS x
            FROM ({EMBED_TEXT_SQL}) WHERE fid IS NOT NULL)
      GROUP BY ALL)
GROUP BY fid"""

USER_EMBEDDINGS_SQL = f"""
SELECT * FROM ({ALL_USER_EMBEDDINGS_SQL}) WHERE user_id IN (SELECT fid FROM ({TOP_USERS_SQL}))"""

EMBEDDING_COVERAGE_SQL = f"""
WITH ranked AS ({TOP_USERS_SQL})
SELECT (SELECT count(*) FROM ranked) AS top_user_count, count(DISTINCT fid) AS embedded_users,
       (SELECT count(*) FROM ranked) - count(DISTINCT fid) AS skipped_users,
       count(*) AS embedded_posts
FROM ({USABLE_POSTS_SQL}) WHERE fid IN (SELECT fid FROM ranked)"""
