"""Semantic search over posts using exact nearest neighbors."""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chattermap.functions.scores import RANK_DECIMALS, round_score
from chattermap.functions.text import clean_text
from chattermap.functions.vectors import CHUNK_CELLS, to_matrix
from chattermap.operators.embeddings import embed_nonzero_posts
from chattermap.operators.encoders import Encoder
from chattermap.operators.skew import get_top_per_group

POSTS_PER_PHRASE = 10
# Maximum number of phrases searched in one scan of the posts.
PHRASES_PER_PAGE = 16_384

_MATCH_SCHEMA = (
    "post_key string, fid bigint, text string, phrase string, similarity double"
)


def search_posts(
    posts: DataFrame,
    phrases: DataFrame,
    encoder: Encoder,
    count: int = POSTS_PER_PHRASE,
    page_size: int = PHRASES_PER_PAGE,
) -> DataFrame:
    """Return the ``count`` posts most similar to each ``phrase``, breaking ties by ``post_key``.

    Expects cleaned, deduplicated posts. Phrases and posts with no in-vocabulary words never match.
    Phrases are broadcast one page at a time and each task emits only its top candidates, so the
    phrase-post cross join is never materialized as rows.
    """
    distinct_phrases = phrases.where("phrase IS NOT NULL").select("phrase").distinct()
    phrase_vectors = embed_nonzero_posts(
        distinct_phrases.withColumn("cleaned_text", clean_text("phrase")), encoder
    )
    post_vectors = embed_nonzero_posts(posts, encoder).select(
        "post_key", "fid", "text", "embedding"
    )
    pages = itertools.batched(
        phrase_vectors.select("phrase", "embedding").toLocalIterator(), page_size
    )
    candidates = reduce(
        DataFrame.union,
        (_contenders(post_vectors, *zip(*page), count) for page in pages),
        posts.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0),
    )
    top_matches = get_top_per_group(
        candidates, "phrase", [round_score("similarity").desc(), "post_key"], count
    )
    return top_matches.select("phrase", "rank", "post_key", "fid", "text", "similarity")


def _contenders(
    posts: DataFrame, phrases: tuple, phrase_vectors: tuple, count: int
) -> DataFrame:
    """Return each batch's top ``count`` posts per phrase, pruned by a running score threshold."""
    broadcast_page = posts.sparkSession.sparkContext.broadcast(
        (pa.array(phrases), np.array(phrase_vectors))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrase_texts, queries = broadcast_page.value
        thresholds = np.full(len(queries), -np.inf)
        for batch in (batch.sort_by("post_key") for batch in batches if batch.num_rows):
            embeddings = to_matrix(batch["embedding"])
            top_k = min(count, batch.num_rows)
            chunk_size = max(CHUNK_CELLS // batch.num_rows, 1)
            for start in range(0, len(queries), chunk_size):
                similarity = queries[start : start + chunk_size] @ embeddings.T
                scores = np.rint(similarity * 10**RANK_DECIMALS)
                chunk_thresholds = thresholds[start : start + chunk_size]
                if top_k == count:
                    np.maximum(
                        chunk_thresholds,
                        np.partition(scores, -count, axis=1)[:, -count],
                        out=chunk_thresholds,
                    )
                query_idx, post_idx = np.nonzero(scores >= chunk_thresholds[:, None])
                post_idx = post_idx[
                    np.lexsort((post_idx, -scores[query_idx, post_idx], query_idx))
                ]
                in_top_k = (
                    np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
                    < count
                )
                query_idx = query_idx[in_top_k]
                post_idx = post_idx[in_top_k]
                matches = batch.drop_columns("embedding").take(post_idx)
                matches = matches.append_column(
                    "phrase", phrase_texts.take(start + query_idx)
                )
                yield matches.append_column(
                    "similarity", pa.array(similarity[query_idx, post_idx])
                )

    return posts.mapInArrow(search_partition, _MATCH_SCHEMA)
