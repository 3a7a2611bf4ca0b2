"""Encoders that map cleaned text to unit vectors on the executors, without truncation."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.columns import add_pushdown_barrier
from chattermap.functions.text import WORD_CLASS, encoder_input, tokens, words
from chattermap.functions.vectors import (
    group_sums,
    to_lists,
    to_matrix,
    normalize_rows,
    unit_vector,
)
from chattermap.functions.workers import get_or_build_cached
from chattermap.operators.skew import join_lookup
from chattermap.operators.vector_sums import sum_vectors
from chattermap.sources.workspace import materialize

MAX_BROADCAST_BYTES = 128 << 20
HASH_BUCKETS = 384
# Default pretrained sentence model. Produces 384-dimensional embeddings.
SENTENCE_MODEL = "all-MiniLM-L6-v2"
MODEL_BATCH_SIZE = 64


class TextChunk(NamedTuple):
    """All or part of the text at index ``owner``, sized to fit the model's token limit."""

    tokens: int
    owner: int
    text: str


@dataclass(frozen=True)
class SentenceModel:
    """A model that encodes texts of up to ``max_tokens`` without truncation.

    Given a list of texts, ``encode`` returns a matrix with one row per text and ``count_tokens``
    returns their token counts.
    """

    encode: Callable[[list[str]], np.ndarray]
    count_tokens: Callable[[list[str]], Iterable[int]] = lambda texts: map(len, texts)
    max_tokens: float = math.inf

    def passages(self, texts: Sequence[str]) -> list[TextChunk]:
        """Halve texts until they fit the token limit and return the chunks, shortest first.

        Token counting is batched: one call for the input texts, then one per split level.
        """
        chunks, pending = [], list(enumerate(texts))
        while pending:
            with_counts, pending = (
                zip(pending, self.count_tokens([text for _, text in pending])),
                [],
            )
            for (text_index, text), token_count in with_counts:
                if token_count <= self.max_tokens or len(text) < 2:
                    chunks.append(TextChunk(token_count, text_index, text))
                else:
                    pending += [(text_index, half) for half in _split_in_half(text)]
        return sorted(chunks)


def _split_in_half(text: str) -> tuple[str, str]:
    """Split text near its midpoint, at a word boundary where possible."""
    middle = len(text) // 2
    space = text.rfind(" ", middle // 2, middle + 1)
    return (
        (text[:space], text[space + 1 :])
        if space > 1
        else (text[:middle], text[middle:])
    )


class Encoder(ABC):
    """Base class for encoders that derive an ``embedding`` column from ``cleaned_text``.

    ``name`` must change whenever the vectors do: saved stages are reused only under the same name.
    An encoder is ``cheap`` if re-encoding a short text costs less than shuffling its vector.
    """

    name: str
    cheap = False

    @abstractmethod
    def encode(self, posts: DataFrame) -> DataFrame:
        """Add a unit-length ``embedding`` to each row. Zero vectors remain zero."""

    def sum_by(self, posts: DataFrame, key: str) -> DataFrame:
        """Aggregate post embeddings into a ``vector_sum`` and ``vector_count`` per key."""
        return sum_vectors(self.encode(posts), key)


class BatchEncoder(Encoder):
    """An encoder backed by a picklable function that maps a batch of texts to a matrix.

    Repeated texts, such as bot posts, are deduplicated within each batch before encoding.
    """

    def __init__(
        self,
        name: str,
        encode_batch: Callable[[pa.Array], np.ndarray],
        cheap: bool = False,
    ):
        def to_vectors(texts: pa.Array) -> np.ndarray:
            dict_array = texts.dictionary_encode()
            return normalize_rows(encode_batch(dict_array.dictionary))[
                np.asarray(dict_array.indices)
            ]

        self.name = name
        self.cheap = cheap
        self._to_vectors = to_vectors

    def encode(self, posts: DataFrame) -> DataFrame:
        to_vectors = self._to_vectors

        @F.arrow_udf("array<double>")
        def embed(texts: pa.Array) -> pa.Array:
            return to_lists(to_vectors(texts))

        return posts.withColumn("embedding", embed(encoder_input("cleaned_text")))

    def sum_by(self, posts: DataFrame, key: str) -> DataFrame:
        return sum_vectors(posts, key, encoder_input("cleaned_text"), self._to_vectors)


def build_token_encoder(
    token_vectors: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> Encoder:
    """Build an encoder that sums the vectors of a text's in-vocabulary words.

    Vector tables of up to ``max_bytes`` are broadcast; larger ones are joined on the token.
    """
    size_bytes, dimension, checksum = token_vectors.selectExpr(
        "sum(octet_length(token) + 8L * size(embedding))",
        "max(size(embedding))",
        "bit_xor(xxhash64(token, embedding))",
    ).first()
    if size_bytes is None:
        raise ValueError("The table of token vectors is empty")
    name = f"tokens:{checksum}"
    if size_bytes > max_bytes:
        return _JoinedTokenEncoder(name, token_vectors, dimension)

    table = token_vectors.where("token != ''").toArrow()
    broadcast_weights = token_vectors.sparkSession.sparkContext.broadcast(
        (table["token"].combine_chunks(), to_matrix(table["embedding"]).T.copy())
    )

    def sum_token_vectors(texts: pa.Array) -> np.ndarray:
        vocabulary, weights_by_dim = broadcast_weights.value
        token_lists = pc.split_pattern_regex(texts, f"[^{WORD_CLASS}]+")
        vocab_indices = pc.index_in(pc.list_flatten(token_lists), value_set=vocabulary)
        rows = np.asarray(
            pc.list_parent_indices(token_lists).filter(vocab_indices.is_valid())
        )
        token_ids = np.asarray(vocab_indices.drop_null(), dtype=np.int64)
        sums = [
            np.bincount(rows, weights[token_ids], len(texts))
            for weights in weights_by_dim
        ]
        return np.column_stack(sums)

    return BatchEncoder(name, sum_token_vectors, cheap=True)


class _JoinedTokenEncoder(Encoder):
    def __init__(self, name: str, token_vectors: DataFrame, dimension: int):
        self.name = name
        self._token_vectors = token_vectors
        self._dimension = dimension

    def encode(self, posts: DataFrame) -> DataFrame:
        text = encoder_input("cleaned_text")
        posts = materialize(posts.withColumn("_text_id", F.sha2(text, 256)))
        texts = posts.select("_text_id", "cleaned_text").dropDuplicates(["_text_id"])
        text_tokens = materialize(texts).select(
            "_text_id", F.explode(words(text)).alias("token")
        )
        sums = sum_vectors(
            join_lookup(text_tokens, self._token_vectors, "token"), "_text_id"
        )
        vectors = sums.select("_text_id", unit_vector("vector_sum").alias("embedding"))
        embedding_or_zeros = F.expr(
            f"coalesce(embedding, array_repeat(0D, {self._dimension}))"
        )
        encoded = join_lookup(posts, vectors, "_text_id", "left")
        return encoded.withColumn("embedding", embedding_or_zeros).drop("_text_id")


class HashingEncoder(Encoder):
    """A model-free encoder that feature-hashes token counts (Weinberger et al., 2009)."""

    def __init__(self, buckets: int = HASH_BUCKETS):
        self.name = f"hashing:{buckets}"
        self._buckets = buckets

    def encode_sparse(self, posts: DataFrame) -> DataFrame:
        """Add a sparse vector to each row as ascending ``buckets`` and their ``weights``."""
        bucket = f"CAST(CAST(conv(left(md5(token), 8), 16, 10) AS BIGINT) % {self._buckets} AS INT)"
        # Count tokens per bucket by run-length encoding the sorted array, which avoids a shuffle.
        derived_columns = {
            "_tokens": tokens(encoder_input("cleaned_text")),
            "_hits": F.expr(f"sort_array(transform(_tokens, token -> {bucket}))"),
            "_ends": F.expr(
                "filter(sequence(1, size(_hits)), i -> NOT get(_hits, i - 1) <=> get(_hits, i))"
            ),
            "_counts": F.expr(
                "transform(_ends, (stop, i) -> stop - nvl(get(_ends, i - 1), 0))"
            ),
            "buckets": F.expr("array_distinct(_hits)"),
            "weights": unit_vector("_counts"),
        }
        for name, column in derived_columns.items():
            posts = posts.withColumn(name, column)
        return posts.drop("_tokens", "_hits", "_ends", "_counts")

    def encode(self, posts: DataFrame) -> DataFrame:
        num_buckets = self._buckets

        @F.arrow_udf("array<double>")
        def densify(buckets: pa.Array, weights: pa.Array) -> pa.Array:
            dense = np.zeros((len(buckets), num_buckets))
            rows = pc.list_parent_indices(buckets)
            columns = pc.list_flatten(buckets)
            dense[np.asarray(rows), np.asarray(columns)] = pc.list_flatten(weights)
            return to_lists(dense)

        # Prevent inlining: Spark cannot run a Python UDF whose argument contains a lambda.
        sparse = add_pushdown_barrier(self.encode_sparse(posts), "weights")
        encoded = sparse.withColumn("embedding", densify("buckets", "weights"))
        return encoded.drop("buckets", "weights")


def build_sentence_encoder(
    name: str,
    load_model: Callable[[], SentenceModel],
    batch_size: int = MODEL_BATCH_SIZE,
) -> Encoder:
    """Build an encoder that runs a sentence model in batches, loading it once per worker process.

    Sentence models truncate long input, so texts over the token limit are encoded in chunks and
    combined with a length-weighted average. Other texts are encoded whole. Chunks are batched by
    similar length because the model pads each batch to its longest text.
    """
    version = uuid4()

    def run_model(texts: pa.Array) -> np.ndarray:
        model = get_or_build_cached("sentence model", version, load_model)
        _, text_indices, chunks = map(list, zip(*model.passages(texts.to_pylist())))
        offsets = range(0, len(chunks), batch_size)
        vectors = np.vstack([model.encode(chunks[i : i + batch_size]) for i in offsets])
        weighted = (
            normalize_rows(vectors.astype(float))
            * np.array([*map(len, chunks)])[:, None]
        )
        return group_sums(weighted, np.array(text_indices), len(texts))

    return BatchEncoder(f"sentences:{name}", run_model)


def load_pretrained(model: str) -> SentenceModel:
    """Load a ``sentence-transformers`` model by name or path, onto a GPU if there is one."""
    try:
        from sentence_transformers import SentenceTransformer
    except ImportError as error:
        raise ImportError(
            f"Install sentence-transformers to encode with {model}"
        ) from error
    transformer = SentenceTransformer(model)
    return SentenceModel(
        encode=lambda texts: transformer.encode(
            texts, batch_size=len(texts), show_progress_bar=False
        ),
        count_tokens=lambda texts: map(len, transformer.tokenizer(texts)["input_ids"]),
        max_tokens=transformer.max_seq_length,
    )


def build_pretrained_encoder(
    model: str = SENTENCE_MODEL, batch_size: int = MODEL_BATCH_SIZE
) -> Encoder:
    """An encoder for a ``sentence-transformers`` model. The executors need that package."""
    return build_sentence_encoder(model, lambda: load_pretrained(model), batch_size)
