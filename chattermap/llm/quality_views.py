"""Text and metadata feature views for the document quality classifier."""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from chattermap.llm.arrays import RaggedArray, rebatch_by_size, run_starts
from chattermap.llm.corpus import select_texts
from chattermap.llm.shingles import distinct, hash_words, ngrams
from chattermap.operators.skew import repartition_if_small

WORD_BUCKETS = 1 << 18
METADATA_BUCKETS = 128
# Smoothing pseudo-count, added at the base rate so that rare words carry little weight.
PRIOR_DOCUMENTS = 3
# Features count the words whose log odds reach each threshold, separately for each sign.
LOG_ODDS_THRESHOLDS = (1, 2, 3, 4)
LEXICON_FOLDS = 5
# Number of documents whose words are processed in one batch.
ROWS_PER_BATCH = 500

# Each entry defines one byte class. All remaining bytes belong to class 0.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    *string.punctuation,
)
_LEVELS = 255


def describe(documents: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    """Extract ``doc_id``, ``has_words``, ``form``, ``words`` and ``categories`` for each row.

    ``form`` holds 42 bytes of quantised surface features, and ``words`` holds a four-byte hash
    bucket per distinct word. Each metadata column present in the input yields one category, with
    null treated as a regular value. Numeric values are binned by order of magnitude.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches):
            words = hash_words(chunk["text"])
            features = _surface_features(
                RaggedArray.from_binary(chunk["text"], np.uint8), words
            )
            levels = np.rint(features * _LEVELS).astype(np.uint8)
            form = RaggedArray.from_sizes(
                levels.ravel(), np.full(len(levels), levels.shape[1])
            )
            buckets = RaggedArray(
                (words.values % WORD_BUCKETS).astype(np.uint32), words.offsets
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "has_words": words.sizes > 0,
                    "form": form.to_binary(),
                    "words": distinct(buckets).to_binary(),
                    "categories": chunk["categories"],
                }
            )

    categories = []
    for field in (
        field for field in documents.schema if field.name in metadata_columns
    ):
        value = documents[field.name]
        if isinstance(field.dataType, NumericType):
            value = F.floor(F.log2(F.abs(value.cast("double")) + 1))
        categories.append(
            F.pmod(F.xxhash64(F.lit(field.name), value), METADATA_BUCKETS)
        )
    texts = select_texts(
        documents, F.array(*categories).cast("array<int>").alias("categories")
    )
    schema = "doc_id long, has_words boolean, form binary, words binary, categories array<int>"
    return repartition_if_small(texts).mapInArrow(extract_features, schema)


def stretches(n_rows: int) -> Iterator[slice]:
    """Return slices that split ``n_rows`` rows into batches of up to ``ROWS_PER_BATCH``."""
    return (
        slice(start, start + ROWS_PER_BATCH)
        for start in range(0, n_rows, ROWS_PER_BATCH)
    )


def fit_lexicon(examples: pa.Table, train_mask: np.ndarray | bool = True) -> np.ndarray:
    """Estimate each word bucket's contribution to the log odds that an example is ``good``."""
    is_good = examples["good"].to_numpy()
    masks = np.stack((train_mask & is_good, train_mask & ~is_good))
    doc_freqs = np.zeros((2, WORD_BUCKETS), np.int64)
    for rows in stretches(len(examples)):
        words = RaggedArray.from_binary(examples["words"][rows], np.uint32)
        for class_freqs, class_mask in zip(doc_freqs, masks):
            np.add.at(
                class_freqs, words.values[np.repeat(class_mask[rows], words.sizes)], 1
            )
    good_freq, bad_freq = (
        doc_freqs * (masks.sum() + 2) / (masks.sum(axis=1, keepdims=True) + 1)
    )
    return np.log((good_freq + PRIOR_DOCUMENTS) / (bad_freq + PRIOR_DOCUMENTS)).astype(
        np.float32
    )


def text_view(described: pa.RecordBatch | pa.Table, lexicon: np.ndarray) -> np.ndarray:
    """Build the text feature matrix from surface features and counts of discriminative words.

    Uses counts rather than proportions so that a few such words register in a text of any length.
    """
    form = RaggedArray.from_binary(described["form"], np.uint8).values.reshape(
        len(described), -1
    )
    words = RaggedArray.from_binary(described["words"], np.uint32)
    log_odds = lexicon[words.values]
    n_words = np.maximum(words.sizes, 1)
    salient = RaggedArray(log_odds, words.offsets).where(
        abs(log_odds) >= min(LOG_ODDS_THRESHOLDS)
    )
    counts = [
        salient.sums(sign * salient.values >= n)
        for n in LOG_ODDS_THRESHOLDS
        for sign in (-1, 1)
    ]
    return np.column_stack(
        (
            form / _LEVELS,
            words.sums(log_odds) / n_words,
            np.log(n_words),
            *np.log1p(counts),
        )
    )


def cross_fitted_text_view(examples: pa.Table) -> np.ndarray:
    """Build text features with out-of-fold lexicons, so examples are treated like unseen data."""
    fold_ids = np.arange(len(examples)) % LEXICON_FOLDS
    views = []
    for held_out in (fold_ids == fold for fold in range(LEXICON_FOLDS)):
        lexicon = fit_lexicon(examples, ~held_out)
        batches = (
            examples[rows].filter(held_out[rows]) for rows in stretches(len(examples))
        )
        views += [text_view(batch, lexicon) for batch in filter(len, batches)]
    return np.vstack(views)[np.argsort(np.argsort(fold_ids, kind="stable"))]


def metadata_view(described: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Multi-hot encode each document's hashed metadata categories."""
    categories = described["categories"]
    features = np.zeros((len(described), METADATA_BUCKETS), np.uint8)
    features[pc.list_parent_indices(categories), pc.list_flatten(categories)] = 1
    return features


def _surface_features(data: RaggedArray, words: RaggedArray) -> np.ndarray:
    """Compute character distribution and word repetition features for each text."""
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES, start=1):
        byte_to_class[list(chars.encode())] = class_id
    char_ratios = _class_proportions(
        data, byte_to_class[data.values], len(_BYTE_CLASSES) + 1
    )
    n_words = np.maximum(words.sizes, 1)
    return np.column_stack(
        (
            np.sqrt(char_ratios),
            np.sqrt(char_ratios[:, -len(string.punctuation) :].sum(axis=1)),
            words.sums(~run_starts(words.values) & (words.places > 0)) / n_words,
            (words.sizes - distinct(words).sizes) / n_words,
            (words.sizes - distinct(ngrams(words, 3)).sizes) / n_words,
        )
    )


def _class_proportions(
    rows: RaggedArray, class_ids: np.ndarray, n_classes: int
) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(rows)) * n_classes, rows.sizes)
    flat_indices += class_ids.astype(np.uint8, copy=False)
    counts = np.bincount(flat_indices, minlength=len(rows) * n_classes).reshape(
        -1, n_classes
    )
    return counts / np.maximum(rows.sizes, 1)[:, None]
