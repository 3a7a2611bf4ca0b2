"""Tokenize texts with a ``tokenizers`` file, caching the token ids of each word.

The library spends microseconds on every word, even a repeated one. This module splits texts at
boundaries that no token can span and sends only uncached words to the library.
"""

import array
import hashlib
import itertools
import json
import os
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chattermap.functions.workers import get_or_build_cached
from chattermap.llm.arrays import RaggedArray

# Operators serialize token ids as bytes of this dtype, readable with ``numpy.frombuffer``.
ID_TYPE = np.dtype("<u4")
# Limits of the per-worker LRU word cache: number of entries and length of a cached word.
REMEMBERED_WORDS = 1 << 20
MAX_CACHED_WORD_BYTES = 48

_SEPARATOR = " |"
# A space followed by letters or printable ASCII characters below the separator's "|".
_PLAIN_WORD_PATTERN = r"\A [\pL!-{]+\z"
_PROBE_TEXT = (
    "It's one,  two.\n\n Drei  Männer... 12, 3.5 (a.b), e.g. x    y !. A-b/c# end "
)
# The second-to-last UTF-8 byte of every non-ASCII Unicode whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Texts are scanned in chunks of this size so that each chunk fits in the CPU cache.
_STRETCH_BYTES = 1 << 16


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A tokenizer file that is read on the driver and broadcast to the executors.

    Truncation and padding are disabled, and no special tokens are added. Raises ``ValueError`` if
    the tokenizer's tokens can span words.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_bytes()
        self._version = hashlib.sha256(definition).digest()
        self._definition = spark.sparkContext.broadcast(definition)
        if not self.encoder().keeps_words_apart():
            raise ValueError(f"{path} does not encode a text word by word")

    def encoder(self) -> "WordEncoder":
        """Return the cached encoder for the current process."""
        return get_or_build_cached(
            "tokenizer", self._version, lambda: WordEncoder(self._definition.value)
        )

    def decoder_kind(self) -> str | None:
        """Return the decoder type in the tokenizer file, such as ``ByteLevel``."""
        return (json.loads(self._definition.value).get("decoder") or {}).get("type")


class WordEncoder:
    """A loaded tokenizer with an LRU cache of token ids per word."""

    def __init__(self, definition: bytes):
        # Disable the library's parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

    def encode_words(self, words: pa.Array) -> RaggedArray:
        """Return the token ids of each word, bypassing the cache.

        The overhead of a library call is as high as the cost of encoding a word, so plain words are
        joined with a separator, encoded together and then split on the separator's token id.
        """
        separator_ids = self._encode_each([_SEPARATOR]).values
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        word_strings = words.to_numpy(zero_copy_only=False)
        joined_words = [
            _SEPARATOR.join((*batch, ""))
            for batch in itertools.batched(word_strings[is_plain], 64)
        ]
        joined_ids = self._encode_each(joined_words).values
        word_ends = np.flatnonzero(np.isin(joined_ids, separator_ids))
        if len(separator_ids) != 1 or len(word_ends) != is_plain.sum():
            return self._encode_each(word_strings)
        other_ids = self._encode_each(word_strings[~is_plain])
        ids_plain_first = RaggedArray.from_sizes(
            np.concatenate((np.delete(joined_ids, word_ends), other_ids.values)),
            np.concatenate((np.diff(word_ends, prepend=-1) - 1, other_ids.sizes)),
        )
        return ids_plain_first.take(
            np.where(is_plain, is_plain.cumsum(), len(word_ends) + (~is_plain).cumsum())
            - 1
        )

    def encode_texts(self, texts: pa.Array, end_id: int | None = None) -> RaggedArray:
        """Return the token ids of each text, appending ``end_id`` if given."""
        words, word_indices = split_words(texts)
        ids = word_indices.expand(self._recall(words), ID_TYPE)
        if end_id is None:
            return ids
        terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
        return RaggedArray.from_sizes(terminated_ids, ids.sizes + 1)

    def keeps_words_apart(self) -> bool:
        """Check that per-word and whole-text encoding agree on a probe text and added tokens."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = [_PROBE_TEXT, *(f"a {token} b{token}." for token in added_tokens)]
        per_word_ids = self.encode_texts(pa.array(probe_texts))
        return np.array_equal(
            per_word_ids.values, self._encode_each(probe_texts).values
        )

    def pieces(self) -> dict[int, bytes]:
        """Map each token id of a byte-level vocabulary to its raw bytes."""
        # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        non_printable = sorted(set(range(0x100)) - set(printable))
        code_point_pairs = itertools.chain(
            zip(printable, printable), enumerate(non_printable, 0x100)
        )
        char_to_byte = {chr(code_point): byte for code_point, byte in code_point_pairs}
        return {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token, token_id in self._tokenizer.get_vocab().items()
        }

    def shortest_id_type(self) -> np.dtype:
        """Return the smallest dtype that can hold every token id."""
        return np.min_scalar_type(max(self._tokenizer.get_vocab().values()))

    @property
    def word_suffix(self) -> bytes:
        """The vocabulary's end-of-word suffix, or empty bytes if it has none."""
        return (
            getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        ).encode()

    def _encode_each(self, strings: Iterable[str]) -> RaggedArray:
        sizes, ids = [], array.array("I")
        for batch in itertools.batched(strings, 32):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                sizes.append(len(encoding))
                ids.fromlist(encoding.ids)
        return RaggedArray.from_sizes(np.asarray(ids, ID_TYPE), sizes)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as bytes, and update the LRU cache."""
        cache = self._known
        word_indices = (
            pc.index_in(cache["word"], value_set=words).fill_null(-1).to_numpy()
        )
        source_indices = np.full(len(words), -1)
        source_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(source_indices < 0)
        source_indices[misses] = len(cache) + np.arange(len(misses))
        encoded = self.encode_words(words.take(misses)).to_binary()
        ids = pa.concat_arrays([cache["ids"], encoded]).take(source_indices)

        is_cacheable = pc.less_equal(pc.binary_length(words), MAX_CACHED_WORD_BYTES)
        recent_entries = pa.record_batch({"word": words, "ids": ids}).filter(
            is_cacheable
        )
        self._known = pa.concat_batches(
            [recent_entries, cache.filter(word_indices < 0)]
        )[:REMEMBERED_WORDS]
        return ids


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the distinct words, including their leading space, and each text's word indices."""
    text_bytes = RaggedArray.from_binary(texts, np.uint8)
    boundaries = _find_word_boundaries(text_bytes).astype(np.int32)
    words = (
        RaggedArray(text_bytes.values, boundaries)
        .to_binary()
        .view(pa.string())
        .dictionary_encode()
    )
    text_offsets = np.searchsorted(boundaries, text_bytes.offsets.astype(np.int32))
    return words.dictionary, RaggedArray(words.indices.to_numpy(), text_offsets)


def _find_word_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets of all word and text boundaries.

    A word ends at a space not preceded by whitespace, or at punctuation that follows a letter.
    """
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    for start in range(0, len(texts.values), _STRETCH_BYTES):
        chunk = texts.values[start : start + _STRETCH_BYTES + 2]
        prev2 = chunk[:-2]
        prev = chunk[1:-1]
        current = chunk[2:]
        after_multibyte = prev >= 0x80
        for byte in _MULTIBYTE_SPACE_BYTES:
            after_multibyte &= prev2 != byte
        after_non_space = after_multibyte | ((prev > ord(" ")) & (prev < 0x7F))
        after_letter = (prev | 0x20 >= ord("a")) & (prev | 0x20 <= ord("z"))
        is_punctuation = (
            (current >= ord("!")) & (current <= ord("/")) & (current != ord("'"))
        )
        is_boundary[start + 2 : start + len(chunk)] = (
            after_non_space & (current == ord(" "))
        ) | (after_letter & is_punctuation)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
