"""Tests for encoding, decoding and token files against the tokenizers library on full texts."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from chattermap.llm import bpe, jobs, tokenizing
from chattermap.llm.frame_of_reference import decode_blocks, encode_blocks
from chattermap.llm.token_store import TokenStore
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import rows_of, run_sql

ROWS = make_edge_case_rows() + [
    (100 + 7 * seed % 60, generate_text(seed, 10 * seed)) for seed in range(60)
]
FRAGMENTS = sorted(
    {*"".join(filter(None, EDGE_CASE_TEXTS)), "<|endoftext|>", "'s", "  ", "the"}
)


def encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def pack_token_ids(ids: list[int] | None) -> bytes | None:
    return None if ids is None else np.array(ids, "<u4").tobytes()


@examples(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(byte_tokenizers, texts):
    shared, reference = byte_tokenizers
    ids = shared.encoder().encode_texts(pa.array(texts))
    assert [ids[row].tolist() for row in range(len(ids))] == [
        encode_text(reference, t) for t in texts
    ]


def test_words_are_reencoded_after_cache_eviction(word_tokenizers, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    shared, reference = word_tokenizers
    for _, text in normalize_rows(ROWS):
        ids = shared.encoder().encode_texts(pa.array([text]))
        assert ids.values.tolist() == encode_text(reference, text)


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    vocabulary = {"s": 0, " ": 1, "s ": 2}
    Tokenizer(models.BPE(vocabulary, [("s", " ")])).save(
        path := str(tmp_path / "spanning.json")
    )
    with pytest.raises(ValueError, match="word by word"):
        tokenizing.SharedTokenizer(spark, path)


@pytest.mark.parametrize("tokenizers", ["byte_tokenizers", "word_tokenizers"])
def test_word_table_encoding_matches_full_text_encoding(spark, request, tokenizers):
    shared, reference = request.getfixturevalue(tokenizers)
    samples = np.random.default_rng(0).choice(np.array(FRAGMENTS, object), (200, 40))
    rows = ROWS + [
        (1000 + i, "".join(fragments)) for i, fragments in enumerate(samples)
    ]
    encoded_df = bpe.encode(make_documents_df(spark, rows), shared, block_bytes=1500)
    expected = [
        (doc_id, pack_token_ids(encode_text(reference, text)))
        for doc_id, text in normalize_rows(rows)
    ]
    assert sorted(rows_of(encoded_df)) == sorted(expected)


def test_decode_matches_reference_tokenizer(spark, byte_tokenizers):
    shared, reference = byte_tokenizers
    sequences = [encode_text(reference, text) for _, text in normalize_rows(ROWS)]
    # Deliberately corrupt input: random bytes and an out-of-vocabulary ID.
    sequences += [
        *np.random.default_rng(0).integers(0, 256, (50, 30)).tolist(),
        [5, 99_999, 6],
        None,
    ]
    rows = [*enumerate(sequences), (len(sequences) - 2, sequences[-2])]
    encoded_df = spark.createDataFrame(
        [(i, pack_token_ids(ids)) for i, ids in rows], ["doc_id", "ids"]
    )
    decoded_df = bpe.decode(encoded_df, shared).drop("ids")
    expected = [
        (i, reference.decode(ids or [], skip_special_tokens=False)) for i, ids in rows
    ]
    assert sorted(rows_of(decoded_df)) == sorted(expected)


@pytest.mark.parametrize("rows", [[], [(1, "")], [(1, "two words")] * 3])
def test_round_trip_handles_empty_input_and_duplicate_blocks(
    spark, byte_tokenizers, rows
):
    shared, _ = byte_tokenizers
    encoded_df = bpe.encode(make_documents_df(spark, rows), shared, block_bytes=1)
    assert rows_of(bpe.decode(encoded_df, shared).drop("ids")) == rows


def test_bpe_round_trip_job(spark, tiny_dir, byte_tokenizers):
    expected = []
    for doc_id, text in rows_of(
        run_sql(tiny_dir, "SELECT doc_id, text FROM documents")
    ):
        ids = np.array(encode_text(byte_tokenizers[1], text), "<u4")
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((doc_id, len(ids), *digests))
    assert sorted(rows_of(jobs.bpe_round_trip(spark, tiny_dir))) == sorted(expected)


@examples(deadline=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)), min_size=1
    ),
    st.integers(1, 40),
    st.sampled_from([0, 50, 90, 100]),
)
def test_block_encoding_round_trips_arbitrary_ids(values, repeats, percentile):
    ids = np.repeat(np.array(values, np.uint32), repeats)
    assert np.array_equal(
        decode_blocks(*encode_blocks(ids, percentile))[: len(ids)], ids
    )


def test_outliers_do_not_increase_block_bit_width():
    ids = 70_000 + np.arange(256, dtype=np.uint32) % 8
    ids[[3, 200]] = 4_000_000_000
    data, offsets = encode_blocks(np.tile(ids, 2))
    header_bytes = 7
    bit_plane_bytes = 3 * 32
    exception_bytes = 2 * (1 + 4)
    assert offsets.tolist() == [0, header_bytes + bit_plane_bytes + exception_bytes]
    assert np.array_equal(decode_blocks(data, offsets[1:]), ids)


def test_token_store_preserves_corpus_order(spark, word_tokenizers, tmp_path):
    shared, reference = word_tokenizers
    store = TokenStore(spark, str(tmp_path))
    store.write(make_documents_df(spark, ROWS), shared, end_id=1, shard_bytes=20_000)
    token_stream, expected = [], []
    for doc_id, text in normalize_rows(ROWS):
        ids = [*encode_text(reference, text), 1]
        expected.append((doc_id, len(token_stream), len(ids), pack_token_ids(ids)))
        token_stream += ids
    assert sorted(rows_of(store.documents())) == expected
    for start, stop in ((0, 1), (255, 257), (300, len(token_stream) + 5), (9, 9)):
        actual = b"".join(ids for _, ids in sorted(rows_of(store.between(start, stop))))
        assert np.frombuffer(actual, "<u4").tolist() == token_stream[start:stop]


def test_empty_store_is_readable_and_not_overwritten(spark, word_tokenizers, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(make_documents_df(spark, []), word_tokenizers[0], end_id=1)
    with pytest.raises(AnalysisException):
        store.write(make_documents_df(spark, [(1, "a")]), word_tokenizers[0], end_id=1)
    assert store.documents().count() == 0


def test_token_files_job(spark, tiny_dir, word_tokenizers):
    offset, expected = 0, []
    for doc_id, text in sorted(
        rows_of(run_sql(tiny_dir, "SELECT doc_id, text FROM documents"))
    ):
        ids = np.array([*encode_text(word_tokenizers[1], text), jobs.END_ID], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(rows_of(jobs.token_files(spark, tiny_dir))) == expected
