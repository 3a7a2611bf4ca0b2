"""Tests for task-level word hashing, shingling and MinHash signatures. All texts are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chattermap.llm import fingerprints, shingles
from chattermap.llm.arrays import RaggedArray
from chattermap.llm.fingerprints import MinHash
from tests.llm.corpora import generate_text, get_shingles

FRAGMENTS = [*"aAZ \t\n\x0b\x0c\r\x00\x08\x0e\x1c\x85\xa0éÉ👩", "abcdefg", "x" * 31]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]))
def test_splits_words_on_ascii_whitespace(texts, arrow_type):
    column = pa.array(["left out", *texts], arrow_type)[1:]
    word_hashes = shingles.hash_words(column)
    shingle_sets = shingles.shingle_sets(column)
    assert shingle_sets.sizes.tolist() == [len(get_shingles(text)) for text in texts]
    for i, text in enumerate(texts):
        words = pa.array(re.findall(rb"[^ \t-\r]+", text.encode().lower()), pa.binary())
        assert word_hashes[i].tolist() == shingles.string_hashes(words).tolist()


def test_signatures_are_independent_of_chunk_size_and_duplicate_shingles(monkeypatch):
    texts = pa.array(
        [
            "",
            *(generate_text(seed, 7 * seed) * 2 for seed in range(1, 30)),
            " ",
            "one",
            "",
        ]
    )
    expected = MinHash().signatures(shingles.shingle_sets(texts))
    monkeypatch.setattr(shingles, "_STRETCH_BYTES", 100)
    monkeypatch.setattr(fingerprints, "_STRETCH", 50)
    assert np.array_equal(MinHash().signatures(shingles.shingles(texts)), expected)


@pytest.mark.parametrize("union", [10, 200])
def test_signature_and_band_collision_rates_match_independent_hashes(union):
    num_pairs = 4000
    num_exclusive = union // 10
    minhash = MinHash()
    members = np.random.default_rng(0).integers(0, 2**64, (num_pairs, union), np.uint64)
    left, right = (
        RaggedArray.from_sizes(
            subset.ravel(), np.full(num_pairs, union - num_exclusive)
        )
        for subset in (members[:, num_exclusive:], members[:, :-num_exclusive])
    )
    estimates = (minhash.signatures(left) == minhash.signatures(right)).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert estimates.std() < 1.05 * np.sqrt(0.8 * 0.2 / minhash.permutations)
    band_matches = (minhash.keys(left).values == minhash.keys(right).values).reshape(
        num_pairs, -1
    )
    assert band_matches.mean() == pytest.approx(0.8**minhash.band_rows, abs=0.01)
    assert band_matches.any(axis=1).all()
