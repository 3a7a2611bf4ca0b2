"""Tests for substring deduplication against a brute-force sliding-window count."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chattermap.llm import jobs, substring_dedup
from chattermap.llm.anchors import split_into_segments
from chattermap.llm.arrays import RaggedArray
from chattermap.llm.burrows_wheeler import (
    concat_with_sentinels,
    compute_lcp_array,
    repeated_spans,
    build_suffix_array,
)
from chattermap.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    make_documents_df,
    edited,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import rows_of, run_sql


def byte_string_lists(min_size: int) -> st.SearchStrategy[list[bytes]]:
    byte_string = st.lists(
        st.sampled_from([0, 0, 1, 255]), min_size=min_size, max_size=60
    ).map(bytes)
    return st.lists(byte_string, min_size=1, max_size=6)


def make_ragged(strings: list[bytes]) -> RaggedArray:
    return RaggedArray.from_binary(pa.array(strings), np.uint8)


def sliding_windows(data: bytes, length: int) -> list[bytes]:
    return [data[start : start + length] for start in range(len(data) - length + 1)]


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return the ID, size, removed spans and retained bytes for each document."""
    rows = [(doc_id, text.encode()) for doc_id, text in normalize_rows(rows)]
    window_counts = Counter(
        hash(window) for _, data in rows for window in sliding_windows(data, length)
    )
    results = []
    for doc_id, data in rows:
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, length)):
            if window_counts[hash(window)] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(data), spans, retained))
    return sorted(results)


def run_substring_dedup(spark, rows: list[tuple], *options: int) -> list[tuple]:
    extra_columns = dict.fromkeys(
        ("key", "bytes", "copies", "spans", "anchor"), F.lit("extra")
    )
    results = remove_duplicate_substrings(
        make_documents_df(spark, rows).withColumns(extra_columns), *options
    ).collect()
    return sorted(
        (row[0], row[1], list(map(tuple, row[2])), bytes(row[3])) for row in results
    )


@given(byte_string_lists(0), st.integers(1, 12))
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(strings, limit):
    symbols = concat_with_sentinels(make_ragged(strings))
    suffix_array = build_suffix_array(symbols)
    suffixes = [symbols[start:].tolist() for start in suffix_array]
    assert suffixes == sorted(suffixes)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    assert (
        compute_lcp_array(symbols[suffix_array - 1], limit)
        == np.minimum(prefix_lengths, limit)
    ).all()


@given(byte_string_lists(12), st.integers(1, 12))
def test_segments_partition_windows_and_equal_windows_share_anchor(
    strings, anchor_size
):
    segments = pa.table(
        split_into_segments(make_ragged(strings), 12, anchor_size)
    ).to_pylist()
    anchors_by_window, windows = defaultdict(set), []
    for segment in segments:
        segment_windows = sliding_windows(
            strings[segment["owner"]][segment["start"] :][: segment["size"]], 12
        )
        assert max(Counter(segment_windows).values()) <= segment["sightings"]
        windows += segment_windows
        for window in segment_windows:
            anchors_by_window[window].add(segment["anchor"])
    assert windows == [
        window for string in strings for window in sliding_windows(string, 12)
    ]
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


def test_dedup_job_matches_brute_force(spark, sample_dir):
    rows = rows_of(run_sql(sample_dir, "SELECT doc_id, text FROM documents"))
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_dedup(rows, 400)
    ]
    assert sorted(rows_of(jobs.substring_dedup(spark, sample_dir))) == expected


def test_edge_case_rows_and_min_length_boundary(spark):
    exact, short, halves, inner = (generate_text(seed, 200) for seed in range(20, 24))
    texts = [
        *(f"{delimiter}{exact[:400]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{short[:399]}{delimiter}" for delimiter in "34"),
        halves[:300],
        halves[300:600],
        halves[:600],
        f"é{inner[:450]}é è{inner[:450]}è",
        "ab" * 201,
        "cd" * 200 + "c",
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts, start=100),
        (100, generate_text(24, 200)),
    ]
    actual = run_substring_dedup(spark, rows)
    assert actual == brute_force_dedup(rows, 400)
    spans_by_doc = {
        doc_id: spans for doc_id, _, spans, _ in actual if spans and doc_id >= 100
    }
    assert spans_by_doc == {
        100: [(1, 401)],
        101: [(1, 401)],
        107: [(2, 453), (457, 908)],
        108: [(0, 402)],
    }


def test_block_size_stays_bounded_on_skewed_input(spark, monkeypatch):
    def checked_repeated_spans(strings, copies, length):
        assert len(strings.values) < 3 * 2000
        return repeated_spans(strings, copies, length)

    monkeypatch.setattr(substring_dedup, "repeated_spans", checked_repeated_spans)
    passage = generate_text(30, 40)
    line = generate_text(31, 20)[:48]
    rng = random.Random(0)
    texts = [
        *(
            f"{generate_text(seed, 9)} {passage} {generate_text(seed + 1000, 9)}"
            for seed in range(100, 400)
        ),
        *(
            f"{generate_text(seed, 9)} {line} {generate_text(seed + 1000, 9)}"
            for seed in range(400, 700)
        ),
        *(edited(generate_text(32, 60), seed, 3) for seed in range(300)),
        *("".join(rng.choices("ab", [30, 1], k=150)) for _ in range(50)),
        *[generate_text(33, 50)] * 600,
    ]
    rows = [*enumerate(texts), *[(-1, generate_text(34, 30))] * 300]
    assert run_substring_dedup(spark, rows, 50, 2000) == brute_force_dedup(rows, 50)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "ab"), (3, "bc")]])
def test_empty_input_and_single_byte_duplicates(spark, rows):
    assert run_substring_dedup(spark, rows, 1) == brute_force_dedup(rows, 1)
