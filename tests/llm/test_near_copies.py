"""Tests for bottom-k and MinHash near-duplicate clustering against an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from chattermap.llm import jobs, joins, linking
from chattermap.llm.arrays import RaggedArray
from chattermap.llm.components import LINK_SCHEMA, connected_components
from chattermap.llm.fingerprints import MinHash
from chattermap.llm.near_dedup import (
    BottomK,
    drop_near_duplicates,
    find_near_duplicates,
)
from chattermap.llm.parities import find_candidate_groups, parity_bitmap
from chattermap.llm.shingles import shingle_sets
from chattermap.operators import skew
from chattermap.sources.workspace import ScratchDirectory
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents_df,
    edited,
    normalize_rows,
    make_near_duplicate_rows,
    generate_text,
    get_shingles,
)
from tests.support import rows_of, run_sql

ROWS = make_near_duplicate_rows()


@pytest.fixture
def as_on_large_tables(settings, monkeypatch):
    """Disable auto-broadcast joins and partition coalescing, and lower the hot-key threshold."""
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 20)
    monkeypatch.setattr(linking, "SCREEN_DOCUMENTS", 100)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def expected_components(rows: list[tuple], threshold: str) -> list[tuple]:
    components = brute_force_components(rows, threshold)
    return [
        (i, len(get_shingles(text)), components[i], components[i] == i)
        for i, text in normalize_rows(rows)
    ]


def make_templated_rows(num_rows: int, num_values: int) -> list[tuple[int, str]]:
    """Build pages from a 200-word template whose ten slots each take one of ``num_values`` values."""
    rng = random.Random(0)
    words = [f"word{i}" for i in range(200)]
    rows = []
    for doc_id in range(num_rows):
        words[10::20] = [f"value{rng.randrange(num_values)}" for _ in range(10)]
        rows.append((doc_id, " ".join(words)))
    return rows


def test_components_match_brute_force_with_salted_joins(
    spark, as_on_large_tables, monkeypatch
):
    salted_keys = set()
    original_join = skew.KeyLoad.join

    def spy_join(key_load, *args):
        salted_keys.update([key_load.key] if key_load.salts else [])
        return original_join(key_load, *args)

    monkeypatch.setattr(skew.KeyLoad, "join", spy_join)
    result_df = find_near_duplicates(make_documents_df(spark, ROWS), 0.85)
    assert sorted(rows_of(result_df)) == expected_components(ROWS, "0.85")
    assert {"digest", "bucket", "anchor", "crew"} <= salted_keys


def test_components_match_brute_force_on_templated_pages(spark):
    rows = make_templated_rows(500, 4)
    expected = expected_components(rows, "0.85")
    assert 20 < sum(is_kept for *_, is_kept in expected) < 400
    assert (
        sorted(rows_of(find_near_duplicates(make_documents_df(spark, rows), 0.85)))
        == expected
    )


def test_tile_payload_stays_small_for_templated_pages(spark, monkeypatch):
    payload_bytes, original_tiles = [], linking._tiles

    def spy_tiles(df, *payload_columns):
        tiles_df = original_tiles(df, *payload_columns)
        size_expr = (
            "length(bitmap)" if "bitmap" in payload_columns else "8 * size(shingles)"
        )
        payload_bytes[-1] += tiles_df.selectExpr(
            f"coalesce(sum({size_expr}), 0)"
        ).first()[0]
        return tiles_df

    monkeypatch.setattr(linking, "_tiles", spy_tiles)
    for num_rows in (2000, 8000):
        payload_bytes.append(0)
        rows = make_templated_rows(num_rows, 20)
        assert (
            find_near_duplicates(make_documents_df(spark, rows), 0.85).count()
            == num_rows
        )
        assert payload_bytes[-1] < 0.1 * sum(len(text) for _, text in rows)
    assert payload_bytes[1] < 4.5 * payload_bytes[0]


@examples(deadline=None)
@given(st.integers(1, 700), st.integers(0, 300), st.integers(0, 300))
def test_bitmap_filter_keeps_pairs_exactly_at_threshold(overlap, left_only, right_only):
    members = np.random.default_rng(overlap).integers(
        0, 2**64, left_only + overlap + right_only, np.uint64
    )
    sets = members[: left_only + overlap], members[left_only:]
    bitmaps = RaggedArray.from_binary(pa.array(map(parity_bitmap, sets)), np.uint64)
    sizes = np.array([len(hashes) for hashes in sets])
    is_query = np.array([True, False])
    assert (
        len(
            set(
                find_candidate_groups(
                    bitmaps, sizes, is_query, ~is_query, (overlap, len(members))
                )
            )
        )
        == 1
    )


def test_lsh_clusters_match_brute_force(spark):
    components = brute_force_components(ROWS, "0.8")
    result_df = MinHash().classes(make_documents_df(spark, ROWS))
    assert sorted(rows_of(result_df)) == [
        (doc_id, components[doc_id]) for doc_id, _ in normalize_rows(ROWS)
    ]


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    specs = [("a", 17), ("a", 20), ("b", 849), ("b", 1000), ("c", 850), ("c", 1000)]
    documents_df = make_documents_df(
        spark, [(i, make_text(*spec)) for i, spec in enumerate(specs)]
    )
    deduped = drop_near_duplicates(documents_df, 0.85).toArrow()
    assert deduped.column_names == documents_df.columns
    assert sorted(deduped["doc_id"].to_pylist()) == [0, 2, 3, 4]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0
    assert MinHash().fingerprints(make_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, sample_dir):
    rows = rows_of(run_sql(sample_dir, "SELECT doc_id, text FROM documents"))
    assert sorted(rows_of(jobs.near_dedup(spark, sample_dir))) == expected_components(
        rows, "0.85"
    )


def test_bottom_k_estimate_matches_union_sketch():
    texts = [
        edited(generate_text(1, num_words), num_words, num_words // 15)
        for num_words in range(5, 200, 6)
    ]
    sets = shingle_sets(pa.array(texts))
    for i in (3, 10, 25):
        pairs = [(set(sets[i]), set(sets[j])) for j in range(len(sets))]
        expected = [np.mean([v in a & b for v in sorted(a | b)[:64]]) for a, b in pairs]
        assert BottomK().estimate(sets[i], sets) == pytest.approx(expected)


def test_connected_components_map_long_chains_and_hubs_to_min_id(
    spark, as_on_large_tables
):
    chain = random.Random(0).sample(range(3000), 3000)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, leaf) for leaf in range(5000, 7000)),
        (8000, 8000),
    ]
    with ScratchDirectory(spark, "test") as scratch:
        actual = rows_of(
            connected_components(spark.createDataFrame(edges, LINK_SCHEMA), scratch)
        )
    expected = dict.fromkeys(range(1, 3000), 0) | dict.fromkeys(
        [*range(5001, 7000), 9999], 5000
    )
    assert sorted(actual) == sorted(expected.items())


def test_minhash_estimates_jaccard_similarity(spark):
    base = generate_text(1, 40_000)
    minhash = MinHash()
    pairs = [
        (base, edited(base, 0, num_edits)) for num_edits in (0, 500, 2000, 6000, 30_000)
    ]
    pairs += [
        (base.upper(), base.replace(" ", "\n")),
        *((text, text or " ") for text in EDGE_CASE_TEXTS),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string").selectExpr(
        "*", "0 near_other"
    )
    for pair, (*fingerprints, similarity) in zip(
        pairs, minhash.fingerprints(pairs_df, "one", "other").collect()
    ):
        left, right = (get_shingles(text or "") for text in pair)
        if left == right:
            assert similarity == 1 and fingerprints[0] == fingerprints[1]
        else:
            assert similarity == pytest.approx(
                len(left & right) / len(left | right), abs=0.13
            )
