"""Tests for exact deduplication and dropping documents by id."""

import re

import pytest
from pyspark.sql import functions as F

from chattermap.llm import jobs, selection
from chattermap.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan, rows_of, run_sql

LONG_TEXT = generate_text(5, 400)
ROWS = make_edge_case_rows() + [
    (100, LONG_TEXT + " x"),
    (101, LONG_TEXT + " y"),
    (102, LONG_TEXT.replace(" ", "\n ") + "\tx"),
    (103, "x " + LONG_TEXT),
    *((doc_id, "the same") for doc_id in range(200, 600)),
]


def expected_groups() -> list[list[int]]:
    groups = {}
    for doc_id, text in normalize_rows(ROWS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text), []).append(doc_id)
    return list(groups.values())


def test_groups_duplicates_by_full_normalized_text(spark):
    expected = [
        (i, ids[0], len(ids), i == ids[0]) for ids in expected_groups() for i in ids
    ]
    assert sorted(
        rows_of(find_exact_duplicates(make_documents_df(spark, ROWS)))
    ) == sorted(expected)


def test_keeps_one_row_per_group_with_all_columns(spark):
    documents_df = make_documents_df(spark, ROWS)
    deduped = drop_exact_duplicates(documents_df).toArrow()
    assert deduped.column_names == documents_df.columns and set(
        deduped["kept"].to_pylist()
    ) == {"extra"}
    assert sorted(deduped["doc_id"].to_pylist()) == sorted(
        ids[0] for ids in expected_groups()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_job_matches_reference_sql_and_uses_no_python_udfs(spark, sample_dir):
    result_df = jobs.exact_dedup(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    assert_same_rows(result_df, run_sql(sample_dir, jobs.EXACT_DEDUP_SQL))


@pytest.mark.parametrize(
    "max_pages, most_flagged", [(selection.MAX_PAGES, 22_000), (1, 100_000)]
)
def test_id_filter_has_no_false_negatives_even_when_full(
    spark, monkeypatch, max_pages, most_flagged
):
    monkeypatch.setattr(selection, "MAX_PAGES", max_pages)
    ids_df = spark.range(-50_000, 50_000).toDF("doc_id")
    excluded_df = ids_df.where("doc_id % 5 = 0").select(F.col("doc_id").cast("int"))
    flagged_df = selection.flag_possible_matches(ids_df, excluded_df).where("possible")
    assert 20_000 <= flagged_df.count() < most_flagged
    assert_same_rows(
        selection.without(ids_df, excluded_df), ids_df.where("doc_id % 5 != 0")
    )
