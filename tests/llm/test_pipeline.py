"""Tests that each stage of the corpus pipeline consumes the previous stage's output."""

import re

import pytest

import corpus_pipeline
from chattermap.llm.corpus import read_corpus_table
from chattermap.sources.stages import StageStore
from tests.llm.corpora import (
    brute_force_components,
    make_documents_df,
    make_edge_case_rows,
)
from tests.support import rows_of

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    store = StageStore(spark, str(tmp_path))
    stage_dfs = [
        store.latest(name).tables["rows"] for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    input_dtypes = read_corpus_table(spark, sample_dir, "documents").dtypes
    assert all(df.dtypes == input_dtypes for df in stage_dfs)
    filtered, exact_deduped, near_deduped = (
        dict(rows_of(df.select("doc_id", "text"))) for df in stage_dfs
    )

    labels = rows_of(
        read_corpus_table(spark, sample_dir, "labels").select("doc_id", "quality")
    )
    assert sum(
        (doc_id in filtered) != quality for doc_id, quality in labels
    ) <= 0.01 * len(labels)
    min_id_by_text = {
        re.sub(r"[\x20\x09-\x0D]+", " ", filtered[i]): i
        for i in sorted(filtered, reverse=True)
    }
    assert set(exact_deduped) == set(min_id_by_text.values())
    assert set(near_deduped) == set(
        brute_force_components(list(exact_deduped.items()), "0.8").values()
    )
    assert len(filtered) > len(exact_deduped) > len(near_deduped)
    assert {doc_id for (doc_id,) in rows_of(packed_df.select("doc_id"))} == set(
        near_deduped
    )


@pytest.mark.parametrize(
    "rows, survivors", [([], 0), (make_edge_case_rows(), 14)], ids=["empty", "odd"]
)
def test_handles_empty_and_edge_case_corpora(spark, tmp_path, rows, survivors):
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    empty_labels_df = spark.createDataFrame([], "doc_id long, quality int")
    empty_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").count()
        == survivors
    )


@pytest.mark.parametrize("stopped", range(len(STAGE_NAMES)))
def test_resumes_from_failed_stage_and_recomputes_when_corpus_changes(
    spark, tmp_path, monkeypatch, stopped
):
    called_stages, failing_indices = [], {stopped}

    def make_stub_stage(index: int):
        """Build a stub stage that drops one id and can fail while its output is being written."""

        def run_stage(_spark, documents_df, _data_dir):
            called_stages.append(STAGE_NAMES[index])
            assertion_expr = f"assert_true(doc_id < 9 OR {index not in failing_indices}, 'stopped') IS NULL"
            return documents_df.where(f"doc_id != {index} AND {assertion_expr}")

        return run_stage

    def write_corpus(num_rows: int) -> None:
        documents_df = spark.range(num_rows).toDF("doc_id")
        documents_df.write.parquet(f"{tmp_path}/documents.parquet", "overwrite")

    def run_pipeline() -> list[int]:
        called_stages.clear()
        result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/output")
        return sorted(doc_id for (doc_id,) in rows_of(result_df))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(n, make_stub_stage(i)) for i, n in enumerate(STAGE_NAMES)],
    )
    write_corpus(10)
    with pytest.raises(Exception, match="stopped"):
        run_pipeline()
    failing_indices.clear()
    assert (run_pipeline(), called_stages) == (
        list(range(4, 10)),
        STAGE_NAMES[stopped:],
    )
    assert (run_pipeline(), called_stages) == (list(range(4, 10)), [])
    write_corpus(12)
    assert (run_pipeline(), called_stages) == (list(range(4, 12)), STAGE_NAMES)
