"""Tests for tables, reports, stages and shared scratch storage."""

import csv
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from chattermap.functions.columns import aggregate_columns
from chattermap.sources import tables
from chattermap.sources.stages import StageStore
from chattermap.sources.tables import Batch
from chattermap.sources.workspace import (
    CHECKPOINT_SETTING,
    ScratchDirectory,
    materialize,
    get_checkpoint_dir,
)
from tests.support import read_json_records, read_report_text, rows_of


def make_edge_case_texts() -> list[str]:
    fragments = [
        *'a ,"\\\n\r\t#\0\x85',
        "\r\n",
        '""',
        "\N{LINE SEPARATOR}",
        "\N{ROCKET}",
        "null",
    ]
    rng = random.Random(5)
    return fragments + [
        "".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(2000)
    ]


def sum_by_id(rows):
    return rows.groupBy("id").agg(*aggregate_columns("sum", "n"))


def make_failing_df(spark):
    return spark.range(3).selectExpr("IF(id < 2, id, raise_error('disk full')) AS id")


def test_csv_round_trips_special_characters_in_spark_and_python(spark, output):
    texts = [*make_edge_case_texts(), "", None]
    df = spark.createDataFrame(
        pa.table({"text": texts, "id": range(len(texts)), "last": texts})
    )
    stored_df = output.csv("texts").replace(df.coalesce(1))
    assert rows_of(stored_df.fillna("")) == rows_of(df.fillna(""))
    header, *records = csv.reader(
        io.StringIO(read_report_text(output.csv("texts")), newline="")
    )
    assert header == ["text", "id", "last"]
    assert records == [[text or "", str(i), text or ""] for i, text in enumerate(texts)]


def test_json_round_trips_special_characters_and_nulls(spark, output):
    records = [
        {"text": text, "score": 0.1 + 0.2}
        for text in [*make_edge_case_texts(), "", None]
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(records))
    assert rows_of(output.json("texts").replace(df.coalesce(1))) == rows_of(df)
    assert read_json_records(output.json("texts")) == records


@pytest.mark.parametrize("kind", ["table", "csv", "json"])
def test_replace_overwrites_atomically(spark, output, kind):
    def get_target():
        return getattr(output, kind)("numbers")

    get_target().replace(spark.range(5))
    with pytest.raises(Exception, match="disk full"):
        get_target().replace(make_failing_df(spark))
    assert get_target().read().count() == 5
    get_target().replace(spark.range(7, 9))
    assert rows_of(get_target().read()) == [(7,), (8,)]
    get_target().withdraw()
    with pytest.raises(FileNotFoundError):
        get_target().read()


def test_writer_deletes_only_its_own_old_versions(spark, output):
    output.table("numbers").replace(spark.range(1))
    table = output.table("numbers")
    Path(table.folder, "notes.txt").write_text("not ours")
    for _ in range(4):
        table.replace(spark.range(1))
    remaining = sorted(entry.name for entry in Path(table.folder).iterdir())
    assert remaining == ["notes.txt", "v00000001", "v00000004", "v00000005"]


def test_batches_are_merged_exactly_once_and_compacted(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_COMPACTION", 2)
    table = output.merging_table("sums", sum_by_id)
    for batch_id in range(7):
        batch_df = spark.range(2).selectExpr("id", f"{10**batch_id}L AS n")
        assert table.add(batch_df, Batch("feed", batch_id))
        assert not table.add(batch_df, Batch("feed", batch_id))
    with pytest.raises(RuntimeError, match="checkpoint lost"):
        table.add(batch_df, Batch("feed", 2))
    assert rows_of(table.read()) == [(0, 1_111_111), (1, 1_111_111)]
    assert len(table.locations()) == 3
    assert table.last_batch().first().n == 1_000_000


@pytest.mark.parametrize("kind", ["csv", "json"])
def test_report_path_contains_only_latest_successful_write(spark, output, kind):
    for df in (spark.range(5), spark.range(7, 9)):
        getattr(output, kind)("cluster_themes").replace(df)
    with pytest.raises(Exception, match="disk full"):
        getattr(output, kind)("cluster_themes").replace(make_failing_df(spark))
    path = f"{output.folder}/topics/cluster_themes.{kind}"
    assert rows_of(spark.read.load(path, kind, header=True, inferSchema=True)) == [
        (7,),
        (8,),
    ]


def test_report_does_not_overwrite_unmanaged_file(spark, output):
    report = output.csv("numbers")
    Path(output.folder).mkdir()
    Path(report.path).write_text("not ours")
    with pytest.raises(FileExistsError):
        report.replace(spark.range(1))
    assert Path(report.path).read_text() == "not ours"


class TestStages:
    @pytest.fixture(autouse=True)
    def store(self, spark, tmp_path):
        self.spark, self.folder, self.computed = spark, tmp_path, 0

    def request(self, size: int, reuse: bool = True):
        def compute():
            self.computed += 1
            return {"numbers": self.spark.range(size, numPartitions=2)}

        stage = StageStore(self.spark, str(self.folder)).run(
            "step", {"size": size}, compute, reuse
        )
        assert rows_of(stage.tables["numbers"]) == [(number,) for number in range(size)]
        return stage

    def test_saved_stage_is_reused_only_when_requested(self):
        reused = [self.request(4, reuse).reused for reuse in (True, True, False)]
        assert reused == [False, True, False] and self.computed == 2

    def test_changed_settings_invalidate_saved_stage(self):
        assert [self.request(size).reused for size in (4, 2, 2, 4)] == [
            False,
            False,
            True,
            False,
        ]

    @pytest.mark.parametrize(
        "pattern, damage",
        [
            ("part-*.parquet", lambda content: content[:-9]),
            ("part-*.parquet", lambda content: content[:4] + bytes(20) + content[24:]),
            ("_manifest.json", lambda content: b"{"),
        ],
        ids=["cut off", "overwritten", "manifest"],
    )
    def test_corrupt_stage_is_logged_and_recomputed(self, pattern, damage, caplog):
        self.request(4)
        # Simulate file corruption.
        file = next(self.folder.rglob(pattern))
        file.write_bytes(damage(file.read_bytes()))
        assert [self.request(4).reused for _ in range(2)] == [False, True]
        assert "Stage step is unreadable" in caplog.text

    def test_partially_written_stage_is_not_reused(self):
        stage_tables = {
            "numbers": self.spark.range(4),
            "more": make_failing_df(self.spark),
        }
        with pytest.raises(Exception, match="disk full"):
            StageStore(self.spark, str(self.folder)).run(
                "step", {"size": 4}, lambda: stage_tables, True
            )
        assert not self.request(4).reused


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3
    )


def test_scratch_tables_are_deleted_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    with ScratchDirectory(spark, "fleeting") as scratch:
        assert scratch.table(spark.range(3)).count() == 3 and any(
            checkpoint_dir.glob("*/fleeting-*")
        )
    assert not any(checkpoint_dir.glob("*/fleeting-*"))


def test_non_local_master_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
