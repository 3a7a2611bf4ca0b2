"""Tests for reading, validating and normalising the inputs."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chattermap.functions.times import format_iso_timestamp
from chattermap.plans.inputs import dataset_profile, scan_posts
from chattermap.sources.inputs import Dataset, InputError
from tests import datasets
from tests.datasets import NO_BREAK_SPACE, DST_GAP_TIMESTAMP, IDEOGRAPHIC_SPACE
from tests.support import rows_of

POST = (1, "0xA", "hello", 60, None)


def write_posts(data_dir, **overrides) -> str:
    columns = {
        **datasets.table("posts", [POST]).to_pydict(),
        "parent_cast_id": [""],
        **overrides,
    }
    output_columns = {
        name: values for name, values in columns.items() if values is not None
    }
    pq.write_table(pa.table(output_columns), data_dir / "posts.parquet")
    return str(data_dir)


def test_missing_file_error_names_file(spark, tmp_path):
    with pytest.raises(InputError, match="reactions.parquet"):
        dataset_profile(spark, write_posts(tmp_path))


def test_missing_column_error_names_column(spark, tmp_path):
    with pytest.raises(InputError, match="posts.parquet has no column parent_cast_id"):
        scan_posts(spark, write_posts(tmp_path, parent_cast_id=None))


def test_type_mismatch_error_names_column(spark, tmp_path):
    with pytest.raises(InputError, match="hash .* is bigint, not string"):
        scan_posts(spark, write_posts(tmp_path, hash=[7]))


@pytest.mark.parametrize(
    "stored, seconds",
    [
        (2.5, 2),
        (3.5, 4),
        ("61", 61),
        ("1.7", 2),
        (Decimal("9.9"), 10),
        ("x", None),
        (1e30, None),
    ],
)
def test_timestamps_are_coerced_to_integer_seconds(spark, tmp_path, stored, seconds):
    data = Dataset(
        spark, write_posts(tmp_path, timestamp_s=[stored], extra=["ignored"])
    )
    assert data.posts.first().timestamp_s == seconds


def test_raw_export_columns_are_mapped_to_canonical_names(spark, tmp_path):
    casts = {
        "Fid": [1],
        "Hash": ["0xA"],
        "Text": ["x"],
        "Timestamp": [5],
        "ParentCastId": ["0xB"],
    }
    reactions = {"TargetCastId": ["1:0xA"], "ReactionType": ["Like"], "Timestamp": [6]}
    pq.write_table(pa.table(casts), tmp_path / "casts.parquet")
    pq.write_table(pa.table(reactions), tmp_path / "reactions.parquet")
    data = Dataset(spark, str(tmp_path), posts=str(tmp_path / "casts.parquet"))

    assert rows_of(data.posts.select("fid", "post_key", "parent_key")) == [
        (1, "0xa", "0xb")
    ]
    assert rows_of(data.reactions.select("post_key", "fid")) == [("0xa", None)]
    with pytest.raises(InputError, match="no column fid"):
        data.account_reactions.count()


def test_key_normalisation_strips_only_space_padding_and_first_prefix(spark):
    expected = {
        f"9:{NO_BREAK_SPACE}0xAB{IDEOGRAPHIC_SPACE} ": "0xab",
        "0xAB": "0xab",
        "9:\t0xab\n": "\t0xab\n",
        "1:2:0xab": "2:0xab",
        "9:": "",
        " ": "",
        "": None,
        None: None,
    }
    posts = datasets.make_posts_df(
        spark, [(1, "h", "t", 0, parent) for parent in expected]
    )
    assert dict(rows_of(posts.select("parent_cast_id", "parent_key"))) == expected


def test_timestamps_use_2021_epoch_regardless_of_session_time_zone(spark):
    expected = {
        0: datetime(2021, 1, 1),
        DST_GAP_TIMESTAMP: datetime(2024, 3, 10, 2, 30),
        -63_745_056_000: datetime(1, 1, 1),
        -63_745_056_001: None,
        251_792_841_599: datetime(9999, 12, 31, 23, 59, 59),
        251_792_841_600: None,
    }
    posts = datasets.make_posts_df(
        spark, [(1, "h", "t", seconds, None) for seconds in expected]
    )
    actual = rows_of(
        posts.select("timestamp_s", "datetime", format_iso_timestamp("datetime"))
    )
    assert set(actual) == {(s, dt, dt and dt.isoformat()) for s, dt in expected.items()}
