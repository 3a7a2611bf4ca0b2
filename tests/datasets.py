"""Small test datasets. All rows, including the malformed ones, are synthetic."""

import json
import random
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chattermap.sources.inputs import normalise_posts, normalise_reactions

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "posts": {
        "fid": _ID,
        "hash": _TEXT,
        "text": _TEXT,
        "timestamp_s": _ID,
        "parent_cast_id": _TEXT,
    },
    "reactions": {
        "target_cast_id": _TEXT,
        "reaction_type": _TEXT,
        "timestamp_s": _ID,
        "fid": _ID,
    },
    "token_vectors": {"token": _TEXT, "embedding": pa.list_(pa.float32())},
    "author_vectors": {
        "user_id": _ID,
        "embedding": pa.list_(pa.float64()),
        "cast_count": _ID,
    },
    "author_clusters": {"user_id": _ID, "cluster": _ID},
    "model_replies": {
        "run_id": _ID,
        "cluster": _ID,
        "attempt": pa.int32(),
        "response": _TEXT,
    },
}

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
# 2024-03-10 02:30:00, which falls in the DST gap of the test session's time zone.
DST_GAP_TIMESTAMP = 100_578_600


def table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    fields = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def write(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write a dataset as Parquet files and return its directory. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def make_posts_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame of normalised posts."""
    return normalise_posts(spark.createDataFrame(table("posts", rows)))


def make_reactions_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame of normalised reactions."""
    return normalise_reactions(spark.createDataFrame(table("reactions", rows)))


def make_vectors_df(spark: SparkSession, vectors, clusters=None) -> DataFrame:
    """Build an embeddings DataFrame with row index as ``user_id`` and an optional ``cluster``."""
    columns = {
        "user_id": np.arange(len(vectors)),
        "embedding": list(np.asarray(vectors, float)),
    }
    if clusters is not None:
        columns["cluster"] = np.asarray(clusters)
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_blobs(
    groups: int, size: int, noise: float = 0.1
) -> tuple[np.ndarray, np.ndarray]:
    """Generate well-separated Gaussian blobs and return the vectors and their labels."""
    labels = np.arange(groups * size) % groups
    offsets = np.random.default_rng(7).normal(
        scale=noise, size=(len(labels), groups + 2)
    )
    return 10 * np.eye(groups + 2)[labels] + offsets, labels


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, extreme values and hot keys (1/3 of rows)."""
    rng = random.Random(11)
    words = "alpha beta gamma delta omega caf\xe9 мир x\xb2 42 a_b up down".split()
    token_vectors = {word: [rng.gauss(0, 1) for _ in range(64)] for word in words}
    token_vectors["down"] = [-value for value in token_vectors["up"]]
    fids = [None, -3, 0, 2**40, 2**63 - 1, *range(1, 26)]
    edge_times = [
        None,
        0,
        -1,
        DST_GAP_TIMESTAMP,
        2**63 - 1,
        -(2**63),
        251_792_841_599,
        251_792_841_600,
    ]
    edge_times += [
        -63_745_056_000,
        -63_745_056_001,
        99_791_999,
        99_792_000,
        105_062_400,
    ]
    edge_texts = [
        None,
        "",
        "   ",
        "short",
        "no known word here",
        "up down up down",
        "!?!?!?!?!?!?",
    ]
    edge_texts += [
        "alpha beta " * 3000 + "omega",
        'ALPHA, "beta"\r\n\\gamma 100%s @x http://y\0z',
    ]

    def random_fid() -> int | None:
        return 1 if rng.random() < 1 / 3 else rng.choice(fids)

    def random_timestamp() -> int | None:
        typical = (
            97_000_000
            + rng.randrange(4) * 2_700_000
            + rng.choice([0, 1, 86_399, 86_400])
        )
        return rng.choice(edge_times) if rng.random() < 0.2 else typical

    def random_hash() -> str | None:
        key = "0xbad" if rng.random() < 1 / 3 else f"0xa{rng.randrange(300):x}"
        edge_keys = [
            key.upper(),
            f" {key}{IDEOGRAPHIC_SPACE}",
            f"{NO_BREAK_SPACE}{key}",
            f"\t{key}",
            "",
            " ",
            None,
        ]
        return rng.choice(edge_keys) if rng.random() < 0.2 else key

    def random_cast_id() -> str | None:
        target_hash = random_hash()
        return (
            target_hash
            and rng.choice(["7:", "7:", "7:", "", ":", "1:2:"]) + target_hash
        )

    def random_text() -> str | None:
        typical = rng.choice([" ", ", ", NO_BREAK_SPACE]).join(
            rng.choices(words, k=rng.randint(2, 7))
        )
        return rng.choice(edge_texts) if rng.random() < 0.2 else typical

    def random_parent_id() -> str | None:
        return rng.choice([None, "", "5:", random_cast_id(), random_cast_id()])

    def random_vector() -> list[float]:
        return [rng.gauss(0, 0.1) for _ in range(64)]

    posts = [
        (
            random_fid(),
            random_hash(),
            random_text(),
            random_timestamp(),
            random_parent_id(),
        )
        for _ in range(900)
    ]
    reaction_types = [
        "Like",
        "Like",
        "Like",
        "Recast",
        "Recast",
        "like",
        "Like ",
        "",
        None,
    ]
    reactions = [
        (random_cast_id(), rng.choice(reaction_types), random_timestamp(), random_fid())
        for _ in range(1500)
    ]

    users = [*fids[1:20], *range(100, 130)]
    shared_vector = random_vector()
    vectors = [
        shared_vector if rng.random() < 1 / 3 else random_vector() for _ in users
    ]
    clusters = [(user, rng.choice([-1, 0, 3, 2**35])) for user in users[2:-3]]
    clusters += [(users[-1], 70), (25, 80)]
    return {
        "posts": posts + rng.choices(posts, k=100),
        "reactions": reactions + rng.choices(reactions, k=150),
        "token_vectors": list(token_vectors.items()),
        "author_vectors": [(*pair, rng.randint(1, 9)) for pair in zip(users, vectors)],
        "author_clusters": clusters,
        "model_replies": _make_edge_case_replies(rng),
    }


def _make_edge_case_replies(rng: random.Random) -> list[tuple]:
    strings = [
        "Two words",
        " two WORDS ",
        "",
        'a,"b"\n\\c\r\nd\re',
        "one",
        "caf\xe9 au lait",
    ]
    values = [*strings, *strings, None, 5, ["listed"], {"label": "nested"}]

    def random_topic() -> object:
        topic = {"label": rng.choice(values), "explanation": rng.choice(values)}
        return rng.choice([topic, topic, topic, {}, "bare", None])

    def random_response() -> str | None:
        topics = rng.choice(
            [[random_topic() for _ in range(rng.randrange(7))]] * 5 + [None, "text", {}]
        )
        key = rng.choice(["cluster_theme"] * 4 + ["Cluster_Theme"])
        valid = json.dumps({key: rng.choice(values), "topics": topics})
        invalid = [
            None,
            "",
            "no json",
            valid[:-1] + ",}",
            valid + valid,
            "{'a': 1}",
            '{"a": "\n"}',
            "} {",
        ]
        return rng.choice(
            [valid, f"```json\n{valid}\n```", rng.choice(invalid), rng.choice(invalid)]
        )

    replies = [
        (run_id, cluster, attempt, random_response())
        for run_id in range(3, 12)
        for cluster in (-1, 0, 1, 2, 3, 70, 2**35)
        for attempt in range(1, 5)
        if rng.random() < 0.8
    ]
    return replies + rng.choices(replies, k=20)
