"""Shared scratch storage that survives executor loss, and helpers to run and persist DataFrames."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from typing import Self
from urllib.parse import urlparse
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chattermap.sources.versions import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CONCURRENT_ACTIONS = 5


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, under the one that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chattermap-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    # Re-alias the columns: without AQE, Spark can fail to join a checkpoint to its source.
    return frame.toDF(*frame.columns).checkpoint()


class ScratchDirectory:
    """A temporary directory for a job's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, prefix)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        fs, path = resolve_hadoop_path(self._spark, self._folder)
        fs.delete(path, True)

    def table(self, frame: DataFrame, release_shuffles: bool = True) -> DataFrame:
        """Like ``materialize``, but via Parquet, so that Spark has accurate size statistics.

        A checkpoint keeps the size estimate, which iterative self-joins square repeatedly until
        planning takes longer than execution. ``release_shuffles`` deletes the write's shuffle files
        immediately by changing a session-wide setting, so it is unsafe with concurrent jobs.
        """
        path = f"{self._folder}/{uuid4().hex}"
        shuffle_cleanup = setting(self._spark, SHUFFLE_CLEANUP_SETTING, "true")
        with shuffle_cleanup if release_shuffles else nullcontext():
            frame.write.parquet(path, compression="zstd")
        return self._spark.read.schema(frame.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark SQL setting for the actions in a ``with`` block."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def force_evaluation(frame: DataFrame) -> None:
    """Evaluate every row and column of a DataFrame on the executors and discard the result."""
    frame.write.save(format="noop", mode="append")


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, since a small action leaves most cores idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for repeated reads in a ``with`` block. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
