"""Persisted stage outputs, so that a long analysis can be resumed or partially rerun."""

import hashlib
import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chattermap.sources.versions import VersionStore, resolve_hadoop_path
from chattermap.sources.workspace import force_evaluation, run_concurrently

logger = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]
Settings = Mapping[str, Any]


@dataclass(frozen=True)
class Stage:
    """A stage's output tables and the settings that produced them.

    ``token`` uniquely identifies the computation, and ``version`` is its directory name. A stage
    without tables is not persisted, so both are None.
    """

    name: str
    tables: Tables
    settings: Settings
    token: str | None
    version: str | None
    reused: bool

    @property
    def fingerprint(self) -> str:
        """Hash of the settings, included in the settings of downstream stages."""
        return _fingerprint(self.settings)


class StageStore:
    """A directory of stages, each a group of Parquet tables that is committed atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def run(
        self, name: str, settings: Settings, compute: Callable[[], Tables], reuse: bool
    ) -> Stage:
        """Compute and save a stage, or load the saved one if ``reuse`` is set.

        A saved stage is reused only if it is complete, readable and has matching settings.
        """
        if reuse:
            try:
                stage = self.latest(name)
            except (
                OSError,
                ValueError,
                KeyError,
                PySparkException,
                Py4JJavaError,
            ) as error:
                reason = str(error).partition("\n")[0]
                logger.warning(
                    "Stage %s is unreadable and is computed again: %s", name, reason
                )
            else:
                if stage and stage.fingerprint == _fingerprint(settings):
                    logger.info("Reusing stage %s", name)
                    return stage
                logger.info("Stage %s is not saved for these inputs and options", name)
        return self.save(name, settings, compute())

    def versions(self, name: str) -> VersionStore:
        """Return the version store for a stage."""
        return VersionStore(self.spark, f"{self.folder}/{name}")

    def save(self, name: str, settings: Settings, tables: Tables) -> Stage:
        """Write the tables and commit them as the stage's latest version."""
        if not tables:
            return Stage(name, {}, settings, None, None, reused=False)
        versions = self.versions(name)
        version = versions.next()
        location = versions.path(version)
        paths = {table: f"{location}/{table}" for table in tables}
        run_concurrently(
            self.spark, (partial(tables[t].write.parquet, paths[t]) for t in tables)
        )
        entries = {
            table: {"schema": df.schema.jsonValue(), **self._files(paths[table])}
            for table, df in tables.items()
        }
        token = uuid4().hex
        versions.commit(
            version, {"settings": settings, "token": token, "tables": entries}
        )
        logger.info("Saved stage %s in %s", name, location)
        return Stage(
            name, self._open(location, entries), settings, token, version, reused=False
        )

    def latest(self, name: str) -> Stage | None:
        """Load the latest saved version of a stage, if any. Corrupt files raise an error.

        A table is validated with a full scan only if its modification time changed, e.g. on copy.
        """
        manifest = self.versions(name).current()
        return manifest and self._checked(name, manifest)

    def load(self, name: str, version: str) -> Stage:
        """Load a specific version of a stage, even if newer versions exist."""
        manifest = self.versions(name).manifest(version)
        if manifest is None:
            raise FileNotFoundError(
                f"Stage {name} has no version {version} in {self.folder}"
            )
        return self._checked(name, manifest)

    def _checked(self, name: str, manifest: Mapping[str, Any]) -> Stage:
        version = manifest["version"]
        location = self.versions(name).path(version)
        tables = self._open(location, manifest["tables"])
        for table, entry in manifest["tables"].items():
            file_stats = self._files(f"{location}/{table}")
            if file_stats["bytes"] != entry["bytes"]:
                raise OSError(f"the files of {table} have changed since it was saved")
            if file_stats["modified"] != entry["modified"]:
                force_evaluation(tables[table])
        return Stage(
            name, tables, manifest["settings"], manifest["token"], version, reused=True
        )

    def _open(self, location: str, entries: Mapping[str, Any]) -> Tables:
        return {
            table: self.spark.read.load(
                f"{location}/{table}", "parquet", StructType.fromJson(entry["schema"])
            )
            for table, entry in entries.items()
        }

    def _files(self, location: str) -> dict[str, int]:
        fs, path = resolve_hadoop_path(self.spark, location)
        file_stats = [
            (file.getLen(), file.getModificationTime()) for file in fs.listStatus(path)
        ]
        sizes, mtimes = zip(*file_stats)
        return {"bytes": sum(sizes), "modified": max(mtimes)}


def _fingerprint(settings: Settings) -> str:
    return hashlib.sha256(json.dumps(settings, sort_keys=True).encode()).hexdigest()
