"""Versioned tables with atomic overwrites and appends, applied at most once per batch."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chattermap.sources.reports import ReportContent, Report, publish, list_reports
from chattermap.sources.versions import VersionStore
from chattermap.sources.workspace import new_scratch_path

# Number of parts with the same batch count that are compacted into one.
PARTS_PER_COMPACTION = 8
# Readers broadcast the keys deleted by patches, so the table is rewritten above this limit.
MAX_REMOVED_KEYS = 500_000
# Location of a patch's deleted keys. Parquet readers skip directories with a leading underscore.
REMOVED_KEYS_PATH = "_removed/keys"
# Output subdirectory by report name. Other reports are written at the top level.
REPORT_FOLDERS = {
    "silhouette_scores": "clusters/",
    "user_clusters": "clusters/",
    "cluster_sizes": "clusters/",
    "tsne_coordinates": "clusters/",
    "representative_posts": "clusters/",
    "central_posts": "clusters/",
    "cluster_topics": "topics/",
    "cluster_themes": "topics/",
}

MergeFunction = Callable[[DataFrame], DataFrame]


class Batch(NamedTuple):
    """A batch identifier: either a unique name, or an increasing number within a named stream."""

    name: str
    number: int = 0


class Table:
    """A Parquet table with atomic writes. An interrupted write leaves the previous rows intact."""

    def __init__(
        self, spark: SparkSession, folder: str, compression: str | None = None
    ):
        self.folder = folder
        self._compression = compression
        self._spark = spark
        self._versions = VersionStore(spark, folder)

    def exists(self) -> bool:
        """Return whether the table has any committed parts to read."""
        return bool(self._state()["parts"])

    def latest_number(self, name: str) -> int | None:
        """Return the number of the last committed batch with this name, if any."""
        return self._state()["applied"].get(name)

    def has_applied(self, batch: Batch) -> bool:
        """Return whether this batch has already been committed."""
        latest = self.latest_number(batch.name)
        if latest is not None and batch.number < latest:
            # A stream only replays its latest batch, so a lower number means its numbering reset.
            raise RuntimeError(
                f"{self.folder} is ahead of {batch.name}; was its checkpoint lost?"
            )
        return batch.number == latest

    def origin(self) -> str | None:
        """Return the provenance that the writer recorded for the current rows."""
        return self._state()["origin"]

    def locations(self) -> list[str]:
        """Return the directories that hold the current rows, for use by external tools.

        A patch directory lists the keys it deletes from earlier parts in ``REMOVED_KEYS_PATH``.
        """
        return [self._versions.path(version) for version in self._state()["parts"]]

    def read(self) -> DataFrame:
        """Read the current rows using the schema they were written with."""
        state = self._state()
        if not state["parts"]:
            raise FileNotFoundError(f"Nothing is stored in {self.folder}")
        if not (key := state.get("patched_by")):
            return self._load(state["parts"], state["schema"])
        base_version, *patch_versions = sorted(state["parts"])
        df = self._load([base_version], state["schema"])
        for version in patch_versions:
            retained = df.join(
                F.broadcast(self._removed(version, df[[key]])), key, "left_anti"
            )
            df = self._load([version], state["schema"]).unionByName(retained)
        return df

    def replace(
        self, rows: DataFrame, batch: Batch | None = None, origin: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them read back from storage."""
        version = self._write(rows, kept={}, batch=batch, origin=origin)
        return self._load([version], rows.schema.jsonValue())

    def patch(
        self, removed: DataFrame, added: DataFrame, batch: Batch | None = None
    ) -> DataFrame:
        """Atomically delete rows by key and insert new rows, then return the updated table.

        ``removed`` must contain only the key column and is evaluated twice. Only the delta is
        written, until too many patches or deleted keys trigger compaction into a single part.
        """
        [key], parts, existing = removed.columns, self._state()["parts"], self.read()
        added = added.select(existing.columns)
        prior_deletes = (
            self._removed(version, removed) for version in sorted(parts)[1:]
        )
        delete_count = reduce(
            lambda left, right: left.union(right), prior_deletes, removed
        ).count()
        if len(parts) >= PARTS_PER_COMPACTION or delete_count > MAX_REMOVED_KEYS:
            can_broadcast = removed.count() <= MAX_REMOVED_KEYS
            retained = existing.join(
                F.broadcast(removed) if can_broadcast else removed, key, "left_anti"
            )
            return self.replace(added.unionByName(retained), batch)
        self._write(added, parts, batch, removed=removed)
        return self.read()

    def withdraw(self) -> None:
        """Invalidate the current rows when they are stale and have no replacement."""
        state = self._state()
        if state["parts"]:
            self._versions.commit(
                self._versions.next(), {**state, "parts": {}, "origin": None}
            )

    def _state(self) -> dict[str, Any]:
        """Return the current manifest.

        ``parts`` maps versions to batch counts; ``applied`` maps batch names to latest numbers.
        """
        return self._versions.current() or {"parts": {}, "applied": {}, "origin": None}

    def _load(self, versions: Iterable[str], schema: dict[str, Any]) -> DataFrame:
        paths = [self._versions.path(version) for version in versions]
        reader = self._spark.read.option("recursiveFileLookup", "true")
        return reader.load(paths, "parquet", StructType.fromJson(schema))

    def _removed(self, version: str, template_df: DataFrame) -> DataFrame:
        path = f"{self._versions.path(version)}/{REMOVED_KEYS_PATH}"
        return self._spark.read.schema(template_df.schema).parquet(path)

    def _write(
        self,
        rows: DataFrame,
        kept: dict[str, int],
        batch: Batch | None = None,
        batch_count: int = 1,
        origin: str | None = None,
        removed: DataFrame | None = None,
    ) -> str:
        previous_state = self._state()
        version = self._versions.next()
        rows.write.parquet(self._versions.path(version), compression=self._compression)
        parts = {**kept, version: batch_count}
        applied = {
            **previous_state["applied"],
            **({batch.name: batch.number} if batch else {}),
        }
        schema = rows.schema.jsonValue()
        manifest = {
            "parts": parts,
            "applied": applied,
            "origin": origin,
            "schema": schema,
        }
        if removed is not None:
            removed.repartition(1).write.parquet(
                f"{self._versions.path(version)}/{REMOVED_KEYS_PATH}"
            )
            [manifest["patched_by"]] = removed.columns
        self._versions.commit(version, manifest)
        # Retain the previous version for in-flight readers.
        self._versions.discard_own(keep={*parts, *previous_state["parts"]})
        return version


class UpsertTable(Table):
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    ``merge`` reduces rows to one per key. It must preserve the columns and be associative and
    commutative, like sum or max. Without it, the table is append-only.
    """

    def __init__(
        self, spark: SparkSession, folder: str, merge: MergeFunction | None = None
    ):
        super().__init__(spark, folder)
        self._merge = merge or (lambda rows: rows)

    def add(self, rows: DataFrame, batch: Batch) -> bool:
        """Upsert a batch. Return False without writing if it has already been applied."""
        if self.has_applied(batch):
            return False
        self._compact()
        self._write(rows, self._state()["parts"], batch)
        return True

    def read(self) -> DataFrame:
        """Return one row per key, merged across all committed batches."""
        return self._merge(super().read())

    def last_batch(self) -> DataFrame:
        """Return the unmerged rows of the most recent batch."""
        state = self._state()
        return self._load(list(state["parts"])[-1:], state["schema"])

    def _compact(self) -> None:
        """Compact parts with equal batch counts, so a row is rewritten only log(batches) times."""
        tier_size = 1
        while True:
            state = self._state()
            tier = [
                version
                for version, batches in state["parts"].items()
                if batches == tier_size
            ]
            if len(tier) < PARTS_PER_COMPACTION:
                return
            tier_size *= PARTS_PER_COMPACTION
            retained = {
                version: n
                for version, n in state["parts"].items()
                if version not in tier
            }
            self._write(
                self._merge(self._load(tier, state["schema"])),
                retained,
                batch_count=tier_size,
            )


class Output:
    """A job's output directory. Defaults to a new directory in shared scratch storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )

    def replace_all(self, reports: Mapping[Report, DataFrame]) -> None:
        """Replace several reports as a unit. On failure or interruption, none is replaced."""
        publish({report: ReportContent(df) for report, df in reports.items()})

    def recover(self) -> list[str]:
        """Roll back an interrupted publish and return the names of the affected reports.

        Must not run while a job is publishing to this directory.
        """
        return [
            report.name
            for report in list_reports(self.spark, self.folder)
            if report.recover()
        ]

    def table(self, name: str, compression: str | None = None) -> Table:
        """Return a Parquet table. ``compression`` defaults to the session's codec."""
        return Table(self.spark, f"{self.folder}/tables/{name}", compression)

    def merging_table(
        self, name: str, merge: MergeFunction | None = None
    ) -> UpsertTable:
        """Return a Parquet table that supports incremental upserts or appends."""
        return UpsertTable(self.spark, f"{self.folder}/tables/{name}", merge)

    def csv(self, name: str) -> Report:
        """Return a UTF-8 CSV report with a header. Nulls and empty strings become empty fields."""
        return self._report(name, "csv")

    def json(self, name: str) -> Report:
        """Return a JSON Lines report."""
        return self._report(name, "json")

    def _report(self, name: str, file_format: str) -> Report:
        path = f"{REPORT_FOLDERS.get(name, '')}{name}.{file_format}"
        return Report(self.spark, self.folder, path)
