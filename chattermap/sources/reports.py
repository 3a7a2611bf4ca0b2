"""CSV and JSON reports at stable paths that external tools can read directly.

Publishing is transactional. An empty marker file flags the publication as in progress. Each report
is staged in its history folder with a manifest describing the pending swap. Once all are staged,
they are swapped in with two renames each. Deleting the marker commits the publication.

A swap is uncommitted while its marker exists. In that state, this library reads the previous report
from its current location, and the next writer, or ``recover``, restores it to the published path.
"""

import json
import logging
from collections.abc import Mapping
from functools import partial
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chattermap.sources.versions import (
    VersionStore,
    exists,
    resolve_hadoop_path,
    read_text,
    write_text,
)
from chattermap.sources.workspace import run_concurrently

logger = logging.getLogger(__name__)

FORMAT_OPTIONS = {
    "json": {"ignoreNullFields": "false", "lineSep": "\n"},
    # RFC 4180 quoting, with values preserved exactly.
    "csv": {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
# Readers skip files whose names start with an underscore.
_DESCRIPTION = "_description"


class ReportContent(NamedTuple):
    """The rows to publish in a report and an optional identifier of their source."""

    rows: DataFrame
    origin: str | None = None


class _SwapPaths(NamedTuple):
    """The new report's staging path and the previous report's archive path; None if absent."""

    incoming: str | None
    outgoing: str | None


class Report:
    """A folder of CSV or JSON files that never contains a partially written report.

    ``name`` is its path relative to the output folder. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.name = name
        self.path = f"{folder}/{name}"
        self._spark = spark
        self._format = name.rpartition(".")[2]
        self._history = VersionStore(spark, f"{folder}/history/{name}")
        self._marks = f"{folder}/history/_open"

    def exists(self) -> bool:
        """Return whether a committed report exists."""
        return self._description(self._location()) is not None

    def origin(self) -> str | None:
        """Return the source identifier recorded with the current report, if any."""
        return (self._description(self._location()) or {}).get("origin")

    def read(self) -> DataFrame:
        """Read the last committed report using the schema it was written with."""
        location = self._location()
        metadata = self._description(location)
        if metadata is None:
            raise FileNotFoundError(f"No report is published at {self.path}")
        schema = StructType.fromJson(metadata["schema"])
        options = {**FORMAT_OPTIONS[self._format], "mode": "FAILFAST"}
        return self._spark.read.load(location, self._format, schema, **options)

    def replace(self, df: DataFrame, origin: str | None = None) -> DataFrame:
        """Overwrite the report with ``df`` and return the published rows."""
        publish({self: ReportContent(df, origin)})
        return self.read()

    def withdraw(self) -> None:
        """Unpublish the current report, if any, and archive it in the history folder."""
        publish({self: None})

    def recover(self) -> bool:
        """Roll back an interrupted swap and return whether there was one. Safe to interrupt."""
        swap = self._interrupted_swap()
        if swap is None:
            return False
        if swap.incoming and not exists(self._spark, swap.incoming):
            self._move(self.path, swap.incoming)
        if swap.outgoing and exists(self._spark, swap.outgoing):
            self._move(swap.outgoing, self.path)
        self._history.commit(self._history.next(), {"publication": None})
        logger.warning("An interrupted publication of %s was undone", self.path)
        return True

    def _prepare(
        self, content: ReportContent | None, publication_id: str
    ) -> _SwapPaths:
        """Stage the new report and write its swap manifest, without publishing to ``path``."""
        self.recover()
        has_previous = self._description(self.path) is not None
        if not (content or has_previous):
            return _SwapPaths(None, None)
        version = self._history.next()
        manifest = {
            "publication": publication_id,
            "incoming": bool(content),
            "outgoing": has_previous,
        }
        swap = self._swap_of({**manifest, "version": version})
        if content:
            content.rows.write.save(
                swap.incoming, self._format, **FORMAT_OPTIONS[self._format]
            )
            metadata = {
                "schema": content.rows.schema.jsonValue(),
                "origin": content.origin,
            }
            write_text(
                self._spark, f"{swap.incoming}/{_DESCRIPTION}", json.dumps(metadata)
            )
        self._history.commit(version, manifest)
        return swap

    def _carry_out(self, swap: _SwapPaths) -> None:
        if swap.outgoing:
            self._move(self.path, swap.outgoing)
        if swap.incoming:
            self._move(swap.incoming, self.path)

    def _interrupted_swap(self) -> _SwapPaths | None:
        manifest = self._history.current()
        publication_id = manifest and manifest["publication"]
        if publication_id and exists(self._spark, f"{self._marks}/{publication_id}"):
            return self._swap_of(manifest)
        return None

    def _swap_of(self, manifest: Mapping[str, Any]) -> _SwapPaths:
        folder = self._history.path(manifest["version"])
        return _SwapPaths(
            *(
                f"{folder}/{field}" if manifest[field] else None
                for field in _SwapPaths._fields
            )
        )

    def _location(self) -> str | None:
        swap = self._interrupted_swap()
        if swap and (swap.outgoing is None or exists(self._spark, swap.outgoing)):
            return swap.outgoing
        return self.path

    def _description(self, location: str | None) -> dict | None:
        text = location and read_text(self._spark, f"{location}/{_DESCRIPTION}")
        return text and json.loads(text)

    def _move(self, source: str, target: str) -> None:
        fs, source_path = resolve_hadoop_path(self._spark, source)
        _, target_path = resolve_hadoop_path(self._spark, target)
        if fs.exists(target_path):
            raise FileExistsError(
                f"{target} is in the way, and is no report of this library"
            )
        if not (
            fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
        ):
            raise OSError(f"Could not move {source} to {target}")


def publish(updates: Mapping[Report, ReportContent | None]) -> None:
    """Replace reports in one output folder in a single transaction. None unpublishes a report."""
    first_report = next(iter(updates))
    spark = first_report._spark
    publication_id = uuid4().hex
    marker = f"{first_report._marks}/{publication_id}"
    write_text(spark, marker, "")
    try:
        staging_tasks = (
            partial(report._prepare, updates[report], publication_id)
            for report in updates
        )
        for report, swap in zip(updates, run_concurrently(spark, staging_tasks)):
            report._carry_out(swap)
        fs, marker_path = resolve_hadoop_path(spark, marker)
        if not fs.delete(marker_path, False):
            raise OSError(f"Could not remove {marker}")
    except BaseException:
        for report in updates:
            report.recover()
        raise


def list_reports(spark: SparkSession, folder: str) -> list[Report]:
    """List every report that has ever been staged or published in an output folder."""
    fs, pattern = resolve_hadoop_path(spark, f"{folder}/history/{{*,*/*}}.{{csv,json}}")
    history_paths = (
        status.getPath().toString() for status in fs.globStatus(pattern) or []
    )
    return [
        Report(spark, folder, path.rpartition("/history/")[2]) for path in history_paths
    ]
