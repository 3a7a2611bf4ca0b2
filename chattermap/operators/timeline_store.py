"""Timeline storage that bounds the data scanned by a single-author lookup.

The Parquet table is partitioned by a hash ``bucket`` of the author ID and sorted by author and rank
within each bucket. The bucket count scales with the row count. A lookup lists and reads one
partition directory, where row group and page statistics let it skip most other authors. A
high-volume author's rows are written by multiple tasks to multiple files.
"""

import math
import zlib
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chattermap.sources.tables import Output
from chattermap.sources.versions import VersionStore, exists

ROWS_PER_BUCKET = 1 << 21


class TimelineStore:
    """An output folder's ``timelines`` table. A failed write leaves the previous version intact."""

    def __init__(self, output: Output):
        self._spark = output.spark
        self._versions = VersionStore(output.spark, f"{output.folder}/tables/timelines")

    def origin(self) -> Any:
        """Return the lineage metadata saved by the writer, or None if no timelines are stored."""
        return (self._versions.current() or {}).get("origin")

    def replace(self, timelines: DataFrame, rows: int, origin: Any) -> None:
        """Replace the table with ``timelines``, which must have ``fid`` and ``rank`` columns.

        ``rows`` is the approximate row count. ``origin`` must be JSON-serializable.
        """
        version = self._versions.next()
        num_buckets = max(math.ceil(rows / ROWS_PER_BUCKET), 1)
        order_by = ["bucket", "fid", "rank"]
        bucketed = timelines.withColumn(
            "bucket", F.expr(f"crc32(string(fid)) % {num_buckets}")
        )
        clustered = bucketed.repartitionByRange(*order_by).sortWithinPartitions(
            *order_by
        )
        clustered.write.parquet(self._versions.path(version), partitionBy="bucket")
        manifest = {
            "origin": origin,
            "buckets": num_buckets,
            "schema": timelines.schema.jsonValue(),
        }
        self._versions.commit(version, manifest)

    def read(self) -> DataFrame:
        """Read the timelines of all authors."""
        manifest = self._manifest()
        return self._load(manifest, self._versions.path(manifest["version"]))

    def timeline(self, fid: int | None) -> DataFrame:
        """Read one author's rows, if any. Pagination filters on ``rank`` are pushed down."""
        manifest = self._manifest()
        bucket = zlib.crc32(str(fid).encode()) % manifest["buckets"]
        partition_path = f"{self._versions.path(manifest['version'])}/bucket={bucket}"
        paths = [partition_path] if exists(self._spark, partition_path) else []
        return self._load(manifest, *paths).where(F.col("fid") == fid)

    def _manifest(self) -> dict[str, Any]:
        manifest = self._versions.current()
        if manifest is None:
            raise FileNotFoundError("No timelines are stored in this output folder")
        return manifest

    def _load(self, manifest: dict[str, Any], *paths: str) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        return self._spark.read.schema(schema).parquet(*paths).select(schema.names)
