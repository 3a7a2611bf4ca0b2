"""Skew-resistant joins and rankings for tables with hot keys.

A bot, a viral post or a blank hash can account for a third of a table. Aggregations handle this
skew on the map side; joins and windows do not, so they use these helpers. Skew handling never
drops rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattermap.sources.workspace import materialize

MIN_KEY_BUCKETS = 8192
# Each salt covers twice the average bucket size, or at most a quarter of an average task's rows.
BUCKETS_PER_PARTITION = 8
# Salting is only worth the overhead above this many rows.
MIN_ROWS_PER_SALT = 20_000
# Maximum row count for broadcasting a narrow table of IDs and counts.
MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class KeyLoad:
    """Skew statistics for a join key: the total row count and the salt count per hot bucket.

    Keys are counted in a few hash buckets per partition, so profiling takes one scan of the key and
    a small shuffle. A hot bucket's salt count is its size divided by the target rows per salt,
    rounded up. Replication grows the other side of the join by at most 50%.
    """

    key: str
    rows: int
    salts: Mapping[int, int]
    buckets: int = MIN_KEY_BUCKETS

    @classmethod
    def measure(cls, df: DataFrame, key: str, min_rows: int | None = None) -> "KeyLoad":
        """Count rows per hash bucket of ``key``. Buckets of up to ``min_rows`` are not salted."""
        return KeyLoads(df, [key], min_rows)[key]

    @classmethod
    def of(cls, rows: DataFrame, key: str, loads: "KeyLoads | None") -> "KeyLoad":
        """Return the source table's statistics from ``loads`` if given, or measure ``rows``."""
        return loads[key] if loads else cls.measure(rows, key)

    @property
    def join_keys(self) -> list[str]:
        """The columns used to join salted rows to a replicated lookup table."""
        return [self.key, "_salt"] if self.salts else [self.key]

    def salt(self, rows: DataFrame) -> DataFrame:
        """Salt by source partition ID, which also splits duplicate rows and is stable on retry."""
        if not self.salts:
            return rows
        return rows.withColumn(
            "_salt", F.expr(f"spark_partition_id() % {self._salt_count()}")
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt value of its key."""
        if not self.salts:
            return lookup
        return lookup.withColumn(
            "_salt", F.expr(f"explode(sequence(0, {self._salt_count()} - 1))")
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join the measured rows to a lookup table with unique keys, salting any hot buckets."""
        # Equal keys of different types would hash to different buckets.
        lookup = lookup.withColumn(
            self.key, F.col(self.key).cast(rows.schema[self.key].dataType)
        )
        return (
            self.salt(rows)
            .join(self.replicate(lookup), self.join_keys, how)
            .drop("_salt")
        )

    def _salt_count(self) -> str:
        entries = ", ".join(
            f"{bucket}L, {count}" for bucket, count in self.salts.items()
        )
        return f"coalesce(try_element_at(map({entries}), {_hash_bucket_expr(self.key, self.buckets)}), 1)"


class KeyLoads:
    """Skew statistics for several keys of one table, computed lazily in a single scan.

    They can be reused for any subset of the table, since filtering never adds rows to a key.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], min_rows: int | None = None
    ):
        self._table = table
        self._keys = keys
        self._min_rows = min_rows

    def __getitem__(self, key: str) -> KeyLoad:
        return self._loads[key]

    @cached_property
    def _loads(self) -> dict[str, KeyLoad]:
        num_partitions = int(
            self._table.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        buckets = max(MIN_KEY_BUCKETS, BUCKETS_PER_PARTITION * num_partitions)
        slot_exprs = (
            f"{i * buckets} + {_hash_bucket_expr(key, buckets)}"
            for i, key in enumerate(self._keys)
        )
        counts = self._table.selectExpr(
            f"stack({len(self._keys)}, {', '.join(slot_exprs)}) AS slot"
        )
        counts = counts.groupBy("slot").count().toArrow()
        bucket_sizes = np.zeros((len(self._keys), buckets), np.int64)
        bucket_sizes.flat[np.asarray(counts["slot"])] = np.asarray(counts["count"])
        total_rows = int(bucket_sizes[0].sum())
        rows_per_salt = max(
            self._min_rows or MIN_ROWS_PER_SALT, 2 * total_rows / buckets
        )
        return {
            key: KeyLoad(
                key,
                total_rows,
                {b: n for b, n in enumerate(salt_counts) if n > 1},
                buckets,
            )
            for key, salt_counts in zip(
                self._keys, np.ceil(bucket_sizes / rows_per_salt).astype(int).tolist()
            )
        }


def _hash_bucket_expr(key: str, buckets: int) -> str:
    return f"pmod(xxhash64({key}), {buckets})"


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, if there are few partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism)
    )


def repartition_by_load(rows: DataFrame, load: KeyLoad) -> DataFrame:
    """Repartition and locally sort rows by key, splitting hot keys across several partitions."""
    repartitioned = (
        load.salt(rows).repartition(*load.join_keys).sortWithinPartitions(load.key)
    )
    return repartitioned.drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    loads: KeyLoads | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table of any size with one row per key."""
    return KeyLoad.of(rows, key, loads).join(rows, lookup, how)


def join_small(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
    loads: KeyLoads | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` has at most ``max_rows`` rows, otherwise ``join_lookup``.

    The lookup table is read twice, so it should be stored or materialized.
    """
    if lookup.count() <= max_rows:
        return rows.join(F.broadcast(lookup), key, how)
    return join_lookup(rows, lookup, key, how, loads)


def semi_join(
    rows: DataFrame,
    wanted: DataFrame,
    key: str,
    max_rows: int = MAX_BROADCAST_ROWS,
    loads: KeyLoads | None = None,
) -> DataFrame:
    """Return the rows whose key appears in ``wanted``, which should be stored or materialized.

    If ``wanted`` is small, its keys are broadcast to avoid shuffling ``rows``.
    """
    keys = wanted.select(key)
    if keys.count() <= max_rows:
        return rows.join(F.broadcast(keys), key, "left_semi")
    return join_lookup(rows, keys.distinct(), key, "left_semi", loads)


def get_top_rows(
    rows: DataFrame, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows with a ``rank``. Per-task heaps avoid a full sort."""
    top_rows = (
        rows.orderBy(*order_by).limit(count).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.withColumn(
        "rank", F.expr("CAST(monotonically_increasing_id() + 1 AS INT)")
    )


def get_top_per_group(
    rows: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    count: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``count`` rows of each group with their rank.

    Each task keeps at most ``count`` rows per group before the final shuffle. Spark does this
    automatically up to ``windowGroupLimitThreshold``; above that, a salted window is used.
    """

    def limit_per_group(df: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(rank, row_number).where(f"{rank} <= {count}")

    if count > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = limit_per_group(
            rows.withColumn("_salt", F.spark_partition_id()), key, "_salt"
        ).drop("_salt")
    return limit_per_group(rows, key)


def rank_in_group(
    rows: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add a 1-based ``rank`` within each non-null key, without moving a whole group to one task.

    Range partitioning spreads a large group over consecutive partitions. A row's rank is its
    position within its group in the partition, plus the group's row count in earlier partitions.
    If there are at most ``max_rows`` offsets, they are broadcast and rows are shuffled only once.
    """
    sorted_rows = materialize(
        rows.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(key, *order_by, "_source")
        .sortWithinPartitions(key, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    preceding_count = f"sum(_size) OVER (PARTITION BY {key} ORDER BY _slice) - _size"
    offsets = materialize(
        sorted_rows.groupBy(key, "_slice")
        .agg(F.expr("count(*) AS _size"), F.expr("min(_place) AS _first"))
        .selectExpr(key, "_slice", f"{preceding_count} - _first + 1 AS _shift")
    )
    if offsets.count() <= max_rows:
        offsets = F.broadcast(offsets)
    joined = sorted_rows.join(offsets, [key, "_slice"])
    return joined.select(*rows.columns, F.expr("_place + _shift AS rank"))
