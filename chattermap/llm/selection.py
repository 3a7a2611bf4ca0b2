"""Select or drop documents by id without shuffling the text of the remaining documents.

The ids are hashed into a size-capped, single-hash Bloom filter that is broadcast to every scan
task. It has no false negatives, so only flagged rows need an exact join. Beyond about fifty million
ids the false positive rate rises, which affects performance but not results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_BITS = 32_768  # The size of Spark's bitmap values.
MAX_PAGES = 32_768  # 128 MB in total.
BITS_PER_ID = 64


def flag_possible_matches(
    rows: DataFrame, lookup: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Add a ``possible`` flag: true for every key in ``lookup``, plus a few false positives.

    ``lookup`` is evaluated twice, so it should be materialized or cheap to compute.
    """
    n_pages = min(MAX_PAGES, lookup.count() * BITS_PER_ID // PAGE_BITS + 1)
    position = f"pmod(xxhash64(CAST({key} AS BIGINT)), {n_pages * PAGE_BITS})"
    page = f"{position} DIV {PAGE_BITS}"
    bit = f"{position} % {PAGE_BITS}"
    bitmaps = lookup.groupBy(F.expr(f"{page} AS _page")).agg(
        F.expr(f"bitmap_construct_agg({bit}) AS _bits")
    )
    byte = f"CAST(conv(hex(substring(_bits, {bit} DIV 8 + 1, 1)), 16, 10) AS INT)"
    return (
        rows.withColumn("_page", F.expr(page))
        .join(F.broadcast(bitmaps), "_page", "left")
        .withColumn(
            "possible", F.expr(f"coalesce(getbit({byte}, {bit} % 8) = 1, false)")
        )
        .drop("_page", "_bits")
    )


def without(
    documents: DataFrame, excluded: DataFrame, repeated: DataFrame | None = None
) -> DataFrame:
    """Drop documents whose ``doc_id`` is null or in ``excluded``, preserving all columns.

    Rows whose id is in ``repeated`` are deduplicated on id and text.
    """
    excluded = excluded.select("doc_id")
    lookup_ids = (
        excluded if repeated is None else excluded.union(repeated.select("doc_id"))
    )
    rows = documents.where("doc_id IS NOT NULL").selectExpr(
        "doc_id", "struct(*) AS document"
    )
    flagged = flag_possible_matches(rows, lookup_ids)
    retained = flagged.where("possible").join(excluded, "doc_id", "left_anti")
    if repeated is not None:
        row_number = "row_number() OVER (PARTITION BY doc_id, document.text ORDER BY to_json(document))"
        retained = retained.withColumn("copy", F.expr(row_number)).where("copy = 1")
    return (
        flagged.where("NOT possible")
        .select("document.*")
        .union(retained.select("document.*"))
    )
