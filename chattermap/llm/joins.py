"""Join and grouping helpers that limit task size in the corpus operators."""

from pyspark.sql import DataFrame, GroupedData

from chattermap.operators.skew import KeyLoad

# A row can hold a whole document's shingles, so even keys with few rows are worth salting.
MIN_ROWS_PER_SALT = 256


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join materialized rows to a lookup of any size, salting hot keys to spread them over tasks."""
    return KeyLoad.measure(rows, key, MIN_ROWS_PER_SALT).join(rows, lookup, how)


def repartition_and_group(
    rows: DataFrame, key: str, num_partitions: int
) -> GroupedData:
    """Group rows in ``num_partitions`` partitions, as the session default ignores corpus size."""
    return rows.repartition(num_partitions, key).groupBy(key)
