"""Read corpus tables and select the document columns used by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession

from chattermap.functions.columns import sql_to_columns


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table such as ``documents``, ``labels`` or ``benchmark`` from a corpus directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping null ids. Null text becomes empty."""
    return documents.where("doc_id IS NOT NULL").select(
        *sql_to_columns(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        ),
        *extra_cols,
    )
