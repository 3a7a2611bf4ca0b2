"""Pipeline that turns raw documents into packed training sequences.

The stages are quality filtering, exact deduplication, near deduplication, and tokenization with
packing. Each takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but the
last return a subset of their input rows with the same schema. Every stage treats null text as
empty, drops rows without an id, never truncates text, and returns no rows for empty input.
"""

import argparse
import hashlib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chattermap.llm.corpus import read_corpus_table
from chattermap.llm.exact_dedup import drop_exact_duplicates
from chattermap.llm.jobs import END_ID, WORD_TOKENIZER
from chattermap.llm.near_dedup import drop_near_duplicates
from chattermap.llm.packing import pack
from chattermap.llm.quality import drop_low_quality
from chattermap.llm.tokenizing import SharedTokenizer, tokenizer_path
from chattermap.session import build_session
from chattermap.sources.stages import StageStore
from chattermap.sources.versions import describe_files
from chattermap.sources.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those rejected by a classifier trained on the corpus labels.

    Rows that share an id are kept or dropped together. If the labels do not cover both classes,
    only blank documents are dropped.
    """
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def dedup_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest id.

    Fully duplicated rows are also reduced to one.
    """
    return drop_exact_duplicates(docs)


def dedup_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component of near duplicates (shingle similarity >= 0.8).

    Rows that share an id are kept or dropped together. Blank texts never match, so they are kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens and return the pieces with token ids.

    Duplicate rows are each packed, and an empty text yields a piece containing only the end token.
    """
    return pack(docs, SharedTokenizer(spark, tokenizer_path(WORD_TOKENIZER)), END_ID)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exactly),
    ("near_dedup", dedup_nearly),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, saving each result as Parquet for the next to read.

    Rerunning with the same ``output_dir`` resumes after the last completed stage, provided that
    the documents, labels and tokenizer are unchanged. Existing output is never overwritten.
    """
    store = StageStore(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    settings = {
        "documents": describe_files(spark, f"{sf_dir}/documents.parquet"),
        "labels": describe_files(spark, f"{sf_dir}/labels.parquet"),
        "tokenizer": hashlib.sha256(
            Path(tokenizer_path(WORD_TOKENIZER)).read_bytes()
        ).hexdigest(),
    }
    for name, stage in STAGES:
        result = store.run(
            name, settings, lambda: {"rows": stage(spark, docs, sf_dir)}, reuse=True
        )
        docs, settings = result.tables["rows"], {"after": result.token}
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages; a stopped run in it is resumed"
    )
    args = parser.parse_args(argv)
    pieces = run(build_session(), args.corpus, args.output)
    print(f"Packed {pieces.count()} pieces under {args.output}")


if __name__ == "__main__":
    main()
