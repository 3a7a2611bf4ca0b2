"""Jobs that run each operator on a corpus directory, replacing large outputs with digests.

The digests allow per-document comparison between runs or against another tool.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermap.llm import bpe
from chattermap.llm.arrays import CHUNK_BYTES
from chattermap.llm.corpus import read_corpus_table, select_texts
from chattermap.llm.exact_dedup import find_exact_duplicates, normalise_whitespace
from chattermap.llm.hard_negatives import NegativeMiner
from chattermap.llm.language_model import backoff_scores
from chattermap.llm.near_dedup import find_near_duplicates
from chattermap.llm.packing import pack
from chattermap.llm.quality import quality_scores
from chattermap.llm.resampling import resample
from chattermap.llm.substring_dedup import remove_duplicate_substrings
from chattermap.llm.token_store import TokenStore
from chattermap.llm.tokenizing import ID_TYPE, SharedTokenizer, tokenizer_path
from chattermap.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rule_table,
    build_mining_examples,
    classify_urls,
    mine_rules,
    parse_urls,
)
from chattermap.sources.workspace import materialize, new_scratch_path, setting

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 of its normalised text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    digest = F.sha2(normalise_whitespace("text"), 256).alias("text_sha256")
    return find_exact_duplicates(documents).join(
        select_texts(documents).select("doc_id", digest), "doc_id"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer = SharedTokenizer(spark, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    encoded = bpe.encode(read_corpus_table(spark, data_dir, "documents"), tokenizer)
    digests = bpe.decode(encoded, tokenizer).selectExpr(
        "doc_id",
        f"octet_length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )
    # Each task chains three Python workers, so keep the Arrow batches between them small.
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(CHUNK_BYTES)):
        return materialize(digests)


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    labelled_urls: DataFrame | None = None,
    curated_rules: DataFrame | None = None,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Rules are mined from pages labelled by a curated rule and from the optional ``labelled_urls``
    (columns ``url`` and ``bad``). A ``curated_rules`` table, such as a blocklist, extends the
    built-in rules. Duplicate pages are classified once, and empty input gives an empty result.
    """
    parsed = parse_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    if curated_rules is not None:
        parsed = materialize(apply_rule_table(parsed, curated_rules))
    examples = parsed.selectExpr("tokens", f"verdict = '{BLOCK}' AS bad")
    if labelled_urls is not None:
        examples = examples.union(build_mining_examples(labelled_urls))
    return classify_urls(parsed, mine_rules(examples))


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    tokenizer = SharedTokenizer(spark, tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    store = TokenStore(spark, output_dir or new_scratch_path(spark, "tokens"))
    store.write(read_corpus_table(spark, data_dir, "documents"), tokenizer, END_ID)
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's connected component of near-duplicates."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), threshold
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it passes the filter."""
    documents, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    return quality_scores(documents, labels)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return backoff_scores(read_corpus_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    tokenizer = SharedTokenizer(spark, tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    chunks = pack(read_corpus_table(spark, data_dir, "documents"), tokenizer, END_ID)
    return chunks.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if sampled."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resample(*tables)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts and the SHA-256 of the text retained."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine training triplets for each embedding whose id is a multiple of ``anchor_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return NegativeMiner().mine(embeddings, F.col("vec_id") % anchor_every == 0)


EXACT_DEDUP_SQL = r"""
WITH digests AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM digests WINDOW copies AS (PARTITION BY text_sha256)
"""

LANGUAGE_MODEL_SCORES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), trigrams AS (
    SELECT *, lag(w, 2) OVER text AS u, lag(w) OVER text AS v
    FROM (SELECT doc_id, unnest(words) AS w, unnest(range(len(words))) AS place FROM split)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
           greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
           count(w) OVER (PARTITION BY w) - count(w) OVER (PARTITION BY w, doc_id) AS c1,
           count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY v, w, doc_id) AS c2,
           count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY u, v, w, doc_id) AS c3
    FROM trigrams
), scored AS (
    SELECT doc_id, CASE
        WHEN c3 > 0 THEN c3 / lag(c2) OVER text
        WHEN c2 > 0 THEN pow(0.4, least(place, 2) - 1) * c2 / lag(c1) OVER text
        ELSE pow(0.4, least(place, 2)) * if(c1 > 0, c1, 0.4) / c0 END AS score
    FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(ln(score)), 0) AS log_score,
       exp(-avg(ln(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""
