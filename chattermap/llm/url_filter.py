"""Classify URLs with curated rules, falling back to association rules mined from labels.

FP-growth finds the URL token itemsets that are frequent among bad pages. Those with enough support
and confidence become blocking rules, which are matched against every URL with an inverted index.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.llm.fp_growth import mine_minimal_itemsets
from chattermap.operators.skew import join_small
from chattermap.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.org/es/``."""
        return self.host + self.path


@dataclass(frozen=True)
class MiningOptions:
    """Thresholds and size limit for mined rules.

    A rule must match at least ``min_count`` bad examples and at least the fraction ``min_support``
    of all bad examples. At least the fraction ``min_confidence`` of its matches must be bad. It
    has at most ``rule_tokens`` tokens.
    """

    min_support: float = 0.005
    min_count: int = 10
    min_confidence: float = 0.8
    rule_tokens: int = 3


def parse_urls(pages: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Parse each page's URL and match it against ``rules``.

    Returns ``page_id``, ``host``, ``path``, ``tokens`` and the matching ``rule`` and ``verdict``.
    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, and the path from there to ``?``
    or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule wins,
    with ties going to the first.
    """
    parsed_urls = pages.select("page_id", *_extract_host_and_path())
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed_urls.withColumns(
        {"tokens": _url_tokens(), "fit": longest_match}
    ).select("page_id", "host", "path", "tokens", "fit.*")


def apply_rule_table(parsed_urls: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Apply a table of curated rules (``verdict``, ``host``, ``path``) to parsed URLs.

    The table may be any size: each URL is joined on its host suffixes, then on the path prefixes
    whose length matches a rule for that host. The longest rule wins, whether it comes from the
    table or ``parse_urls``, and block rules win ties. A null path defaults to ``/``, and rows with
    a null host or an unknown verdict are ignored. Both rules and URL rows are deduplicated.
    """
    rules = materialize(
        rule_table.where(
            F.col("verdict").isin(ALLOW, BLOCK) & F.col("host").isNotNull()
        )
        .groupBy(
            _lower_ascii("host").alias("suffix"),
            F.expr("coalesce(path, '/') AS prefix"),
        )
        .agg(F.max("verdict").alias("listed"))
    )
    rule_hosts = materialize(
        rules.groupBy("suffix").agg(F.expr("collect_set(length(prefix)) AS cuts"))
    )
    depth_template = "size(split({}, '[.]'))"
    [max_depth] = rules.selectExpr(
        f"coalesce(max({depth_template.format('suffix')}), 1)"
    ).first()

    depths_sql = f"sequence(1, least({depth_template.format('host')}, {max_depth}))"
    suffixes_sql = (
        f"explode(transform({depths_sql}, n -> substring_index(host, '.', -n)))"
    )
    host_matches = join_small(
        parsed_urls.withColumn("suffix", F.expr(suffixes_sql)), rule_hosts, "suffix"
    )
    rule_names_sql = "explode(transform(cuts, n -> suffix || left(path, n)))"
    rule_matches = join_small(
        host_matches.withColumn("rule", F.expr(rule_names_sql)).drop("verdict"),
        rules.selectExpr("suffix || prefix AS rule", "listed AS verdict"),
        "rule",
    )
    return (
        parsed_urls.union(rule_matches.select(parsed_urls.columns))
        .groupBy("page_id", "host", "path")
        .agg(F.expr("max(struct(length(rule), verdict, rule)) AS fit"))
        .select(
            "page_id",
            "host",
            "path",
            _url_tokens().alias("tokens"),
            "fit.rule",
            "fit.verdict",
        )
    )


def build_mining_examples(labelled_urls: DataFrame) -> DataFrame:
    """Convert rows of ``url`` and ``bad`` into examples for ``mine_rules``."""
    parsed_urls = labelled_urls.select(
        F.col("bad").cast("boolean"), *_extract_host_and_path()
    )
    return parsed_urls.select(_url_tokens().alias("tokens"), "bad")


def mine_rules(
    examples: DataFrame, options: MiningOptions = MiningOptions()
) -> DataFrame:
    """Mine blocking rules (``needs``, ``support``, ``confidence``) from ``tokens`` and ``bad``.

    Rows with a null label are ignored, and duplicate rows each count. The result is empty if there
    are no bad examples. A rule is omitted if a subset of its tokens is already a rule.
    """
    transactions = examples.where("bad IS NOT NULL").selectExpr(
        "array_distinct(array_compact(tokens)) AS tokens",
        "1L AS total",
        "bigint(bad) AS support",
    )
    min_support_count = math.ceil(
        max(options.min_count, options.min_support * examples.where("bad").count(), 1)
    )
    confidence = F.col("support") / F.col("total")
    rules = mine_minimal_itemsets(
        transactions,
        min_support_count,
        options.rule_tokens,
        confidence >= options.min_confidence,
    )
    return rules.select("needs", "support", confidence.alias("confidence"))


def classify_urls(parsed_urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Classify each parsed URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule``. A curated
    rule takes precedence. Otherwise, a URL is blocked if it contains every token of a mined rule;
    ``mined_rule`` is the match with the highest confidence. All other URLs are allowed, including
    empty ones. Rows are deduplicated, and a null ``page_id`` is treated like any other id.
    """
    # Index each rule by its rarest token. The null token preserves URLs that match no rule.
    lookup_tokens_sql = "explode(array_append(if(rule IS NULL, tokens, array()), NULL))"
    rule_index = mined_rules.withColumn("token", F.expr("needs[0]"))
    best_rule_sql = "max(struct(confidence, support, sort_array(needs) AS needs)).needs"
    return (
        join_small(
            parsed_urls.withColumn("token", F.expr(lookup_tokens_sql)),
            rule_index,
            "token",
            "left",
        )
        .where("token IS NULL OR size(array_except(needs, tokens)) = 0")
        .groupBy("page_id", "host", "path", "rule", "verdict")
        .agg(F.expr(f"array_join({best_rule_sql}, ' ') AS mined_rule"))
        .withColumn(
            "verdict",
            F.expr(f"coalesce(verdict, if(mined_rule IS NULL, '{ALLOW}', '{BLOCK}'))"),
        )
    )


def _extract_host_and_path() -> list[Column]:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    return [
        host.alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ]


def _url_tokens() -> Column:
    return F.array_distinct(F.concat(_tokens("host"), _tokens("path")))


def _tokens(column_name: str) -> Column:
    words = F.regexp_extract_all(F.lower(column_name), F.lit(_TOKEN_PATTERN), 0)
    return F.transform(words, lambda word: F.concat(F.lit(f"{column_name}:"), word))


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
