"""Tests for curated and mined URL rules. All URLs are synthetic."""

import itertools
import random
from collections import Counter

import pytest

from chattermap.llm import jobs
from chattermap.llm.corpus import read_corpus_table
from chattermap.llm.url_filter import (
    MiningOptions,
    apply_rule_table,
    classify_urls,
    mine_rules,
    parse_urls,
)
from tests.support import rows_of

EXAMPLE_SCHEMA = "tokens array<string>, bad boolean"
RULE_SCHEMA = "verdict string, host string, path string"
CURATED_CASES = [
    (
        "https://WWW.Example.ORG/es/1?x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://a.com/de/\nx#http://b.org/", "a.com", "/de/\nx", "com/de/", "block"),
    ("://É.com/fr/", "É.com", "/fr/", "com/fr/", "allow"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("a.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, urls):
    rows = [(page_id, url, "extra", "extra") for page_id, url in enumerate(urls)]
    return spark.createDataFrame(
        rows, "page_id long, url string, host string, verdict string"
    )


def test_longest_curated_rule_takes_precedence(spark):
    pages_df = make_pages_df(spark, [url for url, *_ in CURATED_CASES])
    empty_rules_df = mine_rules(spark.createDataFrame([], EXAMPLE_SCHEMA))
    result_df = classify_urls(
        parse_urls(pages_df.union(pages_df), jobs.URL_RULES), empty_rules_df
    )
    assert sorted(rows_of(result_df)) == [
        (i, *row[1:], None) for i, row in enumerate(CURATED_CASES)
    ]
    assert (
        classify_urls(parse_urls(make_pages_df(spark, [])), empty_rules_df).count() == 0
    )


def test_rule_table_matches_equivalent_rule_list(spark):
    pages_df = make_pages_df(spark, [url for url, *_ in CURATED_CASES])
    rows = [(rule.verdict, rule.host.upper(), rule.path) for rule in jobs.URL_RULES] * 2
    rows += [("block", None, "/"), (None, "com", "/"), ("maybe", "a.com", "/de/")]
    filler_df = spark.range(50_000).selectExpr(
        "'block'", "'example.org'", "'/other/' || id"
    )
    rules_df = spark.createDataFrame(rows, RULE_SCHEMA).union(filler_df)
    result_df = apply_rule_table(parse_urls(pages_df.union(pages_df)), rules_df)
    assert sorted(rows_of(result_df)) == sorted(
        rows_of(parse_urls(pages_df, jobs.URL_RULES))
    )
    assert (
        apply_rule_table(parse_urls(pages_df), rules_df.limit(0))
        .where("rule IS NULL")
        .count()
        == 12
    )


def test_job_applies_blocklist(spark, tmp_path):
    urls = [
        "http://a.spam.org/x",
        "http://nospam.org/x",
        "http://b.com/fr/",
        "://" + "." * 9999,
    ]
    make_pages_df(spark, urls).write.parquet(f"{tmp_path}/pages.parquet")
    rows = [("block", "spam.org", None), ("block", "com", "/fr/")]
    result_df = jobs.url_verdicts(
        spark, str(tmp_path), None, spark.createDataFrame(rows, RULE_SCHEMA)
    )
    assert sorted(rows_of(result_df.select("page_id", "rule", "verdict"))) == [
        (0, "spam.org/", "block"),
        (1, "org/", "allow"),
        (2, "com/fr/", "block"),
        (3, None, "allow"),
    ]


def test_mines_all_minimal_qualifying_itemsets(spark):
    rng = random.Random(0)
    baskets = [sorted(rng.sample("abcdefghij", rng.randint(0, 6))) for _ in range(1500)]
    true_rules = [{"a", "b"}, {"c", "d", "e"}, {"f"}]
    rows = [
        (b, any(rule <= set(b) for rule in true_rules) != (rng.random() < 0.1))
        for b in baskets
    ]
    counts, bad_counts = Counter(), Counter()
    for basket, label in rows:
        itemsets = [
            frozenset(c)
            for size in (1, 2, 3)
            for c in itertools.combinations(basket, size)
        ]
        counts.update(itemsets)
        bad_counts.update(itemsets * label)
    qualifying = {
        items
        for items in bad_counts
        if bad_counts[items] >= 10 and bad_counts[items] / counts[items] >= 0.8
    }
    minimal = {
        items for items in qualifying if not any(other < items for other in qualifying)
    }

    examples_df = spark.createDataFrame(
        [*rows, (["a"], None), (None, False)], EXAMPLE_SCHEMA
    )
    actual = {
        frozenset(antecedent): tuple(metrics)
        for antecedent, *metrics in rows_of(mine_rules(examples_df))
    }
    assert actual == {
        items: pytest.approx((bad_counts[items], bad_counts[items] / counts[items]))
        for items in minimal
    }
    assert all(frozenset(rule) in actual for rule in true_rules)


def test_mined_rules_block_unlabelled_urls(spark):
    hosts = ("prize-draw", "prize", "draw", "news")
    topics = ("win", "sport")
    cases = list(itertools.product(range(40), hosts, topics, ("net", "org")))
    urls = [f"http://{host}.site{n}.{tld}/{topic}/{n}" for n, host, topic, tld in cases]
    parsed_df = parse_urls(make_pages_df(spark, urls), jobs.URL_RULES)
    examples_df = parsed_df.where(f"page_id < {len(urls) // 2}").selectExpr(
        "tokens", "host LIKE 'prize-draw%' AND path LIKE '/win/%' AS bad"
    )
    blocked_df = classify_urls(parsed_df, mine_rules(examples_df)).where(
        "verdict = 'block'"
    )
    expected = [
        i for i, case in enumerate(cases) if case[1:] == ("prize-draw", "win", "net")
    ]
    assert sorted(rows_of(blocked_df.select("page_id", "mined_rule"))) == [
        (page_id, "host:draw host:prize path:win") for page_id in expected
    ]


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    rows = [([f"t{n}" for n in range(500)], True)] * 50 + [(["t0"], False)] * 50
    rules_df = mine_rules(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    assert sorted(rows_of(rules_df)) == sorted(
        ([f"t{n}"], 50, 1.0) for n in range(1, 500)
    )


def test_long_url_template_does_not_mask_general_rule(spark):
    template = "/".join(f"step{n}" for n in range(15))
    urls = [f"http://spam.test/{template}/casino"] * 45 + [
        "http://news.example/casino"
    ] * 5
    parsed_df = parse_urls(
        make_pages_df(spark, [*urls, "http://unseen.invalid/casino"])
    )
    examples_df = parsed_df.where("page_id < 50").selectExpr(
        "tokens", "page_id < 45 AS bad"
    )
    holdout_df = classify_urls(parsed_df, mine_rules(examples_df)).where("page_id = 50")
    assert rows_of(holdout_df.select("verdict", "mined_rule")) == [
        ("block", "path:casino")
    ]


@pytest.mark.parametrize(
    "mining",
    [
        MiningOptions(),
        MiningOptions(min_count=60, min_confidence=0.6),
        MiningOptions(rule_tokens=4),
    ],
)
def test_support_is_summed_over_short_and_long_urls(spark, mining):
    rng = random.Random(1)
    baskets = [
        rng.sample("abcdefghijklmnopqrst", rng.randint(0, 15)) for _ in range(600)
    ]
    rows = [(b, {"a", "b"} <= set(b) or rng.random() < 0.4) for b in baskets]
    rows += [
        (["c", *(f"t{n}" for n in range(20))], is_bad) for is_bad in (True, False)
    ] * 70
    counts = Counter()
    bad_counts = Counter()
    sizes = range(1, mining.rule_tokens + 1)
    for basket, label in rows:
        itemsets = [
            frozenset(c) for size in sizes for c in itertools.combinations(basket, size)
        ]
        counts.update(itemsets)
        bad_counts.update(itemsets * label)
    frequent = {
        items: (n, n / counts[items])
        for items, n in bad_counts.items()
        if n >= mining.min_count
    }
    qualifying = {
        items
        for items, (_, confidence) in frequent.items()
        if confidence >= mining.min_confidence
    }
    minimal = [
        (sorted(items), *frequent[items])
        for items in qualifying
        if not any(o < items for o in qualifying)
    ]

    actual = rows_of(mine_rules(spark.createDataFrame(rows, EXAMPLE_SCHEMA), mining))
    assert sorted(
        (sorted(antecedent), *metrics) for antecedent, *metrics in actual
    ) == sorted(minimal)
    assert any(len(antecedent) > 1 for antecedent, *_ in minimal)


def test_job_classifies_every_page(spark, sample_dir):
    verdicts = jobs.url_verdicts(spark, sample_dir).toArrow()
    assert verdicts.num_rows == read_corpus_table(spark, sample_dir, "pages").count()
    assert set(verdicts["verdict"].to_pylist()) == {"allow", "block"}


@pytest.mark.parametrize("count", [0, 300])
def test_job_mines_rules_from_curated_verdicts_and_labelled_urls(
    spark, tmp_path, count
):
    rng = random.Random(2)
    url_parts = (
        ("a", "b", "c"),
        ("com", "net", "org"),
        ("de", "fr", "it"),
        ("win", "news", "help"),
    )
    pages, training_urls = (
        [tuple(map(rng.choice, url_parts)) for _ in range(n)] for n in (count, 150)
    )
    labels = [(("promo", *url[1:]), url[3] == "win") for url in training_urls] * 2
    pages += [url for url, _ in labels[: count // 5]]

    def tokenize(url: tuple) -> set:
        return set(zip(("host", "host", "path", "path"), url))

    def get_curated_label(url: tuple) -> bool | None:
        labels_by_path = {("com", "de"): True, ("com", "fr"): False}
        return False if url[1] == "org" else labels_by_path.get(url[1:3])

    counts, bad_counts = Counter(), Counter()
    for url, label in labels + [
        (url, get_curated_label(url))
        for url in pages
        if get_curated_label(url) is not None
    ]:
        itemsets = [
            frozenset(c)
            for n in (1, 2, 3)
            for c in itertools.combinations(tokenize(url), n)
        ]
        counts.update(itemsets)
        bad_counts.update(itemsets * label)
    rules = [
        antecedent
        for antecedent, support in bad_counts.items()
        if support >= max(10, 0.8 * counts[antecedent])
    ]
    mined_hits = [
        any(antecedent <= tokenize(url) for antecedent in rules) for url in pages
    ]
    expected = [
        hit if get_curated_label(url) is None else get_curated_label(url)
        for url, hit in zip(pages, mined_hits)
    ]

    format_url = "http://{}.{}/{}/{}".format
    make_pages_df(spark, [format_url(*url) for url in pages]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    rows = [
        *((format_url(*url), label) for url, label in labels),
        (None, True),
        ("http://a/", None),
    ]
    labelled_df = spark.createDataFrame(rows, "url string, bad boolean")
    result_df = jobs.url_verdicts(spark, str(tmp_path), labelled_df)
    is_blocked_df = result_df.selectExpr("page_id", "verdict = 'block'")
    assert sorted(rows_of(is_blocked_df)) == list(enumerate(expected))
    assert result_df.where("mined_rule LIKE '%win%'").isEmpty() == (count == 0)
