from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from leadflow.llm import queries, urls
from leadflow.llm.bloom_cascade import build_cascade, hash_key
from tests.llm.corpora import documents, frame
from tests.support import assert_rows_equal, get_query_plan, collect_sorted_rows

RULE_SCHEMA = "verdict string, host string, path string"
DEEPLY_NESTED_HOST = "a." * 5_000 + "example.org"

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "https://WWW.Example.ORG/es/1?x=/": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/19#top": (
        "example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?next=/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://É.com/de/\nx://b.org/": ("É.com", "/de/\nx://b.org/", "com/de/", "block"),
    "://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
    "http://m.bad.com/fr/1": ("m.bad.com", "/fr/1", "com/fr/", "allow"),
    "http://m.bad.com/en/1": ("m.bad.com", "/en/1", None, "block"),
    "http://notbad.com/en/1": ("notbad.com", "/en/1", None, "allow"),
    "http://a.test/xy": ("a.test", "/xy", "a.test/", "allow"),
    "http://both.test": ("both.test", "", "both.test", "block"),
    f"http://{DEEPLY_NESTED_HOST}/es/": (
        DEEPLY_NESTED_HOST,
        "/es/",
        "example.org/es/",
        "block",
    ),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_bloom_cascade_is_exact_and_compact(spark):
    universe = spark.range(30_000).select(
        "id", hash_key((F.col("id") % 20_000).cast("string")).alias("key")
    )
    cascade = build_cascade(universe.where("id % 10 = 0"), universe)
    is_member = cascade.flags(spark, F.array("key"))[0]
    assert universe.where(is_member != (F.col("id") % 10 == 0)).isEmpty()
    assert len(cascade.levels) > 2
    assert sum(words.nbytes for _, words in cascade.levels) < 2 * 2_000


@pytest.mark.parametrize("keys_per_cascade", [100, 6])
def test_rules_take_precedence_over_blocklist(spark, keys_per_cascade):
    tied_rules = [("allow", "A.test", "/"), ("block", "test", "/xy")]
    tied_rules += [
        ("allow", "both.test", None),
        ("block", "both.test", ""),
        ("block", None, ""),
    ]
    rules = frame(spark, [*queries.URL_RULES, *tied_rules], RULE_SCHEMA)
    blocked_hosts = frame(
        spark, [("bad.com",), ("bad.com",), (None,), ("",)], "host string"
    )
    rows = [*enumerate(CASES), (None, "://com/fr/"), (None, "://com/fr/")]
    pages = documents(spark, rows, "page_id long, url string")
    result = urls.classify_urls(pages, rules, blocked_hosts, keys_per_cascade)
    assert_rows_equal(result, [(page_id, *CASES[url]) for page_id, url in rows])


def test_random_rules_match_brute_force(spark):
    rng = random.Random(2)

    def random_location():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 7)))

    rules = [(rng.choice(["allow", "block"]), *random_location()) for _ in range(150)]
    locations = [random_location() for _ in range(400)]

    def classify_reference(host, path):
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        return host, path, rule, verdict

    rows = [(i, f"http://{host}{path}") for i, (host, path) in enumerate(locations)]
    pages = frame(spark, rows, "page_id long, url string")
    result = urls.classify_urls(pages, frame(spark, rules, RULE_SCHEMA))
    assert_rows_equal(
        result,
        [(i, *classify_reference(*location)) for i, location in enumerate(locations)],
    )


def test_allows_all_urls_without_rules_or_blocklist(spark):
    pages = frame(spark, [(1, "http://a.test/x")], "page_id long, url string")
    assert_rows_equal(
        urls.classify_urls(pages, frame(spark, [], RULE_SCHEMA)),
        [(1, "a.test", "/x", None, "allow")],
    )


def test_url_filter_matches_sql_without_join_or_shuffle(spark, sample_dir, ask):
    result = queries.url_filter(spark, sample_dir)
    assert "Join" not in get_query_plan(result) and "Exchange" not in get_query_plan(
        result
    )
    assert_rows_equal(result, collect_sorted_rows(ask(queries.URL_VERDICTS_SQL)))
