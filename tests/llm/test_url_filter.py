import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from metricloom.llm import jobs, jobs_sql
from metricloom.llm.url_filter import (
    index_rules,
    classify_urls,
    build_site_rules,
    build_wildcard_rules,
)
from tests.llm.support import to_multiset, run_sql, table

# Synthetic URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net/",
    "http://a.net",
    "http://a.net?x=/",
    "http://planet/en/",
    "HTTP://WWW.EXAMPLE.NET/en/1",
    "http://example.net/EN/1",
    "http://myexample.net/en/1",
    "http://example.net:80/en/",
    "http://example.net.test/en/",
    "http://İ.example.com/de/#a?b",
    "http://a.test/?to=http://example.com/de/",
    "http://a\n.org/fr/\n",
    "http://casino.example.org/fr/",
    "http://a.test/Cheap_Pills?ads",
    "http://occasinos.test/#casino",
    "http://example.com/de/" + "long/" * 20_000,
]


def make_pages_df(spark, rows):
    return table(spark, "page_id long, url string", rows)


def make_wildcard_rules(spark, rows):
    return build_wildcard_rules(table(spark, "pattern string, verdict string", rows))


def test_url_verdicts_match_reference_sql(spark, sample_source, tmp_path):
    edge_case_pages = pa.table(
        {"page_id": range(len(EDGE_CASE_URLS)), "url": EDGE_CASE_URLS}
    )
    pq.write_table(edge_case_pages, tmp_path / "pages.parquet")
    for source in (sample_source, str(tmp_path)):
        expected = run_sql(
            jobs_sql.URL_VERDICTS_SQL, pages=pq.read_table(f"{source}/pages.parquet")
        )
        assert to_multiset(jobs.url_verdicts(spark, source)) == expected


@pytest.mark.parametrize("max_broadcast_rules", [1000, 0])
def test_indexed_lookup_matches_brute_force(spark, max_broadcast_rules):
    rng = random.Random(1)
    url_parts = ["ad", "ads", "news", "X1", "é", ".", "/", "-", "?", "(", "\\", "$"]
    urls = ["".join(rng.choices(url_parts, k=10)) for _ in range(300)]
    rules = [
        ("".join(rng.choices([*url_parts, *"^^^^**"], k=rng.randint(4, 6))), verdict)
        for verdict in ("allow", "block") * 100
    ]
    wildcard_regexes = {"*": ".*", "^": "(?:^|[^a-z0-9]|$)"}
    regexes = {
        p: "".join(wildcard_regexes.get(c, re.escape(c)) for c in p.lower())
        for p, _ in rules
    }

    def find_best_rule(url):
        matching_rules = [
            rule for rule in rules if re.search(regexes[rule[0]], url.lower())
        ]
        return max(
            matching_rules,
            key=lambda r: (len(r[0]), r[1], r[0]),
            default=(None, "allow"),
        )

    classified_df = classify_urls(
        make_pages_df(spark, [(n, f"http://{url}") for n, url in enumerate(urls)]),
        make_wildcard_rules(spark, rules),
        max_broadcast_rules=max_broadcast_rules,
    )
    expected = [(n, *find_best_rule(url)) for n, url in enumerate(urls)]
    assert len({rule for _, rule, _ in expected}) > 10
    assert to_multiset(
        classified_df.select("page_id", "rule", "verdict")
    ) == to_multiset(expected)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    urls = table(
        spark, "target string", [("www.shop.test/a",), ("www.shop.test/cart",)]
    )
    rules = make_wildcard_rules(
        spark, [(p, "block") for p in ("^shop.test/cart^", ".shop.rare*", "art")]
    )
    assert to_multiset(
        index_rules(urls, rules, 1000).select("rule", "token")
    ) == to_multiset(
        [("^shop.test/cart^", "cart"), (".shop.rare*", "shop"), ("art", "")]
    )


def test_handles_edge_case_pages_and_rules(spark):
    sites = [
        ("A.test", None, "allow"),
        ("a.test", "/x", "allow"),
        ("a.test", "/x", "block"),
    ]
    sites += [sites[0], (None, "/", "allow"), ("b.test", "/", None)]
    rules = build_site_rules(
        table(spark, "host string, path string, verdict string", sites)
    )
    rows = [
        (1, "x://a.test/xy"),
        (1, "x://a.test/xy"),
        (1, "x://a.test"),
        (None, "x://w.a.test?q"),
    ]
    pages = make_pages_df(
        spark, [*rows, (None, None), (2, "x://a.tests/"), (3, "x://b.test/")]
    )
    assert to_multiset(
        classify_urls(pages, rules, "block").select("page_id", "rule", "verdict")
    ) == to_multiset(
        [(1, "a.test/x", "block")] * 2
        + [(1, "a.test", "allow"), (None, "a.test", "allow")]
        + [(None, None, "block"), (2, None, "block"), (3, None, "block")]
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), make_wildcard_rules(spark, [("ad", "block")])
        ).collect()
        == []
    )
    unmatched_df = classify_urls(
        make_pages_df(spark, [(1, "x://ad")]), make_wildcard_rules(spark, [])
    )
    assert unmatched_df.first().verdict == "allow"
