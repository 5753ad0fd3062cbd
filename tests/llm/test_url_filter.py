"""Tests for URL rules and block propagation via redirects and canonical links. All URLs are fictitious."""

import re

import pyarrow.parquet as pq

from adweave.llm import queries
from adweave.llm.url_filter import classify_pages
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "verdict string, host string, path string"


def run_url_filter(spark, pages, rules=queries.URL_RULES, redirects=()) -> list:
    pages_df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)], PAGES_SCHEMA
    )
    redirects_df = spark.createDataFrame(redirects, "src string, dst string")
    return sorted(
        classify_pages(
            pages_df, spark.createDataFrame(rules, RULES_SCHEMA), redirects_df
        ).collect()
    )


def make_canonical_link(target: str) -> str:
    return f'<link rel="canonical" href="{target}">'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.COM/en/x?q#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?u=http://b.net/es/": ("example.com", "", None, "allow"),
        "http://net/es/": ("net", "/es/", "net/es/", "block"),
        "http://É.net:8/es/": ("É.net:8", "/es/", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "allow"),
        "b.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *queries.URL_RULES,
        ("block", "tie.org", "/"),
        ("allow", "tie.org", "/"),
        (None,) * 3,
    ]
    actual = run_url_filter(spark, [(url, None) for url in cases], rules)
    assert [row[1:5] for row in actual] == list(cases.values())


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, as_if_large):
    blocked_url = "http://b.net/es/1"
    cases = [
        ("http://mirror.org/a", make_canonical_link(blocked_url), "block"),
        ("https://www.mirror.org/a/?utm_source=x#top", "", "block"),
        ("http://mirror.org/a?page=2", "", "allow"),
        ("http://mirror.org/x/y", "<LINK HREF=../a REL='Canonical'>", "block"),
        (
            "http://go.org/",
            '<meta http-equiv="refresh" content="0; URL=//hop0.org/">',
            "block",
        ),
        ("http://fine.com/", make_canonical_link(blocked_url), "allow"),
        ("http://b.net/fr/2", make_canonical_link("http://named.org/"), "block"),
        ("http://named.org/", None, "block"),
        (
            "http://quiet.org/",
            f"<!-- {make_canonical_link(blocked_url)} --><script>{make_canonical_link(blocked_url)}",
            "allow",
        ),
        (
            "http://style.org/",
            f'<link rel="stylesheet" title="canonical" href="{blocked_url}">',
            "allow",
        ),
        (
            "http://broken.org/",
            make_canonical_link("http://[") + "<link rel=canonical href>",
            "allow",
        ),
        ("http://long.org/", LONG_TEXT + make_canonical_link(blocked_url), "block"),
        *[
            (f"http://crowd{n}.org/", make_canonical_link(blocked_url), "block")
            for n in range(100)
        ],
    ]
    chain = [(f"http://hop{n}.org/", f"http://hop{n + 1}.org/") for n in range(200)]
    redirects = [*chain, ("http://hop200.org/", blocked_url), (None, blocked_url)]
    actual = run_url_filter(spark, [case[:2] for case in cases], redirects=redirects)
    assert [row.verdict for row in actual] == [verdict for _, _, verdict in cases]
    assert actual[0].blocked_alias == blocked_url and actual[5].blocked_alias is None


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    pages = with_conflicting_columns(
        spark.createDataFrame([(None, "http://b.net/es/", "")] * 2, PAGES_SCHEMA)
    )
    rules = spark.createDataFrame(queries.URL_RULES, RULES_SCHEMA)
    blocked_row = (None, "b.net", "/es/", "net/es/", "block", None)
    assert classify_pages(pages, rules).collect() == [blocked_row] * 2
    assert run_url_filter(spark, [], rules=[]) == []


def test_sample_page_verdicts_match_reference_implementation(spark, sample):
    expected = []
    for page in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matches = [
            (len(domain + prefix), domain + prefix, verdict)
            for verdict, domain, prefix in queries.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append(
            (page["page_id"], host, path, *max(matches, default=(0, None, "allow"))[1:])
        )
    assert (
        sorted(row[:5] for row in queries.apply_url_rules(spark, sample).collect())
        == expected
    )
