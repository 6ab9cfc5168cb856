import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from cohortwatch.llm import queries
from cohortwatch.llm.url_filters import apply_url_rules, create_rule_table
from cohortwatch.session import create_small_dataframe

# All pages and URLs in this module are synthetic.
PAGE_SCHEMA = "page_id long, url string, html string"


def make_canonical_html(target):
    return f'<html><head><link rel="canonical" href="{target}"></head>'


def collect_url_filter_results(
    spark, pages, *columns, rules=queries.URL_RULES, redirects=None
):
    pages_df = create_small_dataframe(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGE_SCHEMA
    )
    redirects_df = redirects and create_small_dataframe(
        spark, redirects, "url string, target string"
    )
    return list(
        map(
            tuple,
            apply_url_rules(pages_df, create_rule_table(spark, rules), redirects_df)
            .orderBy("page_id")
            .select(*columns)
            .collect(),
        )
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.NET/en/1?x#y": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://bare.net?a/b": ("bare.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "x://É.example.com/de/a\nb://c": (
            "É.example.com",
            "/de/a\nb://c",
            "example.com/de/",
            "block",
        ),
        "http://a.org/fr/#/x": ("a.org", "/fr/", "org/fr/", "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "file:///net/": ("", "/net/", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert collect_url_filter_results(
        spark, [(url, None) for url in cases], "host", "path", "rule", "verdict"
    ) == list(cases.values())


def test_blocks_propagate_to_aliases_and_explicit_allow_takes_precedence(
    spark, as_if_large
):
    blocked_by_alias = ("block", "alias")
    allowed_by_alias = ("allow", "alias")
    allowed_by_default = ("allow", "default")
    cases = [
        ("http://a.io/1", make_canonical_html("https://spam.net/x"), blocked_by_alias),
        ("http://a.io/1", make_canonical_html("https://spam.net/x"), blocked_by_alias),
        ("https://A.io/1?utm_source=feed#top", None, blocked_by_alias),
        (
            "http://a.io/2",
            "<META content='0; URL=/1' http-equiv=Refresh>",
            blocked_by_alias,
        ),
        (
            "http://a.io/deep/er/3",
            "x" * 1_000_000 + "<link href=../../2 rel=canonical>",
            blocked_by_alias,
        ),
        ("http://b.io/1", make_canonical_html("//a.io/deep/er/3"), blocked_by_alias),
        ("http://hop.io/0", "", blocked_by_alias),
        (
            "http://c.io/1",
            make_canonical_html("http://c.net/")
            + make_canonical_html("http://c.org/fr/"),
            allowed_by_alias,
        ),
        ("http://c.net/", None, ("block", "rule")),
        ("http://d.org/fr/", make_canonical_html("http://d.net/"), ("allow", "rule")),
        (
            "http://e.io/1",
            f"<!-- {make_canonical_html('http://spam.net/x')} --><script>{make_canonical_html('//spam.net/x')}</script>",
            allowed_by_default,
        ),
        (
            "http://e.io/2",
            '<link rel="stylesheet" href="http://spam.net/x">'
            + make_canonical_html("1"),
            allowed_by_default,
        ),
        (None, make_canonical_html("http://spam.net/x"), allowed_by_default),
    ]
    redirect_chain = [(f"http://hop.io/{hop}", f"/{hop + 1}") for hop in range(40)]
    redirects = [
        *redirect_chain,
        ("http://old.net/", "http://hop.io/40"),
        (None, "http://e.io/1"),
        ("http://e.io/1", None),
    ]
    assert collect_url_filter_results(
        spark, [case[:2] for case in cases], "verdict", "basis", redirects=redirects
    ) == [case[2] for case in cases]


def test_ties_resolve_to_allow_and_rules_with_nulls_are_ignored(spark):
    rules = [
        ("block", "a.io/"),
        ("allow", "A.io/"),
        ("block", "b.io"),
        (None, "io/"),
        ("block", None),
    ]
    pages = [("http://a.io/", None), ("http://x.b.io", None), ("http://c.io/", None)]
    assert collect_url_filter_results(spark, pages, "rule", "verdict", rules=rules) == [
        ("a.io/", "allow"),
        ("b.io", "block"),
        (None, "allow"),
    ]


def test_handles_empty_tables_null_ids_and_column_name_conflicts(spark):
    assert collect_url_filter_results(spark, [], "verdict") == []
    pages_df = create_small_dataframe(
        spark,
        [(None, "http://a.net/", None, "x", "y", "z")],
        f"{PAGE_SCHEMA}, host string, node string, tags string",
    )
    assert apply_url_rules(pages_df, create_rule_table(spark, [])).first()[:5] == (
        None,
        "a.net",
        "/",
        None,
        "allow",
    )


def test_rejects_unknown_action(spark):
    with pytest.raises(SparkRuntimeException, match="allow or block"):
        collect_url_filter_results(spark, [], "verdict", rules=[("deny", "net/")])


def test_url_verdicts_query(spark, medium_data):
    urls = {
        row["page_id"]: row["url"]
        for row in pq.read_table(f"{medium_data}/pages.parquet").to_pylist()
    }
    rows = queries.url_verdicts(spark, medium_data).collect()
    for row in rows:
        host, path = re.search("://([^/?#]*)([^?#]*)", urls[row.page_id]).groups()
        matching_rules = [
            (len(rule), rule, action)
            for action, rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.split('/')[0]}")
            and path.startswith(rule[rule.index("/") :])
        ]
        assert row[1:5] == (
            host,
            path,
            *max(matching_rules, default=(0, None, "allow"))[1:],
        )
    assert len(rows) == len(urls)
