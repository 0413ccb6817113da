"""Test URL rules against brute-force matching of every rule and URL. All URLs are synthetic."""

import re
from itertools import product

import pytest

from epipanel.llm.url_rules import drop_blocked, evaluate_url_rules
from epipanel.session import create_small_dataframe
from tests.llm.corpora import ascii_lower, with_clashing_columns
from tests.support import assert_same_rows, final_plan

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("a.example.net", "/e", "block"),
    ("example.org", None, "block"),
    ("example.org", "", "allow"),
    ("org", "/fr/open-to-all", "allow"),
    ("org", "/fr/open-to-all", "allow"),
    *((f"host{n}.test", "/", "block") for n in range(300)),
]
HOSTS = (
    "net A.Example.NET b.example.net badexample.net example.org É.org x.net:80".split()
)
HOSTS += ["planet", "", ".net", "example.net.", "a." * 500 + "example.net"]
URL_SUFFIXES = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/x",
    "/en/a?b=/c#d",
    "?q=/en/",
    "#/en/",
    "/fr/open-to-all\nb",
]
URLS = [f"https://{host}{suffix}" for host, suffix in product(HOSTS, URL_SUFFIXES)]
URLS += [None, "", "example.net/en/", "://net/", "a?b=http://c.net/d://e"]
URLS.append("http://a.net" + "/b" * 9000)


def expected_rule_match(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matches = [
        (len(domain + (prefix or "")), len(domain), domain + (prefix or ""), verdict)
        for domain, prefix, verdict in RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix or "")
    ]
    return host, path, *max(matches, default=(None, "allow"))[-2:]


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "page_id long, url string")
    )


def rules(spark, rows):
    return create_small_dataframe(
        spark, rows, "host string, path string, verdict string"
    )


@pytest.mark.parametrize(
    "options", [{}, {"prefix_bytes": 1}, {"max_broadcast_rules": 0}]
)
def test_verdicts_match_brute_force(spark, options):
    rules_df = rules(
        spark, [*RULES, (None, "/", "block"), ("org", "/", None), ("ne", "t/", "allow")]
    )
    verdicts_df = evaluate_url_rules(
        make_pages_df(spark, enumerate(URLS)), rules_df, **options
    )
    assert_same_rows(
        verdicts_df, [(n, url, *expected_rule_match(url)) for n, url in enumerate(URLS)]
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", final_plan(verdicts_df)
    )


def test_drops_blocked_pages_regardless_of_id(spark):
    allowed = [(1, "http://example.net/en/"), (None, None), (None, "http://a.com/")] * 2
    pages_df = make_pages_df(
        spark, [*allowed, (1, "http://a.net/"), (None, "http://a.net/")]
    )
    filtered_df = drop_blocked(pages_df, rules(spark, RULES))
    assert filtered_df.columns == pages_df.columns
    assert_same_rows(filtered_df.select("page_id", "url"), allowed)


def test_handles_empty_tables_and_rejects_unknown_verdict(spark):
    pages_df = make_pages_df(spark, [(1, "http://a.net/")] * 2)
    (row,) = evaluate_url_rules(pages_df, rules(spark, []), default="block").collect()
    assert row.verdict == "block"
    assert (
        evaluate_url_rules(make_pages_df(spark, []), rules(spark, RULES)).collect()
        == []
    )
    with pytest.raises(ValueError, match="verdict"):
        evaluate_url_rules(pages_df, rules(spark, [("net", "/", "maybe")]))
