"""Tests for URL filter rules, their propagation across aliases and the underlying connected components."""

import random

import pytest

from leadsieve.llm.components import connected_components
from leadsieve.llm.jobs import URL_RULES
from leadsieve.llm.tables import working_tables
from leadsieve.llm.url_filter import apply_url_rules
from leadsieve.sources.literals import create_literal_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import classes_of, make_df

PAGE_DDL = "page_id bigint, url string, html string"
RULE_DDL = "action string, host string, path string"
FILTER_RULES = [
    *URL_RULES,
    ("allow", "Tie.test", "/"),
    ("block", "tie.test", "/"),
    URL_RULES[0],
    ("block", None, "/"),
]
META_REFRESH_TAG = "<meta http-equiv=Refresh content='0; URL=//x.net/p?a&b'>"


def build_canonical_link(target: str) -> str:
    return f'<LINK href="{target}" rel=canonical>'


# Each case is an input URL and HTML, followed by the expected host, path, rule, verdict and inherited rule.
URL_FILTER_CASES = [
    (
        "HTTP://WWW.Example.NET/de/1?x#y",
        None,
        "www.example.net",
        "/de/1",
        "net/",
        "block",
        None,
    ),
    (
        "http://a.example.net/en/1",
        "",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
        None,
    ),
    ("http://badexample.net/en/", "", "badexample.net", "/en/", "net/", "block", None),
    ("http://example.com/DE/", "", "example.com", "/DE/", None, "allow", None),
    ("http://É.net?next=http://b.net/", "", "É.net", "", None, "allow", None),
    ("http://tie.test/", "", "tie.test", "/", "tie.test/", "allow", None),
    (None, build_canonical_link("http://x.net/"), "", "", None, "allow", None),
    ("x.net/", build_canonical_link("http://x.net/"), "", "", None, "allow", None),
    (
        "http://a.test/1",
        "word " * 300_000 + build_canonical_link("//X.net/p?a&amp;b"),
        "a.test",
        "/1",
        None,
        "block",
        "net/",
    ),
    (
        "https://a.test/sub/2",
        build_canonical_link("../1#top"),
        "a.test",
        "/sub/2",
        None,
        "block",
        "net/",
    ),
    ("http://b.test/", META_REFRESH_TAG, "b.test", "/", None, "block", "net/"),
    (
        "http://c.test/",
        '<base href="http://y.net/">' + build_canonical_link("z"),
        "c.test",
        "/",
        None,
        "block",
        "net/",
    ),
    (
        "http://d.test/",
        f"<!-- {build_canonical_link('//x.net/')} -->"
        + build_canonical_link("http://["),
        "d.test",
        "/",
        None,
        "allow",
        None,
    ),
    ("http://hop.test/0", "", "hop.test", "/0", None, "block", "example.com/de/"),
    (
        "http://e.org/fr/1",
        build_canonical_link("http://z.net/1"),
        "e.org",
        "/fr/1",
        "org/fr/",
        "allow",
        None,
    ),
    ("http://z.net/1", "", "z.net", "/1", "net/", "block", None),
    (
        "http://f.test/",
        build_canonical_link("http://z.net/1"),
        "f.test",
        "/",
        None,
        "allow",
        "org/fr/",
    ),
]
REDIRECTS = [
    *((f"http://hop.test/{hop}", f"http://hop.test/{hop + 1}") for hop in range(4)),
    ("http://example.com/de/", "http://hop.test/4"),
    (None, "http://example.com/DE/"),
]


def test_direct_rules_take_precedence_and_inherited_rules_prefer_allow(spark):
    indexed_cases = [
        *enumerate(URL_FILTER_CASES),
        (0, URL_FILTER_CASES[0]),
        (None, URL_FILTER_CASES[-1]),
    ]
    pages_df = make_df(
        spark, [(page_id, *case[:2]) for page_id, case in indexed_cases], PAGE_DDL
    )
    result_df = apply_url_rules(
        pages_df,
        make_df(spark, FILTER_RULES, RULE_DDL),
        make_df(spark, REDIRECTS, "url string, target string"),
    )
    expected = [(page_id, *case[2:]) for page_id, case in indexed_cases]
    assert_rows(
        result_df.select(
            "page_id", "host", "path", "rule", "verdict", "inherited_rule"
        ),
        expected,
    )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert apply_url_rules(
        make_df(spark, [], PAGE_DDL), make_df(spark, [], RULE_DDL)
    ).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_on_star_chain_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(0, leaf) for leaf in range(1, 400)] + [
        (node, node + 1) for node in range(400, 412)
    ]
    edges += [tuple(rng.sample(range(500, 900), 2)) for _ in range(120)]
    with working_tables(spark) as materialize:
        edges_df = create_literal_df(
            spark, [*edges, (1, 0), (999, 999), (998, None)], "a bigint, b bigint"
        )
        actual = dict(collect_rows(connected_components(edges_df, materialize)))
    expected = classes_of({node for edge in edges for node in edge}, edges)
    assert classes_of(actual, actual.items()) == expected
    assert all(
        actual[node] == actual[min(members)] for node, members in expected.items()
    )
