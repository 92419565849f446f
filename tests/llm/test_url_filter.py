"""Test URL rules against a pure-Python reference, and URL template trees on synthetic sites."""

import re

import pytest

from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan
from tollkeep.llm.queries import URL_RULES, read_table, url_verdicts
from tollkeep.llm.url_filter import TreeSettings, classify_urls
from tollkeep.llm.urls import ALLOW, Rule
from tollkeep.runtime import create_small_dataframe


def labelled(spark, rows):
    return create_small_dataframe(
        spark, list(rows), "page_id long, url string, unwanted boolean"
    )


def ruled(page_id, url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        page_id,
        host,
        path,
        best_rule and best_rule.host + best_rule.path,
        best_rule.verdict if best_rule else ALLOW,
    )


def slug(number):
    return "".join(chr(ord("g") + int(digit)) for digit in str(number))


@pytest.fixture(scope="module")
def judged(spark):
    def make_labelled_urls(pattern, is_unwanted, count=30):
        return [
            (pattern.format(n=n, slug=slug(n), id=f"{n:02}ab" * 8), is_unwanted(n))
            for n in range(count)
        ]

    rows = [
        *make_labelled_urls("shop/tag/{slug}", lambda n: True),
        *make_labelled_urls("shop/ads/{n}", lambda n: n > 0),
        *make_labelled_urls("shop/news/{n}.html", lambda n: n == 0),
        *make_labelled_urls("shop/mixed/{id}", lambda n: n % 2 == 0),
        *make_labelled_urls("wiki/tag/{slug}", lambda n: False),
        *make_labelled_urls("wiki/rare/{n}", lambda n: True, count=2),
        *make_labelled_urls("ruled/ads/{n}", lambda n: True),
        *(
            row
            for a in "ab"
            for b in "ab"
            for row in make_labelled_urls(f"cross/{a}/{b}/{{n}}", lambda n: a == b)
        ),
        *(
            (url, None)
            for url in (
                "shop/tag/unseen",
                "shop/news/777.html",
                "wiki/tag/unseen",
                "wiki/*",
                "bare",
            )
        ),
        (f"wiki{'/deep' * 5000}", None),
    ]
    pages = labelled(
        spark,
        (
            (page_id, f"http://{url}", label)
            for page_id, (url, label) in enumerate(rows)
        ),
    )
    result = classify_urls(
        pages, [Rule(ALLOW, "ruled", "/")], TreeSettings(levels=3)
    ).collect()
    assert sorted(row.page_id for row in result) == list(range(len(rows)))
    return {row.host + row.path: row for row in result}


def test_variable_segments_become_wildcards_and_similar_siblings_merge(judged):
    urls = [
        "shop/tag/unseen",
        "shop/ads/3",
        "shop/news/777.html",
        f"shop/mixed/{'01ab' * 8}",
        "wiki/*",
        "bare",
    ]
    expected = [
        "/{ads..tag}/*",
        "/{ads..tag}/{n}",
        "/news/{n}.html",
        "/mixed/{id}",
        "/%2A",
        "",
    ]
    assert [judged[url].template for url in urls] == expected


def test_unlabelled_urls_inherit_per_host_template_verdict(judged):
    urls = ["shop/tag/unseen", "shop/news/777.html", "wiki/tag/unseen"]
    assert [judged[url].verdict for url in urls] == ["block", "allow", "allow"]


def test_purity_smoothing_prevents_blocking_on_two_labels(judged):
    host_prior = (2 + 4 * 0.1) / (32 + 4)
    assert (judged["wiki/rare/1"].purity, judged["wiki/rare/1"].verdict) == (
        pytest.approx((2 + 4 * host_prior) / 6),
        "allow",
    )


def test_equal_purity_branches_with_different_subtrees_are_not_merged(judged):
    assert [judged[f"cross/{a}/{b}/1"].verdict for a in "ab" for b in "ab"] == [
        "block",
        "allow",
        "allow",
        "block",
    ]


def test_rules_take_precedence_over_template_tree(judged):
    assert (
        judged["ruled/ads/1"].purity > 0.9 and judged["ruled/ads/1"].verdict == "allow"
    )


def test_edge_case_urls_use_longest_matching_rule(spark, as_if_huge):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "http://WWW.Example.COM/en/?a=/b",
        "http://a.www.example.com/en/x#y",
        "http://awww.example.com/en/",
        "http://notexample.com/en/",
        "http://example.com/EN/",
        "http://example.com:80/en/",
        "http://É.NET/es/\n",
        "http://a.net?/fr/",
        "x?u=ftp://a.net/fr/http:",
    ]
    rows = [*enumerate(urls), (None, urls[-1]), (None, urls[-1])]
    pages = add_conflicting_columns(
        labelled(spark, ((*row, None) for row in rows)), "host", "path", "rule", "shape"
    )
    assert_same_rows(
        [row[:5] for row in classify_urls(pages, URL_RULES).collect()],
        [ruled(*row) for row in rows],
    )


def test_empty_input_produces_no_verdicts(spark):
    assert classify_urls(labelled(spark, [])).collect() == []


def test_url_query_classifies_every_page_without_python_udfs(spark, sample_tables):
    result = url_verdicts(spark, sample_tables)
    expected = [
        ruled(row.page_id, row.url)
        for row in read_table(spark, sample_tables, "pages").collect()
    ]
    assert_same_rows([row[:5] for row in result.collect()], expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
