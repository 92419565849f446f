"""Test language identification on held-out pages in two synthetic languages that share one word."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import pages, add_conflicting_columns
from tollkeep.llm.language import fit_profiles, identify_languages
from tollkeep.llm.markup import extract_declared_language, extract_visible_text
from tollkeep.llm.queries import page_languages, read_table
from tollkeep.llm.urls import extract_registered_domain, extract_public_suffix
from tollkeep.runtime import create_small_dataframe

ALPHABETS = {"aa": "abcdef", "zz": "uvwxyz"}
SHARED_WORD = "ok"


def generate_text(language, seed, word_count=20):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=5)) for _ in range(word_count)
    )


def make_html_page(body, declared_lang=None):
    return f"<html{f' lang={declared_lang}' if declared_lang else ''}><body><p>{body}</p></body></html>"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (f"{generate_text(lang, seed)} {SHARED_WORD}", lang)
        for lang in ALPHABETS
        for seed in range(50)
    ]
    edge_cases = [(None, "AA-x"), ("", "bb"), ("abc", None), ("abc", "not-a-code"[4:])]
    return fit_profiles(
        add_conflicting_columns(
            create_small_dataframe(
                spark, rows + edge_cases, "text string, lang string"
            ),
            "gram",
            "n",
        )
    )


@pytest.fixture(scope="module")
def verdicts(spark, profiles):
    sites = [
        ("big.com", "aa", 90),
        ("zed.big.com", "zz", 20),
        ("www.other.com", "zz", 20),
        ("a.co.zz", "zz", 20),
    ]
    background_pages = [
        (
            0,
            f"http://{host}/{seed}",
            make_html_page(generate_text(lang, 100 + seed), lang if seed % 2 else "xx"),
        )
        for host, lang, page_count in sites
        for seed in range(page_count)
    ]
    hidden_markup = f"<script>{generate_text('zz', 1, 500)}</script><!-- {generate_text('zz', 2, 500)} -->"
    test_pages = [
        (1, "http://big.com/", make_html_page(SHARED_WORD)),
        (2, "http://zed.big.com/", make_html_page(SHARED_WORD)),
        (3, "http://new.other.com/", make_html_page(SHARED_WORD)),
        (4, "http://user@new.co.zz:80/", make_html_page(SHARED_WORD)),
        (5, "http://new.org/", make_html_page(SHARED_WORD, "'ZZ-Latn'")),
        (6, "http://new.net/", make_html_page(SHARED_WORD, "xx")),
        (
            7,
            "http://zed.big.com/",
            make_html_page(hidden_markup + generate_text("aa", 3), "zz"),
        ),
        (8, "http://zed.big.com/", None),
        (9, None, ""),
        (9, None, ""),
        (
            None,
            "nowhere",
            make_html_page(f"{'1 ' * 1_000_000}{generate_text('zz', 4)}"),
        ),
    ]
    pages_df = add_conflicting_columns(
        pages(spark, background_pages + test_pages),
        "host",
        "declared",
        "vote",
        "language",
        "text",
    )
    predictions = identify_languages(pages_df, profiles).collect()
    assert len(predictions) == len(background_pages) + len(test_pages)
    return {row.page_id: row for row in predictions}


def test_profiles_require_language_code_and_text_with_letters(profiles):
    assert profiles.languages == ["aa", "zz"]


def test_ambiguous_text_falls_back_to_host_domain_and_suffix(verdicts):
    assert [verdicts[page_id].language for page_id in (1, 2, 3, 4, 8)] == [
        "aa",
        "zz",
        "zz",
        "zz",
        "zz",
    ]
    assert verdicts[8].text_language is None


def test_declared_language_is_weighted_by_observed_reliability(verdicts):
    assert (verdicts[5].declared, verdicts[5].language) == ("zz", "zz") and verdicts[
        5
    ].confidence > 0.95
    assert verdicts[6].confidence == pytest.approx(0.6, abs=0.05)


def test_unambiguous_visible_text_overrides_other_signals(verdicts):
    assert (verdicts[7].language, verdicts[None].language) == ("aa", "zz")


def test_single_page_without_signals_is_a_tie(spark, profiles):
    assert identify_languages(pages(spark, [(1, None, None)]), profiles).collect() == [
        (1, "", None, None, "aa", 0.5)
    ]


def test_empty_tables(spark):
    empty_profiles = fit_profiles(
        create_small_dataframe(spark, [], "text string, lang string")
    )
    assert empty_profiles.languages == ["und"]
    assert identify_languages(pages(spark, []), empty_profiles).collect() == []


def test_handles_malformed_html():
    html = [
        "a<b>&eacute; < c<script>x",
        f"&#{'9' * 5000};<!-- open",
        "<meta http-equiv=Content-Language content='de'>",
    ]
    assert [
        text.split() for text in extract_visible_text(pa.array(html)).to_pylist()
    ] == [["a", "é", "<", "c"], [";"], []]
    assert extract_declared_language(pa.array(html)).to_pylist() == [None, None, "de"]


def test_extracts_registered_domain_and_public_suffix(spark):
    hosts = create_small_dataframe(
        spark,
        [("a.b.co.uk",), ("u@www.b.de.:80",), ("localhost",), ("",)],
        "host string",
    )
    actual = hosts.select(
        extract_registered_domain(F.col("host")), extract_public_suffix(F.col("host"))
    ).collect()
    assert actual == [
        ("b.co.uk", "co.uk"),
        ("b.de", "de"),
        ("localhost", "localhost"),
        ("", ""),
    ]


def test_query_predictions_match_declared_languages(spark, sample_tables):
    predictions = page_languages(spark, sample_tables).collect()
    assert len(predictions) == read_table(spark, sample_tables, "pages").count()
    assert sum(
        row.text_language == row.language == row.declared for row in predictions
    ) >= 0.95 * len(predictions)
