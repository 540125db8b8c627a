"""Test language identification: signal precedence and accuracy on held-out documents."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import create_documents_df, edge_case_documents, generate_text
from tillwise.llm.documents import read_corpus_table
from tillwise.llm.language_id import identify_languages
from tillwise.llm.language_profiles import fit_language_profiles
from tillwise.llm.markup import (
    extract_declared_language,
    extract_domain,
    extract_host,
    extract_public_suffix,
    extract_visible_text,
)
from tillwise.sources.tables import create_local_dataframe

# Syllables for two synthetic test languages.
SYLLABLES = {
    "aa": ["ta", "re", "mon", "is", "ver"],
    "bb": ["zu", "kö", "sch", "wy", "pf"],
}


def create_pages_df(spark, rows):
    df = create_local_dataframe(spark, rows, "page_id bigint, url string, html string")
    return df.withColumns(
        {name: F.lit(0) for name in ("host", "text", "votes", "count")}
    )


def generate_html(
    text_lang: str | None, declared_lang: str | None = None, seed: int = 0
) -> str:
    text = generate_text(seed, 60, SYLLABLES[text_lang]) if text_lang else ""
    return (
        f"<html{f' lang={declared_lang}' if declared_lang else ''}><p>{text}</p></html>"
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (i, generate_text(i, 400, SYLLABLES[lang]), lang)
        for i in range(5)
        for lang in SYLLABLES
    ]
    rows += [(None, None, "aa"), (1, "unlabelled", None)]
    return fit_language_profiles(create_documents_df(spark, rows, ", lang string"))


@pytest.mark.usefixtures("as_if_large")
def test_prefers_text_and_falls_back_to_metadata(spark, profiles):
    background_pages = [
        (f"http://s{i}.com/", generate_html("aa", "aa", i)) for i in range(60)
    ]
    background_pages += [
        (f"http://s{i}.bb/", generate_html("bb", "bb", i)) for i in range(12)
    ]
    background_pages += [
        (f"http://one.club.com/{i}", generate_html("bb", None, i)) for i in range(20)
    ]
    background_pages += [
        (f"http://two.club.com/{i}", generate_html("aa", None, i)) for i in range(8)
    ]
    cases = {
        ("http://two.club.com/", generate_html("bb", "aa")): "bb",
        ("http://two.club.com/", generate_html(None)): "aa",
        ("http://new.club.com/", generate_html(None)): "bb",
        ("http://new.bb/", generate_html(None)): "bb",
        ("http://new.org/", generate_html(None)): "aa",
        ("http://new.org/", generate_html(None, "BB-x")): "bb",
        ("http://new.org/", generate_html(None, "zz")): "aa",
    }
    rows = [(i, *page) for i, page in enumerate([*cases, *background_pages])]
    predictions = sorted(
        identify_languages(create_pages_df(spark, rows), profiles).collect()
    )
    assert [row.lang for row in predictions[: len(cases)]] == list(cases.values())
    assert predictions[0].probability > 0.999 > predictions[1].probability > 0.5
    assert (
        predictions[0].text_lang,
        predictions[0].declared_lang,
        predictions[0].host_lang,
    ) == ("bb", "aa", "aa")


def test_returns_prediction_for_every_edge_case_page(spark, profiles):
    urls = [None, "", "not a url", "http://[::1]:80/", "http://10.0.0.1/", "//x"]
    rows = [(i, urls[n % 6], text) for n, (i, text) in enumerate(edge_case_documents())]
    predictions = identify_languages(
        create_pages_df(spark, rows * 2), profiles
    ).collect()
    assert Counter(row.page_id for row in predictions) == Counter(
        row[0] for row in rows * 2
    )
    assert all(
        row.lang in SYLLABLES and 0.5 <= row.probability <= 1 for row in predictions
    )


def test_ties_and_empty_tables(spark, profiles):
    null_page_df = create_pages_df(spark, [(1, None, None)])
    tied_prediction = identify_languages(null_page_df, profiles).first()
    assert tuple(tied_prediction) == (1, "", "aa", 0.5, None, None, "aa")
    assert identify_languages(create_pages_df(spark, []), profiles).count() == 0
    empty_profiles = fit_language_profiles(
        create_documents_df(spark, [], ", lang string")
    )
    assert identify_languages(null_page_df, empty_profiles).first().lang == "und"


def test_parses_urls_and_html(spark):
    expected_by_url = {
        "HTTPS://me@www.M.Example.co.uk:8080/a?b": [
            "m.example.co.uk",
            "example.co.uk",
            "co.uk",
        ],
        "http://a.b.example.fr./": ["a.b.example.fr", "example.fr", "fr"],
        "http://10.1.2.3/x": ["10.1.2.3", "10.1.2.3", ""],
    }
    hosts = [extract_host(F.lit(url)) for url in expected_by_url]
    html = F.lit(
        '<meta content="de-AT" http-equiv=Content-Language><script>"</p>"</script>a&lt;<!--b'
    )
    parsed_df = spark.range(1).select(
        extract_declared_language(html),
        F.trim(extract_visible_text(html)),
        *(
            F.array(host, extract_domain(host), extract_public_suffix(host))
            for host in hosts
        ),
    )
    assert list(parsed_df.first()) == ["de", "a", *expected_by_url.values()]


def test_preserves_text_after_custom_or_unclosed_tags(spark):
    expected_by_html = {
        "a<nav-bar>b</nav-bar>c<footer-links>d</footer-links>e": "abcde",
        "a<script-box>b</script-box>c<style-guide>d": "abcd",
        "a<nav>b<footer class=x>c<nav/>d": "abcd",
        "a<NAV id=x>menu<nav-bar>menu</nav-bar></nav >b<footer\n>links</footer>c": "abc",
        "a<nav>b<nav>menu</nav>c": "abc",
        "a<nav>menu<nav>menu</nav>menu</nav>b": "ab",
        "a<script>code": "a",
        "<nav>a" * 20_000: "a" * 20_000,
        f"a<nav>{'<p>menu' * 20_000}</nav>b": "ab",
    }
    pages_df = create_pages_df(
        spark, [(i, None, html) for i, html in enumerate(expected_by_html)]
    )
    actual = sorted(
        pages_df.select("page_id", extract_visible_text(F.col("html"))).collect()
    )
    assert ["".join(text.split()) for _, text in actual] == list(
        expected_by_html.values()
    )


def test_identifies_held_out_languages_from_text_only(spark, medium_data):
    docs = read_corpus_table(spark, medium_data, "documents")
    is_held_out = F.col("doc_id") % 4 == 0
    text_only_df = docs.filter(is_held_out).selectExpr(
        "doc_id page_id", "'' url", "text html", "lang AS truth"
    )
    predictions_df = identify_languages(
        text_only_df, fit_language_profiles(docs.filter(~is_held_out))
    )
    assert (
        predictions_df.join(text_only_df, "page_id")
        .selectExpr("avg(int(lang = truth))")
        .first()[0]
        > 0.95
    )
