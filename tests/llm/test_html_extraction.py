"""Tests for main text extraction from HTML. The pages are synthetic."""

from __future__ import annotations

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_replace

from coplay.llm import queries
from coplay.llm.html_extraction import (
    max_sum_subarray,
    fit_weights,
    label_by_markup,
    main_text,
)
from coplay.llm.html_tokens import tokenize
from tests.helpers import row_multiset
from tests.llm.corpora import make_docs_df, random_text, read_table_rows

FIRST_PARAGRAPH = (
    "The first paragraph has enough words to be worth a few tags on either side of it."
)
SECOND_PARAGRAPH = (
    "So has the second one, which comes after an advert in the middle of the article."
)
HTML_FRAGMENTS = "< > </ <p> </p> <li> <td> <main> </nav> <nav> <h1> <!-- <script> a = \" ' / &#0;".split()


def extract_texts(spark, pages, weights) -> list[str]:
    pages_df = make_docs_df(spark, enumerate(pages), "page_id long, html string")
    return [
        row[1]
        for row in sorted(pages_df.select("page_id", main_text(weights)).collect())
    ]


def reference_article_text(page: str) -> str:
    blocks = re.split(
        "</?(?:p|h1|br)>",
        re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@given(st.lists(st.integers(-5, 5)))
def test_max_sum_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[max_sum_subarray(scores)]) == max(
        sum(scores[start:end]) for start in bounds for end in bounds
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_tokenizes_arbitrary_markup(fragments):
    assert all(token.features for token in tokenize("".join(fragments)))


@pytest.mark.parametrize(
    "unit", ["<div>", "</b>", "<a x='", "<script>", "<!--", "<b><p>", "<main><h1>"]
)
def test_tokenizes_pathological_markup_in_linear_time(unit):
    assert len(tokenize(unit * 50_000)) <= 200_001


def test_removes_boilerplate_and_preserves_article(spark):
    page = f"""<!DOCTYPE html><title>Tab</title><script>let a = "</p><p>code";</script><body class="has-sidebar">
        <form><header><h1>Site</h1></header><ul class=mainMenu><li>Home<li>About</ul>
        <div id="cookie-notice"><p>{SECOND_PARAGRAPH}</div>
        <main><article><header><h1 id="social-ads">Caf&eacute; &amp; co</h1></header>
        <p title="a > b">{FIRST_PARAGRAPH}<div class="ad">Buy now</div><P>{SECOND_PARAGRAPH}<!-- <p>hidden -->
        <ul><li>un<b>broken</b>\n  <a href=/x/>link</a><li>1 < 2 &lt;p&gt;</ul><p>End.<form><label>Mail</label></form>
        <section id="comments"><article><p>{FIRST_PARAGRAPH}</p></article></section></article><aside>{FIRST_PARAGRAPH}</aside></main>
        <footer>{SECOND_PARAGRAPH}</footer></form>"""
    expected = [
        "Café & co",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "unbroken link",
        "1 < 2 <p>",
        "End.",
    ]
    assert extract_texts(spark, [page], {}) == ["\n".join(expected)]


def test_detects_article_using_only_links_and_containers(spark):
    links = "<div><ul>" + "<li><a href=/x>Some link</a></li>" * 6 + "</ul></div>"
    article = f"<div><h1>A title</h1><p>{FIRST_PARAGRAPH}</p><p>See <a href=/y>this</a>. {SECOND_PARAGRAPH}</p></div>"
    page = f"<div><p>We use cookies on this site.</p></div>{links}{article}{links}<div>All rights reserved.</div>"
    assert extract_texts(spark, [page], {}) == [
        f"A title\n{FIRST_PARAGRAPH}\nSee this. {SECOND_PARAGRAPH}"
    ]


def test_fitted_weights_extract_main_text_without_semantic_markup(spark):
    rng = random.Random(0)
    labelled = []
    for _ in range(60):
        lines = [random_text(rng, rng.randint(2, 40)) for _ in range(4)]
        comments = "".join(
            f"<blockquote>{random_text(rng, 60)}</blockquote>" for _ in range(3)
        )
        body = "".join(f"<div>{line}</div>" for line in lines)
        labelled.append(
            (
                f"<table><td>{random_text(rng, 30)}</table>{body}{comments}",
                "\n".join(lines),
            )
        )
    invalid_rows = [(None, "text"), ("<p>text", None), ("<p>text", "other")]
    weights = fit_weights(
        make_docs_df(
            spark, labelled[:40] + invalid_rows, "html string, main_text string"
        )
    )
    pages, texts = map(list, zip(*labelled[40:]))
    assert extract_texts(spark, pages, weights) == texts
    assert not set(extract_texts(spark, pages, {})) & set(texts)


def test_handles_edge_case_pages(spark):
    empty_df = make_docs_df(spark, [], "page_id long, html string")
    assert (
        fit_weights(label_by_markup(empty_df)) == {}
        and extract_texts(spark, [], {}) == []
    )
    pages = [
        None,
        "",
        "<nav>Home</nav>",
        "bare  text",
        "bare  text",
        f"<p>{FIRST_PARAGRAPH}" * 20_000,
    ]
    assert extract_texts(spark, pages, {}) == [
        "",
        "",
        "",
        "bare text",
        "bare text",
        "\n".join([FIRST_PARAGRAPH] * 20_000),
    ]


def test_query_extracts_every_article(spark, data_root):
    pages = read_table_rows(data_root / "sf0.01", "pages")
    expected = [
        (
            page["page_id"],
            page["url"],
            text := reference_article_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert row_multiset(
        queries.extract_main_text(spark, str(data_root / "sf0.01"))
    ) == Counter(expected)


def test_generalizes_to_held_out_pages_without_semantic_markup(spark, data_root):
    pages_df = spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet"))
    weights = fit_weights(
        label_by_markup(pages_df.filter("page_id % 2 = 0"), max_pages=100)
    )
    generic_html = regexp_replace(
        regexp_replace("html", "(</?)(article|nav|footer)", "$1div"), ' class="ad"', ""
    )
    rows = (
        pages_df.filter("page_id % 2 = 1")
        .select("html", main_text(weights, generic_html))
        .collect()
    )
    actual = Counter((page, word) for page, text in rows for word in text.split())
    expected = Counter(
        (page, word)
        for page, _ in rows
        for word in reference_article_text(page).split()
    )
    assert (actual & expected).total() > 0.95 * (actual | expected).total()
