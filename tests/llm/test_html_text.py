"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import parquet

from riskloom.llm.html_text import (
    extract_main_text,
    html_to_main_text,
    compute_densities,
)
from riskloom.llm.html_tree import Page
from riskloom.llm.jobs import extract_page_texts
from riskloom.sources.workspace import create_small_df
from tests.support import collect_by_key

FIRST_PARAGRAPH = "The river rose through the night and by morning had covered the lower fields entirely."
SECOND_PARAGRAPH = "Farmers moved their herds uphill, and the ferry stayed tied up for a third day running."
PARAGRAPHS_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Dry soon.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_HTML = f"<h1>Flood</h1>{PARAGRAPHS_HTML}"
ARTICLE_TEXT = f"Flood\n\n{FIRST_PARAGRAPH}\n\nDry soon.\n\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)


def test_text_density_matches_formula():
    page = Page("<div><p>twelve chars</p><p>some<a>link</a></p></div><a>more links</a>")
    compute_densities(page)
    _, div, plain_paragraph, linked_paragraph, _, outer_link = page.elements
    log_base = math.log(20 / 16 * 4 + 14 / 30 * 20 + math.e)
    assert div.density == pytest.approx(20 / 3 * math.log(20 / 4 * 3 / 1, log_base))
    assert div.density_sum == pytest.approx(
        plain_paragraph.density + linked_paragraph.density
    )
    assert outer_link.density == 0


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{NAV_LINKS_HTML}</div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}© Us</div>",
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>© Us</table>",
        f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}<div>{NAV_LINKS_HTML}</div></div>",
        f'<header>Site</header><div class="cookieNotice"><p>{FIRST_PARAGRAPH * 4}</div><div>{ARTICLE_HTML}</div>',
        f'<main>{ARTICLE_HTML}</main><section id="comments">'
        + f"<article><p>{SECOND_PARAGRAPH}</article>" * 9,
        f'<form id="page"><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>',
        f"<div>{NAV_LINKS_HTML}</div><div><h1>Flood</h1><div>{PARAGRAPHS_HTML}</div></div>",
        f'<form><div class="has-sidebar"><main>{ARTICLE_HTML}</main><aside>{FIRST_PARAGRAPH}</aside></div></form>',
        f"<article><header><h1>Flood</h1></header><div>{PARAGRAPHS_HTML}</div><footer>Tags</article>",
        f'<article>{ARTICLE_HTML}<div class="ad">Buy</div><form>Sign up<input></form><p hidden>x',
        f"<header>Site</header><main><header><h1>Flood</h1></header>{PARAGRAPHS_HTML}</main>",
        f'<div>{NAV_LINKS_HTML}</div><div><div class="entry-header"><h1>Flood</h1></div>{PARAGRAPHS_HTML}</div>',
        f'<div>{NAV_LINKS_HTML}</div><div class="no-sidebar tag-social"><h2>Flood</h2>{PARAGRAPHS_HTML}</div>',
        f'<div>{ARTICLE_HTML}<p style="visibility: hidden">Unseen</p></div>',
        f"<title>T</title><style>p{{}}</style><script>'<p>no</p>'</script><!-- <p>no -->{ARTICLE_HTML}",
    ],
)
def test_extracts_only_article_text(page):
    assert html_to_main_text(page) == ARTICLE_TEXT


def test_concatenates_split_article_in_document_order():
    containers = (
        f"<div><div><p>{text}</p><p>{text}</p></div></div>"
        for text in (FIRST_PARAGRAPH, SECOND_PARAGRAPH)
    )
    page = NAV_LINKS_HTML + NAV_LINKS_HTML.join(containers)
    assert html_to_main_text(page) == "\n\n".join(
        [FIRST_PARAGRAPH, FIRST_PARAGRAPH, SECOND_PARAGRAPH, SECOND_PARAGRAPH]
    )


def test_concatenates_sibling_articles_and_drops_teaser():
    articles = (
        f"<article><h2>News</h2><p>{text}<p>{text}</article>"
        for text in (FIRST_PARAGRAPH, SECOND_PARAGRAPH)
    )
    page = (
        NAV_LINKS_HTML
        + NAV_LINKS_HTML.join(articles)
        + "<article><a>Read more</a></article>"
    )
    assert html_to_main_text(page) == "\n\n".join(
        [
            "News",
            FIRST_PARAGRAPH,
            FIRST_PARAGRAPH,
            "News",
            SECOND_PARAGRAPH,
            SECOND_PARAGRAPH,
        ]
    )


def test_keeps_parent_of_dense_nested_article():
    page = f"{NAV_LINKS_HTML}<article>{ARTICLE_HTML}<article>{f'<p>{SECOND_PARAGRAPH}' * 5}</article></article>"
    assert html_to_main_text(page) == "\n\n".join(
        [ARTICLE_TEXT, *[SECOND_PARAGRAPH] * 5]
    )


def test_uses_preceding_headline_only_if_article_has_none():
    assert (
        html_to_main_text(f"<h1>Flood</h1><article>{PARAGRAPHS_HTML}</article>")
        == ARTICLE_TEXT
    )
    assert (
        html_to_main_text(f"<h1>Site</h1><article>{ARTICLE_HTML}</article>")
        == ARTICLE_TEXT
    )


def test_handles_block_elements_entities_and_whitespace():
    page = "<article><h1>A&amp;B</h1><p><b>un<i>clo</i>sed\n\t &#233;&lt;p&gt;<br>line<p> </p>"
    page += "<ul><li>one<li>two <a>links</a></ul>loose</article>"
    assert (
        html_to_main_text(page)
        == "A&B\n\nunclosed é<p> line\n\none\n\ntwo links\n\nloose"
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <div> </div> <a> </a> <b> </b> <li> <td> <nav> <svg> <![ <!-- --> "
            "<script> &#x110000; &# &am é <main> <article> <h1> <x/> \0".split()
        )
    )
)
def test_malformed_markup_never_raises(fragments):
    text = html_to_main_text("".join(fragments))
    assert text == text.strip()
    text.encode()


def test_edge_case_rows(spark):
    expected_by_html = {
        None: "",
        "": "",
        "<nav>Home</nav>": "",
        "no markup": "no markup",
        f"<p>&#{'9' * 5000};": "\ufffd",
        "<div>" * 20_000 + "deep": "deep",
        "<b><div>" + "<i>" * 50_000 + "</b>" * 50_000 + "stray ends": "stray ends",
        f"<p>{FIRST_PARAGRAPH}" * 20_000: "\n\n".join([FIRST_PARAGRAPH] * 20_000),
    }
    pages_df = create_small_df(
        spark,
        [(page, "old") for page in [*expected_by_html, ""]],
        "html string, text string",
    )
    assert extract_main_text(pages_df).collect() == [
        *expected_by_html.items(),
        ("", ""),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_article_from_every_sample_page(spark, sample):
    actual = collect_by_key(extract_page_texts(spark, sample), "page_id")
    for page in parquet.read_table(f"{sample}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        expected_text = "\n\n".join(filter(None, block_texts))
        assert actual[page["page_id"]][1:] == (
            page["url"],
            expected_text,
            len(expected_text),
        )
