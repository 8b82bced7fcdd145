"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re

import pytest

from gaugeline.llm import queries
from gaugeline.llm.html_extraction import extract_main_text, main_text
from gaugeline.llm.tables import load_corpus_table
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.made_up import generate_text, with_conflicting_columns
from tests.made_up import make_shuffled_df

FIRST, SECOND, CHATTER = (
    generate_text(40, seed).replace(" ta ", ", ") for seed in (1, 2, 3)
)
LINKS = "".join(
    f'<li><a href="/{i}">Another story, number {i}, to read</a>' for i in range(30)
)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>A&amp;B &lt;p&gt; &#233;&#x1F600; &amp;amp;&nbsp;x",
            "A&B <p> é😀 &amp; x",
        ),
        (
            "<p>un<b>bro</b>ken \n\t line<br>break<p>next<!-- <p>no --></p>tail",
            "unbroken line break next tail",
        ),
        (
            '<title>no</title><script>a="</p>"</script><style>p{}</style><p title="a>b">yes',
            "yes",
        ),
        (f"<div><ul>{LINKS}</ul></div><div><p>{FIRST}</div>", FIRST),
        (
            f"<div><p>{FIRST}<p>{FIRST}</div><div><p>{SECOND}</div><div>Go up</div>",
            f"{FIRST} {FIRST} {SECOND}",
        ),
        (
            f"<h1 id=social-life>Title</h1><div><div><p>{FIRST}<p>{SECOND}</div></div>",
            f"Title {FIRST} {SECOND}",
        ),
        (
            f"<table><tr><td><ul>{LINKS}</ul><td>{FIRST}<br>{SECOND}</table>",
            f"{FIRST} {SECOND}",
        ),
        (
            f'<article><p>Short.</article><div id="readerComments"><article><p>{CHATTER}</article></div>',
            "Short.",
        ),
        (
            f'<div class="page has-sidebar"><p>{FIRST}<div class="sidebar">{CHATTER}</div></div>',
            FIRST,
        ),
        (
            f'<form id="whole-page"><nav>{LINKS}</nav><div><p>{FIRST}<p>{SECOND}</div></form>',
            f"{FIRST} {SECOND}",
        ),
        (
            f'<div class="sidebar-layout"><main><p>{FIRST}</main><aside>{CHATTER}</aside></div>',
            FIRST,
        ),
        (
            f'<header>Site</header><div class="cookie-notice">{CHATTER}</div><article><header><h1>Title</h1></header>'
            f'<div><p>{FIRST} <a href="/x">link</a></p><div class="ad">Buy</div><ul><li>one<li>two</ul>'
            f"<p hidden>no</p><form><p>Sign up</form><ul>{LINKS}</ul></div></article><aside>{CHATTER}</aside>",
            f"Title {FIRST} link one two",
        ),
        (f"<nav>{LINKS}</nav><footer>{CHATTER}</footer>", ""),
        ("<![odd[ x ]]></div></p><p>a < b &#" + "9" * 5000 + ";<p", "a < b \ufffd"),
    ],
    ids=range(14),
)
def test_separates_article_from_boilerplate(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "wrapper",
    ["<form>{}</form>", '<div class="sidebar-layout">{}</div>', "<div><form>{}"],
)
@pytest.mark.parametrize(
    "content", ["<article>{}</article>", "<main><div><p>{}</div></main>"]
)
def test_extracts_short_article_inside_wrapper(wrapper, content):
    page = f"<nav>{LINKS}</nav>" + content.format("Closed today.")
    assert main_text(wrapper.format(page)) == main_text(page) == "Closed today."


@pytest.mark.parametrize(
    "page",
    [
        "<form><p>Sign up<article></article></form>",
        '<main><div class="cookie-notice"><div class="content">Accept cookies</div></div></main>',
        "<div hidden><article>Not shown</article></div>",
        "<aside><article>Read this next</article></aside>",
    ],
)
def test_ignores_short_boilerplate(page):
    assert main_text(page) == ""


def test_handles_edge_case_deeply_nested_and_long_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("bare", "bare"),
        ("bare", "bare"),
        ("<div><b>" * 30_000 + "deep", "deep"),
    ]
    cases.append((f"<p>{FIRST}" * 5000, " ".join([FIRST] * 5000)))
    pages = make_shuffled_df(
        spark,
        [(None, None, page) for page, _ in cases],
        "page_id BIGINT, url STRING, html STRING",
    )
    extracted = extract_main_text(with_conflicting_columns(pages, "text", "n_chars"))
    assert_same_rows(extracted, [(None, None, text, len(text)) for _, text in cases])
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_stored_articles_with_and_without_semantic_tags(spark, stored_tables):
    def expected_text(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = to_tuples(load_corpus_table(spark, stored_tables, "pages"))
    expected = [
        (page_id, url, expected_text(page), len(expected_text(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.page_texts(spark, stored_tables), expected)
    matches_without_tags = [
        main_text(re.sub("(</?)(article|nav)>", r"\1div>", page)) == expected_text(page)
        for _, _, page in pages
    ]
    assert sum(matches_without_tags) > 0.98 * len(pages)
