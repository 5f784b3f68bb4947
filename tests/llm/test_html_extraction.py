import html
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchform.llm import html_extraction, queries
from matchform.llm.min_cut import solve_min_cut
from tests.llm.support import stored, with_conflicting_columns

PRIOR_WEIGHTS = list(html_extraction.PRIOR_WEIGHTS.values())

# Synthetic test pages.
FIRST_PARAGRAPH = (
    "The harbour reopened on Monday after three weeks of repairs to its northern wall. "
    * 3
)
SECOND_PARAGRAPH = (
    "Fishing crews said that the delay had cost them the best part of the season. " * 3
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Not all.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = " ".join(
    f"Harbour reopens {FIRST_PARAGRAPH} Not all. {SECOND_PARAGRAPH}".split()
)
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
COMMENT = (
    "I have lived here for forty years and have never seen anything like it before. "
    * 4
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>The Courier</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main>
        <article><header><h1>Harbour reopens</h1></header>{ARTICLE_HTML}
        <section id="comments"><article><p>{COMMENT}</p></article></section></article>
        <aside><p>{COMMENT}</p></aside></main><footer>&copy; The Courier</footer>""",
    "class names": f"""<body class="has-sidebar"><div class="cookieNotice">{COMMENT}</div>
        <div class="content-sidebar-wrap"><div class="post"><h1>Harbour reopens</h1>
        <p>{FIRST_PARAGRAPH}</p><div class="ad-slot">{COMMENT}</div><p>Not all.</p><p>{SECOND_PARAGRAPH}</p></div>
        <div id="sidebar2"><p>{COMMENT}</p></div></div>""",
    "no hints": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div><h1>Harbour reopens</h1>{ARTICLE_HTML}</div>
        <div><ul>{NAV_LINKS_HTML}</ul></div><div>All rights reserved. Printed in the old town.</div>""",
    "ids only": f"""<div id="top">{COMMENT}</div><div id="content"><h1>Harbour reopens</h1>{ARTICLE_HTML}
        </div><div id="comments"><div class="content">{COMMENT * 9}</div></div>""",
    "a short article": f"""<div>{COMMENT * 9}</div>
        <article><h1>Harbour reopens</h1>{ARTICLE_HTML}</article>""",
    "a table in a form": f"""<form><table><tr><td><ul>{NAV_LINKS_HTML}</ul><td><h1>Harbour reopens</h1>
        {ARTICLE_HTML}<tr><td><label>Your address</label><button>Send</button></table></form>""",
}


@pytest.fixture(scope="module")
def fitted(spark, sample) -> list[float]:
    return html_extraction.fit_block_classifier(
        queries.read_table(spark, sample, "pages")
    )


@given(st.lists(st.integers(-9, 9), min_size=1, max_size=7), st.data())
def test_min_cut_is_optimal_and_keeps_most_nodes_on_ties(terminal_weights, data):
    nodes = st.integers(0, len(terminal_weights) - 1)
    edges = data.draw(st.lists(st.tuples(nodes, nodes, st.integers(0, 6)), max_size=12))

    def compute_cost(labels) -> tuple[int, int]:
        unary_cost = sum(
            abs(w) for w, label in zip(terminal_weights, labels) if label == (w < 0)
        )
        return unary_cost + sum(c for a, b, c in edges if labels[a] != labels[b]), -sum(
            labels
        )

    min_cost = min(
        map(compute_cost, product((False, True), repeat=len(terminal_weights)))
    )
    assert compute_cost(solve_min_cut(terminal_weights, edges)) == min_cost


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(layout, fitted):
    assert fitted != PRIOR_WEIGHTS
    for weights in (PRIOR_WEIGHTS, fitted):
        assert (
            html_extraction.extract_page_text(LAYOUTS[layout], weights) == ARTICLE_TEXT
        )


def test_keeps_low_scoring_block_between_content_blocks():
    link = '<p><a href="/report">Read the report</a></p>'
    page = f"<article><p>{FIRST_PARAGRAPH}</p>{link}<p>{SECOND_PARAGRAPH}</p></article>"
    weights = [-2.5, 1.0, -2.0, 0, 0, 0]
    assert "Read the report" in html_extraction.extract_page_text(page, weights)
    assert (
        html_extraction.extract_page_text(f"<article>{link}</article>", weights) == ""
    )


@pytest.mark.parametrize(
    ("body", "text"),
    [
        ("<p>a &lt;b&gt; &amp;amp; &#x1F600;&eacute;</p>", "a <b> &amp; 😀é"),
        ("<p> one\n\ttwo<br>three <b>fo</b>ur</p><p>five", "one two three four five"),
        (
            '<p>x<script>var s = "</p>";</script><style>p {}</style><!-- <p>no -->y</p>',
            "xy",
        ),
        ("<P title='a>b'>1 < 2</P></div></b><p hidden>no</p><p>end <i", "1 < 2 end"),
        ('<pre><span class="comment"># why</span></pre>', "# why"),
        (
            '<h2 id="related-work">Related work</h2><svg/><p>Text.</p>',
            "Related work Text.",
        ),
        (f"<p>&#{'9' * 5000}; z</p>", "� z"),
    ],
)
def test_strips_markup_and_decodes_entities(body, text):
    assert (
        html_extraction.extract_page_text(
            f"<title>T</title><article>{body}", PRIOR_WEIGHTS
        )
        == text
    )


def test_extracts_large_deeply_nested_page_without_truncation():
    page = "<article>" + "<div>" * 5_000 + "<p>Some words here.</p>" * 20_000
    assert html_extraction.extract_page_text(page, PRIOR_WEIGHTS) == " ".join(
        ["Some words here."] * 20_000
    )


def test_handles_null_empty_and_duplicate_pages(spark):
    page = LAYOUTS["semantic tags"]
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<nav>a</nav>"),
        *[(None, "u", page)] * 2,
    ]
    base_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df = with_conflicting_columns(base_df, "text", "n_chars", "example")
    weights = html_extraction.fit_block_classifier(pages_df)
    result_df = html_extraction.extract_main_text(pages_df, weights).select(
        "text", "n_chars", "score"
    )
    assert (
        result_df.collect()
        == [("", 0, "other")] * 3 + [(ARTICLE_TEXT, len(ARTICLE_TEXT), "other")] * 2
    )
    assert html_extraction.fit_block_classifier(pages_df.limit(0)) == PRIOR_WEIGHTS
    assert (
        html_extraction.extract_main_text(pages_df.limit(0), PRIOR_WEIGHTS).collect()
        == []
    )


def test_main_texts_returns_article_text_for_each_page(spark, sample):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in stored(sample, "pages")
    }
    actual = queries.main_texts(spark, sample).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
