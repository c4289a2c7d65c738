"""Test main text extraction on synthetic pages, with and without semantic markup."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadcast.llm import queries
from roadcast.llm.html_text import (
    content_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from tests.llm.texts import collect_sorted, make_words, stored, with_conflicting_columns

LINES = [
    "A title",
    " ".join(make_words(1, 60)),
    "Short.",
    " ".join(make_words(2, 80)),
    " ".join(make_words(3, 50)),
    "End.",
]
TITLE = f"<h1>{LINES[0]}</h1>"
PARAGRAPHS = [f"<p>{line}</p>" for line in LINES[1:]]
BODY = "".join(PARAGRAPHS)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in make_words(4, 8))
    + "</ul>"
)
NOTICE = " ".join(make_words(5, 20))
RANT = " ".join(make_words(6, 900))
COMMENTS_HTML = "".join(
    f"<div><b>reader</b><p>{' '.join(make_words(seed, 45))}</p></div>"
    for seed in range(7, 13)
)

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header>{TITLE}</header>"
        f"{BODY}<footer>{NOTICE}</footer></article><section>{COMMENTS_HTML}</section></main>"
        f"<aside>{RANT}</aside>"
    ),
    "class names": (
        f'<div id="cookieBar">{RANT}</div><div class="page with-sidebar"><div>{TITLE}{BODY}</div>'
        f'<div class="sidebar">{NOTICE}</div></div><div class="comments"><p>{RANT}</p></div>'
    ),
    "no hints": (
        f"<div class=a>{MENU}</div><div class=b><p>{NOTICE}</p></div>"
        f"<div class=c>{TITLE}{BODY}</div><div class=d>{COMMENTS_HTML}</div><div class=e>{NOTICE}</div>"
    ),
    "flat": f"{MENU}{TITLE}{BODY}<div>{NOTICE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{TITLE}{BODY}<tr><td>Imprint</table>",
    "line breaks": f"<div>{MENU}</div><div>{'<br><br>'.join(LINES)}</div><div>{MENU}</div>",
    "split body": (
        f"{MENU}<div>{TITLE}<div>{''.join(PARAGRAPHS[:2])}</div><div class=ad>{NOTICE}</div>"
        f"<div>{''.join(PARAGRAPHS[2:])}</div></div>{MENU}"
    ),
    "title apart": f"{MENU}<div class=a>{TITLE}</div><div class=b>{BODY}</div>",
    "inside a form": f"<form>{MENU}<div>{TITLE}{BODY}<form><p>{NOTICE}<input></form></div></form>",
    "unseen": (
        f"<title>t</title><article>{TITLE}<script>a='</p>'</script><style>p{{}}</style><!-- c -->"
        f'<p hidden>{NOTICE}<div style="display: none">{RANT}</div><span class=ad>Buy</span>{BODY}'
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == LINES


def test_handles_entities_whitespace_and_inline_tags():
    page = (
        "<p> a&amp;lt;b&#233;&nbsp;\n <b>c</b>d <a href=x>e</a>"
        "<p><b>f<br><p><a href=y>link</a><ul><li>g<li>h"
    )
    assert main_text(page) == "a&lt;bé cd e\nf\nlink\ng\nh"


def test_smoothing_and_clustering_keep_short_line_within_content():
    smoothed = smooth(np.array([2.0, 1, 2, 1, 90, 3, 100, 80, 1, 2, 9, 1]))
    assert np.flatnonzero(smoothed >= content_threshold(smoothed)).tolist() == [
        3,
        4,
        5,
        6,
        7,
        8,
    ]


HTML_FRAGMENTS = [
    *"<p> </p> <div> </div> <article> <h1> <li> <td> <nav> <b> </b> <br> text".split(),
    *("<a href=x>", "</a>", "<![x", "<!--", "<", "&#"),
]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=5), max_size=30).map(
        "".join
    )
)
def test_arbitrary_markup_yields_normalized_nonempty_lines(page):
    assert all(
        line and line == " ".join(line.split()) for line in main_text(page).splitlines()
    )


def test_handles_edge_case_pages(spark):
    expected = {
        None: "",
        "": "",
        MENU: "",
        "bare text": "bare text",
        f"<p>x&#{'9' * 5000};": "x�",
        "<div>" * 50_000 + "deep": "deep",
        "<div>x" * 20_000: "\n".join("x" * 20_000),
        BODY * 3000: "\n".join(LINES[1:] * 3000),
    }
    pages = spark.createDataFrame(
        list(enumerate([*expected] * 2)), "page_id long, html string"
    )
    assert [
        row.text
        for row in collect_sorted(
            extract_main_text(with_conflicting_columns(pages, "text"))
        )
    ] == [*expected.values()] * 2
    assert extract_main_text(pages.limit(0)).collect() == []


def test_html_extraction_query_returns_article_text(spark, medium_data):
    for page, row in zip(
        stored(medium_data, "pages"),
        collect_sorted(queries.html_extraction(spark, medium_data)),
        strict=True,
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert row == (page["page_id"], page["url"], text, len(text))


def test_tag_ratios_find_most_articles_without_markup_hints(medium_data):
    pages = [page["html"] for page in stored(medium_data, "pages")]

    def strip_hints(page):
        page = re.sub(
            "<(nav|article|footer)>", lambda tag: f'<div class="c{len(tag[1])}">', page
        )
        return re.sub("</(nav|article|footer)>", "</div>", page).replace(
            'class="ad"', 'class="c0"'
        )

    assert (
        np.mean([main_text(strip_hints(page)) == main_text(page) for page in pages])
        > 0.95
    )
