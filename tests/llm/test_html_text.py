"""Tests for main-text extraction using synthetic HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from binatlas.llm.html_text import extract_main_text, extract_page_text
from tests.helpers import assert_rows, table
from tests.llm.corpus import with_conflicting_columns

FIRST_PARAGRAPH = "The river rose, slowly at first, and by noon it covered the road, the yard and the steps."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, but the bridge will stay closed."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINK_HTML = (
    "<li><a href='/x'>Another story, with commas, that is only a link, really</a>"
)
LINK_LIST_HTML = f"<ul>{LINK_HTML * 9}</ul>"
COMMENTS_HTML = (
    "<p>I think, and I say this as a reader, that this is, well, far too short.</p>" * 9
)


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><article>{ARTICLE_HTML}</article><footer>c",
        f"<div>{LINK_LIST_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>Imprint</div>",
        f"<main>{ARTICLE_HTML}<section id='userComments'>{COMMENTS_HTML}</section></main>",
        f"<article><p>{FIRST_PARAGRAPH}<div class='ad'>Buy</div><aside>x</aside>{LINK_LIST_HTML}<p>{SECOND_PARAGRAPH}</article>"
        "<p>Imprint",
        f"<div class='cookie-notice'>{COMMENTS_HTML}</div><div class='has-sidebar'>{ARTICLE_HTML}<form>Sign up",
        f"<div><div><p>{FIRST_PARAGRAPH}</p></div><div>{LINK_LIST_HTML}</div><div><p>{SECOND_PARAGRAPH}</p></div></div>",
        f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
        f"<title>t</title><script>'</p>'</script><style>p{{}}</style><!-- c -->{ARTICLE_HTML}<p hidden>x",
        f"<article><section><p>{FIRST_PARAGRAPH}</section><section><p><b>{SECOND_PARAGRAPH}<br></section></article>",
        f"<form action='page'><div>{LINK_LIST_HTML}</div><article>{ARTICLE_HTML}</article></form>",
        f"<div class='layout sidebar-left'><div class='sidebar'>{COMMENTS_HTML}</div><main>{ARTICLE_HTML}",
        f"<div>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}</div>",
        "<div>" * 20_000 + ARTICLE_HTML,
    ],
    ids=range(13),
)
def test_extracts_only_main_content(html):
    assert extract_page_text(html) == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "html",
    [
        f"<div class='page comments-open'><div class='content'>{ARTICLE_HTML}</div></div>",
        f"<div class='site ad-layout'><article>{ARTICLE_HTML}</article></div><div>Imprint</div>",
        f"<div class='widget blog'><div class='post-body'>{ARTICLE_HTML}</div></div>",
        f"<form><div>{LINK_LIST_HTML}</div><div class='content'>{ARTICLE_HTML}</div></form>",
        f"<div id='content-sidebar'><div class='post'>{ARTICLE_HTML}</div><div id='sidebar'>{COMMENTS_HTML}",
        f"<div id='main'><h1>News</h1><div class='sidebar-left'><article>{ARTICLE_HTML}</article>",
        f"<div class='sidebar-right'><div role='main'>{ARTICLE_HTML}</div>{COMMENTS_HTML}</div>",
        f"<article class='sponsored'>{ARTICLE_HTML}</article>",
        f"<nav>{LINK_LIST_HTML}<main>{ARTICLE_HTML}</main>",
    ],
    ids=range(9),
)
def test_extracts_content_inside_boilerplate_like_wrapper(html):
    assert (
        extract_page_text(html).removeprefix("News\n\n")
        == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "html",
    [
        f"<main><article>{ARTICLE_HTML}</article><article class='comment'>{COMMENTS_HTML}</article></main>",
        f"<article>{ARTICLE_HTML}<section><h2>9 comments</h2><article>{COMMENTS_HTML}</article></section>",
        f"<div><div>{ARTICLE_HTML}</div><div><h3>Kommentare</h3><div>{COMMENTS_HTML}</div></div></div>",
        f"<div id='content'>{ARTICLE_HTML}</div><div id='sidebar'><article>{COMMENTS_HTML}</article></div>",
        f"<div><div>{ARTICLE_HTML}</div><p class='copyright'>{SECOND_PARAGRAPH}</p></div>",
        f"<div class='main-header'><p>{SECOND_PARAGRAPH}</p></div><div class='main'>{ARTICLE_HTML}</div>",
        f"<article>{ARTICLE_HTML}<p><a href=1>Older</a> <a href=2>Index</a> <a href=3>Newer</a></p>",
        f"<article><p>{FIRST_PARAGRAPH}</p><video>Cannot play this.</video><p>{SECOND_PARAGRAPH}</p></article>",
    ],
    ids=range(8),
)
def test_drops_boilerplate_resembling_main_content(html):
    assert extract_page_text(html) == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


def test_boilerplate_only_page_returns_empty_text():
    notice = f"<div class='cookie'><div class='content'>{ARTICLE_HTML}</div></div>"
    assert (
        extract_page_text(
            f"{notice}<div id='comments'><article>{COMMENTS_HTML}</article></div>"
        )
        == ""
    )


def test_keeps_article_section_titled_comments():
    html = f"<article>{ARTICLE_HTML}<section><h2>Comments</h2><p>They start with #.</section></article>"
    assert extract_page_text(html).split("\n\n") == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "Comments",
        "They start with #.",
    ]


def test_misnested_formatting_tag_does_not_split_paragraph():
    assert (
        extract_page_text("<div><b><p>Bold,</b> then plain</p></div>")
        == "Bold, then plain"
    )


def test_preserves_all_article_blocks_in_order():
    html = f"""<article><header><h1>Fish &amp;\n chips</h1></header>{ARTICLE_HTML}<p>Ok.</p>
        <ul><li>o<i>n</i>e<li>t&#119;o<br>lines</ul><p><a href="/">See this</a></p>tail</article>"""
    expected = [
        "Fish & chips",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "Ok.",
        "one",
        "two lines",
        "See this",
        "tail",
    ]
    assert extract_page_text(html).split("\n\n") == expected


@pytest.mark.parametrize(
    "html",
    [
        f"<div class='post'><div>{ARTICLE_HTML * 50}</div><div>The end.</div></div><div>Imprint</div>",
        f"<div class='c7'>{ARTICLE_HTML * 50}</div><div class='c7'>The end.</div><h3>More</h3><p>Imprint",
    ],
    ids=["marked story", "sections alike"],
)
def test_keeps_short_sibling_of_long_section(html):
    assert extract_page_text(html).split("\n\n") == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ] * 50 + ["The end."]


def test_selects_first_container_on_tie():
    template = "<section><div>Box</div><article><p>{}</p></article></section>"
    assert (
        extract_page_text(template.format("left") + template.format("ripe")) == "left"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("< > </ p a li td br div article <![ <!-- & &# x = '".split())
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip()


def test_returns_non_null_text_for_every_row(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", LINK_LIST_HTML),
        *[(None, "u", "<p>é🙂")] * 2,
    ]
    rows.append((4, "u", "<p>a</p>" * 20_000))
    pages = with_conflicting_columns(
        table(spark, rows, "page_id long, url string, html string")
    )
    assert_rows(
        extract_main_text(pages.withColumn("text", pages.url)),
        [
            (1, None, "", 0),
            (2, "u", "", 0),
            (3, "u", "", 0),
            *[(None, "u", "é🙂", 2)] * 2,
        ]
        + [(4, "u", "\n\n".join("a" * 20_000), 59_998)],
    )
