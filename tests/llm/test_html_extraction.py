"""Tests for main text extraction on synthetic pages with a variety of layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm.html_extraction import extract_main_text, main_text
from lakeferry.llm.queries import page_texts
from lakeferry.sources.literals import local_rows
from tests.llm.corpus import read_records
from tests.support import to_sorted_tuples

ONE, TWO, THREE = (
    f"Part {number} of the story goes on, with a clause, and with another, until it is long enough to be prose."
    for number in (1, 2, 3)
)
ARTICLE_TEXT = f"{ONE} {TWO} {THREE}"
PARAGRAPHS = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
UNRELATED_PARAGRAPH = (
    "<p>Something else, which is not the story, but reads like prose, too.</p>"
)
COMMENT = f'<div><a href="/reader">A reader</a>{UNRELATED_PARAGRAPH}</div>'
LINKS = (
    "<ul>"
    + '<li><a href="/x">A long title of another page, with commas, to click on</a></li>'
    * 12
    + "</ul>"
)
TAGS = "a article b br div h1 header li main nav p pre script select td tr ul".split()
FRAGMENTS = [
    *(
        template.format(tag)
        for tag in TAGS
        for template in ("<{}>", "</{}>", "<{} href class=ad>", "<{} hidden/>")
    ),
    *(
        "some, text ",
        "<",
        "<!--",
        "<![",
        "<?",
        "&#",
        "&#x110000;",
        "&#" + "9" * 5000 + ";",
        "\x00",
    ),
]

LAYOUTS = {
    "semantic tags": f"<header>{UNRELATED_PARAGRAPH}</header><nav>{LINKS}</nav><main><article>{PARAGRAPHS}</article>"
    f"<aside>{UNRELATED_PARAGRAPH * 9}</aside></main><footer>{UNRELATED_PARAGRAPH}</footer>",
    "class names": f'<div class="cookieNotice">{UNRELATED_PARAGRAPH}</div><div id="c">{PARAGRAPHS}</div>'
    f'<div id="comments"><article>{UNRELATED_PARAGRAPH * 20}</article></div>',
    "no hints": f'<div class="a1">{LINKS}</div><div class="a2">{PARAGRAPHS}</div><div class="a3"><p>Imprint</p></div>',
    "an unmarked notice": f'<div class="a1">{UNRELATED_PARAGRAPH}</div><div class="a2">{PARAGRAPHS}</div>',
    "unmarked comments": f'<main><div class="a1">{PARAGRAPHS}</div><div class="a2">{COMMENT * 3}</div></main>',
    "a long unmarked thread": f'<div class="a1">{PARAGRAPHS}</div><div class="a2">{COMMENT * 40}</div>',
    "a thread as a list": f"<div><div>{PARAGRAPHS}</div><ol>{f'<li><b>A reader</b>{UNRELATED_PARAGRAPH}' * 20}</ol></div>",
    "comments under a heading": f"<article>{PARAGRAPHS}<section><h3>12 Comments</h3>{UNRELATED_PARAGRAPH * 12}</section></article>",
    "names in one word": f'<div><div id="topnav">{UNRELATED_PARAGRAPH}</div>{PARAGRAPHS}<div class="adbox">{UNRELATED_PARAGRAPH}</div>'
    f'<div class="commentlist">{UNRELATED_PARAGRAPH * 9}</div></div>',
    "state within a name": f'<div class="page-with-sidebar"><div class="comments-open">{PARAGRAPHS}</div></div>'
    f"<footer>{UNRELATED_PARAGRAPH * 9}</footer>",
    "a layout named for its sidebar": f'<div class="layout-sidebar"><a name="top">{LINKS}<div>{PARAGRAPHS}</div></div>',
    "split by an advert": f'<div><div>{ONE}<p>{TWO}</div><div class="ad">{UNRELATED_PARAGRAPH}</div><div><p>{THREE}</div></div>',
    "sections": f"<article><section><p>{ONE}<p>{TWO}</section><div><div><p>{THREE}</div></div></article>",
    "furniture inside": f'<article><p>{ONE}<span class="ad">Buy</span></p><form>{UNRELATED_PARAGRAPH}</form>{LINKS}<p>{TWO}</p>'
    f'<div hidden>{UNRELATED_PARAGRAPH}</div><p style="display: none">no</p><script>"<p>no"</script><p>{THREE}</article>',
    "table": f"<table><tr><td>{LINKS}<td>{ONE}<br><br>{TWO}<br><br>{THREE}<tr><td>Imprint</table>",
    "one form around all": f'<body class="sidebar"><form><div>{LINKS}</div><main>{PARAGRAPHS}</main></form></body>',
    "state in a class": f'<div class="has-sidebar"><div class="post tag-cookies">{PARAGRAPHS}</div></div>',
    "never closed": f"<html><head><title>No</title><body><!-- <p>no --><![odd]><div><p><b>{ONE}<br><p>{TWO}<p>{THREE}",
    "cut off in a tag": PARAGRAPHS + "<a " * 50_000,
    "cut off in a comment": f"{PARAGRAPHS}<!-- {UNRELATED_PARAGRAPH}",
    "deep": "<div>" * 5000 + PARAGRAPHS + "</span>" * 5000,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_keeps_headings_lists_short_blocks_and_links_in_article():
    page = f"""<article><header><h1>Title</h1><p>Posted today</p></header>{PARAGRAPHS}<h2>Sub</h2>
        <ul><li>one<li>two</ul><p>Oh. <p>See <a href="/">th<i>i</i>s page</a>.<table><tr><td>1<td>2</table></article>"""
    assert main_text(page) == f"Title {ARTICLE_TEXT} Sub one two Oh. See this page. 1 2"


@pytest.mark.parametrize("tag", ["div", "p"])
def test_keeps_short_siblings_of_top_scoring_container(tag):
    page = f"<div>{LINKS}</div><div><{tag}>Oh.</{tag}><div><p>{ARTICLE_TEXT}</div><{tag}>No.</{tag}></div>"
    assert main_text(page) == f"Oh. {ARTICLE_TEXT} No."


@pytest.mark.parametrize(
    "page",
    [
        f"<article><h1>Title</h1><p>{ONE}</article><div>{UNRELATED_PARAGRAPH * 12}</div>",
        f'<div class="side"><article class="promo"><h1>Title</h1><p>{ONE}</article></div><aside>{UNRELATED_PARAGRAPH * 9}</aside>',
        f"<article><h1>Title</h1><p>{ONE}<section>{f'<article>A reader{UNRELATED_PARAGRAPH}</article>' * 3}</section></article>",
    ],
    ids=["beside longer prose", "named like furniture", "with posts inside"],
)
def test_selects_titled_article_regardless_of_length(page):
    assert main_text(page) == f"Title {ONE}"


def test_keeps_short_section_next_to_long_section():
    page = f"<main><section>{PARAGRAPHS * 3}</section><section><h2>End</h2><p>Oh.</section><section>{COMMENT * 2}"
    assert main_text(page) == f"{ARTICLE_TEXT} {ARTICLE_TEXT} {ARTICLE_TEXT} End Oh."


def test_keeps_short_block_between_title_and_ad():
    page = f'<div><h1>Title</h1><div><p>Oh.</div><div class="ad">{UNRELATED_PARAGRAPH}</div><div>{PARAGRAPHS * 3}</div></div>'
    assert main_text(page) == f"Title Oh. {ARTICLE_TEXT} {ARTICLE_TEXT} {ARTICLE_TEXT}"


def test_labelled_items_and_discussion_section_are_not_treated_as_user_comments():
    items = f"<ul><li><b>First</b><p>{ONE}<li><b>Second</b><p>{TWO}</ul>"
    page = f'<div class="commentary">{PARAGRAPHS}{items}<section><h2>Discussion</h2><p>{THREE}</section></div>'
    assert (
        main_text(page) == f"{ARTICLE_TEXT} First {ONE} Second {TWO} Discussion {THREE}"
    )


def test_posts_directly_after_title_are_treated_as_article():
    interview = f"<div><b>Question</b><p>{ONE}</div>" * 3
    page = f'<div class="a1"><h1>Title</h1></div><div class="a2">{interview}</div><div class="a3"><p>Imprint</div>'
    assert main_text(page) == " ".join([f"Question {ONE}"] * 3)


def test_code_comment_is_not_treated_as_user_comment():
    assert (
        main_text(
            '<article><pre>x = 1 <span class="comment"># one</span></pre></article>'
        )
        == "x = 1 # one"
    )


def test_decodes_entities_once_and_collapses_whitespace():
    assert (
        main_text("<p> a&amp;lt;b \n\t&lt;i&gt; &#233;&#x1F600;&nbsp;c </p>")
        == "a&lt;b <i> é😀 c"
    )


@pytest.mark.parametrize(
    "page",
    [
        "",
        "<",
        f"<div>{LINKS}</div>",
        f"<nav>{LINKS}</nav><footer>{UNRELATED_PARAGRAPH}</footer>",
    ],
)
def test_page_without_article_yields_no_words(page):
    assert main_text(page).strip("<") == ""


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_arbitrary_markup_yields_normalized_whitespace(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_edge_cases_yield_one_row_per_input_row(spark):
    schema = "page_id long, url string, html string, text int, n_chars string"
    records = [
        {},
        *[{"page_id": 1, "html": "<p>é😀"}] * 2,
        {"page_id": 2, "url": "u", "html": PARAGRAPHS * 5000},
    ]
    assert to_sorted_tuples(
        extract_main_text(local_rows(spark, records, schema)),
        "page_id",
        "url",
        "n_chars",
    ) == [
        (None, None, 0),
        (1, None, 2),
        (1, None, 2),
        (2, "u", 5000 * (len(ARTICLE_TEXT) + 1) - 1),
    ]
    assert extract_main_text(local_rows(spark, [], schema)).isEmpty()


def test_job_extracts_article_from_every_sample_page(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = sorted(
        (page["page_id"], extract_article_text(page["html"]))
        for page in read_records(sample_dir, "pages")
    )
    assert (
        to_sorted_tuples(page_texts(spark, sample_dir), "page_id", "text") == expected
    )
