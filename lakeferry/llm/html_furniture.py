"""Markup and structure heuristics that detect boilerplate, content and comment threads before scoring."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise, takewhile

from lakeferry.llm.html_tree import HEADING_TAGS, Block, Element, Page

# Tags, ARIA roles and class/id keywords that identify boilerplate and main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
COMMENT_WORDS = frozenset(
    "comment comments discussion replies reply respond responses".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies copyright
    foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo recommended related share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
CONTENT_TAGS = frozenset(["article", "main"])
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Class name prefixes and suffixes that indicate a state or topic, as in 'has-sidebar' or 'comments-open'.
MODIFIER_WORDS = frozenset("category has no tag with without".split())
STATE_WORDS = frozenset("closed disabled enabled free open".split())
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A keyword may have a position prefix or container suffix with no separator, as in 'topnav' or 'commentlist'.
AFFIX_PATTERN = re.compile(
    r"^(bottom|global|left|main|page|right|site|top|user)|(area|bar|block|box|container|list|section|slot|wrap(per)?)$"
)

# Common comment section headings in English, German, French and Spanish.
COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+ |reader |user )?(comments|kommentare|commentaires|comentarios)[\W\d]*"
    r"|\d+ (comment|reply|replies|responses?)|leave a (comment|reply)",
    re.IGNORECASE,
)
MAX_BYLINE_CHARS = 60
MIN_POSTS = 2
MIN_POST_FRACTION = 0.8


def is_furniture(element: Element) -> bool:
    if (
        element.tag in BOILERPLATE_TAGS
        or element.attributes.get("role") in BOILERPLATE_ROLES
    ):
        return True
    check_attributes = bool(element.attributes) and element.tag not in (
        "html",
        "body",
        "main",
    )
    return check_attributes and not BOILERPLATE_WORDS.isdisjoint(
        _iter_attribute_words(element)
    )


def is_content(element: Element) -> bool:
    has_content_markup = (
        element.tag in CONTENT_TAGS or element.attributes.get("role") in CONTENT_TAGS
    )
    return has_content_markup or not CONTENT_WORDS.isdisjoint(
        _iter_attribute_words(element)
    )


def find_titled_article(blocks: list[Block]) -> Element | None:
    """Return the article element enclosing the title, or None unless there is exactly one h1 and it is in an article."""
    titles = {block.element for block in blocks if block.element.tag == "h1"}
    return titles.pop().enclosing("article") if len(titles) == 1 else None


def find_boilerplate(page: Page) -> set[Element]:
    """Return the boilerplate elements, excluding wrappers of the whole article and the article's own headings.

    ``Page.measure`` must be called first.
    """
    article = find_titled_article(page.blocks)
    title_ancestors = page.around("h1")
    main_ancestors = page.around("main") | set(article.ancestors() if article else ())
    article_descendants = page.subtrees(lambda element: element is article) - {article}

    def is_wrapper(element: Element) -> bool:
        text_ratio = element.chars / max(page.elements[0].chars, 1)
        if main_ancestors or title_ancestors:
            return (
                element in main_ancestors
                or element in title_ancestors
                and text_ratio > 0.5
                and element.tag != "header"
            )
        return (
            text_ratio > 0.9
            and element.tag in ("div", "form")
            and COMMENT_WORDS.isdisjoint(_iter_attribute_words(element))
        )

    def is_comment_section(element: Element) -> bool:
        if element.tag == "article" and element in article_descendants:
            return _is_post(element)
        first_block = element.first_block
        has_heading = (
            element.blocks > 1
            and first_block is not page.blocks[0]
            and first_block.element.tag in HEADING_TAGS
        )
        return (
            has_heading
            and element not in title_ancestors
            and bool(COMMENT_HEADING_PATTERN.fullmatch(first_block.text))
        )

    boilerplate = page.subtrees(
        lambda element: (is_furniture(element) or is_comment_section(element))
        and not is_wrapper(element)
    )
    headers = {
        element
        for element in boilerplate
        if element.tag == "header" and element.parent not in boilerplate
    }
    article_headers = {
        header for header in headers if header.parent.tag in CONTENT_TAGS
    }
    return {
        element
        for element in boilerplate
        if element.tag not in HEADING_TAGS or element.parent not in article_headers
    }


def find_comment_threads(page: Page, blocks: list[Block]) -> set[Element]:
    """Return the elements that consist mostly of multiple posts among the measured ``blocks``, and their descendants.

    Comments follow the main text, so anything that starts the page or directly follows its title is treated as main
    text, regardless of structure.
    """
    blocks_after_text = {
        block for previous, block in pairwise(blocks) if previous.element.tag != "h1"
    }
    post_lengths = defaultdict(list)
    for post in filter(_is_post, page.elements[1:]):
        if post.parent.first_block in blocks_after_text:
            post_lengths[post.parent].append(post.chars)
    threads = {
        parent
        for parent, lengths in post_lengths.items()
        if len(lengths) >= MIN_POSTS
        and sum(lengths) >= MIN_POST_FRACTION * parent.chars
    }
    # Layout columns can also look like posts, but they contain the page title or nested threads.
    layout_elements = page.around("h1") | page.above(threads)
    return page.subtrees(
        lambda element: element in threads
        and element not in layout_elements
        and not is_content(element)
    )


def _is_post(element: Element) -> bool:
    """Detect a post by its leading byline: a short non-heading block that is a link or does not end like a sentence."""
    if element.blocks < 2 or element.tag == "tr" or element.link_density > 0.5:
        return False
    first_block = element.first_block
    looks_like_author = (
        first_block.link_chars == len(first_block.text)
        or first_block.text[-1] not in ".!?"
    )
    return (
        looks_like_author
        and first_block.element.tag not in HEADING_TAGS
        and len(first_block.text) <= MAX_BYLINE_CHARS
    )


def _iter_attribute_words(element: Element) -> Iterator[str]:
    for attribute in ("class", "id", "itemprop"):
        for name in element.attributes.get(attribute, "").split():
            words = [word.lower() for word in NAME_WORD_PATTERN.findall(name)]
            if STATE_WORDS.isdisjoint(words[-1:]):
                for word in takewhile(lambda word: word not in MODIFIER_WORDS, words):
                    yield from (word, AFFIX_PATTERN.sub("", word))
