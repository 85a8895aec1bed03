"""Extract the main text of web pages by scoring their DOM trees.

Paragraphs are scored by length and comma count, and their scores propagate to ancestors with decreasing weight. Each
container's score is discounted by its link density. The best container is kept, along with any siblings that appear
to continue the article.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.documents import sanitize_text
from lakeferry.llm.html_furniture import (
    CONTENT_TAGS,
    find_boilerplate,
    find_comment_threads,
    is_content,
    is_furniture,
    find_titled_article,
)
from lakeferry.llm.html_tree import HEADING_TAGS, Block, Element, Page
from lakeferry.llm.tasks import map_texts

# Elements that hold or structure body text. They are never article containers themselves.
TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
PAGE_TAGS = ("", "html", "body")
COMMAS = ",،、，"
FULL_PARAGRAPH_CHARS = 25
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
MAX_LINK_DENSITY = 0.5

# Multipliers for the total score of an article element, and of the one that contains the page title.
ARTICLE_BONUS = 2
TITLED_ARTICLE_BONUS = 8
# Multiplier for a container's own paragraphs if it directly contains the title or is marked as content.
CONTENT_BONUS = 2
# Multiplier for paragraphs in comment threads. Their scores do not propagate outside the thread.
THREAD_DISCOUNT = 0.1

# A sibling must reach this fraction of the best score, and also the absolute minimum if its class or id differs.
MIN_SIBLING_SCORE_RATIO = 0.25
MIN_SIBLING_SCORE = 10


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` extracted from ``html``, and ``n_chars`` for each input row.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space. Null, empty
    and boilerplate-only pages produce an empty string. IDs and URLs are passed through unchanged.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        return [pa.array(map(main_text, batch["text"].to_pylist()), pa.string())]

    extracted = map_texts(
        pages.select("page_id", "url", sanitize_text("html")),
        extract_batch,
        "text string",
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    page = Page(html, skip_inline=is_furniture)
    page.measure(page.blocks)
    boilerplate = find_boilerplate(page)
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    page.measure(blocks)
    threads = find_comment_threads(page, blocks)
    _score_elements(page.elements, blocks, threads)
    best = _select_best_container(page.elements)
    if best.link_density > MAX_LINK_DENSITY and not is_content(best):
        return ""
    excluded = set() if best in threads else threads
    selected = page.subtrees(
        lambda element: element is best
        or element not in excluded
        and _is_article_continuation(element, best)
    )
    link_lists = page.subtrees(
        lambda element: element in selected
        and element is not best
        and _is_link_list(element)
    )
    return " ".join(
        block.text
        for block in blocks
        if block.element in selected and block.element not in link_lists
    )


def _find_nearest_containers(
    elements: list[Element],
) -> dict[Element | None, tuple[Element, ...]]:
    """Map each element to the containers that its text score propagates to, innermost first."""
    containers = {None: ()}
    for element in elements:
        self_container = () if element.tag in TEXT_TAGS else (element,)
        containers[element] = (self_container + containers[element.parent])[
            : len(ANCESTOR_SCORE_WEIGHTS)
        ]
    return containers


def _score_block(block: Block) -> float:
    length = len(block.text) - block.link_chars
    return (1 + sum(map(block.text.count, COMMAS)) + min(length / 100, 3)) * min(
        length / FULL_PARAGRAPH_CHARS, 1
    )


def _score_elements(
    elements: list[Element], blocks: list[Block], threads: set[Element]
) -> None:
    title_parents = {
        block.element.parent for block in blocks if block.element.tag == "h1"
    }
    boosted = title_parents | {
        element for element in elements if element.blocks and is_content(element)
    }
    containers = _find_nearest_containers(elements)
    for block in blocks:
        score, ancestors = _score_block(block), containers[block.element]
        if block.element in threads:
            score, ancestors = score * THREAD_DISCOUNT, [
                container for container in ancestors if container in threads
            ]
        for weight, container in zip(ANCESTOR_SCORE_WEIGHTS, ancestors):
            container.score += score * (
                CONTENT_BONUS if weight == 1 and container in boosted else weight
            )
    article = find_titled_article(blocks)
    for element in elements:
        bonus = TITLED_ARTICLE_BONUS if element is article else ARTICLE_BONUS
        element.score *= (1 - element.link_density) * (
            bonus if element.tag == "article" else 1
        )


def _select_best_container(elements: list[Element]) -> Element:
    """Return the top-scoring element, expanded to its enclosing article or to wrappers that add no text."""
    best = top_scoring = max(elements, key=lambda element: element.score)
    best = best.enclosing("article") or best
    while (
        best.tag != "article"
        and best.parent is not None
        and best.parent.chars == best.chars
    ):
        best = best.parent
    best.score = top_scoring.score
    return best


def _is_article_continuation(sibling: Element, best: Element) -> bool:
    """Return whether the element is a sibling of the best container that continues the article.

    An article or main element delimits its content explicitly, so only siblings with the same tag can continue it.
    """
    if sibling.parent is not best.parent or sibling.link_density > MAX_LINK_DENSITY / 2:
        return False
    if best.tag in CONTENT_TAGS and sibling.tag != best.tag:
        return False
    if sibling.tag in TEXT_TAGS:
        is_top_level = best.parent.tag in PAGE_TAGS
        return (
            not is_top_level
            or sibling.tag in HEADING_TAGS
            or sibling.chars >= FULL_PARAGRAPH_CHARS
        )
    attribute = "class" if "class" in best.attributes | sibling.attributes else "id"
    if sibling.attributes.get(attribute) != best.attributes.get(attribute):
        return sibling.score >= max(
            MIN_SIBLING_SCORE_RATIO * best.score, MIN_SIBLING_SCORE
        )
    return (
        _is_similar_sibling(sibling, best)
        or sibling.score >= MIN_SIBLING_SCORE_RATIO * best.score
    )


def _is_similar_sibling(sibling: Element, best: Element) -> bool:
    """Return whether two containers with the same tag belong together, regardless of length.

    They do if they share a class, hold one block each, or are nested containers that are sections or follow a title.
    """
    if sibling.tag != best.tag or not sibling.blocks:
        return False
    if "class" in best.attributes or best.blocks == sibling.blocks == 1:
        return True
    return best.parent.tag not in PAGE_TAGS and (
        best.tag == "section" or best.parent.first_block.element.tag == "h1"
    )


def _is_link_list(element: Element) -> bool:
    is_group = (
        element.tag in ("ul", "ol")
        or element.tag not in TEXT_TAGS
        and element.tag not in ("td", "th", "tr")
    )
    return is_group and element.link_density > MAX_LINK_DENSITY
