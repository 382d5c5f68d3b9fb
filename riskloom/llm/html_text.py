"""Extract the main text of web pages by composite text density (Sun, Song and Liao, SIGIR 2011).

A node's density is its characters per tag, penalized by its share of links. The main container is
the one with the highest sum of child densities. The minimum density on the path from that container
to the body is the threshold for including further subtrees and for removing link lists inside them.
A subtree inside an ``article`` element is expanded to the outermost enclosing ``article``.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.arrays import map_text_batches
from riskloom.llm.groups import column
from riskloom.llm.html_tree import INLINE_TAGS, PROSE_TAGS, Element, Page

# An additional content subtree must reach this fraction of the highest density sum.
MIN_DENSITY_RATIO = 0.25


def extract_main_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add or replace ``text_column`` by applying ``html_to_main_text`` to each row's full HTML.

    Null or empty HTML and boilerplate-only pages produce an empty string. Malformed markup and
    arbitrarily deep nesting are supported. Rows are processed independently, and other columns are
    preserved.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(html) for html in html_batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        text_column,
        map_text_batches(column(pages, html_column), extract_batch, "string"),
    )


def html_to_main_text(html: str) -> str:
    """Return the content blocks in page order, whitespace-collapsed and joined by blank lines."""
    page = Page(html)
    compute_densities(page)
    content = _select_content_elements(page.elements)
    blocks = (
        " ".join("".join(text for element, text in runs if element in content).split())
        for is_boundary, runs in groupby(page.runs, lambda run: run[1] is None)
        if not is_boundary
    )
    return "\n\n".join(filter(None, blocks))


def composite_density(node: Element, body: Element) -> float:
    """Return characters per tag, weighted by a log factor that falls to 0 for link-only nodes."""
    if node.chars == 0:
        return 0.0
    tags = max(node.tags, 1)
    node_link_weight = (
        node.chars / max(node.chars - node.link_chars, 1) * node.link_chars
    )
    expected_link_chars = max(body.link_chars, 1) / body.chars * node.chars
    text_to_link_ratio = (
        node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    )
    return (
        node.chars
        / tags
        * math.log(
            text_to_link_ratio,
            math.log(node_link_weight + expected_link_chars + math.e),
        )
    )


def compute_densities(page: Page) -> None:
    """Compute the counts, density and density sum of every element in place."""
    _accumulate_counts(page)
    _propagate_boilerplate_flags(page.elements)
    # A block's direct text, including its inline markup, counts as one additional child node.
    body = page.elements[0]
    enclosing_block = {}
    text_nodes = defaultdict(lambda: Element("text"))
    for element in page.elements:
        enclosing_block[element] = (
            enclosing_block[element.parent] if element.tag in INLINE_TAGS else element
        )
    for element, text in page.runs:
        if text and not element.is_clutter:
            _add_text_counts(
                text_nodes[enclosing_block[element]], text, element.in_link
            )
    for element in page.elements:
        element.density = composite_density(element, body)
        element.density_sum = (
            composite_density(text_nodes[element], body)
            if element in text_nodes
            else 0.0
        )
        if element.parent and element.tag not in INLINE_TAGS and not element.is_clutter:
            enclosing_block[element.parent].density_sum += element.density


def _accumulate_counts(page: Page) -> None:
    for element, text in page.runs:
        if text:
            _add_text_counts(element, text, element.in_link)
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.tags += element.tags + 1
        element.parent.link_tags += element.link_tags + (element.tag == "a")


def _add_text_counts(node: Element, text: str, in_link: bool) -> None:
    chars = len(" ".join(text.split()))
    node.chars += chars
    node.link_chars += chars * in_link


def _propagate_boilerplate_flags(elements: list[Element]) -> None:
    """Clear the boilerplate flag on main content wrappers, then propagate flags to descendants.

    Some sites wrap the whole page in a form or in a class such as "has-sidebar". Such a wrapper
    contains the ``main`` element, an article with a headline, or a headline and most of the text.
    """
    contains_headline, contains_content = set(), set()
    for element in reversed(elements):
        if element.tag == "h1" or element in contains_headline:
            contains_headline.add(element.parent)
            if element.tag == "article" or 2 * element.chars > elements[0].chars:
                contains_content.add(element)
        if element.tag == "main" or element in contains_content:
            contains_content.add(element.parent)
            element.is_clutter &= element.tag in ("aside", "footer", "nav")
    for element in elements[1:]:
        element.is_clutter |= element.parent.is_clutter


def _select_content_elements(elements: list[Element]) -> set[Element]:
    """Return the elements whose direct text is part of the main content."""
    densest_by_subtree = _find_densest_containers(elements)
    main_container = densest_by_subtree[elements[0]]
    threshold = min(
        element.density for element in _iter_self_and_ancestors(main_container)
    )
    roots = {
        root.article or root
        for root in _select_content_subtrees(elements, densest_by_subtree, threshold)
    }

    content = set()
    for element in elements:
        is_menu = element.link_tags > 2 and element.link_chars > 0.8 * element.chars
        is_menu &= element.tag != "p" and element.density < threshold
        if (
            element in roots
            or element.parent in content
            and not (element.is_clutter or is_menu)
        ):
            content.add(element)
    return content


def _find_densest_containers(elements: list[Element]) -> dict[Element, Element | None]:
    """Map each element to the container in its subtree with the highest density sum."""
    densest = {}
    for element in reversed(elements):
        is_container = element.tag not in INLINE_TAGS and element.tag not in PROSE_TAGS
        candidate = element if is_container and not element.is_clutter else None
        densest[element] = _max_by_density_sum([densest.get(element), candidate])
        densest[element.parent] = _max_by_density_sum(
            [densest[element], densest.get(element.parent)]
        )
    return densest


def _select_content_subtrees(
    elements: list[Element],
    densest_by_subtree: dict[Element, Element | None],
    threshold: float,
) -> set[Element]:
    """Return the roots of the main content subtrees: the dense containers and the headline."""
    main_container = densest_by_subtree[elements[0]]
    roots = {main_container}
    visited = {None}
    ancestors = set(_iter_self_and_ancestors(main_container))
    for element in elements:
        if element.parent in visited and element.density >= threshold:
            visited.add(element)
            candidate = densest_by_subtree[element]
            if (
                candidate
                and candidate.density_sum
                >= MIN_DENSITY_RATIO * main_container.density_sum
            ):
                roots.add(candidate)
    # If the article has its own headline, any h1 above it is the site name.
    if main_container.article and any(
        node.tag == "h1" and node.article is main_container.article for node in elements
    ):
        return roots
    preceding = elements[: elements.index(main_container)]
    headlines = [
        node for node in preceding if node.tag == "h1" and node.parent in ancestors
    ]
    return roots.union(
        node for node in headlines[-1:] if not (node.is_clutter or node.link_tags)
    )


def _max_by_density_sum(candidates: list[Element | None]) -> Element | None:
    return max(
        filter(None, candidates), key=lambda element: element.density_sum, default=None
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
