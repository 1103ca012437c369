"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Articles have many characters per tag and little link text. Each element gets a density score on that
basis, and the element with the highest sum of child densities is taken as the main content. The minimum
density on the path from that element to the body is the threshold for including additional content.
Pages are processed independently, so no shuffle is needed.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame

from citeflow.llm.columns import apply_text_udf
from citeflow.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    DOUBTFUL,
    FURNITURE,
    HEADING_TAGS,
    UNSEEN,
    Node,
    parse,
)

_WHITESPACE_PATTERN = re.compile(r"[\x20\x09-\x0D]+")

# Without this floor, a single word would score as high as a paragraph on pages with almost no links.
_MIN_PAGE_LINK_SHARE = 0.1


@dataclass
class _NodeStats:
    """Subtree statistics for a node. ``best`` is the index of the subtree's container with the highest density sum."""

    chars: int
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    best: int | None = None


def extract_main_text(
    pages: DataFrame, html: str = "html", min_share: float = 0.25
) -> DataFrame:
    """Add a ``text`` column with each page's main text, overwriting any existing column with that name.

    1. Boilerplate markup (menus, page headers, footers, sidebars, notices, ads and comments) is scored as
       link text and never selected, as are threads under a heading such as "12 comments". Forms and elements
       whose names mix boilerplate keywords with other words are ambiguous: they are kept if they contain the
       element with the highest density sum. Elements with ambiguous names are also kept inside the main text.
    2. The element with the highest density sum is selected. Other elements are added if they and their
       ancestors meet the threshold and their density sum is at least ``min_share`` of the highest.
    3. The selection is expanded to its enclosing ``article``, its sibling sections and paragraphs, and
       its headline. Outside an ``article``, leading and trailing link lists with no introduction are dropped.

    Character references are decoded, and whitespace within a block is collapsed to one space. Blocks, which
    are also split at ``br``, are trimmed and joined with a single newline in document order.

    Null or empty pages and pages with no main text yield an empty string. Malformed markup is repaired,
    and there is no limit on page length or nesting depth. Ties go to the innermost element, then
    the first. Duplicate rows are preserved, and empty input yields empty output.
    """
    return pages.withColumn(
        "text",
        apply_text_udf(
            lambda page: extract_page_text(page.decode(errors="replace"), min_share),
            html,
            "string",
        ),
    )


def extract_page_text(html: str, min_share: float = 0.25) -> str:
    """Extract the main text of a single page."""
    nodes = parse(html)
    stats = _compute_node_stats(nodes)
    if wrappers := _find_ambiguous_wrappers(nodes, stats):
        for index in wrappers:
            nodes[index].mark = None
        stats = _compute_node_stats(nodes)
    if stats[0].best is None:
        return ""
    threshold = min(
        stats[index].density for index in _iter_ancestors(nodes, stats[0].best)
    )
    dense_elements = _select_dense_elements(nodes, stats, threshold, min_share)
    selected = _expand_selection(nodes, stats, dense_elements, threshold * min_share)
    menus = {
        menu
        for index in selected
        for menu in _find_edge_menus(nodes, stats, index, threshold)
    }
    return _render(nodes, selected | _find_headline(nodes, stats, selected), menus)


def _compute_node_stats(nodes: list[Node]) -> list[_NodeStats]:
    """Aggregate character and tag counts bottom-up, then compute densities and density sums."""
    stats = [_NodeStats(len(node.text.strip())) for node in nodes]
    for index in reversed(range(1, len(nodes))):
        node, node_stats = nodes[index], stats[index]
        if node.tag == "a":
            node_stats.link_chars, node_stats.links = (
                node_stats.chars,
                node_stats.links + 1,
            )
        if node.mark != UNSEEN:
            parent_stats = stats[node.parent]
            parent_stats.chars += node_stats.chars
            parent_stats.link_chars += (
                node_stats.chars if node.mark else node_stats.link_chars
            )
            parent_stats.tags += node_stats.tags + bool(node.tag)
            parent_stats.links += node_stats.tags + 1 if node.mark else node_stats.links
    page_link_share = max(
        stats[0].link_chars / max(stats[0].chars, 1), _MIN_PAGE_LINK_SHARE
    )
    for index in reversed(range(len(nodes))):
        node, node_stats = nodes[index], stats[index]
        if node_stats.chars == node_stats.link_chars:
            continue
        node_stats.density = _composite_density(node_stats, page_link_share)
        # Only containers are candidates, since a single paragraph is never the whole article.
        if node.tag in CONTAINER_TAGS and (
            node_stats.best is None
            or node_stats.density_sum > stats[node_stats.best].density_sum
        ):
            node_stats.best = index
        if index and not node.mark:
            parent_stats = stats[node.parent]
            parent_stats.density_sum += node_stats.density
            candidates = [
                best
                for best in (node_stats.best, parent_stats.best)
                if best is not None
            ]
            parent_stats.best = max(
                candidates, key=lambda best: stats[best].density_sum, default=None
            )
    return stats


def _composite_density(node_stats: _NodeStats, page_link_share: float) -> float:
    """Return characters per tag, weighted by a log factor that falls toward zero as link density rises."""
    chars = node_stats.chars
    tags = max(node_stats.tags, 1)
    link_weight = (
        chars / (chars - node_stats.link_chars) * node_stats.link_chars
        + page_link_share * chars
    )
    inverse_link_ratio = (
        chars / max(node_stats.link_chars, 1) * tags / max(node_stats.links, 1)
    )
    return (
        chars
        / tags
        * math.log(max(inverse_link_ratio, 1), math.log(link_weight + math.e))
    )


def _iter_ancestors(nodes: list[Node], index: int) -> Iterator[int]:
    yield index
    while index:
        yield (index := nodes[index].parent)


def _iter_descendants(
    nodes: list[Node], index: int, allowed_marks: tuple = (None,)
) -> Iterator[int]:
    """Yield a node and its descendants in document order, skipping subtrees whose mark is not allowed."""
    stack = [index]
    while stack:
        yield (index := stack.pop())
        stack += (
            child
            for child in reversed(nodes[index].children)
            if nodes[child].mark in allowed_marks
        )


def _find_ambiguous_wrappers(nodes: list[Node], stats: list[_NodeStats]) -> list[int]:
    """Return ambiguous elements wrapping the densest container, unless semantic tags favour the best unmarked one."""
    if not any(node.mark == DOUBTFUL for node in nodes):
        return []

    def get_semantic_rank(index: int | None) -> tuple[bool, bool]:
        tags = {nodes[ancestor].tag for ancestor in _iter_ancestors(nodes, index or 0)}
        return "main" in tags, "article" in tags

    candidates = (
        index
        for index in _iter_descendants(nodes, 0, (None, DOUBTFUL))
        if stats[index].best == index
    )
    densest = max(candidates, key=lambda index: stats[index].density_sum, default=0)
    if get_semantic_rank(stats[0].best) > get_semantic_rank(densest):
        return []
    return [index for index in _iter_ancestors(nodes, densest) if nodes[index].mark]


def _select_dense_elements(
    nodes: list[Node], stats: list[_NodeStats], threshold: float, min_share: float
) -> set[int]:
    """Return the best container of each element that, along with all its ancestors, meets the threshold."""
    min_density_sum = min_share * stats[stats[0].best].density_sum
    dense_elements, stack = set(), [0]
    while stack:
        node_stats = stats[index := stack.pop()]
        if (
            node_stats.best is not None
            and node_stats.density >= threshold
            and stats[node_stats.best].density_sum >= min_density_sum
        ):
            dense_elements.add(node_stats.best)
            stack += (child for child in nodes[index].children if not nodes[child].mark)
    return dense_elements


def _expand_selection(
    nodes: list[Node],
    stats: list[_NodeStats],
    dense_elements: set[int],
    min_density: float,
) -> set[int]:
    """Expand the dense elements to their enclosing articles, if any, and add related elements.

    If the densest element is inside ``main``, dense elements outside ``main`` are dropped. Otherwise, if it
    is inside an ``article``, those outside any ``article`` are dropped.
    """
    enclosing_article = [0] * len(nodes)
    enclosing_main = [0] * len(nodes)
    for index, node in enumerate(nodes):
        enclosing_article[index] = (
            index if node.tag == "article" else enclosing_article[node.parent]
        )
        enclosing_main[index] = enclosing_main[node.parent] or index * (
            node.tag == "main"
        )
    best = stats[0].best
    scope = enclosing_main if enclosing_main[best] else enclosing_article
    selected = {
        enclosing_article[index] or index
        for index in dense_elements
        if scope[index] or not scope[best]
    }
    first_of_type = {
        (nodes[index].parent, nodes[index].tag): index
        for index in sorted(selected, reverse=True)
    }
    related = (
        _find_related_elements(nodes, stats, index, min_density)
        for index in first_of_type.values()
        if nodes[index].parent
    )
    return selected.union(*related)


def _find_related_elements(
    nodes: list[Node], stats: list[_NodeStats], index: int, min_density: float
) -> Iterator[int]:
    """Yield the siblings that continue an element's text, and its parent if a sibling heading precedes it."""
    tag = nodes[index].tag
    parent = nodes[index].parent
    for sibling in nodes[parent].children:
        node, node_stats = nodes[sibling], stats[sibling]
        is_continuation = (
            node.tag == tag
            and tag in ("article", "section")
            and node.mark in (None, DOUBTFUL)
        )
        is_paragraph = (
            node.tag not in CONTAINER_TAGS
            and tag not in ("article", "main")
            and not node.mark
        )
        if (
            is_paragraph
            and node.tag in HEADING_TAGS
            and sibling < index
            and node_stats.chars > node_stats.link_chars
        ):
            yield parent
        elif (is_continuation or is_paragraph) and max(
            node_stats.density, node_stats.density_sum
        ) > min_density:
            yield sibling


def _find_edge_menus(
    nodes: list[Node], stats: list[_NodeStats], index: int, threshold: float
) -> list[int]:
    """Return leading and trailing children that are low-density link lists not introduced by a heading or colon."""
    if nodes[index].tag == "article" or nodes[index].tag not in CONTAINER_TAGS:
        return []
    children = [
        child
        for child in nodes[index].children
        if stats[child].chars and not _is_dropped(nodes[child])
    ]

    def is_list_intro(child: int) -> bool:
        text = "".join(
            nodes[descendant].text for descendant in _iter_descendants(nodes, child)
        )
        return nodes[child].tag in HEADING_TAGS or text.rstrip().endswith(":")

    def is_menu(position: int) -> bool:
        node = nodes[children[position]]
        node_stats = stats[children[position]]
        is_link_list = (
            node.tag in ("div", "ol", "table", "ul")
            and node_stats.links > 1
            and 2 * node_stats.link_chars > node_stats.chars
        )
        return (
            is_link_list
            and node_stats.density < threshold
            and not (position and is_list_intro(children[position - 1]))
        )

    positions = range(len(children))
    return [
        children[position]
        for scan_order in (positions, reversed(positions))
        for position in takewhile(is_menu, scan_order)
    ]


def _find_headline(
    nodes: list[Node], stats: list[_NodeStats], selected: set[int]
) -> set[int]:
    """Return the last ``h1`` before the main text, unless the main text already contains one."""
    start = min(selected)
    headlines = (index for index in range(start) if nodes[index].tag == "h1")
    candidates = [
        index for index in headlines if stats[index].chars > stats[index].link_chars
    ]
    if candidates and not any(
        nodes[index].tag == "h1" for index in _iter_descendants(nodes, start)
    ):
        return {candidates[-1]}
    return set()


def _is_dropped(node: Node) -> bool:
    """Return whether the node is dropped even inside the main text.

    Ambiguous nodes are dropped only if they are forms or direct children of the body.
    """
    return (
        node.mark in (UNSEEN, FURNITURE)
        or node.mark == DOUBTFUL
        and (node.tag == "form" or not node.parent)
    )


def _render(nodes: list[Node], selected: set[int], menus: set[int]) -> str:
    blocks: list[list[str]] = [[]]
    stack: list[tuple[int, bool] | None] = [(0, False)]
    while stack:
        if (entry := stack.pop()) is None:
            blocks.append([])
            continue
        index, is_selected = entry
        node = nodes[index]
        is_selected = is_selected or index in selected
        if node.tag in BLOCK_TAGS or node.tag == "br":
            blocks.append([])
            stack.append(None)
        if node.mark and _is_dropped(node) or index in menus:
            continue
        if is_selected:
            blocks[-1].append(node.text)
        stack += ((child, is_selected) for child in reversed(node.children))
    lines = (
        _WHITESPACE_PATTERN.sub(" ", "".join(block)).strip()
        for block in blocks
        if block
    )
    return "\n".join(filter(None, lines))
