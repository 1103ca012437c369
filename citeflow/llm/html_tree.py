"""Parse a web page into a flat list of nodes and mark the elements whose markup identifies them as boilerplate."""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Set
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import takewhile

# Node marks: never rendered, explicit boilerplate, and ambiguous (either boilerplate or a content wrapper).
UNSEEN = "unseen"
FURNITURE = "furniture"
DOUBTFUL = "doubtful"

# HTML elements grouped by parsing and layout rules.
CONTAINER_TAGS = frozenset(
    "article aside body center details div fieldset footer form header main nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd dl dt figcaption figure hgroup hr li menu ol p pre summary table tbody "
        "tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_METADATA_TAGS = frozenset(
    "base link meta noscript script style template title".split()
)

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, {"td"}),
}

# Tags, ARIA roles, and keywords in names or labels that identify an element as non-content.
_NON_RENDERED_TAGS = frozenset(
    "canvas head iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header label menu nav".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe widget widgets".split()
)
# Words that only describe the position or layout of a boilerplate element.
_NEUTRAL_WORDS = frozenset(
    "area articles bar block bottom box buttons container form icons inline item left links list main page "
    "panel posts primary reader right secondary section signup site slot stories thread top unit user "
    "wrap wrapper".split()
)

# Comment section headings in English, German, French and Spanish, such as "3 responses to “News”".
_COMMENT_HEADING_PATTERN = re.compile(
    r"(?:\d[\d,.]* )?(?:reader |user )?"
    r"(?:comments?|replies|responses|thoughts|kommentare?|commentaires?|comentarios?)"
    r"(?: ?\(\d[\d,.]*\)|:| \w+ [\"“„«].*)?",
    re.IGNORECASE,
)

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")


@dataclass
class Node:
    """An element or a text node. Text nodes have an empty tag, and elements with role ``main`` get the tag ``main``."""

    tag: str
    parent: int
    text: str = ""
    mark: str | None = None
    children: list[int] = field(default_factory=list)


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order under a single body. Repairs malformed markup and uses no recursion."""
    builder = _TreeBuilder()
    # Truncate long character references to avoid Python's int parsing limit. Eight digits already exceed Unicode.
    builder.feed(
        _LONG_CHAR_REF_PATTERN.sub(
            lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", html
        )
    )
    builder.close()
    for heading in builder.thread_headings:
        _mark_comment_thread(builder.nodes, heading)
    return builder.nodes


def _mark_comment_thread(nodes: list[Node], heading: int) -> None:
    """Mark a heading and its section as boilerplate if the section is a list of posts. Prose about comments is kept."""

    def get_content_nodes(indices: Iterable[int]) -> list[Node]:
        return [
            node
            for index in indices
            if (node := nodes[index]).text.strip() or node.tag and not node.mark
        ]

    def is_post(entry: Node) -> bool:
        child_tags = [child.tag for child in get_content_nodes(entry.children)]
        has_byline_and_message = (
            len(child_tags) > 1
            and not BLOCK_TAGS.isdisjoint(child_tags)
            and HEADING_TAGS.isdisjoint(child_tags)
        )
        return (
            entry.tag == "article"
            or entry.tag in ("div", "li")
            and has_byline_and_message
        )

    heading_tag = nodes[heading].tag
    siblings = nodes[nodes[heading].parent].children
    next_siblings = (
        siblings[position]
        for position in range(bisect_right(siblings, heading), len(siblings))
    )
    section = list(
        takewhile(
            lambda index: nodes[index].tag not in HEADING_TAGS
            or nodes[index].tag > heading_tag,
            next_siblings,
        )
    )
    entries = get_content_nodes(section)
    while len(entries) == 1 and entries[0].tag in ("div", "ol", "section", "ul"):
        entries = get_content_nodes(entries[0].children)
    if entries and all(map(is_post, entries)):
        for index in (heading, *section):
            nodes[index].mark = nodes[index].mark or FURNITURE


class _TreeBuilder(HTMLParser):
    """HTML parser that builds the node list, implicitly closing open elements as browsers do."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", parent=0)]
        self._open = [(0, "body")]
        # Index open elements by tag and track marked ones separately to avoid scanning the whole stack.
        self._open_tags = defaultdict(list)
        self._open_marked: list[int] = []
        self.thread_headings: list[int] = []
        self._last_heading, self._has_prose = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._open[-1][1] == "head" and tag not in _METADATA_TAGS:
            self.handle_endtag("head")
        if tag in ("html", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end_nearest({"p"}, CONTAINER_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])
        attributes = dict(attrs)
        effective_tag = "main" if attributes.get("role") == "main" else tag
        if effective_tag == "main":
            while self._open_marked:
                self.nodes[self._open_marked.pop()].mark = None
        index = self._add(effective_tag, mark=self._mark(effective_tag, attributes))
        if tag in HEADING_TAGS:
            self._last_heading = index
        elif tag in ("br", "p") and not self._is_within(
            "aside", "footer", "header", "nav"
        ):
            self._has_prose = True
        if tag not in _VOID_TAGS:
            self._open.append((index, tag))
            self._open_tags[tag].append(index)
            if self.nodes[index].mark in (FURNITURE, DOUBTFUL):
                self._open_marked.append(index)

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            index, closed_tag = self._open.pop()
            self._open_tags[closed_tag].pop()
            if self._open_marked[-1:] == [index]:
                self._open_marked.pop()
            if index == self._last_heading and self._may_head_thread(index):
                self.thread_headings.append(index)
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        self._add("", text=data)

    def close(self) -> None:
        """Finish parsing, discarding a truncated trailing tag or comment so it is not emitted as text."""
        if re.match("<[a-zA-Z!/?]", self.rawdata):
            self.rawdata = ""
        super().close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do; the base class raises an error on most of them."""
        return self.parse_bogus_comment(i, report)

    def _add(self, tag: str, text: str = "", mark: str | None = None) -> int:
        parent = self._open[-1][0]
        self.nodes[parent].children.append(len(self.nodes))
        self.nodes.append(Node(tag, parent, text, mark))
        return len(self.nodes) - 1

    def _may_head_thread(self, heading: int) -> bool:
        """Return whether the heading just closed may start a comment thread.

        A matching heading that precedes all prose is only a comment count, so it is ignored.
        """
        if not self._has_prose or self.nodes[heading].tag == "h1":
            return False
        text = "".join(node.text for node in self.nodes[heading:])
        return _COMMENT_HEADING_PATTERN.fullmatch(" ".join(text.split())) is not None

    def _innermost(self, tags: Set[str]) -> tuple[int, str]:
        """Return the innermost open element with one of the given tags, defaulting to the body."""
        return max(
            [
                (open_indices[-1], tag)
                for tag in tags
                if (open_indices := self._open_tags[tag])
            ],
            default=(0, "body"),
        )

    def _is_within(self, *tags: str) -> bool:
        return any(self._open_tags[tag] for tag in tags)

    def _end_nearest(self, tags: Set[str], boundary_tags: Set[str]) -> None:
        nearest = self._innermost(tags)
        if nearest[0] and (
            nearest == self._open[-1] or nearest > self._innermost(boundary_tags)
        ):
            self.handle_endtag(nearest[1])

    def _mark(self, tag: str, attributes: dict[str, str | None]) -> str | None:
        """Classify an element and return its mark, or ``None`` for regular content.

        An article's header counts as content. Names on headings and inside code blocks are ignored because
        they describe the content rather than its role on the page.
        """
        if tag in _NON_RENDERED_TAGS:
            return UNSEEN
        if tag in _BOILERPLATE_TAGS and not (
            tag == "header" and self._is_within("article", "main")
        ):
            return FURNITURE
        mark = DOUBTFUL if tag == "form" else None
        if not attributes:
            return mark
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        if is_hidden or attributes.get("role") in _BOILERPLATE_ROLES:
            return FURNITURE
        is_block = tag in BLOCK_TAGS and tag != "main" and tag not in HEADING_TAGS
        if not (is_block or tag in ("ins", "span")) or self._is_within("code", "pre"):
            return mark
        boilerplate_words = (
            _BOILERPLATE_WORDS - {"header"}
            if self._is_within("article", "main")
            else _BOILERPLATE_WORDS
        )
        names = " ".join(
            attributes.get(attribute) or "" for attribute in ("class", "id", "itemprop")
        ).split()
        for name in (*names, attributes.get("aria-label") or ""):
            words = {
                word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)
            } - _NEUTRAL_WORDS
            if words and words <= boilerplate_words:
                return FURNITURE
            if is_block and words & boilerplate_words:
                mark = DOUBTFUL
        return mark
