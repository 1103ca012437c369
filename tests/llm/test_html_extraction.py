"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import math
import random
import re
from typing import NamedTuple

import pytest

from citeflow.llm import html_extraction, html_tree, jobs
from citeflow.llm.html_extraction import extract_main_text, extract_page_text
from tests.comparing import assert_same_rows
from tests.llm.corpus import write_data_folder, random_prose, with_clashing_columns

PARAGRAPHS = [random_prose(seed, 32) for seed in range(4)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(12))
BOILERPLATE = (
    f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><aside>{BODY}</aside>"
    f'<div class="cookie-notice">Accept?</div><div id="topAd">{random_prose(9, 400)}</div>'
    f'<form><label>Name</label><input></form><section class="comments">{BODY * 3}</section>'
    '<p hidden>Hidden</p><script>if (a<b) write("</p>")</script><footer>Imprint</footer>'
)


@pytest.mark.parametrize(
    "page",
    [
        f"<body>{BOILERPLATE}<article>{BODY}</article>{BOILERPLATE}</body>",
        f"<article>{BODY}{BOILERPLATE.partition('</header>')[2]}</article>",
        f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div></div><div>Copyright <a>Example</a></div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<td>Buy our hats today</table>",
        f"<form><div class='sidebar-layout'><main>{BODY}</main></div></form><div>Small print</div>",
        f"<ul>{LINKS}</ul><div>{'<br>'.join(PARAGRAPHS)}<ul>{LINKS}</ul></div>",
        f"<head><title>Title</title><div>{''.join(f'<p><b>{text}' for text in PARAGRAPHS)}</i></div>",
    ],
)
def test_extracts_only_article_text(page):
    assert extract_page_text(page).split("\n") == PARAGRAPHS


def test_density_selection_merges_split_article_and_headline():
    continuation = "".join(f"<p>{text}</p>" for text in PARAGRAPHS[:2])
    page = f"<h1>News</h1><div>{BODY}</div><div><ul>{LINKS}</ul></div><div>{continuation}</div><div>Share it</div>"
    assert extract_page_text(page).split("\n") == ["News", *PARAGRAPHS, *PARAGRAPHS[:2]]


def test_decodes_entities_normalizes_whitespace_and_splits_blocks():
    page = "<article><header><h1> A &amp;\n B </h1></header>"
    page += "<p>x<b>y</b> &lt;p&gt;\t&#233;<p>&nbsp;<ul><li>1<li><a>2</a></ul>z"
    assert extract_page_text(page) == "A & B\nxy <p> é\n1\n2\nz"


def test_handles_malformed_deeply_nested_and_long_pages():
    assert extract_page_text("<div>" * 20_000 + "deep" + "</span>" * 20_000) == "deep"
    assert extract_page_text("<![bogus]><p>text<!-- open") == "text"
    assert extract_page_text(f"<article>{BODY * 2000}").split("\n") == PARAGRAPHS * 2000


def test_deep_pages_with_many_elements_take_linear_time():
    depth = 30_000
    assert extract_page_text(
        "<li><ul>" + "<span>" * depth + "<li>x</li>" * depth
    ) == "\n".join("x" * depth)
    assert extract_page_text(
        "<article>" + "<div>" * depth + "<main>x</main>" * depth
    ) == "\n".join("x" * depth)


def test_decodes_character_references_of_any_length():
    page = f'<p title="&#{"9" * 5000};">a &#{"9" * 5000}; &#{"0" * 5000}233; &#{"0" * 5000};'
    assert extract_page_text(page) == "a \ufffd é \ufffd"


@pytest.mark.parametrize(
    "opening",
    [
        '<div class="content-sidebar-wrap"><article>',
        '<div><article class="post comments-open">',
        '<div id="nav-layout"><article class="share-enabled">',
    ],
)
def test_keeps_article_with_headline_despite_boilerplate_class_or_id(opening):
    comments = (
        f'<div class="comments"><article><h1>A reader</h1>{BODY * 3}</article></div>'
    )
    page = f"{opening}<h1>News</h1>{BODY}</article>{comments}</div>{BOILERPLATE}"
    assert extract_page_text(page).split("\n") == ["News", *PARAGRAPHS]


@pytest.mark.parametrize(
    "wrapper",
    [
        'div class="content-sidebar-wrap"',
        'div class="page-header-fixed" role="main"',
        'div class="sidebar" role="main"',
        'article class="post share-enabled"',
        'form action="/"',
    ],
)
def test_density_overrides_boilerplate_hint_on_wrapper(wrapper):
    article = f"<{wrapper}><h2>News</h2>{BODY}<div class='sidebar'>{BODY}</div></{wrapper.split()[0]}>"
    assert extract_page_text(f"{BOILERPLATE}{article}<div>Small print</div>").split(
        "\n"
    ) == ["News", *PARAGRAPHS]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_sources_code_and_sections_despite_boilerplate_keywords(tag):
    inner_html = (
        '<section id="related-work"><h2 id="navigation">Related</h2><p>Others.</p></section>'
        '<pre><span class="hljs-comment"># a</span> <span class="comment"># b</span></pre>'
        '<div class="share-buttons">Share</div><form><p>Join us.</p></form>'
        f"<h2>Sources</h2><ul>{LINKS}</ul>"
    )
    expected = [
        *PARAGRAPHS,
        "Related",
        "Others.",
        "# a # b",
        "Sources",
        *(f"Section {n}" for n in range(12)),
    ]
    assert (
        extract_page_text(f"{BOILERPLATE}<{tag}>{BODY}{inner_html}</{tag}>").split("\n")
        == expected
    )


def test_includes_preceding_headline_and_sibling_article():
    teaser = '<article><h3><a href="/">Another story</a></h3></article>'
    page = f"<main><h1>News</h1><article>{BODY * 2}</article><article><p>{PARAGRAPHS[0]}</article>{teaser}</main>"
    assert extract_page_text(page).split("\n") == [
        "News",
        *PARAGRAPHS * 2,
        PARAGRAPHS[0],
    ]


@pytest.mark.parametrize("tag", ["div", "main"])
def test_selects_parent_of_heading_as_main_content(tag):
    article = f"<{tag}><h2>A</h2><p>Lead.</p><div>{BODY}</div><div><p>Closing words.</p></div></{tag}>"
    assert extract_page_text(f"{article}<div>Small print</div>").split("\n") == [
        "A",
        "Lead.",
        *PARAGRAPHS,
        "Closing words.",
    ]


@pytest.mark.parametrize("name", ["disqus_thread", "latest-comments-feed"])
@pytest.mark.parametrize("outer", ["div", "main"])
def test_prefers_short_article_over_long_comments(name, outer):
    page = f'<{outer}><article><p>Short.</p></article><div id="{name}">{BODY * 9}</div></{outer}>'
    assert extract_page_text(page) == "Short."


POST = f"<b>A reader</b><p>{random_prose(7, 40)}</p>"


@pytest.mark.parametrize(
    "thread",
    [
        f"<section><h2>12 Comments</h2>{f'<div>{POST}</div>' * 12}<form><p>Reply</p></form></section>",
        f"<h3>Comments <span>(12)</span></h3><div><ol>{f'<li>{POST}' * 12}</ol></div>",
        f"<div><h3>12 responses to “News”</h3>{f'<div>{POST}</div>' * 12}</div>",
        f"<section><h2>Kommentare</h2><article>{BODY * 3}</article></section>",
        f'<section aria-label="Reader comments">{BODY * 3}</section><div aria-label="Advertisement">{BODY}</div>',
        f'<div itemprop="comment">{BODY * 3}</div>',
    ],
    ids=["counted", "listed", "titled", "nested", "labelled", "itemprop"],
)
@pytest.mark.parametrize(
    "layout",
    ["<main><article>{}</article>{}</main>", "<div>{}</div>{}", "<article>{}{}"],
)
def test_removes_comments_identified_only_by_heading_or_label(layout, thread):
    assert extract_page_text(layout.format(f"<h1>News</h1>{BODY}", thread)).split(
        "\n"
    ) == ["News", *PARAGRAPHS]


@pytest.mark.parametrize(
    "section, lines",
    [
        (
            "<p>Use a sign.</p><div><pre># a</pre><p>Like so.</p></div>",
            ["Use a sign.", "# a", "Like so."],
        ),
        (
            "<ul><li>Keep them <b>short</b><li>Keep them <b>true</b></ul>",
            ["Keep them short", "Keep them true"],
        ),
        (
            "<div><h3>Line</h3><p>One.</p></div><div><h3>Block</h3><p>Two.</p></div>",
            ["Line", "One.", "Block", "Two."],
        ),
    ],
)
def test_keeps_article_section_titled_comments(section, lines):
    assert extract_page_text(f"<article>{BODY}<h2>Comments</h2>{section}").split(
        "\n"
    ) == [*PARAGRAPHS, "Comments", *lines]


def test_comments_heading_does_not_remove_article_text():
    leading_count_page = (
        f"<article><h4>12 comments</h4><div>{BODY}</div><div>{BODY}</div>"
    )
    assert extract_page_text(leading_count_page).split("\n") == [
        "12 comments",
        *PARAGRAPHS * 2,
    ]
    inline_comments_page = f"<article>{BODY}<h2>Comments</h2>{f'<div>{POST}</div>' * 2}<h2>Update</h2>{BODY}"
    assert extract_page_text(inline_comments_page).split("\n") == [
        *PARAGRAPHS,
        "Update",
        *PARAGRAPHS,
    ]


class Element(NamedTuple):
    """Reference DOM node that computes density metrics directly from their definitions. Text nodes have no tag."""

    tag: str
    content: list | str

    def walk(self):
        return [self, *(node for child in self.children() for node in child.walk())]

    def children(self):
        return self.content if self.tag else []

    def html(self):
        return (
            f"<{self.tag}>{''.join(map(Element.html, self.content))}</{self.tag}>"
            if self.tag
            else self.content
        )

    def chars(self):
        return sum(len(node.content) for node in self.walk() if not node.tag)

    def link_chars(self):
        return (
            self.chars()
            if self.tag == "a"
            else sum(map(Element.link_chars, self.children()))
        )

    def density(self, page):
        chars = self.chars()
        link_chars = self.link_chars()
        tags = [node.tag for node in self.walk()[1:] if node.tag]
        if chars == link_chars:
            return 0
        link_ratio = max(page.link_chars() / page.chars(), 0.1)
        n_tags = len(tags) or 1
        base = math.log(
            chars / (chars - link_chars) * link_chars + link_ratio * chars + math.e
        )
        return (
            chars
            / n_tags
            * math.log(
                chars / (link_chars or 1) * n_tags / (tags.count("a") or 1), base
            )
        )

    def density_sum(self, page):
        return sum(child.density(page) for child in self.children())

    def best(self, page):
        candidates = [best for child in self.children() if (best := child.best(page))]
        candidates += (
            [self]
            if self.tag in ("body", "div") and self.chars() > self.link_chars()
            else []
        )
        return max(
            candidates, key=lambda candidate: candidate.density_sum(page), default=None
        )

    def dense(self, page, threshold, min_sum):
        if (
            self.density(page) < threshold
            or not (best := self.best(page))
            or best.density_sum(page) < min_sum
        ):
            return []
        return [
            best,
            *(
                node
                for child in self.children()
                for node in child.dense(page, threshold, min_sum)
            ),
        ]


def random_element(rng, tag, depth):
    if tag in ("p", "a"):
        return Element(tag, [Element("", "x" * rng.randint(2, 300))])
    tags = rng.choices(["p", "a", *["div"] * 2 * bool(depth)], k=rng.randint(1, 4)) + [
        "p"
    ] * (tag == "body")
    return Element(
        tag, [random_element(rng, child_tag, depth - 1) for child_tag in tags]
    )


def test_densities_and_selection_match_reference_on_random_trees():
    for seed in range(150):
        page = random_element(random.Random(seed), "body", 3)
        nodes, elements, best = (
            html_tree.parse(page.html()),
            page.walk(),
            page.best(page),
        )
        node_stats = html_extraction._compute_node_stats(nodes)
        assert [stats.density for stats in node_stats] == pytest.approx(
            [elem.density(page) for elem in elements]
        )
        assert [stats.density_sum for stats in node_stats] == pytest.approx(
            [elem.density_sum(page) for elem in elements]
        )
        assert elements[node_stats[0].best] is best

        threshold = min(
            elem.density(page)
            for elem in elements
            if any(node is best for node in elem.walk())
        )
        dense_indices = html_extraction._select_dense_elements(
            nodes, node_stats, threshold, 0.25
        )
        expected = page.dense(page, threshold, 0.25 * best.density_sum(page))
        assert {id(elements[index]) for index in dense_indices} == set(
            map(id, expected)
        )


def test_job_handles_edge_case_pages(spark, tmp_path):
    rows = [
        (1, None, None),
        (None, "u", "<p>é😀</p>"),
        (None, "u", "<p>é😀</p>"),
        (4, "v", BOILERPLATE),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert_same_rows(
        jobs.page_texts(spark, write_data_folder(tmp_path, pages=pages_df)).collect(),
        [
            (1, None, "", 0),
            (None, "u", "é😀", 2),
            (None, "u", "é😀", 2),
            (4, "v", "", 0),
        ],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "plain"),
        (4, BOILERPLATE),
        (5, "<p>twice"),
        (5, "<p>twice"),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "text long, html string").withColumnsRenamed(
            {"text": "page_id"}
        )
    )
    expected = [(1, ""), (2, ""), (None, "plain"), (4, ""), (5, "twice"), (5, "twice")]
    assert_same_rows(
        extract_main_text(pages_df.withColumn("text", pages_df.html))
        .select("page_id", "text")
        .collect(),
        expected,
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_job_extracts_article_elements_from_sample_data(spark, medium_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in jobs.read(spark, medium_dir, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in jobs.page_texts(spark, medium_dir).collect()
    } == expected


def test_density_selection_finds_sample_articles_without_semantic_tags(
    spark, medium_dir
):
    pages = [row.html for row in jobs.read(spark, medium_dir, "pages").collect()]

    def compute_match_rate(pattern):
        return sum(
            extract_page_text(re.sub(pattern, "div>", page)) == extract_page_text(page)
            for page in pages
        ) / len(pages)

    assert compute_match_rate("article>") == 1
    assert compute_match_rate('(article|nav|footer|div class="ad")>') > 0.9
