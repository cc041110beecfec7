"""Main text extraction from HTML using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and few links. The element with the highest sum of child
densities is selected as the article. Other parts qualify if their density is at least the minimum
density on the path from the article to the body.
"""

import math
import re
from functools import cached_property
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from orebook.llm.batches import map_texts
from orebook.llm.dom import BLOCKS, CONTAINERS, HEADINGS, PARAGRAPHS, Page

# Elements whose content is not rendered as body text.
NON_RENDERED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Tags, ARIA roles and class or id tokens that indicate boilerplate. Density alone cannot
# distinguish a long notice or a user comment from the article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies reply share sharing side"
    " sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Lower bound on the page's link share. The density's logarithm degenerates without links.
MIN_LINK_SHARE = 0.1
# Containers that are embedded in body text rather than forming a complete article.
INSET_TAGS = frozenset("blockquote dl figure ol tbody ul".split())
# Density sum multipliers for nodes within `<article>` or `<main>`, and for nodes with an `<h1>`.
DECLARED_WEIGHT = 4
TITLE_WEIGHT = 2
# Minimum share of the best density sum required for an additional article part.
MIN_PART_SHARE = 0.3
# A container within the article is a menu if links make up at least this share of its text.
MENU_LINK_SHARE = 0.7

# Captures class or id tokens, skipping layout modifiers such as "has-sidebar".
_NAME_WORD = re.compile(r"\b(?:has|no|with)[-_]\S+|([A-Z]+(?![a-z])|[A-Z]?[a-z]+)")


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add each page's article text as `text_col`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Markup may be malformed or arbitrarily nested. Null, empty
    and boilerplate-only pages yield an empty string. Rows are processed independently, including
    duplicates. Ties between equally dense containers go to the first one.
    """
    return pages.withColumn(
        text_col, map_texts(html_col, _extract_main_text_batch, "string")
    )


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_article_text(html) for html in pages.to_pylist()], pages.type
    )


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(html)
    nodes = _score_nodes(page)
    for part in _find_article_parts([node for node in nodes if node.chars]):
        part.is_content = True
    for node in nodes[1:]:
        node.is_content |= (
            node.parent.is_content and node.is_shown and not node.is_menu()
        )
    fragments = (
        text
        for element, text in page.texts
        if text is None or nodes[element].is_content
    )
    runs = groupby(fragments, lambda text: text is not None)
    blocks = (" ".join("".join(run).split()) for is_text, run in runs if is_text)
    return "\n\n".join(filter(None, blocks))


class _Node:
    """A DOM element with its subtree counts and derived density scores."""

    def __init__(self, tag: str, parent: "_Node | None"):
        self.tag, self.parent = tag, parent
        self.article = self if tag == "article" else parent and parent.article
        self.is_declared = tag in ("article", "main") or bool(
            parent and parent.is_declared
        )
        self.is_linked = bool(parent and parent.is_linked)
        self.depth = parent.depth + 1 if parent else 0
        self.is_shown = True
        self.is_content = False
        self.has_title = False
        self.paragraphs: list[_Node] = []
        self.own_chars = self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.density_sum = 0.0
        self.peak = self

    def score(self) -> float:
        """Return the weighted density sum, or -1 for non-containers such as a single paragraph."""
        if self.tag not in CONTAINERS:
            return -1.0
        return (
            self.density_sum
            * DECLARED_WEIGHT**self.is_declared
            * TITLE_WEIGHT**self.has_title
        )

    @cached_property
    def prose_chars(self) -> int:
        """The number of characters directly in this element or in its child paragraphs."""
        return self.own_chars + sum(paragraph.chars for paragraph in self.paragraphs)

    def is_menu(self) -> bool:
        is_mostly_links = (
            self.link_tags > 1 and self.link_chars >= MENU_LINK_SHARE * self.chars
        )
        return is_mostly_links and self.tag in CONTAINERS


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_share: float
) -> float:
    """Compute characters per tag, weighted to favor subtrees with few links."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_penalty = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_share * chars
    )
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    return chars / tags * math.log(inverse_link_ratio, math.log(link_penalty + math.e))


def _score_nodes(page: Page) -> list[_Node]:
    """Build a node per element with its density, density sum and best-scoring subtree node."""
    nodes = [_Node("body", None)]
    wrappers = _find_content_wrappers(page)
    for element in range(1, len(page.tags)):
        node = _Node(page.tags[element], nodes[page.parents[element]])
        attributes = page.attributes[element]
        node.is_linked |= node.tag == "a" and "href" in attributes
        node.is_shown = node.parent.is_shown and node.tag not in NON_RENDERED_TAGS
        if node.is_shown and element not in wrappers:
            node.is_shown = not _is_boilerplate(node, attributes)
        nodes.append(node)
    for element, text in page.texts:
        if text:
            nodes[element].own_chars += len(text.strip())

    bottom_up_nodes = [node for node in reversed(nodes) if node.is_shown]
    for node in bottom_up_nodes:
        node.chars += node.own_chars
        node.link_chars += node.own_chars * node.is_linked
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + 1
            parent.link_tags += node.link_tags + (node.tag == "a")
            if node.tag in PARAGRAPHS and node.chars > 2 * node.link_chars:
                parent.paragraphs.append(node)
                parent.has_title |= node.tag == "h1" and parent.chars > node.chars

    link_share = max(MIN_LINK_SHARE, nodes[0].link_chars / max(nodes[0].chars, 1))
    for node in bottom_up_nodes:
        counts = node.chars, node.tags, node.link_chars, node.link_tags
        node.density = composite_density(*counts, link_share)
        if not node.is_linked:
            # Treat text directly inside the element as an additional child.
            node.density_sum += composite_density(node.own_chars, 0, 0, 0, link_share)
        if node.score() >= node.peak.score():
            node.peak = node
        if (parent := node.parent) and node.chars:
            parent.density_sum += node.density
            if parent.peak is parent or node.peak.score() >= parent.peak.score():
                parent.peak = node.peak
    return nodes


def _find_content_wrappers(page: Page) -> set[int]:
    """Find elements exempt from boilerplate detection, such as a form wrapping the whole page.

    These contain either `<main>`, or an `<h1>` and most of the page's text.
    """
    chars = [0] * len(page.tags)
    for element, text in page.texts:
        if text and page.tags[element] not in NON_RENDERED_TAGS:
            chars[element] += len(text.strip())
    with_main = {element for element, tag in enumerate(page.tags) if tag == "main"}
    with_title = {element for element, tag in enumerate(page.tags) if tag == "h1"}
    for element in range(len(page.tags) - 1, 0, -1):
        parent = page.parents[element]
        chars[parent] += chars[element]
        for matches in (with_main, with_title):
            if element in matches:
                matches.add(parent)
    return with_main | {
        element for element in with_title if 2 * chars[element] > chars[0]
    }


def _is_boilerplate(node: _Node, attributes: dict[str, str | None]) -> bool:
    tokens = {node.tag}
    if attributes:
        style = (attributes.get("style") or "").replace(" ", "").lower()
        if "hidden" in attributes or "display:none" in style:
            return True
        if node.tag in BLOCKS and node.tag not in HEADINGS:
            class_and_id = (
                f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
            )
            tokens.update(word.lower() for word in _NAME_WORD.findall(class_and_id))
    return (
        node.tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or not BOILERPLATE_WORDS.isdisjoint(tokens)
        or ("header" in tokens and not node.is_declared)
    )


def _find_article_parts(nodes: list[_Node]) -> list[_Node]:
    """Select the article's parts from the best containers under sufficiently dense nodes.

    The threshold is the minimum density on the path from the root to the best-scoring container.
    """
    if not nodes or nodes[0].peak.score() <= 0:
        return [node for node in nodes if node.article is node and not node.is_menu()]
    best = ancestor = nodes[0].peak
    threshold = best.density
    while ancestor := ancestor.parent:
        threshold = min(threshold, ancestor.density)
    dense_nodes = {nodes[0]}
    for node in nodes:
        if node.parent in dense_nodes and node.density >= threshold:
            dense_nodes.add(node)
    peaks = {
        best,
        *(
            node.peak
            for node in dense_nodes
            if _is_article_continuation(node.peak, best)
        ),
    }
    content_roots = {peak.article or _find_enclosing_content(peak) for peak in peaks}
    # A title or lead paragraph may be a sibling of the content it belongs to.
    parents = {
        root.parent for root in content_roots if root.depth > 1 and not root.article
    }
    return [
        *content_roots,
        *(paragraph for parent in parents for paragraph in parent.paragraphs),
    ]


def _is_article_continuation(node: _Node, best: _Node) -> bool:
    """Return whether a container continues the article, as opposed to e.g. a comment list."""
    is_similar = (node.tag, node.depth, node.is_declared) == (
        best.tag,
        best.depth,
        best.is_declared,
    )
    is_prose = 2 * node.prose_chars > node.chars
    return (
        is_similar
        and is_prose
        and node.density_sum >= MIN_PART_SHARE * best.density_sum
    )


def _find_enclosing_content(node: _Node) -> _Node:
    """Return the ancestor whose body text encloses `node`, or `node` itself if there is none."""
    while node.parent:
        is_within_prose = (
            node.parent.prose_chars >= MIN_PART_SHARE * node.chars and node.depth > 1
        )
        if node.tag not in INSET_TAGS and not is_within_prose:
            break
        node = node.parent
    return node
