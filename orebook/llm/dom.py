"""A lenient HTML parser that builds a flattened DOM tree."""

import re
from collections import Counter
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain a single block of text.
PARAGRAPHS = HEADINGS.union(
    "address caption dd dt figcaption legend li p pre summary".split()
)
# Elements that contain other blocks.
CONTAINERS = frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header"
    " hgroup main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
BLOCKS = PARAGRAPHS | CONTAINERS | {"hr"}

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# A misnested end tag for one of these elements does not close the current paragraph.
_FORMATTING = frozenset(
    "a b big code em font i s small span strike strong tt u".split()
)
# Python raises when parsing very long integers, which are not valid code points anyway.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{1000,};?")
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCKS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}


class Page(HTMLParser):
    """A parsed page, with its elements and text stored as lists in document order.

    Element 0 is the body and parents always precede their children, so a tree of any depth can be
    traversed without recursion. `texts` holds a (parent element index, text) pair per text node,
    with None as the text at the end of a block. One `<br>` becomes a space, and a second
    consecutive one ends the block.
    """

    def __init__(self, html: str):
        super().__init__()
        self.tags: list[str] = ["body"]
        self.attributes: list[dict[str, str | None]] = [{}]
        self.parents: list[int] = [0]
        self.texts: list[tuple[int, str | None]] = []
        self._open = [0]
        self._n_open = Counter()
        self._after_break = False
        self.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCKS:
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            self._end_sibling(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.texts.append((self._open[-1], None if self._after_break else " "))
            self._after_break = True
        self.tags.append(tag)
        self.attributes.append(dict(attrs))
        self.parents.append(self._open[-1])
        if tag not in _VOID:
            self._open.append(len(self.tags) - 1)
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.texts.append((0, None))
        elif self.tags[self._open[-1]] in PARAGRAPHS and tag in _FORMATTING:
            return
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag = self.tags[self._open.pop()]
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        self.texts.append((self._open[-1], data))
        self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` sections as browsers do. The standard parser raises on most of them."""
        return self.parse_bogus_comment(i, report)

    def _end_sibling(self, siblings: set[str], boundaries: set[str]) -> None:
        if not any(self._n_open[tag] for tag in siblings):
            return
        open_tags = (self.tags[element] for element in reversed(self._open))
        nearest = next(tag for tag in open_tags if tag in siblings or tag in boundaries)
        if nearest in siblings:
            self.handle_endtag(nearest)
