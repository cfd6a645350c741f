"""Parse an HTML page into block-level elements and their text blocks."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary tr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main "
    "menu nav ol section table td th ul".split()
)
_IGNORED_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|"
    r"cookies?|footer|masthead|menu|nav|navbar|navigation|newsletter|notice|promo|related|share|"
    r"sidebar|sponsored)(?![a-z])"
)
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")
# Deeper elements share the tree node of their ancestor at this depth. Their text is kept.
_MAX_NODE_DEPTH = 48


def fingerprint(text: str) -> int:
    """Return a signed 64-bit hash of ``text``."""
    digest = hashlib.blake2b(text.encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element in a parsed page.

    Attributes:
        path: Node ids from the root of the site tree to this element. Sibling paragraphs of the
            same kind share a node; containers are also distinguished by position.
        furniture: Whether the markup identifies it as boilerplate, such as a menu or an ad.
        children: Child counts by kind, in order of appearance. Defines the element's style.
    """

    tag: str
    path: tuple[int, ...]
    parent: Element | None = None
    furniture: bool = False
    in_article: bool = False
    unseen: bool = False
    children: dict[str, int] = field(default_factory=dict)


class Page(HTMLParser):
    """A parsed page with its ``elements`` (parents first) and text ``blocks`` in document order.

    Character references are decoded and whitespace within a block is collapsed. Unmatched start
    and end tags are tolerated. ``site`` is the root of every path.
    """

    def __init__(self, html: str, site: int) -> None:
        super().__init__()
        self.elements = [Element("", (site,))]
        self.blocks: list[tuple[Element, str]] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._text = []
        # HTMLParser raises on overlong numeric character references and unknown marked sections.
        # Treat them as replacement characters and comments respectively, as browsers do.
        self.feed(
            _OVERLONG_CHARREF_PATTERN.sub("&#xFFFD;", html).replace("<![", "<! [")
        )
        self.close()
        self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._text.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if tag in ("br", "hr"):
            self._end_block()
        elif tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._push(self._element(tag, attributes))
        elif tag in _IGNORED_TAGS or ("hidden" in attributes and tag not in _VOID_TAGS):
            self._push(Element(tag, self._open[-1].path, self._open[-1], unseen=True))

    def handle_endtag(self, tag: str) -> None:
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        labels = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        kind = f"{tag} {re.sub('[0-9]+', '', labels)}".strip() if labels else tag
        parent.children[kind] = parent.children.get(kind, 0) + 1
        sibling_index = parent.children[kind] if tag in _CONTAINER_TAGS else 0
        path = (*parent.path, fingerprint(f"{parent.path[-1]} {kind} {sibling_index}"))[
            :_MAX_NODE_DEPTH
        ]
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or (not parent.in_article and "header" in kind.split())
            or (
                tag != "main" and bool(_BOILERPLATE_NAME_PATTERN.search(labels.lower()))
            )
        )
        if tag == "main" or (
            tag == "h1" and self._open_tags["article"] and not self._open_tags["aside"]
        ):
            # Ancestors of the article are not boilerplate, even a form or a "with-sidebar" div.
            for ancestor in self._open[:_MAX_NODE_DEPTH]:
                ancestor.furniture = False
        in_article = parent.in_article or tag in ("article", "main")
        return Element(
            tag,
            path,
            parent,
            is_boilerplate,
            in_article,
            parent.unseen or "hidden" in attributes,
        )

    def _push(self, element: Element) -> None:
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            element = self._open[-1]
            while element.unseen:
                element = element.parent
            self.blocks.append((element, text))
        self._text.clear()
