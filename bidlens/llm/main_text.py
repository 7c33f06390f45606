"""Extract the main text of web pages by composite text density.

For every element of the page the density is its characters per tag, adjusted
for links: text inside links counts against it.  The densities of an element's
children are summed, and the subtree with the largest sum holds the main text.
From there the text grows outwards to everything around it, so that short
sections beside long ones are not lost.  Only blocks that are lists of links by
their density stay out: most of their text is in links, of which they have
``LINKS`` or more, and they are less dense than the whole page.

Elements that never hold main text (navigation, footers, forms, scripts ...)
and those whose class, id or role names such a part are left out before
densities are computed.  A name counts only as a whole: ``comments-area`` is such
a part, ``comments-open`` tells something about an article.  Null html gives an empty text, and so does a page
without text.  Broken nesting is repaired as browsers do in common cases:
blocks close an open paragraph, content closes an open head, and unknown end
tags and declarations are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from bidlens.llm.rows import map_rows

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p
    pre section summary table tbody td tfoot th thead title tr ul""".split())
#: Elements that never hold main text.
ASIDE = frozenset("""aside audio button canvas datalist dialog embed footer form head iframe input map menu meter nav
    noscript object progress script select style svg template textarea title video""".split())
#: Elements that may stand in a head.
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
LINKS = 3
_NAME = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav|navbar"
         r"|navigation|newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|signup|social|sponsor\w*"
         r"|subscribe|toolbar|widget)")
#: Words that only say that the name is that of a part of the page.
_PART = r"(?:area|bar|block|box|buttons?|container|icons?|inner|items?|links?|list|main|posts?|primary|secondary|section|site|wrap|wrapper)"
_ASIDE_NAMES = re.compile(rf"(?<!\S)(?:{_PART}[_-]+)*{_NAME}(?:[_-]+(?:{_NAME}|{_PART}))*(?!\S)", re.I)
_ASIDE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())


class _Node:
    """An element with its children and texts in page order, and the counts of its whole subtree."""

    __slots__ = ("tag", "parent", "parts", "aside", "chars", "tags", "link_chars", "link_tags", "density", "sum")

    def __init__(self, tag: str, parent: _Node | None, aside: bool = False):
        self.tag, self.parent, self.aside, self.parts = tag, parent, aside, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0


def _is_aside(tag: str, attributes: list[tuple[str, str | None]], inside_article: bool) -> bool:
    if tag in ASIDE or tag == "header" and not inside_article:
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    values = dict(attributes)
    return ("hidden" in values or (values.get("role") or "").lower() in _ASIDE_ROLES
            or bool(_ASIDE_NAMES.search(f"{values.get('class') or ''} {values.get('id') or ''}")))


class _Tree(HTMLParser):
    """Builds the tree of a page; character references are decoded on the way."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("html", None)
        self.open = Counter()       # elements above and at the current place, by tag

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>``, which browsers take for a comment."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def _leave(self, tags: frozenset[str] | set[str], within: frozenset[str] | set[str] = frozenset()) -> None:
        """Close the nearest open element of ``tags``, looking no further than ``within``."""
        if not any(self.open[t] for t in tags):
            return
        node, left = self.at, []
        while node.parent and node.tag not in tags and node.tag not in within:
            left.append(node.tag)
            node = node.parent
        if node.parent and node.tag in tags:
            self.at = node.parent
            self.open.subtract([*left, node.tag])

    def handle_starttag(self, tag, attributes):
        if tag == "body" or self.at.tag == "head" and tag not in _IN_HEAD:
            self._leave({"head"})
        if tag in ("html", "body"):
            return
        if tag in VOID:
            if tag in ("br", "hr"):
                self.at.parts.append("\n")
            return
        if tag in BLOCKS:
            self._leave({"p"}, {"td", "th", "button", "object"})
        if tag == "li":
            self._leave({"li"}, {"ul", "ol", "menu"})
        elif tag in ("td", "th", "tr"):
            self._leave({"td", "th"} if tag != "tr" else {"tr"}, {"table"})
        elif tag in ("dd", "dt"):
            self._leave({"dd", "dt"}, {"dl"})
        elif tag == "option":
            self._leave({"option"}, {"select"})
        made = _Node(tag, self.at, _is_aside(tag, attributes, bool(self.open["article"] or self.open["main"])))
        self.open[tag] += 1
        self.at.parts.append(made)
        self.at = made

    def handle_startendtag(self, tag, attributes):
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag):
        if tag not in ("html", "body"):
            self._leave({tag}, {"table", "article", "main"} - {tag} if tag not in BLOCKS else frozenset())

    def handle_data(self, data):
        if self.at.tag == "head" and not data.isspace():
            self._leave({"head"})
        self.at.parts.append(data)


def _in_order(root: _Node) -> list[_Node]:
    """All elements that may hold main text, parents before children."""
    found, open_nodes = [], [root]
    while open_nodes:
        node = open_nodes.pop()
        found.append(node)
        open_nodes += [p for p in node.parts if isinstance(p, _Node) and not p.aside]
    return found


def _density(chars: int, tags: int, link_chars: int, link_tags: int, whole: float) -> float:
    """Characters per tag, less for text in links; ``whole`` is the share of links in the page's text."""
    if not chars:
        return 0.0
    tags = max(1, tags)
    base = math.log(chars * link_chars / max(1, chars - link_chars) + whole * chars + math.e)
    ratio = chars / max(1, link_chars) * tags / max(1, link_tags)
    return chars / tags * math.log(max(ratio, 1.0 + 1e-9)) / base


def _is_link_list(node: _Node, threshold: float) -> bool:
    return node.tag in BLOCKS and node.link_tags >= LINKS and 2 * node.link_chars > node.chars and node.density < threshold


def _best(root: _Node) -> _Node:
    nodes = _in_order(root)
    for node in reversed(nodes):
        own = sum(len(p) - sum(map(str.isspace, p)) for p in node.parts if isinstance(p, str))
        node.chars += own
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    whole = root.link_chars / max(1, root.chars)
    for node in reversed(nodes):
        node.density = _density(node.chars, node.tags, node.link_chars, node.link_tags, whole)
        if node.parent:
            node.parent.sum += node.density
    best = max(nodes, key=lambda n: (n.sum or n.density, n.chars))
    while best.parent:
        for part in best.parent.parts:
            if isinstance(part, _Node) and part is not best and not part.aside:
                part.aside = _is_link_list(part, root.density)
        best = best.parent
    return best


def _text(node: _Node) -> str:
    """Text of a subtree: white space as single spaces, one space between blocks."""
    out, stack = [], [iter([node])]
    ends = [False]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if ends.pop():
                out.append("\n")
        elif isinstance(part, str):
            out.append(part)
        elif not part.aside:
            block = part.tag in BLOCKS
            if block:
                out.append("\n")
            stack.append(iter(part.parts))
            ends.append(block)
    return " ".join("".join(out).split())


def extract(html: str | None) -> str:
    """The main text of one page."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    return _text(_best(tree.root))


def extract_main_text(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per row: id, url, ``text`` and ``n_chars``, its number of code points."""
    types = [pages.schema[c].dataType.simpleString() for c in (id, url)]
    return map_rows(pages.select(id, url, html), lambda: lambda i, u, h: [(i, u, t := extract(h), len(t))],
                    f"{id} {types[0]}, {url} {types[1]}, text string, n_chars long")
