"""Page trees with the features by which main text and boilerplate differ."""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
# Elements whose text is never part of a page's main text.
SILENT = set("button head iframe noscript object script select style svg template textarea title".split())
# What can stand in a head; anything else ends it and begins the body.
IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())
# What closes an open paragraph or item when it begins.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "body", "html"}
TAGS = "html body article main section div p h1 h2 h3 h4 ul ol li table td blockquote pre figure nav header footer aside form a span".split()
# Words of class, id and role attributes, by the part of a page that they name.
NAMES = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tabs toolbar",
    "edge": "header masthead banner topbar footer bottom copyright contentinfo colophon",
    "side": "sidebar aside side rail widget widgets complementary secondary",
    "advert": "ad ads adv advert adverts advertisement adsense sponsor sponsored promo promotion promoted",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay dialog disclaimer privacy",
    "comments": "comment comments reply replies respond response discussion disqus commentlist",
    "form": "form newsletter subscribe subscription signup login search contact",
    "social": "share sharing social related recommended recommendations more popular trending tags meta byline",
    "main": "article content main post entry story body text page wrapper container prose hentry",
}
GROUP = {word: i for i, words in enumerate(NAMES.values()) for word in words.split()}
MEASURES = ["log_chars", "page_share", "link_density", "chars_per_element", "depth", "siblings", "place", "sibling_share", "stops", "paragraphs", "own_chars", "in_main", "in_other"]
FEATURES = [*TAGS, *NAMES, *MEASURES]


class Element:
    __slots__ = ("tag", "attrs", "parent", "depth", "children", "own", "chars", "linked", "stops", "elements", "paragraphs")

    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.depth = parent.depth + 1 if parent else 0
        self.children: list[int] = []
        self.own = self.chars = self.linked = self.stops = self.paragraphs = 0
        self.elements = 1


class Page(HTMLParser):
    """Elements of a page in document order, and its text as (element number or None for a break, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        root = Element("html", [], None)
        self.elements, self.open, self.text, self.silent = [root], [0], [], 0
        self.opened = Counter()  # open elements by tag, so that end tags without a partner cost nothing
        self.feed(html)
        self.close()
        self._measure()

    def _end_head(self):
        while self.elements[self.open[-1]].tag == "head":
            self._pop(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_head()
        if tag in ("html", "body") and len(self.open) <= 2:
            self.elements[0].attrs = self.elements[0].attrs + attrs
            return
        if tag not in INLINE:
            self.text.append((None, ""))
            self._imply_ends(tag)
        if tag in VOID:
            return
        parent = self.open[-1]
        self.elements.append(Element(tag, attrs, self.elements[parent]))
        self.elements[parent].children.append(len(self.elements) - 1)
        self.open.append(len(self.elements) - 1)
        self.opened[tag] += 1
        self.silent += tag in SILENT

    def _imply_ends(self, tag):
        ends = CLOSES.get(tag, set()) | ({"p"} if tag != "br" else set())
        if not any(self.opened[t] for t in ends):
            return
        for at in range(len(self.open) - 1, 0, -1):
            own = self.elements[self.open[at]].tag
            if own in ends:
                self._pop(at)
                return
            if own in SCOPES or own not in INLINE and tag not in CLOSES:
                return

    def _pop(self, at):
        for i in self.open[at:]:
            self.opened[self.elements[i].tag] -= 1
            self.silent -= self.elements[i].tag in SILENT
        del self.open[at:]

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.text.append((None, ""))
        if not self.opened[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.elements[self.open[at]].tag == tag:
                self._pop(at)
                return

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        if not self.silent:
            self.text.append((self.open[-1], data))
            self.elements[self.open[-1]].own += len(data.strip())
            self.elements[self.open[-1]].stops += sum(map(data.count, ".,;?!"))

    def _measure(self):
        for e in reversed(self.elements):
            e.chars += e.own
            if e.tag == "a":
                e.linked = e.chars
            e.paragraphs += e.tag == "p"
            if e.parent:
                for name in ("chars", "linked", "stops", "elements", "paragraphs"):
                    setattr(e.parent, name, getattr(e.parent, name) + getattr(e, name))

    def features(self) -> list[list[float]]:
        """One row of FEATURES for each element."""
        total, rows, inside = max(1, self.elements[0].chars), [], {}
        places = {c: (i, len(e.children), max(self.elements[k].chars for k in e.children))
                  for e in self.elements if e.children for i, c in enumerate(e.children)}
        for number, e in enumerate(self.elements):
            names = [0.0] * len(NAMES)
            for key, value in e.attrs:
                if value and key in ("class", "id", "role"):
                    for word in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower()):
                        if word in GROUP:
                            names[GROUP[word]] = 1.0
            main, other = inside.get(id(e.parent), (0.0, 0.0))
            main = max(main, names[-1], float(e.tag in ("article", "main")))
            other = max(other, *names[:-1], float(e.tag in ("nav", "header", "footer", "aside", "form")))
            inside[id(e)] = main, other
            place, siblings, largest = places.get(number, (0, 1, e.chars))
            chars = max(1, e.chars)
            rows.append([*(float(e.tag == t) for t in TAGS), *names, math.log1p(e.chars), e.chars / total, e.linked / chars,
                         e.chars / e.elements, float(e.depth), float(siblings), place / siblings, e.chars / max(1, largest),
                         100 * e.stops / chars, float(e.paragraphs), math.log1p(e.own), main, other])
        return rows
