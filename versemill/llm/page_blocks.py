"""One web page as blocks of text inside parts, where a part is an element's whole subtree.

A page is scanned once, tag by tag, without building a tree: only the elements that lay a page out
(and those whose names tell what they hold) are kept open, each with a digest of all it contains.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

# A start or end tag, whose quoted attribute values may hold any character.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)([^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+)>""")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"\shidden(?=[\s=]|$)", re.I)

# Elements whose content is no markup; none of it is text for a reader.
RAW = frozenset("script style title textarea iframe noframes noembed xmp".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that lay out a page; each is a part.
PARTS = frozenset("article aside center details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
# Elements that start or end a block of text.
BLOCKS = PARTS | frozenset(
    "address blockquote body caption dd dt figcaption h1 h2 h3 h4 h5 h6 head hgroup hr html legend li p pre summary tbody td tfoot th thead tr".split())
# Elements that never hold an article's text; a header does inside an article.
ASIDE = frozenset("aside button canvas dialog footer form head menu nav noscript object select svg template".split())
# Words by which classes, ids and roles name what isn't the article, alone or as the first or last part of a name.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies dialog disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies search share sharing sidebar social sponsored subscribe widget".split())


class Part(NamedTuple):
    digest: int
    parent: int
    kind: str  # article, main, aside or other


class Page(NamedTuple):
    parts: list[Part]
    blocks: list[tuple[str, int]]  # text, and the innermost part that holds it (-1: none)


class _Open:
    __slots__ = ("name", "number", "kind", "content")

    def __init__(self, name: str, number: int, kind: str):
        self.name, self.number, self.kind, self.content = name, number, kind, [name]


def _names_aside(attributes: str) -> bool:
    for match in _NAMED.finditer(attributes):
        for name in "".join(filter(None, match.groups())).lower().split():
            words = re.split("[-_]+", name)
            if ASIDE_NAMES.intersection((words[0], words[-1])) and words[0] not in ("with", "has", "no"):
                return True
    return bool(_HIDDEN.search(attributes))


class _Reader:
    def __init__(self):
        self.parts: list[Part | None] = []
        self.blocks: list[tuple[str, int]] = []
        self.open: list[_Open] = []
        self.names: Counter[str] = Counter()  # of the open parts
        self.text: list[str] = []

    def end_block(self) -> None:
        if self.text:
            text = " ".join(unescape("".join(self.text)).split())
            self.text.clear()
            if text:
                self.blocks.append((text, self.open[-1].number if self.open else -1))
                if self.open:
                    self.open[-1].content.append(text)

    def tag(self, end: str, name: str, attributes: str, html: str, at: int) -> int:
        """Takes in one tag and returns where to read on."""
        name = name.lower()
        if name == "br":
            self.text.append(" ")
        elif name in BLOCKS or name in ASIDE:
            self.end_block()
        if end:
            if self.names.get(name):
                self.end_block()
                self.end(name)
        elif name in RAW:
            found = re.compile(f"</{name}\\b[^>]*>", re.I).search(html, at)
            return found.end() if found else len(html)
        elif name not in VOID:
            self.start(name, attributes)
        return at

    def start(self, name: str, attributes: str) -> None:
        if name in ("p", "li") and self.open and self.open[-1].name == name:
            self.close()  # its end tag may be left out
        marked = name in ASIDE or bool(attributes) and name not in ("html", "body") and _names_aside(
            attributes) or name == "header" and not (self.names["article"] or self.names["main"])
        # An element within its like is kept open too, so that their end tags aren't mixed up.
        if marked or name in PARTS or self.names.get(name):
            aside = marked or bool(self.open) and self.open[-1].kind == "aside"
            self.end_block()
            self.open.append(_Open(name, len(self.parts), "aside" if aside else name if name in ("article", "main") else "other"))
            self.names[name] += 1
            self.parts.append(None)

    def end(self, name: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].name == name:
                while len(self.open) > depth:
                    self.close()
                return

    def close(self) -> None:
        part = self.open.pop()
        self.names[part.name] -= 1
        digest = int.from_bytes(blake2b("\0".join(part.content).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
        self.parts[part.number] = Part(digest, self.open[-1].number if self.open else -1, part.kind)
        if self.open:
            self.open[-1].content.append(f"\1{digest}")


def read_page(html: str) -> Page:
    """The parts and text blocks of a page, in page order; markup of any kind is read without an error.

    Inside a block, character references are decoded, white space (line breaks included) becomes one space, and
    the ends are trimmed. Comments and the content of scripts, styles and titles give no text.
    """
    page, at, opened = _Reader(), 0, html.find("<")
    while opened >= 0 and (closed := html.find(">", opened)) >= 0:
        if opened > at:
            page.text.append(html[at:opened])
        if tag := _TAG.match(html, opened):
            at = page.tag(*tag.groups(), html, tag.end())
        elif html.startswith("<!--", opened):
            closed = html.find("-->", opened + 4)
            at = closed + 3 if closed >= 0 else len(html)
        elif html[opened + 1] in "/!?" or html[opened + 1].isalpha():
            at = closed + 1
        else:  # no markup
            page.text.append("<")
            at = opened + 1
        opened = html.find("<", at)
    page.text.append(html[at:])
    page.end_block()
    while page.open:
        page.close()
    return Page(page.parts, page.blocks)
