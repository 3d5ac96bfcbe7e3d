"""Per-row HTML helpers on top of the standard library's ``html.parser``.

These run inside Arrow-batched pandas UDFs, one page or fragment per call.
Parsing follows the lenient tree building the project has always relied on:
tag and attribute names are lower-cased, void elements never hold children,
an end tag closes everything opened after its most recent match (and is
ignored when there is none), and unclosed elements end with their parent.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose contents are not page text.
HIDDEN_TEXT_TAGS = frozenset(("script", "style"))
# Elements whose white space is kept as written.
PRESERVE_WS_TAGS = frozenset(("pre", "textarea"))
ASCII_SPACE = " \n\t\x0c\r"
# Python's str.strip() white space: U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
STRIP_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_TOKENS = re.compile(r"\S+")


def strip_ws(s: str) -> str:
    return s.strip(STRIP_CHARS)


def _collapse_blank(data: str) -> str:
    """A text node of only ASCII white space shrinks to one LF (if it has one) or one space."""
    if data and not data.strip(ASCII_SPACE):
        return "\n" if "\n" in data else " "
    return data


class _MarkupParser(HTMLParser):
    """The standard parser, for markup of any kind: it never raises on what a page holds."""

    def __init__(self):
        super().__init__(convert_charrefs=True)

    def updatepos(self, i, j):
        """Line numbers aren't used; counting them takes time on every tag."""
        return j

    def parse_marked_section(self, i, report=1):
        """A marked section of an unknown kind is a comment up to the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)


# --------------------------------------------------------------------------- text only


class _TextCollector(_MarkupParser):
    """Streams the page text: every text node outside scripts, styles and comments."""

    def __init__(self):
        super().__init__()
        self.parts: list[str] = []
        self._buf: list[str] = []
        self._hidden = False
        self._preserve = 0

    def _flush(self):
        if self._buf:
            data = "".join(self._buf)
            self._buf.clear()
            if not self._hidden:
                self.parts.append(data if self._preserve else _collapse_blank(data))

    def handle_starttag(self, tag, attrs):
        self._flush()
        if tag in HIDDEN_TEXT_TAGS:
            self._hidden = True
        elif tag in PRESERVE_WS_TAGS:
            self._preserve += 1

    def handle_startendtag(self, tag, attrs):
        self._flush()

    def handle_endtag(self, tag):
        self._flush()
        if tag in HIDDEN_TEXT_TAGS:
            self._hidden = False
        elif tag in PRESERVE_WS_TAGS and self._preserve:
            self._preserve -= 1

    def handle_data(self, data):
        self._buf.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()
        if data.startswith("CDATA["):
            self.parts.append(data[6:])


def markup_text(fragment: str) -> str:
    """Concatenated text of a fragment, entities decoded once, blank nodes collapsed."""
    p = _TextCollector()
    p.feed(fragment)
    p.close()
    p._flush()
    return "".join(p.parts)


class _NodeWalker(_MarkupParser):
    """Stripped string nodes (comments and script text included) and one LF per br."""

    def __init__(self):
        super().__init__()
        self.parts: list[str] = []
        self._buf: list[str] = []

    def _flush(self):
        if self._buf:
            self.parts.append(strip_ws("".join(self._buf)))
            self._buf.clear()

    def handle_starttag(self, tag, attrs):
        self._flush()
        if tag == "br":
            self.parts.append("\n")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._flush()

    def handle_data(self, data):
        self._buf.append(data)

    def handle_comment(self, data):
        self._flush()
        self.parts.append(strip_ws(data))

    def handle_decl(self, decl):
        self._flush()
        self.parts.append(strip_ws(decl))

    def handle_pi(self, data):
        self._flush()
        self.parts.append(strip_ws(data))

    def unknown_decl(self, data):
        self._flush()
        self.parts.append(strip_ws(data[6:] if data.startswith("CDATA[") else data))


def flat_nodes_text(fragment: str) -> str:
    p = _NodeWalker()
    p.feed(fragment)
    p.close()
    p._flush()
    return "".join(p.parts)


# --------------------------------------------------------------------------- tree


class Element:
    __slots__ = ("name", "attrs", "children", "parent")

    def __init__(self, name, attrs, parent):
        self.name = name
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def get(self, key, default=None):
        for k, v in self.attrs:
            if k == key:
                return v
        return default

    def classes(self) -> list[str]:
        return _TOKENS.findall(self.get("class") or "")


class Document(Element):
    """The root of a parsed page. It knows its elements by tag, in document order, so a search by tag passes over no others."""

    __slots__ = ("by_tag",)

    def __init__(self):
        super().__init__("#document", [], None)
        self.by_tag: dict[str, list[Element]] = {}


class Text:
    """A string node. kind: text, hidden (script/style), comment, decl, pi or cdata."""

    __slots__ = ("data", "kind", "parent")

    def __init__(self, data, kind, parent):
        self.data = data
        self.kind = kind
        self.parent = parent


class _TreeBuilder(_MarkupParser):
    def __init__(self):
        super().__init__()
        self.root = Document()
        self._stack = [self.root]
        self._buf: list[str] = []

    def _flush(self):
        if self._buf:
            top = self._stack[-1]
            kind = "hidden" if top.name in HIDDEN_TEXT_TAGS else "text"
            top.children.append(Text("".join(self._buf), kind, top))
            self._buf.clear()

    def _element(self, tag, attrs):
        seen: dict[str, int] = {}
        clean: list[list[str]] = []
        for k, v in attrs:
            v = "" if v is None else v
            if k in seen:
                clean[seen[k]][1] = v  # a repeated attribute keeps its place, last value wins
            else:
                seen[k] = len(clean)
                clean.append([k, v])
        parent = self._stack[-1]
        el = Element(tag, [(k, v) for k, v in clean], parent)
        parent.children.append(el)
        self.root.by_tag.setdefault(tag, []).append(el)
        return el

    def handle_starttag(self, tag, attrs):
        self._flush()
        el = self._element(tag, attrs)
        if tag not in VOID_TAGS:
            self._stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._flush()
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        self._flush()
        for i in range(len(self._stack) - 1, 0, -1):
            if self._stack[i].name == tag:
                del self._stack[i:]
                break

    def handle_data(self, data):
        self._buf.append(data)

    def _special(self, data, kind):
        self._flush()
        top = self._stack[-1]
        top.children.append(Text(data, kind, top))

    def handle_comment(self, data):
        self._special(data, "comment")

    def handle_decl(self, decl):
        self._special(decl, "decl")

    def handle_pi(self, data):
        self._special(data, "pi")

    def unknown_decl(self, data):
        if data.startswith("CDATA["):
            self._special(data[6:], "cdata")
        else:
            self._special(data, "decl")


def parse(html: str) -> Element:
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    b._flush()
    return b.root


def iter_elements(node: Element):
    """Descendant elements in document order."""
    stack = list(reversed(node.children))
    while stack:
        n = stack.pop()
        if isinstance(n, Element):
            yield n
            stack.extend(reversed(n.children))


def matching(node: Element, tag: str | None = None, classes: str | None = None):
    """Descendants with the tag and classes: one class may be any of the element's, several must be its whole list."""
    want = (classes or "").split()
    for el in node.by_tag.get(tag, ()) if tag and isinstance(node, Document) else iter_elements(node):
        if tag is None or el.name == tag:
            if not want or el.classes() == want or (len(want) == 1 and want[0] in el.classes()):
                yield el


def find_first(node: Element, tag: str | None = None, classes: str | None = None):
    return next(matching(node, tag, classes), None)


def find_all(node: Element, tag: str | None = None, classes: str | None = None):
    return list(matching(node, tag, classes))


def text_of(node: Element) -> str:
    """All descendant text (comments, scripts and styles give none), no separator."""
    out = []
    stack = list(reversed(node.children))
    while stack:
        n = stack.pop()
        if isinstance(n, Element):
            stack.extend(reversed(n.children))
        elif n.kind in ("text", "cdata"):
            out.append(n.data)
    return "".join(out)


def next_sibling(node) -> object | None:
    siblings = node.parent.children
    i = next(i for i, s in enumerate(siblings) if s is node)
    return siblings[i + 1] if i + 1 < len(siblings) else None


def _escape_text(s: str) -> str:
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def outer_html(node: Element) -> str:
    """Re-serialise an element: lower-case names, double-quoted attributes, ``<br/>``."""
    out: list[str] = []
    todo: list = [node]  # nodes to write and end tags to close, so that no nesting is too deep
    while todo:
        _write(todo.pop(), out, todo)
    return "".join(out)


def _write(node, out, todo):
    if isinstance(node, str):
        out.append(node)
        return
    if isinstance(node, Text):
        if node.kind == "text":
            out.append(_escape_text(node.data))
        elif node.kind == "hidden":
            out.append(node.data)
        elif node.kind == "comment":
            out.append(f"<!--{node.data}-->")
        elif node.kind == "cdata":
            out.append(f"<![CDATA[{node.data}]]>")
        elif node.kind == "pi":
            out.append(f"<?{node.data}>")
        else:
            out.append(f"<!{node.data}>")
        return
    out.append("<" + node.name)
    for k, v in node.attrs:
        if k == "class":
            v = " ".join(_TOKENS.findall(v))
        out.append(f' {k}="{_escape_text(v).replace(chr(34), "&quot;")}"')
    if node.name in VOID_TAGS and not node.children:
        out.append("/>")
        return
    out.append(">")
    todo.append(f"</{node.name}>")
    todo.extend(reversed(node.children))
