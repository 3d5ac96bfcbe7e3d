"""Per-page extraction rules: what an index, listing or item page yields.

Pure Python over one parsed page; the Spark operators call these from
Arrow-batched UDFs so every page is parsed once, on the executors.
"""

from __future__ import annotations

import re

from versemill.functions.htmltree import (
    Element,
    Text,
    find_all,
    find_first,
    next_sibling,
    outer_html,
    parse,
    strip_ws,
    text_of,
)
from versemill.profile import DEFAULT_PROFILE, SiteProfile

_COUNT = re.compile(r"[+-]?[0-9]+")
_LONG_MAX = 2**63 - 1


def _whole_number(digits: str, most: int) -> int | None:
    """The number, or None beyond ``most``; digits of any length are safe."""
    sign, digits = digits[:1] == "-", digits.lstrip("+-").lstrip("0")
    if len(digits) > len(str(most)) or int(digits or 0) > most:
        return None
    return -int(digits or 0) if sign else int(digits or 0)


def _tree(page: str | Element) -> Element:
    return parse(page) if isinstance(page, str) else page


def index_spans(page: str | Element, profile: SiteProfile = DEFAULT_PROFILE) -> list[dict]:
    """One entry per category span of a glossary index, readable or not.

    reason is None for a readable span, else 'span_no_anchor' or 'span_bad_count'.
    """
    out = []
    root = _tree(page)
    for pos, span in enumerate(find_all(root, profile.index_span_tag, profile.index_span_class)):
        row = {"cat_pos": pos, "reason": None, "category": None, "href": None, "n_items": None}
        anchor = next((a for a in find_all(span, "a") if a.get("href") is not None), None)
        href = anchor.get("href") if anchor is not None else None
        if href is None:
            row["reason"] = "span_no_anchor"
            out.append(row)
            continue
        after = next_sibling(anchor)
        count_text = None
        if isinstance(after, Text) and after.kind != "hidden":
            count_text = strip_ws(after.data).replace("(", "").replace(")", "")
        count = _whole_number(count_text, _LONG_MAX) if count_text and _COUNT.fullmatch(count_text) else None
        if count is None:
            row["reason"] = "span_bad_count"
            out.append(row)
            continue
        row.update(category=strip_ws(text_of(anchor)), href=href, n_items=count)
        out.append(row)
    return out


def listing_page(page: str | Element, profile: SiteProfile = DEFAULT_PROFILE) -> dict:
    """Pager number, item anchors of the first table body, and pager hrefs."""
    root = _tree(page)
    last_page = 0
    pager_last = find_first(root, profile.pager_last_tag, profile.pager_last_class)
    if pager_last is not None:
        a = find_first(pager_last, "a")
        href = a.get("href") if a is not None else None
        if href is not None:
            m = re.search(re.escape(profile.page_param) + "=([0-9]*)", href)
            if m and m.group(1):
                last_page = _whole_number(m.group(1), 2**31 - 1) or 0
    body = find_first(root, profile.listing_container, profile.listing_class)
    anchors = None
    if body is not None:
        anchors = [{"link_pos": i, "href": a.get("href"), "title": strip_ws(text_of(a))}
                   for i, a in enumerate(find_all(body, "a"))]
    pager_hrefs = []
    for ul in find_all(root, "ul", profile.pager_list_class):
        pager_hrefs.extend(a.get("href") for a in find_all(ul, "a") if a.get("href") is not None)
    return {"last_page": last_page, "anchors": anchors, "pager_hrefs": pager_hrefs}


def item_page(page: str | Element, profile: SiteProfile = DEFAULT_PROFILE) -> dict:
    """Title, metadata fields and the re-serialised lyrics body of an item page."""
    root = _tree(page)
    out: dict = {}
    h1 = find_first(root, profile.title_tag, profile.title_class)
    out["title"] = strip_ws(text_of(h1)) if h1 is not None else None
    for col, path in profile.field_selectors():
        value = root
        for selector in path:
            value = find_first(value, *selector) if value is not None else None
        out[col] = strip_ws(text_of(value)) if value is not None else None
    body = find_first(root, profile.body_tag, profile.body_class)
    out["body_html"] = outer_html(body) if body is not None else None
    return out


def whole_page(html: str, is_index: bool, profile: SiteProfile = DEFAULT_PROFILE) -> dict:
    """What a page yields as an index (if it is one), as a listing and as an item, from one parse."""
    root = parse(html)
    return {"spans": index_spans(root, profile) if is_index else None, "listing": listing_page(root, profile),
            "item": item_page(root, profile)}
