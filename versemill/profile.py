"""Site profile: where the fields of a page live and how its text is cleaned.

All sites built on the same content system share one profile, so the
default below fits every site in the crawl. A different layout, an extended
character map or other marker spellings are expressed as another profile and
passed to the extractors and cleaners.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# The project's fixed character map (26 entries), in its own order.
DEFAULT_CHAR_MAP: tuple[tuple[str, str], ...] = (
    ("\u201d", '"'),
    ("\u201c", '"'),
    ("\u2019", "'"),
    ("\u00b4", "'"),
    ("\u2018", "'"),
    ("`", "'"),
    ("\u201a", ","),
    ("\u201e", '"'),
    ("_", " "),
    ("\u2014", "-"),
    ("\u2013", "-"),
    ("\u2022", ""),
    ("\u00a9", ""),
    ("\u00a2", "'"),
    ("|", ""),
    ("\u00d7", "x"),
    ("\u2028", "\n"),
    ("\u00ad", ""),
    ("~", " "),
    ("{", ""),
    ("\\", ""),
    ("\u00a0", " "),
    ("\u00b2", "2"),
    ("\u2026", "..."),
    ("\u0153", "oe"),
    ("+", ""),
)

# Chorus and verse markers: (pattern, canonical spelling). Matching is
# case-insensitive with Unicode case folding, so dotted and dotless i count as i.
DEFAULT_MARKERS: tuple[tuple[str, str], ...] = (
    ("refr(?:e[iİı]?|[iİı])ng?(?: ?:)?", "Refrein"),
    ("[kc]o[eu]plet(?: ?:)?", "Couplet"),
)

# Metadata fields of an item page: (column, field name, field type).
DEFAULT_FIELDS: tuple[tuple[str, str, str], ...] = (
    ("tekst", "auteur", "text"),
    ("muziek", "componist", "text"),
    ("zang", "artiest", "text"),
    ("album", "album", "text"),
    ("plaats", "plaats", "list-text"),
)


@dataclass(frozen=True)
class SiteProfile:
    """Selectors, fields and cleaning rules of one family of sites."""

    index_path: str = "/glossary"
    page_param: str = "page"
    index_span_tag: str | None = "span"
    index_span_class: str | None = "views-summary views-summary-unformatted"
    pager_last_tag: str | None = "li"
    pager_last_class: str | None = "pager-last last"
    pager_list_class: str = "pager"
    title_tag: str | None = "h1"
    title_class: str | None = "title"
    body_tag: str | None = "div"
    body_class: str | None = "field field-name-body field-type-text-with-summary field-label-hidden"
    field_class_template: str = "field field-name-field-{name} field-type-{type} field-label-inline clearfix"
    field_items_class: str = "field-items"
    fields: tuple[tuple[str, str, str], ...] = DEFAULT_FIELDS
    char_map: tuple[tuple[str, str], ...] = DEFAULT_CHAR_MAP
    markers: tuple[tuple[str, str], ...] = DEFAULT_MARKERS
    # Item links of a listing page are the anchors of its first element of this tag.
    listing_container: str | None = "tbody"
    listing_class: str | None = None
    # Metadata values that have their own elements: (column, tag, classes). They replace ``fields``.
    values: tuple[tuple[str, str | None, str | None], ...] | None = None

    @property
    def field_columns(self) -> tuple[str, ...]:
        return tuple(c for c, _, _ in (self.fields if self.values is None else self.values))

    def field_selectors(self) -> tuple[tuple[str, tuple[tuple[str | None, str | None], ...]], ...]:
        """(column, selectors to follow from the page down to the value)."""
        if self.values is not None:
            return tuple((col, ((tag, classes),)) for col, tag, classes in self.values)
        return tuple(
            (col, (("div", self.field_class_template.format(name=n, type=t)), ("div", self.field_items_class)))
            for col, n, t in self.fields
        )

    def with_chars(self, extra: dict[str, str]) -> "SiteProfile":
        """A profile whose character map has ``extra`` entries added (or overridden)."""
        merged = dict(self.char_map)
        merged.update(extra)
        keys = set(merged)
        bad = [v for v in merged.values() if any(ch in keys for ch in v)]
        if bad:
            raise ValueError(f"character map outputs must not be keys: {bad!r}")
        return replace(self, char_map=tuple(merged.items()))

    def translate_plan(self) -> tuple[str, str, str, tuple[tuple[str, str], ...]]:
        """Split the map into (single-char keys, their targets, deleted keys, multi-char pairs)."""
        src, dst, dele, multi = [], [], [], []
        for key, value in self.char_map:
            if len(key) != 1:
                multi.append((key, value))
            elif value == "":
                dele.append(key)
            elif len(value) == 1:
                src.append(key)
                dst.append(value)
            else:
                multi.append((key, value))
        return "".join(src), "".join(dst), "".join(dele), tuple(multi)

    @classmethod
    def from_spec(cls, spec: dict) -> "SiteProfile":
        """Build a profile from plain data (as read from JSON).

        Known selector keys override the defaults; ``fields`` replaces the
        field list; ``extra_chars`` and ``extra_markers`` extend the character
        map and the marker rules. An unknown key is an error.
        """
        lists = ("fields", "values")
        extras = ("extra_chars", "extra_markers")
        unknown = set(spec) - (set(cls.__dataclass_fields__) - {"char_map", "markers"}) - set(extras)
        if unknown:
            raise ValueError(f"unknown profile keys: {sorted(unknown)}")
        prof = cls(**{k: v for k, v in spec.items() if k not in lists + extras})
        for name in lists:
            if spec.get(name) is not None:
                prof = replace(prof, **{name: tuple(tuple(f) for f in spec[name])})
        if spec.get("extra_chars"):
            prof = prof.with_chars(dict(spec["extra_chars"]))
        if spec.get("extra_markers"):
            prof = replace(prof, markers=prof.markers + tuple(tuple(m) for m in spec["extra_markers"]))
        return prof

    def marker_spellings(self) -> tuple[tuple[str, str], ...]:
        """Rules that unify the markers' spellings."""
        return tuple((f"(?iu){pattern}", canonical) for pattern, canonical in self.markers)

    def marker_line(self) -> str:
        """A marker (group 1) and the rest of its line (group 2), which the cleaning cuts."""
        return f"({'|'.join(canonical for _, canonical in self.markers)})([^\\n]*)"

    def marker_rules(self) -> tuple[tuple[str, str], ...]:
        return self.marker_spellings() + ((self.marker_line(), "$1"),)


DEFAULT_PROFILE = SiteProfile()
