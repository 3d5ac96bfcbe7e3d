"""Column functions for lyrics text: character map, punctuation, markers, white space.

Everything here is a built-in Spark expression (``translate``, ``replace``,
``regexp_replace``, ``btrim``, ``md5``), so it runs inside whole-stage codegen
with no Python in the hot path. Each function passes NULL through.

The regular expressions are written for Java's regex engine (Spark) and need
no lookaround, so the same patterns also run on RE2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from versemill.functions.htmltree import STRIP_CHARS
from versemill.profile import DEFAULT_PROFILE, SiteProfile



def strip_ws(col: Column | str) -> Column:
    """Strip the full Python white-space set from both ends (``trim`` only drops U+0020)."""
    return F.btrim(_c(col), F.lit(STRIP_CHARS))


def replace_characters(col: Column | str, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Apply the profile's character map in one step.

    One-character targets and deletions become a single ``translate``; longer
    targets become ``replace`` calls. No target is also a key, so the order of
    the steps does not change the result.
    """
    src, dst, dele, multi = profile.translate_plan()
    out = F.translate(_c(col), src + dele, dst)
    for key, value in multi:
        out = F.replace(out, F.lit(key), F.lit(value))
    return out


# Punctuation rules, applied once each, in order, over the whole text.
PUNCTUATION_RULES = (
    (r"\.+(\n?)\z", "$1"),  # dots at the very end of the text, before an optional final LF
    (r" +\.", ".."),  # spaces before a dot: the dot is doubled, as the project always did
    (r" +,", ","),  # spaces before a comma
    (r" ([!?])", "$1"),  # one space before ! or ?
    (r"\n([!?])", "$1"),  # one LF before ! or ?
)

# Final space, apostrophe and blank-line rules.
WHITESPACE_RULES = (
    (r" {2,}", " "),  # runs of spaces
    (r"\A'+([^\p{L}\p{N}_]|\z)", "$1"),  # stray apostrophes opening the text (keeps "'t")
    (r" *\n *", "\n"),  # spaces around line breaks
    (r"\n{3,}", "\n\n"),  # at most one blank line
)


def _apply_rules(col: Column, rules) -> Column:
    for pattern, replacement in rules:
        col = F.regexp_replace(col, F.lit(pattern), F.lit(replacement))
    return col


def fix_punctuation(col: Column | str) -> Column:
    return _apply_rules(_c(col), PUNCTUATION_RULES)


def unify_markers(col: Column | str, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Unify chorus and verse marker spellings; the rest of each marker line stays."""
    return _apply_rules(_c(col), profile.marker_spellings())


def canonicalize_markers(col: Column | str, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Unify chorus/verse marker spellings, then cut the rest of each marker line."""
    return _apply_rules(_c(col), profile.marker_rules())


def tidy_whitespace(col: Column | str) -> Column:
    return _apply_rules(_c(col), WHITESPACE_RULES)


def lower_text(col: Column | str) -> Column:
    """Unicode default lower-casing without context.

    Spark's ``lower`` applies the final-sigma rule; mapping capital sigma to
    small sigma first makes every U+03A3 become U+03C3 while existing final
    sigmas stay as they are.
    """
    return F.lower(F.translate(_c(col), "Σ", "σ"))


def content_hash(col: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes."""
    return F.md5(_c(col))


def code_point_length(col: Column | str) -> Column:
    """Number of code points, LF and CR excluded (what a census counts)."""
    return F.char_length(F.translate(_c(col), "\n\r", ""))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# The strip set as a SQL expression, for the SQL versions of the jobs.
SQL_STRIP_CHARS = " || ".join(f"chr({ord(ch)})" for ch in STRIP_CHARS)
