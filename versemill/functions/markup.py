"""Spark columns for markup work that has no built-in expression.

HTML parsing and Unicode NFC are the only per-row Python steps of the
project. They run as Arrow-batched pandas UDFs; the literal tag
replacements around them stay JVM-side.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versemill.functions import pagemodel
from versemill.functions.htmltree import flat_nodes_text, markup_text, strip_ws
from versemill.functions.text import (
    canonicalize_markers,
    fix_punctuation,
    lower_text,
    replace_characters,
    tidy_whitespace,
)
from versemill.profile import DEFAULT_PROFILE, SiteProfile


def _map_strings(fn):
    def run(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else fn(v), na_action="ignore")

    return run


def _markup_text_stripped(fragment: str) -> str:
    return strip_ws(markup_text(fragment))


def _markup_text_nfc(fragment: str) -> str:
    return unicodedata.normalize("NFC", strip_ws(markup_text(fragment)))


def _nfc(text: str) -> str:
    return unicodedata.normalize("NFC", text)


_html_text_udf = F.pandas_udf(_map_strings(_markup_text_stripped), T.StringType())
_html_text_nfc_udf = F.pandas_udf(_map_strings(_markup_text_nfc), T.StringType())
_nfc_udf = F.pandas_udf(_map_strings(_nfc), T.StringType())
_flat_nodes_udf = F.pandas_udf(_map_strings(flat_nodes_text), T.StringType())


def _literal_markup(col: Column) -> Column:
    """Delete source LF and TAB; turn literal <p>, </p> and <br/> into LF."""
    out = F.translate(col, "\n\t", "")
    for tag in ("<p>", "</p>", "<br/>"):
        out = F.replace(out, F.lit(tag), F.lit("\n"))
    return out


def html_to_text(col: Column | str) -> Column:
    """Plain text of a stored lyrics fragment, with the project's markup quirks."""
    return _html_text_udf(_literal_markup(_c(col)))


def normalize_unicode(col: Column | str) -> Column:
    """Unicode canonical composition (NFC, not NFKC)."""
    return _nfc_udf(_c(col))


def flatten_text_nodes(col: Column | str) -> Column:
    """Stripped string nodes joined without separator, one LF per br element."""
    return _flat_nodes_udf(_c(col))


def markup_to_nfc_text(col: Column | str) -> Column:
    """html_to_text followed by NFC, fused into one Python pass."""
    return _html_text_nfc_udf(_literal_markup(_c(col)))


def clean_text(col: Column | str, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """The full lyrics cleaning, in the project's order (not lower-cased)."""
    text = markup_to_nfc_text(col)
    text = replace_characters(text, profile)
    text = fix_punctuation(text)
    text = canonicalize_markers(text, profile)
    return tidy_whitespace(text)


def corpus_text(col: Column | str, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Training text of stored lyrics: clean, lower-case; NULL for a missing body ('None')."""
    c = _c(col)
    return F.when(c.isNull() | (c == F.lit("None")), F.lit(None).cast("string")).otherwise(
        lower_text(clean_text(c, profile))
    )


# --------------------------------------------------------------------------- page parsing

ITEM_FIELDS = ("title", "tekst", "muziek", "zang", "album", "plaats")


def item_struct_type(profile: SiteProfile = DEFAULT_PROFILE) -> T.StructType:
    names = ("title",) + profile.field_columns + ("body_html",)
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def parse_item(html: Column | str, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Struct of (title, metadata fields..., body_html) for an item page."""
    schema = item_struct_type(profile)
    names = schema.fieldNames()

    def run(s: pd.Series) -> pd.DataFrame:
        rows = [
            pagemodel.item_page(v, profile) if isinstance(v, str) else dict.fromkeys(names)
            for v in s
        ]
        return pd.DataFrame(rows, columns=names)

    return F.pandas_udf(run, schema)(_c(html))


SPAN_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("cat_pos", T.IntegerType()),
            T.StructField("reason", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("href", T.StringType()),
            T.StructField("n_items", T.LongType()),
        ]
    )
)

LISTING_TYPE = T.StructType(
    [
        T.StructField("last_page", T.IntegerType()),
        T.StructField(
            "anchors",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("link_pos", T.IntegerType()),
                        T.StructField("href", T.StringType()),
                        T.StructField("title", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("pager_hrefs", T.ArrayType(T.StringType())),
    ]
)


@lru_cache(maxsize=1024)
def _profile_of(spec: str) -> SiteProfile:
    return SiteProfile.from_spec(json.loads(spec))


def _parse(page_rule, result: T.DataType, html: Column | str, profile: SiteProfile | Column) -> Column:
    """Applies a rule to each page, under one profile or a column of profiles (``from_spec`` data as JSON)."""
    if isinstance(profile, Column):
        by_row = F.udf(lambda v, spec: None if v is None else page_rule(v, _profile_of(spec)), result, useArrow=True)
        return by_row(_c(html), profile)
    return F.udf(lambda v: None if v is None else page_rule(v, profile), result, useArrow=True)(_c(html))


def parse_index(html: Column | str, profile: SiteProfile | Column = DEFAULT_PROFILE) -> Column:
    """Array of the index page's category spans (readable or with a reject reason)."""
    return _parse(pagemodel.index_spans, SPAN_TYPE, html, profile)


def parse_listing(html: Column | str, profile: SiteProfile | Column = DEFAULT_PROFILE) -> Column:
    """Struct of (last_page, anchors of the listing or NULL, pager hrefs)."""
    return _parse(pagemodel.listing_page, LISTING_TYPE, html, profile)


def page_type(profile: SiteProfile = DEFAULT_PROFILE) -> T.StructType:
    return T.StructType([T.StructField("spans", SPAN_TYPE), T.StructField("listing", LISTING_TYPE),
                         T.StructField("item", item_struct_type(profile))])


def parse_page(html: Column | str, is_index: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Struct of (spans, listing, item), for pages whose use isn't known yet; spans is NULL unless ``is_index``."""
    return F.udf(lambda v, index: None if v is None else pagemodel.whole_page(v, index, profile), page_type(profile),
                 useArrow=True)(_c(html), is_index)


def _named_values(html: str, profile: SiteProfile) -> dict:
    item = pagemodel.item_page(html, profile)
    fields = [{"name": name, "value": item[name]} for name in profile.field_columns]
    return {"title": item["title"], "fields": fields, "body_html": item["body_html"]}


def parse_named_values(html: Column | str, profile: SiteProfile | Column) -> Column:
    """Struct of (title, fields, body_html), for item pages whose fields differ by site."""
    return _parse(_named_values, "title string, fields array<struct<name:string,value:string>>, body_html string",
                  html, profile)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
