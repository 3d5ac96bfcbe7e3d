"""Golden cases of the lyrics cleaning, each rule pinned by a small input."""

import pytest
from pyspark.sql import functions as F

from versemill.functions import markup
from versemill.functions import text as tx

# (what it pins, input fragment, expected clean text before lower-casing); the fragments
# are made up for the tests.
GOLDEN = [
    ("paragraphs; R1 only at the end", "<div><p>Hi!<br/>Yes.</p><p>No...</p></div>", "Hi!\nYes.\n\nNo"),
    ("source newlines and tabs fuse words", "one\ntwo\tsix", "onetwosix"),
    ("p with attributes opens no line", '<p class="x">a</p><p class="x">b</p>', "a\nb"),
    ("raw br is no line break", "a<br>b", "ab"),
    ("entities decode once", "a &amp; b &lt;i&gt; &amp;lt;", "a & b <i> &lt;"),
    ("comments vanish", "a<!-- c -->b", "ab"),
    ("no-break spaces; R9", "&nbsp;a&nbsp;&nbsp;b&nbsp;", "a b"),
    ("NFC", "e\u0301", "é"),
    ("map: quotes", "a”“„’´‘`¢‚b", "a\"\"\"''''',b"),
    ("map: others", "a_b~c—–×²\u2028œ…d", "a b c--x2\noe...d"),
    ("map: deletions", "a•©|\u00ad{\\+b", "ab"),
    ("map: survivors", "}Œ\u200b", "}Œ\u200b"),
    ("map runs before R1", "a…", "a"),
    ("R1 before a final newline", "a.\u2028•", "a\n"),
    ("R1 leaves a trailing space", "a .", "a "),
    ("no final strip", "_a_", " a "),
    ("R2 doubles the dot", "a . b", "a.. b"),
    ("R3 takes all spaces, R4 one", "a  , b  ! c ?", "a, b ! c?"),
    ("R5 takes one newline", "a<br/>!<br/><br/>?", "a!\n?"),
    ("R6-R8", "REFRENG : (2x)<br/>la<br/>Koeplet 2: hey", "Refrein\nla\nCouplet"),
    ("no word boundary; refrain stays", "sing refreintjes now<br/>refrain 2", "sing Refrein\nrefrain 2"),
    ("R8 runs through CR", "Refrein x\ry<br/>z", "Refrein\nz"),
    ("R10 keeps an elision", "'t is", "'t is"),
    ("R10 backtracks", "''t is", "'t is"),
    ("R10 knows Unicode letters", "'é", "'é"),
    ("R10 only at the start", "'' a<br/>'<br/>b", " a\n'\nb"),
    ("R11 and R12", "a <br/> <br/><br/><br/> b", "a\n\nb"),
    ("dotted capital I in a marker", "REFRİNG", "Refrein"),
    ("empty", "", ""),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [(i, src) for i, (_, src, _) in enumerate(GOLDEN)] + [(len(GOLDEN), None)]
    df = spark.createDataFrame(rows, "i int, html string")
    out = df.select("i", markup.clean_text(F.col("html")).alias("text")).collect()
    return {r["i"]: r["text"] for r in out}


@pytest.mark.parametrize("i", range(len(GOLDEN)), ids=[g[0] for g in GOLDEN])
def test_clean_text_golden(cleaned, i):
    assert cleaned[i] == GOLDEN[i][2]


def test_null_passes_through(cleaned):
    assert cleaned[len(GOLDEN)] is None


def test_corpus_text_lowercases_without_context(spark):
    # U+0130 lowers to i + U+0307; capital sigma always to small sigma; 'None' is a missing body.
    df = spark.createDataFrame([("ΑΣ İ",), ("None",), (None,)], "t string")
    got = [r[0] for r in df.select(markup.corpus_text(F.col("t"))).collect()]
    assert got == ["ασ i\u0307", None, None]


def test_flatten_text_nodes(spark):
    df = spark.createDataFrame([("<p> a <b>b</b><br> c </p>",), ("x<!-- note -->y<BR/>z",)], "t string")
    got = [r[0] for r in df.select(markup.flatten_text_nodes(F.col("t"))).collect()]
    assert got == ["ab\nc", "xnotey\nz"]


def test_content_hash(spark):
    df = spark.createDataFrame([("abc",), (None,)], "t string")
    got = [r[0] for r in df.select(tx.content_hash(F.col("t"))).collect()]
    assert got == ["900150983cd24fb0d6963f7d28e17f72", None]


def test_custom_map_adds_entries(spark):
    from versemill.profile import DEFAULT_PROFILE

    prof = DEFAULT_PROFILE.with_chars({"\u200b": "", "Œ": "OE", "ÿ": "y"})
    df = spark.createDataFrame([("a\u200bb Œuf ÿ …",)], "t string")
    assert df.select(tx.replace_characters(F.col("t"), prof)).first()[0] == "ab OEuf y ..."


def test_custom_map_rejects_outputs_that_are_keys():
    from versemill.profile import DEFAULT_PROFILE

    with pytest.raises(ValueError):
        DEFAULT_PROFILE.with_chars({"x": "_"})


def test_strip_set_is_python_whitespace():
    allws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    assert sorted(tx.STRIP_CHARS) == sorted(allws)
