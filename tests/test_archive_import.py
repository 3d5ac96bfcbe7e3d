"""Legacy archive files, read line by line in small blocks and as whole documents."""

import json

import pytest

from versemill.sources.archive_json import read_archive_json, read_indented_archives

FIELDS = ("title", "tekst", "muziek", "zang", "album", "plaats")


def _archive(site, categories):
    # Titles and texts are made up for the test.
    odd = ["false", False, 'say "hi": [', "line\nbreak\\", "a,", "é\u2028\u0085", ""]
    links, count = {}, []
    for c, size in enumerate(categories):
        category = f'{c} "x": {{'
        count.append({category: [size + 1, f"https://{site}/c{c}"]})
        links[category] = [
            {f: odd[(i + k) % len(odd)] for k, f in enumerate(FIELDS)}
            | {"lyrics": "None" if i % 5 == 0 else f"<p>{i}</p>\n,", "link": f"https://{site}/{c}/{i}"} for i in range(size)]
    return {"count": count, "links": links}


def test_indented_archives_in_blocks(spark, tmp_path):
    for site, categories in (("a.example", [3, 0, 90, 1]), ("b.example", [7]), ("c.example", [])):
        (tmp_path / f"{site}.json").write_text(json.dumps(_archive(site, categories), ensure_ascii=False, indent=4))
    whole = [sorted(map(tuple, t.collect()), key=repr) for t in read_archive_json(spark, str(tmp_path))]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        blocks = [sorted(map(tuple, t.collect()), key=repr) for t in read_indented_archives(spark, str(tmp_path))]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(whole[0]) == 101 and len(whole[1]) == 5
    assert blocks == whole


def test_an_archive_that_ends_early_fails(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps(_archive("a.example", [9]), indent=4)[:-200])
    with pytest.raises(Exception, match="ends early|not a line"):
        read_indented_archives(spark, str(tmp_path))[0].collect()


def test_a_missing_archive_gives_no_rows(spark, tmp_path):
    assert [t.count() for t in read_indented_archives(spark, str(tmp_path / "none.json"))] == [0, 0]
