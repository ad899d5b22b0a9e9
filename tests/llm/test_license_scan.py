"""License scan against plain search.  All texts are made up for the tests."""

import re

from goalline.llm import license_scan

SCHEMA = "doc_id long, text string, labels string, n_words int"
MIT = next(text for text, label in license_scan.NOTICES.items() if label == "mit")


def _plain(text):
    words = re.findall(r"[a-z0-9\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_equal_plain_search(spark):
    texts = ["Released under the MIT License.", "x CC BY-NC 4.0, cc by nc cc by nc", None, "", "cc by", "mit license", "under the MIT",
             "Été © under_the-MIT\nlicense; Apache License, Version 2.0 " + "word " * 5000 + "(CC-BY/NC)", "cc by nc " * 3000,
             "under the the mit license", "\x00cc\x00by\x00nc\x00"]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0]), (0, "another text of the same id, cc by nc")]
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in rows], SCHEMA)
    got = license_scan.scan_licenses(docs)
    assert sorted(map(str, (tuple(r)[:6] for r in got.collect()))) == sorted(str((i, *_plain(t))) for i, t in rows)


def test_notices_are_found_with_small_changes_and_lone_runs_are_not(spark):
    words = MIT.split()
    changed = " ".join([*words[:12], "very", *words[12:20], *words[21:]])
    docs = spark.createDataFrame([(0, f"Before it. {MIT} After it.", "", 0), (1, f"Before it. {changed} After it.", "", 0),
                                  (2, " ".join(words[:15]), "", 0), (3, " ".join(reversed(words)), "", 0),
                                  (4, "under the GNU General Public License, version 2 or 3", "", 0)], SCHEMA)
    rows = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert [rows[i].labels for i in range(5)] == ["mit", "mit", "", "", "gpl-2"]
    assert rows[0].score == 1 and 0.9 <= rows[1].score < 1 and 0 < rows[2].score < 0.9 and rows[3].score == 0
    assert {rows[i].n_base for i in range(5)} == {0}


def test_empty_table(spark):
    assert license_scan.scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_of_a_folder(spark, tmp_path):
    spark.createDataFrame([(1, "Licensed under CC BY-NC 4.0.", "", 0)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    rows = license_scan.document_licenses(spark, str(tmp_path)).collect()
    assert [r.asDict() for r in rows] == [dict(doc_id=1, n_words=7, n_base=1, first_word=2, last_word=2, base_labels="cc-by-nc",
                                               labels="cc-by-nc", score=1.0)]
