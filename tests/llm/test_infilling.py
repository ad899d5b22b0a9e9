"""Fill-in-the-middle examples against plain slicing.  All texts are made up for the tests."""

import hashlib
import random

import pytest

from goalline.llm import infilling

SCHEMA = "doc_id long, text string, form string, n string"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _plain(doc_id, text):
    text = text or ""
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, _sha(text), _sha(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, _sha(f"<S>{suffix}<P>{prefix}<M>{middle}"), _sha(text)
    return n, "psm", a, b - a, _sha(f"<P>{prefix}<S>{suffix}<M>{middle}"), _sha(text)


def test_examples_equal_plain_slicing(spark, tmp_path):
    draw = random.Random(4)
    texts = ["".join(draw.choices("ab <PSM>é日😀\n\0", k=draw.choice([0, 1, 2, 5, 60]))) for _ in range(150)]
    texts += [None, "a<P>b", "<<S", "<S", "x" * infilling.FRAME_CHARS, "😀é" * 150_000, "a" * infilling.FRAME_CHARS + "<M>"]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    spark.createDataFrame([(i, t, "old", "old") for i, t in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = infilling.document_infilling(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str((i, *_plain(i, t))) for i, t in rows)


def test_cutting_leaves_other_frames_as_they_are(monkeypatch):
    monkeypatch.setattr(infilling, "FRAME_CHARS", 10)
    codec = infilling.Codec()
    text = infilling.FramedText(codec.frames("".join(map(str, range(40)))))
    opened = []
    codec.text = lambda data, read=codec.text: opened.append(data) or read(data)
    pieces = list(text.pieces(codec, 5, 62))
    assert sum(n for n, _ in pieces) == 57 and opened == [text.data[0], text.data[6]]
    assert [d for _, d in pieces[1:-1]] == text.data[1:6]


@pytest.mark.parametrize("start", range(4))
def test_marks_are_found_across_frames(monkeypatch, start):
    monkeypatch.setattr(infilling, "FRAME_CHARS", 2)
    codec = infilling.Codec()
    whole = "<<S<S>a<S>"
    assert infilling.FramedText(codec.frames(whole)).find(codec, "<S>", start) == whole.find("<S>", start)


def test_empty_table(spark):
    framed = infilling.frame_texts(spark.createDataFrame([], SCHEMA))
    assert infilling.example_digests(infilling.fill_in_middle(framed)).count() == 0
