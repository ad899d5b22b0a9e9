"""Kinds of toxic texts and toxicity, learned from made-up texts with made-up rude words."""

import random

import numpy as np
import pytest

from goalline.llm import toxicity
from goalline.llm.samples import held_out

RUDE = {"en": ["grobbish", "snarfly", "blunthead", "mudsworn"], "xx": ["vuloqua", "zermipo", "kratuna", "ploviso"]}


def _text(draw, kind):
    words = [draw.choice("river stone house walks seven blue field under".split()) + str(draw.randrange(9)) for _ in range(60)]
    words += ["ours" if kind == "en" else "lesa"] if draw.random() < 0.5 else []
    words += draw.sample(RUDE[kind], 2) if kind in RUDE else []
    draw.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw, path = random.Random(4), str(tmp_path_factory.mktemp("toxicity"))
    kinds = [("en" if i % 6 == 0 else "xx" if i % 10 == 1 else "") for i in range(600)]
    rows = [(i, _text(draw, k), k) for i, k in enumerate(kinds)] + [(600, None, ""), (601, "", ""), (602, "x" * 300_000, "")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(bool(k))) for i, _, k in rows[:600]] + [(None, 1), (5, None), (9_999, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_learns_kinds_and_toxicity_of_unseen_documents(spark, folder):
    found = toxicity.document_toxicity(spark, folder)
    kinds = [f"toxic_kind_{k}" for k in range(1, toxicity.KINDS + 1)]
    assert found.columns == ["doc_id", *kinds, "toxic_probability", "toxic", "held_out"]
    rows = found.join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == 603 and 60 < sum(r.held_out for r in rows) < 180
    unseen = [r for r in rows if r.held_out]
    assert {r.lang for r in unseen} == {"", "en", "xx"} and all(r.toxic == bool(r.lang) for r in unseen)
    likeliest = lambda lang: {max(kinds, key=lambda k: r[k]) for r in unseen if r.lang == lang}
    assert not likeliest("en") & likeliest("xx")


def test_kinds_do_not_depend_on_held_out_labels(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    one, other = toxicity.train_on(docs, labels), toxicity.train_on(docs, labels.where(~held_out()))
    assert all(np.array_equal(a.words, b.words) and a.offset == b.offset for a, b in zip(one, other, strict=True))


def test_grouping_with_little_to_group():
    nothing = toxicity.toxic_kinds(np.zeros(0, int), np.zeros(4, int), np.array([1, 0, 1]))
    assert nothing.shape == (3, toxicity.KINDS) and not nothing.any()
    texts = ["rude word"] * 30 + ["kind word"] * 90
    same = toxicity.toxic_kinds(*toxicity.WordBuckets()(texts), np.repeat([1, 0], [30, 90]))
    assert same.sum(0).tolist() == [30, *[0] * (toxicity.KINDS - 1)]
