"""Text, page and vector operators against brute force, on small tables with odd rows.

All texts, pages and vectors are made up for the tests.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from goalline import session
from goalline.llm import (bpe, main_text, mixing, near_vectors, ngram_join, page_blocks, quality_classifier,
                          quality_rules, suffix_arrays, token_files, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, score string, token_ids string"


def _prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(["the", "of", "house", "river", "Stone,", "été", "walks.", "blue", "seven"]) + str(r.randrange(60))
                    for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base, long = _prose(1, 300), _prose(2, 6000)
    near = base.replace(base.split()[150], "changed", 1)
    return [base, base, near, near, long, _prose(3, 40) + " " + base[200:900], "", None, " \n\t ", "one", "a b", "A B",
            "ab" * 600, "line\nline\n" * 30 + "#$%", "Don't <|endoftext|> ΑΣ 日本語😀 x\x00y"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"src{i % 3}", "old", "old") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _grams(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def test_encoding_equals_the_library(docs, empty, texts):
    definition = bpe.tokenizer_definition("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    rows = bpe.encode_and_decode(docs, definition).where("doc_id is not null").collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == want
        assert r.decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.encode_and_decode(empty, definition).count() == 0


def test_token_files_round_trip(spark, docs, empty, texts):
    definition = bpe.tokenizer_definition("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    folder = session.work_dir(spark, "token-test")
    token_files.write_tokens(docs, folder, definition, end_id=2)
    rows = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 0, *range(1, len(texts))]
    start = 0
    for r in rows:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        want = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, np.frombuffer(r.token_ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)
    folder = session.work_dir(spark, "token-test")
    token_files.write_tokens(empty, folder, definition, end_id=2)
    assert token_files.read_tokens(spark, folder).count() == 0


@pytest.mark.parametrize("n, same, of", [(3, 90, 100), (5, 8, 10)])
def test_similar_documents(docs, empty, texts, n, same, of):
    sets = [_grams(t, n) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a & b and of * len(a & b) >= same * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = ngram_join.ngram_components(docs, n, same, of).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows) == Counter(
        [(i, len(s), group[i]) for i, s in enumerate(sets)] + [(0, len(sets[0]), 0), (None, len(_grams("no id", n)), None)])
    assert ngram_join.ngram_components(empty, n, same, of).count() == 0


@pytest.mark.parametrize("same, of", [(90, 100), (8, 10)])
def test_similar_sets_keep_a_common_fragment(spark, same, of):
    random = np.random.default_rng(3)
    fresh = lambda n: random.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2)
    sets, pairs = [], []
    for n in [*range(1, 60), 200, 1000, 5000]:
        for _ in range(10):
            both = fresh(n)
            spare = n * (of - same) // same  # as many other n-grams as two similar sets may have
            left = random.integers(0, spare + 1)
            more = fresh(spare)
            two = [np.unique(np.concatenate([both, m])) for m in (more[:left], more[left:])]
            if not np.array_equal(*two):
                pairs.append((len(sets), len(sets) + 1))
                # Others that have a part of the same order make some fragments more frequent.
                parts = [two[0][two[0] < 2 * int(random.integers(0, 1 << 63))] for _ in range(random.integers(0, 4))]
                sets += [*two, *(np.concatenate([p, fresh(len(two[0]) - len(p))]) for p in parts)]
    rows = [(i, keys.view(np.int64).tolist(), spares)
            for i, (keys, spares) in enumerate(ngram_join.fragment_keys(np.sort(s), same, of) for s in sets)]
    table = spark.createDataFrame(rows, "row long, keys array<long>, spares array<long>")
    group = list(range(len(sets)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in ngram_join.meetings(table).collect():
        group[root(a)] = root(b)
    assert pairs and all(root(a) == root(b) for a, b in pairs)


def test_a_family_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    words = _prose(5, 200).split()
    chain = [" ".join(words[:i] + [f"new{i}"] + words[i + 1:]) for i in range(0, 200, 8)]
    docs = spark.createDataFrame(list(enumerate([" ".join(words), *chain])), "doc_id long, text string")
    assert {r.component_id for r in ngram_join.ngram_components(docs, 3, 90, 100).collect()} == {0}


@pytest.mark.parametrize("contexts", [2000, 2])
def test_repeated_strings_go(docs, empty, texts, monkeypatch, contexts):
    monkeypatch.setattr(suffix_arrays, "SHARD_CONTEXTS", contexts)
    rows = [*texts, texts[0], "no id"]
    data = [(t or "").encode() for t in rows]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    want = Counter()
    for t, d in zip(rows, data, strict=True):
        gone = {k for i in range(len(d) - 199) if seen[d[i:i + 200]] > 1 for k in range(i, i + 200)}
        want[t, bytes(b for i, b in enumerate(d) if i not in gone)] += 1
    assert Counter((r.text, bytes(r.kept)) for r in suffix_arrays.remove_repeats(docs).collect()) == want
    assert suffix_arrays.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("contexts", [2000, 2])
def test_one_copy_of_repeated_strings_stays(spark, docs, texts, monkeypatch, contexts):
    monkeypatch.setattr(suffix_arrays, "SHARD_CONTEXTS", contexts)
    shared = _prose(7, 80)
    more = [f"{_prose(20 + i, 30)} {shared}{'éèêë'[i % 4]} {_prose(40 + i, 30)}" for i in range(8)]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(more, 100)), "doc_id long, text string"))
    order = {r.text: r.h for r in rows.select("text", F.xxhash64("text").alias("h")).collect() if r.text}
    first = {}
    for t in sorted(order, key=order.get):
        for i in range(len(d := t.encode()) - 199):
            first.setdefault(d[i:i + 200], (t, i))
    got = suffix_arrays.remove_repeats(rows, keep_first=True).collect()
    assert len(got) == rows.count()
    for r in got:
        d = (r.text or "").encode()
        gone = {k for i in range(len(d) - 199) if first[d[i:i + 200]] != (r.text, i) for k in range(i, i + 200)}
        at = 0
        for c in r.text or "":
            size = len(c.encode())
            if not gone.issuperset(range(at, at + size)):
                gone.difference_update(range(at, at + size))
            at += size
        assert bytes(r.kept) == bytes(b for i, b in enumerate(d) if i not in gone)
    assert sum(shared.encode() in bytes(r.kept) for r in got) == 1


def test_the_corpus_keeps_a_shared_passage_once(spark):
    shared = _prose(8, 100)
    rows = [(0, f"{_prose(50, 60)} {shared}"), (1, f"{shared} {_prose(51, 60)}"), (2, shared)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    left = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert sum(shared in r.text for r in left) == 1
    assert {0, 1} <= {r.doc_id for r in left} and all(r.n_chars == len(r.text) for r in left)


def test_different_texts_under_one_id_stay(spark):
    a, b, c = _prose(60, 100), _prose(61, 100), _prose(62, 100)
    rows = [(1, a), (1, b), (1, b), (2, b + " end"), (3, c), (4, None), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, left)) == Counter([(1, a), (1, b), (3, c), (4, None), (None, a)])


def test_quality_rules(docs, empty, texts):
    for r in quality_rules.quality_verdicts(docs).where("doc_id is not null").collect():
        text = texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = {k for i in range(len(w) - 4) if runs[tuple(w[i:i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_divergent_text_is_rejected(spark):
    rows = [(i, " ".join(["the old house of the river and the stone"] * 1 + [_prose(i, 150)]), "en") for i in range(40)]
    rows.append((40, " ".join(f"XQ{i}ZZ" for i in range(200)), "en"))
    kept = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [r.doc_id for r in kept.where("not kept").collect()] == [40]


def test_text_without_common_words_is_rejected(spark):
    r = random.Random(4)
    plain = ["house", "river", "stone", "walks", "blue", "seven", "tree", "cold"]
    text = lambda words, n: " ".join(r.choice(words) + ("" if i % 8 else " " + r.choice(["the", "of", "and"])) for i in range(n))
    without = lambda n: " ".join(r.choice(plain) + r.choice("abcdefgh") for _ in range(n))
    rows = [(i, text([w + c for w in plain for c in "abcdefgh"], 150), "en") for i in range(40)]
    rows += [(40, without(150), "en"), (41, without(60), "en"), (42, without(20), "en")]
    # In a language that hardly uses the common words, texts without them are usual.
    rows += [(100 + i, without(150) + (" the" if i == 0 else ""), "xx") for i in range(40)]
    kept = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(r.doc_id for r in kept.where("not kept").collect()) == [40, 41]


def test_near_vectors(spark):
    random = np.random.default_rng(1)
    base = random.normal(size=(60, 16))
    x = np.concatenate([base, base[:30] + random.normal(size=(30, 16)) * 0.15, base[:5]])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(200, None, None), (201, [0.0] * 16, None), (202, [float("nan")] * 16, None), (203, [1.0, None] * 8, None), (204, [1.0], None)]
    got = {r.vec_id: r for r in near_vectors.near_vector_groups(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, kept string")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    alike = unit @ unit.T >= 0.9
    found = sum(got[i].n_links for i in range(len(x)))
    assert 0.9 * (alike.sum() - len(x)) <= found <= alike.sum() - len(x)
    assert all(got[60 + 30 + i].component_id == i and got[i].kept for i in range(5))
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(200, 205))
    assert near_vectors.near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_main_text_of_pages(spark):
    chain = main_text.train(page_blocks.labelled_pages(300))
    held_out = page_blocks.labelled_pages(80, seed=11)
    right = [a == b for page, labels in held_out
             for a, b in zip(chain.decode([main_text.features(b) for b in page_blocks.leaf_blocks(page)]), labels, strict=True)]
    assert np.mean(right) > 0.95
    page = ("<nav><ul><li><a href=x>Home</a></li></ul></nav><article><h1>A &amp; B</h1><p>First\n <b>part</b> of it.<p>Second part."
            "</article><script>var x='</p>'</script><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "", None), (4, "<<p", None)], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract_text(pages, chain).collect()}
    assert got[1] == "A & B\n\nFirst part of it.\n\nSecond part." and got[2] == got[3] == ""


@pytest.mark.parametrize("before", [
    "<script>for(i=0;i<n;i++){x()}</script>", "<SCRIPT>if(a<b)c='</p>'</Script >", "<style>a<b{}</style>", "<title>a <b</title>",
    "<textarea>x <y</textarea>", "<script><!-- write('<script src=x></script>') --></script>", "<script><!-- a<b </script>",
    "<template><script>i<n</script></template>", "<svg><title>x</svg>", "<script src=x />", "<noscript>a<b</noscript>"])
def test_text_follows_raw_content(before):
    blocks = page_blocks.leaf_blocks(f"<body>{before}<p>First part.</p><script>y()</script><p>Second part.</p></body>")
    assert [b.text for b in blocks] == ["First part.", "Second part."]


def test_budgets_follow_the_tree():
    leaves = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "x"): 1000.0}
    assert mixing.leaf_budgets(leaves, {}, 100, 1) == {("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 50}
    assert mixing.leaf_budgets(leaves, {}, 400, 1) == {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 290}
    assert mixing.leaf_budgets(leaves, {("a",): 0}, 5000, 2) == {("a", "x"): 0, ("a", "y"): 0, ("b", "x"): 2000}


def test_mix_takes_prefixes_of_epochs(spark, docs, empty):
    many = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("one two three four five").alias("text"),
                                   F.when(F.col("id") < 40, "small").otherwise("large").alias("source"))
    mixed = mixing.mix(many, {"source": F.col("source")}, {}, budget_share=0.3, epochs=2)
    count = {(r.source, r.mix_epoch): r["count"] for r in mixed.groupBy("source", "mix_epoch").count().collect()}
    assert count == {("small", 0): 40, ("small", 1): 20, ("large", 0): 60}
    assert mixing.mix(docs, mixing.document_levels(), {}, epochs=1).count() == docs.count()
    assert mixing.mix(empty, mixing.document_levels(), {}).count() == 0


def test_models_learn_and_take_odd_tables(spark, docs, empty):
    good, bad = [_prose(i, 60) for i in range(60)], [_prose(i, 60).upper().replace(" ", "!! ") for i in range(60)]
    net = quality_classifier.fit(good[:40] + bad[:40], np.repeat([1, 0], 40))
    assert min(map(net.score, good[40:])) > 0.5 > max(map(net.score, bad[40:]))
    assert net.score("") == net.score("") and 0 <= net.score("é" * 100_000) <= 1
    assert quality_classifier.score_quality(docs, net).count() == docs.count()
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_classifier.train_on(empty, labels).score("x") == 0.5
    rude = [g + " you idiot, utter trash" for g in good]
    chain = toxicity.fit_chain(good + rude, np.repeat([[0, 0], [1, 1]], 60, axis=0))
    scored = toxicity.score_toxicity(docs.limit(0).unionByName(spark.createDataFrame(
        [(1, _prose(99, 50), None, None, None, None), (2, _prose(98, 50) + " idiot trash", None, None, None, None), (3, None, None, None, None, None)],
        SCHEMA)), chain, ["score", "toxic"])
    assert [r.toxic > 0.5 for r in scored.orderBy("doc_id").collect()] == [False, True, False]
    assert len(toxicity.train_on(empty, labels)) == toxicity.KINDS + 1

