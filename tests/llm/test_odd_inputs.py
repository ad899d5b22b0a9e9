"""Inputs that are rare but real: letters that change in lower case, broken pages, vectors of several lengths.

All texts, pages and vectors are made up for the tests.
"""

import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from goalline.llm import bpe, near_vectors, page_blocks


def test_random_letters_encode_as_in_the_library():
    definition = bpe.tokenizer_definition("word_bpe_49k.json")
    library, vocabulary = Tokenizer.from_str(definition), bpe.Vocabulary(definition)
    encode = bpe.ChunkIds(vocabulary.encode_chunks)
    draw = random.Random(11)
    alphabet = "İIıẞßΣσςǅŉaZ.,'é́̇日ﬁ½٣ \n"
    texts = ["İstanbul", "İ.", "Aİ, b", *("".join(draw.choices(alphabet, k=draw.randrange(1, 12))) for _ in range(3000))]
    ids = encode(texts)
    for text, part in zip(texts, np.split(ids.flat, ids.start[1:]), strict=True):
        assert part.tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


@pytest.mark.parametrize("part", ["<n", "<n ", "<", "</n", "<!", "<a '", '<a "', "n", "<style></style ", "<script></script ", "<a b='\">"])
def test_broken_pages_take_linear_time(part):
    begun = time.process_time()
    for end in ("", '">', "'\" > '\""):
        page_blocks.leaf_blocks("<p>Text.</p><" + part * (1_000_000 // len(part)) + end)
    assert time.process_time() - begun < 15


def test_text_before_and_after_broken_tags():
    text = lambda page: [b.text for b in page_blocks.leaf_blocks(page)]
    assert text("<p>One</p>2 <3 <b") == ["One", "2 <3 <b"]
    assert text('<p class="x>One</p><p>Two</p>') == ["One", "Two"]
    assert text("<style>p{}</style x><p>One") == ["One"]


def test_vectors_link_within_their_length(spark):
    rows = [(i, [1.0, float(i % 2), 0.5, 2.0]) for i in range(9)] + [(20, [1.0, 2.0]), (21, [2.0, 4.0]), (22, [-1.0, 2.0]),
                                                                    (30, [1.0, 0.0, 0.5, 2.0, 0.0]), (31, None), (None, [1.0, 2.0])]
    got = near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    want = {}
    for i, v in rows:
        others = [j for j, w in rows if i is not None and j is not None and j != i and v and w and len(v) == len(w)
                  and np.dot(v, w) >= 0.9 * np.linalg.norm(v) * np.linalg.norm(w)]
        want[i] = (len(others), min([i, *others]) if i is not None else None)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == want
