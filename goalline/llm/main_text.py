"""The main text of web pages, by a linear-chain conditional random field.

A page is a chain of leaf blocks.  Each block is part of the article or not,
judged by the tags around it, by its own text and by the label of the block
before it.  The weights are learnt from labelled pages, and the likeliest labels
of a whole page are found by the Viterbi algorithm.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goalline.llm.batches import append_columns, prepare, read_table
from goalline.llm.page_blocks import Block, labelled_pages, leaf_blocks


def features(block: Block) -> set[str]:
    """Names of what holds for a block."""
    n = len(block.text)
    words = block.text.count(" ") + 1
    path = [p for p in block.path if p not in ("html", "body")]  # some pages leave them out
    own = [p for p in path if p[0] != "."]
    return {"any", *path, f"in {own[-1] if own else ''}", f"words {min(words.bit_length(), 7)}",
            f"linked {4 * min(block.linked, n) // n}", f"ends {block.text[-1] in '.!?:;'}"}


@dataclass
class Chain:
    """Weights for the label "article" against the other, and for pairs of labels."""

    weight: dict[str, float] = field(default_factory=lambda: defaultdict(float))
    follows: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def scores(self, blocks: list[set[str]]) -> list[float]:
        weight = self.weight
        return [sum([weight.get(f, 0.0) for f in b]) for b in blocks]

    def decode(self, blocks: list[set[str]]) -> list[int]:
        """The likeliest labels; a tie goes to "not article"."""
        best, back = (0.0, 0.0), []
        for k, score in enumerate(self.scores(blocks)):
            step = [[best[a] + (self.follows[a][b] if k else 0.0) for a in (0, 1)] for b in (0, 1)]
            back.append([int(s[1] > s[0]) for s in step])
            best = (max(step[0]), max(step[1]) + score)
        labels, at = [], int(best[1] > best[0])
        for origin in reversed(back):
            labels.append(at)
            at = origin[at]
        return labels[::-1]

    def learn(self, blocks: list[set[str]], labels: list[int], rate: float) -> None:
        """One step up the log-likelihood of a page's labels, by the forward and backward sums."""
        add = lambda x, y: max(x, y) + log(1 + exp(-abs(x - y)))
        own = [(0.0, s) for s in self.scores(blocks)]
        ahead, behind = [own[0]], [(0.0, 0.0)]
        for s in own[1:]:
            ahead.append(tuple(add(*[ahead[-1][a] + self.follows[a][b] for a in (0, 1)]) + s[b] for b in (0, 1)))
        for s in reversed(own[1:]):
            behind.append(tuple(add(*[self.follows[a][b] + s[b] + behind[-1][b] for b in (0, 1)]) for a in (0, 1)))
        behind.reverse()
        total = add(*ahead[-1])
        moves = [[0.0, 0.0], [0.0, 0.0]]
        for k, (block, label) in enumerate(zip(blocks, labels, strict=True)):
            gap = rate * (label - exp(ahead[k][1] + behind[k][1] - total))
            for f in block:
                self.weight[f] += gap
            for a in (0, 1) if k else ():
                for b in (0, 1):
                    moves[a][b] += (labels[k - 1] == a and label == b) - exp(
                        ahead[k - 1][a] + self.follows[a][b] + own[k][b] + behind[k][b] - total)
        for a in (0, 1):
            for b in (0, 1):
                self.follows[a][b] += rate * moves[a][b]


def train(pages: list[tuple[str, list[int]]], rounds: int = 10) -> Chain:
    """Learn from pages and the labels of their blocks."""
    chain = Chain()
    known = [([features(b) for b in leaf_blocks(page)], labels) for page, labels in pages]
    for k in range(rounds):
        for blocks, labels in known:
            if blocks:
                chain.learn(blocks, labels, 0.2 / (1 + k / 2))
    chain.weight = dict(chain.weight)
    return chain


def extract_text(pages: DataFrame, chain: Chain, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text: its blocks in page order, a blank line between them.

    A null or empty page, or one without an article, gives the empty string.
    Other columns and repeated rows stay; a column that has the new one's name is replaced.
    """
    prepare(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(chain)

    def make() -> Callable[[list[str]], list[pa.Array]]:
        def text(page: str) -> str:
            blocks = leaf_blocks(page)
            labels = shared.value.decode([features(b) for b in blocks])
            return "\n\n".join([b.text for b, label in zip(blocks, labels, strict=True) if label])

        return lambda rows: [pa.array([text(r) for r in rows], pa.string())]

    return append_columns(pages, html, [T.StructField(name, T.StringType())], make)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, train(labelled_pages(600))).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
