"""Mix sources to target weights under a token budget.

Weights are given along a tree, by default domain, language and source.  The
budget runs down the tree in proportion to the weights.  A branch gives no more
than its texts hold over the allowed epochs; what it lacks goes to its siblings
first, and only a branch with nothing left passes its shortage further up.
Each leaf then reads its documents in an order drawn anew for each epoch, up to
its budget.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from goalline.llm.batches import prepare, read_table

#: Slots of an epoch's order; only the documents of one slot a leaf are summed one by one.
SLOTS = 1 << 14


def share_out(budget: float, weights: list[float], limits: list[float]) -> list[float]:
    """Split a budget by weight where no share passes its limit; shortages go to the others by weight."""
    shares = [0.0] * len(weights)
    open_ = [i for i, (w, m) in enumerate(zip(weights, limits, strict=True)) if w > 0 and m > 0]
    left = min(budget, sum(limits[i] for i in open_))
    while open_ and left > 1e-9:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total >= limits[i]]
        if not full:
            for i in open_:
                shares[i] = left * weights[i] / total
            break
        for i in full:
            shares[i] = limits[i]
        left -= sum(limits[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return shares


def _has_weight(path: tuple, weights: dict[tuple, float]) -> bool:
    return all(weights.get(path[:k], 1) > 0 for k in range(1, len(path) + 1))


def leaf_budgets(leaves: dict[tuple, float], weights: dict[tuple, float], budget: float, epochs: float) -> dict[tuple, float]:
    """Tokens that each leaf gives, from the tokens it holds.

    ``weights`` has a weight for each path from the root; a branch that is not
    named weighs as much as 1, one with weight 0 gives nothing.
    """
    limits: dict[tuple, float] = defaultdict(float)
    children: dict[tuple, set] = defaultdict(set)
    for path, tokens in leaves.items():
        if _has_weight(path, weights):
            for k in range(len(path) + 1):
                limits[path[:k]] += tokens * epochs
                if k:
                    children[path[:k - 1]].add(path[:k])
    result = {path: 0.0 for path in leaves}

    def give(node: tuple, amount: float) -> None:
        below = sorted(children.get(node, ()), key=repr)
        if not below:
            result[node] = amount
        for child, share in zip(below, share_out(amount, [weights.get(c, 1) for c in below], [limits[c] for c in below]),
                                strict=True):
            give(child, share)

    if limits[()] > 0:
        give((), min(budget, limits[()]))
    return result


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[tuple, float], budget_share: float = 1.0,
        epochs: int = 2, seed: int = 0, tokens: Column | None = None, text: str = "text") -> DataFrame:
    """``docs`` mixed to the weights, each document once for every epoch it is read in.

    ``levels`` names the levels of the tree and what places a document in them;
    a null value is a branch of its own.  The budget is ``budget_share`` of all
    tokens (white-space words unless ``tokens`` says otherwise).  A leaf takes
    documents while they begin before its budget ends, so it overshoots by less
    than one document.  Documents without tokens come with the epoch's prefix.
    The result has the columns of ``docs`` and ``mix_epoch``.  Repeated rows are
    read one after the other.  One number a leaf passes through the driver: the
    tree has as many leaves as the mix has sources, whatever their size.
    """
    spark = docs.sparkSession
    prepare(spark)
    if tokens is None:
        tokens = F.size(F.filter(F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), r"\s+"), lambda w: w != ""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "mix_epoch"]
    whole = F.struct(*kept)
    rows = docs.select(whole.alias("row"), F.struct(*[c.cast("string").alias(n) for n, c in levels.items()]).alias("leaf"),
                       F.xxhash64(whole).alias("key"), tokens.cast("long").alias("tokens"))
    held = {tuple(r["leaf"]): r["tokens"] for r in rows.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).collect()}
    wanted = leaf_budgets(held, weights, sum(held.values()) * budget_share, epochs)
    plan = []
    for path, tokens_held in held.items():
        for e in range(epochs):
            left = wanted[path] - e * tokens_held
            if left >= tokens_held * (1 - 1e-9) and (tokens_held or not e and _has_weight(path, weights)):
                plan.append((*path, e, float("inf")))  # a whole epoch, with the documents that hold no token
            elif left > 0:
                plan.append((*path, e, left))
    fields = ", ".join([f"`{n}` string" for n in levels])
    budgets = spark.createDataFrame(pd.DataFrame(plan).astype(object).values.tolist() if plan else [],
                                    f"{fields}, mix_epoch int, budget double").select(
        F.struct(*[F.col(f"`{n}`") for n in levels]).alias("of_leaf"), "mix_epoch", "budget")
    order = F.xxhash64(F.lit(seed), "mix_epoch", "key")
    # Leaves are few, so the join with their budgets needs no exchange of documents.
    read = rows.join(F.broadcast(budgets), F.col("leaf").eqNullSafe(F.col("of_leaf"))).withColumns(
        {"slot": F.pmod(order, F.lit(SLOTS)), "order": order})
    by_leaf = Window.partitionBy("leaf", "mix_epoch").orderBy("slot")
    slots = read.groupBy("leaf", "mix_epoch", "slot").agg(F.sum("tokens").alias("n"), F.first("budget").alias("budget"))
    ends = (slots.withColumn("before", F.sum("n").over(by_leaf) - F.col("n"))
            .where("before < budget").groupBy("leaf", "mix_epoch")
            .agg(F.max_by(F.struct("slot", "before"), "slot").alias("end")))
    placed = read.join(F.broadcast(ends.withColumnsRenamed({"leaf": "leaf_", "mix_epoch": "epoch_"})),
                       F.col("leaf").eqNullSafe(F.col("leaf_")) & (F.col("mix_epoch") == F.col("epoch_")))
    inside = placed.where(F.col("slot") < F.col("end.slot"))
    in_slot = Window.partitionBy("leaf", "mix_epoch").orderBy("order", "key").rowsBetween(Window.unboundedPreceding, -1)
    last = placed.where(F.col("slot") == F.col("end.slot")).withColumn(
        "before", F.col("end.before") + F.coalesce(F.sum("tokens").over(in_slot), F.lit(0))).where("before < budget")
    return inside.select("row.*", "mix_epoch").unionByName(last.select("row.*", "mix_epoch"))


#: Sources that crawls deliver; every other source counts as curated.
CRAWLED = ["src0"]
#: Crawled and curated text in equal parts, English three times as much as any other language.
DOCUMENT_WEIGHTS = {("crawled",): 1.0, ("curated",): 1.0, ("crawled", "en"): 3.0, ("curated", "en"): 3.0}


def document_levels() -> dict[str, Column]:
    return {"domain": F.when(F.col("source").isin(CRAWLED), "crawled").otherwise("curated"),
            "language": F.col("lang"), "origin": F.col("source")}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that one training run reads: doc_id, epoch and place in the tree, to the weights above."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    return mix(docs, document_levels(), DOCUMENT_WEIGHTS).select("doc_id", "mix_epoch", "lang", "source")
