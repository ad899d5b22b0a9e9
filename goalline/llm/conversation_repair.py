"""Repair of conversations whose turns are missing, repeated, blank or out of role.

A conversation is legal when its roles read as an optional system turn and then
user and assistant in turn.  Only the roles and faults of its turns decide how it
is best repaired, so each conversation becomes a short signature, and equal ones
are solved once.  Signatures are sorted by their ends: those that end alike share
the nodes of that ending, and a node keeps, for each state of the grammar, the
cost of the cheapest repair of the rest and its edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.llm.batches import prepare, stored
from goalline.operators.ordered import blocked_scan

#: Initials of roles that the grammar knows, then faults of a turn; a signature has a letter for each pair.
ROLES = "sua"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
LETTERS = "abcdefghijklmnop"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Cost of leaving a truncated turn in place.
KEPT_TRUNCATED = 5
#: Places in the sorted table that make one piece of a signature.
PIECE = 4096

#: States of the grammar: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEVER = 1 << 60


class Rest(NamedTuple):
    """The cheapest repair of the rest of a conversation: its cost, first edit, the turn that gives, and what follows."""

    cost: int
    edit: str
    role: str | None = None
    after: Rest | None = None


def _with_inserts(node: list[Rest]) -> list[Rest]:
    """The same node where turns may also be inserted first; more than two never help."""
    best = node
    for _ in range(2):
        best = [min(rest, Rest(COSTS[INSERT] + best[_next(q)].cost, INSERT, _wanted(q), best[_next(q)]), key=_order)
                for q, rest in enumerate(node)]
    return best


def _order(rest: Rest) -> tuple[int, str]:
    return rest.cost, rest.edit


def _next(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _wanted(state: int) -> str:
    return "assistant" if state == USER else "user"


def end_node() -> list[Rest]:
    """What is left to do after the last turn, for each state."""
    return _with_inserts([Rest(0 if q in (START, ASSISTANT) else NEVER, "") for q in range(4)])


def node_before(letter: str, after: list[Rest]) -> list[Rest]:
    """The node of an ending that has one more turn in front."""
    role, fault = divmod(LETTERS.index(letter), 4)
    initial = (ROLES + "?")[role]
    node = []
    for q in range(4):
        options = [Rest(COSTS[DELETE] + after[q].cost, DELETE, None, after[q])]
        if fault in (SOUND, TRUNCATED):
            left = KEPT_TRUNCATED if fault == TRUNCATED else 0
            then = after[_next(q)]
            if initial == _wanted(q)[0]:
                options.append(Rest(left + then.cost, KEEP, None, then))
            else:
                options.append(Rest(COSTS[REROLE] + left + then.cost, REROLE, _wanted(q), then))
            if q == START and initial == "s":
                options.append(Rest(left + after[SYSTEM].cost, KEEP, None, after[SYSTEM]))
        node.append(min(options, key=_order))
    return _with_inserts(node)


def solve_signatures(endings: Iterator[str]) -> Iterator[Rest]:
    """The best repair of each signature; they come reversed and sorted, so neighbours share nodes.

    Of repairs that cost the same, the one whose edits come first in the alphabet is taken.
    """
    path, before = [end_node()], ""
    for ending in endings:
        shared = 0
        for a, b in zip(ending, before, strict=False):
            if a != b:
                break
            shared += 1
        del path[shared + 1:]
        for letter in ending[shared:]:
            path.append(node_before(letter, path[-1]))
        before = ending
        yield path[-1][START]


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures with their costs, edits and repaired turns."""
    turns_type = pa.list_(pa.struct([("row", pa.int64()), ("role", pa.string())]))
    endings = (e for batch in batches for e in batch.column(0).to_pylist())
    rows: list[tuple] = []
    size = 0

    def packed() -> pa.RecordBatch:
        names, cost, audit, turns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(cost, pa.int64()), pa.array(audit, pa.string()),
                                           pa.array(turns, turns_type)], names=["signature", "cost", "audit", "turns"])

    seen: list[str] = []

    def noted() -> Iterator[str]:
        for e in endings:
            seen.append(e)
            yield e

    for rest in solve_signatures(noted()):
        edits, turns, row, cost = [], [], 0, rest.cost
        while rest is not None and rest.edit:
            edits.append(rest.edit)
            if rest.edit != DELETE:
                turns.append({"row": None if rest.edit == INSERT else row, "role": rest.role})
            row += rest.edit != INSERT
            rest = rest.after
        rows.append((seen.pop()[::-1], cost, "".join(edits), turns))
        size += len(edits)
        if size > 100_000:
            yield packed()
            rows, size = [], 0
    if rows:
        yield packed()


def _turn_key(conversations: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    missing = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" "))
    rows = conversations.select(F.col(f"`{conv_id}`").alias("conv_id"), F.col(f"`{turn}`").alias("turn"),
                                missing(role).alias("role"), missing(text).alias("text")).where("conv_id is not null")
    return rows.withColumn("digest", F.sha2("text", 256))


def repair_conversations(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The state of each conversation, and the turns it has after the cheapest repair.

    Turns are taken by number, missing numbers first; turns of one number are
    taken by role and then in a fixed order of their texts.  The first fault of a turn
    counts: it is blank, repeats role and text of an earlier one, or does not end
    in ``.``, ``!`` or ``?``.  A turn can be kept (cost 0, and 5 if it is truncated), get another role
    (1, likewise) or be deleted (2, which blank and repeated turns must be), and an
    empty one can be inserted (5).

    The first table has a row per conversation: conv_id, n_turns, gaps (numbers
    missing between its turns), blank, duplicate, truncated, illegal (neighbours whose
    roles may not follow each other), cost and audit (the initial of each edit).
    The second has conv_id, place, role and text.

    Missing roles and texts count as one space.  Rows without a conv_id belong to no
    conversation and are left out.  Equal rows count as repeated turns.
    """
    spark = conversations.sparkSession
    prepare(spark)
    rows = _turn_key(conversations, conv_id, turn, role, text)
    key = ["conv_id", "turn", "role", "digest"]
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    narrow = rows.select(*key, F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED).alias("fault"))
    # Sorting spreads a conversation of any length over many tasks; its places then tell the order.
    placed = stored(
        narrow.groupBy(*key).agg(F.max("fault").alias("fault"), F.count("fault").alias("copies"))
        .repartitionByRange("conv_id", "turn", "role", "digest").sortWithinPartitions("conv_id", "turn", "role", "digest")
        .withColumn("place", F.monotonically_increasing_id()), "placed-turns")
    repeated = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("first"), F.count("place").alias("n")).where(
        "n > 1").drop("n")
    judged = placed.join(repeated, ["conv_id", "role", "digest"], "left").withColumn(
        "fault", F.when((F.col("fault") != BLANK) & (F.col("place") > F.col("first")), DUPLICATE).otherwise(F.col("fault")))
    numbered = stored(blocked_scan(judged.withColumn("piece", F.floor(F.col("place") / PIECE)), ["conv_id"], ["piece"], ["place"],
                                   F.col("copies"), "sum", "row", inclusive=False), "judged-turns")

    initial = F.instr(F.lit(ROLES), F.substring("role", 1, 1))
    number = F.when((F.col("role") == "") | (initial == 0), len(ROLES)).otherwise(initial - 1) * 4
    letter = lambda fault: F.substring(F.lit(LETTERS), number + fault + 1, F.lit(1))
    copy = F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)
    letters = F.concat(letter(F.col("fault")), F.repeat(letter(copy), F.col("copies").cast("int") - 1))
    in_order = lambda at: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(at, "s"))), lambda x: x["s"]), "")
    signatures = stored(numbered.select("conv_id", "piece", "place", letters.alias("s")).groupBy("conv_id", "piece").agg(
        in_order("place").alias("s")).groupBy("conv_id").agg(in_order("piece").alias("signature")), "signatures")
    solved = stored(signatures.select(F.reverse("signature").alias("ending")).distinct()
                    .repartitionByRange("ending").sortWithinPartitions("ending")
                    .mapInArrow(_repairs, "signature string, cost long, audit string, turns array<struct<row: long, role: string>>"),
                    "repairs")

    numbers = placed.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    with_fault = lambda fault: F.regexp_count("signature", F.lit(f"[{LETTERS[fault::4]}]")).cast("long")
    initials = F.translate("signature", LETTERS, "".join(r * 4 for r in ROLES + "?"))
    # A pair of neighbours may overlap the next one, so each legal pair is told by its first turn.
    legal = F.regexp_count(initials, F.lit("[sa](?=u)|u(?=a)"))
    result = signatures.join(solved.drop("turns"), "signature").join(numbers, "conv_id").select(
        "conv_id", F.length("signature").cast("long").alias("n_turns"), "gaps", with_fault(BLANK).alias("blank"),
        with_fault(DUPLICATE).alias("duplicate"), with_fault(TRUNCATED).alias("truncated"),
        (F.length("signature") - 1 - legal).cast("long").alias("illegal"), "cost", "audit")

    planned = signatures.join(solved.select("signature", "turns"), "signature").select(
        "conv_id", F.posexplode("turns").alias("place", "t")).select("conv_id", "place", "t.row", F.col("t.role").alias("new_role"))
    source = numbered.select("conv_id", "row", "turn", "role", "digest")
    kept = planned.where("row is not null").join(source, ["conv_id", "row"])
    texts = rows.groupBy(*key).agg(F.any_value("text").alias("text"))
    same = kept["turn"].eqNullSafe(texts["turn"])
    for c in ("conv_id", "role", "digest"):
        same &= kept[c] == texts[c]
    turns = kept.join(texts, same).select(kept["conv_id"], "place", F.coalesce("new_role", kept["role"]).alias("role"), "text")
    return result, turns.unionByName(planned.where("row is null").select(
        "conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of ``role:text`` lines of each conversation in order, read turn by turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, hashlib.sha256()
        for batch in batches:
            ids, digests = [], []
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if conv == now:
                    digest.update(b"\n")
                else:
                    if now is not None:
                        ids.append(now)
                        digests.append(digest.hexdigest())
                    now, digest = conv, hashlib.sha256()
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(digests, pa.string())],
                                             names=["conv_id", "repaired_sha256"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], batch.schema.field(0).type), pa.array([digest.hexdigest()], pa.string())],
                                             names=["conv_id", "repaired_sha256"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text").mapInArrow(
        run, f"conv_id {kind}, repaired_sha256 string")
