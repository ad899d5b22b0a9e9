"""Repair of conversations against a search over all edits.  All chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from goalline.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def _cheapest(rows):
    """Faults, cost, edits and turns of the best repair, by trying edits in order of cost."""
    seen, faults = set(), []
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, last, turns = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return faults, cost, edits, turns
        name = "assistant" if last == "u" else "user"
        nexts = [(5, "I", i, name[0], ((name, ""),))]
        if i < len(rows):
            _, role, text = rows[i]
            nexts.append((2, "D", i + 1, last, ()))
            if faults[i] in ("", "truncated"):
                left = 5 * (faults[i] == "truncated")
                nexts.append((left + 1, "R", i + 1, name[0], ((name, text),)))
                if role[:1] == name[0] or (last == "" and role[:1] == "s"):
                    nexts.append((left, "K", i + 1, role[:1], ((role, text),)))
        for more, edit, j, state, new in nexts:
            heapq.heappush(heap, (cost + more, edits + edit, j, state, turns + new))
    raise AssertionError("every conversation can be repaired")


def _want(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()))
    faults, cost, edits, turns = _cheapest(rows)
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest() if turns else None
    return (len(rows), gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest)


def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch):
    monkeypatch.setattr(repair, "PIECE", 3)
    draw = random.Random(7)
    conversations = {}
    for c in range(300):
        conversations[c] = [(draw.choice([None, *range(8)]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                             draw.choice(["Yes.", "No!", "cut", "", " \n", None, "Why? ", "é"])) for _ in range(draw.choice([1, 2, 5, 9]))]
    conversations[300] = [(1, "user", "Again.")] * 50
    conversations[301] = [(i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(4000)]
    table = spark.createDataFrame([(c, *r, "old") for c, rows in conversations.items() for r in rows] + [(None, 1, "user", "No id.", "")], SCHEMA)
    state, turns = repair.repair_conversations(table)
    digests = {r.conv_id: r.repaired_sha256 for r in repair.conversation_digests(turns).collect()}
    got = {r.conv_id: (*tuple(r)[1:], digests.get(r.conv_id)) for r in state.collect()}
    filled = lambda rows: [(n, " " if r is None else r, " " if t is None else t) for n, r, t in rows]
    long = got.pop(301)
    assert got == {c: _want(filled(rows)) for c, rows in conversations.items() if c != 301}
    assert long[:8] == (4000, 0, 0, 0, 0, 0, 0, "K" * 4000)


def test_endings_are_solved_once(monkeypatch):
    made = []
    build = repair.node_before
    monkeypatch.setattr(repair, "node_before", lambda letter, after: made.append(letter) or build(letter, after))
    list(repair.solve_signatures(iter(["aaa", "aaab", "aab", "b"])))
    assert made == list("aaa" + "b" + "b" + "b")


def test_empty_table(spark):
    state, turns = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert state.count() == 0 and repair.conversation_digests(turns).count() == 0
