"""Conversation repair against trying every sequence of edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from civicmart.llm import structure_repair
from civicmart.llm.structure_repair import RepairedConversations

VISIBLE = re.compile("[^\x20\x09-\x0d]")


def faults_of(turns):
    seen, faults = set(), []
    for role, text in turns:
        visible = VISIBLE.findall(text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


def cheapest(turns, faults):
    """Dijkstra over (turns read, role initials so far), with the edits as second criterion."""
    grows = lambda out: re.fullmatch("s?(ua)*u?", out)
    heap, done = [(0, "", 0, "", [])], set()
    while heap:
        cost, audit, at, out, result = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", out):
            return cost, audit, result
        # only the last initial and whether there is one matter for what follows
        state = (at, out[-1:])
        if state in done:
            continue
        done.add(state)
        steps = [(5, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            steps.append((2, "D", at + 1, None, None))
            if fault in ("", "truncated"):
                extra = 5 * bool(fault)
                steps += [(extra, "K", at + 1, role, text), *((1 + extra, "R", at + 1, r, text) for r in ("user", "assistant"))]
        for price, edit, after, role, text in steps:
            new = out if role is None else out + (role[:1] or "?")
            if grows(new):
                heapq.heappush(heap, (cost + price, audit + edit, after, new, result if role is None else [*result, f"{role}:{text}"]))


def expected(rows):
    """rows: (turn, role, text) of one conversation."""
    rows = sorted(((t, r or " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns, numbers = [r[1:] for r in rows], {r[0] for r in rows} - {None}
    faults = faults_of(turns)
    cost, audit, result = cheapest(turns, faults)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit), hashlib.sha256("\n".join(result).encode()).hexdigest()


@pytest.mark.parametrize("piece", [3, 1024])
def test_repairs_equal_the_cheapest_edits(spark, monkeypatch, piece):
    monkeypatch.setattr(structure_repair, "PIECE_TURNS", piece)
    draw = random.Random(7)
    rows = []
    for conv_id in range(250):
        # made-up turns with every kind of fault
        for turn in range(draw.choice([1, 2, 3, 5, 8, 14])):
            role = draw.choice(["system", "user", "assistant", "user", "assistant", "user", "tool", None])
            text = draw.choice(["Yes.", "No!", "cut off", " \t", "", None, "é?\n", f"Text {draw.random()}.", f"Text {draw.random()}."])
            rows.append((conv_id, draw.choice([turn, turn, turn, turn + 3, None]), role, text))
    rows += rows[:40]
    turns = spark.createDataFrame([(*r, "x") for r in rows] + [(None, 1, "user", "Hi.", "x")], "conv_id long, turn long, role string, text string, at string")
    repaired = RepairedConversations(turns.repartition(5))
    digests = {r.conv_id: r.sha256 for r in repaired.digests().collect()}
    got = {r[0]: (tuple(r[1:]), digests.get(r[0], hashlib.sha256().hexdigest())) for r in repaired.report().collect()}
    by_conversation = {}
    for conv_id, *row in rows:
        by_conversation.setdefault(conv_id, []).append(row)
    assert got == {c: expected(r) for c, r in by_conversation.items()}


def test_frequent_sequences_become_rules_and_long_conversations_pass(spark):
    sound = [(c, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for c in range(50) for t in range(8)]
    long = [(99, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(5000)]
    repaired = RepairedConversations(spark.createDataFrame(sound + long, "conv_id long, turn long, role string, text string"))
    audits = {r.conv_id: (r.cost, r.audit) for r in repaired.report().collect()}
    assert audits == {c: (0, "K" * 8) for c in range(50)} | {99: (0, "K" * 5000)}
    grammar = structure_repair.learn_grammar(repaired.pieces)
    assert len(grammar.shorten("EI" * 512)) < 64


def test_no_conversations(spark):
    repaired = RepairedConversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repaired.report().count() == repaired.digests().count() == repaired.repaired_turns().count() == 0
