"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn.  What an edit costs depends only on a turn's role and fault, so a conversation is a string
over sixteen symbols.  Pairs of symbols that are frequent in the whole table become rules, and
rules of rules (Re-Pair).  For every rule a small matrix holds the cheapest edits that lead from
one state of the conversation to another.  The matrices are computed once, from short rules to
long ones, and all conversations use them: repairing one means multiplying a few matrices.

Very long conversations are cut into pieces of a limited number of turns.  Each piece is reduced
to a matrix, and the edits of a piece are read off once the end of the conversation is known.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import product

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.tables import stored
from civicmart.operators.sequential_ids import with_sequential_ids

PIECE_TURNS = 1024
MOST_RULES = 512
RULES_A_ROUND = 64
LEAST_SHARE = 0.001  # of all symbols, that a pair must cover to become a rule
REMEMBERED = 50_000

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; keeping a turn is free
FAULTS = ("", "truncated", "blank", "duplicate")
SYMBOLS = "ABCDEFGHIJKLMNOP"  # four for each of the role initials s, u, a and any other
INITIALS = dict(zip(SYMBOLS, "ssssuuuuaaaaoooo"))
FIRST_RULE = 0x100

# States: nothing yet, and after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "o": {}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEW_STATE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # after a turn whose role we choose


def spell(rope) -> str:
    """The edits of a rope, a string or a pair of ropes."""
    pieces, left = [], [rope]
    while left:
        rope = left.pop()
        if isinstance(rope, str):
            pieces.append(rope)
        else:
            left += (rope[1], rope[0])
    return "".join(pieces)


def cheaper(a, b):
    """The better of two (cost, rope): cheaper, then first in the alphabet.  Edits of equal cost
    for the same turns never begin with one another, so later edits do not change the order."""
    if a is None or b is None or a[0] != b[0]:
        return b if a is None or b is not None and b[0] < a[0] else a
    return a if a[1] is b[1] or spell(a[1]) <= spell(b[1]) else b


def multiply(left, right):
    """The cheapest edits from state to state over two stretches of turns."""
    return [
        [
            reduce(cheaper, [(a[0] + b[0], (a[1], b[1])) for a, b in zip(row, column) if a and b], None)
            for column in zip(*right)
        ]
        for row in left
    ]


def _inserts():
    """Turns inserted on the way from one state to another."""
    table = [[None] * 4 for _ in range(4)]
    for start in range(4):
        state, count = start, 0
        while table[start][state] is None:
            table[start][state] = (INSERT * count, "I" * count)
            state, count = NEW_STATE[state], count + 1
    return table


INSERTS = _inserts()


def turn_matrix(symbol: str):
    """The edits of a single turn, with turns inserted before it."""
    fault = FAULTS[SYMBOLS.index(symbol) % 4]
    table = [[(DELETE, "D") if i == j else None for j in range(4)] for i in range(4)]
    if fault in ("", "truncated"):
        extra = CUT_OFF if fault else 0
        for state in range(4):
            kept, renamed = NEXT[INITIALS[symbol]].get(state), NEW_STATE[state]
            table[state][renamed] = cheaper(table[state][renamed], (REROLE + extra, "R"))
            if kept is not None:
                table[state][kept] = cheaper(table[state][kept], (extra, "K"))
    return multiply(INSERTS, table)


class Grammar:
    """Rules (pair of symbols to new symbol, in order) and the matrices of all symbols."""

    def __init__(self, rules: dict[str, str]):
        self.rules = rules
        self.matrices = {symbol: turn_matrix(symbol) for symbol in SYMBOLS}
        for pair, symbol in rules.items():
            self.matrices[symbol] = multiply(self.matrices[pair[0]], self.matrices[pair[1]])
        self.pieces: dict[str, list] = {}

    def shorten(self, symbols: str) -> str:
        for pair, symbol in self.rules.items():
            symbols = symbols.replace(pair, symbol)
        return symbols

    def piece(self, symbols: str):
        """The matrix of a piece; frequent ones are remembered."""
        if symbols not in self.pieces:
            if len(self.pieces) > REMEMBERED:
                self.pieces.clear()
            self.pieces[symbols] = reduce(multiply, map(self.matrices.__getitem__, self.shorten(symbols)))
        return self.pieces[symbols]

    def __getstate__(self) -> dict:
        return {"rules": self.rules}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)


def _pair_counts(batches: Iterator[pa.RecordBatch], rules: dict[str, str]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for symbols, times in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for pair, symbol in rules.items():
                symbols = symbols.replace(pair, symbol)
            counts[""] += times * len(symbols)
            for pair in map("".join, zip(symbols, symbols[1:])):
                counts[pair] += times
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["pair", "times"])


def learn_grammar(pieces: DataFrame) -> Grammar:
    """Rules for the pairs that are frequent in ``pieces`` (symbols).

    Each round makes rules of the most frequent pairs that cannot overlap.  Rules shorten the
    work and never change a result, so rare pairs get none.
    """
    distinct = stored(pieces.groupBy("symbols").count(), "symbol-strings")
    rules: dict[str, str] = {}
    total = None
    while len(rules) < MOST_RULES:
        counted = distinct.mapInArrow(partial(_pair_counts, rules=dict(rules)), "pair string, times long")
        top = counted.groupBy("pair").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "pair").limit(1 + RULES_A_ROUND).collect()
        total = total or next((r.times for r in top if not r.pair), 0)
        firsts, lasts, new = set(), set(), []
        for pair in (r.pair for r in top if r.pair and r.times > max(1, LEAST_SHARE * total)):
            if pair[0] not in lasts and pair[1] not in firsts and (pair[0] != pair[1] or pair[0] not in firsts):
                firsts.add(pair[0])
                lasts.add(pair[1])
                new.append(pair)
        if not new:
            break
        for pair in new[: MOST_RULES - len(rules)]:
            rules[pair] = chr(FIRST_RULE + len(rules))
    return Grammar(rules)


def _spelled_first(a, b) -> bool:
    """Whether path ``a`` is spelled before ``b``.  A path is (path before, edits of a piece)."""
    pieces = []
    while a is not b:
        pieces.append((a[1], b[1]))
        a, b = a[0], b[0]
    x = y = ""
    for one, other in reversed(pieces):
        x, y = x + spell(one), y + spell(other)
        both = min(len(x), len(y))
        if x[:both] != y[:both]:
            break
        x, y = x[both:], y[both:]
    return x <= y


def _advance(paths: list, matrix: list) -> list:
    """The cheapest path to each state after one more piece."""
    after = [None] * 4
    for path, row in zip(paths, matrix):
        for state, step in enumerate(row):
            if path and step:
                new = (path[0] + step[0], (path[1], step[1]))
                old = after[state]
                if old is None or new[0] < old[0] or new[0] == old[0] and _spelled_first(new[1], old[1]):
                    after[state] = new
    return after


def _repair_batches(batches: Iterator[pa.RecordBatch], grammar: Broadcast) -> Iterator[pa.RecordBatch]:
    """Pieces arrive sorted by conversation and place."""
    known: Grammar = grammar.value
    names = ["conv_id", *FAULTS[1:], "illegal", "cost", "pieces"]
    kinds = [pa.int64()] * 6 + [pa.list_(pa.struct([("first_at", pa.int64()), ("edits", pa.string())]))]
    here, done = None, []

    def finish() -> None:
        closing = [[e if j in (START, ASSISTANT) else None for j, e in enumerate(row)] for row in INSERTS]
        cost, path = None, None
        for end in filter(None, _advance(paths, closing)):
            if cost is None or end[0] < cost or end[0] == cost and _spelled_first(end[1], path):
                cost, path = end
        edits = []
        while path:
            path, rope = path
            edits.append(spell(rope))
        edits.reverse()
        edits[-2:] = ["".join(edits[-2:])]  # what is inserted at the end belongs to the last piece
        done.append((here, *(faults[f] for f in FAULTS[1:]), illegal, cost, [{"first_at": a, "edits": e} for a, e in zip(firsts, edits)]))

    def rows() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], kind) for i, kind in enumerate(kinds)], names)
        done.clear()
        return batch

    for batch in batches:
        for conv_id, first_at, symbols in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != here:
                if here is not None:
                    finish()
                here, paths, firsts, before = conv_id, [(0, None), None, None, None], [], ""
                faults, illegal = Counter(), 0
            roles = before + "".join(map(INITIALS.__getitem__, symbols))
            illegal += len(roles) - 1 - sum(map(roles.count, ("su", "ua", "au")))
            faults.update(FAULTS[SYMBOLS.index(s) % 4] for s in symbols)
            before = roles[-1]
            firsts.append(first_at)
            paths = _advance(paths, known.piece(symbols))
        yield rows()
    if here is not None:
        finish()
        yield rows()


def _turn_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn that stays or is inserted, in order of first_at and step.  ``at`` names a
    turn that was there before; ``new_role`` is set where the role is chosen."""
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.string()]
    for batch in batches:
        for conv_id, pieces in zip(*(c.to_pylist() for c in batch.columns)):
            # pairs of turns are even, so an odd number begins with a system turn
            odd = sum(len(p["edits"]) - p["edits"].count("D") for p in pieces) % 2
            state = START
            for piece in pieces:
                at, turns = piece["first_at"], []
                for step, edit in enumerate(piece["edits"]):
                    if edit != "D":
                        state = SYSTEM if odd and state == START else NEW_STATE[state]
                        turns.append((conv_id, piece["first_at"], step, None if edit == "I" else at, edit, None if edit == "K" else ROLES[state]))
                    at += edit != "I"
                columns = [pa.array([t[i] for t in turns], kind) for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "first_at", "step", "at", "edit", "new_role"])


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which arrive in order; only the current line is held."""
    here, digest, done = None, None, []
    for batch in batches:
        for conv_id, role, text in zip(batch["conv_id"].to_pylist(), batch["role"], batch["text"]):
            if conv_id != here:
                if digest:
                    done.append((here, digest.hexdigest()))
                here, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
        done = []
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([here], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


class RepairedConversations:
    """Repairs of all conversations of ``turns`` (conv_id, turn, role, text).

    Turns follow each other by turn number, nulls first, then role and text.  A null role or text
    is one space.  A turn is blank without a visible character, a duplicate if its role and text
    came before, and truncated if its last visible character is none of ``.!?``; the first of these
    counts.  Blank and duplicate turns are deleted.  Other turns are kept, get the role user or
    assistant, or are deleted, and turns without text are inserted, so that the costs are least;
    among equal ones the first in the alphabet of D, I, K and R is taken.  Rows without a conv_id
    are left out, other columns are not looked at.
    """

    def __init__(self, turns: DataFrame):
        space = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
        rows = turns.where("conv_id is not null").select("conv_id", "turn", space("role"), space("text"))
        order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
        self.turns = with_sequential_ids(rows, order, "at")
        visible = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
        digest = F.sha2(F.col("text").cast("binary"), 256).alias("digest")
        firsts = self.turns.groupBy("conv_id", "role", digest).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
        fault = (
            F.when(visible == "", FAULTS.index("blank")).when(F.col("is_first").isNull(), FAULTS.index("duplicate"))
            .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), FAULTS.index("truncated")).otherwise(0)
        )
        role = F.position(F.substring("role", 1, 1), F.lit("sua"))
        role = F.when((F.col("role") != "") & (role > 0), role - 1).otherwise(3)
        symbol = F.substring(F.lit(SYMBOLS), 4 * role + fault + 1, F.lit(1))
        marked = self.turns.join(firsts, "at", "left").select("conv_id", "at", symbol.alias("symbol"))
        in_order = F.array_sort(F.collect_list(F.struct("at", "symbol")))
        self.pieces = stored(
            marked.groupBy("conv_id", F.floor(F.col("at") / PIECE_TURNS).alias("piece")).agg(in_order.alias("turns")).select(
                "conv_id", F.col("turns")[0]["at"].alias("first_at"), F.array_join("turns.symbol", "").alias("symbols")
            ), "conversation-pieces",
        )
        grammar = turns.sparkSession.sparkContext.broadcast(learn_grammar(self.pieces))
        by_conversation = self.pieces.repartition("conv_id").sortWithinPartitions("conv_id", "first_at")
        self.repairs = stored(by_conversation.mapInArrow(
            partial(_repair_batches, grammar=grammar),
            "conv_id long, truncated long, blank long, duplicate long, illegal long, cost long, pieces array<struct<first_at: long, edits: string>>",
        ), "conversation-repairs")

    def report(self) -> DataFrame:
        """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) for each conversation:
        missing turn numbers, faulty turns, neighbours whose roles may not follow each other, and
        the cost and initials of its edits."""
        numbers = self.turns.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
        )
        return self.repairs.join(numbers, "conv_id").select(
            "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("pieces.edits", "").alias("audit")
        )

    def repaired_turns(self) -> DataFrame:
        """(conv_id, first_at, step, edit, turn, role, text): the turns after the repair, in order
        of first_at and step; inserted ones have no turn number."""
        edits = self.repairs.select("conv_id", "pieces").mapInArrow(
            _turn_edits, "conv_id long, first_at long, step int, at long, edit string, new_role string"
        )
        return edits.join(self.turns.drop("conv_id"), "at", "left").select(
            "conv_id", "first_at", "step", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
        )

    def digests(self) -> DataFrame:
        """(conv_id, sha256) of the repaired turns of each conversation that has any, as lines of
        role, colon and text.  A checksum needs its lines in order, so this step reads each
        conversation in one task, a line at a time."""
        in_order = self.repaired_turns().select("conv_id", "first_at", "step", "role", "text").repartition("conv_id").sortWithinPartitions(
            "conv_id", "first_at", "step"
        )
        return in_order.mapInArrow(_digest_batches, "conv_id long, sha256 string")
