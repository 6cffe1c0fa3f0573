"""Benchmark text in training documents, found with a suffix automaton.

All test items, cut into normalised words, form one generalised suffix automaton.
A document's words are streamed through it once; at each word the automaton knows
the longest stretch of some item that ends there.  A document word counts as hit
when it lies in a stretch of ``window`` consecutive item words, or in a whole item
that is shorter than that.

The automaton is broadcast, so its size is bounded: items are dealt into blocks of
a limited number of words, and the documents pass through one block after another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.llm.tables import in_slices, read_table, stored

WINDOW_WORDS = 10
# Item words in one broadcast automaton (some hundred bytes each).
BLOCK_ITEM_WORDS = 300_000
# Documents of which a larger share is benchmark text are dropped, not cut.
MAX_HIT_SHARE = 0.5

# Words are runs of ASCII letters and digits and of anything beyond ASCII.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NO_WORD = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
_FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)
_BLOCK_BYTES = 1 << 20


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The normalised words of a text, a megabyte of text at a time."""
    start = 0
    while start < len(text):
        gap = _NO_WORD.search(text, start + _BLOCK_BYTES)
        end = gap.start() if gap else len(text)
        yield text[start:end].translate(_FOLD).split()
        start = end


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items.

    ``windows[state]`` lists (size, item ids) for the item windows that a match in
    this state ends with; ``report[state]`` is the nearest such state on the way
    over suffix links, or -1.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW_WORDS):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.windows: dict[int, dict[int, set[str | None]]] = {}
        for item, words in items:
            if words:
                self._mark_windows(item, words, min(window, len(words)))
        self.report = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.report[state] = state if state in self.windows else self.report[self.link[state]]

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for exactly the match of ``state`` plus ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._state(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def _mark_windows(self, item: str | None, words: list[bytes], size: int) -> None:
        state = 0
        for position, word in enumerate(words):
            state = self.next[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if position >= size - 1:
                self.windows.setdefault(state, {}).setdefault(size, set()).add(item)

    def scan(self, text: bytes) -> tuple[int, list[list[int]], set[str | None]]:
        """Number of words, hit spans [first word, last word] and items found."""
        following, link, length, report, windows = self.next, self.link, self.length, self.report, self.windows
        spans: list[list[int]] = []
        found: set[str | None] = set()
        position, state, matched = -1, 0, 0
        for words in word_blocks(text):
            for word in words:
                position += 1
                after = following[state].get(word)
                while after is None and state:
                    state = link[state]
                    matched = length[state]
                    after = following[state].get(word)
                if after is None:
                    continue
                state = after
                matched += 1
                marked = report[state]
                while marked >= 0:
                    for size, items in windows[marked].items():
                        if size <= matched:
                            found |= items
                            first = position - size + 1
                            while spans and spans[-1][0] >= first:
                                spans.pop()
                            if spans and spans[-1][1] >= first - 1:
                                spans[-1][1] = position
                            else:
                                spans.append([first, position])
                    marked = report[link[marked]]
        return position + 1, spans, found


def _item_blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items with words, in blocks of ``block_words`` words (a longer item
    stands alone); the driver holds one block at a time."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("text is not null")
    for item, text in rows.toLocalIterator():
        words = [w for part in word_blocks(bytes(text)) for w in part]
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    yield block


def _joined(spans: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def _scan_batches(batches: Iterator[pa.RecordBatch], automaton: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        sizes, spans, items = [], [], []
        for text, old_spans, old_items in zip(batch.column(1), batch.column(3), batch.column(4)):
            n_words, new_spans, found = automaton.value.scan(text.as_py() or b"")
            sizes.append(n_words)
            spans.append(_joined(old_spans.as_py() + new_spans))
            items.append(sorted({*old_items.as_py(), *(found - {None})}))
        columns = [
            *batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))),
            pa.array(items, pa.list_(pa.string())),
        ]
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def benchmark_matches(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_ITEM_WORDS
) -> DataFrame:
    """(row, text, n_words, spans, items) for every row of ``docs``.

    ``row`` holds the other columns of the document, ``spans`` the hit words as
    [first, last] pairs counted from 0, ``items`` the ids of the items with a
    window in the document, sorted.  Null texts have no words; an item without an
    id marks its words but is not named; an empty item table gives no hits.
    """
    spark = docs.sparkSession
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"),
        F.col("text").cast("binary").alias("text"), F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<array<bigint>>").alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in found.schema])
    for number, block in enumerate(_item_blocks(items, block_words)):
        automaton = spark.sparkContext.broadcast(ItemAutomaton(block, window))
        before = stored(found, "benchmark-matches") if number else found
        found = before.mapInArrow(partial(_scan_batches, automaton=automaton), schema)
    return found


def cut_words(text: bytes, spans: list[list[int]]) -> bytes:
    """``text`` without the given spans of words and what stands between their words."""
    kept, at, span = [], 0, 0
    for number, word in enumerate(_WORD.finditer(text)):
        if span == len(spans):
            break
        if number == spans[span][0]:
            kept.append(text[at : word.start()])
        if number == spans[span][1]:
            at = word.end()
            span += 1
    return b"".join([*kept, text[at:]])


def _cut_batches(batches: Iterator[pa.RecordBatch], automaton: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        texts, sizes, cuts = [], [], []
        for text, size, cut in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            text = text.as_py()
            n_words, spans, _ = automaton.value.scan(text or b"")
            size = n_words if size is None else size
            while spans:
                # what stood around a passage can form another one
                cut += sum(last - first + 1 for first, last in spans)
                text = cut_words(text, spans)
                spans = automaton.value.scan(text)[1]
            texts.append(text)
            sizes.append(size)
            cuts.append(cut)
        columns = [batch.column(0), pa.array(texts, pa.binary()), pa.array(sizes, pa.int64()), pa.array(cuts, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def without_benchmark_text(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, max_hit_share: float = MAX_HIT_SHARE, block_words: int = BLOCK_ITEM_WORDS
) -> DataFrame:
    """``docs`` with benchmark text cut out until none is left.  Documents that would lose
    more than ``max_hit_share`` of their words are left out; all others keep their columns, and
    texts without a hit stay byte for byte."""
    spark = docs.sparkSession
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), F.col("text").cast("binary").alias("text"),
        F.lit(None).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_cut"),
    )
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    before, number = None, 0
    while True:
        for number, block in enumerate(_item_blocks(items, block_words)):
            automaton = spark.sparkContext.broadcast(ItemAutomaton(block, window))
            rows = (stored(rows, "cut-texts") if number else rows).mapInArrow(partial(_cut_batches, automaton=automaton), schema)
        if not number:
            break
        # a cut for one block of items can join text of another
        rows = stored(rows, "cut-texts")
        total = rows.agg(F.sum("n_cut")).first()[0]
        if total == before or not total:
            break
        before = total
    return rows.where(F.col("n_cut") <= F.col("n_words") * max_hit_share).select(*[
        F.col("text").cast("string").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns
    ])


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, the words hit by benchmark items, and a digest of
    the items found."""
    found = benchmark_matches(
        read_table(spark, source_dir, "documents").select("doc_id", "text"), read_table(spark, source_dir, "benchmark")
    )
    hits = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s[1] - s[0] + 1)
    return found.select(
        F.col("row.doc_id").alias("doc_id"), "n_words", hits.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )
