"""Ranked word search: the documents that best match each of a set of query texts.

The documents are read once; what stays of each is its length and how often it has the words
of the queries.  These counts are then searched in parts, one query at a time and one term
after another, rarest first.  A document gets an accumulator when a term finds it.  Once the
terms that are left could not lift a new document to the k-th best partial score, no more
accumulators are made, and the existing ones are still added up exactly.  Each part returns
its best documents, and the best of those are the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmart.llm.decontaminate import word_blocks
from civicmart.llm.tables import in_slices, read_table, stored

BEST = 10
# Query words handled in one pass over the documents; this bounds what is broadcast.
BLOCK_QUERY_WORDS = 1_000_000
# Documents and counts that one task searches at a time.
PART_DOCUMENTS = 1 << 15
PART_COUNTS = 1 << 22


def text_terms(text: bytes | None) -> Counter[bytes]:
    """Runs of ASCII letters, digits and anything beyond ASCII, A-Z in lower case."""
    counts: Counter[bytes] = Counter()
    for block in word_blocks(text or b""):
        counts.update(block)
    return counts


def _count_batches(batches: Iterator[pa.RecordBatch], wanted: Broadcast) -> Iterator[pa.RecordBatch]:
    known: dict[bytes, int] = wanted.value
    for batch in in_slices(batches):
        lengths, terms, times = [], [], []
        for text in batch.column(1):
            counts = text_terms(text.as_py())
            shared = counts.keys() & known.keys()
            lengths.append(counts.total())
            terms.append([known[w] for w in shared])
            times.append([counts[w] for w in shared])
        columns = [pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_terms", "terms", "times"])


class Part:
    """An inverted index over the counts of some documents."""

    def __init__(self, batches: list[pa.RecordBatch], documents: int, all_terms: int):
        table = pa.Table.from_batches(batches).combine_chunks()
        flat = lambda name: np.concatenate([np.empty(0, np.int64), *(c.flatten().to_numpy() for c in table[name].chunks)])
        self.doc_ids = table["doc_id"].to_numpy()
        length = table["n_terms"].to_numpy()
        sizes = np.concatenate([np.empty(0, np.int64), *(c.value_lengths().to_numpy() for c in table["terms"].chunks)])
        term, times = flat("terms").astype(np.int64), flat("times").astype(np.int64)
        place = np.repeat(np.arange(len(self.doc_ids)), sizes.astype(np.int64))
        damping = 25 + 75 * length * documents // max(all_terms, 1)
        gain = 1_000_000_000 * times // (1000 * times + 8 * damping[place])
        order = np.argsort(term, kind="stable")
        self.places, self.gains = place[order], gain[order]
        self.terms, starts = np.unique(term[order], return_index=True)
        self.ends = dict(zip(self.terms.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(order)])))
        self.most = dict(zip(self.terms.tolist(), np.maximum.reduceat(self.gains, starts).tolist())) if len(order) else {}

    def search(self, query: list[tuple[int, int]], k: int, at_least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and doc_ids of the ``k`` best documents for a query of (term, weight),
        rarest first; those that score less than ``at_least`` may be missing."""
        query = [(t, w) for t, w in query if t in self.ends and w > 0]
        left = np.cumsum([0, *(w * self.most[t] for t, w in reversed(query))])[::-1].tolist()
        scores = np.zeros(len(self.doc_ids), np.int64)
        creating = True
        for (term, weight), reachable in zip(query, left):
            start, end = self.ends[term]
            places, gains = self.places[start:end], self.gains[start:end]
            if creating and (reachable < at_least or reachable < scores.max()):
                # an equal score could still win by its doc_id
                kth = np.partition(scores, -k)[-k] if len(scores) >= k else 0
                creating = reachable >= max(kth, at_least)
            if not creating:
                survives = scores[places] > 0
                places, gains = places[survives], gains[survives]
            scores[places] += weight * gains
        found = np.flatnonzero(scores >= max(1, at_least, np.partition(scores, -k)[-k] if len(scores) > k else 1))
        best = found[np.lexsort((self.doc_ids[found], -scores[found]))[:k]]
        return scores[best], self.doc_ids[best]


def _parts(batches: Iterator[pa.RecordBatch], documents: int, all_terms: int) -> Iterator[Part]:
    waiting, rows, counts = [], 0, 0
    for batch in batches:
        waiting.append(batch)
        rows, counts = rows + batch.num_rows, counts + len(batch.column(2).flatten())
        if rows >= PART_DOCUMENTS or counts >= PART_COUNTS:
            yield Part(waiting, documents, all_terms)
            waiting, rows, counts = [], 0, 0
    if rows:
        yield Part(waiting, documents, all_terms)


def _search_batches(batches: Iterator[pa.RecordBatch], queries: Broadcast, documents: int, all_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.value)
    for part in _parts(batches, documents, all_terms):
        for number, query in enumerate(queries.value):
            scores, ids = best[number]
            new_scores, new_ids = part.search(query, k, int(scores[-1]) if len(scores) == k else 0)
            scores, ids = np.concatenate([scores, new_scores]), np.concatenate([ids, new_ids])
            kept = np.lexsort((ids, -scores))[:k]
            best[number] = scores[kept], ids[kept]
    sizes = [len(scores) for scores, _ in best]
    columns = [np.repeat(np.arange(len(best)), sizes), *(np.concatenate([np.empty(0, np.int64), *c]) for c in zip(*best))]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "score", "doc_id"])


def _search_block(docs: DataFrame, queries: list[tuple[object, Counter[bytes]]], k: int) -> DataFrame:
    """(query, score, doc_id): the best documents of each part for each query, by position."""
    spark = docs.sparkSession
    terms = {term: i for i, term in enumerate(sorted(set().union(*(counts for _, counts in queries))))}
    counted = stored(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text")
    ).mapInArrow(
        partial(_count_batches, wanted=spark.sparkContext.broadcast(terms)), "doc_id long, n_terms long, terms array<int>, times array<long>"
    ), "query-terms")
    documents, all_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # at most one row per query word
    having = {r.term: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for t, df in having.items()}
    ranked = [
        [(t, weight[t] * counts[w]) for w, t in sorted(((w, terms[w]) for w in counts if terms[w] in having), key=lambda p: (having[p[1]], p[1]))]
        for _, counts in queries
    ]
    search = partial(_search_batches, queries=spark.sparkContext.broadcast(ranked), documents=documents, all_terms=all_terms, k=k)
    return counted.where("doc_id is not null").mapInArrow(search, "query long, score long, doc_id long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each row of ``items``
    (item_id, text), best first, equal scores by doc_id.  Documents that score 0 are left out.

    A term's weight grows with its rarity, and its count in a document counts for less the
    longer the document is.  Null and empty texts match nothing.  Equal rows of ``items`` are
    searched once; repeated documents each have a rank.  Documents without a doc_id count in
    the statistics only.  Items are streamed and searched in blocks of a limited number of
    words, each with one pass over the documents.
    """
    spark = docs.sparkSession
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    results = [spark.createDataFrame([], schema)]
    block, words = [], 0

    def search() -> DataFrame:
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"query long, {schema.split(',')[0]}")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        found = _search_block(docs, block, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        return found.join(names, "query").select("item_id", "rank", "doc_id", "score")

    for row in items.select("item_id", F.col("text").cast("binary").alias("text")).distinct().orderBy("item_id", "text").toLocalIterator():
        counts = text_terms(row.text)
        if counts:
            block.append((row.item_id, counts))
            words += len(counts)
        if words >= BLOCK_QUERY_WORDS:
            results.append(search())
            block, words = [], 0
    if block:
        results.append(search())
    result = results[0]
    for part in results[1:]:
        result = result.union(part)
    return result


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
