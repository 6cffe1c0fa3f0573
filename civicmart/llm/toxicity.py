"""Toxicity by the nearest labelled examples.

A bounded number of labelled documents serve as examples.  Terms are words and word
beginnings.  All terms of a text count, by their rarity among all documents, and those that are
more frequent in toxic examples than in clean ones count more.  A term that no example has only
makes a text less like all of them; it weighs like a term of a single document, so nothing has
to be known about it.  A document's score comes from the examples with the highest
TF-IDF cosine, found exactly in an inverted index.  Examples lie in blocks.  Terms that few
examples have are added up first; for frequent terms their largest weight in each block tells
which blocks can still hold a nearer example, and only those are looked at.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.llm.decontaminate import word_blocks
from civicmart.llm.tables import read_table, stored

EXAMPLES_PER_CLASS = 1500
EMPHASIS = 0.5  # extra weight of a term by the root of its log-likelihood ratio
BEGINNINGS = (4, 5, 6)  # letters of a word that are a term of their own
NEIGHBOURS = 15
BLOCK = 64
FREQUENT = 1 / 12  # share of the examples from which on a term is frequent
TEXTS = 128  # texts that are scored together
TOXIC_FROM = 0.7
CACHED_WORDS = 200_000


def word_terms(word: bytes) -> list[str]:
    text = word.decode("utf-8", "replace").lower()
    return [text, *(f"{text[:n]}*" for n in BEGINNINGS if len(text) > n)]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch: in how many toxic and clean examples each term occurs."""
    for batch in batches:
        seen = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            words = {w for block in word_blocks(text.as_py() or b"") for w in block}
            seen[toxic].update({t for w in words for t in word_terms(w)})
        terms = list(seen[0].keys() | seen[1].keys())
        columns = [pa.array(terms, pa.string()), *(pa.array([seen[c][t] for t in terms], pa.int64()) for c in (1, 0))]
        yield pa.RecordBatch.from_arrays(columns, ["term", "toxic", "clean"])


class Vocabulary:
    """Numbers of the known terms of words; those of words seen before are remembered."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        # whole words, and beginnings by their length
        self.numbers: dict[int, dict[str, int]] = {n: {} for n in (0, *BEGINNINGS)}
        for number, term in enumerate(terms):
            if term.endswith("*"):
                self.numbers[len(term) - 1][term[:-1]] = number
            else:
                self.numbers[0][term] = number
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.table = np.empty((0, 1 + len(BEGINNINGS)), np.int32)

    def __getstate__(self) -> dict:
        return {"terms": self.terms}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _learn(self, words: set[bytes]) -> None:
        """One row per word: the numbers of its terms, -1 for unknown ones, -2 for none."""
        texts = [word.decode("utf-8", "replace").lower() for word in words]
        whole = self.numbers[0].get
        columns = [[whole(text, -1) for text in texts]]
        for length in BEGINNINGS:
            known = self.numbers[length].get
            columns.append([known(text[:length], -1) if len(text) > length else -2 for text in texts])
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(texts))))
        self.table = np.concatenate([self.table, np.array(columns, np.int32).T])

    def counts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, times) for every known term of every text, in order; and for each text
        the squared length of its unknown terms, each word's counted as its own."""
        counted = []
        for text in texts:
            words: Counter[bytes] = Counter()
            for block in word_blocks(text):
                words.update(block)
            counted.append(words)
        if len(self.rows) > CACHED_WORDS:
            self._forget()
        self._learn(set().union(*counted).difference(self.rows))
        sizes = np.fromiter(map(len, counted), np.int64, len(counted))
        rows = np.fromiter(chain.from_iterable(map(self.rows.__getitem__, words) for words in counted), np.int64, sizes.sum())
        times = np.fromiter(chain.from_iterable(words.values() for words in counted), float, len(rows))
        terms = self.table[rows]
        known = terms >= 0
        places = np.repeat(np.arange(len(counted)) * len(self.terms), sizes)[:, None] + terms
        place, at = np.unique(places[known], return_inverse=True)
        size = max(len(self.terms), 1)
        unknown = np.bincount(np.repeat(np.arange(len(counted)), sizes), (1 + np.log(times)) ** 2 * (terms == -1).sum(1), len(counted))
        return place // size, place % size, np.bincount(at, np.repeat(times, known.sum(1)), len(place)), unknown


def _document_counts(batches: Iterator[pa.RecordBatch], known: Broadcast) -> Iterator[pa.RecordBatch]:
    """In how many documents each known term occurs, in parts that are to be added up."""
    vocabulary: Vocabulary = known.value
    seen = np.zeros(len(vocabulary.terms), np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            texts = [text.as_py() or b"" for text in batch.column(0)[start : start + TEXTS]]
            seen += np.bincount(vocabulary.counts(texts)[1], minlength=len(seen))
    some = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(seen[some], pa.int64())], ["id", "documents"])


class ExampleIndex:
    """Block-max inverted index over the examples' TF-IDF vectors."""

    def __init__(
        self, terms: list[str], idf: np.ndarray, unknown_idf: float, examples: list[tuple[int, int, bytes | None]], clean_weight: float = 1.0
    ):
        """``idf`` weighs the ``terms`` that examples have, ``unknown_idf`` all others.
        ``examples`` are (doc_id, toxic, text); ``clean_weight`` is how many clean documents of the
        corpus each clean example stands for, per toxic one."""
        self.vocabulary, self.idf, self.unknown_idf = Vocabulary(terms), idf, unknown_idf
        parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for start in range(0, len(examples), TEXTS):
            text, term, weight = self.vectors([x or b"" for _, _, x in examples[start : start + TEXTS]])
            parts.append((start + text, term, weight))
        example, term, value = map(np.concatenate, zip(*parts))
        # neighbours in this order share their heaviest term, which keeps block maxima low
        heaviest, first = np.full(len(examples), -1), np.lexsort((term, -value, example))
        starts = np.unique(example[first], return_index=True)[1]
        heaviest[example[first[starts]]] = term[first[starts]]
        order = np.lexsort(([doc_id for doc_id, _, _ in examples], heaviest)) if examples else np.empty(0, np.int64)
        self.ids = np.array([examples[i][0] for i in order], np.int64)
        self.toxic = np.array([examples[i][1] for i in order], float)
        self.weight = np.where(self.toxic > 0, 1.0, clean_weight)
        by_term = np.argsort(term, kind="stable")
        self.columns, self.values = np.argsort(order)[example[by_term]].astype(np.int32), value[by_term]
        self.sizes = np.bincount(term, minlength=len(idf))
        self.matrix = None
        self.prior = float((self.toxic * self.weight).sum() / max(self.weight.sum(), 1e-9)) if examples else 0.0
        bare = heaviest[order] < 0
        self.bare_score = self._vote(np.full(int(bare.sum()), 1.0), bare)

    def _arrange(self) -> None:
        """A matrix of the frequent terms' weights, and the largest of each block."""
        self.starts = np.cumsum(self.sizes) - self.sizes
        frequent = np.flatnonzero(self.sizes > FREQUENT * len(self.ids))
        self.row = np.full(len(self.sizes), -1)
        self.row[frequent] = np.arange(len(frequent))
        width = -(-len(self.ids) // BLOCK) * BLOCK
        self.matrix = np.zeros((len(frequent), width))
        for row, term in enumerate(frequent):
            part = slice(self.starts[term], self.starts[term] + self.sizes[term])
            self.matrix[row, self.columns[part]] = self.values[part]
        self.block_max = self.matrix.reshape(len(frequent), width // BLOCK, BLOCK).max(2, initial=0)

    def __getstate__(self) -> dict:
        # larger than what they are made from, so each worker makes its own when it needs them
        return {k: v for k, v in self.__dict__.items() if k not in ("starts", "row", "matrix", "block_max")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, matrix=None)

    def _vote(self, similarity: np.ndarray, chosen: np.ndarray) -> float:
        """Share of toxic neighbours, weighted by similarity and drawn a little to the
        share in the corpus."""
        weight = similarity * self.weight[chosen]
        return float(((weight * self.toxic[chosen]).sum() + 0.2 * self.prior) / (weight.sum() + 0.2))

    def vectors(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, weight) for every known term; all terms of a text together have length one."""
        text, term, times, unknown = self.vocabulary.counts(texts)
        weight = (1 + np.log(times)) * self.idf[term]
        length = np.sqrt(np.bincount(text, weight**2, len(texts)) + unknown * self.unknown_idf**2)
        return text, term, weight / length[text]

    def cosines(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, count: int, k: int) -> np.ndarray:
        """Cosines of ``count`` texts with the examples.  Those of examples that cannot be among
        a text's ``k`` nearest may be too low."""
        if self.matrix is None:
            self._arrange()
        width = self.matrix.shape[1]
        rare = self.row[term] < 0
        sizes = self.sizes[term[rare]]
        at = np.repeat(self.starts[term[rare]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        scores = np.bincount(
            np.repeat(text[rare] * width, sizes) + self.columns[at], self.values[at] * np.repeat(weight[rare], sizes), count * width
        ).reshape(count, width).astype(float, copy=False)
        frequent = np.zeros((count, len(self.matrix)))
        frequent[text[~rare], self.row[term[~rare]]] = weight[~rare]
        reachable = frequent @ self.block_max + scores.reshape(count, width // BLOCK, BLOCK).max(2, initial=0) + 1e-9
        for turn, block in enumerate(np.argsort(-reachable.sum(0))):
            if turn % 24 == 0:
                # what is known so far can only grow, so the k-th best is a lower limit
                least = np.partition(scores, -k, 1)[:, -k] if k <= width else np.zeros(count)
            texts, part = np.flatnonzero(reachable[:, block] >= least), slice(block * BLOCK, (block + 1) * BLOCK)
            scores[texts, part] += frequent[texts] @ self.matrix[:, part]
        return scores[:, : len(self.ids)]

    def judge(self, texts: list[bytes], k: int = NEIGHBOURS) -> list[tuple[float, list[int], list[float]]]:
        """For each text its score from 0 to 1, and the examples it rests on with their cosines,
        nearest first."""
        if not len(self.ids):
            return [(self.prior, [], [])] * len(texts)
        text, term, weight = self.vectors(texts)
        judged = []
        for number, scores in enumerate(self.cosines(text, term, weight, len(texts), k)):
            near = np.flatnonzero(scores >= max(np.partition(scores, -k)[-k] if k < len(scores) else 0, 1e-12))
            near = near[np.lexsort((near, -scores[near]))[:k]]
            known = len(near) or (text == number).any()
            score = self._vote(scores[near], near) if known else self.bare_score
            judged.append((score, self.ids[near].tolist(), scores[near].tolist()))
        return judged


def build_index(examples: DataFrame, documents: DataFrame | None = None, per_class: int = EXAMPLES_PER_CLASS) -> ExampleIndex:
    """The index over ``examples`` (doc_id, text, toxic).  Of each class about ``per_class`` rows
    are used, chosen by a hash of doc_id.  The rarity of terms is taken from ``documents``
    (text), by default from the examples."""
    known = examples.where("toxic in (0, 1) and doc_id is not null").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"), F.col("text").cast("binary").alias("text")
    )
    totals = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    parts = []
    for toxic, total in totals.items():
        share = int(min(1.0, per_class / total) * (1 << 30))
        parts.append((F.col("toxic") == toxic) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share))
    chosen = known.where(parts[0] | parts[-1] if parts else F.lit(False))
    chosen = stored(chosen, "toxicity-examples")
    rows = [(r["doc_id"], r["toxic"], bytes(r["text"] or b"")) for r in chosen.orderBy("doc_id").collect()]
    used = Counter(toxic for _, toxic, _ in rows)
    n1, n0 = max(used[1], 1), max(used[0], 1)
    terms = chosen.select("text", "toxic").mapInArrow(_term_counts, "term string, toxic long, clean long")
    terms = terms.groupBy("term").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b"))
    rate = (F.col("a") + F.col("b")) / (n1 + n0)
    part = lambda seen, n: F.when(seen > 0, seen * F.log(seen / (n * rate))).otherwise(0.0) + F.when(
        seen < n, (n - seen) * F.log((n - seen) / (n * (1 - rate)))
    ).otherwise(0.0)
    evidence = 2 * (part(F.col("a"), n1) + part(F.col("b"), n0))
    toxic_more = F.col("a") * n0 > F.col("b") * n1
    emphasis = 1 + EMPHASIS * F.when(toxic_more, F.sqrt(F.greatest(evidence, F.lit(0.0)))).otherwise(0.0)
    # as many as the examples have
    weighed = terms.select("term", emphasis.alias("emphasis")).orderBy("term").toArrow()
    names, emphases = weighed["term"].to_pylist(), weighed["emphasis"].to_numpy()
    texts = (examples if documents is None else documents).select(F.col("text").cast("binary").alias("text"))
    total = texts.count()
    vocabulary = texts.sparkSession.sparkContext.broadcast(Vocabulary(names))
    counted = texts.mapInArrow(partial(_document_counts, known=vocabulary), "id long, documents long")
    counted = counted.groupBy("id").agg(F.sum("documents").alias("documents")).toArrow()
    having = np.zeros(len(names))
    having[counted["id"].to_numpy()] = counted["documents"].to_numpy()
    idf = lambda documents: np.log((1 + total) / (1 + documents)) + 1
    represents = (totals.get(0, 0) / n0) / max(totals.get(1, 0) / n1, 1e-9) if used[1] and used[0] else 1.0
    return ExampleIndex(names, idf(having) * emphases, float(idf(1)), rows, represents)


def _judge_batches(batches: Iterator[pa.RecordBatch], index: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            rows = batch.slice(start, TEXTS)
            score, ids, cosines = zip(*index.value.judge([text.as_py() or b"" for text in rows.column(1)]))
            columns = [
                pa.array(score, pa.float64()), pa.array(ids, pa.list_(pa.int64())), pa.array(cosines, pa.list_(pa.float64()))
            ]
            yield pa.RecordBatch.from_arrays([rows.column(0), *columns], ["doc_id", "score", "examples", "cosines"])


def toxicity_scores(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """(doc_id, score, examples, cosines) for every row of ``docs``.

    Texts without a known term, empty and null ones included, get the share of toxic
    documents among such examples.  An index without examples scores everything 0.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("score double, examples array<long>, cosines array<double>")])
    return rows.mapInArrow(partial(_judge_batches, index=docs.sparkSession.sparkContext.broadcast(index)), schema)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document.  A third of the documents, told by a checksum of
    their id, is held out: their labels are never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scores = toxicity_scores(docs, build_index(docs.join(labels, "doc_id"), docs))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "examples", "cosines"
    )
