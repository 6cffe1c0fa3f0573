"""A quality classifier learned without hand-made labels.

Simple heuristics vote on every document: good, poor or no opinion.  Expectation
maximisation over the counts of all vote patterns estimates how far each heuristic
can be trusted, and with that the probability that a document is good.  These
probabilities are the training labels of a linear scorer on hashed word shapes,
which then judges every document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.llm.tables import in_slices, read_table

POOR, GOOD, NO_VOTE = 0, 1, 2
# The scorer is fitted on about this many documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 8_000
FEATURES = 512
MAX_FALSE_ALARMS = 0.002
MIN_QUALITY = 0.5
CACHED_WORDS = 100_000
PIECE_BYTES = 64  # longer words, as in text without spaces, count as pieces of this length


def _votes() -> dict[str, Column]:
    """The heuristics.  Each compares a rate per word with a poor and a good limit."""
    text = F.coalesce("text", F.lit(""))
    words = F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1))
    per_word = lambda pattern: F.regexp_count(text, F.lit(pattern)) / words

    def vote(rate: Column, good_to: float, poor_from: float) -> Column:
        return F.when(rate >= poor_from, POOR).when(rate <= good_to, GOOD).otherwise(NO_VOTE)

    return {
        "symbols": vote(per_word(r"[#$%&*<>{}^~=\\|]+"), 0.05, 0.25),
        "capitals": vote(per_word(r"\p{Lu}{2,}"), 0.05, 0.4),
        "shouting": vote(per_word("!!"), 0.02, 0.2),
        "repetition": vote(per_word(r"(?<!\S)(\S+)(?=\s\1(?!\S))"), 0.05, 0.25),
        "sentences": F.when(words < 10, NO_VOTE).otherwise(vote(-per_word(r"\p{Ll}[.!?](?!\S)"), -0.02, -0.005)),
        "word_length": F.when(words < 3, NO_VOTE).otherwise(vote(F.abs(F.length(text) / words - 7.5), 3.0, 9.0)),
    }


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """P(good) of each vote pattern (rows of votes) by expectation maximisation.

    Each heuristic has a rate of good and poor votes among good documents and another
    among poor ones; no vote says nothing.  Every heuristic looks for a fault of its own, so poor documents share
    no pattern; what they have in common is that good ones hardly get a poor vote.
    ``MAX_FALSE_ALARMS`` states that, and any poor vote makes the start doubtful.
    """
    cast = np.eye(3)[patterns][:, :, [POOR, GOOD]]
    good = np.where((patterns == POOR).any(1), 0.05, 0.95)
    for _ in range(rounds):
        log_odds = np.zeros(len(patterns))
        for weight, sign in ((good * counts, 1), ((1 - good) * counts, -1)):
            rates = np.einsum("p,pjv->jv", weight, cast) + 0.1
            rates /= rates.sum(1, keepdims=True)
            if sign > 0:
                rates[:, POOR] = np.minimum(rates[:, POOR], MAX_FALSE_ALARMS)
            log_odds += sign * (np.log(weight.sum() + 1) + np.einsum("pjv,jv->p", cast, np.log(rates)))
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good


_RUNS = [(re.compile(p), r) for p, r in (("[^\\W\\d_]*[A-ZÀ-Þ]{2,}[^\\W\\d_]*", "X"), ("[^\\W\\d_]+", "x"), ("\\d+", "9"))]


_PIECES = re.compile(rb"\S{1,%d}" % PIECE_BYTES)


class ShapeScorer:
    """Logistic score of hashed word shapes; broadcast, it remembers frequent words."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = weights
        self.shapes: dict[bytes, int] = {}

    def _shape(self, word: bytes) -> int:
        """The feature of a word: its letters' case, digits and punctuation."""
        shape = word.decode("utf-8", "ignore")
        for pattern, short in _RUNS:
            shape = pattern.sub(short, shape)
        return 2 + zlib.crc32(shape.encode()) % (FEATURES - 2)

    def features(self, text: bytes) -> np.ndarray:
        """Share of the words with each shape; feature 0 is constant, feature 1 the
        share of words that repeat the one before."""
        words = text.split()
        if max(map(len, words), default=0) > PIECE_BYTES:
            words = _PIECES.findall(text)
        if len(self.shapes) > CACHED_WORDS:
            self.shapes.clear()
        for word in set(words).difference(self.shapes):
            self.shapes[word] = self._shape(word)
        counts = np.bincount(np.fromiter(map(self.shapes.__getitem__, words), np.int64, len(words)), minlength=FEATURES)
        counts[1] = sum(map(eq, words, words[1:]))
        shares = counts / max(1, len(words))
        shares[0] = 1.0
        return shares

    def fit(self, features: np.ndarray, good: np.ndarray, rounds: int = 12, ridge: float = 0.02) -> "ShapeScorer":
        """Weights by Newton's method for logistic loss with probabilities as labels."""
        weights = np.zeros(FEATURES)
        penalty = np.full(FEATURES, ridge)
        for _ in range(rounds):
            expected = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
            spread = np.maximum(expected * (1 - expected), 1e-4)
            gradient = features.T @ (good - expected) - penalty * weights
            weights += np.linalg.solve((features * spread[:, None]).T @ features + np.diag(penalty), gradient)
        self.weights = weights
        return self

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def _feature_batches(batches: Iterator[pa.RecordBatch], scorer: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        features = [scorer.value.features(text.as_py() or b"").astype("<f4").tobytes() for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.binary())], ["votes", "features"])


def fit_scorer(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> ShapeScorer:
    """Fit the label model on the votes over all documents, and the scorer on about
    ``training_documents`` of them.  Without documents every text scores 0.5."""
    votes = F.array(*_votes().values())
    # at most 3^6 patterns, whatever the corpus
    found = docs.select(votes.alias("votes")).groupBy("votes").count().collect()
    if not found:
        return ShapeScorer(np.zeros(FEATURES))
    counts = np.array([row["count"] for row in found], float)
    good = dict(zip((tuple(row["votes"]) for row in found), fit_votes(np.array([row["votes"] for row in found]), counts)))
    share = int(min(1.0, training_documents / counts.sum()) * (1 << 30))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) < share)
    empty = docs.sparkSession.sparkContext.broadcast(ShapeScorer())
    sample = chosen.select(votes.alias("votes"), F.col("text").cast("binary").alias("text")).mapInArrow(
        partial(_feature_batches, scorer=empty), "votes array<int>, features binary"
    ).collect()
    features = np.array([np.frombuffer(row["features"], "<f4") for row in sample], np.float32).reshape(-1, FEATURES)
    return ShapeScorer().fit(features, np.array([good[tuple(row["votes"])] for row in sample]))


def _score_batches(batches: Iterator[pa.RecordBatch], scorer: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        scores = [scorer.value.score(text.as_py() or b"") for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], ["row", "text", "quality"])


def scored_documents(docs: DataFrame, scorer: ShapeScorer) -> DataFrame:
    """(row, text, quality) for every row of ``docs``: its other columns, its text as
    bytes and the probability that it is good.  Null and empty texts are scored by
    the constant feature alone."""
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), F.col("text").cast("binary").alias("text")
    )
    schema = T.StructType([*rows.schema, T.StructField("quality", T.DoubleType())])
    return rows.mapInArrow(partial(_score_batches, scorer=docs.sparkSession.sparkContext.broadcast(scorer)), schema)


def good_documents(docs: DataFrame, min_quality: float = MIN_QUALITY) -> DataFrame:
    """The rows of ``docs``, unchanged, whose quality is ``min_quality`` or more."""
    kept = scored_documents(docs, fit_scorer(docs)).where(F.col("quality") >= min_quality)
    return kept.select(*[F.col("text").cast("string").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality and whether it is accepted."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = scored_documents(docs, fit_scorer(docs))
    return scored.select(F.col("row.doc_id").alias("doc_id"), "quality", (F.col("quality") >= MIN_QUALITY).alias("accepted"))
