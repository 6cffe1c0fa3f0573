"""Removing passages that repeat across a corpus, by windows of consecutive lines.

Every ``window`` consecutive lines of a document form a window, known by its hash; a
shorter document is one window of all its lines, so that copies of it are found too.
The first place of a window in the corpus (smallest doc_id, then line) stays; the
lines of every later place are removed, overlapping windows together.  So each
removed line still stands at an earlier place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.llm.tables import in_slices, read_table, stored

WINDOW_LINES = 3


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """(low, high, doc_id, text_hash, line) for every window with a visible character.
    Two independent 64-bit hashes keep different windows apart at any corpus size."""
    lines = F.split("text", "\n")
    hashed = docs.select(
        "doc_id", "text_hash",
        F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"), (F.trim(x) != "").alias("c"))).alias("lines"),
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("lines") - window + 1, F.lit(1)))
    each = hashed.select("doc_id", "text_hash", F.explode(F.transform(starts, lambda i: F.struct(
        (i - 1).alias("line"), F.slice("lines", i, window).alias("w")
    ))).alias("v"))
    return each.where(F.exists("v.w.c", lambda c: c)).select(
        F.xxhash64("v.w.a").alias("low"), F.xxhash64("v.w.b").alias("high"), "doc_id", "text_hash", F.col("v.line").alias("line")
    )


def _cut_lines(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Drop the lines that any repeated window of the document covers."""
    for batch in in_slices(batches):
        texts, counts = [], []
        for text, starts in zip(batch.column(1), batch.column(2)):
            if not starts.is_valid:
                texts.append(text.as_py())
                counts.append(0)
                continue
            lines = text.as_py().split(b"\n")
            edges = np.zeros(len(lines) + 1, np.int64)
            at = np.unique(starts.values.to_numpy())
            edges[at] += 1
            edges[np.minimum(at + window, len(lines))] -= 1
            covered = np.cumsum(edges)[:-1] > 0
            texts.append(b"\n".join(line for line, gone in zip(lines, covered.tolist()) if not gone))
            counts.append(int(covered.sum()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()), pa.array(counts, pa.int32())], ["row", "text", "removed"])


def deduplicated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """(row, text, removed) for every row of ``docs``: the document's other columns,
    the text that is left and the number of lines taken out.

    Lines end at a line break and count as they stand.  A document of fewer than
    ``window`` lines goes when an earlier one has the same text.  Windows of blank
    lines only and null texts are left alone.
    Rows that agree in doc_id and text count as one document and get the same
    result; a null doc_id comes before all others.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    windows = _windows(keyed.where("text is not null"), window)
    place = F.struct("doc_id", "text_hash", "line")
    repeated = windows.groupBy("low", "high").agg(F.min(place).alias("first"), F.max(place).alias("final")).where("first <> final")
    later = stored(
        windows.join(repeated.select("low", "high", "first"), ["low", "high"]).where(place != F.col("first"))
        .select("doc_id", "text_hash", "line"), "repeated-windows",
    )
    # the places of one document, at most one per line of its text
    covered = later.groupBy(F.col("doc_id").alias("d"), F.col("text_hash").alias("h")).agg(F.collect_set("line").alias("starts"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), F.col("text").cast("binary").alias("text"),
        F.xxhash64("text").alias("text_hash"),
    )
    joined = rows.join(covered, F.col("row.doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left")
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.BinaryType()), T.StructField("removed", T.IntegerType())])
    return joined.select("row", "text", "starts").mapInArrow(partial(_cut_lines, window=window), schema).select(
        "row", F.col("text").cast("string").alias("text"), "removed"
    )


def without_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with repeated passages taken out of the texts.  Documents that
    consist of repeats alone are left out; all others keep their columns."""
    left = deduplicated_lines(docs, window).where("removed = 0 or trim(text) <> ''")
    return left.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and how many lines went."""
    left = deduplicated_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return left.select(F.col("row.doc_id").alias("doc_id"), "text", F.col("removed").alias("n_removed"))
