"""From raw documents to token pieces: the stages of a training corpus.

Each stage takes the documents that its predecessor kept.  ``run`` writes what a stage
returns to the shared folder and reads it again for the next one, so a lost executor
never repeats earlier stages.  A stage's table is removed once the next one is written.

Null and empty texts count as documents without words.  Repeated rows and copies leave one
document, the one with the smallest doc_id.  Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicmart.llm import decontaminate, line_dedup, piece_codec, quality, simhash
from civicmart.llm.tables import discard, read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without passages of three lines or more that stand in an earlier document."""
    return line_dedup.without_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates: fingerprints of three-word
    shingles that differ in three bits at most."""
    return simhash.one_per_group(docs, shingle_words=3, max_distance=3)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without passages of the benchmark items."""
    return decontaminate.without_benchmark_text(docs, read_table(spark, source_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document as token pieces, with the text decoded from them."""
    return piece_codec.texts_in_pieces(docs)


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_text),
    ("token pieces", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of ``source_dir``."""
    docs, before = read_table(spark, source_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
        if before is not None:
            discard(before)
        before = docs
    return STAGES[-1][1](spark, docs, source_dir)
