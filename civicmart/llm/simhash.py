"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of a 64-bit hash: it is set when more than
half of the document's word shingles have it set.  Documents whose fingerprints
differ in few bits are linked, and linked documents form groups.

Links are found by equality joins.  With at most ``d`` differing bits, cutting a
fingerprint into ``d // 2 + 1`` segments leaves one segment in which two linked
fingerprints differ by one bit at most.  So every distinct fingerprint is indexed
under each segment with one bit at a time blanked out, fingerprints that meet
under a key are candidates, and their full distance is verified.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.llm.tables import read_table, stored
from civicmart.operators.components import connected_components

HASH_SEED = 42
BITS = 64
# A key with more fingerprints than this is split by a second blanked-out key.
CROWDED_KEY = 1000

_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_BLOCK_BYTES = 1 << 20
_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None, None]


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text, block by block, so that a very long text
    never stands in memory as single words."""
    start = 0
    while start < len(text):
        gap = _SPACE.search(text, start + _BLOCK_BYTES)
        end = gap.start() if gap else len(text)
        yield text[start:end].lower().split()
        start = end


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each of the 64 bits set.  255 hashes at a time are
    summed in the eight byte lanes of one integer."""
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    lanes = ((padded.reshape(1, -1, 255) >> _SHIFTS) & _LANES).sum(2, dtype=np.uint64)
    return lanes.view(np.uint8).reshape(8, -1, 8).sum(1, dtype=np.int64).T.ravel()


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer; 0 without words."""
    counts, total, tail = np.zeros(BITS, np.int64), 0, []
    for block in _word_blocks(text or b""):
        words = tail + block
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        if len(hashes):
            counts += _bit_counts(hashes)
            total += len(hashes)
        tail = words[-(shingle_words - 1) :] if shingle_words > 1 else []
        words_seen = words
    if not total:
        if not text or not words_seen:
            return 0
        counts, total = _bit_counts(np.array([xxhash.xxh64_intdigest(b" ".join(words_seen), HASH_SEED)], np.uint64)), 1
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs``."""
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    return rows.mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words), schema)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _segments(bits: list[int], max_distance: int) -> list[list[int]]:
    return [part.tolist() for part in np.array_split(bits, max_distance // 2 + 1)]


def _mask(bits: list[int]) -> int:
    return sum(1 << b for b in bits)


def fingerprint_links(prints: DataFrame, max_distance: int = 3, crowded_key: int = CROWDED_KEY) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in 1 to ``max_distance`` bits.

    ``prints`` has one row per distinct ``fingerprint``.  Keys that a single
    fingerprint uses drop out before the join.  In a crowded key the remaining
    bits, which also differ by ``max_distance`` at most, are cut and blanked out
    in the same way, so its fingerprints meet in far smaller sets; nothing is left out.
    """
    keys, finer = [], []
    for segment in _segments(list(range(BITS)), max_distance):
        rest = [b for b in range(BITS) if b not in segment]
        for bit in segment:
            keys.append((bit, _signed(_mask(segment) & ~(1 << bit)), _signed(_mask(segment)), bit == segment[0]))
            for part in _segments(rest, max_distance):
                finer += [(bit, other, _signed(_mask(part) & ~(1 << other))) for other in part]
    spark = prints.sparkSession
    variants = F.explode(F.array(*[
        F.struct(F.lit(bit).alias("bit"), F.lit(mask).alias("mask")) for bit, mask, _, _ in keys
    ]))
    index = prints.select("fingerprint", variants.alias("v")).select(
        F.col("v.bit").alias("bit"), F.col("fingerprint").bitwiseAND(F.col("v.mask")).alias("rest"), "fingerprint"
    )
    shared = stored(
        index.withColumn("users", F.count(F.lit(1)).over(Window.partitionBy("bit", "rest"))).where("users > 1"), "shared-keys"
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    left, right = F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")

    # two fingerprints with an equal segment meet under each of its bits: the first one counts
    segment_of = F.broadcast(spark.createDataFrame([(b, m, f) for b, _, m, f in keys], "bit int, segment long, first boolean"))
    few = shared.where(F.col("users") <= crowded_key).join(segment_of, "bit")
    differs = F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(F.col("segment")) != 0
    plain = few.select("bit", "rest", "segment", "first", left).join(few.select("bit", "rest", right), ["bit", "rest"])
    plain = plain.where((F.col("a") < F.col("b")) & (distance <= max_distance) & (F.col("first") | differs)).select("a", "b")

    second = F.broadcast(spark.createDataFrame(finer, "bit int, other int, other_mask long"))
    many = shared.where(F.col("users") > crowded_key).join(second, "bit").select(
        "bit", "rest", "other", F.col("fingerprint").bitwiseAND(F.col("other_mask")).alias("other_rest"), "fingerprint"
    )
    key = ["bit", "rest", "other", "other_rest"]
    crowded = many.select(*key, left).join(many.select(*key, right), key)
    crowded = crowded.where((F.col("a") < F.col("b")) & (distance <= max_distance)).select("a", "b")
    return plain.union(crowded).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in ``max_distance`` bits
    or fewer; ``component_id`` is the smallest doc_id reachable over links, the
    document itself included.  Null, empty and blank texts share the fingerprint 0.
    Repeated rows get equal results; a null doc_id never names a group.  Other
    columns of ``docs`` are not looked at.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("root"), "first_id"
    )
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(first, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group is kept: the
    one with the smallest doc_id, once.  Rows without a doc_id stay as they are."""
    groups = near_duplicate_groups(docs.where("doc_id is not null"), shingle_words, max_distance)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def document_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hex digits."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
