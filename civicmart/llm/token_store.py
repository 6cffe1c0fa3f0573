"""Token ids of a corpus in raw binary shards, with constant-time access by document.

Layout of a store: documents are sorted by ``doc_id`` and dealt into shards of
neighbouring ids.  A shard file holds nothing but token ids, as little-endian
unsigned integers of ``id_bytes`` bytes, document after document, each closed by
the end id.  The index is a table with one row per bucket of keys: a minimal
perfect hash leads a key to its slot, and the slot holds a fingerprint that tells
unknown keys apart, the shard, the offset and the number of ids.

Tasks write shard files under names of their own, and only the names that finished
tasks report enter the index, so a repeated task leaves no trace in the store.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicmart.config import shared_location
from civicmart.llm.tables import read_table, stored

END_ID = 1
KEYS_PER_BUCKET = 1 << 16
CACHED_WORDS = 500_000

# A word of Latin letters, perhaps followed by punctuation: it is lower-cased and
# cut the same way with or without the tokenizer's own normaliser.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-;?|]*)")


def _byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte
    (here keyed by the Latin-1 character of that byte)."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class CorpusEncoder:
    """Encodes whole texts with a byte-level word tokenizer.

    The tokenizer drops white space and never joins characters across it, so a text
    is the sequence of its words' ids, and the ids of frequent words are remembered.
    Broadcast, an encoder keeps its memory from task to task of a Python worker.
    """

    def __init__(self, definition: str, end_id: int = END_ID):
        self.tokenizer = Tokenizer.from_str(definition)
        self.id_bytes = 2 if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        self.kind = f"<u{self.id_bytes}"
        self.alphabet = _byte_alphabet()
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.kind).tobytes()

    def _part(self, part: str) -> bytes:
        packed = self.parts.get(part)
        if packed is None:
            written = part.encode().decode("latin-1").translate(self.alphabet)
            packed = self.parts[part] = self._packed([t.id for t in self.tokenizer.model.tokenize(written)])
        return packed

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        plain = _PLAIN_WORD.fullmatch(text) if len(text) < 64 else None
        if plain:
            return self._part(plain[1].lower()) + self._part(plain[2])
        return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: bytes) -> bytes:
        """The ids of a text, packed."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if len(self.parts) > CACHED_WORDS:
            self.parts = {"": b""}
        words = text.split()
        known = self.words
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))


@dataclass(frozen=True)
class TokenStore:
    """Where a written store lies: its folder, index and shard tables."""

    folder: str
    id_bytes: int
    index: DataFrame
    shards: DataFrame
    buckets: int


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Append the sorted documents of one task to one file; report each document's place."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    out, previous, written = None, None, 0
    for batch in batches:
        if out is None:
            encode, id_bytes = encoder.value.encode, encoder.value.id_bytes
            end = end_id.to_bytes(id_bytes, "little")
            system, path = fs.FileSystem.from_uri(folder)
            name = f"{uuid.uuid4().hex}.ids"
            out = system.open_output_stream(f"{path}/{name}")
        ids, firsts, sizes = [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if doc_id != previous:
                packed = encode(text.as_py() or b"") + end
                out.write(packed)
                ids.append(doc_id)
                firsts.append(written)
                sizes.append(len(packed) // id_bytes)
                written += sizes[-1]
                previous = doc_id
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([name] * len(ids), pa.string()), pa.array(firsts, pa.int64()), pa.array(sizes, pa.int64())],
            ["doc_id", "shard", "first", "n_tokens"],
        )
    if out is not None:
        out.close()


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A well-mixed 64-bit hash of integer keys, different for each level."""
    x = keys.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build_perfect_hash(keys: np.ndarray) -> list[bytes]:
    """Bit tables of a minimal perfect hash over distinct keys.  In each table a
    bit is set where exactly one remaining key falls; the others go on to the next."""
    tables = []
    while len(keys):
        size = 8 * (len(keys) // 4 + 1)
        at = (_mixed(keys, len(tables)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        tables.append(np.packbits(alone).tobytes())
        keys = keys[~alone[at]]
    return tables


def perfect_slots(tables: list[bytes], keys: np.ndarray) -> np.ndarray:
    """The slot of each key, 0 to the number of indexed keys - 1; -1 where no table
    has it.  A key that was never indexed may get any slot."""
    slots, before = np.full(len(keys), -1, np.int64), 0
    for level, table in enumerate(tables):
        bits = np.unpackbits(np.frombuffer(table, np.uint8))
        at = (_mixed(keys, level) % np.uint64(len(bits))).astype(np.int64)
        found = (slots < 0) & (bits[at] == 1)
        ranks = np.cumsum(bits, dtype=np.int64)
        slots[found] = before + ranks[at[found]] - 1
        before += int(ranks[-1])
    return slots


_FINGERPRINT_LEVEL = 1000


def _build_bucket(entries: pa.Table) -> pa.Table:
    keys = entries["doc_id"].to_numpy()
    tables = build_perfect_hash(keys)
    order = np.argsort(perfect_slots(tables, keys))
    column = lambda name, kind: [entries[name].to_numpy()[order].astype(kind).tobytes()]
    return pa.table({
        "bucket": entries["bucket"][:1], "tables": pa.array([tables], pa.list_(pa.binary())),
        "fingerprints": [_mixed(keys[order], _FINGERPRINT_LEVEL).astype("<u4").tobytes()],
        "shards": column("shard_no", "<i4"), "firsts": column("first", "<i8"), "sizes": column("n_tokens", "<i8"),
    })


def _look_up(keys: pa.Table, bucket: pa.Table) -> pa.Table:
    wanted = keys["doc_id"].to_numpy()
    if bucket.num_rows and len(wanted):
        row = bucket.to_pylist()[0]
        slots = perfect_slots(row["tables"], wanted)
        prints = np.frombuffer(row["fingerprints"], "<u4")
        known = (slots >= 0) & (prints[slots] == _mixed(wanted, _FINGERPRINT_LEVEL).astype("<u4"))
        wanted, slots = wanted[known], slots[known]
        places = [np.frombuffer(row[c], k)[slots] for c, k in (("shards", "<i4"), ("firsts", "<i8"), ("sizes", "<i8"))]
    else:
        wanted, places = wanted[:0], [np.array([], k) for k in ("<i4", "<i8", "<i8")]
    return pa.table([wanted, *places], names=["doc_id", "shard_no", "first", "n_tokens"])


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket")


def write_tokens(docs: DataFrame, definition: str, end_id: int = END_ID) -> TokenStore:
    """Encode every document of ``docs`` and write shards and index to a fresh folder.

    ``definition`` is the text of a tokenizer file.  ``doc_id`` must be an integer;
    rows without one are left out, and of rows that share one the first text in
    order is stored.  Null and empty texts consist of the end id alone.
    """
    spark = docs.sparkSession
    folder = shared_location(spark, "token-store")
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    encoder = CorpusEncoder(definition, end_id)
    ordered = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    write = partial(_write_shard, folder=folder, encoder=spark.sparkContext.broadcast(encoder), end_id=end_id)
    entries = stored(ordered.mapInArrow(write, "doc_id long, shard string, first long, n_tokens long"), "token-entries")
    # one row per shard, so a single task can number them
    sizes = entries.groupBy("shard").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("n_tokens"))
    earlier = Window.orderBy("first_id")
    shards = stored(sizes.select(
        "shard", (F.row_number().over(earlier) - 1).alias("shard_no"),
        (F.sum("n_tokens").over(earlier) - F.col("n_tokens")).alias("shard_start"),
    ), "token-shards")
    buckets = entries.count() // KEYS_PER_BUCKET + 1
    places = entries.join(shards, "shard").select(_bucket(buckets), "doc_id", "shard_no", "first", "n_tokens")
    schema = "bucket int, tables array<binary>, fingerprints binary, shards binary, firsts binary, sizes binary"
    index = stored(places.groupBy("bucket").applyInArrow(_build_bucket, schema), "token-index")
    return TokenStore(folder, encoder.id_bytes, index, shards, buckets)


def _read_places(batches: Iterator[pa.RecordBatch], folder: str, id_bytes: int) -> Iterator[pa.RecordBatch]:
    system, path = fs.FileSystem.from_uri(folder)
    opened, file = None, None
    for batch in batches:
        payloads = []
        for shard, first, size in zip(*(batch.column(c).to_pylist() for c in ("shard", "first", "n_tokens"))):
            if shard != opened:
                if file is not None:
                    file.close()
                opened, file = shard, system.open_input_file(f"{path}/{shard}")
            file.seek(first * id_bytes)
            payloads.append(np.frombuffer(file.read(size * id_bytes), f"<u{id_bytes}").astype("<u4").tobytes())
        columns = [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(payloads, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
    if file is not None:
        file.close()


def read_tokens(store: TokenStore, keys: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for every row of ``keys`` (doc_id) that the
    store knows.  ``start`` counts the ids of all documents before it, and ``ids``
    are little-endian unsigned 32-bit integers, the end id included."""
    wanted = keys.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), _bucket(store.buckets))
    found = wanted.groupBy("bucket").cogroup(store.index.groupBy("bucket")).applyInArrow(
        _look_up, "doc_id long, shard_no int, first long, n_tokens long"
    )
    places = found.join(store.shards, "shard_no").select(
        "doc_id", (F.col("shard_start") + F.col("first")).alias("start"), "n_tokens", "shard", "first"
    )
    placed = places.repartition("shard").sortWithinPartitions("shard", "first")
    read = partial(_read_places, folder=store.folder, id_bytes=store.id_bytes)
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents to a token store, read each one back through the index,
    and return its place, size and checksum.  The tokenizer file defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    tokens = read_tokens(write_tokens(docs, definition), docs.select("doc_id").distinct())
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
