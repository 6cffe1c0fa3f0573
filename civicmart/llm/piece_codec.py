"""Encoding and decoding texts with a SentencePiece model.

Texts up to ``LONG_TEXT`` characters are encoded in one go.  A longer text is cut
into chunks that are worked on by different tasks and still get exactly the pieces
of the whole text.

A sequence of pieces is the model's encoding of a text when, and only when, every
two neighbouring pieces are the encoding of their own joined text.  So a path of
pieces through a text weighs 0 if all its neighbours fit and minus infinity if not,
and the encoding is the heaviest path.  For each chunk a task lists the pieces that
may lie across its two borders and fills a transfer matrix with the weight of the
best path from one to the other.  Max-plus products of these small matrices pick the
piece across every border, and then each chunk is encoded on its own between them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from civicmart.llm.tables import in_slices, read_table, stored

LONG_TEXT = 1 << 16
CHUNK_CHARS = 1 << 13
CACHED_WORDS = 100_000
SPACE = "▁"  # how pieces write a space
_NO_PATH = -np.inf


class PieceCodec:
    """A SentencePiece model that remembers the ids of frequent words.

    No piece has a space after another character, so the words of a text are
    encoded independently.  Broadcast, a codec keeps its memory from task to task.
    """

    def __init__(self, model: bytes):
        self.model = model
        self._load()

    def __getstate__(self) -> bytes:
        return self.model

    def __setstate__(self, model: bytes) -> None:
        self.model = model
        self._load()

    def _load(self) -> None:
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(self.model)
        self.whole = SentencePieceProcessor(model_proto=self.model)
        spec.normalizer_spec.add_dummy_prefix = False
        self.inner = SentencePieceProcessor(model_proto=spec.SerializeToString())
        kinds = spec.SentencePiece
        self.pieces = {p.piece for p in spec.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.longest = max(map(len, self.pieces))
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        self.written = [
            bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE
            else p.piece.replace(SPACE, " ").encode() if p.piece in self.pieces else b""
            for p in spec.pieces
        ]
        self.words: dict[str, bytes] = {}
        self.fitting: dict[tuple[str, str], bool] = {}

    def encode(self, text: str) -> np.ndarray:
        words = text.split(" ")
        if not self.by_word or "" in words:
            return np.array(self.whole.encode(text), np.int32)
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        missing = list(set(words).difference(self.words))
        for word, ids in zip(missing, self.whole.encode(missing, num_threads=1)):
            self.words[word] = np.array(ids, np.int32).tobytes()
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.written.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")

    def fit(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay apart when their text is encoded."""
        known = self.fitting.get((left, right))
        if known is None:
            if len(self.fitting) > CACHED_WORDS:
                self.fitting.clear()
            encode = self.inner.encode
            known = self.fitting[left, right] = encode(left + right) == encode(left) + encode(right)
        return known

    def border_pieces(self, text: str, border: int) -> list[tuple[int, int]]:
        """(start, end) of every piece or single character that covers the
        character before ``border``."""
        if border == 0:
            return [(0, 0)]
        return [
            (start, end)
            for start in range(max(0, border - self.longest), border)
            for end in range(border, min(len(text), start + self.longest) + 1)
            if end == start + 1 or text[start:end] in self.pieces
        ]

    def transfer(self, text: str, first: int, last: int) -> np.ndarray:
        """Weights of the best paths between the pieces across two borders."""
        entries, exits = self.border_pieces(text, first), self.border_pieces(text, last)
        # by end position: start of the last piece -> entries that reach it, as bits
        reached: dict[int, dict[int, int]] = {}
        for number, (start, end) in enumerate(entries):
            reached.setdefault(end, {})[start] = 1 << number
        word_starts = [p for p in range(first, last) if text[p] == SPACE and p and text[p - 1] != SPACE] if self.by_word else []
        position = first - 1
        while (position := position + 1) < last:
            if word_starts and word_starts[0] <= position < word_starts[-1]:
                # no piece crosses the start of a word: whatever gets here also gets to the last word
                origin = reduce(or_, reached.pop(position, {}).values(), 0)
                position = word_starts[-1]
                reached = {position: {position: origin}}
                word_starts = []
            for start, origin in reached.pop(position, {}).items():
                left = text[start:position]
                for end in range(position + 1, min(len(text), position + self.longest) + 1):
                    right = text[position:end]
                    if (end == position + 1 or right in self.pieces) and (not left or self.fit(left, right)):
                        ends = reached.setdefault(end, {})
                        ends[position] = ends.get(position, 0) | origin
        matrix = np.full((len(entries), len(exits)), _NO_PATH)
        for column, (start, end) in enumerate(exits):
            origin = reached.get(end, {}).get(start, 0)
            for row in range(len(entries)):
                if origin >> row & 1:
                    matrix[row, column] = 0.0
        return matrix


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The best weight over every middle state: the associative product of transfers."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def _encode_batches(batches: Iterator[pa.RecordBatch], codec: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        ids = [codec.value.encode(text.as_py() or "") for text in batch.column(1)]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "piece_ids"])


def _cut_batches(batches: Iterator[pa.RecordBatch], codec: Broadcast, chunk: int) -> Iterator[pa.RecordBatch]:
    """Chunks of long texts, each with the characters around its borders."""
    margin = codec.value.longest
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            written = SPACE + text.as_py().replace(" ", SPACE)
            cuts = [*range(0, max(1, len(written) - margin), chunk), len(written)]
            rows = [
                {"key": key, "chunk": n, "from": max(0, a - margin), "first": a, "last": b, "text": written[max(0, a - margin) : b + margin]}
                for n, (a, b) in enumerate(zip(cuts, cuts[1:]))
            ]
            yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)


_CHUNK_SCHEMA = pa.schema([
    ("key", pa.int64()), ("chunk", pa.int32()), ("from", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("text", pa.string())
])


def _transfer_batches(batches: Iterator[pa.RecordBatch], codec: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            shift = row["from"]
            matrix = codec.value.transfer(row["text"], row["first"] - shift, row["last"] - shift)
            exits = codec.value.border_pieces(row["text"], row["last"] - shift)
            rows.append({
                "key": row["key"], "chunk": row["chunk"], "ends": [end + shift for _, end in exits], "weights": matrix.ravel().tolist()
            })
        yield pa.RecordBatch.from_pylist(rows, _TRANSFER_SCHEMA)


_TRANSFER_SCHEMA = pa.schema([
    ("key", pa.int64()), ("chunk", pa.int32()), ("ends", pa.list_(pa.int64())), ("weights", pa.list_(pa.float64()))
])


def _choose_borders(transfers: pa.Table) -> pa.Table:
    """For one text: where the chosen piece across each border ends."""
    rows = transfers.sort_by("chunk").to_pylist()
    matrices = [np.array(row["weights"]).reshape(-1, len(row["ends"])) for row in rows]
    scores = [np.zeros((1, 1))]
    for matrix in matrices:
        scores.append(max_plus(scores[-1], matrix))
    state, borders = int(scores[-1][0].argmax()), []
    for row, matrix, before in zip(reversed(rows), reversed(matrices), reversed(scores[:-1])):
        borders.append(row["ends"][state])
        state = int((before[0] + matrix[:, state]).argmax())
    borders = [0, *reversed(borders)]
    chunks = pa.array([row["chunk"] for row in rows], pa.int32())
    return pa.table([transfers["key"], chunks, borders[:-1], borders[1:]], names=["key", "chunk", "begin", "end"])


def _chunk_id_batches(batches: Iterator[pa.RecordBatch], codec: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [codec.value.inner.encode(text) for text in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ids, pa.list_(pa.int32()))], ["key", "chunk", "ids"])


def _encode_long(texts: DataFrame, codec: Broadcast, chunk: int) -> DataFrame:
    """(key, piece_ids) of long texts (key, text), chunk by chunk."""
    cut = texts.mapInArrow(
        partial(_cut_batches, codec=codec, chunk=chunk), "key long, chunk int, from long, first long, last long, text string"
    )
    chunks = stored(cut.repartition("key", "chunk"), "text-chunks")
    transfers = chunks.mapInArrow(partial(_transfer_batches, codec=codec), "key long, chunk int, ends array<long>, weights array<double>")
    borders = transfers.groupBy("key").applyInArrow(_choose_borders, "key long, chunk int, begin long, end long")
    own = F.substring("text", F.col("begin") - F.col("from") + 1, F.col("end") - F.col("begin"))
    inner = chunks.join(borders, ["key", "chunk"]).select("key", "chunk", own.alias("text"))
    ids = inner.mapInArrow(partial(_chunk_id_batches, codec=codec), "key long, chunk int, ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    return ids.groupBy("key").agg(F.flatten(in_order.getField("ids")).alias("piece_ids"))


def _decode_batches(batches: Iterator[pa.RecordBatch], codec: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        texts = [codec.value.decode(ids.values.to_pylist() if ids.is_valid else []) for ids in batch.column(1)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "piece_ids", "text"])


def _encode_and_decode(batches: Iterator[pa.RecordBatch], codec: Broadcast) -> Iterator[pa.RecordBatch]:
    return _decode_batches(_encode_batches(batches, codec), codec)


def _decoded(encoded: DataFrame, codec: Broadcast) -> DataFrame:
    schema = T.StructType([*encoded.schema, T.StructField("text", T.StringType())])
    return encoded.mapInArrow(partial(_decode_batches, codec=codec), schema)


def encode_texts(
    docs: DataFrame, model: bytes, long_text: int = LONG_TEXT, chunk: int = CHUNK_CHARS, with_text: bool = False
) -> DataFrame:
    """(doc_id, piece_ids) for every row of ``docs``: the ids that the model gives
    the whole text.  Null and empty texts have no pieces.  ``with_text`` adds the
    ``text`` that the pieces spell, decoded by the same worker."""
    codec = docs.sparkSession.sparkContext.broadcast(PieceCodec(model))
    fields = [docs.schema["doc_id"], T.StructField("piece_ids", T.ArrayType(T.IntegerType()))]
    if with_text:
        fields.append(T.StructField("text", T.StringType()))
    rows = docs.select("doc_id", "text")
    short = F.coalesce(F.length("text") <= long_text, F.lit(True))
    work = partial(_encode_and_decode if with_text else _encode_batches, codec=codec)
    encoded = rows.where(short).mapInArrow(work, T.StructType(fields))
    long_rows = rows.where(~short).select("doc_id", F.xxhash64("text").alias("key"), "text")
    pieces = _encode_long(long_rows.select("key", "text").dropDuplicates(["key"]), codec, max(chunk, 2 * codec.value.longest))
    long_encoded = long_rows.select("doc_id", "key").join(pieces, "key").select("doc_id", "piece_ids")
    return encoded.union(_decoded(long_encoded, codec) if with_text else long_encoded)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (doc_id, piece_ids) with the ``text`` that the pieces spell."""
    codec = encoded.sparkSession.sparkContext.broadcast(PieceCodec(model))
    return _decoded(encoded.select("doc_id", "piece_ids"), codec)


def read_model(model_file: str | None = None) -> bytes:
    """A model file's content; by default ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def texts_in_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, piece_ids, text, n_pieces) for every row of ``docs``, the text being
    the one decoded from the pieces."""
    return encode_texts(docs, read_model(model_file), with_text=True).withColumn("n_pieces", F.size("piece_ids"))


def document_pieces(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids and decoded text of all documents."""
    return texts_in_pieces(read_table(spark, source_dir, "documents"), model_file)
