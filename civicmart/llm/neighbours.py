"""Nearest neighbours by cosine on neighbour graphs.

The vectors are dealt at random into pieces of bounded size.  One task holds a piece and
links each of its vectors with the nearest others there.  A query walks greedily through the
graph of every piece: from the best vectors known so far to their neighbours, until nothing
nearer turns up.  The nearest of all pieces are its result.

How many vectors a query must keep on its walk depends on the data.  In each piece some
queries are therefore also compared with every vector, and the walks of the others widen until
they find the true neighbours.

``neighbour_graph`` links all vectors of a table in one graph by NN-descent: neighbours of a
vector's neighbours are likely to be its own neighbours.  It starts from vectors that fall on
the same side of random planes, and each round lets the neighbours around every vector meet
and keeps the nearest, until few links change.  It compares short codes of one byte per
component.

Equal vectors are one node of a graph, so a vector that occurs very often neither
fills its own neighbourhood nor crowds one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmart.llm.tables import in_slices, read_table, stored

LINKS = 24  # neighbours of a node in the graph
TABLES = 8  # independent sets of planes for the start
BLOCK = 1024  # vectors compared with each other at the start
MEETING = 2048  # vectors around one node that one task compares at a time
FEW_CHANGES = 0.05  # share of new links with which the graph is finished
PIECE = 16384  # vectors that share a graph in a search
ENTRY_STEP = 4  # every so many of them may be where a walk starts
BEAM = 16  # nodes a query keeps at first, and more of them each time that is too few
MIN_RECALL = 0.95  # share of the true neighbours that the search must find
TRIED_QUERIES = 200  # queries of each piece on which that is measured
SEED = 11


def _rows(column: pa.Array) -> np.ndarray:
    """The vectors of a list column in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(codes: pa.Array) -> np.ndarray:
    """Unit vectors of a column of short codes, one signed byte per component."""
    rows = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(len(codes), -1).astype(np.float32)
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = _rows(batch.column(1))
            codes = np.rint(rows / np.abs(rows).max(1, keepdims=True) * 127).astype(np.int8)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c.tobytes() for c in codes], pa.binary())], ["node", "code"])


def distinct_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """(node, ids, embedding): one row per different vector, named after its smallest
    vec_id, with the ``copies`` smallest ids that share it.  Vectors that are null,
    empty, zero or hold a null or non-finite component are left out."""
    clean = vectors.where("vec_id is not null and size(embedding) > 0").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ).where(F.exists("embedding", lambda x: x != 0)).select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = clean.withColumn("copy", rank).where(F.col("copy") <= copies)
    return few.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).select(
        F.col("ids")[0].alias("node"), "ids", "embedding"
    )


def _sides(batches: Iterator[pa.RecordBatch], planes: int) -> Iterator[pa.RecordBatch]:
    """One row per table of planes: on which side of each plane a vector lies, and how
    far along one more direction."""
    for batch in batches:
        unit = _unit(batch.column("code"))
        normals = np.random.default_rng(SEED).standard_normal((TABLES, planes + 1, unit.shape[1]))
        for table in range(TABLES):
            along = unit @ normals[table].T
            side = (along[:, :planes] > 0) @ (1 << np.arange(planes, dtype=np.int64))
            number = pa.array(np.full(len(unit), table, np.int32))
            yield pa.RecordBatch.from_arrays(
                [number, pa.array(side), pa.array(along[:, planes]), batch.column("node"), batch.column("code")],
                ["plane_table", "side", "along", "node", "code"],
            )


def _links(a: np.ndarray, b: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(near.astype(np.float64))], ["a", "b", "near"])


def _nearest_in(nodes: np.ndarray, unit: np.ndarray, k: int, least: np.ndarray | None = None, fresh: np.ndarray | None = None) -> pa.RecordBatch:
    """Each vector's ``k`` nearest of the others here, if nearer than ``least``.  Two
    vectors of which neither is ``fresh`` have met before."""
    near = unit @ unit.T
    near[nodes[:, None] == nodes[None, :]] = -2
    if fresh is not None:
        near[np.ix_(~fresh, ~fresh)] = -2
    k = min(k, len(nodes) - 1)
    best = np.argpartition(-near, k - 1, axis=1)[:, :k] if k else np.empty((len(nodes), 0), np.int64)
    row = np.repeat(np.arange(len(nodes)), k)
    column = best.ravel()
    value = near[row, column]
    use = value > (least[row] if least is not None else -2)
    return _links(nodes[row[use]], nodes[column[use]], value[use])


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, unit = batch.column("node").to_numpy(), _unit(batch.column("code"))
        for start in range(0, len(nodes), BLOCK):
            # a short rest is compared together with the block before it
            begin = max(0, min(start, len(nodes) - BLOCK))
            yield _nearest_in(nodes[begin : start + BLOCK], unit[begin : start + BLOCK], LINKS // 2)


def _whole_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, cut only where a meeting ends; they come sorted by meeting."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pa.concat_batches([rest, batch])
        ends = np.flatnonzero(np.diff(rest.column("meeting").to_numpy()))
        if len(ends):
            yield rest.slice(0, ends[-1] + 1)
            rest = rest.slice(ends[-1] + 1)
    if rest is not None and rest.num_rows:
        yield rest


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each meeting with each other."""
    for batch in _whole_meetings(batches):
        nodes, unit, least = batch.column("node").to_numpy(), _unit(batch.column("code")), batch.column("least").to_numpy()
        fresh = batch.column("fresh").to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(np.diff(batch.column("meeting").to_numpy())) + 1).tolist(), len(nodes)]
        found = [
            _nearest_in(nodes[i:j], unit[i:j], LINKS, least[i:j], fresh[i:j]) for i, j in zip(edges, edges[1:]) if j - i > 1 and fresh[i:j].any()
        ]
        if found:
            yield pa.concat_batches(found)


_LINK = "a long, b long, near double"


def _best_links(links: DataFrame) -> DataFrame:
    different = links.groupBy("a", "b").agg(F.max("near").alias("near"), F.min("fresh").alias("fresh"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("near"), "b"))
    return different.withColumn("rank", rank).where(F.col("rank") <= LINKS).select("a", "b", "near", "fresh")


def _meetings(graph: DataFrame, size: int) -> DataFrame:
    """(meeting, node, fresh): the nodes linked with each node, either way.  More than
    ``size`` of them are dealt into pieces, and every two pieces meet."""
    both = graph.select(F.col("a").alias("around"), F.col("b").alias("node"), "fresh").union(graph.select("b", "a", "fresh"))
    around = both.groupBy("around", "node").agg(F.max("fresh").alias("fresh"))
    pieces = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("around")) / size)
    piece = F.pmod(F.xxhash64("node"), F.col("pieces"))
    others = F.when(F.col("pieces") == 1, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1), F.col("piece"))
    )
    dealt = around.withColumn("pieces", pieces).withColumn("piece", piece).withColumn("other", F.explode(others))
    return dealt.select(F.xxhash64("around", F.least("piece", "other"), F.greatest("piece", "other")).alias("meeting"), "node", "fresh")


def neighbour_graph(nodes: DataFrame, meeting: int = MEETING) -> DataFrame:
    """Links (a, b, near) from every node of ``nodes`` (node, embedding) to ``LINKS`` near
    ones, with cosines of short codes."""
    nodes = stored(nodes.select("node", "embedding").mapInArrow(_shorten, "node long, code binary"), "codes")
    planes = max(0, min(24, round(math.log2(max(1, nodes.count()) / BLOCK))))
    sides = nodes.mapInArrow(partial(_sides, planes=planes), "plane_table int, side long, along double, node long, code binary")
    order = ["plane_table", "side", "along"]
    blocks = sides.repartitionByRange(*order).sortWithinPartitions(*order).select("node", "code")
    fresh = F.lit(True).alias("fresh")
    graph = stored(_best_links(blocks.mapInArrow(_compare_blocks, _LINK).select("*", fresh)), "neighbours")
    while graph.where("fresh").count() > FEW_CHANGES * graph.count():
        least = graph.groupBy(F.col("a").alias("node")).agg(F.when(F.count("b") < LINKS, -2.0).otherwise(F.min("near")).alias("least"))
        guests = _meetings(graph, meeting).join(nodes.join(least, "node"), "node").select("meeting", "node", "code", "least", "fresh")
        met = guests.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(_meet, _LINK)
        known = graph.select("a", "b", "near", F.lit(False).alias("fresh"))
        graph = stored(_best_links(known.union(met.select("*", fresh))), "neighbours")
    return graph.select("a", "b", "near")


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cosines in double precision, each row summed in the same order."""
    for batch in batches:
        ours, theirs = _rows(batch.column("wanted")), _rows(batch.column("embedding"))
        sizes = np.sqrt((ours**2).sum(1)) * np.sqrt((theirs**2).sum(1))
        yield _links(batch.column("a").to_numpy(), batch.column("b").to_numpy(), (ours * theirs).sum(1) / sizes)


def _piece_links(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The neighbour graph of one piece: every vector and its ``LINKS`` nearest are linked
    both ways.  The nodes linked with node i are ``ends[first[i] : first[i + 1]]``."""
    size, k = len(unit), min(LINKS, len(unit) - 1)
    near_ids = np.empty((size, k), np.int64)
    for start in range(0, size, BLOCK):
        near = unit[start : start + BLOCK] @ unit.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        near_ids[start : start + BLOCK] = np.argpartition(-near, k - 1, axis=1)[:, :k] if k else 0
    a, b = np.repeat(np.arange(size), k), near_ids.ravel()
    both = np.unique(np.concatenate([a * size + b, b * size + a]))
    return np.searchsorted(both // size, np.arange(size + 1)), both % size


def _best_of_rows(row: np.ndarray, node: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Where the ``most`` nearest nodes of each row stand, ties to the smaller node."""
    order = np.lexsort((node, -near, row))
    rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
    return order[rank < most]


class _Piece:
    """Some of the vectors with their own neighbour graph, held by one task."""

    def __init__(self, nodes: np.ndarray, rows: np.ndarray, k: int, needed: int, beam: int) -> None:
        order = np.argsort(nodes)
        self.nodes, self.rows, self.k, self.needed = nodes[order], rows[order], k, needed
        self.step, self.beam = beam, max(beam, k)
        self.sizes = np.sqrt((self.rows**2).sum(1))
        self.unit = (self.rows / self.sizes[:, None]).astype(np.float32)
        self.first, self.ends = _piece_links(self.unit)
        self.tried = False

    def _compare(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, node): the nearest nodes of each query among all."""
        near, most = wanted @ self.unit.T, min(self.beam, len(self.nodes))
        best = np.argpartition(-near, most - 1, axis=1)[:, :most]
        return np.repeat(np.arange(len(wanted)), most), best.ravel()

    def _walk(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, node): the nearest nodes that each query meets on its way through the graph.
        Each step goes to all nodes linked with those that the last step added to the nearest."""
        size, count = len(self.nodes), len(wanted)
        seen = np.zeros(count * size, bool)
        entries = self.unit[::ENTRY_STEP]
        most = min(self.beam, len(entries))
        start = np.argpartition(-(wanted @ entries.T), most - 1, axis=1)[:, :most] * ENTRY_STEP
        met = (np.arange(count)[:, None] * size + start).ravel()
        row, node, near, fresh = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32), np.empty(0, bool)
        while len(met := np.unique(met[~seen[met]])):
            seen[met] = True
            at, to = np.divmod(met, size)
            row, node = np.concatenate([row, at]), np.concatenate([node, to])
            near = np.concatenate([near, np.einsum("ij,ij->i", wanted[at], self.unit[to])])
            fresh = np.concatenate([np.zeros(len(fresh), bool), np.ones(len(at), bool)])
            best = _best_of_rows(row, node, near, self.beam)
            row, node, near, fresh = row[best], node[best], near[best], fresh[best]
            begin, end = self.first[node[fresh]], self.first[node[fresh] + 1]
            links = end - begin
            place = np.arange(links.sum()) + np.repeat(begin - (np.cumsum(links) - links), links)
            met = np.repeat(row[fresh], links) * size + self.ends[place]
        return row, node

    def _score(self, rows: np.ndarray, row: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` nearest of the nodes found for each query, by cosines in double precision."""
        sizes = np.sqrt((rows**2).sum(1))
        near = np.round(np.einsum("ij,ij->i", rows[row], self.rows[node]) / sizes[row] / self.sizes[node], 12)
        best = _best_of_rows(row, node, near, self.k)
        return row[best], node[best], near[best]

    def _widen(self, rows: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The true neighbours of some queries; from now on, walks keep enough nodes to find
        the ``needed`` nearest of them."""
        true = self._score(rows, *self._compare(wanted))
        wanted_pairs = _best_of_rows(*true, self.needed)
        pairs = true[0][wanted_pairs] * len(self.nodes) + true[1][wanted_pairs]
        while self.beam < len(self.nodes):
            row, node, _ = self._score(rows, *self._walk(wanted))
            if np.isin(pairs, row * len(self.nodes) + node).sum() >= MIN_RECALL * len(pairs):
                break
            self.beam += self.step
        return true

    def nearest(self, asked: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        wanted = (rows / np.sqrt((rows**2).sum(1, keepdims=True))).astype(np.float32)
        tried = 0 if self.tried else min(TRIED_QUERIES, len(asked))
        found = [self._widen(rows[:tried], wanted[:tried])] if tried else []
        self.tried = True
        if tried < len(asked):
            search = self._walk if self.beam < len(self.nodes) else self._compare
            row, node, near = self._score(rows[tried:], *search(wanted[tried:]))
            found.append((row + tried, node, near))
        row, node, near = map(np.concatenate, zip(*found))
        other = asked[row] != self.nodes[node]
        return _links(asked[row[other]], self.nodes[node[other]], near[other])


def _search_pieces(batches: Iterator[pa.RecordBatch], k: int, needed: int, beam: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest nodes of each piece for every query.  Rows come sorted by piece, its
    nodes before the queries."""
    here, held, graph = None, [], None
    for batch in in_slices(batches):
        part = batch.column("piece").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for i, j in zip(edges, edges[1:]):
            if i == j:
                continue
            (piece, asks), rows = divmod(int(part[i]), 2), batch.slice(i, j - i)
            rows = rows.column("node").to_numpy(), _rows(rows.column("embedding"))
            if not asks:
                if piece != here:
                    here, held, graph = piece, [], None
                held.append(rows)
            elif piece == here:
                if graph is None:
                    graph, held = _Piece(*map(np.concatenate, zip(*held)), k + 1, needed, beam), []
                yield graph.nearest(*rows)


def near_nodes(nodes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(a, b): nodes b that hold the ``k`` nearest of each query node a, for at least
    ``MIN_RECALL`` of them.  Both tables have (node, embedding).

    The nodes are dealt at random into pieces of about ``PIECE``, each with a graph of its
    own, and every query walks through each of them."""
    pieces = max(1, math.ceil(nodes.count() / PIECE))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pieces - 1).cast("long"))).alias("piece")
    dealt = nodes.select(F.pmod(F.xxhash64("node"), F.lit(pieces)).alias("piece"), F.lit(False).alias("asks"), "node", "embedding").union(
        queries.select(every, F.lit(True), "node", "embedding")
    ).repartitionByRange(pieces, "piece").sortWithinPartitions("piece", "asks")
    # a query's neighbours are spread over the pieces, and its own node is among the nearest
    needed = math.ceil(k / pieces) + 1
    near = dealt.mapInArrow(partial(_search_pieces, k=k, needed=needed, beam=BEAM), _LINK)
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("near"), "b"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("a", "b")


def _even(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) with zeros added to vectors that are shorter than others."""
    size = F.size("embedding")
    least, most = vectors.where(size > 0).agg(F.min(size), F.max(size)).first()
    if least == most:
        return vectors.select("vec_id", "embedding")
    kind = vectors.schema["embedding"].dataType
    zeros = F.array_repeat(F.lit(0).cast(kind.elementType), F.lit(most) - size)
    return vectors.select("vec_id", F.when(size > 0, F.concat("embedding", zeros)).alias("embedding"))


def nearest_vectors(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for every row of ``vectors`` (vec_id, embedding)
    that satisfies ``is_query`` (a condition on vec_id), its ``k`` nearest other rows by
    cosine, ties to the smaller vec_id.

    Vectors that are null, empty, zero or hold a null or non-finite component take no part.
    Of vectors of unequal length the shorter one counts as ending in zeros.  Repeated rows
    count as further vectors, other columns are not looked at, and an empty table gives an
    empty result."""
    vectors = _even(vectors)
    nodes = stored(distinct_vectors(vectors, k + 1), "vectors")
    queries = vectors.where(is_query).select(F.col("vec_id").cast("bigint").alias("query_id"), "embedding")
    asked = stored(queries.join(nodes.select("node", "embedding"), "embedding").select("query_id", "node"), "asked")
    near = near_nodes(nodes, nodes.join(asked.select("node").distinct(), "node"), k)
    # the query's own node is a candidate too: other rows may hold the same vector
    near = near.union(asked.select("node", "node")).distinct()
    pairs = near.join(nodes.select(F.col("node").alias("b"), "embedding"), "b").join(
        nodes.select(F.col("node").alias("a"), F.col("embedding").alias("wanted")), "a"
    )
    scored = pairs.select("a", "b", "wanted", "embedding").mapInArrow(_cosines, _LINK)
    rows = scored.join(nodes.select(F.col("node").alias("b"), F.explode("ids").alias("vec_id")), "b").join(
        asked.withColumnRenamed("node", "a"), "a"
    ).where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("near"), "vec_id"))
    return rows.select("query_id", rank.alias("rank"), "vec_id", F.col("near").alias("score")).where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    return nearest_vectors(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
