"""Near-duplicate embeddings by product quantisation.

Vectors fall into lists, each around a centre, and are described by short codes of what is
left after the centre is taken away.  A vector is compared with the lists where something as
near as a duplicate may lie.  There its distances to all members are looked up in tables of
squared distances between parts of vectors and parts of codes.  A member's stored coding error
tells how far off such a distance can be, so this step loses nothing.  What remains is
compared by cosine on the vectors themselves.

Members so close to the centre that any two of them must be duplicates are its core.  They are
counted, not compared, so thousands of near copies cost no more than other vectors.  Equal
vectors are one vector with a number of copies.  No pairs leave a task: it returns counts, and
for each vector one link to the group it belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.llm.tables import read_table, stored
from civicmart.operators.components import connected_components

MIN_COSINE = 0.95
SAMPLE_VECTORS = 20_000  # the quantiser is fitted on about this many, chosen by a hash
MOST_LISTS = 1024
PART = 4  # components a code letter stands for
LETTERS = 64
BLOCK = 1024  # members of a list that are compared at a time
QUERIES = 256


def _centres(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means centres, starting from points of the sample."""
    centres = points[np.random.default_rng(0).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        nearest = np.argmin(_squares(points, centres), 1)
        sums, sizes = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def unit_rows(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors of length one in double precision; shorter vectors end in zeros."""
    rows = np.zeros((len(column), dims))
    rows[np.arange(dims) < column.value_lengths().to_numpy(False)[:, None]] = column.flatten().to_numpy(False)
    rows /= np.abs(rows).max(1, initial=0, keepdims=True)  # no square over- or underflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Quantiser:
    """List centres and code letters, and which lists a vector must be compared with.

    ``reach`` is the distance of two vectors at ``min_cosine``.  A duplicate of a vector is
    expected beyond the plane halfway to another centre if the vector is within ``margin`` of
    that plane.  By default the margin is four standard deviations of a step of length ``reach``
    in a random direction.  With ``every_list`` it is ``reach`` itself, and nothing can be missed.
    """

    def __init__(self, sample: np.ndarray, lists: int, min_cosine: float, every_list: bool = False):
        self.min_cosine, self.reach = min_cosine, float(np.sqrt(2 - 2 * min_cosine)) + 1e-7
        self.margin = self.reach * (1.0 if every_list else min(1.0, 4 / np.sqrt(sample.shape[1])))
        self.centres = _centres(sample, lists)
        left = sample - self.centres[np.argmin(_squares(sample, self.centres), 1)]
        self.letters = [_centres(left[:, i : i + PART], LETTERS) for i in range(0, sample.shape[1], PART)]
        self.gaps = np.sqrt(_squares(self.centres, self.centres)) + 1e-12

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, ...]:
        """Shelf, code, coding error and shelves to search, for each vector.

        List ``i`` has two shelves: ``2 i`` for its core and ``2 i + 1`` for the others.
        """
        squares = _squares(units, self.centres)
        own, at = squares.argmin(1), np.arange(len(units))
        distance = np.sqrt(squares)
        core = distance[at, own] < self.reach / 2 - 1e-6
        left = units - self.centres[own]
        codes = np.stack([_squares(left[:, i * PART : (i + 1) * PART], l).argmin(1) for i, l in enumerate(self.letters)], 1)
        error = np.linalg.norm(left - np.concatenate([l[codes[:, i]] for i, l in enumerate(self.letters)], 1), axis=1)
        to_plane = (squares - squares[at, own][:, None]) / (2 * self.gaps[own])
        # each two lists meet once, from the one with the smaller number
        later = np.arange(len(self.centres)) > own[:, None]
        search = np.zeros((len(units), 2 * len(self.centres)), bool)
        search[:, ::2] = later & (distance <= 1.5 * self.reach)
        search[:, 1::2] = later & (to_plane <= self.margin)
        search[at, 2 * own] = ~core & (distance[at, own] <= 1.5 * self.reach)
        search[at, 2 * own + 1] = ~core
        return 2 * own + ~core, codes.astype(np.uint8), error, [np.flatnonzero(s) for s in search]

    def distances(self, units: np.ndarray, shelf: int, codes: np.ndarray) -> np.ndarray:
        """Distances of vectors to coded members of a shelf, summed up from tables."""
        left = units - self.centres[shelf // 2]
        total = np.zeros((len(units), len(codes)), np.float32)
        for i, letters in enumerate(self.letters):
            total += _squares(left[:, i * PART : (i + 1) * PART], letters).astype(np.float32)[:, codes[:, i]]
        return np.sqrt(total)


def _encode_batches(batches: Iterator[pa.RecordBatch], quantiser: Broadcast, dims: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(start, BLOCK)
            shelf, codes, error, search = quantiser.value.encode(unit_rows(rows.column(2), dims))
            columns = [
                pa.array(shelf, pa.int32()), pa.array([c.tobytes() for c in codes], pa.binary()),
                pa.array(error, pa.float64()), pa.array(search, pa.list_(pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays([*rows.columns, *columns], [*rows.schema.names, "shelf", "code", "error", "search"])


class _Members:
    """One block of a shelf; collects how many duplicates each member has and which members
    belong together."""

    def __init__(self, rows: pa.Table, shelf: int, dims: int):
        rows = rows.combine_chunks()
        column = lambda name: rows[name].combine_chunks()
        self.shelf, self.ids, self.copies = shelf, rows["node"].to_numpy(), rows["copies"].to_numpy()
        self.units, self.error = unit_rows(column("embedding"), dims), rows["error"].to_numpy()
        self.codes = np.array([np.frombuffer(c, np.uint8) for c in rows["code"].to_pylist()])
        self.links, self.root = np.zeros(len(self.ids), np.int64), np.arange(len(self.ids))

    def compare(self, rows: pa.RecordBatch, quantiser: Quantiser) -> list[tuple[int, int, int]]:
        """(node, links, a member it is linked to) for the vectors of ``rows`` with links here."""
        units, found = unit_rows(rows["embedding"], self.units.shape[1]), []
        ids, copies, shelves = (rows[c].to_numpy(False) for c in ("node", "copies", "home"))
        near = quantiser.distances(units, self.shelf, self.codes) <= quantiser.reach + self.error + 1e-4
        # within a shelf, each of two members looks for the other
        near &= (shelves != self.shelf)[:, None] | (ids[:, None] < self.ids)
        some, members = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        linked = near[np.ix_(some, members)] & (units[some] @ self.units[members].T >= quantiser.min_cosine)
        self.links[members] += copies[some] @ linked
        for at, row in zip(some, linked):
            if row.any():
                roots = self.root[members[row]]
                least = roots.min()
                if (roots != least).any():
                    self.root[np.isin(self.root, roots)] = least
                found.append((ids[at], self.copies[members[row]].sum(), self.ids[least]))
        return found

    def result(self) -> list[tuple[int, int, int]]:
        some = np.flatnonzero(self.links)
        return list(zip(self.ids[some], self.links[some], self.ids[self.root[some]]))


def _compare_batches(batches: Iterator[pa.RecordBatch], quantiser: Broadcast, dims: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by shelf and block, members before the vectors to compare."""
    here, waiting, members = None, [], None

    def rows(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(np.array(c, np.int64)) for c in columns], ["node", "links", "peer"])

    for batch in batches:
        keys = np.stack([batch[c].to_numpy(False).astype(np.int64) for c in ("shelf", "block", "asks")], 1)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)] if len(keys) else []
        for start, end in zip(edges, edges[1:]):
            shelf, block, asks = keys[start]
            if (shelf, block) != here:
                if members:
                    yield rows(members.result())
                here, waiting, members = (shelf, block), [], None
            if not asks:
                waiting.append(batch.slice(start, end - start))
            elif waiting:
                members = members or _Members(pa.Table.from_batches(waiting), int(shelf), dims)
                for first in range(start, end, QUERIES):
                    yield rows(members.compare(batch.slice(first, min(QUERIES, end - first)), quantiser.value))
    if members:
        yield rows(members.result())


def _usable(vector: str) -> F.Column:
    """Whether a vector has a direction: finite components that are not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _links(nodes: DataFrame, min_cosine: float, every_list: bool) -> DataFrame:
    """(node, links, peer): parts of the number of duplicates of each node, and links that
    connect every group of duplicates."""
    spark = nodes.sparkSession
    total, dims = nodes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not total:
        return spark.createDataFrame([], "node long, links long, peer long")
    dims = -(-dims // PART) * PART
    share = int(min(1.0, SAMPLE_VECTORS / total) * (1 << 30))
    sample = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < share).select("embedding").toArrow().column(0).combine_chunks()
    lists = min(MOST_LISTS, int(np.ceil(np.sqrt(total))), len(sample))
    quantiser = Quantiser(unit_rows(sample, dims), lists, min_cosine, every_list)
    shared = spark.sparkContext.broadcast(quantiser)
    kind = nodes.schema["embedding"].dataType.simpleString()
    coded = stored(nodes.mapInArrow(
        partial(_encode_batches, quantiser=shared, dims=dims),
        f"node long, copies long, embedding {kind}, shelf int, code binary, error double, search array<int>",
    ), "coded-vectors")
    # two rows a list at most
    blocks = F.broadcast(coded.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")))
    members = coded.join(blocks, "shelf").select(
        "shelf", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"), F.lit(0).alias("asks"), "node", "copies",
        "embedding", "code", "error", F.col("shelf").alias("home"),
    )
    asking = coded.select("node", "copies", "embedding", F.col("shelf").alias("home"), F.explode("search").alias("shelf")).join(blocks, "shelf").select(
        "shelf", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("asks"), "node", "copies",
        "embedding", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("double").alias("error"), "home",
    )
    met = members.union(asking).repartition("shelf", "block").sortWithinPartitions("shelf", "block", "asks")
    compared = met.mapInArrow(partial(_compare_batches, quantiser=shared, dims=dims), "node long, links long, peer long")
    core = coded.where("shelf % 2 = 0")
    cores = core.groupBy("shelf").agg(F.sum("copies").alias("all_copies"), F.min("node").alias("peer"))
    certain = core.join(cores, "shelf").select("node", (F.col("all_copies") - F.col("copies")).alias("links"), "peer")
    return stored(compared.union(certain), "vector-links")


def duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, every_list: bool = False) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Vectors are linked when their cosine is ``min_cosine`` or more; ``n_links`` counts the other
    rows a vector is linked to, ``component_id`` is the smallest vec_id that links lead to, and
    ``kept`` tells whether that is the vector itself.  No link is reported below ``min_cosine``.
    Vectors whose differences follow the directions in which the whole table varies may miss some
    links; ``every_list`` finds all, and compares far more.  Vectors that are null, empty or zero, or
    hold null or non-finite components, have no links.  Of vectors of unequal length the shorter
    one counts as ending in zeros.  Repeated rows count as further vectors.  Rows without a
    vec_id are left out, other columns are not looked at.
    """
    rows = vectors.where("vec_id is not null").select("vec_id", "embedding", _usable("embedding").alias("usable"))
    nodes = stored(
        rows.where("usable").groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")).select(
            "node", "copies", "embedding"
        ), "distinct-vectors",
    )
    links = _links(nodes, min_cosine, every_list)
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.join(counts, "node", "left").join(roots, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = rows.where("usable").join(known, "embedding").select("vec_id", "n_links", "component_id").union(alone)
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return duplicate_vectors(read_table(spark, source_dir, "embeddings"))
