"""Request types that tend to follow each other at the same place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions import elapsed_seconds

NEXT_WITHIN = 30 * 86400  # seconds between two types of a sequence
LEAST_PER_THOUSAND = 1  # places at which a sequence occurs
BUSY = 100_000  # requests of a place from which its history is cut into spans
MOST_HELD = 1 << 20  # sequences that a task collects before it adds them up
SEQUENCE_SCHEMA = "busy_place bigint, first_type string, second_type string, third_type string, places bigint"
_BITS = 20  # of a sequence's code for each type; no third type is the last number
_NONE = (1 << _BITS) - 1


def _place_sequences(at: np.ndarray, kind: np.ndarray, middle: np.ndarray) -> np.ndarray:
    """Codes of the different sequences at one place, whose requests come sorted by time.

    A sequence of three is found at its second request: any type shortly before goes with
    any type shortly after.  Only requests marked ``middle`` count as second ones."""
    kinds, local = np.unique(kind, return_inverse=True)
    before, after = np.empty((2, len(at), len(kinds)), bool)
    for k in range(len(kinds)):
        times = at[local == k]
        last, following = np.searchsorted(times, at, "left") - 1, np.searchsorted(times, at, "right")
        before[:, k] = (last >= 0) & (times[last] >= at - NEXT_WITHIN)
        after[:, k] = (following < len(times)) & (times[following % len(times)] <= at + NEXT_WITHIN)
    middle, found = middle & before.any(1), []
    for k in np.unique(local[middle]):
        here = middle & (local == k)
        first = kinds[before[here].any(0)]
        found.append((first << 2 * _BITS) + (kinds[k] << _BITS) + _NONE)
        earlier, later = np.nonzero(before[here].T.astype(np.float32) @ after[here].astype(np.float32))
        found.append((kinds[earlier] << 2 * _BITS) + (kinds[k] << _BITS) + kinds[later])
    return np.concatenate(found) if found else np.empty(0, np.int64)


def _whole_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, all of one place and span together; they come sorted by both."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        place, span = batch.column("location_key").to_numpy(), batch.column("span").to_numpy()
        edges = [0, *(np.flatnonzero((np.diff(place) != 0) | (np.diff(span) != 0)) + 1).tolist(), len(place)]
        for i, j in zip(edges, edges[1:]):
            if held and i < j and any(held[0].column(c)[0] != batch.column(c)[i] for c in ("location_key", "span")):
                yield pa.concat_batches(held)
                held = []
            if i < j:
                held.append(batch.slice(i, j - i))
    if held:
        yield pa.concat_batches(held)


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences with the number of places that have them; those of a busy place's span are
    named with the place, since other spans may have them too."""
    numbers: dict[str, int] = {}
    codes, counts, held = np.empty(0, np.int64), np.empty(0, np.int64), []

    def rows(place: int | None, codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        names = np.array([*numbers, None], object)
        parts = [(codes >> shift) & _NONE for shift in (2 * _BITS, _BITS, 0)]
        columns = [pa.array(names[np.where(part == _NONE, len(numbers), part)], pa.string()) for part in parts]
        return pa.RecordBatch.from_arrays(
            [pa.array([place] * len(codes), pa.int64()), *columns, pa.array(counts)],
            ["busy_place", "first_type", "second_type", "third_type", "places"],
        )

    def added() -> tuple[np.ndarray, np.ndarray]:
        every, which = np.unique(np.concatenate([codes, *held]), return_inverse=True)
        ones = np.ones(sum(map(len, held)), np.int64)
        return every, np.bincount(which, np.concatenate([counts, ones]), len(every)).astype(np.int64)

    for place in _whole_places(batches):
        if place.num_rows == 1:
            continue
        kinds = place.column("type").dictionary_encode()
        number = np.array([numbers.setdefault(t, len(numbers)) for t in kinds.dictionary.to_pylist()], np.int64)
        found = _place_sequences(
            place.column("at").to_numpy(), number[kinds.indices.to_numpy()], place.column("middle").to_numpy(zero_copy_only=False)
        )
        if place.column("busy")[0].as_py():
            yield rows(place.column("location_key")[0].as_py(), found, np.ones(len(found), np.int64))
        elif len(found):
            held.append(found)
            if len(held) % 1000 == 0 and sum(map(len, held)) > MOST_HELD:
                codes, counts = added()
                held = []
    codes, counts = added()
    yield rows(None, codes, counts)


def request_type_sequences(fact: DataFrame, dim_request_detail: DataFrame) -> DataFrame:
    """(first_type, second_type, third_type, places): sequences of two or three types that
    occur at one place in a thousand or more.

    Each request is opened after the one before it, by 30 days at most.  Facts without a
    known place or type are left out.  A task reads whole places and adds up their sequences.
    The history of a busy place is cut into spans of 60 days, each read with 30 days around it,
    so that it is shared out between tasks.
    """
    start = F.to_timestamp_ntz(F.lit("1970-01-01"))
    types = dim_request_detail.where("request_dtl_key <> -1").select("request_dtl_key", "type")
    known = fact.where("location_key <> -1")
    events = known.select(
        "location_key", "request_dtl_key", elapsed_seconds(start, F.col("open_date")).alias("at")
    ).join(types, "request_dtl_key")
    busy = known.groupBy("location_key").count().where(F.col("count") > BUSY).select("location_key", F.lit(True).alias("busy"))
    span = lambda at: F.floor(at / (2 * NEXT_WITHIN))
    near_spans = F.array(span(F.col("at") - NEXT_WITHIN), span(F.col("at") + NEXT_WITHIN))
    dealt = events.where("type is not null and at is not null").join(F.broadcast(busy), "location_key", "left").select(
        "location_key", F.explode(F.when(F.col("busy"), near_spans).otherwise(F.array(F.lit(0).cast("bigint")))).alias("span"),
        "at", "type", F.coalesce("busy", F.lit(False)).alias("busy"),
    ).withColumn("middle", ~F.col("busy") | (F.col("span") == span(F.col("at"))))
    found = dealt.repartition("location_key", "span").sortWithinPartitions("location_key", "span", "at").mapInArrow(
        _sequences, SEQUENCE_SCHEMA
    )
    sequence = ["first_type", "second_type", "third_type"]
    once = F.when(F.col("busy_place").isNull(), F.sum("places")).otherwise(1).alias("places")
    counted = found.groupBy("busy_place", *sequence).agg(once).groupBy(*sequence).agg(F.sum("places").alias("places"))
    all_places = events.agg(F.count_distinct("location_key").alias("all_places"))
    return counted.join(F.broadcast(all_places), F.col("places") * 1000 >= F.col("all_places") * LEAST_PER_THOUSAND).drop("all_places")
