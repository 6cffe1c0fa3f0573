"""Secrets in texts: credential patterns, and strings too random to be words.

Fixed patterns find assignments, access keys and long hexadecimal strings.  Beyond
them, every long run of key characters is a candidate.  A window slides over it, and
the Shannon entropy of the window's characters is kept up to date from the counts of
the character that leaves and the one that enters.  A candidate is reported when some
window reaches the threshold of its character class and no allow-list pattern fits.
Everything is a column expression; positions count characters from 0, end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.llm.tables import read_table

ASSIGNMENT = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 12
# 18 characters or more; a shorter run holds no longer match
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_STRING = "[0-9a-f]{16,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"

WINDOW = 20
# Bits per character that some window must reach, by character class; the first class
# that fits counts.  About 95 of 100 random strings of 20 characters reach their class's
# value.  Letters alone need more, since long words and paths of words come close to
# random letters: of random strings of 20 letters of one case, 4 in 10 stay below it (1 in
# 20 of those with 32 letters), and most letters with separators among them do too.
MIN_ENTROPY = {
    "[0-9]+": 2.65, "[0-9a-fA-F]+": 3.0, "[a-z]+|[A-Z]+": 3.6, "[A-Za-z]+": 3.7, "[A-Za-z+/_=-]+": 4.0,
    "[a-z0-9]+|[A-Z0-9]+": 3.55, ".*": 3.75,
}
# Strings that look random but are no secrets: version-4 style identifiers, counted-up
# alphabets and digits, and placeholders of documentation.
ALLOWED = (
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    "(?i)abcdefghij|0123456789|1234567890",
    "(?i)example|placeholder|x{8}",
)

KINDS = ("assign", "access", "hex", "random")
_SPANS = "array<struct<start:int,kind_no:int,end:int>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _peak_entropy(text: Column, window: int) -> Column:
    """The highest entropy, in bits per character, of any ``window`` characters of
    ``text``, which must be at least that long.

    ``counts`` holds how often each distinct character occurs in the window.  A move
    changes two of them, and the sum of count * log2(count) by the difference.
    """
    # for counts of 0 to window, and one more while a character has entered and none left
    weights = F.lit([0.0] + [n * math.log2(n) for n in range(1, window + 2)])

    def slide(state: Column, move: Column) -> Column:
        fewer, more = F.get(state["counts"], move["leaving"]), F.get(state["counts"], move["entering"])
        change = F.get(weights, fewer - 1) - F.get(weights, fewer) + F.get(weights, more + 1) - F.get(weights, more)
        counts = F.transform(
            state["counts"], lambda n, kind: n + (kind == move["entering"]).cast("int") - (kind == move["leaving"]).cast("int")
        )
        total = state["total"] + change
        return F.struct(counts.alias("counts"), total.alias("total"), F.least(state["least"], total).alias("least"))

    def peak(kinds: Column) -> Column:
        """``kinds`` numbers the characters: equal ones have equal numbers, from 0."""
        first, n_moves = F.slice(kinds, 1, window), F.size(kinds) - window
        counts = F.transform(F.sequence(F.lit(0), F.array_max(kinds)), lambda kind: F.size(F.filter(first, lambda k: k == kind)))
        start = _bound(F.struct(
            counts.alias("counts"), F.aggregate(counts, F.lit(0.0), lambda total, n: total + F.get(weights, n)).alias("total"),
        ), lambda s: F.struct(s["counts"].alias("counts"), s["total"].alias("total"), s["total"].alias("least")))
        moves = F.filter(F.zip_with(
            F.slice(kinds, 1, n_moves), F.slice(kinds, window + 1, n_moves),
            lambda leaving, entering: F.struct(leaving.alias("leaving"), entering.alias("entering")),
        ), lambda move: move["leaving"] != move["entering"])
        return F.log2(F.lit(float(window))) - F.aggregate(moves, start, slide, lambda state: state["least"]) / window

    def numbered(chars: Column) -> Column:
        distinct = F.array_distinct(chars)
        return _bound(distinct, lambda known: F.transform(chars, lambda char: F.array_position(known, char).cast("int") - 1))

    return _bound(_bound(F.split(text, ""), numbered), peak)


def _is_random(text: Column, window: int, allowed: tuple[str, ...]) -> Column:
    threshold = F.coalesce(*[F.when(text.rlike(f"^({kind})$"), F.lit(bits)) for kind, bits in MIN_ENTROPY.items()])
    permitted = F.lit(False)
    for pattern in allowed:
        permitted = permitted | text.rlike(pattern)
    return ~permitted & (_peak_entropy(text, window) >= threshold)


def _running_sums(numbers: Column) -> Column:
    """The sum of each number and all before it.  Every step adds the sum that lies
    twice as far back as in the step before, so n numbers take log2(n) steps."""

    def add(sums: Column, step: Column) -> Column:
        back = F.pow(F.lit(2.0), step).cast("int")
        return F.transform(sums, lambda value, at: value + F.coalesce(F.get(sums, at - back), F.lit(0)))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1.0)).cast("int"))
    return F.aggregate(steps, numbers, add)


def _spans(text: str, pattern: str, kind: str, accept: Callable[[Column], Column] | None = None) -> Column:
    """Places of the accepted matches of ``pattern``.  Matches and the text between
    them take turns, so running sums of their lengths give the places."""

    def places(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        ends = _running_sums(F.zip_with(gaps, found, lambda gap, hit: F.length(gap) + F.length(hit)))
        hits = F.zip_with(found, ends, lambda hit, end: F.struct(hit.alias("hit"), end.alias("end")))
        accepted = F.filter(hits, lambda h: accept(h["hit"])) if accept else hits
        return F.transform(accepted, lambda h: F.struct(
            (h["end"] - F.length(h["hit"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), h["end"].alias("end"),
        ))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _bound(found, lambda hits: F.when(F.size(hits) > 0, places(hits)).otherwise(F.array().cast(_SPANS)))


def _touches(spans: Column, place: Column) -> Column:
    """Whether ``place`` overlaps one of ``spans``, which are in order and apart.  Halving
    steps find the last span that starts before the end of ``place``."""

    def search(before: Column, step: Column) -> Column:
        further = before + F.pow(F.lit(2.0), step).cast("int")
        return F.when(F.get(spans, further - 1)["start"] < place["end"], further).otherwise(before)

    steps = F.sequence(F.ceil(F.log2(F.size(spans) + 1.0)).cast("int"), F.lit(0), F.lit(-1))
    before = F.aggregate(steps, F.lit(0), search)
    return (F.size(spans) > 0) & F.coalesce(F.get(spans, before - 1)["end"] > place["start"], F.lit(False))


def secret_spans(docs: DataFrame, window: int = WINDOW, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """(doc_id, assign, access, hex, random) for every row of ``docs``: the places of
    each kind of secret as (start, kind_no, end), in order.

    ``random`` holds what only the entropy finds: candidates that overlap another
    kind's place are left to it.  Null and empty texts have no places, repeated rows
    each give a row, and other columns of ``docs`` are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long_enough = lambda hit: F.length(F.regexp_extract(hit, ASSIGNMENT, 1)) >= MIN_ASSIGNED
    found = texts.select(
        "doc_id", _spans("text", ASSIGNMENT, "assign", long_enough).alias("assign"), _spans("text", ACCESS_KEY, "access").alias("access"),
        _spans("text", HEX_STRING, "hex").alias("hex"),
        _spans("text", CANDIDATE, "random", lambda hit: _is_random(hit, window, allowed)).alias("candidates"),
    )
    known = [F.col(kind) for kind in KINDS[:3]]
    new = F.filter("candidates", lambda c: ~(_touches(known[0], c) | _touches(known[1], c) | _touches(known[2], c)))
    return found.select("doc_id", "assign", "access", "hex", new.alias("random"))


def _written(spans: Column) -> Column:
    """kind:start:end of every span by start, then kind, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the pattern matches, and all
    places including those found by entropy."""
    spans = secret_spans(read_table(spark, source_dir, "documents"))
    base = F.concat("assign", "access", "hex")
    return spans.select(
        "doc_id", *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_written(base), 256).alias("base_sha256"), _written(F.concat(base, "random")).alias("spans"),
    )
