"""Ranked search equals scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from civicmart.llm import lexical_search
from tests.conftest import data_dir

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}


def brute_search(docs, items, k=10):
    terms = lambda text: Counter(t.translate(LOWER) for t in TERM.findall(text or ""))
    counted = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    rows = []
    for item_id, text in items:
        wanted, scores = terms(text), []
        for doc_id, counts in counted:
            m = 25 + 75 * counts.total() * n_docs // max(total, 1)
            score = sum(n * weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t, n in wanted.items() if t in counts)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("part", [7, 1 << 15])
def test_search_equals_scoring_everything(spark, monkeypatch, part):
    monkeypatch.setattr(lexical_search, "PART_DOCUMENTS", part)
    rng = np.random.default_rng(3)
    words = np.array(["the", "Of", "é", "42", "ÉTÉ", *(f"w{i}" for i in range(60))])
    share = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(rng.choice(words, n, p=share / share.sum()))
    docs = [(i, text(rng.integers(0, 40))) for i in range(300)]
    # made-up odd rows: null and empty texts, copies, a text without terms, no id
    docs += [(500, None), (501, ""), (502, "!? _ \n"), (2, docs[3][1]), (2, docs[3][1]), (None, "w1 w2"), (503, "w59 " * 5000)]
    items = [(i, text(12)) for i in range(20)] + [(90, None), (91, "nowhere"), (92, "w59 w59-W59"), (None, "the w3")]
    got = lexical_search.search_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([*items, items[0]], "item_id long, text string"),
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(brute_search(docs, items), key=str)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search_documents(docs, items).count() == 0
    assert lexical_search.search_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_benchmark_items_of_the_sample(spark):
    folder = data_dir("sf0.001")
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
    got = sorted(map(tuple, lexical_search.benchmark_matches(spark, folder).collect()))
    assert got == sorted(brute_search(read("documents", "doc_id"), read("benchmark", "item_id")))
