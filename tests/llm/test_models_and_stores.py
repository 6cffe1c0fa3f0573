"""Encoders, stores, classifiers and the neighbour graph, on small made-up inputs."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from civicmart.llm import neighbours, piece_codec, quality, token_store, toxicity

ODD_TEXTS = [
    "Hello  world é\n\t漢字 𓀀", "don't I'LL 's ΑΣ İstanbul", "<|endoftext|>x é a b\x1cc", None, "", "   ", "internationalization" * 20,
    "漢字仮名交じり文" * 30, "the theatre then thenthe " * 40,
]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(4)


def test_pieces_equal_the_library_for_any_chunk(spark):
    model = piece_codec.read_model()
    library = SentencePieceProcessor(model_proto=model)
    for long_text, chunk in ((1 << 16, 8192), (40, 33)):
        rows = piece_codec.decode_pieces(piece_codec.encode_texts(_docs(spark, ODD_TEXTS), model, long_text, chunk), model).collect()
        assert {r.doc_id: r.piece_ids for r in rows} == {i: library.encode(t or "") for i, t in enumerate(ODD_TEXTS)}
        assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}


def test_max_plus_is_associative():
    rng = np.random.default_rng(1)
    a, b, c = (np.where(rng.random((4, 4)) < 0.5, 0.0, -np.inf) for _ in range(3))
    assert np.array_equal(piece_codec.max_plus(piece_codec.max_plus(a, b), c), piece_codec.max_plus(a, piece_codec.max_plus(b, c)))


def test_token_store_returns_what_the_tokenizer_gives(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    docs = _docs(spark, ODD_TEXTS)
    store = token_store.write_tokens(docs.union(docs.where("doc_id = 0")), definition)
    keys = spark.createDataFrame([(i,) for i in range(-5, 40)], "doc_id long")
    library, start, expected = Tokenizer.from_str(definition), 0, []
    for doc, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [token_store.END_ID]
        expected.append((doc, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    rows = token_store.read_tokens(store, keys).orderBy("doc_id").collect()
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in rows] == expected


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(2).integers(0, 2**62, 5000))
    tables = token_store.build_perfect_hash(keys)
    assert sorted(token_store.perfect_slots(tables, keys).tolist()) == list(range(len(keys)))
    assert token_store.build_perfect_hash(keys[:0]) == []


def _prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 9))) for _ in range(n)).capitalize() + "."


def test_quality_tells_junk_from_prose(spark):
    rng = random.Random(4)
    good = ["\n".join(_prose(rng, 12) for _ in range(5)) for _ in range(300)]
    junk = [" ".join(f"{w}###" for w in t.split()) for t in good[:12]] + [f"{t.split()[0]} " * 50 for t in good[:12]]
    docs = _docs(spark, good + junk + [None, ""])
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids >= set(range(300)) and not ids & set(range(300, 324))
    assert quality.good_documents(docs.limit(0)).count() == 0


def test_all_of_a_long_word_counts_for_quality():
    scorer = quality.ShapeScorer()
    same = "漢字かな交じり文" * 20
    plain, noisy = (scorer.features((same + end).encode()) for end in ("漢字かな" * 30, "#$%&7*<>" * 30))
    assert np.abs(plain - noisy).sum() > 0.2


def test_toxicity_on_held_out_texts(spark):
    # made-up insults: words that begin with "vexo"
    rng = random.Random(6)
    rows = []
    for doc in range(600):
        words = _prose(rng, 40).split()
        toxic = doc % 5 == 0
        for at in rng.sample(range(40), 4 if toxic else 0):
            words[at] = "vexo" + "".join(rng.choices("mnop", k=4))
        rows.append((doc, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows + [(900, None, 0), (901, "", None)], "doc_id long, text string, toxic int")
    index = toxicity.build_index(table.where("doc_id < 400 or doc_id >= 900"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(table, index).collect()}
    assert np.mean([(scores[d] >= toxicity.TOXIC_FROM) == bool(t) for d, _, t in rows if d >= 400]) > 0.97
    assert scores[900] < 0.5 and scores[901] < 0.5
    blank = toxicity.build_index(table.limit(0))
    assert {r.score for r in toxicity.toxicity_scores(table, blank).collect()} == {0.0}


def test_all_terms_of_a_text_count(spark):
    # "mild" tells nothing about toxicity, yet texts that share it are near each other
    rows = [(i, f"mild word{i} today", i % 2) for i in range(40)] + [(100, "other things here", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.build_index(table)
    assert index.judge([b"word7 unseen"])[0][1][0] == 7
    assert 100 not in index.judge([b"mild"])[0][1] and len(index.judge([b"mild"])[0][1]) == toxicity.NEIGHBOURS
    assert index.judge([b"mild today"])[0][2][0] > index.judge([b"mild today unseen unheard"])[0][2][0]


def _plain_vector(text: str, idf: dict[str, float], unknown: float) -> dict[str, float]:
    terms, length = Counter(), 0.0
    for word, times in Counter(text.split()).items():
        for term in toxicity.word_terms(word.encode()):
            if term in idf:
                terms[term] += times
            else:
                length += ((1 + np.log(times)) * unknown) ** 2
    weights = {t: (1 + np.log(n)) * idf[t] for t, n in terms.items()}
    length = np.sqrt(length + sum(w * w for w in weights.values()))
    return {t: w / length for t, w in weights.items()}


def test_block_maxima_find_the_exact_nearest():
    rng = random.Random(8)
    # one frequent word, and longer ones that share their beginnings
    words = ["the", *(f"w{k}" for k in range(40)), *(f"stem{k}end" for k in range(30))]
    text = lambda: " ".join(rng.choices(words, [40, *[1] * 70], k=9))
    examples = [(i, i % 2, text()) for i in range(500)]
    terms = sorted({t for _, _, x in examples for w in x.split() for t in toxicity.word_terms(w.encode())})
    idf = {t: 1.0 + i / 40 for i, t in enumerate(terms)}
    index = toxicity.ExampleIndex(terms, np.array(list(idf.values())), 3.0, [(i, toxic, x.encode()) for i, toxic, x in examples])
    plain = {i: _plain_vector(x, idf, 3.0) for i, _, x in examples}
    texts = [x for _, _, x in examples[:150]] + [f"{text()} new new stem7new" for _ in range(50)]
    for x, (_, ids, cosines) in zip(texts, index.judge([x.encode() for x in texts])):
        ours = _plain_vector(x, idf, 3.0)
        every = {i: sum(ours.get(t, 0) * w for t, w in v.items()) for i, v in plain.items()}
        assert np.allclose(cosines, sorted(every.values())[::-1][:15]) and np.allclose([every[i] for i in ids], cosines)


@pytest.mark.parametrize("size", [3, 1500])
def test_neighbours_against_brute_force(spark, size):
    rng = np.random.default_rng(size)
    vectors = rng.standard_normal((size, 16)).astype(np.float32)
    vectors[1] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = total = 0
    for query in range(0, size, 50):
        near = unit @ unit[query]
        near[query] = -2
        best = np.lexsort((np.arange(size), -np.round(near, 12)))[: min(5, size - 1)].tolist()
        got = [r for r in found if r.query_id == query]
        assert [r["rank"] for r in got] == list(range(1, len(best) + 1))
        assert all(r.score == pytest.approx(near[r.vec_id], abs=1e-12) for r in got)
        hits, total = hits + len({r.vec_id for r in got} & set(best)), total + len(best)
    assert hits >= 0.9 * total
    assert {r.query_id for r in found} == set(range(0, size, 50))


def _share_found(found, vectors, queries):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    near = unit[queries] @ unit.T
    near[np.arange(len(queries)), queries] = -2
    true = {(q, int(b)) for q, row in zip(queries, near) for b in np.argsort(-row)[:5]}
    return len(true & found) / len(true)


def test_neighbours_among_vectors_without_clusters(spark):
    vectors = np.random.default_rng(12).standard_normal((12_000, 256)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 200 == 0).collect()
    assert _share_found({(r.query_id, r.vec_id) for r in found}, vectors, list(range(0, 12_000, 200))) == 1


def test_graph_search_widens_until_it_finds_the_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BEAM", 8)
    vectors = np.random.default_rng(13).standard_normal((3000, 24)).astype(np.float32)
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, embedding array<float>")
    found = neighbours.near_nodes(nodes, nodes.where("node % 5 = 0"), 5).collect()
    missed = 1 - _share_found({(r.a, r.b) for r in found}, vectors, list(range(0, 3000, 5)))
    # only the walks of the other 400 queries can miss anything
    assert missed * 600 / (600 - neighbours.TRIED_QUERIES) <= 1 - neighbours.MIN_RECALL


def test_queries_walk_through_the_graph_of_every_piece(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PIECE", 600)
    vectors = np.random.default_rng(15).standard_normal((3000, 24)).astype(np.float32)
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, embedding array<float>")
    found = neighbours.near_nodes(nodes, nodes.where("node % 5 = 0"), 5).collect()
    assert _share_found({(r.a, r.b) for r in found}, vectors, list(range(0, 3000, 5))) >= neighbours.MIN_RECALL
    assert len(found) == 600 * 5


def test_neighbour_graph_links_most_true_neighbours(spark):
    vectors = np.random.default_rng(16).standard_normal((1500, 16)).astype(np.float32)
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, embedding array<float>")
    graph = neighbours.neighbour_graph(nodes).collect()
    assert _share_found({(r.a, r.b) for r in graph}, vectors, list(range(1500))) >= 0.9


def test_neighbours_of_uneven_vectors_and_odd_tables(spark):
    rng = np.random.default_rng(14)
    rows = [(i, rng.standard_normal(3 + i % 3).tolist(), f"{i}") for i in range(200)]
    rows += [(300, [], "x"), (350, None, "x"), (50, rows[50][1], "again")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()
    padded = np.array([v + [0.0] * (5 - len(v)) for _, v, _ in rows[:200]])
    expected = [list(range(0, 200, 50)), _share_found({(r.query_id, r.vec_id) for r in found}, padded, [0, 100, 150])]
    assert [sorted({r.query_id for r in found}), 1] == expected
    assert neighbours.nearest_vectors(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert neighbours.nearest_vectors(table.where("vec_id = 0"), F.col("vec_id") % 50 == 0).count() == 0


def test_every_two_pieces_of_a_crowded_meeting_meet(spark):
    graph = spark.createDataFrame([(i, 1000, True) for i in range(90)], "a long, b long, fresh boolean")
    meetings = {}
    for row in neighbours._meetings(graph, 20).collect():
        meetings.setdefault(row.meeting, set()).add(row.node)
    assert {(a, b) for m in meetings.values() for a in m for b in m} >= {(a, b) for a in range(90) for b in range(90)}
