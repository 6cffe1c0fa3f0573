"""All stages of the corpus pipeline on a few odd documents."""

from __future__ import annotations

import random

import corpus_pipeline
from civicmart.config import shared_location
from civicmart.llm import decontaminate


def _folder(spark, docs, items) -> str:
    folder = shared_location(spark, "pipeline-test")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, row string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_leaves_no_benchmark_text_and_keeps_clean_documents(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 9))) for _ in range(400)]
    sentence = lambda n: " ".join(draw.choices(words, k=n)).capitalize() + "."
    prose = lambda: " ".join(sentence(draw.randint(6, 14)) for _ in range(30))
    outer, inner = sentence(12), sentence(12)
    at = outer.index(" ", 30)
    clean = {i: prose() for i in range(60)}
    lines = "\n".join(sentence(9) for _ in range(3))
    # made-up documents: a benchmark item inside another, copies, shared lines, junk, no text
    special = {
        100: f"{clean[0][:900]} {outer[:at]} {inner} {outer[at:]} {prose()}", 101: clean[3], 102: f"{prose()}\n{lines}\n{prose()}",
        103: f"{prose()}\n{lines}\n{prose()}", 104: "#$%& <<>> ^^^ " * 60, 105: None, 106: "", 107: outer,
    }
    rows = [(i, text, None, "web", None, "x") for i, text in (clean | special).items()]
    folder = _folder(spark, rows + rows[:2], [(1, outer), (2, inner), (3, None), (1, outer)])
    result = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id: r.text for r in result.collect()}
    assert result.count() == len(kept) and {i: kept.get(i) for i in clean} == clean
    assert not {101, 104, 107} & kept.keys() and {100, 102, 103} <= kept.keys()
    assert (lines in kept[102]) and (lines not in kept[103])
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    assert decontaminate.benchmark_matches(result.select("doc_id", "text"), items).where("size(spans) > 0").count() == 0


def test_pipeline_of_nothing(spark):
    assert corpus_pipeline.run(spark, _folder(spark, [], [])).count() == 0
