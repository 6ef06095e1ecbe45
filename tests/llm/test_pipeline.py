"""The whole preparation of a corpus: what each stage removes, and odd tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, source string, toxicity_score double, leaking_row string"


@pytest.fixture
def tables(spark, tmp_path):
    """Writes the three tables that the stages read; further columns have names that the stages use themselves."""

    def write(rows, labels):
        spark.createDataFrame([(i, t, s, 0.5, "x") for i, t, s in rows], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        item = "If Anna buys 5 red apples and 3 green pears at the market, how many pieces of fruit does Anna carry home?"
        spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def stages(spark, folder) -> dict[str, set]:
    """The ids that each stage keeps."""
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, folder).checkpoint()
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    return kept


def test_stages_remove_what_they_are_for(spark, tables):
    """The insults are invented words, made up for this test."""
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(3, 8))) for _ in range(2000)]
    text = lambda extra=(): " ".join(pick.choices(words, k=60) + list(extra))
    rows = [(k, text(["gronk", "vlarp", "gronk"] * 4 if k % 4 == 0 else ()), "abc"[k % 3]) for k in range(400)]
    labels = [(k, 1, int(k % 4 == 0)) for k in range(400)]
    rows += [(500, rows[1][1], "a"), (501, rows[1][1] + " more", "b"), (503, None, None), (504, "", "a")]
    rows += [(502, text() + " If Maria buys 12 red apples and 7 green pears at the market, how many pieces of fruit does Maria carry home? " + text(), "a")]
    kept = stages(spark, tables(rows, labels))
    clean = {k for k in range(400) if k % 4}
    assert len(clean - kept["toxicity"]) <= 6 and len(kept["toxicity"] & set(range(0, 400, 4))) <= 5
    assert kept["near duplicates"] == kept["toxicity"] - {500, 501}
    assert kept["benchmark decontamination"] == kept["near duplicates"] - {502}
    assert kept["token shards"] == kept["source mix"] <= kept["benchmark decontamination"]


def test_empty_tables(spark, tables):
    assert corpus_pipeline.run(spark, tables([], [])).count() == 0
