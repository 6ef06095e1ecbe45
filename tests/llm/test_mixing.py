"""Source mixing: targets against iterative resharing, the sample against its budget."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airtime.llm.mixing import mix_sources, mixed_documents, source_targets

DOCS = "doc_id long, text string, source string, size string, copies int"


def reshared(sizes: dict, cycle=(1, 2, 3), cap=3) -> dict:
    """Shares by weight; sources above their cap stop there and the rest is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: cycle[i % len(cycle)] for i, s in enumerate(order)}
    total, stopped = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in stopped]
        left = total - sum(stopped.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > cap * sizes[s]]
        if not over:
            return {**stopped, **share}
        stopped |= {s: cap * sizes[s] for s in over}


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 100, "b": 100, "c": 100},
        {"a": 1000, "b": 1, "c": 10, "d": 400, None: 7},
        {"a": 5, "B": 90000, "é": 3, "z": 0},
        {"only": 12},
    ],
)
def test_targets_equal_iterative_resharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(reshared(sizes))


def test_mix_comes_near_every_target_and_repeats(spark):
    rows = [(i, "word " * (1 + i % 40), "abc"[min(2, i % 9)], None, None) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    mix = mix_sources(docs).collect()
    assert len(mix) == 3000 and all(r.taken <= 3 * r.size for r in mix)
    by_target = {}
    for r in mix:
        by_target.setdefault((r.source_size, r.target), []).append(r.taken)
    for (_, target), taken in by_target.items():
        assert abs(sum(taken) - target) <= 40
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(again) == sorted(mix)


def test_odd_rows(spark):
    rows = [
        (1, None, None, "x", 1),
        (None, "one two", "a", "x", 1),
        (2, "", "a", None, None),
        (3, "same words here", "a", None, None),
        (3, "same words here", "a", None, None),
        (4, "long " * 50_000, "b", None, None),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    mix = mix_sources(docs)
    assert sorted(r["size"] for r in mix.collect()) == [0, 0, 2, 3, 3, 50_000]
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.select(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
    assert words == mix.agg(F.sum("taken")).first()[0]


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mix_sources(docs).count() == 0 and mixed_documents(docs).count() == 0
