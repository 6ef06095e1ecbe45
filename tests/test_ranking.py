"""Per-group top-k, both the plain and the salted path, against brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airtime.operators import ranking
from airtime.plans import jobs
from airtime.sources.readers import Tables
from tests.conftest import tables_dir


def _brute(rows, k):
    groups = {}
    for r in rows:
        if r.score is not None:
            groups.setdefault((r.dimension, r.value), []).append((r.score, r.cust_id))
    out = set()
    for (d, v), items in groups.items():
        items.sort(key=lambda x: (-x[0], x[1]))
        for rank, (score, cust) in enumerate(items[:k], start=1):
            out.add((d, v, cust, score, rank))
    return out


@pytest.mark.parametrize("threshold", [1000, 3])
def test_top_k_per_value(spark, monkeypatch, threshold):
    monkeypatch.setattr(ranking, "GROUP_LIMIT_THRESHOLD", threshold)
    base = tables_dir("odd")
    k = 7
    got = {tuple(r) for r in jobs.top_customers_per_value(spark, base, k=k).collect()}
    everything = ranking.long_scores(Tables(spark, base).score_tables()).collect()
    assert got == _brute(everything, k)


def test_salted_plan_cuts_each_salt_first(spark, monkeypatch):
    monkeypatch.setattr(ranking, "GROUP_LIMIT_THRESHOLD", 3)
    df = jobs.top_customers_per_value(spark, tables_dir("sf0.001"), k=7)
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert plan.count("WindowGroupLimit") >= 2
    assert df.where(F.col("rank") > 7).count() == 0


def test_top_values_per_customer_breaks_ties_by_name_and_skips_null_scores(spark):
    rows = [
        (1, "Bea", 2.0),
        (1, "Ann", 2.0),
        (1, "Cal", 5.0),
        (1, "Dee", 1.0),
        (1, "Eve", None),
        (2, "Ann", None),
        (2, "Bea", -1.0),
        (3, "Ann", None),
    ]
    scores = spark.createDataFrame(rows, "cust_id bigint, host string, host_affinity_score double")
    top = ranking.top_values_per_customer(scores, "host", "host_affinity_score", 3)
    got = sorted((r["cust_id"], r["rank"], r["host"]) for r in top.collect())
    assert got == [(1, 1, "Cal"), (1, 2, "Ann"), (1, 3, "Bea"), (2, 1, "Bea")]


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_exact_ranks_across_ranges(spark, groups):
    """One group holds most rows, so its ranks cross several ranges."""
    rows = [("a" if k % 10 else "b", k * 7919 % 101, k) for k in range(3000)]
    df = spark.createDataFrame(rows, "g string, score long, id long").repartition(6)
    got = ranking.exact_ranks(df, groups, [F.col("score").desc(), F.col("id")])
    expected = set()
    for name in ("a", "b") if groups else (None,):
        mine = sorted((r for r in rows if name in (None, r[0])), key=lambda r: (-r[1], r[2]))
        expected |= {(*r, rank, len(mine)) for rank, r in enumerate(mine, start=1)}
    assert {tuple(r) for r in got.select("g", "score", "id", "rank", "group_size").collect()} == expected
