"""Brand recommendations, customer segments and the backtest of affinity scores: laws and brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from math import floor

import numpy as np
import pytest

from airtime.functions.text import normalise_attribute_py
from airtime.plans import jobs, segments
from airtime.plans.audience import resolve_name
from airtime.plans.recommendations import BRANDS_AT_ONCE, brand_recommendations, numbered_scores
from airtime.sources.readers import Tables
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def base():
    return tables_dir("sf0.01")


def test_recommended_brands_are_new_to_the_customer(spark, base, workspace):
    one = lambda brand: " ".join(brand.split())
    scores = jobs.brand_affinity(spark, base).collect()
    brands, has, served = {one(r.brand) for r in scores}, defaultdict(set), set()
    for r in scores:
        has[r.cust_id].add(one(r.brand))
        if r.brand_affinity_score is not None:
            served.add(r.cust_id)
    got = defaultdict(list)
    for r in jobs.brand_recommendations(spark, base, workspace=workspace).collect():
        got[r.cust_id].append((r["rank"], r.brand, r.predicted_score))
    for customer in served:
        rows = sorted(got.pop(customer, []))
        assert [r[0] for r in rows] == list(range(1, 1 + min(5, len(brands - has[customer]))))
        assert len({r[1] for r in rows}) == len(rows) and {r[1] for r in rows} <= brands - has[customer]
        assert rows == sorted(rows, key=lambda r: (-r[2], r[1]))
    assert not got
    report = spark.read.parquet(f"{workspace}/tables/brand_recommendation_error").first()
    assert report.held_out_scores > 100 and report.model_error < 1.15 * report.brand_mean_error


def test_recommendations_follow_own_taste(spark, monkeypatch):
    """Two groups of customers like two groups of brands; each lacks one brand of either group."""
    rows = []
    for customer in range(80):
        for brand in range(12):
            if brand not in (customer // 2 % 6, 6 + customer // 2 % 6):
                rows.append((customer, f"B{brand:02d}" + " " * (customer % 3), 40.0 if (brand < 6) == (customer % 2 == 0) else -5.0))
    rows.append((5, "C NULL", None))
    known = numbered_scores(spark.createDataFrame(rows, "cust_id long, brand string, brand_affinity_score double"))
    got = {r.cust_id: r.brand for r in brand_recommendations(known, k=1).collect()}
    assert all((int(got[c][1:]) < 6) == (c % 2 == 0) for c in range(80))
    monkeypatch.setattr("airtime.plans.recommendations.BRANDS_AT_ONCE", 5)
    assert BRANDS_AT_ONCE > 5
    parts = {(r.cust_id, r.brand) for r in brand_recommendations(known, k=3).collect()}
    assert {(c, b) for c, b in got.items()} <= parts and len(parts) == 79 * 3 + 2


def nearest_law(folded, rows, k):
    """Share of customers nearer to another segment's centre; checks sizes, numbers and distances."""
    tastes = {r[0]: np.array(r[1:], float) for r in folded}
    tastes = {c: v / (np.linalg.norm(v) or 1) for c, v in tastes.items()}
    assert sorted(r.cust_id for r in rows) == sorted(tastes)
    centres = {s: np.mean([tastes[r.cust_id] for r in rows if r.segment == s], axis=0) for s in range(1, k + 1)}
    sizes = [sum(r.segment == s for r in rows) for s in range(1, k + 1)]
    assert sizes == sorted(sizes, reverse=True) and sum(sizes) == len(rows)
    wrong = 0
    for r in rows:
        apart = {s: np.linalg.norm(tastes[r.cust_id] - c) for s, c in centres.items()}
        assert r.distance == pytest.approx(apart[r.segment], abs=1e-6)
        wrong += min(apart.values()) < apart[r.segment] - 1e-9
    return wrong / len(rows)


def test_segments_hold_the_nearest_customers_and_repeat(spark):
    base = tables_dir("sf0.1")
    folded = jobs.folded_host_affinity(spark, base).collect()
    rows = jobs.customer_segments(spark, base).collect()
    assert nearest_law(folded, rows, 8) <= 0.01
    assert sorted(rows) == sorted(jobs.customer_segments(spark, base).collect())


def test_few_different_tastes(spark):
    vectors = [(k, float(k % 3 == 0), float(k % 3 == 1)) for k in range(30)]
    frame = spark.createDataFrame(vectors, "cust_id long, a double, b double")
    assert len({r.segment for r in segments.customer_segments(frame, 8).collect()}) == 3
    assert {r.segment for r in segments.customer_segments(frame, 2).collect()} == {1, 2}
    assert segments.customer_segments(frame.limit(0), 8).count() == 0
    apart = segments._farthest(segments.taste_vectors(frame), np.array([[1.0, 0.0], [0.0, 0.0]]))
    assert apart.tolist() == [0.0, 1.0]


def test_backtest_equals_ranking_one_by_one(spark, base):
    start = dt.datetime(2024, 6, 3)
    t = Tables(spark, base)
    showings = {r.showing_id: r for r in t.showings().collect()}
    slots = {"host": ("host_full_name_1", "host_full_name_2"), **{d: (d,) for d in ("show_brand", "brand", "department")}}
    bought = set()
    for r in t.order_lines().collect():
        if (
            start <= r.order_date_time < start + dt.timedelta(days=28)
            and r.broadcast_influenced == "Influenced" and r.company == "MAIN"
            and r.order_cancel_reason_group_code != -100 and r.calculated_order_total and r.showing_id in showings
        ):
            for dim, columns in slots.items():
                bought |= {(dim, r.customer_id, normalise_attribute_py(dim, showings[r.showing_id][c])) for c in columns}
    expected = defaultdict(lambda: [0, 0, 0.0])
    for dim in slots:
        scores = getattr(jobs, f"{dim}_affinity")(spark, base, as_of="2024-06-03").collect()
        values = defaultdict(list)
        for r in scores:
            if r[f"{dim}_affinity_score"] is not None:
                values[r[dim]].append((-r[f"{dim}_affinity_score"], r.cust_id))
        for value, pairs in values.items():
            for at, (minus, customer) in enumerate(sorted(pairs)):
                entry = expected[dim, floor(10 * at / len(pairs)) + 1]
                entry[0] += 1
                entry[1] += (dim, customer, value) in bought
                entry[2] -= minus
    got = {(r.dimension, r.decile): r for r in jobs.affinity_backtest(spark, base).collect()}
    assert set(got) == set(expected)
    for key, (pairs, hits, total) in expected.items():
        r = got[key]
        assert (r.pairs, r.hits) == (pairs, hits)
        assert r.hit_rate == pytest.approx(hits / pairs) and r.mean_score == pytest.approx(total / pairs)


def test_name_is_resolved_before_anything_is_built(spark, base, workspace):
    row = lambda show_brand, brand, department: (1, None, None, 1.0, show_brand, brand, department, None)
    showings = spark.createDataFrame(
        [row("Opal Row", "NOVA", "GOLD"), row("opal  row ", "NOVA", "gold"), row("X", "OPAL ROW", "TOOLS"),
         row("X", "Nova", "TOOLS"), row("X", "nova", "Tools"), row("Y", "LONE", "")],
        Tables(spark, base).showings().schema,
    )
    assert resolve_name(showings, "OPAL row") == ("show_brand", "GOLD")
    assert resolve_name(showings, "nova") == ("brand", "GOLD")
    assert resolve_name(showings, "lone") == ("brand", None)
    with pytest.raises(ValueError, match="unknown"):
        jobs.audience_from_name(spark, base, name="unknown", workspace=workspace)
    small = dict(num_total=40, workspace=workspace)
    lower, upper = (jobs.audience_from_name(spark, base, name=n, **small).collect() for n in ("nova craft", "NOVA CRAFT"))
    assert lower == upper and len(lower) == 40
    plain = jobs.target_customer_list(spark, base, show_brand=None, brand="nova craft", department=lower[0].department, host=None, **small)
    assert [tuple(r)[:12] for r in lower] == [tuple(r) for r in plain.collect()]
