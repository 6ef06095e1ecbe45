"""Host and attribute affinity on a small hand-built sales history.

The rows are invented for the test. Every eligible line is dated inside the
52 weeks before Monday 2024-01-08; eight extra lines each break exactly one
eligibility rule.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airtime.operators.eligibility import eligible_sales
from airtime.operators.baseline import host_baseline
from airtime.plans import scoring
from airtime.sources.schemas import ORDER_LINES, SHOWINGS

AS_OF = dt.date(2024, 1, 10)
MID = dt.datetime(2023, 6, 1, 12)


def _showings(spark, overrides=None):
    rows = {
        1: ("Ann Lee", None, 1.0),
        2: ("Bo Ray-Kim", "Ann Lee", 2.0),
        3: ("Cy Fox", None, 4.0),
        4: ("CY FOX", None, 4.0),
        5: ("Di Orr", "Di Orr", 2.0),
        6: (None, None, 1.0),
    }
    rows.update(overrides or {})
    data = [(sid, h1, h2, sps, "Show", "BRAND", "DEPT", None) for sid, (h1, h2, sps) in rows.items()]
    return spark.createDataFrame(data, SHOWINGS)


def _line(cust, order, showing, amount, when=MID, flag="Influenced", company="MAIN", code=None):
    value = None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))
    return (cust, order, showing, when, value, flag, company, code, when)


def _sales(spark, amount_203=16):
    rows = [
        _line(1, 101, 1, 64, dt.datetime(2023, 1, 9)),
        _line(1, 102, 2, 64, dt.datetime(2024, 1, 7, 23, 59, 59)),
        _line(1, 103, 3, 16),
        _line(1, 103, 3, 16),
        _line(1, 104, 6, 10),
        _line(2, 201, 3, 32, code=10),
        _line(2, 202, 4, 32),
        _line(2, 203, 5, amount_203),
        _line(3, 301, 2, 8),
        # Each of these breaks one rule.
        _line(1, 900, 1, 50, dt.datetime(2023, 1, 8, 23, 59, 59)),
        _line(1, 900, 1, 50, dt.datetime(2024, 1, 8)),
        _line(1, 900, 1, 50, flag="Other"),
        _line(1, 900, 1, 50, company="OTHER"),
        _line(1, 900, 1, 50, code=-100),
        _line(1, 900, 1, 0),
        _line(1, 900, 1, None),
        _line(1, 900, 99, 50),
    ]
    return spark.createDataFrame(rows, ORDER_LINES)


def _scores(spark, sales=None, showings=None, min_orders=3):
    lines = eligible_sales(sales or _sales(spark), showings or _showings(spark), AS_OF)
    df = scoring.host_affinity(lines, min_orders)
    return {(r.cust_id, r.host): r for r in df.collect()}


def test_only_qualifying_lines_are_eligible(spark):
    lines = eligible_sales(_sales(spark), _showings(spark), AS_OF)
    assert lines.count() == 9
    assert lines.where(F.col("order_number") == 900).count() == 0


def test_baseline(spark):
    lines = eligible_sales(_sales(spark), _showings(spark), AS_OF)
    got = {r.host: (r.num_orders, r.baseline) for r in host_baseline(lines).collect()}
    assert got == {
        "Ann Lee": (3, 30.0),
        "Bo Ray-Kim": (2, 20.0),
        "Cy Fox": (3, 30.0),
        "CY FOX": (1, 10.0),
        "Di Orr": (1, 10.0),
    }


def test_weights_sum_to_order_count(spark):
    from airtime.operators.weighting import inverse_score_weights

    lines = eligible_sales(_sales(spark), _showings(spark), AS_OF)
    w = inverse_score_weights(lines).orderBy("cust_id", "order_number").collect()
    expected = [4 / 3, 2 / 3, 1 / 3, 1 / 3, 4 / 3, 3 / 4, 3 / 4, 3 / 2, 1.0]
    assert sorted(round(r.weight, 9) for r in w) == sorted(round(x, 9) for x in expected)
    per_customer = {}
    for r in w:
        per_customer[r.cust_id] = per_customer.get(r.cust_id, 0) + r.weight
    assert per_customer == pytest.approx({1: 4.0, 2: 3.0, 3: 1.0})


def test_host_scores(spark):
    got = {k: (r.orders, float(r.spend), r.share, r.host_affinity_score) for k, r in _scores(spark).items()}
    assert got == {
        (1, "Ann Lee"): (2, 128.0, 50.0, 110.0),
        (1, "Bo Ray-Kim"): (1, 64.0, 16.67, -3.33),
        (1, "Cy Fox"): (1, 16.0, 8.33, -21.67),
        (2, "Cy Fox"): (2, 64.0, 50.0, 100.0),
        (2, "Di Orr"): (1, 16.0, 50.0, 120.0),
    }


def test_folded_table_fills_with_negated_baselines(spark):
    lines = eligible_sales(_sales(spark), _showings(spark), AS_OF)
    hosts = ["Ann Lee", "Bo Ray-Kim", "Cy Fox", "Di Orr"]
    folded = scoring.folded_host_affinity(lines, 3, hosts)
    assert folded.columns == ["cust_id", "ann_lee", "bo_ray_kim", "cy_fox", "di_orr"]
    got = {r.cust_id: tuple(r)[1:] for r in folded.collect()}
    assert got == {1: (110.0, -3.33, -21.67, -10.0), 2: (-30.0, -20.0, 100.0, 120.0)}


def test_fold_of_one_host_keeps_customers_without_it(spark):
    lines = eligible_sales(_sales(spark), _showings(spark), AS_OF)
    folded = scoring.folded_host_affinity(lines, 3, ["Di Orr"])
    assert {r.cust_id: r.di_orr for r in folded.collect()} == {1: -10.0, 2: 120.0}


def test_no_spend_gives_null_score_and_tiny_spend_flips_sign(spark):
    assert _scores(spark, sales=_sales(spark, amount_203=-16))[(2, "Di Orr")].host_affinity_score is None
    assert _scores(spark, sales=_sales(spark, amount_203=0.01))[(2, "Di Orr")].host_affinity_score == -92.88


@pytest.mark.parametrize("sps", [0.0, None])
def test_zero_or_missing_score(spark, sps):
    got = _scores(spark, showings=_showings(spark, {5: ("Di Orr", "Di Orr", sps)}))
    assert got[(2, "Di Orr")].host_affinity_score is None
    assert got[(2, "Cy Fox")].host_affinity_score == 350.0


def test_empty_host_strings_are_missing(spark):
    blank = {6: ("", "", 1.0), 1: ("Ann Lee", "", 1.0), 3: ("Cy Fox", "", 4.0), 4: ("CY FOX", "", 4.0)}
    assert _scores(spark, showings=_showings(spark, blank)) == _scores(spark)


def test_gate_counts_order_presenter_pairs(spark):
    showings = _showings(spark)
    rows = [_line(7, 700 + i, 2, 10) for i in range(5)] + [_line(8, 800 + i, 1, 10) for i in range(9)]
    lines = eligible_sales(spark.createDataFrame(rows, ORDER_LINES), showings, AS_OF)
    gated = scoring.established_customers(lines, 10)
    assert {r.cust_id for r in gated.collect()} == {7}


def test_attribute_affinity_normalises_both_sides(spark):
    data = [
        (1, "A", None, 1.0, "opal  harbor ", "kestrel", "silver", None),
        (2, "A", None, 1.0, "Opal Harbor", "KESTREL", "SILVER", None),
        (3, "A", None, 1.0, "Tide Pool", "lumen", "gold", None),
    ]
    showings = spark.createDataFrame(data, SHOWINGS)
    rows = [_line(1, 10 + i, 1 + (i % 2), 20) for i in range(4)] + [_line(2, 20 + i, 3, 20) for i in range(4)]
    lines = eligible_sales(spark.createDataFrame(rows, ORDER_LINES), showings, AS_OF)
    show = {(r.cust_id, r.show_brand): r for r in scoring.attribute_affinity(lines, "show_brand", 3).collect()}
    assert set(show) == {(1, "Opal Harbor"), (2, "Tide Pool")}
    assert show[(1, "Opal Harbor")].baseline == 50.0 and show[(1, "Opal Harbor")].share == 100.0
    brand = {(r.cust_id, r.brand) for r in scoring.attribute_affinity(lines, "brand", 3).collect()}
    assert brand == {(1, "KESTREL"), (2, "LUMEN")}
