"""Audience tiers and lists on hand-built scores, values and contacts.

Every row is invented for the test. Values are for the week of Monday
2024-01-08; customer 15 has only an older snapshot and customer 16 has no
contact row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from airtime.operators.tiers import value_band_sample
from airtime.plans.audience import AudienceRequest, audience_tier_counts, audience_tiers, build_audience, quota
from airtime.sources.schemas import CUSTOMER_CONTACTS, LIFETIME_VALUES, score_schema

WEEK = dt.date(2024, 1, 8)
CLV = {1: 100, 2: None, 3: 5000, 4: 300, 5: 4000, 6: 200, 7: 150, 8: 120, 9: 3000, 10: 9000,
       11: 8000, 12: 1000, 13: 800, 14: 1200, 16: 9500}
SHOW_BRAND = {1: 99, 2: 98, 3: 97, 4: 96, 5: 95, 6: 94, 7: 93, 8: 92, 9: 91, 10: 90, 15: 999}
DEPARTMENT = {3: 80, 4: 70, 6: 60, 15: 99, 16: 90}
HOST = {1: None, 7: -5, 8: -5, 10: 40, 15: 50, 16: 95}


def _money(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.01"))


@pytest.fixture
def inputs(spark):
    contacts = spark.createDataFrame(
        [(i, f"Name {i}", f"{i} Main St", None, "City", "ST", f"{i:05d}", "US", "555-0100", f"c{i}@example.com")
         for i in range(1, 16)],
        CUSTOMER_CONTACTS,
    )
    computed = dt.datetime(2024, 1, 8, 6)
    values = [(i, WEEK, _money(v), computed) for i, v in CLV.items()]
    values.append((15, dt.date(2024, 1, 1), _money(9999), computed))
    lifetime_values = spark.createDataFrame(values, LIFETIME_VALUES)

    def table(dim, scores, value):
        return spark.createDataFrame(
            [(i, value, None if s is None else float(s)) for i, s in scores.items()], score_schema(dim)
        )

    scores = {
        "show_brand": table("show_brand", SHOW_BRAND, "Blue Moon"),
        "brand": table("brand", SHOW_BRAND, "BLUE MOON"),
        "department": table("department", DEPARTMENT, "SILVER"),
        "host": table("host", HOST, "Ann Lee"),
    }
    return scores, lifetime_values, contacts


def _ids(df, order="tier_rank"):
    return [r.cust_id for r in df.orderBy(order).collect()]


def _request(**kw):
    base = dict(as_of=dt.date(2024, 1, 10), seed=42, num_total=10, department="silver", host="ann lee", fraction=1.0)
    base.update(kw)
    return AudienceRequest(**base)


def test_show_brand_mode_tiers_and_list(inputs):
    request = _request(show_brand="blue moon")
    tiers = audience_tiers(*inputs, request)
    assert [_ids(t.frame) for t in tiers] == [[2, 3, 5, 9], [3, 4], [10, 11, 3, 5], [15, 10, 7], [12]]
    audience = build_audience(*inputs, request)
    assert _ids(audience, "position") == [2, 3, 5, 9, 4, 10, 11, 15, 7, 12]
    assert [r.tier for r in audience.orderBy("position").collect()] == [1, 1, 1, 1, 2, 3, 3, 4, 4, 5]


def test_brand_mode_gives_the_same_list(inputs):
    audience = build_audience(*inputs, _request(brand="blue moon"))
    assert _ids(audience, "position") == [2, 3, 5, 9, 4, 10, 11, 15, 7, 12]


def test_department_mode(inputs):
    request = _request(num_total=5, department="silver")
    tiers = audience_tiers(*inputs, request)
    assert [_ids(t.frame) for t in tiers] == [[3, 4, 6], [], [10, 11], [15], [12]]
    assert _ids(build_audience(*inputs, request), "position") == [3, 4, 6, 10, 11]


def test_missing_snapshot_week_leaves_only_the_host_tier(inputs):
    audience = build_audience(*inputs, _request(show_brand="blue moon", as_of=dt.date(2024, 1, 17)))
    assert _ids(audience, "position") == [15, 10, 7]


def test_without_host_there_is_no_host_tier(inputs):
    audience = build_audience(*inputs, _request(show_brand="blue moon", host=None))
    assert 4 not in {r.tier for r in audience.collect()}


def test_without_lead_attribute_the_request_fails():
    with pytest.raises(ValueError):
        _request(department=None).lead()
    with pytest.raises(ValueError):
        _request(department=None, show_brand="").export_name()


def test_values_with_quotes_are_matched_literally(spark, inputs):
    scores, values, contacts = inputs
    scores = dict(scores)
    scores["brand"] = spark.createDataFrame([(3, "O'BRIAN", 1.0)], score_schema("brand"))
    audience = build_audience(scores, values, contacts, _request(brand="o'brian", department=None, host=None))
    assert _ids(audience, "position")[0] == 3


def test_hyphenated_host_request_is_found(spark, inputs):
    scores, values, contacts = inputs
    scores = dict(scores)
    scores["host"] = spark.createDataFrame([(7, "Bo Ray-Kim", 5.0)], score_schema("host"))
    tiers = audience_tiers(scores, values, contacts, _request(show_brand="blue moon", host="bo ray-kim"))
    assert _ids(tiers[3].frame) == [7]


def test_quotas_use_integer_arithmetic():
    assert quota(180, 35) == 63
    assert quota(10, 90) == 9


def test_sample_does_not_depend_on_partitioning(spark, inputs):
    _, values, contacts = inputs
    one = value_band_sample(values.coalesce(1), contacts.coalesce(1), WEEK, 7, fraction=1.0)
    many = value_band_sample(values.repartition(8), contacts.repartition(8), WEEK, 7, fraction=1.0)
    assert sorted(one.collect()) == sorted(many.collect())


def test_tier_counts_add_up_to_the_list(inputs):
    request = _request(show_brand="blue moon")
    counts = {r.tier: (r.offered, r.quota, r.kept) for r in audience_tier_counts(*inputs, request).collect()}
    assert counts == {1: (4, 4, 4), 2: (2, 3, 1), 3: (4, 4, 2), 4: (3, 3, 2), 5: (1, None, 1)}
    assert sum(v[2] for v in counts.values()) == 10


def test_export_name():
    assert _request(show_brand=" blue  moon ", num_total=200).export_name() == "BLUE_MOON_CUSTOMER_LIST_200"
