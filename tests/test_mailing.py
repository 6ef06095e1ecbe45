"""Mailing decisions and campaign response against going through the rows one by one."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from airtime.operators.reports import load_campaign_requests
from airtime.plans import jobs
from airtime.plans.mailing import mailing_plan
from airtime.sources.readers import Tables
from tests.conftest import tables_dir

DAY = dt.datetime(2024, 5, 1, 12)


def decisions(lists, requested, household, gap=dt.timedelta(days=14)) -> dict:
    out, mailed, seen = {}, {}, set()
    for r in sorted(lists, key=lambda r: (requested[r.request_id], r.request_id, r.position)):
        home = household[r.cust_id]
        if (r.request_id, home) in seen:
            status = "same_household"
        elif home in mailed and requested[r.request_id] - mailed[home] < gap:
            status = "too_soon"
        else:
            status, mailed[home] = "mailed", requested[r.request_id]
        seen.add((r.request_id, home))
        out[r.request_id, r.position] = (r.cust_id, home, status)
    return out


def test_pause_between_campaigns(spark):
    """Held back pieces do not delay later ones; exactly 14 days are enough."""
    days = {1: 0, 2: 10, 3: 20, 4: 34, 5: 34}
    requests = spark.createDataFrame([(k, DAY + dt.timedelta(days=d)) for k, d in days.items()], "request_id long, requested_at timestamp_ntz")
    lists = spark.createDataFrame(
        [(k, 2, 7) for k in days] + [(1, 1, 8), (1, 3, 9), (2, 5, 9)], "request_id long, position int, cust_id long"
    )
    homes = spark.createDataFrame([(7, 7), (8, 7), (9, 9)], "customer_id long, household_id long")
    got = {(r.request_id, r.cust_id): r.status for r in mailing_plan(lists, requests, homes).collect()}
    assert got == {
        (1, 8): "mailed", (1, 7): "same_household", (2, 7): "too_soon", (3, 7): "mailed", (4, 7): "mailed",
        (5, 7): "too_soon", (1, 9): "mailed", (2, 9): "too_soon",
    }


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, spark, tmp_path_factory):
    """Tables folder, workspace and the campaign lists built there."""
    base, workspace = tables_dir(request.param), str(tmp_path_factory.mktemp("campaigns"))
    return base, workspace, jobs.campaign_audience_batch(spark, base, workspace=workspace).collect()


def test_mailing_plan_of_stored_lists(spark, stored):
    base, workspace, lists = stored
    requested = {r.request_id: r.requested_at for r in Tables(spark, base).campaign_requests().collect()}
    household = {r.customer_id: r.household_id for r in jobs.contact_households(spark, base).collect()}
    plan = jobs.campaign_mailing_plan(spark, base, workspace=workspace)
    assert plan.columns == ["request_id", "position", "cust_id", "household_id", "status"]
    got = {(r.request_id, r.position): (r.cust_id, r.household_id, r.status) for r in plan.collect()}
    assert got == decisions(lists, requested, household)
    assert {status for *_, status in got.values()} >= {"mailed", "too_soon"}


def test_campaign_response(spark, stored):
    base, workspace, lists = stored
    t = Tables(spark, base)
    text = lambda value: " ".join((value or "").lower().split())
    showings = {r.showing_id: r for r in t.showings().collect()}
    contacts = {r.customer_id for r in t.contacts().collect()}
    lines = [
        r
        for r in set(t.order_lines().collect())
        if r.broadcast_influenced == "Influenced" and r.company == "MAIN" and r.order_cancel_reason_group_code != -100
        and r.calculated_order_total and r.showing_id in showings and r.customer_id in contacts
    ]
    tiers = defaultdict(dict)
    for r in lists:
        tiers[r.request_id][r.cust_id] = r.tier
    expected = {}
    for request in load_campaign_requests(t.campaign_requests()).where("status = 'ok'").collect():
        dim = next(d for d in ("show_brand", "brand", "department") if request[d])
        listed, groups = tiers[request.request_id], defaultdict(list)
        for r in lines:
            if request.requested_at <= r.order_date_time < request.requested_at + dt.timedelta(days=28):
                groups[listed.get(r.customer_id, 0)].append(r)
        for tier in {0, *listed.values()}:
            size = sum(x == tier for x in listed.values()) if tier else len(contacts) - len(listed)
            mine = groups[tier]
            lead = {r.customer_id for r in mine if text(showings[r.showing_id][dim]) == text(request.lead)}
            buyers, orders = {r.customer_id for r in mine}, {r.order_number for r in mine}
            spend = sum((r.calculated_order_total for r in mine), Decimal(0))
            if size:
                expected[request.request_id, tier] = (size, len(buyers), len(lead), len(orders), spend)
    got = jobs.campaign_response(spark, base, workspace=workspace).collect()
    assert {(r.request_id, r.tier): (r.customers, r.buyers, r.lead_buyers, r.orders, r.spend) for r in got} == expected
    assert all(r.response_rate == r.buyers / r.customers for r in got)
