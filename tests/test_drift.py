"""Week-over-week presenter drift against a brute-force count in Python."""

from __future__ import annotations

import datetime as dt

import pytest

from airtime.plans import jobs
from airtime.sources.readers import Tables
from tests.conftest import tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_matches_two_weekly_runs(spark, folder):
    base = tables_dir(folder)
    week = jobs.latest_snapshot_week(Tables(spark, base))
    now = {(r.cust_id, r.host): r.host_affinity_score for r in jobs.host_affinity(spark, base, as_of=week).collect()}
    before = {
        (r.cust_id, r.host): r.host_affinity_score
        for r in jobs.host_affinity(spark, base, as_of=week - dt.timedelta(days=7)).collect()
    }
    got = {r.host: r for r in jobs.host_affinity_drift(spark, base).collect()}
    hosts = {h for _, h in now} | {h for _, h in before}
    assert set(got) == hosts
    for h in hosts:
        n = {c: s for (c, x), s in now.items() if x == h}
        b = {c: s for (c, x), s in before.items() if x == h}
        r = got[h]
        assert r.customers_both == len(n.keys() & b.keys())
        assert r.customers_new == len(n.keys() - b.keys())
        assert r.customers_gone == len(b.keys() - n.keys())
        changes = [abs(n[c] - b[c]) for c in n.keys() & b.keys() if n[c] is not None and b[c] is not None]
        if changes:
            assert r.mean_abs_change == pytest.approx(sum(changes) / len(changes))
        assert r.week_of == week
