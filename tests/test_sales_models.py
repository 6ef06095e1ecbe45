"""Presenter effects against a plain least-squares solution, and what the purchase forecast may know."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtime.plans import jobs
from airtime.plans.presenter_effect import presenter_effects
from airtime.plans.purchase_forecast import purchase_forecast
from airtime.sources.readers import Tables
from tests.conftest import tables_dir

LINES = (
    "customer_id long, order_number long, showing_id long, order_date_time timestamp_ntz, calculated_order_total decimal(18,2), "
    "broadcast_influenced string, company string, order_cancel_reason_group_code int, loaded_at timestamp_ntz"
)
SHOWINGS = (
    "showing_id long, host_full_name_1 string, host_full_name_2 string, sps double, show_brand string, brand string, "
    "department string, aired_at timestamp_ntz"
)


def test_presenter_effects_equal_a_plain_solution(spark):
    hosts, brands = ["Ann Lee", "Bo Roe", "Cy Day"], ["GEMS", "WOOL", None]
    showings, lines, x, y = [], [], [], []
    for k in range(40):
        one, two, brand, hour = k % 3, (k * k) % 4, k % 5 % 3, k % 2
        orders = (k * 7) % 11
        spelled = f"  {hosts[one].upper().replace(' ', '  ')} " if k % 4 == 0 else hosts[one]
        second = hosts[two].lower() if two < 3 else ""
        showings.append((k, spelled, second, 1.0, " ", brands[brand], "HOME", dt.datetime(2024, 6, 3, 8 + hour)))
        for order in range(orders):  # each order has two lines; another company's order does not count
            lines += [(1, order, k, dt.datetime(2022, 1, 1), Decimal(5), "Influenced", "MAIN", None, dt.datetime(2022, 1, 1))] * 2
        lines.append((1, 99, k, dt.datetime(2022, 1, 1), Decimal(5), "Influenced", "OTHER", None, dt.datetime(2022, 1, 1)))
        # Columns: three presenters, two brands, the department, two hours, the constant.
        x.append([h in (one, two) for h in range(3)] + [brand == b for b in range(2)] + [1, hour == 0, hour == 1, 1])
        y.append(orders)
    showings.append((90, "Ann Lee", None, 1.0, "B", "GEMS", "HOME", None))
    showings.append((91, "Ann Lee", None, 1.0, "B", "GEMS", "HOME", dt.datetime(2024, 6, 24)))
    x, penalty = np.array(x, float), np.diag([1.0] * 8 + [0.0])
    effects = np.linalg.solve(x.T @ x + penalty, x.T @ np.log1p(y))
    args = spark.createDataFrame(lines, LINES), spark.createDataFrame(showings, SHOWINGS)
    got = {r.host: r for r in presenter_effects(*args, "2024-06-24").collect()}
    assert set(got) == set(hosts)
    for k, host in enumerate(hosts):
        with_host = [n for row, n in zip(x, y) if row[k]]
        assert got[host].showings == len(with_host)
        assert got[host].mean_orders == pytest.approx(np.mean(with_host))
        assert got[host].effect == pytest.approx(effects[k], abs=1e-6)
    assert presenter_effects(args[0].limit(0), args[1].limit(0), "2024-06-24").count() == 0
    assert {r.effect for r in presenter_effects(args[0].limit(0), args[1], "2024-06-24").collect()} == {0.0}


def test_forecast_knows_only_what_was_loaded_and_beats_one_chance(spark, workspace):
    base, start = tables_dir("sf0.01"), dt.datetime(2024, 6, 3)
    chances = {r.cust_id: r.chance for r in jobs.purchase_forecast(spark, base, workspace=workspace).collect()}
    error = spark.read.parquet(f"{workspace}/tables/purchase_forecast_error").first()
    assert error.log_loss < 0.85 * error.log_loss_of_one_chance
    assert abs(error.expected_buyers - error.buyers) < 0.2 * error.buyers
    tables = Tables(spark, base)
    assert len(chances) == tables.contacts().count() and all(0 < c < 1 for c in chances.values())
    earlier = tables.order_lines().where(F.col("loaded_at") < F.lit(str(start)).cast("timestamp_ntz"))
    again = {r.cust_id: r.chance for r in purchase_forecast(earlier, tables.contacts(), start)[0].collect()}
    assert again == pytest.approx(chances, abs=1e-9)
    nobody = purchase_forecast(earlier.limit(0), tables.contacts(), start)[0]
    assert nobody.where("chance > 0 and chance < 0.01").count() == len(chances)
