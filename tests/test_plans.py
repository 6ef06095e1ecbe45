"""Physical plans: no Python in the data path, filters at the scan, top-k cuts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from airtime.operators.affinity import score_against_baseline
from airtime.plans import jobs
from tests.conftest import tables_dir

READ_ONLY_JOBS = [
    "eligible_sales",
    "inverse_score_weights",
    "host_credits",
    "customer_host_shares",
    "host_baseline",
    "host_affinity",
    "show_brand_affinity",
    "brand_affinity",
    "department_affinity",
    "eligibility_report",
    "score_table_quality",
    "show_brand_tier",
    "department_tier",
    "lifetime_value_tier",
    "host_tier",
    "value_band_sample",
    "audience_show_brand_mode",
    "audience_department_mode",
    "top_customers_per_value",
    "approx_host_reach",
]


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_the_plan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scoring_window_and_rules_reach_the_scan(spark):
    plan = _plan(jobs.eligible_sales(spark, tables_dir("sf0.001")))
    pushed = plan[plan.index("PushedFilters") :]
    for needle in ("GreaterThanOrEqual(order_date_time", "LessThan(order_date_time", "EqualTo(company,MAIN)"):
        assert needle in pushed


@pytest.mark.parametrize("name", ["host_affinity", "brand_affinity", "audience_from_fresh_scores"])
def test_scores_read_and_shuffle_lines_once(spark, name):
    """The plan that ran holds one scan of the order lines; all other branches reuse its shuffle."""
    df = getattr(jobs, name)(spark, tables_dir("sf0.001"))
    df.collect()
    ran = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[customer_id#\d+L,order_number", ran)) == 1
    shuffles = [line for line in ran.splitlines() if "REPARTITION_BY_COL" in line]
    assert sum("ReusedExchange" not in line for line in shuffles) == 1 < len(shuffles)


def test_tiers_cut_with_top_k(spark):
    plan = _plan(jobs.audience_show_brand_mode(spark, tables_dir("sf0.001")))
    assert plan.count("TakeOrderedAndProject") >= 6


def test_per_value_top_k_cuts_before_the_shuffle(spark):
    plan = _plan(jobs.top_customers_per_value(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scoring_does_not_gather_the_customers_of_a_value(spark):
    many = spark.range(10_000_000)
    shares = many.selectExpr("id cust_id", "id % 3 host", "id orders", "id spend", "0.5D share")
    baseline = many.selectExpr("id % 3 host").groupBy("host").agg(F.count("*").cast("double").alias("baseline"))
    plan = score_against_baseline(shares, baseline, "host", "score", "host")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
