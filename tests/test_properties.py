"""Laws of the scoring and the audience, on generated inputs.

All generated sales rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airtime.operators.baseline import host_baseline
from airtime.operators.eligibility import eligible_sales
from airtime.operators.weighting import inverse_score_weights
from airtime.plans import jobs, scoring
from airtime.sources.schemas import ORDER_LINES, SHOWINGS
from tests.conftest import tables_dir

AS_OF = dt.date(2024, 1, 10)
HOSTS = ["Ann Lee", "Bo Ray-Kim", "Cy Fox", "CY FOX", "di orr", ""]

line = st.tuples(
    st.integers(1, 4),  # customer
    st.integers(1, 6),  # order
    st.integers(1, 5),  # showing
    st.integers(-20, 200),  # amount
)
showing = st.tuples(st.sampled_from(HOSTS), st.one_of(st.none(), st.sampled_from(HOSTS)), st.integers(1, 9))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frames(spark, lines, shows, scale=1.0):
    when = dt.datetime(2023, 6, 1, 12)
    sales = spark.createDataFrame(
        [(c, c * 100 + o, s, when, Decimal(a), "Influenced", "MAIN", None, when) for c, o, s, a in lines],
        ORDER_LINES,
    )
    showings = spark.createDataFrame(
        [(i + 1, h1 or None, h2, float(sps) * scale, "S", "B", "D", None) for i, (h1, h2, sps) in enumerate(shows)],
        SHOWINGS,
    )
    return sales, showings


@SETTINGS
@given(st.lists(line, min_size=1, max_size=25), st.lists(showing, min_size=5, max_size=5))
def test_weights_sum_to_distinct_orders(spark, lines, shows):
    sales, showings = _frames(spark, lines, shows)
    w = inverse_score_weights(eligible_sales(sales, showings, AS_OF))
    for r in w.groupBy("cust_id").agg(F.sum("weight").alias("s"), F.first("total_orders").alias("n")).collect():
        assert abs(r.s - r.n) <= 1e-9 * r.n


@SETTINGS
@given(
    st.lists(line, min_size=1, max_size=25),
    st.lists(showing, min_size=5, max_size=5),
    st.sampled_from([0.5, 2.0, 8.0]),
)
def test_scaling_every_showing_score_changes_no_affinity(spark, lines, shows, factor):
    sales, showings = _frames(spark, lines, shows)
    _, scaled = _frames(spark, lines, shows, factor)
    a = scoring.host_affinity(eligible_sales(sales, showings, AS_OF), 1).collect()
    b = scoring.host_affinity(eligible_sales(sales, scaled, AS_OF), 1).collect()
    assert sorted(a) == sorted(b)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=25), st.lists(showing, min_size=5, max_size=5))
def test_baselines_sum_to_one_hundred(spark, lines, shows):
    sales, showings = _frames(spark, lines, shows)
    base = host_baseline(eligible_sales(sales, showings, AS_OF)).collect()
    if base:
        assert abs(sum(r.baseline for r in base) - 100.0) <= 0.005 * len(base) + 1e-9


def test_folded_cells_are_never_null(spark):
    folded = jobs.folded_host_affinity(spark, tables_dir("sf0.01"))
    nulls = folded.select([F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in folded.columns]).first()
    assert all(v == 0 for v in nulls)


def test_audience_has_unique_customers_and_at_most_n_rows(spark):
    for n in (50, 1000):
        audience = jobs.audience_show_brand_mode(spark, tables_dir("sf0.01"), num_total=n)
        rows = audience.collect()
        assert len(rows) <= n
        assert len({r.cust_id for r in rows}) == len(rows)
        assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))


def test_scores_do_not_depend_on_partitioning(spark):
    base = tables_dir("sf0.01")
    lines = jobs.eligible_sales(spark, base)
    one = scoring.host_affinity(lines.coalesce(1), 10).collect()
    many = scoring.host_affinity(lines.repartition(13), 10).collect()
    assert sorted(one) == sorted(many)
