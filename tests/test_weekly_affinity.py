"""Scores of many Mondays at once equal those of each Monday alone."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from airtime.operators.weekly_affinity import weekly_host_affinity, weekly_shares
from airtime.plans import scoring
from tests.conftest import assert_same_rows

MONDAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(4)]
LINE = (
    "cust_id long, order_number long, showing_id long, calculated_order_total decimal(18,2), sps double, "
    "host_full_name_1 string, host_full_name_2 string, weeks long, line_count long"
)


def _lines(spark):
    """Made-up lines of orders and credits that lie in several weeks."""
    draw = random.Random(5)
    hosts = ["Ann Lee", "Bo Ray", "ann lee", "", None]  # made-up presenters
    showings = [(i, draw.choice([None, 0.0, 1.5, 2.0, 7.0]), draw.choice(hosts), draw.choice(hosts)) for i in range(12)]
    rows = []
    for _ in range(400):
        showing, sps, first, second = draw.choice(showings)
        amount = str(draw.choice([-5, 10, 20]))
        rows.append((draw.randrange(5), draw.randrange(12), showing, amount, sps, first, second, draw.randrange(1, 16), draw.randrange(1, 4)))
    lines = spark.createDataFrame(rows, LINE.replace("decimal(18,2)", "string"))
    lines = lines.withColumn("calculated_order_total", F.col("calculated_order_total").cast("decimal(18,2)"))
    return lines.repartition("cust_id", "order_number")


def test_every_monday_equals_its_own_scores(spark):
    """Orders and credits with lines in several weeks must count once in each week."""
    lines = _lines(spark)
    got = weekly_host_affinity(lines, MONDAYS, min_orders=12)
    for i, monday in enumerate(MONDAYS):
        alone = scoring.host_affinity(lines.where(F.getbit("weeks", F.lit(i)) == 1).drop("weeks"), min_orders=12)
        assert alone.count() > 0
        week = got.where(F.col("week_of") == F.lit(monday)).select(*alone.columns)
        assert_same_rows(week.collect(), alone.collect(), alone.columns)


def test_customers_with_few_orders_are_not_spread_over_the_mondays(spark):
    """They would fill memory with rows that no score needs."""
    lines = _lines(spark)
    few = lines.where((F.col("cust_id") > 0) | (F.col("order_number") < 3))
    everyone, kept = weekly_shares(few, MONDAYS), weekly_shares(few, MONDAYS, min_orders=12)
    assert {r.cust_id for r in everyone.collect()} == {0, 1, 2, 3, 4}
    expected = everyone.where(F.col("cust_id") > 0)
    assert_same_rows(kept.collect(), expected.collect(), expected.columns)


def test_scores_come_sorted_by_monday(spark):
    """A table written by Monday needs them so, and would sort all of them again."""
    scores = weekly_host_affinity(_lines(spark), MONDAYS)
    sorts = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Sort [")
    assert sorts(scores.sortWithinPartitions("week_of")) == sorts(scores)


def test_mondays_of_one_batch_are_scored_together(spark, tmp_path, monkeypatch):
    """Each would read and shuffle its whole window alone."""
    from airtime.streaming import affinity

    asked, landed = [], affinity.landed_weeks
    monkeypatch.setattr(affinity, "landed_weeks", lambda *args: (asked.append(args[-1]), landed(*args))[1])
    monkeypatch.setattr(affinity, "run_available", lambda *args: None)
    showings = spark.createDataFrame([], "showing_id long, sps double, host_full_name_1 string, host_full_name_2 string")
    paths = (f"{tmp_path}/{name}" for name in ("state", "scores", "checkpoint"))
    out = affinity.streaming_weekly_scores(spark, "", showings, *paths, first=MONDAYS[0], last=MONDAYS[-1])
    assert asked == [MONDAYS]
    assert out.count() == 0
