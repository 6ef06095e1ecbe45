"""Presenter affinity of many Mondays from one pass over their lines.

The windows of neighbouring Mondays share nearly all lines. Lines, credits and
orders are therefore handled once, each with the set of Mondays whose window holds
it: ``weeks``, one bit a Monday. Only sums by customer, presenter and equal sets are
spread over the Mondays.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.text import normalise_attribute
from airtime.operators.affinity import score_against_baseline
from airtime.operators.baseline import slot_counts, spelling_percentage
from airtime.operators.credits import HOST_SLOTS
from airtime.operators.shares import history_gate, share_of_weight
from airtime.operators.weighting import inverse_score


def each_week(df: DataFrame, mondays: Sequence[dt.date]) -> DataFrame:
    """A row for every Monday in ``weeks``, as ``week_of``."""
    held = [F.when(F.getbit("weeks", F.lit(i)) == 1, F.lit(monday)) for i, monday in enumerate(mondays)]
    return df.withColumn("week_of", F.explode(F.array_compact(F.array(*held)))).drop("weeks")


def weekly_shares(lines: DataFrame, mondays: Sequence[dt.date], min_orders: int = 0) -> DataFrame:
    """``value_shares`` of presenters for every Monday: ``week_of, cust_id, host, orders, spend, share``.

    Customers who can't reach ``min_orders`` on any Monday are left out.
    """
    hosts = F.explode(F.array(*[normalise_attribute("host", F.col(s)) for s in HOST_SLOTS]))
    credited = lines.select("cust_id", "order_number", "weeks", "sps", "calculated_order_total", hosts.alias("host"))
    # Each credit is there twice: once for its amount and weight, once for its order, which
    # counts in every week that holds any of its credits.
    credit = F.struct(F.lit(0).alias("orders"), "sps", F.col("calculated_order_total").alias("amount"))
    order = F.struct(F.lit(1).alias("orders"), F.lit(None).cast("double").alias("sps"), F.lit(None).cast("decimal(18,2)").alias("amount"))
    pairs = (
        credited.where(F.col("host").isNotNull())
        .select("cust_id", "order_number", "host", "weeks", F.inline(F.array(credit, order)))
        .groupBy("cust_id", "order_number", "host", "orders", "sps", "amount")
        .agg(F.bit_or("weeks").alias("weeks"))
        .groupBy("cust_id", "host", "weeks")
        .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("spend"), F.sum(inverse_score()).alias("inverse"))
    )
    totals = lines.groupBy("cust_id", "weeks").agg(F.sum(F.col("line_count") * inverse_score()).alias("inverse"))
    # A customer's totals travel as a row without a presenter, which saves a join for every week.
    rows = pairs.unionByName(totals, allowMissingColumns=True).repartition("cust_id")
    # No Monday has more of a customer's orders than all Mondays together. Whoever has too few
    # even so, most customers as a rule, goes before rows are spread over the Mondays.
    sums = each_week(history_gate(rows, min_orders), mondays)
    sums = sums.groupBy("cust_id", "week_of", "host").agg(*[F.sum(c).alias(c) for c in ("orders", "spend", "inverse")])
    # Mondays come first here and in the gate: a table written by Monday then needs no other sort.
    total = F.max(F.when(F.col("host").isNull(), F.col("inverse"))).over(Window.partitionBy("week_of", "cust_id"))
    return (
        sums.withColumn("inverse_sum", total)
        .where(F.col("host").isNotNull())
        .select("week_of", "cust_id", "host", "orders", F.col("spend").cast("decimal(28,2)").alias("spend"), share_of_weight().alias("share"))
    )


def weekly_host_affinity(lines: DataFrame, mondays: Sequence[dt.date], min_orders: int = 10) -> DataFrame:
    """``host_affinity`` for every Monday, with ``week_of``.

    ``lines`` are counted lines with ``weeks``, those of one order in one partition.
    """
    counts = each_week(slot_counts(lines, ["weeks"]), mondays).groupBy("week_of", "slot", "host").agg(F.sum("n").alias("n"))
    gated = history_gate(weekly_shares(lines, mondays, min_orders), min_orders, ["week_of"])
    baseline = spelling_percentage(counts, ["week_of"])
    return score_against_baseline(gated, baseline, "host", "host_affinity_score", "host", ["week_of"])
