"""Inverse-score weights of eligible lines.

For customer ``c`` with ``N`` distinct orders, line ``i`` with showing score
``s_i`` weighs ``N * (1/s_i) / S`` where ``S`` sums ``1/s`` over the
customer's lines. A purchase from a low-scoring showing therefore counts for
more than one from a high-scoring showing, and the weights of a customer sum
to ``N``. A zero score is treated as missing; a missing score gives a null
weight, but the line's order still counts in ``N``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.operators.eligibility import line_count

#: Parts that each customer's lines are spread over when totals are joined back.
SPREAD = 16


def inverse_score(col: str = "sps") -> Column:
    """``1 / score``, null for a null or zero score."""
    return F.try_divide(F.lit(1.0), F.nullif(F.col(col), F.lit(0.0)))


def customer_totals(eligible: DataFrame) -> DataFrame:
    """Per customer: distinct orders, lines, spend, summed score and ``S``.

    Spark plans the distinct-order count as a partial aggregate per
    ``(cust_id, order_number)`` before the shuffle and one partial row per
    customer and task after it, so a customer with a very large share of
    all lines is spread over many tasks.
    """
    n = line_count(eligible)
    return eligible.groupBy("cust_id").agg(
        F.count_distinct("order_number").alias("total_orders"),
        F.sum(n).cast("long").alias("lines"),
        F.sum(n * F.col("calculated_order_total")).cast("decimal(28,2)").alias("total_spend"),
        F.sum(n * F.col("sps")).alias("total_sps"),
        F.sum(n * inverse_score()).alias("inverse_sum"),
    )


def weighted_lines(eligible: DataFrame) -> DataFrame:
    """Every eligible line, all its columns, with its customer's totals and weight.

    Lines are spread over ``SPREAD`` parts per customer by their order, and
    the totals, one row per customer, are repeated for each part. So a
    customer with a very large share of all lines never meets in one task.
    """
    parts = F.sequence(F.lit(0), F.lit(SPREAD - 1))
    totals = customer_totals(eligible).withColumn("part", F.explode(parts))
    eligible = eligible.withColumn("part", F.pmod(F.hash("order_number"), F.lit(SPREAD)))
    weight = F.try_divide(F.col("total_orders") * inverse_score(), F.col("inverse_sum"))
    return eligible.join(totals, ["cust_id", "part"]).withColumn("weight", weight).drop("part")


def inverse_score_weights(eligible: DataFrame) -> DataFrame:
    """Every eligible line with its customer's totals and its weight."""
    return weighted_lines(eligible).select(
        "cust_id",
        "order_number",
        "showing_id",
        "calculated_order_total",
        "sps",
        "total_orders",
        "total_spend",
        "total_sps",
        "weight",
    )
