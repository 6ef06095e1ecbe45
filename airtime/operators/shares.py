"""Per customer and value: orders, spend and weighted share; the history gate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.numbers import round_half_up
from airtime.operators.weighting import inverse_score


def value_shares(credits: DataFrame, totals: DataFrame, value_name: str) -> DataFrame:
    """``orders``, ``spend`` and ``share`` per ``(cust_id, value)``.

    ``share`` is the customer's summed weight on the value over their order
    count, rounded half up to four places, times 100. Because every weight
    is ``N * (1/s) / S``, the share equals ``sum(1/s) / S`` over the credits,
    so no line needs its weight joined back.

    Credits are first reduced per order (on input keyed by order this runs
    without a shuffle), then per value with partial aggregation, so one
    customer's lines never gather in one task.
    """
    per_order = credits.groupBy("cust_id", value_name, "order_number").agg(
        F.sum("calculated_order_total").alias("amount"),
        F.sum(inverse_score()).alias("inverse"),
    )
    pairs = per_order.groupBy("cust_id", value_name).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast("decimal(28,2)").alias("spend"),
        F.sum("inverse").alias("inverse"),
    )
    return pairs.join(totals.select("cust_id", "inverse_sum"), "cust_id").select(
        "cust_id",
        value_name,
        "orders",
        "spend",
        share_of_weight().alias("share"),
    )


def share_of_weight() -> Column:
    """Percentage of a customer's ``inverse_sum`` that ``inverse`` makes up."""
    return (round_half_up(F.try_divide(F.col("inverse"), F.col("inverse_sum")), 4) * 100).cast("double")


def history_gate(shares: DataFrame, min_orders: int = 10, per: Sequence[str] = ()) -> DataFrame:
    """Keep customers whose orders summed over their values reach ``min_orders``, for each value of ``per`` apart.

    An order credited to two presenters counts twice. The window runs over
    one row per customer and value, never over lines.
    """
    per_customer = Window.partitionBy(*per, "cust_id")
    return shares.withColumn("aggregate_orders", F.sum("orders").over(per_customer)).where(
        F.col("aggregate_orders") >= F.lit(min_orders)
    )


def ranked_by_share(shares: DataFrame, value_name: str = "host") -> DataFrame:
    """Each customer's values ordered by share descending (nulls last), then value."""
    order = Window.partitionBy("cust_id").orderBy(
        F.col("share").desc_nulls_last(), F.col(value_name).asc()
    )
    return shares.withColumn("rank", F.row_number().over(order))
