"""Affinity scores from customer shares and population baselines.

``d = share - baseline``. A non-positive ``d`` is the score as it is; a
positive one is amplified by order count and spend:
``round(d * (log2(orders) + 1 + log2(spend) / 2), 2)``. A positive ``d``
with spend of zero or less has no logarithm and gives a null score.
Subtraction is done in decimal so that both roundings stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.numbers import PINNED, round_half_up


def affinity_score(share: Column, baseline: Column, orders: Column, spend: Column) -> Column:
    d = share.cast(PINNED) - baseline.cast(PINNED)
    amplifier = F.log2(orders.cast("double")) + F.lit(1.0) + F.log2(spend.cast("double")) / 2
    amplified = round_half_up(d.cast("double") * amplifier, 2)
    return (
        F.when(d <= 0, d)
        .when(spend <= 0, F.lit(None))
        .otherwise(amplified)
        .cast("double")
    )


def score_against_baseline(
    established: DataFrame,
    baseline: DataFrame,
    value_name: str,
    score_name: str,
    baseline_key: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Join shares to baselines on exact value equality, and on ``per``, and score them.

    Rows without a baseline of exactly that value are dropped. The baseline
    holds one row per distinct value and is broadcast: Spark cannot know before
    it runs how small that is, and would first gather all customers of a value.
    """
    base = baseline.select(*per, F.col(baseline_key).alias(value_name), "baseline")
    joined = established.join(F.broadcast(base), [*per, value_name], "inner")
    return joined.select(
        *per,
        "cust_id",
        value_name,
        "orders",
        "spend",
        "share",
        "baseline",
        affinity_score(F.col("share"), F.col("baseline"), F.col("orders"), F.col("spend")).alias(
            score_name
        ),
    )
