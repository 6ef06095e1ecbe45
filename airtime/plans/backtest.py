"""Whether affinity scores foretell purchases: past scores against what customers bought next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.dates import DateLike, iso_monday, timestamp_ntz_literal
from airtime.functions.text import normalise_attribute
from airtime.operators.credits import HOST_SLOTS
from airtime.operators.eligibility import qualifying_rules, with_showing
from airtime.operators.ranking import exact_ranks, long_scores


def bought_values(order_lines: DataFrame, showings: DataFrame, start: dt.datetime, end: dt.datetime, company: str) -> DataFrame:
    """``dimension, cust_id, value``: what customers bought between two times, in the spelling of the scores."""
    at = F.col("order_date_time")
    lines = order_lines.where((at >= timestamp_ntz_literal(start)) & (at < timestamp_ntz_literal(end)) & qualifying_rules(company))
    slots = [("host", s) for s in HOST_SLOTS] + [(d, d) for d in ("show_brand", "brand", "department")]
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), normalise_attribute(d, F.col(s)).alias("value")) for d, s in slots])
    return with_showing(lines, showings).select("cust_id", F.inline(values)).where("value is not null").distinct()


def affinity_backtest(
    scores: dict[str, DataFrame],
    order_lines: DataFrame,
    showings: DataFrame,
    as_of: DateLike,
    company: str = "MAIN",
    days: int = 28,
) -> DataFrame:
    """Per dimension and decile of the scores: how many customers bought the scored value in the next ``days`` days.

    Deciles are taken inside each value, by score and then ``cust_id``: the
    first holds the customers with the highest affinity. If scores foretell
    purchases, ``hit_rate`` falls from decile to decile.
    """
    start = dt.datetime.combine(iso_monday(as_of), dt.time())
    pairs = long_scores(scores).where(F.col("score").isNotNull())
    ranked = exact_ranks(pairs, ["dimension", "value"], [F.col("score").desc(), F.col("cust_id")])
    decile = F.floor(10 * (F.col("rank") - 1) / F.col("group_size")).cast("int") + 1
    bought = bought_values(order_lines, showings, start, start + dt.timedelta(days=days), company)
    hits = ranked.join(bought.withColumn("hit", F.lit(1)), ["dimension", "cust_id", "value"], "left")
    return (
        hits.groupBy("dimension", decile.alias("decile"))
        .agg(F.count("*").alias("pairs"), F.count("hit").alias("hits"), F.avg("score").alias("mean_score"))
        .select("dimension", "decile", "pairs", "hits", (F.col("hits") / F.col("pairs")).alias("hit_rate"), "mean_score")
    )
