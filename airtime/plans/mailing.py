"""Who of the stored campaign lists is really mailed, and what listed customers buy afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.dates import timestamp_ntz_literal
from airtime.functions.text import collapse_spaces
from airtime.operators.eligibility import qualifying_rules, with_showing
from airtime.operators.reports import load_campaign_requests

ATTRIBUTES = ("show_brand", "brand", "department")


def mailing_plan(lists: DataFrame, requests: DataFrame, households: DataFrame, gap_days: int = 14) -> DataFrame:
    """Every list row with its household and whether it is mailed.

    A household gets at most one piece per campaign, for its member with the
    lowest position; the others are ``same_household``. Campaigns follow one
    another by request time. That member is ``too_soon`` if the household was
    mailed for a campaign less than ``gap_days`` days earlier, else ``mailed``.
    Pieces held back do not delay later ones.

    A household's decisions depend on one another, so they are made together,
    over one entry per campaign; other rows never pass through its task.
    """
    members = lists.select("request_id", "position", "cust_id").join(
        households.select(F.col("customer_id").alias("cust_id"), "household_id"), "cust_id"
    )
    members = members.checkpoint()
    first = members.groupBy("request_id", "household_id").agg(F.min("position").alias("position"))
    dated = first.join(requests.select("request_id", "requested_at"), "request_id")
    in_order = F.array_sort(F.collect_list(F.struct("requested_at", "request_id", "position")))

    gap = F.expr(f"interval {int(gap_days)} days")
    too_soon = lambda state, piece: F.coalesce(state["mailed_at"] + gap > piece["requested_at"], F.lit(False))

    def decide(state: Column, piece: Column) -> Column:
        held = too_soon(state, piece)
        status = F.when(held, F.lit("too_soon")).otherwise(F.lit("mailed"))
        decided = F.struct(piece["request_id"].alias("request_id"), piece["position"].alias("position"), status.alias("status"))
        return F.struct(
            F.when(held, state["mailed_at"]).otherwise(piece["requested_at"]).alias("mailed_at"),
            F.concat(state["decided"], F.array(decided)).alias("decided"),
        )

    start = F.struct(
        F.lit(None).cast("timestamp_ntz").alias("mailed_at"),
        F.array().cast("array<struct<request_id:bigint,position:int,status:string>>").alias("decided"),
    )
    decided = dated.groupBy("household_id").agg(in_order.alias("pieces")).select(
        F.inline(F.aggregate("pieces", start, decide, lambda state: state["decided"]))
    )
    return members.join(decided, ["request_id", "position"], "left").select(
        "request_id", "position", "cust_id", "household_id", F.coalesce("status", F.lit("same_household")).alias("status")
    )


def _compared(value: Column) -> Column:
    return F.lower(collapse_spaces(value))


def response_lines(order_lines: DataFrame, showings: DataFrame, requests: DataFrame, company: str, days: int) -> DataFrame:
    """Qualifying lines in the ``days`` days after each request, once per request: also whether they carry its lead value.

    Requests overlap in time. Each is listed under the days it covers, so lines
    find theirs by an equality of days and not by comparing with all of them.
    """
    lead_of = lambda value: F.coalesce(*[F.when(F.trim(c) != "", value(c)) for c in ATTRIBUTES])
    covered = requests.select(
        "request_id",
        "requested_at",
        lead_of(F.lit).alias("lead_column"),
        _compared(lead_of(F.col)).alias("lead_value"),
        F.explode(F.sequence(F.to_date("requested_at"), F.date_add(F.to_date("requested_at"), days))).alias("day"),
    )
    first, last = requests.agg(F.min("requested_at"), F.max("requested_at")).first()
    if first is not None:  # read no lines from outside all periods
        at, end = F.col("order_date_time"), last + dt.timedelta(days=days)
        order_lines = order_lines.where((at >= timestamp_ntz_literal(first)) & (at < timestamp_ntz_literal(end)))
    lines = with_showing(order_lines.where(qualifying_rules(company)).distinct(), showings)
    since = F.col("order_date_time") >= F.col("requested_at")
    until = F.col("order_date_time") < F.col("requested_at") + F.expr(f"interval {int(days)} days")
    carried = F.coalesce(*[F.when(F.col("lead_column") == c, _compared(F.col(c))) for c in ATTRIBUTES])
    return (
        lines.withColumn("day", F.to_date("order_date_time"))
        .join(covered, "day")
        .where(since & until)
        .select(
            "request_id",
            "cust_id",
            "order_number",
            "calculated_order_total",
            F.coalesce(carried == F.col("lead_value"), F.lit(False)).alias("is_lead"),
        )
    )


def campaign_response(
    lists: DataFrame,
    requests: DataFrame,
    order_lines: DataFrame,
    showings: DataFrame,
    contacts: DataFrame,
    company: str = "MAIN",
    days: int = 28,
) -> DataFrame:
    """Per request and tier: customers, and what they bought in the ``days`` days after the request.

    Tier 0 is every contactable customer not on the list. Their number is the
    number of contacts less those listed; customers without any purchase are
    never written out per request.
    """
    accepted = load_campaign_requests(requests).where(F.col("status") == "ok")
    listed = lists.select("request_id", "cust_id", "tier")
    sizes = listed.groupBy("request_id", "tier").agg(F.count("*").alias("customers"))
    on_list = sizes.groupBy("request_id").agg(F.sum("customers").alias("listed"))
    others = accepted.select("request_id").join(on_list, "request_id", "left").select(
        "request_id", F.lit(0).alias("tier"), (F.lit(contacts.count()) - F.coalesce("listed", F.lit(0))).alias("customers")
    )
    groups = sizes.union(others).where("customers > 0")

    orders = (
        response_lines(order_lines, showings, accepted, company, days)
        .groupBy("request_id", "cust_id", "order_number")
        .agg(F.sum("calculated_order_total").alias("amount"), F.max("is_lead").alias("is_lead"))
        .join(contacts.select(F.col("customer_id").alias("cust_id")), "cust_id", "left_semi")
    )
    bought = (
        orders.join(listed, ["request_id", "cust_id"], "left")
        .groupBy("request_id", F.coalesce("tier", F.lit(0)).alias("tier"))
        .agg(
            F.count_distinct("cust_id").alias("buyers"),
            F.count_distinct(F.when(F.col("is_lead"), F.col("cust_id"))).alias("lead_buyers"),
            F.count_distinct("order_number").alias("orders"),
            F.sum("amount").cast("decimal(28,2)").alias("spend"),
        )
    )
    count = lambda column: F.coalesce(column, F.lit(0)).cast("long").alias(column)
    return groups.join(bought, ["request_id", "tier"], "left").select(
        "request_id",
        "tier",
        "customers",
        count("buyers"),
        count("lead_buyers"),
        count("orders"),
        F.coalesce("spend", F.lit(0)).cast("decimal(28,2)").alias("spend"),
        (F.coalesce("buyers", F.lit(0)) / F.col("customers")).cast("double").alias("response_rate"),
    )
