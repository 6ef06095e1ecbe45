"""Feed and table checks that run before scoring or selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.dates import week_start_date
from airtime.functions.text import capwords, normalise_request, title_case
from airtime.operators.credits import HOST_SLOTS

ATTRIBUTE_DIMENSIONS = ("show_brand", "brand", "department")
SCORE_DIMENSIONS = ("show_brand", "brand", "department", "host")


def late_arrival_report(order_lines: DataFrame) -> DataFrame:
    """Per order week: lines, lines loaded after the week closed, largest delay."""
    week = week_start_date(F.col("order_date_time"))
    closes = F.date_add(week, 7).cast("timestamp_ntz")
    # Microseconds between two wall-clock times, free of any time zone.
    delay_hours = F.timestamp_diff("MICROSECOND", F.col("order_date_time"), F.col("loaded_at")) / F.lit(
        3_600_000_000.0
    )
    return (
        order_lines.select(
            week.alias("week_start"),
            (F.col("loaded_at") >= closes).alias("late"),
            delay_hours.alias("delay_hours"),
        )
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("late"), 1)).alias("late_lines"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
    )


def host_spelling_report(eligible: DataFrame) -> DataFrame:
    """Every raw presenter spelling of eligible lines with its title case.

    A spelling whose title case differs from it can never be scored, since
    the scoring matches title-cased credits against raw spellings.
    """
    spellings = F.array_distinct(
        F.array_compact(F.array(*[F.nullif(F.col(s), F.lit("")) for s in HOST_SLOTS]))
    )
    per_line = eligible.select(F.explode(spellings).alias("raw_host"))
    counted = per_line.groupBy("raw_host").agg(F.count(F.lit(1)).alias("lines"))
    tc = title_case(F.col("raw_host"))
    return counted.select("raw_host", tc.alias("title_case"), "lines", (tc == F.col("raw_host")).alias("scorable"))


def attribute_spelling_report(showings: DataFrame) -> DataFrame:
    """Every raw show brand, brand and department spelling with its normal form."""
    parts = []
    for dim in ATTRIBUTE_DIMENSIONS:
        raw = F.col(dim)
        normal = capwords(raw) if dim == "show_brand" else F.upper(raw)
        parts.append(
            showings.select(
                F.lit(dim).alias("dimension"),
                raw.alias("raw_value"),
                F.when(raw == "", F.lit(None)).otherwise(normal).alias("normalised"),
            )
        )
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.groupBy("dimension", "raw_value", "normalised").agg(F.count(F.lit(1)).alias("showings"))


def score_table_quality(score_tables: dict[str, DataFrame]) -> DataFrame:
    """Per published score table: rows, customers, null scores, values that
    differ from their normal form, and customers with several rows for one
    normal form."""
    parts = []
    for dim in SCORE_DIMENSIONS:
        df = score_tables[dim]
        normal = normalise_request(dim, F.col(dim))
        tagged = df.select(
            "cust_id",
            F.col(f"{dim}_affinity_score").isNull().alias("null_score"),
            (~F.col(dim).eqNullSafe(normal)).alias("unmatchable"),
            normal.alias("normal"),
        )
        pairs = tagged.groupBy("cust_id", "normal").agg(F.count(F.lit(1)).alias("n"))
        dup = pairs.where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("duplicate_pairs"))
        base = tagged.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("cust_id").alias("customers"),
            F.count(F.when(F.col("null_score"), 1)).alias("null_scores"),
            F.count(F.when(F.col("unmatchable"), 1)).alias("unmatchable"),
        )
        parts.append(
            base.withColumn("duplicate_pairs", F.lit(dup.scalar()))
            .select(F.lit(dim).alias("dimension"), "rows", "customers", "null_scores", "unmatchable", F.col("duplicate_pairs").cast("long"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customers_without_contact(sources: dict[str, DataFrame], contacts: DataFrame) -> DataFrame:
    """Per source table and customer id: rows of customers with no contact row.

    Each source is reduced to one row per customer before the anti join, so
    a customer with very many rows costs one partial row per task.
    """
    known = contacts.select(F.col("customer_id").alias("id"))
    parts = []
    for name, df in sources.items():
        key = "customer_id" if "customer_id" in df.columns else "cust_id"
        counts = df.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
        missing = counts.join(known, "id", "left_anti")
        parts.append(missing.select(F.lit(name).alias("source"), F.col("id").alias("customer_id"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clv_snapshot_coverage(
    lifetime_values: DataFrame, contacts: DataFrame, low: float = 800, high: float = 1200
) -> DataFrame:
    """Per snapshot week: rows, null and non-positive values, band size,
    rows with a contact and rows restated more than seven days late."""
    known = contacts.select(F.col("customer_id"), F.lit(True).alias("_has_contact"))
    v = F.col("exp_trans_5yr_ltv")
    restated = F.col("computed_at") > F.date_add(F.col("week_of"), 7).cast("timestamp_ntz")
    return (
        lifetime_values.join(known, "customer_id", "left")
        .groupBy("week_of")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(v.isNull(), 1)).alias("null_values"),
            F.count(F.when(v <= 0, 1)).alias("non_positive"),
            F.count(F.when((v > F.lit(low)) & (v < F.lit(high)), 1)).alias("in_band"),
            F.count(F.when(F.col("_has_contact"), 1)).alias("with_contact"),
            F.count(F.when(restated, 1)).alias("restated"),
        )
    )


def load_campaign_requests(requests: DataFrame) -> DataFrame:
    """Requests with their lead attribute and whether they can run. A blank value counts as none."""
    def given(c: str):
        return F.trim(c) != ""

    lead = (
        F.when(given("show_brand"), F.col("show_brand"))
        .when(given("brand"), F.col("brand"))
        .when(given("department"), F.col("department"))
    )
    status = (
        F.when(lead.isNull(), "rejected_no_lead")
        .when(F.col("num_total").isNull() | (F.col("num_total") < 1), "rejected_size")
        .otherwise("ok")
    )
    return requests.select(*requests.columns, lead.alias("lead"), status.alias("status"))
