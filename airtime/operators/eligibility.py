"""Which order lines the affinity scoring counts, and feed checks around it.

An eligible line is a broadcast-influenced line of the selling company,
ordered in the last complete ISO weeks, not in the excluded cancellation
group, with a non-zero amount, whose showing is known. Every comparison is
exact: case and spaces matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.dates import DateLike, scoring_window, timestamp_ntz_literal

ELIGIBLE_COLUMNS = (
    "cust_id",
    "order_number",
    "order_date_time",
    "calculated_order_total",
    "showing_id",
    "host_full_name_1",
    "host_full_name_2",
    "sps",
    "show_brand",
    "brand",
    "department",
    "aired_at",
)

SHOWING_COLUMNS = (
    "showing_id",
    "host_full_name_1",
    "host_full_name_2",
    "sps",
    "show_brand",
    "brand",
    "department",
    "aired_at",
)

INFLUENCED = "Influenced"
EXCLUDED_CANCEL_GROUP = -100


def in_window(as_of: DateLike, weeks: int = 52, col: str = "order_date_time") -> Column:
    """``start <= col < end`` on the bare column, so the scan can prune."""
    start, end = scoring_window(as_of, weeks)
    c = F.col(col)
    return (c >= timestamp_ntz_literal(start)) & (c < timestamp_ntz_literal(end))


def rule_influenced() -> Column:
    return F.col("broadcast_influenced") == F.lit(INFLUENCED)


def rule_company(company: str) -> Column:
    return F.col("company") == F.lit(company)


def rule_not_cancelled() -> Column:
    return ~F.col("order_cancel_reason_group_code").eqNullSafe(EXCLUDED_CANCEL_GROUP)


def rule_amount() -> Column:
    # A null amount makes the comparison null, which drops the line.
    return F.col("calculated_order_total") != F.lit(0)


def qualifying_rules(company: str = "MAIN") -> Column:
    """Every eligibility rule on the line itself except the date window."""
    return rule_influenced() & rule_company(company) & rule_not_cancelled() & rule_amount()


def with_showing(lines: DataFrame, showings: DataFrame) -> DataFrame:
    """Inner join to showings, renaming the buyer to ``cust_id``.

    No join strategy is forced: Spark broadcasts the showings side only when
    its measured size is under the broadcast threshold and otherwise plans a
    sort-merge join, where adaptive execution splits the partition of a
    showing that recurs everywhere.
    """
    joined = lines.join(showings.select(*SHOWING_COLUMNS), "showing_id", "inner")
    return joined.select(F.col("customer_id").alias("cust_id"), *ELIGIBLE_COLUMNS[1:])


def eligible_sales(
    order_lines: DataFrame,
    showings: DataFrame,
    as_of: DateLike,
    company: str = "MAIN",
    weeks: int = 52,
) -> DataFrame:
    """Qualifying lines of the last ``weeks`` complete ISO weeks with their showing.

    Repeated identical lines stay repeated.
    """
    lines = order_lines.where(in_window(as_of, weeks) & qualifying_rules(company))
    return with_showing(lines, showings)


COUNTED_KEYS = ("cust_id", "order_number", "showing_id", "calculated_order_total")


def counted_sales(
    order_lines: DataFrame,
    showings: DataFrame,
    as_of: DateLike,
    company: str = "MAIN",
    weeks: int = 52,
) -> DataFrame:
    """The lines of ``eligible_sales`` for scoring: equal ones once, with their number in ``line_count``.

    Totals, credits and baselines of all dimensions start with this same
    shuffle of four columns, so Spark reads and shuffles the order lines once
    for all of them. An order's lines stay together, which the later steps need.
    """
    # Joins by customer and showing ask for these not to be null. Stated here, it holds in every branch.
    known = F.col("customer_id").isNotNull() & F.col("showing_id").isNotNull()
    lines = order_lines.where(in_window(as_of, weeks) & qualifying_rules(company) & known)
    return count_lines(lines.select(F.col("customer_id").alias("cust_id"), *COUNTED_KEYS[1:]), showings)


def count_lines(lines: DataFrame, showings: DataFrame) -> DataFrame:
    """Equal lines once, with their number in ``line_count`` and the columns of their showing."""
    counted = (
        lines.repartition("cust_id", "order_number").groupBy(*COUNTED_KEYS).agg(F.sum(line_count(lines)).alias("line_count"))
    )
    return counted.join(showings.select(*SHOWING_COLUMNS), "showing_id").select(
        *COUNTED_KEYS, "line_count", *SHOWING_COLUMNS[1:]
    )


def line_count(lines: DataFrame) -> Column:
    """How many lines each row stands for: 1 unless equal lines were counted."""
    return F.col("line_count").cast("int") if "line_count" in lines.columns else F.lit(1)


REASONS = (
    "outside_window",
    "no_showing",
    "not_influenced",
    "other_company",
    "cancelled",
    "zero_or_null_amount",
    "eligible",
)


def eligibility_report(
    order_lines: DataFrame,
    showings: DataFrame,
    as_of: DateLike,
    company: str = "MAIN",
    weeks: int = 52,
) -> DataFrame:
    """Lines and amount by the first eligibility rule each line fails."""
    known = showings.select("showing_id", F.lit(True).alias("_known"))
    tagged = order_lines.join(known, "showing_id", "left")
    reason = (
        F.when(~F.coalesce(in_window(as_of, weeks), F.lit(False)), "outside_window")
        .when(F.col("_known").isNull(), "no_showing")
        .when(~F.coalesce(rule_influenced(), F.lit(False)), "not_influenced")
        .when(~F.coalesce(rule_company(company), F.lit(False)), "other_company")
        .when(~rule_not_cancelled(), "cancelled")
        .when(~F.coalesce(rule_amount(), F.lit(False)), "zero_or_null_amount")
        .otherwise("eligible")
    )
    return (
        tagged.groupBy(reason.alias("reason"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("calculated_order_total").cast("decimal(28,2)").alias("amount"),
        )
    )


def unmatched_showing_lines(order_lines: DataFrame, showings: DataFrame) -> DataFrame:
    """Order lines whose showing is unknown, all columns, repeats kept."""
    return order_lines.join(showings.select("showing_id"), "showing_id", "left_anti").select(
        *order_lines.columns
    )


def repeated_line_report(order_lines: DataFrame) -> DataFrame:
    """Lines delivered more than once, identical in every column.

    Grouping treats nulls as equal; partial aggregation before the shuffle
    keeps a line repeated very many times from landing in one task.
    """
    cols = order_lines.columns
    return (
        order_lines.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
