"""Affinity scoring jobs: host and attribute scores, publishing, backfill.

Plan shape (one Spark job per result):

    order_lines ─filter (pushed to the scan)→ exchange(cust, order) → count equal lines
        ├─ customer totals: partial agg → exchange(cust)
        ├─ credits: explode → dedupe + per-order sums in place → partial agg → exchange(cust, value)
        └─ baseline: per-slot partial counts → tiny exchange → scalar total
    pairs ⋈ totals on cust → gate window over pairs → ⋈ baseline → scores

Each branch joins showings (broadcast if small). The first exchange is the only
one with line-level data and is the same in all branches and dimensions, so Spark
runs it once. It is keyed by order, so a customer holding a large share of all
lines is spread over many tasks; everything after it works on aggregates.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.dates import DateLike, iso_monday
from airtime.operators.affinity import score_against_baseline
from airtime.operators.baseline import attribute_baseline, host_baseline
from airtime.operators.credits import HOST_SLOTS, attribute_credit
from airtime.operators.eligibility import counted_sales
from airtime.operators.fold import fold_affinity, unique_column_names
from airtime.operators.shares import history_gate, value_shares
from airtime.operators.weighting import customer_totals
from airtime.sources.writers import publish_scores

ATTRIBUTE_DIMENSIONS = ("show_brand", "brand", "department")
DIMENSIONS = ("show_brand", "brand", "department", "host")


def scoring_lines(
    order_lines: DataFrame,
    showings: DataFrame,
    as_of: DateLike,
    company: str = "MAIN",
    weeks: int = 52,
) -> DataFrame:
    """Eligible lines, equal ones counted: the input of every scorer."""
    return counted_sales(order_lines, showings, as_of, company, weeks)


def host_shares(lines: DataFrame) -> DataFrame:
    """Per customer and title-cased presenter: orders, spend, share."""
    credits = attribute_credit(lines, "host", HOST_SLOTS)
    return value_shares(credits, customer_totals(lines), "host")


def established_customers(lines: DataFrame, min_orders: int = 10) -> DataFrame:
    return history_gate(host_shares(lines), min_orders)


def host_affinity(lines: DataFrame, min_orders: int = 10, baseline: DataFrame | None = None) -> DataFrame:
    """Long host scores of customers with enough presenter-credited history.

    The customer side is title-cased; the baseline keeps raw spellings, so a
    presenter is scored only where a raw spelling equals its title case. A
    ``baseline`` computed before can be given.
    """
    gated = established_customers(lines, min_orders)
    baseline = host_baseline(lines) if baseline is None else baseline
    return score_against_baseline(gated, baseline, "host", "host_affinity_score", "host")


def attribute_affinity(lines: DataFrame, dim: str, min_orders: int = 10) -> DataFrame:
    """Long scores for ``show_brand``, ``brand`` or ``department``.

    The presenter formula with one slot; both the customer side and the
    baseline use the dimension's normal form.
    """
    if dim not in ATTRIBUTE_DIMENSIONS:
        raise ValueError(f"attribute dimension must be one of {ATTRIBUTE_DIMENSIONS}, not {dim!r}")
    credits = attribute_credit(lines, dim, (dim,))
    shares = value_shares(credits, customer_totals(lines), dim)
    gated = history_gate(shares, min_orders)
    return score_against_baseline(
        gated, attribute_baseline(lines, dim), dim, f"{dim}_affinity_score", "value"
    )


def affinity(lines: DataFrame, dim: str, min_orders: int = 10) -> DataFrame:
    if dim == "host":
        return host_affinity(lines, min_orders)
    return attribute_affinity(lines, dim, min_orders)


def score_table(scores: DataFrame, dim: str) -> DataFrame:
    """The stored layout of a score table: ``cust_id, <dim>, <dim>_affinity_score``."""
    return scores.select("cust_id", dim, f"{dim}_affinity_score")


def publish_host_scores(lines: DataFrame, location: str, min_orders: int = 10) -> DataFrame:
    """Replace the stored host score table and read it back."""
    return publish_scores(score_table(host_affinity(lines, min_orders), "host"), location, cluster_by="host")


def publish_attribute_scores(
    lines: DataFrame,
    locations: dict[str, str],
    min_orders: int | dict[str, int] = 10,
) -> DataFrame:
    """Compute and replace all four score tables from one pass over the lines.

    The eligible lines are persisted once and every dimension reads them
    from there; if an executor is lost its blocks are recomputed from
    the source. The four tables are written by concurrent jobs, so the
    small stages of one dimension overlap the others instead of leaving
    executors idle between them. Returns the four stored tables read back as one long table
    ``(dimension, cust_id, value, score)``.
    """
    gates = min_orders if isinstance(min_orders, dict) else {d: min_orders for d in DIMENSIONS}
    cached = lines.persist(StorageLevel.MEMORY_AND_DISK)

    def publish(dim: str) -> DataFrame:
        return publish_scores(score_table(affinity(cached, dim, gates[dim]), dim), locations[dim], cluster_by=dim)

    try:
        with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
            stored = dict(zip(DIMENSIONS, pool.map(publish, DIMENSIONS)))
    finally:
        cached.unpersist()
    parts = [
        df.select(
            F.lit(dim).alias("dimension"),
            "cust_id",
            F.col(dim).alias("value"),
            F.col(f"{dim}_affinity_score").alias("score"),
        )
        for dim, df in stored.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def folded_host_affinity(lines: DataFrame, min_orders: int = 10, hosts: list[str] | None = None) -> DataFrame:
    """One row per established customer, one column per presenter.

    A missing score is filled with the negated population share of that
    presenter, the score of a customer who never bought from them. Without
    ``hosts`` the columns are every presenter spelling that can be scored
    (its raw form equals its title case), largest share first. The baseline,
    one row per spelling, is computed once and collected, to name the columns
    and their fills.
    """
    from airtime.functions.text import title_case

    base = host_baseline(lines)
    rows = (
        base.select("host", "baseline", (title_case(F.col("host")) == F.col("host")).alias("scorable"))
        .orderBy(F.desc("baseline"), "host")
        .collect()
    )
    if hosts is None:
        hosts = [r["host"] for r in rows if r["scorable"]]
    defaults = {r["host"]: -r["baseline"] for r in rows if r["host"] in set(hosts)}
    columns = unique_column_names(hosts)
    known = lines.sparkSession.createDataFrame([(r["host"], r["baseline"]) for r in rows], "host string, baseline double")
    return fold_affinity(host_affinity(lines, min_orders, known), columns, defaults)


def mondays(first: DateLike, last: DateLike) -> list:
    """Every Monday ``M`` with ``first <= M <= last``."""
    import datetime as dt

    from airtime.functions.dates import as_date

    start, end = as_date(first), as_date(last)
    monday = iso_monday(start)
    if monday < start:
        monday += dt.timedelta(days=7)
    out = []
    while monday <= end:
        out.append(monday)
        monday += dt.timedelta(days=7)
    return out


HISTORY = "cust_id long, host string, host_affinity_score double, week_of date"
HISTORY_COLUMNS = ("week_of", "cust_id", "host", "host_affinity_score")


def host_affinity_history(
    order_lines: DataFrame,
    showings: DataFrame,
    first: DateLike,
    last: DateLike,
    location: str,
    company: str = "MAIN",
    min_orders: int = 10,
) -> DataFrame:
    """Backfill weekly host scores for every Monday in ``[first, last]``.

    Each week is scored as the weekly job would have scored it (lines count
    by order time, whatever their arrival) and written as its own
    ``week_of`` partition; a rerun for a subrange replaces only those weeks.
    One job per week keeps every job's shuffle to one window of lines and
    lets a stopped backfill resume at the next week.
    """
    weeks = mondays(first, last)
    for monday in weeks:
        lines = scoring_lines(order_lines, showings, monday, company)
        scores = score_table(host_affinity(lines, min_orders), "host").withColumn(
            "week_of", F.lit(monday.isoformat()).cast("date")
        )
        # Written also when nobody is scored, which clears what the week held before.
        scores.drop("week_of").write.mode("overwrite").parquet(f"{location}/week_of={monday.isoformat()}")
    if not weeks:
        return order_lines.sparkSession.createDataFrame([], HISTORY).select(*HISTORY_COLUMNS)
    stored = order_lines.sparkSession.read.schema(HISTORY).parquet(location)
    return stored.where(F.col("week_of").isin(weeks)).select(*HISTORY_COLUMNS)


def host_affinity_drift(
    order_lines: DataFrame,
    showings: DataFrame,
    as_of: DateLike,
    company: str = "MAIN",
    min_orders: int = 10,
) -> DataFrame:
    """Per presenter: how this week's scores moved against last week's.

    Scores the week of ``as_of`` and the week before, full-outer-joins them
    on ``(cust_id, host)`` and reports per presenter the customers scored in
    both weeks, only now and only before, the mean score of each week and the
    mean absolute change of customers scored in both. A sudden drop in
    customers or a jump in scores points at the feed, not at the audience.
    """
    import datetime as dt

    from airtime.functions.dates import as_date

    now_week = iso_monday(as_date(as_of))
    before_week = now_week - dt.timedelta(days=7)

    def scored(week):
        lines = scoring_lines(order_lines, showings, week, company)
        return host_affinity(lines, min_orders).select("cust_id", "host", "host_affinity_score")

    now = scored(now_week).withColumnRenamed("host_affinity_score", "score_now")
    before = scored(before_week).withColumnRenamed("host_affinity_score", "score_before")
    marked = now.withColumn("_now", F.lit(True)).join(
        before.withColumn("_before", F.lit(True)), ["cust_id", "host"], "full_outer"
    )
    is_now = F.coalesce("_now", F.lit(False))
    is_before = F.coalesce("_before", F.lit(False))
    return marked.groupBy("host").agg(
        F.count(F.when(is_now & is_before, 1)).alias("customers_both"),
        F.count(F.when(is_now & ~is_before, 1)).alias("customers_new"),
        F.count(F.when(~is_now & is_before, 1)).alias("customers_gone"),
        F.avg("score_now").alias("mean_score_now"),
        F.avg("score_before").alias("mean_score_before"),
        F.avg(F.when(is_now & is_before, F.abs(F.col("score_now") - F.col("score_before")))).alias(
            "mean_abs_change"
        ),
    ).withColumn("week_of", F.lit(now_week.isoformat()).cast("date"))
