"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the tables it needs with their declared schemas and returns
a DataFrame; jobs that store results write under the session's shared
workspace (``spark.checkpoint.dir``) unless a ``workspace`` is given.

``as_of`` defaults to the latest lifetime-value snapshot week, so scores,
tiers and snapshots of one run describe the same week. Request values of the
audience jobs default to an example campaign; pass your own.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.dates import DateLike, iso_monday
from airtime.functions.text import normalise_request_py
from airtime.operators import approx, eligibility, households, ranking, reports, tiers
from airtime.operators.baseline import attribute_baseline as _attribute_baseline
from airtime.operators.baseline import host_baseline as _host_baseline
from airtime.operators.credits import host_credits as _host_credits
from airtime.operators.shares import ranked_by_share
from airtime.operators.weighting import customer_totals, weighted_lines
from airtime.operators.weighting import inverse_score_weights as _weights
from airtime.plans import audience as _audience
from airtime.plans import campaigns as _campaigns
from airtime.plans import backtest, mailing, presenter_effect, recommendations, scoring, segments
from airtime.plans import purchase_forecast as _forecast
from airtime.sources.readers import Tables, load_source
from airtime.sources.workspace import Workspace
from airtime.sources.writers import publish_scores, store_partitioned

logger = logging.getLogger(__name__)

COMPANY = "MAIN"
MIN_ORDERS = 10
SEED = 42


def latest_snapshot_week(tables: Tables) -> dt.date:
    """Monday of the newest lifetime-value snapshot (one tiny aggregate)."""
    latest = tables.lifetime_values().agg(F.max("week_of")).first()[0]
    if latest is None:
        raise ValueError("lifetime_values holds no snapshot")
    return latest


def _as_of(tables: Tables, as_of: DateLike | None) -> DateLike:
    return latest_snapshot_week(tables) if as_of is None else as_of


def _workspace(spark: SparkSession, workspace: str | None) -> Workspace:
    return Workspace(workspace) if workspace else Workspace.from_session(spark)


def _lines(tables: Tables, as_of, company) -> DataFrame:
    """Every eligible line, for listings."""
    return eligibility.eligible_sales(tables.order_lines(), tables.showings(), _as_of(tables, as_of), company)


def _counted(tables: Tables, as_of, company) -> DataFrame:
    """Eligible lines, equal ones counted, for scores."""
    return scoring.scoring_lines(tables.order_lines(), tables.showings(), _as_of(tables, as_of), company)


# --- loading -------------------------------------------------------------

def load_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw order lines under their declared schema, every row kept and every file checked."""
    tables = Tables(spark, base)
    return load_source(spark, "order_lines", tables.path("order_lines"), tables.format)


def load_campaign_requests(spark: SparkSession, base: str) -> DataFrame:
    """Campaign requests with their lead attribute and run status."""
    return reports.load_campaign_requests(Tables(spark, base).campaign_requests())


def store_clv_snapshots(spark: SparkSession, base: str, workspace: str | None = None) -> DataFrame:
    """Lifetime-value snapshots stored partitioned by week and read back."""
    t = Tables(spark, base)
    location = _workspace(spark, workspace).table("lifetime_values")
    stored = store_partitioned(t.lifetime_values(), location, "week_of")
    written = F.broadcast(t.lifetime_values().select("week_of").distinct())
    stored = stored.join(written, "week_of", "left_semi")
    return stored.select("customer_id", "week_of", "exp_trans_5yr_ltv", "computed_at")


# --- feed checks -----------------------------------------------------------

def eligibility_report(spark: SparkSession, base: str, as_of: DateLike | None = None, company: str = COMPANY) -> DataFrame:
    t = Tables(spark, base)
    return eligibility.eligibility_report(t.order_lines(), t.showings(), _as_of(t, as_of), company)


def unmatched_showing_lines(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return eligibility.unmatched_showing_lines(t.order_lines(), t.showings())


def repeated_line_report(spark: SparkSession, base: str) -> DataFrame:
    return eligibility.repeated_line_report(Tables(spark, base).order_lines())


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.late_arrival_report(Tables(spark, base).order_lines())


def host_spelling_report(spark: SparkSession, base: str, as_of: DateLike | None = None, company: str = COMPANY) -> DataFrame:
    return reports.host_spelling_report(_lines(Tables(spark, base), as_of, company))


def attribute_spelling_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.attribute_spelling_report(Tables(spark, base).showings())


def score_table_quality(spark: SparkSession, base: str) -> DataFrame:
    return reports.score_table_quality(Tables(spark, base).score_tables())


def customers_without_contact(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    sources = {"order_lines": t.order_lines(), "lifetime_values": t.lifetime_values()}
    for dim, df in t.score_tables().items():
        sources[f"{dim}_affinity_score"] = df
    return reports.customers_without_contact(sources, t.contacts())


def clv_snapshot_coverage(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.clv_snapshot_coverage(t.lifetime_values(), t.contacts())


# --- scoring ---------------------------------------------------------------

def eligible_sales(spark: SparkSession, base: str, as_of: DateLike | None = None, company: str = COMPANY) -> DataFrame:
    return _lines(Tables(spark, base), as_of, company)


def inverse_score_weights(spark: SparkSession, base: str, as_of: DateLike | None = None, company: str = COMPANY) -> DataFrame:
    return _weights(_lines(Tables(spark, base), as_of, company))


def customer_eligible_totals(spark: SparkSession, base: str, as_of: DateLike | None = None, company: str = COMPANY) -> DataFrame:
    totals = customer_totals(_lines(Tables(spark, base), as_of, company))
    return totals.select("cust_id", "total_orders", "lines", "total_spend", "total_sps")


def host_credits(spark: SparkSession, base: str, as_of: DateLike | None = None, company: str = COMPANY) -> DataFrame:
    return _host_credits(weighted_lines(_lines(Tables(spark, base), as_of, company)))


def customer_host_shares(spark: SparkSession, base: str, as_of: DateLike | None = None, company: str = COMPANY) -> DataFrame:
    return scoring.host_shares(_counted(Tables(spark, base), as_of, company))


def customer_host_ranking(spark: SparkSession, base: str, as_of: DateLike | None = None, company: str = COMPANY) -> DataFrame:
    shares = scoring.host_shares(_counted(Tables(spark, base), as_of, company))
    return ranked_by_share(shares, "host").withColumn("rank", F.col("rank").cast("int"))


def customer_top_hosts(
    spark: SparkSession,
    base: str,
    as_of: DateLike | None = None,
    company: str = COMPANY,
    min_orders: int = MIN_ORDERS,
    k: int = 3,
) -> DataFrame:
    """Each established customer's ``k`` presenters with the highest
    affinity score, for naming presenters in personalised campaign copy.

    Ties in score go to the presenter name that sorts first.
    """
    scores = scoring.host_affinity(_counted(Tables(spark, base), as_of, company), min_orders)
    top = ranking.top_values_per_customer(scores, "host", "host_affinity_score", k)
    return top.select(
        "cust_id", "host", "host_affinity_score", "orders", "spend", F.col("rank").cast("int").alias("rank")
    )


def host_baseline(spark: SparkSession, base: str, as_of: DateLike | None = None, company: str = COMPANY) -> DataFrame:
    return _host_baseline(_lines(Tables(spark, base), as_of, company))


def attribute_baseline(
    spark: SparkSession, base: str, dimension: str = "show_brand", as_of: DateLike | None = None, company: str = COMPANY
) -> DataFrame:
    return _attribute_baseline(_lines(Tables(spark, base), as_of, company), dimension)


def established_customers(
    spark: SparkSession, base: str, as_of: DateLike | None = None, company: str = COMPANY, min_orders: int = MIN_ORDERS
) -> DataFrame:
    return scoring.established_customers(_counted(Tables(spark, base), as_of, company), min_orders)


def host_affinity(
    spark: SparkSession, base: str, as_of: DateLike | None = None, company: str = COMPANY, min_orders: int = MIN_ORDERS
) -> DataFrame:
    return scoring.host_affinity(_counted(Tables(spark, base), as_of, company), min_orders)


def show_brand_affinity(
    spark: SparkSession, base: str, as_of: DateLike | None = None, company: str = COMPANY, min_orders: int = MIN_ORDERS
) -> DataFrame:
    return scoring.attribute_affinity(_counted(Tables(spark, base), as_of, company), "show_brand", min_orders)


def brand_affinity(
    spark: SparkSession, base: str, as_of: DateLike | None = None, company: str = COMPANY, min_orders: int = MIN_ORDERS
) -> DataFrame:
    return scoring.attribute_affinity(_counted(Tables(spark, base), as_of, company), "brand", min_orders)


def department_affinity(
    spark: SparkSession, base: str, as_of: DateLike | None = None, company: str = COMPANY, min_orders: int = MIN_ORDERS
) -> DataFrame:
    return scoring.attribute_affinity(_counted(Tables(spark, base), as_of, company), "department", min_orders)


def folded_host_affinity(
    spark: SparkSession, base: str, as_of: DateLike | None = None, company: str = COMPANY, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """One row per established customer, one column per scorable presenter."""
    return scoring.folded_host_affinity(_counted(Tables(spark, base), as_of, company), min_orders)


def publish_folded_affinity(
    spark: SparkSession,
    base: str,
    as_of: DateLike | None = None,
    company: str = COMPANY,
    min_orders: int = MIN_ORDERS,
    workspace: str | None = None,
) -> DataFrame:
    """Replace the stored table with one row per established customer, and read it back."""
    location = _workspace(spark, workspace).table("folded_host_affinity")
    return publish_scores(folded_host_affinity(spark, base, as_of, company, min_orders), location)


def publish_host_scores(
    spark: SparkSession,
    base: str,
    as_of: DateLike | None = None,
    company: str = COMPANY,
    min_orders: int = MIN_ORDERS,
    workspace: str | None = None,
) -> DataFrame:
    location = _workspace(spark, workspace).table("host_affinity_score")
    return scoring.publish_host_scores(_counted(Tables(spark, base), as_of, company), location, min_orders)


def publish_attribute_scores(
    spark: SparkSession,
    base: str,
    as_of: DateLike | None = None,
    company: str = COMPANY,
    min_orders: int = MIN_ORDERS,
    workspace: str | None = None,
) -> DataFrame:
    ws = _workspace(spark, workspace)
    locations = {d: ws.table(f"{d}_affinity_score") for d in scoring.DIMENSIONS}
    return scoring.publish_attribute_scores(_counted(Tables(spark, base), as_of, company), locations, min_orders)


def host_affinity_history(
    spark: SparkSession,
    base: str,
    first: DateLike | None = None,
    last: DateLike | None = None,
    company: str = COMPANY,
    min_orders: int = MIN_ORDERS,
    workspace: str | None = None,
) -> DataFrame:
    """Weekly host scores backfilled; by default the four Mondays up to the
    latest snapshot week."""
    t = Tables(spark, base)
    last = iso_monday(last) if last is not None else latest_snapshot_week(t)
    first = first if first is not None else last - dt.timedelta(days=21)
    location = _workspace(spark, workspace).table("host_affinity_history")
    return scoring.host_affinity_history(t.order_lines(), t.showings(), first, last, location, company, min_orders)


def host_affinity_drift(
    spark: SparkSession,
    base: str,
    as_of: DateLike | None = None,
    company: str = COMPANY,
    min_orders: int = MIN_ORDERS,
) -> DataFrame:
    """Per presenter, this week's scores against last week's."""
    t = Tables(spark, base)
    return scoring.host_affinity_drift(t.order_lines(), t.showings(), _as_of(t, as_of), company, min_orders)


def affinity_backtest(
    spark: SparkSession,
    base: str,
    as_of: DateLike = "2024-06-03",
    company: str = COMPANY,
    min_orders: int = MIN_ORDERS,
    days: int = 28,
) -> DataFrame:
    """Scores of a past week against the purchases of the weeks after it."""
    t = Tables(spark, base)
    lines = _counted(t, as_of, company)
    scores = {d: scoring.score_table(scoring.affinity(lines, d, min_orders), d) for d in scoring.DIMENSIONS}
    return backtest.affinity_backtest(scores, t.order_lines(), t.showings(), as_of, company, days)


def brand_recommendations(
    spark: SparkSession,
    base: str,
    as_of: DateLike | None = None,
    company: str = COMPANY,
    min_orders: int = MIN_ORDERS,
    k: int = 5,
    workspace: str | None = None,
) -> DataFrame:
    """Each established customer's ``k`` most promising brands that they never bought.

    The error on scores held out of training, beside that of each brand's mean,
    is stored as table ``brand_recommendation_error`` and logged.
    """
    known = recommendations.numbered_scores(brand_affinity(spark, base, as_of, company, min_orders))
    report = publish_scores(recommendations.held_out_error(known), _workspace(spark, workspace).table("brand_recommendation_error"))
    logger.info("brand recommendations: %s", report.first())
    return recommendations.brand_recommendations(known, k)


def purchase_forecast(
    spark: SparkSession,
    base: str,
    as_of: DateLike = "2024-06-03",
    company: str = COMPANY,
    days: int = 28,
    workspace: str | None = None,
) -> DataFrame:
    """Each contactable customer's chance of ordering in the ``days`` from the Monday of ``as_of``.

    The error on the period before, held out of training, is stored beside that
    of one chance for everyone as table ``purchase_forecast_error`` and logged.
    """
    tables, start = Tables(spark, base), dt.datetime.combine(iso_monday(as_of), dt.time())
    chances, error = _forecast.purchase_forecast(tables.order_lines(), tables.contacts(), start, company, days)
    report = publish_scores(error, _workspace(spark, workspace).table("purchase_forecast_error"))
    logger.info("purchase forecast: %s", report.first())
    return chances


def presenter_sales_effect(
    spark: SparkSession, base: str, as_of: DateLike | None = None, company: str = COMPANY
) -> DataFrame:
    """What each presenter adds to a showing's orders beyond its products and hour."""
    tables = Tables(spark, base)
    return presenter_effect.presenter_effects(tables.order_lines(), tables.showings(), _as_of(tables, as_of), company)


def customer_segments(
    spark: SparkSession,
    base: str,
    as_of: DateLike | None = None,
    company: str = COMPANY,
    min_orders: int = MIN_ORDERS,
    k: int = 8,
) -> DataFrame:
    """Established customers in ``k`` groups of similar presenter taste."""
    return segments.customer_segments(folded_host_affinity(spark, base, as_of, company, min_orders), k)


# --- approximate statistics -----------------------------------------------

def approx_host_reach(spark: SparkSession, base: str, as_of: DateLike | None = None, company: str = COMPANY) -> DataFrame:
    from airtime.operators.credits import HOST_SLOTS, attribute_credit

    lines = _lines(Tables(spark, base), as_of, company)
    return approx.approx_host_reach(attribute_credit(lines, "host", HOST_SLOTS))


def approx_affinity_quantiles(
    spark: SparkSession, base: str, as_of: DateLike | None = None, company: str = COMPANY, min_orders: int = MIN_ORDERS
) -> DataFrame:
    scores = scoring.host_affinity(_counted(Tables(spark, base), as_of, company), min_orders)
    return approx.approx_affinity_quantiles(scores)


def approx_clv_quantiles(spark: SparkSession, base: str, as_of: DateLike | None = None) -> DataFrame:
    t = Tables(spark, base)
    return approx.approx_clv_quantiles(t.lifetime_values(), _as_of(t, as_of))


def clv_bernoulli_sample(spark: SparkSession, base: str, as_of: DateLike | None = None, percent: float = 1.0) -> DataFrame:
    t = Tables(spark, base)
    return approx.clv_bernoulli_sample(t.lifetime_values(), _as_of(t, as_of), percent)


# --- audience tiers ----------------------------------------------------------

TIER_LIST_SIZE = 10_000


def show_brand_tier(
    spark: SparkSession, base: str, value: str = "starfall collection", as_of: DateLike | None = None, num_total: int = TIER_LIST_SIZE
) -> DataFrame:
    t = Tables(spark, base)
    pool, k = _audience.quota(num_total, _audience.LEAD_POOL_PCT), _audience.quota(num_total, _audience.LEAD_PCT)
    request = normalise_request_py("show_brand", value)
    return tiers.shortlist_tier(t.scores("show_brand"), "show_brand", request, t.lifetime_values(), t.contacts(), _as_of(t, as_of), pool, k)


def brand_tier(
    spark: SparkSession, base: str, value: str = "kestrel fine", as_of: DateLike | None = None, num_total: int = TIER_LIST_SIZE
) -> DataFrame:
    t = Tables(spark, base)
    pool, k = _audience.quota(num_total, _audience.LEAD_POOL_PCT), _audience.quota(num_total, _audience.LEAD_PCT)
    request = normalise_request_py("brand", value)
    return tiers.shortlist_tier(t.scores("brand"), "brand", request, t.lifetime_values(), t.contacts(), _as_of(t, as_of), pool, k)


def department_tier(
    spark: SparkSession, base: str, department: str = "silver", as_of: DateLike | None = None, num_total: int = TIER_LIST_SIZE
) -> DataFrame:
    t = Tables(spark, base)
    k = _audience.quota(num_total, _audience.DEPARTMENT_PCT)
    request = normalise_request_py("department", department)
    return tiers.department_tier(t.scores("department"), request, t.lifetime_values(), t.contacts(), _as_of(t, as_of), k)


def lifetime_value_tier(spark: SparkSession, base: str, as_of: DateLike | None = None, num_total: int = TIER_LIST_SIZE) -> DataFrame:
    t = Tables(spark, base)
    k = _audience.quota(num_total, _audience.LIFETIME_VALUE_PCT)
    return tiers.lifetime_value_tier(t.lifetime_values(), t.contacts(), _as_of(t, as_of), k)


def host_tier(spark: SparkSession, base: str, host: str = "marla quint", num_total: int = TIER_LIST_SIZE) -> DataFrame:
    t = Tables(spark, base)
    k = _audience.quota(num_total, _audience.HOST_PCT)
    return tiers.host_tier(t.scores("host"), normalise_request_py("host", host), t.contacts(), k)


def value_band_sample(
    spark: SparkSession, base: str, as_of: DateLike | None = None, seed: int = SEED, fraction: float = 0.01
) -> DataFrame:
    t = Tables(spark, base)
    return tiers.value_band_sample(t.lifetime_values(), t.contacts(), _as_of(t, as_of), seed, fraction=fraction)


# --- audiences -----------------------------------------------------------------

AUDIENCE_SIZE = 10_000


def _build(spark: SparkSession, base: str, request: _audience.AudienceRequest) -> DataFrame:
    t = Tables(spark, base)
    request = _with_as_of(t, request)
    return _audience.build_audience(t.score_tables(), t.lifetime_values(), t.contacts(), request)


def _with_as_of(t: Tables, request: _audience.AudienceRequest) -> _audience.AudienceRequest:
    from dataclasses import replace

    return request if request.as_of is not None else replace(request, as_of=latest_snapshot_week(t))


def audience_show_brand_mode(
    spark: SparkSession,
    base: str,
    show_brand: str = "starfall collection",
    department: str | None = "silver",
    host: str | None = "marla quint",
    num_total: int = AUDIENCE_SIZE,
    as_of: DateLike | None = None,
    seed: int = SEED,
    fraction: float = 0.01,
) -> DataFrame:
    return _build(spark, base, _audience.AudienceRequest(as_of, seed, num_total, show_brand=show_brand, department=department, host=host, fraction=fraction))


def audience_brand_mode(
    spark: SparkSession,
    base: str,
    brand: str = "kestrel fine",
    department: str | None = "gold",
    host: str | None = "dev okafor-lind",
    num_total: int = AUDIENCE_SIZE,
    as_of: DateLike | None = None,
    seed: int = SEED,
    fraction: float = 0.01,
) -> DataFrame:
    return _build(spark, base, _audience.AudienceRequest(as_of, seed, num_total, brand=brand, department=department, host=host, fraction=fraction))


def audience_department_mode(
    spark: SparkSession,
    base: str,
    department: str = "silver",
    host: str | None = "tess varga",
    num_total: int = AUDIENCE_SIZE,
    as_of: DateLike | None = None,
    seed: int = SEED,
    fraction: float = 0.01,
) -> DataFrame:
    return _build(spark, base, _audience.AudienceRequest(as_of, seed, num_total, department=department, host=host, fraction=fraction))


def target_customer_list(
    spark: SparkSession,
    base: str,
    show_brand: str | None = " opal  harbor ",
    brand: str | None = None,
    department: str | None = "gold",
    host: str | None = " ruth delacroix-ames",
    num_total: int = AUDIENCE_SIZE,
    lifecycle_category: str | None = None,
    as_of: DateLike | None = None,
    seed: int = SEED,
    workspace: str | None = None,
) -> DataFrame:
    """Whole audience job for one request, exported as a named contact file."""
    request = _audience.AudienceRequest(
        as_of, seed, num_total, show_brand, brand, department, host, lifecycle_category
    )
    request.lead()  # fail before reading any data when there is no lead attribute
    t = Tables(spark, base)
    request = _with_as_of(t, request)
    export_dir = _workspace(spark, workspace).export("audiences")
    return _audience.target_customer_list(t.score_tables(), t.lifetime_values(), t.contacts(), request, export_dir)


def audience_from_name(
    spark: SparkSession,
    base: str,
    name: str = "nova craft",
    host: str | None = None,
    num_total: int = AUDIENCE_SIZE,
    as_of: DateLike | None = None,
    seed: int = SEED,
    workspace: str | None = None,
) -> DataFrame:
    """The list and export of ``target_customer_list`` for a bare name.

    Whether it is a show brand or a brand, and the department to search, come
    from the showings; an unknown name fails before anything is built.
    """
    lead, department = _audience.resolve_name(Tables(spark, base).showings(), name)
    values = {"show_brand": None, "brand": None, lead: name}
    listed = target_customer_list(
        spark, base, **values, department=department, host=host, num_total=num_total, as_of=as_of, seed=seed, workspace=workspace
    )
    return listed.withColumns({"lead": F.lit(lead), "department": F.lit(department).cast("string")})


def audience_tier_counts(
    spark: SparkSession,
    base: str,
    show_brand: str | None = "starfall collection",
    brand: str | None = None,
    department: str | None = "silver",
    host: str | None = "marla quint",
    num_total: int = AUDIENCE_SIZE,
    as_of: DateLike | None = None,
    seed: int = SEED,
) -> DataFrame:
    t = Tables(spark, base)
    request = _with_as_of(t, _audience.AudienceRequest(as_of, seed, num_total, show_brand, brand, department, host))
    return _audience.audience_tier_counts(t.score_tables(), t.lifetime_values(), t.contacts(), request)


def campaign_audience_batch(spark: SparkSession, base: str, workspace: str | None = None) -> DataFrame:
    """Every stored campaign request, built, exported and resumable."""
    t = Tables(spark, base)
    root = _workspace(spark, workspace).child("campaigns").root
    return _campaigns.campaign_audience_batch(t.campaign_requests(), t.score_tables(), t.lifetime_values(), t.contacts(), root)


def campaign_overlap_report(spark: SparkSession, base: str, workspace: str | None = None) -> DataFrame:
    """Overlap of the stored campaign lists (built first where missing)."""
    return _campaigns.campaign_overlap_report(campaign_audience_batch(spark, base, workspace))


def contact_households(spark: SparkSession, base: str) -> DataFrame:
    """Customers grouped by shared e-mail or postal address."""
    return households.contact_households(Tables(spark, base).contacts())


def campaign_mailing_plan(spark: SparkSession, base: str, gap_days: int = 14, workspace: str | None = None) -> DataFrame:
    """Which rows of the stored campaign lists are mailed: one per household, with a pause between campaigns."""
    t = Tables(spark, base)
    lists = campaign_audience_batch(spark, base, workspace)
    return mailing.mailing_plan(lists, t.campaign_requests(), households.contact_households(t.contacts()), gap_days)


def campaign_response(
    spark: SparkSession, base: str, company: str = COMPANY, days: int = 28, workspace: str | None = None
) -> DataFrame:
    """What listed and unlisted customers bought after each stored campaign request."""
    t = Tables(spark, base)
    lists = campaign_audience_batch(spark, base, workspace)
    return mailing.campaign_response(lists, t.campaign_requests(), t.order_lines(), t.showings(), t.contacts(), company, days)


def audience_from_fresh_scores(
    spark: SparkSession,
    base: str,
    show_brand: str | None = "starfall collection",
    brand: str | None = None,
    department: str | None = "silver",
    host: str | None = "marla quint",
    num_total: int = AUDIENCE_SIZE,
    as_of: DateLike | None = None,
    seed: int = SEED,
    company: str = COMPANY,
    min_orders: int = MIN_ORDERS,
) -> DataFrame:
    """Score this week's sales, then select the audience from those scores."""
    t = Tables(spark, base)
    request = _with_as_of(t, _audience.AudienceRequest(as_of, seed, num_total, show_brand, brand, department, host))
    lines = scoring.scoring_lines(t.order_lines(), t.showings(), request.as_of, company)
    fresh = {d: scoring.score_table(scoring.affinity(lines, d, min_orders), d) for d in scoring.DIMENSIONS}
    return _audience.build_audience(fresh, t.lifetime_values(), t.contacts(), request)


def top_customers_per_value(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    return ranking.top_customers_per_value(Tables(spark, base).score_tables(), k)


# --- lifetime value ----------------------------------------------------------

def lifetime_value_model(spark: SparkSession, base: str) -> DataFrame:
    """Train the lifetime-value model on all snapshots, score the latest."""
    from airtime.plans.lifetime_value import lifetime_value_model as _model

    t = Tables(spark, base)
    return _model(t.order_lines(), t.lifetime_values())
