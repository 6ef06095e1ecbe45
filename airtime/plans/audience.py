"""Audience selection: one prioritised, de-duplicated contact list per request.

The lead attribute is the first given of show brand, brand and department.
Tiers, with quotas ``floor(n * pct / 100)``:

====  ======================  ==========================  ==================
tier  show-brand / brand mode  department mode             order in the tier
====  ======================  ==========================  ==================
1     lead: pool 90%, k 45%   department: pool 160%, 80%  value, nulls first
2     department: 35%         (none)                      affinity
3     lifetime value: 40%     lifetime value: 40%         value
4     host: 30%               host: 30%                   affinity
5     value-band sample       value-band sample           bucket
====  ======================  ==========================  ==================

Quotas total 1.5 n, the cut is by position and the list is never refilled:
with little overlap the first tiers fill it, with much overlap it is short.
All tiers are one lazy plan; only the final list of at most ``n`` rows is
ever materialised.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.dates import DateLike
from airtime.functions.text import normalise_attribute, normalise_attribute_py, normalise_request_py
from airtime.operators.merge import merge_tiers
from airtime.operators.tiers import (
    band_candidates,
    department_tier,
    host_tier,
    lifetime_value_tier,
    shortlist_tier,
    value_band_sample,
)
from airtime.sources.writers import export_audience

LEAD_ORDER = ("show_brand", "brand", "department")

# Quota percentages of the list size, by tier.
LEAD_POOL_PCT = 90
LEAD_PCT = 45
DEPARTMENT_LEAD_POOL_PCT = 160
DEPARTMENT_LEAD_PCT = 80
DEPARTMENT_PCT = 35
LIFETIME_VALUE_PCT = 40
HOST_PCT = 30


def quota(n: int, pct: int) -> int:
    """``floor(n * pct / 100)`` in integer arithmetic."""
    return n * pct // 100


def _given(value: str | None) -> bool:
    return value is not None and value.strip() != ""


@dataclass(frozen=True)
class AudienceRequest:
    """One campaign request. Values may be in any case or spacing."""

    as_of: DateLike
    seed: int
    num_total: int = 10000
    show_brand: str | None = None
    brand: str | None = None
    department: str | None = None
    host: str | None = None
    lifecycle_category: str | None = None  # accepted, not used by selection
    fraction: float = 0.01
    low: float = 800
    high: float = 1200

    def normalised(self) -> "AudienceRequest":
        """Requested values in the normal form of the stored score tables."""
        return replace(
            self,
            **{
                dim: normalise_request_py(dim, getattr(self, dim)) if _given(getattr(self, dim)) else None
                for dim in ("show_brand", "brand", "department", "host")
            },
        )

    def lead(self) -> tuple[str, str]:
        """``(dimension, value)`` of the lead attribute; fails when none is given."""
        for dim in LEAD_ORDER:
            value = getattr(self, dim)
            if _given(value):
                return dim, value
        raise ValueError("a show_brand, brand or department is required to choose the audience mode")

    def export_name(self) -> str:
        """``<LEAD>_CUSTOMER_LIST_<n>``, spaces turned to underscores, upper case."""
        _, value = self.normalised().lead()
        return f"{value.replace(' ', '_')}_CUSTOMER_LIST_{self.num_total}".upper()


@dataclass(frozen=True)
class TierPlan:
    priority: int
    frame: DataFrame
    quota: int | None


def audience_tiers(
    scores: dict[str, DataFrame],
    lifetime_values: DataFrame,
    contacts: DataFrame,
    request: AudienceRequest,
    cut_sample: bool = True,
) -> list[TierPlan]:
    """The five tiers of a request, empty where a parameter is absent.

    ``cut_sample`` cuts the sample tier to ``n`` rows, which cannot change
    the final list; pass ``False`` to see everything it offers.
    """
    req = request.normalised()
    lead_dim, lead_value = req.lead()
    n = req.num_total
    tiers: list[TierPlan] = []
    if lead_dim == "department":
        pool, k = quota(n, DEPARTMENT_LEAD_POOL_PCT), quota(n, DEPARTMENT_LEAD_PCT)
    else:
        pool, k = quota(n, LEAD_POOL_PCT), quota(n, LEAD_PCT)
    tiers.append(
        TierPlan(
            1,
            shortlist_tier(scores[lead_dim], lead_dim, lead_value, lifetime_values, contacts, req.as_of, pool, k),
            k,
        )
    )
    if lead_dim == "department":
        tiers.append(TierPlan(2, department_tier(scores["department"], None, lifetime_values, contacts, req.as_of, 0), None))
    else:
        k2 = quota(n, DEPARTMENT_PCT)
        tiers.append(
            TierPlan(
                2,
                department_tier(scores["department"], req.department, lifetime_values, contacts, req.as_of, k2),
                k2 if req.department is not None else None,
            )
        )
    k3 = quota(n, LIFETIME_VALUE_PCT)
    tiers.append(TierPlan(3, lifetime_value_tier(lifetime_values, contacts, req.as_of, k3), k3))
    k4 = quota(n, HOST_PCT)
    tiers.append(
        TierPlan(4, host_tier(scores["host"], req.host, contacts, k4), k4 if req.host is not None else None)
    )
    sample = value_band_sample(
        lifetime_values,
        contacts,
        req.as_of,
        req.seed,
        req.low,
        req.high,
        req.fraction,
        limit=n if cut_sample else None,
    )
    tiers.append(TierPlan(5, sample, None))
    return tiers


def build_audience(
    scores: dict[str, DataFrame],
    lifetime_values: DataFrame,
    contacts: DataFrame,
    request: AudienceRequest,
) -> DataFrame:
    """The final list: ``cust_id``, nine contact columns, ``tier``, ``position``."""
    tiers = audience_tiers(scores, lifetime_values, contacts, request)
    return merge_tiers([(t.priority, t.frame) for t in tiers], request.num_total)


def target_customer_list(
    scores: dict[str, DataFrame],
    lifetime_values: DataFrame,
    contacts: DataFrame,
    request: AudienceRequest,
    export_dir: str,
) -> DataFrame:
    """Build one audience and export it as ``<export_dir>/<LEAD>_CUSTOMER_LIST_<n>``.

    Fails before reading any data when no lead attribute is given. The
    export replaces an earlier one of the same name. Returns the list read
    back from a stored copy, so the caller sees exactly what was exported.
    """
    name = request.export_name()
    audience = build_audience(scores, lifetime_values, contacts, request)
    stored_at = f"{export_dir.rstrip('/')}/_lists/{name}"
    audience.write.mode("overwrite").parquet(stored_at)
    stored = audience.sparkSession.read.parquet(stored_at)
    export_audience(stored, f"{export_dir.rstrip('/')}/{name}")
    return stored


def resolve_name(showings: DataFrame, name: str) -> tuple[str, str | None]:
    """What a bare name is, ``show_brand`` or ``brand``, and the department that most of its showings have.

    A name that is both counts as a show brand. Of equally frequent departments
    the first by code point is taken. Case does not matter. Fails if no showing
    carries the name.
    """
    departments = normalise_attribute("department", F.col("department"))
    for dim in ("show_brand", "brand"):
        wanted = normalise_attribute_py(dim, name)
        if wanted is None:
            continue
        carrying = showings.where(normalise_attribute(dim, F.col(dim)) == F.lit(wanted))
        counted = carrying.groupBy(departments.alias("department")).agg(F.count("*").alias("n"))
        # Showings without a department come last: they only tell that the name exists.
        best = counted.orderBy(F.col("department").isNull(), F.desc("n"), "department").first()
        if best is not None:
            return dim, best["department"]
    raise ValueError(f"{name!r} is neither a show brand nor a brand of any showing")


def audience_tier_counts(
    scores: dict[str, DataFrame],
    lifetime_values: DataFrame,
    contacts: DataFrame,
    request: AudienceRequest,
) -> DataFrame:
    """Per tier: rows offered, the quota, and rows that reached the list.

    The sample tier is counted uncut. The counts come from one aggregation
    over the stacked tiers and one over the final list, outer-joined on the
    tier, so every tier 1 to 5 has a row.
    """
    tiers = audience_tiers(scores, lifetime_values, contacts, request, cut_sample=False)
    spark = lifetime_values.sparkSession
    quotas = spark.createDataFrame(
        [(t.priority, t.quota) for t in tiers], "tier int, quota bigint"
    )
    offered = None
    for t in tiers:
        part = t.frame.select(F.lit(t.priority).alias("tier"))
        offered = part if offered is None else offered.unionByName(part)
    offered_counts = offered.groupBy("tier").agg(F.count(F.lit(1)).alias("offered"))
    final = build_audience(scores, lifetime_values, contacts, request)
    kept = final.groupBy("tier").agg(F.count(F.lit(1)).alias("kept"))
    return (
        quotas.join(offered_counts, "tier", "left")
        .join(kept, "tier", "left")
        .select(
            F.col("tier").cast("int"),
            F.coalesce("offered", F.lit(0)).cast("long").alias("offered"),
            F.col("quota").cast("long"),
            F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
        )
    )


__all__ = [
    "AudienceRequest",
    "audience_tier_counts",
    "audience_tiers",
    "band_candidates",
    "build_audience",
    "quota",
    "resolve_name",
    "target_customer_list",
]
