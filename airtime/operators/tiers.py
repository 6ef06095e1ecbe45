"""Audience tiers: ranked contact lists drawn by one criterion each.

Every tier returns ``cust_id``, the nine contact columns and ``tier_rank``
(1-based order inside the tier). Ties are broken by ``cust_id`` ascending,
so a tier is fully determined by its inputs.

Two join orders are used on purpose:

* the affinity tiers cut their list *before* looking up contacts, so a
  customer without a contact row wastes a place;
* the lifetime-value, host and sample tiers require a contact row *before*
  the cut, so the next customer moves up. They test it with a semi join on
  the contact ids alone and fetch the contact columns only for the rows that
  survive the cut, so the full contact table is never shuffled with all its
  columns.

Top-k cuts are ``orderBy(...).limit(k)``, which Spark runs as a per-task
top-k followed by a merge of at most ``k`` rows per task; ranks are assigned
afterwards over those at most ``k`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.dates import DateLike, monday_of
from airtime.functions.sampling import BUCKETS, sample_bucket
from airtime.sources.schemas import CONTACT_COLUMNS

TIER_COLUMNS = ("cust_id", *CONTACT_COLUMNS)


def contacts_by_customer(contacts: DataFrame) -> DataFrame:
    return contacts.select(F.col("customer_id").alias("cust_id"), *CONTACT_COLUMNS)


def current_values(lifetime_values: DataFrame, as_of: DateLike) -> DataFrame:
    """This week's lifetime-value snapshot rows: ``cust_id, clv``.

    Only the snapshot of the Monday of ``as_of``'s ISO week counts; there is
    no fallback to an older week. On a table partitioned by ``week_of`` the
    equality prunes every other week at the scan.
    """
    return lifetime_values.where(F.col("week_of") == monday_of(as_of)).select(
        F.col("customer_id").alias("cust_id"), F.col("exp_trans_5yr_ltv").alias("clv")
    )


def _with_contact_row(candidates: DataFrame, contacts: DataFrame) -> DataFrame:
    """Candidates whose customer has a contact row (ids only, no columns)."""
    ids = contacts.select(F.col("customer_id").alias("cust_id"))
    return candidates.join(ids, "cust_id", "left_semi")


def _ranked(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``tier_rank`` over rows already cut to a bounded size."""
    return df.withColumn("tier_rank", F.row_number().over(Window.orderBy(*order))).select(
        *TIER_COLUMNS, "tier_rank"
    )


def _empty_tier(contacts: DataFrame) -> DataFrame:
    return contacts_by_customer(contacts).where(F.lit(False)).withColumn(
        "tier_rank", F.lit(1)
    ).select(*TIER_COLUMNS, "tier_rank")


def shortlist_tier(
    scores: DataFrame,
    dim: str,
    value: str | None,
    lifetime_values: DataFrame,
    contacts: DataFrame,
    as_of: DateLike,
    pool: int,
    k: int,
) -> DataFrame:
    """Shortlist ``pool`` customers by affinity, keep the ``k`` highest by value.

    ``value`` must already be in normal form; stored values are compared as
    stored. A null affinity or a null lifetime value ranks first. Contacts
    are looked up after the cut.
    """
    if value is None or k <= 0:
        return _empty_tier(contacts)
    score = F.col(f"{dim}_affinity_score")
    candidates = (
        scores.where(F.col(dim) == F.lit(value))
        .select("cust_id", score.alias("score"))
        .join(current_values(lifetime_values, as_of), "cust_id")
    )
    shortlist = candidates.orderBy(F.col("score").desc_nulls_first(), "cust_id").limit(pool)
    by_value = shortlist.orderBy(F.col("clv").desc_nulls_first(), "cust_id").limit(k)
    kept = by_value.join(contacts_by_customer(contacts), "cust_id")
    return _ranked(kept, F.col("clv").desc_nulls_first(), F.col("cust_id"))


def department_tier(
    scores: DataFrame,
    department: str | None,
    lifetime_values: DataFrame,
    contacts: DataFrame,
    as_of: DateLike,
    k: int,
) -> DataFrame:
    """Top ``k`` by department affinity among customers with a current value row."""
    if department is None or k <= 0:
        return _empty_tier(contacts)
    candidates = (
        scores.where(F.col("department") == F.lit(department))
        .select("cust_id", F.col("department_affinity_score").alias("score"))
        .join(current_values(lifetime_values, as_of).select("cust_id"), "cust_id", "left_semi")
    )
    top = candidates.orderBy(F.col("score").desc_nulls_first(), "cust_id").limit(k)
    kept = top.join(contacts_by_customer(contacts), "cust_id")
    return _ranked(kept, F.col("score").desc_nulls_first(), F.col("cust_id"))


def lifetime_value_tier(
    lifetime_values: DataFrame, contacts: DataFrame, as_of: DateLike, k: int
) -> DataFrame:
    """Top ``k`` current lifetime values among customers with a contact row."""
    if k <= 0:
        return _empty_tier(contacts)
    candidates = _with_contact_row(current_values(lifetime_values, as_of).where(F.col("clv").isNotNull()), contacts)
    top = candidates.orderBy(F.col("clv").desc(), "cust_id").limit(k)
    return _ranked(top.join(contacts_by_customer(contacts), "cust_id"), F.col("clv").desc(), F.col("cust_id"))


def host_tier(scores: DataFrame, host: str | None, contacts: DataFrame, k: int) -> DataFrame:
    """Top ``k`` non-null affinities to one presenter among contactable customers."""
    if host is None or k <= 0:
        return _empty_tier(contacts)
    candidates = _with_contact_row(
        scores.where((F.col("host") == F.lit(host)) & F.col("host_affinity_score").isNotNull()).select(
            "cust_id", F.col("host_affinity_score").alias("score")
        ),
        contacts,
    )
    top = candidates.orderBy(F.col("score").desc(), "cust_id").limit(k)
    return _ranked(top.join(contacts_by_customer(contacts), "cust_id"), F.col("score").desc(), F.col("cust_id"))


def band_candidates(
    lifetime_values: DataFrame,
    contacts: DataFrame,
    as_of: DateLike,
    seed: int,
    low: float = 800,
    high: float = 1200,
    fraction: float = 0.01,
) -> DataFrame:
    """Contactable customers strictly inside the value band whose bucket is
    sampled: ``cust_id`` and ``bucket``."""
    threshold = int(round(fraction * BUCKETS, 6))
    clv = F.col("clv")
    in_band = (
        current_values(lifetime_values, as_of)
        .where((clv > F.lit(low)) & (clv < F.lit(high)))
        .withColumn("bucket", sample_bucket(seed, F.col("cust_id")))
        .where(F.col("bucket") < F.lit(threshold))
        .select("cust_id", "bucket")
    )
    return _with_contact_row(in_band, contacts)


def value_band_sample(
    lifetime_values: DataFrame,
    contacts: DataFrame,
    as_of: DateLike,
    seed: int,
    low: float = 800,
    high: float = 1200,
    fraction: float = 0.01,
    limit: int | None = None,
) -> DataFrame:
    """Repeatable sample of mid-value customers, ordered by bucket then id.

    Without ``limit`` the whole sample is ranked without gathering it in
    one task: each row's rank is the number of sampled rows in lower buckets
    (a running sum over at most 10,000 bucket counts, broadcast back) plus
    its place inside its own bucket. Buckets come from a hash of distinct
    customer ids, so they are evenly filled. With ``limit`` only the first
    ``limit`` rows are kept and ranked.
    """
    sampled = band_candidates(lifetime_values, contacts, as_of, seed, low, high, fraction)
    if limit is not None:
        top = sampled.orderBy("bucket", "cust_id").limit(limit)
        return _ranked(top.join(contacts_by_customer(contacts), "cust_id"), F.col("bucket"), F.col("cust_id"))
    counts = sampled.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select(
        "bucket",
        (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("offset"),
    )
    within = F.row_number().over(Window.partitionBy("bucket").orderBy("cust_id"))
    ranked = (
        sampled.withColumn("within", within)
        .join(F.broadcast(offsets), "bucket")
        .join(contacts_by_customer(contacts), "cust_id")
    )
    return ranked.select(*TIER_COLUMNS, (F.col("offset") + F.col("within")).cast("int").alias("tier_rank"))
