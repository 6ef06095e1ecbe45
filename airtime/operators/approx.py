"""Approximate statistics that stay cheap at full scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.dates import DateLike
from airtime.operators.tiers import current_values

AFFINITY_PERCENTILES = (0.1, 0.5, 0.9)
CLV_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_host_reach(credits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per presenter (HyperLogLog++ sketches)."""
    return credits.groupBy("host").agg(
        F.approx_count_distinct("cust_id", rsd).cast("double").alias("approx_customers")
    )


def _explode_percentiles(df: DataFrame, keys: Sequence[str], percentiles: Sequence[float]) -> DataFrame:
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in percentiles]).alias("p"), F.col("values").alias("v"))
    return df.select(*keys, F.inline(pairs)).withColumnRenamed("p", "percentile").withColumnRenamed("v", "value")


def approx_affinity_quantiles(
    scores: DataFrame,
    value_col: str = "host",
    score_col: str = "host_affinity_score",
    percentiles: Sequence[float] = AFFINITY_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate score percentiles per value (rank error at most N/accuracy)."""
    agg = (
        scores.where(F.col(score_col).isNotNull())
        .groupBy(value_col)
        .agg(F.percentile_approx(score_col, list(percentiles), accuracy).alias("values"))
    )
    return _explode_percentiles(agg, [value_col], percentiles)


def approx_clv_quantiles(
    lifetime_values: DataFrame,
    as_of: DateLike,
    percentiles: Sequence[float] = CLV_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles of this week's lifetime values."""
    current = current_values(lifetime_values, as_of).where(F.col("clv").isNotNull())
    agg = current.agg(F.percentile_approx("clv", list(percentiles), accuracy).alias("values"))
    return _explode_percentiles(agg, [], percentiles)


def clv_bernoulli_sample(lifetime_values: DataFrame, as_of: DateLike, percent: float = 1.0) -> DataFrame:
    """Unseeded row sample of this week's snapshot, each row kept with
    probability ``percent / 100``; differs from run to run."""
    from airtime.functions.dates import monday_of

    current = lifetime_values.where(F.col("week_of") == monday_of(as_of))
    return current.sample(withReplacement=False, fraction=percent / 100.0)
