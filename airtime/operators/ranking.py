"""Top customers per score value, for planning many campaigns at once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.sampling import sample_bucket

SCORE_DIMENSIONS = ("show_brand", "brand", "department", "host")

# Ranks up to this many per group are cut inside each task before the
# shuffle by Spark itself (its window group limit); beyond it, salting does
# the same job explicitly.
GROUP_LIMIT_THRESHOLD = 1000
SALTS = 64


def long_scores(score_tables: dict[str, DataFrame]) -> DataFrame:
    """All score tables as one ``(dimension, value, cust_id, score)`` table."""
    parts = [
        score_tables[d].select(
            F.lit(d).alias("dimension"), F.col(d).alias("value"), "cust_id", F.col(f"{d}_affinity_score").alias("score")
        )
        for d in SCORE_DIMENSIONS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_k_per_group(df: DataFrame, groups: list[str], k: int) -> DataFrame:
    """Rows ranked 1..k per group by score descending, then ``cust_id``.

    A group may hold a large share of all rows. For small ``k`` Spark keeps
    only each task's top ``k`` per group before the shuffle. For larger
    ``k`` the group is first split by a hash of the customer into salted
    sub-groups, each cut to ``k``, and only those survivors meet in one
    group: the global top ``k`` is always among them.
    """
    order = [F.col("score").desc(), F.col("cust_id").asc()]
    if k > GROUP_LIMIT_THRESHOLD:
        salt = sample_bucket(0, F.col("cust_id"), SALTS).alias("_salt")
        salted = df.withColumn("_salt", salt)
        w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
        df = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_customers_per_value(score_tables: dict[str, DataFrame], k: int = 100) -> DataFrame:
    scored = long_scores(score_tables).where(F.col("score").isNotNull())
    ranked = top_k_per_group(scored, ["dimension", "value"], k)
    return ranked.select("dimension", "value", "cust_id", "score", F.col("rank").cast("int"))


def top_values_per_customer(scores: DataFrame, value_name: str, score_name: str, k: int = 3) -> DataFrame:
    """Each customer's ``k`` best-scoring values, ranked 1..k by score
    descending, then value ascending; null scores are not ranked.

    A customer holds at most one row per value, so the window over one
    customer is bounded by the number of values however many lines the
    customer bought, and Spark keeps only each task's top ``k`` per customer
    before the shuffle.
    """
    w = Window.partitionBy("cust_id").orderBy(F.col(score_name).desc(), F.col(value_name).asc())
    ranked = scores.where(F.col(score_name).isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k)


def exact_ranks(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    store: Callable[[DataFrame], DataFrame] = lambda df: df.checkpoint(),
) -> DataFrame:
    """Adds each row's ``rank`` in its group, from 1, and the ``group_size``.

    No group is gathered in one task. Rows are first spread by ranges of
    ``groups`` and ``order``; a row's rank is its place inside its range plus the
    number of the group's rows in lower ranges. ``store`` keeps the ranges as
    dealt, so that a lost executor cannot change them; it must write where all
    executors can read. ``order`` should leave no ties, and ``groups`` no nulls.
    """
    ranges = store(df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()))
    keys = [*groups, "_range"]
    group = Window.partitionBy(*groups)
    lower = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        ranges.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .select(*keys, F.coalesce(F.sum("_rows").over(lower), F.lit(0)).alias("_lower"), F.sum("_rows").over(group).alias("group_size"))
    )
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return ranges.join(sizes, keys).withColumn("rank", F.col("_lower") + inside).drop("_range", "_lower")
