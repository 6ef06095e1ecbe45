"""Brands that established customers would favour among those they never bought.

A customer's affinity score for a brand is the brand's mean score plus a personal
part. Matrix factorisation explains the personal parts by a few hidden tastes:
each brand appeals to them to some degree, and each customer has them to some
degree, learned from the brands that the customer did buy. Together they give a
score for every other brand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.text import collapse_spaces
from airtime.operators.ranking import exact_ranks, top_values_per_customer

#: Hidden tastes, and how strongly they are kept small.
TASTES, DAMPING = 8, 0.3
#: Of 100 scores, so many are held out to measure the error.
HELD_OUT = 20
#: Brands whose scores are computed at once for a batch of customers.
BRANDS_AT_ONCE = 20_000


def numbered_scores(scores: DataFrame) -> DataFrame:
    """``cust_id, customer, brand, item, score``: one row per customer and brand they have.

    Spellings that differ in spaces are one brand, with the mean of their
    scores. ``customer`` and ``item`` are numbers from 1, as the factorisation
    needs them; a ``score`` may be null.
    """
    pairs = (
        scores.groupBy("cust_id", collapse_spaces(F.col("brand")).alias("brand"))
        .agg(F.avg("brand_affinity_score").alias("score"))
        .checkpoint()
    )
    number = lambda column, name: exact_ranks(pairs.select(column).distinct(), [], [F.col(column)]).select(
        column, F.col("rank").cast("int").alias(name)
    )
    numbered = pairs.join(number("cust_id", "customer"), "cust_id").join(number("brand", "item"), "brand")
    return numbered.select("cust_id", "customer", "brand", "item", "score").checkpoint()


def fit_tastes(known: DataFrame, seed: int = 7) -> tuple[ALSModel, DataFrame, float]:
    """The factorisation of all non-null scores, each brand's mean score, and the unit of its results."""
    rated = known.where("score is not null")
    means = rated.groupBy("item").agg(F.avg("score").alias("mean"))
    personal = rated.join(means, "item").withColumn("personal", F.col("score") - F.col("mean")).checkpoint()
    unit = personal.agg(F.sqrt(F.avg(F.col("personal") ** 2))).first()[0] or 1.0
    als = ALS(rank=TASTES, regParam=DAMPING, userCol="customer", itemCol="item", ratingCol="rating", seed=seed)
    return als.fit(personal.select("customer", "item", (F.col("personal") / unit).cast("float").alias("rating"))), means, unit


def held_out_error(known: DataFrame) -> DataFrame:
    """One row: number of held-out scores, the model's root mean squared error on them, and that of brand means."""
    held_out = F.pmod(F.xxhash64("cust_id", "brand"), F.lit(100)) < HELD_OUT
    rated = known.where("score is not null")
    model, means, unit = fit_tastes(rated.where(~held_out))
    tested = model.transform(rated.where(held_out)).join(means, "item")
    personal = F.coalesce(F.nanvl("prediction", F.lit(0.0).cast("float")), F.lit(0.0)) * unit
    error = lambda predicted: F.sqrt(F.avg((F.col("score") - predicted) ** 2))
    return tested.agg(
        F.count("*").alias("held_out_scores"),
        error(F.col("mean") + personal).alias("model_error"),
        error(F.col("mean")).alias("brand_mean_error"),
    )


def brand_recommendations(known: DataFrame, k: int = 5) -> DataFrame:
    """``cust_id, rank, brand, predicted_score``: each customer's ``k`` best brands among those they have no row for.

    Only customers with a non-null score are served. Ties go to the brand that
    sorts first.
    """
    model, means, unit = fit_tastes(known)
    has = known.groupBy("cust_id", "customer").agg(F.collect_list("item").alias("has"))
    customers = has.join(model.userFactors.withColumnRenamed("id", "customer"), "customer").select("cust_id", "has", "features")
    overall = known.agg(F.avg("score")).first()[0] or 0.0
    # A brand that has no score yet is expected to get the mean one from everybody.
    brands = (
        known.select("item", "brand")
        .distinct()
        .join(means, "item", "left")
        .join(model.itemFactors.withColumnRenamed("id", "item"), "item", "left")
        .withColumns(
            {
                "mean": F.coalesce("mean", F.lit(overall)),
                "features": F.coalesce("features", F.array_repeat(F.lit(0.0).cast("float"), TASTES)),
            }
        )
        .checkpoint()
    )
    last = brands.agg(F.max("item")).first()[0] or 0
    best = None
    for first in range(1, last + 1, BRANDS_AT_ONCE):
        chunk = brands.where(F.col("item").between(first, first + BRANDS_AT_ONCE - 1)).orderBy("brand").collect()
        part = _best_of(customers, chunk, unit, k)
        best = part if best is None else best.union(part)
    if best is None:
        best = customers.select("cust_id", F.lit("").alias("brand"), F.lit(0.0).alias("predicted_score")).limit(0)
    ranked = top_values_per_customer(best, "brand", "predicted_score", k)
    return ranked.select("cust_id", F.col("rank").cast("int").alias("rank"), "brand", "predicted_score")


def _best_of(customers: DataFrame, brands: list, unit: float, k: int) -> DataFrame:
    """Each customer's ``k`` best brands of ``brands`` that they do not have."""
    names = np.array([b.brand for b in brands], object)
    appeal, mean = np.array([b.features for b in brands], float) * unit, np.array([b["mean"] for b in brands], float)
    place = {b.item: i for i, b in enumerate(brands)}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                rows = batch.slice(start, 512).to_pydict()
                scores = np.array(rows["features"], float) @ appeal.T + mean
                for row, has in zip(scores, rows["has"]):
                    row[[place[item] for item in has if item in place]] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                best = np.take_along_axis(scores, top, axis=1)
                at, _ = np.nonzero(best > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.array(rows["cust_id"], np.int64)[at]),
                        pa.array(names[top[best > -np.inf]], pa.string()),
                        pa.array(best[best > -np.inf]),
                    ],
                    ["cust_id", "brand", "predicted_score"],
                )

    return customers.mapInArrow(score, "cust_id long, brand string, predicted_score double")
