"""How much presenters add to the orders of their showings.

A presenter who is always given the best products has many orders without
adding any. So the logarithm of a showing's orders is explained by all that
describes it at once: its presenters, show brand, brand, department and hour.
Each value gets an effect of its own; effects are kept small by a penalty, so
a value seen once can't claim much (ridge regression).
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.dates import DateLike
from airtime.functions.text import collapse_spaces, normalise_request
from airtime.operators.credits import HOST_SLOTS
from airtime.operators.eligibility import in_window, qualifying_rules

#: Most different values that the model can hold, far above those of a television schedule.
MAX_VALUES = 1 << 20


def showing_orders(order_lines: DataFrame, showings: DataFrame, as_of: DateLike, company: str) -> DataFrame:
    """Showings aired in the scoring window with their presenters (``hosts``), all their values and number of ``orders``."""
    aired = showings.where(in_window(as_of, col="aired_at"))
    orders = (
        order_lines.where(qualifying_rules(company)).groupBy("showing_id").agg(F.countDistinct("order_number").alias("orders"))
    )
    some = lambda values: F.array_distinct(F.array_compact(F.array(*values)))

    def named(kind: str, value: Column) -> Column:
        return F.concat(F.lit(f"{kind}:"), F.nullif(F.lower(collapse_spaces(value)), F.lit("")))

    values = [named(c, F.col(c)) for c in ("show_brand", "brand", "department")]
    return (
        aired.join(orders, "showing_id", "left")
        .withColumn("hosts", some([normalise_request("host", F.col(slot)) for slot in HOST_SLOTS]))
        .select(
            "hosts",
            F.concat(
                F.transform("hosts", lambda host: F.concat(F.lit("host:"), host)),
                some([*values, F.concat(F.lit("hour:"), F.hour("aired_at"))]),
            ).alias("values"),
            F.coalesce("orders", F.lit(0)).alias("orders"),
        )
    )


def value_effects(described: DataFrame) -> DataFrame:
    """``value, effect`` for every element of ``values``: what it adds to ``ln(1 + orders)``.

    The effects minimise the sum of squared errors plus the sum of squared
    effects. ``described`` is read several times; pass stored rows.
    """
    spark = described.sparkSession
    target = described.withColumn("label", F.log1p("orders"))
    count, spread, most = target.agg(F.count("*"), F.stddev_pop("label"), F.max(F.size("values"))).first()
    if not most:
        return spark.createDataFrame([], "value string, effect double")
    words = CountVectorizer(inputCol="values", outputCol="features", binary=True, vocabSize=MAX_VALUES).fit(target)
    effects = [0.0] * len(words.vocabulary)
    if spread:  # equal numbers of orders everywhere leave nothing to explain
        # The regression takes the mean squared error, and a penalty in units of the label's spread.
        ridge = LinearRegression(regParam=spread / count, standardization=False, tol=1e-12, maxIter=1000)
        effects = ridge.fit(words.transform(target)).coefficients.toArray().tolist()
    return spark.createDataFrame(list(zip(words.vocabulary, effects)), "value string, effect double")


def presenter_effects(order_lines: DataFrame, showings: DataFrame, as_of: DateLike, company: str = "MAIN") -> DataFrame:
    """Per presenter: showings presented, their mean orders, and the presenter's own effect."""
    described = showing_orders(order_lines, showings, as_of, company).checkpoint()
    presented = described.select(F.explode("hosts").alias("host"), "orders")
    means = presented.groupBy("host").agg(F.count("*").alias("showings"), F.avg("orders").alias("mean_orders"))
    return means.join(value_effects(described), F.concat(F.lit("host:"), "host") == F.col("value")).drop("value")
