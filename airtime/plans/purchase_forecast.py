"""Each customer's chance of ordering in the coming weeks.

A logistic regression learns from the weeks just past how a customer's earlier
orders foretell the next ones: how many there were in several stretches of time,
and how long ago the last one was. Only lines that had reached the warehouse at
the time count, for learning as for forecasting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.dates import timestamp_ntz_literal
from airtime.operators.eligibility import qualifying_rules

#: Orders are counted over these many days before the forecast.
STRETCHES = (28, 91, 182, 364, 728)
FEATURES = [*(f"orders_{days}" for days in STRETCHES), "since_last", "is_new"]
#: No chance is nearer to 0 or 1 than this.
MARGIN = 1e-6


def known_orders(order_lines: DataFrame, until: dt.datetime, company: str) -> DataFrame:
    """Qualifying orders loaded before ``until``: ``cust_id, ordered_at, loaded_at``, one row per order and time."""
    lines = order_lines.where((F.col("loaded_at") < timestamp_ntz_literal(until)) & qualifying_rules(company))
    keys = [F.col("customer_id").alias("cust_id"), "order_number", F.col("order_date_time").alias("ordered_at")]
    return lines.groupBy(*keys).agg(F.min("loaded_at").alias("loaded_at")).drop("order_number")


def order_history(customers: DataFrame, orders: DataFrame, at: dt.datetime, days: int) -> DataFrame:
    """Per customer, the features known at a time, and as ``label`` whether an order came in the ``days`` after it."""
    now, day = timestamp_ntz_literal(at), dt.timedelta(days=1)
    ordered, known = F.col("ordered_at"), (F.col("ordered_at") < now) & (F.col("loaded_at") < now)
    since = lambda n: F.count_if(known & (ordered >= timestamp_ntz_literal(at - n * day)))
    next_days = (ordered >= now) & (ordered < timestamp_ntz_literal(at + days * day))
    history = orders.groupBy("cust_id").agg(
        *[F.log1p(since(n)).alias(f"orders_{n}") for n in STRETCHES],
        F.log1p(F.datediff(now, F.max(F.when(known, ordered)))).alias("since_last"),
        F.max(next_days.cast("double")).alias("label"),
    )
    joined = customers.join(history, "cust_id", "left").withColumn("is_new", F.col("since_last").isNull().cast("double"))
    return joined.fillna(0.0)


def fit_chances(history: DataFrame) -> PipelineModel | float:
    """The fitted regression, or the one chance for everyone if all customers did the same."""
    n, buyers = history.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if buyers in (0, n):
        return (buyers + 0.5) / (n + 1)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=1e-4)]).fit(history)


def with_chance(history: DataFrame, model: PipelineModel | float) -> DataFrame:
    if isinstance(model, float):
        return history.withColumn("chance", F.lit(model))
    chance = vector_to_array("probability")[1]
    return model.transform(history).withColumn("chance", F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), chance)))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """One row: customers, buyers, expected buyers, and the mean log loss of the chances and of one chance for everyone."""
    share = F.avg("label")
    loss = -F.avg(F.log(F.when(F.col("label") == 1, F.col("chance")).otherwise(1 - F.col("chance"))))
    same = F.when(share.between(MARGIN, 1 - MARGIN), -share * F.log(share) - (1 - share) * F.log(1 - share)).otherwise(0.0)
    return forecast.agg(
        F.count("*").alias("customers"),
        F.sum("label").cast("long").alias("buyers"),
        F.sum("chance").alias("expected_buyers"),
        loss.alias("log_loss"),
        same.alias("log_loss_of_one_chance"),
    )


def purchase_forecast(
    order_lines: DataFrame, contacts: DataFrame, start: dt.datetime, company: str = "MAIN", days: int = 28
) -> tuple[DataFrame, DataFrame]:
    """``cust_id, chance`` of every contact for the ``days`` from ``start``, and the error on the period before it.

    That error comes from a model that learned from the period before that one.
    """
    customers = contacts.select(F.col("customer_id").alias("cust_id"))
    orders = known_orders(order_lines, start, company).checkpoint()
    period = dt.timedelta(days=days)
    earlier, last, now = (order_history(customers, orders, start - k * period, days).checkpoint() for k in (2, 1, 0))
    error = forecast_error(with_chance(last, fit_chances(earlier)))
    return with_chance(now, fit_chances(last)).select("cust_id", "chance"), error
