"""Customers who share an e-mail or postal address, as households."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.text import collapse_spaces
from airtime.operators.components import connected_components

ADDRESS = ("primary_address1", "primary_address2", "primary_city", "primary_state", "primary_zip5")
#: Parts that the customers of one address are spread over before they meet.
SPREAD = 64


def _compared(column: str) -> Column:
    """Trimmed, in lower case, runs of spaces as one; null as empty."""
    return F.coalesce(F.lower(collapse_spaces(F.col(column))), F.lit(""))


def shared_keys(contacts: DataFrame) -> DataFrame:
    """``customer_id, key``: the e-mail and the postal address that link customers.

    An empty e-mail links nobody, nor does an address without street or postal code.
    """
    email, address = _compared("primary_email"), F.array(*map(_compared, ADDRESS))
    complete = (_compared("primary_address1") != "") & (_compared("primary_zip5") != "")
    keys = F.array(F.when(email != "", F.array(email)), F.when(complete, address))
    return contacts.select("customer_id", F.explode(keys).alias("key")).where(F.col("key").isNotNull())


def shared_key_links(keys: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all customers of each key, about one per customer.

    Everyone is linked to the smallest customer of their part of the key, and
    those to the smallest one of all parts. So no pairs are formed, and an
    address shared by very many customers is spread over many tasks.
    """
    part = Window.partitionBy("key", F.pmod(F.xxhash64("customer_id"), F.lit(SPREAD)))
    near = keys.select("customer_id", "key", F.min("customer_id").over(part).alias("near"))
    nearest = near.groupBy("key", "near").agg(F.count("*")).select("near", F.min("near").over(Window.partitionBy("key")).alias("low"))
    return near.select(F.col("customer_id").alias("a"), F.col("near").alias("b")).union(nearest)


def contact_households(contacts: DataFrame) -> DataFrame:
    """``customer_id, household_id, members`` of every contact row.

    A household is everyone connected by shared keys, over any number of steps.
    Its id is the smallest ``customer_id`` in it.
    """
    connected = connected_components(shared_key_links(shared_keys(contacts)))
    placed = contacts.join(connected, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("household_id")
    )
    placed = placed.checkpoint()
    # Only shared households are counted; the sizes are stored so that Spark can split the join.
    sizes = placed.groupBy("household_id").agg(F.count("*").alias("members")).where("members > 1").checkpoint()
    return placed.join(sizes, "household_id", "left").select(
        "customer_id", "household_id", F.coalesce("members", F.lit(1)).cast("long").alias("members")
    )
