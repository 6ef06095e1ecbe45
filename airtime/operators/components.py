"""Connected components of a graph of links, computed by joins over any number of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(
    links: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda df: df.checkpoint()
) -> DataFrame:
    """``node, component`` for every end of the links ``a, b``: the smallest node that it reaches.

    Each pass hangs the larger neighbours of every node below its smallest
    neighbour, then does the same with the smaller ones. Paths at least halve,
    so passes grow with the logarithm of the longest one.

    A node may have a large share of all links. Its smallest neighbour is stored
    before it is joined back to them, so that Spark can split the join.

    ``store`` computes a table once and cuts its lineage; it must write where
    all executors can read. Links with a null end are ignored.
    """
    links = store(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = store(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
        hung = store(
            both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        lowest = store(hung.groupBy("a").agg(F.min("b").alias("low")))
        hung = hung.join(lowest, "a")
        links = store(
            hung.select("a", F.col("low").alias("b"))
            .union(hung.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct()
        )
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct()
    )
