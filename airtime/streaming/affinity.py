"""Affinity scores kept current while order lines stream in.

After each micro-batch the score tables are what the batch jobs would give for
all lines read so far, late and repeated ones included. Totals, credits and
baselines all come from the same landed lines (see ``landing``), so no table ever
mixes them from different batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.dates import DateLike
from airtime.functions.text import DIMENSIONS
from airtime.operators.credits import HOST_SLOTS
from airtime.operators.weekly_affinity import weekly_host_affinity
from airtime.plans import scoring
from airtime.streaming.landing import land_lines, landed_weeks, landed_window, note_progress, read_or_empty, run_available

ATTRIBUTE_DIMENSIONS = ("show_brand", "brand", "department")
#: Mondays scored in one job; each takes a bit of a long.
WEEKS_AT_ONCE = 26


def streaming_affinity(
    spark: SparkSession,
    source: str,
    showings: DataFrame,
    state: str,
    scores: dict[str, str],
    checkpoint: str,
    as_of: DateLike | None = None,
    company: str = "MAIN",
    min_orders: int = 10,
    max_files_per_trigger: int | None = None,
    refresh_every: int = 1,
) -> dict[str, DataFrame]:
    """Take in everything available; return each dimension's scores read back from its table.

    ``scores`` maps each dimension to its score table, ``state`` holds the landed
    lines, ``checkpoint`` the progress. Without ``as_of`` the window moves on
    with the feed: it ends at the Monday of the latest line's week. Scores are
    rewritten after every ``refresh_every``-th micro-batch and once at the end; a
    larger value saves work while a long backlog is caught up.
    """
    if refresh_every < 1:
        raise ValueError("refresh_every must be at least 1")
    unknown = set(scores) - set(DIMENSIONS)
    if unknown:
        raise ValueError(f"unknown dimensions {sorted(unknown)}")

    def refresh(latest: dt.datetime | None) -> None:
        until = as_of if as_of is not None else latest or dt.date(1970, 1, 1)
        for dim, table in scores.items():
            window = landed_window(spark, state, showings, ("sps", *(HOST_SLOTS if dim == "host" else (dim,))), until)
            scoring.affinity(window, dim, min_orders).write.mode("overwrite").parquet(table)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        land_lines(batch, state, batch_id, company)
        _, latest = note_progress(batch, state, batch_id)
        if (batch_id + 1) % refresh_every == 0:
            refresh(latest)

    run_available(spark, source, checkpoint, take_in, max_files_per_trigger)
    if refresh_every > 1 or any(not _exists(spark, table) for table in scores.values()):
        refresh(read_or_empty(spark, f"{state}/progress", "latest timestamp_ntz").agg(F.max("latest")).first()[0])
    return {dim: spark.read.parquet(table) for dim, table in scores.items()}


def _exists(spark: SparkSession, table: str) -> bool:
    return bool(read_or_empty(spark, table, "cust_id long").inputFiles())


def streaming_host_affinity(
    spark: SparkSession,
    source: str,
    showings: DataFrame,
    state: str,
    scores: str,
    checkpoint: str,
    as_of: DateLike | None = None,
    **options,
) -> DataFrame:
    """Presenter affinity kept current from the feed; the final score table
    ``cust_id, host, orders, spend, share, baseline, host_affinity_score``."""
    return streaming_affinity(spark, source, showings, state, {"host": scores}, checkpoint, as_of, **options)["host"]


def streaming_attribute_affinity(
    spark: SparkSession,
    source: str,
    showings: DataFrame,
    state: str,
    scores: dict[str, str],
    checkpoint: str,
    as_of: DateLike | None = None,
    **options,
) -> DataFrame:
    """Show brand, brand and department affinity kept current from one pass
    over the feed; the final tables as one long table
    ``dimension, cust_id, value, orders, spend, share, baseline, score``.

    ``scores`` maps each attribute dimension to its score table.
    """
    if set(scores) - set(ATTRIBUTE_DIMENSIONS):
        raise ValueError(f"attribute dimensions are {ATTRIBUTE_DIMENSIONS}")
    out = streaming_affinity(spark, source, showings, state, scores, checkpoint, as_of, **options)
    long = None
    for dim, df in out.items():
        part = df.select(
            F.lit(dim).alias("dimension"),
            "cust_id",
            F.col(dim).alias("value"),
            "orders",
            "spend",
            "share",
            "baseline",
            F.col(f"{dim}_affinity_score").alias("score"),
        )
        long = part if long is None else long.unionByName(part)
    return long


def streaming_weekly_scores(
    spark: SparkSession,
    source: str,
    showings: DataFrame,
    state: str,
    table: str,
    checkpoint: str,
    first: DateLike,
    last: DateLike,
    company: str = "MAIN",
    min_orders: int = 10,
    max_files_per_trigger: int | None = None,
    feed_ends: bool = True,
) -> DataFrame:
    """Every Monday's presenter scores as known that day: ``week_of, cust_id, host, host_affinity_score``.

    A week is published once the feed has passed its Monday, from the lines
    loaded before it, and stays as it is; lines that come later count in later
    weeks. With ``feed_ends`` the feed is complete when nothing is left to read,
    and the remaining Mondays up to ``last`` are published then.
    """
    mondays = scoring.mondays(first, last)

    def publish(after: dt.datetime | None, until: dt.datetime | None) -> None:
        midnight = lambda monday: dt.datetime.combine(monday, dt.time())
        due = [m for m in mondays if (after is None or midnight(m) > after) and (until is None or midnight(m) <= until)]
        for i in range(0, len(due), WEEKS_AT_ONCE):
            weeks = due[i : i + WEEKS_AT_ONCE]
            lines = landed_weeks(spark, state, showings, ("sps", *HOST_SLOTS), weeks)
            scored = weekly_host_affinity(lines, weeks, min_orders).select(*scoring.HISTORY_COLUMNS)
            writer = scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("week_of").parquet(table)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        land_lines(batch, state, batch_id, company)
        before, latest = note_progress(batch, state, batch_id)
        if latest is not None:
            publish(before, latest)

    run_available(spark, source, checkpoint, take_in, max_files_per_trigger)
    if feed_ends:
        publish(read_or_empty(spark, f"{state}/progress", "latest timestamp_ntz").agg(F.max("latest")).first()[0], None)
    stored = read_or_empty(spark, table, scoring.HISTORY)
    return stored.where(F.col("week_of").isin(mondays)).select(*scoring.HISTORY_COLUMNS)
