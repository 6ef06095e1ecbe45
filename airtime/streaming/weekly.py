"""Weekly line counts per presenter spelling, with a lateness allowance.

A line counts for its order week when it qualifies (every eligibility rule
but the date window) and arrives (``loaded_at``) before the week's close
plus the allowance. Weeks run Monday 00:00 to the next Monday.

Each micro-batch adds its counts to a small table. Lines arrive in ``loaded_at``
order, so once the feed has passed the end of a week's allowance its counts are
final, and only then are they published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.dates import timestamp_ntz_literal
from airtime.operators.credits import HOST_SLOTS
from airtime.streaming.feed import qualifying_stream
from airtime.streaming.landing import note_progress, read_or_empty, run_available, write_batch

WEEK = 7
COUNTS = "week_start timestamp_ntz, host string, lines long"


def weekly_host_lines(
    spark: SparkSession,
    source: str,
    showings: DataFrame,
    table: str,
    checkpoint: str,
    company: str = "MAIN",
    allowance_days: int = 14,
    max_files_per_trigger: int | None = None,
    feed_ends: bool = True,
) -> DataFrame:
    """``week_start, host, lines`` of every week published so far.

    With ``feed_ends`` the feed is complete when nothing is left to read, and the
    weeks still open are published then. Should it go on after all, a later run
    publishes them again with all their lines.
    """
    state = f"{checkpoint}/counts"
    closes = lambda week: F.date_add(week, WEEK + allowance_days).cast("timestamp_ntz")

    def publish(after: dt.datetime | None, until: dt.datetime | None) -> None:
        """The weeks whose allowance ended after one time of the feed and not after another."""
        counts = read_or_empty(spark, f"{state}/lines", f"{COUNTS}, batch_id long")
        ended = closes(F.to_date("week_start"))
        if after is not None:
            counts = counts.where(ended > timestamp_ntz_literal(after))
        if until is not None:
            counts = counts.where(ended <= timestamp_ntz_literal(until))
        (
            counts.groupBy("week_start", "host")
            .agg(F.sum("lines").alias("lines"))
            .withColumn("week", F.date_format("week_start", "yyyy-MM-dd"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("week")
            .parquet(table)
        )

    def take_in(batch: DataFrame, batch_id: int) -> None:
        spellings = F.array_distinct(F.array_compact(F.array(*[F.nullif(F.col(s), F.lit("")) for s in HOST_SLOTS])))
        in_time = batch.where(F.col("loaded_at") < closes(F.trunc(F.to_date("order_date_time"), "week")))
        counted = (
            qualifying_stream(in_time, showings, company)
            .select(F.col("order_week").cast("timestamp_ntz").alias("week_start"), F.explode(spellings).alias("host"))
            .groupBy("week_start", "host")
            .agg(F.count("*").alias("lines"))
        )
        write_batch(counted, f"{state}/lines", batch_id)
        before, latest = note_progress(batch, state, batch_id)
        if latest is not None:
            publish(before, latest)

    run_available(spark, source, checkpoint, take_in, max_files_per_trigger)
    if feed_ends:
        publish(read_or_empty(spark, f"{state}/progress", "latest timestamp_ntz").agg(F.max("latest")).first()[0], None)
    return read_or_empty(spark, table, COUNTS).select("week_start", "host", "lines")
