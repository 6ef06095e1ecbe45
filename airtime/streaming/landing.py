"""Order lines of the feed, landed by order week for scores that are always up to date.

Each micro-batch adds its qualifying lines, equal ones counted, to a narrow
table partitioned by order week, and notes how far the feed has come. A window of
52 weeks is then a choice of partitions: moving it on needs no rebuild, and late
lines lie in the week they belong to. A batch that is repeated after a stop
replaces what it wrote before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from airtime.functions.dates import DateLike, iso_monday, week_start_date
from airtime.operators.eligibility import COUNTED_KEYS, qualifying_rules
from airtime.streaming.feed import order_line_stream, shuffled

LANDED = (
    "cust_id long, order_number long, showing_id long, calculated_order_total decimal(18,2), "
    "line_count long, known_by date, order_week date, batch_id long"
)


def write_batch(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write one micro-batch's rows as its own partitions, in place of those of an earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "batch_id")
        .parquet(path)
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def note_progress(batch: DataFrame, state: str, batch_id: int) -> tuple[dt.datetime | None, dt.datetime | None]:
    """The latest ``loaded_at`` before and after this micro-batch."""
    path, schema = f"{state}/progress", "latest timestamp_ntz, batch_id long"
    latest = lambda df: df.agg(F.max("latest")).first()[0]
    write_batch(batch.agg(F.max("loaded_at").alias("latest")), path, batch_id)
    done = read_or_empty(batch.sparkSession, path, schema)
    return latest(done.where(F.col("batch_id") < batch_id)), latest(done.where(F.col("batch_id") <= batch_id))


def land_lines(batch: DataFrame, state: str, batch_id: int, company: str) -> None:
    """Add a micro-batch to the landed lines. ``known_by`` is the first Monday after a line was loaded."""
    known = F.col("customer_id").isNotNull() & F.col("showing_id").isNotNull()
    lines = batch.where(qualifying_rules(company) & known).select(
        F.col("customer_id").alias("cust_id"),
        *COUNTED_KEYS[1:],
        F.date_add(week_start_date(F.col("loaded_at")), 7).alias("known_by"),
        week_start_date(F.col("order_date_time")).alias("order_week"),
    )
    counted = lines.groupBy(*COUNTED_KEYS, "known_by", "order_week").agg(F.count("*").alias("line_count"))
    write_batch(counted, f"{state}/lines", batch_id, "order_week")


def landed_window(
    spark: SparkSession,
    state: str,
    showings: DataFrame,
    columns: Sequence[str],
    as_of: DateLike,
    weeks: int = 52,
) -> DataFrame:
    """The landed lines of the last ``weeks`` complete weeks, as scores need them:
    equal ones counted, with ``columns`` of their showing."""
    monday = iso_monday(as_of)
    week = F.col("order_week")
    # Landed lines have both. Shares are joined by customer, which asks for it; baselines aren't.
    # Stated here, it holds in both, and Spark reads and joins the lines once for them.
    known = F.col("cust_id").isNotNull() & F.col("showing_id").isNotNull()
    lines = read_or_empty(spark, f"{state}/lines", LANDED).where(
        (week >= F.lit(monday - dt.timedelta(days=7 * weeks))) & (week < F.lit(monday)) & known
    )
    return _counted(lines, showings, columns)


def landed_weeks(
    spark: SparkSession, state: str, showings: DataFrame, columns: Sequence[str], mondays: Sequence[dt.date], weeks: int = 52
) -> DataFrame:
    """The landed lines of the windows of several Mondays, each line once.

    Bit ``i`` of ``weeks`` is set if the line lies in the window before ``mondays[i]`` and was loaded by then.
    """
    week, known = F.col("order_week"), F.col("known_by")
    holds = [
        (week >= F.lit(m - dt.timedelta(days=7 * weeks))) & (week < F.lit(m)) & (known <= F.lit(m)) for m in mondays
    ]
    bits = reduce(add, [F.when(h, F.lit(1 << i)).otherwise(0).cast("long") for i, h in enumerate(holds)])
    lines = read_or_empty(spark, f"{state}/lines", LANDED).where(
        (week >= F.lit(min(mondays) - dt.timedelta(days=7 * weeks))) & (week < F.lit(max(mondays)))
    )
    return _counted(lines.withColumn("weeks", bits).where(F.col("weeks") != 0), showings, columns, "weeks")


def _counted(lines: DataFrame, showings: DataFrame, columns: Sequence[str], *keys: str) -> DataFrame:
    """Showings are joined before the shuffle that brings an order's lines together, so they stay together.

    The filter drops nothing: it has totals, credits and baselines all read the count, so that
    Spark sees one shuffle in them and runs it once.
    """
    joined = lines.join(shuffled(showings.select("showing_id", *columns)), "showing_id")
    return (
        joined.repartition("cust_id", "order_number")
        .groupBy(*COUNTED_KEYS, *keys, *columns)
        .agg(F.sum("line_count").alias("line_count"))
        .where(F.col("line_count") > 0)
    )


def run_available(
    spark: SparkSession, source: str, checkpoint: str, each: Callable[[DataFrame, int], None], max_files_per_trigger: int | None
) -> None:
    """Hand every new micro-batch of the feed to ``each``, in order, until none is left."""
    (
        order_line_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
