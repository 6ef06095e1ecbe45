"""Reading the order-line feed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.dates import week_start_date
from airtime.operators.eligibility import qualifying_rules, with_showing
from airtime.sources.schemas import ORDER_LINES


def order_line_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, format: str = "parquet"
) -> DataFrame:
    """Order-line files under ``source`` as a stream, with the declared schema.

    Files are taken oldest first; ``max_files_per_trigger`` bounds the size
    of one micro-batch.
    """
    reader = spark.readStream.schema(ORDER_LINES).format(format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def shuffled(showings: DataFrame) -> DataFrame:
    """Showings that a join shuffles to its tasks.

    A broadcast would send all of them through the driver again in every micro-batch.
    """
    return showings.hint("merge")


def qualifying_stream(lines: DataFrame, showings: DataFrame, company: str = "MAIN") -> DataFrame:
    """Lines meeting every eligibility rule but the date window, with their
    showing (a stream-static join) and their order week."""
    joined = with_showing(lines.where(qualifying_rules(company)), shuffled(showings))
    return joined.withColumn("order_week", week_start_date(F.col("order_date_time")))
