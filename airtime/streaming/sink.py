"""Landing qualifying order lines in a table partitioned by order week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtime.operators.eligibility import ELIGIBLE_COLUMNS
from airtime.streaming.feed import order_line_stream, qualifying_stream


def land_eligible_lines(
    spark: SparkSession,
    source: str,
    showings: DataFrame,
    table: str,
    checkpoint: str,
    company: str = "MAIN",
    max_files_per_trigger: int | None = None,
    trigger_available_now: bool = True,
) -> DataFrame:
    """Continuously append qualifying lines, joined to their showing.

    The table is partitioned by ``order_week`` (Monday of the order's ISO
    week), so scoring any 52-week window reads only its partitions. The
    file sink commits each micro-batch through its own log, so every line is
    written exactly once even when the query restarts from its checkpoint.
    With ``trigger_available_now`` the query processes everything available
    and stops; otherwise it keeps running and the query handle is returned
    via ``spark.streams``.
    """
    lines = order_line_stream(spark, source, max_files_per_trigger)
    rows = qualifying_stream(lines, showings, company).select(*ELIGIBLE_COLUMNS, "order_week")
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("order_week")
        .option("checkpointLocation", checkpoint)
    )
    if trigger_available_now:
        writer.trigger(availableNow=True).start(table).awaitTermination()
    else:
        writer.start(table)
    return spark.read.parquet(table).select(*ELIGIBLE_COLUMNS, "order_week")
