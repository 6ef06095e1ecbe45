"""Writers: score tables, partitioned snapshots and audience exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airtime.sources.schemas import CONTACT_COLUMNS


def publish_scores(df: DataFrame, location: str, cluster_by: str | None = None) -> DataFrame:
    """Replace the stored table at ``location`` with ``df`` and read it back.

    The write is a full refresh: a second run with the same input gives the
    same rows, never twice as many. ``cluster_by`` sorts each file's rows by
    that column (no shuffle), so Parquet statistics let a reader filtering
    on one value skip the row groups of all others.
    """
    if cluster_by is not None:
        df = df.sortWithinPartitions(cluster_by)
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.parquet(location)


def store_partitioned(df: DataFrame, location: str, partition_col: str) -> DataFrame:
    """Write ``df`` partitioned by ``partition_col``, replacing only the
    partitions present in ``df``, and read the whole table back."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(location)
    )
    return df.sparkSession.read.parquet(location)


def export_audience(
    audience: DataFrame,
    location: str,
    format: str = "csv",
) -> str:
    """Write an audience as one delimited file with a header, in list order.

    Holds ``cust_id`` and the nine contact columns; nulls become empty
    fields and postal codes stay text. An earlier export at the same place
    is replaced. The list is at most ``num_total`` rows, so writing it from
    a single task is bounded by the request, not by the data.
    """
    columns = ["cust_id", *CONTACT_COLUMNS]
    ordered = audience.repartition(1).sortWithinPartitions("position").select(*columns)
    writer = ordered.write.mode("overwrite")
    if format == "csv":
        # Values are written exactly: no trimming, nulls as empty fields and
        # empty strings as a quoted empty field, so the two stay apart.
        (
            writer.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "")
            .option("emptyValue", '""')
            .csv(location)
        )
    else:
        writer.format(format).save(location)
    return location
