"""Population side of affinity: each value's share of all credited lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.numbers import round_half_up
from airtime.functions.text import normalise_attribute
from airtime.operators.credits import HOST_SLOTS
from airtime.operators.eligibility import line_count


def with_percentage(counts: DataFrame, count_col: str = "num_orders", per: Sequence[str] = ()) -> DataFrame:
    """Add ``baseline = round(100 * n / sum(n), 2)``, for each value of ``per`` apart.

    The total is a window over the counts, one row per value, so the lines
    are not read a second time for it.
    """
    total = F.sum(count_col).over(Window.partitionBy(*per))
    pct = F.try_divide(F.col(count_col) * F.lit(100.0), total)
    return counts.withColumn("baseline", round_half_up(pct, 2).cast("double"))


def host_baseline(eligible: DataFrame) -> DataFrame:
    """Each raw presenter spelling's percentage of presenter-credited lines.

    Lines are counted per slot and spelling (repeats counted, empty strings
    as null). The distinct ``(spelling, count)`` pairs of the two slots are
    then summed, so a spelling with equal counts in both slots counts once.
    """
    return spelling_percentage(slot_counts(eligible))


def slot_counts(eligible: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Lines ``n`` by slot and presenter spelling."""
    slots = F.array(*[F.nullif(F.col(s), F.lit("")) for s in HOST_SLOTS])
    return (
        eligible.select(*per, line_count(eligible).alias("lines"), F.posexplode(slots).alias("slot", "host"))
        .where(F.col("host").isNotNull())
        .groupBy(*per, "slot", "host")
        .agg(F.sum("lines").alias("n"))
    )


def spelling_percentage(per_slot: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    counts = (
        per_slot.select(*per, "host", "n")
        .distinct()
        .groupBy(*per, "host")
        .agg(F.sum("n").cast("long").alias("num_orders"))
    )
    return with_percentage(counts, per=per)


def attribute_baseline(eligible: DataFrame, dim: str) -> DataFrame:
    """Each normalised value's percentage of all lines carrying a value."""
    value = normalise_attribute(dim, F.col(dim))
    counts = (
        eligible.select(value.alias("value"), line_count(eligible).alias("lines"))
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.sum("lines").alias("num_orders"))
    )
    return with_percentage(counts)
