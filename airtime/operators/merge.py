"""Stacking tiers into one prioritised, de-duplicated list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.operators.tiers import TIER_COLUMNS


def stack_tiers(tiers: Sequence[tuple[int, DataFrame]]) -> DataFrame:
    """Union tiers, tagging each row with its tier's priority."""
    parts = [
        df.select(*TIER_COLUMNS, F.col("tier_rank").cast("long").alias("tier_rank"), F.lit(p).alias("tier"))
        for p, df in tiers
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_tiers(tiers: Sequence[tuple[int, DataFrame]], num_total: int) -> DataFrame:
    """Stack tiers by priority, keep first occurrences, cut to ``num_total``.

    Rows equal on all ten columns (nulls equal) are one row, kept at its
    earliest ``(tier, tier_rank)``; ``dropDuplicates`` would keep an
    arbitrary one. Every tier is already cut to a bounded size, so the
    grouping and the final ordering work on at most a few times
    ``num_total`` rows.
    """
    stacked = stack_tiers(tiers)
    first = stacked.groupBy(*TIER_COLUMNS).agg(F.min(F.struct("tier", "tier_rank")).alias("first"))
    flat = first.select(*TIER_COLUMNS, F.col("first.tier").alias("tier"), F.col("first.tier_rank").alias("tier_rank"))
    cut = flat.orderBy("tier", "tier_rank").limit(num_total)
    position = F.row_number().over(Window.orderBy("tier", "tier_rank"))
    return cut.select(*TIER_COLUMNS, F.col("tier").cast("int"), position.cast("int").alias("position"))
