"""Session settings the jobs are designed for.

The jobs never force a join strategy on large inputs; they rely on adaptive
query execution to broadcast sides whose measured size is small, to split
partitions of skewed keys (a customer or showing holding a large share of
all lines) and to coalesce small shuffle partitions. These are Spark's
defaults in recent versions; ``recommended_settings`` states them
explicitly so a cluster profile that changed them is corrected.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Tier cuts up to this many rows use an in-memory top-k per task; larger
    # audiences fall back to a sort that can spill.
    "spark.sql.execution.topKSortFallbackThreshold": "100000",
    "spark.sql.session.timeZone": "UTC",
}


def recommended_settings() -> dict[str, str]:
    return dict(RECOMMENDED)


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder."""
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    return builder
