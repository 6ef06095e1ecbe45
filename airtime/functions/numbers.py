"""Decimal rounding that gives the same digits on every engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used to pin a double to its decimal value before rounding. Ten places
# absorb binary noise (1.005 rounds to 1.01, not 1.0) while keeping every
# digit that the published scores carry.
PINNED = "decimal(28,10)"


def round_half_up(col: Column, scale: int) -> Column:
    """Round half away from zero to ``scale`` places, as a decimal."""
    return F.round(col.cast(PINNED), scale)
