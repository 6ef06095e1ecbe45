"""Structured Streaming versions of the scoring feed.

Order lines arrive as files in a landing folder, in arrival (``loaded_at``)
order; showings are a static table. Every query keeps its progress in a
checkpoint folder, so a restart after a stop neither loses nor repeats
lines.
"""

from airtime.streaming.feed import order_line_stream
from airtime.streaming.affinity import (
    streaming_affinity,
    streaming_attribute_affinity,
    streaming_host_affinity,
    streaming_weekly_scores,
)
from airtime.streaming.sink import land_eligible_lines
from airtime.streaming.weekly import weekly_host_lines

__all__ = [
    "land_eligible_lines",
    "order_line_stream",
    "streaming_affinity",
    "streaming_attribute_affinity",
    "streaming_host_affinity",
    "streaming_weekly_scores",
    "weekly_host_lines",
]
