"""Crediting lines to the values of their showing.

A showing carries a multi-valued attribute in slot columns (two presenter
slots) or a single one (show brand, brand, department). Each line is
credited in full to every distinct non-null value of its showing; identical
credits (a presenter in both slots, or repeated identical lines of one
order) merge into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.text import normalise_attribute

CREDIT_KEYS = ("cust_id", "order_number", "sps", "calculated_order_total")

HOST_SLOTS = ("host_full_name_1", "host_full_name_2")


def attribute_credit(
    lines: DataFrame,
    dim: str,
    slots: Sequence[str],
    value_name: str | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Distinct credits ``(cust_id, order_number, sps, amount, value)``,
    those of one order and value in one partition.

    ``dim`` picks the normal form applied to every slot (``host`` for
    presenter title case). ``carry`` names extra columns that are constant
    within a credit (such as ``total_orders`` or ``weight``) to keep.
    """
    value_name = value_name or dim
    values = F.array(*[normalise_attribute(dim, F.col(s)) for s in slots])
    exploded = lines.select(*CREDIT_KEYS, *carry, F.explode(values).alias(value_name))
    exploded = exploded.where(F.col(value_name).isNotNull())
    # This de-duplication and the per-order sums that follow need an order's
    # credits in one place. Counted lines have them so; others are shuffled once
    # for both. Keying by order spreads a very large customer over many tasks.
    if "line_count" not in lines.columns:
        exploded = exploded.repartition("cust_id", value_name, "order_number")
    return exploded.distinct()


def host_credits(weighted: DataFrame) -> DataFrame:
    """Presenter credits of weighted lines, as listed by the scoring."""
    credits = attribute_credit(
        weighted, "host", HOST_SLOTS, carry=("total_orders", "weight")
    )
    return credits.select(
        "cust_id", "order_number", "calculated_order_total", "sps", "total_orders", "weight", "host"
    )
