"""Declared schemas of every input table.

Inputs are always read with these schemas, never inferred: a file whose
columns cannot be read as declared fails the read instead of silently
changing types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDER_LINES = _schema(
    ("customer_id", LongType()),
    ("order_number", LongType()),
    ("showing_id", LongType()),
    ("order_date_time", TimestampNTZType()),
    ("calculated_order_total", MONEY),
    ("broadcast_influenced", StringType()),
    ("company", StringType()),
    ("order_cancel_reason_group_code", IntegerType()),
    ("loaded_at", TimestampNTZType()),
)

SHOWINGS = _schema(
    ("showing_id", LongType()),
    ("host_full_name_1", StringType()),
    ("host_full_name_2", StringType()),
    ("sps", DoubleType()),
    ("show_brand", StringType()),
    ("brand", StringType()),
    ("department", StringType()),
    ("aired_at", TimestampNTZType()),
)

CONTACT_COLUMNS = (
    "full_name",
    "primary_address1",
    "primary_address2",
    "primary_city",
    "primary_state",
    "primary_zip5",
    "primary_country",
    "primary_phone",
    "primary_email",
)

CUSTOMER_CONTACTS = _schema(("customer_id", LongType()), *[(c, StringType()) for c in CONTACT_COLUMNS])

LIFETIME_VALUES = _schema(
    ("customer_id", LongType()),
    ("week_of", DateType()),
    ("exp_trans_5yr_ltv", MONEY),
    ("computed_at", TimestampNTZType()),
)

CAMPAIGN_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("show_brand", StringType()),
    ("brand", StringType()),
    ("department", StringType()),
    ("host", StringType()),
    ("num_total", IntegerType()),
    ("lifecycle_category", StringType()),
    ("sample_seed", LongType()),
)


def score_schema(dim: str) -> StructType:
    """Long score table of one dimension: customer, value, score."""
    return _schema(("cust_id", LongType()), (dim, StringType()), (f"{dim}_affinity_score", DoubleType()))


SCHEMAS: dict[str, StructType] = {
    "order_lines": ORDER_LINES,
    "showings": SHOWINGS,
    "customer_contacts": CUSTOMER_CONTACTS,
    "lifetime_values": LIFETIME_VALUES,
    "campaign_requests": CAMPAIGN_REQUESTS,
    "show_brand_affinity_score": score_schema("show_brand"),
    "brand_affinity_score": score_schema("brand"),
    "department_affinity_score": score_schema("department"),
    "host_affinity_score": score_schema("host"),
}

#: Columns of each table that are filled in every row.
REQUIRED: dict[str, tuple[str, ...]] = {
    "order_lines": ("customer_id", "order_number", "showing_id", "order_date_time", "company", "loaded_at"),
    "showings": ("showing_id", "show_brand", "brand", "department"),
    "customer_contacts": ("customer_id", "primary_address1", "primary_city", "primary_state", "primary_country"),
    "lifetime_values": ("customer_id", "week_of", "computed_at"),
    "campaign_requests": ("request_id", "requested_at", "num_total", "sample_seed"),
    **{f"{dim}_affinity_score": ("cust_id", dim) for dim in ("show_brand", "brand", "department", "host")},
}
