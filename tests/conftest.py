"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

TABLES = (
    "order_lines",
    "showings",
    "customer_contacts",
    "lifetime_values",
    "show_brand_affinity_score",
    "brand_affinity_score",
    "department_affinity_score",
    "host_affinity_score",
    "campaign_requests",
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="airtime-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("airtime-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def workspace(tmp_path):
    return str(tmp_path / "workspace")


def duckdb_over(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def canonical(rows) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, for multiset comparison."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_rows, sql_rows, columns):
    a, b = canonical(spark_rows), canonical(sql_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            diffs = [(c, p, q) for c, p, q in zip(columns, x, y) if p != q]
            if all(
                isinstance(p, float) and isinstance(q, float) and abs(p - q) <= 1e-6 * max(1.0, abs(q))
                for _, p, q in diffs
            ):
                continue
            raise AssertionError(f"first differing row: {diffs} in spark {x} vs sql {y}")
