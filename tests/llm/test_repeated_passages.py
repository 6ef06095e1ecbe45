"""Repeated passages against a scan of all strings of 100 bytes."""

from __future__ import annotations

import hashlib

import pytest

from airtime.llm.repeated_passages import cut_repeats
from tests.llm.conftest import frame


@pytest.fixture(params=["one bucket", "many buckets"])
def buckets(spark, request):
    """Runs a test with all suffixes in one bucket, then in many that are read a few rows at a time."""
    small = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    before = {key: spark.conf.get(key) for key in small}
    if request.param == "many buckets":
        for key, value in small.items():
            spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_cuts_equal_a_full_scan(spark, corpus, buckets):
    common = "a passage that very many documents share, long enough to hold more than a hundred bytes, and then some more of it "
    rows = corpus + [(300 + k, f"{k} " * (k % 7) + common + f" {k % 3}" * 40) for k in range(60)]
    rows += [(200, "abc" * 34 + "a"), (201, "q" * 100), (202, "q" * 99), (203, "é" * 120)]
    seen, expected = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        rest = bytes(b for k, b in enumerate(data) if k not in gone)
        spans = sum(k - 1 not in gone for k in gone)
        expected[i] = (len(data), len(gone), spans, hashlib.sha256(rest).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in cut_repeats(frame(spark, rows)).collect()}
    assert got == expected


def test_odd_ids_and_empty_table(spark):
    rows = [(None, "z" * 150), (1, "z" * 150), (1, "z" * 150), (2, None)]
    got = sorted((r.doc_id or 0, r.n_removed) for r in cut_repeats(frame(spark, rows)).collect())
    assert got[-1] == (2, 0) and (1, 150) in got
    assert cut_repeats(frame(spark, [])).count() == 0
