"""Secret scans against plain regular expressions on every text, whole and by position."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from airtime.llm.secret_scan import RULES, find_secrets, redacted, running_totals, secret_report, trigram_sets
from tests.llm.conftest import DOCS, frame


def matches(text: str) -> list[tuple]:
    found = [
        (m.start(), order, m.end(), rule.kind)
        for order, rule in enumerate(RULES)
        for m in re.finditer(rule.pattern, text, re.ASCII)
        if len(m[rule.group]) >= rule.min_length
    ]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Texts with credentials that are made up for this test."""
    pick = random.Random(4)
    some = lambda letters, n: "".join(pick.choices(letters, k=n))
    parts = [
        lambda: "password: " + some("abcXYZ019+/", pick.randint(9, 15)),
        lambda: "é API_KEY='" + some("ab=.", 12),
        lambda: "token = secret = abcdefghijklm",
        lambda: "token: secret: abcdefghijklmnop",
        lambda: "passwd" + " " * pick.randint(0, 3) + "=x",
        lambda: "AKIA" + some("AKI9", pick.randint(11, 16)),
        lambda: some("0123456789abcdef", pick.randint(13, 40)),
        lambda: "-----BEGIN RSA PRIVATE KEY-----",
        lambda: "ghp_" + some("aB3", 36),
        lambda: "eyJhbGciOiJI.eyJzdWIiOiIx.abc",
        lambda: "https://me:pw@host.example 🙂",
        lambda: "plain words, nothing secret\n",
        lambda: "Bearer " + some("abc.", 20),
    ]
    rows = [(k, some(" ,;x", 1).join(part() for part in pick.choices(parts, k=pick.randint(1, 12)))) for k in range(300)]
    odd = [None, "", "token", "é" * 10 + "a1" * 9, "AKIA" * 40, "deadbeefdeadbeef " * 3000, "password=" * 5000]
    return rows + [(1000 + k, text) for k, text in enumerate(odd)] + rows[:5]


def test_equals_plain_search_of_every_text(spark, texts):
    got = find_secrets(frame(spark, texts)).collect()
    expected = sorted((k, matches(text or "")) for k, text in texts)
    assert sorted((r.doc_id, [tuple(s) for s in r.secrets]) for r in got) == expected


def test_report(spark, texts, tmp_path):
    frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    by_id = dict(texts)
    for r in secret_report(spark, str(tmp_path)).collect():
        found = matches(by_id[r.doc_id] or "")
        common = [x for x in found if x[3] in ("assign", "access", "hex")]
        listed = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert r.spans == listed(found)
        assert r.base_sha256 == sha256(listed(common).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(x[3] == k for x in common) for k in ("assign", "access", "hex"))


def test_redacted(spark):
    docs = frame(spark, [(1, "é password=abcdefghijkl0123456789abcdef end")])
    masked = find_secrets(docs).join(docs, "doc_id").select(redacted(F.col("text"), F.col("secrets")))
    assert masked.first()[0] == "é [assign] end"


@pytest.mark.parametrize(
    ("pattern", "sets"),
    [
        ("abcd", {("abc", "bcd")}),
        ("(?i:ABC|xyz)[0-9]+", {("abc",), ("xyz",)}),
        ("ab[cd]", {("abc",), ("abd",)}),
        ("abc?d", set()),
        ("(?:abc)+z*", {("abc",)}),
        ("abc|[0-9]+", set()),
    ],
)
def test_trigrams_that_a_pattern_needs(pattern, sets):
    assert {tuple(sorted(s)) for s in trigram_sets(pattern)} == sets


def test_running_totals(spark):
    numbers = [pick % 7 for pick in range(1000)]
    row = spark.createDataFrame([(numbers,)], "x array<long>").select(running_totals(F.col("x")).alias("y")).first()
    assert row.y == [sum(numbers[: k + 1]) for k in range(1000)]


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], DOCS)).count() == 0
