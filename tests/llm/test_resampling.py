"""Resampling against the same scores computed text by text."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

from airtime.llm import resampling
from airtime.llm.resampling import resample, resampled_documents, run_hashes
from tests.llm.conftest import DOCS, frame

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> tuple[int, list[int]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def expected(rows, target):
    s = Counter(b for _, text in rows for b in features(text)[1])
    t = Counter(b for text in target for b in features(text)[1])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    gain = lambda b: floor(1000 * log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    scored = []
    for doc_id, text in rows:
        words, buckets = features(text)
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, words, len(buckets), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))))
    long_enough = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(long_enough[: 25 * len(long_enough) // 100])}
    return sorted((*r, ranks.get(r[0])) for r in scored)


def test_equals_plain_scores(spark, corpus):
    target = [text for _, text in corpus[10:14]] + [None, "", "日本 word"]
    benchmark = spark.createDataFrame([(text,) for text in target], "text string")
    got = resample(frame(spark, corpus), benchmark).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == expected(corpus, target)
    docs = frame(spark, corpus)
    kept = resampled_documents(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in expected(corpus, target) if r[-1]}


def test_blocks_do_not_change_runs(monkeypatch):
    text = ("Ab,c\tdé " * 50 + "x" * 40 + " end").encode()
    for longest in (1, 2, 3):
        runs = lambda: sorted(h for _, hashes in run_hashes(text, longest) for h in hashes)
        monkeypatch.setattr(resampling, "BLOCK", 1 << 20)
        whole = runs()
        monkeypatch.setattr(resampling, "BLOCK", 3)
        assert runs() == whole


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    long = " ".join(f"w{k}" for k in range(30))
    docs = frame(spark, [(None, long), (1, long), (1, long), (2, None)])
    benchmark = docs.select("text").limit(0)
    ranked = resample(docs, benchmark, percent=100).collect()
    assert sorted(r["rank"] for r in ranked if r["rank"]) == [1, 2, 3]
    assert resample(spark.createDataFrame([], DOCS), benchmark).count() == 0
