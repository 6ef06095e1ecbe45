"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from airtime.llm import spelling
from airtime.llm.spelling import near_words, spelling_variants, word_counts
from tests.llm.conftest import DOCS, frame


def edits(word: str, letters: str) -> set[str]:
    out = set()
    for k in range(len(word) + 1):
        out |= {word[:k] + x + word[k:] for x in letters}
        if k < len(word):
            out |= {word[:k] + word[k + 1 :]} | {word[:k] + x + word[k + 1 :] for x in letters}
    return out - {word}


def expected(counts: dict) -> list[tuple]:
    letters = "".join({x for word in counts for x in word})
    near = {word: [x for x in edits(word, letters) if x in counts] for word in counts}
    form = {}
    for word, others in near.items():
        if others and counts[best := min(others, key=lambda x: (-counts[x], x))] >= 5 * counts[word]:
            form[word] = best
    rows = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        best = form.get(word)
        rows.append((word, best, root, n, len(near[word]), counts.get(best)))
    return sorted(rows)


def test_equals_all_pairs(spark, monkeypatch):
    """Words over a few letters, so that many are one edit apart, doubled letters among them."""
    pick = random.Random(6)
    words = ["".join(pick.choices("aabé", k=pick.randint(6, 8))) for _ in range(400)]
    text = [word for word in words for _ in range(5 ** pick.randint(0, 4))]
    pick.shuffle(text)
    docs = frame(spark, [(k, " ".join(text[k::40]).upper().replace("É", "é")) for k in range(40)] + [(99, None), (98, "")])
    monkeypatch.setattr(spelling, "HELD_WORDS", 100)
    monkeypatch.setattr(spelling, "BLOCK", 1000)
    counts = {word: n for word, n in Counter(text).items() if n >= 5}
    got = sorted(map(tuple, spelling_variants(docs).collect()), key=lambda r: r[0])
    assert got == expected(counts)
    assert any(r[2] not in (r[0], r[1]) for r in got), "no chain of forms was tested"


def test_words_are_whole_runs_of_letters(spark, corpus):
    text = "Straße-straßE naïve_NAÏVE lettersłonger don't 日本 ×÷éÿÀA"
    runs = Counter(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)))
    got = word_counts(frame(spark, [(1, text)]), min_length=1, min_count=1)
    assert {r.word: r.n for r in got.collect()} == runs


def test_doubled_letters_are_one_edit(spark):
    words = spark.createDataFrame([("balloon", 9), ("baloon", 50), ("ballooon", 7)], "word string, n long")
    got = {r.word: (r.n_near, r.near and r.near.word) for r in near_words(words).collect()}
    assert got == {"balloon": (2, "baloon"), "baloon": (1, "balloon"), "ballooon": (1, "balloon")}


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], DOCS)).count() == 0
