"""Small corpora with copies, near copies and odd rows."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, source string, label string, item_id int, component_id string, row string, word string"


def frame(spark, rows):
    """Documents with further columns whose names the operators also use."""
    return spark.createDataFrame([(i, text, "a", "x", 1, "y", "z", "w") for i, text in rows], DOCS)


@pytest.fixture(scope="session")
def corpus():
    """Rows of invented words: 60 texts, copies and near copies of some, then odd ones."""
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(1, 7))) for _ in range(300)]
    texts = [pick.choices(words, k=pick.randint(5, 160)) for _ in range(60)]
    for k in range(25):
        near = list(texts[k % 6])
        for _ in range(k % 5 * 2):
            near[pick.randrange(len(near))] = pick.choice(words)
        texts.append(near)
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    odd = [None, "", " \n\t", "One", "one", "a b", "A  B\n", "x" * 3000, "ab " * 2000, "é ß 日本 🙂", "word, " * 40]
    return rows + [(100 + k, t) for k, t in enumerate(odd)]
