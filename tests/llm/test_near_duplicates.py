"""Near-duplicate groups against all pairs of full sets."""

from __future__ import annotations

import pytest

from airtime.llm import near_duplicates as nd
from tests.llm.conftest import frame


def expected(rows, size, percent=80):
    sets, group = {}, {i: i for i, _ in rows}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        whole = {tuple(words)} if words else set()
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or whole
    root = lambda i: i if group[i] == i else root(group[i])
    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


@pytest.mark.parametrize("size", [2, 5])
@pytest.mark.parametrize("paired", [50, 2])
def test_groups_equal_all_pairs(spark, corpus, size, paired, monkeypatch):
    monkeypatch.setattr(nd, "PAIRED", paired)  # 2: nearly every bucket goes by its rarest elements
    got = {r[0]: tuple(r)[1:] for r in nd.near_duplicate_groups(frame(spark, corpus), size).collect()}
    assert got == expected(corpus, size)


def test_null_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "a b c"), (9, "a b c")]
    got = nd.near_duplicate_groups(frame(spark, rows), 2).collect()
    assert [r.kept for r in got if r.doc_id is None] == [True, True]
    assert {(r.doc_id, r.component_id, r.kept) for r in got if r.doc_id} == {(4, 4, True), (9, 4, False)}
    assert nd.near_duplicate_groups(frame(spark, [])).count() == 0
    docs = frame(spark, rows)
    assert nd.without_near_duplicates(docs).columns == docs.columns
