"""Token shards: the wavelet matrix against plain arrays, and exact round trips through the files."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtime.llm.tokens import TextEncoder, default_tokenizer, read_token_shards, write_token_shards
from airtime.llm.wavelet import WaveletMatrix


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
def test_wavelet_matrix_answers_like_an_array(size):
    values = np.random.default_rng(size).integers(0, 50, size).astype(np.uint16)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values, 6).to_bytes())
    assert matrix.values().tolist() == values.tolist()
    for at in range(0, size, 37):
        assert matrix.access(at) == values[at]
    for value in (0, 7, 49, 63):
        where = np.flatnonzero(values == value)
        assert matrix.count(value) == len(where)
        assert matrix.count(value, size // 3, size // 2) == (values[size // 3 : size // 2] == value).sum()
        assert [matrix.select(value, k) for k in range(0, len(where), 9)] == where[::9].tolist()
        with pytest.raises(IndexError):
            matrix.select(value, len(where))


@pytest.fixture(scope="module")
def encoder():
    with open(default_tokenizer(), encoding="utf-8") as file:
        return TextEncoder(file.read())


PIECES = ["the", "don't", " ", "  ", "\n", "\t", "\x1f", "\xa0", " ", "é", "12", "!?", "'s", "<|endoftext|>", "日本", "🙂", "Ġ", "\x00"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES) | st.text(max_size=3), max_size=12).map("".join), max_size=4))
def test_cached_words_encode_like_whole_texts(encoder, texts):
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == expected


def test_white_space_beside_words_marks_and_added_tokens(encoder):
    spaces, words = ["\n", "\n\n", "\n\n\n", " \n", "\n ", "\r\n", "\t", "  "], ["red", "<|endoftext|>", "***", "'s", "\x1f", "é."]
    texts = [f"{a}{space}{b}" for space in spaces for a in ["", *words] for b in ["", *words]]
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == expected


def test_words_are_encoded_once_whatever_marks_and_lines_surround_them(monkeypatch):
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    list(encoder.encode(["one red blue\nred\nblue\none"]))
    text, seen, encoded = "one red*** blue$$$\nred%%% blue.\nblue, red", [], encoder._encoded
    monkeypatch.setattr(encoder, "_encoded", lambda x: (seen.append(x), encoded(x))[1])
    (ids,) = encoder.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert not [x for x in seen if any(c.isalpha() for c in x)]


def test_many_new_words_never_reach_the_tokenizer_at_once(monkeypatch):
    """It needs far more memory than the words themselves while it works."""
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    text, sizes, encoded = " ".join(f"w{k}\nv{k}," for k in range(30_000)), [], encoder._encoded
    monkeypatch.setattr(encoder, "_encoded", lambda x: (sizes.append(len(x.split())), encoded(x))[1])
    (ids,) = encoder.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert max(sizes) <= 10_000


def expected_rows(encoder, rows):
    out, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_round_trip_over_many_shards_and_odd_rows(spark, encoder, tmp_path):
    rows = [(i * 7919 % 1000, f"Document {i}  has\n{i % 13} lines . " * (i % 5)) for i in range(300)]
    rows += [(None, "no id"), (5000, None), (5001, ""), (5002, "twice"), (5002, "twice"), (-3, "long words " * 20_000)]
    docs = spark.createDataFrame([(a, b, "x", 1) for a, b in rows], "doc_id long, text string, ids string, part int")
    path = os.path.join(tmp_path, "shards")
    write_token_shards(docs.repartition(5), path, default_tokenizer(), shard_tokens=500)
    got = [tuple(r) for r in read_token_shards(spark, path).collect()]
    assert sorted(got, key=lambda r: r[1]) == expected_rows(encoder, rows)


def test_empty_table(spark, tmp_path):
    path = os.path.join(tmp_path, "shards")
    write_token_shards(spark.createDataFrame([], "doc_id long, text string"), path, default_tokenizer())
    assert read_token_shards(spark, path).count() == 0
