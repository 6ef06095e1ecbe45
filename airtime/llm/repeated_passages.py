"""Removes passages that stand earlier in the corpus, found by sorting suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier:
in a document with a smaller id, or earlier in the same one.

1. Exact copies of whole documents are settled by their checksums.
2. Every ``LENGTH``-byte string has a leading token, the smallest hash of the
   short runs inside it; equal strings have equal tokens. Only tokens that occur
   twice or more can belong to a repeated string.
3. Neighbouring suffixes mostly share their token. Such a stretch travels as one
   row with the text that its strings cover. The rows are range-partitioned by
   token and place, at splitters that Spark samples, and sorted in each bucket.
   Places are part of the range, so one very common passage is split over many
   buckets.
4. Each bucket looks through its strings in order; one that came before in the
   same bucket is a repeat. Tokens at the edges of a bucket may go on in the next
   one, so the strings first met there are compared across buckets.

Defined results: null counts as an empty text; rows without an id come before
all others; rows that repeat an id and a text are one document; an empty table
gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.corpus import read_table, small_side, stored
from airtime.llm.words import run_hashes, text_buffers

LENGTH = 100
#: Bytes of the short runs that landmarks are chosen from.
RUN = 32
#: Numbers in lists that may be sent to every executor (32 MB).
BROADCAST_NUMBERS = 4_000_000
#: Strings that travel in one row.
STRETCH = 128

FOUND_NAMES = ["token", "string", "doc", "at", "size"]


def _sliding(x: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over each ``width`` neighbours, from ones of half the width."""
    size = 1
    while 2 * size <= width:
        x, size = choose(x[:-size], x[size:]), 2 * size
    return choose(x[: len(x) - (width - size)], x[width - size :]) if width > size else x


def landmarks(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of a text: the landmark of each ``LENGTH``-byte string, and of each short run that is one, its hash."""
    if len(text) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    runs, width = run_hashes(text, RUN), LENGTH - RUN + 1
    least = _sliding(runs, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return least, runs[_sliding(np.concatenate((edge, least, edge)), width, np.maximum) == runs]


def _texts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    data, offsets = text_buffers(batch.column("text"))
    return (data[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()))


def _lists(found: list[np.ndarray], kind: type) -> pa.Array:
    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*found, np.zeros(0, kind)]).astype(kind)))


def _landmark_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [landmarks(text)[1].view(np.int64) for text in _texts(batch)]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), _lists(found, np.int64)], ["doc", "marks"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token, place and text of every stretch of suffixes that share a repeated token."""
    for batch in batches:
        tokens, docs, starts, texts, held = [], [], [], [], 0
        for doc, marks, text in zip(batch.column("doc").to_pylist(), batch.column("marks"), _texts(batch)):
            least = landmarks(text)[0].view(np.int64)
            new = np.ones(len(least), bool)
            new[1:] = least[1:] != least[:-1]
            first = np.flatnonzero(new)
            counts = np.diff(np.append(first, len(least)))
            shared = np.isin(least[first], marks.values.to_numpy())
            for at, n in zip(first[shared].tolist(), counts[shared].tolist()):
                for k in range(at, at + n, STRETCH):
                    end = min(k + STRETCH, at + n)
                    tokens.append(least[at])
                    docs.append(doc)
                    starts.append(k)
                    texts.append(text[k : end + LENGTH - 1].tobytes())
                    held += len(texts[-1])
                    if held > 4_000_000:
                        yield _stretch_batch(tokens, docs, starts, texts)
                        tokens, docs, starts, texts, held = [], [], [], [], 0
        yield _stretch_batch(tokens, docs, starts, texts)


def _stretch_batch(tokens: list, docs: list, starts: list, texts: list) -> pa.RecordBatch:
    arrays = [pa.array(tokens, pa.int64()), pa.array(docs, pa.int64()), pa.array(starts, pa.int32()), pa.array(texts, pa.binary())]
    return pa.RecordBatch.from_arrays(arrays, ["token", "doc", "at", "text"])


def _runs(doc: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Repeated strings as runs of neighbouring starts."""
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(at)))
    nothing = pa.nulls(len(first), pa.int64())
    return pa.RecordBatch.from_arrays(
        [nothing, nothing, pa.array(doc[first]), pa.array(at[first].astype(np.int32)), pa.array(size.astype(np.int32))], FOUND_NAMES
    )


def _repeats_in_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that came before in the bucket; also the first ones of its outermost tokens, with their hashes."""
    opening = current = None
    seen = np.zeros(0, np.int64)  # strings of the current token so far
    firsts: list[np.ndarray] = []  # and where each of them came first

    def edge(token: int, found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for string, doc, at in found:
            n = len(string)
            arrays = [np.full(n, token), string, doc, at.astype(np.int32), np.ones(n, np.int32)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, arrays)), FOUND_NAMES)

    for batch in batches:
        for part in (batch.slice(k, 2000) for k in range(0, batch.num_rows, 2000)):
            token, doc, at = (part.column(c).to_numpy() for c in ("token", "doc", "at"))
            data, offsets = text_buffers(part.column("text"))
            size = np.diff(offsets) - LENGTH + 1
            row = np.repeat(np.arange(len(size)), size)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            begin = offsets[0]
            strings = run_hashes(data[begin : offsets[-1]], LENGTH)[offsets[row] - begin + inside].view(np.int64)
            of_token, of_doc, of_at = token[row], doc[row], at[row] + inside
            _, first = np.unique(strings, return_index=True)
            repeat = np.ones(len(strings), bool)
            repeat[first] = False
            if token[0] == current:
                repeat[np.isin(strings, seen) & (of_token == current)] = True
            yield _runs(of_doc[repeat], of_at[repeat])

            opening = token[0] if opening is None else opening
            if current is not None and token[-1] != current:
                if current == opening:
                    fresh = ~repeat & (of_token == current)
                    yield from edge(current, [*firsts, (strings[fresh], of_doc[fresh], of_at[fresh])])
                seen, firsts = seen[:0], []
            elif current is None and token[-1] != opening:
                fresh = ~repeat & (of_token == opening)
                yield from edge(opening, [(strings[fresh], of_doc[fresh], of_at[fresh])])
            current = token[-1]
            fresh = ~repeat & (of_token == current)
            firsts.append((strings[fresh], of_doc[fresh], of_at[fresh]))
            seen = np.concatenate((seen, strings[fresh]))
    if current is not None:
        yield from edge(current, firsts)


def _small_lists(df: DataFrame, lists: str) -> DataFrame:
    """``df`` for the small side of a join: broadcast if its lists hold few numbers in all."""
    total = df.agg(F.sum(F.size(lists))).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_NUMBERS else df


def repeated_starts(docs: DataFrame) -> DataFrame:
    """``doc, starts``: runs ``at, size`` of places in each text where strings begin that start earlier in the corpus."""
    marks = docs.mapInArrow(_landmark_rows, "doc long, marks array<long>").select("doc", F.explode("marks").alias("mark"))
    marks = stored(marks)
    # Stored, so that Spark can split the join where one token has very many rows.
    shared = stored(marks.groupBy("mark").agg(F.count("*").alias("uses")).where("uses > 1").select("mark"))
    marked = stored(marks.join(shared, "mark").groupBy("doc").agg(F.collect_set("mark").alias("marks")))
    rows = docs.join(_small_lists(marked, "marks"), "doc").mapInArrow(_stretches, "token long, doc long, at int, text binary")
    order = ["token", "doc", "at"]
    buckets = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(buckets.mapInArrow(_repeats_in_bucket, "token long, string long, doc long, at int, size int"))
    # Of the strings first met at the edges of buckets, only the first of all is new.
    edges = found.where("token is not null")
    earliest = edges.groupBy("token", "string").agg(F.min(F.struct("doc", "at")).alias("earliest"))
    again = edges.join(earliest, ["token", "string"]).where(F.struct("doc", "at") != F.col("earliest"))
    repeats = found.where("token is null").select("doc", "at", "size").union(again.select("doc", "at", "size"))
    return repeats.groupBy("doc").agg(F.collect_list(F.struct("at", "size")).alias("starts"))


def removed_bytes(size: int, at: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which bytes of a text lie in a string that begins in one of the runs."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + runs - 1 + LENGTH, -1)
    return steps.cumsum()[:size] > 0


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, starts, text in zip(batch.column("doc"), batch.column("starts"), _texts(batch)):
            gone = removed_bytes(len(text), *(starts.values.field(c).to_numpy() for c in ("at", "size")))
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rest = text[~gone].tobytes()
            out.append((doc.as_py(), int(gone.sum()), spans, rest, hashlib.sha256(rest).hexdigest()))
        names = ["doc", "n_removed", "n_spans", "kept", "kept_sha256"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)], names)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256`` of every document.

    ``kept`` holds the remaining bytes; it is null where the text stays whole.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), "doc_id", text.alias("text"))
    digest = F.sha2(F.col("text").cast("binary"), 256)
    sizes = stored(texts.select("doc", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), digest.alias("digest")))
    originals = sizes.groupBy("digest").agg(F.min("doc").alias("original"), F.count("*").alias("copies"))
    copies = stored(sizes.join(originals.where("copies > 1"), "digest").where("doc > original").select("doc").distinct())
    single = texts.select("doc", "text").join(small_side(copies), "doc", "left_anti")
    if not sizes.groupBy("doc").agg(F.count("*").alias("rows")).where("rows > 1").isEmpty():
        single = single.distinct()
    cut = single.join(_small_lists(stored(repeated_starts(single)), "starts"), "doc").mapInArrow(
        _cut_rows, "doc long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
    copy = F.col("copy").isNotNull() & (F.col("n_bytes") >= LENGTH)
    return (
        sizes.join(copies.withColumn("copy", F.lit(1)), "doc", "left")
        .join(cut, "doc", "left")
        .select(
            "doc_id",
            "n_bytes",
            F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(copy, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
            F.when(copy, F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
            F.when(copy, F.lit(hashlib.sha256(b"").hexdigest())).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
        )
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a checksum of what remains."""
    return cut_repeats(read_table(spark, tables_dir, "documents")).drop("kept")
