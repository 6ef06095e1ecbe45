"""Draws documents that resemble a target collection, by importance resampling over hashed word runs.

Words are found without a regular expression: one 256-byte table lower-cases
A-Z and blanks every separator of the UTF-8 text, and ``bytes.split`` cuts it.
The hash of a run of words seeds the hash of the run that is one word longer.
Counters add up how often each of ``BUCKETS`` hash buckets occurs in the corpus
and in the target; the logarithm of the ratio is the bucket's gain.

A document weighs the mean gain of its runs. With a random number from an
extreme-value distribution added to each weight, the highest sums are a sample
without replacement in which likelier documents are drawn more often. The random
numbers are hashes of ``doc_id``, so a rerun draws the same documents.

Defined results: null counts as an empty text, which weighs 0; rows that share a
``doc_id`` get the same random number; an empty target favours rare buckets; an
empty table gives no rows; other columns are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import repeat
from math import floor, log
from operator import mod
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.corpus import checkpointed, read_table, small_side, stored
from airtime.operators.ranking import exact_ranks

#: Hash buckets, and the longest run of words that is a feature.
BUCKETS, LONGEST_RUN = 10_000, 2
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
#: Share of the others that is drawn, in per cent.
PERCENT = 25
SEED = 7
#: Bytes of a text whose words are in memory at once.
BLOCK = 1 << 20

#: Digits, a-z and all bytes of non-ASCII characters stay; A-Z become a-z; the rest separates words.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256)
)

SCORES = "doc_id long, n_words long, n_features long, weight long, score long"


def _blocks(text: bytes) -> Iterator[bytes]:
    """Pieces of about ``BLOCK`` bytes, cut at blanks."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + BLOCK)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def run_hashes(text: bytes, longest: int = LONGEST_RUN) -> Iterator[tuple[int, list[int]]]:
    """``(words in a run, hashes of such runs)``, once per run length and block of the text.

    The hash of a run is the CRC-32 of its words joined by one blank.
    """
    carried: list[bytes] = []
    for block in _blocks(text.translate(_WORD_BYTES)):
        words = carried + block.split()
        hashes = list(map(crc32, words))
        yield 1, hashes[len(carried) :]
        followers = [b" " + word for word in words]
        for more in range(1, longest):
            hashes = list(map(crc32, followers[more:], hashes))
            yield more + 1, hashes[max(0, len(carried) - more) :]
        carried = words[max(0, len(words) - longest + 1) :]


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (value.as_py() or b"" for value in column.cast(pa.large_binary()))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> Counter:
    """How often each bucket occurs in all texts: at most ``buckets`` numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in _texts(batch.column("text")):
                for _, hashes in run_hashes(text, longest):
                    found.update(map(mod, hashes, repeat(buckets)))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.int64())], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket int, n long")
    return Counter({r.bucket: r.n for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()})


def bucket_gains(corpus: Counter, target: Counter, buckets: int = BUCKETS) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus."""
    of_corpus, of_target = corpus.total() + buckets, target.total() + buckets
    return [
        floor(1000 * log((target[b] + 1) * of_corpus / ((corpus[b] + 1) * of_target))) for b in range(buckets)
    ]


def scored_documents(docs: DataFrame, gains: list[int], longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""

    def noise(doc_id: int | None) -> int:
        drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return floor(-1000 * log(-log((drawn + 0.5) / 4294967296)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), _texts(batch.column("text"))):
                words = features = gain = 0
                for size, hashes in run_hashes(text, longest):
                    words += len(hashes) if size == 1 else 0
                    features += len(hashes)
                    gain += sum(map(gains.__getitem__, map(mod, hashes, repeat(len(gains)))))
                weight = gain // features if features else 0
                rows.append((doc_id, words, features, weight, weight + noise(doc_id)))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["doc_id", "n_words", "n_features", "weight", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, SCORES)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document with its ``weight``, ``score`` and, if drawn, its ``rank`` from 1.

    Drawn are the ``percent`` per cent highest scores among documents with at
    least ``min_words`` words; ties go to the smaller ``doc_id``.
    """
    scored = stored(scored_documents(docs, bucket_gains(bucket_counts(docs), bucket_counts(target))))
    drawn = scored.where(F.col("n_words") >= min_words).count() * percent // 100
    too_short = F.col("n_words") < min_words
    ranked = exact_ranks(scored, [], [too_short, F.col("score").desc(), F.col("doc_id")], checkpointed)
    return ranked.withColumn("rank", F.when(~too_short & (F.col("rank") <= drawn), F.col("rank"))).drop("group_size")


def resampled_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents with their own columns."""
    drawn = checkpointed(resample(docs, target, **options).where("rank is not null").select("doc_id").distinct())
    return docs.join(small_side(drawn), "doc_id", "left_semi").select(docs.columns)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document resembles the benchmark items, and the quarter drawn by it."""
    ranked = resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
