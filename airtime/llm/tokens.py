"""Writes token ids as compressed, searchable shards and reads them back.

Documents are sorted by ``doc_id`` over all tasks, encoded, closed with an end
id and packed into shards. A shard is one Parquet file with one row: the ids
of its documents as a wavelet matrix, and each document's id and length. Spark
writes and commits the files, so any store that Spark can write will do and a
lost executor leaves no partial shard.

Defined results: a null text encodes as an empty one; rows that repeat a
``doc_id`` are separate documents next to each other; null ids come first; a
document longer than a shard gets a shard of its own; an empty table writes no
shard and reads back as no rows.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from airtime.llm.corpus import read_table, shared_path
from airtime.llm.wavelet import WaveletMatrix

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
#: A shard closes with the document that reaches this many ids.
SHARD_TOKENS = 2_000_000
#: Characters encoded at a time, and words whose ids are remembered (some 200 MB).
CHUNK_CHARS, KNOWN_WORDS = 4_000_000, 1_000_000
#: New words encoded at a time: the tokenizer needs some 500 bytes for each while it works.
LEARNED_WORDS = 10_000
#: Marks behind a word that the tokenizer always cuts off.
MARKS = string.punctuation

SHARDS = "part int, shard int, n_tokens long, doc_ids array<long>, lengths array<int>, ids binary"


class TextEncoder:
    """Encodes whole texts with a byte-level tokenizer, each different word once.

    The tokenizer never joins characters across a single space between two
    visible characters, nor across the end of a line. So the ids of a text are
    those of its words, each with the space or the newlines before it. Words
    recur, so most ids come from a dictionary; its keys leave out the space.
    """

    BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)|(?<=\S)(?=\n+\S)")

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.levels = max(vocabulary.values()).bit_length()
        self.opens_word = np.zeros(1 << self.levels, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith(("Ġ", "Ċ"))]] = True
        self.newline = len(self._encoded("\n"))
        self.added = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.known: dict[str, bytes] = {}

    def _encoded(self, text: str) -> np.ndarray:
        # This call leaves out the character positions of tokens, which take as long as the ids.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _ids(self, text: str) -> bytes:
        return self._encoded(text).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encodes new words in texts of many words; an id with a leading space or newline opens each."""
        new, parts = [], []  # "word," and "word." take the ids of "word"
        for word in words:
            if word.isalpha():
                new.append(word)
                continue
            visible = word.lstrip("\n")
            if not visible or visible[0].isspace() or visible[-1].isspace():
                continue
            start = max(len(word) - len(visible) - 1, 0)
            if start and visible.startswith(self.added):  # the newlines before an added token stay in one piece
                continue
            bare = visible.rstrip(MARKS)
            end = len(word) - len(visible) + len(bare) if bare.isalpha() else len(word)
            if end - start < len(word):
                parts.append((word, word[:start], word[start:end], word[end:]))
            else:
                new.append(word)
        new += {bare for _, _, bare, _ in parts}.difference(self.known, words)
        for k in range(0, len(new), LEARNED_WORDS):
            some = new[k : k + LEARNED_WORDS]
            ids = self._encoded(f" {' '.join(some)}".replace(" \n", "\n"))
            cuts = (np.flatnonzero(self.opens_word[ids]) * 4).tolist() + [ids.size * 4]
            data = ids.tobytes()
            self.known.update(zip(some, (data[a:b] for a, b in zip(cuts, cuts[1:])), strict=True))
        around = {x: self._ids(x) for x in {x for _, lines, _, marks in parts for x in (lines, marks)}}
        self.known.update((w, around[lines] + self.known[bare] + around[marks]) for w, lines, bare, marks in parts)

    @staticmethod
    def _cut(text: str) -> str:
        """A text that follows a newline, with a space between all words. Other white space leaves empty words, or words that end in it."""
        cut = f"\n{text}".replace("\n", " \n")
        if "\n \n" in cut:  # newlines in a row stay together; matches overlap, so it takes two passes
            cut = cut.replace("\n \n", "\n\n").replace("\n \n", "\n\n")
        return cut[1:]

    def _with_odd_spaces(self, text: str) -> bytes:
        """The ids of a text with runs of white space, cut only where the tokenizer does."""
        first, *words = self.BETWEEN_WORDS.split(text)
        rest = (self.known.get(w) or self._ids(w if w[0] == "\n" else f" {w}") for w in words)
        return self._ids(first) + b"".join(rest)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        bodies = [t.rstrip(" \t\r\n") for t in texts]  # white space at the end has ids of its own
        words = pc.split_pattern(pa.array(map(self._cut, bodies), pa.large_string()), " ")
        numbered = words.flatten().dictionary_encode()
        different, number = numbered.dictionary.to_pylist(), numbered.indices.to_numpy()
        pa.default_memory_pool().release_unused()  # else the process keeps what cutting the texts took
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self._learn(set(different).difference(self.known))
        known = [self.known.get(w, b"") for w in different]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        lengths = sizes[number]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        from_known = np.repeat((np.cumsum(sizes) - sizes)[number] - ends[:-1], lengths) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(known), "<u4")[from_known]
        unknown = np.concatenate(([0], np.cumsum(lengths == 0)))
        bounds = words.offsets.to_numpy()
        odd = np.diff(unknown[bounds]) > 0
        for text, body, start, end, by_itself in zip(texts, bodies, ends[bounds[:-1]] + self.newline, ends[bounds[1:]], odd):
            if by_itself or text[0] == "\n":
                yield self._with_odd_spaces(text)
            else:
                yield ids[start:end].tobytes() + (self._ids(text[len(body) :]) if text != body else b"")


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


def chunks(texts: Iterable[str | None], max_chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """The texts in lists of bounded length; null counts as empty."""
    held, chars = [], 0
    for text in texts:
        held.append(text or "")
        chars += len(held[-1])
        if chars >= max_chars:
            yield held
            held, chars = [], 0
    if held:
        yield held


def write_token_shards(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encodes ``doc_id, text`` and writes the shards, in order of ``doc_id``, to the new folder ``path``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = pa.schema(
        [
            ("part", pa.int32()),
            ("shard", pa.int32()),
            ("n_tokens", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int32())),
            ("ids", pa.binary()),
        ]
    )
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = _encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        doc_ids, encoded, size = [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            matrix = WaveletMatrix.build(ids.astype(np.uint16) if encoder.levels <= 16 else ids, encoder.levels)
            row = [[part], [shard], [ids.size], [doc_ids], [[len(x) // 4 for x in encoded]], [matrix.to_bytes()]]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            numbers = iter(batch.column("doc_id").to_pylist())
            for texts in chunks(x.as_py() for x in batch.column("text")):
                for ids in encoder.encode(texts):
                    doc_ids.append(next(numbers))
                    encoded.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= shard_tokens:
                        yield close()
                        shard, doc_ids, encoded, size = shard + 1, [], [], 0
        if encoded:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(pack, SHARDS)
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the shards.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    out = "part int, shard int, doc_id long, offset long, n_tokens long, ids_crc32 long"

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, shard, doc_ids, lengths, data = (batch.column(c)[row] for c in range(5))
                ids = WaveletMatrix.from_bytes(data.as_buffer()).values().astype("<u4", copy=False)
                lengths = lengths.values.to_numpy().astype(np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[b - n : b]) for b, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(sums), part.as_py(), np.int32)),
                        pa.array(np.full(len(sums), shard.as_py(), np.int32)),
                        doc_ids.values,
                        pa.array(ends - lengths),
                        pa.array(lengths),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["part", "shard", "doc_id", "offset", "n_tokens", "ids_crc32"],
                )

    shards = spark.read.schema(SHARDS).parquet(path)
    before = lambda window: F.coalesce(F.sum("n_tokens").over(window.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    parts = parts.select("part", before(W.orderBy("part")).alias("part_start"))
    inside = shards.select("part", "shard", before(W.partitionBy("part").orderBy("shard")).alias("shard_start"))
    starts = inside.join(parts, "part")
    docs = shards.select("part", "shard", "doc_ids", "lengths", "ids").mapInArrow(unpack, out)
    start = F.col("part_start") + F.col("shard_start") + F.col("offset")
    return docs.join(starts, ["part", "shard"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_shards(
    spark: SparkSession, tables_dir: str, path: str | None = None, docs: DataFrame | None = None
) -> DataFrame:
    """Encodes all documents to shards in a new shared folder and reports them as read back."""
    path = path or shared_path(spark, "token-shards")
    write_token_shards(read_table(spark, tables_dir, "documents") if docs is None else docs, path, default_tokenizer())
    return read_token_shards(spark, path)
