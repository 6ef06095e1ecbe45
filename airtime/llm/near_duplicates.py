"""Groups near-duplicate documents with b-bit MinHash signatures and confirms every link exactly.

1. Each text becomes the set of its word shingles; texts with equal sets form
   one class and are handled once.
2. A class gets ``BANDS * ROWS`` minima. Each band of minima is a bucket key;
   of the minima themselves only the low ``BITS`` bits are kept, packed.
3. Classes that share a bucket are candidates. Their packed signatures give an
   estimate of the similarity, corrected for equal low bits of different
   minima; pairs far below the threshold go no further.
4. The rest is confirmed on the full sets, and confirmed links are joined to
   connected components.

A bucket with very many members is never paired with itself. Its members are
compared with two pivots. Then only pairs that still lie in different
components can matter: in small buckets each is compared, in large ones those
that share one of their rarest shingles.

Two documents exactly at the similarity of 0.8 miss all buckets with a
probability below 1 in 100,000.

Defined results: a text without words is linked with nothing; rows that share
a ``doc_id`` count as one document; rows without a ``doc_id`` stand alone and
are kept; an empty table gives no rows; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.corpus import read_table, small_side, stored
from airtime.llm.words import hashed_words, mix, shingles
from airtime.operators.components import connected_components

#: Minima per band and bands per signature.
ROWS, BANDS = 5, 30
#: Low bits kept of each minimum.
BITS = 2
#: Standard errors by which an estimate may fall short of the threshold.
MARGIN = 5.0
#: Members up to which a bucket's open pairs are compared directly.
PAIRED = 50
#: Elements of a set hashed at a time.
BLOCK = 1024

_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(0, 1 << 31, (ROWS * BANDS, 1)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 1 << 32, (ROWS * BANDS, 1)).astype(np.uint32)

_LONGS = -(-ROWS * BANDS // 64)
PRINTS = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature array<long>"


def minima(elements: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of 64-bit elements."""
    low = (elements >> np.uint64(32)).astype(np.uint32)
    out = None
    for k in range(0, len(low), BLOCK):
        hashed = _FACTORS * low[None, k : k + BLOCK]
        hashed += _OFFSETS
        least = hashed.min(axis=1)
        out = least if out is None else np.minimum(out, least)
    return out


def packed_signatures(least: np.ndarray) -> np.ndarray:
    """Low bits of the minima (one row per set) as ``BITS`` planes of ``_LONGS`` 64-bit integers."""
    planes = []
    for bit in range(BITS):
        plane = np.zeros((len(least), _LONGS * 64), np.uint8)
        # The lowest bits of a product depend on few bits of its factors.
        plane[:, : least.shape[1]] = (least >> np.uint32(8 + bit)) & 1
        planes.append(np.packbits(plane, axis=1, bitorder="little").view("<i8"))
    return np.concatenate(planes, axis=1)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band; different bands never share a key on purpose."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(least), 1))
    grouped = least.reshape(len(least), BANDS, ROWS).astype(np.uint64)
    for k in range(ROWS):
        keys = mix(keys + grouped[:, :, k])
    return keys.view(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1]
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * width, pa.array(rows.ravel()))


def _fingerprints(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit sums over each set."""
    a = np.array([x.sum(dtype=np.uint64) for x in sets], np.uint64)
    b = np.array([mix(x).sum(dtype=np.uint64) for x in sets], np.uint64)
    return a.view(np.int64), b.view(np.int64)


def set_prints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """For each document: size and fingerprint of its shingle set, bucket keys and packed signature."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text")):
                sets = shingles(words, shingle_words)
                least = np.zeros((len(sets), ROWS * BANDS), np.uint32)
                for k, elements in enumerate(sets):
                    if len(elements):
                        least[k] = minima(elements)
                a, b = _fingerprints(sets)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(words.first, words.last - words.first),
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array(a),
                        pa.array(b),
                        _lists(band_keys(least)),
                        _lists(packed_signatures(least)),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(prints, PRINTS)


def full_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, elements``: the sorted shingle hashes of each document."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text")):
                found = shingles(words, shingle_words)
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                elements = pa.array(np.concatenate(found).view(np.int64))
                ids = batch.column("doc_id").slice(words.first, words.last - words.first)
                yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(ends, elements)], ["doc_id", "elements"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(sets, "doc_id long, elements array<long>")


def similarity_estimate(a: Column, b: Column) -> Column:
    """Similarity of two sets from their packed signatures.

    Different minima agree in all kept bits with probability ``2 ** -BITS``,
    which is taken out of the share of agreeing positions.
    """
    differ = F.lit(0)
    for k in range(_LONGS):
        planes = [a[bit * _LONGS + k].bitwiseXOR(b[bit * _LONGS + k]) for bit in range(BITS)]
        any_plane = planes[0]
        for plane in planes[1:]:
            any_plane = any_plane.bitwiseOR(plane)
        differ = differ + F.bit_count(any_plane)
    agree, chance = 1 - differ / float(ROWS * BANDS), 2.0**-BITS
    return (agree - chance) / (1 - chance)


def _may_link(percent: int) -> Column:
    """Whether sizes and signatures of ``x`` and ``y`` leave a chance for the threshold."""
    s = percent / 100
    agree = s + (1 - s) * 2.0**-BITS
    error = (agree * (1 - agree) / (ROWS * BANDS)) ** 0.5 / (1 - 2.0**-BITS)
    sizes = 100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles")
    return sizes & (similarity_estimate(F.col("x.signature"), F.col("y.signature")) >= s - MARGIN * error)


def confirmed_links(docs: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of documents whose full sets reach the threshold."""
    ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = stored(full_sets(docs.join(small_side(ends), "doc_id", "left_semi"), shingle_words))
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("of_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("of_b")), "b"
    )
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return both.where(100 * common >= percent * union).select("a", "b")


def pairs_by_rare_elements(docs: DataFrame, placed: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Every pair ``a, b`` in different components of ``placed`` that can reach the threshold.

    With the elements of all sets in one order, rarest first, two similar sets
    share one of their first elements, and enough elements follow it in both.
    Members of a large group that differ too much from the rest begin with
    elements of their own and so meet nobody.
    """
    sets = full_sets(docs.join(small_side(placed), "doc_id", "left_semi"), shingle_words)
    elements = stored(sets.select("doc_id", F.explode("elements").alias("element")))
    ordered = (
        elements.join(elements.groupBy("element").agg(F.count("*").alias("uses")), "element")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("uses", "element"))).alias("elements"))
        .withColumn("n", F.size("elements"))
    )
    first = F.slice("elements", F.lit(1), F.floor((100 - percent) * F.col("n") / 100).cast("int") + 1)
    heads = ordered.select("doc_id", "n", F.posexplode(first).alias("at", "head")).where("head.uses > 1")
    heads = stored(heads.select("doc_id", "n", (F.col("n") - F.col("at")).alias("left"), "head.element").join(placed, "doc_id"))
    common = F.least("x.left", "y.left")
    return (
        heads.alias("x")
        .join(
            heads.alias("y"),
            (F.col("x.element") == F.col("y.element"))
            & (F.col("x.component") != F.col("y.component"))
            & (F.col("x.doc_id") < F.col("y.doc_id"))
            & (100 * common >= percent * (F.col("x.n") + F.col("y.n") - common)),
        )
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    )


def near_duplicate_classes(docs: DataFrame, prints: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``set_a, set_b, n_shingles, component_id`` of every different non-empty set."""
    classes = stored(
        prints.where("doc_id is not null and n_shingles > 0")
        .groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"), F.any_value("signature").alias("signature"))
    )
    slots = classes.select("doc_id", F.explode("bands").alias("bucket"))
    # The smallest member is the same in most buckets of a group, the other pivot differs from bucket to bucket.
    shared = slots.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.min("doc_id").alias("first"),
        F.min_by("doc_id", F.xxhash64("bucket", "doc_id")).alias("other"),
    )
    members = stored(slots.join(shared.where("members > 1"), "bucket"))

    signatures = classes.select("doc_id", "n_shingles", "signature")
    tried = stored(
        members.select("doc_id", F.explode(F.array("first", "other")).alias("pivot"))
        .where("doc_id <> pivot")
        .select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b"))
        .distinct()
        .join(signatures.alias("x"), F.col("a") == F.col("x.doc_id"))
        .join(signatures.alias("y"), F.col("b") == F.col("y.doc_id"))
        .where(_may_link(percent))
        .select("a", "b")
    )
    stars = connected_components(confirmed_links(docs, tried, shingle_words, percent), stored)

    # Only links between different components can still change anything.
    placed = members.join(stars, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members")
    )
    open_slots = stored(placed.join(mixed.where("low < high").select("bucket", "members"), "bucket"))
    few = open_slots.where(F.col("members") <= PAIRED).join(signatures, "doc_id")
    many = stored(open_slots.where(F.col("members") > PAIRED).select("doc_id", "component").distinct())
    across = (F.col("x.component") != F.col("y.component")) & (F.col("x.doc_id") < F.col("y.doc_id"))
    late = (
        few.alias("x")
        .join(few.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & across & _may_link(percent))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .union(pairs_by_rare_elements(docs, many, shingle_words, percent))
        .distinct()
        .join(tried, ["a", "b"], "left_anti")
    )
    late_links = confirmed_links(docs, stored(late), shingle_words, percent)
    components = connected_components(stars.toDF("a", "b").union(late_links), stored)
    return classes.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked if their sets of ``shingle_words``-word shingles share
    at least ``percent`` per cent of their union. ``component_id`` is the
    smallest ``doc_id`` reachable over links; that document is kept.
    """
    prints = stored(set_prints(docs, shingle_words))
    classes = near_duplicate_classes(docs, prints, shingle_words, percent)
    component = F.coalesce("component_id", "doc_id")
    return prints.join(classes, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents with their own columns, one of each group of near duplicates."""
    gone = stored(near_duplicate_groups(docs, **options).where("not kept").select("doc_id"))
    return docs.join(small_side(gone), "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=2)
