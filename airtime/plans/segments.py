"""Customer segments of similar presenter taste, by k-means on vectors of length 1.

Every run on the same table gives the same segments: starting points come from
hashes of customer ids, and sums are taken in whole numbers, which do not depend
on the order of rows or tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Coordinates are summed in units of this size; sums fit for billions of customers.
UNIT = 2.0**-30
#: Passes end when at most this share of customers would still change their segment.
SETTLED = 0.001


def taste_vectors(folded: DataFrame) -> DataFrame:
    """``cust_id, taste``: all columns but the first as one vector of length 1; zeros stay zeros."""
    values = F.array(*[F.col(f"`{c}`").cast("double") for c in folded.columns if c != "cust_id"])
    length = F.sqrt(F.aggregate("taste", F.lit(0.0), lambda total, x: total + x * x))
    scaled = F.transform("taste", lambda x: F.coalesce(F.try_divide(x, F.col("length")), F.lit(0.0)))
    return (
        folded.select("cust_id", values.alias("taste")).withColumn("length", length).select("cust_id", scaled.alias("taste"))
    )


def _tastes(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("taste").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _distances(tastes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every centre, the same whatever rows are in the batch."""
    return np.stack([((tastes - centre) ** 2).sum(axis=1) for centre in centres], axis=1)


def starting_centres(vectors: DataFrame, k: int) -> np.ndarray:
    """Up to ``k`` different customers' vectors, likelier the farther they lie from those chosen before."""
    uniform = (F.pmod(F.xxhash64("cust_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    centres: list[list[float]] = []
    while len(centres) < k:
        apart = F.lit(1.0)
        if centres:
            squares = [
                F.aggregate(
                    F.zip_with("taste", F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda t, x: t + x
                )
                for centre in centres
            ]
            apart = F.least(*squares) if len(squares) > 1 else squares[0]
        drawn = vectors.select("taste", "cust_id", apart.alias("apart")).where("apart > 0")
        found = drawn.agg(F.max_by("taste", F.struct(F.log(uniform) / F.col("apart"), "cust_id"))).first()[0]
        if found is None:
            break
        centres.append(found)
    return np.array(centres, float)


def _moved_centres(vectors: DataFrame, centres: np.ndarray, before: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Mean vector and size of the customers nearest to each centre, and how many were nearest to another one ``before``."""
    k = len(centres)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes, changed = np.zeros(centres.shape, np.int64), np.zeros(k, np.int64), 0
        for batch in batches:
            if batch.num_rows:
                tastes = _tastes(batch)
                nearest = _distances(tastes, centres).argmin(axis=1)
                if before is not None:
                    changed += int((nearest != _distances(tastes, before).argmin(axis=1)).sum())
                np.add.at(sums, nearest, np.rint(tastes / UNIT).astype(np.int64))
                sizes += np.bincount(nearest, minlength=k)
        totals = np.concatenate((sums.ravel(), sizes, [changed]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["place", "total"])

    added = vectors.select("taste").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    totals = np.array([r.total for r in sorted(added.collect())], np.int64)
    sums, sizes, changed = totals[: centres.size].reshape(centres.shape), totals[centres.size : -1], int(totals[-1])
    means = np.where(sizes[:, None] > 0, sums * UNIT / np.maximum(sizes, 1)[:, None], centres)
    return means, sizes, changed


def _farthest(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The vector that lies farthest from all centres."""

    def farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = _distances(_tastes(batch), centres).min(axis=1)
                kept = batch.take(pa.array([int(apart.argmax())]))
                yield pa.RecordBatch.from_arrays([kept["cust_id"], kept["taste"], pa.array([apart.max()])], ["cust_id", "taste", "apart"])

    found = vectors.mapInArrow(farthest, "cust_id long, taste array<double>, apart double")
    return np.array(found.agg(F.max_by("taste", F.struct("apart", "cust_id"))).first()[0], float)


def customer_segments(folded: DataFrame, k: int = 8) -> DataFrame:
    """``cust_id, segment, distance``: each customer's segment from 1, largest first, and the distance to its centre.

    There are fewer than ``k`` segments only if there are fewer different vectors.
    """
    vectors = taste_vectors(folded).checkpoint()
    centres, before = starting_centres(vectors, k), None
    if not len(centres):
        return vectors.select("cust_id", F.lit(1).alias("segment"), F.lit(0.0).alias("distance"))
    while True:
        means, sizes, changed = _moved_centres(vectors, centres, before)
        if not sizes.all():  # a segment lost all customers: start it anew where the others are far
            centres[int(sizes.argmin())] = _farthest(vectors, centres[sizes > 0])
            before = None
        elif before is not None and changed <= SETTLED * sizes.sum():
            break
        else:
            before, centres = centres, means

    # Customers belong to the segment that the last centres were made from.
    number = np.empty(len(centres), np.int64)
    own, own_centres = before, centres
    _, own_sizes, _ = _moved_centres(vectors, own, None)
    number[np.argsort(-own_sizes, kind="stable")] = np.arange(1, len(centres) + 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                tastes = _tastes(batch)
                nearest = _distances(tastes, own).argmin(axis=1)
                distance = np.sqrt(((tastes - own_centres[nearest]) ** 2).sum(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [batch["cust_id"], pa.array(number[nearest].astype(np.int32)), pa.array(distance)], ["cust_id", "segment", "distance"]
                )

    return vectors.mapInArrow(place, "cust_id long, segment int, distance double")
