"""Mixes sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis).

Every source gets a target number of words. A source whose target exceeds its
size is taken whole as often as it fits (complete epochs); the rest comes from
a sample in which document ``i`` has the key ``-ln(u_i) / quality_i`` with a
uniform ``u_i``: the documents with the smallest keys are taken until the
target is reached, so better documents are likelier to appear once more.

``u_i`` is a hash of the document, so a rerun takes the same documents.

Everything is a DataFrame expression. A running total over a source that
holds a third of all documents never passes through one task: documents fall
into key ranges, ranges are summed first, and only their sums are
accumulated per source.

Defined results: a null text has size 0; null is a source of its own, sorted
last; documents of size 0 follow their source's epochs; repeated rows are
separate documents; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from airtime.llm.corpus import checkpointed, read_table, small_side, word_count

#: Sources in code-point order weigh 1, 2, 3, 1, 2, 3, ...
WEIGHT_CYCLE = (1, 2, 3)
#: No source supplies more than this many times its own size.
MAX_EPOCHS = 3
#: Key ranges per source.
KEY_RANGES = 4096


def document_quality(text: Column) -> Column:
    """Sampling weight in (0, 1]: falls with the share of mark-up and filler symbols."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>!]"))
    return F.coalesce(1.0 / (1.0 + 20.0 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def source_targets(sizes: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to one row per ``source`` with its ``source_size``.

    The targets share the total size by weight. Where a share exceeds
    ``max_epochs`` times the source's size the target stops there and the
    others share the excess by weight. Sorted by ``cap / weight``, the stopped
    sources come first, so one pass of running sums finds the common level.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, cycle)), ((F.row_number().over(by_name) - 1) % len(cycle) + 1).cast("int"))
    caps = sizes.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * float(max_epochs))
    by_level = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_level.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levels = caps.withColumn("level", level).withColumn("open", F.col("cap") > F.col("level") * F.col("weight"))
    common = F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.when(F.col("cap") <= common * F.col("weight"), F.col("cap")).otherwise(common * F.col("weight"))
    return levels.select("source", "source_size", F.coalesce(target, "cap").alias("target"))


def mix_sources(
    docs: DataFrame,
    size: Column | None = None,
    quality: Column | None = None,
    cycle: tuple[int, ...] = WEIGHT_CYCLE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """One row per document: ``doc_id, text_hash, size, source_size, target, copies, taken``.

    ``copies`` is how often the mix takes the document, ``taken`` its words in
    all copies. ``text_hash`` tells rows apart that share a ``doc_id``.
    """
    size = word_count(F.col("text")) if size is None else size
    quality = document_quality(F.col("text")) if quality is None else quality
    text_hash = F.xxhash64("text")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    sized = checkpointed(
        docs.select(
            "doc_id",
            "source",
            text_hash.alias("text_hash"),
            size.alias("size"),
            (-F.log(uniform) / quality).alias("key"),
        )
        # Exponential keys are even under this map, so the ranges are too.
        .withColumn("key_range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES))
    )
    ranges = sized.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    below = W.partitionBy("source").orderBy("key_range").rowsBetween(W.unboundedPreceding, -1)
    ranges = ranges.withColumn("below", F.coalesce(F.sum("range_size").over(below), F.lit(0)))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), cycle, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    plan = checkpointed(
        ranges.alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("r.source", "key_range", "below", "source_size", "target", epochs.alias("epochs"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    placed = sized.alias("d").join(
        small_side(plan).alias("p"),
        F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.key_range") == F.col("p.key_range")),
    )
    inside = W.partitionBy("d.source", "d.key_range").orderBy("key", "doc_id", "text_hash", "size")
    start = F.col("below") + F.sum("size").over(inside.rowsBetween(W.unboundedPreceding, 0)) - F.col("size")
    # The document that crosses the target is taken if that ends nearer to it.
    once_more = (F.col("size") > 0) & (start + F.col("size") / 2 <= F.col("rest"))
    copies = (F.col("epochs") + once_more.cast("long")).cast("long")
    return placed.select(
        "doc_id", "text_hash", "size", "source_size", "target", F.least(copies, F.lit(max_epochs)).alias("copies")
    ).withColumn("taken", F.col("copies") * F.col("size"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with their own columns, each as often as it is taken."""
    mix = mix_sources(docs, **options).groupBy("doc_id", "text_hash").agg(F.max("copies").alias("copies"))
    copies = checkpointed(mix.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))))
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.xxhash64("d.text") == F.col("c.text_hash"))
    return docs.alias("d").join(small_side(copies).alias("c"), same).select("d.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")
