"""Finds benchmark questions in documents, also with other numbers, names or units in them.

Every text becomes a template: whole numbers, names (runs of capitalised words
inside a sentence) and units after a number turn into typed placeholders,
everything else into lower-case words. Windows of ``WINDOW`` template words are
hashed and joined with those of the benchmark. A value may still be replaced by
a longer or shorter one, which moves all that follows it. So a document holds an
item if at least ``SHARE`` of the item's windows match at neighbouring
alignments and the placeholders are filled consistently: where the item repeats
a value, the document repeats the value it has in its place.

Items with fewer than ``FEW`` windows are too short for that. They are also
looked for word for word, whatever their length.

All steps are DataFrame expressions.

Defined results: an item without words matches nothing; null and empty texts
hold nothing; equal rows give equal results once; an empty table of documents
or items gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.corpus import bound, free_name, read_table, small_side, stored

#: Template words per window.
WINDOW = 8
#: Share of an item's windows that must match.
SHARE = 0.5
#: Items with fewer windows are also looked for word for word: text around them may change their only ones.
FEW = 3
#: Alignments at most so many words apart always count together.
NEAR = 16
#: Found items that may be sent to every executor: each brings the places of its windows, some 2 KB.
PLACED_ROWS = 20_000

NUMBER, NAME, UNIT = "\u0001", "\u0002", "\u0003"
#: Units of measure that count as a slot when they follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg lb oz ml l s sec min h hr hours minutes seconds days weeks months years "
    "percent dollars euros cents pounds miles feet inches meters metres grams liters litres usd eur gbp"
).split()

_LETTER, _SIGN = r"[\p{L}\p{M}]", r"[\p{L}\p{M}\p{N}]"
_WORD = r"[\p{L}\p{M}\p{N}\x01-\x03]+"
# Each pattern begins with the rarest character that it needs and looks back from there.
_NAMES = rf"\p{{Lu}}(?<=[\p{{Ll}}\p{{N}},;:] .){_LETTER}*+(?!\p{{N}})(?:[ '’-]\p{{Lu}}{_LETTER}*+(?!\p{{N}}))*+"
_NUMBERS = rf"\p{{N}}(?<!{_SIGN}.){_SIGN}*+(?:[.,]\p{{N}}{_SIGN}*+)*+"


def template_words(text: Column) -> Column:
    """The text's words with typed placeholders; as many as ``values`` has."""
    named = F.regexp_replace(text, _NAMES, NAME)
    numbered = F.regexp_replace(named, _NUMBERS, NUMBER)
    units = F.regexp_replace(numbered, rf"\x01 (?:{'|'.join(UNITS)})(?!{_SIGN})", f"{NUMBER} {UNIT}")
    return F.regexp_extract_all(F.lower(units), F.lit(_WORD), F.lit(0))


def values(text: Column) -> Column:
    """What stands in the text for each template word, in lower case."""
    found = F.regexp_extract_all(text, F.lit(f"{_NAMES}|{_NUMBERS}|{_WORD}"), F.lit(0))
    return F.transform(found, lambda value: F.lower(value))


def plain_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def _run_hashes(words: Column, size: int) -> Column:
    """Hashes of every run of ``size`` words."""
    runs = F.transform(words, lambda word: F.xxhash64(word))
    length = 1
    while length < size:  # hashes of 2, 4, 8 words, each from two of half the length
        step = min(length, size - length)
        runs = _joined_runs(runs, step)
        length += step
    return runs


def _windows(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys``, ``at`` and ``window`` hash of every window of template words."""
    return texts.select(*keys, F.posexplode(_run_hashes(template_words(F.col("text")), WINDOW)).alias("at", "window"))


def _joined_runs(runs: Column, step: int) -> Column:
    """Hashes of runs with those that begin ``step`` words later."""

    def joined(x: Column) -> Column:
        size = F.greatest(F.size(x) - step, F.lit(0))
        return F.zip_with(F.slice(x, F.lit(1), size), F.slice(x, F.lit(step + 1), size), lambda a, b: F.xxhash64(a, b))

    return bound(runs, joined)


def _slots_agree(item: Column, item_values: Column, doc_values: Column, places: Column) -> Column:
    """Whether each value in the item's slots always meets the same value in the document.

    ``places`` tells where windows of the item stand: ``item_at`` and the ``shift`` to the document's word.
    """

    def agree(x: Column) -> Column:
        words = F.transform(
            x["places"],
            lambda place: F.transform(
                F.sequence(F.lit(0), F.lit(WINDOW - 1)),
                lambda k: F.struct((place["item_at"] + k).alias("at"), place["shift"].alias("shift")),
            ),
        )
        slots = F.filter(F.array_distinct(F.flatten(words)), lambda w: F.get(x["item"], w["at"]).isin(NUMBER, NAME, UNIT))
        # Of a name the last word counts: the first may only be the capitalised beginning of the question.
        last = lambda words, at: F.substring_index(F.get(words, at), " ", -1)
        pairs = F.transform(
            slots, lambda w: F.struct(last(x["old"], w["at"]).alias("old"), last(x["new"], w["at"] + w["shift"]).alias("new"))
        )
        return bound(F.array_distinct(pairs), lambda p: F.size(p) == F.size(F.array_distinct(F.transform(p, lambda y: y["old"]))))

    return bound(
        F.struct(item.alias("item"), item_values.alias("old"), doc_values.alias("new"), places.alias("places")), agree
    )


def _single(places: Column) -> Column:
    """The places of windows that fit one alignment only; the others tell nothing about values."""

    def single(sorted_places: Column) -> Column:
        other = lambda k, step: F.get(sorted_places, k + step)["item_at"]
        return F.filter(
            sorted_places,
            lambda x, k: ~x["item_at"].eqNullSafe(F.when(k > 0, other(k, -1))) & ~x["item_at"].eqNullSafe(other(k, 1)),
        )

    return bound(F.array_sort(places), single)


def _near_runs(matches: DataFrame) -> DataFrame:
    """``row_key, item_key, at_word, matched, places``: windows found at neighbouring alignments, taken together.

    ``at_word`` is the alignment with most windows.
    """
    # Overlapping ranges of alignments: any that are NEAR apart share one.
    first = F.floor(F.col("shift") / NEAR)
    places = F.flatten(
        F.transform("runs", lambda r: F.transform(r["item_at"], lambda at: F.struct(at.alias("item_at"), r["shift"].alias("shift"))))
    )
    found = F.flatten(F.transform("runs", lambda r: r["item_at"]))
    best = F.array_max(F.transform("runs", lambda r: F.struct(F.size(r["item_at"]).alias("n"), (-r["shift"]).alias("back"))))
    return (
        matches.groupBy("row_key", "item_key", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("item_at"))
        .withColumn("range", F.explode(F.array(first, first - 1)))
        .groupBy("row_key", "item_key", "range")
        .agg(F.collect_list(F.struct("shift", "item_at")).alias("runs"))
        .select(
            "row_key",
            "item_key",
            (-best["back"]).alias("at_word"),
            F.size(F.array_distinct(found)).alias("matched"),
            places.alias("places"),
        )
    )


def _phrases(texts: DataFrame, lengths: list[int], *keys: str) -> DataFrame:
    """``keys``, ``length``, ``at_word`` and ``phrase`` hash of every run of plain words with one of the lengths."""
    runs = bound(
        plain_words(F.col("text")),
        lambda words: F.array(*(F.struct(F.lit(n).alias("length"), _run_hashes(words, n).alias("runs")) for n in lengths)),
    )
    each = texts.select(*keys, F.explode(runs).alias("each"))
    return each.select(*keys, F.col("each.length").alias("length"), F.posexplode("each.runs").alias("at_word", "phrase"))


def _copies(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, row_key, item_id, at_word, matched, windows`` wherever a text has just the words of an item.

    An item without windows counts as one.
    """
    items = stored(items.withColumn("size", F.size(plain_words(F.col("text")))).where("size > 0"))
    lengths = sorted(row["size"] for row in items.select("size").distinct().collect())
    columns = ["doc_id", "row_key", "item_id", "at_word", F.col("windows").alias("matched"), "windows"]
    if not lengths:
        return texts.limit(0).crossJoin(items.withColumn("at_word", F.lit(0))).select(*columns)
    phrases = stored(_phrases(items, lengths, "item_id", "windows", "size").where("length = size").drop("at_word", "size"))
    return _phrases(texts, lengths, "doc_id", "row_key").join(small_side(phrases), ["length", "phrase"]).select(*columns)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, row_key, item_id, at_word, matched, windows`` for each benchmark item in a document.

    ``row_key`` is a hash of ``doc_id`` and text.
    """
    row_key = F.xxhash64("doc_id", "text")
    items = stored(
        benchmark.select(F.col("item_id"), F.col("text").cast("string"))
        .distinct()
        .select("item_id", "text", F.xxhash64("item_id", "text").alias("item_key"))
    )
    item_windows = stored(_windows(items, "item_key").withColumnRenamed("at", "item_at"))
    sizes = item_windows.groupBy("item_key").agg(F.count("*").alias("windows"))
    matches = _windows(docs.select(row_key.alias("row_key"), F.col("text").cast("string")), "row_key").join(
        small_side(item_windows), "window"
    )
    found = stored(
        _near_runs(matches)
        .join(F.broadcast(sizes) if items.count() <= 100_000 else sizes, "item_key")
        .where(F.col("matched") >= SHARE * F.col("windows"))
    )
    both = (
        docs.select("doc_id", F.col("text").cast("string"), row_key.alias("row_key"))
        .join(small_side(found.select("row_key").distinct()), "row_key", "left_semi")
        .join(small_side(found, PLACED_ROWS), "row_key")
        .join(items.select("item_key", "item_id", F.col("text").alias("item_text")), "item_key")
    )
    item, doc = F.col("item_text"), F.col("text")
    # Names and numbers of several words count as such in the result.
    before = F.array_join(F.slice(values(doc), F.lit(1), F.greatest("at_word", F.lit(0))), " ")
    at_word = F.when(F.col("at_word") > 0, F.size(plain_words(before))).otherwise(F.col("at_word"))
    changed = (
        both.where(_slots_agree(template_words(item), values(item), values(doc), _single(F.col("places"))))
        .select("doc_id", "row_key", "item_id", at_word.alias("at_word"), "matched", "windows")
    )
    few = items.join(sizes, "item_key", "left").where(F.coalesce("windows", F.lit(0)) < FEW)
    copies = _copies(
        docs.select("doc_id", row_key.alias("row_key"), F.col("text").cast("string")),
        few.select("item_id", "text", F.coalesce("windows", F.lit(1)).cast("long").alias("windows")),
    )
    return (
        changed.withColumn("matched", F.col("matched").cast("long"))
        .unionByName(copies)
        .groupBy("doc_id", "row_key", "item_id", "at_word", "windows")
        .agg(F.max("matched").alias("matched"))
        .select("doc_id", "row_key", "item_id", "at_word", "matched", "windows")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with their own columns, that hold no benchmark item."""
    name = free_name(docs, "leaking_row")
    leaks = stored(benchmark_leaks(docs, benchmark).select(F.col("row_key").alias(name)).distinct())
    return docs.join(small_side(leaks), F.xxhash64("doc_id", "text") == F.col(name), "left_anti")


def leaking_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with the word at which it begins."""
    leaks = benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return leaks.drop("row_key")
