"""Estimates document quality from rules that vote, without any labels.

Each rule says good (1), bad (-1) or nothing (0) about a document. How often
each rule is right is not known; expectation-maximisation estimates it from
how the rules agree over all documents. The posterior probability of being
good then decides.

Each rule looks for a fault of its own, and a bad document has few of them. So
the estimation starts from bad votes that are rare but telling, and from good
votes that say little: a text full of symbols is not saved by its length. A
rule that abstains says nothing. Documents that fail the fixed limits are not
used: the rest is what the rules have to tell apart.

Votes have at most ``3 ** len(RULES)`` patterns. The documents are counted by
pattern once, and the estimation runs on these counts. All steps are DataFrame
expressions.

Defined results: null counts as an empty text, which fails; repeated rows get
equal results; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.corpus import bound, read_table, stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Passes of the estimation, and the quality from which a document is kept.
PASSES, KEEP_FROM = 12, 0.5
#: Where the estimation starts: the share of bad documents, and how many of a rule's votes are bad
#: on good and on bad documents.
BAD_SHARE, BAD_ON_GOOD, BAD_ON_BAD = 0.1, 0.02, 0.3

#: When each rule votes bad and when good; otherwise it abstains.
RULES = {
    "length": ("n_words < 40", "n_words >= 80"),
    "symbols": ("n_symbols > 0.05 * word_chars", "n_symbols <= 0.005 * word_chars"),
    "symbol_words": ("n_symbols > 0.5 * n_words", "n_symbols <= 0.05 * n_words"),
    "lines": ("n_dup_lines > 0.2 * n_lines", "n_dup_lines = 0 and n_lines > 1"),
    "repeats": ("n_repeat_words > 0.25 * n_words", "n_repeat_words <= 0.05 * n_words"),
    "capitals": ("n_upper > 0.4 * word_chars", "n_upper <= 0.15 * word_chars"),
    "word_size": ("word_chars > 12 * n_words or word_chars < 2 * n_words", "word_chars between 3 * n_words and 9 * n_words"),
    "shouting": ("n_marks > 0.1 * n_words", "n_marks <= 0.02 * n_words"),
}


def _removed(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window which the array holds twice or more.

    Windows are sorted by hash, with their place in the low bits, which is
    fast but cuts the hash. Neighbours that look equal are sorted once more by
    their whole hash, so long texts get no false repeats.
    """
    shift = lambda name, x, bits: F.call_function(name, x, bits)
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def windows(x: Column) -> Column:
        size = F.greatest(F.size(x) - 2, F.lit(0))
        two = F.zip_with(F.slice(x, F.lit(1), size), F.slice(x, F.lit(2), size), lambda a, b: F.xxhash64(a, b))
        return F.zip_with(two, F.slice(x, F.lit(3), size), lambda a, b: F.xxhash64(a, b))

    def covered(x: Column) -> Column:
        bits = F.length(F.bin(F.size(x).cast("long")))
        limit = shift("shiftleft", F.lit(1).cast("long"), bits)
        placed = F.sort_array(F.transform(x, lambda h, at: shift("shiftleft", h, bits).bitwiseOR(at.cast("long"))))

        def equal_neighbours(s: Column, alike: Callable[[Column, Column], Column]) -> Column:
            both = lambda a, b: F.when(alike(a, b), F.array(a, b))
            return F.flatten(F.filter(F.zip_with(s, F.slice(s, F.lit(2), F.size(s)), both), lambda pair: pair.isNotNull()))

        maybe = bound(placed, lambda s: equal_neighbours(s, lambda a, b: a.bitwiseXOR(b).between(0, limit - 1)))
        whole = lambda p: F.struct(F.get(x, p.cast("int")).alias("hash"), p.alias("place"))
        seen = F.sort_array(F.transform(F.array_distinct(F.transform(maybe, lambda p: p.bitwiseAND(limit - 1))), whole))
        repeats = bound(seen, lambda s: equal_neighbours(s, lambda a, b: a["hash"] == b["hash"]))
        places = F.sort_array(F.array_distinct(F.transform(repeats, lambda r: r["place"])))
        new = lambda s: F.transform(s, lambda p, at: F.least(F.coalesce(F.get(s, at + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(bound(places, new), F.lit(0).cast("long"), lambda total, n: total + n)

    return bound(bound(hashes, windows), covered)


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules look at."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    counted = docs.select(
        "doc_id",
        bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
        (F.length(text) - _removed(text, SPACES)).cast("long").alias("word_chars"),
        _removed(text, SYMBOLS).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.struct(F.size(x).alias("n_lines"), F.size(F.array_distinct(x)).alias("n_different"))).alias("l"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_upper"),
        _removed(text, "!?").alias("n_marks"),
    )
    return counted.select(
        "doc_id",
        "w.n_words",
        "word_chars",
        "n_symbols",
        (F.col("l.n_lines") - F.col("l.n_different")).cast("long").alias("n_dup_lines"),
        "w.n_repeat_words",
        "l.n_lines",
        "n_upper",
        "n_marks",
    )


def votes() -> list[Column]:
    return [F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0).alias(rule) for rule, (bad, good) in RULES.items()]


def quality_probability(model: dict) -> Column:
    """Posterior probability of being good, from the vote columns."""
    odds = F.lit(model["prior"])
    for rule in RULES:
        bad, good = (float(x) for x in model[rule])
        odds = odds + F.when(F.col(rule) == -1, bad).when(F.col(rule) == 1, good).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def fit_rules(voted: DataFrame) -> dict:
    """Log-odds of each vote and of being good, estimated by expectation-maximisation."""
    patterns = stored(voted.groupBy(*RULES).agg(F.count("*").alias("n")).coalesce(1))
    model = {"prior": log((1 - BAD_SHARE) / BAD_SHARE)}
    model |= dict.fromkeys(RULES, (log(BAD_ON_GOOD / BAD_ON_BAD), log((1 - BAD_ON_GOOD) / (1 - BAD_ON_BAD))))
    shares = lambda name, weight: [
        F.coalesce(F.sum(F.when(F.col(rule) == vote, weight)), F.lit(0.0)).alias(f"{name}_{rule}_{vote}")
        for rule in RULES
        for vote in (-1, 1)
    ]
    for _ in range(PASSES):
        good = F.col("n") * F.col("good")
        found = (
            patterns.withColumn("good", quality_probability(model))
            .agg(*shares("good", good), *shares("bad", F.col("n") - good), F.sum(good).alias("good"), F.sum("n").alias("n"))
            .first()
        )
        if not found["n"]:
            break
        n_good, n_bad = found["good"] + 1, found["n"] - found["good"] + 1
        model = {"prior": log(n_good / n_bad)}
        for rule in RULES:
            votes_of = lambda name: [found[f"{name}_{rule}_{vote}"] + 1 for vote in (-1, 1)]
            on_good, on_bad = votes_of("good"), votes_of("bad")
            model[rule] = tuple(log(g / sum(on_good) * sum(on_bad) / b) for g, b in zip(on_good, on_bad))
    return model


def document_quality(docs: DataFrame) -> DataFrame:
    """Measures, ``quality`` (0 to 1), ``base_failed`` and ``kept`` of every document.

    ``base_failed`` marks texts with fewer than 50 words or with more than half
    of their words in repeated windows; these are never kept.
    """
    measured = stored(text_measures(docs))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    voted = measured.select("*", *votes())
    return (
        voted.withColumn("quality", quality_probability(fit_rules(voted.filter(~failed))))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("quality") >= KEEP_FROM))
        .drop(*RULES)
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the rules measured on each document and whether it stays."""
    return document_quality(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
