"""Groups spelling variants of the words of a corpus with permuterm rotations.

Every word gets an end mark and is written in all its rotations. In the rotation
that starts right behind a letter, that letter comes last. So words that differ
in one letter agree in a rotation up to its last letter, and a word that lacks
the letter is that common beginning itself. Sorted rotations put all of them
side by side, and one scan finds each word's neighbours.

Words are different, so such a group has at most one member per letter of the
alphabet and one more, whatever the size of the corpus.

Defined results: null counts as an empty text; an empty table gives no rows;
repeated rows count as often as they occur; other columns are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.llm.corpus import ascii_lower, stored

#: Letters that words consist of: A-Z in either case and U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
#: Rarer and shorter words are left out.
MIN_COUNT, MIN_LENGTH = 5, 6
#: A variant's form is at least this many times as frequent.
RATIO = 5
#: Different words that a task holds before it passes their counts on.
HELD_WORDS = 200_000
#: Characters of a text whose words are in memory at once.
BLOCK = 1 << 20
END = "$"


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: runs of letters in all texts, A-Z as a-z, with their number."""
    run, gap = re.compile(f"[{LETTERS}]{{{min_length},}}"), re.compile(f"[^{LETTERS}]")

    def blocks(text: str) -> Iterator[str]:
        start = 0
        while start < len(text):
            cut = gap.search(text, start + BLOCK)
            end = cut.start() if cut else len(text)
            yield text[start:end]
            start = end

    def counts(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for block in blocks(text.as_py() or ""):
                    found.update(run.findall(block))
                    if len(found) > HELD_WORDS:
                        yield counts(found)
                        found.clear()
        yield counts(found)

    counted = docs.select(ascii_lower(F.col("text").cast("string")).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """``start, last, opens, n``: all rotations of the marked words.

    For each letter there is one rotation with it in ``last``, cut off from
    ``start``; ``opens`` tells whether it is the first of equal letters in a row
    (taking out any of these gives the same word). For each gap between letters
    there is one uncut rotation, with an empty ``last``.
    """
    word, size = F.col("word"), F.length("word")
    rotated = lambda begin, end: F.concat(word.substr(begin, size), F.lit(END), word.substr(F.lit(1), end))
    letter = lambda at: word.substr(at, F.lit(1))
    cut = F.transform(
        F.sequence(F.lit(1), size),
        lambda at: F.struct(
            rotated(at + 1, at - 1).alias("start"),
            letter(at).alias("last"),
            ((at == 1) | (letter(at) != letter(at - 1))).alias("opens"),
        ),
    )
    uncut = F.transform(
        F.sequence(F.lit(0), size),
        lambda at: F.struct(rotated(at + 1, at).alias("start"), F.lit("").alias("last"), F.lit(True).alias("opens")),
    )
    return words.select("n", F.inline(F.concat(cut, uncut)))


def _word(start: Column, last: Column) -> Column:
    """The word behind a rotation."""
    return F.concat(F.substring_index(start, END, -1), last, F.substring_index(start, END, 1))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, n_near, near``: how many words are one edit away, and the most frequent of them.

    An edit inserts, deletes or replaces one letter. ``near`` has the fields
    ``minus_n`` and ``word``; ties go to the word that sorts first.
    """
    group = Window.partitionBy("start").orderBy("last").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = rotations(words).withColumn("group", F.collect_list(F.struct("last", "opens", "n")).over(group))
    # An uncut rotation meets each cut one only once, also where a letter is doubled.
    one_edit = lambda other: (
        (other["last"] != F.col("last"))
        & ((other["last"] != "") | F.col("opens"))
        & ((F.col("last") != "") | other["opens"])
    )
    found = (
        scanned.where(F.size("group") > 1)
        .withColumn("others", F.filter("group", one_edit))
        .where(F.size("others") > 0)
        .select(
            _word(F.col("start"), F.col("last")).alias("word"),
            "n",
            F.size("others").cast("long").alias("n_near"),
            F.array_min(
                F.transform("others", lambda o: F.struct((-o["n"]).alias("minus_n"), _word(F.col("start"), o["last"]).alias("word")))
            ).alias("near"),
        )
    )
    alone = words.select("word", "n", F.lit(0).cast("long"), F.lit(None).cast(found.schema["near"].dataType))
    return (
        found.union(alone)
        .groupBy("word")
        .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for all ``word, form``: where following the forms ends.

    Each pass follows twice as many steps as the one before it.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        followed = stored(roots.join(onward, "root", "left").select("word", "root", "onward"))
        if followed.where("onward is not null").isEmpty():
            return roots
        roots = followed.select("word", F.coalesce("onward", "root").alias("root"))


def spelling_variants(docs: DataFrame, ratio: int = RATIO, **options) -> DataFrame:
    """Every frequent word with its usual spelling.

    ``form`` is the most frequent word one edit away if it occurs at least
    ``ratio`` times as often, ``form_n`` its number, ``root`` the word reached by
    following forms to the end (the word itself if it has none).
    """
    near = stored(near_words(stored(word_counts(docs, **options))))
    usual = -F.col("near.minus_n") >= ratio * F.col("n")
    words = near.select(
        "word", "n", "n_near", F.when(usual, F.col("near.word")).alias("form"), F.when(usual, -F.col("near.minus_n")).alias("form_n")
    )
    roots = last_forms(words.where("form is not null"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
