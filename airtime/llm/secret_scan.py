r"""Finds passwords, keys and tokens in texts with an inverted index of trigrams.

Most texts hold no secret, and most rules need some fixed letters. From each
rule's regular expression follows which trigrams a match must contain: any one
of several sets. The index lists the documents of each such trigram. Where the
lists of a whole set meet, the document is a candidate, and only there the
regular expression runs. Rules without any fixed trigram run on every text.

All steps are DataFrame expressions. An index entry names its document by a hash
of its columns; if two documents share it, one is searched in vain and no more.

Defined results: null counts as an empty text; repeated rows get equal results;
an empty table gives no rows; other columns are not read.
"""

from __future__ import annotations

from itertools import product
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.corpus import ascii_lower, bound, checkpointed, read_table, small_side


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``min_length`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


#: Kinds of secrets and their patterns; the first three are counted one by one.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY-----"),
    Rule("repository_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("bearer", r"(?i:bearer)\x20+[A-Za-z0-9+/_.=~-]{20,}"),
    Rule("url_login", r"""://[^\s/:@"'<>]+:[^\s/@"'<>]+@"""),
)
COUNTED = ("assign", "access", "hex")

#: Marks unknown text between fixed letters.
GAP = "\0"
#: Character classes up to this size count as alternatives, larger ones as unknown text.
FEW = 8


def _fixed_letters(nodes) -> set[str]:
    """What a match can look like: lower-case letters with ``GAP`` for everything that is not fixed."""
    parts = []
    for name, value in nodes:
        match str(name):
            case "LITERAL":
                parts.append({chr(value).lower()})
            case "IN" if len(value) <= FEW and all(str(kind) == "LITERAL" for kind, _ in value):
                parts.append({chr(letter).lower() for _, letter in value})
            case "SUBPATTERN":
                parts.append(_fixed_letters(value[-1]))
            case "BRANCH":
                parts.append(set().union(*map(_fixed_letters, value[1])))
            case "MAX_REPEAT" if value[0] > 0:
                parts.append({GAP + text + GAP for text in _fixed_letters(value[2])})
            case _:
                parts.append({GAP})
    return set(map("".join, product(*parts)))


def trigram_sets(pattern: str) -> set[frozenset[str]]:
    """Sets of lower-case trigrams: every match contains all of at least one set.

    Empty if a match may do without any fixed trigram.
    """
    sets = {
        frozenset(piece[k : k + 3] for piece in text.split(GAP) for k in range(len(piece) - 2))
        for text in _fixed_letters(_parser.parse(pattern))
    }
    return set() if frozenset() in sets else sets


def _document() -> Column:
    return F.xxhash64("doc_id", "text")


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """``trigram, document``: the documents that contain each of ``trigrams``."""
    text = ascii_lower(F.col("text"))
    found = bound(text, lambda t: F.filter(F.array(*map(F.lit, trigrams)), lambda trigram: F.contains(t, trigram)))
    return docs.select(F.explode(found).alias("trigram"), _document().alias("document"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``document, kinds``: the rules whose trigrams a document contains."""
    wanted = [
        (rule.kind, at, len(trigrams), trigram)
        for rule in rules
        for at, trigrams in enumerate(sorted(trigram_sets(rule.pattern), key=sorted))
        for trigram in sorted(trigrams)
    ]
    sets = docs.sparkSession.createDataFrame(wanted, "kind string, at int, size int, trigram string")
    met = (
        trigram_index(docs, sorted({row[-1] for row in wanted}))
        .join(F.broadcast(sets), "trigram")
        .groupBy("document", "kind", "at", "size")
        .agg(F.count_distinct("trigram").alias("found"))
        .where(F.col("found") == F.col("size"))
    )
    return met.groupBy("document").agg(F.collect_set("kind").alias("kinds"))


def running_totals(lengths: Column, block: int = 256) -> Column:
    """The sum of an array's elements up to each place.

    Blocks are summed first, so an array of ``n`` elements takes about ``n * block / 2`` additions.
    """
    total = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda a, b: a + b)
    starts = F.sequence(F.lit(1), F.size(lengths), F.lit(block))
    blocks = F.transform(starts, lambda start: F.slice(lengths, start, F.lit(block)))

    def inside(parts: Column) -> Column:
        sums = F.transform(parts, total)
        return bound(
            sums,
            lambda s: F.flatten(
                F.transform(
                    parts,
                    lambda part, k: bound(
                        total(F.slice(s, F.lit(1), k)),
                        lambda before: F.transform(part, lambda _, i: before + total(F.slice(part, F.lit(1), i + 1))),
                    ),
                )
            ),
        )

    return bound(blocks, inside)


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")


def spans(text: Column, rule: Rule, order: int) -> Column:
    """``start, rank, end, kind`` of the leftmost non-overlapping matches of a rule that are long enough.

    A match starts where the text before it ends, so positions follow from the
    lengths of the matches and of the pieces between them.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("tested"),
        F.split(text, rule.pattern, -1).alias("between"),
    )

    def placed(p: Column) -> Column:
        steps = F.zip_with(
            p["found"], F.slice(p["between"], F.lit(1), F.size(p["found"])), lambda m, gap: (F.length(m) + F.length(gap)).cast("long")
        )
        span = lambda ends: F.transform(
            p["found"],
            lambda m, k: F.struct(
                (ends[k] - F.length(m)).alias("start"),
                F.lit(order).alias("rank"),
                ends[k].alias("end"),
                F.when(F.length(p["tested"][k]) >= rule.min_length, F.lit(rule.kind)).alias("kind"),
            ),
        )
        return F.filter(bound(bound(steps, lambda x: running_totals(x)), span), lambda s: s["kind"].isNotNull())

    return F.when(text.rlike(rule.pattern), bound(pieces, placed)).otherwise(_no_spans())


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, secrets`` of every document: spans in code points, by start, then in the order of ``rules``."""
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    met = checkpointed(candidates(docs, rules))
    looked_up = docs.withColumn("document", _document()).join(small_side(met), "document", "left")
    found = [
        spans(F.col("text"), rule, order)
        if not trigram_sets(rule.pattern)
        else F.when(F.array_contains("kinds", rule.kind), spans(F.col("text"), rule, order)).otherwise(_no_spans())
        for order, rule in enumerate(rules)
    ]
    return looked_up.select("doc_id", F.array_sort(F.concat(*found)).alias("secrets"))


def redacted(text: Column, secrets: Column) -> Column:
    """The text with every secret replaced by its kind in brackets; of overlapping ones, the first counts."""
    between = lambda start, end: text.substr((start + 1).cast("int"), (end - start).cast("int"))
    masked = lambda s, x: F.concat(s["done"], between(s["at"], x["start"]), F.lit("["), x["kind"], F.lit("]"))
    return F.aggregate(
        secrets,
        F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at")),
        lambda s, x: F.struct(
            F.when(x["start"] < s["at"], s["done"]).otherwise(masked(s, x)).alias("done"),
            F.greatest(s["at"], x["end"]).alias("at"),
        ),
        lambda s: F.concat(s["done"], between(s["at"], F.length(text))),
    )


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of the common kinds, and where all of them are."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    common = F.filter("secrets", lambda s: s["kind"].isin(*COUNTED))
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in COUNTED],
        F.sha2(listed(common), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
