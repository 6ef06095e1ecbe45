"""Finds personal data and secrets in texts and can replace them.

Strict patterns find well-formed e-mail addresses, IP addresses, card numbers
and international phone numbers; these always count. Loose generators propose
further spans: numbers grouped like national phone or identity numbers,
long numbers without groups, spelled-out addresses, account numbers, keys, and
whatever follows a word like password. Boosted trees judge
each proposal by its format and the words before it. A threshold per kind,
calibrated for precision on examples held back from training, selects spans;
of overlapping ones the likeliest stays.

The trees learn from examples that ``training_spans`` makes up from formats.

Defined results: null and empty texts hold nothing; repeated rows get equal
results. Positions count characters, ends are exclusive.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airtime.llm.boosting import fit_trees, tree_chances
from airtime.llm.corpus import read_table

Span = tuple[str, int, int]

#: Runs of one kind of character are read once from their start, so that time grows with the text's length only.
_STRICT = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
_DIGIT = re.compile(r"[0-9]")

#: Loose generators of further kinds.
_LOOSE = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]++ ?(?:\(at\)|\[at\]| at ) ?[\w-]+(?: ?(?:\(dot\)|\[dot\]| dot ) ?[\w-]+|\.[\w-]+)+", re.I),
    "phone": re.compile(r"(?<![\w.])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,5}){1,4}(?![\w])"),
    "id": re.compile(r"(?<!\w)(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"),
    "secret": re.compile(r"(?<![\w/+])[A-Za-z0-9_/+=-]{12,}(?![\w/+])"),
}
#: Further generators; the span is the group.
_MORE = (
    ("phone", re.compile(r"(?<![\w.,+-])([0-9]{7,15})(?![\w-]|[.,][0-9])")),
    (
        "secret",
        re.compile(
            r"(?:key|token|secret|password|passwd|pwd|passphrase|passcode)[\"']?(?:\s+is\b)?(?:\s*[:=]++\s*|\s+)[\"']?"
            r"([^\s\"'<>]{3,}[^\s\"'<>.,;:?)])",
            re.I,
        ),
    ),
)
#: Without one of these there is no spelled-out address.
_SPELLED_AT = re.compile(r"[(\[ ]at[)\] ]", re.I)
KINDS = tuple(dict.fromkeys([*_STRICT, *_LOOSE]))
#: Words before a span that speak for a kind.
_CUES = {
    "email": r"mail|contact|write|reach",
    "phone": r"phone|tel|call|mobile|fax|dial|ring",
    "id": r"ssn|social|passport|iban|account|tax",
    "secret": r"key|token|secret|password|passwd|pwd|passphrase|passcode|auth|bearer",
}
_CUES = {kind: re.compile(words, re.I) for kind, words in _CUES.items()}
_AGAINST = re.compile(r"version|isbn|page|order|item|part|year|date|vol|no\.|chapter|http|file|hash|commit", re.I)
#: Share of selected held-back examples that must be right.
PRECISION = 0.98


def _luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _well_formed(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    digits = "".join(_DIGIT.findall(found))
    if kind == "card":
        return 16 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the strict e-mail pattern, looked for only around each @."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_END.match(text[start - 1]):
            start -= 1
        match = _STRICT["email"].match(text, start) if start < at else None
        if match:
            yield match.span()
            done = match.end()
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[Span]:
    """Well-formed personal data by kind, then position; kinds may overlap."""
    out = [("email", *span) for span in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for kind in ("ip", "card", "phone"):
            out += [(kind, *m.span()) for m in _STRICT[kind].finditer(text) if _well_formed(kind, m.group())]
    return out


def candidates(text: str) -> list[Span]:
    """Loose proposals of all kinds; they may overlap."""
    has_digit, out = _DIGIT.search(text), []
    for kind, pattern in _LOOSE.items():
        if _SPELLED_AT.search(text) if kind == "email" else has_digit:
            out += [(kind, *m.span()) for m in pattern.finditer(text) if kind != "secret" or _DIGIT.search(m.group())]
    for kind, pattern in _MORE:
        if has_digit or kind == "secret":
            out += [(kind, *m.span(1)) for m in pattern.finditer(text)]
    return list(dict.fromkeys(out))


def features(text: str, span: Span) -> list[float]:
    """Format of the span and cues in the 24 characters before it."""
    kind, start, end = span
    found, before = text[start:end], text[max(0, start - 24) : start]
    count = lambda test: sum(map(test, found))
    groups = re.split(r"[^0-9A-Za-z]+", found)
    return [
        KINDS.index(kind),
        len(found),
        count(str.isdigit),
        count(str.isupper),
        count(str.islower),
        len(set(found)) / len(found),
        len(groups),
        max(map(len, groups)),
        min(map(len, groups)),
        sum(a.isdigit() != b.isdigit() for a, b in zip(found, found[1:])),
        bool(_CUES[kind].search(before)),
        bool(_AGAINST.search(before)),
        before[-1:] in ("=", '"', "'", ":"),
        found[0] == "(",
        "(" in found or "[" in found,
        "/" in found or "." in found,
    ]


def training_spans(count: int = 4000, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of invented spans: personal data in many formats, and harmless look-alikes."""
    pick = random.Random(seed)
    digits = lambda n: "".join(pick.choices("0123456789", k=n))
    letters = lambda n, of="abcdefghijklmnopqrstuvwxyz": "".join(pick.choices(of, k=n))
    hexes = lambda n: letters(n, "0123456789abcdef")
    mixed = lambda n: letters(n, "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789")
    makers = [  # kind, label, cue words, maker
        ("email", 1, "mail contact", lambda: f"{letters(5)}.{letters(4)} (at) {letters(6)} (dot) com"),
        ("email", 1, "write reach", lambda: f"{letters(6)}[at]{letters(7)}[dot]org"),
        ("email", 0, "", lambda: f"{letters(4)} at {letters(5)}.{letters(4)}"),
        ("phone", 1, "phone call tel", lambda: f"({digits(3)}) {digits(3)}-{digits(4)}"),
        ("phone", 1, "mobile dial", lambda: f"{digits(3)}-{digits(3)}-{digits(4)}"),
        ("phone", 1, "tel fax", lambda: f"0{digits(3)} {digits(3)} {digits(3)}"),
        ("phone", 1, "phone call tel mobile", lambda: digits(pick.choice((10, 10, 11)))),
        ("phone", 0, "order item part", lambda: digits(pick.randint(7, 15))),
        ("phone", 0, "", lambda: digits(pick.randint(7, 15))),
        ("phone", 0, "date year", lambda: f"{pick.randint(1900, 2030)}-{pick.randint(10, 12)}-{pick.randint(10, 28)}"),
        ("phone", 0, "order item page", lambda: f"{digits(2)} {digits(3)}"),
        ("phone", 0, "version part", lambda: f"{digits(2)}.{digits(2)}.{digits(2)}"),
        ("id", 1, "ssn social", lambda: f"{digits(3)}-{digits(2)}-{digits(4)}"),
        ("id", 1, "iban account", lambda: f"{letters(2).upper()}{digits(2)} " + " ".join(digits(4) for _ in range(4))),
        ("id", 0, "part item", lambda: f"{letters(2).upper()}{digits(2)}{letters(12).upper()}"),
        ("secret", 1, "key token secret", lambda: hexes(pick.choice((16, 18, 24, 32, 40)))),
        ("secret", 1, "password pwd auth", lambda: mixed(pick.randint(12, 40))),
        ("secret", 1, "", lambda: "AKIA" + letters(16, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")),
        ("secret", 1, "password passwd pwd", lambda: letters(pick.randint(4, 9)) + digits(pick.randint(1, 4))),
        ("secret", 1, "password secret key", lambda: "-".join(letters(5).title() + letters(3).upper() for _ in range(pick.randint(1, 3)))),
        ("secret", 0, "password key token secret", lambda: letters(pick.randint(4, 12))),
        ("secret", 0, "password key token secret", lambda: letters(pick.randint(4, 12)).title()),
        ("secret", 0, "key token", lambda: digits(4)),
        ("secret", 0, "commit hash file", lambda: hexes(pick.choice((32, 40)))),
        ("secret", 0, "", lambda: f"{letters(8)}-{letters(6)}-{digits(2)}"),
        ("secret", 0, "order item", lambda: digits(pick.randint(12, 20))),
    ]
    rows, labels = [], []
    for _ in range(count):
        kind, label, cues, make = pick.choice(makers)
        cue = pick.choice(cues.split()) if cues and pick.random() < 0.7 else letters(5)
        before = f"{letters(4)} {cue}{pick.choice((' ', ': ', '=') if kind == 'secret' and label else (' ', ' ', ': '))}"
        found = make()
        rows.append(features(before + found, (kind, len(before), len(before) + len(found))))
        labels.append(label)
    return np.array(rows, float), np.array(labels)


def fit_judge() -> tuple[list, dict[str, float]]:
    """Trees, and the chance per kind from which a proposal is selected."""
    x, labels = training_spans()
    held = np.arange(len(x)) % 4 == 0
    trees = fit_trees(x[~held], labels[~held])
    chances, cuts = tree_chances(trees, x[held]), {}
    for kind in _LOOSE:
        own = x[held][:, 0] == KINDS.index(kind)
        order = np.argsort(-chances[own])
        right = labels[held][own][order].cumsum() / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= PRECISION)
        cuts[kind] = max(0.5, float(chances[own][order][good[-1]])) if len(good) else 1.1
    return trees, cuts


def added_spans(text: str, strict: list[Span], judge: tuple[list, dict[str, float]]) -> list[Span]:
    """Proposals that the trees select and that touch no strict span, without overlaps."""
    proposed = candidates(text)
    if not proposed:
        return []
    trees, cuts = judge
    chances = tree_chances(trees, np.array([features(text, span) for span in proposed], float))
    taken, out = sorted((start, end) for _, start, end in strict), []
    starts = [start for start, _ in taken]
    for chance, span in sorted(zip(chances, proposed), key=lambda x: (-x[0], x[1])):
        if chance >= cuts[span[0]]:
            at = bisect_left(starts, span[2])
            if all(end <= span[1] for _, end in taken[max(0, at - 4) : at]):
                starts.insert(at, span[1])
                taken.insert(at, span[1:])
                out.append(span)
    return out


def find_private_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, strict spans and all spans of every text, as ``kind, start, end``."""
    judge = docs.sparkSession.sparkContext.broadcast(fit_judge())
    span = "array<struct<kind: string, start: int, end: int>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    order = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:]))]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict_rows, all_rows = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                strict = strict_spans(text)
                strict_rows.append(order(strict))
                all_rows.append(order(strict + added_spans(text, strict, judge.value)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(strict_rows, kind), pa.array(all_rows, kind)], ["doc_id", "strict", "spans"]
            )

    columns = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return columns.mapInArrow(found, f"doc_id long, strict {span}, spans {span}")


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def private_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of strict spans of each kind, their checksum, all spans and their number."""
    joined = "array_join(transform({0}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [f"cast(size(filter(strict, s -> s.kind = '{k}')) as long) n_{k}" for k in _STRICT]
    return find_private_data(read_table(spark, tables_dir, "documents")).selectExpr(
        "doc_id", *counts, f"sha2({joined.format('strict')}, 256) base_sha256", f"{joined.format('spans')} spans", "cast(size(spans) as long) n_spans"
    )
