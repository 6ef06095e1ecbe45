"""Scores documents for toxicity with a recurrent network over overlapping windows of words.

Each word is read in two ways: as a whole, and by its characters (all runs of
three and of five). Both look up how much more often they occur in toxic
than in other training documents, so an insult is known from its letters in
forms that were never seen. A bidirectional gated recurrent network with
attention pooling reads windows of ``LENGTH`` words that overlap by half; the
most toxic window decides about the document.

The model is fitted on at most ``SAMPLE`` labelled documents per class, chosen
by a hash of their ids. Scoring covers every window of every text.

Defined results: null and empty texts get the score that an unremarkable text
has; rows without an id are scored like others; repeated rows get equal
scores; without labels of both classes every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.corpus import free_name, read_table
from airtime.llm.recurrent import Adam, gradients, initial_weights, window_logits
from airtime.llm.words import Words, hashed_words

#: Labelled documents per class that the model is fitted on, at most.
SAMPLE = 1500
#: Words per window; the next window starts half a window later.
LENGTH = 16
HIDDEN = 8
#: Score from which a document counts as toxic.
THRESHOLD = 0.3
#: Runs of characters looked up per word, and bits of the tables' indexes.
RUNS = (3, 5)
BITS = 20
ROUNDS, STEPS, BATCH = 2, 150, 256

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32


class WordTable:
    """The different words of some texts: which word stands where, and the table index of each word and run."""

    def __init__(self, words: Words):
        shown, at = np.unique(words.hashes, return_index=True)
        self.rows = np.searchsorted(shown, words.hashes)
        self.bounds = words.bounds
        self.whole = (shown >> np.uint64(64 - BITS)).astype(np.int64)
        sizes = words.ends[at] - words.starts[at]
        self.firsts = np.cumsum(sizes) - sizes
        inside = np.arange(sizes.sum()) - np.repeat(self.firsts, sizes)
        left = np.repeat(sizes, sizes) - inside
        place = np.repeat(words.starts[at], sizes) + inside
        letters = _LOWER[words.data]
        self.runs = []
        for size in RUNS:
            code = np.zeros(len(place), np.uint64)
            for k in range(size):
                code = code << np.uint64(8)
                code += np.where(left > k, letters[np.minimum(place + k, len(letters) - 1)], np.uint64(0))
            self.runs.append(((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64))

    def vectors(self, evidence: list[np.ndarray]) -> np.ndarray:
        """One row of inputs per different word, and a last row for padding."""
        out = np.zeros((len(self.whole) + 1, 2 + 2 * len(RUNS)), np.float32)
        out[:-1, 0] = evidence[0][self.whole]
        if len(self.whole):
            for k, runs in enumerate(self.runs):
                found = evidence[k + 1][runs]
                out[:-1, 1 + 2 * k] = np.maximum.reduceat(found, self.firsts)
                counts = np.diff(np.append(self.firsts, len(runs)))
                out[:-1, 2 + 2 * k] = np.add.reduceat(found, self.firsts) / counts
        out[:-1, -1] = 1
        return out

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vector rows of each window, which positions hold words, and the document each is from."""
        sizes = np.diff(self.bounds)
        counts = np.maximum(1, -(-(sizes - LENGTH // 2) // (LENGTH // 2)))
        document = np.repeat(np.arange(len(sizes)), counts)
        order = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = (self.bounds[document] + order * (LENGTH // 2))[:, None] + np.arange(LENGTH)
        there = at < self.bounds[document + 1][:, None]
        padded = np.append(self.rows, len(self.whole))
        return padded[np.where(there, at, len(self.rows))], there, document


def _occurrences(tables: list[tuple[WordTable, np.ndarray]]) -> np.ndarray:
    """For whole words and runs, by label: in how many documents each table index occurs; last, all documents."""
    seen = np.zeros((1 + len(RUNS), 2, (1 << BITS) + 1), np.float32)
    for table, toxic in tables:
        n = len(table.whole)
        own = np.unique(np.repeat(np.arange(len(toxic)), np.diff(table.bounds)) * n + table.rows)
        document, word = np.divmod(own, max(1, n))
        sizes = np.diff(np.append(table.firsts, len(table.runs[0])))[word]
        each = np.repeat(table.firsts[word] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        found = [(document, table.whole[word])] + [(np.repeat(document, sizes), runs[each]) for runs in table.runs]
        for kind, (where, index) in enumerate(found):
            where, index = np.divmod(np.unique(where << BITS | index), 1 << BITS)
            np.add.at(seen[kind], (toxic[where], index), 1)
        seen[:, :, -1] += np.bincount(toxic, minlength=2)
    return seen


def _evidence(seen: np.ndarray) -> list[np.ndarray]:
    """For whole words and runs: shrunken log-odds of standing in a toxic document."""
    odds = np.log((seen[:, 1, :-1] + 0.5) / (seen[:, 1, -1:] + 2)) - np.log((seen[:, 0, :-1] + 0.5) / (seen[:, 0, -1:] + 2))
    both = seen[:, :, :-1].sum(axis=1)
    return list(odds * both / (both + 5))


def _top_windows(weights: dict | None, table: WordTable, evidence: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """The most toxic window of each document: vectors, positions with words, logit."""
    vectors, (rows, there, document) = table.vectors(evidence), table.windows()
    if weights is None:
        logits = vectors[rows, :-1].max(axis=2).max(axis=1)
    else:
        logits = window_logits(weights, vectors, rows, there)
    best = np.lexsort((logits, document))[np.append(np.diff(document) > 0, True)]
    return vectors[rows[best]], there[best], logits[best]


def fit(texts: list[str], toxic: np.ndarray, prevalence: float) -> dict:
    """The model: evidence tables, network weights, and the line from logits to log-odds.

    Evidence for training windows comes from the other half of the documents,
    as it does for documents scored later. ``prevalence`` is the share of toxic
    documents among all labelled ones.
    """
    order, halves = np.argsort(toxic, kind="stable"), []
    for half in (0, 1):  # each with half of either class
        labels = toxic[order[half::2]]
        parts = hashed_words(pa.array([texts[k] for k in order[half::2]], pa.string()))
        halves.append([(WordTable(w), labels[w.first : w.last]) for w in parts])
    seen = [_occurrences(half) for half in halves]
    known = [_evidence(x) for x in seen]
    pairs = [(table, labels, known[1 - half]) for half in (0, 1) for table, labels in halves[half]]
    labels = np.concatenate([labels for _, labels, _ in pairs]).astype(np.float32)
    weights, random = initial_weights(2 + 2 * len(RUNS), HIDDEN, 3), np.random.default_rng(4)
    for turn in range(ROUNDS):
        tops = [_top_windows(weights if turn else None, table, evidence) for table, _, evidence in pairs]
        vectors, there = (np.concatenate([t[k] for t in tops]) for k in (0, 1))
        steps = Adam(weights, 0.01)
        for _ in range(STEPS):
            pick = random.integers(0, len(labels), BATCH)
            steps.step(weights, gradients(weights, vectors[pick], there[pick], labels[pick]))
    logits = np.concatenate([_top_windows(weights, table, evidence)[2] for table, _, evidence in pairs])
    share = labels.mean()
    importance = np.where(labels == 1, prevalence / share, (1 - prevalence) / (1 - share))
    line = np.array([1.0, 0.0])
    for _ in range(50):  # Newton steps of a logistic fit
        chance = 1 / (1 + np.exp(-np.clip(line[0] * logits + line[1], -30, 30)))
        slope = importance * (chance - labels)
        bend = importance * chance * (1 - chance) + 1e-6
        inputs = np.stack((logits, np.ones_like(logits)))
        hessian = (inputs * bend) @ inputs.T + np.diag([0.1, 0.1])
        line = line - np.linalg.solve(hessian, inputs @ slope + 0.1 * (line - [1.0, 0.0]))
    return {"evidence": _evidence(seen[0] + seen[1]), "weights": weights, "line": line}


def fit_on_labels(docs: DataFrame, labels: DataFrame, training: Column | None = None) -> dict | None:
    """Fits on a sample of ``labels`` (``doc_id, toxic``); None without both classes."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null")
    if training is not None:
        labels = labels.where(training)
    counts = {r.toxic: r["count"] for r in labels.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    chosen = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").toPandas()
    sample = sample.sort_values(["doc_id", "text"])
    if sample.toxic.nunique() < 2:
        return None
    return fit(sample.text.fillna("").tolist(), sample.toxic.to_numpy(int), counts[1] / sum(counts.values()))


def toxicity_scores(docs: DataFrame, model: dict | None, name: str = "toxicity_score") -> DataFrame:
    """The documents with a further column ``name`` between 0 and 1."""
    if model is None:
        return docs.withColumn(name, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, evidence, line = (shared.value[k] for k in ("weights", "evidence", "line"))
        for batch in batches:
            texts = batch.column("text")
            for words in hashed_words(texts):
                logits = _top_windows(weights, WordTable(words), evidence)[2]
                score = 1 / (1 + np.exp(-np.clip(line[0] * logits.astype(float) + line[1], -30, 30)))
                part = batch.slice(words.first, words.last - words.first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], [*part.schema.names, name])

    schema = docs.withColumn(name, F.lit(0.0)).schema
    return docs.mapInArrow(scores, schema)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, with their own columns, that score below ``threshold``."""
    model, name = fit_on_labels(docs, labels), free_name(docs, "toxicity_score")
    return toxicity_scores(docs, model, name).where(F.col(name) < threshold).drop(name)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document; labels of every fourth are held out and never learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_on_labels(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return toxicity_scores(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
