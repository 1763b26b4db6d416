"""Quality rules for documents, and an isolation forest over their statistics.

Each text is reduced to a few counts: words, symbols, repeated lines, repeated
three-word windows, capitals and so on. Two fixed rules reject very short and
very repetitive texts. The rest is judged by an isolation forest: trees that
split the statistics at random. A document that such splits soon set apart from
good ones is an anomaly.

Trees are grown from a bounded sample of documents labelled as good. The range
that splits are drawn from spans all labelled documents, so a statistic in which
good documents hardly differ can still set others apart. The threshold is chosen
over all labelled documents.

Null texts count as empty. Without labelled documents of both kinds there is
nothing to calibrate with, and only the fixed rules reject. Repeated rows are judged
alike; other columns are not read. A text's words are held in memory at once, about
60 bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.common import read_documents, read_table, stage, text_chunks, window_hashes, word_hashes

#: Trees, documents per tree and splits on the longest path.
TREES, TREE_ROWS, DEPTH = 100, 256, 16
#: Share of the good documents that the threshold may reject.
MOST_LOST = 0.01
#: Steps between a score of 0 and of 1.
SCORE_STEPS = 1000

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
MARKS = b"!\"'()+,-./:;=?@[\\]^_`{}~"
#: Bytes that continue a UTF-8 character.
CONTINUED = bytes(range(0x80, 0xC0))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_capitals", "n_digits", "n_marks"]
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside a window of three that occurs more than once."""
    windows = window_hashes(hashes, 3)
    _, where, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[where] > 1
    covered = np.zeros(len(hashes), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def counts(text: bytes) -> list[int]:
    """The statistics of one text, in the order of ``COUNTS``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    have = lambda kind: len(text) - len(text.translate(None, kind))
    return [
        len(words),
        len(text.translate(None, SPACES + CONTINUED)),
        have(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(word_hashes().of(words)),
        len(lines),
        len(set(words)),
        have(CAPITALS),
        have(DIGITS),
        have(MARKS),
    ]


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                found = [counts(t or b"") for t in part.column("text").cast(pa.large_binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*found, strict=True))], ["doc_id", *COUNTS])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS))


def features(rows: pa.RecordBatch) -> np.ndarray:
    """What the trees split: the length, and shares that don't depend on it."""
    c = {name: rows.column(name).to_numpy(zero_copy_only=False).astype(float) for name in COUNTS}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    shares = [c[k] / chars for k in ("n_symbols", "n_capitals", "n_digits", "n_marks")]
    return np.stack([np.log(words), chars / words, c["n_distinct"] / words, c["n_repeat_words"] / words, c["n_dup_lines"] / lines, *shares], axis=1)


def expected_path(rows: int) -> float:
    """Mean path length that random splits need to set one of ``rows`` rows apart."""
    return 0.0 if rows < 2 else 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows


@dataclass
class Forest:
    """Trees as tables of nodes: what to split, where, the first of two children (0: a leaf) and a leaf's path length."""

    feature: np.ndarray
    at: np.ndarray
    child: np.ndarray
    length: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1; the higher, the sooner random splits set a row apart."""
        total = np.zeros(len(x))
        every = np.arange(len(x))
        for feature, at, child, length in zip(self.feature, self.at, self.child, self.length, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = np.where(child[node] > 0, child[node] + (x[every, feature[node]] >= at[node]), node)
            total += length[node]
        return 2 ** (-total / len(self.feature) / expected_path(TREE_ROWS))


def grow(good: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 0) -> Forest:
    """Trees over samples of ``good`` rows, split at random between ``low`` and ``high``."""
    random = np.random.default_rng(seed)
    trees = []
    for _ in range(TREES):
        rows = good[random.choice(len(good), min(TREE_ROWS, len(good)), replace=False)]
        nodes, waiting = [(0, 0.0, 0, 0.0)], [(0, 0, rows, low, high)]
        while waiting:
            node, depth, rows, low_here, high_here = waiting.pop()
            wide = np.flatnonzero(high_here > low_here)
            if len(rows) < 2 or depth == DEPTH or not len(wide):
                nodes[node] = (0, 0.0, 0, depth + expected_path(len(rows)))
                continue
            feature = random.choice(wide)
            at = random.uniform(low_here[feature], high_here[feature])
            below, above = high_here.copy(), low_here.copy()
            below[feature] = above[feature] = at
            right, child = rows[:, feature] >= at, len(nodes)
            nodes[node] = (feature, at, child, 0.0)
            nodes += [(0, 0.0, 0, 0.0)] * 2
            waiting += [(child, depth + 1, rows[~right], low_here, below), (child + 1, depth + 1, rows[right], above, high_here)]
        trees.append(np.array(nodes))
    table = np.zeros((TREES, max(map(len, trees)), 4))
    for tree, nodes in zip(table, trees, strict=True):
        tree[: len(nodes)] = nodes
    return Forest(table[..., 0].astype(np.int8), table[..., 1], table[..., 2].astype(np.int32), table[..., 3])


def scored(rows: DataFrame, forest: Forest) -> DataFrame:
    """``rows`` (``doc_id``, the ``COUNTS`` and perhaps a label) with their anomaly ``score``."""
    shared = rows.sparkSession.sparkContext.broadcast(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            score = np.round(shared.value.scores(features(batch)) * SCORE_STEPS) / SCORE_STEPS
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "score"])

    return rows.mapInArrow(run, rows.schema.simpleString()[7:-1].replace(":", " ") + ", score double")


def _threshold(labelled: DataFrame, most_lost: float) -> float:
    """The score from which on documents are rejected: what best parts both labels, losing at most ``most_lost`` of the good ones.

    Scores come in steps, so the driver gets a bounded number of counts from any number of documents.
    """
    found = labelled.groupBy("score").agg(F.sum("good").alias("good"), F.count("*").alias("n")).orderBy(F.desc("score")).collect()
    good = np.array([r.good for r in found])
    bad = np.array([r.n for r in found]) - good
    lost, caught = np.cumsum(good) / good.sum(), np.cumsum(bad) / bad.sum()
    best = np.where(lost <= most_lost, caught - lost, 0).argmax()
    return found[best].score if lost[best] <= most_lost else 2.0


def judge(docs: DataFrame, labels: DataFrame, most_lost: float = MOST_LOST) -> DataFrame:
    """``doc_id``, the ``COUNTS``, ``base_failed``, ``score`` and ``kept`` for every row of ``docs`` (``doc_id, text``).

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad). ``score`` is from 0
    (like good documents) to 1, and null if there is nothing to calibrate with.
    """
    found = stage(statistics(docs), "quality-statistics")
    known = labels.where("quality IN (0, 1)").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.min("quality").cast("int").alias("good"))
    labelled = stage(found.where(f"NOT ({BASE_FAILED})").join(known, "doc_id").select("doc_id", *COUNTS, "good"), "quality-labelled")
    both = labelled.agg(F.countDistinct("good")).first()[0] == 2
    if both:
        limits = labelled.mapInArrow(_limits, "low array<double>, high array<double>").collect()
        low, high = np.min([r.low for r in limits], axis=0), np.max([r.high for r in limits], axis=0)
        sample = labelled.where("good = 1").orderBy(F.xxhash64("doc_id"), *COUNTS).select(*COUNTS).limit(TREES * TREE_ROWS)
        forest = grow(features(sample.toArrow().combine_chunks().to_batches()[0]), low, high)
        threshold = _threshold(scored(labelled, forest), most_lost)
        found = scored(found, forest)
    else:
        threshold, found = 2.0, found.withColumn("score", F.lit(None).cast("double"))
    return found.withColumn("base_failed", F.expr(BASE_FAILED)).withColumn("kept", F.expr("NOT base_failed") & (F.coalesce("score", F.lit(0.0)) < threshold))


def _limits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least and largest value of each feature among a task's rows."""
    found = [(x.min(axis=0), x.max(axis=0)) for x in map(features, filter(len, batches))]
    if found:
        low, high = np.min([f[0] for f in found], axis=0), np.max([f[1] for f in found], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([side.tolist()], pa.list_(pa.float64())) for side in (low, high)], ["low", "high"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every stored document."""
    found = judge(read_documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return found.select("doc_id", *COUNTS[:5], "base_failed", "kept", "score")
