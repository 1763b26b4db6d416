"""Removing passages that repeat earlier text, found by difference-cover anchors.

A passage is a window of ``WINDOW`` consecutive words. Anchors, hashes of
shorter windows, are taken only at positions whose remainder modulo ``PERIOD``
is in ``COVER``. Any two positions can be shifted by the same amount, less than
``PERIOD``, so that both are in the cover; hence two equal passages always share
an anchor at the same place within them, wherever they start. Only around
anchors that occur more than once is text extended to full passages and compared.

Every word that lies in a passage which also starts earlier (in a document with
a smaller ``doc_id``, or earlier in the same one) is removed. Passages are judged
on the input, so removals don't depend on each other. ``doc_id`` identifies a
text: rows that repeat it must repeat the text, and rows without it are left out.
A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.common import read_documents, stage, text_chunks, window_hashes, word_hashes

WINDOW = 20
#: A perfect difference set: each remainder but 0 is the difference of exactly two members.
PERIOD, COVER = 13, (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
#: Anchors need no full hashes, as passages are compared after them; short ones are smaller to shuffle.
_ANCHOR_BITS = np.uint64(48)


def _words(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of a text's word hashes, and their positions."""
    hashes = window_hashes(words, ANCHOR) >> (np.uint64(64) - _ANCHOR_BITS)
    at = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(len(hashes)) % PERIOD])
    return hashes[at].view(np.int64), at


def _all_anchors(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = word_hashes()
        for batch in batches:
            for chunk in text_chunks(batch):
                found = [np.unique(anchors(hashes.of(_words(t)))[0], return_counts=True) for t in chunk.column("text").to_pylist()]
                owners = np.repeat(chunk.column("doc_id").to_numpy(), [len(a) for a, _ in found])
                columns = [pa.array(owners), *(pa.array(np.concatenate(c)) for c in zip(*found, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "anchor", "n"])

    return docs.mapInArrow(run, "doc_id bigint, anchor bigint, n bigint")


def _passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` around the anchors listed in ``shared``: ``doc_id, start, passage``.

    ``passage`` is null where it repeats one that starts earlier in the same document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = word_hashes()
        for batch in batches:
            for doc, text, shared in zip(*(batch.column(c) for c in ("doc_id", "text", "shared")), strict=True):
                words = hashes.of(_words(text.as_py()))
                full = window_hashes(words, WINDOW)
                found, at = anchors(words)
                hit = np.zeros(len(words) + 1, np.int64)
                hit[at[np.isin(found, shared.values.to_numpy())] + 1] = 1
                before = np.cumsum(hit)
                start = np.flatnonzero(before[PERIOD : PERIOD + len(full)] > before[: len(full)])
                again = np.ones(len(start), bool)
                again[np.unique(full[start], return_index=True)[1]] = False
                passage = pa.array(full[start].view(np.int64), mask=again)
                columns = [pa.array(np.full(len(start), doc.as_py(), np.int64)), pa.array(start.astype(np.int32)), passage]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "passage"])

    return docs.mapInArrow(run, "doc_id bigint, start int, passage bigint")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, starts``: where in each document a passage starts that also starts earlier."""
    found = _all_anchors(docs)
    shared = stage(found.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    by_document = found.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
    passages = stage(_passages(docs.join(by_document, "doc_id")), "passages")
    first = passages.where("passage IS NOT NULL").groupBy("passage").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    later = passages.join(first.where("n > 1"), "passage").where("doc_id != first_id").select("doc_id", "start")
    later = later.union(passages.where("passage IS NULL").select("doc_id", "start"))
    return later.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: each text's remaining words, joined by single spaces."""
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id IS NOT NULL")
    joined = docs.join(stage(repeated_passages(docs), "repeats"), "doc_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                texts, totals, removed = [], [], []
                for text, starts in zip(chunk.column("text"), chunk.column("starts"), strict=True):
                    words = _words(text.as_py())
                    edges = np.zeros(len(words) + 1, np.int64)
                    if starts.is_valid:
                        at = starts.values.to_numpy()
                        np.add.at(edges, at, 1)
                        np.subtract.at(edges, at + WINDOW, 1)
                    keep = np.cumsum(edges[:-1]) == 0
                    texts.append(b" ".join(w for w, k in zip(words, keep.tolist(), strict=True) if k).decode() if starts.is_valid else b" ".join(words).decode())
                    totals.append(len(words))
                    removed.append(len(words) - int(keep.sum()))
                columns = [chunk.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    return joined.mapInArrow(run, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of what remains."""
    kept = remove_repeats(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
