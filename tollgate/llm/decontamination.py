"""Finding passages of benchmark items in training documents.

Word trigrams of the items are looked up in the documents and counted there. The
rare ones become seeds, which join documents to items: all trigrams that are not
common, and the rarest of each stretch of an item, so that an item copied very
often keeps seeds too. Around each seed the document is aligned with the item by
the Smith-Waterman algorithm over words, so copies with changed, added or missing
words still score. The score is the share of the item that the alignment covers,
less its edits.

Case and ASCII punctuation do not count. Items with fewer than three words, and
null texts on either side, match nothing. Texts that occur several times, in
documents or items, are searched once; each of their rows gets the result. Rows
that share an ``item_id`` or have none are searched one by one. A document's words
must fit in a task's memory; documents and items are spread over all tasks.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.llm.common import read_documents, read_table, stage, text_chunks, window_hashes, word_hashes

SEED_WORDS = 3
#: Least share of an item that an alignment has to cover.
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 1.0, -0.5, 0.5
#: A trigram is common if it occurs more than ``COMMON`` times and more than once in ``COMMON_TEXTS`` texts.
COMMON, COMMON_TEXTS = 100, 10_000
#: Of this many neighbouring trigrams of an item, the rarer half are seeds even if they are common.
STRETCH = 8

_PLAIN = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def plain_words(text: str) -> np.ndarray:
    """A hash for each word of a text."""
    return word_hashes().of(text.lower().encode().translate(_PLAIN).split())


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """Best local alignment of ``item`` in ``words``: its score and where it ends."""
    steps = GAP * np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1)
    best, end = 0.0, 0
    for word in item:
        now = np.maximum(row - GAP, 0)
        np.maximum(now[1:], row[:-1] + np.where(words == word, MATCH, MISMATCH), out=now[1:])
        row = np.maximum.accumulate(now + steps) - steps  # gaps along the words
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best, end


def _key(text: Column) -> Column:
    """What equal texts share."""
    return F.unhex(F.md5(text))


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [plain_words(t) for t in batch.column("text").to_pylist()]
        grams = [window_hashes(w, SEED_WORDS) for w in words]
        lists = [pa.array([v.view(np.int64) for v in values], pa.list_(pa.int64())) for values in (words, grams)]
        yield pa.RecordBatch.from_arrays([batch.column("item"), *lists], ["item", "words", "grams"])


def _marks(hashes: DataFrame) -> np.ndarray:
    """A bit for each value of the first 26 bits of a 64-bit hash, set where the only column of ``hashes`` has such a hash.

    These are 8 MB at most, whatever the number of hashes.
    """
    hashes = hashes.toDF("hash")
    bit = "shiftleft(1L, int(shiftrightunsigned(hash, 38) & 63))"
    cells = hashes.groupBy(F.expr("int(shiftrightunsigned(hash, 44))").alias("cell")).agg(F.expr(f"bit_or({bit})").alias("bits"))
    found = cells.toArrow()
    marks = np.zeros(1 << 20, np.uint64)
    marks[found.column("cell").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return marks


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash (unsigned) may be one of those that ``marks`` was made of."""
    bits = marks[(hashes >> np.uint64(44)).astype(np.int64)] >> (hashes >> np.uint64(38) & np.uint64(63))
    return bits & np.uint64(1) != 0


def _texts_of(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``text_key, text`` of the rows whose text is among ``keys``, and of few others.

    Most texts hold no item. Left out here, they need not be moved by a join.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_marks(keys.select(F.xxhash64("text_key"))))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _marked(shared.value, batch.column("hash").to_numpy().view(np.uint64))
            yield batch.select(["text_key", "text"]).filter(pa.array(found))

    texts = docs.where("text IS NOT NULL").select(_key(F.col("text")).alias("text_key"), "text")
    return texts.withColumn("hash", F.xxhash64("text_key")).mapInArrow(pick, "text_key binary, text string")


def _shared_trigrams(docs: DataFrame, marks: np.ndarray) -> DataFrame:
    """For each different text that may share trigrams with an item: ``text_key, grams, places``."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for chunk in (c for b in batches for c in text_chunks(b)):
            keys, grams, places = [], [], []
            for key, text in zip(chunk.column("text_key"), chunk.column("text"), strict=True):
                own = window_hashes(plain_words(text.as_py()), SEED_WORDS)
                at = np.flatnonzero(_marked(marks, own))
                if len(at):
                    keys.append(key.as_py())
                    grams.append(own[at].view(np.int64))
                    places.append(at.astype(np.int32))
            columns = [pa.array(keys, pa.binary()), pa.array(grams, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["text_key", "grams", "places"])

    texts = docs.where("text IS NOT NULL").select(_key(F.col("text")).alias("text_key"), "text")
    found = texts.mapInArrow(find, "text_key binary, grams array<bigint>, places array<int>")
    return found.dropDuplicates(["text_key"])


def _seeds(items: DataFrame, shared: DataFrame) -> DataFrame:
    """The rare trigrams of each item: ``gram, item, offset, size``."""
    counts = shared.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    texts = shared.agg(F.count("*").alias("texts"))
    grams = items.select("item", F.size("words").alias("size"), F.posexplode("grams").alias("offset", "gram"))
    stretch = Window.partitionBy("item", F.floor(F.col("offset") / STRETCH)).orderBy("n", "offset")
    ranked = grams.join(counts, "gram").withColumn("rank", F.row_number().over(stretch)).crossJoin(F.broadcast(texts))
    rare = (F.col("n") <= F.greatest(F.lit(COMMON), F.col("texts") / COMMON_TEXTS)) | (F.col("rank") <= STRETCH // 2)
    return ranked.where(rare).select("gram", "item", "offset", "size")


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words at the places where each text may hold an item."""
    for chunk in (c for b in batches for c in text_chunks(b)):
        rows = []
        for key, text, places in zip(chunk.column("text_key"), chunk.column("text"), chunk.column("places"), strict=True):
            words = plain_words(text.as_py()).view(np.int64)
            rows += [(key.as_py(), p["item"], max(0, p["low"]), words[max(0, p["low"]) : p["high"]]) for p in places.as_py()]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        kinds = (pa.binary(), pa.binary(), pa.int32(), pa.list_(pa.int64()))
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, ["text_key", "item", "low", "near"])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The alignments that score enough."""
    for batch in batches:
        rows = []
        for key, item, low, near, words in zip(*(batch.column(c) for c in ("text_key", "item", "low", "near", "words")), strict=True):
            own, near = words.values.to_numpy(), near.values.to_numpy()
            if np.isin(own, near).sum() < LEAST_SCORE * len(own):
                continue
            score, end = align(own, near)
            if score >= LEAST_SCORE * len(own):
                start = end - align(own[::-1], near[:end][::-1])[1]
                rows.append((key.as_py(), item.as_py(), score / len(own), low.as_py() + start, low.as_py() + end))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = (pa.binary(), pa.binary(), pa.float64(), pa.int32(), pa.int32())
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, ["text_key", "item", "score", "start_word", "end_word"])


def _text_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The best alignment of each item found in a text: ``text_key, item, score, start_word, end_word``."""
    texts = benchmark.where("text IS NOT NULL").select(_key(F.col("text")).alias("item"), "text").dropDuplicates(["item"])
    items = texts.mapInArrow(_item_words, "item binary, words array<bigint>, grams array<bigint>")
    items = stage(items.where(F.size("words") >= SEED_WORDS), "benchmark_items")
    shared = stage(_shared_trigrams(docs, _marks(items.select(F.explode("grams").alias("gram")))), "benchmark_trigrams")
    seeds = stage(_seeds(items, shared), "benchmark_seeds")

    # An alignment that scores enough has no more words added than the item has, so the places where
    # an item would start are taken together in bands of its length, with as much again on both sides.
    hits = shared.select("text_key", F.explode(F.arrays_zip("grams", "places")).alias("hit")).select("text_key", "hit.*")
    band = F.floor((F.col("places") - F.col("offset")) / F.col("size")).cast("int")
    near = hits.join(seeds, hits["grams"] == seeds["gram"]).select("text_key", "item", "size", band.alias("band")).distinct()
    place = F.struct("item", ((F.col("band") - 1) * F.col("size")).alias("low"), ((F.col("band") + 3) * F.col("size")).alias("high"))
    places = stage(near.groupBy("text_key").agg(F.collect_list(place).alias("places")), "benchmark_places")

    windows = _texts_of(docs, places).join(places, "text_key").mapInArrow(_windows, "text_key binary, item binary, low int, near array<bigint>")
    windows = windows.dropDuplicates(["text_key", "item", "low"]).join(items.select("item", "words"), "item")
    found = windows.mapInArrow(_aligned, "text_key binary, item binary, score double, start_word int, end_word int")
    best = F.max_by(F.struct("score", "start_word", "end_word"), F.struct("score", -F.col("start_word"), -F.col("end_word")))
    return stage(found.groupBy("text_key", "item").agg(best.alias("best")).select("text_key", "item", "best.*"), "benchmark_leaks")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item found in it: ``doc_id, item_id, score, start_word, end_word``."""
    leaks = _text_leaks(docs, benchmark)
    ids = benchmark.select("item_id", _key(F.col("text")).alias("item")).distinct()
    rows = docs.select(F.col("doc_id").cast("bigint"), _key(F.col("text")).alias("text_key"))
    found = rows.join(leaks, "text_key").join(ids, "item")
    return found.select("doc_id", F.col("item_id").cast("bigint"), "score", "start_word", "end_word")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no benchmark item."""
    leaked = _text_leaks(docs, benchmark).select("text_key").distinct()
    return docs.join(leaked, _key(docs["text"]) == leaked["text_key"], "left_anti")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with their places."""
    return find_leaks(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
