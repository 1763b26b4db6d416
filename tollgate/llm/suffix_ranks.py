"""Removing byte strings that occur more than once, by distributed suffix sorting.

Suffixes are ranked by their first ``LENGTH`` bytes with a difference cover
modulo 3. Only suffixes at two of three positions are sorted: triples of letters
get names in sorted order, and triples of names get names again, which then stand
for nearly ``LENGTH`` bytes. The remaining suffixes are merged in by a leading
byte or two and the name that follows. Suffixes that then stand side by side with
equal prefixes are repeats. A letter is a 64-bit hash of ``LETTER`` bytes, so the
order is not that of an alphabet; equal prefixes stand side by side all the same.

Before that, text that can't repeat, or is known to, is set aside. Each string of
``LENGTH`` bytes names its smallest inner hash (a content-defined anchor). Strings
with an anchor of their own are unique. Neighbouring strings with a common anchor
form a unit, and units with equal contents repeat as a whole. One unit of each
content is left over, where its anchor also stands in other contents. What short
anchors leave over is sifted again with longer ones, which tell more strings apart
but form more units; the rest is sorted.

Strings are judged on the input, never across documents. ``doc_id`` identifies a
text: rows that repeat it must repeat the text, and rows without it are left out.
A null text is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.common import mixed, read_documents, stage, temporary_tables, text_chunks

LENGTH = 200
#: Bytes hashed for an anchor, at first and then for what is left over.
ANCHORS = (48, 184)
#: Anchors compare the hash's upper bits, with the position breaking ties.
_PLACE_BITS = np.uint64(30)
#: Bytes of a letter, of a triple of letters and of a triple of names.
LETTER = 22
TRIPLE, NAMED = 3 * LETTER, 9 * LETTER


def string_hashes(data: bytes, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes (8 or more) at each position."""
    if len(data) < width:
        return np.empty(0, np.uint64)
    have, span = mixed(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()), 8
    while span < width:
        step = min(span, width - span)
        have = mixed(have[:-step] * np.uint64(0x9E3779B97F4A7C15) + have[step:])
        span += step
    return have


class Texts:
    """The texts of a chunk (``doc_id, base, text``) in one string of bytes, so that arrays span all of them."""

    def __init__(self, chunk: pa.RecordBatch) -> None:
        parts = chunk.column("text").to_pylist()
        self.data = b"".join(parts)
        self.doc, self.base = (chunk.column(c).to_numpy() for c in ("doc_id", "base"))
        self.sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        self.offsets = np.cumsum(self.sizes) - self.sizes

    def starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Each start of a string of ``length`` bytes within a text: the text's number, and the place in ``data``."""
        count = np.maximum(self.sizes - length + 1, 0)
        owner = np.repeat(np.arange(len(count)), count)
        return owner, np.arange(len(owner)) + (self.offsets - np.cumsum(count) + count)[owner]


def units(texts: Texts, anchor: int) -> list[np.ndarray]:
    """Text number, first and last place, anchor hash and contents hash of each run of strings with a common anchor."""
    owner, place = texts.starts(LENGTH)
    if not len(place):
        return [np.empty(0, np.int64)] * 5
    have = string_hashes(texts.data, anchor)
    least = ((have >> _PLACE_BITS) << _PLACE_BITS) | np.arange(len(have), dtype=np.uint64)
    width, span = LENGTH - anchor + 1, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = (least[place] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero((np.diff(at) != 0) | (np.diff(owner) != 0)) + 1])
    starts, stops = place[first], place[np.append(first[1:], len(at)) - 1]
    # The anchor's place within the unit belongs to its content: equal contents then have equal anchors.
    contents = [xxhash.xxh3_64_intdigest(texts.data[s : e + LENGTH]) for s, e in zip(starts.tolist(), stops.tolist(), strict=True)]
    return [owner[first], starts, stops, have[at[first]].view(np.int64), np.array(contents, np.uint64).view(np.int64)]


def _all_units(texts: DataFrame, anchor: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                own = Texts(chunk)
                owner, starts, stops, names, contents = units(own, anchor)
                base = own.base[owner]
                shift = base - own.offsets[owner]
                columns = [own.doc[owner], base, starts + shift, stops + shift, names, contents]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["doc_id", "base", "start", "stop", "anchor", "content"])

    return texts.mapInArrow(run, "doc_id bigint, base bigint, start bigint, stop bigint, anchor bigint, content bigint")


def sift(texts: DataFrame, anchor: int, keep: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Ranges of starts in ``texts`` (``doc_id, base, text``): known repeats (``doc_id, start, stop``), and what is left over, as texts.

    Both are written by ``keep``. The side that names a frequent anchor is written
    before each join, so that the anchor's rows may be joined by several tasks.
    """
    with temporary_tables(texts.sparkSession) as write:
        found = write(_all_units(texts, anchor), "units")
        shared = write(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "shared-anchors")
        # Written before it is grouped, so that the tasks that join an anchor also count its contents ahead.
        several = write(found.join(shared, "anchor"), "shared-units").groupBy("anchor", "content")
        contents = write(several.agg(F.min(F.struct("doc_id", "base", "start", "stop")).alias("first"), F.count("*").alias("n")), "contents")
        repeated = write(contents.where("n > 1").select("anchor", "content"), "repeated-contents")
        whole = keep(found.join(repeated, ["anchor", "content"]).select("doc_id", "start", "stop"), "known-repeats")
        open_anchors = write(contents.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1").select("anchor"), "open-anchors")
        rest = write(contents.join(open_anchors, "anchor").select("first.*"), "left-over")
        return whole, keep(cut_out(texts, rest), "stretches")


def cut_out(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """The bytes of all strings that start in ``ranges`` (``doc_id, base, start, stop``), in the form of ``texts``."""
    part = F.substr("text", (F.col("start") - F.col("base") + 1).cast("int"), (F.col("stop") - F.col("start") + LENGTH).cast("int"))
    return texts.join(ranges, ["doc_id", "base"]).select("doc_id", F.col("start").alias("base"), part.alias("text"))


def _triples(texts: DataFrame) -> DataFrame:
    """Triples of letters at the sampled positions ``at`` and one and two triples further (``part``).

    ``rest0`` to ``rest2`` are the two bytes that a name at ``at`` lacks of the
    string that starts there, one byte or two bytes earlier; -1 if ``texts``
    doesn't hold that string.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, 1_000_000):
                own = Texts(chunk)
                owner, place = own.starts(NAMED)
                at = place - own.offsets[owner]
                sampled = (at + own.base[owner]) % 3 > 0
                owner, place, at = owner[sampled], place[sampled], at[sampled]
                doc, position, size = own.doc[owner], at + own.base[owner], own.sizes[owner]
                letters, value = string_hashes(own.data, LETTER).view(np.int64), np.frombuffer(own.data, np.uint8).astype(np.int32)
                byte = lambda k, place=place, value=value: value[np.clip(place + k, 0, len(value) - 1)]
                rests = [
                    np.where((at >= back) & (at - back + LENGTH <= size), byte(one) * 256 + byte(two), -1).astype(np.int32)
                    for back, one, two in ((0, NAMED, NAMED + 1), (1, -1, NAMED), (2, -2, -1))
                ]
                for part in range(3) if len(at) else ():
                    triple = [letters[place + part * TRIPLE + k * LETTER] for k in range(3)]
                    columns = [doc, position, np.full(len(at), part, np.int32), *triple, *rests]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["doc_id", "at", "part", "one", "two", "three", "rest0", "rest1", "rest2"])

    return texts.mapInArrow(run, "doc_id bigint, at bigint, part int, one bigint, two bigint, three bigint, rest0 int, rest1 int, rest2 int")


def name_triples(triples: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``triples`` with a ``name`` in place of ``one, two, three``: names ascend as the triples do.

    Triples that occur once are left out: no suffix that holds one can repeat.
    """
    triple = ["one", "two", "three"]
    several = triples.groupBy(triple).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    names = write(several.orderBy(triple).withColumn("name", F.monotonically_increasing_id()), "names")
    return triples.join(names, triple).drop(*triple)


def repeated_strings(texts: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``doc_id, start`` of every string of ``LENGTH`` bytes that occurs more than once in ``texts`` (``doc_id, base, text``)."""
    named = name_triples(_triples(texts), write).groupBy("doc_id", "at")
    parts = [F.max(F.when(F.col("part") == k, F.col("name"))).alias(c) for k, c in enumerate(("one", "two", "three"))]
    named = named.agg(*parts, *(F.max(c).alias(c) for c in ("rest0", "rest1", "rest2"))).dropna(subset=["one", "two", "three"])
    named = name_triples(write(named, "triples"), write)
    keys = F.array(*(F.struct((F.col("at") - k).alias("start"), F.lit(k).alias("back"), F.col(f"rest{k}").alias("rest")) for k in range(3)))
    merged = named.select("doc_id", "name", F.explode(keys).alias("key")).select("doc_id", "name", "key.*").where("rest >= 0")
    merged = write(merged, "merged-suffixes")
    prefix = ["name", "back", "rest"]
    equal = write(merged.groupBy(prefix).agg(F.count("*").alias("n")).where("n > 1").drop("n"), "equal-prefixes")
    return merged.join(equal, prefix).select("doc_id", "start").distinct()


def repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, starts, stops``: ranges of starts of strings that occur more than once in ``docs``."""
    texts = docs.select("doc_id", F.lit(0).cast("bigint").alias("base"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    with temporary_tables(docs.sparkSession) as write:
        first, texts = sift(texts, ANCHORS[0], write)
        second, texts = sift(texts, ANCHORS[1], write)
        single = repeated_strings(texts, write).select("doc_id", "start", F.col("start").alias("stop"))
        cuts = first.union(second).union(single).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
        return stage(cuts, "cuts")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans``: what remains of each text, and how much was cut in how many places."""
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id IS NOT NULL")
    joined = docs.join(repeats(docs), "doc_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, starts, stops in zip(*(batch.column(c) for c in ("doc_id", "text", "starts", "stops")), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if starts.is_valid:
                    np.add.at(edges, starts.values.to_numpy(), 1)
                    np.subtract.at(edges, stops.values.to_numpy() + LENGTH, 1)
                gone = np.cumsum(edges[:-1]) > 0
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((doc.as_py(), data[~gone].tobytes(), len(data), int(gone.sum()), spans))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(run, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document occur elsewhere in strings of 200, and a digest of what remains."""
    kept = remove_repeats(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
