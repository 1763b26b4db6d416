"""Packing tokenised documents into fixed-length training sequences.

Documents are tokenised and closed with an end id; one longer than a sequence
is cut into full pieces, its first piece taking the remainder. Sequences are
then filled in two steps. Exact complements: an index of the length sums of
single pieces, pairs and triples finds combinations that fill a gap exactly,
as long as pieces of those lengths are left. What remains goes best-fit: each
piece, longest first, into the fullest sequence that has room.

Both steps see only how many pieces there are of each length, which is at most
``capacity`` numbers whatever the corpus holds. The resulting plan says how
often each pattern of lengths is used; pieces take their places in it by their
rank among pieces of equal length.

A null or empty text is a document of the end id alone. Repeated rows are
packed once each; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.llm.common import read_documents, stage, text_chunks

CAPACITY = 2048
END_ID = 0
TOKENIZER = "byte_bpe_50k.json"


class WordIds(dict):
    """Token ids (4 bytes each) of words that follow a space."""

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer

    def encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def text(self, text: str) -> bytes:
        """Ids of a whole text. Tokens never span a single space before a word, so words are encoded once."""
        if re.search(r"\s\s", text):
            words = re.split(r"(?<=\S) (?=\S)", text)
        else:
            words = text.split(" ")
        if len(words) < 2 or not words[0] or not words[-1]:
            return self.encode([text])[0]
        first, *words = words
        if missing := [w for w in {*words} if w not in self]:
            if len(self) > 500_000:
                self.clear()
                missing = [*{*words}]
            self.update(zip(missing, self.encode([f" {w}" for w in missing]), strict=True))
        return self.encode([first])[0] + b"".join(map(self.__getitem__, words))


@cache
def _encoder(path: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return WordIds(Tokenizer.from_file(path))


def tokenize(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, the ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for chunk in text_chunks(batch):
                rows = []
                for doc, text in zip(chunk.column("doc_id").to_pylist(), chunk.column("text").to_pylist(), strict=True):
                    ids = (encoder.text(text) if text else b"") + END_ID.to_bytes(4, "little")
                    size = len(ids) // 4
                    starts = [0, *range(size % capacity or capacity, size, capacity)] if size > capacity else [0]
                    for k, (start, end) in enumerate(zip(starts, [*starts[1:], size], strict=True)):
                        own = ids[4 * start : 4 * end]
                        rows.append((doc, k, start, end - start, zlib.crc32(own), own if with_ids else None))
                columns = zip(*rows, strict=True) if rows else [[]] * 6
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
    out = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, schema)
    return out if with_ids else out.drop("ids")


def _pair_sums(lengths: Iterable[int]) -> int:
    """A bit for every sum of two of ``lengths``."""
    have = sum(1 << n for n in lengths)
    sums = 0
    for n in lengths:
        sums |= have << n
    return sums


def fill_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences use each, for ``counts`` pieces per length.

    Work and size depend on ``capacity`` alone, not on the counts: a pattern
    is used as often as its scarcest length allows.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(pattern: tuple[int, ...]) -> None:
        need = {n: pattern.count(n) for n in pattern}
        times = min(left[n] // k for n, k in need.items())
        plan.append((pattern, times))
        for n, k in need.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]

    def enough(pattern: tuple[int, ...]) -> bool:
        return all(left.get(n, 0) >= pattern.count(n) for n in pattern)

    # The index: which lengths are left, and which sums two of them make.
    have = np.zeros(capacity + 1, bool)
    have[[*left]] = True
    sums = _pair_sums(left)

    def pairs(total: int) -> list[tuple[int, int]]:
        """Pairs of lengths left that make ``total``, the largest length first."""
        one = np.flatnonzero(have[: total + 1] & have[total::-1])
        return [(int(n), total - int(n)) for n in one[::-1] if 2 * n >= total]

    def complement(longest: int) -> tuple[int, ...] | None:
        """One, two or three pieces that fill a sequence together with one of length ``longest``."""
        gap = capacity - longest
        if gap and enough((longest, gap)):
            return (gap,)
        if found := next((p for p in pairs(gap) if enough((longest, *p))), None):
            return found
        triples = ((int(n), *p) for n in np.flatnonzero(have[:gap])[::-1] if sums >> int(gap - n) & 1 for p in pairs(int(gap - n)))
        return next((t for t in triples if enough((longest, *t))), None)

    # Exact complements, longest pieces first: they have the fewest partners.
    for longest in range(capacity, 0, -1):
        while longest in left:
            rest = () if longest == capacity else complement(longest)
            if rest is None:
                break
            use((longest, *rest))
            if gone := [n for n in {longest, *rest} if n not in left]:
                have[gone] = False
                sums = _pair_sums(left)

    # Best fit for the residue: sequences with equal contents are handled together.
    open_by_room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    rooms: list[int] = []

    def put(pattern: tuple[int, ...], times: int) -> None:
        room = capacity - sum(pattern)
        if not open_by_room[room]:
            insort(rooms, room)
        open_by_room[room][pattern] = open_by_room[room].get(pattern, 0) + times

    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                if count >= each:
                    put((length,) * each, count // each)
                    count %= each
                else:
                    put((length,) * count, 1)
                    count = 0
                continue
            room = rooms[at]
            pattern, times = open_by_room[room].popitem()
            if not open_by_room[room]:
                rooms.pop(at)
            taken = min(times, count)
            if times > taken:
                put(pattern, times - taken)
            put((*pattern, length), taken)
            count -= taken
    plan += [(pattern, times) for own in open_by_room.values() for pattern, times in own.items()]
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: ranks at which a run of places begins, the run's first sequence and its offset there."""
    runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    used: dict[int, int] = defaultdict(int)
    sequence = 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            runs[length].append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return {n: tuple(np.array(c, np.int64) for c in zip(*own, strict=True)) for n, own in runs.items()}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with a ``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset`` added."""
    spark = pieces.sparkSession
    # Ranks among equal lengths, counted in salted groups so that a common length spans many tasks.
    salts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)).cast("int"))
    groups = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_salt")) - F.col("_n")
    groups = stage(groups.select("length", "_salt", "_n", before.alias("_before")), "length-groups")
    counts = {r.length: r.n for r in groups.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(fill_plan(counts, capacity)))  # bounded by capacity

    own_rank = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")) - 1
    ranked = salted.withColumn("_own", own_rank).join(groups.drop("_n"), ["length", "_salt"])
    ranked = ranked.withColumn("_rank", F.col("_before") + F.col("_own")).drop("_salt", "_own", "_before")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            order = np.argsort(length, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else ():
                starts, first, at = places.value[int(length[own[0]])]
                run = np.searchsorted(starts, rank[own], side="right") - 1
                sequence[own] = first[run] + rank[own] - starts[run]
                offset[own] = at[run]
            kept = [n for n in batch.schema.names if n != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"]
            )

    ordered = ranked.select(*pieces.columns, "_rank")
    schema = ", ".join(f"`{n}` {k}" for n, k in pieces.dtypes) + ", sequence_id bigint, offset bigint"
    return ordered.mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry theirs (4 bytes an id)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # a sequence holds at most ``capacity`` ids
    joined = F.aggregate(parts, F.lit(b""), lambda out, p: F.concat(out, p["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise ``docs`` and pack all pieces; see ``tokenize`` and ``pack`` for the columns."""
    return pack(stage(tokenize(docs, tokenizer or tokenizer_path(), with_ids=False), "pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences."""
    return pack_documents(read_documents(spark, data_dir)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
