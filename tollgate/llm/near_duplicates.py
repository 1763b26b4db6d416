"""Near-duplicate documents by HyperMinHash sketches of word shingles.

A document is the set of its distinct shingles (runs of ``width`` words). Its
sketch keeps, for each of many hash functions, the smallest hash value as a
leading-zero count and a few mantissa bits, 16 bits in all. Groups of
registers (bands) that agree bring documents into a common bucket; agreeing
registers, corrected for chance collisions of the compressed values, estimate
the similarity; estimates that come near the threshold are confirmed on the
full sets.

Within a bucket, documents are compared with a hub, not with each other: one
that is linked with the hub needs no further link to be in its component, so a
bucket of n copies costs n comparisons. Only where a bucket still holds several
components are its members compared with each other, in blocks of bounded size,
which report no pairs but the few links that join components.

Documents without text or words have an empty set and are linked with nothing.
With fewer words than ``width``, all words together are the one shingle. Equal
sets count as one until the end, so exact copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.common import WordHashes, mixed, read_documents, stage, text_chunks, window_hashes, word_hashes
from tollgate.llm.components import components

#: 32 bands of 5 registers find a pair at similarity 0.8 with probability 1 - 3e-6.
BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Standard errors below the threshold at which an estimate still leads to a comparison of full sets.
MARGIN = 5.0

#: Size of a block in comparisons within a cluster.
BLOCK_BYTES, BLOCK_DOCUMENTS = 8_000_000, 512

_SEEDS = mixed(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)
_FACTORS, _OFFSETS = _SEEDS[0] | np.uint32(1), _SEEDS[1]


def shingles(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the word runs of a text, A-Z lower-cased."""
    words = text.encode().lower().split() if text else []
    return np.unique(window_hashes(hashes.of(words), min(width, len(words)))) if words else np.empty(0, np.uint64)


def sketch(values: np.ndarray) -> np.ndarray:
    """Registers of a shingle set: leading zeros of the least hash (high 6 bits) and the bits after its first one."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 1024):
        part = short[start : start + 1024, None] * _FACTORS + _OFFSETS
        np.minimum(least, part.min(axis=0), out=least)
    bits = np.frexp(least.astype(np.float64))[1].astype(np.uint64)  # length in bits
    fraction = ((least.astype(np.uint64) << (np.uint64(32) - bits)) & np.uint64(0x7FFFFFFF)) >> np.uint64(31 - MANTISSA_BITS)
    return (((np.uint64(32) - bits) << np.uint64(MANTISSA_BITS)) | fraction).astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from rows of registers, less what unrelated sets of these sizes agree by chance.

    Two minima with densities n·exp(-nx) and m·exp(-mx) fall into a common
    cell (of width x/2^r·1/(2 ln 2) on average) with probability
    c·nm/(n+m)^2, where c = 1/(2 ln 2)/2^r.
    """
    chance = size_a * size_b / (size_a + size_b) ** 2 / (2 * np.log(2)) / 2**MANTISSA_BITS
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = word_hashes()
        for batch in batches:
            for chunk in text_chunks(batch):
                sets = [shingles(t, width, hashes) for t in chunk.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        chunk.column("doc_id"),
                        pa.array(map(len, sets), pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                        pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_id", "registers"],
                )

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, set_id binary, registers binary")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = word_hashes()
        for batch in batches:
            for chunk in text_chunks(batch):
                sets = [shingles(t, width, hashes).tobytes() for t in chunk.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id bigint, shingles binary")


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes allow the threshold and whose estimate comes near it."""
    share = percent / 100
    least = share - MARGIN * (share * (1 - share) / REGISTERS) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = _registers(batch.column("ra")), _registers(batch.column("rb"))
            sizes = [batch.column(c).to_numpy().astype(float) for c in ("na", "nb")]
            yield batch.select(["a", "b"]).filter(pa.array(estimate(a, b, *sizes) >= least))

    sides = [sketches.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n{s}"), F.col("registers").alias(f"r{s}")) for s in "ab"]
    joined = pairs.join(sides[0], "a").join(sides[1], "b")
    return joined.where(f"100 * least(na, nb) >= {percent} * greatest(na, nb)").mapInArrow(run, "a bigint, b bigint")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column("sa"), batch.column("sb"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = [sets.select(F.col("doc_id").alias(s), F.col("shingles").alias(f"s{s}")) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(run, "a bigint, b bigint")


def _linked_in_blocks(members: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components of a cluster, enough of them to join what belongs together.

    Clusters (``cluster, doc_id, component``) are cut into blocks of bounded size
    before sketches and sets are joined to them; each pair of blocks is one
    group, in which documents that share a band are compared on their full sets.
    """
    members = stage(members.join(sketches.select("doc_id", "n_shingles"), "doc_id"), "members")
    blocks = F.ceil(F.greatest(8 * F.sum("n_shingles") / BLOCK_BYTES, F.count("*") / BLOCK_DOCUMENTS)).cast("int")
    # Written first, so that the join can split a large cluster.
    sizes = stage(members.groupBy("cluster").agg(blocks.alias("blocks")), "cluster-blocks")
    dealt = members.drop("n_shingles").join(sizes, "cluster").withColumn("own", F.expr("pmod(xxhash64(doc_id), blocks)"))
    dealt = dealt.join(sketches, "doc_id").join(sets, "doc_id").withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
    dealt = dealt.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})

    def compare(group: pa.Table) -> pa.Table:
        ids, component, own = (group.column(c).to_numpy() for c in ("doc_id", "component", "own"))
        registers = _registers(group.column("registers"))
        bands = registers.view(np.dtype((np.void, 2 * ROWS))).reshape(len(ids), BANDS)
        bands = np.stack([np.unique(bands[:, k], return_inverse=True)[1] for k in range(BANDS)], axis=1)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
        sizes = np.array(list(map(len, sets)))
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        has = np.zeros(len(values), bool)
        crossing = own.min() != own.max()
        links = []
        for k in range(len(ids)):
            due = (component != component[k]) & ((own > own[k]) if crossing else (np.arange(len(ids)) > k))
            due &= 100 * np.minimum(sizes, sizes[k]) >= percent * np.maximum(sizes, sizes[k])
            due[due] = (bands[due] == bands[k]).any(axis=1)
            if not due.any():
                continue
            mine = codes[starts[k] : starts[k] + sizes[k]]
            has[mine] = True
            common = np.add.reduceat(has[codes], starts, dtype=np.int64)
            has[mine] = False
            linked = np.flatnonzero(due & (100 * common >= percent * (sizes + sizes[k] - common)))
            # One link per component that is met; they are one component from here on.
            for c in np.unique(component[linked]):
                links.append((ids[k], ids[linked[component[linked] == c][0]]))
                component = np.where(component == c, component[k], component)
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    columns = dealt.select("cluster", "i", "j", "own", "doc_id", "component", "registers", "shingles")
    return columns.groupBy("cluster", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their sets' similarity reaches ``percent``; a
    component is named by its smallest ``doc_id``, which is the one kept.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    all_sets = stage(_sketches(docs, width), "sketches")
    copies = stage(all_sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "set-copies")
    firsts = copies.select(F.col("first_id").alias("doc_id"), "set_id")
    sketches = stage(all_sets.join(firsts, ["doc_id", "set_id"]).dropDuplicates(["doc_id"]).drop("set_id"), "distinct-sketches")

    # Buckets with more than one document.
    key = F.expr(f"transform(sequence(0, {BANDS - 1}), b -> xxhash64(b, substring(registers, b * {2 * ROWS} + 1, {2 * ROWS})))")
    banded = sketches.select("doc_id", F.explode(key).alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    buckets = stage(banded.join(shared, "key"), "buckets")
    sets = stage(_full_sets(docs.join(buckets.select("doc_id").distinct(), "doc_id"), width), "full-sets")

    # First, every bucket's members against its smallest document.
    hubs = stage(buckets.groupBy("key").agg(F.min("doc_id").alias("hub")), "hubs")
    pairs = buckets.join(hubs, "key").where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    links = stage(_confirmed(_likely(pairs, sketches, percent), sets, percent), "links")
    labels = stage(components(links), "labels")

    # Then what no hub has brought together: buckets whose other members are still in several components.
    rest = buckets.join(hubs, "key").where("doc_id != hub").join(labels, F.col("doc_id") == F.col("node"), "left")
    rest = rest.select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    open_keys = rest.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("doc_id").alias("first"))
    open_links = rest.join(open_keys.where("low < high"), "key").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    clusters = components(open_links).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    members = clusters.join(labels, F.col("doc_id") == F.col("node"), "left")
    members = members.select("cluster", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    more = _linked_in_blocks(members, sketches, sets, percent)
    labels = stage(components(links.union(stage(more, "block-links"))), "labels")

    named = copies.join(labels, F.col("first_id") == F.col("node"), "left")
    named = named.select("set_id", F.coalesce("component", "first_id").alias("component_id"))
    out = all_sets.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def deduplicate(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns.

    Rows are told apart by ``doc_id``: of rows that repeat one, a single row
    stays. Rows without a ``doc_id`` are not compared and stay.
    """
    named = docs.where("doc_id IS NOT NULL")
    kept = near_duplicates(named, width, percent).where("kept").select("doc_id").distinct()
    one = named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one.select(*docs.columns).union(docs.where("doc_id IS NULL"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by pairs of neighbouring words, at a similarity of 0.8."""
    return near_duplicates(read_documents(spark, data_dir), width=2)
