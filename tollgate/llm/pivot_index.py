"""Near-duplicate embeddings by a pivot-permutation index.

Every vector is described by the reference points (pivots) nearest to it, in
order. Inverted lists hold, for each pivot and label, the vectors that have it
among their nearest. Vectors that meet in a list and share several pivots are
candidates; candidates are verified by their cosine in double precision.

Pivots are a bounded sample of the vectors; every vector is indexed. A list
too long for one task is cut into blocks, and each pair of blocks is compared on
its own. Comparisons report link counts and the few links that join groups,
never all pairs.

Vectors that are null, of zero length or hold null or non-finite components,
and vectors without a label, are linked with nothing. Vectors are compared only
with those of equal label and dimension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.common import read_table, stage
from tollgate.llm.components import components

#: Reference points, and how many of the nearest describe a vector.
PIVOTS, NEAREST = 128, 8
#: Pivots that two vectors must share to be compared.
LEAST_SHARED = 2
#: Vectors in a block of an inverted list.
BLOCK = 1024


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = np.array([v.as_py() for v in vectors], np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _described(usable: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """``usable`` with the ordered numbers of each vector's nearest pivots."""
    shared = usable.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("embedding")])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                near = np.argsort(-(_unit(part.column("embedding")) @ shared.value[int(size)].T), axis=1, kind="stable")[:, :NEAREST]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(near.astype(np.int32).tolist(), pa.list_(pa.int32()))], [*part.schema.names, "pivots"])

    return usable.mapInArrow(run, "vec_id bigint, label string, embedding array<double>, pivots array<int>")


def _pivots(usable: DataFrame) -> dict[int, np.ndarray]:
    """Reference points for each dimension: distinct vectors with the smallest hashes."""
    sizes = [r[0] for r in usable.select(F.size("embedding")).distinct().limit(65).collect()]
    if len(sizes) > 64:
        raise ValueError("vectors have more than 64 different dimensions")
    out = {}
    for size in sizes:
        some = usable.where(F.size("embedding") == size).select("embedding").distinct().orderBy(F.xxhash64("embedding")).limit(PIVOTS)
        out[size] = _unit(some.toArrow().column("embedding"))
    return out


def compare(group: pa.Table, least: float) -> pa.Table:
    """Links between two blocks of an inverted list (or within one), each counted only in the first list that both share."""
    ids, own = group.column("vec_id").to_numpy(), group.column("own").to_numpy()
    pivot = group.column("pivot")[0].as_py()
    vectors = _unit(group.column("embedding"))
    near = np.array(group.column("pivots").to_pylist())
    has = np.zeros((len(ids), PIVOTS), np.float32)
    np.put_along_axis(has, near, 1, axis=1)
    crossing = own.min() != own.max()
    left = np.flatnonzero(own == own.min())
    right = np.flatnonzero(own == own.max())
    candidate = (has[left] @ has[right].T >= min(LEAST_SHARED, near.shape[1])) & (has[left, :pivot] @ has[right, :pivot].T == 0)
    if not crossing:
        candidate &= np.arange(len(left))[:, None] < np.arange(len(right))
    linked = candidate & (vectors[left] @ vectors[right].T >= least)
    count = np.zeros(len(ids), np.int64)
    np.add.at(count, left, linked.sum(axis=1))
    np.add.at(count, right, linked.sum(axis=0))
    # Few links join the same groups: each vector with the first one that it is linked with, on either side.
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    a = np.concatenate([ids[left[rows]], ids[right[columns]]])
    b = np.concatenate([ids[right[linked.argmax(axis=1)[rows]]], ids[left[linked.argmax(axis=0)[columns]]]])
    # Groups that these leave apart are joined by one further link each.
    name = {int(i): int(i) for i in ids}

    def root(i: int) -> int:
        while name[i] != i:
            name[i] = i = name[name[i]]
        return i

    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        name[root(x)] = root(y)
    group_of = np.array([root(int(i)) for i in ids])
    more = []
    for k in np.flatnonzero(rows):
        met = right[linked[k]]
        for other in np.unique(group_of[met]):
            if other != group_of[left[k]]:
                more.append((ids[left[k]], ids[met[group_of[met] == other][0]]))
                group_of[group_of == other] = group_of[left[k]]
    a, b = np.append(a, [x for x, _ in more]).astype(np.int64), np.append(b, [y for _, y in more]).astype(np.int64)
    counted = count > 0
    return pa.table({
        "a": np.concatenate([ids[counted], a]),
        "b": np.concatenate([ids[counted], b]),
        "n": np.concatenate([count[counted], np.zeros(len(a), np.int64)]),
    })


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors are linked if their labels are equal and their cosine is at
    least ``least``. A component is named by its smallest ``vec_id``.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    sound = "label IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0)"
    usable = vectors.where(sound)
    indexed = stage(_described(usable, _pivots(usable)), "pivot-index")
    lists = indexed.select("vec_id", "label", "embedding", "pivots", F.explode("pivots").alias("pivot"), F.size("embedding").alias("size"))
    keys = ["label", "size", "pivot"]
    lengths = indexed.select("label", F.size("embedding").alias("size"), F.explode("pivots").alias("pivot")).groupBy(keys).agg(F.count("*").alias("n"))
    dealt = lists.join(lengths.select(*keys, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), keys)
    dealt = dealt.withColumn("own", F.expr("cast(pmod(xxhash64(vec_id), blocks) AS int)")).withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
    dealt = dealt.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
    groups = dealt.select(*keys, "i", "j", "own", "vec_id", "embedding", "pivots").groupBy(*keys, "i", "j")
    found = stage(groups.applyInArrow(lambda g: compare(g, least), "a bigint, b bigint, n bigint"), "vector-links")

    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    labels = components(found.where("a != b").select("a", "b").distinct()).withColumnRenamed("node", "vec_id")
    out = vectors.select("vec_id").join(counts, "vec_id", "left").join(labels, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label, at a cosine of 0.93."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
