"""Helpers shared by the operators of this package."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tollgate.session import run_folder

#: Distinct words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table; Python workers on this machine get to import this package from where the caller has it.

    On a cluster the package must be installed or sent along (``--py-files``).
    """
    workers, root = spark.sparkContext.environment, str(Path(__file__).resolve().parents[2])
    known = workers.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        workers["PYTHONPATH"] = os.pathsep.join(filter(None, [known, root]))
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def stage(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    This cuts the lineage: what follows survives lost executors without
    computing ``df`` again, and plans with the table's real size.
    """
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Gives a ``stage`` whose tables last until the end of the block.

    Shuffle files of the queries that run meanwhile go as soon as each has
    ended, instead of whenever the driver collects garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, written = spark.conf.get(setting, "false"), []

    def write(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
        written.append(f"{run_folder(spark, name)}/table")
        df.write.parquet(written[-1], compression=compression)
        return spark.read.schema(df.schema).parquet(written[-1])

    spark.conf.set(setting, "true")
    try:
        yield write
    finally:
        spark.conf.set(setting, before)
        for name in written:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


class WordHashes(dict):
    """64-bit hashes by word (bytes), computed once per word and worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@cache
def word_hashes() -> WordHashes:
    """The hashes that this worker remembers from task to task."""
    return WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive values, by its start.

    Runs of a power of two are combined from two halves; any other width
    from two runs that overlap and together cover it.
    """
    if len(values) < width:
        return np.empty(0, np.uint64)
    have, span = values, 1
    while span * 2 <= width:
        have = mixed(have[:-span] * np.uint64(0x9E3779B97F4A7C15) + have[span:])
        span *= 2
    if span < width:
        rest = width - span
        have = mixed(have[:-rest] * np.uint64(0xC2B2AE3D27D4EB4F) + have[rest:])
    return have


def text_chunks(batch: pa.RecordBatch, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``most_bytes`` (a longer text comes alone)."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in pairwise(edges):
        if end > start:
            yield batch.slice(start, end - start)
