"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of bit masks holds a Bloom filter for every language at once: bit L
of a slot belongs to the filter of language L. An n-gram is looked up in a few
slots; the AND of their masks names all languages that contain it. Per text,
the n-grams of each language are counted and corrected for the filter's false
positives; the language that explains most n-grams wins.

A null text, or one without a letter, is ``und`` with score 0. Labels that are
null are not learned from. With nothing to learn from, every text is ``und``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.llm.common import read_documents, text_chunks

UNDETERMINED = "und"
WIDTH = 4
#: At most this many distinct labelled texts are learned from, equally many of each language that has them;
#: they are picked by a hash of the text.
LEARN_FROM = 12_000
#: Slots of the filter table, as a power of two, and look-ups per n-gram.
SLOT_BITS = 20
LOOKUPS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77))
#: A language contains an n-gram if it occurs there this often and at least a
#: tenth as frequently as where it is most frequent.
LEAST_COUNT, LEAST_SHARE = 3, 0.1


class Filters(NamedTuple):
    languages: list[str]
    #: For each group of 64 languages, a word per slot with a bit for each of them.
    masks: np.ndarray
    #: Share of random n-grams that each language's filter wrongly holds.
    false_rate: np.ndarray


@cache
def _folded() -> np.ndarray:
    """Lower-case code point for each letter, 0 for all else."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for point in range(sys.maxunicode + 1):
        if (c := chr(point)).isalpha():
            table[point] = ord(c.lower()[0])
    return table


def ngram_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all n-grams whose second character is a letter, the text each is of, and letters per text."""
    # Every text stands between blanks, so its n-grams don't depend on the texts beside it.
    joined = "".join("\n" * (WIDTH - 1) + (t or "") for t in [*texts, ""])
    sizes = np.fromiter((len(t or "") + WIDTH - 1 for t in texts), np.int64, len(texts))
    points = _folded()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.append(np.repeat(np.arange(len(texts)), sizes), np.zeros(WIDTH - 1, np.int64))
    letters = np.bincount(owner[points > 0], minlength=len(texts))
    if len(points) < WIDTH:
        return np.empty(0, np.uint32), np.empty(0, np.int64), letters
    count = len(points) - WIDTH + 1
    codes = np.zeros(count, np.uint32)
    for k in range(WIDTH):
        codes = codes * np.uint32(0x01000193) + points[k : k + count] * np.uint32(0x2C1B3C6D)
        codes ^= codes >> np.uint32(15)
    keep = points[1 : 1 + count] > 0
    return codes[keep], owner[1 : 1 + count][keep], letters


def _slots(codes: np.ndarray) -> list[np.ndarray]:
    return [(codes * k) >> np.uint32(32 - SLOT_BITS) for k in LOOKUPS]


def _bits(masks: np.ndarray, language: int) -> np.ndarray:
    """One language's bit in each column of ``masks``."""
    own = masks[language // 64]
    return (own >> own.dtype.type(language % 64)) & own.dtype.type(1)


def learn(labelled: DataFrame) -> Filters:
    """Build the filters from ``(text, lang)`` rows; at most ``LEARN_FROM`` of them are read."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array(batch.column("text").to_pylist(), object)
            for lang in sorted(set(langs)):
                codes, n = np.unique(ngram_codes(list(texts[langs == lang]))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(n.astype(np.int64))],
                    ["lang", "code", "n"],
                )

    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang", F.xxhash64("text").alias("hash"))
    hashes = known.select("lang", "hash").distinct()
    share = max(1, LEARN_FROM // max(1, hashes.select("lang").distinct().count()))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = hashes.withColumn("place", place).where(F.col("place") <= share).select("lang", "hash").limit(LEARN_FROM)
    sample = known.join(F.broadcast(chosen), ["lang", "hash"]).dropDuplicates(["lang", "hash"])
    counts = sample.mapInArrow(count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= LEAST_COUNT).toArrow()
    lang, code, n = (found.column(c).to_numpy() for c in ("lang", "code", "n"))
    languages = sorted(set(lang))
    word = np.min_scalar_type((1 << min(64, max(1, len(languages)))) - 1)
    masks = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), word)
    codes, at = np.unique(code, return_inverse=True)
    share = np.zeros((len(languages), len(codes)))
    for k, name in enumerate(languages):
        own = lang == name
        share[k, at[own]] = n[own] / n[own].sum()
    for k in range(len(languages)):
        held = codes[(share[k] > 0) & (share[k] >= LEAST_SHARE * share.max(axis=0))].astype(np.uint32)
        for slots in _slots(held):
            masks[k // 64][slots] |= word.type(1 << k % 64)
    filled = np.array([_bits(masks, k).mean() for k in range(len(languages))])
    return Filters(languages, masks, filled ** len(LOOKUPS))


def identify(texts: list[str | None], filters: Filters) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; the score is the share of its n-grams that the language explains."""
    codes, owner, letters = ngram_codes(texts)
    total = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    if not filters.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    first, *rest = _slots(codes)
    masks = filters.masks[:, first]
    for slots in rest:
        masks &= filters.masks[:, slots]
    share = np.empty((len(filters.languages), len(texts)))
    for k, false in enumerate(filters.false_rate):
        held = np.bincount(owner, weights=_bits(masks, k), minlength=len(texts))
        share[k] = (held / total - false) / (1 - false)
    best = share.argmax(axis=0)
    names = [filters.languages[k] if n else UNDETERMINED for k, n in zip(best, letters, strict=True)]
    return names, np.where(letters > 0, share.max(axis=0).clip(0, 1), 0.0)


def predict(docs: DataFrame, filters: Filters, key: str = "doc_id") -> DataFrame:
    """``(key, lang_pred, score)`` for every row of ``docs``, from its whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # 8 MB for each 64 languages, by SLOT_BITS

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, 500_000):
                names, scores = identify(chunk.column("text").to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([chunk.column(key), pa.array(names, pa.string()), pa.array(scores)], [key, "lang_pred", "score"])

    kind = dict(docs.dtypes)[key]
    return docs.select(key, "text").mapInArrow(score, f"{key} {kind}, lang_pred string, score double")


def with_language(docs: DataFrame, filters: Filters, least_score: float = 0.0) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language is determined with more than ``least_score``.

    Filters that learned no language tell nothing about a text, so all rows stay.
    """
    if not filters.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, 500_000):
                names, scores = identify(chunk.column("text").to_pylist(), shared.value)
                yield chunk.filter(pa.array((np.array(names) != UNDETERMINED) & (scores > least_score)))

    return docs.mapInArrow(keep, docs.schema)


def least_score(labelled: DataFrame, filters: Filters) -> float:
    """Half the score that all but one in a hundred labelled texts reach; 0 without labelled texts.

    Texts in a learned language lie well above it, and strings of random letters below.
    """
    scores = predict(labelled.where("text IS NOT NULL AND lang IS NOT NULL"), filters, "lang").where("lang_pred = lang")
    found = scores.approxQuantile("score", [0.01], 0.001)
    return found[0] / 2 if found else 0.0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    filters = learn(docs.where(~held_out))
    return predict(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
