"""Quality statistics against plain counts, and the forest on held-out made-up texts."""

from __future__ import annotations

import random
import re

from tollgate.llm import quality_forest

SCHEMA = "doc_id bigint, text string, score string"
WORDS = ["".join(random.Random(i).choices("abcdefghij", k=2 + i % 7)) for i in range(900)]


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated)


def test_statistics_match_plain_counts(spark):
    texts = [None, "", "  \n\t", "é ü ñ 日本 語", "a b c a b c", "a a a a", "a b a b a", "x # $%\nx # $%\n\n \nx\rx", "a\u00a0b c\x1cd e\x85f", "one two\none two\n one two", "w " * 5000]
    found = quality_forest.statistics(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_anomalies_are_rejected_and_good_texts_kept(spark):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choices(WORDS, k=rng.randint(60, 300)))
    spoil = [lambda t: t.replace(" ", "### "), lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", " | ")]
    rows = [(i, good() if i % 5 else spoil[i % 3](good()), "") for i in range(900)]
    labels = [(i, int(i % 5 > 0)) for i in range(600)] + [(3, None), (None, 1)]
    odd = [(5000, None, None), (5001, "too short", None), (5002, "again and again " * 40, None), (1, rows[1][1], None), (None, rows[1][1], None)]
    found = quality_forest.judge(spark.createDataFrame(rows + odd, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, quality int")).collect()
    assert len(found) == len(rows) + len(odd)
    held_out = {r.doc_id: r.kept for r in found if r.doc_id and 600 <= r.doc_id < 900}
    assert sum(held_out[i] for i in held_out if i % 5) >= 0.95 * 240
    assert sum(held_out[i] for i in held_out if not i % 5) <= 0.05 * 60
    assert {r.doc_id: (r.base_failed, r.kept) for r in found if (r.doc_id or 0) >= 5000} == dict.fromkeys([5000, 5001, 5002], (True, False))


def test_without_labels_only_the_fixed_rules_reject(spark):
    docs = spark.createDataFrame([(1, " ".join(WORDS[:80]), ""), (2, "###", "")], SCHEMA)
    for labels in ([], [(1, 1)]):
        found = quality_forest.judge(docs, spark.createDataFrame(labels, "doc_id bigint, quality int")).collect()
        assert {r.doc_id: (r.kept, r.score) for r in found} == {1: (True, None), 2: (False, None)}
    assert quality_forest.judge(docs.limit(0), spark.createDataFrame([], "doc_id bigint, quality int")).count() == 0
