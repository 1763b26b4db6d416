"""Secret scanning with a ledger of scanned contents.

Every version of every text is addressed by the SHA-256 of its content. The
ledger remembers which rules each content was scanned with, so a run scans
only contents that a rule (in its present version) has not seen, and findings
are joined back to every row that holds the content. Copies are scanned once.
``scan_with_ledger`` keeps the ledger in a folder from run to run; findings of
rule versions that are no longer in use stay there, but don't count.

A null text counts as empty and has no findings. Rows may repeat; each gets
its findings. Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.common import read_documents, stage
from tollgate.session import run_folder
from tollgate.sources.state import path_exists


class Rule(NamedTuple):
    """``group`` of a match must have ``least`` characters; ``hint`` occurs in any text that can match."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1
    hint: str = ""

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: In reporting order for findings that start at the same place.
RULES = (
    Rule(
        "assign", 1,
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 8, r"(?i:passw|secret|token|api_?key)",
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16, "AKIA"),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
    # Up to its END line, with any header lines; where that is missing, as far as lines of key data go.
    Rule(
        "private_key", 2,
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]*(?:-(?!----)[^-]*)*-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s+[A-Za-z0-9+/=]{20,})*)",
        hint="PRIVATE KEY",
    ),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", hint=r"eyJ"),
    Rule("service_token", 1, r"(?:ghp|gho|ghs|glpat|xoxb|xoxp|sk_live)[-_][A-Za-z0-9_-]{16,}", hint=r"(?:gh[pos]|glpat|xox[bp]|sk_live)[-_]"),
)
BASE_KINDS = ("assign", "access", "hex")

SPANS = "array<struct<start:int,priority:int,end:int,kind:string,rule:string>>"
LEDGER_SCHEMA = f"blob string, rules array<string>, spans {SPANS}"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("priority", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("rule", pa.string())]))


def find_spans(text: str, rules: Iterable[tuple[int, Rule]]) -> list[dict]:
    """Leftmost, non-overlapping matches of each rule, in order of start and rule."""
    found = []
    for priority, rule in rules:
        if rule.hint and not re.search(rule.hint, text, re.ASCII):
            continue
        for m in re.finditer(rule.pattern, text, re.ASCII):
            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                found.append({"start": m.start(), "priority": priority, "end": m.end(), "kind": rule.kind, "rule": rule.name})
    return sorted(found, key=lambda s: (s["start"], s["priority"]))


def scan(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Scan the contents in ``docs.text`` that ``ledger`` lacks.

    Returns the ledger's new rows (append them to it) and the findings per
    content, ``(blob, spans)``, for all contents of ``docs``; ``blob_of``
    names the content of a row.
    """
    names = [r.name for r in rules]
    contents = docs.select(blob_of("text").alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    contents = contents.groupBy("blob").agg(F.first("text").alias("text"))
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        contents = contents.join(seen, "blob", "left")
    else:
        contents = contents.withColumn("seen", F.lit(None).cast("array<string>"))
    todo = F.array_except(F.array(*map(F.lit, names)), F.coalesce("seen", F.array().cast("array<string>")))
    contents = contents.select("blob", "text", todo.alias("rules")).where(F.size("rules") > 0)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            due = batch.column("rules").to_pylist()
            spans = [
                find_spans(text.as_py(), [(i, r) for i, r in enumerate(rules) if r.name in wanted])
                for text, wanted in zip(batch.column("text"), due, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), pa.array(due, pa.list_(pa.string())), pa.array(spans, _SPANS_TYPE)],
                ["blob", "rules", "spans"],
            )

    fresh = stage(contents.mapInArrow(scan_batches, LEDGER_SCHEMA), "secret-ledger")
    if ledger is None:
        return fresh, fresh.select("blob", "spans")
    # Only what rules of today found counts, in today's order of rules.
    current = F.array(*map(F.lit, names))
    valid = F.transform(
        F.filter("spans", lambda s: F.array_contains(current, s["rule"])),
        lambda s: s.withField("priority", (F.array_position(current, s["rule"]) - 1).cast("int")),
    )
    known = ledger.select("blob", "spans").union(fresh.select("blob", "spans")).join(docs.select(blob_of("text").alias("blob")).distinct(), "blob", "left_semi")
    findings = known.groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(valid)))).alias("spans"))
    return fresh, stage(findings, "secret-findings")


def scan_with_ledger(docs: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings per content of ``docs``, ``(blob, spans)``; the ledger in the folder ``path`` is read and brought up to date.

    The folder must be one that all executors reach. A run that is cut off
    leaves whole rows or none, and rows that come twice do no harm.
    """
    spark = docs.sparkSession
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(path) if path_exists(spark, path) else None
    fresh, findings = scan(docs, ledger, rules)
    fresh.write.mode("append").parquet(path)
    return findings


def blob_of(text: str) -> F.Column:
    """The content address of a text column."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other rows and columns stay as they are."""
    _, findings = scan(docs)
    found = findings.where(F.size("spans") > 0).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
    joined = docs.withColumn("_blob", blob_of("text")).join(found, "_blob", "left")
    # Copy what lies between the findings; one that starts inside the one before only extends it.
    state = F.struct(F.lit(1).alias("at"), F.lit("").alias("out"))

    def step(done: F.Column, span: F.Column) -> F.Column:
        before = F.substr(F.col("text"), done["at"], span["start"] + 1 - done["at"])
        out = F.when(span["start"] + 1 >= done["at"], F.concat(done["out"], before, F.lit(mark))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"] + 1).alias("at"), out.alias("out"))

    clean = F.aggregate("_spans", state, step, lambda s: F.concat(s["out"], F.substr(F.col("text"), s["at"], F.length("text"))))
    text = F.when(F.col("_spans").isNotNull(), clean).otherwise(F.col("text"))
    return joined.withColumn("text", text).select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in each document: counts per base kind, a digest of the base findings, all findings as text.

    Give the folder ``ledger`` to scan only what earlier runs with it have not; without it, the run starts a new one.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    findings = scan_with_ledger(docs, ledger or f"{run_folder(spark, 'ledger')}/contents")
    label = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    found = findings.select(
        "blob",
        *(of_kind(k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(F.array_join(F.transform(base, label), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", label), ",").alias("spans"),
    )
    rows = docs.select("doc_id", blob_of("text").alias("blob"))
    return rows.join(found, "blob").select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")
