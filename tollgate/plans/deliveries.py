"""Delivery jobs over a drop zone of object versions and a decision ledger.

``DropZone`` derives, once per job, the manifest of data versions, their
contents, checksums, header checks, row errors, decisions and ledger
classification. The batch job lands new deliveries, routes them to the
validated or quarantined zone, archives and curates validated files, and
appends its decisions to the ledger last.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.operators import deliveries as dl
from tollgate.session import run_folder
from tollgate.sources.files import read_drop_folder
from tollgate.sources.tables import read_table, spread
from tollgate.sources.writers import materialize

VERSION_KEY = ["file_name", "modified_at"]


class DropZone:
    """The deliveries of one job run: objects, ledger and contract."""

    def __init__(
        self,
        spark: SparkSession,
        objects: DataFrame,
        ledger: DataFrame,
        contracts: DataFrame,
        order: str = "modified_at",
    ):
        self.spark = spark
        self.objects = objects
        self.ledger = ledger
        self.contracts = contracts
        self.order = order

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "DropZone":
        return cls(
            spark,
            spread(read_table(spark, data_dir, "delivery_objects")),
            read_table(spark, data_dir, "delivery_ledger"),
            read_table(spark, data_dir, "contract_fields"),
        )

    @cached_property
    def versions(self) -> DataFrame:
        return dl.manifest(self.objects)

    @cached_property
    def files(self) -> DataFrame:
        """Versions with content and sidecar text."""
        return dl.with_contents(self.versions, self.objects)

    @cached_property
    def checked(self) -> DataFrame:
        return dl.checksums(self.files)

    @cached_property
    def headers(self) -> DataFrame:
        return dl.header_check(self.checked, dl.expected_columns(self.contracts))

    @cached_property
    def errors(self) -> DataFrame:
        """Row errors of every version with a valid header."""
        return dl.row_errors(dl.record_rows(self.headers.where(F.col("header_valid"))))

    @cached_property
    def decisions(self) -> DataFrame:
        """Decisions; contents are hashed and parsed only past the cheap checks."""
        cheap_ok = F.col("name_valid") & F.col("complete") & F.col("has_sidecar")
        checked = dl.checksums(self.files, hash_when=cheap_ok)
        headers = dl.header_check(checked, dl.expected_columns(self.contracts))
        candidates = headers.where(cheap_ok & (F.col("checksum_status") == "match") & F.col("header_valid"))
        counts = (
            dl.row_errors(dl.record_rows(candidates))
            .groupBy("data_key", "modified_at")
            .agg(F.count(F.lit(1)).alias("row_error_count"))
        )
        joined = headers.join(counts, ["data_key", "modified_at"], "left")
        return dl.decide(joined.withColumn("row_error_count", F.coalesce("row_error_count", F.lit(0))))

    @cached_property
    def classified(self) -> DataFrame:
        return dl.classify(self.decisions, self.ledger, self.order)

    def settle(self, folder: str) -> "DropZone":
        """Write the classified decisions, without file contents, so that every later step reads the same ones."""
        columns = [c for c in self.classified.columns if c not in ("content", "sidecar_text", "expected", "actual")]
        self.__dict__["classified"] = materialize(self.classified.select(*columns), f"{folder}/decisions")
        return self

    def landed(self) -> DataFrame:
        return self.classified.where(
            (F.col("classification") == "new") & F.col("name_valid") & F.col("complete")
        )


class DailyDropZone(DropZone):
    """The deliveries as runs at the end of each arrival day see them: rows are versions on a ``run_date``."""

    @cached_property
    def versions(self) -> DataFrame:
        return dl.daily_manifest(self.objects)

    @cached_property
    def classified(self) -> DataFrame:
        run_dates = self.objects.agg(F.array_sort(F.collect_set(F.to_date("modified_at"))))
        return dl.classify_daily(self.decisions, self.ledger, run_dates)


# Checks ----------------------------------------------------------------------


def delivery_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    zone = DropZone.read(spark, data_dir)
    return zone.versions.select("file_name", "modified_at", "size", "name_valid", "has_sidecar", "complete")


def delivery_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    zone = DropZone.read(spark, data_dir)
    return zone.checked.where(F.col("has_sidecar")).select(
        "file_name", "modified_at", "actual_sha256", "declared_sha256", "checksum_status"
    )


def delivery_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    zone = DropZone.read(spark, data_dir)
    return zone.headers.select(
        "file_name",
        "modified_at",
        F.array_join("expected", ",").alias("expected_columns"),
        F.array_join("actual", ",").alias("actual_columns"),
        "header_valid",
    )


def delivery_row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    zone = DropZone.read(spark, data_dir)
    return zone.errors.select("file_name", "modified_at", "row_number", "field", "reason")


def delivery_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    zone = DropZone.read(spark, data_dir)
    return dl.schema_drift(zone.headers)


def delivery_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    zone = DropZone.read(spark, data_dir)
    return dl.type_drift(zone.files, zone.contracts)


def delivery_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    zone = DropZone.read(spark, data_dir)
    return zone.decisions.select("file_name", "modified_at", "status", "reason", "error_count", "sha256")


def delivery_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    zone = DropZone.read(spark, data_dir)
    return zone.classified.select("file_name", "modified_at", "declared_sha256", "claimed_sha256", "classification")


def delivery_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.audit_summary(read_table(spark, data_dir, "delivery_ledger"))


# Landing, routing and promotion ---------------------------------------------------


def land(zone: DropZone, folder: str) -> DataFrame:
    """Write landed objects (data, then checksums, then markers) and return their index."""
    landed = zone.landed()
    index = materialize(dl.landing_objects(landed), f"{folder}/landing_index")
    for kind in ("data", "checksum", "marker"):
        _landed_bytes(landed, zone.objects, kind).write.mode("append").parquet(f"{folder}/landing/{kind}")
    return index


def _landed_bytes(landed: DataFrame, objects: DataFrame, kind: str) -> DataFrame:
    """Bytes of one kind of landed object, keyed by its landing key."""
    if kind == "data":
        ref = F.struct(F.col("data_key").alias("object_key"), F.col("modified_at"))
    elif kind == "checksum":
        ref = F.struct(F.col("sidecar.object_key").alias("object_key"), F.col("sidecar.modified_at").alias("modified_at"))
    else:
        ref = F.struct(F.col("marker.object_key").alias("object_key"), F.col("marker.modified_at").alias("modified_at"))
    suffix = {"data": "", "checksum": dl.CHECKSUM_SUFFIX, "marker": dl.MARKER_SUFFIX}[kind]
    wanted = landed.select(
        ref.alias("ref"), F.concat(dl.dated_key("landing", F.col("file_name")), F.lit(suffix)).alias("landing_key")
    )
    return wanted.join(
        objects,
        (F.col("ref.object_key") == F.col("object_key")) & (F.col("ref.modified_at") == F.col("modified_at")),
    ).select("landing_key", "content")


def delivery_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "delivery_landing")
    index = land(DropZone.read(spark, data_dir).settle(folder), folder)
    return index.select("file_name", "modified_at", "object_kind", "landing_key", "size")


def route(zone: DropZone, folder: str) -> DataFrame:
    """Copy landed data bytes to the validated or quarantined zone; return the routes."""
    landed = zone.landed()
    routes = landed.select(
        "data_key",
        "file_name",
        "modified_at",
        "status",
        F.when(F.col("status").isin("validated", "quarantined"), dl.dated_key("STAGE", F.col("file_name")))
        .alias("_key"),
    ).withColumn("stage_key", F.when(F.col("_key").isNotNull(), F.regexp_replace("_key", r"\ASTAGE", F.col("status"))))
    routes = materialize(routes.drop("_key"), f"{folder}/routes")
    copies = routes.where(F.col("stage_key").isNotNull()).join(
        zone.objects.select(F.col("object_key").alias("data_key"), "modified_at", "content"), ["data_key", "modified_at"]
    )
    copies.select(
        "status", F.lit(dl.DATASET).alias("dataset"), F.regexp_extract("file_name", r"_([0-9]{8})_", 1).alias("date"),
        "stage_key", "content",
    ).write.mode("append").partitionBy("status", "dataset", "date").parquet(f"{folder}/zones")
    return routes


def delivery_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "delivery_routing")
    return route(DropZone.read(spark, data_dir).settle(folder), folder).select("file_name", "modified_at", "status", "stage_key")


def promote(zone: DropZone, routes: DataFrame, folder: str) -> DataFrame:
    """Archive validated bytes and publish their parsed rows as curated customers."""
    validated = routes.where(F.col("status") == "validated").select("data_key", "modified_at")
    files = zone.objects.select(F.col("object_key").alias("data_key"), "modified_at", "content").join(
        validated, ["data_key", "modified_at"], "left_semi"
    ).withColumn("file_name", dl.file_name_of(F.col("data_key")))
    files.select(dl.dated_key("archived", F.col("file_name")).alias("archived_key"), "content").write.mode(
        "append"
    ).parquet(f"{folder}/archived")
    rows = dl.parsed_customers(dl.record_rows(files))
    rows = rows.withColumn("dataset", F.lit(dl.DATASET)).withColumn(
        "date", F.regexp_extract("file_name", r"_([0-9]{8})_", 1)
    )
    rows.write.mode("append").partitionBy("dataset", "date").parquet(f"{folder}/curated")
    curated_schema = (
        "file_name string, row_number bigint, customer_id string, email string, country string, consent boolean, "
        "updated_at timestamp, archived_key string, dataset string, date string"
    )
    return zone.spark.read.schema(curated_schema).parquet(f"{folder}/curated").select(
        "file_name", "row_number", "customer_id", "email", "country", "consent", "updated_at", "archived_key"
    )


def delivery_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "delivery_promotion")
    zone = DropZone.read(spark, data_dir).settle(folder)
    return promote(zone, route(zone, folder), folder)


# Whole runs ----------------------------------------------------------------------


def utc(moment: dt.datetime | Column) -> Column:
    """A timestamp without zone, whatever zone the driver's machine is in; columns stay as they are."""
    if isinstance(moment, Column):
        return moment
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def ledger_rows(
    outcomes: DataFrame, ledger: DataFrame, run_id: str | Column, processed_at: dt.datetime | Column
) -> DataFrame:
    """Rows that a run adds to ``ledger``; deferred files do not claim their name.

    Deliveries without a digest can't be told from their repeats by the
    classification, so those that the ledger already has, or gets from an
    earlier day of daily runs, are left out here.
    """
    known = ledger.where("sha256 = ''").select("file_name", "sha256", "reason").distinct()
    decided = outcomes.where(F.col("outcome").isin("validated", "quarantined"))
    if "run_date" in outcomes.columns:
        first = F.min("run_date").over(Window.partitionBy("file_name", "declared_sha256", "reason"))
        decided = decided.withColumn("_first", first).where("declared_sha256 IS NOT NULL OR run_date = _first")
    rows = decided.select(
        "file_name",
        F.coalesce(F.col("declared_sha256"), F.lit("")).alias("sha256"),
        F.col("outcome").alias("status"),
        "reason",
        utc(processed_at).alias("processed_at"),
        F.lit(run_id).alias("run_id"),
    )
    return rows.join(known, ["file_name", "sha256", "reason"], "left_anti")


def batch_run(zone: DropZone, folder: str, run_id: str | Column, processed_at: dt.datetime | Column) -> DataFrame:
    """Classify, land, route, promote, then append decisions to the ledger (last).

    Over a ``DailyDropZone`` the run's id and time are columns of its ``run_date``.
    """
    zone.settle(folder)
    land(zone, folder)
    routes = route(zone, folder)
    promote(zone, routes, folder)
    outcome = F.when(F.col("classification").isin("duplicate", "conflict"), F.col("classification")).otherwise(F.col("status"))
    outcomes = zone.classified.select(
        *[c for c in zone.classified.columns if c == "run_date"],
        "file_name",
        "modified_at",
        outcome.alias("outcome"),
        F.when(~F.col("classification").isin("duplicate", "conflict") | F.col("classification").isNull(), F.col("reason")).alias("reason"),
        F.when(outcome == "validated", F.col("actual_sha256")).alias("sha256"),
        "declared_sha256",
        "data_key",
        "size",
    )
    outcomes = materialize(outcomes, f"{folder}/outcomes")
    ledger_rows(outcomes, zone.ledger, run_id, processed_at).write.mode("append").parquet(f"{folder}/ledger_append")
    return outcomes


def run_now(zone: DropZone, folder: str) -> DataFrame:
    """A batch run under a new run id, at the present time."""
    return batch_run(zone, folder, f"run-{uuid.uuid4().hex[:12]}", dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


def delivery_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = run_now(DropZone.read(spark, data_dir), run_folder(spark, "delivery_batch_run"))
    return outcomes.select("file_name", "modified_at", "outcome", "reason", "sha256")


def run_drop_folder(source: str, ledger: DataFrame, contracts: DataFrame, folder: str) -> DataFrame:
    """A batch run over the files below the folder ``source``, which stays as it is; one row per data file.

    Sidecars and markers lie beside their data file. Files of one name in
    several folders are taken in the order of their paths. Landed, routed,
    archived and curated files and the new ledger rows are written under ``folder``.
    """
    spark = ledger.sparkSession
    zone = DropZone(spark, read_drop_folder(spark, source), ledger, contracts, order="data_key")
    return run_now(zone, folder).select(F.col("data_key").alias("file_path"), "size", "outcome", "reason", "sha256")


def delivery_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recheck the newest version of each ledger-validated name; append replay rows."""
    zone = DropZone.read(spark, data_dir)
    folder = run_folder(spark, "delivery_replay")
    chosen_names = dl.newest_ledger(zone.ledger).where(F.col("ledger_status") == "validated")
    newest = zone.decisions.groupBy("file_name").agg(F.max("modified_at").alias("modified_at"))
    chosen = zone.decisions.join(newest, VERSION_KEY, "left_semi").join(chosen_names, "file_name")
    actual = F.sha2(F.col("content"), 256)
    chosen = chosen.withColumn("actual_sha256", F.coalesce(F.col("actual_sha256"), actual))
    later_reason = (
        F.when(F.col("actual_sha256") != F.col("ledger_sha256"), F.lit("checksum_mismatch"))
        .when(~F.col("has_sidecar"), F.lit("checksum_file_missing"))
        .when(F.col("checksum_status") == "invalid_checksum_file", F.lit("invalid_checksum_file"))
        .when(F.col("declared_sha256") != F.col("actual_sha256"), F.lit("checksum_mismatch"))
        .when(~F.col("header_valid") | (F.col("_replay_errors") > 0), F.lit("schema_validation_failed"))
        .otherwise(F.lit("all_checks_passed"))
    )
    headers = dl.header_check(chosen.drop("expected", "actual", "header_valid"), dl.expected_columns(zone.contracts))
    counts = (
        dl.row_errors(dl.record_rows(headers.where(F.col("header_valid"))))
        .groupBy("data_key", "modified_at")
        .agg(F.count(F.lit(1)).alias("_replay_errors"))
    )
    judged = headers.join(counts, ["data_key", "modified_at"], "left").withColumn(
        "_replay_errors", F.coalesce("_replay_errors", F.lit(0))
    ).withColumn("reason", later_reason)
    result = judged.select(
        "file_name",
        "ledger_sha256",
        "actual_sha256",
        F.when(F.col("reason") == "all_checks_passed", F.lit("validated")).otherwise(F.lit("quarantined")).alias("status"),
        "reason",
        F.lit("operator_replay").alias("replay_reason"),
    )
    result = materialize(result, f"{folder}/replays")
    run_id = f"replay-{uuid.uuid4().hex[:12]}"
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    result.select(
        "file_name",
        F.col("actual_sha256").alias("sha256"),
        "status",
        "reason",
        utc(now).alias("processed_at"),
        F.lit(run_id).alias("run_id"),
        "replay_reason",
    ).write.mode("append").parquet(f"{folder}/ledger_append")
    return result


def delivery_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job as it runs once per arrival day, carrying the ledger forward.

    Day ``d`` sees the drop zone as of the end of ``d``, skips versions decided
    on earlier days (deferred ones are retried) and finds their decisions in
    the ledger. All days are worked out together, so each file is read and
    landed once and the number of steps doesn't grow with the days. One row per
    (run_date, version) processed that day.
    """
    zone = DailyDropZone.read(spark, data_dir)
    run_id = F.concat(F.lit("daily-"), F.col("run_date").cast("string"))
    processed_at = F.date_add("run_date", 1).cast("timestamp_ntz")
    outcomes = batch_run(zone, run_folder(spark, "delivery_daily_runs"), run_id, processed_at)
    return outcomes.select("run_date", "file_name", "modified_at", "outcome", "reason", "sha256")


# Expected-result SQL (DuckDB, tables as views under their names), used by the tests of these jobs.
DELIVERY_AUDIT_SUMMARY_SQL = """
SELECT CAST(processed_at AS DATE) AS processed_date, status, reason,
       count(*) AS deliveries, count(DISTINCT file_name) AS distinct_files, count(DISTINCT run_id) AS runs
FROM delivery_ledger
GROUP BY ALL
"""
