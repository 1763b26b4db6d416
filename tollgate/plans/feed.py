"""Partner feed evaluation jobs: customers (CSV records) and events (JSON Lines).

``FeedRun`` reads both feeds once and validates them; the functions below are
the jobs built on it. Jobs with several outputs write the validated frames first,
so every output comes from one evaluation.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import customers as cust
from tollgate.operators import events as ev
from tollgate.functions import iso_timestamp_utc, plain_decimal, strip_text
from tollgate.operators import curation, profiling, reports
from tollgate.operators.ordering import computed_once, parsed_once
from tollgate.session import run_folder
from tollgate.sources.files import read_customer_csv, read_event_lines
from tollgate.sources.tables import read_table, spread
from tollgate.sources.writers import export_csv, materialize


class FeedRun:
    """Both feeds of one evaluation, read and validated lazily.

    Built from a data folder of stored tables, or from frames of customer
    records and event lines (see ``from_files``).
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 customers: DataFrame | None = None, lines: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        if customers is not None:
            self.__dict__["customer_input"] = cust.customer_records(customers)
        if lines is not None:
            self.__dict__["event_input"] = spread(lines.select("source_file", "line_number", "line"))

    @classmethod
    def from_files(cls, spark: SparkSession, customer_csv: str | list[str], event_jsonl: str | list[str]) -> "FeedRun":
        """An evaluation over partner files: customer CSV and event JSON Lines."""
        folder = run_folder(spark, "feed_files")
        customers = read_customer_csv(spark, customer_csv, f"{folder}/customers")
        lines = read_event_lines(spark, event_jsonl, f"{folder}/lines")
        return cls(spark, customers=customers, lines=lines)

    @cached_property
    def customer_input(self) -> DataFrame:
        return cust.customer_records(read_table(self.spark, self.data_dir, "feed_customers", row_id=True))

    @cached_property
    def event_input(self) -> DataFrame:
        lines = read_table(self.spark, self.data_dir, "feed_event_lines", row_id=True)
        return spread(lines.select("source_file", "line_number", "line", "_row_id"))

    @cached_property
    def folder(self) -> str:
        """Run folder for staged intermediate tables."""
        return run_folder(self.spark, "feed_run")

    @cached_property
    def customers_staged(self) -> DataFrame:
        """Normalised customer records, written once per run."""
        return materialize(cust.normalize_customers(self.customer_input), f"{self.folder}/customers_staged")

    @cached_property
    def events_staged(self) -> DataFrame:
        """Parsed and normalised event lines, written once per run.

        Duplicate detection and the orphan check each read the lines; staging
        them means the JSON is parsed once, and later stages restart from the
        written table rather than from the raw lines after an executor loss.
        """
        return materialize(ev.stage_events(self.event_input), f"{self.folder}/events_staged")

    @cached_property
    def customers(self) -> DataFrame:
        return cust.validate_customers(self.customer_input, staged=self.customers_staged)

    @cached_property
    def accepted_ids(self) -> DataFrame:
        return cust.accepted_customers(self.customers).select("customer_id")

    @cached_property
    def events(self) -> DataFrame:
        return ev.validate_events(self.event_input, self.accepted_ids, staged=self.events_staged)

    def settle(self, customer_columns: Sequence[str] = ("*",), event_columns: Sequence[str] = ("*",)) -> "FeedRun":
        """Write both validated frames, or the columns that matter, for a job that reads them more than once."""
        self.settle_customers(customer_columns)
        self.__dict__["events"] = materialize(self.events.select(*event_columns), f"{self.folder}/events_validated")
        return self

    def settle_customers(self, columns: Sequence[str] = ("*",)) -> None:
        """Write the validated customers, which the validation of events reads too."""
        self.__dict__["customers"] = materialize(self.customers.select(*columns), f"{self.folder}/customers_validated")


# Scans and normalisation -----------------------------------------------------


def customer_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records as delivered, with the record count of their file."""
    run = FeedRun(spark, data_dir)
    records = cust.count_per_file(run.customer_input)
    return records.select("source_file", "line_number", *cust.CUSTOMER_FIELDS, "record_count")


def event_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event line classified as object, malformed JSON or non-object."""
    run = FeedRun(spark, data_dir)
    return ev.parse_event_lines(run.event_input).select("source_file", "line_number", "parse_status", "field_names")


def normalize_feed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    return cust.normalize_customers(run.customer_input).select("source_file", "line_number", *cust.CUSTOMER_FIELDS)


def normalize_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    fields = ev.extract_event_fields(ev.parse_event_lines(run.event_input))
    return fields.where(F.col("parse_status") == "object").select(
        "source_file", "line_number", *ev.TEXT_FIELDS, "amount_json"
    )


def customer_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    flagged = cust.flag_customer_duplicates(cust.normalize_customers(run.customer_input))
    return flagged.select("source_file", "line_number", "customer_id", "flag")


def event_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    flagged = ev.flag_event_duplicates(run.events_staged)
    return flagged.where(F.col("parse_status") == "object").select("source_file", "line_number", "event_id", "flag")


# Validation and quarantine ---------------------------------------------------


def validate_feed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    return run.customers.select("source_file", "line_number", "customer_id", "error_codes")


def validate_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    return run.events.select("source_file", "line_number", "event_id", "error_codes")


def write_customer_sets(evaluated: DataFrame, folder: str) -> None:
    """Accepted records, and rejected ones with line number, ordered codes and record."""
    record = F.struct(*[F.col(f) for f in cust.CUSTOMER_FIELDS])
    accepted = evaluated.where(F.size("codes") == 0).select("source_file", "line_number", *cust.CUSTOMER_FIELDS)
    accepted.write.mode("overwrite").parquet(f"{folder}/customers_accepted")
    rejected = evaluated.where(F.size("codes") > 0).select(
        "source_file", "line_number", F.col("codes").alias("error_codes"), record.alias("record")
    )
    rejected.write.mode("overwrite").parquet(f"{folder}/customers_rejected")


def write_event_sets(evaluated: DataFrame, folder: str) -> None:
    """Accepted events, and rejected lines with line number, ordered codes and record (null for non-objects)."""
    accepted = evaluated.where(F.size("codes") == 0).select("source_file", "line_number", *ev.TEXT_FIELDS, "amount")
    accepted.write.mode("overwrite").parquet(f"{folder}/events_accepted")
    rejected = evaluated.where(F.size("codes") > 0).select(
        "source_file", "line_number", F.col("codes").alias("error_codes"), "record"
    )
    rejected.write.mode("overwrite").parquet(f"{folder}/events_rejected")


def evaluated_customers(run: FeedRun, folder: str) -> DataFrame:
    """The customer evaluation written once; every later output reads this table."""
    cols = [*cust.SPLIT_COLUMNS, "first_name", "last_name", "codes"]
    evaluated = materialize(cust.with_outcome(run.customers).select(*cols), f"{folder}/customers_evaluated")
    # The events are matched with what was written instead of another validation.
    run.__dict__["accepted_ids"] = cust.accepted_customers(evaluated).select("customer_id")
    return evaluated


def evaluated_events(run: FeedRun, folder: str) -> DataFrame:
    """The event evaluation written once, with the original object as JSON text."""
    events = ev.with_outcome(run.events)
    # Only the rejected objects are parsed again.
    rejected = F.when((F.col("parse_status") == "object") & (F.col("outcome") == "rejected"), F.col("line"))
    record = F.to_json(F.col("_record"))
    cols = [*ev.SPLIT_COLUMNS, "codes", "parse_status", "has_customer_ref", "customer_known", record.alias("record")]
    return materialize(parsed_once(events, rejected, "_record").select(*cols), f"{folder}/events_evaluated")


def customer_quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected customers, both written from one evaluation."""
    run = FeedRun(spark, data_dir)
    folder = run_folder(spark, "customer_quarantine_split")
    evaluated = evaluated_customers(run, folder)
    write_customer_sets(evaluated, folder)
    return evaluated.select(*cust.SPLIT_COLUMNS)


def event_quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events and rejected lines, both written from one evaluation."""
    run = FeedRun(spark, data_dir)
    folder = run_folder(spark, "event_quarantine_split")
    evaluated = evaluated_events(run, folder)
    write_event_sets(evaluated, folder)
    return evaluated.select(*ev.SPLIT_COLUMNS)


# Reports ---------------------------------------------------------------------


def event_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    return reports.event_orphans(run.events)


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    return reports.feed_coverage(run.customers, run.events)


def _exported(df: DataFrame, job: str, keys: list[str]) -> DataFrame:
    folder = run_folder(df.sparkSession, job)
    table = materialize(df, f"{folder}/table")
    export_csv(table, f"{folder}/csv", keys)
    return table


def customer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    return _exported(reports.customer_activity_summary(run.customers, run.events), "customer_activity_summary", ["customer_id"])


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    return reports.reconciliation(run.customer_input, run.event_input, run.customers, run.events)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    return profiling.column_profile(run.customers_staged, run.events_staged)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    return profiling.column_profile(run.customers_staged, run.events_staged, approx_rsd=0.01)


def feed_missing_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    return profiling.missing_by_file(run.customers_staged, run.events_staged)


def feed_profile_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    return profiling.profile_extended(run.customers_staged, run.events_staged)


def rejections_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    return reports.rejections_by_file(run.customers, run.events)


def rejection_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    return _exported(
        reports.rejection_reason_summary(run.customers, run.events), "rejection_reason_summary", ["dataset", "rejection_reason"]
    )


def customer_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    return _exported(reports.customer_country_summary(run.customers), "customer_country_summary", ["country_code"])


def event_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    return _exported(reports.event_type_summary(run.events), "event_type_summary", ["event_type"])


def approx_event_type_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    return reports.approx_event_type_customers(run.events)


def top_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    # The top and the total both read the activity, so it is written first.
    run.settle(["customer_id", "country_code", "codes"], ["customer_id", "event_type", "amount", "codes"])
    activity = materialize(reports.customer_activity_summary(run.customers, run.events), f"{run.folder}/activity")
    return reports.top_active_customers(activity)


# Curated targets and checks ---------------------------------------------------


def run_identity() -> tuple[str, dt.datetime]:
    """A run id and start time, fixed once per job run."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"run-{uuid.uuid4().hex[:12]}", now


def curated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the curated customer table for one run."""
    run = FeedRun(spark, data_dir)
    run_id, run_ts = run_identity()
    folder = run_folder(spark, "curated_customers")
    return materialize(curation.curated_customers(run.customers, run_id, run_ts), f"{folder}/validated_customers")


def curated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the curated event table for one run."""
    run = FeedRun(spark, data_dir)
    run_id, run_ts = run_identity()
    folder = run_folder(spark, "curated_events")
    return materialize(curation.curated_events(run.events, run_id, run_ts), f"{folder}/validated_events")


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate both feeds, then compare the curated tables with the source totals."""
    run = FeedRun(spark, data_dir).settle()
    run_id, run_ts = run_identity()
    folder = run_folder(spark, "control_totals")
    cur_c = materialize(curation.curated_customers(run.customers, run_id, run_ts), f"{folder}/validated_customers")
    cur_e = materialize(curation.curated_events(run.events, run_id, run_ts), f"{folder}/validated_events")
    result = materialize(
        curation.control_totals(run.customer_input, run.event_input, run.customers, run.events, cur_c, cur_e),
        f"{folder}/control_totals",
    )
    return result


def feed_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    run.settle(["customer_id", "codes"], ["customer_id", "has_customer_ref", "customer_known", "codes"])
    coverage = reports.feed_coverage(run.customers, run.events)
    recon = reports.reconciliation(run.customer_input, run.event_input, run.customers, run.events)
    return curation.quality_gate(run.customers, run.events, coverage, recon)


# End-to-end evaluation --------------------------------------------------------


def evaluation_report(customer_input: DataFrame, event_input: DataFrame, customers: DataFrame, events: DataFrame) -> DataFrame:
    """The one-row run report: counts, coverage, balance and recommendation."""
    c = customers.agg(
        F.count(F.lit(1)).alias("customer_input"),
        F.count_if(F.size("codes") == 0).alias("customer_accepted"),
        F.count_if(F.size("codes") > 0).alias("customer_rejected"),
    )
    e = events.agg(
        F.count(F.lit(1)).alias("event_lines"),
        F.count_if(F.col("parse_status") == "object").alias("event_parsed"),
        F.count_if(F.size("codes") == 0).alias("event_accepted"),
        F.count_if(F.size("codes") > 0).alias("event_rejected"),
    )
    raw_c = customer_input.agg(F.count(F.lit(1)).alias("_raw_customers"))
    raw_e = event_input.agg(F.count(F.lit(1)).alias("_raw_lines"))
    cov = reports.feed_coverage(customers, events)
    wide = c.crossJoin(e).crossJoin(raw_c).crossJoin(raw_e).crossJoin(cov)
    recommendation = (
        F.when((F.col("customer_accepted") == 0) | (F.col("event_accepted") == 0), F.lit("stop"))
        .when((F.col("customer_rejected") > 0) | (F.col("event_rejected") > 0), F.lit("proceed_with_conditions"))
        .otherwise(F.lit("proceed"))
    )
    return wide.select(
        F.col("_raw_customers").alias("customer_input"),
        "customer_accepted",
        "customer_rejected",
        F.col("_raw_lines").alias("event_lines"),
        "event_parsed",
        "event_accepted",
        "event_rejected",
        "valid_customers",
        "customers_with_activity",
        F.col("customer_activity_rate_percent").alias("activity_rate_percent"),
        F.col("event_customer_match_rate_percent").alias("match_rate_percent"),
        (F.col("_raw_customers") == F.col("customer_accepted") + F.col("customer_rejected")).alias("customers_balance"),
        (F.col("_raw_lines") == F.col("event_accepted") + F.col("event_rejected")).alias("events_balance"),
        recommendation.alias("recommendation"),
    )


def evaluate_feeds(run: FeedRun, folder: str) -> DataFrame:
    """Validate both feeds once, write every output, and return the run report.

    Outputs under ``folder``: accepted and rejected sets of both datasets,
    column profiles, rejection counts per dataset, and the run report (JSON).
    """
    customers, events = evaluated_customers(run, folder), evaluated_events(run, folder)
    write_customer_sets(customers, folder)
    write_event_sets(events, folder)
    profiling.column_profile(run.customers_staged, run.events_staged).write.mode("overwrite").parquet(f"{folder}/profile")
    counts = reports.rejected_codes(customers, events).groupBy("dataset", "error_code").count()
    counts.write.mode("overwrite").parquet(f"{folder}/rejection_counts")
    report = materialize(evaluation_report(run.customer_input, run.event_input, customers, events), f"{folder}/report")
    report.write.mode("overwrite").json(f"{folder}/report_json")
    return report


def partner_feed_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FeedRun(spark, data_dir)
    return evaluate_feeds(run, run_folder(spark, "partner_feed_evaluation"))


def evaluate_files(spark: SparkSession, customer_csv: str | list[str], event_jsonl: str | list[str], out: str) -> DataFrame:
    """Evaluate partner files end to end and write every output under ``out``."""
    return evaluate_feeds(FeedRun.from_files(spark, customer_csv, event_jsonl), out)


def reload_evaluated(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """What ``evaluate_feeds`` wrote, as typed tables.

    ``accepted_customers`` and ``accepted_events`` have times, booleans and
    decimals in place of text; ``rejected_customers`` and ``rejected_events``
    hold line numbers and error codes; ``source_counts`` has the number of input
    rows of each dataset.
    """
    read = lambda name: spark.read.parquet(f"{folder}/{name}")
    customers = read("customers_accepted").withColumns({
        "signup_timestamp": iso_timestamp_utc("signup_timestamp"),
        "marketing_consent": F.col("marketing_consent") == "true",
        "lifetime_value": plain_decimal("lifetime_value", 38, 10),
    })
    inputs = F.array(*[F.struct(F.lit(d).alias("dataset"), F.col(c).alias("input_count")) for d, c in (("customers", "customer_input"), ("events", "event_lines"))])
    return {
        "accepted_customers": customers,
        "accepted_events": read("events_accepted").withColumn("event_timestamp", iso_timestamp_utc("event_timestamp")),
        "rejected_customers": read("customers_rejected").select("line_number", "error_codes"),
        "rejected_events": read("events_rejected").select("line_number", "error_codes"),
        "source_counts": read("report").select(F.inline(inputs)),
    }


def judged(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Reloaded sets of one dataset in the shape that reports take: accepted rows have no ``codes``."""
    accepted = accepted.withColumn("codes", F.array().cast("array<string>"))
    return accepted.unionByName(rejected.select("line_number", F.col("error_codes").alias("codes")), allowMissingColumns=True)


QUALITY_REPORTS = {
    "customer_country_summary": ["country_code"],
    "event_type_summary": ["event_type"],
    "customer_activity_summary": ["customer_id"],
    "rejection_reason_summary": ["dataset", "rejection_reason"],
    "pipeline_reconciliation": ["dataset"],
}


def feed_quality_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate, reload what was written, run the five reports and export each."""
    run = FeedRun(spark, data_dir)
    folder = run_folder(spark, "feed_quality_reports")
    evaluate_feeds(run, folder)
    sets = reload_evaluated(spark, folder)
    customers = judged(sets["accepted_customers"], sets["rejected_customers"])
    events = judged(sets["accepted_events"], sets["rejected_events"])
    built = {
        "customer_country_summary": reports.customer_country_summary(customers),
        "event_type_summary": reports.event_type_summary(events),
        "customer_activity_summary": reports.customer_activity_summary(customers, events),
        "rejection_reason_summary": reports.rejection_reason_summary(customers, events),
        "pipeline_reconciliation": reports.reconciliation(run.customer_input, run.event_input, customers, events),
    }
    counts = []
    for name, keys in QUALITY_REPORTS.items():
        table = materialize(built[name], f"{folder}/reports/{name}")
        export_csv(table, f"{folder}/csv/{name}", keys)
        counts.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report_name"), "row_count"))
    spark.read.parquet(f"{folder}/reports/pipeline_reconciliation").write.mode("overwrite").json(f"{folder}/summary")
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return materialize(result, f"{folder}/report_counts")


def feed_jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four accepted/rejected sets as JSON Lines and count the lines written."""
    run = FeedRun(spark, data_dir).settle()
    folder = run_folder(spark, "feed_jsonl_export")
    outputs = jsonl_sets(run)
    for name, df in outputs.items():
        df.write.mode("overwrite").text(f"{folder}/{name}")
    counted = None
    for name in outputs:
        dataset, outcome = name.split("_")
        c = spark.read.text(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("record_count")).select(
            F.lit(dataset).alias("dataset"), F.lit(outcome).alias("outcome"), "record_count"
        )
        counted = c if counted is None else counted.unionByName(c)
    return counted


def jsonl_sets(run: FeedRun) -> dict[str, DataFrame]:
    """The four outputs as one JSON text column ``value``, keys sorted, nulls kept."""
    fields = sorted(cust.CUSTOMER_FIELDS)
    record = F.struct(*[F.col(f) for f in fields])
    c = run.customers
    customers_accepted = c.where(F.size("codes") == 0).select(
        F.to_json(record, {"ignoreNullFields": "false"}).alias("value")
    )
    customers_rejected = c.where(F.size("codes") > 0).select(
        F.to_json(
            F.struct(F.col("codes").alias("error_codes"), "line_number", record.alias("record")),
            {"ignoreNullFields": "false"},
        ).alias("value")
    )
    entries = F.try_variant_get(F.col("_v"), "$", "map<string,variant>")
    e = computed_once(ev.with_parsed(run.events), entries.alias("_entries")).withColumn("_record", normalized_object_json())
    events_accepted = e.where(F.size("codes") == 0).select(F.col("_record").alias("value"))
    events_rejected = e.where(F.size("codes") > 0).select(
        F.concat(
            F.lit('{"error_codes":'),
            F.to_json(F.col("codes")),
            F.lit(',"line_number":'),
            F.col("line_number").cast("string"),
            F.lit(',"record":'),
            F.coalesce(F.col("_record"), F.lit("null")),
            F.lit("}"),
        ).alias("value")
    )
    return {
        "customers_accepted": customers_accepted,
        "customers_rejected": customers_rejected,
        "events_accepted": events_accepted,
        "events_rejected": events_rejected,
    }


def _quoted(text):
    """JSON string literal of a text column (``["x"]`` without its brackets)."""
    arr = F.to_json(F.array(text))
    return arr.substr(F.lit(2), F.length(arr) - 2)


def normalized_object_json():
    """The normalised event object, with its members in ``_entries``, as JSON text with sorted keys; null for non-objects."""
    entries = F.col("_entries")
    lowered = F.array(*[F.lit(k) for k in ev.LOWERED_FIELDS])

    def member(k):
        v = F.element_at(entries, k)
        s = strip_text(F.try_variant_get(v, "$", "string"))
        s = F.when(F.array_contains(lowered, k), F.lower(s)).otherwise(s)
        text = F.when(F.schema_of_variant(v) == "STRING", _quoted(s)).otherwise(F.to_json(v))
        return F.concat(_quoted(k), F.lit(":"), text)

    members = F.transform(F.array_sort(F.map_keys(entries)), member)
    return F.when(F.col("parse_status") == "object", F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")))


# Expected-result SQL (DuckDB, tables as views under their names), used by the tests of these jobs.
CUSTOMER_FEED_SCAN_SQL = """
SELECT source_file, line_number, customer_id, email, first_name, last_name, country_code, signup_timestamp,
       status, marketing_consent, lifetime_value, count(*) OVER (PARTITION BY source_file) AS record_count
FROM feed_customers
"""
