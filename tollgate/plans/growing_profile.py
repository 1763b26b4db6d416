"""A column profile of a growing feed that reads each file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.operators import customers as cust
from tollgate.operators import events as ev
from tollgate.operators import profiling
from tollgate.session import run_folder
from tollgate.sources.state import JobState
from tollgate.sources.tables import read_table, spread
from tollgate.sources.writers import materialize

FILE_SCHEMA = "dataset string, source_file string, rows bigint"
FIELD_SCHEMA = "dataset string, source_file string, column_name string, present bigint, sketch binary"
#: Log2 of a sketch's slots: estimates are off by less than 1% in most cases.
SKETCH_BITS = 14


def _new(records: DataFrame, files: DataFrame, dataset: str) -> DataFrame:
    return records.join(files.where(F.col("dataset") == dataset).select("source_file"), "source_file", "left_anti")


def update_profile(customers: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Profile the files that ``path`` doesn't know yet, and return the profile after every file so far.

    For each file and field, ``path`` holds the number of values and a sketch of
    the distinct ones. Sketches merge, so a value found in several files counts
    once, and a new file needs no earlier one. Files are taken in the order of
    their names. A field appears from the first file that has it.
    """
    state = JobState(customers.sparkSession, path)
    files, fields = state.read("files", FILE_SCHEMA), state.read("fields", FIELD_SCHEMA)
    records = cust.normalize_customers(cust.customer_records(_new(customers, files, "customers")))
    parsed = materialize(ev.parse_event_lines(_new(lines, files, "events")).select("source_file", "line", "parse_status"), f"{state.new}/parsed")

    count = lambda df, dataset, rows: df.groupBy("source_file").agg(rows.alias("rows")).select(F.lit(dataset).alias("dataset"), "source_file", "rows")
    added = count(records, "customers", F.count(F.lit(1))).unionByName(count(parsed, "events", F.count_if(F.col("parse_status") == "object")))
    files = materialize(files.unionByName(added), f"{state.new}/files")
    values = profiling.customer_values(records).unionByName(profiling.event_values(parsed))
    text = F.when(F.col("text") != "", F.col("text"))
    sketches = values.groupBy("dataset", "source_file", "column_name").agg(F.count(text).alias("present"), F.hll_sketch_agg(text, SKETCH_BITS).alias("sketch"))
    fields = materialize(fields.unionByName(sketches), f"{state.new}/fields")
    state.record()
    return profile_by_file(files, fields)


def profile_by_file(files: DataFrame, fields: DataFrame) -> DataFrame:
    """Running totals over stored profiles: one row per file and field known by then."""
    so_far = lambda *keys: Window.partitionBy(*keys).orderBy("source_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = files.withColumn("row_count", F.sum("rows").over(so_far("dataset")))
    always = fields.sparkSession.createDataFrame([("events", f) for f in profiling.ALWAYS_EVENT_FIELDS], "dataset string, column_name string")
    first = fields.groupBy("dataset", "column_name").agg(F.min("source_file").alias("first_file")).unionByName(always.withColumn("first_file", F.lit("")))
    first = first.groupBy("dataset", "column_name").agg(F.min("first_file").alias("first_file"))
    grid = totals.join(first, "dataset").where("source_file >= first_file").join(fields, ["dataset", "source_file", "column_name"], "left")
    keys = ["dataset", "column_name"]
    present = F.coalesce(F.sum("present").over(so_far(*keys)), F.lit(0))
    distinct = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far(*keys)))
    return grid.select(
        "dataset", "source_file", "column_name", "row_count", (F.col("row_count") - present).alias("missing_count"), F.coalesce(distinct, F.lit(0)).alias("approx_distinct_count")
    )


def incremental_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile of the stored feed after each of its files."""
    customers, lines = (read_table(spark, data_dir, name) for name in ("feed_customers", "feed_event_lines"))
    return update_profile(customers, spread(lines), run_folder(spark, "incremental_feed_profile"))
