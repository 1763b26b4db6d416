"""Jobs that carry state from delivery to delivery: the curated customer table and events that wait for their customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import curation, publishing
from tollgate.operators import customers as cust
from tollgate.plans.feed import FeedRun, run_identity
from tollgate.session import run_folder
from tollgate.sources.state import JobState
from tollgate.sources.tables import read_table
from tollgate.sources.writers import materialize

DELIVERY_SCHEMA = (
    "source_file string, input_records bigint, rejected_records bigint, inserted bigint, updated bigint, unchanged bigint, table_rows bigint"
)
KNOWN_SCHEMA = "customer_id string, delivered_on string"
#: What a waiting event needs to be curated later.
HELD_SCHEMA = (
    "source_file string, line_number bigint, event_id string, customer_id string, customer_id_k string, event_type string, "
    "event_timestamp string, source string, _amount_text string, codes array<string>"
)
HELD_COLUMNS = [field.split()[0] for field in HELD_SCHEMA.split(", ")]


def publish_customers(records: DataFrame, path: str) -> DataFrame:
    """Publish the deliveries in ``records`` that the table under ``path`` doesn't have yet; one row for each.

    A delivery is one ``source_file``; they are taken in the order of their
    names. The state under ``path`` holds the curated ``customers`` and the
    ``deliveries`` published so far; rejected records of each run are kept
    beside them with their reasons.
    """
    state = JobState(records.sparkSession, path)
    published = state.read("deliveries", DELIVERY_SCHEMA)
    new = records.join(published.select("source_file"), "source_file", "left_anti")
    validated = materialize(publishing.validate_deliveries(new), f"{state.new}/validated")
    rejected = validated.where(F.size("codes") > 0).select("source_file", "line_number", F.col("codes").alias("error_codes"), *cust.CUSTOMER_FIELDS)
    rejected.write.parquet(f"{state.new}/rejected")

    table = state.read("customers", publishing.CURATED_CUSTOMER_SCHEMA)
    changes = materialize(publishing.track_changes(table, curation.curated_customers(validated, *run_identity())), f"{state.new}/changes")
    publishing.newest_customers(changes).write.parquet(f"{state.new}/customers")
    size_before = published.agg(F.coalesce(F.sum("inserted"), F.lit(0))).first()[0]
    counts = materialize(publishing.delivery_counts(validated, changes, size_before).select(published.columns), f"{state.new}/new_deliveries")
    published.unionByName(counts).write.parquet(f"{state.new}/deliveries")
    state.record()
    return counts


def customer_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery of the customer feed, published into a new table."""
    return publish_customers(read_table(spark, data_dir, "feed_customers", row_id=True), run_folder(spark, "customer_feed_publish"))


def release_events(run: FeedRun, path: str) -> DataFrame:
    """Curate the run's events whose customer is known, hold the others, and release what waited for a customer of this run.

    The state under ``path`` holds the waiting events and the customers
    delivered so far. Every sound event reaches ``curated_events`` once: at
    once, or on the run that brings its customer. Returns the events that
    waited, with the date of their release (null while they wait).
    """
    state = JobState(run.spark, path)
    run.settle_customers(["customer_id", "source_file", "codes"])
    brought = cust.accepted_customers(run.customers).select("customer_id", publishing.file_date(F.col("source_file")).alias("delivered_on"))
    delivered = state.read("delivered", KNOWN_SCHEMA).unionByName(brought).groupBy("customer_id").agg(F.min("delivered_on").alias("delivered_on"))
    delivered = materialize(delivered, f"{state.new}/delivered")
    events = state.read("held", HELD_SCHEMA).unionByName(run.events.select(*HELD_COLUMNS))
    matched = materialize(publishing.match_to_deliveries(events, delivered), f"{state.new}/matched")

    matched.where("delivered_on IS NULL").select(*HELD_COLUMNS).write.parquet(f"{state.new}/held")
    settled = matched.where("delivered_on IS NOT NULL").withColumn("codes", F.array().cast("array<string>"))
    curation.curated_events(settled, *run_identity()).write.parquet(f"{state.new}/curated_events")
    state.record()
    return matched.where("waits").select("source_file", "line_number", "event_id", "customer_id", "arrived_on", F.col("delivered_on").alias("released_on"))


def orphan_event_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the stored feed that came before their customer, with the date of their release."""
    return release_events(FeedRun(spark, data_dir), run_folder(spark, "orphan_event_release"))
