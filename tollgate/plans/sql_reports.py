"""Reports that users write in SQL, over the results of a feed evaluation."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from tollgate.plans.feed import FeedRun, evaluate_feeds, reload_evaluated
from tollgate.session import run_folder
from tollgate.sources.writers import export_csv, materialize

REPORT_LINE = re.compile(r"^--[ \t]*report:[ \t]*(\w+)[ \t]*$", re.MULTILINE)

#: Three reports on where purchases, customer value and defects come from.
FEED_REPORTS_SQL = """
-- report: purchases_by_source
SELECT source AS group_name, count(*) AS row_count, CAST(round(sum(amount), 2) AS DECIMAL(18,2)) AS amount
FROM accepted_events WHERE event_type = 'purchase' GROUP BY source;

-- report: value_by_status
SELECT status AS group_name, count(*) AS row_count, try_cast(round(try_sum(lifetime_value), 2) AS DECIMAL(18,2)) AS amount
FROM accepted_customers GROUP BY status;

-- report: defects_per_event
SELECT CAST(size(error_codes) AS STRING) AS group_name, count(*) AS row_count, CAST(NULL AS DECIMAL(18,2)) AS amount
FROM rejected_events GROUP BY size(error_codes);
"""


def named_reports(sql: str) -> dict[str, str]:
    """Queries by name from SQL text in which a line ``-- report: name`` stands before each query."""
    _, *parts = REPORT_LINE.split(sql)
    names = parts[::2]
    if not names or len(set(names)) < len(names):
        raise ValueError("each report needs a line '-- report: name' of its own before it")
    return dict(zip(names, (query.strip().removesuffix(";") for query in parts[1::2]), strict=True))


def _as_text(table: DataFrame) -> DataFrame:
    """Lists, maps and objects as JSON text, since CSV can't hold them."""
    nested = [f.name for f in table.schema.fields if isinstance(f.dataType, ArrayType | MapType | StructType | VariantType)]
    return table.withColumns({name: F.to_json(name) for name in nested})


def run_sql_reports(spark: SparkSession, sql: str, evaluation: str, folder: str) -> dict[str, DataFrame]:
    """Run the reports in ``sql`` over the evaluation written at ``evaluation``; the results by name.

    Queries see the tables of ``reload_evaluated`` and the reports before them
    by name. Each report is written as a table and as headed CSV, sorted by its
    first column, and ``summary`` gets the number of rows of each. The names
    are views of a session of their own, so they meet no others.
    """
    session = spark.newSession()
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled", "spark.sql.shuffle.partitions"):
        session.conf.set(key, spark.conf.get(key))
    for name, table in reload_evaluated(session, evaluation).items():
        table.createOrReplaceTempView(name)
    out, counts = {}, []
    for name, query in named_reports(sql).items():
        table = materialize(session.sql(query), f"{folder}/reports/{name}")
        table.createOrReplaceTempView(name)
        export_csv(_as_text(table), f"{folder}/csv/{name}", table.columns[:1])
        out[name] = spark.read.schema(table.schema).parquet(f"{folder}/reports/{name}")
        counts.append((name, table.count()))
    spark.createDataFrame(counts, "report_name string, row_count bigint").coalesce(1).write.mode("overwrite").json(f"{folder}/summary")
    return out


def feed_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored feed and run ``FEED_REPORTS_SQL`` over the results."""
    folder = run_folder(spark, "feed_sql_reports")
    evaluate_feeds(FeedRun(spark, data_dir), folder)
    result = None
    for name, table in run_sql_reports(spark, FEED_REPORTS_SQL, folder, folder).items():
        rows = table.select(F.lit(name).alias("report_name"), "*")
        result = rows if result is None else result.unionByName(rows)
    return result
