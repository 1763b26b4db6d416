"""Reading partner files: headed CSV records, event JSON Lines and drop folders.

The first two return the shapes of the stored feed tables: ``source_file``
(file name), a record or line number, and text fields.

Line numbers: text and CSV scans carry no row index, so each row takes
``monotonically_increasing_id()`` at the scan. Rows of one file split are
consecutive in one partition, so ``id - min(id of the split)`` is the
position inside the split, and the line counts of the file's earlier splits
(one small row per split) give its offset. The numbered frame is written once
(the ids are only stable within one evaluation of the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.operators.customers import CUSTOMER_FIELDS
from tollgate.sources.writers import materialize

NULL_SENTINEL = "\u0000tollgate-null\u0000"
BYTE_ORDER_MARK = "\ufeff"
MOST_COLUMNS = 100


def _number_rows(df: DataFrame, start: int) -> DataFrame:
    """Add ``_n``: the row's position in its file, counting from ``start``."""
    tagged = df.withColumn("_id", F.monotonically_increasing_id())
    blocks = tagged.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    numbered = tagged.join(blocks.drop("_rows"), ["_path", "_block"])
    return numbered.withColumn("_n", F.col("_id") - F.col("_first") + F.col("_offset") + F.lit(start)).drop(
        "_id", "_first", "_offset"
    )


def read_event_lines(spark: SparkSession, paths: str | list[str], scratch: str) -> DataFrame:
    """One row per physical line of JSON Lines files, blank lines included.

    Columns ``source_file, line_number, line`` (numbered from 1 per file).
    ``scratch`` is a folder for the numbered copy.
    """
    raw = spark.read.text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
    )
    numbered = _number_rows(raw, 1)
    out = numbered.select(
        F.substring_index(F.col("_path"), "/", -1).alias("source_file"),
        F.col("_n").cast("bigint").alias("line_number"),
        "line",
    )
    return materialize(out, scratch)


def read_headed_csv(spark: SparkSession, paths: str | list[str], fields: list[str], scratch: str, multiline: bool = True) -> DataFrame:
    """CSV records as text: ``source_file``, ``line_number`` from 2, and ``fields``, found by each file's own header.

    Files may order their columns differently and hold others. White space
    stays. Empty fields are null, as are those that a record or its file lacks.
    Blank lines are skipped and not numbered.
    Quoted fields may hold commas, doubled quotes and, unless ``multiline`` is
    off, line breaks; without those, large files are split over many tasks.
    Columns after the first ``MOST_COLUMNS`` are not read. ``scratch`` is a folder
    for the numbered copy.
    """
    columns = [f"c{i}" for i in range(MOST_COLUMNS)]
    raw = (
        spark.read.schema(", ".join(f"{c} string" for c in columns))
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("nullValue", NULL_SENTINEL)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(paths)
        .select(F.array(*columns).alias("_values"), F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"))
    )
    used = F.array_max(F.transform("_values", lambda value, i: F.when(value != "", i + 1)))
    raw = raw.withColumn("_values", F.slice("_values", 1, F.coalesce(used, F.lit(0))))
    records = materialize(_number_rows(raw, 1), scratch)
    headers = records.where("_n = 1").select("_path", F.transform("_values", lambda name: F.ltrim(name, F.lit(BYTE_ORDER_MARK))).alias("_header"))
    place = lambda name: F.array_position("_header", F.lit(name)).cast("int") - 1
    # Spark gives paths in URL form.
    name = F.url_decode(F.replace(F.substring_index("_path", "/", -1), F.lit("+"), F.lit("%2B")))
    return records.where("_n > 1").join(headers, "_path").select(
        name.alias("source_file"), F.col("_n").cast("bigint").alias("line_number"), *[F.nullif(F.get("_values", place(f)), F.lit("")).alias(f) for f in fields]
    )


def read_customer_csv(spark: SparkSession, paths: str | list[str], scratch: str) -> DataFrame:
    """Customer records of headed CSV files as text; fields that are missing are empty text."""
    records = read_headed_csv(spark, paths, CUSTOMER_FIELDS, scratch)
    return records.fillna("", CUSTOMER_FIELDS)


#: Given to files that are read from a folder, where each file is the only version of itself.
ONLY_VERSION = "1970-01-01 00:00:00"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``object_key`` (path below ``folder``), ``path`` and ``size`` of every file at any depth, empty ones included.

    The listing is metadata that Spark keeps on the driver for every scan too.
    Names that start with ``_`` or ``.`` are left out, as everywhere in Spark.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    start = len(fs.makeQualified(root).toString().rstrip("/")) + 1
    found, files = [], fs.listFiles(root, True)
    while files.hasNext():
        status = files.next()
        path = status.getPath().toString()
        if not any(part.startswith(("_", ".")) for part in path[start:].split("/")):
            found.append((path[start:], path, status.getLen()))
    return spark.createDataFrame(found, "object_key string, path string, size bigint")


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files below ``folder`` at any depth, in the shape of stored drop-zone objects.

    Contents are read only by the steps that use them; a file of more than 2 GiB
    can't be read as one object.
    """
    contents = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path", "content")
    return list_files(spark, folder).join(contents, "path", "left").select(
        "object_key",
        "size",
        F.lit(ONLY_VERSION).cast("timestamp_ntz").alias("modified_at"),
        F.coalesce("content", F.lit(b"")).alias("content"),
    )


REJECTION_SCHEMA = "line_number bigint, error_codes array<string>"


def load_accepted_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """An accepted set written as JSON Lines, with types inferred from the values."""
    return spark.read.json(path)


def load_rejections_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """A rejected set written as JSON Lines: line number and ordered error codes only."""
    return spark.read.schema(REJECTION_SCHEMA).json(path)
