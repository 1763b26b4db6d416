"""File deliveries: manifest, checksums, contract checks, decisions, ledger.

A drop zone holds one row per stored object version ``(object_key, size,
modified_at, content)``. A delivery is a data file ``customers_YYYYMMDD_batchNNN.csv``
with a checksum sidecar ``<name>.sha256`` and an empty completion marker
``<name>.complete``. Every operator works on all deliveries at once; cheap
checks (name, marker, sidecar) come before hashing and parsing contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.functions import iso_timestamp_utc, strip_text
from tollgate.functions.numeric import number_sql
from tollgate.functions.temporal import iso_sql
from tollgate.functions.text import strip_sql

# Data file names a delivery may use (full match, case-sensitive).
DATA_NAME_PATTERN = r"\Acustomers_[0-9]{8}_batch[0-9]{3}\.csv\z"
CHECKSUM_SUFFIX = ".sha256"
MARKER_SUFFIX = ".complete"
HEX_DIGEST = r"\A[0-9a-f]{64}\z"
# Private-use characters that stand for CSV separators outside double quotes.
RECORD_END, FIELD_END = "\uf8fe", "\uf8ff"
# A field, quoted from its start or not, with the comma or line end after it.
FIELD_WITH_END = r'(?:"[^"]*+(?:""[^"]*+)*+"?+)?+[^,\n]*+(?:,|\n|\z)'
# A quoted field: what its quotes hold, and what follows them.
QUOTED_FIELD = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)"?+(.*)\z'
DATASET = "customers"

DECISION_ORDER = [
    "invalid_filename",
    "delivery_not_complete",
    "checksum_file_missing",
    "invalid_checksum_file",
    "checksum_mismatch",
    "schema_validation_failed",
    "all_checks_passed",
]


def _kind(key: Column) -> Column:
    return (
        F.when(key.endswith(CHECKSUM_SUFFIX), F.lit("checksum"))
        .when(key.endswith(MARKER_SUFFIX), F.lit("marker"))
        .otherwise(F.lit("data"))
    )


def _data_key(key: Column, kind: Column) -> Column:
    return (
        F.when(kind == "checksum", key.substr(F.lit(1), F.length(key) - len(CHECKSUM_SUFFIX)))
        .when(kind == "marker", key.substr(F.lit(1), F.length(key) - len(MARKER_SUFFIX)))
        .otherwise(key)
    )


def file_name_of(key: Column) -> Column:
    return F.substring_index(key, "/", -1)


def _owned_objects(objects: DataFrame) -> DataFrame:
    """Every object without its content, with the time of the data version it belongs to (``version_at``).

    A sidecar or marker belongs to the latest data version of the same data
    key modified at or before it (an as-of match by a running ``last`` over
    the key's objects in time order; a data version sorts before its
    companions at equal times). Contents stay out of the window.
    """
    meta = objects.select("object_key", "modified_at", "size")
    meta = meta.withColumn("kind", _kind(F.col("object_key")))
    meta = meta.withColumn("data_key", _data_key(F.col("object_key"), F.col("kind")))
    w = Window.partitionBy("data_key").orderBy(
        F.col("modified_at"), F.when(F.col("kind") == "data", 0).otherwise(1)
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return meta.withColumn(
        "version_at", F.last(F.when(F.col("kind") == "data", F.col("modified_at")), ignorenulls=True).over(w)
    )


def _newest(kind: str) -> Column:
    """Aggregate: the newest object of one kind."""
    is_kind = F.col("kind") == kind
    return F.max_by(F.when(is_kind, F.struct("object_key", "modified_at", "size")), F.when(is_kind, F.col("modified_at")))


def _valid_name(data_key: Column) -> Column:
    return F.coalesce(file_name_of(data_key).rlike(DATA_NAME_PATTERN), F.lit(False))


def _manifest_columns() -> list[Column]:
    return [
        F.col("data_key"),
        file_name_of(F.col("data_key")).alias("file_name"),
        F.col("modified_at"),
        F.col("size"),
        _valid_name(F.col("data_key")).alias("name_valid"),
        F.col("sidecar").isNotNull().alias("has_sidecar"),
        F.col("marker").isNotNull().alias("complete"),
        F.col("sidecar"),
        F.col("marker"),
    ]


def manifest(objects: DataFrame) -> DataFrame:
    """One row per data version with its newest sidecar and marker."""
    owned = _owned_objects(objects)
    companions = (
        owned.where((F.col("kind") != "data") & F.col("version_at").isNotNull())
        .groupBy("data_key", "version_at")
        .agg(_newest("checksum").alias("sidecar"), _newest("marker").alias("marker"))
    )
    data = owned.where(F.col("kind") == "data").select("data_key", "modified_at", "size")
    joined = data.join(
        companions,
        (data["data_key"] == companions["data_key"]) & (data["modified_at"] == companions["version_at"]),
        "left",
    ).select(data["data_key"], data["modified_at"], data["size"], "sidecar", "marker")
    return joined.select(*_manifest_columns())


def daily_manifest(objects: DataFrame) -> DataFrame:
    """The manifest as daily runs see it: one row per data version and day on which its objects change.

    ``run_date`` is that day; the row holds for the days before ``until``. A
    version's last row is that of the first day on which it can be decided:
    when its marker is there, or at once if its name is invalid. So there are
    never more rows than objects, however many days there are.
    """
    owned = _owned_objects(objects).where("version_at IS NOT NULL")
    changed = owned.groupBy("data_key", "version_at", F.to_date("modified_at").alias("run_date")).agg(
        _newest("checksum").alias("_sidecar"),
        _newest("marker").alias("_marker"),
        F.max(F.when(F.col("kind") == "data", F.col("size"))).alias("_size"),
    )
    by_day = Window.partitionBy("data_key", "version_at").orderBy("run_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = changed.select(
        "data_key",
        F.col("version_at").alias("modified_at"),
        "run_date",
        F.lead("run_date").over(by_day).alias("_next"),
        *[F.last(f"_{c}", ignorenulls=True).over(so_far).alias(c) for c in ("sidecar", "marker", "size")],
        F.lag("run_date").over(by_day).isNull().alias("_arrival"),
        F.min(F.when(F.col("_marker").isNotNull(), F.col("run_date"))).over(Window.partitionBy("data_key", "version_at")).alias("_complete_on"),
    )
    valid = _valid_name(F.col("data_key"))
    undecided = F.col("_complete_on").isNull() | (F.col("run_date") <= F.col("_complete_on"))
    decidable = ~valid | F.col("marker").isNotNull()
    until = F.when(decidable, F.date_add("run_date", 1)).otherwise(F.coalesce("_next", F.lit("9999-12-31").cast("date")))
    return known.where(F.when(valid, undecided).otherwise(F.col("_arrival"))).select(
        *_manifest_columns(), "run_date", until.alias("until")
    )


def with_contents(versions: DataFrame, objects: DataFrame) -> DataFrame:
    """Attach data bytes and sidecar text to each data version."""
    data = objects.select(F.col("object_key").alias("_dk"), F.col("modified_at").alias("_dm"), F.col("content"))
    side = objects.where(F.col("object_key").endswith(CHECKSUM_SUFFIX)).select(
        F.col("object_key").alias("_sk"), F.col("modified_at").alias("_sm"), utf8_text(F.col("content")).alias("sidecar_text")
    )
    out = versions.join(data, (F.col("data_key") == F.col("_dk")) & (F.col("modified_at") == F.col("_dm")), "left")
    out = out.join(
        side, (F.col("sidecar.object_key") == F.col("_sk")) & (F.col("sidecar.modified_at") == F.col("_sm")), "left"
    )
    return out.drop("_dk", "_dm", "_sk", "_sm")


def declared_digest(sidecar_text: Column) -> Column:
    """First token of the stripped sidecar, lower-cased; null when empty."""
    stripped = strip_text(sidecar_text)
    token = F.get(F.split(stripped, r"\s+"), 0)
    return F.when(stripped != "", F.lower(token))


def checksums(files: DataFrame, hash_when: Column | None = None) -> DataFrame:
    """Add actual_sha256, declared_sha256 and checksum_status (versions with a sidecar).

    ``hash_when`` limits hashing to the rows that need it (cheap checks first).
    """
    declared = declared_digest(F.col("sidecar_text"))
    digest = F.sha2(F.col("content"), 256)
    if hash_when is not None:
        digest = F.when(hash_when, digest)
    out = files.withColumn("actual_sha256", digest).withColumn("declared_sha256", declared)
    status = (
        F.when(F.col("declared_sha256").isNull() | ~F.col("declared_sha256").rlike(HEX_DIGEST), F.lit("invalid_checksum_file"))
        .when(F.col("declared_sha256") == F.col("actual_sha256"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return out.withColumn("checksum_status", F.when(F.col("has_sidecar"), status))


def utf8_text(content: Column) -> Column:
    """Bytes as text; null when they are not valid UTF-8, so that one such file does not stop the others."""
    return F.try_validate_utf8(content.cast("string"))


def csv_fields(record: Column) -> Column:
    """Fields of one record of ``csv_records``: outer quotes removed, "" unescaped."""

    def value(p: Column) -> Column:
        quoted = F.replace(F.regexp_extract(p, QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
        return F.when(p.startswith('"'), F.concat(quoted, F.regexp_extract(p, QUOTED_FIELD, 2))).otherwise(p)

    return F.transform(F.split(record, FIELD_END), value)


def csv_records(content: Column) -> Column:
    """CSV records of UTF-8 content; LF or CRLF line ends, which may also stand inside double quotes.

    The text is cut into fields, each with the comma or line end after it. A
    quote opens a field only at its start; elsewhere it is a character like any
    other. Work is linear in the length of the content.
    """

    def marked(field: Column) -> Column:
        cut = field.substr(F.lit(1), F.length(field) - 1)
        return (
            F.when(field.endswith(","), F.concat(cut, F.lit(FIELD_END)))
            .when(field.endswith("\n"), F.concat(F.regexp_replace(cut, r"\r\z", ""), F.lit(RECORD_END)))
            .otherwise(field)
        )

    fields = F.regexp_extract_all(utf8_text(content), F.lit(FIELD_WITH_END), F.lit(0))
    return F.split(F.array_join(F.transform(fields, marked), ""), RECORD_END)


def expected_columns(contract_fields: DataFrame, dataset: str = DATASET, version: int = 1) -> DataFrame:
    """One row: the contract's field names in position order, as an array."""
    fields = contract_fields.where((F.col("dataset") == dataset) & (F.col("version") == version))
    ordered = fields.agg(F.array_sort(F.collect_list(F.struct("position", "field_name"))).alias("_f"))
    return ordered.select(F.transform("_f", lambda s: s["field_name"]).alias("expected"))


def header_check(files: DataFrame, expected: DataFrame) -> DataFrame:
    """Add expected and actual header arrays and header_valid (exact, in order).

    ``expected`` is the one-row frame of ``expected_columns``.
    """
    header = csv_fields(F.get(csv_records(F.col("content")), 0))
    out = files.withColumn("actual", header).crossJoin(expected)
    return out.withColumn("header_valid", F.coalesce(F.col("actual") == F.col("expected"), F.lit(False)))


def record_rows(files: DataFrame) -> DataFrame:
    """One row per data record after the header: row_number from 2, blank lines skipped."""
    lines = csv_records(F.col("content"))
    body = F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(1))), lambda s: s != "")
    exploded = files.select("*", F.posexplode(body).alias("_pos", "_line"))
    return exploded.withColumn("row_number", (F.col("_pos") + 2).cast("bigint")).withColumn(
        "fields", csv_fields(F.col("_line"))
    ).drop("_pos", "_line")


def _field(i: int) -> Column:
    """Field ``i`` of the parsed record, stripped."""
    return F.expr(strip_sql(f"get(fields, {i})"))


# The contract rules of one record; fields _f0.._f4 are the stripped values.
ROW_RULES_SQL = (
    "CASE WHEN size(fields) < 5 "
    "THEN array(named_struct('field', CAST(NULL AS STRING), 'reason', 'malformed_row')) "
    "ELSE array_compact(array("
    "CASE WHEN _f0 = '' THEN named_struct('field', 'customer_id', 'reason', 'required_value_missing') END, "
    "CASE WHEN NOT contains(_f1, '@') OR startswith(_f1, '@') OR endswith(_f1, '@') "
    "THEN named_struct('field', 'email', 'reason', 'invalid_email') END, "
    "CASE WHEN NOT coalesce(lower(_f3) IN ('true', 'false'), false) "
    "THEN named_struct('field', 'consent', 'reason', 'invalid_boolean') END, "
    f"CASE WHEN {iso_sql('_f4')} IS NULL THEN named_struct('field', 'updated_at', 'reason', 'invalid_timestamp') END"
    ")) END"
)


def row_errors(records: DataFrame) -> DataFrame:
    """One row per contract failure: (field, reason); short rows give malformed_row only."""
    stripped = records.select("*", *[_field(i).alias(f"_f{i}") for i in range(5)])
    found = stripped.select("*", F.inline(F.expr(ROW_RULES_SQL)))
    return found.drop(*[f"_f{i}" for i in range(5)])


def decide(files: DataFrame) -> DataFrame:
    """Add reason, status, error_count and sha256 (actual digest when validated).

    Expects manifest columns, checksum_status, actual_sha256, header_valid and
    row_error_count.
    """
    reason = (
        F.when(~F.col("name_valid"), F.lit("invalid_filename"))
        .when(~F.col("complete"), F.lit("delivery_not_complete"))
        .when(~F.col("has_sidecar"), F.lit("checksum_file_missing"))
        .when(F.col("checksum_status") == "invalid_checksum_file", F.lit("invalid_checksum_file"))
        .when(F.col("checksum_status") == "mismatch", F.lit("checksum_mismatch"))
        .when(~F.col("header_valid") | (F.col("row_error_count") > 0), F.lit("schema_validation_failed"))
        .otherwise(F.lit("all_checks_passed"))
    )
    out = files.withColumn("reason", reason)
    status = (
        F.when(F.col("reason") == "delivery_not_complete", F.lit("deferred"))
        .when(F.col("reason") == "all_checks_passed", F.lit("validated"))
        .otherwise(F.lit("quarantined"))
    )
    errors = F.when(~F.col("header_valid"), F.lit(1)).otherwise(F.coalesce(F.col("row_error_count"), F.lit(0)))
    return out.withColumn("status", status).withColumn(
        "error_count",
        F.when(F.col("reason") == "schema_validation_failed", errors).otherwise(F.lit(0)).cast("bigint"),
    ).withColumn("sha256", F.when(F.col("status") == "validated", F.col("actual_sha256")))


def claiming(ledger: DataFrame) -> DataFrame:
    """Ledger rows that claim their file name.

    A delivery without a readable digest, or one that was deferred, claims
    nothing: the repaired or completed one that follows is new.
    """
    return ledger.where("sha256 != '' AND status != 'deferred'")


def newest_ledger(ledger: DataFrame) -> DataFrame:
    """Per file name, the digest and status of its newest ledger row (ties by run id)."""
    return ledger.groupBy("file_name").agg(
        F.max_by("sha256", F.struct("processed_at", "run_id")).alias("ledger_sha256"),
        F.max_by("status", F.struct("processed_at", "run_id")).alias("ledger_status"),
    )


def classify(decided: DataFrame, ledger: DataFrame, order: str = "modified_at") -> DataFrame:
    """Add claimed_sha256 and classification (new, duplicate, conflict or null).

    The claim of a name is its newest ledger digest; without one, the declared
    digest of the earliest version with a readable digest that is not deferred.
    Later versions are compared with the claim; the claimer itself is new.
    ``order`` is the column that tells which version of a name is earlier.
    """
    claimers = (
        decided.where(F.col("declared_sha256").isNotNull() & (F.col("status") != "deferred"))
        .groupBy("file_name")
        .agg(F.min_by(F.struct(F.col(order).alias("claim_at"), F.col("declared_sha256").alias("claim_sha")), order).alias("_claim"))
    )
    out = decided.join(newest_ledger(claiming(ledger)), "file_name", "left").join(claimers, "file_name", "left")
    claimed = F.coalesce(
        F.col("ledger_sha256"), F.when(F.col(order) > F.col("_claim.claim_at"), F.col("_claim.claim_sha"))
    )
    return out.withColumn("claimed_sha256", claimed).withColumn("classification", _classification()).drop("_claim")


def _classification() -> Column:
    """How a version's declared digest compares with the claim of its name."""
    return (
        F.when(F.col("declared_sha256").isNull(), F.lit(None).cast("string"))
        .when(F.col("claimed_sha256").isNull(), F.lit("new"))
        .when(F.col("declared_sha256") == F.col("claimed_sha256"), F.lit("duplicate"))
        .otherwise(F.lit("conflict"))
    )


def classify_daily(decided: DataFrame, ledger: DataFrame, run_dates: DataFrame) -> DataFrame:
    """``classify`` for runs on many days, each of which finds in the ledger what the earlier ones decided.

    ``decided`` has the rows of ``daily_manifest`` with their decisions,
    ``run_dates`` one row with the sorted days as an array. The result has one
    row per version and day (``run_date``) that processes it: deferred versions
    are retried every day until they are decided.

    A name is claimed once: by ``ledger``, or else on the first day that decides
    a version of it with a readable digest, by the earliest such version. So
    no day has to wait for the one before it.
    """
    claimers = (
        decided.where(F.col("declared_sha256").isNotNull() & (F.col("status") != "deferred"))
        .groupBy("file_name")
        .agg(F.min(F.struct("run_date", "modified_at", "declared_sha256")).alias("_claim"))
    )
    out = decided.join(newest_ledger(claiming(ledger)), "file_name", "left").join(claimers, "file_name", "left")
    # Later versions meet the claim on its own day, the others find it in the ledger the day after.
    claimed_from = (
        F.when(F.col("ledger_sha256").isNotNull(), F.col("run_date"))
        .when(F.col("modified_at") > F.col("_claim.modified_at"), F.col("_claim.run_date"))
        .otherwise(F.date_add("_claim.run_date", 1))
    )
    out = out.crossJoin(run_dates.toDF("_days")).withColumn("_claimed_from", claimed_from)
    out = out.withColumn("_days", F.expr("filter(_days, d -> d >= run_date AND d < until)"))
    ended = F.when(F.col("status") != "deferred", F.col("run_date")).when(
        F.col("declared_sha256").isNotNull(), F.expr("get(filter(_days, d -> d >= _claimed_from), 0)")
    )
    out = out.withColumn("_ended", F.min(ended).over(Window.partitionBy("file_name", "modified_at")))
    days = F.explode(F.expr("filter(_days, d -> _ended IS NULL OR d <= _ended)"))
    out = out.drop("run_date", "until").withColumn("run_date", days)
    claimed = F.when(F.col("run_date") >= F.col("_claimed_from"), F.coalesce("ledger_sha256", "_claim.declared_sha256"))
    out = out.withColumn("claimed_sha256", claimed).withColumn("classification", _classification())
    return out.drop("_claim", "_claimed_from", "_days", "_ended")


def dated_key(zone: str, file_name: Column) -> Column:
    """``zone/customers/YYYY/MM/DD/<file_name>`` with date parts from the name."""
    date = F.regexp_extract(file_name, r"_([0-9]{8})_", 1)
    return F.concat_ws(
        "/", F.lit(zone), F.lit(DATASET), date.substr(1, 4), date.substr(5, 2), date.substr(7, 2), file_name
    )


def landing_objects(landed: DataFrame) -> DataFrame:
    """The three landed objects of each landed version: data, checksum, marker."""
    key = dated_key("landing", F.col("file_name"))
    objects = F.array(
        F.struct(F.lit("data").alias("object_kind"), key.alias("landing_key"), F.col("size").alias("obj_size"), F.lit(0).alias("ord")),
        F.struct(F.lit("checksum").alias("object_kind"), F.concat(key, F.lit(CHECKSUM_SUFFIX)).alias("landing_key"),
                 F.col("sidecar.size").alias("obj_size"), F.lit(1).alias("ord")),
        F.struct(F.lit("marker").alias("object_kind"), F.concat(key, F.lit(MARKER_SUFFIX)).alias("landing_key"),
                 F.col("marker.size").alias("obj_size"), F.lit(2).alias("ord")),
    )
    return landed.select("file_name", "modified_at", F.inline(objects)).select(
        "file_name", "modified_at", "object_kind", "landing_key", F.col("obj_size").cast("bigint").alias("size"), "ord"
    )


def schema_drift(headers: DataFrame) -> DataFrame:
    """Fields added to or removed from the contract, per data version."""
    added = F.transform(
        F.array_except("actual", "expected"),
        lambda f: F.struct(f.alias("field_name"), F.lit("added").alias("change"), F.lit(False).alias("breaking")),
    )
    removed = F.transform(
        F.array_except("expected", "actual"),
        lambda f: F.struct(f.alias("field_name"), F.lit("removed").alias("change"), F.lit(True).alias("breaking")),
    )
    return headers.select("file_name", "modified_at", F.inline(F.concat(added, removed)))


#: Types a delivered value can have, the narrowest first, and the SQL condition on a stripped value ``v``.
VALUE_TYPES = {
    "boolean": "lower(v) IN ('true', 'false')",
    "decimal": number_sql("v"),
    "timestamp": f"{iso_sql('v')} IS NOT NULL",
    "email": "contains(v, '@') AND NOT startswith(v, '@') AND NOT endswith(v, '@')",
    "string": "true",
}


def type_drift(files: DataFrame, contract_fields: DataFrame, dataset: str = DATASET, version: int = 1) -> DataFrame:
    """The type that each delivered column really has, against the contract's.

    One row per data version and contract field that its header names, wherever
    the column stands. ``observed_type`` is the narrowest type that all values
    fit. A column breaks the contract if a value doesn't fit the declared type, or
    if a required field misses values. Values are counted where they are read:
    the shuffle carries one row per task, file and field.
    """
    keys = ["file_name", "data_key", "modified_at", "field_name", "declared_type", "required"]
    declared = contract_fields.where((F.col("dataset") == dataset) & (F.col("version") == version)).agg(
        F.collect_list(F.struct("field_name", F.col("field_type").alias("declared_type"), "required")).alias("declared")
    )
    header = csv_fields(F.get(csv_records(F.col("content")), 0))
    files = files.withColumn("header", header).crossJoin(declared)
    files = files.withColumn("declared", F.expr("filter(declared, d -> array_contains(header, d.field_name))"))
    columns = files.select("file_name", "data_key", "modified_at", F.inline("declared"))
    rows = record_rows(files).select("file_name", "data_key", "modified_at", "fields", "header", F.inline("declared"))
    place = F.expr("get(fields, CAST(array_position(header, field_name) AS INT) - 1)")
    values = rows.select(*keys, F.coalesce(strip_text(place), F.lit("")).alias("v"))
    counts = values.groupBy(*keys).agg(
        F.count_if(F.col("v") == "").alias("missing_values"),
        F.count_if(F.col("v") != "").alias("present"),
        *[F.count_if(F.expr(f"v != '' AND ({rule})")).alias(f"fit_{name}") for name, rule in VALUE_TYPES.items()],
    )
    found = columns.join(counts, keys, "left").fillna(0)
    observed = F.coalesce(*[F.when(F.col(f"fit_{name}") == F.col("present"), F.lit(name)) for name in VALUE_TYPES])
    fitting = F.coalesce(*[F.when(F.col("declared_type") == name, F.col(f"fit_{name}")) for name in VALUE_TYPES], F.col("present"))
    found = found.withColumn("unfit_values", F.col("present") - fitting)
    return found.select(
        "file_name",
        "modified_at",
        "field_name",
        "declared_type",
        F.when(F.col("present") > 0, observed).alias("observed_type"),
        "missing_values",
        "unfit_values",
        ((F.col("unfit_values") > 0) | (F.col("required") & (F.col("missing_values") > 0))).alias("breaking"),
    )


def audit_summary(ledger: DataFrame) -> DataFrame:
    """Ledger decisions per UTC day, status and reason."""
    return ledger.groupBy(
        F.to_date("processed_at").alias("processed_date"), "status", "reason"
    ).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("file_name").alias("distinct_files"),
        F.count_distinct("run_id").alias("runs"),
    )


def parsed_customers(records: DataFrame) -> DataFrame:
    """Typed customer rows of validated files: stripped text, boolean consent, UTC time."""
    v = _field
    return records.select(
        "file_name",
        "row_number",
        v(0).alias("customer_id"),
        v(1).alias("email"),
        v(2).alias("country"),
        (F.lower(v(3)) == "true").alias("consent"),
        iso_timestamp_utc(v(4)).alias("updated_at"),
        dated_key("archived", F.col("file_name")).alias("archived_key"),
    )
