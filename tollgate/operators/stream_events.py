"""Event stream envelopes: decode, validate and route.

Records arrive in three envelope forms: a log record ``{eventID, kinesis:
{data}}`` whose ``data`` is base64 of the payload, and queue messages
``{messageId, body}`` or ``{MessageId, ReceiptHandle, Body}`` holding the
payload text. These functions are stateless column logic, so the same code
runs on a batch frame and on a streaming frame; only ``message_outcomes`` keeps
state and takes a stream.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.functions import json_field, json_kind, strict_json, strip_text
from tollgate.operators.ordering import computed_once

# Standard base64 with padding: alphabet, '=' only at the end, length a multiple of 4.
BASE64_FORM = r"\A(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def decode_envelopes(records: DataFrame) -> DataFrame:
    """Add message_id, decode_error, payload (variant), payload_kind and payload_text."""
    env = computed_once(records, strict_json(F.col("record")).alias("_env"))
    env = computed_once(
        env,
        json_kind(F.col("_env")).alias("_env_kind"),
        json_field(F.col("_env"), "kinesis").alias("_kinesis"),
        F.try_variant_get(F.col("_env"), "$.kinesis.data", "string").alias("_data"),
        json_field(F.col("_env"), "body").alias("_body_lower"),
        json_field(F.col("_env"), "Body").alias("_body_upper"),
        F.coalesce(
            *[F.try_variant_get(F.col("_env"), f"$['{k}']", "string") for k in ("eventID", "messageId", "MessageId")]
        ).alias("message_id"),
    )
    is_obj = F.col("_env_kind") == "object"
    bytes_ = F.when(F.col("_data").rlike(BASE64_FORM), F.try_to_binary(F.col("_data"), F.lit("base64")))
    from_log = F.try_validate_utf8(bytes_.cast("string"))

    def text_of(v):
        return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))

    body = F.when(F.col("_body_lower").isNotNull() & (json_kind(F.col("_body_lower")) != "null"), text_of(F.col("_body_lower"))).when(
        F.col("_body_upper").isNotNull() & (json_kind(F.col("_body_upper")) != "null"), text_of(F.col("_body_upper"))
    )
    source = (
        F.when(~F.coalesce(is_obj, F.lit(False)), F.lit("invalid"))
        .when(F.col("_kinesis").isNotNull(), F.lit("log"))
        .when(body.isNotNull(), F.lit("queue"))
        .otherwise(F.lit("unsupported"))
    )
    text = F.when(source == "log", from_log).when(source == "queue", body)
    staged = computed_once(env, source.alias("_source"), text.alias("payload_text"))
    parsed = computed_once(staged, strict_json(F.col("payload_text")).alias("payload"))
    error = (
        F.when(F.col("_source") == "invalid", F.lit("invalid_envelope"))
        .when(F.col("_source") == "unsupported", F.lit("unsupported_event_source"))
        .when((F.col("_source") == "log") & F.col("payload_text").isNull(), F.lit("invalid_base64"))
        .when(F.col("payload").isNull(), F.lit("invalid_json"))
    )
    out = parsed.withColumn("decode_error", error)
    out = out.withColumn("payload_kind", F.when(F.col("decode_error").isNull(), json_kind(F.col("payload"))))
    return out.withColumn("message_id", F.when(is_obj, F.col("message_id"))).drop(
        "_env", "_env_kind", "_kinesis", "_data", "_body_lower", "_body_upper", "_source"
    )


def route_events(decoded: DataFrame) -> DataFrame:
    """Add route ('stored', 'quarantined', 'retry'), reason, event_id and email.

    Checks in order; the first failure wins: decode error (quarantine), payload
    not an object (retry), email absent (quarantine), email null or not a
    string (retry), email without '@' after stripping and lower-casing
    (quarantine, 'invalid email'), event id absent or null (quarantine).
    """
    p = F.col("payload")
    fields = computed_once(
        decoded,
        json_field(p, "email").alias("_email_v"),
        json_field(p, "event_id").alias("_event_id_v"),
    )
    email_kind = json_kind(F.col("_email_v"))
    event_kind = json_kind(F.col("_event_id_v"))
    email = F.when(email_kind == "string", F.lower(strip_text(F.try_variant_get(F.col("_email_v"), "$", "string"))))
    event_id = (
        F.when(event_kind == "string", F.try_variant_get(F.col("_event_id_v"), "$", "string"))
        .when(event_kind.isNotNull() & (event_kind != "null"), F.to_json(F.col("_event_id_v")))
    )
    out = fields.withColumn("email", email).withColumn("event_id", event_id)
    reason = (
        F.when(F.col("decode_error").isNotNull(), F.col("decode_error"))
        .when(F.col("payload_kind") != "object", F.lit("payload_not_object"))
        .when(F.col("_email_v").isNull(), F.lit("missing_email"))
        .when(email_kind != "string", F.lit("email_not_string"))
        .when(~F.col("email").contains("@"), F.lit("invalid email"))
        .when(F.col("_event_id_v").isNull() | (event_kind == "null"), F.lit("missing_event_id"))
    )
    route = (
        F.when(reason.isNull(), F.lit("stored"))
        .when(reason.isin("payload_not_object", "email_not_string"), F.lit("retry"))
        .otherwise(F.lit("quarantined"))
    )
    return out.withColumn("reason", reason).withColumn("route", route).drop("_email_v", "_event_id_v")


def stored_events(routed: DataFrame) -> DataFrame:
    """The fields kept for a stored event."""
    p = F.col("payload")
    customer = json_field(p, "customer_id")
    amount = json_field(p, "amount")
    return routed.where(F.col("route") == "stored").select(
        "event_id",
        F.when(json_kind(customer) == "string", F.try_variant_get(customer, "$", "string"))
        .when(json_kind(customer) != "null", F.to_json(customer))
        .alias("customer_id"),
        "email",
        F.when(json_kind(amount) == "number", F.try_variant_get(amount, "$", "double")).alias("amount"),
        "record_offset",
        "arrived_at",
        F.to_json(p).alias("payload_json"),
    )


def keyed_store(stored: DataFrame) -> DataFrame:
    """One event per id: the latest write in (arrived_at, record_offset) order wins."""
    latest = F.struct("arrived_at", "record_offset")
    picked = stored.groupBy("event_id").agg(
        F.max_by(F.struct("customer_id", "email", "amount", "record_offset", "payload_json"), latest).alias("w")
    )
    return picked.select("event_id", "w.customer_id", "w.email", "w.amount", "w.record_offset", "w.payload_json")


def dead_letters(routed: DataFrame) -> DataFrame:
    """One quarantine entry and alert per quarantined record (copies included)."""
    return routed.where(F.col("route") == "quarantined").select(
        "record_offset", "shard", F.col("reason").alias("error"), "record", F.col("reason").alias("alert_message")
    )


def retries(routed: DataFrame) -> DataFrame:
    """Records to redeliver, by message id; null id means the whole batch fails."""
    return routed.where(F.col("route") == "retry").select(
        "record_offset", "shard", F.col("message_id").alias("retry_id"), "reason"
    )


def delivery_attempts(deliveries: DataFrame) -> DataFrame:
    """Each queue delivery as an attempt at its message; one that the event store refused is to be retried.

    Deliveries without a message id cannot be counted and are left out.
    """
    routed = route_events(decode_envelopes(deliveries)).where(F.col("message_id").isNotNull())
    refused = (F.col("route") == "stored") & F.col("store_error").isNotNull()
    return routed.select(
        "message_id",
        "delivery_no",
        "received_at",
        F.when(refused, F.lit("retry")).otherwise(F.col("route")).alias("route"),
        F.when(refused, F.lit("store_failed")).otherwise(F.col("reason")).alias("reason"),
        "record",
    )


ATTEMPT = "reason string, received_at {time}, record string"
#: Times keep their microseconds on the way through JSON.
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


#: Messages are spread over so many groups, each with one state.
STATE_GROUPS = 1 << 10


def message_outcomes(attempts: DataFrame, max_attempts: int, groups: int = STATE_GROUPS) -> DataFrame:
    """For a stream of attempts: the outcome of each message that a batch brings deliveries for.

    A message is settled by its first attempt that is not a retry, or else by
    attempt number ``max_attempts``, which quarantines it. Its state is its first
    ``max_attempts`` deliveries by number, which is all that can decide the outcome,
    so neither the borders of batches nor copies of a delivery matter.
    ``newly_quarantined`` tells whether this batch brought it into quarantine.

    Messages share a state by the hash of their id, since each call for a state takes
    milliseconds. A batch rewrites the states it touches, so a stream of very many
    messages needs more ``groups``; their number is fixed once a stream has begun.
    """
    time = attempts.schema["received_at"].dataType.simpleString()

    # Both functions stand on their own, so executors need not have this package.
    def leading(frames):
        """Leave out deliveries that others of the same task precede, so a busy message fills no task."""
        for frame in frames:
            first = frame.drop_duplicates(["message_id", "delivery_no"]).sort_values("delivery_no")
            yield first.groupby("message_id").head(max_attempts)

    def settle(first):
        for n, (_, route, attempt) in enumerate(first, 1):
            if route != "retry":
                return n, route, attempt
        return len(first), "quarantined" if len(first) >= max_attempts else "retry", first[-1][2]

    def update(key, frames, state):
        known = json.loads(state.get[0]) if state.exists else {}
        before = {}
        for frame in frames:
            for message, *row in zip(frame["message_id"], frame["delivery_no"].tolist(), frame["route"], frame["attempt"], strict=True):
                first = known.get(message, [])
                before.setdefault(message, first)
                if all(row[0] != other[0] for other in first):
                    known[message] = sorted([*first, row])[:max_attempts]
        state.update((json.dumps(known),))
        rows = []
        for message, earlier in before.items():
            n, outcome, attempt = settle(known[message])
            newly = outcome == "quarantined" and not (earlier and settle(earlier)[1] == "quarantined")
            rows.append((message, n, outcome, attempt, newly))
        yield pd.DataFrame(rows, columns=["message_id", "attempts", "outcome", "attempt", "newly_quarantined"])

    packed = attempts.select(
        "message_id",
        F.coalesce("delivery_no", F.lit(-(2**63))).alias("delivery_no"),
        "route",
        F.to_json(F.struct("reason", "received_at", "record"), _TIMES).alias("attempt"),
    )
    outcomes = (
        packed.mapInPandas(leading, packed.schema)
        .withColumn("state_group", F.pmod(F.xxhash64("message_id"), F.lit(groups)))
        .groupBy("state_group")
        .applyInPandasWithState(
            update,
            "message_id string, attempts bigint, outcome string, attempt string, newly_quarantined boolean",
            "known string",
            "update",
            "NoTimeout",
        )
    )
    last = F.from_json("attempt", ATTEMPT.format(time=time), _TIMES)
    return outcomes.withColumn("last", last).select(
        "message_id", "attempts", "outcome", "last.reason", F.col("last.received_at").alias("last_attempt_at"), "last.record", "newly_quarantined"
    )


def quarantine_summary(routed: DataFrame) -> DataFrame:
    """Per arrival day, route and reason: records and share of that day's records."""
    per = routed.groupBy(F.to_date("arrived_at").alias("arrival_date"), "route", "reason").agg(
        F.count(F.lit(1)).alias("records")
    )
    day_total = F.sum("records").over(Window.partitionBy("arrival_date"))
    return per.select(
        "arrival_date", "route", "reason", "records", (F.col("records") * 100.0 / day_total).alias("share_percent")
    )
