"""Decoding and validation of ride messages.

Every delivery gets the parsed ride columns and a ``reject_reason`` that is
null for an accepted ride. A bad message therefore becomes a row routed to the
dead-letter table instead of an exception that would stop a stream. All steps
are column expressions in one narrow stage, shared by the stream and by a
batch replay of an archive.

Acceptance rules: the body is valid base64 of valid UTF-8 holding exactly one
strict JSON object (double quotes, no trailing text, no duplicate keys) whose
keys are all live-table columns; numeric fields are absent, null, a number or
text that is wholly a number; the time is absent, null or
``yyyy-MM-dd HH:mm:ss`` text, read as UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrack import config as C
from faretrack.functions.timeparts import parse_utc
from faretrack.functions.values import NUMBER_TEXT, strip_blanks

# Strict base64: groups of four alphabet characters, with padding only at the end.
BASE64_PATTERN = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Closing key of the wrapper document. A body with text after its object either repeats
# this key or adds others, and is rejected for both.
_END_KEY = "\\u0001end"
_NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _kind(value: Column) -> Column:
    """JSON kind of a variant value: STRING, BIGINT, DOUBLE, DECIMAL(p,s), VOID for null, ..."""
    return F.schema_of_variant(value)


def _is_number_kind(kind: Column) -> Column:
    return kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")


def decode_body(data: Column) -> tuple[Column, Column, Column]:
    """(base64 ok, UTF-8 text or null, parsed wrapper variant or null) of a message body."""
    b64_ok = data.rlike(BASE64_PATTERN)
    text = F.try_validate_utf8(F.when(b64_ok, F.try_to_binary(data, F.lit("base64"))).cast("string"))
    wrapped = F.try_parse_json(F.concat(F.lit('{"b":'), text, F.lit(',"' + _END_KEY + '":1}')))
    return b64_ok, text, wrapped


def _plain_kind(value: Column) -> Column:
    """What a JSON value is in plain words: text, number, boolean, list, object or null."""
    kind = F.coalesce(_kind(value), F.lit("VOID"))
    return (F.when(kind == "STRING", "text").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .when(kind.startswith("ARRAY"), "list").when(kind.startswith("OBJECT"), "object").otherwise("number"))


def parse_messages(messages: DataFrame, required: Sequence[str] = (), with_kinds: bool = False) -> DataFrame:
    """Adds the eleven ride columns, reject_reason and missing_fields to each delivery.

    ``required`` names fields that must be present and non-null; by default
    every field may be absent. missing_fields lists, in the order of ``required``, those that
    an otherwise acceptable delivery lacks, and is null for all other deliveries. Empty text
    is not lacking. ``with_kinds`` adds field_kinds, the name and kind of every field of a body
    that is one JSON object, accepted or not; it is null for other bodies.
    """
    if unknown_names := set(required) - set(C.LIVE_COLUMNS):
        raise ValueError(f"not fields of a ride message: {', '.join(sorted(unknown_names))}")
    b64_ok, text, wrapped = decode_body(F.col("message.data"))
    # Decode and parse inside a one-row generator: filters on the parsed fields
    # (such as accepted-only) cannot be pushed below it, so each body is parsed once.
    decoded = F.inline(F.array(F.struct(text.alias("_text"), wrapped.alias("_wrapped"))))
    df = messages.select(*messages.columns, decoded)
    body = F.variant_get(F.col("_wrapped"), "$.b", "variant")
    df = df.withColumn("_body", body).withColumn("_body_kind", _kind(F.col("_body")))
    df = df.withColumn("_keys", F.map_keys(F.try_variant_get(F.col("_body"), "$", "map<string,variant>")))
    wrapper_keys = F.map_keys(F.try_variant_get(F.col("_wrapped"), "$", "map<string,variant>"))
    unknown = F.array_except(F.col("_keys"), F.array(*[F.lit(c) for c in C.LIVE_COLUMNS]))

    fields, problems = {}, []
    for name in C.MESSAGE_TEXT_FIELDS:
        fields[name] = F.try_variant_get(F.col("_body"), f"$.{name}", "string")
    for name in C.MESSAGE_NUMERIC_FIELDS:
        raw = F.variant_get(F.col("_body"), f"$.{name}", "variant")
        kind = _kind(raw)
        as_text = strip_blanks(F.try_variant_get(F.col("_body"), f"$.{name}", "string"))
        ok = (kind.isNull() | (kind == "VOID") | _is_number_kind(kind)
              | ((kind == "STRING") & as_text.rlike(NUMBER_TEXT)))
        value = (F.when(_is_number_kind(kind), F.try_variant_get(F.col("_body"), f"$.{name}", "double"))
                 .when(kind == "STRING", F.when(as_text.rlike(NUMBER_TEXT), as_text.try_cast("double"))))
        fields[name] = value
        problems.append(F.when(~ok, F.lit(f"non-numeric {name}")))
    ts_raw = F.variant_get(F.col("_body"), "$.timestamp", "variant")
    ts_kind = _kind(ts_raw)
    ts_text = F.try_variant_get(F.col("_body"), "$.timestamp", "string")
    ts_value = F.when((ts_kind == "STRING") & ts_text.rlike(TIMESTAMP_PATTERN), parse_utc(ts_text))
    fields["timestamp"] = ts_value
    ts_ok = ts_kind.isNull() | (ts_kind == "VOID") | ts_value.isNotNull()
    trig_raw = F.variant_get(F.col("_body"), "$.alert_trigger", "variant")
    trig_kind = _kind(trig_raw)
    fields["alert_trigger"] = (
        F.when(trig_kind.startswith("ARRAY"),
               F.array_join(F.try_variant_get(F.col("_body"), "$.alert_trigger", "array<string>"), ", "))
        .when(trig_kind != "VOID", F.try_variant_get(F.col("_body"), "$.alert_trigger", "string")))

    reason = (F.when(F.col("message.data").isNull(), F.lit("missing body"))
              .when(~b64_ok, F.lit("invalid base64"))
              .when(F.col("_text").isNull(), F.lit("invalid utf-8"))
              .when(F.col("_wrapped").isNull() | (F.size(wrapper_keys) != 2), F.lit("invalid json"))
              .when(~F.col("_body_kind").startswith("OBJECT"), F.lit("not a json object"))
              .when(F.size(unknown) > 0, F.concat(F.lit("unknown key: "), F.array_join(unknown, ", ")))
              .otherwise(F.coalesce(*problems, F.when(~ts_ok, F.lit("bad timestamp")))))
    lacking = F.lit(None).cast("string")
    if required:
        kinds = {c: _kind(F.variant_get(F.col("_body"), f"$.{c}", "variant")) for c in required}
        names = F.array_compact(F.array(*[F.when(kind.isNull() | (kind == "VOID"), F.lit(c)) for c, kind in kinds.items()]))
        lacking = F.when(reason.isNull() & (F.size(names) > 0), F.array_join(names, ", "))
    entries = F.map_entries(F.try_variant_get(F.col("_body"), "$", "map<string,variant>"))
    kinds = F.when((F.size(wrapper_keys) == 2) & F.col("_body_kind").startswith("OBJECT"), F.transform(
        entries, lambda entry: F.struct(entry["key"].alias("field"), _plain_kind(entry["value"]).alias("kind"))))
    return df.select(*messages.columns, *[fields[c].alias(c) for c in C.LIVE_COLUMNS],
                     F.coalesce(reason, F.concat(F.lit("missing "), lacking)).alias("reject_reason"),
                     lacking.alias("missing_fields"), *([kinds.alias("field_kinds")] if with_kinds else []))


def field_profile(messages: DataFrame) -> DataFrame:
    """Deliveries per field and kind of value, how many of them are rejected, and when they were published.

    Fields come from the bodies, so one that no job knows yet shows up too.
    """
    parsed = parse_messages(messages, with_kinds=True)
    found = parsed.select(F.col("message.publish_time").alias("published"), "reject_reason", F.inline("field_kinds"))
    return found.groupBy("field", "kind").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count("reject_reason").alias("rejected"),
        F.min("published").alias("first_published"), F.max("published").alias("last_published"))


def accepted_rides(parsed: DataFrame, keep: tuple[str, ...] = ("arrival_seq",)) -> DataFrame:
    """Accepted deliveries as live-table rows, with the given delivery columns in front."""
    return parsed.where(F.col("reject_reason").isNull()).select(*keep, *C.LIVE_COLUMNS)


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Rejected deliveries: arrival position, message id, the raw body, the reason and the fields that are missing."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "arrival_seq", F.col("message.message_id").alias("message_id"),
        F.col("message.data").alias("raw"), "reject_reason", "missing_fields")
