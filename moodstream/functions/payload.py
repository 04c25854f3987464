"""Decode and parse JSON post payloads, and derive their event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POST_FIELDS = ("id", "user", "text", "platform")

# Jackson options: strict JSON numbers (a quoted "NaN" is not a number, a bare
# NaN is not JSON) while single-quoted strings stay allowed.
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "true"}

# Every field is read in one pass; `timestamp` is read again as text so that a
# quoted number can be told apart from a JSON number.
_POST_WITH_TIME = ("id STRING, user STRING, text STRING, platform STRING, "
                   "timestamp DOUBLE, created_at STRING")
_TIME_AS_TEXT = "timestamp STRING"

# Accepted event times: from 2000-01-01 (inclusive) to 2100-01-01 (exclusive), UTC.
MIN_EVENT_MS = 946_684_800_000
MAX_EVENT_MS = 4_102_444_800_000
CREATED_AT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def decode_payload(value: Column) -> Column:
    """Bytes to UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


_END_MARK = "end of payload"


def _one_object(json: Column, fields: str) -> Column:
    """The payload as a struct, or null unless the whole text is one JSON object.

    The JSON reader stops after the first value. Read as the first of two
    array elements, a payload with anything after its object fails or adds one.
    """
    pair = F.from_json(F.concat(F.lit("["), json, F.lit(f',{{"id":"{_END_MARK}"}}]')), f"array<struct<{fields}>>", JSON_OPTIONS)
    return F.when((F.size(pair) == 2) & (F.get(pair, F.lit(1))["id"] == _END_MARK), F.get(pair, F.lit(0)))


def parse_payload(df: DataFrame, value: str = "value", with_time_fields: bool = False) -> DataFrame:
    """Adds id, user, text, platform and timestamp read from a JSON payload.

    Malformed, empty or null payloads and anything that is not one JSON object
    give nulls in all five fields; the row is kept. Keys match exactly. A
    non-string value of a text field is kept as compact JSON. ``timestamp`` is
    a JSON number or null. With ``with_time_fields`` the helper columns
    ``_created_at`` and ``_timestamp_text`` are kept for :func:`with_event_time`.
    """
    out = df.withColumn("_json", decode_payload(F.col(value)))
    out = out.withColumn("_post", _one_object(F.col("_json"), _POST_WITH_TIME))
    cols = ([compact_json_text(F.col(f"_post.{c}"), F.col("_json"), c).alias(c) for c in POST_FIELDS]
            + [F.col("_post.timestamp").alias("timestamp")])
    if with_time_fields:
        # Only a payload without a numeric timestamp is read again, to see
        # whether its timestamp is a quoted number.
        raw_time = F.when(F.col("_post").isNotNull() & F.col("_post.timestamp").isNull(),
                          F.from_json(F.col("_json"), _TIME_AS_TEXT, JSON_OPTIONS).getField("timestamp"))
        cols += [F.col("_post.created_at").alias("_created_at"), raw_time.alias("_timestamp_text")]
    existing = [c for c in df.columns if c not in POST_FIELDS and c != "timestamp"]
    return out.select(*existing, *cols)


# A UTF-16 surrogate pair written as two JSON escapes, e.g. \uD83D\uDE00.
_SURROGATE_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"


def compact_json_text(value: Column, json: Column, field: str) -> Column:
    """Text of a field read as a string: unchanged for JSON strings; for an
    array or object (kept as compact JSON) characters outside the Basic
    Multilingual Plane are written as themselves rather than as escape pairs."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(json), f"$.{field}", "variant"))
    nested = F.coalesce(kind.rlike("^(ARRAY|OBJECT)"), F.lit(False))
    has_pair = value.rlike(_SURROGATE_PAIR)
    parts = F.split(value, _SURROGATE_PAIR)
    pairs = F.transform(F.regexp_extract_all(value, F.lit(_SURROGATE_PAIR), 0),
                        lambda m: F.decode(F.unhex(F.regexp_replace(m, r"\\u", "")), "UTF-16BE"))
    joined = F.array_join(F.zip_with(parts, pairs, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return F.when(has_pair, F.when(nested, joined).otherwise(value)).otherwise(value)


def _in_range(ms: Column) -> Column:
    return F.when((ms >= F.lit(MIN_EVENT_MS)) & (ms < F.lit(MAX_EVENT_MS)), ms)


def event_millis(timestamp: Column, timestamp_text: Column, created_at: Column) -> tuple[Column, Column]:
    """Event time in epoch milliseconds and the name of the rule that gave it.

    Rules, first match wins: ``seconds`` (a JSON number of epoch seconds,
    rounded to the millisecond), ``millis`` (a JSON string of ASCII digits) and
    ``created_at`` ('yyyy-MM-dd HH:mm:ss' in UTC). A candidate outside
    [2000-01-01, 2100-01-01) does not count. Independent of the session zone.
    """
    finite = timestamp.isNotNull() & ~F.isnan(timestamp) & (F.abs(timestamp) < F.lit(1e13))
    seconds = _in_range(F.when(finite, F.round(timestamp * F.lit(1000.0))).cast("long"))
    is_digit_text = timestamp.isNull() & timestamp_text.rlike(r"^[0-9]+\z")
    millis = _in_range(F.when(is_digit_text, timestamp_text.try_cast("long")))
    well_formed = created_at.rlike(CREATED_AT_PATTERN)
    created = F.when(well_formed, F.try_to_timestamp(F.concat(created_at, F.lit(" +0000")),
                                                     F.lit("yyyy-MM-dd HH:mm:ss Z")))
    created_ms = _in_range(F.unix_millis(created))
    ms = F.coalesce(seconds, millis, created_ms)
    source = (F.when(seconds.isNotNull(), F.lit("seconds"))
              .when(millis.isNotNull(), F.lit("millis"))
              .when(created_ms.isNotNull(), F.lit("created_at")))
    return ms, source


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date of an epoch-milliseconds value, whatever the session zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def with_event_time(df: DataFrame, keep_source: bool = False) -> DataFrame:
    """Adds event_time, event_date (and time_source) from the parsed time fields.

    Expects the helper columns left by ``parse_payload(..., with_time_fields=True)``
    and drops them.
    """
    ms, source = event_millis(F.col("timestamp"), F.col("_timestamp_text"), F.col("_created_at"))
    out = (df.withColumn("_event_ms", ms)
             .withColumn("event_time", F.timestamp_millis(F.col("_event_ms")))
             .withColumn("event_date", utc_date_of_millis(F.col("_event_ms"))))
    if keep_source:
        out = out.withColumn("time_source", source)
    return out.drop("_event_ms", "_timestamp_text", "_created_at")
