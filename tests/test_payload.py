import datetime as dt

from pyspark.sql import functions as F

from moodstream.functions.payload import parse_payload, with_event_time

# Payloads made up for the test, including malformed ones.
PARSE_CASES = [
    ('{"id":"a","user":"u","text":"x","platform":"p","timestamp":1765116479.5}', ("a", "u", "x", "p", 1765116479.5)),
    ('{"id":"b","timestamp":"1765116479000","user":"u","text":"x","platform":"p"}', ("b", "u", "x", "p", None)),
    ('{"id":"c","text":"x","created_at":"2025-01-01 00:00:00","user":"u","lang":"en"}', ("c", "u", "x", None, None)),
    ('{"text":"noid"}', (None, None, "noid", None, None)),
    ('{"id":7,"text":{"a": 1}}', ("7", None, '{"a":1}', None, None)),
    ("{'id':'n'}", ("n", None, None, None, None)),
    ('{"ID":"m","Text":"x"}', (None, None, None, None, None)),
    ("{}", (None, None, None, None, None)),
    ('{"id":"f","text":', (None, None, None, None, None)),
    ("not json", (None, None, None, None, None)),
    ('[{"id":"j"}]', (None, None, None, None, None)),
    ("null", (None, None, None, None, None)),
    ('{"id":"t","text":"trailing comma",}', (None, None, None, None, None)),
    ('{"id":"q","timestamp":"NaN"}', ("q", None, None, None, None)),
    ('{"id":"b2","timestamp":true}', ("b2", None, None, None, None)),
    ("", (None, None, None, None, None)),
    (None, (None, None, None, None, None)),
]


def _parse(spark, payloads):
    df = spark.createDataFrame([(i, None if p is None else p.encode("utf-8")) for i, p in enumerate(payloads)],
                               "n int, value binary")
    return parse_payload(df, with_time_fields=True).orderBy("n")


def test_parse_cases(spark):
    rows = _parse(spark, [p for p, _ in PARSE_CASES]).collect()
    for row, (payload, expected) in zip(rows, PARSE_CASES):
        assert (row.id, row.user, row.text, row.platform, row.timestamp) == expected, payload


def test_invalid_utf8_becomes_replacement_character(spark):
    raw = b'{"id":"x","text":"caf\xe9 ok"}'
    df = spark.createDataFrame([(raw,)], "value binary")
    row = parse_payload(df).first()
    assert row.text == raw.decode("utf-8", errors="replace")[len('{"id":"x","text":"'):-2]


def test_event_time_rules(spark):
    payloads = [
        '{"id":"s","timestamp":1765116479.5}',              # seconds
        '{"id":"m","timestamp":"1765116479000"}',            # millis as a string
        '{"id":"c","created_at":"2025-01-01 00:00:00"}',     # created_at
        '{"id":"n","timestamp":1765116479000.0}',            # millis as a number: out of range, falls through
        '{"id":"nc","timestamp":1765116479000.0,"created_at":"2025-01-01 00:00:01"}',
        '{"id":"old","timestamp":5}',                        # before 2000
        '{"id":"bad","created_at":"2025-02-30 00:00:00"}',   # not a real time
        '{"id":"r","timestamp":1765116479.0005}',            # rounds to the millisecond
    ]
    rows = with_event_time(_parse(spark, payloads), keep_source=True).orderBy("n").collect()
    got = {r.id: (r.event_time, r.event_date, r.time_source) for r in rows}
    utc = dt.timezone.utc

    def local(y, mo, d, h, mi, s, ms=0):
        return dt.datetime(y, mo, d, h, mi, s, ms * 1000, tzinfo=utc).replace(tzinfo=None)
    assert got["s"] == (local(2025, 12, 7, 14, 7, 59, 500), dt.date(2025, 12, 7), "seconds")
    assert got["m"] == (local(2025, 12, 7, 14, 7, 59), dt.date(2025, 12, 7), "millis")
    assert got["c"] == (local(2025, 1, 1, 0, 0, 0), dt.date(2025, 1, 1), "created_at")
    assert got["n"] == (None, None, None)
    assert got["nc"][2] == "created_at"
    assert got["old"] == (None, None, None)
    assert got["bad"] == (None, None, None)
    assert got["r"][0] == local(2025, 12, 7, 14, 7, 59, 1)


def test_event_time_ignores_session_zone(spark):
    payload = '{"id":"c","created_at":"2025-01-01 00:30:00"}'
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        row = with_event_time(_parse(spark, [payload])).select(
            F.unix_micros("event_time").alias("us"), "event_date").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.us == 1735691400 * 1_000_000
    assert row.event_date == dt.date(2025, 1, 1)


def test_only_one_whole_object_is_a_post(spark):
    # Made-up payloads, some damaged on purpose.
    from moodstream.functions.payload import parse_payload, with_event_time
    payloads = ['{"id":"x"} junk', '{"id":"x"}{"id":"y"}', '{"id":"x"},{"id":"y"}', '{"id":"x"}]', '[{"id":"x"}]', ' {"id":"x"} ']
    rows = spark.createDataFrame([(k, p.encode()) for k, p in enumerate(payloads)], "k int, value binary")
    assert [r.id for r in parse_payload(rows).orderBy("k").collect()] == [None] * 5 + ["x"]
    exact = '{"id":"x","text":"[\\\\uD83D\\\\uDE00","timestamp":"1764547200000\\n"}'
    row = with_event_time(parse_payload(spark.createDataFrame([(exact.encode(),)], "value binary"), with_time_fields=True), True).first()
    assert row.text == "[\\uD83D\\uDE00" and row.event_time is None
