import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodstream.functions.payload import parse_payload
from moodstream.operators.contract import enforce_contract, split_valid
from moodstream.plans.reports import daily_summary
from moodstream.session import fresh_name
from moodstream.sinks.results import create_results_table, expire_partitions, read_results, write_results
from moodstream.sinks.topic import encode_json
from moodstream.streaming.monitors import live_metrics

RESULTS_SCHEMA = ("id string, user string, text string, platform string, timestamp timestamp, "
                  "sentiment_score double, processed_at timestamp, event_date date")


def _results(spark, rows):
    """Results rows made up for the test."""
    return spark.createDataFrame(rows, RESULTS_SCHEMA)


def test_daily_summary_counts_zero_as_neither(spark):
    t = dt.datetime(2026, 12, 15, 12, 0, 0)
    day = dt.date(2026, 12, 15)
    rows = [("a", "u", "x", None, t, 0.01, t, day), ("b", "u", "x", "web", t, 0.0, t, day),
            ("c", "u", "x", "web", t, -0.01, t + dt.timedelta(seconds=5), day),
            ("c", "u", "x", "web", t, -0.01, t + dt.timedelta(seconds=5), day)]
    row = daily_summary(_results(spark, rows), day).first()
    assert (row.total_records, row.positive, row.negative) == (4, 1, 2)
    assert row.last_processed == t + dt.timedelta(seconds=5)
    empty = daily_summary(_results(spark, rows), dt.date(2026, 1, 1)).first()
    assert (empty.total_records, empty.positive, empty.negative, empty.last_processed) == (0, 0, 0, None)


def test_contract_split_adds_up(spark):
    t = dt.datetime(2026, 12, 15, 12, 0, 0)
    df = spark.createDataFrame(
        [("a", "u", "x", None, t, 0.5), ("b", "u", None, "web", t, 0.5), (None, None, "", "web", None, 1.5),
         ("d", "", "", None, t, float("nan")), ("e", "u", "x", "ios", t, -1.0)],
        "id string, user string, text string, platform string, timestamp timestamp, sentiment_score double")
    checked = enforce_contract(df)
    got = {r.id: r.reasons for r in checked.collect()}
    assert got["a"] == [] and got["e"] == []
    assert got["b"] == ["missing_text"]
    assert got[None] == ["missing_id", "missing_user", "missing_timestamp", "score_out_of_range"]
    assert got["d"] == ["score_out_of_range"]
    valid, rejected = split_valid(checked)
    assert valid.count() + rejected.count() == df.count()


def test_expire_keeps_days_under_the_limit(spark):
    as_of = dt.date(2026, 12, 31)
    rows = []
    for age in (89, 90, 91, -1):
        day = as_of - dt.timedelta(days=age)
        t = dt.datetime.combine(day, dt.time(12))
        rows.append((f"id{age}", "u", "x", None, t, 0.1, t, day))
    table = create_results_table(spark, fresh_name("results"))
    write_results(_results(spark, rows), table, "stored")
    dropped = expire_partitions(spark, table, as_of, 90)
    kept = sorted(r.event_date for r in read_results(spark, table).select("event_date").collect())
    assert kept == [as_of - dt.timedelta(days=89), as_of + dt.timedelta(days=1)]
    assert len(dropped) == 2


def test_late_post_dropped_by_live_windows_but_kept(spark):
    src = tempfile.mkdtemp(prefix="late-")
    schema = "id string, event_time timestamp, sentiment_score double"
    base = dt.datetime(2026, 12, 1, 10, 0, 0)
    first = [("a", base, 0.5), ("b", base + dt.timedelta(seconds=100), 0.2)]
    late = [("late", base + dt.timedelta(seconds=5), -0.5), ("c", base + dt.timedelta(seconds=200), 0.1)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(src, "1"))
    stream = spark.readStream.schema(schema).parquet(os.path.join(src, "*"))
    name = fresh_name("live")
    q = live_metrics(stream).writeStream.outputMode("append").format("memory").queryName(name).start()
    q.processAllAvailable()
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(os.path.join(src, "2"))
    q.processAllAvailable()
    q.stop()
    windows = {r.window_start: r.total for r in spark.table(name).collect()}
    assert windows.get(base) == 1          # the late post's window closed before it arrived
    kept = spark.read.schema(schema).parquet(os.path.join(src, "*"))
    assert kept.where(F.col("id") == "late").count() == 1


TEXT = st.one_of(st.none(), st.text(max_size=40))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT, TEXT, TEXT), min_size=1, max_size=15))
def test_encode_then_parse_round_trips(spark, rows):
    # Arbitrary strings made up by the test, including quotes, escapes and non-ASCII.
    rows = [tuple(None if v is None else v.replace("\ud800", "") for v in r) for r in rows]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "n int, id string, user string, text string, platform string")
    encoded = df.select("n", encode_json(["id", "user", "text", "platform"]).alias("value"))
    parsed = parse_payload(encoded).orderBy("n").collect()
    assert len(parsed) == len(rows)
    for original, back in zip(rows, parsed):
        assert (back.id, back.user, back.text, back.platform) == original
