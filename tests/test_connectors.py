import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from moodstream.functions.payload import parse_payload
from moodstream.sinks.topic import republish_in_order, scored_messages
from moodstream.sources.broker import kafka_records
from moodstream.sources.files import read_files
from moodstream.sources.subscription import as_messages


def test_kafka_columns_become_broker_records(spark):
    # A row shaped like the Kafka source's output, made up for the test.
    df = spark.createDataFrame(
        [(b"k", b'{"id":"a"}', "raw-posts", 3, 17, dt.datetime(2026, 12, 1), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int")
    out = kafka_records(df)
    assert out.columns == ["msg_partition", "msg_offset", "msg_ts", "msg_key", "value"]
    assert parse_payload(out).first().id == "a"


def test_subscription_payload_is_value(spark):
    df = spark.createDataFrame([("1", b'{"id":"s"}', dt.datetime(2026, 12, 1), "", None)],
                               "message_id string, data binary, publish_time timestamp, ordering_key string, "
                               "attributes string")
    out = as_messages(df)
    assert "value" in out.columns and "data" not in out.columns
    assert parse_payload(out).first().id == "s"


def test_json_lines_files_replay(spark):
    folder = tempfile.mkdtemp(prefix="lake-")
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write('{"id":"x","text":"hello"}\n')   # lines made up for the test
        fh.write("not json\n")
    rows = parse_payload(read_files(spark, folder, fmt="text")).orderBy("id").collect()
    assert [r.id for r in rows] == [None, "x"]


def test_scored_messages_omit_nulls_and_keep_the_key(spark):
    t = dt.datetime(2026, 12, 1, 10, 0, 0, 123000)
    df = spark.createDataFrame([(b"user_1", "a", "u", "x", None, t, 0.25, t), (None, "b", None, "y", "web", None, -0.5, t)],
                               "msg_key binary, id string, user string, text string, platform string, "
                               "timestamp timestamp, sentiment_score double, processed_at timestamp")
    rows = scored_messages(df).collect()
    first, second = json.loads(rows[0].value), json.loads(rows[1].value)
    assert rows[0].key == b"user_1" and rows[1].key is None
    assert "platform" not in first and "user" not in second and "timestamp" not in second
    assert first["timestamp"] == "2026-12-01T10:00:00.123000Z"
    assert first["sentiment_score"] == 0.25


def test_republish_keeps_one_copy_in_offset_order(spark):
    # Partition 0 is the busy one; the record with offset 7 is archived twice.
    rows = [(0, k, b"k" if k % 3 else None, str(k).encode()) for k in range(40)] + [(0, 7, b"k", b"7"), (1, 5, None, None), (1, 38, b"x", b"")]
    df = spark.createDataFrame([(p, o, dt.datetime(2026, 12, 1), k, v) for p, o, k, v in reversed(rows)],
                               "msg_partition int, msg_offset bigint, msg_ts timestamp, msg_key binary, value binary")
    sent = []
    republish_in_order(df, lambda messages: sent.append(messages.select("*", F.spark_partition_id().alias("task")).collect()), range_size=10)
    assert len(sent) == 4
    for part in sent:
        # One task sends a partition's records of one range.
        assert all(len({r.task for r in part if r.msg_partition == p}) <= 1 for p in (0, 1))
    got = [(r.msg_partition, r.msg_offset, r.key, r.value) for part in sent for r in part]
    for source in (0, 1):
        assert [r for r in got if r[0] == source] == sorted({r for r in rows if r[0] == source}, key=lambda r: r[1])
