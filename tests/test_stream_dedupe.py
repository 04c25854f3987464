"""First deliveries on a stream, with a topic partition that lags behind."""

import datetime as dt
import json

from moodstream.streaming.dedupe import start_dedupe

START = dt.datetime(2026, 10, 1, 12)
SCHEMA = "msg_partition int, msg_offset long, msg_ts timestamp, msg_key binary, value binary"


def record(partition, offset, minutes, post_id):
    return partition, offset, START + dt.timedelta(minutes=minutes), None, json.dumps({"id": post_id, "text": "made up"}).encode()


def first_deliveries(spark, tmp_path, batches):
    source = str(tmp_path / "in")
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    out = str(tmp_path / "out")
    start_dedupe(stream, out, str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    return {(r.msg_partition, r.msg_offset) for r in spark.read.parquet(out).collect()}


def test_a_lagging_partition_loses_nothing(spark, tmp_path):
    got = first_deliveries(spark, tmp_path, [
        [record(0, 0, 30, "a"), record(1, 0, 5, "b"), record(0, 1, 31, None)],
        [record(0, 2, 40, "a"), record(1, 1, 6, "c"), record(1, 2, 7, None), record(1, 3, 8, "b")],
        [record(0, 3, 95, "a"), record(0, 4, 100, "d"), record(1, 4, 75, "e"), record(0, 5, 170, "a")],
    ])
    assert got == {(0, 0), (1, 0), (0, 1), (1, 1), (1, 2), (0, 4), (1, 4), (0, 5)}


def test_ids_outlast_batches_without_the_lagging_partition(spark, tmp_path):
    got = first_deliveries(spark, tmp_path, [
        [record(0, 0, 10, "a"), record(1, 0, 5, "b")],
        [record(0, 1, 200, "c")],
        [record(0, 2, 210, "d")],
        [record(1, 1, 30, "a"), record(1, 2, 31, "b"), record(1, 3, 32, "new")],
    ])
    assert got == {(0, 0), (1, 0), (0, 1), (0, 2), (1, 3)}
