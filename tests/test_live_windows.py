"""Live windows keep coming when one post carries a date far ahead."""

import datetime as dt

from moodstream.streaming.monitors import live_metrics

SCHEMA = "event_time timestamp, msg_ts timestamp, sentiment_score double"
START = dt.datetime(2026, 10, 1, 12)


def test_a_post_from_the_future_closes_no_window(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for k in range(6):
        now = START + dt.timedelta(minutes=k)
        dated = dt.datetime(2099, 1, 1) if k == 1 else now
        spark.createDataFrame([(dated, now, 0.5)], SCHEMA).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    (live_metrics(stream).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint"))
     .trigger(availableNow=True).start(out).awaitTermination())
    got = [r.window_start for r in spark.read.parquet(out).orderBy("window_start").collect()]
    assert got == [START + dt.timedelta(minutes=k) for k in range(5)]
