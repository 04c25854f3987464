"""Live monitors on streams of scored posts or of written results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.functions.labels import count_label
from moodstream.functions.timing import floor_to, lag_seconds, utc_date
from moodstream.sinks.keyed import create_keyed_table, merge_by_key, replace_partitions


def with_lateness(scored: DataFrame, delay: str = "10 seconds", time_col: str = "event_time") -> DataFrame:
    """Bound how late a post may arrive and still count in event-time windows."""
    return scored.withWatermark(time_col, delay)


def live_metrics(scored: DataFrame, window: str = "30 seconds", delay: str = "10 seconds",
                 time_col: str = "event_time", threshold: float = 0.05) -> DataFrame:
    """Per tumbling event-time window: posts, label counts and mean score.

    A window is emitted once the watermark (newest event time minus
    ``delay``) passes its end; posts arriving after that are not counted.
    Posts without an event time have no window. A post dated after its record's
    broker time (``msg_ts``, where there is one) counts when it arrived, so a
    wrong clock can't close the windows of others.
    """
    score = F.col("sentiment_score")
    if "msg_ts" in scored.columns:
        scored = scored.withColumn(time_col, F.when(F.col(time_col) > F.col("msg_ts"), F.col("msg_ts")).otherwise(F.col(time_col)))
    return (with_lateness(scored, delay, time_col)
            .groupBy(F.window(time_col, window).alias("w"))
            .agg(F.count(F.lit(1)).alias("total"),
                 count_label(score, "positive", threshold).alias("positive"),
                 count_label(score, "negative", threshold).alias("negative"),
                 count_label(score, "neutral", threshold).alias("neutral"),
                 F.avg(score).alias("mean_score"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total", "positive", "negative", "neutral", "mean_score"))


LIVE_METRICS_DDL = ("window_start TIMESTAMP, window_end TIMESTAMP, total BIGINT, positive BIGINT, negative BIGINT, "
                    "neutral BIGINT, mean_score DOUBLE, day DATE")


def start_live_metrics(scored: DataFrame, table: str, checkpoint: str, available_now: bool = False,
                       trigger: str = "15 seconds", **kwargs) -> StreamingQuery:
    """Append closed windows to ``table`` (partitioned by the window's day)."""
    spark = scored.sparkSession
    create_keyed_table(spark, table, LIVE_METRICS_DDL, "day")
    windows = live_metrics(scored, **kwargs).withColumn("day", utc_date(F.col("window_start")))

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(batch, table, ["window_start"], "day")
    return _start(windows.writeStream.outputMode("append").foreachBatch(write), checkpoint, available_now, trigger)


def running_daily_summary(scored: DataFrame) -> DataFrame:
    """Running per-event-day totals with no lateness limit (every row counts)."""
    score = F.col("sentiment_score")
    return scored.groupBy("event_date").agg(F.count(F.lit(1)).alias("total_records"),
                                            F.count_if(score > 0).alias("positive"),
                                            F.count_if(score < 0).alias("negative"))


DAILY_SUMMARY_DDL = "total_records BIGINT, positive BIGINT, negative BIGINT, event_date DATE"


def start_daily_summary(scored: DataFrame, table: str, checkpoint: str, available_now: bool = False,
                        trigger: str = "15 seconds") -> StreamingQuery:
    """Keep ``table`` (one row per event day) current: each trigger rewrites
    the days whose totals changed."""
    create_keyed_table(scored.sparkSession, table, DAILY_SUMMARY_DDL, "event_date")

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch, table)
    out = running_daily_summary(scored).writeStream.outputMode("update").foreachBatch(write)
    return _start(out, checkpoint, available_now, trigger)


def window_throughput(results: DataFrame, seconds: int = 15) -> DataFrame:
    """Messages per epoch-aligned processing window (no lateness limit)."""
    return (results.groupBy(floor_to(F.col("processed_at"), seconds).alias("window_start"))
                   .agg(F.count(F.lit(1)).alias("messages"))
                   .withColumn("per_second", F.col("messages") / F.lit(float(seconds))))


THROUGHPUT_DDL = "window_start TIMESTAMP, messages BIGINT, per_second DOUBLE, day DATE"


def window_latency(results: DataFrame, seconds: int = 60, p: float = 0.95) -> DataFrame:
    """Rows, max lag and exact p95 lag per epoch-aligned processing window."""
    lag = lag_seconds(F.col("timestamp"), F.col("processed_at"))
    return (results.groupBy(floor_to(F.col("processed_at"), seconds).alias("window_start"))
                   .agg(F.count(F.lit(1)).alias("rows"), F.max(lag).alias("max_lag_seconds"),
                        F.percentile(lag.cast("double"), F.lit(p)).alias("p95_lag_seconds")))


LATENCY_DDL = "window_start TIMESTAMP, rows BIGINT, max_lag_seconds BIGINT, p95_lag_seconds DOUBLE, day DATE"


def start_window_monitor(windows: DataFrame, ddl: str, table: str, checkpoint: str, available_now: bool = False,
                         trigger: str = "15 seconds") -> StreamingQuery:
    """Keep a per-window table current: each trigger merges the windows that changed."""
    create_keyed_table(windows.sparkSession, table, ddl, "day")
    dated = windows.withColumn("day", utc_date(F.col("window_start")))

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(batch, table, ["window_start"], "day")
    return _start(dated.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now, trigger)


def _start(writer, checkpoint: str, available_now: bool, trigger: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()

