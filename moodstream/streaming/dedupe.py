"""Drop repeated deliveries of a post on the stream, remembering ids for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.plans.posts import posts_from_records

DELIVERY_COLUMNS = ["msg_partition", "msg_offset", "id", "msg_ts"]
REMEMBERED = "id STRING, msg_ts TIMESTAMP"
PROGRESS = "msg_partition INT, msg_ts TIMESTAMP"


def first_deliveries(posts: DataFrame, remembered: DataFrame, memory: str = "1 hour") -> DataFrame:
    """Deliveries without an earlier one of the same id at most ``memory`` older.

    ``remembered`` has the newest delivery (id, msg_ts) of ids seen before. A
    delivery without an id always passes.
    """
    known = remembered.select(F.lit(None).cast("int").alias("msg_partition"), F.lit(None).cast("long").alias("msg_offset"), "id", "msg_ts")
    named = posts.where("id is not null").withColumn("_new", F.lit(True)).unionByName(known.withColumn("_new", F.lit(False)))
    by_id = Window.partitionBy("id").orderBy("msg_ts", F.asc_nulls_first("msg_partition"), "msg_offset")
    before = F.lag("msg_ts").over(by_id)
    first = named.withColumn("_first", before.isNull() | (F.col("msg_ts") > before + F.expr(f"INTERVAL {memory}"))).where("_new AND _first")
    return first.select(*DELIVERY_COLUMNS).unionByName(posts.where("id is null").select(*DELIVERY_COLUMNS))


def start_dedupe(records: DataFrame, out: str, checkpoint: str, memory: str = "1 hour", available_now: bool = False,
                 trigger: str = "15 seconds") -> StreamingQuery:
    """Write the first deliveries on a stream of broker records to the Parquet folder ``out``.

    Each micro-batch is compared with the ids remembered from the ones before
    and replaces its own output when replayed. An id is released once the
    slowest topic partition is ``memory`` past it, whether or not the batch has
    records of that partition, so one that lags behind loses nothing. Two folders
    each hold the ids and how far every partition has come, in turn.
    """
    spark = records.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        posts = posts_from_records(batch).select(*DELIVERY_COLUMNS).persist()
        try:
            remembered, progress = spark.createDataFrame([], REMEMBERED), spark.createDataFrame([], PROGRESS)
            if batch_id:
                remembered = spark.read.schema(REMEMBERED).parquet(f"{checkpoint}/ids-{(batch_id - 1) % 2}")
                progress = spark.read.schema(PROGRESS).parquet(f"{checkpoint}/progress-{(batch_id - 1) % 2}")
            first_deliveries(posts, remembered, memory).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
            progress = progress.unionByName(posts.select("msg_partition", "msg_ts")).groupBy("msg_partition").agg(F.max("msg_ts").alias("msg_ts"))
            progress.coalesce(1).write.mode("overwrite").parquet(f"{checkpoint}/progress-{batch_id % 2}")
            reached = progress.agg(F.min("msg_ts")).first()[0]
            seen = remembered.unionByName(posts.where("id is not null").select("id", "msg_ts")).groupBy("id").agg(F.max("msg_ts").alias("msg_ts"))
            if reached is not None:
                seen = seen.where(F.col("msg_ts") >= F.lit(reached) - F.expr(f"INTERVAL {memory}"))
            seen.write.mode("overwrite").parquet(f"{checkpoint}/ids-{batch_id % 2}")
        finally:
            posts.unpersist()

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
