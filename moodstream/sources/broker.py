"""Broker topics: a live topic, or its archive of records in the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.schemas import BROKER_RECORD

RECORD_KEY = ["msg_partition", "msg_offset"]


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
               fail_on_loss: bool = False, max_offsets_per_trigger: int | None = None,
               min_partitions: int | None = None) -> DataFrame:
    """Subscribe to one topic as a stream, named like the archive's columns.

    A fresh query starts at ``starting`` ("latest" skips the backlog); lost
    offsets do not stop it unless ``fail_on_loss``. ``max_offsets_per_trigger``
    bounds a micro-batch. Keyed records cluster by user, so one topic partition
    can hold far more than the others; ``min_partitions`` splits large topic
    partitions over several tasks. Needs the Kafka connector.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("failOnDataLoss", str(fail_on_loss).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return kafka_records(reader.load())


def kafka_records(df: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the broker record schema."""
    return df.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                     F.col("timestamp").alias("msg_ts"), F.col("key").alias("msg_key"), F.col("value"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived broker records (Parquet) as a batch."""
    return spark.read.schema(BROKER_RECORD).parquet(path)


def read_archive_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        glob: str | None = None) -> DataFrame:
    """Archived broker records replayed as a stream of files.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch (back-pressure).
    """
    reader = spark.readStream.schema(BROKER_RECORD).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def distinct_records(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (msg_partition, msg_offset): records archived twice count once.

    The records are hash-partitioned on the record key into a fixed number of
    partitions (the session's shuffle partitions by default), which the
    de-duplication reuses. The number is explicit so that adaptive execution
    keeps the parallelism of the CPU-heavy parsing and scoring that follow.
    """
    spark = records.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                          spark.sparkContext.defaultParallelism)
    return records.repartition(n, *RECORD_KEY).dropDuplicates(RECORD_KEY)
