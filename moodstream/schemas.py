"""Fixed schemas of messages, posts and tables."""

from pyspark.sql.types import (BinaryType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# A post as the producer sends it. Read on arrival, never inferred.
POST = StructType([
    StructField("id", StringType()),
    StructField("user", StringType()),
    StructField("text", StringType()),
    StructField("platform", StringType()),
    StructField("timestamp", DoubleType()),
])

# Broker records as the topic (or its archive in the data lake) holds them.
BROKER_RECORD = StructType([
    StructField("msg_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("msg_ts", TimestampType()),
    StructField("msg_key", BinaryType()),
    StructField("value", BinaryType()),
])

# Records of a push/pull subscription.
SUBSCRIPTION_RECORD = StructType([
    StructField("message_id", StringType()),
    StructField("data", BinaryType()),
    StructField("publish_time", TimestampType()),
    StructField("ordering_key", StringType()),
    StructField("attributes", StringType()),
])

# Records of the scored-output topic.
SCORED_RECORD = StructType([
    StructField("msg_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("msg_ts", TimestampType()),
    StructField("value", BinaryType()),
])

# The results table, partitioned by event_date.
RESULTS = StructType([
    StructField("id", StringType()),
    StructField("user", StringType()),
    StructField("text", StringType()),
    StructField("platform", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("sentiment_score", DoubleType()),
    StructField("processed_at", TimestampType()),
    StructField("event_date", DateType()),
])

RESULT_COLUMNS = [f.name for f in RESULTS.fields]
