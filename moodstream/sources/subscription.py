"""Message subscriptions (push/pull), exposed with the broker's ``value`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_subscription(spark: SparkSession, fmt: str, subscription: str, **options: str) -> DataFrame:
    """Stream a subscription through a deployer-supplied connector ``fmt``."""
    reader = spark.readStream.format(fmt).option("subscription", subscription)
    for key, value in options.items():
        reader = reader.option(key, value)
    return as_messages(reader.load())


def as_messages(df: DataFrame) -> DataFrame:
    """Subscription records with the payload renamed to ``value``."""
    return df.withColumnRenamed("data", "value")
