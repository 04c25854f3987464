"""Read the project's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from moodstream.schemas import BROKER_RECORD, SCORED_RECORD, SUBSCRIPTION_RECORD


class Tables:
    """Parquet tables under one folder, one ``<name>.parquet`` each.

    Record tables are read with their fixed schemas, never inferred.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def raw_messages(self) -> DataFrame:
        return self.read("raw_messages", BROKER_RECORD)

    def pubsub_messages(self) -> DataFrame:
        return self.read("pubsub_messages", SUBSCRIPTION_RECORD)

    def scored_feed(self) -> DataFrame:
        return self.read("scored_feed", SCORED_RECORD)

    def sentiment_results(self) -> DataFrame:
        return self.read("sentiment_results")

    def lexicon(self) -> DataFrame:
        return self.read("lexicon").select("token", "valence")

    def modifiers(self) -> DataFrame:
        return self.read("modifiers")
