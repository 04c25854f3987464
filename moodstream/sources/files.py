"""Replay raw messages kept as files in the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodstream.schemas import BROKER_RECORD


def read_files(spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw message files as a batch, or as a stream of newly arriving files.

    ``fmt="text"`` reads one JSON payload per line into ``value``.
    """
    if streaming:
        reader = spark.readStream.format(fmt)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = spark.read.format(fmt)
    if fmt == "parquet":
        reader = reader.schema(BROKER_RECORD)
    elif fmt == "text":
        reader = reader.schema("value STRING")
    df = reader.load(path)
    if fmt == "text":
        df = df.selectExpr("CAST(value AS BINARY) AS value")
    return df
