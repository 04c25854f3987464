"""Inputs shared by the text operators: whole texts, and tables written to the shared folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.session import fresh_dir
from moodstream.sources.tables import Tables


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return Tables(spark, tables_dir).read(name)


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``text`` and the columns ``carried`` only, so others can't clash; a null text is an empty one."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *carried)


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` computed once into the shared folder and read back, so that a lost
    executor costs no more than its running tasks."""
    spark = rows.sparkSession
    path = fresh_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def same(left: Column, right: Column) -> Column:
    """Equality in which two nulls are equal, for joins on ids that may be null."""
    return left.eqNullSafe(right)
