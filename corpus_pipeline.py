"""From raw documents to packed training sequences.

``run`` applies the stages to the table ``documents``. Each takes the rows that
the one before kept, and its own result is written before the next one reads it.
All but the last return the columns of ``documents``. Rows without a doc_id can't be
told apart, so near duplicates and decontamination keep them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm import decontamination, line_dedup, near_duplicates, packing, quality_rules
from moodstream.llm.inputs import read_table, written


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that break a quality rule go."""
    return quality_rules.ledger(docs, whole=True).where(quality_rules.passes()).select("document.*")


def shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that ten or more documents share go, and so do blank documents.

    One that has no other lines stays whole: it may have ten copies, of which
    the next stage keeps one.
    """
    done = line_dedup.drop_shared_lines(docs, whole=True)
    emptied = (F.btrim("text", F.lit(line_dedup.BLANKS)) == "") & (F.col("n_dropped") > 0)
    rest = F.when(emptied, F.col("document.text")).otherwise(F.col("text"))
    rows = done.where(F.btrim(rest, F.lit(line_dedup.BLANKS)) != "")
    return rows.select(F.col("document").withField("text", rest).withField("n_chars", F.char_length(rest).cast("long")).alias("document")).select("document.*")


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    extra = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    leaks = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of every document, each with its place in a sequence of 1024 tokens."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality),
    ("line dedup", shared_lines),
    ("near duplicates", near_copies),
    ("decontamination", benchmark_leaks),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
