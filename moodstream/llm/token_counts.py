"""Token counts of whole texts, kept in a store so that no text is encoded twice.

The store is a Parquet folder with one subfolder per tokenizer version and one
row per text digest. A run joins the digests of its texts to the stored counts,
encodes one copy of each text that has none, and appends those counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.encoding import encoder_for, read_definition, version_of
from moodstream.llm.inputs import read_table, same, texts, written
from moodstream.session import fresh_dir

STORE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_file: str, store: str, limit: int = 512) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit``).

    ``store`` is the folder of kept counts; it is created when missing and may
    be shared by many runs. A null text counts as an empty one (0 tokens).
    Repeated ids and repeated texts are kept as they are, and copies of a text
    are encoded once. Only ``doc_id`` and ``text`` of ``docs`` are used.
    """
    spark = docs.sparkSession
    definition = read_definition(tokenizer_file)
    kept = f"{store}/{version_of(definition)}"
    spark.createDataFrame([], STORE_SCHEMA).write.mode("append").parquet(kept)

    named = texts(docs).withColumn("digest", F.unhex(F.sha2("text", 256)))
    keys = written(named.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "text-digests")
    one_each = keys.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    misses = one_each.join(spark.read.schema(STORE_SCHEMA).parquet(kept), "digest", "left_anti")
    misses = misses.withColumnRenamed("digest", "missing")
    new = named.join(misses, same(named.doc_id, misses.first_id) & (named.digest == misses.missing), "left_semi")
    counted = new.select("digest", _token_counter(spark, definition)("text").alias("n_tokens"))
    counted.write.mode("append").parquet(kept)

    # Runs at the same time may both have counted a text.
    counts = spark.read.schema(STORE_SCHEMA).parquet(kept).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keys.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def _token_counter(spark: SparkSession, definition: str):
    shared = spark.sparkContext.broadcast(definition)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_for(shared.value)
        for batch in batches:
            yield pd.Series([len(x) // 4 for x in encoder.ids_of(batch)], dtype="int64")

    return count


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, from an empty store of this run's own."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer, fresh_dir(spark, "token-counts"))
