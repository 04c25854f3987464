"""Removal of lines that many documents share: menus, notices, licence lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.inputs import read_table, same, texts

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(text: Column) -> Column:
    """A key per line: 0 for a blank one, else a hash of the line without outer blanks, A-Z as a-z."""
    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(BLANKS))
        return F.when(bare == "", F.lit(0).cast("long")).otherwise(F.xxhash64(bare))

    return F.transform(F.split(F.translate(text, UPPER, LOWER), "\n", -1), key)


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, whole: bool = False) -> DataFrame:
    """doc_id, text without lines found in at least ``min_docs`` rows of ``docs``, n_lines before, n_dropped.

    Lines compare without the blanks around them and without regard to the case
    of A-Z; blank lines always stay. A null or empty text has one empty line.
    Every row counts as a document of its own, also where ids repeat or are
    null. A document that loses all its lines keeps an empty text. With
    ``whole``, ``document`` holds all columns of the row as it was.
    """
    carried = ["document"] if whole else []
    docs = texts(docs.select("doc_id", "text", F.struct("*").alias("document")), carried=carried)
    in_docs = docs.select("doc_id", F.explode(F.array_distinct(line_keys(F.col("text")))).alias("line")).where("line != 0")
    shared = in_docs.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select("line")
    # A document's own shared lines: no more of them than it has lines, however common they are.
    found = in_docs.join(shared, "line").groupBy(F.col("doc_id").alias("in_doc")).agg(F.collect_set("line").alias("shared"))
    lines = F.split("text", "\n", -1)
    kept = F.filter(F.arrays_zip(lines.alias("line"), line_keys(F.col("text")).alias("key")),
                    lambda x: ~F.array_contains(F.col("shared"), x["key"]))
    rows = (docs.join(found, same(docs.doc_id, found.in_doc), "left")
            .withColumn("kept", F.when(F.col("shared").isNotNull(), kept["line"])))
    n_lines = F.size(lines)
    return rows.select("doc_id", F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"),
                       n_lines.cast("long").alias("n_lines"),
                       F.when(F.col("kept").isNull(), 0).otherwise(n_lines - F.size("kept")).cast("long").alias("n_dropped"), *carried)


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every document, and the SHA-256 of what stays."""
    done = drop_shared_lines(read_table(spark, tables_dir, "documents"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
