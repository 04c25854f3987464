from pyspark.sql import functions as F
from moodstream.functions.timing import lag_seconds


def test_lag_truncates_toward_zero(spark):
    df = spark.sql("SELECT TIMESTAMP'2026-01-01 00:00:00.9' a, TIMESTAMP'2026-01-01 00:00:02.1' b")
    row = df.select(lag_seconds(F.col("a"), F.col("b")).alias("f"), lag_seconds(F.col("b"), F.col("a")).alias("r")).first()
    assert (row.f, row.r) == (1, -1)
