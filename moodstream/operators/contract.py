"""The results table's contract: which rows may be stored, and why others may not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASONS = ("missing_id", "missing_user", "missing_text", "missing_timestamp", "score_out_of_range")


def rejection_reasons(id_: Column, user: Column, text: Column, event_time: Column, score: Column) -> Column:
    """Reasons, in a fixed order, that a scored post breaks the contract.

    Only ``platform`` may be null; empty strings count as present; the score
    must lie in [-1, 1] (NaN does not)."""
    score_ok = score.isNotNull() & ~F.isnan(score) & (score >= F.lit(-1.0)) & (score <= F.lit(1.0))
    checks = [
        F.when(id_.isNull(), F.lit("missing_id")),
        F.when(user.isNull(), F.lit("missing_user")),
        F.when(text.isNull(), F.lit("missing_text")),
        F.when(event_time.isNull(), F.lit("missing_timestamp")),
        F.when(~score_ok, F.lit("score_out_of_range")),
    ]
    return F.array_compact(F.array(*checks))


def enforce_contract(scored: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Adds ``reasons`` and ``valid`` (true exactly when there is no reason)."""
    reasons = rejection_reasons(F.col("id"), F.col("user"), F.col("text"), F.col(time_col),
                                F.col("sentiment_score"))
    return scored.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the check columns, rejected rows with reasons)."""
    valid = checked.where(F.col("valid")).drop("valid", "reasons")
    rejected = checked.where(~F.col("valid")).drop("valid")
    return valid, rejected
