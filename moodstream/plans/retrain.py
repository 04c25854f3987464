"""Re-estimate the word list from recent scored posts.

The scorer's "model" is its lexicon. Retraining re-fits word valences to the
traffic: for every token seen in the last ``days`` days of stored posts, the
mean compound score of the posts that contain it is mapped back to the
lexicon's -4..4 scale. Tokens already in the lexicon get a proposed new
valence; tokens that are not yet in it become candidates, to be weighed by
their number of posts. Modifier
words are left out (their effect is a rule, not a valence).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.operators.scoring import Scorer, token_array
from moodstream.plans.posts import scorer_for
from moodstream.plans.tables import dedupe_results
from moodstream.sources.tables import Tables

VALENCE_LIMIT = 4.0


def retrain_lexicon(results: DataFrame, scorer: Scorer, days: int = 30, as_of: dt.date | None = None) -> DataFrame:
    """Per token of recent posts: posts containing it, their mean score, the
    current valence (null if new) and a proposed valence.

    Each post (the row per id that dedupe_results keeps) counts once per distinct token; the per-token
    sums are combined map-side, so frequent tokens never gather in one task.
    ``as_of`` defaults to the newest event day in the table (one small
    aggregate); the filter on event_date prunes older partitions. An empty table
    proposes nothing.
    """
    if as_of is None:
        as_of = results.agg(F.max("event_date")).first()[0] or dt.date.today()
    start = as_of - dt.timedelta(days=days - 1)
    window = results.where(F.col("event_date").between(F.lit(start), F.lit(as_of)))
    recent = dedupe_results(window).select("id", "text", "sentiment_score")
    tokens = F.array_distinct(F.transform(token_array(F.col("text")), lambda t: F.lower(t)))
    per_token = (recent.select(F.explode(tokens).alias("token"), "sentiment_score")
                       .where(~F.isnan("sentiment_score"))
                       .groupBy("token")
                       .agg(F.count(F.lit(1)).alias("posts"), F.avg("sentiment_score").alias("mean_score")))
    not_modifier = ~F.coalesce(scorer.modifier_lookup.contains(F.col("token")), F.lit(False))
    proposed = F.round(F.greatest(F.lit(-VALENCE_LIMIT),
                                  F.least(F.lit(VALENCE_LIMIT), F.col("mean_score") * F.lit(VALENCE_LIMIT))), 1)
    return (scorer.with_valence(per_token.where(not_modifier & ~F.col("token").endswith("n't")), "current_valence")
                     .withColumn("proposed_valence", proposed)
                     .select("token", "posts", "mean_score", "current_valence", "proposed_valence"))


def retrain_sentiment_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    return retrain_lexicon(tables.sentiment_results(), scorer_for(tables))
