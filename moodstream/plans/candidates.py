"""Words that could extend the sentiment word list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.labels import count_label
from moodstream.operators.lexicon import load_lexicon
from moodstream.operators.scoring import token_array
from moodstream.plans.tables import dedupe_results
from moodstream.sources.tables import Tables


def suggest_lexicon_words(results: DataFrame, lexicon: DataFrame, modifiers: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Every word that neither word list has, with the posts that contain it.

    ``mean_score`` against ``other_mean``, the mean of the posts without the
    word, shows which way it leans; ``users`` shows whether one busy account is
    behind it. Each post id counts once and each word once per post. Posts
    without a valid score are left out.
    """
    posts = dedupe_results(results).where(F.col("sentiment_score").between(-1, 1))
    exact = F.sum(F.col("sentiment_score").cast("decimal(24,12)"))  # does not depend on row order
    totals = posts.agg(F.struct(F.count("*").alias("posts"), exact.alias("score")).alias("all")).scalar()

    words = posts.select("user", "sentiment_score", F.explode(F.array_distinct(F.transform(token_array(F.col("text")), F.lower))).alias("word"))
    # By user first, so that a frequent word is spread over many tasks.
    by_user = (words.where(~F.col("word").endswith("n't")).groupBy("word", "user")
                    .agg(F.count("*").alias("posts"), exact.alias("score"),
                         *[count_label(F.col("sentiment_score"), x, threshold).alias(x) for x in ("positive", "negative")]))
    by_word = by_user.groupBy("word").agg(F.count("user").alias("users"),
                                          *[F.sum(x).alias(x) for x in ("posts", "score", "positive", "negative")])
    known = load_lexicon(lexicon).select(F.col("token").alias("word")).unionByName(modifiers.select(F.lower("word").alias("word")))
    rest = F.col("all.posts") - F.col("posts")
    other = F.when(rest > 0, (F.col("all.score") - F.col("score")).cast("double") / rest)
    return (by_word.join(known, "word", "left_anti").withColumn("all", totals)
                   .select("word", "posts", "users", "positive", "negative",
                           (F.col("score").cast("double") / F.col("posts")).alias("mean_score"), other.alias("other_mean")))


def suggest_lexicon_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    return suggest_lexicon_words(tables.sentiment_results(), tables.lexicon(), tables.modifiers())
