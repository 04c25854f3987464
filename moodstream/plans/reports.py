"""Monitoring reports over the results table.

Every report is a DataFrame function of the results table (rows as stored,
repeats included) plus a ``*_job(spark, tables_dir)`` entry point. Grouped
reports aggregate map-side before any shuffle, so a hot user, platform or day
costs one partial row per task, never a whole group in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.functions.labels import count_label, label_sentiment
from moodstream.functions.timing import (MICROS_PER_SECOND, filter_day, floor_to, lag_seconds, utc_date,
                                        utc_hour)
from moodstream.sinks.keyed import create_keyed_table, replace_partitions
from moodstream.sources.tables import Tables

DEFAULT_DAY = dt.date(2026, 12, 15)
DEFAULT_AS_OF_DATE = dt.date(2026, 12, 31)
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).sentiment_results()


def _lag() -> Column:
    return lag_seconds(F.col("timestamp"), F.col("processed_at"))


def _utc_timestamp(value: dt.datetime) -> Column:
    """A timestamp constant that means the same instant in every session zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * MICROS_PER_SECOND + value.microsecond
    return F.timestamp_micros(F.lit(micros))


# ------------------------------------------------------------------ labels --

def label_results(results: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Every stored row with its label."""
    return results.select("id", "processed_at", "sentiment_score",
                          label_sentiment(F.col("sentiment_score"), threshold).alias("label"))


def label_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_results(_results(spark, tables_dir))


def sentiment_distribution(results: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Posts and share per label over all rows."""
    counts = (results.groupBy(label_sentiment(F.col("sentiment_score"), threshold).alias("label"))
                     .agg(F.count(F.lit(1)).alias("posts")))
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy()))


def sentiment_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment_distribution(_results(spark, tables_dir))


# ---------------------------------------------------------------- polarity --

def polarity_gauge(results: DataFrame) -> DataFrame:
    """Total posts and mean score."""
    return results.agg(F.count(F.lit(1)).alias("total_posts"), F.avg("sentiment_score").alias("mean_score"))


def polarity_gauge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return polarity_gauge(_results(spark, tables_dir))


def polarity_by_platform(results: DataFrame) -> DataFrame:
    """Posts and mean score per platform exactly as written (null is a group)."""
    return results.groupBy("platform").agg(F.count(F.lit(1)).alias("posts"),
                                           F.avg("sentiment_score").alias("mean_score"))


def polarity_by_platform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return polarity_by_platform(_results(spark, tables_dir))


def normalised_platform(platform: Column) -> Column:
    """Platform with Unicode white space trimmed and lower-cased; empty becomes null."""
    from moodstream.functions.text import TRIM_WHITE_SPACE
    cleaned = F.lower(F.regexp_replace(platform, TRIM_WHITE_SPACE, ""))
    return F.when(F.length(cleaned) > 0, cleaned)


def polarity_by_normalised_platform(results: DataFrame) -> DataFrame:
    """Posts and mean score per platform after trimming and lower-casing, so
    ' ios' and 'IOS' count as 'ios'; null and empty platforms form one group."""
    return (results.groupBy(normalised_platform(F.col("platform")).alias("platform"))
                   .agg(F.count(F.lit(1)).alias("posts"), F.avg("sentiment_score").alias("mean_score")))


def polarity_by_normalised_platform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return polarity_by_normalised_platform(_results(spark, tables_dir))


def polarity_by_user(results: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Posts, mean score and label counts per user."""
    score = F.col("sentiment_score")
    return results.groupBy("user").agg(F.count(F.lit(1)).alias("posts"), F.avg(score).alias("mean_score"),
                                       count_label(score, "positive", threshold).alias("positive"),
                                       count_label(score, "negative", threshold).alias("negative"))


def polarity_by_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return polarity_by_user(_results(spark, tables_dir))


# ------------------------------------------------------------------- daily --

def daily_summary(results: DataFrame, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """One row for ``day``: posts, positive (> 0), negative (< 0), last processed.

    The filter is on the partition column, so only that day's files are read.
    """
    score = F.col("sentiment_score")
    return (filter_day(results, day)
                   .agg(F.count(F.lit(1)).alias("total_records"), F.count_if(score > 0).alias("positive"),
                        F.count_if(score < 0).alias("negative"), F.max("processed_at").alias("last_processed"))
                   .select(F.lit(day).alias("day"), "*"))


def daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_summary(_results(spark, tables_dir))


def daily_sentiment_trend(results: DataFrame) -> DataFrame:
    """daily_summary's counts and the mean score for every event day."""
    score = F.col("sentiment_score")
    return results.groupBy("event_date").agg(F.count(F.lit(1)).alias("posts"), F.count_if(score > 0).alias("positive"),
                                             F.count_if(score < 0).alias("negative"), F.avg(score).alias("mean_score"))


def daily_sentiment_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_sentiment_trend(_results(spark, tables_dir))


def hourly_sentiment(results: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Posts, mean score and label counts per UTC event hour and platform."""
    score = F.col("sentiment_score")
    return (results.groupBy(utc_hour(F.col("timestamp")).alias("event_hour"), "platform")
                   .agg(F.count(F.lit(1)).alias("posts"), F.avg(score).alias("mean_score"),
                        count_label(score, "positive", threshold).alias("positive"),
                        count_label(score, "negative", threshold).alias("negative"),
                        count_label(score, "neutral", threshold).alias("neutral")))


def hourly_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_sentiment(_results(spark, tables_dir))


def platform_mix(results: DataFrame) -> DataFrame:
    """Share of each platform in each day's posts."""
    counts = results.groupBy("event_date", "platform").agg(F.count(F.lit(1)).alias("posts"))
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy("event_date")))


def platform_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return platform_mix(_results(spark, tables_dir))


def sentiment_drift(results: DataFrame, days: int = 7) -> DataFrame:
    """Each day's mean score against the mean of the previous ``days`` days' rows."""
    daily = results.groupBy("event_date").agg(F.sum("sentiment_score").alias("total"),
                                              F.count(F.lit(1)).alias("n"))
    span = Window.orderBy(F.unix_date("event_date")).rangeBetween(-days, -1)
    base_n = F.sum("n").over(span)
    return (daily.withColumn("baseline_mean", F.when(base_n > 0, F.sum("total").over(span) / base_n))
                 .withColumn("mean_score", F.col("total") / F.col("n"))
                 .withColumn("drift", F.col("mean_score") - F.col("baseline_mean"))
                 .select("event_date", "mean_score", "baseline_mean", "drift"))


def sentiment_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment_drift(_results(spark, tables_dir))


def user_daily_features(results: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Per user and day: posts, mean score, label counts, first and last event."""
    score = F.col("sentiment_score")
    return results.groupBy("user", "event_date").agg(
        F.count(F.lit(1)).alias("posts"), F.avg(score).alias("mean_score"),
        count_label(score, "positive", threshold).alias("positive"),
        count_label(score, "negative", threshold).alias("negative"),
        F.min("timestamp").alias("first_event"), F.max("timestamp").alias("last_event"))


FEATURES_DDL = ("user STRING, posts BIGINT, mean_score DOUBLE, positive BIGINT, negative BIGINT, "
                "first_event TIMESTAMP, last_event TIMESTAMP, event_date DATE")


def write_user_daily_features(features: DataFrame, table: str) -> None:
    """Keep the features as a table partitioned by event_date (rows sorted by
    user); recomputed days replace their partitions, other days stay."""
    create_keyed_table(features.sparkSession, table, FEATURES_DDL, "event_date")
    cols = [c.split(" ")[0] for c in FEATURES_DDL.split(", ")]
    out = features.select(*cols).hint("rebalance", "event_date").sortWithinPartitions("event_date", "user")
    replace_partitions(out, table)


def user_daily_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from moodstream.session import fresh_name
    table = fresh_name("user_daily_features")
    write_user_daily_features(user_daily_features(_results(spark, tables_dir)), table)
    return spark.table(table).select("user", "event_date", "posts", "mean_score", "positive", "negative",
                                     "first_event", "last_event")


# --------------------------------------------------------------------- lag --

def lag_per_post(results: DataFrame) -> DataFrame:
    return results.select("id", "event_date", "processed_at", _lag().alias("lag_seconds"))


def lag_per_post_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lag_per_post(_results(spark, tables_dir))


def recent_lag(results: DataFrame, k: int = 10) -> DataFrame:
    """Lag of the ``k`` most recently processed rows (ties by id)."""
    order = [F.desc("processed_at"), F.asc("id")]
    top = results.select("id", "processed_at", _lag().alias("lag_seconds")).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "processed_at", "lag_seconds")


def recent_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_lag(_results(spark, tables_dir))


def latency_slo(results: DataFrame, p: float = 0.95, limit: float = 30.0) -> DataFrame:
    """Exact ``p`` percentile of lag (linear interpolation) against ``limit``.

    Lags are whole seconds, so the percentile's buffer holds one count per
    distinct lag value, not one entry per row.
    """
    agg = results.agg(F.count(F.lit(1)).alias("rows"),
                      F.percentile(_lag().cast("double"), F.lit(p)).alias("p95_lag_seconds"))
    return agg.withColumn("within_slo", F.coalesce(F.col("p95_lag_seconds") < F.lit(limit), F.lit(False)))


def latency_slo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency_slo(_results(spark, tables_dir))


def latency_quantiles_approx(results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p95 and p99 lag per event day (rank error below 1/accuracy)."""
    qs = F.percentile_approx(_lag(), [0.5, 0.9, 0.95, 0.99], accuracy)
    return (results.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"), qs.alias("q"))
                   .select("event_date", "rows", *[F.col("q")[i].cast("long").alias(n)
                                                   for i, n in enumerate(["p50", "p90", "p95", "p99"])]))


def latency_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency_quantiles_approx(_results(spark, tables_dir))


LAG_BUCKETS = [("negative", None, 0), ("0-4", 0, 5), ("5-9", 5, 10), ("10-29", 10, 30), ("30-59", 30, 60),
               ("60-299", 60, 300), ("300-3599", 300, 3600), ("3600+", 3600, None)]


def lag_bucket(lag: Column) -> Column:
    expr = None
    for name, low, high in LAG_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (lag >= F.lit(low))
        if high is not None:
            cond = cond & (lag < F.lit(high))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def lag_distribution(results: DataFrame) -> DataFrame:
    counts = results.groupBy(lag_bucket(_lag()).alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def lag_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lag_distribution(_results(spark, tables_dir))


def late_post_report(results: DataFrame, delay_seconds: float = 10.0) -> DataFrame:
    """Per event day: rows later than the lateness allowance, than a day, and
    rows processed on a later UTC day."""
    lag_us = F.unix_micros("processed_at") - F.unix_micros("timestamp")
    return results.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag_us > F.lit(int(delay_seconds * MICROS_PER_SECOND))).alias("late_rows"),
        F.count_if(lag_us > F.lit(86_400 * MICROS_PER_SECOND)).alias("very_late_rows"),
        F.count_if(utc_date(F.col("processed_at")) > F.col("event_date")).alias("past_day_rows"))


def late_post_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_post_report(_results(spark, tables_dir))


def slo_breaches_hourly(results: DataFrame, p: float = 0.95, lag_limit: float = 30.0,
                        rate_target: float = 1000.0) -> DataFrame:
    """Per UTC processing hour: p95 lag and rate against their targets."""
    hourly = results.groupBy(utc_hour(F.col("processed_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.percentile(_lag().cast("double"), F.lit(p)).alias("p95_lag_seconds"))
    return (hourly.withColumn("lag_breach", F.col("p95_lag_seconds") >= F.lit(lag_limit))
                  .withColumn("per_second", F.col("rows") / F.lit(3600.0))
                  .withColumn("rate_breach", F.col("per_second") < F.lit(rate_target))
                  .select("hour", "rows", "p95_lag_seconds", "lag_breach", "per_second", "rate_breach"))


def slo_breaches_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slo_breaches_hourly(_results(spark, tables_dir))


# -------------------------------------------------------------- throughput --

def throughput(results: DataFrame, window_seconds: int = 15) -> DataFrame:
    """Non-empty epoch-aligned processing windows, peak and mean messages per second."""
    per_window = results.groupBy(floor_to(F.col("processed_at"), window_seconds).alias("w")).count()
    return per_window.agg(F.count(F.lit(1)).alias("windows"),
                          (F.max("count") / F.lit(float(window_seconds))).alias("peak_per_second"),
                          (F.avg("count") / F.lit(float(window_seconds))).alias("mean_per_second"))


def throughput_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput(_results(spark, tables_dir))


def freshness(results: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, limit: float = 60.0) -> DataFrame:
    """Age of the newest processed row at ``as_of`` against ``limit`` seconds."""
    last = results.agg(F.max("processed_at").alias("last_processed"))
    age = lag_seconds(F.col("last_processed"), _utc_timestamp(as_of))
    return (last.withColumn("age_seconds", age)
                .withColumn("fresh", F.coalesce(F.col("age_seconds") < F.lit(limit), F.lit(False))))


def freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return freshness(_results(spark, tables_dir))


def micro_batch_sizes(results: DataFrame) -> DataFrame:
    """Rows, distinct ids and lag range per micro-batch (shared processed_at)."""
    lag = _lag()
    return results.groupBy("processed_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"),
        F.min(lag).alias("min_lag_seconds"), F.max(lag).alias("max_lag_seconds"))


def micro_batch_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return micro_batch_sizes(_results(spark, tables_dir))


# ------------------------------------------------------------------ top-k --

def top_users_by_volume(results: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most rows (ties by user), with distinct posts and mean score."""
    per_user = results.groupBy("user").agg(F.count(F.lit(1)).alias("posts"),
                                           F.count_distinct("id").alias("distinct_posts"),
                                           F.avg("sentiment_score").alias("mean_score"))
    order = [F.desc("posts"), F.asc("user")]
    top = per_user.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user", "posts", "distinct_posts", "mean_score")


def top_users_by_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_users_by_volume(_results(spark, tables_dir))


def top_negative_posts_per_day(results: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` lowest-scored posts of each event day.

    A post (event_date, id) counts once with its lowest score and, among those
    rows, the earliest processed_at. The per-day ranking keeps only ``k`` rows
    per task before the shuffle (window group limit).
    """
    best = F.min(F.struct("sentiment_score", "processed_at", "user", "text"))
    posts = (results.groupBy("event_date", "id").agg(best.alias("b"))
                    .select("event_date", "id", "b.user", "b.text", "b.sentiment_score"))
    rank = F.row_number().over(Window.partitionBy("event_date").orderBy(F.asc("sentiment_score"), F.asc("id")))
    return (posts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
                 .select("event_date", "rank", "id", "user", "text", "sentiment_score"))


def top_negative_posts_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_negative_posts_per_day(_results(spark, tables_dir))


# ------------------------------------------------------------------- audit --

def partition_stats(results: DataFrame, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Rows, distinct ids, processing range and age in days of each day partition."""
    return results.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"),
        F.min("processed_at").alias("first_processed"), F.max("processed_at").alias("last_processed"),
    ).withColumn("age_days", F.date_diff(F.lit(as_of), F.col("event_date")).cast("int"))


def partition_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_stats(_results(spark, tables_dir))


def duplicate_results_report(results: DataFrame) -> DataFrame:
    """Ids stored more than once, with how many batches wrote them."""
    return (results.groupBy("id").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_distinct("processed_at").alias("batches"),
                                      F.min("processed_at").alias("first_processed"),
                                      F.max("processed_at").alias("last_processed"))
                   .where(F.col("rows") > 1))


def duplicate_results_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_results_report(_results(spark, tables_dir))


def results_quality_profile(results: DataFrame) -> DataFrame:
    """Per event day: nulls, duplicate rows, repeated ids, bad scores and clock problems.

    Rows are first counted per distinct full row, then per (day, id), then per
    day; each step is a map-side-combined aggregation.
    """
    cols = results.columns
    score = F.col("sentiment_score")
    bad = F.isnan(score) | (score < -1) | (score > 1)
    copies = results.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    flagged = copies.select(
        "event_date", "id", "n",
        F.when(F.col("platform").isNull(), F.col("n")).otherwise(0).alias("null_platform"),
        F.when(bad, F.col("n")).otherwise(0).alias("bad_scores"),
        F.when(F.col("processed_at") < F.col("timestamp"), F.col("n")).otherwise(0).alias("negative_lag_rows"),
        F.when(F.col("event_date") != utc_date(F.col("timestamp")), F.col("n")).otherwise(0)
         .alias("date_mismatch_rows"))
    per_id = flagged.groupBy("event_date", "id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        *[F.sum(c).alias(c) for c in ("null_platform", "bad_scores", "negative_lag_rows", "date_mismatch_rows")])
    return per_id.groupBy("event_date").agg(
        F.sum("rows").alias("rows"), F.sum("null_platform").alias("null_platform"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("duplicate_rows"),
        F.count_if(F.col("rows") > 1).alias("repeated_ids"),
        F.sum("bad_scores").alias("bad_scores"), F.sum("negative_lag_rows").alias("negative_lag_rows"),
        F.sum("date_mismatch_rows").alias("date_mismatch_rows"))


def results_quality_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results_quality_profile(_results(spark, tables_dir))


def subscription_redelivery_report(messages: DataFrame) -> DataFrame:
    """Per UTC publish hour: deliveries, distinct messages, redelivered and empty payloads."""
    per_msg = messages.groupBy(utc_hour(F.col("publish_time")).alias("hour"), "message_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.length("data") == 0).alias("empty"))
    return per_msg.groupBy("hour").agg(F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("messages"),
                                       F.count_if(F.col("n") > 1).alias("redelivered"),
                                       F.sum("empty").alias("empty_payloads"))


def subscription_redelivery_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscription_redelivery_report(Tables(spark, tables_dir).pubsub_messages())


# ------------------------------------------------------- topics and backlog --

TOPIC = r"(?:^|\p{IsWhite_Space})([#@][\p{L}\p{Nd}_][\p{L}\p{Nd}_\p{M}]*)"


def topic_sentiment(results: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Posts, mean score and labels per day and hashtag or mentioned account.

    A post counts once for each of its topics, compared in lower case.
    """
    topics = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(TOPIC), F.lit(1)), lambda t: F.lower(t)))
    score = F.col("sentiment_score")
    return (results.select("event_date", "sentiment_score", F.explode(topics).alias("topic"))
                   .groupBy("event_date", "topic")
                   .agg(F.count(F.lit(1)).alias("posts"), F.avg(score).alias("mean_score"),
                        count_label(score, "positive", threshold).alias("positive"),
                        count_label(score, "negative", threshold).alias("negative")))


def topic_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_sentiment(_results(spark, tables_dir))


def backlog_by_hour(results: DataFrame) -> DataFrame:
    """Posts waiting at the start of each hour, and the most that waited at once in it.

    A post waits from its earliest event time until it was first processed.
    Arrivals and departures are summed within each minute first, so only one row
    per minute takes part in the running total over all time.
    """
    waits = (results.groupBy("id").agg(F.min("timestamp").alias("start"), F.min("processed_at").alias("end"))
                    .where("end > start"))
    moves = waits.select(F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")),
                                           F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")))).alias("m")).select("m.*")
    span = waits.agg(utc_hour(F.min("start")).alias("first"), F.max("end").alias("last"))
    hours = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("at"), F.lit(0).alias("n"))
    instants = moves.unionByName(hours).groupBy("at").agg(F.sum("n").alias("n"))
    minute = F.floor(F.unix_micros("at") / (60 * MICROS_PER_SECOND))
    inside = instants.withColumn("minute", minute).withColumn(
        "waiting", F.sum("n").over(Window.partitionBy("minute").orderBy("at")))
    minutes = inside.groupBy("minute").agg(F.min("at").alias("at"), F.sum("n").alias("net"), F.max("waiting").alias("most"),
                                           F.min_by("waiting", "at").alias("first"))
    before = F.coalesce(F.sum("net").over(Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (minutes.withColumn("before", before).groupBy(utc_hour(F.col("at")).alias("hour"))
                   .agg(F.min_by(F.col("before") + F.col("first"), "minute").alias("at_start"),
                        F.max(F.col("before") + F.col("most")).alias("peak"))
                   .where("peak > 0"))


def backlog_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backlog_by_hour(_results(spark, tables_dir))
