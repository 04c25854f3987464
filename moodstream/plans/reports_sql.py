"""The monitoring reports stated in SQL (DuckDB dialect) over views named like
the tables, with the session time zone set to UTC. Tests compare each Spark
report with its statement; times are handled as epoch microseconds."""

LAG = "CAST(trunc((epoch_us(processed_at) - epoch_us(timestamp)) / 1000000.0) AS BIGINT)"
LABEL = ("CASE WHEN sentiment_score > 0.05 THEN 'positive' WHEN sentiment_score < -0.05 THEN 'negative' "
         "ELSE 'neutral' END")

LABEL_RESULTS_SQL = f"SELECT id, processed_at, sentiment_score, {LABEL} AS label FROM sentiment_results"

DAILY_SUMMARY_SQL = """
SELECT DATE '2026-12-15' AS day, count(*) AS total_records,
       count(*) FILTER (WHERE sentiment_score > 0) AS positive,
       count(*) FILTER (WHERE sentiment_score < 0) AS negative,
       max(processed_at) AS last_processed
FROM sentiment_results WHERE event_date = DATE '2026-12-15'
"""

LAG_PER_POST_SQL = f"SELECT id, event_date, processed_at, {LAG} AS lag_seconds FROM sentiment_results"

RECENT_LAG_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY processed_at DESC, id ASC) AS INTEGER) AS rank, id, processed_at,
         {LAG} AS lag_seconds
  FROM sentiment_results) WHERE rank <= 10
"""

SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT label, count(*) AS posts, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT {LABEL} AS label FROM sentiment_results) GROUP BY label
"""

POLARITY_GAUGE_SQL = "SELECT count(*) AS total_posts, avg(sentiment_score) AS mean_score FROM sentiment_results"

POLARITY_BY_PLATFORM_SQL = """
SELECT platform, count(*) AS posts, avg(sentiment_score) AS mean_score FROM sentiment_results GROUP BY platform
"""

POLARITY_BY_NORMALISED_PLATFORM_SQL = r"""
SELECT nullif(lower(regexp_replace(platform, '^\s+|\s+$', '', 'g')), '') AS platform, count(*) AS posts,
       avg(sentiment_score) AS mean_score
FROM sentiment_results GROUP BY 1
"""

POLARITY_BY_USER_SQL = """
SELECT "user", count(*) AS posts, avg(sentiment_score) AS mean_score,
       count(*) FILTER (WHERE sentiment_score > 0.05) AS positive,
       count(*) FILTER (WHERE sentiment_score < -0.05) AS negative
FROM sentiment_results GROUP BY "user"
"""

LATENCY_SLO_SQL = f"""
SELECT count(*) AS rows, quantile_cont({LAG}, 0.95) AS p95_lag_seconds,
       coalesce(quantile_cont({LAG}, 0.95) < 30, false) AS within_slo
FROM sentiment_results
"""

THROUGHPUT_SQL = """
WITH w AS (SELECT epoch_us(processed_at) // 15000000 AS w, count(*) AS c FROM sentiment_results GROUP BY 1)
SELECT count(*) AS windows, max(c) / 15.0 AS peak_per_second, avg(c) / 15.0 AS mean_per_second FROM w
"""

FRESHNESS_SQL = """
WITH m AS (SELECT max(processed_at) AS last_processed FROM sentiment_results)
SELECT last_processed,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(last_processed)) / 1000000.0)
            AS BIGINT) AS age_seconds,
       coalesce(trunc((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(last_processed)) / 1000000.0)
                < 60, false) AS fresh
FROM m
"""

DAILY_SENTIMENT_TREND_SQL = """
SELECT event_date, count(*) AS posts, count(*) FILTER (WHERE sentiment_score > 0) AS positive,
       count(*) FILTER (WHERE sentiment_score < 0) AS negative, avg(sentiment_score) AS mean_score
FROM sentiment_results GROUP BY event_date
"""

HOURLY_SENTIMENT_SQL = f"""
SELECT make_timestamp((epoch_us(timestamp) // 3600000000) * 3600000000) AS event_hour, platform,
       count(*) AS posts, avg(sentiment_score) AS mean_score,
       count(*) FILTER (WHERE {LABEL} = 'positive') AS positive,
       count(*) FILTER (WHERE {LABEL} = 'negative') AS negative,
       count(*) FILTER (WHERE {LABEL} = 'neutral') AS neutral
FROM sentiment_results GROUP BY 1, 2
"""

TOP_USERS_BY_VOLUME_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY posts DESC, "user" ASC) AS INTEGER) AS rank, "user", posts,
         distinct_posts, mean_score
  FROM (SELECT "user", count(*) AS posts, count(DISTINCT id) AS distinct_posts,
               avg(sentiment_score) AS mean_score FROM sentiment_results GROUP BY "user"))
WHERE rank <= 10
"""

TOP_NEGATIVE_POSTS_PER_DAY_SQL = """
WITH posts AS (
  SELECT * FROM (
    SELECT event_date, id, "user", text, sentiment_score,
           row_number() OVER (PARTITION BY event_date, id ORDER BY sentiment_score, processed_at,
                              "user" NULLS FIRST, text NULLS FIRST) AS pick
    FROM sentiment_results) WHERE pick = 1)
SELECT * FROM (
  SELECT event_date,
         CAST(row_number() OVER (PARTITION BY event_date ORDER BY sentiment_score, id) AS INTEGER) AS rank,
         id, "user", text, sentiment_score
  FROM posts) WHERE rank <= 3
"""

MICRO_BATCH_SIZES_SQL = f"""
SELECT processed_at, count(*) AS rows, count(DISTINCT id) AS distinct_ids, min({LAG}) AS min_lag_seconds,
       max({LAG}) AS max_lag_seconds
FROM sentiment_results GROUP BY processed_at
"""

LAG_DISTRIBUTION_SQL = f"""
WITH b AS (
  SELECT CASE WHEN lag < 0 THEN 'negative' WHEN lag < 5 THEN '0-4' WHEN lag < 10 THEN '5-9'
              WHEN lag < 30 THEN '10-29' WHEN lag < 60 THEN '30-59' WHEN lag < 300 THEN '60-299'
              WHEN lag < 3600 THEN '300-3599' ELSE '3600+' END AS bucket
  FROM (SELECT {LAG} AS lag FROM sentiment_results))
SELECT bucket, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY bucket
"""

LATE_POST_REPORT_SQL = """
SELECT event_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(processed_at) - epoch_us(timestamp) > 10000000) AS late_rows,
       count(*) FILTER (WHERE epoch_us(processed_at) - epoch_us(timestamp) > 86400000000) AS very_late_rows,
       count(*) FILTER (WHERE CAST(make_timestamp(epoch_us(processed_at)) AS DATE) > event_date) AS past_day_rows
FROM sentiment_results GROUP BY event_date
"""

PLATFORM_MIX_SQL = """
SELECT event_date, platform, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM sentiment_results GROUP BY event_date, platform
"""

PARTITION_STATS_SQL = """
SELECT event_date, count(*) AS rows, count(DISTINCT id) AS distinct_ids, min(processed_at) AS first_processed,
       max(processed_at) AS last_processed, CAST(DATE '2026-12-31' - event_date AS INTEGER) AS age_days
FROM sentiment_results GROUP BY event_date
"""

DUPLICATE_RESULTS_REPORT_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT processed_at) AS batches, min(processed_at) AS first_processed,
       max(processed_at) AS last_processed
FROM sentiment_results GROUP BY id HAVING count(*) > 1
"""

DEDUPE_RESULTS_SQL = """
SELECT id, "user", text, platform, timestamp, sentiment_score, processed_at, event_date FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY processed_at, sentiment_score, text NULLS FIRST,
                                "user" NULLS FIRST, platform NULLS FIRST, timestamp, event_date) AS pick
  FROM sentiment_results) WHERE pick = 1
"""

RESULTS_QUALITY_PROFILE_SQL = """
WITH copies AS (
  SELECT id, "user", text, platform, timestamp, sentiment_score, processed_at, event_date, count(*) AS n
  FROM sentiment_results GROUP BY ALL),
per_id AS (
  SELECT event_date, id, sum(n) AS rows, count(*) AS distinct_rows,
         sum(CASE WHEN platform IS NULL THEN n ELSE 0 END) AS null_platform,
         sum(CASE WHEN isnan(sentiment_score) OR sentiment_score < -1 OR sentiment_score > 1 THEN n ELSE 0 END)
           AS bad_scores,
         sum(CASE WHEN processed_at < timestamp THEN n ELSE 0 END) AS negative_lag_rows,
         sum(CASE WHEN event_date <> CAST(make_timestamp(epoch_us(timestamp)) AS DATE) THEN n ELSE 0 END)
           AS date_mismatch_rows
  FROM copies GROUP BY event_date, id)
SELECT event_date, sum(rows) AS rows, sum(null_platform) AS null_platform,
       sum(rows) - sum(distinct_rows) AS duplicate_rows, count(*) FILTER (WHERE rows > 1) AS repeated_ids,
       sum(bad_scores) AS bad_scores, sum(negative_lag_rows) AS negative_lag_rows,
       sum(date_mismatch_rows) AS date_mismatch_rows
FROM per_id GROUP BY event_date
"""

SLO_BREACHES_HOURLY_SQL = f"""
SELECT make_timestamp((epoch_us(processed_at) // 3600000000) * 3600000000) AS hour, count(*) AS rows,
       quantile_cont({LAG}, 0.95) AS p95_lag_seconds, quantile_cont({LAG}, 0.95) >= 30 AS lag_breach,
       count(*) / 3600.0 AS per_second, count(*) / 3600.0 < 1000 AS rate_breach
FROM sentiment_results GROUP BY 1
"""

SENTIMENT_DRIFT_SQL = """
WITH d AS (SELECT event_date, sum(sentiment_score) AS total, count(*) AS n FROM sentiment_results GROUP BY 1)
SELECT event_date, total / n AS mean_score,
       (SELECT sum(total) / sum(n) FROM d AS b
        WHERE b.event_date BETWEEN d.event_date - 7 AND d.event_date - 1) AS baseline_mean,
       total / n - (SELECT sum(total) / sum(n) FROM d AS b
                    WHERE b.event_date BETWEEN d.event_date - 7 AND d.event_date - 1) AS drift
FROM d
"""

USER_DAILY_FEATURES_SQL = """
SELECT "user", event_date, count(*) AS posts, avg(sentiment_score) AS mean_score,
       count(*) FILTER (WHERE sentiment_score > 0.05) AS positive,
       count(*) FILTER (WHERE sentiment_score < -0.05) AS negative,
       min(timestamp) AS first_event, max(timestamp) AS last_event
FROM sentiment_results GROUP BY "user", event_date
"""

SUBSCRIPTION_REDELIVERY_REPORT_SQL = """
WITH m AS (
  SELECT make_timestamp((epoch_us(publish_time) // 3600000000) * 3600000000) AS hour, message_id,
         count(*) AS n, count(*) FILTER (WHERE octet_length(data) = 0) AS empty
  FROM pubsub_messages GROUP BY 1, 2)
SELECT hour, sum(n) AS deliveries, count(*) AS messages, count(*) FILTER (WHERE n > 1) AS redelivered,
       sum(empty) AS empty_payloads
FROM m GROUP BY hour
"""

EXPIRE_OLD_PARTITIONS_SQL = """
SELECT event_date, count(*) AS rows FROM sentiment_results
WHERE event_date > DATE '2026-12-31' OR DATE '2026-12-31' - event_date < 90 GROUP BY event_date
"""

LOAD_LEXICON_SQL = r"""
SELECT lower(regexp_replace(token, '^\s+|\s+$', '', 'g')) AS token, avg(valence) AS valence
FROM lexicon WHERE valence IS NOT NULL AND length(lower(regexp_replace(token, '^\s+|\s+$', '', 'g'))) > 0
GROUP BY 1
"""

BROKER_PARTITION_SKEW_SQL = """
WITH one AS (SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_key FROM raw_messages),
per_key AS (SELECT msg_partition, msg_key, count(*) AS n FROM one GROUP BY ALL),
per_partition AS (
  SELECT msg_partition, sum(n) AS records, sum(CASE WHEN msg_key IS NOT NULL THEN n ELSE 0 END) AS keyed_records,
         count(msg_key) AS distinct_keys, max(CASE WHEN msg_key IS NOT NULL THEN n END) AS top
  FROM per_key GROUP BY msg_partition)
SELECT msg_partition, records, records / sum(records) OVER () AS share, keyed_records, distinct_keys,
       coalesce(top, 0) / records AS top_key_share
FROM per_partition
"""

TOPIC_SENTIMENT_SQL = r"""
WITH topics AS (
  SELECT event_date, sentiment_score AS s, unnest(list_distinct(list_transform(regexp_extract_all(text,
    '(?:^|[\x09-\x0D \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])([#@][\p{L}\p{Nd}_][\p{L}\p{Nd}_\p{M}]*)',
    1), lambda x: lower(x)))) AS topic
  FROM sentiment_results)
SELECT event_date, topic, count(*) AS posts, avg(s) AS mean_score, count(*) FILTER (s > 0.05) AS positive,
       count(*) FILTER (s < -0.05) AS negative
FROM topics GROUP BY ALL
"""

BACKLOG_BY_HOUR_SQL = """
WITH waits AS (
  SELECT min("timestamp") AS a, min(processed_at) AS b FROM sentiment_results GROUP BY id HAVING min(processed_at) > min("timestamp")),
hours AS (SELECT unnest(generate_series(date_trunc('hour', min(a)), max(b), INTERVAL 1 HOUR)) AS t FROM waits),
moves AS (SELECT a AS t, 1 AS n FROM waits UNION ALL SELECT b, -1 FROM waits UNION ALL SELECT t, 0 FROM hours),
running AS (SELECT t, sum(sum(n)) OVER (ORDER BY t) AS waiting FROM moves GROUP BY t)
SELECT date_trunc('hour', t) AS hour, arg_min(waiting, t)::BIGINT AS at_start, max(waiting)::BIGINT AS peak
FROM running GROUP BY 1 HAVING max(waiting) > 0
"""

ORACLE_SQL = {
    "label_results": LABEL_RESULTS_SQL,
    "daily_summary": DAILY_SUMMARY_SQL,
    "lag_per_post": LAG_PER_POST_SQL,
    "recent_lag": RECENT_LAG_SQL,
    "sentiment_distribution": SENTIMENT_DISTRIBUTION_SQL,
    "polarity_gauge": POLARITY_GAUGE_SQL,
    "polarity_by_platform": POLARITY_BY_PLATFORM_SQL,
    "polarity_by_user": POLARITY_BY_USER_SQL,
    "polarity_by_normalised_platform": POLARITY_BY_NORMALISED_PLATFORM_SQL,
    "latency_slo": LATENCY_SLO_SQL,
    "throughput": THROUGHPUT_SQL,
    "freshness": FRESHNESS_SQL,
    "daily_sentiment_trend": DAILY_SENTIMENT_TREND_SQL,
    "hourly_sentiment": HOURLY_SENTIMENT_SQL,
    "top_users_by_volume": TOP_USERS_BY_VOLUME_SQL,
    "top_negative_posts_per_day": TOP_NEGATIVE_POSTS_PER_DAY_SQL,
    "micro_batch_sizes": MICRO_BATCH_SIZES_SQL,
    "lag_distribution": LAG_DISTRIBUTION_SQL,
    "late_post_report": LATE_POST_REPORT_SQL,
    "platform_mix": PLATFORM_MIX_SQL,
    "partition_stats": PARTITION_STATS_SQL,
    "duplicate_results_report": DUPLICATE_RESULTS_REPORT_SQL,
    "dedupe_results": DEDUPE_RESULTS_SQL,
    "results_quality_profile": RESULTS_QUALITY_PROFILE_SQL,
    "slo_breaches_hourly": SLO_BREACHES_HOURLY_SQL,
    "sentiment_drift": SENTIMENT_DRIFT_SQL,
    "user_daily_features": USER_DAILY_FEATURES_SQL,
    "subscription_redelivery_report": SUBSCRIPTION_REDELIVERY_REPORT_SQL,
    "expire_old_partitions": EXPIRE_OLD_PARTITIONS_SQL,
    "topic_sentiment": TOPIC_SENTIMENT_SQL,
    "backlog_by_hour": BACKLOG_BY_HOUR_SQL,
}
