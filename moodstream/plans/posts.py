"""The scoring path shared by batch jobs and streams: parse, time, score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.payload import parse_payload, with_event_time
from moodstream.operators.scoring import Scorer
from moodstream.schemas import RESULT_COLUMNS
from moodstream.sources.broker import RECORD_KEY
from moodstream.sources.tables import Tables


def posts_from_records(records: DataFrame, value: str = "value", keep_source: bool = False) -> DataFrame:
    """Adds id, user, text, platform, the JSON ``timestamp`` and event_time,
    event_date (and time_source) to broker or subscription records."""
    return with_event_time(parse_payload(records, value, with_time_fields=True), keep_source=keep_source)


def scored_posts(records: DataFrame, scorer: Scorer, value: str = "value") -> DataFrame:
    """Parsed, timed and scored posts; one row per input record."""
    return scorer.score(posts_from_records(records, value))


def as_results(scored: DataFrame, processed_at: Column, keep_source: bool = False) -> DataFrame:
    """Rows in the results table's shape: the event time becomes ``timestamp``.

    ``keep_source`` keeps the broker record's partition and offset, where there are any.
    """
    source = [c for c in RECORD_KEY if keep_source and c in scored.columns]
    return (scored.drop("timestamp")
                  .withColumnRenamed("event_time", "timestamp")
                  .withColumn("processed_at", processed_at)
                  .select(*RESULT_COLUMNS, *source))


_SCORERS: dict[tuple, Scorer] = {}


def table_fingerprint(df: DataFrame) -> tuple:
    """Row count and an order-independent hash of a small table's rows."""
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns) % F.lit(1 << 40))).first()
    return tuple(row)


def scorer_for(tables: Tables) -> Scorer:
    """The scorer for a folder's lexicon and modifier tables.

    Kept per session and reused while both tables have the same content (one
    small aggregate checks that), so a chain of jobs loads the word list once.
    """
    lexicon, modifiers = tables.lexicon(), tables.modifiers()
    key = (id(tables.spark), tables.path("lexicon"), tables.path("modifiers"),
           table_fingerprint(lexicon), table_fingerprint(modifiers))
    scorer = _SCORERS.get(key)
    if scorer is None:
        scorer = Scorer(lexicon, modifiers)
        _SCORERS[key] = scorer
    return scorer
