"""The results table under backfills, compaction and jobs that stop midway."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from moodstream.operators.scoring import Scorer
from moodstream.plans.tables import backfill_from_archive, validate_and_quarantine
from moodstream.session import fresh_name
from moodstream.sinks import published
from moodstream.sinks.results import (compact_days, create_quarantine_table, create_results_table, expire_partitions,
                                      overwrite_day, read_results, replace_all, write_results)
from moodstream.streaming.pipeline import ResultsWriter, batch_tag

STORED = ("id string, user string, text string, platform string, timestamp timestamp, sentiment_score double, "
          "processed_at timestamp, event_date date")


def stored(spark, *posts):
    """Rows (id, day of September or None) made up for the test."""
    rows = []
    for name, day in posts:
        date = dt.date(2026, 9, day) if day else None
        at = dt.datetime(2026, 9, day or 1, 5)
        rows.append((name, "u", "t", "web", at if day else None, 0.1, at, date))
    return spark.createDataFrame(rows, STORED)


@pytest.fixture
def table(spark):
    return create_results_table(spark, fresh_name("results"))


@pytest.fixture(scope="module")
def scorer(spark):
    return Scorer(spark.createDataFrame([("good", 2.0), ("bad", -2.0)], "token string, valence double"),
                  spark.createDataFrame([("not", "negator")], "word string, kind string"))


@pytest.fixture(scope="module")
def archive(spark):
    """40 broker records made up for the test; every tenth is unreadable and so has no event date."""
    start = dt.datetime(2026, 9, 1)
    rows = []
    for k in range(40):
        post = json.dumps({"id": f"p{k}", "user": "u", "text": "good" if k % 2 else "bad", "timestamp": start.timestamp() + 7200 * k})
        rows.append((k % 3, k, start, None, b"{" if k % 10 == 0 else post.encode()))
    return spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_ts timestamp, msg_key binary, value binary")


def ids(spark, table):
    return sorted(r.id or "" for r in read_results(spark, table).select("id").collect())


def content(spark, table):
    return sorted((tuple(r) for r in read_results(spark, table).drop("processed_at").collect()), key=str)


def test_backfill_in_slices_keeps_all_rows(spark, table, archive, scorer):
    backfill_from_archive(archive.where("msg_offset < 25"), scorer, table)
    backfill_from_archive(archive.where("msg_offset >= 15"), scorer, table)
    whole = create_results_table(spark, fresh_name("results"))
    backfill_from_archive(archive, scorer, whole)
    assert len(content(spark, whole)) == 40
    assert content(spark, table) == content(spark, whole)


def test_backfill_after_compaction_adds_nothing(spark, table, archive, scorer):
    write_results(stored(spark, ("by hand", 1), ("no date", None)), table, "manual")
    backfill_from_archive(archive.where("msg_offset < 20"), scorer, table)
    backfill_from_archive(archive.where("msg_offset >= 20"), scorer, table)
    before = content(spark, table)
    assert len(before) == 42
    assert compact_days(spark, table)
    backfill_from_archive(archive.where("msg_offset >= 10"), scorer, table)
    assert content(spark, table) == before


def test_backfill_replaces_what_the_stream_wrote(spark, table, archive, scorer):
    from moodstream.plans.posts import posts_from_records
    posts = scorer.score(posts_from_records(archive)).withColumn("sentiment_score", F.lit(0.5))
    ResultsWriter(table, "scoring")(posts, 0)
    assert {r.sentiment_score for r in read_results(spark, table).collect()} == {0.5}
    backfill_from_archive(archive, scorer, table)
    rows = read_results(spark, table).collect()
    assert len(rows) == 40 and 0.5 not in {r.sentiment_score for r in rows}


def test_checked_slices_add_up(spark, table, archive, scorer):
    quarantine = create_quarantine_table(spark, fresh_name("quarantine"))
    for part in ("msg_offset < 25", "msg_offset >= 15", "msg_offset >= 15"):
        validate_and_quarantine(archive.where(part), scorer, table, quarantine).unpersist()
    assert (read_results(spark, table).count(), spark.table(quarantine).count()) == (36, 4)


def test_compaction_keeps_rows_and_is_repeatable(spark, table):
    for batch in range(4):
        write_results(stored(spark, ("same", 1), (f"b{batch}", 1), ("undated", None), (f"c{batch}", 20)), table, batch_tag("scoring", batch))
    before = content(spark, table)
    assert compact_days(spark, table, before=dt.date(2026, 9, 10)) == ["", "2026-09-01"]
    assert content(spark, table) == before
    assert compact_days(spark, table, before=dt.date(2026, 9, 10)) == []
    by_day = [p[0] for p in published.parts(spark, table)]
    assert (by_day.count("2026-09-01"), by_day.count(None), by_day.count("2026-09-20")) == (2, 2, 4)
    # The newest micro-batch was left alone: a replay replaces its rows.
    write_results(stored(spark, ("same", 1), ("b3", 1), ("undated", None), ("c3", 20)), table, batch_tag("scoring", 3))
    assert content(spark, table) == before


def test_merged_files_are_sorted_and_old_ones_deleted(spark, table):
    rows = stored(spark, *[(f"p{k}", 1) for k in range(30)]).withColumn("platform", F.concat(F.lit("x"), F.substring("id", -1, 1)))
    for k in range(3):
        write_results(rows.where(F.hash("id") % 3 == k - 1), table, f"load {k}: it's late")
    old = set(spark.table(table).inputFiles())
    compact_days(spark, table)
    new = spark.table(table).inputFiles()
    assert len(new) < len(old) and not old & set(new)
    platforms = [r.platform for r in spark.read.parquet(new[0]).collect()]
    assert platforms == sorted(platforms)
    assert len(published._all_parts(spark, table)) == 1


@pytest.mark.parametrize("stop", ["insert", "_show", "drop_parts"])
@pytest.mark.parametrize("calls", [1, 2, 3])
def test_a_stop_at_any_point_leaves_every_row_once(spark, table, monkeypatch, stop, calls):
    for batch in range(3):
        write_results(stored(spark, ("same", 1), (f"b{batch}", 1), (f"c{batch}", 2)), table, f"load-{batch}")
    before = content(spark, table)
    step, left = getattr(published, stop), [calls]

    def stopping(*args, **kwargs):
        left[0] -= 1
        if left[0] == 0:
            raise RuntimeError("stopped on purpose")
        return step(*args, **kwargs)
    monkeypatch.setattr(published, stop, stopping)
    monkeypatch.setattr("moodstream.sinks.results.insert", published.insert)
    try:
        compact_days(spark, table)
    except RuntimeError:
        pass
    monkeypatch.undo()
    assert content(spark, table) == before
    write_results(stored(spark, ("later", 1)), table, "load-9")
    compact_days(spark, table)
    assert len(content(spark, table)) == len(before) + 1
    assert len(published._all_parts(spark, table)) == 2


def test_rows_written_meanwhile_stay(spark, table, monkeypatch):
    write_results(stored(spark, ("a", 1), ("b", 2)), table, "first")
    write_results(stored(spark, ("c", 1)), table, "second")
    insert = published.insert

    def arriving(rows, name, batch):
        insert(stored(spark, ("d", 1)), name, f"meanwhile, during {batch}")
        insert(rows, name, batch)
    monkeypatch.setattr("moodstream.sinks.results.insert", arriving)
    assert compact_days(spark, table) == ["2026-09-01"]
    assert ids(spark, table) == ["a", "b", "c", "d"]
    overwrite_day(stored(spark, ("e", 1), ("other day", 2)), table, dt.date(2026, 9, 1))
    monkeypatch.undo()
    assert ids(spark, table) == ["b", "d", "e"]


def test_a_failed_rewrite_loses_nothing(spark, table):
    write_results(stored(spark, ("a", 1), ("b", 2)), table, "first")
    broken = stored(spark, ("a", 1)).withColumn("text", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception):
        overwrite_day(broken, table, dt.date(2026, 9, 1))
    assert ids(spark, table) == ["a", "b"]
    replace_all(spark.table(table).where("id <> 'b'"), table)
    assert ids(spark, table) == ["a"]
    assert expire_partitions(spark, table, as_of=dt.date(2026, 12, 20)) == ["2026-09-01"]
    assert ids(spark, table) == []
