"""The warehouse load as a command, with stops between its steps, and redelivered messages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from moodstream.session import fresh_name
from moodstream.sinks.published import parts
from moodstream.streaming import warehouse
from moodstream.streaming.redelivery import SeenMessages

START = dt.datetime(2026, 9, 1, 23, tzinfo=dt.timezone.utc)


@pytest.fixture
def job(spark, tmp_path):
    """Three files of made-up broker records, one micro-batch each, and the job's arguments."""
    spark.createDataFrame([("good", 2.0)], "token string, valence double").write.parquet(str(tmp_path / "words/lexicon.parquet"))
    spark.createDataFrame([("not", "negator")], "word string, kind string").write.parquet(str(tmp_path / "words/modifiers.parquet"))
    for part in range(3):
        rows = []
        for k in range(8):
            post = {"id": f"p{part}{k}", "user": "", "text": "good", "platform": "web" if k % 2 else None, "timestamp": START.timestamp() + 1800 * k}
            if k == 6:
                del post["user"]
            rows.append((0, 8 * part + k, START, None, b"no post" if k == 7 else json.dumps(post).encode()))
        table = spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_ts timestamp, msg_key binary, value binary")
        # The first record is archived twice, and both copies count.
        table.union(table.limit(1)).coalesce(1).write.mode("append").parquet(str(tmp_path / "records"))
    name = fresh_name("warehouse")
    return name, ["--source", str(tmp_path / "records"), "--words", str(tmp_path / "words"), "--table", name, "--staging", str(tmp_path / "staging"),
                  "--checkpoint", str(tmp_path / "checkpoint"), "--files-per-batch", "1", "--once"]


EXPECTED = sorted(f"p{part}{k}" for part in range(3) for k in (0, 0, 1, 2, 3, 4, 5))


def test_command_loads_complete_posts(spark, job, tmp_path):
    name, args = job
    warehouse.main(args)
    rows = spark.table(name).collect()
    assert sorted(r.id for r in rows) == EXPECTED
    assert {r.event_date for r in rows} == {dt.date(2026, 9, 1), dt.date(2026, 9, 2)}
    assert all(r.event_date == r.timestamp.date() and r.processed_at for r in rows)
    assert len(parts(spark, name)) == 6
    # Nothing stays staged, and a restart with nothing new adds nothing.
    assert [p.name for p in (tmp_path / "staging").iterdir()] == ["loaded"]
    warehouse.main(args)
    assert spark.table(name).count() == len(rows)


@pytest.mark.parametrize("step", ["load", "complete_posts", "after load"])
def test_restart_neither_loses_nor_repeats(spark, job, monkeypatch, step):
    name, args = job
    method = "load" if step == "after load" else step
    original, calls = getattr(warehouse.WarehouseLoader, method), []

    def stopping(self, *rest):
        calls.append(1)
        if len(calls) == 2:
            if step == "after load":
                original(self, *rest)
            raise RuntimeError("stopped on purpose")
        return original(self, *rest)
    monkeypatch.setattr(warehouse.WarehouseLoader, method, stopping)
    with pytest.raises(Exception):
        warehouse.main(args)
    monkeypatch.undo()
    warehouse.main(args)
    assert sorted(r.id for r in spark.table(name).collect()) == EXPECTED


def test_connector_gets_each_staged_batch(spark, job, tmp_path):
    _, args = job
    target = str(tmp_path / "elsewhere")
    warehouse.main([*args, "--connector", "parquet", "--option", f"path={target}"])
    loaded = spark.read.parquet(target)
    assert loaded.columns == warehouse.WAREHOUSE_COLUMNS
    assert sorted(r.id for r in loaded.collect()) == EXPECTED


def test_defaults():
    args = warehouse.arguments("--source kafka://b:9092/t --words w --table t --staging s --checkpoint c".split())
    assert (args.trigger, args.once, args.connector) == ("15 seconds", False, None)


def test_messages_count_once_however_late(spark):
    seen = SeenMessages(spark, fresh_name("seen"))
    batch = lambda *rows: spark.createDataFrame([(i, START + dt.timedelta(days=day) if day is not None else None) for i, day in rows], "message_id string, publish_time timestamp")
    first = lambda rows, write: sorted(str(r.message_id) for r in seen.first_deliveries(rows, write).collect())
    assert first(batch(("a", 0), ("a", 0), ("b", 40), (None, 0), (None, 0), ("undated", None)), "one") == ["None", "None", "a", "b", "undated"]
    # A first delivery 30 days behind the newest message is kept, and a late repeat is not.
    assert first(batch(("c", 10), ("a", 0), ("undated", None)), "two") == ["c"]
    # A replayed write finds its own messages again.
    assert first(batch(("c", 10), ("a", 0)), "two") == ["c"]
    assert first(batch(("c", 10)), "three") == []
