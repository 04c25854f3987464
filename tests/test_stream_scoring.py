from moodstream.operators import scoring
from moodstream.operators.scoring import Scorer
from moodstream.session import fresh_dir, fresh_name
from moodstream.sinks.results import create_results_table, read_results
from moodstream.sources.tables import Tables
from moodstream.streaming.pipeline import run_pipeline, score_stream
from moodstream.streaming.warehouse import WarehouseLoader, start_warehouse_load


def test_stream_scores_alike_when_the_lexicon_is_joined(spark, data_root):
    tables = Tables(spark, f"{data_root}/sf0.001")
    source = fresh_dir(spark, "records")
    tables.raw_messages().write.parquet(source)
    found = []
    for most in (2, 200_000):
        scorer = Scorer(tables.lexicon(), tables.modifiers(), max_map_entries=most)
        assert scorer.lexicon_in_plan == (most > 2)
        table = create_results_table(spark, fresh_name("results"))
        records = spark.readStream.schema(tables.raw_messages().schema).parquet(source)
        run_pipeline(records, scorer, table, fresh_dir(spark, "ckpt"), available_now=True).awaitTermination()
        found.append(sorted(map(str, read_results(spark, table).drop("processed_at").collect())))
    assert found[0] == found[1] and len(found[0]) == tables.raw_messages().count()


def test_streams_score_in_python_batches(spark, data_root, capsys):
    tables = Tables(spark, f"{data_root}/sf0.001")
    score_stream(tables.raw_messages(), Scorer(tables.lexicon(), tables.modifiers())).explain()
    assert "ArrowEvalPython" in capsys.readouterr().out


def test_warehouse_parses_each_payload_once(spark, data_root, monkeypatch):
    tables = Tables(spark, f"{data_root}/sf0.001")
    source, columns = fresh_dir(spark, "records"), []
    tables.raw_messages().write.parquet(source)
    monkeypatch.setattr(WarehouseLoader, "__call__", lambda self, batch, batch_id: columns.append(batch.columns))
    records = spark.readStream.schema(tables.raw_messages().schema).parquet(source)
    start_warehouse_load(records, Scorer(tables.lexicon(), tables.modifiers()), fresh_name("warehouse"), fresh_dir(spark, "staging"),
                         fresh_dir(spark, "ckpt"), available_now=True).awaitTermination()
    assert columns and all({"id", "user", "text", "event_time"} <= set(x) for x in columns)


def test_word_items_are_worked_out_once(monkeypatch):
    monkeypatch.setattr(scoring, "MAX_KNOWN_PIECES", 3)
    calls, token = [], scoring.py_token
    monkeypatch.setattr(scoring, "py_token", lambda piece: calls.append(piece) or token(piece))
    words = scoring.WordItems({"good": 2.0, "a\x1cb": 1.0}, {"not": "negator"})
    assert [words[x] for x in ("Good!", "Good!", "a", "a", "NOT", "NOT")] == [(None, 2.0, False)] * 2 + [None] * 2 + [("negator", 0.0, True)] * 2
    assert calls == ["Good!", "a", "NOT"]
    assert words["a\x1cb"][1] == 1.0 and len(words) == 1  # full, so it starts again
    assert scoring.py_raw_sum("good a\x1cb", words.lexicon, words.modifiers) == 3.0
