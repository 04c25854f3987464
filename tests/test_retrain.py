import datetime as dt
import os
from collections import defaultdict

import duckdb
import pytest

from moodstream.functions.text import py_tokens
from moodstream.plans import retrain
from moodstream.plans.reports_sql import DEDUPE_RESULTS_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retrain_matches_python(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW sentiment_results AS SELECT * FROM '{tables_dir}/sentiment_results.parquet'")
    newest = con.execute("SELECT max(event_date) FROM sentiment_results").fetchone()[0]
    start = newest - dt.timedelta(days=29)
    con.execute(f"CREATE VIEW recent AS SELECT * FROM sentiment_results "
                f"WHERE event_date BETWEEN DATE '{start}' AND DATE '{newest}'")
    kept = con.execute(DEDUPE_RESULTS_SQL.replace("FROM sentiment_results", "FROM recent")).fetchall()
    sums = defaultdict(list)
    for row in kept:
        text, score = row[2], row[5]
        if text is None or score != score:
            continue
        for token in {t.lower() for t in py_tokens(text)}:
            sums[token].append(score)
    modifiers = {w.lower() for w, in con.execute(f"SELECT word FROM '{tables_dir}/modifiers.parquet'").fetchall()}
    expected = {t for t in sums if t not in modifiers and not t.endswith("n't")}
    got = {r.token: r for r in retrain.retrain_sentiment_model_job(spark, tables_dir).collect()}
    assert set(got) == expected
    for token, row in got.items():
        mean = sum(sums[token]) / len(sums[token])
        assert row.posts == len(sums[token])
        assert row.mean_score == pytest.approx(mean, abs=1e-9)
        assert row.proposed_valence == pytest.approx(max(-4.0, min(4.0, 4 * mean)), abs=0.0500001)


def test_an_empty_table_proposes_nothing(spark, data_root):
    from moodstream.plans.posts import scorer_for
    from moodstream.sources.tables import Tables
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    assert retrain.retrain_lexicon(tables.sentiment_results().limit(0), scorer_for(tables)).count() == 0
