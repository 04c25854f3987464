import math
import os
from collections import defaultdict

import pytest

from moodstream.functions.text import py_tokens, py_trim
from moodstream.plans import candidates
from moodstream.sources.tables import Tables


def expected_words(results, lexicon, modifiers):
    """Plain-Python statement of the report: word to its other columns."""
    def low_first(value):
        return (value is not None, value or "")

    kept = {}
    for r in results:
        order = (r.processed_at, r.sentiment_score, low_first(r.text), low_first(r.user), low_first(r.platform))
        if r.id not in kept or order < kept[r.id][0]:
            kept[r.id] = (order, r)
    posts = [r for _, r in kept.values() if r.sentiment_score is not None and -1 <= r.sentiment_score <= 1]
    known = {py_trim(r.token).lower() for r in lexicon if r.token is not None and r.valence is not None} | {r.word.lower() for r in modifiers if r.word}
    having = defaultdict(list)
    for r in posts:
        for word in {x.lower() for x in py_tokens(r.text or "")}:
            if word not in known and not word.endswith("n't"):
                having[word].append(r)
    total = math.fsum(r.sentiment_score for r in posts)
    found = {}
    for word, rows in having.items():
        scores = [r.sentiment_score for r in rows]
        others = len(posts) - len(rows)
        found[word] = (len(rows), len({r.user for r in rows} - {None}), sum(x > 0.05 for x in scores), sum(x < -0.05 for x in scores),
                       math.fsum(scores) / len(rows), (total - math.fsum(scores)) / others if others else None)
    return found


def same(rows, expected):
    assert len(rows) == len(expected)
    for r in rows:
        want = expected[r.word]
        assert tuple(r)[1:5] == want[:4], r
        assert r.mean_score == pytest.approx(want[4], abs=1e-9)
        assert r.other_mean == (want[5] if want[5] is None else pytest.approx(want[5], abs=1e-9))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_candidates_equal_a_plain_version(spark, data_root, folder):
    tables = Tables(spark, os.path.join(data_root, folder))
    results, lexicon, modifiers = tables.sentiment_results(), tables.lexicon(), tables.modifiers()
    expected = expected_words(results.collect(), lexicon.collect(), modifiers.collect())
    assert len(expected) > 20
    same(candidates.suggest_lexicon_words(results, lexicon, modifiers).collect(), expected)


def test_repeats_busy_accounts_and_bad_scores(spark):
    # Posts made up for the test.
    posts = spark.sql("""
        SELECT id, user, text, 'ios' AS platform, TIMESTAMP '2024-01-01 00:00:00' AS timestamp, CAST(score AS DOUBLE) AS sentiment_score,
               TIMESTAMP '2024-01-01 00:00:01' AS processed_at, DATE '2024-01-01' AS event_date
        FROM VALUES ('1', 'ann', 'Meh meh, everyone', '-0.5'), ('1', 'ann', 'Meh meh, everyone', '-0.5'), ('2', 'ann', 'MEH!', '-0.3'),
                    ('3', 'bob', 'good very everyone isn\\'t', '0.4'), ('4', 'bob', 'meh', 'NaN'), ('5', 'bob', 'meh', '7'), ('6', NULL, 'everyone', '0')
             AS t(id, user, text, score)""")
    lexicon = spark.sql("SELECT ' Good ' AS token, 1.9D AS valence")
    modifiers = spark.sql("SELECT 'VERY' AS word, 'up' AS kind")
    found = {r.word: tuple(r)[1:] for r in candidates.suggest_lexicon_words(posts, lexicon, modifiers).collect()}
    assert set(found) == {"meh", "everyone"}
    assert found["meh"] == pytest.approx((2, 1, 0, 2, -0.4, 0.2))
    assert found["everyone"] == pytest.approx((3, 2, 1, 1, -0.1 / 3, -0.3))
    assert candidates.suggest_lexicon_words(posts.limit(0), lexicon, modifiers).count() == 0
