import math
import os
from collections import defaultdict

import duckdb
import pytest

from moodstream.functions.text import py_trim
from moodstream.operators.scoring import DEFAULT_RULES, py_raw_sum


def python_lexicon(tables_dir):
    rows = duckdb.connect().execute(f"SELECT token, valence FROM '{tables_dir}/lexicon.parquet'").fetchall()
    sums = defaultdict(list)
    for token, valence in rows:
        if valence is None:
            continue
        key = py_trim(token).lower()
        if key:
            sums[key].append(valence)
    return {k: sum(v) / len(v) for k, v in sums.items()}


def python_modifiers(tables_dir):
    rows = duckdb.connect().execute(f"SELECT word, kind FROM '{tables_dir}/modifiers.parquet'").fetchall()
    out = {}
    for word, kind in sorted(rows):
        out.setdefault(word.lower(), kind)
    return out


def python_score(text, lexicon, modifiers):
    if text is None:
        return 0.0
    s = round(py_raw_sum(text, lexicon, modifiers, DEFAULT_RULES), 9)
    bangs, quest = text.count("!"), text.count("?")
    emphasis = min(bangs, 4) * 0.292 + (0.96 if quest > 3 else quest * 0.18 if quest > 1 else 0.0)
    s = s + emphasis if s > 0 else s - emphasis if s < 0 else 0.0
    return round(s / math.sqrt(s * s + 15), 4)


def test_join_fallback_matches_constant_lookup(spark, data_root):
    from moodstream.operators.scoring import Scorer
    from moodstream.plans.posts import posts_from_records
    from moodstream.sources.tables import Tables
    tables = Tables(spark, os.path.join(data_root, "sf0.01"))
    posts = posts_from_records(tables.raw_messages()).select("msg_partition", "msg_offset", "text")
    in_plan = Scorer(tables.lexicon(), tables.modifiers())
    joined = Scorer(tables.lexicon(), tables.modifiers(), max_map_entries=100)
    assert joined.lexicon_lookup is None
    a = {(r[0], r[1]): r[2] for r in in_plan.score(posts).select("msg_partition", "msg_offset", "sentiment_score").collect()}
    b = [(r[0], r[1], r[2]) for r in joined.score(posts).select("msg_partition", "msg_offset", "sentiment_score").collect()]
    assert len(b) == posts.count()
    assert all(a[(p, o)] == s for p, o, s in b)
