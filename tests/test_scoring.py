import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodstream.functions.text import py_tokens
from moodstream.operators.scoring import DEFAULT_RULES, Scorer, py_raw_sum, valence_items

LEXICON = [("love", 3.2), ("amazing", 2.8), (":)", 2.0), ("good", 1.9), ("meh", -0.1), ("bad", -2.5)]
MODIFIERS = [("very", "up"), ("slightly", "down"), ("not", "negator"), ("never", "negator"), ("but", "contrast")]

# Texts made up for the test; scores worked by hand from the valence rules.
GOLDEN = [
    ("We love it", 0.6369), ("The food is good", 0.4404), ("The food is bad", -0.5423),
    ("The food is very good", 0.4927), ("The food is not good", -0.3412), ("The food is GOOD", 0.5622),
    ("The food is good!", 0.4926), ("The food is good!!!!!!", 0.6209), ("Food is good but service is bad", -0.5859),
    ("Is the food good??", 0.5040), ("We love it! Simply amazing", 0.8516), ("It is very, well, good", 0.4902),
    ("The food is slightly good", 0.3832), ("The train leaves at noon!", 0.0), ("", 0.0), (None, 0.0),
    ("It was meh", -0.0258), ("The night train to the coast was on time and the food was good", 0.4404),
    ("See you soon :)", 0.4588),
]


@pytest.fixture(scope="module")
def scorer(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    mods = spark.createDataFrame(MODIFIERS, "word string, kind string")
    return Scorer(lex, mods)


@pytest.fixture(scope="module")
def joined_scorer(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    mods = spark.createDataFrame(MODIFIERS, "word string, kind string")
    return Scorer(lex, mods, max_map_entries=2)


def _scores(spark, scorer, texts, how="jvm"):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    if how == "jvm":
        out = scorer.score(df)
    elif how == "udf":
        out = df.withColumn("sentiment_score", scorer.udf_column(F.col("text")))
    else:
        out = scorer.score(df)
    return [r.sentiment_score for r in out.orderBy("n").collect()]


def test_golden_scores(spark, scorer):
    texts = [t for t, _ in GOLDEN]
    for how in ("jvm", "udf"):
        got = _scores(spark, scorer, texts, how)
        for (text, want), score in zip(GOLDEN, got):
            assert score == pytest.approx(want, abs=1e-9), (how, text)


def test_join_path_matches(spark, joined_scorer):
    assert joined_scorer.lexicon_lookup is None
    got = _scores(spark, joined_scorer, [t for t, _ in GOLDEN])
    for (text, want), score in zip(GOLDEN, got):
        assert score == pytest.approx(want, abs=1e-9), text


def test_tokens():
    assert py_tokens("  Wow!!! :) <3 I am NOT ok ! 👍") == ["Wow", ":)", "<3", "am", "NOT", "ok"]


WORDS = ["love", "LOVE", "good", "bad", "Bad!", "meh", "very", "slightly", "not", "never", "but", "can't", ":)",
         "amazing", "the", "I", "a", "!!", "??", "so", " ", "é", "GOOD?", "x"]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=12).map(" ".join), min_size=1, max_size=20))
def test_jvm_equals_udf_and_range(spark, scorer, texts):
    jvm = _scores(spark, scorer, texts, "jvm")
    udf = _scores(spark, scorer, texts, "udf")
    assert jvm == udf
    lexicon = dict(LEXICON)
    mods = dict(MODIFIERS)
    for text, score in zip(texts, jvm):
        assert -1.0 <= score <= 1.0
        s = round(py_raw_sum(text, lexicon, mods, DEFAULT_RULES), 9)
        if s == 0:
            assert score == 0.0
        else:
            assert math.copysign(1, score) == math.copysign(1, s) or score == 0.0


def test_python_engine_gives_the_same_scores(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    mods = spark.createDataFrame(MODIFIERS, "word string, kind string")
    python = Scorer(lex, mods, engine="python")
    got = _scores(spark, python, [t for t, _ in GOLDEN])
    for (text, want), score in zip(GOLDEN, got):
        assert score == pytest.approx(want, abs=1e-9), text


def test_only_tokens_with_a_valence_are_walked(spark):
    items = "array<struct<k:string,v:double,u:boolean>>"
    row = [(None, 0.0, False), ("negator", 0.0, False), (None, 0.0, False), (None, 2.0, True), (None, 0.0, False)]
    found = spark.createDataFrame([(row,), ([],), (None,)], f"items {items}").select(valence_items(F.col("items")).alias("x")).collect()
    (good,) = found[0].x
    assert (good.v, good.u, good.i) == (2.0, True, 4)
    assert [b.k for b in (good.b1, good.b2, good.b3)] == [None, "negator", None]
    assert [r.x for r in found[1:]] == [[], None]
