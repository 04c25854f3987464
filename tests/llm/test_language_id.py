"""Language identification on held-out texts and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from moodstream.llm.language_id import example_pieces, identify_languages, learn_and_identify

# Two made-up languages with syllables of their own.
SYLLABLES = {"aa": "ka lo mi ren tu sha po".split(), "bb": "ver ost ing dam quel ya zi".split()}


def text_in(lang, draw, words=40):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts(spark):
    draw = random.Random(3)
    rows = [(k, text_in(lang, draw), lang) for k, lang in enumerate(["aa", "bb"] * 60)]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")


def test_held_out_accuracy(texts):
    found = learn_and_identify(texts, F.col("doc_id") % 4 >= 2)
    assert set(found.columns) == {"doc_id", "held_out", "lang_pred", "score", "rejected"}
    right = found.join(texts.select("doc_id", "lang"), "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.98


def test_whole_long_texts_count(spark, texts):
    draw = random.Random(4)
    long = text_in("aa", draw, 200) + " " + text_in("bb", draw, 3000)
    docs = spark.createDataFrame([(1, long), (1, long.upper())], "doc_id long, text string")
    assert [r.lang_pred for r in identify_languages(docs, example_pieces(texts)).collect()] == ["bb", "bb"]


def test_odd_rows(spark, texts):
    examples = example_pieces(texts)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? \n"), (None, "ka"), (5, "é")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score, r.rejected) for r in identify_languages(docs, examples).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0, True)
    assert found[None][0] in examples and found[5][0] in examples
    assert identify_languages(docs.limit(0), examples).count() == 0


def test_without_examples_or_with_one_language(spark, texts):
    none = example_pieces(texts.where("lang is null"))
    assert none == {}
    docs = texts.limit(1)
    assert [(r.lang_pred, r.score) for r in identify_languages(docs, none).collect()] == [("und", 0.0)]
    assert [(r.lang_pred, r.score) for r in identify_languages(docs, {"aa": b"ka lo"}).collect()] == [("aa", 1.0)]


def test_examples_are_bounded_and_repeat_nothing(spark):
    rows = [("same text", "aa")] * 50 + [(f"text {k}", "aa") for k in range(50)] + [("no language", None), ("...", "bb")]
    examples = example_pieces(spark.createDataFrame(rows, "text string, lang string"), pieces=10)
    assert list(examples) == ["aa"]
    pieces = examples["aa"].decode().split("\n")
    assert len(pieces) == len(set(pieces)) == 10
