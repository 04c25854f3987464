"""Periodic runs against a search that tries every period at every place."""

import random

import pytest

from moodstream.llm.periodic_runs import collapse, find_runs, periodic_runs, run_report


def all_runs(words, min_length=6, min_repeats=4):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if length >= max(min_length, min_repeats * period) and not smaller:
                found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 8, 30])
def test_runs_equal_exhaustive_search(letters):
    draw = random.Random(letters)
    for _ in range(400):
        words = []
        for _ in range(draw.randint(0, 6)):
            unit = [str(draw.randrange(letters)) for _ in range(draw.randint(1, 12))]
            words += unit * draw.randint(1, 9) + unit[:draw.randint(0, len(unit))]
        assert find_runs(words) == all_runs(words)
        assert find_runs(words, 9, 5) == all_runs(words, 9, 5)


def test_collapsed_text_keeps_one_period():
    words = "x a b a b a b a b a y".split()
    assert find_runs(words) == [(1, 9, 2)]
    assert collapse(words, find_runs(words)) == "x a b y"


def test_long_texts():
    unit = [str(k) for k in range(9000)]
    assert find_runs(unit * 4 + ["end"] + ["a"] * 50000) == [(0, 36000, 9000), (36001, 50000, 1)]
    assert find_runs(unit * 5, min_repeats=6) == []


def test_fewer_than_four_repeats_are_refused():
    with pytest.raises(ValueError):
        find_runs(["a"] * 9, min_repeats=3)


def test_table_with_odd_rows(spark):
    rows = [(1, "a b  a b\na b a b"), (1, "a b  a b\na b a b"), (2, None), (3, ""), (4, " \n\t"), (None, "z " * 6), (5, "no runs here")]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, length int, runs string")
    found = {(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs(docs).collect()}
    assert found == {(1, 8, ((0, 8, 2),), "a b"), (2, 0, (), ""), (3, 0, (), ""), (4, 0, (), ""), (None, 6, ((0, 6, 1),), "z"), (5, 3, (), "no runs here")}
    assert periodic_runs(docs).count() == len(rows)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_report_names_the_run_with_most_repeats(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b - c c c c c c c c c - d d d d d d d d d"), (2, "none")], "doc_id long, text string")
    first, second = run_report(periodic_runs(docs)).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 9, 9, 1, 9000)
    assert (second.n_runs, second.start, second.length, second.period, second.exponent_milli) == (0, None, None, None, None)
    assert second.runs_sha256.startswith("e3b0c442") and len(second.collapsed_sha256) == 64
