"""Phrase scores and modifier usage against plain Python statements of their rules."""

import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from moodstream.functions.text import py_tokens
from moodstream.operators.modifiers import modifier_usage
from moodstream.operators.phrases import PhraseScorer
from moodstream.operators.scoring import Scorer
from tests import python_rules as ref
from tests.test_scoring_bruteforce import python_lexicon, python_modifiers


def kind_of(word, modifiers):
    return modifiers.get(word) or ("negator" if word.endswith("n't") else None)


def score_units(units, text):
    """The score of a list of (kind, valence, upper case)."""
    contrast = next((i for i, u in enumerate(units) if u[0] == "contrast"), None)
    mixed = 0 < sum(u[2] for u in units) < len(units)
    total = 0.0
    for i, (_, v, upper) in enumerate(units):
        away = lambda by: v + by * math.copysign(1, v) if v else v
        if mixed and upper:
            v = away(0.733)
        for back, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
            kind = units[i - back][0] if i >= back else None
            v = away(0.293 * scale) if kind == "up" else away(-0.293 * scale) if kind == "down" else v * -0.74 if kind == "negator" else v
        total += v * (1 if contrast is None or i == contrast else 0.5 if i < contrast else 1.5)
    s = round(total, 9)
    bangs, questions = text.count("!"), text.count("?")
    emphasis = min(bangs, 4) * 0.292 + (0.96 if questions > 3 else questions * 0.18 if questions > 1 else 0)
    s = s + math.copysign(emphasis, s) if s else 0.0
    return round(s / math.sqrt(s * s + 15), 4)


def plain_units(text, lexicon, modifiers):
    units = []
    for token in py_tokens(text):
        word = token.lower()
        kind = kind_of(word, modifiers)
        units.append((kind, 0.0 if kind else lexicon.get(word, 0.0), token.upper() == token != word))
    return units


def with_phrases(text, lexicon, modifiers):
    phrases = {}
    for entry in sorted(lexicon, reverse=True):
        if len(py_tokens(entry)) >= 2:
            phrases[tuple(py_tokens(entry))] = entry
    longest = max(map(len, phrases), default=0)
    tokens, plain = py_tokens(text), plain_units(text, lexicon, modifiers)
    found, units, i = [], [], 0
    while i < len(tokens):
        for n in range(min(longest, len(tokens) - i), 1, -1):
            entry = phrases.get(tuple(t.lower() for t in tokens[i:i + n]))
            if entry is not None:
                joined = " ".join(tokens[i:i + n])
                found.append(entry)
                units.append((None, lexicon[entry], joined.upper() == joined != joined.lower()))
                i += n
                break
        else:
            units.append(plain[i])
            i += 1
    return found, score_units(units, text)


def usage(texts, lexicon, modifiers, listed):
    kinds = defaultdict(set)
    for word, kind in listed:
        kinds[word.lower()].add(kind)
    tokens, posts, changes = Counter(), Counter(), defaultdict(list)
    for text in texts:
        words, units = [t.lower() for t in py_tokens(text)], plain_units(text, lexicon, modifiers)
        score = score_units(units, text)
        for word in {w for w in words if kind_of(w, modifiers)}:
            kinds[word] |= {"negator"} if word.endswith("n't") else set()
            tokens[word] += words.count(word)
            posts[word] += 1
            other = score_units([(None, *u[1:]) if w == word else u for w, u in zip(words, units)], text)
            if other != score:
                changes[word].append(abs(other - score))
    return {w: (sorted(k), tokens[w], posts[w], len(changes[w]), sum(changes[w]) / len(changes[w]) if changes[w] else None) for w, k in kinds.items()}


def same_usage(rows, want):
    got = {r.word: (r.kinds, r.occurrences, r.posts, r.changed_posts, r.mean_change) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for word in want:
        assert got[word][:4] == want[word][:4], word
        assert got[word][4] == pytest.approx(want[word][4], abs=1e-9)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def given(request, data_root):
    folder = os.path.join(data_root, request.param)
    raw = duckdb.connect().execute(f"SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, value FROM '{folder}/raw_messages.parquet'").fetchall()
    texts = {(p, o): ref.parse_post(value)[2] for p, o, value in raw}
    return folder, texts, python_lexicon(folder), python_modifiers(folder)


# Made up for the test: overlapping phrases, one within another, one of modifiers, one spelled twice.
LEXICON = {"bad": -2.0, "good": 2.0, "not bad": 1.0, "bad luck": -3.0, "not bad at all": 2.5, "so-so (really)": -0.5, "so-so really": -1.5, "but why": -1.0, "nul": 0.0}
MODIFIERS = {"not": "negator", "very": "up", "but": "contrast", "barely": "down"}
TEXTS = ["not bad luck", "NOT BAD at all, good", "Not bad at home but good!", "so-so, really very good", "very not bad", "but why but good", "good BUT bad BUT good", "NOT BAD", "it isn't very good, isn't it??",
         "nul", "", None, "barely good not bad not bad", "bad not", "not"]


@pytest.mark.parametrize("cap", [1000, 2])
def test_small_texts_with_any_lexicon_size(spark, cap):
    lexicon = spark.createDataFrame(list(LEXICON.items()), "token string, valence double")
    listed = [*MODIFIERS.items(), ("Very", "up"), ("unused", "down")]
    table = spark.createDataFrame(listed, "word string, kind string")
    scorer = Scorer(lexicon, table, max_map_entries=1000)
    if cap == 2:
        scorer.lexicon_lookup = None  # as for a word list too large for the plan
    posts = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    got = {r.text: (r.phrases, r.sentiment_score) for r in PhraseScorer(scorer, cap).score(posts).collect()}
    assert got == {t: ([], 0.0) if t is None else with_phrases(t, LEXICON, MODIFIERS) for t in TEXTS}
    assert got["not bad luck"][0] == ["not bad"] and got["so-so, really very good"][0] == ["so-so (really)"]
    same_usage(modifier_usage(posts, scorer, table).collect(), usage([t for t in TEXTS if t], LEXICON, dict(MODIFIERS, unused="down"), listed))
